"""Jobs that prepare text for language-model training.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (other columns are ignored unless
an operator says otherwise) and returns a DataFrame.  A null text counts as empty.  Functions
named ``*_query`` take ``(spark, data_dir)`` and apply an operator to a whole stored table.
"""
