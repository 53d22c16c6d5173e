"""A searchable store of web access lines, fed by a stream: one folder per day, each line parsed and located."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.addresses import locate
from kiln.operators.logs import parse_access

#: A day of one batch is written by at most so many tasks.
FILES_PER_DAY = 4


def index_rows(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Access lines with their parsed fields, the client's location and ``index_day``.

    ``index_day`` is the UTC day of the request, or of the line's arrival where it cannot be parsed.  Works on streams and tables.
    """
    keep = ("host", "file", "line_no", "received_at")
    parsed = parse_access(lines.where(F.col("source") == "access"), keep=keep)
    return (locate(parsed, segments).withColumn("index_day", F.to_date(F.coalesce("ts", "received_at")))
            .drop("received_at"))


def index_writer(lines: DataFrame, segments: DataFrame, path: str):
    """A stream writer that adds the indexed ``lines`` to the store at ``path``, each exactly once.

    The file sink notes which files belong to a finished batch, so a batch that is repeated after a stop leaves no copies.
    """
    spread = F.pmod(F.xxhash64("host", "file", "line_no"), F.lit(FILES_PER_DAY))
    rows = index_rows(lines, segments).repartition("index_day", spread)
    return rows.writeStream.format("parquet").outputMode("append").partitionBy("index_day").option("path", path)
