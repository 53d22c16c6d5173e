"""Where client addresses are, from a table of address ranges that may lie inside each other or overlap.

The ranges are first cut into segments that do not overlap, each with the location of the narrowest range that covers it.  An address
is then in one segment at most, so looking it up never repeats a line, and a stream can join the stored segments batch by batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.logs import ipv4_to_long
from kiln.session import work_path

LOCATION = ("country", "city", "latitude", "longitude")
#: Segments are listed by blocks of 2**16 addresses, so a lookup is an equality join on the block.
BLOCK_BITS = 16


def _block(address: str | Column) -> Column:
    return F.shiftright(address, BLOCK_BITS)


def address_segments(ranges: DataFrame, location: Sequence[str] = LOCATION) -> DataFrame:
    """Segments ``block``, ``first``, ``last`` with the ``location`` of the narrowest range, by the lower ``range_id`` if several are.

    ``ranges`` has ``range_id``, ``first_ip`` and ``last_ip`` (dotted, both ends belong to the range); ranges without a valid
    address, or whose ends are exchanged, cover nothing.
    """
    whole = ranges.select("range_id", *location, ipv4_to_long(F.col("first_ip")).alias("lo"),
                          ipv4_to_long(F.col("last_ip")).alias("hi")).where("lo <= hi")
    pieces = (whole.withColumn("block", F.explode(F.sequence(_block("lo"), _block("hi"))))
              .withColumn("first", F.greatest("lo", F.shiftleft("block", BLOCK_BITS)))
              .withColumn("last", F.least("hi", F.shiftleft(F.col("block") + 1, BLOCK_BITS) - 1)))
    edges = pieces.select("block", F.explode(F.array(F.col("first"), F.col("last") + 1)).alias("start")).distinct()
    next_edge = F.lead("start").over(Window.partitionBy("block").orderBy("start"))
    segments = edges.withColumn("end", next_edge - 1).where("end IS NOT NULL")
    narrowest = F.min(F.struct((F.col("hi") - F.col("lo")).alias("width"), "range_id", *location)).alias("found")
    return (segments.join(pieces, "block").where("first <= start AND last >= end")
            .groupBy("block", "start", "end").agg(narrowest)
            .select("block", F.col("start").alias("first"), F.col("end").alias("last"), *(f"found.{c}" for c in location)))


def stored_segments(ranges: DataFrame, path: str | None = None) -> DataFrame:
    """``address_segments`` written to ``path`` (a fresh folder when not given) and read back, so that Spark knows their size and
    copies them to every task where they are small."""
    spark = ranges.sparkSession
    path = path or work_path(spark, "address-segments")
    address_segments(ranges).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def locate(lines: DataFrame, segments: DataFrame, client: str = "client", location: Sequence[str] = LOCATION) -> DataFrame:
    """Every row of ``lines`` with the location of its ``client`` address, null where no range holds the address."""
    places = segments.select(F.col("block").alias("_block"), F.col("first").alias("_first"), F.col("last").alias("_last"), *location)
    found = lines.withColumn("_ip", ipv4_to_long(F.col(client)))
    here = (_block("_ip") == F.col("_block")) & F.col("_ip").between(F.col("_first"), F.col("_last"))
    return found.join(places, here, "left").drop("_ip", "_block", "_first", "_last")
