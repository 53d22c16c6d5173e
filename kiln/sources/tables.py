"""Loading the platform's raw tables.

Each raw table is one Parquet dataset named after the table inside a data folder.  The
schemas below are the declared shapes of those tables; readers that take text or JSON
inputs apply them instead of inferring types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kiln.session import use_utc

TABLE_NAMES = (
    "products", "shoppers", "profile_updates", "purchases", "log_lines", "sensor_readings",
    "host_metrics", "job_runs", "trips", "routes", "posts", "follows", "ip_ranges", "delivery_notes",
    "stored_files", "directory_quotas",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a raw table's Parquet dataset inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; the session is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PURCHASES_SCHEMA = _schema(
    ("sale_id", _L), ("sold_at", _TS), ("loaded_at", _TS), ("customer_id", _L),
    ("product_id", _L), ("quantity", _I), ("unit_price", _MONEY), ("amount", _MONEY),
    ("channel", _S), ("region", _S), ("store_id", _I), ("coupon", _S))

TRIPS_SCHEMA = _schema(
    ("trip_id", _L), ("pickup_ts", _TS), ("dropoff_ts", _TS), ("passengers", _I),
    ("distance", _D), ("fare", _D), ("tip", _D), ("total", _D), ("payment", _S),
    ("origin_id", _L), ("dest_id", _L))

LOG_LINES_SCHEMA = _schema(
    ("source", _S), ("host", _S), ("file", _S), ("line_no", _L), ("received_at", _TS),
    ("line", _S))

SENSOR_SCHEMA = _schema(
    ("sensor_id", _L), ("site", _S), ("ts", _TS), ("arrived_at", _TS), ("temperature", _D),
    ("humidity", _D))

ADDRESS_TYPE = _schema(("street", _S), ("city", _S), ("postcode", _S))

SHOPPERS_SCHEMA = _schema(
    ("customer_id", _L), ("name", _S), ("email", _S), ("age", _I), ("salary", _I),
    ("city", _S), ("country", _S), ("segment", _S), ("joined_on", T.DateType()),
    ("address", ADDRESS_TYPE), ("interests", T.ArrayType(_S)), ("score", _D),
    ("visits", _I), ("churned", _I))

SHOPPER_FLAT_COLUMNS = ("customer_id", "name", "email", "age", "salary", "city", "country",
                        "segment", "joined_on", "score", "visits", "churned")
