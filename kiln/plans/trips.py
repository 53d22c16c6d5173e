"""Taxi trip and airline route reports.

Column statistics are computed in one pass (a single global aggregation with partial
aggregates per task) and reshaped to one row per column afterwards.  Scaling jobs fetch a
fixed-size row of statistics once and apply it as literals, so no join or single-partition
window is needed on the trip rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import use_utc, work_path
from kiln.sources.tables import TRIPS_SCHEMA, read_table, table_path

NUMERIC_TRIP_COLUMNS = ("passengers", "distance", "fare", "tip", "total")


def duration_min() -> Column:
    """Trip duration in fractional minutes (negative when drop-off precedes pick-up)."""
    return (F.unix_micros(F.col("dropoff_ts")) - F.unix_micros(F.col("pickup_ts"))) / F.lit(60_000_000.0)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


# --------------------------------------------------------------------------------------
# Column statistics
# --------------------------------------------------------------------------------------

def describe_frames(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column, as numbers."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"), F.max(x).alias("max")).alias(c))
    one_row = df.agg(*aggs)
    return one_row.select(F.inline(F.array(*[F.col(c) for c in columns])))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each numeric trip column."""
    return describe_frames(_trips(spark, data_dir), NUMERIC_TRIP_COLUMNS)


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS stddev, "
    f"CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max FROM trips"
    for c in NUMERIC_TRIP_COLUMNS)


def _pair_corr(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-null; null when either is constant."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def _sql_pair_corr(x: str, y: str) -> str:
    mx = f"CASE WHEN {y} IS NOT NULL THEN CAST({x} AS DOUBLE) END"
    my = f"CASE WHEN {x} IS NOT NULL THEN CAST({y} AS DOUBLE) END"
    return (f"COVAR_SAMP({mx}, {my}) / NULLIF(STDDEV_SAMP({mx}) * STDDEV_SAMP({my}), 0)")


CORRELATE_FEATURES = ("distance", "fare", "tip", "passengers")


def correlate_with_frames(df: DataFrame, features: tuple[str, ...], target: str) -> DataFrame:
    """One row per feature with its Pearson correlation with ``target``."""
    one = df.agg(*[F.struct(F.lit(f).alias("feature"), _pair_corr(f, target).alias("corr")).alias(f)
                   for f in features])
    return one.select(F.inline(F.array(*[F.col(f) for f in features])))


def correlate_with(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each trip feature with the trip total."""
    return correlate_with_frames(_trips(spark, data_dir), CORRELATE_FEATURES, "total")


CORRELATE_WITH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, {_sql_pair_corr(f, 'total')} AS corr FROM trips" for f in CORRELATE_FEATURES)

MATRIX_COLUMNS = ("distance", "fare", "tip", "total", "passengers")


def correlation_matrix_frames(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """All ordered pairs, diagonal included; each unordered pair is computed once and mirrored,
    and the diagonal is exactly 1 unless the column is constant."""
    aggs = []
    for a, b in combinations(columns, 2):
        aggs.append(_pair_corr(a, b).alias(f"{a}|{b}"))
    for c in columns:
        aggs.append(F.stddev_samp(F.col(c).cast("double")).alias(f"sd|{c}"))
    one = df.agg(*aggs)
    cells = []
    for a, b in combinations(columns, 2):
        v = F.col(f"`{a}|{b}`")
        cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), v.alias("corr")))
        cells.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), v.alias("corr")))
    for c in columns:
        sd = F.col(f"`sd|{c}`")
        cells.append(F.struct(F.lit(c).alias("col_a"), F.lit(c).alias("col_b"),
                              F.when(sd > 0, F.lit(1.0)).alias("corr")))
    return one.select(F.inline(F.array(*cells)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every ordered pair of numeric trip columns."""
    return correlation_matrix_frames(_trips(spark, data_dir), MATRIX_COLUMNS)


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    + (f"CASE WHEN STDDEV_SAMP({a}) > 0 THEN 1.0 END" if a == b else _sql_pair_corr(a, b))
    + " AS corr FROM trips"
    for a in MATRIX_COLUMNS for b in MATRIX_COLUMNS)


# --------------------------------------------------------------------------------------
# Trip summaries
# --------------------------------------------------------------------------------------

def trip_weekday_summary_frames(trips: DataFrame) -> DataFrame:
    """Means per weekday over plausible trips: distance above 0 and 5 to 120 minutes."""
    t = trips.withColumn("duration_min", duration_min())
    kept = t.where((F.col("distance") > 0) & F.col("duration_min").between(5, 120))
    return (kept.groupBy(F.dayofweek("pickup_ts").alias("day_of_week"),
                         F.date_format("pickup_ts", "EEEE").alias("weekday"))
            .agg(F.count("*").alias("trips"), F.avg("duration_min").alias("avg_duration_min"),
                 F.avg("distance").alias("avg_distance"), F.avg("total").alias("avg_total"),
                 F.avg(F.col("total") / F.col("distance")).alias("avg_price_per_mile")))


def trip_weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday means of duration, distance, total and price per mile; files read with the
    declared trip schema rather than the files' own."""
    use_utc(spark)
    trips = spark.read.schema(TRIPS_SCHEMA).parquet(table_path(data_dir, "trips"))
    return trip_weekday_summary_frames(trips)


TRIP_WEEKDAY_SUMMARY_SQL = """
WITH t AS (SELECT *, (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 60000000.0 AS duration_min FROM trips)
SELECT CAST(dayofweek(pickup_ts) + 1 AS INTEGER) AS day_of_week, dayname(pickup_ts) AS weekday, COUNT(*) AS trips,
       AVG(duration_min) AS avg_duration_min, AVG(distance) AS avg_distance, AVG(total) AS avg_total,
       AVG(total / distance) AS avg_price_per_mile
FROM t WHERE distance > 0 AND duration_min BETWEEN 5 AND 120 GROUP BY 1, 2
"""


def top_pickups(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zones with their mean trip total, over all trips."""
    t = _trips(spark, data_dir)
    return (t.groupBy("origin_id").agg(F.count("*").alias("trips"), F.avg("total").alias("avg_total"))
            .orderBy(F.desc("trips"), "origin_id").limit(k))


TOP_PICKUPS_SQL = """
SELECT origin_id, COUNT(*) AS trips, AVG(total) AS avg_total FROM trips
GROUP BY origin_id ORDER BY trips DESC, origin_id LIMIT 5
"""


def trip_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count, takings, mean total and the busiest UTC pickup hour, from one hourly aggregate."""
    t = _trips(spark, data_dir)
    hourly = t.groupBy(F.hour("pickup_ts").alias("hour")).agg(
        F.count("*").alias("n"), F.sum("total").alias("s"))
    return hourly.agg(
        F.sum("n").cast("bigint").alias("trips"), F.sum("s").alias("revenue"),
        (F.sum("s") / F.sum("n")).alias("avg_total"),
        F.max_by("hour", F.struct(F.col("n"), -F.col("hour"))).cast("int").alias("busiest_hour"),
        F.max("n").cast("bigint").alias("busiest_hour_trips"))


TRIP_KPIS_SQL = """
WITH h AS (SELECT CAST(hour(pickup_ts) AS INTEGER) AS hour, COUNT(*) AS n FROM trips GROUP BY 1),
b AS (SELECT hour, n FROM h ORDER BY n DESC, hour LIMIT 1)
SELECT (SELECT COUNT(*) FROM trips) AS trips, (SELECT SUM(total) FROM trips) AS revenue,
       (SELECT AVG(total) FROM trips) AS avg_total, b.hour AS busiest_hour, b.n AS busiest_hour_trips FROM b
"""


def trip_monthly_etl(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store trips partitioned by pickup date, read them back, report monthly takings,
    mean duration and trip count from the stored copy.

    Rows are range-partitioned on pickup time before writing, so each task writes a few
    consecutive dates and no single task receives a whole busy date.
    """
    use_utc(spark)
    path = output or work_path(spark, "trips-by-date")
    trips = _trips(spark, data_dir).withColumn("pickup_date", F.to_date("pickup_ts"))
    (trips.repartitionByRange("pickup_ts").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", 1_000_000).partitionBy("pickup_date").parquet(path))
    back = spark.read.parquet(path)
    return (back.groupBy(F.year("pickup_ts").alias("year"), F.month("pickup_ts").alias("month"))
            .agg(F.count("*").alias("trips"), F.sum("total").alias("total_amount"),
                 F.avg(duration_min()).alias("avg_duration_min")))


TRIP_MONTHLY_ETL_SQL = """
SELECT CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month, COUNT(*) AS trips,
       SUM(total) AS total_amount, AVG((epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 60000000.0) AS avg_duration_min
FROM trips GROUP BY 1, 2
"""


def trip_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and total divided by their sample standard deviation, and min-max scaled to [0, 1]."""
    t = _trips(spark, data_dir)
    stats = t.agg(*[f(c).alias(f"{n}_{c}") for c in ("distance", "total")
                    for n, f in (("sd", F.stddev_samp), ("lo", F.min), ("hi", F.max))]).first()
    std_cols, unit_cols = [], []
    for c in ("distance", "total"):
        sd, lo, hi = stats[f"sd_{c}"], stats[f"lo_{c}"], stats[f"hi_{c}"]
        x = F.col(c)
        std = F.try_divide(x, F.lit(sd)) if sd is not None else F.lit(None)
        std_cols.append(std.cast("double").alias(f"{c}_std"))
        unit = F.lit(0.5) if hi == lo else (x - F.lit(lo)) / F.lit(hi - lo)
        unit_cols.append(unit.cast("double").alias(f"{c}_unit"))
    cols = [F.col("trip_id"), *std_cols, *unit_cols]
    return t.select(*cols)


TRIP_FEATURE_SCALING_SQL = """
WITH s AS (SELECT STDDEV_SAMP(distance) sd_d, MIN(distance) lo_d, MAX(distance) hi_d,
                  STDDEV_SAMP(total) sd_t, MIN(total) lo_t, MAX(total) hi_t FROM trips)
SELECT trip_id, distance / sd_d AS distance_std, total / sd_t AS total_std,
       CASE WHEN hi_d = lo_d THEN 0.5 ELSE (distance - lo_d) / (hi_d - lo_d) END AS distance_unit,
       CASE WHEN hi_t = lo_t THEN 0.5 ELSE (total - lo_t) / (hi_t - lo_t) END AS total_unit
FROM trips, s
"""


# --------------------------------------------------------------------------------------
# Routes
# --------------------------------------------------------------------------------------

def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "routes")


def is_international(origin: str = "origin", destination: str = "destination") -> Column:
    """Cross-border route: the first two characters of the airport codes differ."""
    return F.substring(origin, 1, 2) != F.substring(destination, 1, 2)


def split_to_rows_frames(df: DataFrame, column: str, keep: list[str], separator: str = " ",
                         out: str = "piece") -> DataFrame:
    """One row per piece of ``column`` split on a literal separator, with its position from 0.

    Trailing empty pieces are dropped and inner ones kept; a null value gives no rows.
    """
    import re
    sep = re.escape(separator)
    stripped = F.regexp_replace(F.col(column), f"({sep})+$", "")
    pieces = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, sep, -1))
    return df.select(*keep, F.posexplode(pieces).alias("pos", out)).withColumn("pos", F.col("pos").cast("int"))


def split_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per aircraft code in each route's space-separated equipment list."""
    return split_to_rows_frames(_routes(spark, data_dir), "equipment", ["carrier", "origin", "destination"],
                                " ", "equipment_code")


SPLIT_TO_ROWS_SQL = """
WITH r AS (SELECT carrier, origin, destination, string_split(rtrim(equipment, ' '), ' ') AS parts
           FROM routes WHERE equipment IS NOT NULL AND rtrim(equipment, ' ') <> '')
SELECT carrier, origin, destination, CAST(unnest(range(len(parts))) AS INTEGER) AS pos, unnest(parts) AS equipment_code FROM r
"""


def route_mix(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Routes and cross-border routes per stop class and carrier; top ``k`` carriers per class by dense rank."""
    r = _routes(spark, data_dir)
    stop_class = (F.when(F.col("stops") == 0, "direct").when(F.col("stops") == 1, "one_stop")
                  .when(F.col("stops") > 1, "multi_stop"))
    counts = (r.groupBy(stop_class.alias("stop_class"), "carrier")
              .agg(F.count("*").alias("routes"), F.count_if(is_international()).alias("international")))
    w = Window.partitionBy("stop_class").orderBy(F.desc("routes"))
    return counts.withColumn("rank", F.dense_rank().over(w).cast("int")).where(F.col("rank") <= k)


ROUTE_MIX_SQL = """
WITH c AS (SELECT CASE WHEN stops = 0 THEN 'direct' WHEN stops = 1 THEN 'one_stop' WHEN stops > 1 THEN 'multi_stop' END AS stop_class,
                  carrier, COUNT(*) AS routes,
                  COUNT(*) FILTER (WHERE substr(origin, 1, 2) <> substr(destination, 1, 2)) AS international
           FROM routes GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY stop_class ORDER BY routes DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""


def origin_connectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin airport: distinct destinations and the number of cross-border route rows."""
    r = _routes(spark, data_dir)
    return r.groupBy("origin").agg(F.count_distinct("destination").alias("destinations"),
                                   F.count_if(is_international()).alias("international"))


ORIGIN_CONNECTIVITY_SQL = """
SELECT origin, COUNT(DISTINCT destination) AS destinations,
       COUNT(*) FILTER (WHERE substr(origin, 1, 2) <> substr(destination, 1, 2)) AS international
FROM routes GROUP BY origin
"""
