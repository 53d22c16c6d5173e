"""Operational analytics: shop-floor sensors, cluster host metrics, cluster jobs and storage.

Per-sensor and per-host sequences use the time-slice helpers of ``kiln.operators.windows``,
so a single very busy sensor or host is spread over many tasks.  Statistics that scale a
whole table (means, deviations) are fetched once as a fixed-size row and applied as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.windows import sliced_lag, sliced_row_number, sliced_running_sum
from kiln.sources.tables import read_table

UTC = dt.timezone.utc


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor readings with resent copies (identical rows) removed."""
    return read_table(spark, data_dir, "sensor_readings").distinct()


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host metric samples, one per (host, ts): rows equal in those are copies."""
    return read_table(spark, data_dir, "host_metrics").dropDuplicates(["host", "ts"])


def _ts(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    text = value.replace("Z", "+00:00")
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _lit_ts(value: str | dt.datetime):
    return F.lit(_ts(value).isoformat()).cast("timestamp")


# --------------------------------------------------------------------------------------
# Sensors
# --------------------------------------------------------------------------------------

def centered_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean temperature per sensor, smoothed over the previous, current and next hour rows."""
    r = _readings(spark, data_dir)
    hourly = (r.groupBy("sensor_id", F.date_trunc("hour", "ts").alias("hour"))
              .agg(F.avg("temperature").alias("avg_temperature"))
              .where(F.col("avg_temperature").isNotNull()))
    w = Window.partitionBy("sensor_id").orderBy("hour").rowsBetween(-1, 1)
    return hourly.withColumn("centered_avg", F.avg("avg_temperature").over(w))


CENTERED_AVERAGE_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
h AS (SELECT sensor_id, date_trunc('hour', ts) AS hour, AVG(temperature) AS avg_temperature FROM r
      GROUP BY 1, 2 HAVING AVG(temperature) IS NOT NULL)
SELECT sensor_id, hour, avg_temperature,
       AVG(avg_temperature) OVER (PARTITION BY sensor_id ORDER BY hour ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS centered_avg
FROM h
"""


def temperature_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Readings more than ``k`` sample standard deviations from the mean temperature, with z."""
    r = _readings(spark, data_dir)
    stats = r.agg(F.avg("temperature").alias("m"), F.stddev_samp("temperature").alias("s")).first()
    if stats["s"] is None or stats["s"] == 0:
        return r.where(F.lit(False)).select("sensor_id", "ts", "arrived_at", "temperature",
                                            F.lit(None).cast("double").alias("z"))
    m, s = float(stats["m"]), float(stats["s"])
    return (r.where(F.abs(F.col("temperature") - F.lit(m)) > F.lit(k * s))
            .select("sensor_id", "ts", "arrived_at", "temperature",
                    ((F.col("temperature") - F.lit(m)) / F.lit(s)).alias("z")))


TEMPERATURE_OUTLIERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
s AS (SELECT AVG(temperature) AS m, STDDEV_SAMP(temperature) AS sd FROM r)
SELECT sensor_id, ts, arrived_at, temperature, (temperature - m) / sd AS z
FROM r, s WHERE abs(temperature - m) > 3 * sd
"""


def temperature_report(spark: SparkSession, data_dir: str, hot: float = 30.0) -> DataFrame:
    """Per site: valid readings (-50 to 60 inclusive), their mean, a cold/mild/hot band, and an
    alert flag on every row when any site is hot."""
    r = _readings(spark, data_dir).where(F.col("temperature").between(-50, 60))
    sites = r.groupBy("site").agg(F.count("*").alias("readings"), F.avg("temperature").alias("avg_temperature"))
    t = F.col("avg_temperature")
    banded = sites.withColumn("band", F.when(t < 10, "cold").when(t > hot, "hot").otherwise("mild"))
    # One row per site: the flag is a window over that small table, not a second pass.
    return banded.withColumn("alert", F.bool_or(F.col("band") == "hot").over(Window.partitionBy()))


TEMPERATURE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
s AS (SELECT site, COUNT(*) AS readings, AVG(temperature) AS avg_temperature FROM r
      WHERE temperature BETWEEN -50 AND 60 GROUP BY site),
b AS (SELECT *, CASE WHEN avg_temperature < 10 THEN 'cold' WHEN avg_temperature > 30 THEN 'hot' ELSE 'mild' END AS band FROM s)
SELECT *, (SELECT COALESCE(bool_or(band = 'hot'), false) FROM b) AS alert FROM b
"""


def secondary_sort(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Every reading numbered within its sensor by time (then arrival, temperature, humidity,
    nulls first), with each sensor's rows co-located and sorted inside their partition."""
    r = read_table(spark, data_dir, "sensor_readings")
    numbered = sliced_row_number(
        r, "sensor_id", "ts",
        [F.col("arrived_at").asc_nulls_first(), F.col("temperature").asc_nulls_first(),
         F.col("humidity").asc_nulls_first()], "seq")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (numbered.repartition(n, "sensor_id").sortWithinPartitions("sensor_id", "seq")
            .select("sensor_id", "seq", "ts", "arrived_at", "temperature", "humidity"))


SECONDARY_SORT_SQL = """
SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, arrived_at NULLS FIRST,
           temperature NULLS FIRST, humidity NULLS FIRST) AS seq, ts, arrived_at, temperature, humidity
FROM sensor_readings
"""


def sensor_window_stats_frames(readings: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Count, mean and maximum of non-null temperatures per sensor and tumbling window."""
    return (readings.groupBy("sensor_id", F.window("ts", size).alias("w"))
            .agg(F.count("temperature").alias("readings"), F.avg("temperature").alias("avg_temperature"),
                 F.max("temperature").alias("max_temperature"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "avg_temperature", "max_temperature"))


def sensor_window_stats_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor five-minute temperature statistics over the stored readings (the batch form of the stream job)."""
    return sensor_window_stats_frames(_readings(spark, data_dir))


SENSOR_WINDOW_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT sensor_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end,
       COUNT(temperature) AS readings, AVG(temperature) AS avg_temperature, MAX(temperature) AS max_temperature
FROM r GROUP BY 1, 2
"""

SENSOR_RUNNING_MAX_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT sensor_id, MAX(temperature) AS max_temperature, COUNT(*) AS readings, MAX(ts) AS last_ts FROM r GROUP BY sensor_id
"""


# --------------------------------------------------------------------------------------
# Host metrics
# --------------------------------------------------------------------------------------

def counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample steps of the cumulative network byte counter; a reset (drop) counts 0."""
    s = _samples(spark, data_dir).select("host", "ts", "net_bytes_total")
    lagged = sliced_lag(s, "host", "ts", [], ["net_bytes_total"], unit="day")
    step = F.col("net_bytes_total") - F.col("prev_net_bytes_total")
    return lagged.select("host", "ts", "net_bytes_total",
                         F.when(step < 0, F.lit(0)).otherwise(step).cast("bigint").alias("delta"))


COUNTER_DELTAS_SQL = """
WITH s AS (SELECT DISTINCT ON (host, ts) host, ts, net_bytes_total FROM host_metrics),
d AS (SELECT *, net_bytes_total - lag(net_bytes_total) OVER (PARTITION BY host ORDER BY ts) AS step FROM s)
SELECT host, ts, net_bytes_total, CASE WHEN step < 0 THEN 0 ELSE step END AS delta FROM d
"""


def downsample_metrics(spark: SparkSession, data_dir: str, as_of: str = "2024-04-01T00:00:00Z") -> DataFrame:
    """Metrics at falling resolution by age: raw up to a day old, hourly to 30 days, daily to a year."""
    s = _samples(spark, data_dir)
    now = _lit_ts(as_of)
    age = now - F.col("ts")
    day, month, year = F.expr("INTERVAL 1 DAY"), F.expr("INTERVAL 30 DAYS"), F.expr("INTERVAL 365 DAYS")
    tier = (F.when(age <= day, "raw").when(age <= month, "hour").when(age <= year, "day"))
    bucket = (F.when(F.col("tier") == "raw", F.col("ts"))
              .when(F.col("tier") == "hour", F.date_trunc("hour", "ts"))
              .otherwise(F.date_trunc("day", "ts")))
    tiered = s.withColumn("tier", tier).where(F.col("tier").isNotNull()).withColumn("bucket_start", bucket)
    return (tiered.groupBy("host", "tier", "bucket_start")
            .agg(F.count("*").alias("samples"), F.avg("cpu").alias("cpu"), F.avg("memory").alias("memory")))


DOWNSAMPLE_METRICS_SQL = """
WITH s AS (SELECT DISTINCT ON (host, ts) * FROM host_metrics),
t AS (SELECT *, CASE WHEN TIMESTAMPTZ '{as_of}' - ts <= INTERVAL 1 DAY THEN 'raw'
                     WHEN TIMESTAMPTZ '{as_of}' - ts <= INTERVAL 30 DAY THEN 'hour'
                     WHEN TIMESTAMPTZ '{as_of}' - ts <= INTERVAL 365 DAY THEN 'day' END AS tier FROM s)
SELECT host, tier, CASE tier WHEN 'raw' THEN ts WHEN 'hour' THEN date_trunc('hour', ts) ELSE date_trunc('day', ts) END AS bucket_start,
       COUNT(*) AS samples, AVG(cpu) AS cpu, AVG(memory) AS memory
FROM t WHERE tier IS NOT NULL GROUP BY 1, 2, 3
""".replace("{as_of}", "2024-04-01 00:00:00+00")


def sustained_breaches(spark: SparkSession, data_dir: str, limit: float = 80.0, minutes: int = 15,
                       step_minutes: int = 5) -> DataFrame:
    """Runs of consecutive samples (each ``step_minutes`` after the previous) with cpu above
    ``limit`` lasting more than ``minutes``; a null, a lower value or a gap ends a run."""
    s = _samples(spark, data_dir).select("host", "ts", "cpu").withColumn("hot", F.coalesce(F.col("cpu") > limit, F.lit(False)))
    lagged = sliced_lag(s, "host", "ts", [], ["ts", "hot"], unit="day")
    step = F.expr(f"INTERVAL {step_minutes} MINUTES")
    continues = F.col("prev_hot") & (F.col("prev_ts") + step == F.col("ts"))
    starts = lagged.withColumn("start", (F.col("hot") & ~F.coalesce(continues, F.lit(False))).cast("int"))
    numbered = sliced_running_sum(starts, "host", "ts", "start", "run", unit="day")
    runs = (numbered.where("hot").groupBy("host", "run")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("samples"),
                 F.max("cpu").alias("max_cpu")))
    length = ((F.unix_seconds("end_ts") - F.unix_seconds("start_ts")) / 60 + step_minutes).cast("bigint")
    return (runs.withColumn("minutes", length).where(F.col("minutes") > minutes)
            .select("host", "start_ts", "end_ts", "samples", "max_cpu", "minutes"))


SUSTAINED_BREACHES_SQL = """
WITH s AS (SELECT DISTINCT ON (host, ts) host, ts, cpu, COALESCE(cpu > 80, false) AS hot FROM host_metrics),
l AS (SELECT *, lag(ts) OVER w AS pts, lag(hot) OVER w AS phot FROM s WINDOW w AS (PARTITION BY host ORDER BY ts)),
st AS (SELECT *, CASE WHEN hot AND NOT COALESCE(phot AND pts + INTERVAL 5 MINUTE = ts, false) THEN 1 ELSE 0 END AS start FROM l),
n AS (SELECT *, SUM(start) OVER (PARTITION BY host ORDER BY ts) AS run FROM st),
r AS (SELECT host, run, MIN(ts) AS start_ts, MAX(ts) AS end_ts, COUNT(*) AS samples, MAX(cpu) AS max_cpu
      FROM n WHERE hot GROUP BY host, run)
SELECT host, start_ts, end_ts, samples, max_cpu,
       CAST((epoch(end_ts) - epoch(start_ts)) / 60 + 5 AS BIGINT) AS minutes
FROM r WHERE (epoch(end_ts) - epoch(start_ts)) / 60 + 5 > 15
"""


def metric_trend(spark: SparkSession, data_dir: str, origin: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Monthly mean cpu per host with month-on-month change, and the host's least-squares
    slope (per day) and intercept of cpu over time."""
    s = _samples(spark, data_dir).where(F.col("cpu").isNotNull())
    days = (F.unix_micros("ts") - F.unix_micros(_lit_ts(origin))) / F.lit(86_400_000_000.0)
    monthly = s.groupBy("host", F.date_format("ts", "yyyy-MM").alias("month")).agg(F.avg("cpu").alias("avg_cpu"))
    w = Window.partitionBy("host").orderBy("month")
    monthly = monthly.withColumn("change", F.col("avg_cpu") - F.lag("avg_cpu").over(w))
    x = days
    fit = s.groupBy("host").agg(
        F.regr_slope("cpu", x).alias("slope_per_day"), F.regr_intercept("cpu", x).alias("intercept"),
        F.count_distinct("ts").alias("times"))
    fit = fit.select("host",
                     F.when(F.col("times") >= 2, F.col("slope_per_day")).alias("slope_per_day"),
                     F.when(F.col("times") >= 2, F.col("intercept")).alias("intercept"))
    return monthly.join(fit, on="host").select("host", "month", "avg_cpu", "change", "slope_per_day", "intercept")


METRIC_TREND_SQL = """
WITH s AS (SELECT DISTINCT ON (host, ts) * FROM host_metrics),
v AS (SELECT host, ts, cpu, (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00')) / 86400000000.0 AS x FROM s WHERE cpu IS NOT NULL),
m AS (SELECT host, strftime(ts, '%Y-%m') AS month, AVG(cpu) AS avg_cpu FROM v GROUP BY 1, 2),
f AS (SELECT host, CASE WHEN COUNT(DISTINCT ts) >= 2 THEN regr_slope(cpu, x) END AS slope_per_day,
             CASE WHEN COUNT(DISTINCT ts) >= 2 THEN regr_intercept(cpu, x) END AS intercept FROM v GROUP BY host)
SELECT m.host, m.month, m.avg_cpu, m.avg_cpu - lag(m.avg_cpu) OVER (PARTITION BY m.host ORDER BY m.month) AS change,
       f.slope_per_day, f.intercept
FROM m JOIN f USING (host)
"""


# --------------------------------------------------------------------------------------
# Cluster jobs
# --------------------------------------------------------------------------------------

def _recent_jobs(spark: SparkSession, data_dir: str, as_of: str, days: int) -> DataFrame:
    end = _ts(as_of)
    start = end - dt.timedelta(days=days)
    lo, hi = int(start.timestamp() * 1000), int(end.timestamp() * 1000)
    jobs = read_table(spark, data_dir, "job_runs").where((F.col("start_ms") >= lo) & (F.col("start_ms") < hi))
    valid = F.col("finish_ms").isNotNull() & (F.col("finish_ms") >= F.col("start_ms"))
    return jobs.withColumn("duration_s", F.when(valid, (F.col("finish_ms") - F.col("start_ms")) / 1000.0))


def job_summary(spark: SparkSession, data_dir: str, as_of: str = "2024-04-01T00:00:00Z", days: int = 7) -> DataFrame:
    """Jobs started in the ``days`` before ``as_of``: total, succeeded, failed, mean duration (s)."""
    jobs = _recent_jobs(spark, data_dir, as_of, days)
    return jobs.agg(F.count("*").alias("total"), F.count_if(F.col("state") == "FINISHED").alias("succeeded"),
                    F.count_if(F.col("state") == "FAILED").alias("failed"), F.avg("duration_s").alias("avg_duration_s"))


_JOB_WINDOW = ("start_ms >= epoch_ms(TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 7 DAY) "
               "AND start_ms < epoch_ms(TIMESTAMPTZ '2024-04-01 00:00:00+00')")

JOB_SUMMARY_SQL = f"""
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE state = 'FINISHED') AS succeeded,
       COUNT(*) FILTER (WHERE state = 'FAILED') AS failed,
       AVG(CASE WHEN finish_ms IS NOT NULL AND finish_ms >= start_ms THEN (finish_ms - start_ms) / 1000.0 END) AS avg_duration_s
FROM job_runs WHERE {_JOB_WINDOW}
"""


def longest_jobs(spark: SparkSession, data_dir: str, as_of: str = "2024-04-01T00:00:00Z", days: int = 7,
                 k: int = 5) -> DataFrame:
    """The ``k`` longest jobs (valid durations only) started in the ``days`` before ``as_of``."""
    jobs = _recent_jobs(spark, data_dir, as_of, days).where(F.col("duration_s").isNotNull())
    return (jobs.orderBy(F.desc("duration_s"), "app_id").limit(k)
            .select("app_id", "user_name", "name", "state", "duration_s"))


LONGEST_JOBS_SQL = f"""
SELECT app_id, user_name, name, state, (finish_ms - start_ms) / 1000.0 AS duration_s FROM job_runs
WHERE {_JOB_WINDOW} AND finish_ms IS NOT NULL AND finish_ms >= start_ms
ORDER BY duration_s DESC, app_id LIMIT 5
"""


def job_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per user and UTC day with ended and succeeded counts and the success rate."""
    jobs = read_table(spark, data_dir, "job_runs")
    day = F.to_date(F.timestamp_millis("start_ms"))
    per = jobs.groupBy("user_name", day.alias("day")).agg(
        F.count("*").alias("jobs"),
        F.count_if(F.col("state").isin("FINISHED", "FAILED", "KILLED")).alias("ended"),
        F.count_if(F.col("state") == "FINISHED").alias("succeeded"))
    return per.withColumn("success_rate", F.try_divide(F.col("succeeded").cast("double"), F.col("ended")))


JOB_TRENDS_SQL = """
SELECT user_name, CAST(epoch_ms(start_ms) AS DATE) AS day, COUNT(*) AS jobs,
       COUNT(*) FILTER (WHERE state IN ('FINISHED', 'FAILED', 'KILLED')) AS ended,
       COUNT(*) FILTER (WHERE state = 'FINISHED') AS succeeded,
       CAST(COUNT(*) FILTER (WHERE state = 'FINISHED') AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE state IN ('FINISHED', 'FAILED', 'KILLED')), 0) AS success_rate
FROM job_runs GROUP BY 1, 2
"""


# --------------------------------------------------------------------------------------
# Storage usage
# --------------------------------------------------------------------------------------

def storage_usage_frames(files: DataFrame, quotas: DataFrame | None = None, default_quota: int | None = None,
                         alert_share: float = 0.8, with_folders_above: bool = False) -> DataFrame:
    """Bytes and file counts per directory from a listing (``path``, ``bytes``), with the
    directory's quota (from ``quotas(directory, quota_bytes)`` or ``default_quota``) and a flag
    when use exceeds ``alert_share`` of it.  ``with_folders_above`` counts a file in every folder
    above it, as quotas do, instead of only in its own."""
    directory = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    if with_folders_above:
        parts = F.split("path", "/")  # the first is empty, the last is the file's name
        depth = F.explode(F.sequence(F.lit(2), F.size(parts) - 1))
        files = files.where(F.size(parts) > 2).select("bytes", parts.alias("parts"), depth.alias("depth"))
        directory = F.array_join(F.slice("parts", 1, F.col("depth")), "/")
    per_dir = files.groupBy(directory.alias("directory")).agg(
        F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
    if quotas is not None:
        per_dir = per_dir.join(quotas, on="directory", how="left")
        if default_quota is not None:
            per_dir = per_dir.withColumn("quota_bytes", F.coalesce("quota_bytes", F.lit(default_quota)))
    else:
        per_dir = per_dir.withColumn("quota_bytes", F.lit(default_quota).cast("bigint"))
    return per_dir.withColumn("used_share", F.try_divide(F.col("bytes").cast("double"), F.col("quota_bytes"))) \
        .withColumn("over_limit", F.coalesce(F.col("used_share") > alert_share, F.lit(False)))


STORAGE_USAGE_SQL = """
WITH p AS (SELECT bytes, string_split(path, '/') AS parts FROM stored_files),
d AS (SELECT array_to_string(parts[1:n], '/') AS directory, bytes FROM (SELECT *, unnest(range(2, len(parts))) AS n FROM p)),
u AS (SELECT directory, COUNT(*) AS files, CAST(SUM(bytes) AS BIGINT) AS bytes FROM d GROUP BY directory)
SELECT u.*, q.space_quota AS quota_bytes, CAST(u.bytes AS DOUBLE) / NULLIF(q.space_quota, 0) AS used_share,
       COALESCE(CAST(u.bytes AS DOUBLE) / NULLIF(q.space_quota, 0) > 0.8, false) AS over_limit
FROM u LEFT JOIN directory_quotas q USING (directory)
"""


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space used below each folder of the file store, flagging folders above 80% of their quota."""
    quotas = read_table(spark, data_dir, "directory_quotas").select("directory", F.col("space_quota").alias("quota_bytes"))
    return storage_usage_frames(read_table(spark, data_dir, "stored_files"), quotas, with_folders_above=True)


# --------------------------------------------------------------------------------------
# Faulty sensors and seasonal load
# --------------------------------------------------------------------------------------

SENSOR_FAULT_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
d AS (SELECT sensor_id, CAST(ts AS DATE) AS day, COUNT(*) AS readings, COUNT(*) FILTER (WHERE temperature IS NULL) AS null_faults,
             COUNT(*) FILTER (WHERE temperature = 999.9) AS high_faults, COUNT(*) FILTER (WHERE temperature = -273.15) AS low_faults
      FROM r GROUP BY 1, 2),
f AS (SELECT *, (null_faults + high_faults + low_faults) / readings AS faulty_share,
             day - CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY day) AS INT) AS run
      FROM d WHERE null_faults + high_faults + low_faults > 0)
SELECT sensor_id, day, readings, null_faults, high_faults, low_faults, faulty_share,
       CAST(row_number() OVER (PARTITION BY sensor_id, run ORDER BY day) AS INT) AS days_in_row,
       row_number() OVER (PARTITION BY sensor_id, run ORDER BY day) >= 3 AS stays_faulty
FROM f
"""


def sensor_fault_report(spark: SparkSession, data_dir: str, lasting_days: int = 3) -> DataFrame:
    """Per sensor and day with a faulty temperature (none, or one of the two error values): how many there were, and
    for how many days in a row the sensor has had some.  From ``lasting_days`` on it counts as staying faulty."""
    r = read_table(spark, data_dir, "sensor_readings").distinct()
    t = F.col("temperature")
    daily = r.groupBy("sensor_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("readings"), F.count_if(t.isNull()).alias("null_faults"),
        F.count_if(t == 999.9).alias("high_faults"), F.count_if(t == -273.15).alias("low_faults"))
    faults = F.col("null_faults") + F.col("high_faults") + F.col("low_faults")
    # Days in a row keep the same distance to their number among the sensor's faulty days.
    number = F.row_number().over(Window.partitionBy("sensor_id").orderBy("day"))
    faulty = (daily.where(faults > 0).withColumn("faulty_share", faults / F.col("readings"))
              .withColumn("run", F.date_sub("day", number)))
    in_row = F.row_number().over(Window.partitionBy("sensor_id", "run").orderBy("day"))
    return faulty.withColumn("days_in_row", in_row).select(
        "sensor_id", "day", "readings", "null_faults", "high_faults", "low_faults", "faulty_share", "days_in_row",
        (F.col("days_in_row") >= lasting_days).alias("stays_faulty"))


SEASONAL_USAGE_SQL = """
WITH m AS (SELECT DISTINCT ON (host, ts) * FROM host_metrics)
SELECT CAST(dayofweek(ts) + 1 AS INT) AS day_of_week, CAST(hour(ts) AS INT) AS hour, COUNT(*) AS samples, AVG(cpu) AS avg_cpu,
       AVG(memory) AS avg_memory, AVG(network) AS avg_network, AVG(cpu) / NULLIF((SELECT AVG(cpu) FROM m), 0) AS cpu_index
FROM m GROUP BY 1, 2
"""


def seasonal_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean load of all hosts per weekday (1 = Sunday) and hour, and how it compares with the overall mean load."""
    m = read_table(spark, data_dir, "host_metrics").dropDuplicates(["host", "ts"])
    hourly = m.groupBy(F.dayofweek("ts").alias("day_of_week"), F.hour("ts").alias("hour")).agg(
        F.count("*").alias("samples"), F.avg("cpu").alias("avg_cpu"), F.avg("memory").alias("avg_memory"),
        F.avg("network").alias("avg_network"), F.sum("cpu").alias("total"), F.count("cpu").alias("known"))
    overall = Window.partitionBy()  # of at most 168 rows
    mean = F.sum("total").over(overall) / F.sum("known").over(overall)
    return hourly.withColumn("cpu_index", F.when(mean != 0, F.col("avg_cpu") / mean)).drop("total", "known")
