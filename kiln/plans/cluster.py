"""Reports for those who run the cluster: what preceded host failures, one list of alerts, and when folders fill up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans.operations import sustained_breaches
from kiln.session import use_utc
from kiln.sources.tables import read_table

MEASURES = ("cpu", "memory", "network")


def failure_precursors(samples: DataFrame) -> DataFrame:
    """Mean load in the hour up to each failure beside the host's mean load outside all such hours.

    ``samples`` has one row per ``host`` and ``ts``, with ``failed`` = 1 at a failure.  A failure is listed under its clock hour and the
    one before, which hold all samples of its hour.  Each sample looks up the failures of its own clock hour, so no host's samples meet
    each other, and a sample counts for every failure within the hour after it.
    """
    clock_hour = F.floor(F.unix_seconds("ts") / 3600)
    failures = (samples.where("failed = 1").select("host", F.col("ts").alias("failed_at"), clock_hour.alias("hour"))
                .withColumn("hour", F.explode(F.array(F.col("hour"), F.col("hour") - 1)))
                .groupBy("host", "hour").agg(F.collect_list("failed_at").alias("near")))
    ahead = F.filter("near", lambda f: (f >= F.col("ts")) & (f < F.col("ts") + F.expr("INTERVAL 1 HOUR")))
    groups = (samples.withColumn("hour", clock_hour).join(failures, ["host", "hour"], "left")
              .select("host", *MEASURES, F.explode_outer(ahead).alias("failed_at"))
              .groupBy("host", "failed_at").agg(F.count("*").alias("samples"), *(F.avg(m).alias(f"avg_{m}") for m in MEASURES)))
    normal = groups.where("failed_at IS NULL").select("host", *(F.col(f"avg_{m}").alias(f"normal_{m}") for m in MEASURES))
    return groups.where("failed_at IS NOT NULL").join(normal, "host", "left")


def host_failure_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processor, memory and network load before every host failure, against the host's normal load."""
    samples = read_table(spark, data_dir, "host_metrics").select("host", "ts", "failed", *MEASURES).dropDuplicates(["host", "ts"])
    return failure_precursors(samples)


HOST_FAILURE_PRECURSORS_SQL = """
WITH s AS (SELECT DISTINCT ON (host, ts) host, ts, failed, cpu, memory, network FROM host_metrics),
f AS (SELECT host, ts AS failed_at FROM s WHERE failed = 1),
b AS (SELECT f.host, failed_at, COUNT(*) AS samples, AVG(cpu) AS avg_cpu, AVG(memory) AS avg_memory, AVG(network) AS avg_network
      FROM f JOIN s ON s.host = f.host AND ts > failed_at - INTERVAL 1 HOUR AND ts <= failed_at GROUP BY 1, 2),
n AS (SELECT host, AVG(cpu) AS normal_cpu, AVG(memory) AS normal_memory, AVG(network) AS normal_network FROM s
      WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.host = s.host AND ts > failed_at - INTERVAL 1 HOUR AND ts <= failed_at) GROUP BY host)
SELECT b.*, normal_cpu, normal_memory, normal_network FROM b LEFT JOIN n USING (host)
"""


def cluster_alerts(spark: SparkSession, data_dir: str, cpu_limit: float = 80.0, free_memory: float = 10.0, job_minutes: int = 60,
                   failed_jobs: int = 10) -> DataFrame:
    """One row per alert: hosts busy for long, clock hours short of memory, overlong jobs and days with many failed jobs."""
    busy = sustained_breaches(spark, data_dir, limit=cpu_limit).select(
        F.lit("cpu").alias("alert"), F.col("host").alias("subject"), F.col("start_ts").alias("started_at"),
        F.col("minutes").cast("double").alias("value"))
    free = F.lit(100) - F.col("memory")  # copies of a sample don't change the lowest value
    memory = (read_table(spark, data_dir, "host_metrics").where(free < free_memory)
              .groupBy(F.col("host").alias("subject"), F.date_trunc("hour", "ts").alias("started_at")).agg(F.min(free).alias("value"))
              .select(F.lit("memory").alias("alert"), "subject", "started_at", "value"))
    jobs = read_table(spark, data_dir, "job_runs")
    minutes = (F.col("finish_ms") - F.col("start_ms")) / 60_000
    long_jobs = jobs.where(minutes > job_minutes).select(
        F.lit("long_job").alias("alert"), F.col("app_id").alias("subject"), F.timestamp_millis("start_ms").alias("started_at"),
        minutes.alias("value"))
    day = F.date_trunc("day", F.timestamp_millis("start_ms"))
    failing_days = (jobs.where("state = 'FAILED'").groupBy(day.alias("started_at")).agg(F.count("*").cast("double").alias("value"))
                    .where(F.col("value") > failed_jobs)
                    .select(F.lit("failed_jobs").alias("alert"), F.lit("cluster").alias("subject"), "started_at", "value"))
    return busy.unionByName(memory).unionByName(long_jobs).unionByName(failing_days)


def _cluster_alerts_sql() -> str:
    from kiln.plans.operations import SUSTAINED_BREACHES_SQL
    return f"""
SELECT 'cpu' AS alert, host AS subject, start_ts AS started_at, CAST(minutes AS DOUBLE) AS value FROM ({SUSTAINED_BREACHES_SQL})
UNION ALL SELECT 'memory', host, date_trunc('hour', ts), MIN(100 - memory) FROM host_metrics WHERE 100 - memory < 10 GROUP BY 2, 3
UNION ALL SELECT 'long_job', app_id, to_timestamp(start_ms / 1000.0), (finish_ms - start_ms) / 60000.0 FROM job_runs
          WHERE finish_ms - start_ms > 3600000
UNION ALL SELECT 'failed_jobs', 'cluster', date_trunc('day', to_timestamp(start_ms / 1000.0)), COUNT(*) FROM job_runs
          WHERE state = 'FAILED' GROUP BY 3 HAVING COUNT(*) > 10
"""


CLUSTER_ALERTS_SQL = _cluster_alerts_sql()


def storage_growth(files: DataFrame, quotas: DataFrame, first_day: str, as_of: str) -> DataFrame:
    """Space used below each folder with a quota, its growth per day and the days until the quota is reached.

    Growth is the slope of the least-squares line through the folder's size at the end of each day from ``first_day`` to the day
    before ``as_of``.  A file adds its bytes to every day from day k on, of n days, which raises the slope by
    bytes * k * (n - k) / 2 over the days' squared deviation, n * (n * n - 1) / 12.  So the files are summed once and no daily
    sizes are laid out.  Files of the first day or older (k = 0) raise all days alike.
    """
    begin, end = dt.date.fromisoformat(first_day), dt.date.fromisoformat(as_of)
    n = (end - begin).days
    if n < 2:
        raise ValueError("a line needs two days")
    parts = F.split("path", "/")
    day = F.greatest(F.datediff(F.to_date("modified_at"), F.lit(begin)), F.lit(0))
    in_folder = (files.where(F.col("modified_at") < F.lit(end).cast("timestamp"))
                 .select("bytes", day.alias("k"), parts.alias("parts"))
                 .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("parts") - 1))).where("depth > 0")
                 .withColumn("directory", F.array_join(F.slice("parts", F.lit(1), F.col("depth")), "/")))
    limits = quotas.where("space_quota IS NOT NULL").select("directory", "space_quota")
    raised = F.col("bytes").cast("decimal(20,0)") * F.col("k") * (F.lit(n) - F.col("k"))
    used = (in_folder.join(limits, "directory", "left_semi").groupBy("directory")
            .agg(F.sum("bytes").alias("used"), F.sum(raised).cast("double").alias("raised")))
    slope = F.coalesce("raised", F.lit(0.0)) / (n * (n * n - 1) / 6)
    left = (F.when(F.col("used_bytes") >= F.col("space_quota"), 0.0)
            .when(F.col("bytes_per_day") > 0, (F.col("space_quota") - F.col("used_bytes")) / F.col("bytes_per_day")))
    return (limits.join(used, "directory", "left")
            .select("directory", "space_quota", F.coalesce("used", F.lit(0)).cast("bigint").alias("used_bytes"), slope.alias("bytes_per_day"))
            .withColumn("days_left", left))


def storage_forecast(spark: SparkSession, data_dir: str, first_day: str = "2024-01-01", as_of: str = "2024-04-01") -> DataFrame:
    """How fast each folder with a quota fills up and how many days remain until it is full."""
    use_utc(spark)
    return storage_growth(read_table(spark, data_dir, "stored_files"), read_table(spark, data_dir, "directory_quotas"), first_day, as_of)


STORAGE_FORECAST_SQL = """
WITH q AS (SELECT directory, space_quota FROM directory_quotas WHERE space_quota IS NOT NULL),
f AS (SELECT q.directory, bytes, modified_at FROM stored_files JOIN q ON starts_with(path, q.directory || '/')
      WHERE modified_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
d AS (SELECT directory, n, COALESCE(SUM(bytes) FILTER (WHERE modified_at < TIMESTAMPTZ '2024-01-02 00:00:00+00' + to_days(CAST(n AS INTEGER))), 0) AS total
      FROM q LEFT JOIN f USING (directory), range(91) r(n) GROUP BY 1, 2),
s AS (SELECT directory, regr_slope(total, n) AS slope, MAX(total) AS used FROM d GROUP BY directory)
SELECT directory, space_quota, CAST(used AS BIGINT) AS used_bytes, slope AS bytes_per_day,
       CASE WHEN used >= space_quota THEN 0 WHEN slope > 0 THEN (space_quota - used) / slope END AS days_left
FROM q JOIN s USING (directory)
"""
