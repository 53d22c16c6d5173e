"""Session construction and shared working folders.

Every job assumes UTC: dates, hours and months of event times are taken in UTC, so
``use_utc`` pins the session time zone before a plan is built.

Jobs that write intermediate tables (round trips, snapshots, stream checkpoints) put them
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.  Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Partition overwrites default to dynamic (replace only the
# partitions written); jobs that must replace a whole folder say so on their writer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (de-duplication keys, window counts) lives in RocksDB on local disk
    # rather than on the executor heap, so large state does not cause memory pressure.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "kiln", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; calendar fields of event times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _checkpoint_base(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    return sc.getConf().get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session is local, a
    private temporary folder is created and registered; a cluster session without the
    setting is refused, because executors could not see a machine-local folder.
    """
    base = _checkpoint_base(spark)
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="kiln-")
    spark.sparkContext.setCheckpointDir(base)
    return _checkpoint_base(spark).rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/kiln-work/{job}-{uuid.uuid4().hex[:12]}"

