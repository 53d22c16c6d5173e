"""Session helpers: UTC pinning and fresh work folders under the shared checkpoint folder."""

from kiln.session import shared_dir, use_utc, work_path


def test_work_paths_are_fresh_and_shared(spark):
    base = shared_dir(spark)
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_use_utc_pins_the_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
