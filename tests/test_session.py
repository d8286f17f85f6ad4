"""Lake location, salt and size-checked broadcasts."""

from pyspark.sql import functions as F

from ledgerlake import session, settings
from ledgerlake.sources.lake import Lake, path_exists


def test_lake_root_follows_the_checkpoint_dir_and_runs_get_own_folders(spark):
    ckpt = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    assert session.lake_root(spark).startswith(ckpt.rstrip("/"))
    assert session.new_run_folder(spark, "x") != session.new_run_folder(spark, "x")
    spark.conf.set(settings.LAKE_ROOT_CONF, "/some/shared/lake/")
    try:
        assert session.lake_root(spark) == "/some/shared/lake"
    finally:
        spark.conf.unset(settings.LAKE_ROOT_CONF)


def test_salt_defaults_to_development_value(spark):
    assert session.pii_salt(spark) == settings.DEV_SALT
    spark.conf.set(settings.SALT_CONF, "s3cret")  # made up for the test
    try:
        assert session.pii_salt(spark) == "s3cret"
    finally:
        spark.conf.unset(settings.SALT_CONF)


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    assert session.bounded_broadcast(small, max_rows=5).count() == 10
    assert session.broadcast_if_small(small, max_rows=5) is None
    assert session.broadcast_if_small(small, max_rows=50) is not None
    session.release_kept()


def test_materialize_round_trip_and_release(spark):
    lake = Lake.for_run(spark, "roundtrip")
    df = spark.range(7).withColumn("d", F.lit("2025-01-01").cast("date"))
    kept = session.bounded_broadcast(spark.range(3))
    back = lake.materialize(df, "gold", "t", partition_by=("d",))
    assert sorted(r["id"] for r in back.collect()) == list(range(7))
    assert lake.rows_written["gold.t"] == 7
    assert path_exists(spark, lake.path("gold", "t")) and not path_exists(spark, lake.path("gold", "missing"))
    assert kept.count() == 3  # released tables are recomputed when used again


def test_jobs_pin_the_session_to_utc(spark):
    import os

    from ledgerlake.plans import dashboards

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    rows = dashboards.recent_runs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert rows and all(r["finished_at"] >= r["started_at"] for r in rows)
