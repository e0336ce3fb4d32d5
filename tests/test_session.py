"""Session helpers: shared folders, size-checked broadcasts and scale settings."""

from __future__ import annotations

from tillroll import session


def test_shared_dir_comes_from_the_session(spark):
    assert session.shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = session.new_work_dir(spark, "x"), session.new_work_dir(spark, "x")
    assert a != b and a.startswith(session.shared_dir(spark))


def test_is_small_counts_only_up_to_the_bound(spark):
    df = spark.range(10)
    assert session.is_small(df, 10) and not session.is_small(df, 9)


def test_is_small_bounds_the_bytes_too(spark, monkeypatch):
    wide = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    assert session.is_small(wide)
    monkeypatch.setattr(session, "BROADCAST_MAX_BYTES", 5000)
    assert session.is_small(spark.range(10)) and not session.is_small(wide)


def test_scale_settings_fill_only_unset_options(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {k: spark.conf.get(k, None) for k in session.SCALE_SETTINGS}
    try:
        session.apply_scale_settings(spark, shuffle_partitions=8)
        explicit = dict(spark.sparkContext.getConf().getAll())
        for k, v in session.SCALE_SETTINGS.items():
            expected = explicit.get(k, v)
            assert spark.conf.get(k) == expected
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert spark.conf.get(key, None) == before[key]
