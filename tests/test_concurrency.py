"""Tests for running Spark actions concurrently."""

from walkshed.operators.concurrency import one_ahead, run_concurrently


def test_worker_threads_inherit_session_config(spark):
    def read_conf():
        sql_conf = spark._jvm.org.apache.spark.sql.internal.SQLConf.get()
        return sql_conf.codegenCacheMaxEntries(), sql_conf.sessionLocalTimeZone()

    expected = [(4000, "America/Los_Angeles")] * 3
    assert run_concurrently(spark, *[read_conf] * 3) == expected
    with one_ahead(spark, [read_conf] * 3) as results:
        assert list(results) == expected
