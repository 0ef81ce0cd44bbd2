"""SparkSession creation and configuration for walkshed jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings only affect performance; the jobs return the same results without them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active overrides and the original value, keyed by (session id, setting name).
_conf_ref_counts: Counter[tuple[int, str]] = Counter()
_original_conf: dict[tuple[int, str], str | None] = {}
_lock = threading.Lock()


def get_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("walkshed").config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings. If threads overlap, the last to exit restores them."""
    keys = [(id(spark), name) for name in settings]
    with _lock:
        for key in keys:
            _original_conf.setdefault(key, spark.conf.get(key[1], None))
            _conf_ref_counts[key] += 1
            spark.conf.set(key[1], settings[key[1]])
    try:
        yield
    finally:
        with _lock:
            _conf_ref_counts.subtract(keys)
            for key in keys:
                if _conf_ref_counts[key]:
                    continue
                if (value := _original_conf.pop(key)) is None:
                    spark.conf.unset(key[1])
                else:
                    spark.conf.set(key[1], value)
