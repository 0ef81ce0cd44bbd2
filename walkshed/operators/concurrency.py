"""Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from walkshed.sources.scratch import materialize


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order.

    Each action inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [_start(spark, pool, action) for action in actions]
        return [future.result() for future in futures]


@contextmanager
def one_ahead[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> Iterator[Iterator[T]]:
    """Provide an iterator over the actions' results, in order, prefetching the next result."""

    def iter_results(pool: ThreadPoolExecutor) -> Iterator[T]:
        futures = []
        for action in actions:
            futures.append(_start(spark, pool, action))
            if len(futures) > 1:
                yield futures.pop(0).result()
        yield from (future.result() for future in futures)

    with ThreadPoolExecutor(2) as pool:
        yield iter_results(pool)


def materialize_while[T](df: DataFrame, action: Callable[[], T]) -> tuple[DataFrame, T]:
    """Materialize ``df`` while another action runs, and return both results."""
    materialized, result = run_concurrently(
        df.sparkSession, lambda: materialize(df), action
    )
    return materialized, result


def _start(
    spark: SparkSession, pool: ThreadPoolExecutor, action: Callable[[], Any]
) -> Future:
    def run_in_session() -> Any:
        # A thread without an active session sees Spark's default config. If it triggered codegen
        # first, the compiled class cache would be permanently fixed at its default size.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(
            spark._jsparkSession
        )
        return action()

    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(run_in_session)
    )
