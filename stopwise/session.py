"""Spark session configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Tuned for the library's workloads; these settings do not affect results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions (e.g. a central station) even if it costs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Tuned for local mode and small tables, where query planning and code generation dominate run time.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-Xms2g -XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m "
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    # Each sort and aggregation allocates a full memory page per task, which defaults to 32 MiB or more here.
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.shuffle.partitions": "8",
}

# Without this, shuffle files from completed queries stay on disk until the driver runs garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")

_session_clones = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("stopwise").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a cached clone of `spark` with `settings` applied, so the caller's other jobs are unaffected."""
    clones = _session_clones.setdefault(spark, {})
    cache_key = frozenset(settings.items())
    if cache_key not in clones:
        clones[cache_key] = spark.newSession()
    parent_settings = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    for name, value in {**parent_settings, **settings}.items():
        clones[cache_key].conf.set(name, value)
    return clones[cache_key]


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Plan `df` under the settings of `spark`, relying on a union inheriting its left side's session."""
    empty_df = spark.range(0).where("false").select()
    return empty_df.unionByName(df, allowMissingColumns=True)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
