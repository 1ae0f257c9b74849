"""Spark session setup, shared scratch storage and execution helpers used by all jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen is faster.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # A training run reuses far more than the 100 generated classes Spark caches by default.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # No job adds artifacts, and a class loader per session slows every compilation.
        "spark.sql.artifact.isolation.enabled": "false",
        # Recording the Python call site of every expression triples the cost of building plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("tablewright").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not base_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(base_dir or tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return _reset_oversized_estimate(df.checkpoint())


def _reset_oversized_estimate(df: DataFrame) -> DataFrame:
    """Reset the plan's size estimate if it has reached 1E+100 bytes.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs.
    With iterative joins the digit count doubles each time, until the arithmetic dominates planning.
    """
    spark, jdf = df.sparkSession, df._jdf
    if not re.search(
        r"E\+\d{3}", jdf.queryExecution().analyzed().stats().simpleString()
    ):
        return df
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet, for wide results that benefit from column pruning."""
    path = new_work_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within a ``with`` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` to the default parallelism, only if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *keys)
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions, up to ``at_once`` at a time, and return results in order."""
    with ThreadPoolExecutor(min(at_once, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[R]:
    """Apply ``action`` to each item using ``run_concurrently``."""
    return run_concurrently(
        spark, *(partial(action, item) for item in items), at_once=at_once
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation for small data such as model parameters, making it cheap to read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
