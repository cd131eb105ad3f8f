"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_tables: ContextVar[list[DataFrame]] = ContextVar("temporary_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="evenbooks-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize to Parquet. Prefer this to `materialize` for large DataFrames or repeated self-joins.

    Parquet is compact, supports column pruning and gives accurate size statistics. A checkpoint inherits
    its source plan's size estimate, and every self-join squares that estimate until query planning stalls.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path, compression=compression)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[table] = path
    _temporary_tables.get([]).append(table)
    return table


def drop_materialized(rows: DataFrame) -> None:
    """Delete the files backing a `materialize_as_table` result. No-op for any other DataFrame."""
    if path := _materialized_paths.pop(rows, None):
        spark = rows.sparkSession
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, drop the tables this thread materialized inside the block, even if it raised.

    Yields a function that materializes a DataFrame in the outer scope. That table outlives this block
    and is dropped when the enclosing block, if any, exits.
    """
    outer_tables = _temporary_tables.get([])
    tables = []

    def materialize_in_outer_scope(rows: DataFrame) -> DataFrame:
        table = materialize_as_table(rows)
        tables.remove(table)
        outer_tables.append(table)
        return table

    token = _temporary_tables.set(tables)
    try:
        yield materialize_in_outer_scope
    finally:
        _temporary_tables.reset(token)
        for table in tables:
            drop_materialized(table)


def materialize_and_measure(
    rows: DataFrame,
    metric: Column,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with a count or sum observed in the same pass."""
    observation = Observation()
    materialized_df = materialize_fn(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"] or 0


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write finishes instead of waiting for garbage collection."""
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
