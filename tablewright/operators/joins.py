"""Joins that handle skewed join keys.

Adaptive query execution does not split a skewed join whose other side is an aggregate on the same
key, which is the common case here: a statistic per zip code or series, joined back onto its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    MapType,
    StringType,
    StructType,
)

from tablewright.operators.columns import column, columns_of_type, unique_column_name
from tablewright.runtime import materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.tablewright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_TARGET_BYTES_PER_TASK = 8 << 20
_HOT_KEY_SAMPLE_FRACTION = 0.05
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame materialized to shared storage, with its row count and estimated size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the session's ``spark.tablewright.broadcastBytes``."""
        return self.n_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if small. Use when the other side is not skewed."""
        return broadcast(self.rows) if self.is_small else self.rows


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def measured(table: DataFrame) -> MaterializedTable:
    """Materialize a table, estimate its size and coalesce its partitions to suit that size."""
    df, metrics = materialize_with_metrics(
        table, n=count("*"), n_bytes=F.sum(_estimate_row_bytes(table))
    )
    n_bytes = metrics["n_bytes"] or 0
    n_partitions = max(
        table.sparkSession.sparkContext.defaultParallelism,
        n_bytes // _TARGET_BYTES_PER_TASK,
    )
    return MaterializedTable(df.coalesce(n_partitions), metrics["n"], n_bytes)


def lookup_join(
    df: DataFrame,
    table: DataFrame | MaterializedTable,
    keys: Sequence[str],
    how: str = "left",
    base: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table that has few rows per key.

    Supports inner, left, semi and anti joins. The table is materialized once and broadcast if it
    is small; otherwise both sides are shuffled, with hot keys salted. When chaining lookups, pass
    the original DataFrame as ``base`` so hot keys are detected without recomputing earlier joins.
    """
    table = table if isinstance(table, MaterializedTable) else measured(table)
    if table.is_small or df.isStreaming:
        return df.join(table.join_side, list(keys), how)
    return salted_join(df, table.rows, keys, how, base)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    base: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``df`` in proportion to its share of the rows.

    Sampling (from ``base`` if given) only determines the number of salts; every row is joined.
    """
    n_buckets = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hash_col, salt_col, n_salts_col = (
        unique_column_name(prefix, df, table)
        for prefix in ("_key", "_salt", "_n_salts")
    )
    key_hash = xxhash64(*map(column, keys))
    hashes_df = (df if base is None else base).select(key_hash.alias(hash_col))
    sample_df = hashes_df.sample(fraction=_HOT_KEY_SAMPLE_FRACTION, seed=1)
    counts_df, metrics = materialize_with_metrics(
        sample_df.groupBy(hash_col).count(), n=F.sum("count")
    )
    n_salts = ceil(col("count") * n_buckets / (metrics["n"] or 1))
    # Safe to broadcast: fewer than ``n_buckets`` keys can each exceed 1 / n_buckets of the sample.
    hot_keys_df = broadcast(
        counts_df.filter(n_salts > 1).select(hash_col, n_salts.alias(n_salts_col))
    )

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.withColumn(hash_col, key_hash).join(
            hot_keys_df, hash_col, "left"
        )
        return joined_df.withColumn(salt_col, salt).drop(hash_col, n_salts_col)

    salt_factor = coalesce(n_salts_col, lit(1))
    # Adding the partition id spreads duplicate rows evenly across the salts. Unlike ``rand``, it
    # is stable across task retries.
    atomic_cols = [column(name) for name in columns_of_type(df, AtomicType)]
    row_hash = F.hash(key_hash, *atomic_cols).cast("long")
    salted_df = with_salt(df, pmod(row_hash + spark_partition_id(), salt_factor))
    replicated_df = with_salt(table, explode(sequence(lit(0), salt_factor - 1)))
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` using null-safe equality, so null keys match each other."""
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    conditions = [column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions).drop(
        *aliases.values()
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per value, plus any variable-length data."""
    variable_cols = columns_of_type(
        df, StringType, BinaryType, ArrayType, MapType, StructType
    )
    lengths = [octet_length(column(name).cast("string")) for name in variable_cols]
    lengths += [array_size(column(name)) * 8 for name in columns_of_type(df, ArrayType)]
    fixed_bytes = lit(8 * (len(df.columns) + 1)).cast("long")
    return sum((coalesce(length, lit(0)) for length in lengths), fixed_bytes)
