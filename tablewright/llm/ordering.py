"""Global ranks and running totals without a single-partition window."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct

from tablewright.llm.words import lengths_to_offsets
from tablewright.operators.columns import column, unique_column_name
from tablewright.operators.joins import measured
from tablewright.runtime import create_local_df


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column], weight: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add the exclusive prefix sum of ``weight`` as ``output_col``; also return the total weight.

    A weight of 1 gives zero-based ranks. Rows are range-partitioned and sorted by ``order_by``,
    and only one total per partition is collected. Ties are salted with the source partition id, so
    a hot key spreads across partitions. The input is read twice and should be materialized.
    """
    salt = unique_column_name("_origin", df)
    partitioned = df.withColumn(salt, spark_partition_id()).repartitionByRange(
        *order_by, salt
    )
    sorted_df = partitioned.sortWithinPartitions(*order_by).select(
        struct(*map(column, df.drop(output_col).columns)).alias("row"),
        spark_partition_id().alias("part"),
        weight.cast("long").alias("weight"),
    )

    def add_local_prefix_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            prefix_sums = lengths_to_offsets(batch["weight"].to_numpy()) + running_total
            running_total = prefix_sums[-1]
            yield batch.append_column("before", pa.array(prefix_sums[:-1]))

    schema = sorted_df.withColumn("before", col("weight")).schema
    local_sums = measured(sorted_df.mapInArrow(add_local_prefix_sum, schema)).rows
    partition_totals = sorted(local_sums.groupBy("part").sum("weight").collect())
    offsets = [0, *accumulate(total for _, total in partition_totals)]
    rows = [
        (partition_id, offset)
        for (partition_id, _), offset in zip(partition_totals, offsets)
    ]
    offsets_df = broadcast(
        create_local_df(df.sparkSession, rows, "part int, base long")
    )
    global_sum = (col("base") + col("before")).alias(output_col)
    return local_sums.join(offsets_df, "part").select("row.*", global_sum), offsets[-1]
