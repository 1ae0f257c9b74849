"""Streaming aggregation of nightly demand loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    lit,
    size,
    weekday,
)
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.dates import week_start
from tablewright.ml.demand import SERIES
from tablewright.plans.demand import latest_load_units, get_valid_loads
from tablewright.runtime import new_work_dir
from tablewright.sources.stored import StoredTable
from tablewright.sources.tables import stream_parquet, table_path
from tablewright.streaming.sinks import apply_updates, run_available_now

LOADS_SCHEMA = (
    "store_id long, item_id long, sale_date date, units long, loaded_at timestamp"
)


def weekly_demand_table(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(spark, f"{out_dir}/weekly_demand", [*SERIES, "week_start"])


def weekly_demand_job(loads: DataFrame, out_dir: str) -> DataStreamWriter:
    """Upsert the weeks affected by new, late or corrected daily loads into ``weekly_demand``.

    Each week's state holds the latest load for each of its seven days, so a correction replaces
    that day's units instead of adding to them.
    """
    daily_units = array(*(latest_load_units(col("weekday") == day) for day in range(7)))
    total_units = aggregate("days", lit(0).cast("long"), lambda acc, units: acc + units)
    weekly_df = (
        get_valid_loads(loads)
        .withColumn("weekday", weekday("sale_date"))
        .groupBy(*SERIES, week_start(col("sale_date")).alias("week_start"))
        .agg(array_compact(daily_units).alias("days"))
        .select(
            *SERIES,
            "week_start",
            total_units.alias("units"),
            size("days").alias("n_days"),
        )
    )
    return apply_updates(
        weekly_df, out_dir, weekly_demand_table(loads.sparkSession, out_dir).upsert
    )


def stream_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available loads and return weekly units per store and item."""
    out_dir = new_work_dir(spark, "weekly-demand")
    loads = stream_parquet(spark, table_path(data_dir, "demand_history"), LOADS_SCHEMA)
    run_available_now(weekly_demand_job(loads, out_dir))
    return weekly_demand_table(spark, out_dir).read()
