"""End-to-end refresh job: upsert rescrapes, deduplicate sales, clean, and retrain.

Each stage reads the previous stage's output table by path, so stages can also run independently,
as they do in the ``merge``, ``dedupe``, ``clean`` and ``train`` commands.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tablewright.operators.columns import union_all
from tablewright.plans.cleaning import (
    clean_sales,
    get_or_create_raw_sales,
    write_deduplicated_sales,
    upsert_rescrapes,
)
from tablewright.plans.houses import CLEANED_RECIPE, DateFormats, Recipe, load_sales
from tablewright.plans.ingest import open_sales
from tablewright.plans.price_runs import (
    PriceRun,
    empty_without_training_rows,
    run_price_job,
)
from tablewright.runtime import new_work_dir, run_concurrently
from tablewright.sources.stored import StoredTable
from tablewright.sources.tables import load_table


@dataclass(frozen=True)
class RefreshResult:
    """A completed refresh's per-stage table paths, ``row_counts`` and price run."""

    paths: dict[str, str]
    row_counts: DataFrame
    run: PriceRun


def run_refresh(
    sales: DataFrame,
    rescrapes: DataFrame,
    out_dir: str,
    recipe: Recipe = CLEANED_RECIPE,
    date_formats: DateFormats = (),
) -> RefreshResult:
    """Refresh the tables under ``out_dir``, and retrain in a new directory under ``runs``.

    ``sales`` only seeds the merged table. Later calls upsert their rescrapes into it. The upsert
    is idempotent and order-independent, so an interrupted refresh is safe to rerun.
    """
    spark = sales.sparkSession
    paths = {
        "merged": f"{out_dir}/merged",
        "distinct": f"{out_dir}/distinct/sales",
        "cleaned": f"{out_dir}/cleaned/sales",
    }
    upsert_rescrapes(get_or_create_raw_sales(sales, paths["merged"]), rescrapes)
    merged_df = open_sales(spark, paths["merged"], date_formats=date_formats)
    write_deduplicated_sales(merged_df, f"{out_dir}/distinct")
    deduped_df = open_sales(spark, paths["distinct"])
    cleaned_df = clean_sales(deduped_df, f"{out_dir}/cleaned").table

    stages = {
        "scraped": sales,
        "rescraped": rescrapes,
        "merged": merged_df,
        "distinct": deduped_df,
    }
    stages |= {
        "cleaned": cleaned_df,
        "train": recipe.train(cleaned_df),
        "test": recipe.test(cleaned_df),
    }
    counts = union_all(
        df.agg(lit(stage_no), lit(name), count("*")).toDF("stage_no", "stage", "n_rows")
        for stage_no, (name, df) in enumerate(stages.items(), start=1)
    )
    row_counts, run = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{out_dir}/row_counts").replace(counts),
        lambda: run_price_job(spark, paths["cleaned"], f"{out_dir}/runs", recipe),
    )
    return RefreshResult(paths, row_counts, run)


@empty_without_training_rows(
    "row_id long, split_name string, scrape_id long, n_copies long, label double, "
    "prediction double, rmsle double"
)
def retrain_on_corrected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh and return the train and test rows with lineage and launch predictions."""
    sales = load_sales(spark, data_dir)
    rescrapes = load_table(spark, data_dir, "house_rescrapes")
    result = run_refresh(sales, rescrapes, new_work_dir(spark, "refresh"))
    split_df = CLEANED_RECIPE.split(
        open_sales(spark, result.paths["cleaned"]), [], ["scrape_id", "n_copies"]
    )
    return (
        split_df.join(result.run.predictions.drop("label"), "row_id", "left")
        .select("row_id", "split_name", "scrape_id", "n_copies", "label", "prediction")
        .withColumn("rmsle", lit(result.run.rmsle).cast("double"))
    )
