"""Post-launch streaming jobs for scoring listings and evaluating price estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sqrt
from pyspark.sql.streaming import DataStreamWriter

from tablewright.ml.inputs import cast_by_kind
from tablewright.ml.predictor import Predictor
from tablewright.operators.columns import column
from tablewright.operators.joins import lookup_join, measured
from tablewright.plans.estimates import get_latest_estimates
from tablewright.plans.houses import CLEANED_RECIPE, TEXT_COLUMNS, load_sales
from tablewright.plans.price_runs import empty_without_training_rows, train_and_save
from tablewright.runtime import materialize, new_work_dir
from tablewright.sources.stored import StoredTable
from tablewright.sources.tables import stream_parquet, table_path
from tablewright.streaming.sinks import (
    append_to_table,
    apply_updates,
    run_available_now,
)

LISTINGS_SCHEMA = "listing_id long, " + ", ".join(
    f"{n} string" for n in TEXT_COLUMNS if n != "sold_price"
)
ESTIMATES_SCHEMA = "estimate_id long, row_id long, model_name string, log_price double, issued_at timestamp"
PRICED_LISTINGS_SCHEMA = "listing_id long, n_missing int, prediction double"

_DAILY_ERROR_KEYS = ["model_name", "sold_on"]


def score_listings_job(
    listings: DataFrame, run_dir: str, out_dir: str
) -> DataStreamWriter:
    """Predict each listing's log price with a saved predictor and append it to ``predictions``."""
    predictor = Predictor.load(listings.sparkSession, run_dir)
    n_missing = sum(column(name).isNull().cast("int") for name in predictor.features)
    parsed = cast_by_kind(listings, predictor.featurizer.kinds).withColumn(
        "n_missing", n_missing
    )
    predictions = predictor.predict(parsed).select(
        "listing_id", "n_missing", "prediction"
    )
    return append_to_table(predictions, out_dir, "predictions")


@empty_without_training_rows(PRICED_LISTINGS_SCHEMA)
def stream_score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a predictor, then score the listings stream."""
    out_dir = new_work_dir(spark, "listing-prices")
    _, run_dir = train_and_save(load_sales(spark, data_dir), out_dir)
    listings = stream_parquet(
        spark, table_path(data_dir, "house_listings"), LISTINGS_SCHEMA
    )
    run_available_now(score_listings_job(listings, run_dir, out_dir))
    return spark.read.schema(PRICED_LISTINGS_SCHEMA).parquet(f"{out_dir}/predictions")


def launch_error_table(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(spark, f"{out_dir}/launch_error")


def launch_error_job(
    estimates: DataFrame, sales: DataFrame, out_dir: str
) -> DataStreamWriter:
    """Maintain each model's daily and cumulative RMSLE by sale date in ``launch_error``.

    A revised estimate must retract the previous one's contribution, so ``sale_errors`` stores the
    current error per model and launch sale. Each micro-batch recomputes ``daily_sums`` only for the
    affected (model, date) keys. Estimates for non-launch sales never enter the streaming state.
    """
    spark = estimates.sparkSession
    labels = measured(CLEANED_RECIPE.test(sales, ["sold_on"])).join_side
    sale_errors = StoredTable(spark, f"{out_dir}/sale_errors", ["model_name", "row_id"])
    daily_sums = StoredTable(spark, f"{out_dir}/daily_sums", _DAILY_ERROR_KEYS)

    def process_batch(batch_df: DataFrame) -> None:
        error = (col("prediction") - col("label")).alias("error")
        changes = materialize(
            batch_df.join(labels, "row_id").select(*_DAILY_ERROR_KEYS, "row_id", error)
        )
        sale_errors.upsert(changes.sortWithinPartitions("sold_on"))
        affected_keys = measured(changes.select(_DAILY_ERROR_KEYS).distinct())
        # Bounded by the launch period. A literal list is pushed down so the scan skips other dates.
        affected_dates = affected_keys.rows.agg(collect_set("sold_on")).first()[0]
        errors_for_dates = sale_errors.read().filter(
            col("sold_on").isin(affected_dates)
        )
        agg_exprs = count("error").alias("n"), F.sum(col("error") * col("error")).alias(
            "squares"
        )
        grouped = lookup_join(
            errors_for_dates, affected_keys, _DAILY_ERROR_KEYS, "left_semi"
        ).groupBy(_DAILY_ERROR_KEYS)
        daily_sums.upsert(grouped.agg(*agg_exprs), remove=col("n") == 0)
        launch_error_table(spark, out_dir).replace(
            _compute_daily_errors(daily_sums.read())
        )

    launch_estimates = estimates.join(labels, "row_id", "left_semi")
    return apply_updates(get_latest_estimates(launch_estimates), out_dir, process_batch)


def stream_launch_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all estimates and return each model's daily and cumulative launch error."""
    out_dir = new_work_dir(spark, "launch-error")
    estimates = stream_parquet(
        spark, table_path(data_dir, "price_estimates"), ESTIMATES_SCHEMA
    )
    run_available_now(launch_error_job(estimates, load_sales(spark, data_dir), out_dir))
    return launch_error_table(spark, out_dir).read()


def _compute_daily_errors(daily_sums: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("model_name").orderBy("sold_on")
    cumulative_count = F.sum("n").over(cumulative_window)
    return daily_sums.withColumns(
        {
            "rmsle": sqrt(col("squares") / col("n")),
            "n_to_date": cumulative_count,
            "rmsle_to_date": sqrt(
                F.sum("squares").over(cumulative_window) / cumulative_count
            ),
        }
    ).drop("squares")
