"""Check that final streaming output is unaffected by micro-batch boundaries or crash recovery."""

import pyarrow.parquet as pq
import pytest

from tablewright.plans.houses import load_sales
from tablewright.plans.price_runs import train_and_save
from tablewright.sources.stored import read_stored
from tablewright.sources.tables import load_table, stream_parquet
from tablewright.streaming import final_tables_sql, loads, prices, scrapes
from tablewright.streaming.sinks import run_available_now
from tests.support import to_arrow_table, assert_same_table, rows, run_sql


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that runs a job over three micro-batches and returns its output directory.

    It simulates a worst-case crash, after a batch is written but before Spark commits it to the
    checkpoint, and then restarts the job.
    """
    input_dir = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    input_dir.mkdir()

    def run_with_restart(table, schema, job):
        def run_stream():
            run_available_now(
                job(
                    stream_parquet(spark, str(input_dir), schema, files_per_batch=1),
                    str(out_dir),
                )
            )

        batches = [
            table.take(list(range(offset, table.num_rows, 3))) for offset in range(3)
        ]
        pq.write_table(batches[2], input_dir / "first.parquet")
        run_stream()
        for commit_file in (out_dir / "checkpoint" / "commits").iterdir():
            commit_file.unlink()
        pq.write_table(batches[0], input_dir / "second.parquet")
        pq.write_table(batches[1], input_dir / "third.parquet")
        run_stream()
        return str(out_dir)

    return run_with_restart


def read_input_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def test_cleaned_rescrapes(spark, odd_dir, deliver):
    out_dir = deliver(
        read_input_table(odd_dir, "house_rescrapes"),
        scrapes.RESCRAPES_SCHEMA,
        scrapes.clean_rescrapes_job,
    )
    actual = scrapes.cleaned_sales_table(spark, out_dir).read().toArrow()
    assert_same_table(actual, run_sql(final_tables_sql.CLEANED_RESCRAPES, odd_dir))


def test_missing_value_counts(spark, odd_dir, deliver):
    out_dir = deliver(
        read_input_table(odd_dir, "house_rescrapes"),
        scrapes.RESCRAPES_SCHEMA,
        scrapes.missing_value_job,
    )
    actual = scrapes.missing_counts_table(spark, out_dir).read().toArrow()
    assert_same_table(actual, run_sql(final_tables_sql.DAILY_NULL_COUNTS, odd_dir))


def test_weekly_demand(spark, odd_dir, deliver):
    out_dir = deliver(
        read_input_table(odd_dir, "demand_history"),
        loads.LOADS_SCHEMA,
        loads.weekly_demand_job,
    )
    actual = loads.weekly_demand_table(spark, out_dir).read().toArrow()
    assert_same_table(actual, run_sql(final_tables_sql.WEEKLY_UNITS, odd_dir))


def test_launch_error(spark, odd_dir, deliver):
    def job(estimates_df, out_dir):
        return prices.launch_error_job(
            estimates_df, load_sales(spark, odd_dir), out_dir
        )

    out_dir = deliver(
        read_input_table(odd_dir, "price_estimates"), prices.ESTIMATES_SCHEMA, job
    )
    actual = prices.launch_error_table(spark, out_dir).read().toArrow()
    assert_same_table(actual, run_sql(final_tables_sql.DAILY_LAUNCH_ERRORS, odd_dir))


def test_revised_estimate_reaggregates_only_affected_model_and_day(
    spark, odd_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    sales_df = load_sales(spark, odd_dir)
    input_dir.mkdir()

    def ingest_batch(filename, table):
        pq.write_table(table, input_dir / filename)
        estimates_df = stream_parquet(spark, str(input_dir), prices.ESTIMATES_SCHEMA)
        run_available_now(
            prices.launch_error_job(estimates_df, sales_df, str(tmp_path))
        )

    ingest_batch("all.parquet", read_input_table(odd_dir, "price_estimates"))
    existing_key = (
        read_stored(spark, f"{tmp_path}/sale_errors")
        .select("model_name", "row_id")
        .first()
    )
    revision = existing_key.asDict() | {"estimate_id": 10**9, "log_price": 5.0}
    ingest_batch("revision.parquet", to_arrow_table("price_estimates", [revision]))
    initial, delta = (
        pq.read_table(path) for path in sorted((tmp_path / "daily_sums").glob("0*"))
    )
    assert initial.num_rows > 1 == delta.num_rows


def test_streaming_predictions_match_batch_predictions(
    spark, odd_dir, deliver, tmp_path
):
    predictor, run_dir = train_and_save(
        load_sales(spark, odd_dir), str(tmp_path / "runs")
    )

    def job(listings_df, out_dir):
        return prices.score_listings_job(listings_df, run_dir, out_dir)

    out_dir = deliver(
        read_input_table(odd_dir, "house_listings"), prices.LISTINGS_SCHEMA, job
    )
    batch_df = predictor.predict(load_table(spark, odd_dir, "house_listings"))
    streamed_df = spark.read.parquet(f"{out_dir}/predictions")
    assert rows(streamed_df.drop("n_missing")) == rows(
        batch_df.select("listing_id", "prediction")
    )
