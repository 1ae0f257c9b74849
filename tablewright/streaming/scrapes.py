"""Streaming jobs for scraped sales, delivered as ZIP archives or individual rescrapes.

Late data is always accepted, so these jobs set no watermark and keep one state entry per key.
On a cluster, use Spark's RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    isnull,
    lit,
    spark_partition_id,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tablewright.operators.columns import unpivot_columns
from tablewright.operators.profiling import is_sparse
from tablewright.operators.ranking import get_latest_rows
from tablewright.plans.cleaning import SCRAPE_ORDER
from tablewright.plans.houses import (
    AMOUNT_FEATURES,
    CLEANED_RECIPE,
    HEADER_TO_COLUMN,
    TEXT_COLUMNS,
    select_parsed_columns,
)
from tablewright.plans.ingest import convert_archives
from tablewright.runtime import materialize, new_work_dir
from tablewright.sources.stored import StoredTable
from tablewright.sources.tables import stream_parquet, table_path
from tablewright.sources.unpacking import ledger_rows, record_rows
from tablewright.sources.zipped_csv import unpack_archives
from tablewright.streaming.sinks import (
    append_to_table,
    apply_updates,
    run_available_now,
)

ARCHIVES_SCHEMA = (
    "archive_id long, file_name string, packed_at timestamp, file_bytes binary"
)
RESCRAPES_SCHEMA = "scrape_id long, row_id long, scraped_at timestamp, " + ", ".join(
    f"{name} string" for name in TEXT_COLUMNS
)

_SECONDS_PER_DAY = 86_400
_DEDUP_SALT_BUCKETS = 64


def archive_ingest_job(archives: DataFrame, out_dir: str) -> DataStreamWriter:
    """Unpack each archive and append its contents to ``unpacked``.

    The output is partitioned into raw records (``kind=record``), the ``ledger``, and a
    ``quarantine`` for invalid archives and overlong records. All three are written in one commit,
    so they stay consistent. Fields outside the house schema are kept in the ``other_fields`` map.
    """
    n_partitions = archives.sparkSession.sparkContext.defaultParallelism
    unpacked = _unpack(archives.repartition(n_partitions, "archive_id"))
    return append_to_table(unpacked, out_dir, "unpacked").partitionBy("kind")


def reconcile_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the ingestion ledger with ``n_loaded`` recomputed from the raw table."""
    schema = _unpack(spark.createDataFrame([], ARCHIVES_SCHEMA)).schema
    unpacked = spark.read.schema(schema).parquet(f"{out_dir}/unpacked")
    ledger = ledger_rows(unpacked)
    record_counts = record_rows(unpacked).groupBy("archive_id").count()
    n_loaded = when(col("status") == "ok", coalesce("count", lit(0)))
    return (
        ledger.join(record_counts, "archive_id", "left")
        .withColumn("n_loaded", n_loaded)
        .drop("count")
    )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the zipped scrapes as a stream and return the ledger with each archive's status."""
    out_dir = new_work_dir(spark, "archive-ingest")
    archives = stream_parquet(
        spark, table_path(data_dir, "house_zips"), ARCHIVES_SCHEMA
    )
    run_available_now(archive_ingest_job(archives, out_dir))
    return reconcile_ledger(spark, out_dir)


def archive_folder_job(files: DataFrame, out_dir: str) -> DataStreamWriter:
    """Convert incoming ZIP files from ``watch_files`` to Feather using ``convert_archives``.

    The stream carries only file names, so archives can be any size and large ones are parsed in
    parallel. Replays are idempotent: they skip archives in the ledger or rewrite the same files.
    """

    def process_batch(batch_df: DataFrame) -> None:
        archives = materialize(batch_df.withColumnRenamed("file_id", "archive_id"))
        convert_archives(archives.sparkSession, archives, out_dir)

    return apply_updates(files, out_dir, process_batch)


def cleaned_sales_table(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(spark, f"{out_dir}/cleaned_sales", ["row_id"])


def clean_rescrapes_job(rescrapes: DataFrame, out_dir: str) -> DataStreamWriter:
    """Upsert each row's latest scrape into ``cleaned_sales``, deleting rows the recipe rejects.

    The latest scrape stays in state even when rejected, so a late-arriving older scrape cannot
    restore a deleted sale.
    """
    output_columns = ["sold_on", "home_type", *AMOUNT_FEATURES]
    parsed = select_parsed_columns(
        rescrapes, ["row_id", *SCRAPE_ORDER, "sold_price", *output_columns]
    )
    table = cleaned_sales_table(rescrapes.sparkSession, out_dir)

    def process_batch(batch_df: DataFrame) -> None:
        label = when(CLEANED_RECIPE.accepts(batch_df), CLEANED_RECIPE.label()).alias(
            "label"
        )
        table.upsert(
            batch_df.select("row_id", "scrape_id", label, *output_columns),
            remove=isnull("label"),
        )

    return apply_updates(
        get_latest_rows(parsed, ["row_id"], SCRAPE_ORDER), out_dir, process_batch
    )


def stream_clean_rescrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all rescrapes and return the cleaned, labelled sales table."""
    out_dir = new_work_dir(spark, "clean-rescrapes")
    run_available_now(clean_rescrapes_job(_stream_rescrapes(spark, data_dir), out_dir))
    return cleaned_sales_table(spark, out_dir).read()


def missing_counts_table(spark: SparkSession, out_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{out_dir}/missing_counts", ["scrape_day", "column_name"]
    )


def missing_value_job(rescrapes: DataFrame, out_dir: str) -> DataStreamWriter:
    """Deduplicate scrapes and maintain null counts per UTC day and column in ``missing_counts``."""
    epoch_day = floor(unix_seconds("scraped_at") / _SECONDS_PER_DAY).cast("int")
    null_flags = rescrapes.select(
        "scrape_id",
        date_from_unix_date(epoch_day).alias("scrape_day"),
        *(isnull(name).alias(name) for name in TEXT_COLUMNS),
    )
    counts = (
        unpivot_columns(
            _deduplicate_stream(null_flags, "scrape_id"),
            TEXT_COLUMNS,
            keep=["scrape_day"],
        )
        .groupBy("scrape_day", "column_name")
        .agg(count("*").alias("n_rows"), count_if("value").alias("n_null"))
        .withColumn("is_sparse", is_sparse(col("n_null"), col("n_rows")))
    )
    table = missing_counts_table(rescrapes.sparkSession, out_dir)
    return apply_updates(counts, out_dir, table.upsert)


def stream_missing_value_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's daily null counts. A column over 30% null indicates a broken scraper."""
    out_dir = new_work_dir(spark, "missing-values")
    run_available_now(missing_value_job(_stream_rescrapes(spark, data_dir), out_dir))
    return missing_counts_table(spark, out_dir).read()


def _unpack(archives: DataFrame) -> DataFrame:
    return unpack_archives(archives, HEADER_TO_COLUMN, others="other_fields")


def _deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` in two stages, salting the first to reduce skew.

    On a stream, a plain ``dropDuplicates`` shuffles every duplicate of a key to one task.
    """
    salted = stream.withColumn("_lane", spark_partition_id() % _DEDUP_SALT_BUCKETS)
    return salted.dropDuplicates([key, "_lane"]).drop("_lane").dropDuplicates([key])


def _stream_rescrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, "house_rescrapes"), RESCRAPES_SCHEMA
    )
