"""Consolidate the scrape and all delivered files into one raw sales table.

Files are deduplicated by content, so a resent file is loaded once regardless of its name.
Known headers are mapped to their column names, and each unmapped header becomes an extra column.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    col,
    concat_ws,
    explode,
    lit,
    map_filter,
    map_keys,
    size,
    try_element_at,
    when,
)

from tablewright.operators.columns import (
    column,
    require_columns,
    text_columns,
    union_all,
)
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import add_running_totals
from tablewright.plans.houses import (
    HEADER_TO_COLUMN,
    COLUMN_TO_HEADER,
    LINEAGE_COLUMNS,
    TEXT_COLUMNS,
    METADATA_COLUMNS,
    load_sales,
)
from tablewright.plans.ingest import EXPORT_COLUMNS
from tablewright.runtime import (
    map_concurrently,
    materialize,
    materialize_as_parquet,
    new_work_dir,
    run_concurrently,
    create_local_df,
)
from tablewright.sources.csv_files import csv_blocks
from tablewright.sources.deliveries import DuplicateFiles, list_deliveries
from tablewright.sources.feather import scan_feather, text_schema
from tablewright.sources.files import UNKNOWN_FORMAT
from tablewright.sources.parquet_files import (
    filter_files_with_unique_ids,
    read_by_schema,
    read_footers,
    scan_parquet,
)
from tablewright.sources.stored import store_tables
from tablewright.sources.tables import load_table
from tablewright.sources.unpacking import quarantine_rows, record_rows, unpack
from tablewright.sources.zipped_csv import unpack_archives

SCRAPE_SOURCE = "scrape"

_FILE_KEYS = ["source_name", "source_id"]
# The two map columns that hold unmapped fields, and whether the source files store them as text.
_IS_TEXT = {"other_text": True, "other_values": False}
_REJECTED_SCHEMA = (
    "source_name string, source_id long, file_name string, record_no long, reason string, "
    "first_id long, fields array<string>"
)


@dataclass(frozen=True)
class ConsolidatedTables:
    """The two tables written by a consolidation run.

    ``sales`` has one row per record, with its ``LINEAGE_COLUMNS``. Scraped rows keep their
    ``row_id``. Delivered rows get descending negative IDs, which cannot collide with later scrapes.
    A column created from an unmapped header has ``header`` and ``is_text`` in its metadata, and
    underscores are appended to its name to resolve collisions.

    ``left_out`` lists duplicate and unreadable files (as record 0) and overlong records, each with
    a rejection ``reason``. For a duplicate file, ``first_id`` identifies the copy that was loaded.
    """

    sales: DataFrame
    left_out: DataFrame


def consolidate_tables(
    spark: SparkSession,
    scrape: DataFrame | None,
    files: Mapping[str, DataFrame],
    out_dir: str,
) -> ConsolidatedTables:
    """Consolidate a scrape with tables of ``zip``, ``csv`` and ``feather`` files."""
    return _consolidate(spark, scrape, files, [], out_dir)


def consolidate_folder(
    spark: SparkSession, input_dir: str, out_dir: str, scrape: DataFrame | None = None
) -> ConsolidatedTables:
    """Consolidate all files under a directory.

    A Parquet file is treated as part of the scrape if every row has a unique ``row_id``. When IDs
    collide, ``scrape`` takes precedence, then the file whose name sorts first. Any other file is a
    delivery: it is either rejected as corrupt, or loaded as text with new IDs and its original IDs
    preserved in ``row_id_``. Columns whose types differ between scrape parts are cast to string.
    """
    listing = list_deliveries(spark, input_dir)
    formats = sorted(
        fmt for (fmt,) in listing.select("file_format").distinct().collect()
    )
    files = {fmt: listing.filter(col("file_format") == fmt) for fmt in formats}
    rejections = []
    if UNKNOWN_FORMAT in files:
        unsupported = _build_file_rejections(
            files.pop(UNKNOWN_FORMAT), lit("unknown_format")
        )
        rejections.append(_tag_source(unsupported, UNKNOWN_FORMAT))
    if "parquet" in files:
        scrape_files, resent_files, delivery_files = _classify_parquet_files(
            read_footers(files.pop("parquet")), scrape
        )
        if not delivery_files.isEmpty():
            files["parquet"] = delivery_files
        if scrape_parts := read_by_schema(scrape_files):
            scrape = _union_scrape_parts(
                scrape_parts if scrape is None else [scrape, *scrape_parts]
            )
            rejections.append(_tag_source(resent_files, SCRAPE_SOURCE))
    return _consolidate(spark, scrape, files, rejections, out_dir)


def consolidate_sales_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all scraped and delivered records to one table, and read them back."""
    files = {
        "zip": load_table(spark, data_dir, "house_zips").withColumnRenamed(
            "archive_id", "file_id"
        ),
        "feather": load_table(spark, data_dir, "house_feathers"),
    }
    out_dir = new_work_dir(spark, "consolidated")
    sales = consolidate_tables(spark, load_sales(spark, data_dir), files, out_dir).sales
    metadata = {
        c: sales.schema[c].metadata for c in text_columns(sales.drop(*METADATA_COLUMNS))
    }
    has_text = {
        c: column(c).isNotNull() for c in metadata if metadata[c].get("is_text", True)
    }
    extra_cols = sorted(
        (metadata[name]["header"], name)
        for name in has_text
        if "header" in metadata[name]
    )
    extra_headers = (when(has_text[name], header) for header, name in extra_cols)
    return sales.select(
        *LINEAGE_COLUMNS,
        *("home_id", "sold_price", "sold_on", "annual_tax_amount"),
        size(array_remove(array(*has_text.values()), False)).alias("n_values"),
        concat_ws(",", *extra_headers).alias("extra_headers"),
    )


def _consolidate(
    spark: SparkSession,
    scrape: DataFrame | None,
    files: Mapping[str, DataFrame],
    rejections: list[DataFrame],
    out_dir: str,
) -> ConsolidatedTables:
    if scrape is None and not files:
        raise ValueError("There is neither a scrape nor a delivery of a known format")
    parts = [] if scrape is None else [_add_scrape_lineage(scrape)]
    if files:
        loaded = map_concurrently(
            spark, lambda fmt: _load_source(fmt, files[fmt]), sorted(files)
        )
        records, delivery_counts, load_rejections = zip(*loaded)
        parts.append(
            _build_delivered_records(
                _union_by_name(records), union_all(delivery_counts), scrape
            )
        )
        rejections = [*rejections, *load_rejections]
    sales = _union_by_name(parts)
    # Restore column metadata, since a union keeps only that of its first DataFrame.
    metadata = {field.name: field.metadata for field in parts[-1].schema}
    tables = {
        "sales": sales.select(
            *(column(c).alias(c, metadata=metadata.get(c)) for c in sales.columns)
        ),
        "left_out": _union_by_name(
            [create_local_df(spark, [], _REJECTED_SCHEMA), *rejections]
        ),
    }
    return ConsolidatedTables(**store_tables(out_dir, tables))


def _classify_parquet_files(
    footers: DataFrame, scrape: DataFrame | None
) -> tuple[DataFrame, ...]:
    """Split Parquet files into scrape files, their rejected duplicates and all remaining files."""
    files_with_ids = footers.filter(array_contains("names", "row_id"))
    duplicates = DuplicateFiles.among(files_with_ids)
    scrape_files = duplicates.drop_from(files_with_ids)
    if not scrape_files.isEmpty():
        scrape_files = filter_files_with_unique_ids(scrape_files, "row_id", scrape)
    first_ids = scrape_files.select(col("file_id").alias("first_id"))
    resent_files = _reject_resent_files(duplicates).join(
        first_ids, "first_id", "left_semi"
    )
    classified_ids = resent_files.select("file_id").union(first_ids)
    return (
        scrape_files,
        resent_files,
        materialize(footers.join(classified_ids, "file_id", "left_anti")),
    )


def _union_scrape_parts(parts: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, renaming known headers unless the target column already exists."""
    renames = HEADER_TO_COLUMN.items()
    renamed_parts = [
        part.withColumnsRenamed(
            {header: name for header, name in renames if name not in part.columns}
        )
        for part in parts
    ]
    type_counts = Counter(
        name for name, _ in {field for part in renamed_parts for field in part.dtypes}
    )
    string_cols = [*TEXT_COLUMNS, *(name for name, n in type_counts.items() if n > 1)]
    target_types = dict.fromkeys(string_cols, "string") | {"row_id": "long"}

    def cast_columns(part: DataFrame) -> DataFrame:
        return part.withColumns(
            {
                c: column(c).cast(target_types[c])
                for c in part.columns
                if c in target_types
            }
        )

    return _union_by_name(list(map(cast_columns, renamed_parts)))


def _add_scrape_lineage(scrape: DataFrame) -> DataFrame:
    require_columns(scrape, ["row_id"])
    one = lit(1).cast("long")
    lineage = dict(zip(LINEAGE_COLUMNS, (lit(SCRAPE_SOURCE), col("row_id"), one, one)))
    return scrape.withColumn("row_id", col("row_id").cast("long")).withColumns(lineage)


def _load_source(file_format: str, files: DataFrame) -> list[DataFrame]:
    """Load one format and return its records, duplicate-file delivery counts and rejections."""
    duplicates = DuplicateFiles.among(files)
    records, load_rejections = _LOADERS[file_format](duplicates.drop_from(files))
    delivery_counts = duplicates.copies.rows.select("file_id", "n_deliveries")
    rejections = _union_by_name([load_rejections, _reject_resent_files(duplicates)])
    return [
        _tag_source(df, file_format) for df in (records, delivery_counts, rejections)
    ]


def _load_text(files: DataFrame, is_zipped: bool) -> tuple[DataFrame, DataFrame]:
    if is_zipped:
        archives = files.withColumnRenamed("file_id", "archive_id")
        unpacked = unpack_archives(archives, HEADER_TO_COLUMN, others="other_text")
    else:
        unpacked = unpack(csv_blocks(files), HEADER_TO_COLUMN, others="other_text")
    materialized = materialize_as_parquet(unpacked, "records")
    outputs = record_rows(materialized), quarantine_rows(materialized)
    return tuple(df.withColumnRenamed("archive_id", "file_id") for df in outputs)


def _load_feather(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load Feather files. ``EXPORT_COLUMNS`` must be text; other known columns are optional."""
    required = [COLUMN_TO_HEADER[name] for name in EXPORT_COLUMNS]
    optional = [header for header in HEADER_TO_COLUMN if header not in required]
    scan = scan_feather(files, text_schema(required), keep_others=True)
    records = scan.rows.withColumns(
        {header: try_element_at("other_text", lit(header)) for header in optional}
        | {
            "other_text": map_filter(
                "other_text", lambda header, _: ~header.isin(optional)
            )
        }
    ).withColumnsRenamed(HEADER_TO_COLUMN | {"row_no": "record_no"})
    unreadable = _build_file_rejections(
        scan.report.dropna(subset="problem"), col("problem")
    )
    return materialize_as_parquet(records, "records"), unreadable


def _load_parquet(footers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load Parquet files, matching known columns by either source header or column name."""
    identity_mapping = {name: name for name in HEADER_TO_COLUMN.values()}
    records, corrupt_files = scan_parquet(footers, HEADER_TO_COLUMN | identity_mapping)
    return records, _build_file_rejections(corrupt_files, lit("damaged"))


_LOADERS = {
    "zip": partial(_load_text, is_zipped=True),
    "csv": partial(_load_text, is_zipped=False),
    "feather": _load_feather,
    "parquet": _load_parquet,
}


def _build_delivered_records(
    records: DataFrame, delivery_counts: DataFrame, scrape: DataFrame | None
) -> DataFrame:
    """Add row IDs, delivery counts and one column per unmapped header to the records."""
    reserved_names = [*TEXT_COLUMNS, *METADATA_COLUMNS, *HEADER_TO_COLUMN]
    offsets, extra_cols, min_row_id = run_concurrently(
        records.sparkSession,
        partial(_compute_file_offsets, records),
        partial(
            _unlisted_columns,
            records,
            reserved_names if scrape is None else reserved_names + scrape.columns,
        ),
        lambda: (
            None
            if scrape is None
            else _add_scrape_lineage(scrape).agg(F.min("row_id")).first()[0]
        ),
    )
    row_id = min(min_row_id or 0, 0) - col("n_before") - col("record_no")
    files = offsets.join(delivery_counts, _FILE_KEYS, "left").fillna(
        1, ["n_deliveries"]
    )
    return lookup_join(records, files, _FILE_KEYS).select(
        row_id.alias("row_id"),
        *HEADER_TO_COLUMN.values(),
        *LINEAGE_COLUMNS,
        *extra_cols,
    )


def _compute_file_offsets(records: DataFrame) -> DataFrame:
    """Compute each file's record number offset, ``n_before``, in source name and ID order."""
    sizes = materialize(records.groupBy(*_FILE_KEYS).agg(F.max("record_no").alias("n")))
    source_offset = sum(
        when(col("source_name") > name, total).otherwise(0).cast("long")
        for name, total in sizes.groupBy("source_name").sum("n").collect()
    )
    totals = add_running_totals(sizes, ["source_name"], ["n"], "source_id")
    return totals.select(
        *_FILE_KEYS, (col("n_below") + source_offset).alias("n_before")
    )


def _unlisted_columns(records: DataFrame, taken: Sequence[str]) -> list[Column]:
    headers = union_all(
        records.select(
            explode(map_keys(map_col)).alias("header"), lit(map_col).alias("place")
        )
        for map_col in _IS_TEXT
        if map_col in records.columns
    )
    used_names = {"", *map(str.lower, taken)}
    columns = []
    for header, map_col in sorted(headers.distinct().collect()):
        name = header
        metadata = {"header": header, "is_text": _IS_TEXT[map_col]}
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(
            try_element_at(map_col, lit(header)).alias(name, metadata=metadata)
        )
    return columns


def _reject_resent_files(duplicates: DuplicateFiles) -> DataFrame:
    resent_files = duplicates.copies.rows.filter("file_id != first_id")
    return _build_file_rejections(resent_files, lit("resent"), "first_id")


def _build_file_rejections(
    files: DataFrame, reason: Column, *extra_cols: str
) -> DataFrame:
    record_no = lit(0).cast("long").alias("record_no")
    return files.select(
        "file_id", "file_name", record_no, reason.alias("reason"), *extra_cols
    )


def _tag_source(df: DataFrame, source_name: str) -> DataFrame:
    return df.withColumn("source_name", lit(source_name)).withColumnRenamed(
        "file_id", "source_id"
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
