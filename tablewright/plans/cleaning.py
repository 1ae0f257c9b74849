"""Clean the raw scraped sales: parse, filter, split and deduplicate them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    lit,
    nvl,
    size,
    struct,
    to_json,
    when,
)

from tablewright.functions.parsing import (
    ACRE_TOKEN,
    is_malformed,
    parse_area,
    parse_date,
)
from tablewright.functions.text import contains_token
from tablewright.operators.columns import (
    column,
    add_date_parts,
    parse_columns,
    require_columns,
    select_columns,
    text_columns,
    union_all,
    with_column_no_pushdown,
)
from tablewright.operators.filters import (
    count_outliers,
    flag_outliers,
    is_outlier,
    train_and_test,
)
from tablewright.operators.joins import lookup_join
from tablewright.operators.profiling import (
    drop_sparse_columns,
    junk_values,
    flag_malformed_columns,
)
from tablewright.operators.ranking import get_latest_rows
from tablewright.plans.houses import (
    AREA_COLUMNS,
    BASELINE_RECIPE,
    BUILDING_FEATURES,
    CLEANED_RECIPE,
    LOT_BOUNDS,
    MONEY_COLUMNS,
    TEXT_COLUMNS,
    METADATA_COLUMNS,
    DateFormats,
    Recipe,
    get_column_formats,
    load_sales,
    select_parsed_columns,
    with_date_formats,
)
from tablewright.runtime import materialize, new_work_dir
from tablewright.sources.stored import StoredTable, store_tables
from tablewright.sources.tables import load_table

DESCRIPTION_COLUMNS = ["home_type", *BUILDING_FEATURES]
SCRAPE_ORDER = ["scraped_at", "scrape_id"]


class MalformedValueError(ValueError):
    """Raised in strict mode when a currency or area value cannot be parsed."""


def money_columns(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Parse currency columns to dollars and add ``n_junk``. Malformed values fail if ``strict``."""
    counted = sales.withColumn("n_junk", _count_malformed(MONEY_COLUMNS))
    return select_parsed_columns(
        counted, ["row_id", *MONEY_COLUMNS, "n_junk"], "raise" if strict else "coerce"
    )


def parse_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the four currency text columns to dollars."""
    return money_columns(load_sales(spark, data_dir))


def area_columns(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Parse areas to square feet, and add lot flags and the malformed value count ``n_junk``.

    If ``strict``, malformed values fail the job.
    """
    in_acres = contains_token(col("lot_size"), ACRE_TOKEN)
    annotated = sales.withColumns(
        {"lot_in_acres": in_acres, "n_junk": _count_malformed(AREA_COLUMNS)}
    )
    parsed = parse_columns(
        annotated, get_column_formats(AREA_COLUMNS), "raise" if strict else "coerce"
    )
    flagged = flag_outliers(parsed, "lot_size", *LOT_BOUNDS, flag="lot_outlier")
    return flagged.select(
        "row_id", *AREA_COLUMNS, "lot_in_acres", "lot_outlier", "n_junk"
    )


def parse_area_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert area text in square feet or acres to square feet, and flag lot outliers."""
    return area_columns(load_sales(spark, data_dir))


def parse_and_expand_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sale dates of mixed formats and expand them into calendar features."""
    parsed = select_parsed_columns(load_sales(spark, data_dir), ["row_id", "sold_on"])
    return add_date_parts(parsed, "sold_on", "sale").withColumnRenamed(
        "sale_epoch_day", "epoch_day"
    )


@dataclass(frozen=True)
class CleanedSales:
    table: DataFrame
    dropped_columns: list[str]


def clean_sales(
    sales: DataFrame, out_dir: str, strict: bool = False, date_formats: DateFormats = ()
) -> CleanedSales:
    """Drop sparse columns, parse amounts and the sale date, and remove lot outliers.

    Overwrites ``sales``, ``lot_outliers``, ``lot_outlier_count`` and ``junk_values`` in
    ``out_dir``. If ``strict``, malformed currency or area values fail the job before any write.
    """
    formats = get_column_formats([*MONEY_COLUMNS, *AREA_COLUMNS, "sold_on"])
    required_cols = ["row_id", *formats, *DESCRIPTION_COLUMNS]
    require_columns(sales, required_cols)
    pruned = drop_sparse_columns(sales, keep=[*required_cols, *METADATA_COLUMNS])
    pruned = with_date_formats(pruned, date_formats)
    dropped_cols = sorted(set(sales.columns) - set(pruned.columns))

    # One scan finds the few outlier or malformed rows, and a second writes the cleaned table.
    lot_size = col("lot_size")
    is_text = "lot_size" in text_columns(pruned)
    with_parsed_lot = with_column_no_pushdown(
        pruned, "_lot", parse_area(lot_size) if is_text else lot_size
    )
    is_lot_outlier = is_outlier(with_parsed_lot, "_lot", *LOT_BOUNDS)
    has_malformed = size("junk_columns") > 0
    invalid = materialize(
        flag_malformed_columns(with_parsed_lot, formats).filter(
            is_lot_outlier | has_malformed
        )
    )
    malformed = junk_values(invalid, formats, "row_id")
    if strict and (bad_row := malformed.filter(col("value_form") != "date").first()):
        raise MalformedValueError(
            f"Junk in {bad_row.column_name} of row {bad_row.row_id}: {bad_row.raw_value!r}"
        )

    def parse_rows(df: DataFrame) -> DataFrame:
        with_lot = df.withColumn("lot_size", col("_lot"))
        return parse_columns(select_columns(with_lot, pruned.columns), formats)

    outputs = {
        "sales": parse_rows(with_parsed_lot.filter(~is_lot_outlier)),
        "lot_outliers": parse_rows(invalid.filter(is_lot_outlier)),
    }
    stored = store_tables(out_dir, outputs | {"junk_values": malformed})
    outlier_count = count_outliers(
        union_all(map(stored.get, outputs)), "lot_size", *LOT_BOUNDS
    )
    store_tables(out_dir, {"lot_outlier_count": outlier_count})
    return CleanedSales(stored["sales"], dropped_cols)


def clean_house_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scrape as a typed table without sparse columns or lot outliers, and return it."""
    cleaned = clean_sales(load_sales(spark, data_dir), new_work_dir(spark, "cleaned"))
    dropped_cols = lit(",".join(cleaned.dropped_columns)).alias("dropped_columns")
    return cleaned.table.select(
        "row_id",
        *MONEY_COLUMNS,
        *AREA_COLUMNS,
        "sold_on",
        *DESCRIPTION_COLUMNS,
        dropped_cols,
    )


def write_split(
    sales: DataFrame, recipe: Recipe, out_dir: str, date_formats: DateFormats = ()
) -> DataFrame:
    """Overwrite a recipe's ``train`` and ``test`` tables, and read back their union.

    The ``DESCRIPTION_COLUMNS`` are left unparsed for the predictor to interpret.
    """
    require_columns(sales, recipe.needed_columns)
    sales = with_date_formats(sales, date_formats)
    parsed_cols = [name for name in recipe.features if name not in DESCRIPTION_COLUMNS]
    passthrough_cols = [name for name in recipe.features if name in DESCRIPTION_COLUMNS]
    train, test = train_and_test(recipe.split(sales, parsed_cols, passthrough_cols))
    return union_all(store_tables(out_dir, {"train": train, "test": test}).values())


def baseline_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the baseline train/test split: five features and a log price label."""
    split = write_split(
        load_sales(spark, data_dir), BASELINE_RECIPE, new_work_dir(spark, "split")
    )
    return split.select(
        "row_id", "split_name", "label", "sold_on", *DESCRIPTION_COLUMNS
    )


def cleaned_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned train/test split: nine features, a lot size filter and a longer history."""
    split = write_split(
        load_sales(spark, data_dir), CLEANED_RECIPE, new_work_dir(spark, "split")
    )
    money_cols = ["listed_price", "annual_tax_amount"]
    return split.select(
        "row_id",
        "split_name",
        "label",
        *money_cols,
        "sold_on",
        *DESCRIPTION_COLUMNS,
        *AREA_COLUMNS,
    )


def write_deduplicated_sales(sales: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite ``sales`` with each sale's most complete row and its row count, ``n_copies``.

    The deduplication key is the home ID and sale date. Only rows missing either one fall back to
    a key of all text columns. The rows to keep are selected on the keys alone, which avoids
    sorting the wide rows and, when duplicates are few, shuffling them. ``METADATA_COLUMNS`` from
    upstream jobs are preserved, but excluded from both the key and the completeness score.
    """
    require_columns(sales, ["row_id", "home_id", "sold_on"])
    sales, without_metadata = sales.drop("n_copies"), sales.drop(*METADATA_COLUMNS)
    fallback_key = array(*map(column, text_columns(without_metadata)))
    has_natural_key = isnotnull("home_id") & isnotnull("_day")
    keyed = sales.withColumn(
        "_day", parse_date(col("sold_on")).cast("string")
    ).withColumn(
        "_sale",
        to_json(
            when(has_natural_key, array("home_id", "_day")).otherwise(fallback_key)
        ),
    )
    n_non_null = sum(
        column(name).isNotNull().cast("int") for name in without_metadata.columns
    )
    completeness = struct(n_non_null, "row_id")
    duplicates = (
        with_column_no_pushdown(keyed, "_completeness", completeness)
        .groupBy("_sale")
        .agg(
            F.max("_completeness")["row_id"].alias("_winner"),
            count("*").alias("n_copies"),
        )
        .filter(col("n_copies") > 1)
    )
    deduplicated = lookup_join(keyed, duplicates, ["_sale"]).filter(
        nvl("_winner", "row_id") == col("row_id")
    )
    table = StoredTable(sales.sparkSession, f"{out_dir}/sales")
    return table.replace(
        deduplicated.drop("_day", "_sale", "_winner").fillna(1, ["n_copies"])
    )


def drop_repeated_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per sale, so repeated scrapes are not overweighted in training."""
    deduplicated = write_deduplicated_sales(
        load_sales(spark, data_dir), new_work_dir(spark, "distinct")
    )
    return select_parsed_columns(
        deduplicated, ["row_id", "home_id", "sold_on", "n_copies"]
    )


def get_or_create_raw_sales(sales: DataFrame, path: str) -> StoredTable:
    """Return the target table for rescrape upserts, seeding it from ``sales`` if it is missing."""
    table = StoredTable(sales.sparkSession, path, ["row_id"])
    if not table.exists():
        initial_metadata = {
            "scraped_at": lit(None).cast("timestamp"),
            "scrape_id": lit(None).cast("long"),
            "outcome": lit("kept"),
        }
        table.replace(sales.withColumns(initial_metadata))
    return table


def upsert_rescrapes(table: StoredTable, rescrapes: DataFrame) -> None:
    """Upsert each row's latest scrape, unless the table has the same or a newer version.

    Batches are idempotent and can arrive in any order. Only changed rows are written. A scrape
    replaces the entire row, so columns added only by deliveries or other jobs become null.
    """
    current = table.read()
    require_columns(
        rescrapes, (name for name in current.columns if name in TEXT_COLUMNS)
    )
    stored_versions = current.select(
        "row_id",
        struct(*SCRAPE_ORDER).alias("_stored"),
        col("outcome").alias("_outcome"),
    )
    # Nulls sort first in a struct, so any scrape is newer than a row that was never rescraped.
    is_newer = col("_stored").isNull() | (struct(*SCRAPE_ORDER) > col("_stored"))
    outcome = when(col("_outcome") != "inserted", "updated").otherwise("inserted")
    latest = get_latest_rows(rescrapes, ["row_id"], SCRAPE_ORDER).join(
        stored_versions, "row_id", "left"
    )
    missing_cols = {
        f.name: lit(None).cast(f.dataType) for f in current.drop(*latest.columns).schema
    }
    changed = latest.filter(is_newer).withColumns(missing_cols | {"outcome": outcome})
    table.upsert(select_columns(changed, current.columns))


def merge_rescrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rescrapes into the raw sales table, and return every row with its merge outcome."""
    table = get_or_create_raw_sales(
        load_sales(spark, data_dir), new_work_dir(spark, "raw-sales")
    )
    upsert_rescrapes(table, load_table(spark, data_dir, "house_rescrapes"))
    output_cols = ["home_id", "sold_price", "sold_on", "listed_price", "lot_size"]
    return table.read().select("row_id", "scrape_id", "outcome", *output_cols)


def _count_malformed(col_names: Sequence[str]) -> Column:
    return sum(
        is_malformed(col(name), fmt).cast("int")
        for name, fmt in get_column_formats(col_names).items()
    )
