"""Column definitions for the scraped house tables and two recipes for preparing training data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tablewright.functions.parsing import log_label, parse
from tablewright.operators.columns import (
    parse_columns,
    require_columns,
    select_columns,
    text_columns,
    with_column_no_pushdown,
)
from tablewright.operators.date_formats import with_iso_dates
from tablewright.operators.filters import (
    SplitDates,
    drop_outliers,
    filter_between,
    in_period,
    is_outlier,
    time_split,
)
from tablewright.operators.profiling import count_where
from tablewright.sources.tables import load_table

TEXT_COLUMNS = (
    "home_id sold_price sold_on home_type year_built bedrooms bathrooms livable_area lot_size "
    "listed_price tax_assessed_value annual_tax_amount listed_on last_sold_price last_sold_on "
    "address city zip_code state_code heating cooling parking appliances flooring laundry "
    "garage_spaces school_score hoa_fee pool virtual_tour summary"
).split()

# Lineage metadata added by jobs. These columns are not home attributes and are never pruned.
LINEAGE_COLUMNS = ["source_name", "source_id", "record_no", "n_deliveries"]
METADATA_COLUMNS = [
    *"row_id scrape_id scraped_at outcome n_copies n_changed".split(),
    *LINEAGE_COLUMNS,
]

# Maps headers in the CSV and Feather source files to column names.
HEADER_TO_COLUMN = {
    "Id": "home_id",
    "Sold Price": "sold_price",
    "Sold On": "sold_on",
    "Summary": "summary",
    "Type": "home_type",
    "Year built": "year_built",
    "Bedrooms": "bedrooms",
    "Bathrooms": "bathrooms",
    "Total interior livable area": "livable_area",
    "Lot size": "lot_size",
    "Listed Price": "listed_price",
    "Tax assessed value": "tax_assessed_value",
    "Annual tax amount": "annual_tax_amount",
    "Zip": "zip_code",
}
COLUMN_TO_HEADER = {name: header for header, name in HEADER_TO_COLUMN.items()}

MONEY_COLUMNS = [
    "sold_price",
    "listed_price",
    "tax_assessed_value",
    "annual_tax_amount",
]
AREA_COLUMNS = ["livable_area", "lot_size"]
DATE_COLUMN_NAMES = ["sold_on", "listed_on", "last_sold_on"]
BUILDING_FEATURES = ["year_built", "bedrooms", "bathrooms"]
AMOUNT_FEATURES = ["listed_price", "annual_tax_amount", *AREA_COLUMNS]
NUMERIC_FEATURES = [*AMOUNT_FEATURES, *BUILDING_FEATURES]

COLUMN_FORMATS = {
    **dict.fromkeys([*MONEY_COLUMNS, "last_sold_price"], "money"),
    **dict.fromkeys(AREA_COLUMNS, "area"),
    **dict.fromkeys([*BUILDING_FEATURES, "garage_spaces", "school_score"], "number"),
    **dict.fromkeys(DATE_COLUMN_NAMES, "date"),
}

# Valid ranges for labels (log10 dollars) and lots (square feet), and the two-week launch window.
LABEL_BOUNDS = (4, 8)
LOT_BOUNDS = (10, 10_000)
LAUNCH_START = date(2021, 2, 15)
LAUNCH_END = date(2021, 3, 1)

# Date formats in priority order: one list for all date columns, or a list per column.
DateFormats = Sequence[str] | Mapping[str, Sequence[str]]


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "house_sales")


def get_column_formats(columns: Iterable[str]) -> dict[str, str]:
    return {name: COLUMN_FORMATS[name] for name in columns if name in COLUMN_FORMATS}


def with_date_formats(sales: DataFrame, formats: DateFormats) -> DataFrame:
    """Normalize date columns so the given formats are tried, in order, before the defaults."""
    formats_by_column = (
        formats
        if isinstance(formats, Mapping)
        else dict.fromkeys(DATE_COLUMN_NAMES, formats)
    )
    return with_iso_dates(sales, formats_by_column) if formats else sales


def select_parsed_columns(
    sales: DataFrame, columns: Sequence[str], errors: str = "coerce"
) -> DataFrame:
    """Select the given columns, parsing money, area, number and date values."""
    return parse_columns(
        select_columns(sales, columns), get_column_formats(columns), errors
    )


def parse_for_filtering(sales: DataFrame, *columns: str) -> DataFrame:
    """Parse filter columns in place, blocking predicate pushdown so each is parsed once per row."""
    require_columns(sales, columns)
    for name in text_columns(sales):
        if name in columns:
            sales = with_column_no_pushdown(
                sales, name, parse(col(name), COLUMN_FORMATS[name])
            )
    return sales


@dataclass(frozen=True)
class Recipe:
    """The row filters, train/test split, label and features for a price model.

    The label is ``log10(sold_price + label_offset)``. Rows are processed independently, so
    preparing sales never shuffles, and each filter runs before the next column is parsed.
    """

    name: str
    features: tuple[str, ...]
    label_offset: int
    lot_bounds: tuple[float, float] | None
    dates: SplitDates

    @property
    def kinds(self) -> dict[str, str]:
        return {name: COLUMN_FORMATS.get(name, "category") for name in self.features}

    @property
    def filter_columns(self) -> list[str]:
        return ["sold_on", "sold_price", *(["lot_size"] if self.lot_bounds else [])]

    @property
    def needed_columns(self) -> list[str]:
        return list(dict.fromkeys(["row_id", *self.filter_columns, *self.features]))

    @property
    def price_bounds(self) -> list[int]:
        """The label bounds converted to dollars so that comparisons are exact."""
        return [10**bound - self.label_offset for bound in LABEL_BOUNDS]

    def with_dates(self, **dates: date) -> Recipe:
        return replace(self, dates=replace(self.dates, **dates))

    def label(self) -> Column:
        return log_label(col("sold_price"), self.label_offset)

    def has_odd_lot(self, parsed_df: DataFrame) -> Column:
        return (
            is_outlier(parsed_df, "lot_size", *self.lot_bounds)
            if self.lot_bounds
            else lit(False)
        )

    def accepts(self, parsed_df: DataFrame) -> Column:
        """Return a non-null predicate matching the parsed rows that ``labelled`` would keep."""
        has_valid_price = coalesce(
            col("sold_price").between(*self.price_bounds), lit(False)
        )
        return has_valid_price & ~self.has_odd_lot(parsed_df)

    def labelled(
        self,
        sales: DataFrame,
        columns: Sequence[str] = (),
        as_stored: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``row_id``, ``label`` and the given columns for valid sales of any date.

        ``columns`` are parsed; ``as_stored`` columns are passed through unchanged.
        """
        sales = parse_for_filtering(sales, "sold_price")
        sales = filter_between(sales, "sold_price", *self.price_bounds)
        if self.lot_bounds:
            sales = parse_for_filtering(sales, "lot_size")
            sales = drop_outliers(sales, "lot_size", *self.lot_bounds)
        sales = sales.withColumn("label", self.label())
        selected_df = select_columns(sales, ["row_id", "label", *columns, *as_stored])
        return parse_columns(selected_df, get_column_formats(columns))

    def split(
        self,
        sales: DataFrame,
        columns: Sequence[str] | None = None,
        as_stored: Sequence[str] = (),
    ) -> DataFrame:
        """Return the ``labelled`` train and test rows with ``split_name``.

        ``columns`` defaults to the recipe's features.
        """
        split_df = time_split(
            parse_for_filtering(sales, "sold_on"), "sold_on", self.dates
        )
        columns = self.features if columns is None else columns
        return self.labelled(split_df, ["split_name", *columns], as_stored)

    def sold_between(
        self, sales: DataFrame, start: date, end: date, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``labelled`` sales from ``start`` (inclusive) to ``end`` (exclusive)."""
        parsed_df = parse_for_filtering(sales, "sold_on")
        return self.labelled(
            parsed_df.filter(in_period(col("sold_on"), start, end)), columns
        )

    def train(self, sales: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        return self.sold_between(
            sales, self.dates.train_start, self.dates.test_start, columns
        )

    def test(self, sales: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        return self.sold_between(
            sales, self.dates.test_start, self.dates.test_end, columns
        )

    def stage_counts(self, sales: DataFrame) -> DataFrame:
        """Count rows per stage; ``train``, ``test``, ``undated``, ``unused`` sum to ``priced``."""
        parsed_df = parse_for_filtering(sales, *self.filter_columns)
        counts = count_where(parsed_df, self.stages(parsed_df), "stage")
        return counts.select(lit(self.name).alias("recipe"), "*")

    def stages(self, parsed_df: DataFrame) -> dict[str, Column]:
        """Return each stage's row predicate. The ``filter_columns`` must already be parsed."""
        is_valid = self.accepts(parsed_df)
        sale_date = col("sold_on")
        split_name = self.dates.split_name(sale_date)
        predicates = {"raw": lit(True)}
        if self.lot_bounds:
            predicates["lot_outliers"] = self.has_odd_lot(parsed_df)
            predicates["lot_kept"] = ~predicates["lot_outliers"]
        return predicates | {
            "priced": is_valid,
            "train": is_valid & (split_name == "train"),
            "test": is_valid & (split_name == "test"),
            "undated": is_valid & sale_date.isNull(),
            "unused": is_valid & sale_date.isNotNull() & split_name.isNull(),
        }


BASELINE_RECIPE = Recipe(
    name="baseline",
    features=("sold_on", "home_type", *BUILDING_FEATURES),
    label_offset=1,
    lot_bounds=None,
    dates=SplitDates(date(2021, 1, 1), LAUNCH_START, LAUNCH_END),
)

CLEANED_RECIPE = Recipe(
    name="cleaned",
    features=("sold_on", "home_type", *NUMERIC_FEATURES),
    label_offset=0,
    lot_bounds=LOT_BOUNDS,
    dates=SplitDates(date(2020, 6, 1), LAUNCH_START, LAUNCH_END),
)
