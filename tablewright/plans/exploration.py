"""Explore prices and features: distributions, correlations, local outliers, drift and leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, year

from tablewright.functions.text import fill_missing_text
from tablewright.operators import statistics
from tablewright.operators.columns import explode_variants
from tablewright.operators.filters import is_train, train_and_test
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import QUARTILES, summarize_values
from tablewright.plans.houses import (
    CLEANED_RECIPE,
    NUMERIC_FEATURES,
    load_sales,
    parse_for_filtering,
)
from tablewright.runtime import materialize

MIN_NEIGHBORHOOD_ROWS = 8


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin positive prices on a log scale (ten bins per decade), with counts passing the filter."""
    price = col("sold_price")
    return statistics.log_histogram(
        parse_for_filtering(load_sales(spark, data_dir), "sold_price"),
        "sold_price",
        10,
        count_if(price.between(*CLEANED_RECIPE.price_bounds)).alias("n_kept"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def price_per_sqft_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and exact quartiles of price per sq ft by type, zip code, year and overall."""
    segments = explode_variants(
        _with_price_per_sqft(load_sales(spark, data_dir), "value", "sold_on"),
        "segment_kind",
        home_type={"segment": fill_missing_text("home_type")},
        zip_code={"segment": fill_missing_text("zip_code")},
        sale_year={"segment": fill_missing_text(year("sold_on").cast("string"))},
        all={"segment": lit("all")},
    )
    keys = ["segment_kind", "segment"]
    return summarize_values(segments, keys).select(*keys, "n", "mean_value", *QUARTILES)


def local_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IQR outliers in price per square foot within each zip code and home type."""
    keys = ["zip_code", "home_type"]
    sales = _with_price_per_sqft(
        load_sales(spark, data_dir).dropna(subset=keys), "price_per_sqft"
    )
    outliers = statistics.find_iqr_outliers(
        sales, keys, "price_per_sqft", MIN_NEIGHBORHOOD_ROWS
    )
    return outliers.select(
        "row_id", *keys, "side", "n_group", "price_per_sqft", "q1", "q3"
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the label and numeric columns: Pearson for all pairs, Spearman with the label."""
    feature_cols = ["tax_assessed_value", *NUMERIC_FEATURES]
    numeric_data = CLEANED_RECIPE.labelled(
        load_sales(spark, data_dir), feature_cols
    ).drop("row_id")
    return statistics.compute_correlations(numeric_data, "label")


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/test distribution drift for the label and each numeric feature."""
    split = CLEANED_RECIPE.split(load_sales(spark, data_dir), NUMERIC_FEATURES)
    drift = statistics.compute_distribution_drift(
        split, ["label", *NUMERIC_FEATURES], is_train()
    )
    return drift.withColumnRenamed("column_name", "feature")


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test sales of homes also in the training set, which can overstate model accuracy."""
    split = CLEANED_RECIPE.split(
        load_sales(spark, data_dir), ["home_id", "sold_on", "sold_price"]
    )
    train, test = train_and_test(
        materialize(split.dropna(subset="home_id").drop("label"))
    )
    train_overlap = lookup_join(
        train, test.select("home_id").distinct(), ["home_id"], "inner"
    )
    price_stats = materialize(
        train_overlap.groupBy("home_id", "sold_price").agg(
            count("*").alias("n"), F.max("sold_on").alias("latest")
        )
    )
    home_stats = price_stats.groupBy("home_id").agg(
        F.sum("n").alias("n_train_rows"), F.max("latest").alias("latest")
    )
    test_overlap = lookup_join(test, home_stats, ["home_id"], "inner")
    return lookup_join(
        test_overlap, price_stats.drop("latest"), ["home_id", "sold_price"]
    ).select(
        "row_id",
        "home_id",
        "n_train_rows",
        datediff("sold_on", "latest").alias("days_apart"),
        col("n").isNotNull().alias("same_price"),
    )


def _with_price_per_sqft(
    sales: DataFrame, output_col: str, *extra_cols: str
) -> DataFrame:
    """Return valid sales with a positive living area, adding price per sq ft as ``output_col``."""
    sales_with_area = parse_for_filtering(sales, "livable_area").filter(
        col("livable_area") > 0
    )
    labelled = CLEANED_RECIPE.labelled(
        sales_with_area,
        ["sold_price", "livable_area", "zip_code", "home_type", *extra_cols],
    )
    price_per_sqft = (col("sold_price") / col("livable_area")).alias(output_col)
    return materialize(
        labelled.select("row_id", "zip_code", "home_type", *extra_cols, price_per_sqft)
    )
