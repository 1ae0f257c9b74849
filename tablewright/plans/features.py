"""Feature tables and samples for the price model. Launch (test) rows are never used for fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.dates import year_month
from tablewright.functions.text import fill_missing_text
from tablewright.operators import encoding, imputation
from tablewright.operators.columns import update_where
from tablewright.operators.filters import is_train
from tablewright.operators.history import add_previous_event, add_trailing_means
from tablewright.operators.imputation import PeerGroup
from tablewright.operators.sampling import is_held_out, stratified_sample
from tablewright.plans.houses import (
    CLEANED_RECIPE,
    NUMERIC_FEATURES,
    load_sales,
    parse_for_filtering,
)
from tablewright.runtime import materialize, spread

CATEGORICAL_COLUMNS = ["home_type", "city", "zip_code", "heating"]
AMENITY_COLUMNS = ["appliances", "heating", "parking"]
ZIP_PRIOR_ROWS = 20
VOCABULARY_SIZE = 500
LOOKBACK_DAYS = 90
PEER_GROUPS = [
    PeerGroup("zip_type", ("zip_code", "home_type"), min_rows=5),
    PeerGroup("type", ("home_type",), min_rows=5),
    PeerGroup("all", (), min_rows=1),
]


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index categorical columns by training frequency; missing, rare and unseen values get 0."""
    split = CLEANED_RECIPE.split(load_sales(spark, data_dir), CATEGORICAL_COLUMNS)
    levels = encoding.get_frequent_levels(split.filter(is_train()), CATEGORICAL_COLUMNS)
    return encoding.encode_levels(split, levels).drop("label", *CATEGORICAL_COLUMNS)


def impute_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric features with exact training medians, and add missing-value indicators."""
    split = _load_numeric_split(spark, data_dir)
    medians = imputation.compute_medians(split.filter(is_train()), NUMERIC_FEATURES)
    return imputation.impute_numeric(split, medians)


def clip_and_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip numeric features to their 1st and 99th training percentiles, then standardise them."""
    split = _load_numeric_split(spark, data_dir)
    bounds = imputation.compute_percentile_bounds(
        split.filter(is_train()), NUMERIC_FEATURES, 0.01, 0.99
    )
    clipped = imputation.clip_columns(split, bounds)
    z_scores = imputation.standard_scores(clipped.filter(is_train()), NUMERIC_FEATURES)
    return clipped.select(
        "row_id", "split_name", *(z.alias(f"{c}_z") for c, z in z_scores.items())
    )


def zip_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply smoothed leave-one-out target encoding to the zip code."""
    split = CLEANED_RECIPE.split(load_sales(spark, data_dir), ["zip_code"])
    encoded = encoding.encode_leave_one_out(
        split, "zip_code", "label", is_train(), ZIP_PRIOR_ROWS
    )
    return encoded.select(
        "row_id", "split_name", "n_peers", col("level").alias("zip_level")
    )


def amenity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse multi-hot features for amenity terms found in at least 1% of training rows."""
    split = CLEANED_RECIPE.split(load_sales(spark, data_dir), AMENITY_COLUMNS)
    return encoding.multi_hot_encode(
        split, split.filter(is_train()), "row_id", AMENITY_COLUMNS
    )


def summary_word_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse counts of the top 500 unigrams and bigrams by training document frequency."""
    split = CLEANED_RECIPE.split(
        spread(load_sales(spark, data_dir), "row_id"), ["summary"]
    )
    vocabulary = encoding.build_vocabulary(
        split.filter(is_train()), "summary", VOCABULARY_SIZE
    )
    return encoding.count_vocabulary_terms(split, "row_id", "summary", vocabulary)


def recent_zip_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zip code and market-wide mean log price over the 90 days before each sale."""
    sales = _load_dated_sales(spark, data_dir, "zip_code")
    return (
        add_trailing_means(sales, "zip_code", "sold_on", "label", LOOKBACK_DAYS)
        .select("row_id", "sold_on", "n_key", "key_mean", "n_all", "all_mean")
        .toDF("row_id", "sold_on", "n_zip", "zip_level", "n_market", "market_level")
    )


def previous_sale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log price of and days since each home's previous sale, with no lookback limit."""
    sales = _load_dated_sales(spark, data_dir, "home_id")
    with_previous = add_previous_event(sales, "home_id", "sold_on", "row_id", "label")
    return with_previous.select(
        "row_id", "previous_row_id", "previous_label", "days_since", "n_earlier"
    )


def impute_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or non-positive living areas from local peers, with wider fallback groups."""
    split = CLEANED_RECIPE.split(
        load_sales(spark, data_dir), ["zip_code", "home_type", "livable_area"]
    )
    is_invalid_area = col("livable_area") <= 0
    cleaned = materialize(
        update_where(split, "livable_area", is_invalid_area, lit(None))
    )
    train = cleaned.filter(is_train())
    imputed = imputation.impute_from_peers(cleaned, train, "livable_area", PEER_GROUPS)
    return imputed.select("row_id", "livable_area", "fill_source")


def validation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 20% of training rows for validation, keeping each home in one split."""
    train = CLEANED_RECIPE.train(load_sales(spark, data_dir), ["home_id"])
    is_validation = is_held_out("row_id", 0.2, group="home_id")
    return train.select(
        "row_id", "home_id", "label", is_validation.alias("is_validation")
    )


def stratified_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted 10% training sample that covers every sale month and home type stratum."""
    train = CLEANED_RECIPE.train(load_sales(spark, data_dir), ["sold_on", "home_type"])
    strata = {
        "sale_month": year_month(col("sold_on")),
        "home_type": fill_missing_text("home_type"),
    }
    sample = stratified_sample(
        train.withColumns(strata), list(strata), "row_id", one_in=10
    )
    return sample.select("row_id", *strata, "n_stratum", "label", "weight")


def _load_numeric_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        CLEANED_RECIPE.split(load_sales(spark, data_dir), NUMERIC_FEATURES).drop(
            "label"
        )
    )


def _load_dated_sales(spark: SparkSession, data_dir: str, key_col: str) -> DataFrame:
    dated_sales = parse_for_filtering(load_sales(spark, data_dir), "sold_on").dropna(
        subset="sold_on"
    )
    return CLEANED_RECIPE.labelled(dated_sales, ["sold_on", key_col])
