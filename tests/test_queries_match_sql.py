"""Check each exact query against its reference SQL in DuckDB."""

import pytest

from tablewright.operators.joins import BROADCAST_BYTES_SETTING
from tablewright.plans import (
    cleaning,
    cleaning_sql,
    conventions,
    conventions_sql,
    demand,
    demand_sql,
    estimates,
    estimates_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    yardsticks,
    yardsticks_sql,
)
from tablewright.streaming import final_tables_sql, loads, prices, scrapes
from tests.support import (
    assert_same_table,
    run_queries,
    run_sql,
    selected_queries,
    settings,
)

SQL_BY_QUERY = {
    conventions.infer_date_formats: conventions_sql.DATES_BY_RANKED_FORMAT,
    conventions.unify_category_spellings: conventions_sql.NORMALIZED_CATEGORIES,
    cleaning.parse_money_columns: cleaning_sql.MONEY_IN_DOLLARS,
    cleaning.parse_area_columns: cleaning_sql.AREAS_IN_SQUARE_FEET,
    cleaning.parse_and_expand_dates: cleaning_sql.SALE_DATE_PARTS,
    cleaning.clean_house_table: cleaning_sql.CLEANED_TABLE,
    cleaning.baseline_split: cleaning_sql.BASELINE_SPLIT,
    cleaning.cleaned_split: cleaning_sql.CLEANED_SPLIT,
    cleaning.drop_repeated_scrapes: cleaning_sql.DEDUPLICATED_SALES,
    cleaning.merge_rescrapes: cleaning_sql.MERGED_SALES,
    features.encode_categories: features_sql.CATEGORY_CODES,
    features.impute_numeric_features: features_sql.MEDIAN_IMPUTED_FEATURES,
    features.clip_and_scale_features: features_sql.STANDARD_SCORES,
    features.zip_target_encoding: features_sql.ZIP_PRICE_LEVELS,
    features.amenity_features: features_sql.AMENITY_TERMS,
    features.summary_word_features: features_sql.SUMMARY_TERM_COUNTS,
    features.recent_zip_price_level: features_sql.RECENT_PRICE_LEVELS,
    features.previous_sale_features: features_sql.PREVIOUS_SALES,
    features.impute_by_neighborhood: features_sql.PEER_IMPUTED_AREAS,
    exploration.price_histogram: exploration_sql.PRICE_BINS,
    exploration.price_per_sqft_summary: exploration_sql.PRICE_PER_SQFT_BY_SEGMENT,
    exploration.local_price_outliers: exploration_sql.LOCAL_OUTLIERS,
    exploration.feature_correlations: exploration_sql.CORRELATIONS,
    exploration.train_test_drift: exploration_sql.DRIFT,
    exploration.split_leakage_audit: exploration_sql.LEAKED_HOMES,
    estimates.align_estimates_with_labels: estimates_sql.ALIGNED_ESTIMATES,
    estimates.estimate_leaderboard: estimates_sql.MODEL_RANKING,
    estimates.error_by_segment: estimates_sql.SEGMENT_ERRORS,
    estimates.largest_errors: estimates_sql.WORST_ESTIMATES,
    estimates.paired_model_comparison: estimates_sql.MODEL_PAIRS,
    yardsticks.type_mean_baseline: yardsticks_sql.TYPE_MEAN_ERRORS,
    yardsticks.rolling_launch_backtest: yardsticks_sql.ERRORS_PER_LAUNCH,
    yardsticks.nearest_comparables: yardsticks_sql.COMPARABLE_PRICES,
    demand.demand_daily_series: demand_sql.GAP_FILLED_SERIES,
    demand.demand_lag_features: demand_sql.LAGGED_UNITS,
    demand.demand_smoothing_per_series: demand_sql.SMOOTHED_LEVELS,
    demand.demand_seasonal_baseline: demand_sql.SEASONAL_FORECASTS,
    scrapes.stream_clean_rescrapes: final_tables_sql.CLEANED_RESCRAPES,
    scrapes.stream_missing_value_monitor: final_tables_sql.DAILY_NULL_COUNTS,
    prices.stream_launch_error: final_tables_sql.DAILY_LAUNCH_ERRORS,
    loads.stream_weekly_demand: final_tables_sql.WEEKLY_UNITS,
}

# Simulate a cluster with lookup tables too large to broadcast and a time zone far from UTC.
ADVERSARIAL_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request, spark):
    with settings(spark, ADVERSARIAL_SETTINGS if request.param == "odd_dir" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_queries(spark, data_dir, selected_queries(request))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, data_dir, query):
    assert_same_table(results[query].result(), run_sql(SQL_BY_QUERY[query], data_dir))
