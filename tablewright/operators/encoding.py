"""Numeric encodings for categories, term lists and free text, fitted on training rows only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    try_divide,
    unwrap_udt,
    when,
)

from tablewright.functions.text import list_terms, words
from tablewright.operators.columns import (
    column,
    unpivot_columns,
    with_column_no_pushdown,
)
from tablewright.operators.joins import lookup_join
from tablewright.operators.ranking import top_k_per_group
from tablewright.runtime import materialize_with_metrics, create_local_df

OTHER_CODE = 0


def get_frequent_levels(
    train_df: DataFrame, names: Sequence[str], max_levels: int = 30
) -> dict[str, list[str]]:
    """Return each column's top values by descending frequency, breaking ties by code point."""
    counts_df = (
        unpivot_columns(train_df, names)
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    top_levels_df = top_k_per_group(
        counts_df, ["column_name"], [desc("count"), "value"], max_levels
    )
    levels = {name: [] for name in names}
    for row in sorted(top_levels_df.collect(), key=lambda row: row.rank):
        levels[row.column_name].append(row.value)
    return levels


def encode_levels(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add ``<column>_code``: the value's 1-based level index, or 0 if null, rare or unseen."""

    def encode_column(name: str) -> Column:
        position = array_position(
            lit(list(levels[name])).cast("array<string>"), column(name)
        )
        return coalesce(position, lit(OTHER_CODE)).cast("int")

    return df.withColumns({f"{name}_code": encode_column(name) for name in levels})


def encode_leave_one_out(
    df: DataFrame, key: str, label: str, is_train: Column, prior_weight: float
) -> DataFrame:
    """Apply leave-one-out target encoding, adding ``n_peers`` and ``level``.

    ``n_peers`` counts the other training rows with the same key, and ``level`` is their mean label,
    smoothed toward the global training mean with a weight of ``prior_weight`` rows.
    """
    group_stats_df, metrics = materialize_with_metrics(
        df.filter(is_train)
        .groupBy(key)
        .agg(count(label).alias("_n"), F.sum(label).alias("_sum")),
        mean=try_divide(F.sum("_sum"), F.sum("_n")),
    )
    global_mean = lit(metrics["mean"]).cast("double")
    n_peers = coalesce(col("_n") - is_train.cast("int"), lit(0))
    peer_sum = coalesce(col("_sum") - when(is_train, col(label)).otherwise(0), lit(0))
    smoothed_mean = try_divide(
        peer_sum + global_mean * prior_weight, n_peers + prior_weight
    )
    encoded_df = lookup_join(df, group_stats_df, [key]).withColumns(
        {"n_peers": n_peers, "level": smoothed_mean}
    )
    return encoded_df.drop("_n", "_sum")


def multi_hot_encode(
    df: DataFrame,
    train_df: DataFrame,
    id_col: str,
    names: Sequence[str],
    min_percent: int = 1,
) -> DataFrame:
    """Multi-hot encode list columns in long format, with one row per input row, column and term.

    Only terms found in at least ``min_percent`` percent of the training rows are kept. ``n_train``
    counts the training rows that contain the term in that column.
    """

    def explode_terms(input_df: DataFrame) -> DataFrame:
        term = explode(list_terms(col("value"))).alias("term")
        return unpivot_columns(input_df, names, keep=[id_col]).select(
            id_col, "column_name", term
        )

    # Lists repeat across rows, so split each distinct list once. Null lists count toward the total.
    list_counts_df, metrics = materialize_with_metrics(
        unpivot_columns(train_df, names).groupBy("column_name", "value").count(),
        n_cells=F.sum("count"),
    )
    vocabulary_df = (
        list_counts_df.withColumn("term", explode(list_terms(col("value"))))
        .groupBy("column_name", "term")
        .agg(F.sum("count").alias("n_train"))
        .filter(
            col("n_train") * 100 * len(names) >= (metrics["n_cells"] or 0) * min_percent
        )
    )
    matched_df = lookup_join(
        explode_terms(df), vocabulary_df, ["column_name", "term"], "inner"
    )
    return matched_df.select(id_col, "column_name", "term", "n_train")


def build_vocabulary(train_df: DataFrame, text_col: str, size: int) -> list[str]:
    """Return the top ``size`` words and bigrams by document frequency, breaking ties by code point."""
    terms_df = _with_terms(train_df, text_col).select(
        explode(array_distinct("_terms")).alias("term")
    )
    top_terms_df = (
        terms_df.groupBy("term").count().orderBy(desc("count"), "term").limit(size)
    )
    return [row.term for row in top_terms_df.collect()]


def count_vocabulary_terms(
    df: DataFrame, id_col: str, text_col: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Return ``term``, 1-based ``term_no`` and count ``n`` for each vocabulary term found in a row."""
    vocabulary_df = create_local_df(
        df.sparkSession, enumerate(vocabulary, 1), "term_no int, term string"
    )
    # Count each row's terms into a sparse vector to avoid a shuffle. The vectorizer needs at least
    # one term, so fall back to the empty string, which never matches.
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary) or [""], "_terms", "_vector"
    )
    return (
        vectorizer.transform(_with_terms(df, text_col))
        .select(id_col, unwrap_udt("_vector").alias("_vector"))
        .select(id_col, inline(arrays_zip("_vector.indices", "_vector.values")))
        .join(broadcast(vocabulary_df), col("indices") + 1 == col("term_no"))
        .select(id_col, "term", "term_no", col("values").cast("long").alias("n"))
    )


def _with_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Drop rows with null text and add ``_terms``, the text's words and bigrams."""
    tokenized_df = with_column_no_pushdown(
        df.filter(column(text_col).isNotNull()), "_words", words(column(text_col))
    )
    bigrams_df = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(
        tokenized_df
    )
    return bigrams_df.withColumn("_terms", concat("_words", "_pairs"))
