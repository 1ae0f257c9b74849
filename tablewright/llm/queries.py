"""Queries that run each corpus operator on a data directory and return verifiable columns.

``data_dir`` holds ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark``
(``item_id``, ``text``), each as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tablewright.llm.decontamination import find_contamination
from tablewright.llm.license_rules import RULES
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.minmax import Similarity
from tablewright.llm.near_duplicates import find_near_duplicates
from tablewright.llm.packing import split_documents, assign_sequences
from tablewright.llm.pii import KINDS, pii_spans
from tablewright.llm.quality_classifier import QualityModel
from tablewright.llm.quality_rules import QualityRules
from tablewright.llm.sharding import assign_shards
from tablewright.llm.text_profiles import text_profile
from tablewright.llm.token_alignment import align_tokenizers
from tablewright.llm.token_files import write_token_files
from tablewright.llm.tokenizing import Vocabulary, tokenizer_path
from tablewright.llm.toxicity import ToxicityModel
from tablewright.llm.words import use_small_batches
from tablewright.operators.joins import lookup_join, measured
from tablewright.runtime import new_work_dir, spread
from tablewright.sources.tables import load_table

BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return spread(load_table(spark, data_dir, "documents"), "doc_id")


def filter_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` has a quality label of 1."""
    trusted_ids = labels.filter("quality = 1").select("doc_id").distinct()
    return lookup_join(docs, trusted_ids, ["doc_id"], "left_semi")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return their positions."""
    vocabulary = Vocabulary(spark, tokenizer_path("word_bpe_49k.json"), end_id=1)
    chunks = split_documents(load_documents(spark, data_dir), vocabulary)
    checksum = crc32("ids").alias("ids_crc32")
    return assign_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plain PII counts and digest, and all spans, obfuscated or not."""

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    plain_spans = F.filter("found", lambda span: ~span["disguised"])
    spans_df = load_documents(spark, data_dir).select(
        "doc_id", pii_spans("text").alias("found")
    )
    return spans_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose three-word shingles overlap by at least 85%."""
    return find_near_duplicates(
        load_documents(spark, data_dir), Similarity(words=3, percent=85)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``BASE_PHRASES`` match positions and all detected licences."""
    base_rules = [
        index for index, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    base_matches = F.filter("matches", lambda match: match["rule"].isin(base_rules))

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it resembles the trusted documents."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    rules = QualityRules.fit(
        filter_trusted_documents(docs, load_table(spark, data_dir, "labels")), docs
    )
    return rules.assess(docs).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on three quarters of the labels."""
    docs = load_documents(spark, data_dir)
    held_out = _in_fold(2, n_folds=4)
    model = ToxicityModel.fit(
        docs, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, model.score("text"), threshold=0.3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, allowing edits to 20% of an item's words."""
    docs = load_documents(spark, data_dir)
    benchmark = load_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        array_min("matches.distance").alias("min_distance"),
        "matches",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal row count, clustered by language, source and size."""
    text = coalesce("text", lit("")).cast("binary")
    metadata = load_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    sharded = assign_shards(
        metadata, ["lang", "source", "size"], 40, ties=["text_crc32", "doc_id"]
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bit-packed token files, then read them back and summarise each document."""
    use_small_batches(spark)
    vocabulary = Vocabulary(spark, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    docs = load_table(spark, data_dir, "documents")
    stored = write_token_files(
        docs, vocabulary, new_work_dir(spark, "tokens")
    ).documents(spark)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on two thirds of the positive labels and no negatives."""
    docs = load_documents(spark, data_dir)
    held_out = _in_fold(1, n_folds=3)
    profiles = measured(
        docs.select("doc_id", text_profile("text").alias("profile"))
    ).rows
    trusted = filter_trusted_documents(
        profiles, load_table(spark, data_dir, "labels").filter(~held_out)
    )
    model = QualityModel.fit(trusted, profiles)
    return _predict_held_out(profiles, held_out, model.score("profile"), threshold=0.5)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the alignment of each document's byte-level and SentencePiece tokenizations."""
    use_small_batches(spark)
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    alignment = align_tokenizers(docs, *paths)
    digest = when(octet_length("links") > 0, sha2(alignment.groups(), 256)).otherwise(
        ""
    )
    return alignment.measure(docs, groups_sha256=digest)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
