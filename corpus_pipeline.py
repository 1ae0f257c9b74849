"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` Parquet tables. Every stage except the last preserves
its input columns, regardless of their names. Empty input produces empty output, and no stage
truncates long texts.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, length, xxhash64

from tablewright import __version__
from tablewright.llm.decontamination import (
    MIN_ITEM_WORDS,
    drop_contaminated,
    short_items,
)
from tablewright.llm.minmax import Similarity
from tablewright.llm.near_duplicates import drop_near_duplicates
from tablewright.llm.packing import pack_documents
from tablewright.llm.pii import redact
from tablewright.llm.quality_rules import QualityRules
from tablewright.llm.queries import load_documents, filter_trusted_documents
from tablewright.llm.tokenizing import Vocabulary, tokenizer_path
from tablewright.llm.words import use_small_batches
from tablewright.runtime import build_session, new_work_dir
from tablewright.sources import folders
from tablewright.sources.stored import StoredTable
from tablewright.sources.tables import load_table, table_path

INPUT_TABLES = ("documents", "labels", "benchmark")
SETTINGS = {
    "similarity": {"words": 5, "percent": 80},
    "leaks": {"min_words": MIN_ITEM_WORDS, "error_percent": 20},
    "tokenizer": "word_bpe_49k.json",
}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or dissimilar to the trusted documents.

    Filtering depends only on the text, so duplicate rows get the same result. Texts exactly at
    the threshold are kept.
    """
    use_small_batches(spark)
    trusted_docs = filter_trusted_documents(docs, load_table(spark, sf_dir, "labels"))
    return QualityRules.fit(trusted_docs, docs).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per group.

    Null ids sort last, and only one of any duplicate or tied rows is kept. Rows with null text
    are always kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, Similarity(**SETTINGS["similarity"]))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an exact or fuzzy match of a benchmark item.

    Rows with null text are kept, and duplicate rows get the same result. Benchmark items shorter
    than eight words are ignored.
    """
    use_small_batches(spark)
    return drop_contaminated(
        docs, load_table(spark, sf_dir, "benchmark"), **SETTINGS["leaks"]
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type and recompute ``n_chars``, preserving all rows and null texts."""
    use_small_batches(spark)
    masked_docs = redact(docs)
    if "n_chars" not in docs.columns:
        return masked_docs
    return masked_docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into padded sequences of 2,048 token ids.

    Null text is treated as empty, longer texts are split into chunks, and duplicate rows are
    each packed.
    """
    use_small_batches(spark)
    return pack_documents(
        docs, Vocabulary(spark, tokenizer_path(SETTINGS["tokenizer"]), end_id=1)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, in a new folder under ``spark.checkpoint.dir``."""
    return run_into(spark, sf_dir, new_work_dir(spark, "corpus"))


def run_into(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Run the pipeline, writing each stage's output under ``out_dir``.

    Reruns skip completed stages. A directory created with different input files or settings is
    rejected. The ``short_items`` output lists benchmark items too short for decontamination.
    """
    _ensure_manifest_matches(spark, out_dir, _build_run_manifest(spark, sf_dir))
    short_items_table = StoredTable(spark, f"{out_dir}/short_items")
    if not short_items_table.exists():
        benchmark = load_table(spark, sf_dir, "benchmark")
        short_items_table.replace(
            short_items(benchmark, SETTINGS["leaks"]["min_words"])
        )
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        table = StoredTable(spark, f"{out_dir}/{name}")
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs


def _build_run_manifest(spark: SparkSession, sf_dir: str) -> dict:
    """Return the run settings and a digest of input file paths, sizes and modification times."""
    paths = [table_path(sf_dir, name) for name in INPUT_TABLES]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime")
    (digest,) = files.agg(F.hex(bit_xor(file_hash))).first()
    stage_names = [name for name, _ in STAGES]
    return {
        "input": digest,
        "stages": stage_names,
        "library_version": __version__,
    } | SETTINGS


def _ensure_manifest_matches(
    spark: SparkSession, out_dir: str, description: dict
) -> None:
    path = f"{out_dir}/run.json"
    if not folders.exists(spark, path):
        if any(folders.exists(spark, f"{out_dir}/{name}") for name, _ in STAGES):
            raise ValueError(
                f"{out_dir} holds stages of an unknown run; use a new folder"
            )
        folders.write_json(spark, path, description)
    saved_manifest = folders.read_json(spark, path)
    if changed_keys := [
        key for key, value in description.items() if saved_manifest.get(key) != value
    ]:
        raise ValueError(
            f"{out_dir} was begun with other {', '.join(changed_keys)}; use a new folder"
        )


if __name__ == "__main__":
    parser = ArgumentParser(description=run_into.__doc__)
    parser.add_argument("sf_dir", help="the folder of the input tables")
    parser.add_argument("out_dir")
    run_into(build_session(), **vars(parser.parse_args()))
