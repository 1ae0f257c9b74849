"""Tests for the five-stage pipeline and for each query on empty tables. Addresses are synthetic."""

import pytest

import corpus_pipeline
from tablewright.llm import queries
from tablewright.sources.stored import read_stored
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, junk, prose, words, write_corpus


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    benchmark_text = prose(30, -1)
    clean = [(n, prose(250, n)) for n in range(100, 700)]
    low_quality = [(n, junk(250, n)) for n in range(700, 800)]
    duplicates = [(800, clean[0][1]), (801, clean[1][1] + " One more.")]
    leaks = [(802, f"{prose(90, 802)} {benchmark_text.upper()} {prose(900, -802)}")]
    pii = [(803, f"{prose(200, 803)} Write to jo [at] example [dot] com.")]
    edge_cases = [row for row in EDGE_CASE_ROWS if row[1] and len(row[1]) > 200]
    rows = clean + low_quality + duplicates + leaks + pii + EDGE_CASE_ROWS
    benchmark_items = [(0, benchmark_text), (1, words(1, 100)[0])]
    input_dir = write_corpus(
        tmp_path, rows, [(n, 1, 0) for n in range(200, 700)], benchmark_items
    )
    sequences = corpus_pipeline.run_into(
        spark, input_dir, str(tmp_path / "out")
    ).collect()

    def read_stage(stage):
        stage_df = read_stored(spark, str(tmp_path / "out" / stage))
        assert stage_df.dtypes == queries.load_documents(spark, input_dir).dtypes
        assert stage_df.filter("n_chars != length(text)").isEmpty()
        return sort_rows(stage_df.select("doc_id", "text").collect())

    deduplicated = clean + list(dict.fromkeys(edge_cases))
    redacted = [(803, f"{prose(200, 803)} Write to [EMAIL].")]
    assert read_stage("quality_rules") == sort_rows(
        clean + edge_cases + duplicates + leaks + pii
    )
    assert read_stage("near_dedup") == sort_rows(deduplicated + leaks + pii)
    assert read_stage("decontamination") == sort_rows(deduplicated + pii)
    assert read_stage("pii") == sort_rows(deduplicated + redacted)
    packed_ids = [
        [piece.doc_id] for row in sequences for piece in row.pieces if piece.start == 0
    ]
    assert sort_rows(packed_ids) == sort_rows(
        row[:1] for row in deduplicated + redacted
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run_into(
        spark, input_dir, str(tmp_path / "out")
    ).count() == len(sequences)
    assert (
        read_stored(spark, str(tmp_path / "out" / "short_items")).collect()
        == benchmark_items[1:]
    )

    monkeypatch.setitem(corpus_pipeline.SETTINGS, "tokenizer", "byte_bpe_50k.json")
    write_corpus(tmp_path, clean)
    with pytest.raises(ValueError, match="begun with other input, tokenizer"):
        corpus_pipeline.run_into(spark, input_dir, str(tmp_path / "out"))


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.personal_data_spans,
        queries.near_duplicate_groups,
        queries.license_labels,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.benchmark_leaks,
        queries.hilbert_shards,
        queries.token_file_contents,
        queries.quality_scores,
        queries.tokenizer_alignment,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
