"""Tests for the n-gram quality rules and the quality and toxicity models. Insults are made up."""

import math
import random
import re
import string
import zlib
from bisect import bisect_right
from collections import Counter
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tablewright.llm import quality_classifier, queries, text_profiles, toxicity
from tablewright.llm.quality_classifier import QualityModel
from tablewright.llm.quality_rules import QualityRules
from tablewright.llm.queries_sql import TEXT_COUNTS
from tablewright.llm.text_profiles import decode_profiles, profiles_of, text_profile
from tablewright.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    sort_rows,
    junk,
    prose,
    read_rows,
    with_conflicting_columns,
    words,
    write_corpus,
)

INSULTS = ["blorgmuffin", "snarkwiddle", "quaxtrollop"]


def with_insults(insults, seed):
    tokens = words(60, seed) + random.Random(seed).choices(insults, k=3)
    return " ".join(random.Random(seed).sample(tokens, len(tokens)))


def profiles(spark, texts):
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    return docs.withColumn("profile", text_profile("text")).checkpoint()


def word_hash(word):
    return xxhash.xxh3_64_intdigest(word.encode())


def run_hash(items):
    state = len(items)
    for item in items:
        state = (state + item) * 0x9E3779B97F4A7C15 % 2**64
        state ^= state >> 32
    return state * 0x9E3779B97F4A7C15 % 2**64


def runs(items, size):
    return [items[n : n + size] for n in range(len(items) - size + 1)]


def token_hashes(text):
    punct = re.escape(string.punctuation)
    return list(map(word_hash, re.findall(rf"[{punct}]+|[^{punct} \t-\r]+", text or "")))


def scrambled(text, seed):
    rng = random.Random(seed)
    alphabets = {True: string.ascii_uppercase, False: string.ascii_lowercase}
    return "".join(rng.choice(alphabets[c.isupper()]) if c.isalpha() else c for c in text)


def toxic_probability(text, embeddings, output_weights, bias):
    hashes = []
    for word in re.findall(r"[^\W_]+", text.lower()):
        chars = list(map(ord, f"<{word}>"))
        hashes += word_hash(word), *(run_hash(ngram) for n in (3, 4, 5) for ngram in runs(chars, n))
    vectors = embeddings[[h * len(embeddings) >> 64 for h in hashes]]
    odds = np.exp(vectors.sum(axis=0, dtype=float) / max(len(hashes), 1) @ output_weights + bias)
    return odds[1] / odds.sum()


def profile_by_python(text):
    tokens = re.findall(r"[^ \t-\r]+", text)
    n_words, n_chars = max(len(tokens), 1), max(len("".join(tokens)), 1)
    trigrams = list(map(tuple, runs(tokens, 3)))
    counts = Counter(trigrams)
    stats = [
        sum(map(text.count, "#$%&*+<=>@\\^_`{|}~")) / n_words,
        sum(map(text.count, "!?")) / n_words,
        sum(map(str.isupper, text)) / n_chars,
        sum(map(text.count, string.digits)) / n_chars,
        sum(not any(map(str.isalpha, word)) for word in tokens) / n_words,
        len({n + k for n, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)}) / n_words,
        sum(left == right for left, right in pairwise(tokens)) / n_words,
        n_chars / n_words,
        len(tokens),
    ]
    features = []
    for value, edges in zip(stats, text_profiles.TEXT_STAT_THRESHOLDS.values()):
        features += (bin_id == bisect_right(edges, value) for bin_id in range(len(edges) + 1))
    bags = [
        (bits, [run_hash(ngram) >> 64 - bits for ngram in runs(token_hashes(text), size)])
        for size, bits in text_profiles.WORD_BITS.items()
    ]
    for size, bits in text_profiles.CHARACTER_BITS.items():
        ngram_codes = (int.from_bytes(ngram, "little") for ngram in runs(text.encode(), size))
        bags.append((bits, [code * 0x9E3779B1 % 2**32 >> 32 - bits for code in ngram_codes]))
    for bits, bag in bags:
        features += (math.sqrt(bag.count(bucket) / max(len(bag), 1)) for bucket in range(2**bits))
    return bytes(round(255 * feature) for feature in features)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
def test_text_counts_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(queries.quality_verdicts(spark, path), TEXT_COUNTS, path)


def test_log_ratio_matches_smoothed_multinomial_formula(spark):
    trusted_df = documents(spark, [(1, "a b " * 5000)])
    raw_df = documents(spark, [(1, "a b " * 5000), (2, "c " * 10_000)])
    rules = QualityRules.fit(trusted_df, raw_df, bits=10)

    def log_ratio(n_trusted, n_raw):
        raw_prob = (n_raw + 1) / (2 * 19_999 + 1024)
        return np.log((n_trusted + 10_240 * raw_prob) / (19_999 + 10_240) / raw_prob)

    result_df = rules.assess(documents(spark, [(1, "a b"), (2, "c c"), (3, None)])).sort("doc_id")
    expected = [log_ratio(5000, 5000), (2 * log_ratio(0, 10_000) + log_ratio(0, 9999)) / 3, 0]
    assert [row.log_ratio for row in result_df.collect()] == pytest.approx(expected)


def test_log_ratios_match_reference_ngram_counts(spark):
    texts = [*(prose(n, n) for n in range(90)), *(junk(60, n) for n in range(20))]
    texts += [text for _, text in EDGE_CASE_ROWS]
    bags = [
        [h >> 56 for h in (*hashes, *map(run_hash, runs(hashes, 2)))]
        for hashes in map(token_hashes, texts)
    ]
    trusted, raw = (Counter(b for bag in subset for b in bag) for subset in (bags[:60], bags))
    raw_probs = [(raw[bucket] + 1) / (raw.total() + 256) for bucket in range(256)]
    ratios = [(trusted[b] / raw_probs[b] + 2560) / (trusted.total() + 2560) for b in range(256)]
    docs = documents(spark, enumerate(texts))
    result_df = QualityRules.fit(docs.where("doc_id < 60"), docs, bits=8).assess(docs).sort("doc_id")
    expected = [sum(math.log(ratios[b]) for b in bag) / max(len(bag), 1) for bag in bags]
    assert [row.log_ratio for row in result_df.collect()] == pytest.approx(expected)


def test_rules_keep_unseen_prose_and_reject_junk(spark):
    good, bad = [prose(300, n) for n in range(900)], [junk(300, n) for n in range(200)]
    docs = with_conflicting_columns(documents(spark, [*enumerate(good + bad, 100), *EDGE_CASE_ROWS]))
    rules = QualityRules.fit(documents(spark, enumerate(good[:600])), docs)
    filtered_df = rules.keep(docs)
    assert filtered_df.dtypes == docs.dtypes
    long_texts = [text for _, text in EDGE_CASE_ROWS if text and len(text) > 200]
    assert sorted(row.text for row in filtered_df.collect()) == sorted(good + long_texts)
    assert rules.assess(docs).where("kept AND _verdict = 'mine'").count() == len(good + long_texts)


def test_only_count_rules_apply_without_trusted_text(spark):
    docs = documents(spark, [(1, junk(100, 0)), (2, "short")])
    rules = QualityRules.fit(documents(spark, []), docs)
    assert sort_rows(rules.assess(docs).select("doc_id", "kept", "log_ratio").collect()) == [
        (1, True, 0),
        (2, False, 0),
    ]


def test_quality_verdicts_match_sample_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert not any(row.kept and row.base_failed for row in rows)
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_toxicity_model_detects_unseen_misspelled_insults(spark):
    texts = [with_insults(INSULTS, n) if n % 5 == 0 else prose(63, n) for n in range(600)]
    labels = spark.range(600).selectExpr("id doc_id", "int(id % 5 = 0) toxic")
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    model = ToxicityModel.fit(docs, labels, max_rows=400)
    misspellings = ["blorgmufffin", "SNARKWIDLE", "quaxtr0llop"]
    test_rows = [(1, with_insults(misspellings, n)) for n in range(1000, 1020)]
    test_rows += [(0, prose(63, n)) for n in range(1000, 1020)] + [(0, None), (0, ""), (0, "!")]
    for label, score in documents(spark, test_rows).select("doc_id", model.score("text")).collect():
        assert (score >= 0.3) == label

    retrained_model = ToxicityModel.fit(docs.repartition(5), labels, max_rows=400)
    assert np.array_equal(retrained_model.embeddings, model.embeddings)
    single_class_model = ToxicityModel.fit(docs, labels.where("toxic = 0"))
    assert docs.select(single_class_model.score("text")).first()[0] == pytest.approx(0.5 / 481, rel=1e-4)


def test_toxicity_training_sample_is_deduplicated_by_doc_id(spark):
    rows = [(n, with_insults(INSULTS, n) if n % 2 else prose(63, n)) for n in range(40)]
    duplicate_id_rows = [(0, f"{rows[0][1]} {n}") for n in range(2000)] + [(1, None)]
    labels = spark.range(40).selectExpr("id doc_id", "int(id % 2) toxic")
    baseline, model = (
        ToxicityModel.fit(documents(spark, train_rows), labels, bits=12, steps=5)
        for train_rows in (rows, rows + duplicate_id_rows)
    )
    assert baseline.embeddings.any() and np.array_equal(baseline.embeddings, model.embeddings)


def test_toxicity_scores_match_softmax_of_mean_subword_embeddings(spark):
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) * 3 for shape in ((256, 4), (4, 2), 2)]
    texts = ["", "a", "Zé, zé!", *(with_insults(INSULTS, n) for n in range(10))]
    score = ToxicityModel(*parameters).score("text")
    scored_df = documents(spark, enumerate(texts)).withColumn("p", score)
    expected = [toxic_probability(text, *parameters) for text in texts]
    assert [row.p for row in scored_df.sort("doc_id").collect()] == pytest.approx(expected)


def test_toxicity_gradients_match_finite_differences():
    rng, texts = np.random.default_rng(1), ["you blorgmuffin", prose(4, 1), "", "so so"]
    parameters = [rng.normal(size=shape) for shape in ((16, 3), (3, 2), 2)]
    labels, weights = np.array([1, 0, 0, 1]), np.array([0.3, 2.0])

    def compute_loss():
        scores = np.array([toxic_probability(text, *parameters) for text in texts])
        return -weights[labels] @ np.log(np.where(labels, scores, 1 - scores))

    gradients = toxicity._compute_gradients(parameters, toxicity._SubwordBags.of(pa.array(texts), 4), labels, weights)
    base_loss = compute_loss()
    for param, gradient in zip(parameters, gradients):
        for index in np.ndindex(param.shape):
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(gradient[index], abs=1e-5)
            param[index] -= 1e-7


def test_training_updates_all_embeddings_for_texts_within_byte_budget(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_MINIBATCH_BYTES", 1)
    # At the default learning rate, some texts would reach zero error before their minibatch runs.
    monkeypatch.setattr(toxicity, "_EMBEDDING_RATE", 1)
    texts = [with_insults(INSULTS, n) if n % 2 else prose(63, n) for n in range(40)]
    docs = documents(spark, enumerate([*texts, "huge " * 9000, "vast " * 9000]))
    labels = spark.range(42).selectExpr("id doc_id", "int(id % 2) toxic")
    model = ToxicityModel.fit(docs, labels, max_bytes=40_000, bits=16, epochs=1, steps=2)
    expected_buckets = toxicity._SubwordBags.of(pa.array(texts), 16).buckets
    assert set(np.flatnonzero(model.embeddings.any(axis=1))) == set(expected_buckets)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_dir):
    path = str(Path(sample_dir).with_name("sf0.1"))
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(path, "labels")}
    predictions = queries.toxicity_scores(spark, path).where("held_out").collect()
    confusion = Counter((labels.get(row.doc_id), row.predicted) for row in predictions)
    recall, precision = (confusion[1, 1] / (confusion[1, 1] + confusion[n, 1 - n]) for n in (1, 0))
    assert recall > 0.9 and precision > 0.9


def test_vectorized_profiles_match_python_reference():
    texts = [*(text or "" for _, text in EDGE_CASE_ROWS[:-1]), "a", "ab", "12 + 30 = 42"]
    texts += [make_text(7 * n, n) for make_text in (prose, junk) for n in range(20)]
    assert profiles_of(pa.array(texts)).to_pylist() == list(map(profile_by_python, texts))


def test_risk_and_gradient_are_aggregated_over_all_rows(spark):
    texts = [(junk if n % 4 == 0 and n >= 30 else prose)(40, n) for n in range(100)]
    features = decode_profiles(profiles_of(pa.array(texts)))
    weights, direction = np.random.default_rng(0).normal(0, 0.3, (2, features.shape[1]))

    def compute_risk(weights):
        scores = [1 / (1 + math.exp(-row @ weights)) for row in features]
        trusted_mean, unlabelled_mean = np.mean(scores[:30]), np.mean(scores[30:])
        return np.array([0.7 * (1 - trusted_mean), unlabelled_mean - 0.7 * trusted_mean])

    train_df = profiles(spark, texts).selectExpr("profile", "doc_id < 30").repartition(20)
    risk_terms = partial(quality_classifier.risk_terms, weights, [1 / 70, 0.7 / 30])
    actual = quality_classifier._tree_sum(train_df, risk_terms)
    slopes = (compute_risk(weights + 1e-6 * direction) - compute_risk(weights - 1e-6 * direction)) / 2e-6
    assert actual[:2, 0] == pytest.approx(compute_risk(weights))
    assert actual[:2, 1:] @ direction == pytest.approx(slopes, rel=1e-5)


def test_quality_model_separates_scrambled_text_from_real_prose(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir)}
    good = [texts[row["doc_id"]] for row in read_rows(sample_dir, "labels") if row["quality"]]
    noise = [scrambled(text, n) for n, text in enumerate(good[:100])]
    unlabelled_df = profiles(spark, [*noise, *texts.values()])
    model = QualityModel.fit(profiles(spark, good[100:]), unlabelled_df)
    scores = dict(unlabelled_df.select("text", model.score("profile")).collect())
    assert np.mean([scores[text] < 0.5 for text in noise]) >= 0.95
    assert np.mean([scores[text] >= 0.5 for text in good[:100]]) >= 0.95


@pytest.mark.parametrize("good_share", [0.3, 0.8])
def test_quality_model_learns_prior_and_classes_without_negative_labels(spark, good_share):
    n_good = int(1500 * good_share)
    lengths = [30 + n * 7 % 300 for n in range(1500)]
    texts = [(prose if n < n_good else junk)(length, n) for n, length in enumerate(lengths)]
    trusted_texts = [prose(length, -n) for n, length in enumerate(lengths[:600])]
    unlabelled_df = profiles(spark, texts)
    model = QualityModel.fit(profiles(spark, trusted_texts), unlabelled_df)
    assert model.prior == pytest.approx(good_share, abs=0.05)
    scores = unlabelled_df.select("doc_id", model.score("profile")).collect()
    assert np.mean([(score >= 0.5) == (n < n_good) for n, score in scores]) > 0.98


def test_quality_score_is_neutral_without_trusted_rows(spark):
    df = profiles(spark, ["some text", None])
    model = QualityModel.fit(profiles(spark, []), df)
    assert [row[0] for row in df.select(model.score("profile")).collect()] == [0.5, 0.5]


@pytest.mark.parametrize(
    ("query", "label", "fold", "n_folds", "threshold", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 2, 4, 0.3, 0.9),
        (queries.quality_scores, "quality", 1, 3, 0.5, 0.97),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, fold, n_folds, threshold, accuracy
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % n_folds == fold

    labels = read_rows(sample_dir, "labels")
    results = {row.doc_id: row for row in query(spark, sample_dir).collect()}
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in results.items())
    assert all(row.predicted == (row.score >= threshold) for row in results.values())
    held_out = [row for row in labels if is_held_out(row["doc_id"])]
    assert np.mean([results[row["doc_id"]].predicted == row[label] for row in held_out]) >= accuracy

    texts = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir)]
    label_rows = (tuple(row.values()) for row in labels)
    corrupted_labels = [(row[0], 1, 1) if is_held_out(row[0]) else row for row in label_rows]
    rerun_rows = query(spark, write_corpus(tmp_path, texts, corrupted_labels)).collect()
    assert all(row.score == pytest.approx(results[row.doc_id].score) for row in rerun_rows)


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_every_row_in_edge_case_corpus(spark, odd_corpus, query):
    rows = query(spark, odd_corpus).collect()
    assert sort_rows([row.doc_id] for row in rows) == sort_rows(row[:1] for row in EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)
