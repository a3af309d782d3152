from collections import Counter

import numpy as np
import pytest

from salesloom.llm import queries
from salesloom.llm.logistic import (
    Calibration,
    fit_calibration,
    sample_labelled_documents,
    sigmoid,
)
from salesloom.llm.quality import score_quality, filter_by_quality, train_quality_model
from salesloom.llm.tables import read_table
from tests.llm.corpora import (
    make_documents,
    edge_case_texts,
    random_text,
    table,
    split_words,
)


def statistics_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def _make_labels(spark, rows):
    return table(spark, rows, "doc_id bigint, quality int")


def test_statistics_match_brute_force_and_only_heuristics_apply_without_labels(
    spark, rng
):
    def make_distinct_words(count, prefix):
        return " ".join(f"{prefix}{i}" for i in range(count))

    boundary_texts = [make_distinct_words(49, "a"), make_distinct_words(50, "a")]
    boundary_texts += [
        f"{make_distinct_words(25, 'a')} {make_distinct_words(n_unique, 'b')} {make_distinct_words(25, 'a')}"
        for n_unique in (49, 50)
    ]
    texts = (
        boundary_texts
        + edge_case_texts(rng)
        + ["a\n\n \n \na\na\r\n<a>|#\na", "a b", "c a b c", "c a b c"]
    )
    docs = make_documents(spark, texts)
    scored_rows = sorted(
        score_quality(
            docs, train_quality_model(docs, _make_labels(spark, []))
        ).collect()
    )
    assert [row[2:8] for row in scored_rows] == list(
        map(statistics_by_brute_force, texts)
    )
    assert [row.kept for row in scored_rows[:4]] == [False, True, False, True]
    assert all(row.kept != row.base_failed for row in scored_rows)


def test_model_is_accurate_and_calibrated_on_held_out_labels(spark, test_data):
    docs, labels = (
        read_table(spark, f"{test_data}/sf0.01", name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.where("doc_id % 3 > 0"))
    held_out_df = docs.join(labels.where("doc_id % 3 = 0"), "doc_id")
    predictions = score_quality(held_out_df, model).where("NOT base_failed").collect()
    assert np.mean([row.kept for row in predictions if row.quality]) > 0.98
    assert np.mean([row.kept for row in predictions if not row.quality]) < 0.2
    assert np.mean([(row.probability - row.quality) ** 2 for row in predictions]) < 0.02


def test_model_learns_pattern_from_labels(spark, rng):
    texts = [
        random_text(rng, 80) + " click here" * 8 * (doc_id % 2) for doc_id in range(160)
    ]
    docs = make_documents(spark, texts)
    model = train_quality_model(
        docs, _make_labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(120)])
    )
    assert sorted(
        row.doc_id for row in filter_by_quality(docs, model).collect()
    ) == list(range(0, 160, 2))


def test_sampling_respects_limit_and_skips_invalid_rows(spark):
    docs = make_documents(spark, list("abcdef"), ids=[1, 1, 2, 3, 4, None])
    labels = _make_labels(
        spark, [(1, 0), (1, 1), (2, None), (3, 0), (4, 0), (9, 1), (None, 1)]
    )
    sample_df = sample_labelled_documents(docs, labels, "quality", 3).select(
        "text", "label"
    )
    assert sorted(sample_df.collect()) == [("b", True), ("d", False), ("e", False)]
    assert sample_labelled_documents(docs, labels, "quality", 2).count() == 2


def test_calibration_recovers_known_parameters():
    generator = np.random.default_rng(1)
    scores = generator.normal(5, 3, 20_000)
    labels = generator.random(len(scores)) < sigmoid(0.8 * scores - 3)
    assert fit_calibration(scores, labels, Calibration(1, 0)) == pytest.approx(
        (0.8, -3), rel=0.05
    )
    assert fit_calibration(scores, ~labels, Calibration(1, 0)) == (1, 0)


def test_named_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = sorted(read_table(spark, sample_dir, "documents").collect())
    scored_rows = sorted(queries.judge_quality(spark, sample_dir).collect())
    assert [row[:7] for row in scored_rows] == [
        (row.doc_id, *statistics_by_brute_force(row.text)) for row in docs
    ]
    assert not any(row.kept and row.base_failed for row in scored_rows)
