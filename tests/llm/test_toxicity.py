"""Test toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesloom.llm import queries
from salesloom.llm.tables import read_table
from salesloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.corpora import make_documents, edge_case_texts, random_text, table

MODEL = ToxicityModel(
    {"idiot": 1.0, "loser": 0.5, "trash": 0.25, "shut up": 0.75},
    ["trash can", "idiot-proof"],
)


def _collect_scores(spark, texts, model=MODEL):
    return sorted(score_toxicity(make_documents(spark, texts), model).collect())


def test_matches_obfuscated_terms_and_ignores_allowlisted_phrases(spark):
    expected_counts = {
        "IDIOT!! idiot$$$ (idiot)": 3,
        "1d10t id!ot ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭": 4,
        "іdіоt, with Cyrillic letters, and id\u200biot, with an invisible one": 2,
        "l0$er 1oser tr@sh 7r45h": 4,
        "shut \n up": 1,
        "closer losers idiots ioser ldlot shut": 0,
        "up": 0,
        "an idiot-proof trash can": 0,
        "trash trash can trash": 2,
        "!@$": 0,
    }
    assert {
        row.text: row.n_matches for row in _collect_scores(spark, list(expected_counts))
    } == expected_counts


def test_ambiguous_homoglyphs_are_resolved_per_term(spark):
    model = ToxicityModel(
        dict.fromkeys(["moron", "vile", "ugly", "shut up", "ανόητος"], 1.0)
    )
    expected_counts = {
        "ΜΟRΟΝ UGLΥ SΗUΤ UΡ, with Greek capitals": 3,
        "moroη νile υgly μgly, with small Greek letters": 4,
        "ᴍᴏʀᴏɴ mօrօո vıle ugӏy": 4,
        "ανόητος Ανόητος ΑΝΌΗΤΟΣ": 3,
        "morov uoroh nile mglu": 0,
    }
    assert {
        row.text: row.n_matches
        for row in _collect_scores(spark, list(expected_counts), model)
    } == expected_counts


def test_density_is_weight_per_word_and_score_increases_with_density(spark, rng):
    docs = [
        rng.choices("idiot loser trash ba ce".split(), [1, 1, 1, 40, 40], k=size)
        for size in range(0, 200, 5)
    ]
    scored_rows = _collect_scores(spark, list(map(" ".join, docs)))
    expected = [
        sum(MODEL.lexicon.get(word, 0) for word in words) / (len(words) + 10)
        for words in docs
    ]
    assert [row.density for row in scored_rows] == pytest.approx(expected)
    scores = [row.score for row in sorted(scored_rows, key=lambda row: row.density)]
    assert scores == sorted(scores) and 0 < scores[0] < 0.3 < scores[-1] <= 1


def test_edge_case_texts_get_minimum_score_and_long_texts_are_not_truncated(spark, rng):
    *non_toxic_rows, long_row = _collect_scores(
        spark, edge_case_texts(rng) + ["ba " * 400_000 + "idiot"]
    )
    assert len({row.score for row in non_toxic_rows}) == 1 and long_row.n_matches == 1
    assert _collect_scores(spark, ["idiot"], ToxicityModel({}, []))[0].n_matches == 0


def test_training_adds_predictive_terms_and_drops_non_toxic_seed_terms(spark, rng):
    texts = [
        f"{random_text(rng, 60)} {'grobnik gr0bnik' if doc_id % 5 == 0 else 'trash'}"
        for doc_id in range(400)
    ]
    labels = table(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)],
        "doc_id long, toxic int",
    )
    model = train_toxicity_model(make_documents(spark, texts), labels, MODEL)
    assert model.lexicon.keys() == {"idiot", "loser", "shut up", "grobnik"}
    assert [row.score >= 0.3 for row in _collect_scores(spark, texts, model)] == [
        doc_id % 5 == 0 for doc_id in range(400)
    ]
    assert (
        train_toxicity_model(make_documents(spark, texts), labels.limit(0), MODEL)
        == MODEL
    )


def test_named_query_is_accurate_on_held_out_labels(spark, test_data):
    data_dir = f"{test_data}/sf0.1"
    rows = (
        queries.score_toxicity(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.9
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    scored_df = queries.score_toxicity(spark, sample_dir)
    labels = read_table(spark, sample_dir, "labels").join(scored_df, "doc_id")
    flipped_labels = labels.withColumn(
        "toxic", F.abs(F.col("toxic") - F.col("held_out").cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(queries.score_toxicity(spark, str(tmp_path)).collect()) == sorted(
        scored_df.collect()
    )
