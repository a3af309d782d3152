"""Test that document operators handle nulls, duplicate rows, invalid UTF-8, column name collisions and empty input."""

import pytest
from pyspark.sql import functions as F

from salesloom.llm import (
    decontamination,
    pieces,
    pii,
    quality,
    queries,
    sharding,
    simhash,
    toxicity,
)
from salesloom.llm.suffix_array import remove_repeated_bytes
from salesloom.llm.suffix_tree import remove_repeated_passages
from tests.llm.corpora import make_documents, random_text


def _make_labels(docs):
    return docs.select(
        "doc_id",
        (F.col("doc_id") % 2).alias("quality"),
        (F.col("doc_id") % 2).alias("toxic"),
    )


def _items(docs):
    return decontamination.split_items(
        docs.select(F.col("doc_id").alias("item_id"), "text")
    )


COLUMN_ADDING_OPERATORS = {
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "leaks": lambda docs: decontamination.find_leaks(docs, _items(docs)),
    "pieces": lambda docs: pieces.encode_documents(docs, queries.load_piece_model()),
    "quality": lambda docs: quality.score_quality(
        docs, quality.train_quality_model(docs, _make_labels(docs))
    ),
    "surrogates": lambda docs: pii.replace_pii(docs, "key"),
    "toxicity": lambda docs: toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, _make_labels(docs))
    ),
}
OPERATORS = {
    **COLUMN_ADDING_OPERATORS,
    "shards": lambda docs: sharding.assign_shards(docs, 3),
    "copies": simhash.find_near_duplicates,
}

OUTPUT_COLUMNS = "n_words n_removed leaks token_ids kept n_entities score shard slot fingerprint component_id".split()
INTERMEDIATE_COLUMNS = "key start starts passage label draw kind value size position offset member root a.b".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_column_collisions(spark, rng, name):
    # The email address and invalid UTF-8 bytes are synthetic test data.
    text = f"{random_text(rng, 60)} ba.1@example.com"
    docs = make_documents(
        spark,
        [text, text, text, random_text(rng, 60), None, None, "", "?"],
        ids=[1, 1, None, 2, None, 3, 4, 5],
    )
    docs = docs.withColumn(
        "text", F.replace("text", F.lit("?"), F.unhex(F.lit("61FF20C3")).cast("string"))
    )
    result_df = OPERATORS[name](
        docs.withColumns(
            dict.fromkeys(OUTPUT_COLUMNS + INTERMEDIATE_COLUMNS, F.lit("mine"))
        )
    )
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert sorted(row.doc_id or 0 for row in rows) == [0, 0, 1, 1, 2, 3, 4, 5]
    if name in COLUMN_ADDING_OPERATORS:
        assert {row[column] for row in rows for column in INTERMEDIATE_COLUMNS} == {
            "mine"
        }
        assert any(rows[0][column] != "mine" for column in OUTPUT_COLUMNS)


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no text"])
def test_handles_empty_input(spark, name, texts):
    assert len(OPERATORS[name](make_documents(spark, texts)).collect()) == len(texts)
