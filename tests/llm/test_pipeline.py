import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from salesloom.llm.queries import load_piece_model
from salesloom.llm.tables import SCHEMAS, read_table
from salesloom.scratch import materialise
from tests.llm.corpora import random_text, table

STAGES = dict(corpus_pipeline.STAGES)


def _make_documents(spark, rows):
    return table(
        spark,
        [(*row, None, None, len(row[1] or "")) for row in rows],
        SCHEMAS["documents"],
    )


def test_each_stage_processes_previous_stage_output(spark, rng, tmp_path):
    clean_text = random_text(rng, 900)
    benchmark_text = random_text(rng, 30)
    spam_text = "buy now " * 40
    # The name and email address are fictitious.
    pii_text = f"{random_text(rng, 70)} Christopher Walker, cw.1@example.com"
    texts = [
        spam_text,
        clean_text,
        clean_text + " more",
        f"{random_text(rng, 60)} {benchmark_text}",
        pii_text,
        "too short",
        None,
    ]
    docs = _make_documents(spark, list(enumerate(texts)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [(0, benchmark_text)], SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    table(spark, [], SCHEMAS["labels"]).write.parquet(str(tmp_path / "labels.parquet"))

    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4]]
    ):
        docs = materialise(stage(spark, docs, str(tmp_path)))
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert sorted(row.doc_id for row in docs.collect()) == expected_ids

    unchanged, redacted = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert (
        unchanged.text == clean_text
        and "Walker" not in redacted.text
        and "cw.1@" not in redacted.text
    )
    assert redacted.n_chars == len(redacted.text) != len(pii_text)
    reference_tokenizer = SentencePieceProcessor(
        model_proto=load_piece_model().serialised
    )
    assert redacted.round_trips and redacted.token_ids == reference_tokenizer.encode(
        redacted.text, add_bos=True, add_eos=True
    )


@pytest.mark.parametrize("name, kept", list(zip(STAGES, [4, 3, 6, 6, 6])))
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, sample_dir, rng, name, kept
):
    labelled_df = read_table(spark, sample_dir, "documents").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    words = [
        word
        for row in sorted(labelled_df.where("quality = 1").collect())
        for word in row.text.split()
    ]
    text, long_text = (
        " ".join(rng.choices(words, k=count)) for count in (400, 100_000)
    )
    docs = _make_documents(
        spark, [(1, text), (1, text), (None, text), (2, None), (3, ""), (4, long_text)]
    )
    docs = docs.withColumns(
        dict.fromkeys(
            ["kept", "fingerprint", "leaks", "n_entities", "decoded"], F.lit("mine")
        )
    )
    result_df = STAGES[name](spark, docs, sample_dir)
    assert (
        len(result_df.collect()) == kept
        and result_df.columns[:5] == corpus_pipeline.DOCUMENT_COLUMNS
    )
    assert STAGES[name](spark, docs.limit(0), sample_dir).collect() == []
