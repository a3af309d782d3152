import numpy as np
import pytest

from salesloom.llm import queries
from salesloom.llm.decontamination import LeakSearchConfig, find_leaks, split_items
from salesloom.llm.tables import read_table
from salesloom.llm.wand import BlockMaxIndex
from tests.llm.corpora import make_documents, edge_case_texts, random_text, table


def _items(spark, rows):
    return table(spark, rows, "item_id bigint, question string, answer string")


def _collect_leaks(spark, texts, items, config=LeakSearchConfig()):
    return [
        row.leaks
        for row in sorted(
            find_leaks(
                make_documents(spark, texts), _items(spark, items), config
            ).collect()
        )
    ]


@pytest.mark.parametrize("block_size", [1, 4, 32])
def test_wand_matches_exhaustive_scoring(block_size):
    np_rng = np.random.default_rng(block_size)
    weights = np_rng.random((40, 300)) ** 6 * (
        np_rng.random((40, 300)) < np_rng.random((40, 1))
    )
    terms, items = np.nonzero(weights)
    index = BlockMaxIndex(terms, items, weights[terms, items], block_size)
    for threshold in np.linspace(0.05, 3, 25):
        query = np_rng.choice(np.unique(terms), 9, replace=False)
        scores = weights[query].sum(axis=0)
        expected = {item: scores[item] for item in np.flatnonzero(scores >= threshold)}
        assert dict(index.search(index.find(query), threshold)) == pytest.approx(
            expected
        )


def test_finds_item_at_any_document_offset(spark, rng):
    items = [
        (1, random_text(rng, 12), random_text(rng, 3)),
        (2, random_text(rng, 400), random_text(rng, 100)),
    ]
    texts = [
        f"{random_text(rng, offset)} {items[0][1]} {items[0][2]} {random_text(rng, offset % 3)}"
        for offset in range(200)
    ]
    texts += [
        f"{random_text(rng, 100_000)} {items[0][1]} {items[0][2]}",
        f"{random_text(rng, 50)} {items[1][1]} {items[1][2]}",
    ]
    leaks_per_doc = _collect_leaks(spark, texts, items)
    assert [[leak.item_id for leak in leaks] for leaks in leaks_per_doc] == [
        [1]
    ] * 201 + [[2]]
    assert all(leaks[0][1:] == pytest.approx((1, 1, 1)) for leaks in leaks_per_doc[:-1])


def test_verifies_question_and_answer_overlap(spark, rng):
    question = random_text(rng, 40).split()
    answer = random_text(rng, 6)
    texts = [
        f"{'!! '.join(question).upper()}\n{answer}",
        " ".join(question[:20] + ["changed"] + question[21:] + [answer]),
        " ".join(question),
        " ".join(question[5:17]),
        " ".join(question[:11] + question[20:31]),
        answer,
        " ".join(rng.sample(question, len(question)) + [answer]),
    ]
    leaks_per_doc = _collect_leaks(
        spark, texts + edge_case_texts(rng), [(1, " ".join(question), answer)]
    )
    assert [leaks[0][2:] for leaks in leaks_per_doc[:4]] == [
        (1, 1),
        (39 / 40, 1),
        (1, 0),
        (12 / 40, 0),
    ]
    assert not any(leaks_per_doc[4:])


def test_handles_duplicate_null_short_and_cjk_items(spark, rng):
    question = random_text(rng, 20)
    items = [
        (1, question, None),
        (1, question, None),
        (2, None, None),
        (3, "ba", ""),
        (4, "天空为什么是蓝色的", "散射"),
    ]
    question_leaks, short_leaks, cjk_leaks = _collect_leaks(
        spark,
        [question, "ba", "请问天空为什么是蓝色的？散射。"],
        items + [(None, "", question)],
    )
    assert [(leak.item_id, *leak[2:]) for leak in question_leaks] == [
        (None, None, 1),
        (1, 1, None),
    ]
    assert short_leaks == [] and [leak.item_id for leak in cjk_leaks] == [4]
    assert _collect_leaks(spark, [question], []) == [[]]


def test_sharded_index_matches_single_index(spark, rng):
    items = [
        (item_id, random_text(rng, 20), random_text(rng, 5)) for item_id in range(12)
    ]
    texts = [
        f"{question} {items[-1 - item_id][1]} {items[-1 - item_id][2]}"
        for item_id, question, _ in items
    ]
    unsharded, sharded = (
        _collect_leaks(spark, texts, items, LeakSearchConfig(index_terms=limit))
        for limit in (10_000, 100)
    )
    assert np.shape(unsharded) == (12, 2, 4) and np.allclose(unsharded, sharded)


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = ["Why? Because. So there.", "Why\nthus\n", "Only one. ", None]
    items_df = split_items(
        table(spark, list(enumerate(texts)), "item_id bigint, text string")
    )
    expected = [
        ("Why? Because. ", "So there."),
        ("Why\n", "thus\n"),
        ("Only one. ", ""),
        (None, None),
    ]
    assert [row[1:] for row in items_df.collect()] == expected


def test_find_benchmark_leaks_matches_substring_search(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    items = [
        row.text.casefold()
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: row.text.casefold()
        for row in read_table(spark, data_dir, "documents").collect()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in queries.find_benchmark_leaks(spark, data_dir).collect()
    } == expected
