"""Test passage-level and byte-level deduplication against brute-force sliding-window counts."""

from collections import Counter
from hashlib import sha256
from itertools import groupby

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm import queries, repeats, sql
from salesloom.llm.suffix_array import remove_repeated_bytes, sort_suffixes
from salesloom.llm.suffix_tree import SuffixTree, remove_repeated_passages
from salesloom.llm.tables import read_table
from tests.llm.corpora import make_documents, edge_case_texts, random_text, split_words


def _split(tokens, starts, window):
    covered = {start + offset for start in starts for offset in range(window)}
    runs = [
        list(run)
        for is_covered, run in groupby(range(len(tokens)), covered.__contains__)
        if is_covered
    ]
    return [token for i, token in enumerate(tokens) if i not in covered], [
        (run[0], run[-1] + 1) for run in runs
    ]


def remove_passages_brute_force(texts, window):
    docs = [tuple(split_words(text)) for text in texts]
    counts = Counter(
        words[i : i + window] for words in docs for i in range(len(words) - window + 1)
    )
    for words in docs:
        kept_words, spans = _split(
            words,
            [i for i in range(len(words)) if counts[words[i : i + window]] > 1],
            window,
        )
        yield len(words), len(words) - len(kept_words), spans, " ".join(kept_words)


def remove_bytes_brute_force(texts, window):
    first_seen = {}
    for doc_id, data in enumerate((text or "").encode() for text in texts):
        starts = range(len(data) - window + 1)
        duplicate_starts = [
            i
            for i in starts
            if first_seen.setdefault(data[i : i + window], (doc_id, i)) != (doc_id, i)
        ]
        kept_bytes, spans = _split(data, duplicate_starts, window)
        yield len(data), len(data) - len(kept_bytes), spans, bytes(kept_bytes)


def _collect_results(df):
    return [
        tuple(row)[2:]
        for row in sorted(
            df.collect(), key=lambda row: (row.doc_id is None, row.doc_id)
        )
    ]


@pytest.fixture
def texts(rng):
    """Return a shuffled corpus of overlapping passages, exact and near duplicates, a/b-only texts and edge cases."""
    passage = random_text(rng, 80).split()
    original = random_text(rng, 150).split()
    overlapping = [
        f"{random_text(rng, 20)}\n{' '.join(passage[n % 9 : 30 + n])}  {random_text(rng, n % 20)}"
        for n in range(50)
    ]
    near_duplicates = [
        " ".join(original[:i] + ["edit"] + original[i + 1 :])
        for i in (0, 34, 35, 36, 70, 149)
    ]
    repetitive = [" ".join(rng.choices("ab", [9, 1], k=200)) for _ in range(10)]
    return rng.sample(
        corpus := overlapping
        + near_duplicates
        + repetitive
        + [" ".join(original)] * 20
        + edge_case_texts(rng),
        len(corpus),
    )


@pytest.mark.parametrize("window, group_size", [(35, 2048), (35, 12), (4, 2048)])
def test_repeated_passages_match_brute_force(spark, texts, window, group_size):
    deduped_df = remove_repeated_passages(
        make_documents(spark, texts), window, group_size
    )
    assert _collect_results(deduped_df) == list(
        remove_passages_brute_force(texts, window)
    )


@pytest.mark.parametrize("window, group_size", [(100, 2048), (100, 16), (17, 2048)])
def test_repeated_bytes_match_brute_force(spark, texts, window, group_size):
    deduped_df = remove_repeated_bytes(make_documents(spark, texts), window, group_size)
    assert _collect_results(deduped_df) == list(remove_bytes_brute_force(texts, window))


def test_groups_are_preserved_across_arrow_batches(spark, setting, rng):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    texts = [random_text(rng, 60)] * 7 + [random_text(rng, 60)] * 2
    assert _collect_results(
        remove_repeated_bytes(make_documents(spark, texts))
    ) == list(remove_bytes_brute_force(texts, 100))


def test_passage_dedup_empties_duplicate_rows_and_keeps_distinct_text_with_same_id(
    spark,
):
    docs = make_documents(
        spark, ["a b c", "a b c", "x y z", "q a b"], ids=[1, 1, 1, None]
    )
    assert sorted(
        row.kept_text for row in remove_repeated_passages(docs, 2).collect()
    ) == ["", "", "q", "x y z"]


def test_byte_dedup_treats_duplicate_rows_as_ties_and_orders_null_ids_last(spark):
    docs = make_documents(
        spark, ["abcdef!", "abcdef", "abcdef", "?abcde"], ids=[None, -5, -5, 9]
    )
    assert [
        kept_bytes
        for *_, kept_bytes in _collect_results(remove_repeated_bytes(docs, 4))
    ] == [b"abcdef", b"abcdef", b"?", b"!"]


@pytest.mark.parametrize(
    "remove, kept",
    [
        (remove_repeated_passages, {"": 300, "x": 1}),
        (remove_repeated_bytes, {b"a b c d": 300, b"x ": 1}),
    ],
)
def test_heavily_duplicated_row_does_not_exceed_group_size(
    spark, monkeypatch, remove, kept
):
    max_group_sizes = []
    original_map_groups = repeats.map_groups

    def spy_map_groups(df, key, *args):
        max_group_sizes.append(df.groupBy(key).count().agg({"count": "max"}).first()[0])
        return original_map_groups(df, key, *args)

    monkeypatch.setattr(repeats, "map_groups", spy_map_groups)
    deduped_df = remove(
        make_documents(spark, ["a b c d"] * 300 + ["x a b c d"], ids=[1] * 300 + [2]),
        4,
        group_size=16,
    )
    assert Counter(row[-1] for row in deduped_df.collect()) == kept
    assert max(max_group_sizes) <= 16


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.remove_repeated_passages, sql.REMOVE_REPEATED_PASSAGES),
        (queries.remove_repeated_bytes, sql.REMOVE_REPEATED_BYTES),
    ],
    ids=["passages", "bytes"],
)
def test_named_queries_match_reference_sql(spark, sample_dir, query, statement):
    expected = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", statement
    )
    result_df = query(spark, sample_dir)
    assert result_df.columns == expected.columns and sorted(
        result_df.collect()
    ) == sorted(expected.fetchall())


def test_named_queries_match_brute_force_on_sample_data(spark, sample_dir):
    texts = [
        row.text
        for row in read_table(spark, sample_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert [
        row[1:]
        for row in sorted(queries.remove_repeated_passages(spark, sample_dir).collect())
    ] == [
        (size, n_removed, sha256(kept_text.encode()).hexdigest())
        for size, n_removed, _, kept_text in remove_passages_brute_force(texts, 35)
    ]
    assert [
        row[1:]
        for row in sorted(queries.remove_repeated_bytes(spark, sample_dir).collect())
    ] == [
        (size, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for size, n_removed, spans, kept_bytes in remove_bytes_brute_force(texts, 100)
    ]


def test_suffix_tree_internal_nodes_are_right_maximal_repeats():
    text = "banana"
    tree = SuffixTree(
        np.array([[*map(ord, text[i:])] + [0] * i for i in range(len(text))])
    )
    assert [text[i:] for i in tree.leaves] == sorted(text[i:] for i in range(len(text)))
    nodes = zip(tree.depths, tree.parent_depths, tree.firsts, tree.ends)
    actual = {
        text[tree.leaves[start] :][:depth]: (parent_depth, end - start)
        for depth, parent_depth, start, end in nodes
    }
    assert actual == {"a": (0, 3), "ana": (1, 2), "na": (0, 2)}


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([b"\x00", b"\xff", b"abcabcabc"]), max_size=40),
    st.integers(1, 20),
)
def test_radix_sort_returns_repeated_windows_in_order(parts, depth):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - depth + 1, 0))
    sorted_starts, bounds = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    buckets = [
        [data[i : i + depth] for i in sorted_starts[start:end]]
        for start, end in zip(bounds, bounds[1:])
    ]
    counts = Counter(data[i : i + depth] for i in starts)
    assert buckets == [
        [window] * count for window, count in sorted(counts.items()) if count > 1
    ]
