from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from salesloom.llm import queries
from salesloom.llm.components import connected_components
from salesloom.llm.simhash import (
    GridJoinConfig,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
    plan_grids,
)
from salesloom.llm.tables import read_table
from salesloom.scratch import materialise
from tests.llm.corpora import (
    make_documents,
    edge_case_texts,
    random_text,
    table,
    split_words,
)


def simhash(text):
    words = split_words((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def connected_components_brute_force(fingerprints, max_distance=4):
    """Map each key of ``fingerprints`` to the smallest key in its component, using pairwise Hamming distances."""
    components = {key: {key} for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {key: min(component) for key, component in components.items()}


def test_fingerprints_and_components_match_brute_force(spark, rng):
    original = random_text(rng, 300).split()
    truncated_texts = [" ".join(original[i * 3 :]) for i in range(40)]
    texts = (
        edge_case_texts(rng)
        + truncated_texts
        + [truncated_texts[0].upper(), "A b C", "a B c"]
        + [random_text(rng, 30) for _ in range(30)]
    )
    fingerprints = dict(enumerate(map(simhash, texts)))
    rows = find_near_duplicates(make_documents(spark, texts)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {
        row.doc_id: row.component_id for row in rows
    } == connected_components_brute_force(fingerprints)


@pytest.mark.parametrize("n_points", [1, 10**9, 10**10])
def test_grids_cover_all_pairs_within_distance_four(n_points):
    def get_axis_masks(grid):
        return sum(1 << axis for axis in grid.axes[: grid.reach]), sum(
            1 << axis for axis in grid.axes[grid.reach :]
        )

    reach_masks, exact_masks = np.array(
        [get_axis_masks(grid) for grid in plan_grids(GridJoinConfig(), n_points)]
    ).T
    diff_masks = (
        1 << np.array(list(combinations_with_replacement(range(32), 4)))[:, :, None]
    )
    assert (
        (
            (np.count_nonzero(diff_masks & reach_masks, axis=1) <= 1)
            & ~(diff_masks & exact_masks).any(axis=1)
        )
        .any(axis=1)
        .all()
    )
    assert (
        n_points * 0.375 ** np.bitwise_count(reach_masks | exact_masks).min()
        <= GridJoinConfig().cell_rows
    )


@pytest.mark.parametrize(
    "join, n_points",
    [
        (GridJoinConfig(), 1),
        (GridJoinConfig(), 10**10),
        (GridJoinConfig(cell_rows=8), 1),
        (GridJoinConfig(3, 8), 1),
        (GridJoinConfig(7, 4), 1),
    ],
)
def test_grid_join_components_match_brute_force(
    spark, rng, monkeypatch, join, n_points
):
    monkeypatch.setattr(
        "salesloom.llm.simhash.plan_grids", lambda *_: plan_grids(join, n_points)
    )

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << position for position in rng.sample(range(64), count))

    centres = [0, 2**64 - 1] + [rng.getrandbits(64) for _ in range(250)]
    boundary_points = [
        flip_random_bits(centre, join.max_distance + i % 2)
        for i, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_random_bits(centres[2], rng.randint(1, 6)) for _ in range(200)
    ]
    fingerprints = {
        bits - 2**63: bits - 2**63 for bits in centres + boundary_points + dense_cluster
    }
    fingerprints_df = table(
        spark, [(bits,) for bits in fingerprints], "fingerprint bigint"
    )
    roots = dict(
        connected_components(
            link_fingerprints(fingerprints_df, join, materialise), materialise
        ).collect()
    )
    assert {
        bits: roots.get(bits, bits) for bits in fingerprints
    } == connected_components_brute_force(fingerprints, join.max_distance)


def test_long_chain_across_partitions_forms_one_component(spark, setting, rng):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "4")
    chain = rng.sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(1001, 1000)]
    roots_df = connected_components(
        table(spark, edges, "node bigint, root bigint"), materialise
    )
    assert sorted(roots_df.collect()) == [(node, 0) for node in range(1, 300)] + [
        (1001, 1000)
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark, rng):
    text_a, text_b, text_c = (random_text(rng, 50) for _ in range(3))
    docs = make_documents(
        spark,
        [text_a, text_a, text_a, text_b, text_b, text_c, None, ""],
        ids=[None, 8, 3, 5, 5, None, 7, 6],
    )
    deduped_rows = drop_near_duplicates(
        docs.withColumn("leader", F.lit("mine"))
    ).collect()
    assert len(deduped_rows) == 4
    assert set(deduped_rows) == {
        (3, text_a, "mine"),
        (5, text_b, "mine"),
        (None, text_c, "mine"),
        (6, "", "mine"),
    }


def test_drop_near_duplicates_shuffles_texts_once(spark, sample_dir, large_masters):
    deduped_df = drop_near_duplicates(read_table(spark, sample_dir, "documents"))
    # One exchange is for the texts and the other is for the component representatives.
    assert (
        deduped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )


def test_named_query_matches_brute_force_on_sample_data(spark, sample_dir):
    fingerprints = {
        row.doc_id: simhash(row.text)
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in connected_components_brute_force(
            fingerprints
        ).items()
    ]
    assert sorted(queries.find_near_duplicates(spark, sample_dir).collect()) == sorted(
        expected
    )
