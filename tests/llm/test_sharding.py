from collections import Counter
from functools import cache
from itertools import accumulate, groupby
from zlib import crc32

import pytest

from salesloom.llm import queries
from salesloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_documents, random_text, find_python_plan_nodes


def min_capacity_brute_force(sizes, n_shards):
    """Return the minimum possible size of the largest shard by trying every contiguous partitioning."""
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return prefix_sums[-1] - prefix_sums[start]
        return min(
            max(
                prefix_sums[split] - prefix_sums[start],
                min_capacity(split, remaining_shards - 1),
            )
            for split in range(start, len(prefix_sums))
        )

    return min_capacity(0, n_shards)


@pytest.mark.parametrize(
    "shards, summary_rows, copies", [(16, 16_384, 3), (7, 8, 3), (5, 8, 150), (1, 8, 3)]
)
def test_contiguous_partitioning_minimises_max_shard_size(
    spark, rng, shards, summary_rows, copies
):
    texts = (
        [random_text(rng, rng.randint(1, 60)) for _ in range(300)]
        + [random_text(rng, 30)] * copies
        + [None, "", "é"]
    )
    manifest = assign_shards(make_documents(spark, texts), shards, summary_rows)
    rows = sorted(manifest.collect(), key=lambda row: (row.shard, row.slot))

    encoded = [(text or "").encode() for text in texts]
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == [
        (doc_id, len(data) + 1, crc32(data)) for doc_id, data in enumerate(encoded)
    ]
    assert rows == sorted(rows, key=lambda row: (row.digest, row.doc_id))
    assert len({(encoded[row.doc_id], row.shard) for row in rows}) == len(set(encoded))
    rows_by_shard = [list(group) for _, group in groupby(rows, lambda row: row.shard)]
    assert [group[0].shard for group in rows_by_shard] == list(range(shards))
    assert all(
        [row.slot for row in group] == list(range(len(group)))
        for group in rows_by_shard
    )
    group_sizes = [
        sum(row.size for row in group)
        for _, group in groupby(rows, lambda row: row.digest)
    ]
    assert max(
        sum(row.size for row in group) for group in rows_by_shard
    ) == min_capacity_brute_force(group_sizes, shards)


def test_few_groups_get_separate_shards_and_duplicate_rows_get_distinct_slots(spark):
    manifest = assign_shards(
        make_documents(spark, ["a", "a", "a", "b" * 2_000_000], ids=[1, 1, None, 2]), 16
    ).collect()
    assert sorted(Counter(row.shard for row in manifest).values()) == [1, 3]
    assert sorted(row.slot for row in manifest) == [0, 0, 1, 2]


def test_written_shards_match_manifest(spark, rng, tmp_path):
    docs = make_documents(spark, [random_text(rng, 9) for _ in range(40)] * 2 + [None])
    manifest = assign_shards(docs, 4)
    write_shards(docs, manifest, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert sorted(written_df.collect()) == sorted(
        manifest.select("doc_id", "shard").collect()
    )


def test_named_query_populates_sixteen_shards_without_python_plan_nodes(
    spark, sample_dir
):
    result_df = queries.shard_documents(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int>"
    )
    assert {row.shard for row in result_df.collect()} == set(range(16))
    assert not find_python_plan_nodes(result_df)
