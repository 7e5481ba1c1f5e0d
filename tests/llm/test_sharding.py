"""Tests that sharding is balanced, complete and deterministic, and co-locates linked documents."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from carerota.llm import queries
from carerota.llm.sharding import assign_shards
from carerota.session import temporary_settings
from carerota.sources.tables import create_small_dataframe
from tests.llm.samples import make_df_with_colliding_columns
from tests.support import LARGE_DATA_SETTINGS, get_physical_plan, collect_sorted_rows


def run_sharding(spark, nodes, edges, num_shards, **options):
    """Assign shards, check that each shard's slots are contiguous, and return ``(doc_id, size, shard)`` rows."""
    nodes_df = make_df_with_colliding_columns(spark, nodes, "doc_id long, size long")
    sharded_df = assign_shards(
        nodes_df,
        create_small_dataframe(spark, edges, "a long, b long"),
        num_shards,
        **options,
    )
    assert sorted(sharded_df.columns) == sorted(
        nodes_df.columns
    ) and "Python" not in get_physical_plan(sharded_df)
    rows = collect_sorted_rows(sharded_df, "doc_id", "size", "shard", "slot")
    counts = Counter(row[2] for row in rows)
    assert {row[2:] for row in rows} == {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }
    assert Counter(row[:2] for row in rows) == Counter(nodes)
    return [row[:3] for row in rows]


def assert_shards_balanced(rows, num_shards):
    loads = [
        sum(size for _, size, assigned_shard in rows if assigned_shard == shard)
        for shard in range(num_shards)
    ]
    assert loads == pytest.approx(
        [sum(loads) / num_shards] * num_shards, abs=1.5 * max(row[1] for row in rows)
    )


def test_colocates_communities_when_all_shards_are_full(spark):
    rng = Random(1)
    nodes = [(doc_id, rng.randint(5, 20)) for doc_id in range(800)]
    edges = [
        (doc_id, doc_id % 40 + 40 * rng.randrange(20))
        for doc_id in range(800)
        for _ in range(6)
    ]
    edges += [(rng.randrange(800), rng.randrange(800)) for _ in range(100)]
    rows = run_sharding(spark, nodes, edges, 5, max_passes=5)
    assert_shards_balanced(rows, 5)
    # Random shard assignment would cut 80% of the edges.
    assert sum(rows[a][2] != rows[b][2] for a, b in edges) < 0.12 * len(edges)


def test_splits_oversized_component_and_keeps_small_components_together(spark):
    rng = Random(2)
    nodes = [(doc_id, rng.randint(8, 40)) for doc_id in range(900)]
    pairs = [(doc_id, doc_id + 1) for doc_id in range(300, 400, 2)]
    edges = [*((0, doc_id) for doc_id in range(300)), *pairs]
    rows = run_sharding(spark, nodes, edges, 8)
    assert_shards_balanced(rows, 8)
    assert len({shard for _, _, shard in rows[:300]}) <= 4
    assert sum(rows[a][2] != rows[b][2] for a, b in pairs) <= 2
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        assert run_sharding(spark, nodes[::-1], edges * 2, 8) == rows


def test_handles_nulls_duplicates_self_loops_and_dangling_edges(spark):
    nodes = [(1, 5), (1, 5), (None, 5), (None, None), (2, 0), (3, 10**6)]
    assert (
        len(
            run_sharding(spark, nodes, [(1, 1), (1, None), (1, 99), (2, 3), (3, 2)], 24)
        )
        == 6
    )


def test_handles_empty_input(spark):
    assert run_sharding(spark, [], [], 3) == []


def test_duplicate_texts_in_sample_share_a_shard(spark, sample):
    texts = [
        text.encode()
        for _, text in collect_sorted_rows(
            pq.read_table(f"{sample}/documents.parquet"), "doc_id", "text"
        )
    ]
    rows = collect_sorted_rows(
        queries.shard_documents(spark, sample), "doc_id", "size", "shard", "text_crc32"
    )
    assert [(row[1], row[3]) for row in rows] == [
        (len(text) + 8, zlib.crc32(text)) for text in texts
    ]
    assert_shards_balanced([row[:3] for row in rows], 24)
    shards_by_text = defaultdict(set)
    for text, row in zip(texts, rows):
        shards_by_text[text].add(row[2])
    assert len(shards_by_text) < len(texts) and set(
        map(len, shards_by_text.values())
    ) == {1}
