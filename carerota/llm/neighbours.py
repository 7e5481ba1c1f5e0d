"""Approximate nearest neighbour search with a target recall, using hash-prefix (LSH) forests.

Vectors are hash-partitioned into *splits* and queries into *blocks*, with one task per split and block.
A task reads its split one shard at a time and builds a forest for the shard. Each query then probes
progressively shorter prefixes until any vector closer than its k-th best would have been found with
probability ``recall``. The number of candidates is not fixed, so the recall guarantee holds at any
data size, and queries with close neighbours terminate early.

Each query keeps its top-k results across shards. This shortens later searches, and only ``k`` rows per
query and split are shuffled for the final ranking. A task holds one block and one shard in memory.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carerota.llm.prefix_forest import PrefixForest
from carerota.session import shuffle_partitions
from carerota.sources.shipping import ship_library

_QUERY_BATCH_SIZE = 1024
_RUN_KEY = ["task", "width", "indexed"]


@dataclass(frozen=True)
class ForestSettings:
    """Search settings. Each true neighbour is found with probability at least ``recall``; more ``trees`` mean fewer candidates."""

    recall: float = 0.95
    trees: int = 256
    shard_rows: int = 8192
    block_queries: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.recall <= 1
            or min(self.trees, self.shard_rows, self.block_queries) < 1
        ):
            raise ValueError(
                "recall must be above 0 and at most 1, and the sizes of the forest positive"
            )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns, and a query never matches its own id. The score
    is the Euclidean distance in double precision, with ties broken by the smaller id. Rows with a null id
    are skipped, as are vectors that are null, all zero or contain a null or non-finite value. Vectors of
    different dimensions are never compared. Rows that share an id are deduplicated by minimum distance.
    Other columns are ignored, and empty input produces no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_library(vectors.sparkSession)
    partitioned = _partition_for_search(
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries).distinct(),
        settings,
    )
    candidates = partitioned.mapInArrow(
        partial(_search_partition, k, settings),
        "query_id long, vec_id long, score double",
    )
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    return deduplicated.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # Keep floats in single precision until they reach the tasks, which halves the shuffle size.
    embedding_type = (
        "array<float>"
        if df.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(embedding_type)
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return vectors.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _partition_for_search(
    vectors: DataFrame, queries: DataFrame, settings: ForestSettings
) -> DataFrame:
    """Create one partition per split and block, with the block's queries sorted before the split's ``indexed`` rows."""
    num_blocks = max(1, -(-queries.count() // settings.block_queries))
    num_shards = max(1, -(-vectors.count() // settings.shard_rows))
    num_splits = min(
        num_shards, -(-shuffle_partitions(vectors.sparkSession) // num_blocks)
    )
    row_hash = F.xxhash64("vec_id", "embedding")

    def replicate_to_tasks(
        df: DataFrame, indexed: bool, first_task: Column, num_tasks: int, step: int
    ) -> DataFrame:
        task_ids = F.sequence(
            first_task, first_task + (num_tasks - 1) * step, F.lit(step)
        ).cast("array<int>")
        return df.withColumns(
            {
                "width": F.size("embedding"),
                "indexed": F.lit(indexed),
                "task": F.explode(task_ids),
            }
        )

    index_rows = replicate_to_tasks(
        vectors,
        True,
        F.pmod(row_hash, num_splits),
        num_tasks=num_blocks,
        step=num_splits,
    )
    query_rows = replicate_to_tasks(
        queries,
        False,
        F.pmod(row_hash, num_blocks) * num_splits,
        num_tasks=num_splits,
        step=1,
    )
    partitioned = index_rows.unionByName(query_rows).repartitionById(
        num_splits * num_blocks, "task"
    )
    return partitioned.sortWithinPartitions(*_RUN_KEY, "vec_id", "embedding")


def _search_partition(
    k: int, settings: ForestSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, key_group in groupby(_split_batches_by_key(batches), itemgetter(0)):
        query_block = None
        for indexed, runs in groupby(key_group, itemgetter(1)):
            run_batches = map(itemgetter(2), runs)
            if not indexed:
                query_block = _QueryBlock(pa.Table.from_batches(run_batches), k)
            elif query_block:
                for shard in _rebatch(run_batches, settings.shard_rows):
                    query_block.visit(shard, settings)
                yield query_block.found()


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Split batches wherever ``task``, ``width`` (the vector dimension) or ``indexed`` changes."""
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch[name].to_numpy(zero_copy_only=False) for name in _RUN_KEY]
        )
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            task, width, indexed = keys[start].tolist()
            yield (task, width), bool(indexed), batch[start:stop]


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``size`` rows; the last may be smaller."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) >= size:
            yield table[:size]
            table = table[size:]
        pending = list(filter(len, table.to_batches()))
    if pending:
        yield pa.Table.from_batches(pending)


class _QueryBlock:
    """A block of queries with the ids and distances of each query's current top-k neighbours."""

    def __init__(self, queries: pa.Table, k: int):
        self._ids, self._queries = _to_numpy_arrays(queries)
        self._k = k
        self._best = [(np.empty(0, np.int64), np.empty(0))] * len(queries)

    def visit(self, shard: pa.Table, settings: ForestSettings) -> None:
        """Index a shard and search it for each query until the target recall is reached."""
        ids, points = _to_numpy_arrays(shard)
        forest = PrefixForest(points, settings.trees, settings.seed)
        for start in range(0, len(self._ids), _QUERY_BATCH_SIZE):
            for query_idx, hashes in enumerate(
                forest.hash(self._queries[start : start + _QUERY_BATCH_SIZE]), start
            ):
                query = self._queries[query_idx]
                for prefix, candidates in forest.ascend(hashes):
                    candidates = candidates[ids[candidates] != self._ids[query_idx]]
                    self._offer(
                        query_idx,
                        ids[candidates],
                        np.linalg.norm(points[candidates] - query, axis=1),
                    )
                    if (
                        forest.miss_chance(query, self._reach(query_idx), prefix)
                        <= 1 - settings.recall
                    ):
                        break

    def found(self) -> pa.RecordBatch:
        """Return the current top-k neighbours of every query."""
        ids, scores = zip(*self._best)
        columns = [
            self._ids.repeat(list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _reach(self, query_idx: int) -> float:
        """Return a query's search radius: its k-th best distance, or infinity if it has fewer than k results."""
        _, scores = self._best[query_idx]
        return float(scores[-1]) if len(scores) == self._k else np.inf

    def _offer(self, query_idx: int, ids: np.ndarray, scores: np.ndarray) -> None:
        in_radius = scores <= self._reach(query_idx)
        if in_radius.any():
            ids, scores = map(
                np.concatenate,
                zip(self._best[query_idx], (ids[in_radius], scores[in_radius])),
            )
            order = np.lexsort((ids, scores))
            _, first_indices = np.unique(ids[order], return_index=True)
            top_k = order[np.sort(first_indices)[: self._k]]
            self._best[query_idx] = ids[top_k], scores[top_k]


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float, copy=False)
    )
    return table["vec_id"].to_numpy(), values.reshape(len(table), -1)
