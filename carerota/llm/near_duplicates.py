"""Near-duplicate document detection with b-bit MinHash.

Documents that share a band key fall into the same LSH *bucket*. Candidate pairs from a bucket are filtered
by signature similarity and verified by exact Jaccard similarity. Bucket sizes are not capped, but the full
set of pairs is never generated, because documents that are already connected need no further link:

1. Documents with identical shingle sets are linked to the lowest id, and only that document is bucketed.
2. Every bucket member is compared with the bucket's lowest id. This connects most of each duplicate group.
3. If a bucket still contains several groups, members of different groups are compared in tiles, which emit
   only the links that merge groups. Large buckets, such as those caused by boilerplate text, are first
   pruned of members that provably have no match.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carerota.llm.batches import SLICE_BYTES, map_text_batches, slice_text_batches
from carerota.llm.corpus import (
    broadcast_if_small,
    document_key,
    pack_rows_with_key,
    deduplicate_by_key,
)
from carerota.llm.minhash import SKETCH_SCHEMA, MinHash
from carerota.operators.combine import skew_safe_join, union_all
from carerota.operators.graphs import connected_components
from carerota.session import shuffle_partitions
from carerota.sources.scratch import materialize, scratch_tables

_LARGE_BUCKET_THRESHOLD = 64
_PAIRS_PER_SALT = 256
# Each side of a tile has about _TILE slots. A document uses one slot, plus one per _SHINGLES_PER_PLACE shingles.
_TILE, _SHINGLES_PER_PLACE = 256, 4096
_TILE_KEY = ["bucket", "outsiders_tile", "members_tile"]


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the lowest id in the connected component, and that document is kept. A null or
    blank text has no shingles and no links. Rows that share an id are treated as one document with the
    links of all its texts. A row with a null id cannot be linked and is kept with a null
    ``component_id``. Empty input produces no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with scratch_tables() as keep:
        sketches = keep(
            map_text_batches(
                texts, minhash.sketch, SKETCH_SCHEMA, ["doc_id"], SLICE_BYTES // 2
            )
        )
        representatives, exact_links = _split_exact_duplicates(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"), keep
        )
        members = keep(_find_bucket_collisions(representatives))

        ids = members.select(F.explode(F.array("first", "doc_id")).alias("doc_id"))
        candidate_ids = broadcast_if_small(keep(ids.distinct()))
        representatives, texts = (
            keep(df.join(candidate_ids, "doc_id", "left_semi").distinct())
            for df in (representatives, texts)
        )

        verified_links = _verify_pairs(
            keep(_build_candidate_pairs(members, representatives, minhash)),
            texts,
            minhash,
        )
        components = keep(connected_components(verified_links.unionByName(exact_links)))
        labelled_docs = _with_component_label(
            representatives.selectExpr("doc_id", "n_shingles", "0 AS private"),
            components,
        )
        unresolved = keep(
            _find_multi_group_buckets(members.join(labelled_docs, "doc_id"))
        )
        result = _with_component_label(
            sketches.select("doc_id", "n_shingles"), components
        )
        if max_bucket_size := unresolved.agg(F.max("members")).first()[0]:
            if max_bucket_size > _LARGE_BUCKET_THRESHOLD:
                private_counts = keep(
                    _count_private_shingles(unresolved, texts, minhash)
                )
                unresolved = keep(
                    _find_multi_group_buckets(
                        _prune_by_private_shingles(unresolved, private_counts, minhash)
                    )
                )
            cross_group_links = keep(
                _find_cross_group_links(
                    _filter_tile_candidates(unresolved, representatives, minhash),
                    texts,
                    minhash,
                )
            )
            if not cross_group_links.isEmpty():
                result = _with_component_label(
                    result, connected_components(cross_group_links), "group"
                )
        is_kept = F.col("doc_id").eqNullSafe(F.col("group")).alias("kept")
        return materialize(
            result.select(
                "doc_id", "n_shingles", F.col("group").alias("component_id"), is_kept
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    duplicate_ids = materialize(
        find_near_duplicate_groups(docs, minhash)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    keyed_docs = pack_rows_with_key(docs, document_key()).select("*", "row.doc_id")
    return deduplicate_by_key(
        skew_safe_join(
            keyed_docs, broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
        )
    ).select("row.*")


def join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each pair ``(a, b)`` to its texts, adding ``text`` for ``a`` and ``other`` for ``b``.

    The key ``a`` can be heavily skewed, so it is salted with up to one salt per shuffle partition and its text is
    replicated per salt. Near duplicates compress so well that adaptive query execution would not detect the skew.
    """
    num_salts = F.least(
        F.ceil(F.count("*") / _PAIRS_PER_SALT),
        F.lit(shuffle_partitions(pairs.sparkSession)),
    )
    salt_counts = pairs.groupBy("a").agg(num_salts.alias("parts"))
    salted_pairs = skew_safe_join(pairs, salt_counts, "a", "inner").select(
        "a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part")
    )
    with_b_text = skew_safe_join(
        salted_pairs,
        texts.selectExpr("doc_id", "text AS other"),
        {"b": "doc_id"},
        "inner",
    )
    a_texts = texts.selectExpr("doc_id AS a", "text").join(salt_counts, "a")
    replicated_texts = a_texts.selectExpr(
        "a", "text", "explode(sequence(0, parts - 1)) AS part"
    )
    # Spark underestimates the size of the replicated texts, so force a sort-merge join to prevent a broadcast.
    return with_b_text.join(replicated_texts.hint("merge"), ["a", "part"]).drop("part")


def _split_exact_duplicates(
    sketches: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of the lowest id per distinct shingle set, and links ``(a, b)`` from that id to its duplicates."""
    with_min_id = skew_safe_join(
        sketches,
        broadcast_if_small(
            keep(_min_id_per_duplicate_key(sketches, "digest", "check"))
        ),
        ["digest", "check"],
    )
    exact_links = with_min_id.filter("first < doc_id").select(
        F.col("first").alias("a"), F.col("doc_id").alias("b")
    )
    return (
        with_min_id.filter("first IS NULL OR first = doc_id").drop(
            "first", "digest", "check"
        ),
        exact_links,
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Pair each ``bucket``'s lowest id, as ``first``, with every other ``doc_id`` in the bucket."""
    entries = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    return skew_safe_join(
        entries, _min_id_per_duplicate_key(entries, "bucket"), "bucket", "inner"
    ).filter("first < doc_id")


def _min_id_per_duplicate_key(df: DataFrame, *key: str) -> DataFrame:
    """Return the lowest id, as ``first``, for each key shared by multiple documents."""
    id_ranges = df.groupBy(*key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return id_ranges.filter("first < last").drop("last")


def _build_candidate_pairs(
    members: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the pairs ``(a, b)`` of a bucket's lowest id and another member that pass the signature filter."""
    pairs = members.select(
        F.col("first").alias("a"), F.col("doc_id").alias("b")
    ).distinct()
    for side in "ba":
        pairs = skew_safe_join(
            pairs,
            sketches.selectExpr("doc_id", f"signature AS of_{side}"),
            {side: "doc_id"},
            "inner",
        )
    return pairs.filter(minhash.is_plausible(F.col("of_a"), F.col("of_b"))).select(
        "a", "b"
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            yield batch.select(["a", "b"]).filter(
                minhash.are_linked(batch["text"], batch["other"])
            )

    return join_pair_texts(pairs, texts).mapInArrow(verify_batches, pairs.schema)


def _with_component_label(
    df: DataFrame, components: DataFrame, node_col: str = "doc_id"
) -> DataFrame:
    """Set ``group`` to the connected component of ``node_col``, defaulting to the node itself if it has no links."""
    joined = skew_safe_join(
        df, components.select("node", "component"), {node_col: "node"}
    )
    return joined.withColumn("group", F.coalesce("component", node_col)).drop(
        "component"
    )


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain several groups, with each bucket's largest group as ``main``.

    The ``members`` column counts the tile slots used by all members, and ``outsiders`` those used outside the main group.
    """
    members = members.drop("first", "members", "outsiders", "main")
    slot_count = F.expr(f"sum(1 + n_shingles div {_SHINGLES_PER_PLACE}) AS places")
    by_bucket = members.groupBy("bucket", "group").agg(slot_count).groupBy("bucket")
    bucket_stats = by_bucket.agg(
        F.sum("places").alias("members"),
        (F.sum("places") - F.max("places")).alias("outsiders"),
        F.max(F.struct("places", "group"))["group"].alias("main"),
    )
    return skew_safe_join(
        members, bucket_stats.filter("outsiders > 0"), "bucket", "inner"
    )


def _count_private_shingles(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return a lower bound on the number of ``private`` shingles for each member of a large bucket.

    A shingle is private if no other group in any large bucket contains it. It is counted only for the lowest
    id that contains it, so a duplicate group's cost scales with its distinct shingles, not its total shingles.
    """

    def aggregate_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            id_columns = {
                name: batch[name].to_numpy().repeat(np.diff(offsets))
                for name in ("doc_id", "group")
            }
            by_shingle = pa.table(
                {"shingle": shingles.view(np.int64), **id_columns}
            ).group_by("shingle", use_threads=False)
            yield from by_shingle.aggregate(
                [("doc_id", "min"), ("group", "min"), ("group", "max")]
            ).to_batches()

    large_bucket_docs = (
        members.filter(F.col("members") > _LARGE_BUCKET_THRESHOLD)
        .select("doc_id", "group")
        .distinct()
    )
    schema = "shingle long, doc_id_min long, group_min long, group_max long"
    partial_aggregates = texts.join(large_bucket_docs, "doc_id").mapInArrow(
        aggregate_by_shingle, schema
    )
    is_private = (F.min("group_min") == F.max("group_max")).alias("alone")
    private_shingles = (
        partial_aggregates.groupBy("shingle")
        .agg(F.min("doc_id_min").alias("doc_id"), is_private)
        .filter("alone")
    )
    by_doc_id = private_shingles.unionByName(
        texts.select("doc_id"), allowMissingColumns=True
    ).groupBy("doc_id")
    counts = by_doc_id.agg(
        F.count("alone").alias("private"), F.count_if(F.isnull("alone")).alias("texts")
    )
    # Skip ids with multiple texts, since they have no single shingle set to measure.
    return counts.filter("texts = 1").drop("texts")


def _prune_by_private_shingles(
    members: DataFrame, private_counts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Set ``private`` in large buckets and drop members with too many private shingles to match another group."""
    with_counts = skew_safe_join(members.drop("private"), private_counts, "doc_id")
    with_counts = with_counts.withColumn(
        "private", F.when(F.col("members") > _LARGE_BUCKET_THRESHOLD, F.col("private"))
    ).fillna(0, "private")
    return with_counts.filter(
        f"100 * (n_shingles - private) >= {minhash.percent} * n_shingles"
    )


def _filter_tile_candidates(
    unresolved: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Partition bucket members into tiles and keep those with a candidate match from another group in their tile.

    A tile compares a subset of the members outside the main group with a subset of all members, so the
    main group is never compared with itself. Each pair is considered only in the first bucket it shares.
    """

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_tiles, num_other_tiles = (
            F.ceil(F.col(size_col) / _TILE) for size_col in (side, other_side)
        )
        tiled = df.select(
            "*",
            F.lit(side == "outsiders").alias("seeks"),
            F.pmod(F.xxhash64("doc_id"), num_tiles).alias(f"{side}_tile"),
            F.explode(F.sequence(F.lit(0), num_other_tiles - 1)).alias(
                f"{other_side}_tile"
            ),
        )
        # A tile's size in bytes is a poor proxy for its compute cost, so Spark must not coalesce these partitions.
        return tiled.repartition(shuffle_partitions(df.sparkSession), *_TILE_KEY)

    members = unresolved.drop("n_shingles").join(sketches, "doc_id")
    a = assign_tiles(members.filter("group != main"), "outsiders", "members").alias("a")
    b = assign_tiles(members, "members", "outsiders").alias("b")
    max_overlap = F.expr("least(a.n_shingles - a.private, b.n_shingles - b.private)")
    join_conditions = [
        *(F.col(f"a.{name}") == F.col(f"b.{name}") for name in _TILE_KEY),
        F.expr("b.group = b.main OR a.group < b.group"),
        100 * max_overlap
        >= minhash.percent * (F.expr("a.n_shingles + b.n_shingles") - max_overlap),
        minhash.is_plausible(F.col("a.signature"), F.col("b.signature")),
        F.expr("array_intersect(a.bands, b.bands)[0] = a.bucket"),
    ]
    matched_sides = [
        left.join(right, join_conditions, "left_semi")
        for left, right in ((a, b), (b, a))
    ]
    return union_all(
        df.select(*_TILE_KEY, "seeks", "doc_id", "group") for df in matched_sides
    )


def _find_cross_group_links(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify each tile by exact Jaccard similarity and return only the links ``(a, b)`` needed to merge its matching groups."""

    def merge_groups(tile: pa.Table) -> pa.Table:
        groups = tile["group"].to_numpy().copy()
        is_query = tile["seeks"].to_numpy()
        links = []
        for query_idx, match_mask in minhash.partners(
            tile["text"].combine_chunks(), np.flatnonzero(is_query)
        ):
            for other_group in np.setdiff1d(groups[match_mask], groups[query_idx]):
                links.append((groups[query_idx], other_group))
                groups[groups == other_group] = groups[query_idx]
        return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["a", "b"])

    tiles = candidates.join(texts, "doc_id").repartition(
        shuffle_partitions(candidates.sparkSession), *_TILE_KEY
    )
    return tiles.groupBy(*_TILE_KEY).applyInArrow(merge_groups, "a long, b long")
