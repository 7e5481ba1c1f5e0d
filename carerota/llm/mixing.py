"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

Each source's documents are shuffled with a seed, concatenated once per allowed epoch, and split into
blocks with a fixed word count. Each position in the mix (a *seat*, in apportionment terms) is then
allocated to a block: a source's k-th block has the quotient ``target / (2k + 1)``, and the highest
quotients are selected. Adding seats never changes earlier allocations (house monotonicity), so any
consecutive range of seats is close to the target proportions. Shards are such ranges, and each source
fills its quota in a shard with its next blocks in shuffled order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerota.llm.corpus import (
    NOT_SPACE,
    SPACE,
    document_key,
    pack_rows_with_key,
    deduplicate_by_key,
    text_or_empty,
    word_count,
)
from carerota.operators.combine import skew_safe_join
from carerota.operators.ordering import with_row_number, with_prefix_sum
from carerota.operators.recurrence import repeat_rows
from carerota.sources.scratch import materialize, materialized

_MIN_BLOCKS_PER_SOURCE = 256


@dataclass(frozen=True)
class MixPlan:
    """The documents and word ranges selected for a data mix.

    ``seats`` has one row per selected block: its ``seat`` (position in read order), ``shard`` and ``source``.
    ``spans`` has one row per document and overlapping candidate block: ``doc_id``, ``epoch``,
    ``first_word``, ``words``, and the block's ``seat`` and ``shard``, which are null if it was not selected.
    """

    documents: DataFrame
    seats: DataFrame
    spans: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` that each ``source`` contributes to each ``shard``."""
        return self.seats.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words selected) and ``source`` per input row."""
        return self._taken().select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the selected documents with all their columns, once per epoch in which they are used.

        If a source's last block ends within a document, that text is truncated after the block's last word.
        """
        epochs = F.sequence(F.lit(0), F.expr("(taken - 1) div size"))
        words_per_epoch = F.transform(
            epochs,
            lambda epoch: F.least("size", F.col("taken") - epoch * F.col("size")),
        )
        occurrences = (
            self._taken()
            .filter("taken > 0")
            .select("key", "size", F.explode(words_per_epoch).alias("words"))
        )
        text = F.col("row.text")
        num_words = F.col("words").cast("int")
        truncated_text = F.array_join(
            F.slice(F.split(text, f"(?<={NOT_SPACE})(?={SPACE})"), 1, num_words), ""
        )
        row = F.col("row").withField(
            "text", F.when(num_words < F.col("size"), truncated_text).otherwise(text)
        )
        return (
            deduplicate_by_key(pack_rows_with_key(docs, _document_source_key()))
            .join(occurrences, "key")
            .select(row.alias("row"))
            .select("row.*")
        )

    def _taken(self) -> DataFrame:
        selected_words = F.sum(
            F.when(F.isnull("seat"), 0).otherwise(F.col("words"))
        ).alias("taken")
        empty_docs = self.documents.filter("size = 0").withColumn(
            "taken", F.col("size")
        )
        return (
            self.spans.groupBy(*self.documents.columns)
            .agg(selected_words)
            .unionByName(empty_docs)
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, allocated across ``source`` values by ``weight``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_number``, the source's
    zero-based index in code point order. Targets are capped at ``max_epochs`` times the source's size,
    and the excess is redistributed. Each source meets its target to within about one block. Blocks have
    ``block_words`` words, or fewer if the average source would otherwise get fewer than 256 blocks.

    A null source is treated as a regular source and sorts last. Sources with a null or non-positive weight
    are excluded, as are null or blank texts. Every row counts as a document, even with a null or duplicate
    id. Tied quotients are resolved in source order. Empty input produces an empty mix.
    """
    if share < 0 or min(max_epochs, block_words, blocks_per_shard) < 1:
        raise ValueError(
            "share must not be negative, and epochs, blocks and shards must hold something"
        )
    size = word_count(text_or_empty()).cast("long").alias("size")
    with materialized(
        docs.select(_document_source_key().alias("key"), "doc_id", "source", size)
    ) as doc_sizes:
        doc_offsets = with_prefix_sum(
            doc_sizes,
            ["source", F.xxhash64(F.lit(seed), "key"), "key"],
            "size",
            "offset",
        )
    source_totals = doc_offsets.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("offset").alias("source_offset")
    )
    sources = with_row_number(
        source_totals, [F.asc_nulls_last("source")], "source_number", start=0
    ).withColumns(
        {
            "weight": F.greatest(weight.cast("double"), F.lit(0.0)),
            "cap": F.col("source_size") * max_epochs,
        }
    )
    sources = _with_target_sizes(materialize(sources), share)

    target_words, num_sources = (
        sources.filter("target > 0").agg(F.sum("target"), F.count("*")).first()
    )
    block_words = (
        max(
            1,
            min(
                block_words, int(target_words // (_MIN_BLOCKS_PER_SOURCE * num_sources))
            ),
        )
        if num_sources
        else 1
    )
    allocations = _allocate_blocks(
        sources, round((target_words or 0) / block_words), block_words
    )
    allocations = allocations.withColumn(
        "shard", F.expr(f"seat div {blocks_per_shard}")
    )

    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("origin")
    source_stats = sources.select(
        join_key, "source_number", "source_size", "source_offset", "target"
    )
    documents = skew_safe_join(
        doc_offsets.select("*", join_key), source_stats, "origin"
    ).drop("origin")
    spans = _split_at_block_boundaries(documents, max_epochs, block_words).join(
        allocations.drop("source"), ["source_number", "block"], "left"
    )
    return MixPlan(documents, allocations, spans)


def _document_source_key() -> Column:
    return F.struct(document_key().alias("document"), "source")


def _with_target_sizes(sources: DataFrame, share: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("cap") <= words_per_weight * F.col("weight")
        num_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share
            - F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("cap"), words_per_weight * F.col("weight"))
            )
        words_per_weight = remaining_words / uncapped_weight
        prev_num_capped = num_capped


def _allocate_blocks(
    sources: DataFrame, num_blocks: int, block_words: int
) -> DataFrame:
    """Rank every source's available blocks by quotient and return the top ``num_blocks``."""
    blocks = repeat_rows(
        sources.filter("target > 0"),
        "source_number",
        F.ceil(F.col("cap") / block_words),
    )
    candidates = blocks.selectExpr(
        "source",
        "source_number",
        "step AS block",
        "target / (2 * step + 1) AS quotient",
    )
    ranked = with_row_number(
        candidates, [F.desc("quotient"), "source_number", "block"], "seat", start=0
    )
    return ranked.filter(F.col("seat") < num_blocks)


def _split_at_block_boundaries(
    documents: DataFrame, num_epochs: int, block_words: int
) -> DataFrame:
    """Repeat each document once per epoch and split it into spans at its source's block boundaries."""
    doc_start, block = F.col("at"), F.col("block")
    blocks = F.expr(
        f"sequence(at div {block_words}, (at + size - 1) div {block_words})"
    )
    span_start = F.greatest(doc_start, block * block_words)
    span_end = F.least(doc_start + F.col("size"), (block + 1) * block_words)
    return (
        documents.filter("size > 0")
        .withColumn("epoch", F.explode(F.lit(list(range(num_epochs)))))
        .withColumn(
            "at",
            F.col("epoch") * F.col("source_size")
            + F.col("offset")
            - F.col("source_offset"),
        )
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {"first_word": span_start - doc_start, "words": span_end - span_start}
        )
        .drop("at")
    )
