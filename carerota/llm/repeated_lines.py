"""Deduplicate repeated runs of lines by winnowing over line hashes.

A *window* is a short run of lines that meets the deletion threshold, and its minimum line hash is a
*fingerprint* (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Every longer run is covered by its
windows, so all of its occurrences are guaranteed to share fingerprints along their full length.

Only fingerprints are joined across the corpus. Each shared fingerprint is then extended in both
directions to the windows that selected it, and positions with identical extensions match. Each position
is compared with its earliest match only, never pairwise, so even a line shared by a third of the
corpus costs no more than any other. Overlapping matches together cover the full repeated run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carerota.llm.corpus import (
    ASCII_WHITESPACE,
    document_key,
    pack_rows_with_key,
    word_count,
)
from carerota.operators.combine import skew_safe_join
from carerota.sources.scratch import materialize, scratch_tables


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Find duplicate windows of ``min_lines`` lines, or of fewer lines with at least ``min_words`` words.

    Returns ``key`` (which includes ``doc_id``), zero-based ``first_line`` and ``last_line``, and ``origin``:
    the key and first line of the earliest occurrence, ordered by id and then line, possibly in the same text.
    Lines are split on line feeds, trimmed of whitespace and compared by a 64-bit hash.
    Blank lines are skipped.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("a run has at least one line and one word")
    with scratch_tables() as persist:
        hashed_docs = persist(_hash_lines(docs).distinct())
        windows = _LineWindows(min_lines, min_words)
        fingerprints = persist(
            hashed_docs.select("key", F.inline(windows.fingerprints()))
        )
        candidates = hashed_docs.join(
            _find_shared_fingerprint_positions(fingerprints), "key"
        )
        extended = persist(
            candidates.select(
                "key", F.inline(F.flatten(F.transform("positions", windows.extensions)))
            )
        )
        location = F.struct("key", "first_line")
        join_keys = ["fingerprint", "content"]
        earliest = extended.groupBy(*join_keys).agg(
            F.min(location).alias("origin"), F.count("*").alias("times")
        )
        matches = skew_safe_join(
            extended, earliest.filter("times > 1"), join_keys, "inner"
        )
        return materialize(
            matches.filter(location != F.col("origin")).select(
                "key", "first_line", "last_line", "origin"
            )
        )


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    counted_as: str | None = None,
    keep_emptied: bool = True,
) -> DataFrame:
    """Remove all lines that belong to a repeated run from ``text``, preserving the other columns.

    Runs come from ``find_repeated_runs``, so the first occurrence of a line is always kept. Blank lines
    inside a run are removed with it. ``counted_as`` names a column to add or replace with the number of
    deleted lines. If ``keep_emptied`` is false, rows that lose all their words are dropped.

    Null and blank texts are unchanged. Rows with the same id and text count as one document and get the
    same edits. Different texts with the same id are ordered by hash, and null ids sort last.
    """
    runs = find_repeated_runs(docs, min_lines, min_words)
    # The collected set is bounded by the number of lines in one document.
    deleted_lines = runs.select(
        "key", F.explode(F.sequence("first_line", "last_line")).alias("line")
    )
    deleted_lines = deleted_lines.groupBy("key").agg(
        F.collect_set("line").alias("deleted")
    )
    joined = skew_safe_join(
        pack_rows_with_key(docs, document_key()), deleted_lines, "key"
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "deleted"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    is_unchanged = F.isnull("deleted")
    text = F.col("row.text")
    # Wrap the split in a single-element array so that it is evaluated once, not on every line lookup.
    cleaned_texts = F.transform(F.array(F.split(text, "\n")), join_remaining_lines)
    if not keep_emptied:
        cleaned_texts = F.filter(
            cleaned_texts,
            lambda cleaned: F.btrim(cleaned, F.lit(ASCII_WHITESPACE)) != "",
        )
    edited = joined.withColumn(
        "edited",
        F.explode(F.when(is_unchanged, F.array(text)).otherwise(cleaned_texts)),
    )
    row = F.col("row").withField("text", F.col("edited"))
    if counted_as:
        row = row.withField(
            counted_as, F.when(is_unchanged, 0).otherwise(F.size("deleted"))
        )
    return edited.select(row.alias("row")).select("row.*")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the line number, hash and word count of each non-blank line, as one array per document."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        line_hash = F.xxhash64(F.btrim(line, F.lit(ASCII_WHITESPACE)))
        return F.struct(
            line_number.alias("number"),
            line_hash.alias("hash"),
            word_count(line).alias("words"),
        )

    lines = F.filter(
        F.transform(F.split("text", "\n"), build_line_struct),
        lambda line: line["words"] > 0,
    )
    return docs.filter(F.isnotnull("text")).select(
        document_key().alias("key"), lines.alias("lines")
    )


def _find_shared_fingerprint_positions(fingerprints: DataFrame) -> DataFrame:
    """Return, per document, the ``positions`` of fingerprints that occur more than once in the corpus."""
    shared = skew_safe_join(
        fingerprints,
        fingerprints.groupBy("fingerprint").count().filter("count > 1"),
        "fingerprint",
        "left_semi",
    )
    return shared.groupBy("key").agg(F.collect_list("at").alias("positions"))


@dataclass(frozen=True)
class _LineWindows:
    """Sliding-window expressions over a document's ``lines`` array, linear in the number of lines."""

    min_lines: int
    min_words: int

    def fingerprints(self) -> Column:
        """Return the distinct window minima as structs of position (``at``) and hash (``fingerprint``)."""

        def find_min_positions(_: Column, start: Column) -> Column:
            return F.array(*(self._lowest(start, length) for length in self._lengths()))

        positions = F.array_distinct(
            F.array_compact(F.flatten(F.transform("lines", find_min_positions)))
        )
        return F.transform(
            positions,
            lambda position: F.struct(
                position.alias("at"), self._fingerprint(position)
            ),
        )

    def extensions(self, position: Column) -> Column:
        """Return every window whose minimum is at ``position``, with the window's hash as ``content``."""

        def build_window(lookback: int, length: int) -> Column:
            run = F.slice("lines", position - lookback + 1, length)
            window_struct = F.struct(
                self._fingerprint(position),
                F.xxhash64(run["hash"]).alias("content"),
                run[0]["number"].alias("first_line"),
                run[length - 1]["number"].alias("last_line"),
            )
            return F.when(
                position >= lookback,
                F.when(
                    self._lowest(position - lookback, length) == position, window_struct
                ),
            )

        windows = (
            build_window(lookback, length)
            for length in self._lengths()
            for lookback in range(length)
        )
        return F.array_compact(F.array(*windows))

    def _lengths(self) -> range:
        # Always include two-line windows, which cover the blank lines between their two lines.
        return range(1, max(self.min_lines, 2) + 1)

    def _lowest(self, start: Column, length: int) -> Column:
        """Return the position of the run's first minimum hash, or null if the run is not a valid window."""
        run = F.slice("lines", start + 1, length)
        is_window = start + length <= F.size("lines")
        if length < self.min_lines:
            is_window &= (
                F.aggregate(run["words"], F.lit(0), lambda acc, x: acc + x)
                >= self.min_words
            )
        return F.when(
            is_window,
            start
            + F.array_position(run["hash"], F.array_min(run["hash"])).cast("int")
            - 1,
        )

    @staticmethod
    def _fingerprint(position: Column) -> Column:
        return F.col("lines")[position]["hash"].alias("fingerprint")
