"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows. The network predicts language probabilities for every
byte, and these are averaged over the text, so mixed-language text gets a low score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carerota.functions.draws import SeededRandom
from carerota.llm.batches import get_utf8_buffers, map_text_batches, expand_run_lengths
from carerota.llm.gru import PAD_ID, ByteGRU

UNDETERMINED_LANGUAGE = "und"

_MAX_LANGUAGES = 1000
_EXCERPT_CHARS = 256
_TRAINING_WINDOW, _TRAINING_BATCH = 48, 96
_WINDOW, _WINDOWS_AT_ONCE = 128, 512


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its language labels."""

    languages: list[str]
    network: ByteGRU

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return [
                pa.repeat(UNDETERMINED_LANGUAGE, len(texts)),
                pa.repeat(0.0, len(texts)),
            ]
        data, offsets = get_utf8_buffers(texts)
        text_indices, window_indices = expand_run_lengths(
            -(-np.diff(offsets) // _WINDOW)
        )
        pooled = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(text_indices), _WINDOWS_AT_ONCE):
            text_idx = text_indices[start : start + _WINDOWS_AT_ONCE]
            window_idx = window_indices[start : start + _WINDOWS_AT_ONCE]
            windows = _extract_padded_windows(
                data,
                offsets[text_idx] + window_idx * _WINDOW,
                offsets[text_idx + 1],
                _WINDOW,
            )
            np.add.at(
                pooled, text_idx, self.network.probabilities(windows).sum(axis=0).T
            )
        predictions = pa.array(self.languages).take(pooled.argmax(axis=1))
        scores = pooled.max(axis=1) / np.maximum(
            pooled.sum(axis=1), np.finfo(float).tiny
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED_LANGUAGE),
            pc.if_else(has_letter, scores, 0.0),
        ]


def fit_language_model(
    labelled_df: DataFrame,
    sample_size: int = 8000,
    units: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from excerpts of at most ``sample_size`` texts.

    The sample is drawn from all rows, balanced across languages, and depends only on their ``text``
    and ``lang``. Rows with no language or no letters are ignored, and duplicates count once. If no
    usable rows remain, the model has no languages. More than 1,000 languages raise ``ValueError``.
    """
    sample = _sample_excerpts(labelled_df, sample_size, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteGRU.random(len(languages), units, rng)
    if len(languages) > 1:
        network.fit(
            _generate_training_batches(sample["excerpt"].combine_chunks(), labels, rng),
            steps,
        )
    return LanguageModel(languages.tolist(), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``lang_pred`` and its ``score``, predicted from the full ``text`` only.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the model
    has no languages. Ties go to the first language in code point order. Each input row produces one
    output row regardless of its ID. A result column replaces any ``keep`` column with the same name.
    """
    return map_text_batches(docs, model.predict, "lang_pred string, score double", keep)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, preserving all input columns."""
    other_cols = F.struct("*").dropFields("text").alias("others")
    scored_df = identify_languages(
        docs.select(other_cols, "text"), model, keep=["others", "text"]
    )
    accepted_df = scored_df.filter((F.col("score") > 0) & (F.col("score") >= min_score))
    return accepted_df.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def _sample_excerpts(labelled_df: DataFrame, sample_size: int, seed: int) -> pa.Table:
    valid_df = labelled_df.select("text", F.col("lang").cast("string")).filter(
        F.isnotnull("lang")
    )
    valid_df = valid_df.filter(F.col("text").rlike(r"\p{L}"))
    rng = SeededRandom(seed, F.xxhash64("text"))
    scale = 2**53
    start = rng.integer(
        "start", 1, F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1))
    ).cast("int")
    candidates_df = valid_df.withColumn("lot", rng.integer("lot", 0, scale) / scale)

    lang_stats = (
        candidates_df.groupBy("lang")
        .agg(F.approx_count_distinct("lot"), F.min("lot"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    # Always include the row with each language's lowest random value, so every language is represented.
    thresholds = {
        lang: max(sample_size / len(lang_stats) / num_texts, min_rand)
        for lang, num_texts, min_rand in lang_stats
    }
    threshold_map = F.create_map(
        *(F.lit(value) for entry in thresholds.items() for value in entry)
    ).cast("map<string, double>")
    sampled_df = candidates_df.withColumn(
        "place", F.try_divide("lot", threshold_map[F.col("lang")])
    ).filter("place <= 1")
    excerpts_df = sampled_df.select(
        "place", "lang", F.substring("text", start, _EXCERPT_CHARS).alias("excerpt")
    ).distinct()
    return excerpts_df.orderBy(*excerpts_df.columns).limit(sample_size).toArrow()


def _generate_training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random windows, truncating some so the model learns to handle short texts."""
    data, offsets = get_utf8_buffers(excerpts)
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        rows = rng.choice(
            len(labels), _TRAINING_BATCH, p=sample_weights / sample_weights.sum()
        )
        lengths = rng.integers(4, 2 * _TRAINING_WINDOW, _TRAINING_BATCH)
        lengths = np.minimum(lengths, offsets[rows + 1] - offsets[rows])
        starts = rng.integers(offsets[rows], offsets[rows + 1] - lengths, endpoint=True)
        yield _extract_padded_windows(
            data, starts, starts + lengths, _TRAINING_WINDOW
        ), labels[rows]


def _extract_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    positions = np.arange(width)[:, None]
    return np.where(
        positions < ends - starts,
        data.take(starts + positions, mode="clip"),
        np.int16(PAD_ID),
    )
