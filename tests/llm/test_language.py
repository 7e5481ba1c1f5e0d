"""Test the GRU language classifier with numerical gradient checks and predictions on held-out texts."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carerota.llm import language, queries
from carerota.llm.gru import PAD_ID, ByteGRU
from tests.llm.samples import (
    SYLLABLES,
    generate_text,
    make_df_with_colliding_columns,
    make_texts_df,
)
from tests.support import collect_rows, collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_rows():
    """Build an imbalanced training set (90% one language) with a few duplicate and unusable rows."""
    random = Random(1)
    langs = ["north"] * 360 + ["south", "east"] * 20
    rows = [
        (doc_id, generate_text(random, 40, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    return [
        *rows,
        *rows[:3],
        (None, None, "void"),
        (900, "12 + 3", "digits"),
        (901, "unlabelled", None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        make_df_with_colliding_columns(spark, make_labelled_rows(), LABELLED_SCHEMA),
        sample_size=90,
        steps=60,
    )


@pytest.fixture
def network():
    weights = vars(
        ByteGRU.random(labels=3, units=4, random=np.random.default_rng(2))
    ).values()
    return ByteGRU(*(weight.astype(float) for weight in weights))


def test_backpropagation_matches_numerical_gradients(network):
    random = np.random.default_rng(3)
    windows = random.integers(0, 4, (6, 5))
    labels = random.integers(0, 3, 5)
    windows[3:, 0] = PAD_ID

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[:, labels, np.arange(5)][windows != PAD_ID]
        ).mean()

    for weight, gradient in zip(
        vars(network).values(), network.gradients(windows, labels), strict=True
    ):
        delta = random.normal(0, 1e-6, weight.shape)
        weight += delta
        loss_plus = compute_loss()
        weight -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )
        weight += delta


def test_network_uses_bidirectional_context_and_ignores_padding(network):
    def predict_middle(*symbols):
        return network.probabilities(np.array(symbols)[:, None])[1, :, 0]

    assert predict_middle(1, 2, 3) == pytest.approx(
        predict_middle(1, 2, 3, PAD_ID, PAD_ID)
    )
    assert (
        predict_middle(9, 2, 3)
        != pytest.approx(predict_middle(1, 2, 3))
        != predict_middle(1, 2, 9)
    )


def test_classifies_unseen_texts_in_rare_and_common_languages(model):
    random, langs = Random(4), list(SYLLABLES) * 40
    predicted, scores = model.predict(
        pa.array([generate_text(random, 6, lang) for lang in langs])
    )
    assert model.languages == sorted(SYLLABLES)
    assert (
        predicted.to_pylist() == langs
        and 0.5 < min(scores.to_pylist()) <= max(scores.to_pylist()) <= 1
    )


def test_scores_long_text_without_truncation(model):
    random = Random(5)
    prefix = generate_text(random, 20_000, "south")
    suffix = generate_text(random, 60_000, "north")
    (predicted,), (score,) = (
        column.to_pylist() for column in model.predict(pa.array([f"{prefix} {suffix}"]))
    )
    assert (predicted, score) == ("north", pytest.approx(0.75, abs=0.05))


def test_training_is_independent_of_ids_and_row_order(spark, model):
    reversed_rows = [
        (None, text, lang) for _, text, lang in reversed(make_labelled_rows())
    ]
    retrained = language.fit_language_model(
        make_df_with_colliding_columns(spark, reversed_rows, LABELLED_SCHEMA),
        sample_size=90,
        steps=60,
    )
    assert (retrained.network.output == model.network.output).all()


def test_filters_out_texts_without_letters_or_majority_language(spark, model):
    random = Random(6)
    clean_text = generate_text(random, 30)
    mixed_text = " ".join(
        generate_text(random, 60, lang).encode()[:300].decode(errors="ignore")
        for lang in SYLLABLES
    )
    docs = make_df_with_colliding_columns(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3 😀"),
            (4, mixed_text),
            (5, clean_text),
            (5, clean_text),
            (None, clean_text),
        ],
    )
    predictions = collect_rows(
        language.identify_languages(docs, model, keep=["doc_id", "score"])
    )
    assert (
        predictions[:3] == [(doc_id, "und", 0) for doc_id in (1, 2, 3)]
        and predictions[3][2] < 0.5
        and predictions[4] == predictions[5]
    )
    filtered_df = language.filter_by_language_score(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and collect_rows(filtered_df) == collect_rows(docs)[4:]
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "only", "one")], ("one", 1))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = language.fit_language_model(
        make_df_with_colliding_columns(spark, rows, LABELLED_SCHEMA)
    )
    assert collect_rows(
        language.identify_languages(make_texts_df(spark, ["text"]), model)
    ) == [(0, *expected)]
    assert language.identify_languages(make_texts_df(spark, []), model).isEmpty()


def test_accuracy_on_held_out_split_of_sample_data(spark, sample):
    true_labels = dict(
        collect_rows(pq.read_table(f"{sample}/documents.parquet"), "doc_id", "lang")
    )
    rows = collect_sorted_rows(
        queries.predict_languages(spark, sample), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [lang == true_labels[doc_id] for doc_id, held_out, lang in rows if held_out]
        )
        >= 0.98
    )
