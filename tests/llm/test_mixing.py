"""Test source mixing against a reference highest-averages (Sainte-Lague) apportionment."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from carerota.llm import queries
from carerota.llm.mixing import plan_mix
from carerota.session import temporary_settings
from tests.llm.samples import generate_text, make_df_with_colliding_columns, split_words
from tests.support import LARGE_DATA_SETTINGS, get_physical_plan, collect_sorted_rows

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def make_edge_case_rows():
    """Build rows covering a skewed source, a capped source, a null source, a source with no words and a very long text."""
    random = Random(1)
    sources = random.choices(
        ["Books", "code", "news", "web", None], [1, 8, 8, 30, 8], k=300
    )
    rows = [
        (doc_id, generate_text(random, random.randrange(1, 90)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (400, None, "web"),
        (401, " \n", "é"),
        (402, generate_text(random, 9000), "news"),
        (None, "no id", "code"),
    ]
    return [*rows, *edge_cases, *edge_cases[:2], *rows[:5]]


def reference_targets(sizes, weights, total_words, max_epochs):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        words_per_weight = (total_words - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if words_per_weight * weights[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    return make_df_with_colliding_columns(
        spark, make_edge_case_rows(), SOURCE_DOCS_SCHEMA
    )


def planned(docs, seed=0):
    return plan_mix(
        docs,
        queries.source_weight(),
        1.5,
        2,
        block_words=16,
        blocks_per_shard=100,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mix(docs):
    return planned(docs)


@pytest.fixture(scope="module")
def report(mix):
    return collect_sorted_rows(mix.report())


def test_each_source_is_within_one_block_of_capped_target(report):
    assert Counter((row[0], row[1], row[5]) for row in report) == Counter(
        (doc_id, len(split_words(text)), source)
        for doc_id, text, source in make_edge_case_rows()
    )
    sizes = defaultdict(int)
    sampled_words = defaultdict(int)
    for _, size, _, _, num_sampled, source in report:
        assert 0 <= num_sampled <= 2 * size
        sizes[source] += size
        sampled_words[source] += num_sampled
    weights = dict(zip(["Books", "code", "news", "web", "é", None], [5, 2, 1] * 2))
    targets = reference_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    assert {row[5]: row[2] for row in report} == sizes
    assert {row[5]: row[3] for row in report} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=16)


def test_shard_quotas_match_highest_averages_apportionment(mix, report):
    targets = dict(
        sorted(
            {(row[5], row[3]) for row in report},
            key=lambda entry: (entry[0] is None, entry[0]),
        )
    )
    allocated_blocks = Counter()
    expected_quotas = Counter()
    for block_index in range(round(sum(targets.values()) / 16)):
        next_source = max(
            targets,
            key=lambda source: targets[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[next_source] += 1
        expected_quotas[block_index // 100, next_source] += 1
    assert {
        row[:2]: row[2] for row in collect_sorted_rows(mix.quotas())
    } == expected_quotas


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs, report):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        assert collect_sorted_rows(planned(docs.repartition(7)).report()) == report
    assert collect_sorted_rows(planned(docs, seed=1).report()) != report


def test_mixed_texts_match_reported_word_counts(docs, mix, report):
    mixed_df = mix.apply(docs)
    texts = {doc_id: text for doc_id, text, _ in make_edge_case_rows()}
    assert mixed_df.columns == docs.columns and "Python" not in get_physical_plan(
        mixed_df
    )
    word_counts = Counter()
    for doc_id, text in collect_sorted_rows(mixed_df, "doc_id", "text"):
        assert texts[doc_id].startswith(text)
        word_counts[doc_id] += len(split_words(text))
    assert word_counts == sum((Counter({row[0]: row[4]}) for row in report), Counter())


@pytest.mark.usefixtures("as_if_large")
def test_texts_are_shuffled_only_once(docs, mix):
    assert (
        len(re.findall(r"Exchange\nInput .* row#", get_physical_plan(mix.apply(docs))))
        == 1
    )


def test_skips_sources_without_positive_weight_and_caps_the_rest(spark):
    docs = make_df_with_colliding_columns(
        spark, [(1, "a b c", "x"), (2, "d e", "y"), (3, "f", "z")], SOURCE_DOCS_SCHEMA
    )
    weight = F.when(F.col("source") == "x", 1).when(F.col("source") == "y", -1)
    mix = plan_mix(docs, weight, share=9, max_epochs=3)
    assert collect_sorted_rows(mix.report(), "target", "taken") == [
        (0, 0),
        (0, 0),
        (9, 9),
    ]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, None, None)], [(1, 0, 0, 0, 0, None)])]
)
def test_handles_input_without_words(spark, rows, expected):
    assert (
        collect_sorted_rows(
            planned(
                make_df_with_colliding_columns(spark, rows, SOURCE_DOCS_SCHEMA)
            ).report()
        )
        == expected
    )
