import math
from collections import defaultdict
from random import Random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN, collect_sorted_by_id
from tickloom.llm import mixing

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            s: remaining_budget * w / sum(weights.values()) for s, w in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def sized_rows():
    rng = Random(2)
    doc_counts = {
        "hot": 3000,
        "": 200,
        "B": 40,
        "a": 3,
        "é": 500,
        "😀": 150,
        "\uffff": 1,
        None: 300,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, source, int(rng.lognormvariate(4, 1.2))) for i, source in enumerate(sources)
    ]
    return [*rows, rows[0], (None, "hot", 9), (-1, "blank", 0)]


def fit_and_apply_mix(doc_sizes):
    return mixing.fit_mix(doc_sizes, mixing.assign_cyclic_weights(doc_sizes)).apply(
        doc_sizes
    )


@pytest.fixture(scope="module")
def mixed_rows(spark, sized_rows):
    return collect_sorted_by_id(
        fit_and_apply_mix(spark.createDataFrame(sized_rows, DOC_SIZES_SCHEMA))
    )


def group_by_source(rows) -> dict:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_sampled_source_size_is_within_half_a_document_of_target(
    mixed_rows, sized_rows
):
    rows_by_source = group_by_source(mixed_rows)
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    assert len(mixed_rows) == len(sized_rows)
    for source, target in reference_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {source_sizes[source]}
        assert rows[0].target == pytest.approx(target)
        assert all(
            0 <= row.copies <= 3 and row.taken == row.copies * row.size for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_sampling_rates_meet_target_with_one_exponential_tilt_per_source(mixed_rows):
    for rows in group_by_source(mixed_rows).values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-3
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_is_unchanged_by_repartitioning_and_salted_join(
    spark, sized_rows, mixed_rows, monkeypatch
):
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    assert (
        collect_sorted_by_id(
            fit_and_apply_mix(
                spark.createDataFrame(sized_rows[::-1], DOC_SIZES_SCHEMA).coalesce(3)
            )
        )
        == mixed_rows
    )


def test_resampling_preserves_row_values_and_drops_unweighted_sources(spark):
    rows = [(i, text, "kept", "x") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows.append(
        (
            99,
            "word " * sum(len(WORD_PATTERN.findall(t or "")) for t in EDGE_CASE_TEXTS),
            "other",
            "x",
        )
    )
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, copies string"
    )
    weights = spark.createDataFrame(
        [("kept", 1.0), ("absent", 5.0)], ["source", "weight"]
    )
    result = mixing.resample_documents(
        docs, mixing.fit_mix(mixing.compute_document_sizes(docs), weights)
    )
    sampled_rows = [tuple(row) for row in result.collect()]
    assert result.columns == docs.columns
    assert set(sampled_rows) == set(rows[:-1])
    assert sampled_rows.count(rows[0]) == 1
    assert len(sampled_rows) > len(EDGE_CASE_TEXTS)


def test_empty_input_returns_empty_mix(spark):
    assert fit_and_apply_mix(spark.createDataFrame([], DOC_SIZES_SCHEMA)).count() == 0
