"""Tests for source mixing: weighted targets, balanced sampling rates and copy counts that approximate the targets."""

import math
import random
from collections import Counter, defaultdict

import pytest

from cohortmill.llm import queries
from cohortmill.llm.mixing import Mixture, cyclic_weights
from cohortmill.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    clashing_columns_preserved,
    read_table_rows,
    with_clashing_columns,
    words_of,
)


def make_source_documents_df(spark, rows):
    return create_local_df(
        spark, rows, "doc_id bigint, text string, source string"
    ).coalesce(3)


def make_weights_df(spark, **weights):
    return create_local_df(spark, weights.items(), "source string, weight double")


def compute_redistributed_targets(source_sizes: dict) -> dict:
    """Split a 150% budget by cyclic weights 5, 2, 1, capping each source at 2x its size and redistributing the excess."""
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(
            sorted(source_sizes, key=lambda s: (s is None, s or ""))
        )
    }
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source, allocation in allocations.items()
            if allocation > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped


def assert_balanced(plan_rows, docs: list[tuple]) -> None:
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (row[0], len(words_of(row[1]))) for row in docs
    )
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_redistributed_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert [(row.source_size, row.target) for row in rows] == [
            (source_sizes[source], pytest.approx(target))
        ] * len(rows)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, abs=0.5
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in rows
        )
        max_doc_size = max(
            size * count
            for (_, size), count in Counter(
                (row.doc_id, row.size) for row in rows
            ).items()
        )
        assert abs(sum(row.taken for row in rows) - target) <= max_doc_size / 2 + 0.5
        log_rates_per_word = [
            math.log(row.rate) / row.size for row in rows if 1e-200 < row.rate < 2
        ]
        assert log_rates_per_word == pytest.approx(
            log_rates_per_word[:1] * len(log_rates_per_word)
        )


def test_sample_sources_meet_targets(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_balanced(queries.source_mix(spark, data_dir).collect(), docs)


def test_edge_case_mix_is_independent_of_partitioning_and_join_strategy(spark, request):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Z", "a", "é", None]
    rows = [
        (doc_id, "w " * rng.randint(1, 60), rng.choice(sources))
        for doc_id in range(300)
    ]
    rows += [
        (300, None, "blank"),
        (301, " ", "a"),
        (None, "no id", "a"),
        *rows[:3],
        (302, "w " * 100_000, "long"),
    ]
    docs_df = with_clashing_columns(make_source_documents_df(spark, rows), "copy")
    plan_rows = queries.fit_mixture(docs_df).plan().collect()
    assert_balanced(plan_rows, rows)

    request.getfixturevalue("as_if_large")
    refitted_mixture = queries.fit_mixture(docs_df.repartition(5))
    assert Counter(refitted_mixture.plan().collect()) == Counter(plan_rows)
    mixed_df = refitted_mixture.apply(docs_df)
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "copy")) == Counter(
        (row.doc_id, i) for row in plan_rows for i in range(row.copies)
    )
    assert mixed_df.columns == docs_df.columns
    assert clashing_columns_preserved(mixed_df)


def test_mean_copies_match_rates_and_unweighted_sources_are_excluded(spark):
    rows = [(doc_id, "w " * (10, 40)[doc_id % 2], "web") for doc_id in range(4000)]
    docs_df = make_source_documents_df(
        spark, [*rows, (-1, "w", "unlisted"), (-2, "w", "unwanted")]
    )
    plan_df = Mixture.fit(
        docs_df, make_weights_df(spark, web=1.0, unwanted=0.0, absent=3.0), budget=0.4
    ).plan()
    averages = collect_sorted_rows(plan_df.groupBy("size").avg("rate", "copies"))
    assert averages[0] == (1, 0, 0)
    assert [copies for _, _, copies in averages] == pytest.approx(
        [rate for _, rate, _ in averages], abs=0.03
    )


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    docs_df = make_source_documents_df(
        spark, [(0, "", source) for source in (None, "b", "B", "b", "src10", "src2")]
    )
    assert dict(collect_sorted_rows(cyclic_weights(docs_df, (5, 2, 1)))) == {
        "B": 5,
        "b": 2,
        "src10": 1,
        "src2": 5,
        None: 2,
    }


def test_weight_cycle_continues_across_source_blocks(spark, as_if_large):
    sources = [*sorted(f"host{i}" for i in range(500)), None]
    weights_df = cyclic_weights(
        make_source_documents_df(
            spark, [(0, "", source) for source in reversed(sources)]
        ),
        (5, 2, 1),
    )
    assert dict(collect_sorted_rows(weights_df)) == dict(
        zip(sources, (5, 2, 1) * 167, strict=True)
    )


def test_empty_input_returns_empty_plan(spark):
    assert (
        queries.fit_mixture(make_source_documents_df(spark, [])).plan().collect() == []
    )
