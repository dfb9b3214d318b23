"""Test that winnowing finds every benchmark window occurrence found by a brute-force search."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortmill.llm import decontamination, queries
from cohortmill.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    find_shared_spans,
    winnow,
)
from cohortmill.runtime import create_local_df
from tests.comparing import assert_df_equal, collect_sorted_rows
from tests.llm.corpus import (
    clashing_columns_preserved,
    make_documents_df,
    generate_words,
    run_reference_sql,
    with_clashing_columns,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def collect_flagged_documents(docs_df, items, **kwargs) -> Counter:
    flagged_df = flag_contamination(
        docs_df, make_benchmark_df(docs_df.sparkSession, items), **kwargs
    )
    return Counter(
        (*row[:3], tuple(row[3]))
        for row in collect_sorted_rows(
            flagged_df, "doc_id", "n_words", "n_hit", "item_ids"
        )
    )


def brute_force(rows, items, window_words=10) -> Counter:
    item_ids_by_window = {}
    for item_id, text in items:
        words = words_of(text, WORD_PATTERN)
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            item_ids_by_window.setdefault(
                tuple(words[start : start + window_words]), set()
            ).add(item_id)
    results = Counter()
    for doc_id, text in rows:
        words = words_of(text, WORD_PATTERN)
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(window) for window in item_ids_by_window}:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions |= set(range(start, start + length))
                    matched_item_ids |= item_ids
        results[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(matched_item_ids - {None})),
        ] += 1
    return results


def test_matches_reference_sql_on_sample_data(spark, data_dir):
    assert_df_equal(
        queries.benchmark_overlap(spark, data_dir),
        run_reference_sql(data_dir, "benchmark_overlap"),
    )


def test_handles_edge_case_rows_short_items_and_all_window_offsets(spark):
    item_words = generate_words("item", 30)
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:18])),
        (2, "Über-all"),
        (2, "Über-all"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "nameless")]
    texts = [
        None,
        "",
        "...",
        "ÜBER all, Über_ALL; über all",
        "a nameless one",
        " ".join(item_words).upper(),
    ]
    texts += [
        " ".join(generate_words(offset, offset) + item_words[offset : offset + length])
        for offset in range(21)
        for length in (9, 10, 11)
    ]
    texts += [" ".join(generate_words("long", 60_000) + item_words[:10])]
    rows = [*enumerate(texts), (3, texts[3]), (3, "clean"), (None, texts[5])]
    assert collect_flagged_documents(
        with_clashing_columns(make_documents_df(spark, rows), "n_hit"), items
    ) == brute_force(rows, items)


@pytest.mark.parametrize("gram_words", [1, 3, 8])
def test_hash_ties_and_saturated_prefilter_cause_no_false_negatives(
    spark, as_if_large, monkeypatch, gram_words
):
    monkeypatch.setattr(decontamination, "SIEVE_MASKS", 1)
    rng = random.Random(gram_words)
    rows = [(i, " ".join(rng.choices("aab", k=i))) for i in range(60)]
    items = [
        (0, "a " * 12),
        *[(i, " ".join(rng.choices("ab", k=8 + i))) for i in range(1, 5)],
    ]
    actual = collect_flagged_documents(
        make_documents_df(spark, rows), items, window_words=8, gram_words=gram_words
    )
    assert actual == brute_force(rows, items, window_words=8)


def test_winnow_selects_about_one_third_of_hashes_as_fingerprints(spark):
    windows_df = winnow(
        create_local_df(spark, [(generate_words(0, 3000),)], "words array<string>"),
        length=10,
        gram_words=6,
    )
    assert windows_df.agg(F.avg(F.col("is_new").cast("int"))).first()[
        0
    ] == pytest.approx(1 / 3, abs=0.03)


def test_merges_windows_into_spans_and_drops_contaminated_documents(spark):
    item_words = generate_words("item", 30)
    text = " ".join(["before", *item_words[:14], "between", *item_words[18:], "after"])
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(1, text), (1, "clean"), (2, None)])
    )
    items = [(5, " ".join(item_words))]
    assert collect_sorted_rows(
        find_shared_spans(docs_df, make_benchmark_df(spark, items))
    ) == [(1, 5, 1, 15), (1, 5, 16, 28)]
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [(1, "clean"), (2, None)]
    assert clashing_columns_preserved(clean_df)


def test_handles_empty_benchmark_or_documents(spark):
    assert collect_flagged_documents(
        make_documents_df(spark, [(1, "some words")]), []
    ) == {(1, 2, 0, ()): 1}
    assert (
        collect_flagged_documents(make_documents_df(spark, []), [(1, "some words")])
        == {}
    )
