"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from cohortmill.llm import queries
from cohortmill.llm.jaccard import (
    drop_near_duplicates,
    join,
    link_similar,
    neighbourhoods,
    tiles,
)
from tests.comparing import assert_df_equal, collect_sorted_rows
from tests.llm.corpus import (
    clashing_columns_preserved,
    reference_components,
    make_documents_df,
    generate_words,
    run_reference_sql,
    with_clashing_columns,
    words_of,
)


def brute_force(rows, width=5, percent=80) -> Counter:
    shingles = [
        (
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
            }
            if words
            else set()
        )
        for words in (words_of(text) for _, text in rows)
    ]
    valid_indices = [
        index
        for index, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingles[index]
    ]
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(valid_indices, 2)
    }
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return Counter(
        (
            rows[index][0],
            len(shingles[index]),
            min(rows[member][0] for member in component),
            degrees[index],
        )
        for index, component in enumerate(reference_components(len(rows), edges))
    )


def apply_random_edits(words: list[str], seed: int, edits: int) -> str:
    rng, words = random.Random(seed), list(words)
    for _ in range(edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 3)] = generate_words(
            rng.random(), rng.randint(0, 3)
        )
    return " ".join(words)


def test_matches_reference_sql_on_sample_data(spark, data_dir):
    assert_df_equal(
        queries.similar_documents(spark, data_dir),
        run_reference_sql(data_dir, "similar_documents"),
    )


def test_handles_edge_case_rows_threshold_boundaries_and_transitive_matches(spark):
    base = generate_words("base", 104)
    long_words = generate_words("long", 60_000)
    chain_words = generate_words("road", 200)
    texts = [
        *[
            None,
            None,
            "",
            " \n\t",
            "one",
            "ONE",
            "É",
            "é",
            "a b c d",
            "a  b\nc d ",
            "a b c d e",
            "x " * 5,
            "x " * 50,
        ],
        # Sharing 80 of 100 shingles meets the threshold; 79 of 99 does not.
        *[
            " ".join(base),
            " ".join(base[:84]),
            " ".join(base[::-1][:103]),
            " ".join(base[::-1][:83]),
        ],
        # Long texts that differ only after a long common prefix.
        *[
            " ".join(long_words),
            " ".join(long_words[:-500]),
            " ".join(long_words[:40_000] + generate_words("end", 20_000)),
        ],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)],
    ]
    rows = [
        *enumerate(texts, start=-3),
        (1, "one"),
        (1, "another text"),
        (None, "one"),
        (None, None),
    ]
    rows += [(2**63 - 1, " ".join(base[1:])), (-(2**63), "a b c d")]
    assert Counter(
        collect_sorted_rows(
            link_similar(
                with_clashing_columns(make_documents_df(spark, rows), "n_links")
            )
        )
    ) == brute_force(rows)


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_splits_large_groups_across_tiles_without_double_counting_edges(
    spark, as_if_large, monkeypatch, width, percent
):
    monkeypatch.setattr(tiles, "SETS_PER_CHUNK", 16)
    monkeypatch.setattr(neighbourhoods, "MAX_HOT_SHINGLES", 60)
    base = generate_words("base", 110)
    footer = generate_words("footer", 40)
    texts = [apply_random_edits(base, seed, edits=seed % 7) for seed in range(120)]
    texts += [" ".join(generate_words(seed, seed) + footer) for seed in range(30)]
    rows = list(
        zip(random.Random(0).sample(range(1000), len(texts)), texts, strict=True)
    )
    assert Counter(
        collect_sorted_rows(
            link_similar(make_documents_df(spark, rows), width, percent)
        )
    ) == brute_force(rows, width, percent)


def test_shared_boilerplate_alone_produces_no_candidates(spark, monkeypatch):
    candidate_dfs = []
    monkeypatch.setattr(
        join,
        "with_tiles",
        lambda *args: candidate_dfs.append(args[0]) or tiles.with_tiles(*args),
    )
    rows = [
        (doc_id, " ".join(generate_words(doc_id, 30) + generate_words("footer", 70)))
        for doc_id in range(60)
    ]
    assert link_similar(make_documents_df(spark, rows)).filter("n_links > 0").isEmpty()
    assert candidate_dfs[0].isEmpty()


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    base = generate_words("base", 200)
    rows = [
        (7, " ".join(base)),
        (3, apply_random_edits(base, 1, 1)),
        (3, apply_random_edits(base, 1, 1)),
        (9, " ".join(base)),
        (8, "alone"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*rows, (None, "alone"), (5, None), (6, None)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (5,),
        (6,),
        (8,),
    ]
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert clashing_columns_preserved(deduplicated_df)


def test_deduplication_prunes_most_pairs_in_large_groups_without_changing_components(
    spark, monkeypatch
):
    tile_assignment_counts = []

    def with_tiles_spy(*args, **kwargs):
        tiled_df = tiles.with_tiles(*args, **kwargs)
        tile_assignment_counts.append(
            tiled_df.selectExpr("sum(size(tiles))").first()[0]
        )
        return tiled_df

    monkeypatch.setattr(tiles, "SETS_PER_CHUNK", 8)
    monkeypatch.setattr(join, "with_tiles", with_tiles_spy)
    base = generate_words("base", 100)
    texts = [" ".join([*base, f"ending{i}"]) for i in range(400)]
    # The next two texts each match exactly one text above; the last two match only each other.
    texts += [" ".join([*base[19:], f"ending{i}"]) for i in (5, 170)]
    texts += [" ".join(base[:79]), " ".join(base[:78])]
    rows = list(
        zip(random.Random(0).sample(range(1000), len(texts)), texts, strict=True)
    )
    expected = sorted({(component,) for _, _, component, _ in brute_force(rows)})
    assert (
        collect_sorted_rows(
            drop_near_duplicates(make_documents_df(spark, rows)), "doc_id"
        )
        == expected
    )
    assert len(expected) == 2
    assert sum(tile_assignment_counts) < 6 * len(rows)


def test_empty_input_returns_empty_result(spark):
    assert link_similar(make_documents_df(spark, [])).collect() == []
