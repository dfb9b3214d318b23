"""Tests that only lines matching recurring templates are removed. All log lines and names are synthetic."""

import random

import pytest

from cohortmill.llm import line_templates, queries
from cohortmill.llm.line_templates import LineTemplates
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    clashing_columns_preserved,
    make_documents_df,
    generate_words,
    read_table_rows,
    with_clashing_columns,
)


def generate_text(seed: object, num_words: int = 12) -> str:
    return " ".join(generate_words(seed, num_words))


@pytest.fixture(scope="module")
def blog(spark):
    pages = [
        f"Posted by {name} on {day} with {7 * i} comments\n{generate_text(i)}\n"
        f"\n {i}.5 {i} 9\nPage {i} of 9"
        for i, (name, day) in enumerate(
            [("Ada", "Monday"), ("Bo", "Monday"), ("Cy", "Friday"), ("Di", "Sunday")]
        )
    ]
    return make_documents_df(
        spark,
        [
            *enumerate(pages),
            (4, "Page  4\tof 9\r\nsaid twice"),
            (5, "said twice\n" * 5),
        ],
    )


def test_generalises_variable_fields_and_keeps_templates_in_first_document(blog):
    model = LineTemplates.mine(blog)
    assert collect_sorted_rows(model.templates()) == [
        ("Page <*> of <*>", 5, 5, 0),
        ("Posted by <*> on <*> with <*> comments", 4, 4, 0),
    ]
    stripped_rows = collect_sorted_rows(model.strip(blog))
    assert stripped_rows[0] == (*collect_sorted_rows(blog)[0], 0)
    assert stripped_rows[1:4] == [
        (i, f"{generate_text(i)}\n\n {i}.5 {i} 9", 2) for i in (1, 2, 3)
    ]
    assert stripped_rows[4:] == [(4, "said twice", 1), (5, "said twice\n" * 5, 0)]
    assert collect_sorted_rows(
        model.strip(blog, keep_first=False), "doc_id", "n_dropped"
    )[0] == (0, 2)


def test_deduplicates_long_passages_shared_by_two_documents(spark):
    long_passage = generate_text("passage", 51)
    short_passage = generate_text("shorter", 50)
    template_text = generate_text("form", 85)
    unique_passage = generate_text("own", 60)
    texts = [
        f"{generate_text(0)}\n{long_passage}\n{short_passage}",
        f"{short_passage}\n{long_passage}\n{generate_text(1)}",
        f"{template_text} Ada\n{generate_text(2)}",
        f"{generate_text(3)}\n{template_text} Bo",
        f"{unique_passage}\n{unique_passage}",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    assert collect_sorted_rows(LineTemplates.mine(docs_df).strip(docs_df)) == [
        (0, texts[0], 0),
        (1, f"{short_passage}\n{generate_text(1)}", 1),
        (2, texts[2], 0),
        (3, generate_text(3), 1),
        (4, texts[4], 0),
    ]


def test_splitting_skewed_leaf_does_not_change_templates(spark, request, monkeypatch):
    rng = random.Random(0)
    lines = [f"in the {generate_text(i, 5)}" for i in range(200)]
    lines += [
        f"in the queue job {generate_text(i, 1)} has {rng.choice(['won', 'lost'])}"
        for i in range(150)
    ]
    lines += [f"in the {generate_text(i, 1)} we saw three owls" for i in range(3)]
    docs_df = make_documents_df(spark, enumerate(lines))
    expected = [
        ("in the <*> we saw three owls", 3, 3, 350),
        ("in the queue job <*> has <*>", 150, 150, 200),
    ]
    assert collect_sorted_rows(LineTemplates.mine(docs_df).templates()) == expected

    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(line_templates, "TOKENS_PER_BLOCK", 100)
    split_model = LineTemplates.mine(docs_df)
    assert collect_sorted_rows(split_model.templates()) == expected
    assert collect_sorted_rows(
        split_model.strip(docs_df).filter("text <> ''"), "doc_id"
    ) == [(doc_id,) for doc_id in [*range(201), 350]]


def test_strip_handles_edge_case_rows(spark):
    body = "\n".join(generate_text(i, 3) for i in range(20_000))
    rows = [
        (1, "menu"),
        (2, f"menu\n{body}\nmenu"),
        (3, "menu\nx"),
        (3, "menu\nx"),
        (3, "other"),
        (4, None),
        (5, ""),
    ]
    rows += [
        (6, "thrice in one"),
        (6, "thrice in one"),
        (6, "thrice in one"),
        (None, "\n\n"),
        (7, generate_text(7, 50_000)),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows), "n_dropped")
    stripped_df = LineTemplates.mine(docs_df).strip(docs_df)
    changed_rows = {rows[1]: (2, body, 2), rows[2]: (3, "x", 1)}
    expected = [changed_rows.get(row, (*row, 0)) for row in rows]
    assert sorted(
        collect_sorted_rows(stripped_df, "doc_id", "text", "n_dropped"), key=repr
    ) == sorted(expected, key=repr)
    assert clashing_columns_preserved(stripped_df)


def test_empty_input_returns_empty_result(spark):
    assert (
        LineTemplates.mine(make_documents_df(spark, []))
        .strip(make_documents_df(spark, []))
        .collect()
        == []
    )


def test_removes_recurring_lines_and_preserves_unique_texts_in_sample_data(
    spark, data_dir
):
    def build_inverted_index(texts: dict, key_fn) -> dict:
        doc_ids_by_key = {}
        for doc_id, text in texts.items():
            for line in filter(None, text.split("\n")):
                doc_ids_by_key.setdefault(key_fn(line), set()).add(doc_id)
        return doc_ids_by_key

    before = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    after = dict(
        collect_sorted_rows(
            queries.texts_without_boilerplate(spark, data_dir), "doc_id", "text"
        )
    )
    assert (
        max(map(len, build_inverted_index(after, str).values()))
        == 2
        < max(map(len, build_inverted_index(before, str).values()))
    )
    assert {
        len(ids)
        for line, ids in build_inverted_index(after, str).items()
        if len(line.split()) > 50
    } == {1}
    doc_ids_by_leaf = build_inverted_index(
        before, lambda line: (len(line.split()), *line.split()[:2])
    )
    candidate_groups = [
        ids
        for (num_tokens, *_), ids in doc_ids_by_leaf.items()
        if len(ids) > (1 if num_tokens > 50 else 2)
    ]
    clean_doc_ids = before.keys() - set().union(*candidate_groups)
    assert len(clean_doc_ids) > len(before) / 3
    assert all(after[doc_id] == before[doc_id] for doc_id in clean_doc_ids)
