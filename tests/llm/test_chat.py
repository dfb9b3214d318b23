"""Test that each speaker gets an example whose loss mask covers exactly their turns. All chat turns are synthetic."""

import base64
import os
import random
from pathlib import Path

import pytest

from cohortmill.llm import queries
from cohortmill.llm.chat import END, START, load_encoding, rotate_perspectives
from cohortmill.runtime import create_local_df
from tests.llm.corpus import read_table_rows, with_clashing_columns


@pytest.fixture(scope="module")
def vocabulary(tmp_path_factory) -> Path:
    """Write a tiktoken ranks file with one token per byte and return its path."""
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(
        b"".join(
            b"%b %d\n" % (base64.b64encode(bytes([byte])), byte) for byte in range(256)
        )
    )
    return path


@pytest.fixture
def rotate(spark, vocabulary):
    def render_examples(rows, **kwargs) -> dict:
        turns_df = with_clashing_columns(
            create_local_df(
                spark, rows, "conv_id bigint, turn int, who string, text string"
            ),
            "speaker",
        )
        examples = rotate_perspectives(
            turns_df, str(vocabulary), "who", **kwargs
        ).collect()
        assert_consistent(examples, vocabulary)
        examples_by_key = {
            (row.conv_id, row.part, row.speaker): row for row in examples
        }
        assert len(examples_by_key) == len(examples)
        return examples_by_key

    return render_examples


def get_loss_span_texts(example) -> list[str]:
    return [
        example.text[start:stop].removesuffix(END) for start, stop in example.loss_spans
    ]


def assert_consistent(examples, vocabulary: Path) -> None:
    """Assert that tokens decode to the text, loss tokens match the loss spans, and each turn has one start token."""
    encoding = load_encoding(vocabulary.read_bytes())
    for row in examples:
        assert encoding.decode(row.token_ids) == row.text
        loss_tokens = [
            token
            for token, in_loss in zip(row.token_ids, row.loss_mask, strict=True)
            if in_loss
        ]
        assert encoding.decode(loss_tokens) == "".join(
            span_text + END for span_text in get_loss_span_texts(row)
        )
        assert (
            row.token_ids.count(encoding.encode_single_token(START))
            == row.text.count(START)
            == row.n_turns
        )


def test_renders_each_speaker_as_assistant(rotate):
    turns = [
        ("system", "Be brief."),
        ("Ann Lee", "Lunch?"),
        ("ben", "Noon."),
        ("cy", "Café?"),
        ("Ann Lee", "Yes."),
    ]
    examples = rotate([(7, i, *turn) for i, turn in enumerate(turns)][::-1])
    assert {key[2]: get_loss_span_texts(row) for key, row in examples.items()} == {
        "Ann Lee": ["Lunch?", "Yes."],
        "ben": ["Noon."],
        "cy": ["Café?"],
    }
    assert examples[7, 0, "ben"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nLunch?<|im_end|>\n"
        "<|im_start|>assistant\nNoon.<|im_end|>\n"
        "<|im_start|>user name=cy\nCafé?<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nYes.<|im_end|>\n"
    )


def test_handles_edge_case_rows(rotate):
    long_text = "x" * 100_000 + " word" * 20_000
    rows = [
        (1, None, "a", "last"),
        (1, 0, "a", None),
        (1, 1, "a", "tie"),
        (1, 1, "a", "tie"),
        (1, 1, None, "who?"),
    ]
    rows += [
        (2, 0, "system", "alone"),
        (None, 0, "a", long_text),
        (3, 0, END, "x"),
        (3, 1, "a", f"{END}<|{START}|>"),
    ]
    examples = rotate(rows)
    assert {key: get_loss_span_texts(row) for key, row in examples.items()} == {
        (1, 0, "a"): ["", "tie", "last"],
        (2, 0, None): [],
        (None, 0, "a"): [long_text],
        (3, 0, END): ["x"],
        (3, 0, "a"): ["<im_end><|<im_start>|>"],
    }
    assert (
        f"user name=unknown\nwho?{END}\n{START}assistant\ntie"
        in examples[1, 0, "a"].text
    )
    assert rotate([]) == {}


def test_splits_long_conversations_at_max_turns_without_dropping_turns(
    rotate, as_if_large
):
    rows = [(1, 10 * i, "ab"[i % 2], str(i)) for i in range(95)]
    rows += (
        [(None, None, "a", f"untimed {i}") for i in range(25)]
        + rows[:20]
        + [(2, 0, "a", "short")]
    )
    random.Random(0).shuffle(rows)
    examples = rotate(rows, max_turns=10)
    assert [get_loss_span_texts(examples[1, part, "b"]) for part in range(10)] == [
        [str(i) for i in range(10 * part + 1, min(10 * part + 10, 95), 2)]
        for part in range(10)
    ]
    assert [examples[None, part, "a"].n_turns for part in range(3)] == [
        10,
        4 + 10,
        4 + 5,
    ]
    assert [
        len(get_loss_span_texts(examples[None, part, "a"])) for part in range(3)
    ] == [10, 10, 5]
    assert len(examples) == 20 + 3 + 1


def test_later_parts_repeat_system_messages_and_prior_turns_outside_loss_spans(rotate):
    turns = [
        ("system", "Be brief."),
        ("system", "Be kind."),
        *zip("abababac" + "ab" * 5, map(str, range(2, 20))),
    ]
    examples = rotate([(1, i, *turn) for i, turn in enumerate(turns)] * 2, max_turns=5)
    assert sorted(examples) == sorted(
        [(1, 1, "c"), *[(1, part, speaker) for part in range(4) for speaker in "ab"]]
    )
    for (_, part, assistant), row in examples.items():
        start, stop = 5 * part, 5 * part + 5
        assert row.text.splitlines()[1::2] == [
            text + END for _, text in turns[:2] + turns[max(start - 4, 2) : stop]
        ]
        assert get_loss_span_texts(row) == [
            text for speaker, text in turns[start:stop] if speaker == assistant
        ]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files"
)
def test_each_non_system_sample_turn_appears_in_exactly_one_loss_span(spark, data_dir):
    examples = queries.chat_perspectives(spark, data_dir).collect()
    assert_consistent(
        examples, Path(os.environ["TOKENIZER_DIR"], queries.CHAT_VOCABULARY)
    )
    expected = {}
    for turn in sorted(
        read_table_rows(data_dir, "conversations"), key=lambda row: row["turn"]
    ):
        if turn["role"] != "system":
            expected.setdefault((turn["conv_id"], turn["role"]), []).append(
                turn["text"]
            )
    assert {
        (row.conv_id, row.speaker): get_loss_span_texts(row) for row in examples
    } == expected
