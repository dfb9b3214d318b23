"""Convert multi-speaker conversations into training examples, one per speaker perspective.

For each participant, the conversation is rendered with that speaker as the assistant and all others as
named users. Only the assistant's content and its end token are included in the loss:

    <|im_start|>user name=ben
    Lunch?<|im_end|>
    <|im_start|>assistant
    At noon.<|im_end|>
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.documents import text_column
from cohortmill.llm.tasks import Columns, map_partitions
from cohortmill.operators.joins import join_lookup, join_wide
from cohortmill.operators.sequences import with_row_index
from cohortmill.runtime import materialize

START, END = "<|im_start|>", "<|im_end|>"
SPECIAL_TOKEN_PATTERN = re.compile(r"<\|+(im_start|im_end)\|+>")
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
# Pre-tokenization regex used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in word length, so encode text in chunks, split at word boundaries where possible.
CHUNK_PATTERN = re.compile(r".{1,8192}(?= \S|\Z)|.{8192}", re.DOTALL)
TOKENS_PER_BATCH = 500_000

EXAMPLE_SCHEMA = (
    "conv_id bigint, part bigint, speaker string, n_turns int, text string, "
    "loss_spans array<struct<start: int, stop: int>>, token_ids array<int>, loss_mask array<boolean>"
)


class EncodedSegment(NamedTuple):
    text: str
    token_ids: np.ndarray
    in_loss: bool = False


def rotate_perspectives(
    turns: DataFrame,
    vocabulary_path: str,
    speaker_column: str = "role",
    max_turns: int = 128,
    context_turns: int = 4,
) -> DataFrame:
    """Render `turns` (`conv_id`, `turn`, the speaker column, `text`) once per speaker as `EXAMPLE_SCHEMA` rows.

    `loss_spans` holds character offsets into `text`, and `loss_mask` has one flag per entry in `token_ids`.
    `vocabulary_path` is a local BPE ranks file in tiktoken format; the two special tokens get the next
    available ids. Conversations are split into parts of `max_turns` turns so that no task has to collect a long
    conversation in full. Each part is rendered only for its own speakers, since it would have no loss tokens
    for anyone else. Later parts are prefixed with the first part's leading system messages and the preceding
    `context_turns` turns. These count towards `n_turns` but not the loss, so each turn is trained on once.

    Turns are ordered by turn number (nulls last), then by speaker and text hash. Rows are deduplicated, null
    text is treated as empty, and rows with a null conversation id form a single conversation. The `system`
    speaker keeps its role and a null speaker becomes the user `unknown`; neither is rendered as the assistant.
    A part with no other speakers is rendered once, with a null speaker and no loss tokens. Pipes are stripped
    from special tokens in texts and names to prevent turn injection. Other columns are ignored.
    """
    if max_turns < 1 or context_turns < 0:
        raise ValueError(
            "a part needs at least one turn, and its context cannot be negative"
        )
    message_key = F.struct(
        F.struct(F.col("conv_id").cast("bigint").alias("id")).alias("conversation"),
        F.col("turn").isNull().alias("is_last"),
        F.col("turn").cast("bigint").alias("turn"),
        F.col(speaker_column).cast("string").alias("speaker"),
        F.xxhash64(text_column()).alias("text_hash"),
    )
    messages = turns.select(message_key.alias("message"), text_column())
    assignments = _assign_parts(messages, max_turns, context_turns)
    part_messages = join_wide(
        messages, assignments.filter(F.col("part") > 0).drop("until"), "message", "left"
    )
    context_messages = (
        join_wide(
            messages, assignments.filter(F.col("until") > F.col("part")), "message"
        )
        .distinct()
        .withColumn("part", F.explode(F.sequence(F.col("part") + 1, "until")))
    )
    parts = (
        part_messages.unionByName(context_messages, allowMissingColumns=True)
        .groupBy(
            F.col("message.conversation.id").alias("conv_id"),
            F.coalesce("part", F.lit(0)).alias("part"),
        )
        .agg(
            F.array_sort(F.collect_set(F.struct("message", "text"))).alias("turns"),
            F.count("until").alias("context"),
        )
        .withColumns(
            {"speakers": F.col("turns.message.speaker"), "texts": F.col("turns.text")}
        )
        .drop("turns")
    )
    vocabulary = turns.sparkSession.sparkContext.broadcast(
        Path(vocabulary_path).read_bytes()
    )
    return map_partitions(
        parts, partial(_render, vocabulary=vocabulary), EXAMPLE_SCHEMA
    )


def load_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """Build a tokenizer from the contents of a BPE ranks file, adding the two special tokens."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    special_tokens = {
        token: max(ranks.values()) + offset
        for offset, token in enumerate((START, END), 1)
    }
    return tiktoken.Encoding(
        "chat",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _assign_parts(messages: DataFrame, max_turns: int, context_turns: int) -> DataFrame:
    """Assign each `message` in a long conversation its `part` and the last part that includes it (`until`).

    Keys are ranked in blocks so that no single task has to process an entire conversation.
    """
    keys = messages.select("message", "message.conversation")
    long_conversations = (
        keys.groupBy("conversation")
        .count()
        .filter(F.col("count") > max_turns)
        .drop("count")
    )
    keys = materialize(
        join_lookup(keys, long_conversations, ["conversation"]).distinct()
    )
    ranked = materialize(with_row_index(keys, ["conversation"], ["message"], "place"))
    position = F.col("place")
    first_non_system = F.min(
        F.when(~F.col("message.speaker").eqNullSafe(SYSTEM), position)
    )
    bounds = ranked.groupBy("conversation").agg(
        F.least(first_non_system, F.lit(max_turns)).alias("opening"),
        F.max(position).alias("last"),
    )
    context_end = F.when(position < F.col("opening"), F.col("last")).otherwise(
        F.least(position + context_turns, "last")
    )
    return join_lookup(ranked, bounds, ["conversation"]).select(
        "message",
        F.floor(position / max_turns).alias("part"),
        F.floor(context_end / max_turns).alias("until"),
    )


def _render(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[Columns]:
    template, buffer, num_tokens = None, [], 0
    for part in (row for batch in batches for row in batch.to_pylist()):
        template = template or ChatTemplate(load_encoding(vocabulary.value))
        for example in template.perspectives(
            part["speakers"], part["texts"], part["context"]
        ):
            if num_tokens >= TOKENS_PER_BATCH:
                yield _rows_to_columns(buffer)
                buffer, num_tokens = [], 0
            buffer.append({"conv_id": part["conv_id"], "part": part["part"], **example})
            num_tokens += len(example["token_ids"])
    if buffer:
        yield _rows_to_columns(buffer)


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


class ChatTemplate:
    """Chat formatter that encodes headers and content separately, so no token crosses a loss span boundary."""

    def __init__(self, encoding: tiktoken.Encoding):
        self._encoding = encoding
        self._frame = lru_cache(maxsize=1024)(self._with_markers)

    def perspectives(
        self, speakers: list[str | None], texts: list[str | None], n_context: int = 0
    ) -> Iterator[dict]:
        """Yield one example per speaker seen after the first `n_context` turns, which are masked from the loss."""
        contents = [self._content(text or "") for text in texts]
        for assistant in sorted(set(speakers[n_context:]) - {SYSTEM, None}) or [None]:
            segments = []
            for i, (speaker, content) in enumerate(
                zip(speakers, contents, strict=True)
            ):
                is_assistant = speaker is not None and speaker == assistant
                header = self._frame(
                    f"{START}{'assistant' if is_assistant else _format_role(speaker)}\n"
                )
                segments += [
                    header,
                    content._replace(in_loss=is_assistant and i >= n_context),
                    self._frame("\n"),
                ]
            ends = np.cumsum([len(seg.text) for seg in segments])
            yield {
                "speaker": assistant,
                "n_turns": len(speakers),
                "text": "".join(seg.text for seg in segments),
                "loss_spans": [
                    (end - len(s.text), end)
                    for s, end in zip(segments, ends, strict=True)
                    if s.in_loss
                ],
                "token_ids": np.concatenate([seg.token_ids for seg in segments]),
                "loss_mask": np.repeat(
                    [seg.in_loss for seg in segments],
                    [len(seg.token_ids) for seg in segments],
                ),
            }

    def _content(self, text: str) -> EncodedSegment:
        text = SPECIAL_TOKEN_PATTERN.sub(r"<\1>", text)
        ids = [
            token
            for chunk in CHUNK_PATTERN.findall(text)
            for token in self._encoding.encode_ordinary(chunk)
        ]
        return EncodedSegment(
            text + END,
            np.array([*ids, self._encoding.encode_single_token(END)], np.int32),
        )

    def _with_markers(self, text: str) -> EncodedSegment:
        return EncodedSegment(
            text, np.array(self._encoding.encode(text, allowed_special="all"), np.int32)
        )


def _format_role(speaker: str | None) -> str:
    if speaker == SYSTEM:
        return SYSTEM
    name = "_".join(SPECIAL_TOKEN_PATTERN.sub(r"<\1>", speaker or "").split())
    return f"user name={name or UNKNOWN_SPEAKER}"
