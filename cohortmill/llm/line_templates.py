"""Remove boilerplate lines using template mining.

As in the Drain log parser (He, Zhu, Zheng and Lyu, 2017), tokens containing digits are masked and a
fixed-depth tree assigns each line to a leaf, first by token count and then by leading tokens.
Drain merges the lines in a leaf sequentially. This module uses support counts instead, so the result
is independent of line order and of how a large leaf is partitioned. A token's support is the number of
documents containing it at that position in that leaf, summed over the leaf's distinct lines. Each line
keeps its highest-support tokens, and the rest are replaced with `<*>`:

    Posted by Anna on Monday, 3 comments   ->   Posted by <*> on <*> <*> comments

A template is boilerplate if it occurs in enough documents. Two documents may share a short line by chance,
but not a passage of more than `PASSAGE_TOKENS` tokens, so the threshold for such passages is two documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.llm.arrays import (
    to_contiguous,
    flatten_lists,
    hash_strings,
    build_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    local_indices,
)
from cohortmill.llm.documents import annotate, select_keyed_texts, text_column
from cohortmill.llm.tasks import Columns, map_cogroups
from cohortmill.operators.joins import Lookup, join_lookup, join_wide
from cohortmill.runtime import materialize

WILDCARD = "<*>"
TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
IRREGULAR_WHITESPACE = r"\s{2,}|[\t-\r]"
PASSAGE_TOKENS = 50
TOKENS_PER_BLOCK = 250_000
MIN_BLOCKS = 512


@dataclass(frozen=True)
class LineTemplates:
    """The recurring line templates in a corpus and their occurrences. Use `mine` to build an instance.

    Lines are split on line feeds and their whitespace is normalized. Blank lines match no template. Mostly
    numeric lines are treated as data and left unmasked. Duplicate rows count as one document,
    and rows with a null id are distinguished by their text.
    """

    occurrences: DataFrame
    recurring: Lookup

    @classmethod
    def mine(
        cls,
        docs: DataFrame,
        min_documents: int = 3,
        leading_tokens: int = 2,
        similarity: float = 0.6,
    ) -> LineTemplates:
        """Mine templates that occur in at least `min_documents` documents, or two if longer than `PASSAGE_TOKENS` tokens.

        `similarity` is the minimum fraction of a line's unmasked tokens that its template retains.
        """
        if min_documents < 2 or leading_tokens < 0 or not 0 < similarity <= 1:
            raise ValueError(
                "templates need two documents or more, and a similarity above 0 and up to 1"
            )
        line = F.col("line")
        leaf = F.xxhash64(
            _token_count(line), F.substring_index(line, " ", leading_tokens)
        )
        lines = select_keyed_texts(docs).select(
            "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        lines = materialize(
            _normalize_and_mask(lines).select(
                "document",
                "number",
                F.struct(leaf.alias("leaf"), F.xxhash64(line).alias("wording")).alias(
                    "variant"
                ),
                _token_count(line).alias("tokens"),
            )
        ).filter(F.col("tokens") > 0)

        templates = materialize(_mine_templates(docs, lines, min_documents, similarity))
        occurrences = join_lookup(
            lines, templates.select("variant", "template_id"), ["variant"]
        )
        occurrences = materialize(
            occurrences.groupBy("template_id", "document").agg(
                F.collect_set("number").alias("numbers")
            )
        )
        counts = occurrences.groupBy("template_id").agg(
            F.count("*").alias("n_documents"),
            F.sum(F.size("numbers")).alias("n_lines"),
            F.min("document").alias("first"),
        )
        template_texts = templates.select("template_id", "template").distinct()
        shared_templates = counts.filter(F.col("n_documents") > 1).join(
            template_texts, "template_id"
        )
        recurring = shared_templates.filter(
            _is_recurring(
                F.col("n_documents"), _token_count(F.col("template")), min_documents
            )
        )
        return cls(occurrences, Lookup(recurring))

    def templates(self) -> DataFrame:
        """Return each recurring `template` with its `n_documents`, `n_lines` and `first_doc_id`."""
        first_doc_id = F.col("first.doc_id").alias("first_doc_id")
        return self.recurring.table.select(
            "template", "n_documents", "n_lines", first_doc_id
        )

    def strip(
        self, docs: DataFrame, keep_first: bool = True, count_as: str = "n_dropped"
    ) -> DataFrame:
        """Remove boilerplate lines from the mined documents' `text` and add the number removed as column `count_as`.

        With `keep_first`, a template's lines are kept in the document with the smallest id, so one copy of
        duplicated text is retained. All rows are preserved, even if their text becomes empty. Null text
        stays null, and text with no lines removed is unchanged.
        """
        boilerplate = self.recurring.join(self.occurrences, ["template_id"])
        if keep_first:
            boilerplate = boilerplate.filter(F.col("document") != F.col("first"))
        lines_to_drop = boilerplate.groupBy("document").agg(
            F.flatten(F.collect_list("numbers")).alias("numbers")
        )

        def build_output_columns(annotation: Column) -> dict[str, Column]:
            def join_retained_lines(lines: Column) -> Column:
                retained_indices = F.array_except(
                    F.sequence(F.lit(0), F.size(lines) - 1), annotation.numbers
                )
                return F.array_join(
                    F.transform(retained_indices, lambda index: lines[index]), "\n"
                )

            # The outer transform only binds the lines to a lambda variable, so the text is split just once.
            cleaned_text = F.transform(
                F.array(F.split(text_column(), "\n")), join_retained_lines
            )[0]
            return {
                "text": F.when(annotation.isNull(), text_column()).otherwise(
                    cleaned_text
                ),
                count_as: F.coalesce(F.array_size(annotation.numbers), F.lit(0)),
            }

        return annotate(docs, lines_to_drop, build_output_columns)


def _normalize_and_mask(lines: DataFrame) -> DataFrame:
    """Normalize whitespace in `line` and mask tokens containing digits, unless they are the majority."""
    line, masked = F.col("line"), F.col("masked")
    is_mostly_numeric = 2 * F.regexp_count(masked, F.lit(r"<\*>")) > _token_count(line)
    return (
        lines.withColumn(
            "line", F.trim(F.regexp_replace(line, IRREGULAR_WHITESPACE, " "))
        )
        .withColumn(
            "masked",
            F.when(
                line.rlike("[0-9]"), F.regexp_replace(line, TOKEN_WITH_DIGIT, WILDCARD)
            ),
        )
        .withColumn(
            "line", F.when(masked.isNull() | is_mostly_numeric, line).otherwise(masked)
        )
        .drop("masked")
    )


def _token_count(line: Column) -> Column:
    n_spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    return F.when(line == "", 0).otherwise(n_spaces + 1)


def _is_recurring(n_documents: Column, n_tokens: Column, min_documents: int) -> Column:
    return n_documents >= F.when(n_tokens > PASSAGE_TOKENS, 2).otherwise(min_documents)


def _mine_templates(
    docs: DataFrame, lines: DataFrame, min_documents: int, similarity: float
) -> DataFrame:
    """Return `variant`, `template` and `template_id` for each distinct line whose template may recur."""
    variants = materialize(
        lines.groupBy("variant", "tokens", "document")
        .agg(F.min("number").alias("number"))
        .groupBy("variant", "tokens")
        .agg(
            F.count("*").alias("votes"),
            F.min(F.struct("document", "number")).alias("example"),
        )
        .withColumn("leaf", F.col("variant.leaf"))
    )
    may_recur = _is_recurring(F.sum("votes"), F.max("tokens"), min_documents)
    leaves = variants.groupBy("leaf").agg(
        may_recur.alias("may_recur"), F.sum("tokens").alias("leaf_tokens")
    )
    leaves = Lookup(leaves.filter("may_recur").drop("may_recur"))
    n_blocks = max(
        MIN_BLOCKS,
        (leaves.table.agg(F.sum("leaf_tokens")).first()[0] or 0) // TOKENS_PER_BLOCK,
    )

    # Small leaves share a block; large leaves are salted across several blocks.
    n_splits = F.ceil(F.col("leaf_tokens") / TOKENS_PER_BLOCK)
    block = F.pmod(
        F.xxhash64("leaf", F.pmod("variant.wording", n_splits)), F.lit(n_blocks)
    )
    line_ref = F.struct(
        "example.number",
        "variant",
        "votes",
        block.alias("block"),
        (n_splits > 1).alias("is_split"),
    )
    line_refs = (
        leaves.join(variants, ["leaf"])
        .groupBy("example.document")
        .agg(F.collect_list(line_ref).alias("wanted"))
    )

    example_lines = (
        join_wide(select_keyed_texts(docs), line_refs, "document")
        .withColumn("lines", F.split("text", "\n"))
        .select("lines", F.inline("wanted"))
        .withColumn("line", F.col("lines")[F.col("number")])
        .drop("lines", "number")
    )
    weighted_lines = materialize(_normalize_and_mask(example_lines))
    token_key_cols = ["leaf", "position", "token"]
    support_in_split_leaves = (
        weighted_lines.filter("is_split")
        .select(
            "block",
            "votes",
            "variant.leaf",
            F.posexplode(F.split("line", " ")).alias("position", "token"),
        )
        .groupBy(*token_key_cols, "block")
        .agg(F.sum("votes").alias("votes"))
        .withColumn("support", F.sum("votes").over(Window.partitionBy(*token_key_cols)))
        .filter(F.col("support") > F.col("votes"))
    )
    templates = map_cogroups(
        weighted_lines,
        support_in_split_leaves,
        ["block"],
        partial(_generalise_lines, min_documents=min_documents, similarity=similarity),
        "variant struct<leaf: bigint, wording: bigint>, template string",
    )
    return templates.withColumn("template_id", F.unhex(F.md5("template")))


def _generalise_lines(
    ballots: pa.Table, totals: pa.Table, min_documents: int, similarity: float
) -> Columns:
    """Derive templates for a block's lines (`ballots`). `totals` holds the global support of tokens that span blocks."""
    tokens, lengths = flatten_lists(pc.split_pattern(ballots["line"], " "))
    line_indices = parent_indices(lengths)
    line_ends = lengths_to_offsets(lengths)[1:]
    leaves = pc.struct_field(ballots["variant"], "leaf").to_numpy()

    unique_keys, key_indices = np.unique(
        _encode_token_positions(leaves[line_indices], local_indices(lengths), tokens),
        return_inverse=True,
    )
    support = np.bincount(key_indices, ballots["votes"].to_numpy()[line_indices])
    shared_keys = _encode_token_positions(
        totals["leaf"].to_numpy(),
        totals["position"].to_numpy(),
        to_contiguous(totals["token"]),
    )
    support[np.searchsorted(unique_keys, shared_keys)] = totals["support"].to_numpy()
    is_literal = pc.not_equal(tokens, WILDCARD).to_numpy(zero_copy_only=False)
    support = np.where(is_literal, support[key_indices], 0)

    min_literals = np.maximum(
        np.ceil(np.round(similarity * np.bincount(line_indices, is_literal), 9)), 1
    ).astype(np.int64)
    min_support = support[np.lexsort((support, line_indices))][line_ends - min_literals]
    templates = pc.if_else(
        pa.array(support >= min_support[line_indices]), tokens, WILDCARD
    )
    templates = pc.binary_join(build_list_array(templates, lengths), " ")

    # A template belongs to one leaf, so unless that leaf is split, the local count is an upper bound on its document frequency.
    template_indices = templates.dictionary_encode().indices.to_numpy()
    template_counts = np.bincount(template_indices, ballots["votes"].to_numpy())[
        template_indices
    ]
    may_recur = ballots["is_split"].to_numpy() | (
        template_counts >= np.where(lengths > PASSAGE_TOKENS, 2, min_documents)
    )
    return {
        "variant": ballots["variant"].filter(may_recur),
        "template": templates.filter(may_recur),
    }


def _encode_token_positions(
    leaves: np.ndarray, positions: np.ndarray, tokens: pa.Array
) -> np.ndarray:
    """Hash each (leaf, position, token) combination to a 64-bit key."""
    return mix64((leaves + positions).view(np.uint64)) + hash_strings(tokens)
