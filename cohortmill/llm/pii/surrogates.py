"""Assign a unique surrogate to each entity in a corpus and substitute it for the entity's mentions."""

from __future__ import annotations

import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.documents import annotate, select_keyed_texts, text_column
from cohortmill.llm.pii import entities, shapes
from cohortmill.llm.pii.names import GENDERED_ENDINGS, GIVEN_NAMES, GivenNames
from cohortmill.operators.joins import join_lookup
from cohortmill.runtime import materialize

ENTITY_KEY = ["kind", "identity"]
# Collisions allowed before each relaxation of a surrogate's length, since its format may have no unused values left.
ATTEMPTS_PER_SHAPE = 3
MAX_ATTEMPTS = 64


def replace_personal_data(
    docs: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Pseudonymize PII in `text`, adding `n_entities` and `entities` (each mention's `kind` and `surrogate`).

    Covers names, email and IP addresses, phone, card, bank account and social security numbers, and
    secrets. Surrogates preserve the original's kind, script, case, punctuation and, for names, gender.
    The mapping from entities to surrogates is one-to-one and consistent across the corpus. No surrogate
    equals an original value in the corpus, except given names, which are permuted among themselves.

    The result is deterministic for a given `key` and corpus. The key can be recovered from Spark query
    plans and the originals are written to the checkpoint directory, so protect both like the corpus.

    All rows are preserved, including duplicates and rows with null ids. Null texts and texts without PII
    are unchanged. Other columns pass through, and any that share an output column's name are overwritten.
    """
    known_names = entities.all_given_names(given_names)
    if (
        not key
        or len(set(known_names)) < len(known_names)
        or any(len(group) < 2 for group in given_names.values())
    ):
        raise ValueError(
            "a key is needed, and groups of two or more given names that do not overlap"
        )
    text, names = F.col("text"), F.col("names")
    matches = F.regexp_extract_all(text, entities.mention_pattern(names), 0)
    mentions = (
        select_keyed_texts(docs)
        .withColumn("names", entities.extract_name_words(text, given_names))
        .select("document", "names", F.posexplode(matches).alias("number", "mention"))
        .withColumn("names", F.when(F.col("number") == 0, names))
    )
    mentions = materialize(entities.classify_mentions(mentions.distinct(), given_names))
    surrogates = assign_surrogates(
        mentions.select(*ENTITY_KEY).dropna().distinct(), key, given_names
    )

    findings = (
        join_lookup(mentions, surrogates, ENTITY_KEY, "left")
        .groupBy("document")
        .agg(
            F.first("names", ignorenulls=True).alias("names"),
            F.array_sort(
                F.collect_list(
                    F.struct("number", "kind", _replacement_text().alias("surrogate"))
                )
            ).alias("mentions"),
            F.count("kind").alias("n_entities"),
        )
        .filter(F.col("n_entities") > 0)
    )
    return annotate(docs, findings, _build_output_columns)


def assign_surrogates(
    originals: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Add a `surrogate` to each distinct `kind` and `identity`.

    Candidates are generated from a keyed hash. An entity is retried if its candidate collides with an
    original value, an assigned surrogate, or the candidate of a smaller identity.
    """
    originals = materialize(originals)
    is_given_name = F.col("kind") == "given_name"
    assignments = [
        originals.filter(is_given_name).withColumn(
            "surrogate", _substitute_given_name(key, given_names)
        )
    ]
    pending = originals.filter(~is_given_name)
    reserved = pending.select("kind", F.lower("identity").alias("surrogate"))

    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", _generate_candidate(key, attempt)
        ).groupBy("kind", "surrogate")
        accepted = candidates.agg(F.min("identity").alias("identity")).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        accepted = materialize(accepted.filter(~_is_ambiguous_name(given_names)))
        assignments.append(accepted)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = materialize(pending.join(accepted, ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
    raise ValueError(
        f"the corpus holds too many values of kind {pending.first().kind} to give each an unused one"
    )


def _generate_candidate(key: str, attempt: int) -> Column:
    kind, identity = F.col("kind"), F.col("identity")
    n_expansions = attempt // ATTEMPTS_PER_SHAPE
    template = F.concat(
        F.when(kind.isin("name", "email", "secret"), "ba" * n_expansions).otherwise(""),
        identity,
    )

    def generate(seed: Column) -> Column:
        return (
            F.when(kind == "card", shapes.generate_card_number(identity, seed))
            .when(kind == "iban", shapes.generate_iban(identity, seed))
            .when(
                kind == "ipv4",
                shapes.generate_ipv4_address(
                    identity, seed, keep_widths=not n_expansions
                ),
            )
            .when(kind.isin("ipv6", "secret"), shapes.scramble_code(template, seed))
            .otherwise(shapes.scramble(template, seed))
        )

    # Bind the hash to a lambda argument so it is computed once instead of once per character.
    return F.transform(
        F.array(
            shapes.keyed_hash(key, F.concat_ws(":", kind, F.lit(attempt), identity))
        ),
        generate,
    )[0]


def _is_ambiguous_name(given_names: GivenNames) -> Column:
    """Check whether a generated surname stem looks like a given name or a shorter stem with a gendered suffix."""
    surrogate = F.col("surrogate")
    has_gendered_suffix = surrogate.rlike(f"..({'|'.join(GENDERED_ENDINGS)})$")
    return (F.col("kind") == "name") & (
        has_gendered_suffix | surrogate.isin(entities.all_given_names(given_names))
    )


def _substitute_given_name(key: str, given_names: GivenNames) -> Column:
    """Map each given name to the next in its group, ordered by keyed hash and wrapping around at the end."""
    successors = {}
    for group in given_names.values():
        shuffled = sorted(
            map(str.lower, group),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        successors.update(zip(shuffled, [*shuffled[1:], shuffled[0]], strict=True))
    names, replacements = (
        F.lit(list(part)).cast("array<string>")
        for part in (successors, successors.values())
    )
    return F.try_element_at(F.map_from_arrays(names, replacements), "identity")


def _replacement_text() -> Column:
    """Build the replacement text for a mention, matching its original format or case."""
    kind = F.col("kind")
    body = F.col("body")
    surrogate = F.col("surrogate")
    return (
        F.when(kind.isNull(), F.col("mention"))
        .when(kind.isin(*entities.NUMERIC_KINDS), shapes.match_format(surrogate, body))
        .otherwise(F.concat("head", shapes.match_case(surrogate, body), "tail"))
    )


def _build_output_columns(found: Column) -> dict[str, Column]:
    segments = F.split(text_column(), entities.mention_pattern(found.names))
    parts = F.zip_with(
        segments,
        found.mentions,
        lambda segment, mention: F.concat_ws("", segment, mention.surrogate),
    )
    replaced = F.filter(found.mentions, lambda mention: mention.kind.isNotNull())
    return {
        "text": F.when(found.isNull(), text_column()).otherwise(
            F.array_join(parts, "")
        ),
        "n_entities": F.coalesce(found.n_entities, F.lit(0)),
        "entities": F.coalesce(
            F.transform(replaced, lambda mention: mention.dropFields("number")),
            F.array(),
        ),
    }
