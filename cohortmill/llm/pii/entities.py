"""Detect PII mentions and resolve which of them refer to the same entity."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.llm.pii import shapes
from cohortmill.llm.pii.names import (
    ABBREVIATED_TITLES,
    GENDERED_ENDINGS,
    TITLES,
    GivenNames,
)

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
NUMBER_START = r"(?<!\d[.-])"
NUMBER_END = r"(?![.-]\d)"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
HEXTET = r"\p{XDigit}{1,4}"
NAME_WORD = r"\p{Lu}(?:\p{Ll}{0,30}['’-]?\p{Lu}){0,2}\p{Ll}{1,30}"

MENTION_PARTS = ("head", "body", "tail")
# Entity kinds whose mentions are compared ignoring punctuation.
NUMERIC_KINDS = ("card", "iban", "ssn", "phone")
# Phone numbers are identified by their trailing digits, so they match with or without a country code.
PHONE_DIGITS = 9


@dataclass(frozen=True)
class EntityPattern:
    """Regex fragments for one entity kind. The `body` is replaced; `head` and `tail` are preserved."""

    kind: str
    body: str
    head: str = ""
    tail: str = ""


# All quantifiers are bounded so that no input can cause catastrophic backtracking or a stack overflow.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}",
        tail=r"\p{L}{2,24}",
    ),
    EntityPattern(
        "secret",
        r"""(?=[^\s"']{0,512}\d)[^\s"',;&]{5,4096}[\p{L}\p{N}]""",
        head=r"""(?i:password|passwd|pwd|secret|token|(?:api|access)[_-]?key)["']? {0,3}[:=] {0,3}["']?""",
    ),
    EntityPattern("secret", "[A-Z0-9]{16}", head="A[KS]IA"),
    EntityPattern(
        "secret",
        r"(?=[\w-]{0,255}\d)[\w-]{19,255}\p{Alnum}",
        head="gh[pousr]_|sk-|sk_live_|xox[abp]-",
    ),
    EntityPattern("iban", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d[A-Z0-9]{0,2})?"),
    EntityPattern(
        "card",
        NUMBER_START
        + r"(?=4|5[1-5]|2[2-7]|3[04-9]|6[0245])"
        + r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
    ),
    EntityPattern("ssn", NUMBER_START + r"\d{3}-\d\d-\d{4}" + NUMBER_END),
    EntityPattern("ipv4", rf"(?<!\d\.)(?:{OCTET}\.){{3}}{OCTET}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        rf"\p{{XDigit}}{{4}}(?:(?::{HEXTET}){{7}}|(?::{HEXTET}){{0,5}}:(?::{HEXTET}){{1,6}})",
    ),
    EntityPattern(
        "phone",
        NUMBER_START
        + r"(?:\+\d{1,3}[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        + NUMBER_END,
    ),
    EntityPattern(
        "phone",
        r"\+(?=(?:[ ()-]{0,2}\d){9})\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]?\d){6,12}"
        + NUMBER_END,
    ),
)
SURNAME_PATTERN = EntityPattern(
    "name", ".{2,}?", tail="(?iu:{})?".format("|".join(GENDERED_ENDINGS))
)


def extract_name_words(text: Column, given_names: GivenNames) -> Column:
    """Extract the words of names that follow a title or consist of a known given name and a surname."""
    titles = rf"(?:{'|'.join(ABBREVIATED_TITLES)})\.? |(?:{'|'.join(TITLES)}) "
    given_regex = "|".join(
        re.escape(name) for group in given_names.values() for name in group
    )
    name_start = rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){WORD_START}(?:{titles}|(?=(?:{given_regex}) {NAME_WORD}))"
    names = F.regexp_extract_all(
        text, F.lit(rf"{name_start}({NAME_WORD}(?: {NAME_WORD}){{0,2}}){WORD_END}"), 1
    )
    words = F.flatten(
        F.transform(
            names, lambda name: F.split(F.concat_ws(" ", name, F.upper(name)), " ")
        )
    )
    # Sort descending so that a compound name is matched before its prefix.
    return F.sort_array(F.array_distinct(words), asc=False)


def mention_pattern(names: Column) -> Column:
    """Build a regex for `ENTITY_PATTERNS` and every occurrence of a text's name words, including later mentions."""
    entity_regex = "|".join(
        f"(?:{pattern.head}){pattern.body}{pattern.tail}" for pattern in ENTITY_PATTERNS
    )
    return F.concat(
        F.lit(f"{WORD_START}(?:"),
        F.concat_ws("|", F.lit(entity_regex), names),
        F.lit(f"){WORD_END}"),
    )


def classify_mentions(mentions: DataFrame, given_names: GivenNames) -> DataFrame:
    """Add the `head`, `body` and `tail` of each `mention`, and the entity's `kind` and `identity`.

    `kind` and `identity` are null for card numbers and IBANs that fail checksum validation.
    """
    mention = F.col("mention")
    kind = F.col("kind")
    body = F.col("body")
    given_pattern = EntityPattern(
        "given_name",
        "(?iu:{})".format(
            "|".join(map(re.escape, all_given_names(given_names))) or "(?!)"
        ),
    )

    def parse_mention(pattern: EntityPattern) -> Column:
        regex = f"^({pattern.head})({pattern.body})({pattern.tail})$"
        parts = [
            F.regexp_extract(mention, regex, index).alias(part)
            for index, part in enumerate(MENTION_PARTS, 1)
        ]
        return F.when(
            mention.rlike(regex), F.struct(F.lit(pattern.kind).alias("kind"), *parts)
        )

    number = F.lower(shapes.strip_punctuation(body))
    identity = (
        F.when(kind == "card", F.when(shapes.luhn_sum(number) % 10 == 0, number))
        .when(kind == "iban", F.when(shapes.iban_remainder(number) == 1, number))
        .when(kind.isin("phone", "ssn"), F.right(number, F.lit(PHONE_DIGITS)))
        .when(kind == "secret", body)
        .otherwise(F.lower(body))
    )
    return (
        mentions.select(
            "*",
            F.inline(
                F.array(
                    F.coalesce(
                        *map(
                            parse_mention,
                            (*ENTITY_PATTERNS, given_pattern, SURNAME_PATTERN),
                        )
                    )
                )
            ),
        )
        .withColumn("identity", identity)
        .withColumn("kind", F.when(F.col("identity").isNotNull(), kind))
    )


def all_given_names(given_names: GivenNames) -> list[str]:
    return [name.lower() for group in given_names.values() for name in group]
