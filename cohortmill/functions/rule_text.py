"""Helpers for inspecting marketer-authored rule text and rewriting it as SQL predicates."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns referenced by rules that are missing or named differently in the daily extracts.
POINT_BALANCE = "point_balance_available"
TIER_IN_RULES = "member_tier_id"
TIER_IN_EXTRACTS = "e_member_tier_id"

# Matches SQL string literals and comments. The regex syntax is valid in both Java and Python.
LITERALS_AND_COMMENTS = "(?s)" + "|".join(
    [
        r"""\b[rR](?:'[^']*'|"[^"]*")""",
        r"'[^'\\]*(?:\\.[^'\\]*)*'",
        r'"[^"\\]*(?:\\.[^"\\]*)*"',
        r"--[^\r\n]*",
        r"/\*.*?\*/",
    ]
)

_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"


def needs_point_balance(criteria: Column) -> Column:
    """Check whether the raw rule text mentions the point balance column. Lookup jobs skip these rules."""
    return F.coalesce(criteria.contains(POINT_BALANCE), F.lit(False))


def rewrite(criteria: Column) -> Column:
    """Remove all square brackets, then rename the tier column to match the extract schema."""
    tier_pattern = f"(?<!{_WORD_CHARACTER}){TIER_IN_RULES}(?!{_WORD_CHARACTER})"
    return F.regexp_replace(
        F.translate(criteria, "[]", ""), tier_pattern, TIER_IN_EXTRACTS
    )


def referenced_columns(predicate: Column, columns: Sequence[str]) -> Column:
    """Return the `columns` a predicate references outside literals and comments, lowercased and sorted."""
    code = F.lower(F.regexp_replace(predicate, LITERALS_AND_COMMENTS, " "))
    tokens = F.regexp_extract_all(code, F.lit(f"{_WORD_CHARACTER}+"), 0)
    return F.sort_array(
        F.array_intersect(tokens, F.lit([name.lower() for name in columns]))
    )
