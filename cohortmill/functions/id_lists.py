"""Helpers for the '#'-delimited ID lists that email senders use to exchange segments and test cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "#"
NO_MATCH = 0


def tokens(id_list: Column) -> Column:
    """Split an ID list into tokens, including leading and trailing empty tokens."""
    return F.split(id_list, SEPARATOR, -1)


def non_empty_tokens(id_list: Column) -> Column:
    """Return the non-empty tokens, preserving order and duplicates."""
    return F.array_remove(tokens(id_list), "")


def real_ids(id_list: Column) -> Column:
    """Return the distinct IDs, excluding empty tokens and the no-match sentinel."""
    return F.array_distinct(F.array_remove(non_empty_tokens(id_list), str(NO_MATCH)))


def as_set(id_list: Column) -> Column:
    """Deduplicate, drop the no-match sentinel and sort lexicographically: `5#0#5#` becomes `#5`."""
    distinct_tokens = F.array_distinct(F.array_remove(tokens(id_list), str(NO_MATCH)))
    return F.array_join(F.sort_array(distinct_tokens), SEPARATOR)


def without_empties(id_list: Column) -> Column:
    """Remove empty tokens from an ID list: `##5##7#` becomes `5#7`."""
    return F.array_join(non_empty_tokens(id_list), SEPARATOR)


def join_ids(ids: Column) -> Column:
    """Join an array of IDs into a delimited string, preserving order."""
    return F.array_join(ids.cast("array<string>"), SEPARATOR)
