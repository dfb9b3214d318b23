"""Replace PII with realistic surrogates, using only built-in Spark functions.

`entities` detects mentions and resolves them to entities, `shapes` generates format-preserving
values, and `surrogates` assigns a unique surrogate to each entity in a corpus.
"""

from cohortmill.llm.pii.surrogates import replace_personal_data

__all__ = ["replace_personal_data"]
