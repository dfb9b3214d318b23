"""DuckDB reference SQL used to verify the results of the Spark plans.

The queries are deliberately naive and share no logic with the Spark code: DuckDB validates the rule
expressions independently and evaluates every valid rule on every row. Only suitable for small tables.
"""

from __future__ import annotations

import re
import sys
from functools import cached_property
from pathlib import Path
from string import Template
from types import FunctionType, ModuleType

import duckdb

from cohortmill import plans

TABLES = (
    "traveler_profiles",
    "loyalty_profiles",
    "segment_definition",
    "segment_definition_dev",
    "segment_rule_history",
    "campaign_definition",
    "template_definition",
    "segment_module",
    "module_definition",
    "etl_config",
    "process_config",
    "central_log",
    "process_details_log",
)

RULE_TEXTS_SQL = r"""
SELECT DISTINCT regexp_replace(translate(segment_criteria, '[]', ''), '\bmember_tier_id\b', 'e_member_tier_id', 'g')
FROM (FROM segment_definition UNION ALL FROM segment_definition_dev
      UNION ALL BY NAME FROM segment_rule_history WHERE $with_history)
WHERE segment_criteria IS NOT NULL
ORDER BY 1
"""


def get_reference_sql(plan: FunctionType) -> str | None:
    """Return the reference SQL for a plan's full result, or None if the plan has no single correct result."""
    try:
        return read_sql_file(sys.modules[plan.__module__], plan.__name__)
    except FileNotFoundError:
        return None


def read_sql_file(module: ModuleType, name: str) -> str:
    """Read the named `.sql` file from the directory containing `module`."""
    return Path(module.__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


class Crosscheck:
    """Expose the Parquet tables in a local directory as DuckDB views."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        self._terms: dict[bool, str] = {}
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            pattern = path / "**" / "*.parquet" if path.is_dir() else path
            self.connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet({_literal(str(pattern))})"
            )

    def complete(self, query: str) -> str:
        """Prepend the shared CTEs from `terms.sql`, rendered with this dataset's rules, to a query."""
        with_history = "rule_edits" in query
        if with_history not in self._terms:
            self._terms[with_history] = self._filled_terms(with_history)
        return f"{self._terms[with_history]}\nSELECT * FROM (\n{query}\n)"

    def _filled_terms(self, with_history: bool) -> str:
        rules_query = Template(RULE_TEXTS_SQL).substitute(with_history=with_history)
        rule_texts = [text for (text,) in self.connection.sql(rules_query).fetchall()]
        profile_subquery = (
            "(SELECT * EXCLUDE (extract_date, extract_path) FROM traveler_profiles)"
        )
        substitutions = {}
        for name, table in (
            ("profile", profile_subquery),
            ("loyalty", "loyalty_profiles"),
        ):
            valid_rules = [text for text in rule_texts if self._is_valid(text, table)]
            substitutions[f"{name}_texts"] = (
                f"[{', '.join(map(_literal, valid_rules))}]::VARCHAR[]"
            )
            substitutions[f"{name}_conditions"] = (
                f"[{', '.join(map(self._lenient, valid_rules))}]::BOOLEAN[]"
            )
        return Template(read_sql_file(plans, "terms")).substitute(substitutions)

    @cached_property
    def _text_columns(self) -> str:
        schema = self.connection.sql("DESCRIBE loyalty_profiles").fetchall()
        return "|".join(
            name for name, data_type, *_ in schema if data_type == "VARCHAR"
        )

    def _lenient(self, text: str) -> str:
        """Rewrite a rule so that invalid casts and division by zero return null instead of raising in DuckDB."""
        text = re.sub(
            r"/ (\w+)", r"/ nullif(\1, 0)", text.replace("CAST(", "TRY_CAST(")
        )
        numeric_comparison = rf"\b({self._text_columns})(?=\s*[<>=!]+\s*\d)"
        return (
            "("
            + re.sub(
                numeric_comparison, r"TRY_CAST(\1 AS DOUBLE)", text, flags=re.IGNORECASE
            )
            + "\n)"
        )

    def _is_valid(self, text: str, table: str) -> bool:
        if re.search(
            r"\b(select|random|current_date)\b|;",
            re.sub("'[^']*'", "", text),
            re.IGNORECASE,
        ):
            return False
        condition = self._lenient(text)
        try:
            schema = self.connection.sql(
                f"DESCRIBE SELECT {condition} FROM {table} WHERE {condition}"
            ).fetchall()
        except duckdb.Error:
            return False
        return schema[0][1] == "BOOLEAN"


def _literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
