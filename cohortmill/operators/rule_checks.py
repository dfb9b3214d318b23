"""Static validation of rules, using only their SQL text and the profile schema.

Rules are written by marketers and all rules in a run share one query plan, so a single invalid rule
would fail every tenant's lookup. Each distinct predicate is therefore checked by Spark's analyzer first.
"""

from __future__ import annotations

import logging
import re
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortmill.functions.id_lists import NO_MATCH
from cohortmill.functions.profiles import SEGMENT, has_tenant
from cohortmill.functions.rule_text import (
    LITERALS_AND_COMMENTS,
    needs_point_balance,
    rewrite,
)
from cohortmill.operators.rule_guards import (
    ExpressionNode,
    validate_patterns,
    guarded,
    needs_guards,
    find_external_dependency,
)
from cohortmill.runtime import run_concurrently

# Rules are analyzed in an isolated session so that the caller's config cannot change their semantics:
# names are case-insensitive, `${...}` is not substituted, and overflows raise errors, which guards turn into null.
RULE_SQL_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.caseSensitive": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.session.timeZone": "UTC",
}
# Some conditions, such as `app_user = true`, only type-check with ANSI mode disabled.
NON_ANSI_SQL_CONF = RULE_SQL_CONF | {"spark.sql.ansi.enabled": "false"}

# Constructs rejected by regex before analysis, so that Spark never resolves a catalog, file or Java method for them.
FORBIDDEN_PATTERNS = {
    "contains a subquery": r"\bselect\b|\(\s*(values|table|with)\b|(?<!trim)\(\s*from\b",
    "raises errors": r"\b(raise_error|assert_true)\s*\(",
    "computes a name": r"\b(identifier|java_method|reflect|try_reflect)\s*\(",
}

# Overrides for Spark error conditions whose default message describes the validation query rather than the rule.
ERROR_CLASS_MESSAGES = {
    "JOIN_CONDITION_IS_NOT_BOOLEAN_TYPE": "is not a true-or-false condition",
    "INVALID_NON_DETERMINISTIC_EXPRESSIONS": "depends on chance",
    "UNSUPPORTED_EXPR_FOR_OPERATOR": "contains an aggregate or a window function",
    "UNSUPPORTED_GENERATOR.OUTSIDE_SELECT": "generates rows",
}


class ValidatedCondition(NamedTuple):
    """The analyzed expression of a valid predicate. If `guarded` is not None, evaluate it instead of the SQL text."""

    operation: ExpressionNode
    guarded: Column | None


def parenthesize(predicate: str) -> str:
    """Wrap a predicate in parentheses for use as an operand. The newline terminates any trailing comment."""
    return f"({predicate}\n)"


def prevalidate_rules(definitions: DataFrame) -> DataFrame:
    """Return every rule with its rewritten `predicate` and any reason to exclude it from runs in `set_aside`.

    `set_aside` is 'deleted', 'no_tenant', 'no_id', 'skipped', or null if the rule should be loaded.
    """
    criteria = F.col("segment_criteria")
    exclusion_reason = (
        F.when(~F.col("segment_deleted_flag").eqNullSafe(0), "deleted")
        .when(~has_tenant(), "no_tenant")
        .when(F.coalesce("segment_type_id", F.lit(NO_MATCH)) == NO_MATCH, "no_id")
        .when(needs_point_balance(criteria), "skipped")
    )
    return definitions.select(
        F.col("id").alias("rule_id"),
        *SEGMENT,
        criteria,
        F.coalesce(rewrite(criteria), F.lit("")).alias("predicate"),
        exclusion_reason.alias("set_aside"),
    )


class RuleValidator:
    """Validates that predicates are deterministic boolean expressions over a schema, caching each result."""

    _by_session: WeakKeyDictionary[SparkSession, dict[str, RuleValidator]] = (
        WeakKeyDictionary()
    )
    _lock = threading.Lock()

    def __init__(self, spark: SparkSession, schema: str):
        self.columns = StructType.fromDDL(schema).names
        self._rows, self._lenient_rows = (
            _create_null_row_df(spark, schema, conf)
            for conf in (RULE_SQL_CONF, NON_ANSI_SQL_CONF)
        )
        self._findings: dict[str, ValidatedCondition | str] = {}

    @classmethod
    def of(cls, spark: SparkSession, schema: str) -> RuleValidator:
        """Get or create the validator for a session and schema, so reloading rules only validates new predicates."""
        with cls._lock:
            validators = cls._by_session.setdefault(spark, {})
            if schema not in validators:
                validators[schema] = cls(spark, schema)
            return validators[schema]

    def faults(self, predicates: Iterable[str]) -> dict[str, str]:
        """Map each invalid predicate to its validation error."""
        predicates = set(predicates)
        with self._lock, _suppress_error_logging():
            if uncached := sorted(predicates - self._findings.keys()):
                self._findings |= zip(
                    uncached,
                    run_concurrently(self._rows.sparkSession, self._examine, uncached),
                    strict=True,
                )
        return {
            predicate: self._findings[predicate]
            for predicate in predicates
            if isinstance(self._findings[predicate], str)
        }

    def condition(self, predicate: str) -> ValidatedCondition:
        if not isinstance(self._findings.get(predicate), ValidatedCondition) and (
            errors := self.faults([predicate])
        ):
            raise ValueError(f"the rule {predicate!r} cannot run: {errors[predicate]}")
        return self._findings[predicate]

    def _examine(self, predicate: str) -> ValidatedCondition | str:
        masked_sql = _mask_literals_and_comments(predicate)
        if not masked_sql.strip():
            return "is empty"
        for reason, pattern in FORBIDDEN_PATTERNS.items():
            if re.search(pattern, masked_sql):
                return reason
        try:
            root = self._analysed(predicate)
            if dependency_error := find_external_dependency(root):
                return dependency_error
            validate_patterns(root)
            is_portable = not (
                re.search(r'"|\$\{', predicate) or needs_guards(root, self.columns)
            )
            return ValidatedCondition(
                root, None if is_portable else guarded(root, self.columns)
            )
        except (PySparkException, Py4JJavaError) as error:
            return _extract_error_reason(error)
        except RecursionError:
            return "is nested too deeply"

    def _analysed(self, predicate: str) -> ExpressionNode:
        try:
            return _analyze_as_join_condition(self._rows, predicate)
        except PySparkException as error:
            if not (error.getCondition() or "").startswith("DATATYPE_MISMATCH"):
                raise
            return _analyze_as_join_condition(self._lenient_rows, predicate)


def _mask_literals_and_comments(predicate: str) -> str:
    """Replace literals with `?` and comments with a space, then remove backticks and lowercase the result."""
    masked_sql = re.sub(
        LITERALS_AND_COMMENTS,
        lambda match: " " if match[0].startswith(("--", "/*")) else " ? ",
        predicate,
    )
    return masked_sql.replace("`", "").lower()


def _analyze_as_join_condition(df: DataFrame, predicate: str) -> ExpressionNode:
    """Analyze a predicate as the condition of a join that is never executed.

    Only in a join condition does Spark reject all of aggregates, windows, generators, nondeterministic
    expressions and non-boolean results. The predicate must parse both with and without enclosing
    parentheses, which rules out aliases and unbalanced parentheses that could pair with an adjacent rule's.
    """
    joined_df = df.join(
        df.sparkSession.range(0).select(),
        F.coalesce(F.expr(predicate), F.expr(parenthesize(predicate))),
    )
    return ExpressionNode.of(
        joined_df._jdf.queryExecution().analyzed().condition().get().children().head()
    )


def _create_null_row_df(
    spark: SparkSession, schema: str, conf: dict[str, str]
) -> DataFrame:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    fields = StructType.fromDDL(schema)
    nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()})" for field in fields
    )
    return session.sql(f"VALUES ({nulls})").toDF(*fields.names)


def _extract_error_reason(error: PySparkException | Py4JJavaError) -> str:
    if isinstance(error, Py4JJavaError):
        message = error.java_exception.toString()
    else:
        message = ERROR_CLASS_MESSAGES.get(error.getCondition()) or str(error)
    return re.split(r" SQLSTATE|\n", message.strip())[0]


@contextmanager
def _suppress_error_logging() -> Iterator[None]:
    """Suppress PySpark's stack traces for analysis errors, which are expected here and reported separately."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    original_level = logger.level
    logger.setLevel(logging.CRITICAL)
    try:
        yield
    finally:
        logger.setLevel(original_level)
