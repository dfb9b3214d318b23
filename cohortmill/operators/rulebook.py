"""Load the usable rules of all tenants and evaluate them against profiles.

All rules compile into a single projection: each row is read once, takes its tenant's CASE branch
and is evaluated against that tenant's rules only. No shuffle or Python UDF is involved.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.id_lists import NO_MATCH
from cohortmill.functions.profiles import TENANT
from cohortmill.operators.rule_checks import (
    RuleValidator,
    parenthesize,
    prevalidate_rules,
)
from cohortmill.operators.rule_guards import guarded
from cohortmill.runtime import collect_bounded, create_local_df
from cohortmill.sources import schemas

# Rules must be collected to the driver to be compiled. This limit, enforced at load time, also
# makes any table with one row per rule, segment or tenant safe to broadcast.
MAX_RULES = 20_000

GUARD_PREFIX = "_guarded_rule_"
EMPTY_IDS_SQL = "CAST(array() AS array<bigint>)"
SEGMENT_SCHEMA = "tpid bigint, eapid bigint, segment_type_id bigint"

Tenant = tuple[int, int]
Segment = tuple[int, int, int]


class Rule(NamedTuple):
    rule_id: int
    tpid: int
    eapid: int
    segment_type_id: int
    predicate: str

    @property
    def tenant(self) -> Tenant:
        return self.tpid, self.eapid

    @property
    def segment(self) -> Segment:
        return self.tpid, self.eapid, self.segment_type_id


class RejectedRule(NamedTuple):
    rule_id: int
    tpid: int
    eapid: int
    segment_type_id: int
    segment_criteria: str | None
    reason: str

    @property
    def segment(self) -> Segment:
        return self.tpid, self.eapid, self.segment_type_id


class Rulebook:
    """Validated rules that can be applied to batch or streaming profile DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        rules: Iterable[Rule],
        schema: str = schemas.PROFILE,
        rejected: Iterable[RejectedRule] = (),
    ):
        self.spark = spark
        self.rules = sorted(rules)
        self.schema = schema
        self.rejected = list(rejected)
        self._checker = RuleValidator.of(spark, schema)
        self._guards: dict[str, Column] = {}

    @classmethod
    def load(
        cls,
        definitions: DataFrame,
        schema: str = schemas.PROFILE,
        point_rules: bool = False,
    ) -> Rulebook:
        """Load a rule table, recording invalid rules in `rejected` so that the valid ones still run.

        `schema` lists the columns that rules may reference. Rules on the point balance are skipped
        by default; set `point_rules` to load only those instead.
        """
        candidates = prevalidate_rules(definitions).filter(
            F.col("set_aside").eqNullSafe("skipped" if point_rules else None)
        )
        rows = collect_bounded(candidates.drop("set_aside"), MAX_RULES, "live rules")
        errors = RuleValidator.of(definitions.sparkSession, schema).faults(
            row.predicate for row in rows
        )
        rules, rejected = [], []
        for *key, criteria, predicate in rows:
            if predicate in errors:
                rejected.append(RejectedRule(*key, criteria, errors[predicate]))
            else:
                rules.append(Rule(*key, predicate))
        return cls(definitions.sparkSession, rules, schema, rejected)

    def only(self, rule_filter: Callable[[Rule], bool]) -> Rulebook:
        """Return a filtered rulebook, for jobs that need only some tenants or segments."""
        return Rulebook(self.spark, filter(rule_filter, self.rules), self.schema)

    def operand(self, predicate: str) -> str:
        """Return SQL for a rule's result, to be used only once in an expression passed to `evaluate`."""
        guard = self._checker.condition(predicate).guarded
        return parenthesize(predicate) if guard is None else self._named(guard)

    def conjuncts(self, predicate: str) -> list[str]:
        """Return SQL for each AND-ed condition of a rule, in the same form as `operand`."""
        parts = self._checker.condition(predicate).operation.conjuncts()
        if len(parts) == 1:
            return [self.operand(predicate)]
        return [self._named(guarded(part, self._checker.columns)) for part in parts]

    @cached_property
    def by_tenant(self) -> dict[Tenant, list[Rule]]:
        """Rules grouped by tenant and ordered by rule id."""
        grouped: dict[Tenant, list[Rule]] = {}
        for rule in self.rules:
            grouped.setdefault(rule.tenant, []).append(rule)
        return grouped

    @cached_property
    def predicates(self) -> dict[Segment, set[str]]:
        """Distinct predicates grouped by segment."""
        grouped: dict[Segment, set[str]] = {}
        for rule in self.rules:
            grouped.setdefault(rule.segment, set()).add(rule.predicate)
        return grouped

    @cached_property
    def conditions(self) -> dict[Tenant, dict[int, str]]:
        """Per-tenant mapping from segment id, in ascending order, to the OR of the segment's predicates."""
        grouped: dict[Tenant, dict[int, str]] = {}
        for (tpid, eapid, segment_id), predicates in sorted(self.predicates.items()):
            grouped.setdefault((tpid, eapid), {})[segment_id] = any_of(
                [self.operand(predicate) for predicate in sorted(predicates)]
            )
        return grouped

    def changes_to(self, other: Rulebook) -> dict[Segment, str]:
        """Classify each segment as 'added', 'removed', 'edited' or 'same' in `other` relative to this rulebook."""
        before, after = self.predicates, other.predicates
        changes = dict.fromkeys(before, "removed") | dict.fromkeys(after, "added")
        for segment in before.keys() & after.keys():
            changes[segment] = "same" if before[segment] == after[segment] else "edited"
        return changes

    def assign(
        self, profiles: DataFrame, tenant_columns: Sequence[str] = TENANT
    ) -> DataFrame:
        """Add `segment_ids`: the ids of the segments with a rule that matches the row, in ascending order.

        `tenant_columns` names the two columns that determine which tenant's rules apply. Use
        `one_row_per_segment` to explode the result.
        """
        sql_by_tenant = {
            tenant: f"array_remove({build_match_array_sql(conditions.items())}, {NO_MATCH}L)"
            for tenant, conditions in self.conditions.items()
        }
        return self.evaluate_by_tenant(
            profiles, "segment_ids", sql_by_tenant, EMPTY_IDS_SQL, tenant_columns
        )

    def evaluate_by_tenant(
        self,
        df: DataFrame,
        name: str,
        sql_by_tenant: Mapping[Tenant, str],
        default_sql: str,
        tenant_columns: Sequence[str] = TENANT,
    ) -> DataFrame:
        """Add a column computed with a tenant-specific SQL expression."""
        tpid, eapid = tenant_columns
        branches = {
            f"{tpid} = {tenant[0]}L AND {eapid} = {tenant[1]}L": sql
            for tenant, sql in sql_by_tenant.items()
        }
        return self.evaluate(df, name, branches, default_sql, tenant_columns)

    def evaluate(
        self,
        df: DataFrame,
        name: str,
        branches: Mapping[str, str],
        default_sql: str,
        tenant_columns: Sequence[str] = TENANT,
    ) -> DataFrame:
        """Add a column with the first matching branch's value; rows with no tenant or no match get `default_sql`.

        The null-tenant check deliberately uses a lambda. This excludes the projection from whole-stage
        code generation, which would put hundreds of rules into a single method too large for the JVM
        to compile. The projection is still compiled separately, split into many small methods.
        Guarded rules are added as columns; each is referenced once, so Spark inlines it into its branch.
        """
        all_branches = {
            f"exists(array({', '.join(tenant_columns)}), part -> part IS NULL)": default_sql,
            **branches,
        }
        cases = " ".join(
            f"WHEN {condition} THEN {value}"
            for condition, value in all_branches.items()
        )
        guards = {
            alias: self._guards[alias]
            for alias in re.findall(rf"{GUARD_PREFIX}\d+", cases)
            if alias in self._guards
        }
        return (
            df.withColumns(guards)
            .withColumn(name, F.expr(f"CASE {cases} ELSE {default_sql} END"))
            .drop(*guards)
        )

    def rule_table(self) -> DataFrame:
        return create_local_df(
            self.spark,
            self.rules,
            f"rule_id bigint, {SEGMENT_SCHEMA}, predicate string",
        )

    def rejected_table(self) -> DataFrame:
        schema = (
            f"rule_id bigint, {SEGMENT_SCHEMA}, segment_criteria string, reason string"
        )
        return create_local_df(self.spark, self.rejected, schema)

    def segment_table(self) -> DataFrame:
        return create_local_df(self.spark, self.predicates, SEGMENT_SCHEMA)

    def _named(self, guard: Column) -> str:
        name = f"{GUARD_PREFIX}{len(self._guards)}"
        self._guards[name] = guard
        return name


def one_row_per_segment(assigned: DataFrame) -> DataFrame:
    """Explode `segment_ids` into `segment_type_id`, dropping rows with no segment.

    With a plain `explode`, Spark would infer a filter for non-empty arrays and push it below the
    projection, evaluating all rules more than once.
    """
    exploded = assigned.withColumn("segment_type_id", F.explode_outer("segment_ids"))
    return exploded.drop("segment_ids").filter(F.col("segment_type_id").isNotNull())


def tenant_filter(tenants: Iterable[Tenant]) -> Column:
    """Build a filter on the given tenants that can be pushed down to the data source."""
    conditions = [
        f"(tpid = {tpid}L AND eapid = {eapid}L)" for tpid, eapid in sorted(set(tenants))
    ]
    return F.expr(any_of(conditions or ["false"]))


def build_match_array_sql(conditions: Iterable[tuple[int, str]]) -> str:
    """Build SQL for an array containing each segment id if its condition is true, and 0 otherwise."""
    return f"array({', '.join(f'IF({sql}, {segment_id}L, {NO_MATCH}L)' for segment_id, sql in conditions)})"


def any_of(conditions: Sequence[str]) -> str:
    """Combine SQL conditions with OR as a balanced tree to avoid deeply nested expressions."""
    if len(conditions) == 1:
        return conditions[0]
    mid = len(conditions) // 2
    return f"({any_of(conditions[:mid])} OR {any_of(conditions[mid:])})"
