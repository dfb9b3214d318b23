"""Rule-level reports: validation status, per-profile results and audience reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortmill.functions.profiles import (
    RECIPIENT,
    SEGMENT,
    TENANT,
    has_address,
    has_tenant,
    is_active,
)
from cohortmill.functions.rule_text import referenced_columns
from cohortmill.operators.masks import SegmentMasks
from cohortmill.operators.rule_checks import prevalidate_rules
from cohortmill.operators.rulebook import (
    EMPTY_IDS_SQL,
    SEGMENT_SCHEMA,
    Rule,
    Rulebook,
    build_match_array_sql,
)
from cohortmill.runtime import create_local_df
from cohortmill.sources import schemas

EMPTY_OUTCOMES_SQL = "CAST(array() AS array<boolean>)"


def validate_rules(definitions: DataFrame, schema: str = schemas.PROFILE) -> DataFrame:
    """Return every rule definition with its `verdict` and, for 'invalid' rules, the `reason`."""
    reasons = (
        Rulebook.load(definitions, schema).rejected_table().select("rule_id", "reason")
    )
    validity = F.when(F.col("reason").isNull(), "usable").otherwise("invalid")
    validated = prevalidate_rules(definitions).join(
        F.broadcast(reasons), "rule_id", "left"
    )
    return validated.withColumn("verdict", F.coalesce("set_aside", validity)).drop(
        "set_aside"
    )


def compile_rules(definitions: DataFrame, schema: str = schemas.PROFILE) -> DataFrame:
    """Return the usable rules as executable predicates, with the profile columns each one references."""
    input_columns = referenced_columns(
        F.col("predicate"), StructType.fromDDL(schema).names
    )
    usable_rules = validate_rules(definitions, schema).filter(
        F.col("verdict") == "usable"
    )
    return usable_rules.select(
        "rule_id", *SEGMENT, "predicate", input_columns.alias("columns_read")
    )


def evaluate_rules_per_profile(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return an array per active profile with one element per tenant rule: the segment id if it matches, else 0."""
    verdict_sql = {
        tenant: build_match_array_sql(
            (rule.segment_type_id, rulebook.operand(rule.predicate)) for rule in rules
        )
        for tenant, rules in rulebook.by_tenant.items()
    }
    evaluated = rulebook.evaluate_by_tenant(
        profiles.filter(is_active()), "verdicts", verdict_sql, EMPTY_IDS_SQL
    )
    return evaluated.select(
        "extract_date", *TENANT, "traveler_id", "email_address", "verdicts"
    )


def count_rule_outcomes(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Count, per rule, the tenant's active rows where it is true, false or null, and where it is the only match."""
    outcome_sql = {
        tenant: f"array({', '.join(rulebook.operand(rule.predicate) for rule in rules)})"
        for tenant, rules in rulebook.by_tenant.items()
    }
    outcome = F.col("outcome")
    first_true = F.array_position("outcomes", True)
    remaining_outcomes = F.slice(
        "outcomes", (first_true + 1).cast("int"), F.size("outcomes")
    )
    count_conditions = {
        "true_rows": outcome,
        "false_rows": ~outcome,
        "null_rows": outcome.isNull(),
        "sole_rows": outcome & F.col("one_true"),
    }
    counts = (
        rulebook.evaluate_by_tenant(
            profiles.filter(is_active()), "outcomes", outcome_sql, EMPTY_OUTCOMES_SQL
        )
        .withColumn("one_true", F.array_position(remaining_outcomes, True) == 0)
        .select(
            *TENANT,
            "one_true",
            F.posexplode_outer("outcomes").alias("position", "outcome"),
        )
        .groupBy(*TENANT, "position")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    rule_positions = [
        (rule.rule_id, *rule.segment, position)
        for rules in rulebook.by_tenant.values()
        for position, rule in enumerate(rules)
    ]
    rules_df = create_local_df(
        rulebook.spark,
        rule_positions,
        f"rule_id bigint, {SEGMENT_SCHEMA}, position int",
    )
    joined = rules_df.join(counts, [*TENANT, "position"], "left").fillna(
        0, list(count_conditions)
    )
    return joined.select("rule_id", "segment_type_id", *count_conditions)


def build_condition_funnel(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Count, for each AND-ed condition of a rule, the rows that pass it, remain after it, and fail only it.

    A rule's condition results for a row are encoded as a bit string such as `101`. Rows are pre-aggregated
    by this pattern, so only the few distinct patterns need to be exploded.
    """
    conjuncts = {rule: rulebook.conjuncts(rule.predicate) for rule in rulebook.rules}

    def build_pattern_sql(rule: Rule) -> str:
        return "concat({})".format(
            ", ".join(f"IF({conjunct}, '1', '0')" for conjunct in conjuncts[rule])
        )

    pattern_sql = {
        tenant: f"array({', '.join(map(build_pattern_sql, rules))})"
        for tenant, rules in rulebook.by_tenant.items()
    }
    pattern = F.col("pattern")
    position = F.col("position")
    is_true = F.substr(pattern, position, F.lit(1)) == "1"
    count_conditions = {
        "true_rows": is_true,
        "remaining_rows": ~F.left(pattern, position).contains("0"),
        "blocked_rows": ~is_true & (F.replace(pattern, F.lit("1")) == "0"),
    }
    counts = (
        rulebook.evaluate_by_tenant(
            profiles.filter(is_active()),
            "patterns",
            pattern_sql,
            "CAST(array() AS array<string>)",
        )
        .select(*TENANT, F.posexplode_outer("patterns").alias("place", "pattern"))
        .groupBy(*TENANT, "place", pattern)
        .count()
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.length(pattern))))
        .groupBy(*TENANT, "place", position)
        .agg(
            *[
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    conjunct_positions = [
        (rule.rule_id, *tenant, rule_index, conjunct_index + 1)
        for tenant, rules in rulebook.by_tenant.items()
        for rule_index, rule in enumerate(rules)
        for conjunct_index in range(len(conjuncts[rule]))
    ]
    conjuncts_df = create_local_df(
        rulebook.spark,
        conjunct_positions,
        "rule_id bigint, tpid bigint, eapid bigint, place int, position int",
    )
    joined = conjuncts_df.join(counts, [*TENANT, "place", "position"], "left").fillna(
        0, list(count_conditions)
    )
    return joined.select("rule_id", "position", *count_conditions)


def count_null_inputs(
    profiles: DataFrame, definitions: DataFrame, schema: str = schemas.PROFILE
) -> DataFrame:
    """Count nulls in active rows per day, tenant and column referenced by the tenant's rules.

    A comparison with null never matches, so if an upstream job stops populating a column, every
    segment that depends on it silently shrinks. This check detects that without evaluating any rules.
    """
    column_dependencies = (
        compile_rules(definitions, schema)
        .select(*SEGMENT, F.explode("columns_read").alias("column_name"))
        .groupBy(*TENANT, "column_name")
        .agg(F.sort_array(F.collect_set("segment_type_id")).alias("segment_ids"))
    )
    column_names = StructType.fromDDL(schema).names
    null_counts = [
        F.struct(F.lit(name.lower()), F.count_if(F.isnull(schemas.quoted(name))))
        for name in column_names
    ]
    counts = (
        profiles.filter(is_active())
        .groupBy("extract_date", *TENANT)
        .agg(
            F.count("*").alias("active_rows"),
            F.map_from_entries(F.array(*null_counts)).alias("nulls"),
        )
    )
    null_rows = F.element_at("nulls", F.col("column_name"))
    return counts.join(F.broadcast(column_dependencies), list(TENANT)).select(
        "extract_date",
        *TENANT,
        "column_name",
        "segment_ids",
        "active_rows",
        null_rows.alias("null_rows"),
        (null_rows / F.col("active_rows")).alias("null_share"),
    )


def compute_cross_tenant_reach(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Count how many of each tenant's active rows every rule would match, whichever tenant owns the rule.

    Most predicates are shared across markets, so each distinct predicate is evaluated once per row
    and the counts are then joined back to the rules.
    """
    predicate_positions = {
        predicate: position
        for position, predicate in enumerate(
            sorted({rule.predicate for rule in rulebook.rules})
        )
    }
    outcome_sql = {
        "true": f"array({', '.join(map(rulebook.operand, predicate_positions))})"
    }
    counts = (
        rulebook.evaluate(
            profiles.filter(is_active() & has_tenant()),
            "outcomes",
            outcome_sql,
            EMPTY_OUTCOMES_SQL,
        )
        .select(*TENANT, F.posexplode_outer("outcomes").alias("position", "outcome"))
        .groupBy(*TENANT, "position")
        .agg(
            F.count_if("outcome").alias("matched_rows"),
            F.count("*").alias("active_rows"),
        )
    )
    rule_positions = [
        (rule.rule_id, *rule.tenant, predicate_positions[rule.predicate])
        for rule in rulebook.rules
    ]
    rules_df = create_local_df(
        rulebook.spark,
        rule_positions,
        "rule_id bigint, owner_tpid bigint, owner_eapid bigint, position int",
    )
    return counts.join(F.broadcast(rules_df), "position").select(
        "rule_id",
        *TENANT,
        (
            (F.col("tpid") == F.col("owner_tpid"))
            & (F.col("eapid") == F.col("owner_eapid"))
        ).alias("own_rule"),
        "matched_rows",
        (F.col("matched_rows") / F.col("active_rows")).alias("matched_share"),
    )


def compute_match_rates(profiles: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Compute each rule's match rate over its tenant's active rows in one full scan.

    Reading the rows costs more than evaluating the rules, so sampling would save very little.
    """
    active_rows = (F.col("true_rows") + F.col("false_rows") + F.col("null_rows")).alias(
        "active_rows"
    )
    match_rate = F.try_divide("true_rows", active_rows).alias("estimated_share")
    return (
        count_rule_outcomes(profiles, rulebook)
        .select("rule_id", "segment_type_id", active_rows, match_rate)
        .dropna()
    )


def compute_change_impact(
    profiles: DataFrame, before: Rulebook, after: Rulebook
) -> DataFrame:
    """Return each segment's change type in a rule release and the number of addresses it would gain or lose.

    Both rulebooks are applied in a single scan. The new one is evaluated only for changed segments.
    """
    changes = before.changes_to(after)
    old_masks = SegmentMasks(before)
    new_masks = SegmentMasks(after.only(lambda rule: changes[rule.segment] != "same"))
    with_masks = new_masks.attach(
        old_masks.attach(
            profiles.filter(is_active() & has_tenant() & has_address()), "old"
        ),
        "new",
    )
    addresses = with_masks.groupBy(*RECIPIENT).agg(
        old_masks.union_agg(F.col("old")).alias("old"),
        new_masks.union_agg(F.col("new")).alias("new"),
    )

    change_rows = [(*segment, change) for segment, change in changes.items()]
    segments = create_local_df(
        before.spark, change_rows, f"{SEGMENT_SCHEMA}, change string"
    )
    segment_bits = new_masks.with_bit(
        old_masks.with_bit(segments).withColumnRenamed("bit", "old_bit")
    )
    was_member = old_masks.overlap(F.col("old"), F.col("old_bit"))
    is_member = F.when(F.col("change") == "same", was_member).otherwise(
        new_masks.overlap(F.col("new"), F.col("bit"))
    )
    count_conditions = {
        "members_before": was_member,
        "members_after": is_member,
        "gained": is_member & ~was_member,
        "lost": was_member & ~is_member,
    }
    counts = (
        addresses.join(F.broadcast(segment_bits), list(TENANT))
        .filter(was_member | is_member)
        .groupBy(*SEGMENT)
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    return segments.join(counts, list(SEGMENT), "left").fillna(
        0, list(count_conditions)
    )
