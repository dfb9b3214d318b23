"""Plans for validating segment rules and measuring the impact of individual rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.operators import assignments, rule_history, rule_reports
from cohortmill.operators.rulebook import Rulebook
from cohortmill.plans.inputs import load_profiles_and_rules, rules
from cohortmill.runtime import new_scratch_path
from cohortmill.sources.catalog import Catalog, Tables


def rule_validation(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Return validation results for all prod and dev rules, and write out invalid rules with their text and reason."""
    catalog = Catalog.of(spark, tables)
    schema = catalog.confirmed_profile_schema()

    def validate_environment_rules(environment: str) -> DataFrame:
        definitions_df = catalog.in_environment(environment).table("segment_definition")
        return rule_reports.validate_rules(definitions_df, schema).withColumn(
            "environment", F.lit(environment)
        )

    results_df = validate_environment_rules("prod").unionByName(
        validate_environment_rules("dev")
    )
    rejected_path = f"{output or new_scratch_path(spark, 'rules')}/rejected_rules"
    results_df.filter(F.col("verdict") == "invalid").write.parquet(
        rejected_path, mode="overwrite"
    )
    return results_df.select("environment", "rule_id", "verdict", "reason")


def rule_compile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compile the usable rules into predicates and list the profile columns each one references."""
    catalog = Catalog.of(spark, tables)
    return rule_reports.compile_rules(
        catalog.table("segment_definition"), catalog.confirmed_profile_schema()
    )


def profile_rule_verdicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Evaluate each rule per active profile to explain why the profile is or is not in a segment."""
    return rule_reports.evaluate_rules_per_profile(
        *load_profiles_and_rules(spark, tables)
    )


def rule_outcome_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count true, false and null outcomes per rule to reveal rules that never match and the impact of missing data."""
    return rule_reports.count_rule_outcomes(*load_profiles_and_rules(spark, tables))


def rule_input_gaps(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count daily nulls in each column referenced by a tenant's rules and list the dependent segments."""
    catalog = Catalog.of(spark, tables)
    return rule_reports.count_null_inputs(
        catalog.profiles(), catalog.table("segment_definition"), catalog.profile_schema
    )


def points_rule_audiences(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build audiences from the loyalty extract for the point-balance rules that the nightly jobs skip."""
    catalog = Catalog.of(spark, tables)
    rulebook = Rulebook.load(
        catalog.table("segment_definition"),
        catalog.schema("loyalty_profiles"),
        point_rules=True,
    )
    return assignments.build_point_balance_audiences(
        catalog.loyalty_profiles(), rulebook
    )


def cross_tenant_rule_reach(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each rule's reach in every market to find rules worth adopting elsewhere."""
    return rule_reports.compute_cross_tenant_reach(
        *load_profiles_and_rules(spark, tables)
    )


def rule_change_impact(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the addresses each segment would gain and lose if the dev rules were promoted to prod."""
    return rule_reports.compute_change_impact(
        *load_profiles_and_rules(spark, tables, "prod"), rules(spark, tables, "dev")
    )


def rule_condition_funnel(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report how each condition narrows a rule's audience and how many more profiles would match without it."""
    return rule_reports.build_condition_funnel(*load_profiles_and_rules(spark, tables))


def segment_change_attribution(spark: SparkSession, tables: Tables) -> DataFrame:
    """Attribute each segment's day-over-day address gains and losses to data changes or rule edits."""
    catalog = Catalog.of(spark, tables)
    history_df = catalog.table("segment_rule_history")
    return rule_history.attribute_segment_changes(
        catalog.profiles(), history_df, catalog.profile_schema
    )
