"""Resolve campaigns to the segments they target.

A campaign references a template. Each template slot maps content modules to segments, and a module
must be available in the campaign's market. One such path is a dependency chain. Chains depend on the
campaign only through its layout (tenant, locale and template), so they are resolved once per
layout from the definition tables, and the growing campaign table is joined only once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmill.functions.profiles import SEGMENT, TENANT, has_tenant
from cohortmill.functions.rule_text import needs_point_balance
from cohortmill.operators.joins import join_lookup
from cohortmill.operators.rulebook import Rulebook
from cohortmill.sources.catalog import Catalog

# The program type of the monthly loyalty statement, and the statuses in which a campaign is sent.
STATEMENT_PROGRAM = "MR.CUSTOMMAILMERCH.MERCHREWARDSMONTHLYSTATEMENT.GENERIC"
PUBLISHED_STATES = ("test published", "active published")

LAYOUT_KEYS = (*TENANT, "locale", "template_id")
MODULE_KEYS = ("module_type_id", "placement_type", "channel")
MARKET_MODULE_KEYS = (*TENANT, "locale", *MODULE_KEYS)
MISSING_DEPENDENCY_REASONS = (
    "no_template",
    "no_segment_module",
    "no_module",
    "no_segment",
)


def is_statement() -> Column:
    return F.col("program_type") == STATEMENT_PROGRAM


def is_published() -> Column:
    return F.col("status").isin(*PUBLISHED_STATES)


@dataclass(frozen=True)
class MailLayouts:
    """The four definition tables that link a campaign to its segments."""

    templates: DataFrame
    segment_modules: DataFrame
    modules: DataFrame
    rules: DataFrame

    @classmethod
    def of(cls, catalog: Catalog) -> MailLayouts:
        table_names = (
            "template_definition",
            "segment_module",
            "module_definition",
            "segment_definition",
        )
        return cls(*map(catalog.table, table_names))

    def slots(self) -> DataFrame:
        """Return the non-deleted slots of all templates."""
        active_templates = self.templates.filter(F.col("template_deleted_flag") == 0)
        return active_templates.select(
            "template_id", "segment_module_map_id", "placement_type", "channel"
        )

    def offers(self) -> DataFrame:
        """Join the slots to their non-deleted segment-module mappings."""
        active_mappings = self.segment_modules.filter(
            F.col("seg_mod_deleted_flag") == 0
        )
        candidates = active_mappings.select(
            "segment_module_map_id", "module_type_id", "segment_type_id"
        )
        return self.slots().join(candidates, "segment_module_map_id")

    def stocked_offers(self) -> DataFrame:
        """Join the slot mappings to each tenant and locale in which the module is available."""
        return self.offers().join(
            self.modules.select(*MARKET_MODULE_KEYS), list(MODULE_KEYS)
        )

    def live_rules(self) -> DataFrame:
        return self.rules.filter(F.col("segment_deleted_flag") == 0)

    def chains(self) -> DataFrame:
        """Return the distinct chains from a layout to a segment id with a non-deleted rule, valid or not."""
        complete_chains = self.stocked_offers().join(
            self.live_rules(), list(SEGMENT), "left_semi"
        )
        return complete_chains.select(
            *LAYOUT_KEYS, "placement_type", "module_type_id", "segment_type_id"
        ).distinct()

    def reach(self) -> DataFrame:
        """Count the distinct placements and modules that link each layout to each segment id."""
        return (
            self.chains()
            .groupBy(*LAYOUT_KEYS, "segment_type_id")
            .agg(
                F.size(F.collect_set("placement_type"))
                .cast("bigint")
                .alias("placements"),
                F.size(F.collect_set("module_type_id")).cast("bigint").alias("modules"),
            )
        )


def build_loyalty_run_calendar(campaigns: DataFrame) -> DataFrame:
    """Determine, per tenant and launch date, whether a statement campaign triggers the loyalty job."""
    return (
        campaigns.filter(has_tenant() & F.col("launch_date").isNotNull())
        .groupBy(*TENANT, "launch_date")
        .agg(
            F.count("*").alias("campaigns"),
            F.count_if(is_statement()).alias("statement_campaigns"),
            F.count_if(is_statement() & is_published()).alias("published_statements"),
        )
        .withColumn("loyalty_runs", F.col("statement_campaigns") > 0)
    )


def get_targeted_segments(campaigns: DataFrame, layouts: MailLayouts) -> DataFrame:
    """Return one row per published campaign and targeted segment id."""
    published = campaigns.filter(is_published()).select(
        F.col("id").alias("campaign_id"), "launch_date", *LAYOUT_KEYS
    )
    targeted = join_lookup(published, layouts.reach(), LAYOUT_KEYS)
    return targeted.select(
        "campaign_id",
        "segment_type_id",
        *TENANT,
        "launch_date",
        "placements",
        "modules",
    )


def count_launches(campaigns: DataFrame) -> DataFrame:
    """Count published campaigns per layout and launch date."""
    return (
        campaigns.filter(is_published())
        .groupBy(*LAYOUT_KEYS, "launch_date")
        .agg(F.count("*").alias("campaigns"))
    )


def resolve_launch_dependencies(
    campaigns: DataFrame, layouts: MailLayouts
) -> DataFrame:
    """Return the dependency chains of published campaigns, deduplicated per launch date."""
    return (
        count_launches(campaigns)
        .drop("campaigns")
        .join(layouts.chains(), list(LAYOUT_KEYS))
    )


def get_statement_segments(campaigns: DataFrame, layouts: MailLayouts) -> DataFrame:
    """Return the segments targeted by published statement campaigns, per launch date."""
    statements = campaigns.filter(is_statement() & F.col("launch_date").isNotNull())
    return (
        resolve_launch_dependencies(statements, layouts)
        .select("launch_date", *SEGMENT)
        .distinct()
    )


def get_statement_rules(campaigns: DataFrame, layouts: MailLayouts) -> DataFrame:
    """Return the non-deleted rules the loyalty job must load per launch date, flagging those it will skip."""
    skipped = needs_point_balance(F.col("segment_criteria")).alias("skipped")
    rules = get_statement_segments(campaigns, layouts).join(
        layouts.live_rules(), list(SEGMENT)
    )
    return rules.select(
        "launch_date",
        F.col("id").alias("rule_id"),
        *SEGMENT,
        "segment_criteria",
        skipped,
    )


def check_campaign_readiness(campaigns: DataFrame, layouts: MailLayouts) -> DataFrame:
    """Report each campaign's number of resolved dependency levels (`links`) and its first missing dependency."""
    per_template = (
        layouts.slots()
        .select("template_id", F.lit(1).alias("links"))
        .unionByName(layouts.offers().select("template_id", F.lit(2).alias("links")))
        .groupBy("template_id")
        .agg(F.max("links").alias("template_links"))
    )
    defined_segments = (
        layouts.live_rules()
        .select(*SEGMENT, F.col("segment_type_id").alias("ruled_id"))
        .distinct()
    )
    per_layout = (
        layouts.stocked_offers()
        .join(defined_segments, list(SEGMENT), "left")
        .groupBy(*LAYOUT_KEYS)
        .agg(F.count_distinct("ruled_id").alias("segments"))
    )
    df = campaigns.select(F.col("id").alias("campaign_id"), "status", *LAYOUT_KEYS)
    df = join_lookup(
        join_lookup(df, per_template, ["template_id"], "left"),
        per_layout,
        LAYOUT_KEYS,
        "left",
    )

    segment_count = F.col("segments")
    depth = (
        F.when(segment_count > 0, 4)
        .when(segment_count == 0, 3)
        .otherwise(F.zeroifnull("template_links"))
    )
    readiness = F.coalesce(
        F.get(F.lit(list(MISSING_DEPENDENCY_REASONS)), depth),
        F.when(is_published(), "ready"),
        F.lit("unpublished"),
    )
    return df.select(
        "campaign_id",
        depth.alias("links"),
        readiness.alias("verdict"),
        F.zeroifnull(segment_count).alias("segments"),
    )


def find_missing_modules(campaigns: DataFrame, layouts: MailLayouts) -> DataFrame:
    """Find modules that published campaigns map to a segment with a non-deleted rule but that their market lacks.

    Each row is one module to produce, with the campaigns and segments that depend on it.
    """
    missing_modules = (
        _summarize_layout_usage(campaigns)
        .join(layouts.offers(), "template_id")
        .join(layouts.live_rules(), list(SEGMENT), "left_semi")
        .dropna(subset=list(MARKET_MODULE_KEYS))
        .join(layouts.modules, list(MARKET_MODULE_KEYS), "left_anti")
    )
    # Count each campaign once per module, regardless of how many slots and segments use that module.
    return (
        missing_modules.groupBy(
            *MARKET_MODULE_KEYS,
            "template_id",
            "campaigns",
            "first_launch",
            "last_launch",
        )
        .agg(F.collect_set("segment_type_id").alias("ids"))
        .groupBy(*MARKET_MODULE_KEYS)
        .agg(
            *_usage_aggregates(),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("ids")))).alias(
                "segment_ids"
            ),
        )
    )


def summarize_segment_usage(
    campaigns: DataFrame, layouts: MailLayouts, rulebook: Rulebook
) -> DataFrame:
    """Report whether each segment id with a non-deleted rule is computed by runs and targeted by campaigns."""
    usage = (
        _summarize_layout_usage(campaigns)
        .join(layouts.reach(), list(LAYOUT_KEYS))
        .groupBy(*SEGMENT)
        .agg(*_usage_aggregates())
    )
    computed = F.col("computed").isNotNull()
    targeted = F.col("campaigns") > 0
    state = (
        F.when(computed & targeted, "in_use")
        .when(computed, "unused")
        .when(targeted, "not_computed")
        .otherwise("idle")
    )
    return (
        layouts.live_rules()
        .select(*SEGMENT)
        .dropna()
        .distinct()
        .join(usage, list(SEGMENT), "left")
        .join(
            F.broadcast(rulebook.segment_table().withColumn("computed", F.lit(True))),
            list(SEGMENT),
            "left",
        )
        .fillna(0, ["campaigns"])
        .select(
            *SEGMENT, "campaigns", "first_launch", "last_launch", state.alias("state")
        )
    )


def _summarize_layout_usage(campaigns: DataFrame) -> DataFrame:
    """Return the number of published `campaigns` per layout, with their `first_launch` and `last_launch`."""
    usage_cols = {
        "campaigns": F.lit(1),
        "first_launch": F.col("launch_date"),
        "last_launch": F.col("launch_date"),
    }
    return (
        campaigns.filter(is_published())
        .withColumns(usage_cols)
        .groupBy(*LAYOUT_KEYS)
        .agg(*_usage_aggregates())
    )


def _usage_aggregates() -> list[Column]:
    return [
        F.sum("campaigns").alias("campaigns"),
        F.min("first_launch").alias("first_launch"),
        F.max("last_launch").alias("last_launch"),
    ]
