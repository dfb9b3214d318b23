"""Campaign audiences and send lists.

Campaigns are never joined directly to addresses. Each mailing's target segments are encoded as one bitmask,
and many mailings share a mask, so each address is tested against the few distinct masks for its tenant
and date. The number of masks depends on the templates, not on the number of campaigns or profiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.id_lists import join_ids
from cohortmill.functions.profiles import (
    RECIPIENT,
    SEGMENT,
    TENANT,
    normalized_address,
    has_tenant,
    is_active,
    is_opted_out,
)
from cohortmill.operators.campaigns import (
    LAYOUT_KEYS,
    MailLayouts,
    is_published,
    is_statement,
    resolve_launch_dependencies,
    count_launches,
)
from cohortmill.operators.deliveries import list_extract_dates
from cohortmill.operators.joins import join_lookup
from cohortmill.operators.masks import SegmentMasks
from cohortmill.operators.rulebook import MAX_RULES, Rulebook
from cohortmill.runtime import collect_bounded, materialize

LAUNCH_DAY_KEYS = (*TENANT, "launch_date")


def compute_audience_sizes(
    campaigns: DataFrame, layouts: MailLayouts, profiles: DataFrame, rulebook: Rulebook
) -> DataFrame:
    """Count the distinct recipients of each published campaign that launches on an extract date."""
    masks = SegmentMasks(rulebook)
    campaigns = _filter_published_by_launch_date(
        campaigns, list_extract_dates(profiles)
    )
    targets = materialize(
        count_launches(campaigns).join(
            _build_layout_target_masks(layouts, masks), list(LAYOUT_KEYS)
        )
    )
    audience_sizes = targets.join(
        _count_recipients(targets, profiles, masks),
        [*LAUNCH_DAY_KEYS, "target"],
        "left",
    )
    join_keys = [*LAYOUT_KEYS, "launch_date"]
    return join_lookup(
        campaigns.select(F.col("id").alias("campaign_id"), *join_keys),
        audience_sizes,
        join_keys,
    ).select(
        "campaign_id",
        "launch_date",
        "segments",
        F.zeroifnull("recipients").alias("recipients"),
    )


def compute_slot_fill_rates(
    campaigns: DataFrame, layouts: MailLayouts, profiles: DataFrame, rulebook: Rulebook
) -> DataFrame:
    """Compute the fraction of a mailing's recipients who have eligible content for each slot."""
    masks = SegmentMasks(rulebook)
    mailing_keys = [*LAUNCH_DAY_KEYS, "template_id"]
    dependencies = masks.with_bit(
        resolve_launch_dependencies(
            _filter_published_by_launch_date(campaigns, list_extract_dates(profiles)),
            layouts,
        )
    )
    # `placement_type` is a dependency join key and never null, so null safely marks the mailing-level rollup.
    targets = materialize(
        dependencies.groupingSets(
            [mailing_keys, [*mailing_keys, "placement_type"]],
            *mailing_keys,
            "placement_type",
        ).agg(masks.union_agg(F.col("bit")).alias("target"))
    )
    return (
        targets.join(
            _count_recipients(targets, profiles, masks),
            [*LAUNCH_DAY_KEYS, "target"],
            "left",
        )
        .select(
            *mailing_keys, "placement_type", F.zeroifnull("recipients").alias("filled")
        )
        .withColumn(
            "recipients", F.max("filled").over(Window.partitionBy(*mailing_keys))
        )
        .filter(F.col("placement_type").isNotNull())
        .withColumn("fill_rate", F.try_divide("filled", "recipients"))
    )


def contact_pressure(
    campaigns: DataFrame, layouts: MailLayouts, profiles: DataFrame, rulebook: Rulebook
) -> DataFrame:
    """Count the campaigns that target each address, in total and on its peak day."""
    masks = SegmentMasks(rulebook)
    targets = (
        count_launches(
            _filter_published_by_launch_date(campaigns, list_extract_dates(profiles))
        )
        .join(_build_layout_target_masks(layouts, masks), list(LAYOUT_KEYS))
        .groupBy(*LAUNCH_DAY_KEYS, "target")
        .agg(F.sum("campaigns").alias("campaigns"))
    )
    daily_counts = (
        join_lookup(
            _get_members_by_launch_date(profiles, masks), targets, LAUNCH_DAY_KEYS
        )
        .filter(masks.overlap(F.col("mask"), F.col("target")))
        .groupBy("launch_date", *RECIPIENT)
        .agg(F.sum("campaigns").alias("on_day"))
    )
    peak_day = F.min(F.struct((-F.col("on_day")).alias("rank"), "launch_date"))
    return daily_counts.groupBy(*RECIPIENT).agg(
        F.sum("on_day").alias("campaigns"),
        F.count("*").alias("mail_days"),
        peak_day["launch_date"].alias("peak_date"),
        F.max("on_day").alias("peak_campaigns"),
    )


def build_send_list(
    campaigns: DataFrame, layouts: MailLayouts, profiles: DataFrame, rulebook: Rulebook
) -> DataFrame:
    """Select the matching campaign with the lowest ID for each mailbox, launch date and tenant.

    Addresses that differ only in case or padding are normalized to one mailbox, and an opt-out on any
    variant suppresses it. `segment_type_id_concat` lists the mailbox's segments that the campaign targets.
    """
    masks = SegmentMasks(rulebook)
    mask = F.col("mask")
    offers = (
        _filter_published_by_launch_date(campaigns, list_extract_dates(profiles))
        .groupBy(*LAYOUT_KEYS, "launch_date")
        .agg(F.min("id").alias("campaign_id"))
        .join(_build_layout_target_masks(layouts, masks), list(LAYOUT_KEYS))
        .groupBy(*LAUNCH_DAY_KEYS)
        .agg(
            F.array_sort(
                F.collect_list(F.struct("campaign_id", "template_id", "target"))
            ).alias("offers")
        )
    )
    mailboxes = (
        masks.attach(
            profiles.filter(
                (is_active() | is_opted_out())
                & has_tenant()
                & (F.trim("email_address") != "")
            )
        )
        .groupBy(
            F.col("extract_date").alias("launch_date"),
            *TENANT,
            normalized_address().alias("mailbox"),
        )
        .agg(
            masks.union_agg(mask).alias("mask"),
            F.bool_or(is_opted_out()).alias("suppressed"),
        )
        .filter(~F.col("suppressed"))
    )
    first_match = F.slice(
        F.filter("offers", lambda offer: masks.overlap(mask, offer["target"])), 1, 1
    )
    sends = join_lookup(mailboxes, offers, LAUNCH_DAY_KEYS).select(
        *LAUNCH_DAY_KEYS, "mailbox", mask, F.inline(first_match)
    )
    sends_with_segments = masks.with_ids(
        sends.withColumn("mask", masks.intersection(mask, F.col("target")))
    )
    segment_ids_concat = join_ids(F.col("segment_ids")).alias("segment_type_id_concat")
    return sends_with_segments.select(
        "launch_date",
        *TENANT,
        "mailbox",
        "campaign_id",
        "template_id",
        segment_ids_concat,
    )


def find_eligible_modules(
    campaigns: DataFrame,
    layouts: MailLayouts,
    loyalty_profiles: DataFrame,
    rulebook: Rulebook,
    launch_date: date,
) -> DataFrame:
    """Find each loyalty recipient's eligible modules for every slot in the statement emails on `launch_date`."""
    slot_keys = [*TENANT, "template_id", "placement_type"]
    statements = _filter_published_by_launch_date(
        campaigns.filter(is_statement()), [launch_date]
    )
    dependencies = materialize(
        resolve_launch_dependencies(statements, layouts).select(
            *slot_keys, "module_type_id", "segment_type_id"
        )
    )
    targeted_segments = set(
        map(
            tuple,
            collect_bounded(
                dependencies.select(*SEGMENT).distinct(), MAX_RULES, "segments"
            ),
        )
    )
    masks = SegmentMasks(rulebook.only(lambda rule: rule.segment in targeted_segments))
    slots = (
        masks.with_bit(dependencies)
        .groupBy(*slot_keys)
        .agg(
            F.collect_set(F.struct("module_type_id", "segment_type_id", "bit")).alias(
                "offers"
            ),
            masks.union_agg(F.col("bit")).alias("target"),
        )
    )
    return (
        join_lookup(masks.by_address(loyalty_profiles), slots, TENANT)
        .filter(masks.overlap(F.col("mask"), F.col("target")))
        .withColumn(
            "fitting",
            F.filter(
                "offers", lambda offer: masks.overlap(F.col("mask"), offer["bit"])
            ),
        )
        .select(
            *slot_keys,
            "email_address",
            F.sort_array(F.array_distinct("fitting.module_type_id")).alias(
                "module_type_ids"
            ),
            F.sort_array(F.array_distinct("fitting.segment_type_id")).alias(
                "segment_ids"
            ),
        )
    )


def _filter_published_by_launch_date(
    campaigns: DataFrame, launch_dates: Sequence[date]
) -> DataFrame:
    return campaigns.filter(
        is_published() & F.col("launch_date").isin(list(launch_dates))
    )


def _build_layout_target_masks(layouts: MailLayouts, masks: SegmentMasks) -> DataFrame:
    """Return the count (`segments`) and bitmask (`target`) of the segments that each layout targets."""
    return (
        masks.with_bit(layouts.reach())
        .groupBy(*LAYOUT_KEYS)
        .agg(
            F.count("*").alias("segments"),
            masks.union_agg(F.col("bit")).alias("target"),
        )
    )


def _get_members_by_launch_date(profiles: DataFrame, masks: SegmentMasks) -> DataFrame:
    return masks.members(profiles, "extract_date").withColumnRenamed(
        "extract_date", "launch_date"
    )


def _count_recipients(
    targets: DataFrame, profiles: DataFrame, masks: SegmentMasks
) -> DataFrame:
    """Count the addresses in any segment of each distinct `target` mask, per tenant and launch date."""
    mask_counts = (
        _get_members_by_launch_date(profiles, masks)
        .groupBy(*LAUNCH_DAY_KEYS, "mask")
        .count()
    )
    return (
        join_lookup(
            mask_counts,
            targets.select(*LAUNCH_DAY_KEYS, "target").distinct(),
            LAUNCH_DAY_KEYS,
        )
        .filter(masks.overlap(F.col("mask"), F.col("target")))
        .groupBy(*LAUNCH_DAY_KEYS, "target")
        .agg(F.sum("count").alias("recipients"))
    )
