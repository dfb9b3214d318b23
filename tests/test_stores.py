"""Tests for persisted tables: input validation, incremental rewrites and recovery from interrupted writes."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill import Catalog, Database, runtime
from cohortmill.jobs.daily_merges import (
    CurrentMemberships,
    LateExtractError,
    LatestProfiles,
)
from cohortmill.jobs.intake import load_extracts
from cohortmill.jobs.membership_stores import (
    MembershipsByDay,
    MembershipsBySegment,
    publish_changes,
    store_daily_sketches,
)
from cohortmill.jobs.send_files import SEND_SCHEMA, SendFiles
from cohortmill.operators.segment_reports import matched_rows
from cohortmill.operators.sketches import reach
from cohortmill.plans.logs import log_database_append
from cohortmill.plans.profiles import profile_snapshot_upsert
from cohortmill.sources import schemas
from cohortmill.sources.audit_log import DatabaseLog
from cohortmill.sources.extracts import read_date_partitions, read_extracts
from cohortmill.sources.versioned import (
    BucketedSnapshotTable,
    AppendOnlyTable,
    SnapshotTable,
)
from tests.building import (
    make_arrow_table,
    write_file_atomically,
    feb,
    get_file_mtimes,
    make_df,
    make_profile,
    make_profiles_df,
    make_rule,
    make_rulebook,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def rulebook(spark):
    return make_rulebook(
        spark, make_rule(1, "app_user = 1"), make_rule(2, "searches_30d > 0")
    )


def make_profile_extract(*rows) -> pa.Table:
    return make_arrow_table("traveler_profiles", rows).drop_columns(
        ["extract_date", "extract_path"]
    )


def test_rejects_extract_with_missing_column_or_type_mismatch(spark, tmp_path):
    write_file_atomically(
        tmp_path,
        make_profile_extract(make_profile())
        .drop_columns(["tpid", "locale"])
        .append_column("tpid", [["1"]]),
    )
    with pytest.raises(
        schemas.SchemaMismatch, match="tpid is string, not bigint; locale is missing"
    ):
        read_extracts(spark, [str(tmp_path)], schemas.PROFILE)


def test_rules_handle_schema_drift_across_date_partitions(spark, tmp_path):
    extract = make_profile_extract(make_profile(app_user=1))
    write_file_atomically(
        tmp_path / "extract_date=2018-02-05", extract.drop_columns("app_user")
    )
    write_file_atomically(
        tmp_path / "extract_date=2018-02-06",
        extract.append_column("added_later", [[1]]),
    )
    rulebook = make_rulebook(
        spark, make_rule(1, "app_user = 1"), make_rule(2, "app_user IS NULL")
    )
    counts_df = matched_rows(
        read_date_partitions(spark, str(tmp_path), schemas.PROFILE), rulebook
    )
    assert collect_sorted_rows(counts_df, "extract_date", "segment_type_id") == [
        (feb(5), 2),
        (feb(6), 1),
    ]


def test_normalizes_padded_and_camel_case_headers_and_rejects_ambiguous_columns(
    spark, tmp_path
):
    etl_config = make_arrow_table("etl_config", [{"job_name": "extract"}])
    headers = ["ID ", "Job_Name ", "ScheduleTimes ", "Locale", "IsFinal"]
    write_file_atomically(
        tmp_path / "etl_config.parquet", etl_config.rename_columns(headers)
    )
    config_df = Catalog(spark, str(tmp_path)).table("etl_config")
    assert config_df.columns == etl_config.column_names
    assert collect_sorted_rows(config_df, "id", "job_name") == [(1, "extract")]
    with pytest.raises(schemas.SchemaMismatch, match="one column id"):
        schemas.conform_to_schema(config_df.withColumn("ID ", F.lit(2)), "id bigint")


def test_reloading_date_overwrites_accepted_and_quarantine_partitions(spark, tmp_path):
    def read_stored_rows():
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/t"),
            "area",
            "extract_date",
            "email_address",
            "verdict",
        )

    profiles_df = make_profiles_df(
        spark,
        make_profile("a@x", day=7),
        make_profile("b@x"),
        make_profile("b at x"),
        make_profile("c@x", mer_status=0),
    )
    accepted_rows = [
        ("accepted", feb(7), "a@x", "accepted"),
        ("accepted", feb(8), "b@x", "accepted"),
    ]
    for _ in range(2):
        load_extracts(profiles_df, f"{tmp_path}/t")
        assert read_stored_rows() == [
            *accepted_rows,
            ("quarantine", feb(8), "b at x", "bad_address"),
        ]
    load_extracts(make_profiles_df(spark, make_profile("b@x")), f"{tmp_path}/t")
    assert read_stored_rows() == accepted_rows


@pytest.mark.parametrize(
    ("kind", "rows"), [(AppendOnlyTable, [(1,), (2,)]), (SnapshotTable, [(2,)])]
)
def test_version_commits_are_atomic_and_idempotent(spark, tmp_path, kind, rows):
    table = kind(spark, str(tmp_path), "id bigint")
    table.advance(0, lambda _: spark.range(1, 2))
    write_file_atomically(tmp_path / "version=1", pa.table({"id": [-1]}))
    assert (table.version, collect_sorted_rows(table.read())) == (0, [(1,)])
    table.advance(1, lambda _: spark.range(2, 3))
    table.advance(1, lambda _: spark.range(3, 4))
    assert (table.version, collect_sorted_rows(table.read())) == (1, rows)


def test_snapshot_expires_only_old_versions_written_by_same_instance(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").advance(
        0, lambda _: spark.range(1)
    )
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for version in (1, 2, 3):
        table.advance(version, lambda stored_df: stored_df)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "version=0",
        "version=2",
        "version=3",
    ]


def test_bucketed_snapshot_rewrites_only_affected_buckets(spark, tmp_path):
    table = BucketedSnapshotTable(spark, str(tmp_path), "id bigint", ["id"])
    table.merge(0, spark.range(3), DataFrame.unionByName)
    for version in (1, 2, 2):
        table.merge(version, spark.range(1), DataFrame.unionByName)
    table.merge(3, spark.range(0), DataFrame.unionByName)
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (0,), (1,), (2,)]
    assert [
        len(list(tmp_path.glob(f"version={version}/bucket=*"))) for version in range(4)
    ] == [2, 1, 1, 0]


def test_bucketed_snapshot_can_empty_buckets_and_persists_bucket_count(spark, tmp_path):
    BucketedSnapshotTable(
        spark, str(tmp_path), "id bigint", ["id"], buckets=1000
    ).merge(0, spark.range(3), DataFrame.union)
    reopened = BucketedSnapshotTable(
        spark, str(tmp_path), "id bigint", ["id"], buckets=2
    )
    reopened.merge(
        1, spark.range(2), lambda deletes_df, stored_df: stored_df.subtract(deletes_df)
    )
    assert (reopened.buckets, collect_sorted_rows(reopened.read())) == (1000, [(2,)])


def test_bucketed_snapshot_ignores_and_rewrites_uncommitted_version(spark, tmp_path):
    table = BucketedSnapshotTable(spark, str(tmp_path), "id bigint", ["id"])
    for version in (0, 1):
        table.merge(version, spark.range(2), DataFrame.unionByName)
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.merge(1, spark.range(1), DataFrame.unionByName)
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,)]


def test_restarted_merge_resumes_after_last_merged_date(spark, tmp_path, rulebook):
    profiles_df = make_profiles_df(
        spark,
        make_profile("stays", day=6, app_user=1),
        make_profile("stays", day=8, app_user=1, searches_30d=1),
        make_profile("untouched", day=6, app_user=1),
        make_profile("opts out", day=6, app_user=1),
        make_profile("opts out", day=8, app_user=1, mer_status=0),
    )
    first_day_df = profiles_df.filter(F.day("extract_date") == 6)
    assert CurrentMemberships(spark, str(tmp_path)).merge(first_day_df, rulebook) == [
        feb(6)
    ]
    restarted = CurrentMemberships(spark, str(tmp_path))
    assert restarted.merge(profiles_df, rulebook) == [feb(8)]
    assert restarted.merge(profiles_df, rulebook) == []
    assert collect_sorted_rows(
        restarted.read(),
        "email_address",
        "segment_type_id",
        "member_since",
        "confirmed_on",
    ) == [
        ("stays", 1, feb(6), feb(8)),
        ("stays", 2, feb(8), feb(8)),
        ("untouched", 1, feb(6), feb(6)),
    ]


def test_late_arriving_rows_do_not_overwrite_newer_profile(spark, tmp_path):
    table = LatestProfiles(spark, str(tmp_path))
    table.merge(
        make_profiles_df(
            spark,
            make_profile("new", day=7, traveler_id=1, updated_at=datetime(2018, 2, 1)),
        )
    )
    table.merge_rows(
        make_profiles_df(spark, make_profile("undated", day=5, traveler_id=1))
    )
    assert table.merge(
        make_profiles_df(
            spark, make_profile("old", traveler_id=1, updated_at=datetime(2017, 1, 1))
        )
    ) == [feb(8)]
    assert collect_sorted_rows(
        table.read(), "email_address", "first_seen", "last_seen"
    ) == [("new", feb(5), feb(8))]


def test_out_of_order_incremental_upserts_match_single_run(spark, tmp_path, odd_dir):
    profiles_df = Catalog(spark, odd_dir).profiles()
    available_dates = []
    for new_dates in ([feb(8)], [feb(2), feb(6)], [feb(1), feb(5)], []):
        available_dates += new_dates
        table = LatestProfiles(spark, str(tmp_path))
        assert (
            table.merge(profiles_df.filter(F.col("extract_date").isin(available_dates)))
            == new_dates
        )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        profile_snapshot_upsert(spark, odd_dir)
    )


def test_membership_merge_raises_on_late_extract_but_merges_newer_dates(
    spark, tmp_path, rulebook
):
    rows = [make_profile(day=day, app_user=1) for day in (6, 5, 8)]
    table = CurrentMemberships(spark, str(tmp_path))
    table.merge(make_profiles_df(spark, rows[0]), rulebook)
    with pytest.raises(LateExtractError, match="before 2018-02-05 arrived"):
        table.merge(make_profiles_df(spark, *rows), rulebook)
    assert collect_sorted_rows(table.read(), "member_since", "confirmed_on") == [
        (feb(6), feb(8))
    ]


def test_purge_rewrites_only_affected_partitions_and_logs_deleted_counts(
    spark, tmp_path, rulebook
):
    profiles_df = make_profiles_df(
        spark,
        make_profile(" Out@x", day=5, app_user=1, searches_30d=1),
        make_profile("out@x", day=6, app_user=1),
        make_profile("in@x", day=6, app_user=1),
        make_profile("in@x", day=7, app_user=1),
        make_profile("in@x", day=7, mer_status=0),
        make_profile("OUT@X", day=8, mer_status=0, tpid=2),
    )
    store = MembershipsByDay(spark, str(tmp_path))
    store.write(profiles_df, rulebook)
    mtimes_before = get_file_mtimes(Path(store.path, "extract_date=2018-02-07"))
    assert store.purge_opt_outs(profiles_df) == {feb(5): 2, feb(6): 1, feb(7): 0}
    assert store.purge_opt_outs(profiles_df) == {feb(6): 0, feb(7): 0}
    assert collect_sorted_rows(store.read(), "extract_date", "email_address") == [
        (feb(6), "in@x"),
        (feb(7), "in@x"),
    ]
    assert get_file_mtimes(Path(store.path, "extract_date=2018-02-07")) == mtimes_before
    deletions_df = store.purge_log.read().filter("deleted_rows > 0")
    assert collect_sorted_rows(deletions_df, "extract_date", "deleted_rows") == [
        (feb(5), 2),
        (feb(6), 1),
    ]


def test_rule_release_rewrites_only_changed_segments(spark, tmp_path):
    profiles_df = make_profiles_df(
        spark, make_profile("app", app_user=1), make_profile("web", app_user=0)
    )
    old_rulebook = make_rulebook(
        spark, *[make_rule(segment_id, "app_user = 1") for segment_id in (1, 2, 3, 4)]
    )
    new_rulebook = make_rulebook(
        spark,
        make_rule(1, "[app_user] = 1"),
        make_rule(2, "app_user = 0"),
        make_rule(3, "1 = 0"),
        make_rule(5, "app_user = 1"),
    )
    store = MembershipsBySegment(spark, str(tmp_path))
    store.write(profiles_df, old_rulebook)
    mtimes_before = get_file_mtimes(
        Path(store.path, "tpid=1/eapid=0/segment_type_id=1")
    )
    assert store.refresh(profiles_df, old_rulebook, new_rulebook) == {
        (1, 0, segment_id) for segment_id in (2, 3, 4, 5)
    }
    stored_rows = collect_sorted_rows(
        store.read(), "segment_type_id", "email_address", "refreshed"
    )
    assert stored_rows == [(1, "app", False), (2, "web", True), (5, "app", True)]
    assert (
        get_file_mtimes(Path(store.path, "tpid=1/eapid=0/segment_type_id=1"))
        == mtimes_before
    )


def test_daily_run_adds_its_date_to_change_feed(spark, tmp_path, rulebook):
    rows = [
        make_profile(day=6, app_user=1),
        make_profile(day=7, app_user=1, mer_status=0),
        make_profile(day=8, app_user=1),
    ]
    publish_changes(make_profiles_df(spark, *rows[:2]), rulebook, f"{tmp_path}/feed")
    feed_df = publish_changes(
        make_profiles_df(spark, *rows[1:]), rulebook, f"{tmp_path}/feed"
    )
    changes = collect_sorted_rows(feed_df, "extract_date", "change", "cause")
    assert changes == [(feb(7), "left", "inactive"), (feb(8), "entered", "inactive")]


def test_cumulative_reach_includes_sketches_from_previous_runs(
    spark, tmp_path, rulebook
):
    for day, addresses in ((7, ["", "a", None]), (8, ["a", "b", "b"])):
        profiles_df = make_profiles_df(
            spark, *[make_profile(address, day, app_user=1) for address in addresses]
        )
        sketches_df = store_daily_sketches(
            profiles_df, rulebook, f"{tmp_path}/sketches"
        )
    assert collect_sorted_rows(
        reach(sketches_df), "extract_date", "daily_reach", "reach_to_date"
    ) == [(feb(7), 2, 2), (feb(8), 2, 3)]


def test_log_append_preserves_existing_rows_deduplicates_ids_and_uses_configured_jdbc_url(
    spark, odd_dir
):
    database = Database.embedded(spark)
    existing_df = make_df(
        spark, "process_details_log", [{"log_id": -1, "status": "written before"}]
    )
    DatabaseLog(database, "detail", schemas.LOG).append(existing_df)
    with runtime.overridden(
        spark, {"spark.cohortmill.jdbc.url": database.options["url"]}
    ):
        log_database_append(spark, odd_dir)
        stored_df = (
            log_database_append(spark, odd_dir)
            .filter("log_table = 'detail'")
            .drop("log_table")
        )
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        existing_df.unionByName(Catalog(spark, odd_dir).table("process_details_log"))
    )


def test_send_file_export_preserves_special_characters_and_overwrites_only_given_dates(
    spark, tmp_path
):
    edge_case_mailboxes = ['a,"b"@x', "\tÉ\\@x\n", "c\r\nd\r@x", "#e@x"]
    send_files = SendFiles(spark, str(tmp_path))

    def export(days, tenants):
        rows = [
            (day, tpid, 0, mailbox, 1, 1, "1#2")
            for day in days
            for tpid in tenants
            for mailbox in edge_case_mailboxes
        ]
        send_files.export(runtime.create_local_df(spark, rows, SEND_SCHEMA), days)

    export([feb(7), feb(8)], tenants=[1])
    export([feb(8)], tenants=[2, 3])
    partitions = [(feb(7), 1), (feb(8), 2), (feb(8), 3)]
    stored_rows = collect_sorted_rows(
        send_files.read([feb(7), feb(8)]), "launch_date", "tpid", "mailbox"
    )
    assert stored_rows == [
        (*partition, mailbox)
        for partition in partitions
        for mailbox in sorted(edge_case_mailboxes)
    ]
    assert collect_sorted_rows(send_files.manifest(feb(8))) == [
        (feb(8), 2, 0, 4),
        (feb(8), 3, 0, 4),
    ]


def test_scratch_paths_and_checkpoints_use_shared_directory(spark, shared_dir):
    assert runtime.new_scratch_path(spark, "trial").startswith(f"{shared_dir}/trial-")
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    materialized_df = runtime.materialize(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3
