"""Test that streaming jobs reach the same final state regardless of batching, row order and restarts."""

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortmill import Catalog
from cohortmill.plans import streams
from cohortmill.sources.versioned import VersionedTable
from cohortmill.streaming.rule_reload import ReloadingLookupStream
from tests.building import (
    make_arrow_table,
    write_file_atomically,
    make_df,
    make_profile,
    make_rule,
)
from tests.comparing import (
    assert_df_equal,
    query_expected_table,
    query_expected_rows,
    collect_sorted_rows,
)
from tests.crosscheck import TABLES, read_sql_file, get_reference_sql

STREAMED_TABLES_BY_PLAN = {
    streams.stream_segment_lookup: ["traveler_profiles"],
    streams.stream_current_segments: ["traveler_profiles"],
    streams.stream_segment_daily_activity: ["traveler_profiles"],
    streams.stream_newest_load: ["central_log"],
    streams.stream_unfinished_runs: ["process_details_log", "central_log"],
    streams.stream_loyalty_triggers: ["campaign_definition"],
}
NUM_MICRO_BATCHES = 3


def run_in_micro_batches(spark, plan, streamed_tables, source_dir: str, work_dir: Path):
    """Split the streamed tables randomly into three micro-batches and yield the plan's result after each.

    Before the last micro-batch, delete the previous batch's checkpoint commit to simulate a crash
    just after its output was written. This forces Spark to replay that batch.
    """
    tables = {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in TABLES}
    for name in tables.keys() - streamed_tables:
        write_file_atomically(work_dir / f"{name}.parquet", tables[name])
    for batch_id in range(NUM_MICRO_BATCHES):
        for name in streamed_tables:
            row_indices = random.Random(name).sample(
                range(len(tables[name])), len(tables[name])
            )
            write_file_atomically(
                work_dir / f"{name}.parquet",
                tables[name].take(row_indices[batch_id::NUM_MICRO_BATCHES]),
            )
        if batch_id == NUM_MICRO_BATCHES - 1:
            for commit_file in (f"{batch_id - 1}", f".{batch_id - 1}.crc"):
                (work_dir / "job/checkpoint/commits" / commit_file).unlink()
        yield plan(spark, str(work_dir), str(work_dir / "job"))


@pytest.mark.parametrize("plan", STREAMED_TABLES_BY_PLAN)
def test_final_state_matches_batch_result(
    spark, odd_dir, odd_crosscheck, tmp_path, plan
):
    *_, result_df = run_in_micro_batches(
        spark, plan, STREAMED_TABLES_BY_PLAN[plan], odd_dir, tmp_path
    )
    assert_df_equal(
        result_df, query_expected_table(odd_crosscheck, get_reference_sql(plan))
    )


def test_trigger_is_emitted_once_on_a_membership_date_and_never_retracted(
    spark, odd_dir, odd_crosscheck, tmp_path
):
    emitted = set()
    for result_df in run_in_micro_batches(
        spark,
        streams.stream_segment_first_entries,
        ["traveler_profiles"],
        odd_dir,
        tmp_path,
    ):
        triggers = collect_sorted_rows(result_df)
        assert emitted < set(triggers)
        emitted = set(triggers)
    memberships = set(
        query_expected_rows(
            odd_crosscheck, read_sql_file(streams, "days_of_membership")
        )
    )
    assert emitted <= memberships
    assert [trigger[:4] for trigger in triggers] == sorted(
        {membership[:4] for membership in memberships}
    )


def count_state_buckets(job_dir: Path, version: int) -> dict[str, int]:
    """Return the number of buckets written to each of the job's state tables at the given version."""
    return Counter(
        bucket_path.parts[-3]
        for bucket_path in job_dir.glob(f"*/version={version}/bucket=*")
    )


@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_current_segments,
        streams.stream_segment_daily_activity,
        streams.stream_segment_first_entries,
        streams.stream_unfinished_runs,
    ],
)
def test_small_batch_reads_and_rewrites_single_state_bucket(
    spark, tmp_path, monkeypatch, plan
):
    def write_input_files(row_ids: range) -> None:
        timestamps = {
            n: datetime(2017, 1, 1, 12, n // 300) + timedelta(days=n % 300)
            for n in row_ids
        }
        log_fields = {
            "source_name": "Segments",
            "source_id": 1,
            "is_complete": 1,
            "status": "parameters are correct",
        }
        for name, rows in {
            "traveler_profiles": [
                make_profile(f"user{n}", traveler_id=n, updated_at=ts)
                for n, ts in timestamps.items()
            ],
            "process_details_log": [
                log_fields | {"start_date": ts} for ts in timestamps.values()
            ],
            "central_log": [
                log_fields | {"end_date": ts + timedelta(hours=3)}
                for ts in timestamps.values()
            ],
        }.items():
            write_file_atomically(
                tmp_path / f"{name}.parquet", make_arrow_table(name, rows)
            )

    job_dir = tmp_path / "job"
    original_read = VersionedTable._read
    read_calls = []
    write_file_atomically(
        tmp_path / "segment_definition.parquet",
        make_arrow_table("segment_definition", [make_rule(1, "1 = 1")]),
    )
    write_input_files(range(3000))
    plan(spark, str(tmp_path), str(job_dir))
    assert min(count_state_buckets(job_dir, 0).values()) >= 8

    write_input_files(range(3000, 3001))
    monkeypatch.setattr(
        VersionedTable,
        "_read",
        lambda table, dirs: read_calls.append(dirs) or original_read(table, dirs),
    )
    plan(spark, str(tmp_path), str(job_dir))
    *batch_read_calls, _ = read_calls
    assert {len(dirs) for dirs in batch_read_calls} == {1}
    assert count_state_buckets(job_dir, 1) == dict.fromkeys(
        count_state_buckets(job_dir, 0), 1
    )


def test_running_query_reloads_rules_rejects_invalid_ones_and_tolerates_missing_rule_table(
    spark, tmp_path
):
    catalog = Catalog(spark, str(tmp_path))
    rule_versions = [
        [make_rule(1, "1 = 1")],
        [make_rule(2, "1 = 1"), make_rule(3, "[miles] > 0")],
        None,
    ]
    rule_history = []

    def read_rules():
        return (
            make_df(spark, "segment_definition", rule_history[-1])
            if rule_history[-1]
            else catalog.table("segment_definition")
        )

    input_dir = tmp_path / "traveler_profiles.parquet"
    input_dir.mkdir()
    job = ReloadingLookupStream(spark, f"{tmp_path}/job", read_rules)
    query = job.start(catalog.stream("traveler_profiles"))
    try:
        for batch_id, rules in enumerate(rule_versions):
            rule_history.append(rules)
            write_file_atomically(
                input_dir,
                make_arrow_table(
                    "traveler_profiles", [make_profile(f"arrival {batch_id}")]
                ),
            )
            query.processAllAvailable()
    finally:
        query.stop()

    first, second, third = collect_sorted_rows(
        job.read(), "email_address", "segment_type_id", "rule_set"
    )
    assert [first[:2], second[:2], third[:2]] == [
        ("arrival 0", 1),
        ("arrival 1", 2),
        ("arrival 2", 2),
    ]
    assert first[2] != second[2] == third[2]
    rule_sets_df = job.rule_sets.read().selectExpr(
        "first_batch", "segment_type_id", "reason IS NULL AS adopted"
    )
    assert collect_sorted_rows(rule_sets_df) == [
        (0, 1, True),
        (1, 2, True),
        (1, 3, False),
    ]
