"""End-to-end tests for the nightly jobs: output, logging, failure handling and restarts."""

from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortmill import (
    Catalog,
    Database,
)
from cohortmill.cli import main
from cohortmill.operators.campaigns import STATEMENT_PROGRAM
from cohortmill.plans.rules import rule_validation
from cohortmill.runtime import create_local_df, overridden
from tests.building import feb, make_df, make_profile, make_rule, write_tables
from tests.comparing import collect_sorted_rows

RUN_TIMESTAMP = datetime(2018, 2, 8, 20, tzinfo=timezone.utc)
US_FOLDER = "segmentLookUp/US/en_us/prod/2018-02-09"
DE_FOLDER = "segmentLookUp/DE/de_de/prod/2018-02-09"
US_LOYALTY_FOLDER = "segmentLookUpLoyalty/US/en_us/prod/2018-02-09"
STEP_COLUMNS = (
    "step",
    "source_id",
    "is_complete",
    "status",
    "error_message",
    "row_counts",
    "file_path",
)

# en_us and de_de can run. es_us has no active profile, fr_fr has no extract, and fi_fi has no process ID.
LOCALES = ["en_us", "de_de", "es_us", "fr_fr", "fi_fi"]
SLOT = {"placement_type": "hero", "channel": "email"}
MARKET = {"tpid": 1, "eapid": 0, "locale": "en_US"}
TABLES = {
    "etl_config": [
        {"job_name": "extract", "locale": locale, "is_final": 1} for locale in LOCALES
    ],
    "process_config": [
        {"locale": locale_key, "brand": "Brand Main"}
        for locale_key in ("en_US", "de_DE", "es_US", "fr_FR")
    ],
    "central_log": [
        {
            "source_name": "ETL",
            "source_id": job_id,
            "is_complete": 1,
            "file_path": "extracts/{}/{}/{}",
        }
        for job_id in range(1, 6)
    ],
    "traveler_profiles": [
        make_profile("foreign@example.test", tpid=2, searches_30d=1),
        make_profile(
            "ann@example.test", test_keys="4#0", searches_30d=1, e_member_tier_id=2
        ),
        make_profile("idle@example.test"),
        make_profile("gone@example.test", mer_status=0, searches_30d=1),
        make_profile("ann@example.test", day=7, e_member_tier_id=2),
        make_profile(
            "uwe@example.test",
            tpid=2,
            value_band="n/a",
            extract_path="extracts/DE/de_de/2018/02/08",
        ),
        make_profile(
            "eva@example.test",
            mer_status=2,
            extract_path="extracts/US/es_us/2018/02/08",
        ),
    ],
    "loyalty_profiles": [
        make_profile(
            "vip@example.test", tpid=9, mer_status=0, searches_30d=1, e_member_tier_id=2
        )
    ],
    "segment_definition": [
        make_rule(12, "[searches_30d] > 0"),
        make_rule(3, "[member_tier_id] = 2"),
        make_rule(7, "[miles] > 0"),
        make_rule(5, "1 = 1", tpid=2),
    ],
    "segment_definition_dev": [make_rule(99, "[member_tier_id] = 2")],
    "campaign_definition": [
        MARKET
        | {
            "program_type": STATEMENT_PROGRAM,
            "template_id": 1,
            "launch_date": feb(day),
            "status": status,
        }
        for day, status in ((8, "active published"), (20, "draft"))
    ],
    "template_definition": [
        SLOT
        | {"template_id": 1, "segment_module_map_id": 1, "template_deleted_flag": 0}
    ],
    "segment_module": [
        {
            "segment_module_map_id": 1,
            "module_type_id": 1,
            "segment_type_id": 3,
            "seg_mod_deleted_flag": 0,
        }
    ],
    "module_definition": [SLOT | MARKET | {"module_type_id": 1}],
}
EXPECTED_US_LOOKUP = [
    ("1", "0", "en_us", "ann@example.test", "4#0", "12", "3#12"),
    ("1", "0", "en_us", "ann@example.test", "4#0", "3", "3#12"),
    ("1", "0", "en_us", "foreign@example.test", None, "12", "12"),
]


def get_outcomes_by_locale(runs) -> dict[str, tuple]:
    return {run.locale: (run.action, run.rows_written) for run in runs}


def inject_german_write_failure(monkeypatch) -> None:
    """Simulate a de_de write failure by raising an error from a column that only the write step reads."""
    original_extracts = Catalog.extracts
    failing_col = F.when(
        F.col("extract_path").contains("de_de"), F.raise_error("unreadable")
    ).otherwise(F.col("test_keys"))
    monkeypatch.setattr(
        Catalog,
        "extracts",
        lambda *args: original_extracts(*args).withColumn("test_keys", failing_col),
    )


def test_each_environment_uses_its_own_database_and_plans_can_read_both(
    spark, tmp_path
):
    # Disable predicate pushdown because the embedded database cannot compare values of its default text type.
    spark_conf = {"spark.cohortmill.jdbc.pushDownPredicate": "false"}
    for environment, rules_table in (
        ("prod", "segment_definition"),
        ("dev", "segment_definition_dev"),
    ):
        database = Database.embedded(spark)
        spark_conf[f"spark.cohortmill.jdbc.{environment}.url"] = database.options["url"]
        for table_name in ("etl_config", "process_config", "central_log", rules_table):
            database.append(make_df(spark, table_name, TABLES[table_name]), table_name)
    tables_dir = write_tables(
        tmp_path / "tables", traveler_profiles=TABLES["traveler_profiles"]
    )
    base_args = [
        "segments",
        "--tables",
        tables_dir,
        "--output",
        f"{tmp_path}/out",
        "--database",
        "--log-tables",
        "steps",
        "runs",
    ]
    with overridden(spark, spark_conf):
        for environment in ("prod", "dev"):
            run_args = [
                "--environment",
                environment,
                "--instant",
                RUN_TIMESTAMP.isoformat(),
                "--locale",
                "en_us",
            ]
            assert main([*base_args, *run_args]) == 0
        databases = Database.by_environment(spark)

    logged_paths = {
        environment: collect_sorted_rows(database.read("runs"), "file_path")
        for environment, database in databases.items()
    }
    assert logged_paths == {
        "prod": [(US_FOLDER,)],
        "dev": [(US_FOLDER.replace("prod", "dev"),)],
    }
    validation_df = rule_validation(
        spark, Catalog(spark, tables_dir, database=databases)
    )
    assert collect_sorted_rows(
        validation_df.groupBy("environment", "verdict").count()
    ) == [
        ("dev", "usable", 1),
        ("prod", "invalid", 1),
        ("prod", "usable", 3),
    ]
    with pytest.raises(
        ValueError, match="no database is configured for the environment test"
    ):
        Catalog(spark, tables_dir, "test", databases).table("etl_config")
