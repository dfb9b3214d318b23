"""Random synthetic test tables with nulls, ties, duplicates, skewed keys and malformed strings.

Values are drawn from very small pools so that rows produce every kind of collision and tie a query must resolve.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from cohortmill.operators.campaigns import STATEMENT_PROGRAM
from tests.building import feb, make_rule

EXTRACT_DATES = [feb(1), feb(2), feb(5), feb(6), feb(8)]
TENANTS = [(1, 0)] * 5 + [
    (1, 7),
    (1, 7),
    (2, 0),
    (2, 0),
    (-3, 2**40),
    (9, 9),
    (1, None),
    (None, 0),
]
LOCALES = ["en_us", "en_us", "es_us", "de_de", "fi_fi"]
EMAIL_ADDRESSES = [
    *["guest@example.test"] * 12,
    *[f"user{i}@example.test" for i in range(24)],
    *[
        "USER1@example.test",
        " user2@example.test ",
        "\tuser3@example.test",
        "É@example.test",
        "é@example.test",
    ],
    *[
        "",
        " ",
        "no-at-sign",
        "two@@example.test",
        "@example.test",
        "line@example.test\n",
    ],
]
CRITERIA = [
    "[member_tier_id] >= 2",
    "e_member_tier_id = 1 OR member_tier_id IS NULL",
    "[Searches_30D] > 3 AND [app_user] = 1",
    "NOT ([app_user] = 1)",
    "[value_band] >= 2",
    "[spend_12m] BETWEEN 0 AND 100.50",
    "[interests] LIKE '%select stays%'\r\n\tOR [locale] = 'en_US'",
    "[last_search_destination] = 'Bay [North]'",
    "[home_airport] NOT IN ('XA1', NULL)",
    "[tpid] = 2",
    "1 = 1",
    "1 = 0",
    "[point_balance_available] >= 100",
    "point_balance_available IS NULL",
]
INVALID_CRITERIA = [
    "",
    " ",
    "[app_user] =",
    "[miles] > 0",
    "[spend_12m] + 1",
    "max(spend_12m) > 1",
    "1 = (SELECT 1)",
]
STATUSES = [
    "parameters are correct",
    "traveler data imported",
    "process completed",
    "failed",
    "running",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(num_rows: int, **value_pools: list) -> list[dict]:
        """Sample rows from per-column value pools, injecting random nulls and duplicating every tenth row."""
        rows = []
        for _ in range(num_rows):
            row = {
                column: None if rng.random() < 0.06 else rng.choice(pool)
                for column, pool in value_pools.items()
            }
            row["tpid"], row["eapid"] = rng.choice(TENANTS)
            rows.append(row)
        return rows + [dict(row) for row in rows[::10]]

    # Timestamps around the end and start of daylight saving time in the Pacific time zone.
    timestamps = [
        start + timedelta(hours=hours, microseconds=micros)
        for start in (datetime(2017, 11, 5), datetime(2017, 3, 12))
        for hours in (0, 1, 2, 2.5, 4, 5, 9, 19)
        for micros in (0, 1)
    ]
    profile_pools = {
        "email_address": EMAIL_ADDRESSES,
        "traveler_id": [-5, *range(60)],
        "locale": ["en_US", "de_DE"],
        "test_keys": ["", "#", "0", "5#", "0#5#5#0", "##12##3#", "7#07# 7#x"],
        "mer_status": [1, 1, 1, 1, 0, 2],
        "e_member_tier_id": [0, 1, 2, 3],
        "home_airport": ["XA1", "XB2"],
        "last_search_destination": ["Bay North", "Ébène", "Zed", "abbey"],
        "last_booking_date": [feb(1) - timedelta(days=30)] * 9 + [feb(1)],
        "searches_30d": [-1, 0, 2, 4, 9],
        "bookings_12m": [0, 1, 2**31 - 1],
        "emails_opened_90d": [0, 1, 5],
        "spend_12m": [
            Decimal(amount)
            for amount in ("-20.10", "0", "100.50", "100.51", "9999999999.99")
        ],
        "app_user": [0, 1],
        "value_band": ["1", "2", "10", "n/a", ""],
        "interests": ["", "ski,select stays"],
        "updated_at": timestamps[::3],
        "point_balance_available": [0, 100, 5000],
    }
    profiles = generate_rows(400, **profile_pools)
    for row in profiles:
        locale, row["extract_date"] = rng.choice(LOCALES[:4]), rng.choice(EXTRACT_DATES)
        row["extract_path"] = (
            f"in/{locale[3:].upper()}/{locale}/{row['extract_date']:%Y/%m/%d}"
        )
        if rng.random() < 0.25:
            user_id = rng.randrange(100, 160)
            row |= {
                "traveler_id": user_id + rng.randrange(2),
                "email_address": f"user{user_id}@example.test",
            }
    profiles += [dict(row) for row in profiles[::10]]

    deleted_flags = [0] * 7 + [1]
    segment_ids = [0, -4, 3, 7, 12, 40, 2**35]
    rules = generate_rows(
        70,
        segment_type_id=segment_ids,
        segment_criteria=CRITERIA * 3 + INVALID_CRITERIA,
        segment_deleted_flag=deleted_flags,
    )
    # Add more segments than fit in a single bitmask word.
    rules += [
        make_rule(100 + traveler_id, f"traveler_id = {traveler_id}")
        for traveler_id in range(-6, 64)
    ]
    dev_rules = generate_rows(
        12,
        segment_type_id=[3, 55, 56],
        segment_criteria=CRITERIA,
        segment_deleted_flag=deleted_flags,
    )

    campaign_locales = ["en_US", "en_US", "de_DE"]
    placement_types = ["hero", "footer"]
    module_type_ids = [1, 2, 3]
    log_pools = {
        "source_id": [1, 1, 1, 2, 3, 4],
        "is_complete": [1, 1, 0],
        "status": STATUSES,
        "start_date": timestamps,
        "end_date": timestamps,
        "error_message": [" ", "", "ошибка " * 6000],
        "row_counts": [0, 10, 11, 25, 100, 2**40],
        "file_path": [
            "in/{}/{}/{}",
            "old/{}/{}",
            "in/{}/{}/{}/{}",
            " ",
            "segmentLookUp/DE/de_de/prod/2018-02-09",
        ],
    }
    valid_jobs = [
        {
            "id": 900 + i,
            "job_name": "",
            "schedule_times": "23:59",
            "locale": locale,
            "is_final": 1,
        }
        for i, locale in enumerate(["en_us", "es_us"])
    ]
    completed_loads = [
        {
            "source_name": "ETL",
            "source_id": job["id"],
            "is_complete": 1,
            "file_path": "in/{}/{}/{}",
            "end_date": end_date,
        }
        for job in valid_jobs
        for end_date in timestamps[1::5] * 2
    ]
    return {
        "traveler_profiles": profiles,
        "loyalty_profiles": generate_rows(
            60,
            **profile_pools
            | {"email_address": [*EMAIL_ADDRESSES, "member@example.test"]},
        ),
        "segment_definition": rules,
        "segment_definition_dev": dev_rules
        + [row for row in rules if rng.random() < 0.85],
        "campaign_definition": generate_rows(
            150,
            locale=campaign_locales,
            program_type=[
                STATEMENT_PROGRAM,
                STATEMENT_PROGRAM,
                STATEMENT_PROGRAM.lower(),
                "NEWSLETTER",
            ],
            launch_date=[feb(2), feb(3), feb(8), feb(8)],
            template_id=[1, 1, 2, 3, 4, 5],
            status=["test published", "active published", "active published ", "draft"],
        ),
        "template_definition": generate_rows(
            10,
            template_id=[1, 1, 2, 3, 4],
            segment_module_map_id=[1, 1, 2, 3, 4],
            placement_type=placement_types,
            channel=["email"],
            template_deleted_flag=deleted_flags,
        ),
        "segment_module": generate_rows(
            16,
            segment_module_map_id=[1, 2, 3],
            module_type_id=module_type_ids,
            segment_type_id=[*segment_ids, 159, 999],
            seg_mod_deleted_flag=deleted_flags,
        ),
        "module_definition": generate_rows(
            70,
            locale=campaign_locales,
            module_type_id=module_type_ids,
            placement_type=placement_types,
            channel=["email"],
        ),
        "etl_config": generate_rows(
            12,
            job_name=["extract", "", " ", "  "],
            schedule_times=["03:00", "09:00", "10:00"],
            locale=[*LOCALES, "de_de", "en_US", "en_us\n"],
            is_final=[1, 1, 0],
        )
        + valid_jobs,
        "process_config": [
            {"locale": locale, "brand": "Brand Main"} for locale in ("en_US", "es_US")
        ]
        + generate_rows(
            6, locale=["en_US", "de_DE", "de_de"], brand=["Brand Main", "Brand Main "]
        ),
        "central_log": generate_rows(
            300, source_name=["ETL", "ETL", "etl", "Segments"], **log_pools
        )
        + completed_loads,
        "process_details_log": generate_rows(
            200, source_name=["Segments", "Segments", "Segments_loyalty"], **log_pools
        ),
        "segment_rule_history": generate_rows(
            150,
            rule_id=range(30),
            segment_type_id=segment_ids,
            segment_criteria=CRITERIA * 3 + INVALID_CRITERIA,
            segment_deleted_flag=deleted_flags,
            effective_at=[
                datetime(2018, 2, day, 20, 0, 0, micros)
                for day in (1, 1, 2, 3, 6, 8)
                for micros in (0, 1)
            ],
        ),
    }
