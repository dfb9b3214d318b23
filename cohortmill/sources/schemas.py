"""Schema definitions and source schema validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Columns common to both extract types, and therefore available to rules.
PROFILE = """
    email_address string, traveler_id bigint, tpid bigint, eapid bigint, locale string,
    test_keys string, mer_status int, e_member_tier_id int, signup_date date, home_airport string,
    last_search_lob string, last_search_destination string, last_search_date date,
    last_booking_date date, searches_30d int, bookings_12m int, emails_opened_90d int,
    spend_12m decimal(12,2), app_user int, value_band string, interests string,
    updated_at timestamp_ntz
"""
DELIVERY_COLUMNS = "extract_date date, extract_path string"
LOYALTY_COLUMNS = "point_balance_available int"

LOG_FIELDS = """
    source_name string, source_id bigint, is_complete int, status string, start_date timestamp_ntz,
    end_date timestamp_ntz, error_message string, row_counts bigint, file_path string
"""
LOG = f"log_id bigint, {LOG_FIELDS}"
AUDIT = f"locale string, step int, {LOG_FIELDS}"

LOOKUP = """
    tpid string, eapid string, locale string, email_address string, test_keys string,
    segment_type_id string, segment_type_id_concat string
"""

TABLES = {
    "segment_definition": """
        id bigint, tpid bigint, eapid bigint, segment_type_id bigint, segment_criteria string,
        segment_deleted_flag int""",
    "segment_rule_history": """
        edit_id bigint, rule_id bigint, tpid bigint, eapid bigint, segment_type_id bigint,
        segment_criteria string, segment_deleted_flag int, effective_at timestamp_ntz""",
    "campaign_definition": """
        id bigint, tpid bigint, eapid bigint, locale string, program_type string, launch_date date,
        template_id bigint, status string""",
    "template_definition": """
        id bigint, template_id bigint, segment_module_map_id bigint, placement_type string,
        channel string, template_deleted_flag int""",
    "segment_module": """
        id bigint, segment_module_map_id bigint, module_type_id bigint, segment_type_id bigint,
        seg_mod_deleted_flag int""",
    "module_definition": """
        id bigint, locale string, module_type_id bigint, tpid bigint, eapid bigint,
        placement_type string, channel string""",
    "etl_config": "id bigint, job_name string, schedule_times string, locale string, is_final int",
    "process_config": "id bigint, locale string, brand string",
    "central_log": LOG,
    "process_details_log": LOG,
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


def resolve_header(column: str, headers: Sequence[str]) -> str:
    """Return the single header that matches `column`, ignoring surrounding whitespace, case and underscores."""
    found = [
        header
        for header in headers
        if header.strip().lower().replace("_", "") == column.lower().replace("_", "")
    ]
    if len(found) != 1:
        raise SchemaMismatch(f"expected one column {column} among {list(headers)}")
    return found[0]


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, rename and cast columns to match `schema`.

    Manually maintained database tables have headers such as `ID ` or `ScheduleTimes `; these map to `id`
    and `schedule_times`. Columns that are not in the schema are dropped.
    """
    headers = df.columns
    select_exprs = [
        f"CAST({quoted(resolve_header(field.name, headers))} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(schema)
    ]
    return df.selectExpr(*select_exprs)


def require_columns(
    actual_schema: StructType, expected_schema: str, allow_missing: bool = False
) -> None:
    """Raise `SchemaMismatch` if an expected column has the wrong type or, unless `allow_missing`, is missing."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in StructType.fromDDL(expected_schema):
        actual_type = actual_types.get(field.name.lower())
        expected_type = field.dataType.simpleString()
        if actual_type is None and not allow_missing:
            errors.append(f"{field.name} is missing")
        elif actual_type not in (None, expected_type):
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaMismatch("; ".join(errors))
