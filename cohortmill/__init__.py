"""Rule-driven audience segmentation on Apache Spark."""

from cohortmill.jobs.verification import verify_lookups
from cohortmill.operators.rulebook import Rulebook, one_row_per_segment
from cohortmill.runtime import build_session
from cohortmill.sources.audit_log import AuditTrail
from cohortmill.sources.catalog import Catalog
from cohortmill.sources.database import Database

__all__ = [
    "AuditTrail",
    "Catalog",
    "Database",
    "Rulebook",
    "build_session",
    "one_row_per_segment",
    "verify_lookups",
]
