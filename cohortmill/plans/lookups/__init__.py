"""Plans that run the nightly lookup jobs and return the persisted output."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from cohortmill.jobs.verification import verify_lookups
from cohortmill.plans.inputs import DEFAULT_INSTANT, DEFAULT_LOCALE
from cohortmill.runtime import new_scratch_path, create_local_df
from cohortmill.sources import schemas
from cohortmill.sources.audit_log import LOYALTY_SOURCE, MAIN_SOURCE
from cohortmill.sources.catalog import Catalog, Tables
