"""Assign segments to incoming profiles, hot-reloading the rules without a restart."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortmill.operators.assignments import build_segment_lookup
from cohortmill.operators.rulebook import SEGMENT_SCHEMA, Rule, Rulebook
from cohortmill.sources import schemas
from cohortmill.sources.versioned import AppendOnlyTable
from cohortmill.streaming.base import StreamJob
from cohortmill.streaming.profiles import LOOKUP_SCHEMA

logger = logging.getLogger(__name__)

RULE_SET_SCHEMA = f"""
    rule_set string, first_batch bigint, rule_id bigint, {SEGMENT_SCHEMA}, predicate string,
    segment_criteria string, reason string
"""


class ReloadingLookupStream(StreamJob):
    """Append lookup rows, reloading and validating the rule table before every batch.

    Each row is tagged with the `rule_set` that produced it. Whenever the rules change, `rule_sets` records
    the accepted rules with their `predicate` and the rejected ones with their `reason`. An invalid edit
    affects only that rule. If the table cannot be read, the job falls back to the last accepted rules.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        read_rules: Callable[[], DataFrame],
        schema: str = schemas.PROFILE,
    ):
        super().__init__(spark, root)
        self._read_rules = read_rules
        self._schema = schema
        self.lookup = AppendOnlyTable(
            spark, f"{root}/lookup", f"{LOOKUP_SCHEMA}, rule_set string"
        )
        self.rule_sets = AppendOnlyTable(spark, f"{root}/rule_sets", RULE_SET_SCHEMA)

    def writer(self, profiles: DataFrame) -> DataStreamWriter:
        return profiles.writeStream.foreachBatch(self._assign)

    def read(self) -> DataFrame:
        return self.lookup.read()

    def _assign(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.lookup.version:
            rule_set_id, rulebook = self._rules_in_force(batch_id)
            self.lookup.add(
                batch_id,
                build_segment_lookup(batch, rulebook).withColumn(
                    "rule_set", F.lit(rule_set_id)
                ),
            )

    def _rules_in_force(self, batch_id: int) -> tuple[str, Rulebook]:
        version = self.rule_sets.version
        last_rules = (
            self.rule_sets.read_version(version).collect() if version >= 0 else []
        )
        try:
            rulebook = Rulebook.load(self._read_rules(), self._schema)
        except (PySparkException, Py4JJavaError, schemas.SchemaMismatch) as error:
            if not last_rules:
                raise
            logger.warning(
                "the rule table cannot be read, so the last rules stay in force: %s",
                error,
            )
            accepted_rules = [
                Rule(*[row[field] for field in Rule._fields])
                for row in last_rules
                if row.reason is None
            ]
            return last_rules[0].rule_set, Rulebook(
                self.spark, accepted_rules, self._schema
            )

        rule_set_id = hashlib.sha256(
            repr((rulebook.rules, sorted(rulebook.rejected))).encode()
        ).hexdigest()[:12]
        if not last_rules or last_rules[0].rule_set != rule_set_id:
            rules = rulebook.rule_table().unionByName(
                rulebook.rejected_table(), allowMissingColumns=True
            )
            rule_set = rules.withColumns(
                {"rule_set": F.lit(rule_set_id), "first_batch": F.lit(batch_id)}
            ).coalesce(1)
            self.rule_sets.advance(version + 1, lambda _: rule_set)
        return rule_set_id, rulebook
