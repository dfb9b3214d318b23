"""Test that exact plans match their reference SQL and that all plans handle empty input."""

import re

import pytest

from cohortmill.plans.index import PLANS
from tests.comparing import assert_df_equal, query_expected_table
from tests.crosscheck import get_reference_sql

EXACT_PLANS = [name for name, plan in PLANS.items() if get_reference_sql(plan)]

# Physical plan markers for cross joins, single-partition execution and row-at-a-time Python UDFs.
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
)
SINGLE_PARTITION_UDF_PATTERN = r"In(Pandas|Arrow) .*\n.*Coalesce 1\b"


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_matches_reference_sql_and_uses_scalable_operators(
    spark, data_dir, crosscheck, stored_plans, capsys, name
):
    result_df = PLANS[name](spark, data_dir)
    assert_df_equal(
        result_df, query_expected_table(crosscheck, get_reference_sql(PLANS[name]))
    )
    result_df.explain()
    physical_plans = "\n".join([*stored_plans, capsys.readouterr().out])
    assert [
        operator for operator in NON_SCALABLE_OPERATORS if operator in physical_plans
    ] == []
    assert not re.search(SINGLE_PARTITION_UDF_PATTERN, physical_plans)


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_matches_reference_sql_on_edge_cases(spark, odd_dir, odd_crosscheck, name):
    assert_df_equal(
        PLANS[name](spark, odd_dir),
        query_expected_table(odd_crosscheck, get_reference_sql(PLANS[name])),
    )


@pytest.mark.parametrize("name", PLANS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []
