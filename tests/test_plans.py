"""Tests for plans against their reference SQL on edge-case data, plus full-size and empty data where relevant."""

import importlib
import importlib.util

import pytest

from tests.support import assert_matches_sql, to_records
from tillsight.plans.catalog import PLANS


def get_reference_sql(plan_name: str) -> str | None:
    module_name = f"{PLANS[plan_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), plan_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


PLANS_WITH_SQL = [name for name in PLANS if get_reference_sql(name)]

# Plans with a threshold, ranking or data quality issue that only the full `delivered` dataset exercises.
SIZE_SENSITIVE_PLANS = [
    "merge_restatements",
    "cleaning_effects",
    "brand_map",
    "describe_measures",
    "write_marts",
    "top_brands",
    "top_brand_rows",
    "anova_by_year",
    "brand_year_shifts",
    "onehot_infrequent",
    "dummies",
    "design_matrix",
    "residual_intervals",
    "model_leaderboard",
    "validate_requests",
    "comparable_median",
    "unseen_levels",
]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql_on_edge_case_data(awkward, name):
    assert_matches_sql(
        awkward.start(PLANS_WITH_SQL).table(name),
        get_reference_sql(name),
        awkward.folder,
    )
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in awkward.physical_plan(name)


@pytest.mark.parametrize("name", SIZE_SENSITIVE_PLANS)
def test_plan_matches_reference_sql_on_full_dataset(delivered, name):
    assert_matches_sql(
        delivered.start(SIZE_SENSITIVE_PLANS).table(name),
        get_reference_sql(name),
        delivered.folder,
    )


def test_first_study_reports_only_polynomial_degree_on_empty_input(empty):
    reported_stats = [
        (row["subject"], row["statistic"])
        for row in to_records(empty.table("first_study"))
        if row["value"]
    ]
    assert reported_stats == [("polynomial", "degree")]
