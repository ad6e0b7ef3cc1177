"""Tests for the reports that jobs write for users and dashboards."""

import json
import math
from pathlib import Path

import pytest

from tests.data_sets import HEADERS
from tillsight.jobs.audit import audit_raw
from tillsight.plans import inputs
from tillsight.schema import EXTRACT_SCHEMA
from tillsight.sources.reports import read_report_df, write_report


def test_report_is_strict_json_and_round_trips_infinity(spark, tmp_path):
    write_report(spark, f"{tmp_path}/report.json", {"vif": [math.inf, None, 1.5]})
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "vif": ["Infinity", None, 1.5]
    }
    assert read_report_df(
        spark, f"{tmp_path}/report.json", "vif array<double>"
    ).first().vif == [math.inf, None, 1.5]


def test_audit_report_lists_schema_drift_only_for_years_that_differ_from_baseline(
    spark, awkward, tmp_path
):
    paths = [
        inputs.path(awkward.folder, name) for name in ("pos_extract", "sheet_headers")
    ]
    audit_raw(spark, *paths, f"{tmp_path}/audit.json")
    report = json.loads((tmp_path / "audit.json").read_text())
    drift_by_year = {entry.pop("source_year"): entry for entry in report["drift"]}
    assert report["baseline"] == {"source_year": 2018, "headers": HEADERS} and not {
        2018,
        2020,
    } & set(drift_by_year)
    assert drift_by_year[2022] == {
        "missing_headers": ["Product Description"],
        "extra_headers": ["Note", "Product"],
    }
    assert report["years"][0]["nulls"][0] == {
        "column_name": "geography",
        "null_count": 1,
        "null_pct": 100.0,
    }
    assert report["totals"]["rows_raw"] == sum(
        year["rows_raw"] for year in report["years"]
    )
