"""Tests for validating and scoring requests, scenarios and new weeks. The malformed request bodies are synthetic."""

import pandas as pd
import pytest

from tests import brute_force
from tests.data_sets import request_body, request_row
from tests.support import assert_same_rows, to_sorted_tuples
from tillsight.jobs.scoring import score_batch, validate_batch
from tillsight.jobs.training import DEFAULT_SETTINGS
from tillsight.ml.scoring import score_scenarios
from tillsight.plans.inputs_sql import FEED, REQUESTS
from tillsight.runtime import create_local_df
from tillsight.schema import (
    FEATURES,
    PRICE_FEATURES,
    REQUEST_SCHEMA,
    SHELF_DISTRIBUTION,
    SHELF_PRICE,
)

PLANS_UNDER_TEST = [
    "score_stream",
    "score_batch",
    "what_if_scenarios",
    "revalidate_new_weeks",
]

VALIDATION_CASES = [
    (request_body(), ""),
    (f" \n{request_body(note={'week': 99})}\t", ""),
    (
        request_body(
            year=2035,
            week=53.0,
            acv_distribution_no_merch=100,
            price_per_unit_no_merch=0,
        ),
        "",
    ),
    (
        request_body(
            price_per_unit_no_merch="3.49", week="26", brand=" ", geography="Nowhere"
        ),
        "",
    ),
    (request_body(week=0)[:-1] + ', "week": 5}', ""),
    (request_body()[:-1] + ', "week": null}', "week"),
    (request_body()[:-1] + ', "week": {"a": 1, "a": 2}}', "week"),
    (
        request_body()[:-1]
        + ', "brand": [{"a": 1, "a": 2}], "note": {"a": 1, "a": 2}}',
        "brand",
    ),
    ('{"week": {"a": 1, "a": 2}, ' + request_body(brand="{braced: [")[1:], ""),
    (
        request_body(week=99, price_per_unit_no_merch=-1, brand=""),
        f"{SHELF_PRICE},week,brand",
    ),
    (request_body(["brand"], Brand="MOSSHILL"), "brand"),
    (request_body(year=2017, week=26.5), "year,week"),
    (request_body(acv_distribution_no_merch=100.01), SHELF_DISTRIBUTION),
    (request_body(brand=7, geography=["North"]), "brand,geography"),
    *[
        (request_body(price_per_unit_no_merch=invalid_price), SHELF_PRICE)
        for invalid_price in (True, "NaN", "3,49", "3d", " 3", "", [3])
    ],
    (request_body().replace("2.5", "1e999"), SHELF_PRICE),
    ("{}", ",".join(FEATURES)),
    *[
        (body, "body")
        for body in (
            None,
            "",
            "null",
            "7",
            '"text"',
            f"[{request_body()}]",
            request_body()[:-1],
        )
    ],
    *[(request_body() + suffix, "body") for suffix in (" x", "{}", ",{}", "]")],
    (request_body().replace('"', "'"), "body"),
]


@pytest.fixture
def requests(spark):
    return create_local_df(
        spark,
        [request_row(i, body) for i, (body, _) in enumerate(VALIDATION_CASES)] * 2,
        REQUEST_SCHEMA,
    )


def test_validate_batch_reports_all_invalid_fields_and_writes_valid_and_rejected_requests(
    spark, requests, tmp_path
):
    validation_df = validate_batch(requests, str(tmp_path))
    assert_same_rows(
        validation_df,
        [(i, not errors, errors) for i, (_, errors) in enumerate(VALIDATION_CASES)],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected").select("body", "errors")
    assert_same_rows(
        rejected_df, [(body, errors) for body, errors in VALIDATION_CASES if errors]
    )
    valid_df = (
        spark.read.parquet(f"{tmp_path}/valid")
        .where("request_id = 3")
        .select(SHELF_PRICE, "week", "brand")
    )
    assert to_sorted_tuples(valid_df) == [(3.49, 26, " ")]


def test_score_batch_returns_clamped_predictions_from_exported_model(data):
    valid_pdf = data.sql(
        f"WITH {REQUESTS} SELECT request_id, {', '.join(FEATURES)} FROM requests WHERE errors = ''"
    )
    predictions = brute_force.ridge(brute_force.split(data.facts)[0]).predict(valid_pdf)
    clamp_message = (
        "model returned {:.1f}; clamped to 0 (unit sales cannot be negative)"
    )
    expected = [
        (
            request_id,
            round(max(prediction, 0.0), 2),
            "ridge",
            "ok" if prediction >= 0 else clamp_message.format(prediction),
        )
        for request_id, prediction in zip(
            valid_pdf.request_id, predictions, strict=True
        )
    ]
    assert_same_rows(data.table("score_batch"), expected)


def test_score_stream_processes_each_request_once_and_matches_batch(data):
    validation_pdf = data.sql(
        f"WITH {REQUESTS} SELECT request_id, errors FROM requests"
    )
    expected_pdf = validation_pdf.merge(
        data.frame("score_batch"), how="left", on="request_id"
    )
    assert_same_rows(
        data.frame("score_stream").drop(columns="received_at"), expected_pdf
    )


def test_scenarios_adjust_features_before_scaling(data):
    train_pdf, holdout_pdf = brute_force.split(data.facts)
    model = brute_force.polynomial(train_pdf)
    scenarios = {
        "price_down": holdout_pdf.assign(**holdout_pdf[list(PRICE_FEATURES)] * 0.9),
        "price_up": holdout_pdf.assign(**holdout_pdf[list(PRICE_FEATURES)] * 1.1),
        "wider": holdout_pdf.assign(
            acv_distribution_no_merch=(holdout_pdf[SHELF_DISTRIBUTION] + 10).clip(
                upper=100
            )
        ),
    }
    baseline_pdf = holdout_pdf[["geography", "brand"]].assign(
        n_rows=1, base=model.predict(holdout_pdf).clip(lower=0)
    )
    scored_pdfs = [
        baseline_pdf.assign(scenario=name, units=model.predict(pdf).clip(lower=0))
        for name, pdf in scenarios.items()
    ]
    expected_pdf = (
        pd.concat(scored_pdfs)
        .groupby(["scenario", "geography", "brand"])
        .sum()
        .reset_index()
    )
    assert_same_rows(data.table("what_if_scenarios"), expected_pdf, margin=1e-4)


def test_revalidation_covers_only_weeks_after_yearly_extracts(data):
    latest_pdf = data.sql(
        f"WITH {FEED} SELECT * RENAME (units AS actual) FROM current_versions"
    )
    model = brute_force.ridge(brute_force.split(data.facts)[0])
    expected = []
    for week, week_pdf in latest_pdf[
        latest_pdf.week_ending > data.facts.week_ending.max()
    ].groupby("week_ending"):
        predictions = model.predict(week_pdf)
        metrics = brute_force.scores(week_pdf.actual, predictions)
        expected.append(
            (
                week,
                len(week_pdf),
                *metrics.values(),
                (week_pdf.actual - predictions).mean(),
            )
        )
    assert_same_rows(data.table("revalidate_new_weeks"), expected, margin=1e-6)
