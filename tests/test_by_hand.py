"""Tests that run plans on a small synthetic dataset and compare the results with hand-computed values."""

import math
from datetime import date, timedelta

import pytest

from tests.data_sets import (
    BASE_TIMESTAMP,
    feed_row,
    raw_row,
    request_body,
    request_row,
    write_tables,
)
from tests.support import PlanRuns, assert_same_rows, to_records, to_sorted_tuples
from tillsight.schema import ROLLUP_GEOGRAPHY

WEEK_2018 = date(2018, 1, 14)
WEEK_2019 = date(2019, 1, 6)
WEEK_IN_2019 = {"time_label": "Week Ending 01-06-19"}

# Units after cleaning: North has 0 and 2 in 2018 and 4 and 6 in 2019; South has 8 in 2019.
EXTRACT = [
    raw_row(None, upc="1"),
    raw_row(2.0, upc="2", unit_sales_any_merch=0.0),
    raw_row(2.0, upc="2", unit_sales_any_merch=0.0),
    raw_row(2.5, upc="2", geography=ROLLUP_GEOGRAPHY),
    raw_row(9.0, time_label="soon"),
    raw_row(4.0, upc="1", **WEEK_IN_2019),
    raw_row(6.0, 2019, upc="1", **WEEK_IN_2019),
    raw_row(
        8.0,
        2019,
        upc=None,
        geography="South",
        product_description="FERN VALE",
        **WEEK_IN_2019,
    ),
    raw_row(11.0, 2019, upc="1", geography=ROLLUP_GEOGRAPHY, **WEEK_IN_2019),
    raw_row(3.0, 2019, upc="3", geography=ROLLUP_GEOGRAPHY, **WEEK_IN_2019),
]
REQUESTS = [
    request_body(),
    request_body(),
    request_body(brand="mosshill", geography="South"),
    request_body(week=0),
]
# Each tuple is (run_id, batch_id, status, started_at, r2).
RUNS = [
    (1, 7, "FINISHED", BASE_TIMESTAMP + timedelta(1), 0.5),
    (2, 7, "FINISHED", BASE_TIMESTAMP, 0.5),
    (3, 7, "FINISHED", BASE_TIMESTAMP, 0.12345),
    (4, 7, "FAILED", BASE_TIMESTAMP, 0.9),
    (5, 7, "FINISHED", BASE_TIMESTAMP, None),
    (6, 8, "FINISHED", BASE_TIMESTAMP, -0.25),
    (9, 9, "RUNNING", BASE_TIMESTAMP, 0.7),
]


def t_test_p_value_3_df(t: float) -> float:
    x = abs(t) / math.sqrt(3)
    return 1 - 2 / math.pi * (math.atan(x) + x / (1 + x * x))


# With two degrees of freedom, the two-sided p-value is 1 - |t| / sqrt(2 + t^2); here t^2 is 8.
SHIFT_P_VALUE = 1 - math.sqrt(8 / 10)

EXPECTED = {
    "anova_table": [
        ("geography", 20.0, 1, 3.0, t_test_p_value_3_df(math.sqrt(3))),
        ("residual", 20.0, 3, None, None),
    ],
    "anova_by_year": [
        (2018, "geography", 0.0, 0, None, None),
        (2018, "residual", 8.0, 2, None, None),
        (2019, "geography", 2.0, 1, None, None),
        (2019, "residual", 0.0, 0, None, None),
    ],
    "brand_year_shifts": [
        (
            "MOSSHILL",
            "North",
            2018,
            2,
            2,
            1.0,
            5.0,
            -math.sqrt(8),
            SHIFT_P_VALUE,
            SHIFT_P_VALUE,
            SHIFT_P_VALUE,
            False,
        )
    ],
    "grain_profile": [(5, 2, 2, 2, 2, WEEK_2018, WEEK_2019, 1, 3, 1, False)],
    "grain_conflicts": [("North", "1", WEEK_2019, 2, 2, 2, 4.0, 6.0)],
    "rollup_reconciliation": [
        ("1", WEEK_2018, None, 0.0, 1, "no_rollup"),
        ("2", WEEK_2018, 2.5, 2.0, 1, "match"),
        ("1", WEEK_2019, 11.0, 10.0, 2, "differs"),
        ("3", WEEK_2019, 3.0, None, 0, "no_regions"),
    ],
    "cleaning_effects": [
        (2018, 6, 1, 1, 1, 3, 1, 1, 1),
        (2019, 4, 0, 2, 0, 2, 0, 0, 0),
    ],
    "measure_identities": [
        (2018, "plain_dollars", 3, 2, 5 / 3),
        (2018, "promoted_dollars", 3, 3, 1 / 3),
        (2018, "target_units", 3, 1, 4 / 3),
        (2018, "all_units", 3, 2, 4 / 3),
        (2019, "plain_dollars", 2, 0, 6.0),
        (2019, "promoted_dollars", 2, 2, 0.0),
        (2019, "target_units", 2, 0, 5.0),
        (2019, "all_units", 2, 0, 6.0),
    ],
    "null_blocks": [
        ("", 0, 8, 0.8),
        ("unit_sales_no_merch", 1, 1, 0.1),
        ("upc", 1, 1, 0.1),
    ],
    "promotion_reliance": [
        ("North", "MOSSHILL", 2018, 2, 1, 2.0, 1.0, 2.0, 1 / 3, 2 / 3),
        ("North", "MOSSHILL", 2019, 2, 2, 10.0, 2.0, 2.0, 1 / 6, 1 / 6),
        ("South", "FERNVALE", 2019, 1, 1, 8.0, 1.0, 1.0, 1 / 9, 1 / 9),
    ],
    "residual_intervals": [
        ("flat", 0, 3, 1.0, 1.0, 1.0, 10.0, 37.0),
        *[("rising", k, 2, 2.0 * k, 2.0 * k + 1, 1.0, 10.0, 19.0) for k in range(5)],
    ],
    "model_leaderboard": [
        (
            run_id,
            batch_id,
            f"model{run_id}",
            position,
            r2,
            None,
            None,
            1234.3 if run_id == 1 else None,
            None,
            None,
        )
        for batch_id, ranking in {
            7: [(2, 0.5), (1, 0.5), (3, 0.1235), (5, None)],
            8: [(6, -0.25)],
        }.items()
        for position, (run_id, r2) in enumerate(ranking, 1)
    ],
    "select_best_model": [(7, 2, "model2", 0.5, 3), (8, 6, "model6", -0.25, 1)],
    "unseen_levels": [
        ("brand", "MOSSHILL", 2, 4, "pooled"),
        ("brand", "mosshill", 1, 0, "unseen"),
        ("geography", "North", 2, 4, "pooled"),
        ("geography", "South", 1, 1, "pooled"),
    ],
}


@pytest.fixture(scope="module")
def few(spark, tmp_path_factory):
    predictions = [("flat", 1.0 + residual, 1.0) for residual in (0, 10, 40)]
    predictions += [("rising", k + 20.0 * (k % 2), float(k)) for k in range(10)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("few"),
        pos_extract=EXTRACT,
        pos_feed=[feed_row(1, time_label="Week Ending 01-13-19"), feed_row(2)],
        score_requests=[request_row(k, body) for k, body in enumerate(REQUESTS)]
        + [request_row(0, REQUESTS[0])],
        past_predictions=[
            {
                "prediction_id": k,
                "model_name": name,
                "actual": actual,
                "predicted": predicted,
            }
            for k, (name, actual, predicted) in enumerate(predictions)
        ],
        training_runs=[
            {
                "run_id": run_id,
                "batch_id": batch_id,
                "model_name": f"model{run_id}",
                "status": status,
                "started_at": started_at,
            }
            for run_id, batch_id, status, started_at, _ in RUNS
        ],
        metric_log=[
            {
                "run_id": run_id,
                "metric": metric,
                "metric_value": value,
                "logged_at": BASE_TIMESTAMP,
            }
            for run_id, metric, value in [
                (1, "rmse", 1234.25),
                *[(run[0], "r2", run[-1]) for run in RUNS],
            ]
        ],
    )
    with PlanRuns(spark, data_dir) as runs:
        yield runs.start([*EXPECTED, "welch_ttest", "feature_drift"])


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_matches_hand_computed_values(few, name):
    assert_same_rows(few.table(name), EXPECTED[name])


def test_welch_ttest_compares_two_years(few):
    (result,) = to_records(few.table("welch_ttest"))
    expected = {
        "year_a": 2018,
        "n_a": 2,
        "n_b": 3,
        "mean_a": 1,
        "mean_b": 6,
        "variance_a": 2,
        "variance_b": 4,
    }
    expected |= {"t_stat": -5 / math.sqrt(7 / 3), "df": 49 / 17}
    assert {name: result[name] for name in expected} == pytest.approx(expected)
    assert (
        t_test_p_value_3_df(result["t_stat"])
        < result["p_value"]
        < 1 - math.sqrt(75 / 89)
    )


def test_drift_of_numeric_and_categorical_features(few):
    drift = {
        (population, feature): metrics
        for population, feature, *metrics in to_sorted_tuples(
            few.table("feature_drift")
        )
    }
    assert len(drift) == 20
    assert drift["new_weeks", "year"] == pytest.approx([5, 1, 0.4, 0])
    assert drift["new_weeks", "week"] == pytest.approx([5, 1, 0.6, 0])
    assert drift["new_weeks", "price_per_unit_no_merch"] == [5, 1, 0, 0]
    assert drift["requests", "week"] == [5, 3, 1, 3]
    assert drift["requests", "brand"] == pytest.approx([5, 3, 1 / 3, 1])
    assert drift["requests", "geography"] == pytest.approx([5, 3, 2 / 15, 0])
