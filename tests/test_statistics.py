"""Test statistics with no SQL reference query against closed-form and NumPy/pandas results."""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows
from tillsight.plans import statistics_sql
from tillsight.schema import GRAIN, MEASURES, NUMERIC_FEATURES

PLANS_UNDER_TEST = [
    "eda_summary",
    "vif_report",
    "qq_points",
    "approx_price_deciles",
    "approx_grain_profile",
    "approx_measure_quartiles",
]


def is_within_quantile_tolerance(values, estimate: float, probability: float) -> bool:
    n = len(values)
    n_below = (values < estimate).sum()
    n_at_or_below = (values <= estimate).sum()
    return (
        n_below <= (probability + 0.001) * n + 1
        and n_at_or_below >= (probability - 0.001) * n - 1
    )


def test_vif_equals_inverse_correlation_matrix_diagonal(data):
    vifs = np.diag(np.linalg.inv(data.facts[list(NUMERIC_FEATURES)].corr()))
    expected = [
        (NUMERIC_FEATURES[k], vifs[k], rank)
        for rank, k in enumerate(np.argsort(-vifs), 1)
    ]
    assert_same_rows(data.table("vif_report"), expected)


def test_eda_summary_matches_individual_tests(data):
    anova = data.sql(statistics_sql.ANOVA_ONEWAY)
    ttests = data.sql(statistics_sql.PAIRWISE_TTESTS)
    assert data.row("eda_summary") == pytest.approx(
        {
            "anova_f": anova.f_stat[0],
            "anova_p": anova.p_value[0],
            "n_tests": len(ttests),
            "min_p": ttests.p_value.min(),
            "n_significant_raw": (ttests.p_value < 0.05).sum(),
            "n_significant_bonferroni": (ttests.p_bonferroni < 0.05).sum(),
            "n_significant_bh": ttests.significant_bh.sum(),
            "max_vif": data.frame("vif_report").vif.max(),
        }
    )


def test_qq_points_pair_sorted_residuals_with_normal_quantiles(data):
    finite_rows = data.sql(
        "FROM past_predictions WHERE isfinite(actual) AND isfinite(predicted)"
    )
    points = data.frame("qq_points").sort_values("position")
    assert len(points) == len(finite_rows)
    for model, rows in finite_rows.groupby("model_name"):
        model_points = points[points.model_name == model]
        n = len(rows)
        probs = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        probs[0], probs[-1] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
        quantiles = [*map(NormalDist().inv_cdf, probs)]
        residuals = sorted(rows.actual - rows.predicted)
        fit_line = (
            np.polyfit(quantiles, residuals, 1) if n > 1 else [math.nan, math.nan]
        )
        assert (
            model_points.position.tolist() == list(range(1, n + 1))
            and model_points.residual.tolist() == residuals
        )
        assert model_points.normal_quantile.tolist() == pytest.approx(
            quantiles, abs=1e-9
        )
        assert np.allclose(
            model_points[["slope", "intercept"]], fit_line, equal_nan=True
        )


def test_approx_deciles_have_bounds_within_tolerance_and_exact_aggregates(data):
    priced = data.facts[data.facts.price_per_unit_no_merch > 0]
    prices = priced.price_per_unit_no_merch
    deciles = data.frame("approx_price_deciles")
    assert deciles.n_rows.sum() == len(priced)
    for decile in deciles.itertuples():
        in_decile = prices.between(decile.min_price, decile.max_price)
        expected = (
            in_decile.sum(),
            prices[in_decile].mean(),
            priced.actual[in_decile].mean(),
        )
        assert (decile.n_rows, decile.mean_price, decile.mean_units) == pytest.approx(
            expected
        )
        assert is_within_quantile_tolerance(
            prices, decile.max_price, (decile.price_decile + 1) / 10
        )


def test_approx_distinct_counts_are_within_five_percent(data):
    scopes = {
        "all": data.facts,
        **{str(year): rows for year, rows in data.facts.groupby("year")},
    }
    profile = data.frame("approx_grain_profile").set_index("scope")
    assert profile.n_rows.to_dict() == {
        scope: len(rows) for scope, rows in scopes.items()
    }
    for scope, rows in scopes.items():
        exact = [
            rows.upc.nunique(),
            rows.brand.nunique(),
            len(rows[list(GRAIN)].dropna().drop_duplicates()),
        ]
        assert profile.loc[
            scope, ["n_upcs", "n_brands", "n_keys"]
        ].tolist() == pytest.approx(exact, rel=0.05)


def test_approx_quartiles_are_within_rank_error_tolerance(data):
    profile = data.frame("approx_measure_quartiles")
    assert len(profile) == data.facts.source_year.nunique() * len(MEASURES)
    for row in profile.itertuples():
        values = data.facts[row.measure][data.facts.source_year == row.source_year]
        assert (row.n_rows, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for estimate, probability in (
            (row.q1, 0.25),
            (row.median, 0.5),
            (row.q3, 0.75),
        ):
            assert is_within_quantile_tolerance(values, estimate, probability)
