"""Test the first study's regressions against dense reference fits on the same train/test split."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import to_records, to_pandas
from tillsight.jobs import study
from tillsight.operators.sampling import with_folds, with_random_split
from tillsight.operators.selection import with_label
from tillsight.plans import inputs

PLANS_UNDER_TEST = [
    "first_study",
    "fit_ols",
    "lasso_path",
    "lasso_cv",
    "poly_grid_search",
]

LASSO_MEASURES = [
    "price_per_unit_no_merch",
    "price_per_unit_any_merch",
    "acv_distribution_no_merch",
    "acv_distribution_any_merch",
]
OLS_MEASURES = [*LASSO_MEASURES, "base_volume_sales"]


def make_dummy_encoder(df: pd.DataFrame, measures: list[str]) -> brute_force.Encoder:
    categorical_cols = ["geography", "brand", "year"]
    encoded = pd.get_dummies(
        df[[*measures, *categorical_cols]], columns=categorical_cols, dtype=float
    )
    return lambda subset: encoded.loc[subset.index]


@pytest.fixture(scope="module")
def marked(data) -> pd.DataFrame:
    return to_pandas(
        with_label(
            with_folds(
                with_random_split(inputs.load_full_facts(data.spark, data.folder))
            )
        )
    )


def test_ols_handles_collinear_dummy_variables(data):
    rows = data.frame("fit_ols").assign(
        year=lambda df: pd.to_datetime(df.week_ending).dt.year
    )
    train = rows[~rows.is_test]
    estimable = rows[rows.brand.isin(train.brand) & rows.year.isin(train.year)]
    expected = brute_force.fit(train, make_dummy_encoder(rows, OLS_MEASURES)).predict(
        estimable
    )
    assert len(rows) == len(data.facts) and np.isfinite(rows.predicted).all()
    assert (estimable.predicted - expected).abs().max() < 1e-6 * rows.actual.std()


def test_lasso_path_starts_at_intercept_only_model_and_matches_reference_objective(
    data,
):
    facts = data.facts
    path = data.frame("lasso_path").set_index("step").sort_index()
    encode = make_dummy_encoder(facts, LASSO_MEASURES)
    alpha_max = (
        encode(facts).T @ (facts.actual - facts.actual.mean())
    ).abs().max() / len(facts)
    assert path.alpha.tolist() == pytest.approx(
        alpha_max * 0.001 ** (np.arange(100) / 99)
    )
    assert (
        path.mse[0] == pytest.approx(facts.actual.var(ddof=0))
        and path.n_nonzero[0] == 0
    )
    assert path.mse.is_monotonic_decreasing and path.objective.is_monotonic_decreasing
    for step in (50, 99):
        assert path.objective[step] == pytest.approx(
            brute_force.fit(facts, encode, path.alpha[step]).objective
        )


def test_lasso_cv_refits_alpha_with_lowest_cv_error(data, marked):
    cv_results = data.frame("lasso_cv").sort_values("step")
    encode = make_dummy_encoder(marked, LASSO_MEASURES)
    (best,) = to_records(cv_results[cv_results.is_best])
    assert (
        best["step"] == cv_results.cv_mse.argmin() and cv_results.test_r2.count() == 1
    )

    def fit_and_score(train_df: pd.DataFrame, eval_df: pd.DataFrame) -> dict:
        model = brute_force.fit(train_df, encode, best["alpha"], steps=3000)
        return brute_force.scores(eval_df.actual, model.predict(eval_df))

    train = marked[~marked.is_test]
    fold_mses = [
        fit_and_score(train[train.fold != k], fold)["rmse"] ** 2
        for k, fold in train.groupby("fold")
    ]
    assert best["cv_mse"] == pytest.approx(np.mean(fold_mses), rel=1e-5)
    assert best["test_r2"] == pytest.approx(
        fit_and_score(train, marked[marked.is_test])["r2"], abs=1e-5
    )


def test_polynomial_matches_least_squares_on_all_interaction_terms(data, marked):
    totals = marked.groupby("brand").actual.sum()
    dummies = {
        brand: marked.brand == brand
        for brand in totals.sort_values(ascending=False, kind="stable").index[:4]
    }
    dummies |= {str(year): marked.year == year for year in range(2018, 2024)}
    base = pd.concat(
        [
            marked[OLS_MEASURES] / marked[OLS_MEASURES].std(),
            pd.DataFrame(dummies).astype(float),
        ],
        axis=1,
    )
    terms = brute_force.add_interaction_terms(base)
    train = marked[~marked.is_test]
    expected = brute_force.fit(train, lambda subset: terms.loc[subset.index]).predict(
        train
    )

    result = data.frame("poly_grid_search")
    assert (
        len(result) == len(marked)
        and set(result.degree) == {2}
        and np.isfinite(result.predicted).all()
    )
    assert (
        np.abs(np.sort(result.predicted[~result.is_test]) - np.sort(expected)).max()
        < 1e-5 * marked.actual.std()
    )
    assert result.cv_r2[0] < brute_force.scores(train.actual, expected)["r2"]


def test_study_results_match_individual_steps(data):
    results = (
        data.frame("first_study").set_index(["section", "subject", "statistic"]).value
    )
    facts = data.facts
    test_df = data.frame("fit_ols").query("is_test")
    expected = {
        ("description", "2020|unit_sales_no_merch", "median"): facts.actual[
            facts.source_year == 2020
        ].median(),
        ("correlation", "unit_sales_no_merch|week", "r"): facts.actual.corr(facts.week),
        ("region_tests", "2020|geography", "df"): facts.geography[
            facts.source_year == 2020
        ].nunique()
        - 1,
        ("models", "ols", "r2"): brute_force.scores(test_df.actual, test_df.predicted)[
            "r2"
        ],
        ("models", "lasso", "r2"): data.frame("lasso_cv").test_r2.max(),
        ("models", "polynomial", "cv_r2"): data.frame("poly_grid_search").cv_r2[0],
    }
    assert {key: results[key] for key in expected} == pytest.approx(expected, rel=1e-5)
    assert 0 <= results["year_tests", "2018|2020", "p_bh"] <= 1
