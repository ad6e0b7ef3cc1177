"""Tests for the post-training model lifecycle: feature drift, retraining and promotion."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, to_pandas
from tillsight.jobs.training import TrainingSettings
from tillsight.plans.inputs_sql import FEED, MERGED, REQUESTS
from tillsight.schema import CATEGORICAL_FEATURES, FEED_SCHEMA, NUMERIC_FEATURES

PLANS_UNDER_TEST = ["feature_drift", "retrain_and_promote"]
SETTINGS = TrainingSettings(models=("ridge", "polynomial"), min_frequency=300)


def test_feature_drift_matches_exact_ks_and_total_variation_distances(data):
    train_pdf, holdout_pdf = brute_force.split(data.facts)
    latest_pdf = data.sql(f"WITH {FEED} FROM current_versions")
    populations = {
        "holdout": holdout_pdf,
        "new_weeks": latest_pdf[latest_pdf.week_ending > data.facts.week_ending.max()],
        "requests": data.sql(f"WITH {REQUESTS} FROM requests WHERE errors = ''"),
    }
    expected = []
    for population, population_pdf in populations.items():
        for feature in NUMERIC_FEATURES if len(population_pdf) else ():
            baseline, current = (
                np.sort(pdf[feature].to_numpy("float32"))
                for pdf in (train_pdf, population_pdf)
            )
            ecdfs = [
                np.searchsorted(values, np.append(baseline, current), "right")
                / len(values)
                for values in (baseline, current)
            ]
            out_of_range = (current < baseline[0]) | (current > baseline[-1])
            expected.append(
                (
                    population,
                    feature,
                    len(train_pdf),
                    len(population_pdf),
                    np.abs(np.subtract(*ecdfs)).max(),
                    out_of_range.sum(),
                )
            )
        for feature in CATEGORICAL_FEATURES if len(population_pdf) else ():
            baseline, current = (
                pdf[feature].fillna("nan") for pdf in (train_pdf, population_pdf)
            )
            freq_diffs = baseline.value_counts(normalize=True).sub(
                current.value_counts(normalize=True), fill_value=0
            )
            expected.append(
                (
                    population,
                    feature,
                    len(train_pdf),
                    len(population_pdf),
                    freq_diffs.abs().sum() / 2,
                    (~current.isin(baseline)).sum(),
                )
            )
    assert_same_rows(data.table("feature_drift"), expected)


def test_champion_and_challenger_are_evaluated_on_weeks_unseen_by_both(data):
    merged_pdf = data.sql(
        f"WITH {MERGED} SELECT * RENAME (units AS actual) FROM merged"
    )
    train_pdfs = [brute_force.split(data.facts)[0], merged_pdf[merged_pdf.year < 2023]]
    test_pdf = merged_pdf[merged_pdf.year >= 2023]
    metrics = [
        brute_force.scores(
            test_pdf.actual, brute_force.ridge(train_pdf).predict(test_pdf)
        )
        for train_pdf in train_pdfs
    ]
    best_index = int(metrics[1]["r2"] > metrics[0]["r2"])
    expected = [
        (
            i + 1,
            len(train_pdfs[i]),
            len(test_pdf),
            *metrics[i].values(),
            i == best_index,
        )
        for i in (0, 1)
    ]
    assert_same_rows(data.table("retrain_and_promote"), expected, rel=1e-6)
