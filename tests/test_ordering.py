"""Tests for row numbers, running sums, exact quantiles and band medians when a skewed key spans many partitions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, to_pandas, to_sorted_tuples
from tillsight.operators.comparables import band_medians
from tillsight.operators.ordering import (
    RANGE,
    range_partition_and_sort,
    with_position,
    with_running_sums,
)
from tillsight.operators.quantiles import exact_quantiles, with_quantile_bins

N_ROWS = 3000


@pytest.fixture(scope="module")
def local() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    return pd.DataFrame(
        {
            "id": range(N_ROWS),
            "key": [
                "single",
                *rng.choice(["hot", "cold", ""], N_ROWS - 1, p=[0.9, 0.07, 0.03]),
            ],
            "place": rng.integers(0, 200, N_ROWS) / 2,
            "value": np.where(
                rng.random(N_ROWS) < 0.4, 0.0, rng.normal(0, 50, N_ROWS).round()
            ),
        }
    )


@pytest.fixture(scope="module")
def rows(strained_spark, local):
    return strained_spark.createDataFrame(pa.table(local)).repartition(5)


def test_skewed_key_gets_row_numbers_and_running_sums_across_balanced_partitions(
    rows, local
):
    result_pdf = to_pandas(
        with_running_sums(
            with_position(range_partition_and_sort(rows, ["value", "id"], ["key"])),
            ["value"],
        )
    )
    assert result_pdf[RANGE].value_counts().max() < N_ROWS / 4

    groups = local.sort_values(["value", "id"]).groupby("key").value
    expected_pdf = local[["id"]].assign(
        position=groups.cumcount() + 1,
        size=groups.transform("size"),
        sum=groups.cumsum(),
    )
    assert_same_rows(
        result_pdf[["id", "position", "group_size", "value_so_far"]], expected_pdf
    )


def test_exact_quantiles_match_numpy(rows, local):
    probabilities = [0, 0.001, 0.05, 0.25, 0.5, 0.7, 0.999, 1]
    quantiles_by_key = dict(
        to_sorted_tuples(exact_quantiles(rows, "value", probabilities, ["key"]))
    )
    for key, values in local.groupby("key").value:
        assert quantiles_by_key[key] == pytest.approx(
            np.quantile(values, probabilities)
        )


@pytest.mark.parametrize(
    ("values", "bins", "expected"),
    [
        ([1, 1, 1, 2, 3, 4, 5, 6, 7, 20], 5, [0, 0, 0, 0, 1, 1, 2, 2, 3, 3]),
        ([None, 1, 2, 2, 2, 3], 2, [None, 0, 0, 0, 0, 1]),
        ([1, 1, 1], 5, [None, None, None]),
    ],
)
def test_quantile_bins_are_right_closed_and_keep_ties_together(
    spark, values, bins, expected
):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))
    assert [
        row.bin
        for row in with_quantile_bins(df, "x", bins, "bin").orderBy("x").collect()
    ] == expected


@pytest.mark.parametrize("leaf_cells", [8, 200, 10_000])
def test_band_medians_are_exact_at_any_search_depth(
    strained_spark, rows, local, leaf_cells
):
    probes = [
        (key, center)
        for key in ("hot", "cold", "single", "absent")
        for center in np.arange(-7.0, 108.0, 1.25)
    ]
    probes_df = strained_spark.createDataFrame(
        pa.table(pd.DataFrame(probes * 2, columns=["key", "place"]))
    )
    bands = {
        (key, center): local.value[
            (local.key == key) & local.place.between(center - 5, center + 5)
        ]
        for key, center in probes
    }
    expected = [
        (*probe, len(values), values.median())
        for probe, values in bands.items()
        if len(values)
    ]
    assert_same_rows(
        band_medians(probes_df, rows, ["key"], "place", "value", 5.0, leaf_cells),
        expected,
    )
