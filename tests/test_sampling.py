"""Tests for splits and samples: size, uniformity and independence from partitioning."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.data_sets import raw_row, write_tables
from tests.support import assert_same_rows, to_pandas, to_sorted_tuples
from tillsight.jobs.training import DEFAULT_SETTINGS, FIT_INPUTS
from tillsight.operators.sampling import (
    sample_clean_rows,
    sample_rows,
    with_folds,
    with_random_split,
)
from tillsight.plans import inputs
from tillsight.plans.inputs_sql import VALID_PREDICTIONS
from tillsight.schema import FACT_SCHEMA, GRAIN

PLANS_UNDER_TEST = ["random_split", "sample_rows", "residuals_vs_fitted"]


def test_random_split_holds_out_20_percent_per_source_year_and_geography(data):
    split_pdf = data.frame("random_split")
    assert_same_rows(
        split_pdf.drop(columns="is_test"), data.facts[["source_year", *GRAIN, "actual"]]
    )
    groups = [
        test_flags
        for column in ("source_year", "geography")
        for _, test_flags in split_pdf.groupby(column).is_test
    ]
    for test_flags in [split_pdf.is_test, *groups]:
        assert abs(test_flags.mean() - 0.2) <= 2 / len(test_flags) ** 0.5


def test_sample_larger_than_table_returns_all_rows(data):
    assert_same_rows(data.table("sample_rows"), data.facts[FACT_SCHEMA.names])
    predictions_pdf = data.sql(
        f"WITH {VALID_PREDICTIONS} SELECT prediction_id, model_name, predicted, residual FROM usable"
    )
    assert_same_rows(data.table("residuals_vs_fitted"), predictions_pdf)


def test_skewed_key_with_identical_measures_keeps_folds_split_and_partitions_balanced(
    spark, tmp_path
):
    regular_rows = [raw_row(float(i), upc=str(i)) for i in range(6000)]
    hot_key_rows = [
        raw_row(None, upc=None, product_description=f"MASKED ITEM {i}")
        for i in range(3000)
    ]
    facts_df = inputs.materialize_facts(
        spark,
        write_tables(tmp_path, pos_extract=regular_rows + hot_key_rows),
        *FIT_INPUTS,
    )
    split_pdf = to_pandas(with_folds(with_random_split(facts_df)))
    assert (abs(split_pdf.fold.value_counts() - 1800) <= 2 * 9000**0.5).all()
    assert abs(split_pdf.is_test.mean() - 0.2) <= 2 / 9000**0.5
    partitioned_df = DEFAULT_SETTINGS.candidates()["hist_gbr"].arrange(
        DEFAULT_SETTINGS.split(facts_df)[0], tasks=4
    )
    partition_sizes = to_pandas(partitioned_df.groupBy(spark_partition_id()).count())
    assert partition_sizes["count"].tolist() == pytest.approx([2250] * 4, rel=0.1)


def test_stratified_sample_has_exact_size_and_is_uniform_within_groups(strained_spark):
    df = strained_spark.range(100_000).selectExpr(
        "id", "IF(id < 7, 'small', IF(id < 9000, NULL, 'hot')) AS key"
    )
    sample_pdf = to_pandas(sample_rows(df, 5000, by=["key"]))
    assert (
        Counter(sample_pdf.key) == {"small": 7, None: 5000, "hot": 5000}
        and sample_pdf.id.is_unique
    )
    decile_counts, _ = np.histogram(
        sample_pdf.id[sample_pdf.key == "hot"], bins=10, range=(9000, 100_000)
    )
    assert decile_counts / 5000 == pytest.approx([0.1] * 10, abs=0.015)


def test_sample_size_is_exact_with_duplicate_rows(spark):
    row_counts = Counter(
        to_sorted_tuples(sample_rows(spark.range(90).selectExpr("id % 9 AS value"), 25))
    )
    assert row_counts.total() == 25 and max(row_counts.values()) <= 10
