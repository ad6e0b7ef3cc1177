"""Plans for train/test splits, sampling and feature engineering."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillsight.functions.draws import ROW_KEY
from tillsight.jobs import matrices
from tillsight.jobs.study import EXCLUDED_COLUMNS
from tillsight.ml.candidates import build_input_layouts
from tillsight.ml.design import FeatureLayout
from tillsight.ml.encoding import learn_design, level_encoding
from tillsight.operators import sampling, selection
from tillsight.plans import inputs
from tillsight.runtime import run_in_parallel, materialize, get_unique_work_dir
from tillsight.schema import (
    CATEGORICAL_FEATURES,
    FACT_SCHEMA,
    FEATURES,
    GRAIN,
    NUMERIC_FEATURES,
    TARGET,
)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten features and the target from the clean rows, excluding columns that leak the target."""
    return selection.select_features(inputs.facts(spark, data_dir, *FEATURES, TARGET))


def exclude_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs of the initial study: the clean rows without its excluded columns."""
    return selection.exclude_columns(
        inputs.load_full_facts(spark, data_dir), EXCLUDED_COLUMNS
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and target of each clean row, assigned to train or holdout by calendar year."""
    split_df = sampling.with_temporal_split(
        inputs.facts(spark, data_dir, "upc", "week_ending", *FEATURES, TARGET)
    )
    return selection.select_features(split_df, keep=["split", "upc", "week_ending"])


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean rows with a deterministic random 20% flagged as the test set."""
    facts_df = inputs.facts(spark, data_dir, "source_year", *GRAIN, TARGET, ROW_KEY)
    split_df = sampling.with_random_split(selection.with_label(facts_df))
    return split_df.select("source_year", *GRAIN, "actual", "is_test")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic random sample of 50,000 clean rows."""
    return sampling.sample_clean_rows(inputs.extract(spark, data_dir)).selectExpr(
        *FACT_SCHEMA.names
    )


def sample_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of the first holdout row in key order, used as an exported model's input example."""
    return selection.sample_input(
        sampling.split_by_year(inputs.load_facts_with_duplicates(spark, data_dir))[1]
    )


def _build_scaled_terms(spark: SparkSession, data_dir: str, degree: int) -> DataFrame:
    facts_df = inputs.materialize_facts(
        spark, data_dir, "source_year", *GRAIN, *NUMERIC_FEATURES
    )
    design = learn_design(
        sampling.split_by_year(facts_df)[0],
        FeatureLayout(categorical=(), degree=degree),
    )
    terms_df = design.with_terms(sampling.with_temporal_split(facts_df)).filter(
        lit(design.n_rows > 0)
    )
    return terms_df.selectExpr(
        "source_year", *GRAIN, "split", *design.layout.term_columns
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features using the mean and standard deviation of the training years."""
    return _build_scaled_terms(spark, data_dir, degree=1)


def poly_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized numeric features with their squares and pairwise interactions."""
    return _build_scaled_terms(spark, data_dir, degree=2)


def onehot_infrequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand and region to its one-hot indicator, including infrequent and unseen categories."""
    return level_encoding(
        sampling.with_temporal_split(
            inputs.facts(spark, data_dir, "year", *CATEGORICAL_FEATURES)
        )
    )


def dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table with dummy variables for region, brand and year; count the ones and zeros in each."""
    design = matrices.fit_dummy_encoding(
        inputs.load_facts_with_duplicates(spark, data_dir)
    )
    path = get_unique_work_dir(spark, "dummies")
    matrices.write_dummies(inputs.load_full_facts(spark, data_dir), design, path)
    return matrices.profile_matrix(spark, path).selectExpr(
        "input_name AS indicator",
        "n_nonzero AS n_ones",
        "n_rows - n_nonzero AS n_zeros",
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candidate models' design matrices in all three layouts and profile each column by split."""
    output_dir = get_unique_work_dir(spark, "matrices")
    layouts = build_input_layouts()
    matrices.write_design_matrices(
        materialize(select_features(spark, data_dir)), layouts, output_dir
    )

    def profile_layout(name: str) -> DataFrame:
        return matrices.profile_matrix(spark, f"{output_dir}/{name}", ["split"]).select(
            lit(name).alias("layout"), "*"
        )

    return reduce(
        DataFrame.union,
        run_in_parallel(partial(profile_layout, name) for name in layouts),
    ).drop("n_nonzero")
