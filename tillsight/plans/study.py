"""Plans that run the initial category study, either end to end or one model at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillsight.jobs import study
from tillsight.ml import tuning
from tillsight.operators.selection import with_label
from tillsight.plans import inputs
from tillsight.runtime import create_local_df, materialize, get_unique_work_dir
from tillsight.schema import FACT_SCHEMA, GRAIN, TARGET


def _load_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.materialize_facts(spark, data_dir, *study.MODEL_INPUTS)


def first_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run per-file profiling, correlations, year and region tests, and three regressions; return the findings."""
    return study.first_study(
        materialize(inputs.load_full_facts(spark, data_dir)),
        get_unique_work_dir(spark, "study"),
    )


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares on a random 80% training split and return predictions for all clean rows."""
    facts = _load_model_inputs(spark, data_dir)
    return study.fit_ols(facts, get_unique_work_dir(spark, "ols")).predictions.select(
        "source_year",
        *GRAIN,
        "brand",
        *study.build_study_layout(facts).numeric,
        "is_test",
        "actual",
        "predicted"
    )


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso regularization path on all clean rows over 100 decreasing alpha values."""
    layout = study.build_study_layout(
        create_local_df(spark, [], FACT_SCHEMA), study.LASSO_EXCLUDED_COLUMNS
    )
    with inputs.scratch_facts(
        spark, data_dir, *layout.numeric, *layout.categorical, TARGET
    ) as facts:
        return tuning.lasso_path(with_label(facts), layout)


def lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated MSE for each lasso alpha, and the test R-squared for the best one."""
    with inputs.scratch_facts(spark, data_dir, *study.MODEL_INPUTS) as facts:
        report = study.fit_lasso_cv(facts, get_unique_work_dir(spark, "lasso")).report
    best_fields = {"is_best": True, "test_r2": report["test"]["r2"]}
    trials = [
        {**trial, **(best_fields if trial == report["best"] else {"is_best": False})}
        for trial in report["trials"]
    ]
    return create_local_df(
        spark,
        trials,
        "step int, alpha double, cv_mse double, is_best boolean, test_r2 double",
    )


def poly_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the polynomial degree by cross-validation and return that model's predictions for all clean rows."""
    fit = study.fit_polynomial_grid(
        _load_model_inputs(spark, data_dir), get_unique_work_dir(spark, "polynomial")
    )
    best = fit.report["best"]
    best_cols = [
        lit(best["degree"]).alias("degree"),
        lit(best["cv_r2"]).cast("double").alias("cv_r2"),
    ]
    return fit.predictions.select(
        "source_year", *GRAIN, "is_test", "actual", "predicted", *best_cols
    )
