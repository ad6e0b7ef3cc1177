"""The original category study: three regression models evaluated on a random train/test split.

Its scores are inflated by leakage. A random split puts adjacent weeks of a product in both sets, and two of
the models use ``base_volume_sales``, which leaks the target. It is kept so that its results can be
reproduced and compared with those of :mod:`tillsight.jobs.training`.

``facts`` is scanned several times, so it should be a materialized table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from tillsight.functions.draws import ROW_KEY
from tillsight.jobs.matrices import DUMMY_COLUMNS
from tillsight.ml import tuning
from tillsight.ml.design import FeatureLayout
from tillsight.ml.linear import LinearRegressor, Penalty
from tillsight.ml.stages import LinearModel
from tillsight.operators.correlation import corr_matrix
from tillsight.operators.marts import top_brands
from tillsight.operators.profiling import describe_measures
from tillsight.operators.residuals import regression_metrics
from tillsight.operators.sampling import with_folds, with_random_split
from tillsight.operators.selection import exclude_columns, with_label
from tillsight.operators.significance import anova_table, pairwise_ttests
from tillsight.runtime import run_in_parallel, create_local_df
from tillsight.schema import FACT_SCHEMA, GRAIN, TARGET
from tillsight.sources.delimited import read_csv, write_csv
from tillsight.sources.reports import section, write_report

# Fact columns that are not used as features in the study's regressions.
EXCLUDED_COLUMNS = (
    "source_year",
    "time_label",
    "product_description",
    "upc",
    "dollar_sales_no_merch",
    "dollar_sales_any_merch",
    "unit_sales_no_merch",
    "unit_sales_any_merch",
    "volume_sales_no_merch",
    "volume_sales_any_merch",
    "price_per_unit",
    "price_per_volume",
    "price_per_volume_no_merch",
    "price_per_volume_any_merch",
    "base_unit_sales",
    "base_dollar_sales",
    "incremental_units",
    "incremental_volume",
    "incremental_dollars",
    "week_ending",
    "week",
)
LASSO_EXCLUDED_COLUMNS = (*EXCLUDED_COLUMNS, "base_volume_sales")

# Fact columns read by the regressions.
MODEL_INPUTS = (
    ROW_KEY,
    *[
        name
        for name in FACT_SCHEMA.names
        if name in ("source_year", *GRAIN, TARGET) or name not in EXCLUDED_COLUMNS
    ],
)

TEST_METRICS = ("n_rows", "r2", "mse", "rmse", "mae", "slope", "intercept")

POLYNOMIAL_BRANDS = 4
POLYNOMIAL_YEARS = range(2018, 2024)
POLYNOMIAL_DEGREES = (2,)


@dataclass(frozen=True)
class StudyFit:
    """A model's predictions for all rows (with ``is_test``, ``actual`` and ``predicted``) and its saved report."""

    predictions: DataFrame
    report: dict[str, Any]


def build_study_layout(
    facts: DataFrame, denied: Sequence[str] = EXCLUDED_COLUMNS
) -> FeatureLayout:
    """Build an unscaled layout from all columns not in ``denied``, with full one-hot encoding of categoricals."""
    features = exclude_columns(facts, denied).drop(ROW_KEY).columns
    numeric = tuple(name for name in features if name not in DUMMY_COLUMNS)
    return FeatureLayout(
        numeric,
        tuple(name for name in DUMMY_COLUMNS if name in features),
        scaled=False,
        min_frequency=None,
    )


def _split(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add the split, fold and label columns, and return the full dataset and its training subset."""
    labelled_df = with_label(with_folds(with_random_split(facts)))
    return labelled_df, labelled_df.filter(~col("is_test"))


def _write_model_report(
    labelled_df: DataFrame, model: LinearModel, folder: str, details: Mapping[str, Any]
) -> StudyFit:
    """Write the model's coefficients to ``weights`` and its test metrics to ``report.json``."""
    spark = labelled_df.sparkSession
    predictions = model.transform(labelled_df)
    metrics_df = regression_metrics(predictions.filter("is_test"), figures=TEST_METRICS)
    records = [
        {"term": term, "coefficient": weight} for term, weight in model.coefficients()
    ]
    weights_df = create_local_df(spark, records, "term string, coefficient double")
    (test_metrics,), _ = run_in_parallel(
        [
            partial(section, metrics_df),
            partial(write_csv, weights_df, f"{folder}/weights"),
        ]
    )
    report = {"test": test_metrics, **details}
    write_report(spark, f"{folder}/report.json", report)
    return StudyFit(predictions, report)


def fit_ols(
    facts: DataFrame, folder: str, denied: Sequence[str] = EXCLUDED_COLUMNS
) -> StudyFit:
    """Fit ordinary least squares. The dummy variables are collinear, so the coefficients are not unique."""
    labelled_df, train = _split(facts)
    return _write_model_report(
        labelled_df,
        LinearRegressor(build_study_layout(facts, denied), Penalty()).fit(train),
        folder,
        {},
    )


def fit_lasso_cv(
    facts: DataFrame, folder: str, denied: Sequence[str] = LASSO_EXCLUDED_COLUMNS
) -> StudyFit:
    """Fit a lasso model, selecting its penalty by cross-validation on the training set."""
    labelled_df, train = _split(facts)
    search = tuning.lasso_cv(train, build_study_layout(facts, denied))
    return _write_model_report(
        labelled_df,
        search.model,
        folder,
        {"best": search.best, "trials": search.trials},
    )


def fit_polynomial_grid(
    facts: DataFrame,
    folder: str,
    degrees: Sequence[int] = POLYNOMIAL_DEGREES,
    years: Sequence[int] = POLYNOMIAL_YEARS,
) -> StudyFit:
    """Grid-search ``degrees`` for a polynomial regression on numeric features and top-brand and year indicators."""
    brands = {
        f"top_brand_{row.position}": row.brand
        for row in top_brands(facts, POLYNOMIAL_BRANDS).collect()
    }
    indicators = {name: col("brand") == brand for name, brand in sorted(brands.items())}
    indicators |= {f"year_{year}": col("year") == year for year in years}
    layout = FeatureLayout(
        (*build_study_layout(facts).numeric, *indicators), categorical=(), scaled=False
    )
    labelled_df, train = _split(
        facts.withColumns(
            {name: indicator.cast("tinyint") for name, indicator in indicators.items()}
        )
    )
    search = tuning.poly_grid_search(train, layout, degrees)
    return _write_model_report(
        labelled_df,
        search.model,
        folder,
        {"brands": brands, "best": search.best, "trials": search.trials},
    )


def first_study(facts: DataFrame, folder: str) -> DataFrame:
    """Run the full study, write its tables and models under ``folder`` and return the results in long format.

    Each row has a ``section``, a ``subject`` within that section, a ``statistic`` and its ``value``.
    """
    spark = facts.sparkSession
    tables = {
        "description": (describe_measures, ["source_year", "measure"]),
        "correlation": (corr_matrix, ["column_a", "column_b"]),
        "year_tests": (pairwise_ttests, ["year_a", "year_b"]),
        "region_tests": (
            partial(anova_table, by=["source_year"]),
            ["source_year", "term"],
        ),
    }
    models = {"ols": fit_ols, "lasso": fit_lasso_cv, "polynomial": fit_polynomial_grid}

    def build_table(name: str) -> DataFrame:
        compute, keys = tables[name]
        stats_df = compute(facts)
        write_csv(stats_df, f"{folder}/{name}")
        saved_df = read_csv(spark, f"{folder}/{name}", stats_df.schema)
        return _unpivot_statistics(
            (
                saved_df.filter(col("column_a") == TARGET)
                if name == "correlation"
                else saved_df
            ),
            name,
            keys,
        )

    def fit_model(name: str) -> DataFrame:
        report = models[name](facts, f"{folder}/{name}").report
        stats = {**report["test"], **report.get("best", {})}
        schema = ", ".join(["model string", *[f"{stat} double" for stat in stats]])
        return _unpivot_statistics(
            create_local_df(spark, [{"model": name, **stats}], schema),
            "models",
            ["model"],
        )

    tasks = [
        *[partial(build_table, name) for name in tables],
        *[partial(fit_model, name) for name in models],
    ]
    return reduce(DataFrame.union, run_in_parallel(tasks))


def _unpivot_statistics(
    df: DataFrame, section_name: str, keys: Sequence[str]
) -> DataFrame:
    value_columns = [
        col(column).cast("double") for column in df.columns if column not in keys
    ]
    wide_df = df.select(
        lit(section_name).alias("section"),
        concat_ws("|", *keys).alias("subject"),
        *value_columns,
    )
    return wide_df.unpivot(["section", "subject"], None, "statistic", "value")
