"""Analysis jobs that write the dashboard marts, chart data and statistical test report.

``facts`` is scanned once per output, a few columns at a time, so it should be a materialized table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tillsight.operators import marts
from tillsight.operators.correlation import vif_report
from tillsight.operators.significance import (
    anova_oneway,
    pairwise_ttests,
    summarize_tests,
)
from tillsight.runtime import run_in_parallel
from tillsight.schema import PROMOTED_UNITS, SHELF_PRICE, TARGET
from tillsight.sources.delimited import read_csv_or_empty, write_csv
from tillsight.sources.reports import read_report_df, section, write_report

Aggregation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mart:
    """A data mart definition: the aggregation that builds it and the schema of its CSV files."""

    build: Aggregation
    keys: dict[str, str]
    measures: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {dtype}" for name, dtype in {**self.keys, **self.measures}.items()
        )


MARTS = {
    "regional_by_year": Mart(
        marts.regional_by_year,
        {"geography": "string", "year": "smallint"},
        {"mean_units": "double", "total_units": "double", "n_rows": "bigint"},
    ),
    "brand_by_year": Mart(
        marts.brand_by_year,
        {"brand": "string", "year": "smallint"},
        {"mean_units": "double", "total_units": "double"},
    ),
    "weekly_trend": Mart(
        marts.weekly_trend,
        {"year": "smallint", "week": "smallint"},
        {"mean_units": "double"},
    ),
    "price_elasticity": Mart(
        marts.price_elasticity,
        {"price_decile": "int"},
        {"mean_price": "double", "mean_units": "double", "n_rows": "bigint"},
    ),
    "merch_split": Mart(
        marts.merch_split,
        {"geography": "string", "year": "smallint"},
        {"units_no_merch": "double", "units_any_merch": "double"},
    ),
}
MART_INPUTS = (
    "geography",
    "brand",
    "year",
    "week",
    TARGET,
    PROMOTED_UNITS,
    SHELF_PRICE,
)

CHARTS = {
    "region_mean": marts.region_mean,
    "year_mean": marts.year_mean,
    "top_brands": marts.top_brands,
}

SUMMARY_SCHEMA = (
    "anova_f double, anova_p double, n_tests bigint, min_p double, n_significant_raw bigint, "
    "n_significant_bonferroni bigint, n_significant_bh bigint, max_vif double"
)


def _write_tables(
    facts: DataFrame, tables: dict[str, Aggregation], folder: str
) -> None:
    def write_table(name: str) -> None:
        write_csv(tables[name](facts), f"{folder}/{name}")

    run_in_parallel(partial(write_table, name) for name in tables)


def write_marts(facts: DataFrame, folder: str) -> None:
    """Write the five marts as CSV files under ``folder``, overwriting existing output."""
    _write_tables(facts, {name: mart.build for name, mart in MARTS.items()}, folder)


def read_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a mart with its declared schema, returning an empty DataFrame if it does not exist yet."""
    return read_csv_or_empty(spark, f"{folder}/{name}", MARTS[name].schema)


def read_marts_long(spark: SparkSession, folder: str) -> DataFrame:
    """Read all marts in long format: one row per mart row and measure, with keys concatenated using '|'."""

    def unpivot_mart(name: str, mart: Mart) -> DataFrame:
        id_columns = [lit(name).alias("mart"), concat_ws("|", *mart.keys).alias("cell")]
        value_columns = [col(measure).cast("double") for measure in mart.measures]
        wide_df = read_mart(spark, folder, name).select(*id_columns, *value_columns)
        return wide_df.unpivot(["mart", "cell"], None, "measure", "value")

    return reduce(
        DataFrame.union, [unpivot_mart(name, mart) for name, mart in MARTS.items()]
    )


def analyse(facts: DataFrame, folder: str) -> DataFrame:
    """Write ``marts``, ``charts`` and ``analysis.json`` under ``folder`` and return the report summary."""

    def run_region_anova() -> dict:
        records = section(
            anova_oneway(facts).select(
                col("f_stat").alias("anova_f"), col("p_value").alias("anova_p")
            )
        )
        return records[0] if records else {"anova_f": None, "anova_p": None}

    def run_year_ttests() -> tuple[list[dict], dict]:
        ttests_df = pairwise_ttests(facts)
        return (
            section(ttests_df.orderBy("year_a", "year_b")),
            section(summarize_tests(ttests_df))[0],
        )

    anova, (ttests, ttest_summary), vifs, _, _ = run_in_parallel(
        [
            run_region_anova,
            run_year_ttests,
            lambda: section(vif_report(facts)),
            partial(write_marts, facts, f"{folder}/marts"),
            partial(_write_tables, facts, CHARTS, f"{folder}/charts"),
        ]
    )
    report = {
        "summary": {**anova, **ttest_summary, "max_vif": vifs[0]["vif"]},
        "year_tests": ttests,
        "vif": vifs,
    }
    write_report(facts.sparkSession, f"{folder}/analysis.json", report)
    return read_summary(facts.sparkSession, folder)


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the single-row summary from the analysis report under ``folder``."""
    return read_report_df(
        spark, f"{folder}/analysis.json", f"summary struct<{SUMMARY_SCHEMA}>"
    ).select("summary.*")
