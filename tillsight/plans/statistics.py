"""Significance tests for differences between regions and years, and correlation analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs.analysis import analyse
from tillsight.operators import cleaning, correlation, selection, significance
from tillsight.plans import ingest, inputs
from tillsight.runtime import get_unique_work_dir
from tillsight.schema import (
    DISTRIBUTION_FEATURES,
    NUMERIC_FEATURES,
    PRICE_FEATURES,
    TARGET,
)


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, write marts, chart data and the analysis report, and return its summary."""
    return analyse(
        ingest.build_dataset(spark, data_dir), get_unique_work_dir(spark, "analysis")
    )


def anova_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA of unit sales by region and return one row with the F-statistic and p-value."""
    return significance.anova_oneway(inputs.facts(spark, data_dir, "geography", TARGET))


def anova_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ANOVA table for unit sales by region."""
    return significance.anova_table(inputs.facts(spark, data_dir, "geography", TARGET))


def anova_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ANOVA table for unit sales by region within each source year."""
    facts = inputs.facts(spark, data_dir, "source_year", "geography", TARGET)
    return significance.anova_table(facts, by=["source_year"])


def group_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and variance of unit sales for each pair of calendar years."""
    return significance.year_pairs(inputs.facts(spark, data_dir, "year", TARGET))


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test for each pair of calendar years, returning group statistics and unadjusted p-values."""
    return significance.with_welch_test(group_pairs(spark, data_dir))


def pairwise_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise t-tests of mean unit sales between years, corrected for multiple comparisons."""
    return significance.pairwise_ttests(inputs.facts(spark, data_dir, "year", TARGET))


def adjust_bonferroni(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bonferroni-adjusted p-values for each pair of years, controlling the family-wise error rate."""
    return pairwise_ttests(spark, data_dir).select(
        "year_a", "year_b", "p_value", "p_bonferroni"
    )


def adjust_bh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Benjamini-Hochberg-adjusted p-values for each pair of years, controlling the false discovery rate."""
    return pairwise_ttests(spark, data_dir).select(
        "year_a", "year_b", "p_value", "p_bh", "significant_bh"
    )


def brand_year_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test year-over-year changes in unit sales per brand and region, controlling the false discovery rate."""
    return significance.year_shifts(
        inputs.facts(spark, data_dir, "brand", "geography", "year", TARGET)
    )


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all numeric columns, to identify sales predictors and target leakage."""
    return correlation.corr_matrix(inputs.load_full_facts(spark, data_dir))


def corr_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the raw measures, using pairwise-complete observations."""
    return correlation.corr_pairwise(
        cleaning.filter_reportable_rows(inputs.extract(spark, data_dir))
    )


def vif_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each numeric feature."""
    return correlation.vif_report(inputs.facts(spark, data_dir, *NUMERIC_FEATURES))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with a missing price or distribution feature, for analyses that must not use imputed zeros."""
    return selection.drop_incomplete(
        inputs.extract(spark, data_dir), [*PRICE_FEATURES, *DISTRIBUTION_FEATURES]
    )
