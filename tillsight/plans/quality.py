"""Data quality plans for auditing the raw files and profiling the cleaned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tillsight.jobs import audit as audit_jobs
from tillsight.operators import audit, profiling
from tillsight.plans import inputs
from tillsight.runtime import materialize, spread, get_unique_work_dir
from tillsight.schema import GRAIN, TARGET
from tillsight.sources.reports import read_report_df, section, write_report
from tillsight.sources.workbooks import DecodedWorkbooks, decode_workbooks


def _load_decoded_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_workbooks(spread(inputs.table(spark, data_dir, "workbooks")))


def audit_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data quality report for the yearly files and return its per-year and total metrics."""
    extract_path = inputs.path(data_dir, "pos_extract")
    headers_path = inputs.path(data_dir, "sheet_headers")
    return audit_jobs.audit_raw(
        spark,
        extract_path,
        headers_path,
        f"{get_unique_work_dir(spark, 'audit')}/audit.json",
    )


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, duplicates, rollup rows and null cells in each yearly file."""
    return audit.audit_counts(inputs.extract(spark, data_dir)).drop("nulls")


def audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, duplicates, rollup rows and null cells across all yearly files."""
    return audit.audit_totals(audit_counts(spark, data_dir))


def json_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each file's null counts by column to a nested JSON report and read it back as flattened rows."""
    file_stats_df = audit.audit_counts(inputs.extract(spark, data_dir)).select(
        "source_year", "rows_raw", "nulls"
    )
    report_path = f"{get_unique_work_dir(spark, 'report')}/nulls.json"
    write_report(spark, report_path, {"files": section(file_stats_df)})
    report_df = read_report_df(
        spark, report_path, f"files array<{file_stats_df.schema.simpleString()}>"
    )
    return report_df.select(inline("files")).select(
        "source_year", "rows_raw", inline("nulls")
    )


def audit_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived workbook can be loaded and summarize its contents."""
    workbooks = DecodedWorkbooks(materialize(_load_decoded_workbooks(spark, data_dir)))
    return audit_jobs.audit_workbooks(
        workbooks, get_unique_work_dir(spark, "audit")
    ).drop("reason")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived workbook's missing and extra headers relative to the earliest workbook."""
    return audit.schema_drift(
        materialize(
            DecodedWorkbooks(_load_decoded_workbooks(spark, data_dir)).with_sheet()
        )
    )


def cleaning_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and values imputed by each cleaning rule, per yearly file."""
    return audit.cleaning_effects(inputs.extract(spark, data_dir))


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct week labels and their dates, to detect unparseable labels and weeks that span files."""
    return audit.week_calendar(inputs.extract(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and percentage per column for each yearly file."""
    return audit.null_profile(inputs.extract(spark, data_dir))


def null_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each combination of null columns."""
    return audit.null_blocks(inputs.extract(spark, data_dir))


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the national rollup rows dropped during cleaning against the sum of the regional rows."""
    return audit.rollup_reconciliation(inputs.extract(spark, data_dir))


def brand_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product description to the brand derived from its first two words, with its unit sales."""
    return profiling.brand_map(
        inputs.facts(spark, data_dir, "product_description", "upc", TARGET)
    )


def grain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the cleaned table and whether it is unique by region, product and week."""
    return profiling.grain_profile(inputs.facts(spark, data_dir, *GRAIN, "brand"))


def approx_grain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of products, brands and keys per year, as a cheap routine check."""
    return profiling.approx_grain_profile(
        inputs.facts(spark, data_dir, *GRAIN, "year", "brand")
    )


def grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are still duplicated after cleaning and are therefore counted more than once."""
    fingerprinted_df = inputs.facts(
        spark, data_dir, *GRAIN, "source_year", TARGET, profiling.measure_fingerprint()
    )
    return profiling.grain_conflicts(fingerprinted_df)


def measure_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how closely the measures satisfy their arithmetic identities in each yearly file."""
    return profiling.measure_identities(
        inputs.facts(spark, data_dir, "source_year", *profiling.IDENTITY_MEASURES)
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for non-promoted revenue, units and price per yearly file."""
    return profiling.describe_measures(
        inputs.facts(spark, data_dir, "source_year", *profiling.DESCRIBED_MEASURES)
    )


def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for all twenty measures per yearly file."""
    return profiling.approx_measure_quartiles(inputs.load_full_facts(spark, data_dir))


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, mean, maximum and share of zeros for the target column."""
    return profiling.target_profile(inputs.facts(spark, data_dir, TARGET))


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct years, regions and brands available as filter values."""
    return profiling.distinct_members(
        inputs.facts(spark, data_dir, *profiling.DIMENSIONS)
    )
