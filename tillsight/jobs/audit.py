"""Data quality reports on raw source files. These jobs neither read nor build the fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    get,
    inline,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from tillsight.operators import audit
from tillsight.runtime import checkpoint, run_in_parallel
from tillsight.schema import EXTRACT_SCHEMA, HEADER_SCHEMA
from tillsight.sources.reports import read_report_df, section, write_report
from tillsight.sources.tables import read_input
from tillsight.sources.workbooks import DecodedWorkbooks

_COUNTS = ", ".join(f"{name}: bigint" for name in audit.AUDIT_COUNTS)
_REPORT_SCHEMA = (
    "drift array<struct<source_year: int, missing_headers: array<string>, extra_headers: array<string>>>, "
    f"years array<struct<source_year: int, {_COUNTS}, n_columns: int>>, totals struct<{_COUNTS}>"
)
_FILE_COUNTS = ("rows_raw", "duplicate_rows", "rollup_rows", "null_cells")


def audit_raw(
    spark: SparkSession, extract_path: str, headers_path: str, report_path: str
) -> DataFrame:
    """Audit the yearly files, write a nested JSON report and return its metrics as a DataFrame."""
    counts_df, headers_df = run_in_parallel(
        [
            partial(
                checkpoint,
                audit.audit_counts(read_input(spark, extract_path, EXTRACT_SCHEMA)),
            ),
            partial(
                checkpoint,
                audit.collect_headers_by_year(
                    read_input(spark, headers_path, HEADER_SCHEMA)
                ),
            ),
        ]
    )
    yearly_df = counts_df.join(headers_df, "source_year", "left").withColumn(
        "n_columns", zeroifnull(array_size("headers"))
    )
    drift_df = (
        audit.with_header_drift(
            yearly_df, audit.baseline_headers(headers_df, ["source_year"])
        )
        .select("source_year", "missing_headers", "extra_headers")
        .filter(size("missing_headers") + size("extra_headers") > 0)
    )
    tables = {
        "baseline": headers_df.orderBy("source_year").limit(1),
        "drift": drift_df.orderBy("source_year"),
        "years": yearly_df.drop("headers").orderBy("source_year"),
        "totals": audit.audit_totals(counts_df),
    }
    report = dict(
        zip(
            tables,
            run_in_parallel(partial(section, df) for df in tables.values()),
            strict=True,
        )
    )
    single_row_sections = {
        name: next(iter(report[name]), None) for name in ("baseline", "totals")
    }
    write_report(spark, report_path, {**report, **single_row_sections})
    return read_audit(spark, report_path)


def read_audit(spark: SparkSession, report_path: str) -> DataFrame:
    """Read an audit report as one row per year plus a 'total' row. Header lists are '|'-delimited."""
    report_df = read_report_df(spark, report_path, _REPORT_SCHEMA)
    year_drift = get(
        F.filter("drift", lambda entry: entry["source_year"] == col("source_year")), 0
    )
    yearly_df = report_df.select("drift", inline("years")).select(
        col("source_year").cast("string").alias("scope"),
        *audit.AUDIT_COUNTS,
        "n_columns",
        *[
            concat_ws("|", year_drift[name]).alias(name)
            for name in ("missing_headers", "extra_headers")
        ],
    )
    return yearly_df.unionByName(
        report_df.select(lit("total").alias("scope"), "totals.*"),
        allowMissingColumns=True,
    )


def audit_workbooks(workbooks: DecodedWorkbooks, report_path: str) -> DataFrame:
    """Write each file's status and counts as JSON Lines, then read the report back and return it.

    The counts are null for a file whose data sheet could not be read.
    """
    # A struct join key is null-safe, so rows still match when source_year is null.
    join_key = struct("file_name", "source_year")
    counts_df = audit.audit_counts(workbooks.rows(), ["file_name", "source_year"])
    has_sheet = col("headers").isNotNull()
    report_df = (
        workbooks.verdicts()
        .withColumn("origin", join_key)
        .join(
            counts_df.select(join_key.alias("origin"), *_FILE_COUNTS), "origin", "left"
        )
        .select(
            "file_name",
            "source_year",
            "status",
            "reason",
            array_size("headers").alias("n_columns"),
            *[when(has_sheet, zeroifnull(name)).alias(name) for name in _FILE_COUNTS],
        )
    )
    report_df.write.json(report_path, mode="overwrite")
    return report_df.sparkSession.read.schema(report_df.schema).json(report_path)
