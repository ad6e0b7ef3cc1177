"""Model-ready feature matrices for use outside this package.

Features are stored as one sparse MLlib vector per row, with their names in a sidecar file. Separate columns
are impractical: there can be thousands, and Spark cannot distinguish names that differ only in case.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit

from tillsight.ml.design import Design, FeatureLayout
from tillsight.ml.encoding import learn_design, learn_designs
from tillsight.operators.sampling import TEST_YEAR, split_by_year, with_temporal_split
from tillsight.runtime import run_in_parallel
from tillsight.sources.reports import read_report_df, write_report

DUMMY_COLUMNS = ("geography", "brand", "year")


def write_matrix(
    rows: DataFrame, design: Design, keep: Sequence[str], path: str
) -> None:
    """Write the ``keep`` columns and ``features`` vector to ``path/rows``, and feature names to ``path/inputs.json``."""
    design.with_vector(rows).select(*keep, "features").write.parquet(
        f"{path}/rows", mode="overwrite"
    )
    write_report(
        rows.sparkSession, f"{path}/inputs.json", {"names": design.vector_names}
    )


def fit_dummy_encoding(
    facts: DataFrame, columns: Sequence[str] = DUMMY_COLUMNS
) -> Design:
    """Fit a one-hot encoding of every non-null value in the columns, without pooling or dropping categories."""
    return learn_design(
        facts, FeatureLayout(numeric=(), categorical=tuple(columns), min_frequency=None)
    )


def write_dummies(facts: DataFrame, design: Design, path: str) -> None:
    """Write the facts with the design's categorical columns replaced by their one-hot encoding."""
    write_matrix(
        facts,
        design,
        [name for name in facts.columns if name not in design.layout.categorical],
        path,
    )


def write_design_matrices(
    rows: DataFrame,
    layouts: Mapping[str, FeatureLayout],
    folder: str,
    test_year: int = TEST_YEAR,
) -> None:
    """Write each layout's matrix with ``split`` and ``actual``. Encodings are fitted on the training years only."""
    designs = learn_designs(split_by_year(rows, test_year)[0], layouts.values(), [None])
    encodable_df = with_temporal_split(rows, test_year).filter(
        lit(all(design.n_rows for design in designs.values()))
    )
    run_in_parallel(
        partial(
            write_matrix,
            encodable_df,
            designs[layout, None],
            ["split", "actual"],
            f"{folder}/{name}",
        )
        for name, layout in layouts.items()
    )


def profile_matrix(spark: SparkSession, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Profile a saved matrix by group and feature: row count, non-zero count, absolute sum and sum of squares."""
    summary = Summarizer.metrics("count", "numNonZeros", "normL1", "normL2").summary(
        col("features")
    )
    # Group by a constant so that an empty matrix yields no rows; a global MLlib aggregate would fail.
    summary_df = (
        spark.read.parquet(f"{path}/rows")
        .groupBy(lit("matrix"), *by)
        .agg(summary.alias("figures"))
    )
    feature_stats = [
        vector_to_array(col("figures")[name]).alias(name)
        for name in ("numNonZeros", "normL1", "normL2")
    ]
    feature_names = read_report_df(
        spark, f"{path}/inputs.json", "names array<string>"
    ).scalar()
    arrays_df = summary_df.select(
        *by,
        col("figures.count").alias("n_rows"),
        feature_names.alias("input_name"),
        *feature_stats,
    )
    return arrays_df.select(
        *by,
        "n_rows",
        inline(arrays_zip("input_name", "numNonZeros", "normL1", "normL2")),
    ).select(
        *by,
        "input_name",
        "n_rows",
        col("numNonZeros").cast("bigint").alias("n_nonzero"),
        col("normL1").alias("sum_abs"),
        (col("normL2") ** 2).alias("sum_squares"),
    )
