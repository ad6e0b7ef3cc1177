"""Test helpers for running plans and SQL against a data directory and comparing the results."""

import math
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cached_property

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.data_sets import TABLE_SCHEMAS
from tillsight.plans.catalog import PLANS
from tillsight.plans.inputs_sql import FACTS

CONCURRENT_PLANS = 6


class PlanRuns(ThreadPoolExecutor):
    """Run plans against one data directory and cache their results. Plans run concurrently to keep the cores busy."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(CONCURRENT_PLANS)
        self.spark, self.folder = spark, folder
        self._runs: dict[str, Future] = {}

    def __exit__(self, *exc_info) -> None:
        self.shutdown(cancel_futures=True)

    def start(self, names: Iterable[str]) -> "PlanRuns":
        self._runs |= {
            name: self.submit(self._run, name)
            for name in names
            if name not in self._runs
        }
        return self

    def table(self, name: str) -> pa.Table:
        return self.start([name])._runs[name].result()[0]

    def physical_plan(self, name: str) -> str:
        return self.start([name])._runs[name].result()[1]

    def frame(self, name: str) -> pd.DataFrame:
        return to_pandas(self.table(name))

    def row(self, name: str) -> dict:
        (record,) = to_records(self.table(name))
        return record

    def sql(self, query: str) -> pd.DataFrame:
        return to_pandas(run_sql(query, self.folder))

    @cached_property
    def facts(self) -> pd.DataFrame:
        """The cleaned fact rows computed by DuckDB, with the target column renamed to ``actual``."""
        return self.sql(f"WITH {FACTS} SELECT * RENAME (units AS actual) FROM facts")

    def _run(self, name: str) -> tuple[pa.Table, str]:
        result = PLANS[name](self.spark, self.folder)
        return result.toArrow(), physical_plan(result)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas, upcasting float32 columns to float64 as Spark does before any arithmetic."""
    pdf = (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()
    return pdf.astype(dict.fromkeys(pdf.select_dtypes("float32"), "float64"))


def to_records(data: DataFrame | pa.Table | pd.DataFrame) -> list[dict]:
    if isinstance(data, pd.DataFrame):
        data = pa.Table.from_pandas(data, preserve_index=False)
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def to_sorted_tuples(
    data: DataFrame | pa.Table | pd.DataFrame | list[tuple],
) -> list[tuple]:
    """Return the rows as tuples, sorted so that floating-point noise does not affect the order."""

    def sort_key(row: tuple) -> tuple[list[str], list[float]]:
        exact_values = [
            "" if isinstance(value, float) and not math.isnan(value) else str(value)
            for value in row
        ]
        return exact_values, [
            round(value, 6)
            for value in row
            if isinstance(value, float) and not math.isnan(value)
        ]

    return sorted(
        (
            data
            if isinstance(data, list)
            else [tuple(row.values()) for row in to_records(data)]
        ),
        key=sort_key,
    )


def assert_same_rows(actual, expected, rel: float = 1e-9, margin: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=rel, abs_tol=margin) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query's output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, data_dir)
    actual_schema, expected_schema = (
        [(field.name, field.type.id) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_row_counts(collected_df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle of an already collected DataFrame."""
    counts = []
    stack = [collected_df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        elif node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
    return counts
