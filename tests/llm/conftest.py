from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tillsight.llm import plans

CORPUS_PLANS = (
    corpus_pipeline.run,
    plans.benchmark_overlap,
    plans.near_duplicate_groups,
    plans.source_mix,
    plans.stratified_shards,
    plans.page_texts,
    plans.token_stream,
    plans.toxicity_scores,
    plans.url_verdicts,
    plans.nearest_vectors,
)


@pytest.fixture(scope="session")
def result_of(spark, delivered_dir):
    """Look up a plan's result on the sf0.01 dataset. All plans are submitted up front to keep the cores busy."""
    with ThreadPoolExecutor(3) as pool:
        futures = {
            plan: pool.submit(lambda plan=plan: plan(spark, delivered_dir).toArrow())
            for plan in CORPUS_PLANS
        }
        yield lambda plan: futures[plan].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def delivered_rows(delivered_dir):
    """Return a function that reads selected columns of an sf0.01 table as tuples."""

    def read_rows(table: str, *columns: str) -> list[tuple]:
        rows = pq.read_table(
            f"{delivered_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
        return [tuple(row.values()) for row in rows]

    return read_rows
