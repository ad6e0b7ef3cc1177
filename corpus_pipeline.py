"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the output of the previous stage, and the data directory, which also contains the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import plans
from tillsight.llm.decontamination import drop_contaminated
from tillsight.llm.mixing import cyclic_weights, mix_sources
from tillsight.llm.near_duplicates import MinHash, drop_near_duplicates
from tillsight.llm.toxicity import drop_toxic
from tillsight.runtime import materialize, scratch_tables
from tillsight.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and drop those it flags. Null and empty texts are kept."""
    return drop_toxic(docs, plans.fit_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% similarity over five-word shingles, keeping the smallest id in each cluster.

    Texts without words are not treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, MinHash(threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, plans.table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 5, 2 and 1, using each document at most three times.

    Texts without words are dropped.
    """
    return mix_sources(docs, cyclic_weights(plans.SOURCE_WEIGHTS))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files and return each row's offset in them."""
    return plans.token_checksums(docs, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory.

    Token files are written to ``folder``, which defaults to a new subdirectory of the shared directory.
    """
    docs = plans.table(spark, sf_dir, "documents")
    with scratch_tables(spark) as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(encode(spark, docs, sf_dir, folder))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of documents, labels and benchmark as Parquet",
    )
    parser.add_argument("--out", required=True, help="a new folder for the token files")
    parser.add_argument(
        "--master",
        help="the Spark master; by default the one given to spark-submit, else local",
    )
    args = parser.parse_args(argv)
    result_df = run(build_session(args.master), args.data, args.out)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
