"""Convert fitted trees to an MLlib model that scores in the JVM and can be exported like any other."""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from tillsight.ml.trees import BinnedColumn, Tree
from tillsight.runtime import run_in_parallel, create_local_df, scratch_folder
from tillsight.sources import files

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def build_gbt_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    weights: Sequence[float],
    columns: Sequence[BinnedColumn],
    n_features: int,
    params: Mapping[str, Any],
) -> GBTRegressionModel:
    """Build a GBT model from weighted trees. MLlib only accepts existing trees through its persistence format."""

    def build_metadata(
        class_name: str, param_map: Mapping[str, Any], **extra: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": class_name,
                "paramMap": param_map,
                "defaultParamMap": {},
                **extra,
            }
        )

    def write_parquet(path: str, records: list[dict], schema: str) -> None:
        create_local_df(spark, records, schema).coalesce(1).write.parquet(path)

    tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
    model_metadata = build_metadata(
        "GBTRegressionModel",
        {**params, "impurity": "variance"},
        numFeatures=n_features,
        numTrees=len(trees),
    )
    tree_records = [
        {"treeID": i, "metadata": tree_metadata, "weights": weight}
        for i, weight in enumerate(weights)
    ]
    node_records = [
        {"treeID": i, "nodeData": node}
        for i, tree in enumerate(trees)
        for node in _iter_node_records(tree, columns)
    ]
    with scratch_folder(spark) as folder:
        tables = [
            (f"{folder}/treesMetadata", tree_records, _TREE_SCHEMA),
            (f"{folder}/data", node_records, _NODE_SCHEMA),
        ]
        run_in_parallel(partial(write_parquet, *table) for table in tables)
        files.write_text(spark, f"{folder}/metadata/part-00000", model_metadata)
        return GBTRegressionModel.load(folder)


def _iter_node_records(tree: Tree, columns: Sequence[BinnedColumn]) -> Iterator[dict]:
    """Yield MLlib node records, without variance: predictions and importances only need counts, means and gains."""
    splits_by_node = {split.node: split for split in tree.splits}
    for node, (count, mean) in enumerate(zip(tree.counts, tree.means, strict=True)):
        gain = -1.0
        children = (-1, -1)
        feature_index = -1
        threshold = []
        if split := splits_by_node.get(node):
            column = columns[split.column]
            gain = split.gain
            children = (split.left, split.left + 1)
            feature_index = column.feature + (split.bin if split.is_indicator else 0)
            threshold = [0.5 if split.is_indicator else float(column.edges[split.bin])]
        yield {
            "id": node,
            "prediction": mean,
            "impurity": 0.0,
            "impurityStats": [count, count * mean, count * mean * mean],
            "rawCount": int(count),
            "gain": gain,
            "leftChild": children[0],
            "rightChild": children[1],
            "split": {
                "featureIndex": feature_index,
                "leftCategoriesOrThreshold": threshold,
                "numCategories": -1,
            },
        }
