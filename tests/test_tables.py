"""Test the shuffle width and storage size of partitioned table writes."""

import re

from tests.support import physical_plan
from tillsight.sources.tables import PartitionedTable


def test_measures_are_shuffled_as_one_array_and_stored_unchanged(
    spark, tmp_path, monkeypatch
):
    def spy_write(self):
        plans.append(physical_plan(self))
        return original_write.fget(self)

    values = [
        (0.1, "b", None, -0.0, 2018),
        (float("nan"), "a", 2.5, 1e38, 2018),
        (None, None, None, None, 2019),
    ]
    df = spark.createDataFrame(
        values, "units float, upc string, price float, volume float, year int"
    )
    plans, original_write = [], type(df).write
    monkeypatch.setattr(type(df), "write", property(spy_write))
    table = PartitionedTable(spark, str(tmp_path), df.schema, ("year",), ("upc",))
    table.overwrite(df)
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plans[0]) == ["3"]
    assert sorted(map(repr, table.read().collect())) == sorted(map(repr, df.collect()))
    assert [row.upc for row in table.read().filter("year = 2018").collect()] == [
        "a",
        "b",
    ]


def test_table_after_upsert_is_smaller_than_two_plain_parquet_copies(spark, tmp_path):
    def parquet_bytes(subdir: str) -> int:
        return sum(
            file.stat().st_size for file in (tmp_path / subdir).rglob("*.parquet")
        )

    columns = [
        "lpad(id, 13, '0') AS upc",
        "float(pmod(hash(id), 5000)) AS units",
        "2018 AS year",
    ]
    df = spark.range(0, 20_000, numPartitions=1).selectExpr(*columns)
    df.write.parquet(str(tmp_path / "plain"))
    table = PartitionedTable(
        spark, str(tmp_path / "table"), df.schema, ("year",), ("upc",)
    )
    table.overwrite(df)
    table.upsert(spark.range(19_999, 20_001).selectExpr(*columns), ["upc"])
    assert table.read().count() == 20_001 and parquet_bytes(
        "table"
    ) < 1.6 * parquet_bytes("plain")
