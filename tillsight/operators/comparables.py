"""Exact medians over the rows that fall within a band around each request.

A range join between requests and their comparable rows would be quadratic for a popular brand. Instead,
each group is aggregated into cells (row counts per axis and value pair), sorted by value and split into
leaves that fit in one task, and all searches in a leaf are resolved together. Most groups have a single
leaf. For larger groups, a search first descends a tree to the leaf containing its median: at each level,
running sums along the band axis give the number of in-band rows under each branch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from tillsight.operators.band_search import resolve_band_searches
from tillsight.operators.ordering import (
    range_partition_and_sort,
    with_position,
    with_running_sums,
)
from tillsight.operators.sampling import TEST_YEAR
from tillsight.runtime import join_group_summary, checkpoint
from tillsight.schema import CATEGORICAL_FEATURES, SHELF_DISTRIBUTION, TARGET

BAND_HALF_WIDTH = 5.0
CELLS_PER_LEAF = 2**17
BRANCHING_FACTOR = 16

# Sort order of sweep-line events at the same axis value. Both band bounds are inclusive.
OPENS, CELL, CLOSES = -1, 0, 1


def comparable_median(
    requests: DataFrame,
    facts: DataFrame,
    min_year: int = TEST_YEAR,
    half_width: float = BAND_HALF_WIDTH,
) -> DataFrame:
    """Return each request's count and median units of recent rows with its brand, region and similar distribution."""
    request_keys = checkpoint(
        requests.select("request_id", *CATEGORICAL_FEATURES, SHELF_DISTRIBUTION)
    )
    recent_facts = facts.filter(col("year") >= min_year)
    medians = band_medians(
        request_keys,
        recent_facts,
        CATEGORICAL_FEATURES,
        SHELF_DISTRIBUTION,
        TARGET,
        half_width,
    )
    return request_keys.join(
        medians, [*CATEGORICAL_FEATURES, SHELF_DISTRIBUTION], "left"
    ).select(
        "request_id",
        zeroifnull("n_rows").alias("n_rows"),
        col("median").alias("median_units"),
    )


def band_medians(
    queries: DataFrame,
    df: DataFrame,
    by: Sequence[str],
    axis_col: str,
    value_col: str,
    half_width: float,
    cells_per_leaf: int = CELLS_PER_LEAF,
) -> DataFrame:
    """Compute ``n_rows`` and the ``median`` of the rows in each query's group within ``half_width`` on ``axis_col``.

    Returns one row per distinct group and axis value in ``queries``. Empty bands are omitted.
    """
    cells = checkpoint(
        df.na.drop(subset=[*by, axis_col, value_col])
        .groupBy(
            *by,
            col(axis_col).cast("double").alias("_at"),
            col(value_col).cast("double").alias("_value"),
        )
        .agg(F.count("*").alias("_count"))
    )
    max_group_size = cells.groupBy(*by).count().agg(F.max("count")).first()[0] or 1
    branch_widths = _branch_widths((max_group_size - 1) // cells_per_leaf)
    leaves = (
        _partition_into_leaves(cells, by, cells_per_leaf)
        if branch_widths
        else cells.selectExpr("*", "0L AS _leaf")
    )

    # With an even row count, the two middle rows may be in different leaves, so search for each separately.
    bands = (
        queries.select(*by, col(axis_col).cast("double").alias("_center"))
        .na.drop()
        .distinct()
    )
    searches = bands.selectExpr(
        "*",
        "explode(array(0, 1)) AS _side",
        "0L AS _node",
        "0L AS _skipped",
        "bigint(NULL) AS n_rows",
    )
    for leaves_per_branch in branch_widths:
        searches = checkpoint(
            _descend_one_level(searches, leaves, by, half_width, leaves_per_branch)
        )

    middle_values = _search_leaves(searches, leaves, by, half_width, cells_per_leaf)
    return middle_values.groupBy(*by, col("_center").alias(axis_col), "n_rows").agg(
        avg("_value").alias("median")
    )


def _branch_widths(max_leaf_index: int) -> list[int]:
    """Return the number of leaves per branch at each tree level, starting from the root."""
    widths = []
    while BRANCHING_FACTOR ** len(widths) <= max_leaf_index:
        widths.insert(0, BRANCHING_FACTOR ** len(widths))
    return widths


def _partition_into_leaves(
    cells: DataFrame, by: Sequence[str], cells_per_leaf: int
) -> DataFrame:
    ranked = with_position(range_partition_and_sort(cells, ["_value", "_at"], by))
    return checkpoint(
        ranked.selectExpr(
            *cells.columns, f"(position - 1) DIV {cells_per_leaf} AS _leaf"
        )
    )


def _descend_one_level(
    searches: DataFrame,
    leaves: DataFrame,
    by: Sequence[str],
    half_width: float,
    leaves_per_branch: int,
) -> DataFrame:
    """Advance each search from its current node to the child that contains its target row."""
    branch_expr = f"_leaf DIV {leaves_per_branch}"
    cumulative_cols = [f"_up_to_{i}" for i in range(BRANCHING_FACTOR)]
    cell_events = leaves.groupBy(
        *by, expr(f"{branch_expr} DIV {BRANCHING_FACTOR} AS _node"), "_at"
    ).agg(
        lit(CELL).alias("_event"),
        *[
            expr(
                f"sum(IF({branch_expr} % {BRANCHING_FACTOR} <= {k}, _count, 0)) AS {name}"
            )
            for k, name in enumerate(cumulative_cols)
        ],
    )
    boundary_events = searches.withColumn(
        "_event", explode(lit([OPENS, CLOSES]))
    ).withColumn("_at", col("_center") + col("_event") * half_width)
    events = cell_events.unionByName(boundary_events, allowMissingColumns=True)
    running_sums = with_running_sums(
        range_partition_and_sort(events, ["_at", "_event", "_center"], [*by, "_node"]),
        cumulative_cols,
    )

    in_band_counts = array(
        *[expr(f"sum(_event * {name}_so_far)") for name in cumulative_cols]
    )
    branch_counts = (
        running_sums.filter(col("_event") != CELL)
        .groupBy(*searches.columns)
        .agg(in_band_counts.alias("_up_to"))
    )
    with_band_size = branch_counts.withColumn(
        "n_rows", coalesce("n_rows", array_max("_up_to"))
    )
    target_offset = expr("(n_rows - 1 + _side) DIV 2 - _skipped")
    skipped_counts = F.filter("_up_to", lambda count: count <= target_offset)
    updates = {
        "_node": col("_node") * BRANCHING_FACTOR + size(skipped_counts),
        "_skipped": col("_skipped") + zeroifnull(array_max(skipped_counts)),
    }
    return with_band_size.withColumns(updates).select(*searches.columns)


def _search_leaves(
    searches: DataFrame,
    leaves: DataFrame,
    by: Sequence[str],
    half_width: float,
    rows_per_bucket: int,
) -> DataFrame:
    """Cogroup searches with their leaves and resolve them in buckets of about ``rows_per_bucket`` cells and searches.

    Small leaves share a bucket. To limit skew, a leaf with more than ``rows_per_bucket`` searches is
    replicated and its searches are salted across the replicas.
    """
    leaf_keys = [*by, "_node"]
    replica_counts = searches.groupBy(*leaf_keys).agg(
        ceil(F.count("*") / rows_per_bucket).alias("_copies")
    )
    hot_leaves = checkpoint(replica_counts.filter("_copies > 1"))
    n_replicas = coalesce("_copies", lit(1))
    salted_searches = join_group_summary(searches, hot_leaves, leaf_keys).withColumn(
        "_copy", pmod(xxhash64("_center"), n_replicas)
    )
    replicated_leaves = join_group_summary(
        leaves.withColumnRenamed("_leaf", "_node"), hot_leaves, leaf_keys
    ).withColumn("_copy", explode(sequence(lit(0), n_replicas - 1)))
    n_buckets = 1 + searches.select().union(leaves.select()).count() // rows_per_bucket

    def group_by_bucket(df: DataFrame, *columns: str) -> GroupedData:
        keyed = df.select(*columns, to_json(struct(*leaf_keys, "_copy")).alias("_key"))
        return keyed.withColumn("_bundle", pmod(xxhash64("_key"), n_buckets)).groupBy(
            "_bundle"
        )

    output_schema = searches.selectExpr(
        *by, "_center", "n_rows", "double(NULL) AS _value"
    ).schema
    cogrouped = group_by_bucket(salted_searches, *searches.columns).cogroup(
        group_by_bucket(replicated_leaves, "_at", "_value", "_count")
    )
    return cogrouped.applyInArrow(
        lambda search_table, cell_table: resolve_band_searches(
            search_table, cell_table, half_width
        ).select(output_schema.names),
        output_schema,
    )
