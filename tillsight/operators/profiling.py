"""Data profiling for the cleaned fact table: grain, dimension members and measure distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    kll_sketch_get_quantile_double,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillsight.functions.fingerprints import fingerprint
from tillsight.functions.numeric import sum_or_zero
from tillsight.operators.cleaning import with_brand
from tillsight.operators.ordering import with_row_number
from tillsight.operators.quantiles import (
    COUNT,
    VALUE,
    histogram_quantiles,
    sorted_histogram,
)
from tillsight.runtime import join_group_summary, checkpoint
from tillsight.schema import GRAIN, MEASURES, SHELF_PRICE, TARGET

DESCRIBED_MEASURES = ("dollar_sales_no_merch", TARGET, SHELF_PRICE)
DIMENSIONS = ("year", "geography", "brand")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error below 1%.
SKETCH_PRECISION = 14

# KLL sketches of this size have a normalized rank error below 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384

# Arithmetic identities between measures, as (left side, right side). They are why most measures leak the target.
MEASURE_IDENTITIES = {
    "plain_dollars": (
        "dollar_sales_no_merch",
        "unit_sales_no_merch * price_per_unit_no_merch",
    ),
    "promoted_dollars": (
        "dollar_sales_any_merch",
        "unit_sales_any_merch * price_per_unit_any_merch",
    ),
    "target_units": ("unit_sales_no_merch", "base_unit_sales + incremental_units"),
    "all_units": (
        "unit_sales_no_merch + unit_sales_any_merch",
        "base_unit_sales + incremental_units",
    ),
}
_IDENTITY_TOKENS = {
    token
    for sides in MEASURE_IDENTITIES.values()
    for side in sides
    for token in side.split()
}
IDENTITY_MEASURES = tuple(name for name in MEASURES if name in _IDENTITY_TOKENS)


def has_key() -> Column:
    """Return a predicate that is true when both the region and product keys are non-null."""
    return col("geography").isNotNull() & col("upc").isNotNull()


def _quartile_columns() -> list[Column]:
    return [col("quantiles")[i].alias(name) for i, name in enumerate(QUARTILES)]


def _cast_measures_to_double(
    facts: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return facts.selectExpr(*by, *[f"double({name}) AS {name}" for name in measures])


def grain_profile(facts: DataFrame) -> DataFrame:
    """Return one row with the table's cardinalities and whether region, product and week form a unique key."""
    key_counts = facts.groupBy(*GRAIN).agg(count("*").alias("copies"))
    brand_count = facts.agg(count_distinct("brand").alias("n_brands"))
    table_stats = key_counts.agg(
        sum_or_zero(col("copies")).alias("n_rows"),
        count_distinct("geography").alias("n_regions"),
        count_distinct("upc").alias("n_upcs"),
        count_distinct("week_ending").alias("n_weeks"),
        F.min("week_ending").alias("first_week"),
        F.max("week_ending").alias("last_week"),
        sum_or_zero(when(~has_key(), col("copies"))).alias("null_key_rows"),
        count_if(has_key()).alias("n_keys"),
        count_if(has_key() & (col("copies") > 1)).alias("repeated_keys"),
    )
    return join_group_summary(table_stats, brand_count).select(
        "n_rows",
        "n_regions",
        "n_upcs",
        "n_brands",
        "n_weeks",
        "first_week",
        "last_week",
        "null_key_rows",
        "n_keys",
        "repeated_keys",
        (col("repeated_keys") == 0).alias("is_unique"),
    )


def approx_grain_profile(
    facts: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Estimate distinct product, brand and key counts per year and overall. Only sketches are shuffled."""
    # Hash the values first because the sketch ignores empty strings.
    sketch_inputs = {
        "n_upcs": when(col("upc").isNotNull(), xxhash64("upc")),
        "n_brands": xxhash64("brand"),
        "n_keys": when(has_key(), xxhash64(*GRAIN)),
    }
    yearly = facts.groupBy("year").agg(
        count("*").alias("n_rows"),
        *[
            hll_sketch_agg(value, precision).alias(name)
            for name, value in sketch_inputs.items()
        ],
    )
    overall = yearly.agg(
        lit("all").alias("scope"),
        sum_or_zero(col("n_rows")).alias("n_rows"),
        *[hll_union_agg(name).alias(name) for name in sketch_inputs],
    )
    sketches = yearly.select(
        col("year").cast("string").alias("scope"), "n_rows", *sketch_inputs
    ).unionByName(overall)
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_inputs}
    )


def measure_fingerprint() -> Column:
    """Return a ``version`` fingerprint column that is equal for rows with identical values in all twenty measures."""
    return struct(*fingerprint(MEASURES).values()).alias("version")


def grain_conflicts(fingerprinted_facts: DataFrame) -> DataFrame:
    """Find duplicate keys and report whether their rows differ in :func:`measure_fingerprint`.

    Rows are pre-aggregated per version and per file, which distributes a hot key across all tasks.
    """
    return (
        fingerprinted_facts.filter(has_key())
        .groupingSets(
            [[*GRAIN, "version"], [*GRAIN, "source_year"]],
            *GRAIN,
            "version",
            "source_year",
        )
        .agg(count("*").alias("copies"), F.min(TARGET).cast("double").alias("units"))
        .groupBy(*GRAIN)
        .agg(
            F.sum(when(col("version").isNotNull(), col("copies"))).alias("n_rows"),
            count("source_year").alias("n_files"),
            count("version").alias("n_versions"),
            F.min("units").alias("min_units"),
            F.max("units").alias("max_units"),
        )
        .filter(col("n_rows") > 1)
    )


def brand_map(facts: DataFrame) -> DataFrame:
    """Return each product description with its brand, its sales and the number of descriptions for that brand."""
    descriptions = (
        facts.filter(col("product_description").isNotNull())
        .groupBy("product_description")
        .agg(
            count_distinct("upc").alias("n_upcs"),
            count("*").alias("n_rows"),
            F.sum(TARGET).alias("total_units"),
        )
    )
    branded = checkpoint(with_brand(descriptions))
    description_counts = branded.groupBy("brand").agg(
        count("*").alias("brand_descriptions")
    )
    return branded.join(description_counts, "brand").select(
        "product_description",
        "brand",
        "n_upcs",
        "n_rows",
        "total_units",
        "brand_descriptions",
    )


def distinct_members(
    facts: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return the distinct values of each dimension with their row counts, numbered in lexicographic order.

    Years always have four digits, so their lexicographic order matches their numeric order.
    """
    members = facts.unpivot(
        [],
        [col(name).cast("string").alias(name) for name in dimensions],
        "dimension",
        "member",
    )
    counts = (
        members.filter(col("member").isNotNull())
        .groupBy("dimension", "member")
        .agg(count("*").alias("n_rows"))
    )
    return with_row_number(counts, ["member"], ["dimension"]).select(
        "dimension", "member", "position", "n_rows"
    )


def measure_identities(
    facts: DataFrame, identities: Mapping[str, tuple[str, str]] = MEASURE_IDENTITIES
) -> DataFrame:
    """For each file and identity, count the rows that satisfy it within 1 or 1% and compute the mean absolute error."""
    identity_aggs = []
    for name, (left, right) in identities.items():
        abs_error = F.abs(expr(left) - expr(right))
        within_tolerance = (abs_error <= 1) | (100 * abs_error <= F.abs(expr(left)))
        identity_aggs.append(
            struct(
                lit(name).alias("identity_name"),
                count("*").alias("n_rows"),
                count_if(within_tolerance).alias("n_holding"),
                avg(abs_error).alias("mean_gap"),
            )
        )
    double_measures = _cast_measures_to_double(
        facts, ["source_year"], [name for name in MEASURES if name in facts.columns]
    )
    file_stats = double_measures.groupBy("source_year").agg(
        array(*identity_aggs).alias("figures")
    )
    return file_stats.select("source_year", inline("figures"))


def describe_measures(
    facts: DataFrame,
    measures: Sequence[str] = DESCRIBED_MEASURES,
    by: Sequence[str] = ("source_year",),
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group and measure in one scan."""
    group_cols = [*by, "measure"]
    unpivoted = _cast_measures_to_double(facts, by, measures).unpivot(
        list(by), list(measures), "measure", "value"
    )
    histogram = sorted_histogram(unpivoted, "value", group_cols)
    quartiles = histogram_quantiles(
        histogram, list(QUARTILES.values()), group_cols
    ).select(*group_cols, *_quartile_columns())

    # Center on the median for numerical stability; it is always within one standard deviation of the mean.
    deviation = col(VALUE) - col("median")
    n_rows = F.sum(COUNT)
    sum_deviations = F.sum(deviation * col(COUNT))
    sum_squares = F.sum(deviation * deviation * col(COUNT))
    stats = (
        join_group_summary(histogram, quartiles, group_cols)
        .groupBy(*group_cols, *QUARTILES)
        .agg(
            n_rows.alias("n_rows"),
            (F.sum(col(VALUE) * col(COUNT)) / n_rows).alias("mean"),
            sqrt(
                try_divide(
                    sum_squares - sum_deviations * sum_deviations / n_rows, n_rows - 1
                )
            ).alias("std"),
            F.min(VALUE).alias("min_value"),
            F.max(VALUE).alias("max_value"),
        )
    )
    return stats.select(
        *group_cols, "n_rows", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def approx_measure_quartiles(
    facts: DataFrame,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = ("source_year",),
    sketch_size: int = QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles per group and measure.

    KLL sketches update several times faster than ``percentile_approx``, which matters for twenty columns.
    """
    profile_exprs = [
        f"struct('{name}' AS measure, count({name}) AS n_rows, min({name}) AS min_value, max({name}) AS max_value, "
        f"kll_sketch_agg_double({name}, {sketch_size}) AS sketch)"
        for name in measures
    ]
    group_profiles = (
        _cast_measures_to_double(facts, by, measures)
        .groupBy(*by)
        .agg(expr(f"array({', '.join(profile_exprs)})").alias("profiles"))
    )
    quantiles = when(
        col("n_rows") > 0,
        kll_sketch_get_quantile_double("sketch", lit(list(QUARTILES.values()))),
    )
    return (
        group_profiles.select(*by, inline_outer("profiles"))
        .withColumn("quantiles", quantiles)
        .select(
            *by, "measure", "n_rows", "min_value", *_quartile_columns(), "max_value"
        )
    )


def target_profile(facts: DataFrame) -> DataFrame:
    """Return one row of summary statistics showing the target's skew and its share of zeros."""
    histogram = sorted_histogram(facts, TARGET)
    median = histogram_quantiles(histogram, [0.5]).select(
        col("quantiles")[0].alias("median_units")
    )
    stats = histogram.agg(
        sum_or_zero(col(COUNT)).alias("n_rows"),
        (F.sum(col(VALUE) * col(COUNT)) / F.sum(COUNT)).alias("mean_units"),
        F.max(VALUE).alias("max_units"),
        (sum_or_zero(when(col(VALUE) == 0, col(COUNT))) / F.sum(COUNT)).alias(
            "zero_share"
        ),
    )
    return join_group_summary(stats, median).select(
        "n_rows", "median_units", "mean_units", "max_units", "zero_share"
    )
