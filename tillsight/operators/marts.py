"""Business aggregates over the cleaned fact table. "Units" means units sold without promotion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline_outer,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from tillsight.operators.ordering import (
    with_row_number,
    range_partition_and_sort,
    top_n_rows,
    with_position,
    with_running_sums,
)
from tillsight.operators.quantiles import (
    COUNT,
    VALUE,
    bin_index,
    count_edges_below,
    histogram_edges,
    sorted_histogram,
)
from tillsight.operators.selection import filter_priced
from tillsight.runtime import join_group_summary
from tillsight.schema import PROMOTED_UNITS, SHELF_PRICE, TARGET

N_MART_BRANDS = 20
N_CHART_BRANDS = 12
DECILES = 10

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _mean_units() -> Column:
    return avg(TARGET).alias("mean_units")


def _total_units() -> Column:
    return F.sum(TARGET).alias("total_units")


def _n_rows() -> Column:
    return count("*").alias("n_rows")


def _order_by_units_desc() -> list[Column]:
    return [desc("total_units"), asc("brand")]


def filter_known_region(facts: DataFrame) -> DataFrame:
    """Keep only rows with a non-null region."""
    return facts.filter(col("geography").isNotNull())


def rank_regions(regions: DataFrame, metric_col: str) -> DataFrame:
    """Add a 1-based ``position`` that ranks regions by ``metric_col`` in ascending order."""
    ranked = with_row_number(regions, [metric_col, "geography"])
    return ranked.withColumn("position", col("position").cast("int"))


def regional_by_year(facts: DataFrame) -> DataFrame:
    """Compute mean units, total units and row count per region and calendar year."""
    return (
        filter_known_region(facts)
        .groupBy("geography", "year")
        .agg(_mean_units(), _total_units(), _n_rows())
    )


def brand_by_year(facts: DataFrame, brands: int = N_MART_BRANDS) -> DataFrame:
    """Compute mean and total units per year for the top brands by units across all years.

    Each brand's yearly metrics (at most 100 entries) are collected into an array before ranking, so the
    facts are aggregated only once and no join is needed.
    """
    yearly = facts.groupBy("brand", "year").agg(_mean_units(), _total_units())
    per_brand = yearly.groupBy("brand").agg(
        F.sum("total_units").alias("total_units"),
        collect_list(struct("year", "mean_units", "total_units")).alias("years"),
    )
    return (
        per_brand.orderBy(*_order_by_units_desc())
        .limit(brands)
        .select("brand", inline_outer("years"))
    )


def weekly_trend(facts: DataFrame) -> DataFrame:
    """Compute mean units per calendar year and ISO week."""
    return facts.groupBy("year", "week").agg(_mean_units())


def price_elasticity(facts: DataFrame, bins: int = DECILES) -> DataFrame:
    """Compute mean price, mean units and row count per exact decile of the non-promoted price.

    This is a cross-sectional comparison of products, not the causal effect of a price change. The facts
    are pre-aggregated to one row per price, and both the bin edges and the means are derived from that.
    """
    price_histogram = sorted_histogram(
        filter_priced(facts), SHELF_PRICE, (), _total_units()
    )
    binned = join_group_summary(
        price_histogram, histogram_edges(price_histogram, bins)
    ).withColumn("price_decile", bin_index(col(VALUE), col("edges")))
    deciles = binned.groupBy("price_decile").agg(
        (F.sum(col(VALUE) * col(COUNT)) / F.sum(COUNT)).alias("mean_price"),
        (F.sum("total_units") / F.sum(COUNT)).alias("mean_units"),
        F.sum(COUNT).alias("n_rows"),
    )
    return deciles.filter(col("price_decile").isNotNull())


def approx_price_deciles(
    facts: DataFrame, bins: int = DECILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute the price-volume curve using approximate quantiles as bin edges. Metrics within each bin are exact."""
    priced = filter_priced(facts).select(
        col(SHELF_PRICE).cast("double").alias("price"), TARGET
    )
    probabilities = [i / bins for i in range(1, bins)]
    edges = priced.agg(
        percentile_approx("price", probabilities, accuracy).alias("edges")
    )
    decile = count_edges_below(col("price"), col("edges")).alias("price_decile")
    return (
        join_group_summary(priced, edges)
        .select(decile, "price", TARGET)
        .groupBy("price_decile")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            avg("price").alias("mean_price"),
            _mean_units(),
            _n_rows(),
        )
    )


def merch_split(facts: DataFrame) -> DataFrame:
    """Sum non-promoted and promoted units per region and calendar year."""
    return (
        filter_known_region(facts)
        .groupBy("geography", "year")
        .agg(
            F.sum(TARGET).alias("units_no_merch"),
            F.sum(PROMOTED_UNITS).alias("units_any_merch"),
        )
    )


def region_mean(facts: DataFrame) -> DataFrame:
    """Rank regions by mean units per product and week, in ascending order."""
    return rank_regions(
        filter_known_region(facts).groupBy("geography").agg(_mean_units()), "mean_units"
    )


def year_mean(facts: DataFrame) -> DataFrame:
    """Compute mean units per calendar year, weighting all rows equally."""
    return facts.groupBy("year").agg(_mean_units(), _n_rows())


def top_brands(facts: DataFrame, brands: int = N_CHART_BRANDS) -> DataFrame:
    """Return the top brands by total units, breaking ties by brand name."""
    return top_n_rows(
        facts.groupBy("brand").agg(_total_units()), _order_by_units_desc(), brands
    )


def top_brand_rows(facts: DataFrame, brands: int = N_MART_BRANDS) -> DataFrame:
    """Filter the facts to the top brands. The broadcast side of the join has at most ``brands`` rows."""
    top_brand_names = broadcast(top_brands(facts, brands).select("brand"))
    return facts.join(top_brand_names, "brand", "left_semi").select(*facts.columns)


def brand_concentration(facts: DataFrame) -> DataFrame:
    """Compute each brand's rank, share of total units and cumulative share."""
    sorted_brands = range_partition_and_sort(
        facts.groupBy("brand").agg(_total_units()), _order_by_units_desc()
    )
    return with_running_sums(with_position(sorted_brands), ["total_units"]).select(
        "brand",
        "total_units",
        "position",
        try_divide("total_units", "total_units_total").alias("share"),
        try_divide("total_units_so_far", "total_units_total").alias("cumulative_share"),
    )


def promotion_reliance(facts: DataFrame) -> DataFrame:
    """Compute the promoted and incremental shares of unit volume per region, brand and year."""
    totals = (
        filter_known_region(facts)
        .groupBy("geography", "brand", "year")
        .agg(
            _n_rows(),
            count_if(col(PROMOTED_UNITS) > 0).alias("promoted_rows"),
            F.sum(TARGET).alias("units_no_merch"),
            F.sum(PROMOTED_UNITS).alias("units_any_merch"),
            F.sum("incremental_units").alias("incremental_units"),
        )
    )
    all_units = col("units_no_merch") + col("units_any_merch")
    return totals.withColumns(
        {
            "promoted_share": when(all_units > 0, col("units_any_merch") / all_units),
            "incremental_share": when(
                all_units > 0, col("incremental_units") / all_units
            ),
        }
    )
