"""Dashboard queries. They read only from the marts and never scan the fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    grouping,
    inline_outer,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillsight.operators.marts import rank_regions
from tillsight.operators.ordering import top_n_rows
from tillsight.operators.selection import filter_members

N_TRACKED_BRANDS = 5

# Chart labels for the two columns of the promotion mart.
SALE_TYPES = {
    "units_no_merch": "No merchandising",
    "units_any_merch": "With merchandising",
}


def kpi_aggregates() -> list[Column]:
    """Return the KPI aggregates for the regional mart. ``mean_of_means`` weights each region and year equally."""
    return [
        zeroifnull(F.sum("total_units")).alias("total_units"),
        count_distinct("geography").alias("n_regions"),
        avg("mean_units").alias("mean_of_means"),
    ]


def overview_kpis(
    regional_mart: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Compute KPIs for each selected year, plus a rollup across those years (selection 'all')."""
    selection = (
        when(grouping("year") == 1, "all")
        .otherwise(col("year").cast("string"))
        .alias("selection")
    )
    return (
        filter_members(regional_mart, "year", years)
        .rollup("year")
        .agg(selection, *kpi_aggregates())
        .drop("year")
    )


def total_units(mart: DataFrame, by: str) -> DataFrame:
    """Sum a yearly mart's units per region or brand across all years."""
    return mart.groupBy(by).agg(F.sum("total_units").alias("total_units"))


def region_totals(
    regional_mart: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Rank regions by total units over the selected years, in ascending order."""
    return rank_regions(
        total_units(filter_members(regional_mart, "year", years), "geography"),
        "total_units",
    )


def category_trend(regional_mart: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the regional means for each year."""
    return regional_mart.groupBy("year").agg(
        avg("mean_units").alias("mean_of_means"), count("*").alias("n_regions")
    )


def brand_trajectories(
    brand_mart: DataFrame,
    brands: Sequence[str] | None = None,
    top_n: int = N_TRACKED_BRANDS,
) -> DataFrame:
    """Return yearly totals for the selected brands (by default the ``top_n`` largest), ranked by overall total."""
    per_brand = (
        filter_members(brand_mart, "brand", brands)
        .groupBy("brand")
        .agg(
            F.sum("total_units").alias("brand_total"),
            collect_list(struct("year", "total_units")).alias("years"),
        )
    )
    ranked_brands = top_n_rows(
        per_brand,
        [desc("brand_total"), "brand"],
        top_n if brands is None else len(brands),
    )
    return ranked_brands.select(
        "brand", inline_outer("years"), "brand_total", "position"
    )


def merch_long(merch_mart: DataFrame) -> DataFrame:
    """Unpivot non-promoted and promoted unit totals into two rows per region for a grouped chart."""
    totals = merch_mart.groupBy("geography").agg(
        *[F.sum(column).alias(label) for column, label in SALE_TYPES.items()]
    )
    return totals.unpivot("geography", list(SALE_TYPES.values()), "sale_type", "units")


def elasticity_endpoints(deciles: DataFrame) -> DataFrame:
    """Return the lowest and highest price deciles in a single row, or no rows if the mart is empty."""
    suffix_by_column = {
        "price_decile": "decile",
        "mean_price": "price",
        "mean_units": "units",
    }
    endpoint_aggs = [
        agg_fn(column, "price_decile").alias(f"{prefix}_{suffix}")
        for prefix, agg_fn in (("low", min_by), ("high", max_by))
        for column, suffix in suffix_by_column.items()
    ]
    return deciles.agg(*endpoint_aggs).filter(col("low_decile").isNotNull())
