"""Queries for the dashboard's sales panels, using only the published marts."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tillsight.jobs.analysis import MARTS, read_mart
from tillsight.operators import dashboard
from tillsight.operators.selection import filter_members
from tillsight.runtime import create_local_df

log = logging.getLogger(__name__)

PANEL_SCHEMA = "panel string, item string, measure string, value double"


def query_panels(
    spark: SparkSession,
    marts_folder: str,
    years: Sequence[int] | None = None,
    brands: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per ``panel``, ``item`` and ``measure``. Defaults to all years and the top five brands.

    If the regional mart is missing or empty, log a warning and return an empty DataFrame.
    If any other mart is missing, only the panels that depend on it are omitted.
    """
    marts = {name: read_mart(spark, marts_folder, name) for name in MARTS}
    regional_df = marts["regional_by_year"]
    brand_df = marts["brand_by_year"]
    deciles_df = marts["price_elasticity"]
    if regional_df.isEmpty():
        log.warning(
            "the regional mart in %s is missing or empty; run the analysis first",
            marts_folder,
        )
        return create_local_df(spark, [], PANEL_SCHEMA)

    kpis_df = filter_members(regional_df, "year", years).agg(
        *dashboard.kpi_aggregates()
    )
    trajectories_df = dashboard.brand_trajectories(brand_df, brands).select(
        "brand", "year", "total_units"
    )
    panels = {
        "overview_kpis": (kpis_df, []),
        "region_totals": (
            dashboard.total_units(
                filter_members(regional_df, "year", years), "geography"
            ),
            ["geography"],
        ),
        "brand_trajectories": (trajectories_df, ["brand", "year"]),
        "category_trend": (
            dashboard.category_trend(regional_df).drop("n_regions"),
            ["year"],
        ),
        "weekly_trend": (marts["weekly_trend"], ["year", "week"]),
        "price_elasticity": (deciles_df.drop("n_rows"), ["price_decile"]),
        "elasticity_endpoints": (dashboard.elasticity_endpoints(deciles_df), []),
        "merch_long": (
            dashboard.merch_long(marts["merch_split"]),
            ["geography", "sale_type"],
        ),
        "brand_totals": (dashboard.total_units(brand_df, "brand"), ["brand"]),
    }
    return reduce(
        DataFrame.union,
        [_unpivot_panel(name, *panel) for name, panel in panels.items()],
    )


def _unpivot_panel(panel_name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    item = concat_ws("|", *keys) if keys else lit("all")
    value_columns = [
        col(name).cast("double") for name in df.columns if name not in keys
    ]
    wide_df = df.select(
        lit(panel_name).alias("panel"), item.alias("item"), *value_columns
    )
    return wide_df.unpivot(["panel", "item"], None, "measure", "value")
