"""Sales aggregations by region, brand, week, price and promotion, and the dashboard views built on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillsight.jobs import analysis
from tillsight.jobs.dashboard import query_panels
from tillsight.operators import dashboard, marts, selection
from tillsight.operators.quantiles import with_quantile_bins
from tillsight.plans import inputs
from tillsight.runtime import get_unique_work_dir
from tillsight.schema import GRAIN, PROMOTED_UNITS, SHELF_PRICE, TARGET
from tillsight.sources.delimited import write_csv
from tillsight.sources.reports import section


def regional_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate non-promoted unit sales by region and year."""
    return marts.regional_by_year(
        inputs.facts(spark, data_dir, "geography", "year", TARGET)
    )


def brand_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unit sales by year for the top 20 brands."""
    return marts.brand_by_year(inputs.facts(spark, data_dir, "brand", "year", TARGET))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean unit sales by year and week to show seasonality."""
    return marts.weekly_trend(inputs.facts(spark, data_dir, "year", "week", TARGET))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price and unit sales for each exact decile of the non-promoted price."""
    return marts.price_elasticity(inputs.facts(spark, data_dir, SHELF_PRICE, TARGET))


def approx_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price and unit sales by decile, using a quantile sketch for the bin edges to avoid a sort."""
    return marts.approx_price_deciles(
        inputs.facts(spark, data_dir, SHELF_PRICE, TARGET)
    )


def merch_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum promoted and non-promoted unit sales by region and year."""
    return marts.merch_split(
        inputs.facts(spark, data_dir, "geography", "year", TARGET, PROMOTED_UNITS)
    )


def region_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by mean unit sales per product and week."""
    return marts.region_mean(inputs.facts(spark, data_dir, "geography", TARGET))


def year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean unit sales by calendar year."""
    return marts.year_mean(inputs.facts(spark, data_dir, "year", TARGET))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 brands by total unit sales."""
    return marts.top_brands(inputs.facts(spark, data_dir, "brand", TARGET))


def top_brand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all weekly sales rows for the top 20 brands, which underlie the brand mart."""
    return marts.top_brand_rows(
        inputs.materialize_facts(spark, data_dir, "brand", *GRAIN, TARGET)
    )


def brand_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share and cumulative share of total unit sales, accumulating from the largest brand."""
    return marts.brand_concentration(inputs.facts(spark, data_dir, "brand", TARGET))


def promotion_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's promoted and incremental shares of unit sales by region and year."""
    columns = [
        "geography",
        "brand",
        "year",
        TARGET,
        PROMOTED_UNITS,
        "incremental_units",
    ]
    return marts.promotion_reliance(inputs.facts(spark, data_dir, *columns))


def filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleaned rows to years that have a source file, excluding spillover and placeholder weeks."""
    year_rows = section(
        inputs.extract(spark, data_dir).select("source_year").distinct()
    )
    source_years = [row["source_year"] for row in year_rows]
    return selection.filter_members(
        inputs.load_full_facts(spark, data_dir), "year", source_years
    )


def filter_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows with a positive non-promoted price."""
    return selection.filter_priced(inputs.load_full_facts(spark, data_dir))


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row with a positive price to its exact price decile."""
    priced_df = selection.filter_priced(
        inputs.materialize_facts(spark, data_dir, *GRAIN, SHELF_PRICE)
    )
    return with_quantile_bins(priced_df, SHELF_PRICE, marts.DECILES, "price_decile")


def _publish_marts(spark: SparkSession, data_dir: str) -> str:
    marts_dir = get_unique_work_dir(spark, "marts")
    with inputs.scratch_facts(spark, data_dir, *analysis.MART_INPUTS) as facts_df:
        analysis.write_marts(facts_df, marts_dir)
    return marts_dir


def write_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five marts as CSV files and return their contents in long format."""
    return analysis.read_marts_long(spark, _publish_marts(spark, data_dir))


def scan_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the brand mart and read it back with its declared schema, as the dashboard does."""
    marts_dir = get_unique_work_dir(spark, "marts")
    write_csv(brand_by_year(spark, data_dir), f"{marts_dir}/brand_by_year")
    return analysis.read_mart(spark, marts_dir, "brand_by_year")


def dashboard_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query every panel from the published marts, with default filters and filtered to two years and three brands."""
    marts_dir = _publish_marts(spark, data_dir)
    brands_df = (
        analysis.read_mart(spark, marts_dir, "brand_by_year").select("brand").distinct()
    )
    first_brands = brands_df.orderBy("brand").head(3)
    default_df = query_panels(spark, marts_dir)
    filtered_df = query_panels(
        spark, marts_dir, years=(2020, 2022), brands=[row.brand for row in first_brands]
    )
    return default_df.select(lit("default").alias("selection"), "*").union(
        filtered_df.select(lit("chosen"), "*")
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's overview KPIs, overall and per year."""
    return dashboard.overview_kpis(regional_by_year(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by total unit sales across all years."""
    return dashboard.region_totals(regional_by_year(spark, data_dir))


def category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of the regional means for each year."""
    return dashboard.category_trend(regional_by_year(spark, data_dir))


def brand_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly total unit sales for the top five brands."""
    return dashboard.brand_trajectories(brand_by_year(spark, data_dir))


def merch_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot promoted and non-promoted unit sales to one row per region and sale type."""
    return dashboard.merch_long(merch_split(spark, data_dir))


def elasticity_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest and highest price deciles in a single row."""
    return dashboard.elasticity_endpoints(price_elasticity(spark, data_dir))
