"""Report outputs: one summary document, three lists and eight chart datasets."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)

from deedbook.functions.labels import timestamp_text
from deedbook.functions.sales import HAS_MARKET_PRICE, with_year_month
from deedbook.operators.ranking import with_position
from deedbook.operators.tallies import price_counts, totals
from deedbook.report import analyses, charts
from deedbook.report.analyses import (
    COUNTY_RANKING,
    DATE_RANGE_AGGREGATES,
    DISTRICT_RANKING,
    EXTREME_SALES_LIMIT,
    TYPE_LABEL_COLUMN,
    POSTCODE_AREA_RANKING,
    RankingSpec,
    rank_places,
)
from deedbook.runtime.concurrency import run_together
from deedbook.runtime.workspace import materialize_summary


@dataclass(frozen=True)
class AggregatedSales:
    """Sales and two materialized aggregates, fine-grained enough for every grouped analysis and chart in the report."""

    sales: DataFrame
    totals: DataFrame
    prices: DataFrame


def aggregate_sales(sales: DataFrame) -> AggregatedSales:
    """Pre-aggregate the sales once to avoid a separate scan for each of roughly twenty outputs."""
    by_place = totals(
        sales,
        "property_type",
        TYPE_LABEL_COLUMN,
        "duration",
        "county",
        "district",
        "postcode_area",
        **DATE_RANGE_AGGREGATES
    )
    by_price = price_counts(
        with_year_month(sales), "property_type", TYPE_LABEL_COLUMN, "month"
    )
    aggregates = {"totals": by_place, "prices": by_price}
    writes = {
        name: partial(materialize_summary, df, name) for name, df in aggregates.items()
    }
    return AggregatedSales(sales, **run_together(sales.sparkSession, writes))


# The sections of the summary document, in order.
SECTIONS: dict[str, Callable[[AggregatedSales], DataFrame]] = {
    "core_stats": lambda tallied: analyses.core_stats_from_aggregates(
        tallied.totals, tallied.prices
    ),
    "by_property_type": lambda tallied: analyses.by_property_type(tallied.prices),
    "by_county_most_expensive": lambda tallied: rank_places(
        tallied.totals, COUNTY_RANKING, dearest=True
    ),
    "by_county_least_expensive": lambda tallied: rank_places(
        tallied.totals, COUNTY_RANKING, dearest=False
    ),
    "freehold_vs_leasehold_overall": lambda tallied: analyses.tenure_overall(
        tallied.totals
    ),
    "leasehold_share_by_property_type": lambda tallied: analyses.leasehold_share(
        tallied.totals
    ),
    "monthly_trend": lambda tallied: analyses.monthly_trend(tallied.prices),
    "new_build_premium": lambda tallied: analyses.new_build_premium(tallied.totals),
    "iqr_outlier_counts_by_property_type": lambda tallied: analyses.outlier_rates(
        tallied.prices
    ),
    "postcode_area_most_expensive": lambda tallied: rank_places(
        tallied.totals, POSTCODE_AREA_RANKING, dearest=True
    ),
    "postcode_area_least_expensive": lambda tallied: rank_places(
        tallied.totals, POSTCODE_AREA_RANKING, dearest=False
    ),
}


def build_summary_document(tallied: AggregatedSales) -> DataFrame:
    """Nest all `SECTIONS` in a single row, with `core_stats` as a struct and the others as arrays of structs."""

    def collect_section(name: str) -> Column:
        section = SECTIONS[name](tallied)
        nested = (
            _nest_core_stats(section)
            if name == "core_stats"
            else _nest_as_array(name, section)
        )
        return from_json(
            lit(nested.select(to_json(name)).first()[0]), nested.schema[name].dataType
        ).alias(name)

    # A single plan for all sections would have about fifty stages, and Spark would re-plan it after each one.
    # Collecting is safe: each section has one row per code or month, or is a top-N list, so its size is bounded.
    spark = tallied.sales.sparkSession
    sections = run_together(
        spark, {name: partial(collect_section, name) for name in SECTIONS}
    )
    return spark.range(1, numPartitions=1).select(*sections.values())


def split_summary_sections(document: DataFrame) -> dict[str, DataFrame]:
    """Split a summary document into one DataFrame per section, adding a `position` column to each."""
    core_stats = document.selectExpr("1 AS position", "core_stats.*").selectExpr(
        "* EXCEPT (date_range)",
        "date_range[0] AS date_min",
        "date_range[1] AS date_max",
    )
    array_sections = {
        name: document.select(posexplode(name)).selectExpr(
            "pos + 1 AS position", "col.*"
        )
        for name in document.columns
        if name != "core_stats"
    }
    return {"core_stats": core_stats, **array_sections}


def place_extremes(sales: DataFrame, ranking: RankingSpec) -> DataFrame:
    """Return the most expensive places followed by the cheapest. A place in both lists appears twice."""
    most_expensive = rank_places(sales, ranking, dearest=True)
    return _concat_ordered(
        most_expensive, rank_places(sales, ranking, dearest=False), ranking.length
    )


def sale_extremes(sales: DataFrame) -> DataFrame:
    """Return the most expensive individual sales followed by the cheapest."""
    return _concat_ordered(
        analyses.most_expensive_sales(sales),
        analyses.cheapest_sales(sales),
        EXTREME_SALES_LIMIT,
    )


def _sale_extremes_from_aggregates(tallied: AggregatedSales) -> DataFrame:
    candidates = materialize_summary(
        analyses.find_extreme_candidates(tallied.sales, tallied.prices), "contenders"
    )
    most_expensive = analyses.rank_sales(candidates, dearest=True)
    return _concat_ordered(
        most_expensive,
        analyses.rank_sales(candidates.where(HAS_MARKET_PRICE), False),
        EXTREME_SALES_LIMIT,
    )


# The three lists published as CSV, keyed by file name.
LISTS: dict[str, Callable[[AggregatedSales], DataFrame]] = {
    "insights_by_district": lambda tallied: place_extremes(
        tallied.totals, DISTRICT_RANKING
    ),
    "insights_postcode_area": lambda tallied: place_extremes(
        tallied.totals, POSTCODE_AREA_RANKING
    ),
    "insights_outliers": _sale_extremes_from_aggregates,
}


def build_chart_datasets(tallied: AggregatedSales) -> dict[str, DataFrame]:
    """Build the eight datasets for the six charts, keyed by file name."""
    trimmed = charts.trim_prices(tallied.prices)
    return {
        "chart_price_by_type": charts.price_by_type(tallied.totals),
        "trimmed_price_histogram": charts.trimmed_histogram(trimmed),
        "trimmed_price_stats": charts.trimmed_stats(trimmed),
        "chart_monthly_trend": charts.monthly_trend(tallied.prices),
        "chart_district_extremes": charts.district_extremes(tallied.totals),
        "chart_tenure_price": charts.tenure_price(tallied.totals),
        "chart_leasehold_share": charts.leasehold_share(tallied.totals),
        "chart_new_build_premium": charts.new_build_premium(tallied.totals),
    }


def _concat_ordered(first: DataFrame, second: DataFrame, offset: int) -> DataFrame:
    shifted = second.withColumn("position", col("position") + offset)
    return first.unionByName(shifted).orderBy("position").drop("position")


def _nest_core_stats(core_stats: DataFrame) -> DataFrame:
    date_range = array(timestamp_text(col("date_min")), timestamp_text(col("date_max")))
    price_columns = [name for name in core_stats.columns if name.startswith("price_")]
    return core_stats.select(
        struct(
            "total_transactions", date_range.alias("date_range"), *price_columns
        ).alias("core_stats")
    )


def _nest_as_array(name: str, sorted_df: DataFrame) -> DataFrame:
    record = struct(
        *(column for column in sorted_df.columns if column != "position")
    ).alias("record")
    records = sort_array(collect_list(struct("position", record)))
    return with_position(sorted_df).agg(records["record"].alias(name))
