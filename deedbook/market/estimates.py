"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    ln,
    map_from_entries,
    posexplode,
    sign,
    struct,
    xxhash64,
)

from deedbook.functions.sales import (
    HAS_DATE,
    HAS_PRICE,
    filter_sales_with_address,
    with_year_month,
)
from deedbook.runtime import filesystem
from deedbook.schema import ADDRESS_COLUMNS

# KLL sketches of this size have a normalised rank error of about 0.15%.
_QUANTILE_SKETCH_SIZE = 2000
# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Ratio of a price bucket's upper bound to its lower bound, which keeps the midpoint's error within 0.5%.
_BUCKET_GROWTH = 1.01

_SUMMARY_SCHEMA = "county STRING, year INT, month INT, buckets MAP<INT, BIGINT>"
_ROLLUP_LEVELS = {
    "county_year": ["county", "year"],
    "county": ["county"],
    "year": ["year"],
    "all": [],
}


def estimate_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles by year and property type. Each is an observed price with rank error well under 1%."""
    fractions = lit([percentile / 100 for percentile in percentiles])
    sketch = kll_sketch_agg_bigint("price", _QUANTILE_SKETCH_SIZE)
    return (
        with_year_month(sales.where(HAS_PRICE))
        .groupBy("year", "property_type")
        .agg(
            count("*").alias("priced_count"),
            kll_sketch_get_quantile_bigint(sketch, fractions).alias("prices"),
        )
        .select("*", posexplode("prices").alias("index", "approx_price"))
        .withColumn("percentile", lit(list(percentiles))[col("index")])
        .select("year", "property_type", "percentile", "priced_count", "approx_price")
    )


def estimate_distinct_addresses(sales: DataFrame) -> DataFrame:
    """Estimate the number of distinct addresses sold per county and year. A null year marks the county total."""
    yearly_sketches = (
        with_year_month(filter_sales_with_address(sales.where(HAS_DATE)))
        .select("county", "year", xxhash64(*ADDRESS_COLUMNS).alias("address"))
        .groupBy("county", "year")
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg("address", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    return yearly_sketches.groupingSets(
        [["county", "year"], ["county"]], "county", "year"
    ).agg(
        F.sum("sales").alias("sale_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_addresses"),
    )


def write_price_summaries(sales: DataFrame, path: str) -> None:
    """Overwrite the Parquet directory at `path` with one price summary per county and month.

    A summary is a price histogram with logarithmic buckets, as in DDSketch (Masson, Rim and Lee,
    2019). All 64-bit prices fit in under 9,000 buckets, and summaries are merged by adding their counts.
    """
    filesystem.require_replaceable(sales.sparkSession, path, "part-")
    group_keys = ("county", "year", "month")
    summaries = (
        with_year_month(sales.where(f"{HAS_PRICE} AND {HAS_DATE}"))
        .groupBy(*group_keys, _price_to_bucket(col("price")).alias("bucket"))
        .count()
        .groupBy(*group_keys)
        .agg(map_from_entries(collect_list(struct("bucket", "count"))).alias("buckets"))
    )
    summaries.write.parquet(path, mode="overwrite")


def read_price_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read the price summaries at `path`. Filter the result to query specific counties or months."""
    return spark.read.schema(_SUMMARY_SCHEMA).parquet(path)


def medians_from_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate the median price to within 0.5% by county and year, by county, by year, and overall."""
    level = lit(list(_ROLLUP_LEVELS))[grouping("county") * 2 + grouping("year")]
    bucket_counts = (
        summaries.select("county", "year", explode("buckets").alias("bucket", "n"))
        .groupingSets(
            [[*keys, "bucket"] for keys in _ROLLUP_LEVELS.values()],
            "county",
            "year",
            "bucket",
        )
        .agg(level.alias("level"), F.sum("n").alias("n"))
    )
    window = Window.partitionBy("level", "county", "year")
    count_cols = {
        "priced_count": F.sum("n").over(window),
        "reached": F.sum("n").over(window.orderBy("bucket")),
    }
    return (
        bucket_counts.withColumns(count_cols)
        .where("(priced_count - 1) DIV 2 BETWEEN reached - n AND reached - 1")
        .select(
            "level",
            "county",
            "year",
            "priced_count",
            _bucket_midpoint(col("bucket")).alias("approx_median"),
        )
    )


def _price_to_bucket(price: Column) -> Column:
    """Map a price to its logarithmic bucket. Bucket 0 holds price 0, and the others are symmetric around it."""
    exponent = floor(
        ln(greatest(F.abs(price.cast("double")), lit(1.0))) / math.log(_BUCKET_GROWTH)
    )
    return (sign(price) * (exponent + 1)).cast("int")


def _bucket_midpoint(bucket: Column) -> Column:
    return sign(bucket) * F.pow(_BUCKET_GROWTH, F.abs(bucket) - 0.5)
