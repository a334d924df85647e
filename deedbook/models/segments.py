"""Market segmentation using k-means on each postcode area's prices and housing mix."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, expr, lit

from deedbook.functions.sales import HAS_MARKET_PRICE
from deedbook.operators.reshape import outer_join_all
from deedbook.report.analyses import POSTCODE_AREA_RANKING, price_summary
from deedbook.runtime.concurrency import run_together
from deedbook.runtime.workspace import materialize

logger = logging.getLogger(__name__)

_SHARE_CONDITIONS = {
    "flat_share": "property_type = 'F'",
    "detached_share": "property_type = 'D'",
    "leasehold_share": "duration = 'L'",
    "new_build_share": "new_build = 'Y'",
}
_FEATURE_EXPRESSIONS = ("ln(median_price)", *_SHARE_CONDITIONS)
_MOST_ITERATIONS = 200
_NUM_KMEANS_RUNS = 2


def segment_areas(
    sales: DataFrame,
    num_segments: int = 6,
    min_sales: int = POSTCODE_AREA_RANKING.min_sales,
) -> DataFrame:
    """Return the profile and `segment` of each postcode area with enough market sales.

    Segments are numbered in ascending order of price.
    """
    areas = materialize(_build_area_profiles(sales, min_sales), "area-profiles")
    features_df = _with_standardised_features(areas)
    if features_df.isEmpty():
        return areas.withColumn("segment", lit(0))

    model = _fit_best_kmeans(features_df, num_segments)
    if model.summary.numIter >= _MOST_ITERATIONS:
        logger.warning(
            "The segments may not have settled within %d iterations", _MOST_ITERATIONS
        )
    price_levels = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_price = sorted(range(len(price_levels)), key=price_levels.__getitem__)
    segment = array_position(lit(clusters_by_price), col("prediction")) - 1
    return model.transform(features_df).select(
        *areas.columns, segment.cast("int").alias("segment")
    )


def _build_area_profiles(sales: DataFrame, min_sales: int) -> DataFrame:
    market_sales = sales.where(HAS_MARKET_PRICE)
    prices = price_summary(market_sales, "postcode_area").drop("avg_price")
    shares = market_sales.groupBy("postcode_area").agg(
        *(
            expr(f"count_if({condition}) / count(*) AS {name}")
            for name, condition in _SHARE_CONDITIONS.items()
        )
    )
    profiles = outer_join_all([prices, shares], "postcode_area")
    # A deterministic row order makes the seeded clustering reproducible.
    return profiles.where(
        f"postcode_area IS NOT NULL AND count >= {min_sales}"
    ).sortWithinPartitions("postcode_area")


def _with_standardised_features(areas: DataFrame) -> DataFrame:
    """Add a `features` vector scaled to zero mean and unit variance. Constant features are set to 0."""
    feature_stats = areas.selectExpr(
        *(
            f"struct(avg({sql}), if(min({sql}) < max({sql}), stddev_pop({sql}), NULL))"
            for sql in _FEATURE_EXPRESSIONS
        )
    ).first()
    scaled_features = (
        lit(0.0) if stddev is None else (expr(sql) - mean) / stddev
        for sql, (mean, stddev) in zip(_FEATURE_EXPRESSIONS, feature_stats)
    )
    return areas.withColumn("features", array_to_vector(array(*scaled_features)))


def _fit_best_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the most non-empty clusters, then the lowest cost."""
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    kmeans = partial(
        KMeans,
        k=num_segments,
        initSteps=num_segments,
        maxIter=_MOST_ITERATIONS,
        tol=1e-9,
        solver="row",
    )
    fit_jobs = {
        f"seed {seed}": partial(kmeans(seed=seed).fit, features_df)
        for seed in range(_NUM_KMEANS_RUNS)
    }
    models = run_together(features_df.sparkSession, fit_jobs).values()
    return max(
        models,
        key=lambda model: (
            sum(map(bool, model.summary.clusterSizes)),
            -model.summary.trainingCost,
        ),
    )
