"""Hedonic valuation model: log price as the sum of property attribute effects, a trend and a location effect.

Attributes and trend are fitted by weighted least squares within postcode areas, so that they are not
confounded with location. County, district and area effects are then estimated from the residuals.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, ln

from deedbook.functions.sales import (
    HAS_MARKET_PRICE,
    NORMALISED_PLACE_COLUMNS,
    start_of_year,
    with_year_month,
    with_normalised_places,
)
from deedbook.operators.shrinkage import with_shrunken_mean
from deedbook.runtime.workspace import materialize

_FEATURES = {
    "detached": "property_type <=> 'D'",
    "semi_detached": "property_type <=> 'S'",
    "terraced": "property_type <=> 'T'",
    "flat": "property_type <=> 'F'",
    "other_type": "property_type <=> 'O'",
    "leasehold": "duration <=> 'L'",
    "newly_built": "new_build <=> 'Y'",
    "trend": "years_ahead",
}

# Yearly decay factor for a sale's weight, so that each location effect tracks recent local prices.
_YEARLY_DECAY = 0.85
# Downweight other and unknown property types, whose prices vary too widely to be informative about location.
_IRREGULAR_WEIGHT = 0.15
_PRIOR_WEIGHT = 0.5
# Keeps the coefficient of a constant feature at 0.
_RIDGE_PENALTY = 0.01
# The trend is clamped to this many years from the end of the training period.
_TREND_HORIZON = 50


def value_sales(sales: DataFrame, holdout_year: int) -> DataFrame:
    """Train on market sales before `holdout_year` and return a `predicted_price` for each later market sale."""
    years_ahead_sql = f"year - {holdout_year} + (month - 0.5D) / 12"
    market_sales = with_normalised_places(
        with_year_month(sales.where(HAS_MARKET_PRICE))
    ).withColumn(
        "years_ahead",
        expr(
            f"greatest(-{_TREND_HORIZON}, least({_TREND_HORIZON}, {years_ahead_sql}))"
        ),
    )
    is_training = col("date_of_transfer") < start_of_year(holdout_year)

    area_moments = materialize(
        _compute_area_moments(market_sales.where(is_training)), "area-moments"
    )
    coefficients = _fit_within_areas(area_moments)
    fitted_total = sum(
        col(name) * coefficient for name, coefficient in coefficients.items()
    )
    area_residuals = area_moments.select(
        *NORMALISED_PLACE_COLUMNS,
        "weight",
        (col("log_price") - fitted_total).alias("total"),
    )

    linear_predictor = sum(
        expr(f"double({_FEATURES[name]})") * coefficient
        for name, coefficient in coefficients.items()
    )
    return with_shrunken_mean(
        market_sales.where(~is_training),
        area_residuals,
        NORMALISED_PLACE_COLUMNS,
        _PRIOR_WEIGHT,
    ).select(
        "transaction_id",
        "date_of_transfer",
        "property_type",
        "county",
        "price",
        exp(col("estimate") + linear_predictor).alias("predicted_price"),
    )


def _compute_area_moments(training_df: DataFrame) -> DataFrame:
    """Compute each area's total `weight` and the weighted sums of the variables and their pairwise `products`."""
    type_weight_sql = (
        f"if(property_type IN ('D', 'S', 'T', 'F'), 1D, {_IRREGULAR_WEIGHT}D)"
    )
    cells = (
        training_df.groupBy(
            *NORMALISED_PLACE_COLUMNS, "property_type", "duration", "new_build", "year"
        )
        .agg(
            count("*").alias("n"),
            avg("years_ahead").alias("years_ahead"),
            avg(ln("price")).alias("log_price"),
        )
        .selectExpr(
            *NORMALISED_PLACE_COLUMNS,
            f"n * {type_weight_sql} * pow({_YEARLY_DECAY}D, -years_ahead) AS weight",
            *(f"double({sql}) AS {name}" for name, sql in _FEATURES.items()),
            "log_price",
        )
    )
    variables = [*_FEATURES, "log_price"]
    products_sql = ", ".join(
        f"sum(weight * {a} * {b})"
        for a, b in combinations_with_replacement(variables, 2)
    )
    return cells.groupBy(*NORMALISED_PLACE_COLUMNS).agg(
        expr(f"array({products_sql}) AS products"),
        *(expr(f"sum(weight * {name}) AS {name}") for name in variables),
        F.sum("weight").alias("weight"),
    )


def _fit_within_areas(area_moments: DataFrame) -> dict[str, float]:
    """Centre the moments within each area, sum them across areas and solve for the feature coefficients."""
    variables = [*_FEATURES, "log_price"]
    centred_exprs = (
        f"coalesce(sum(products[{index}] - {a} * {b} / weight), 0D)"
        for index, (a, b) in enumerate(combinations_with_replacement(variables, 2))
    )
    moments = np.zeros((len(variables), len(variables)))
    rows, columns = np.triu_indices(len(variables))
    moments[rows, columns] = moments[columns, rows] = list(
        area_moments.selectExpr(*centred_exprs).first()
    )
    coefficients = np.linalg.solve(
        moments[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)), moments[:-1, -1]
    )
    return dict(zip(_FEATURES, coefficients.tolist()))
