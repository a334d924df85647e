"""The two pre-aggregations used by nearly every analysis.

Both aggregate map-side before the shuffle, so hot keys cause no skew. Both accept either raw sales
or their own output at a finer grain, which lets a job scan the sales once and compute several rollups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from deedbook.functions.exact import exact_sum

_NEW_BUILD_PRICE = "if(new_build = 'Y', price, NULL)"
_EXISTING_PRICE = "if(new_build = 'N', price, NULL)"

MEASURES = {
    "count": "count(*)",
    "priced": "count(price)",
    "price_sum": exact_sum("price"),
    "leasehold_count": "count_if(duration = 'L')",
    "new_build_count": "count_if(new_build = 'Y')",
    "new_priced": f"count({_NEW_BUILD_PRICE})",
    "new_sum": exact_sum(_NEW_BUILD_PRICE),
    "existing_count": "count_if(new_build = 'N')",
    "existing_priced": f"count({_EXISTING_PRICE})",
    "existing_sum": exact_sum(_EXISTING_PRICE),
}


def totals(sales: DataFrame, *keys: Column | str, **further: str) -> DataFrame:
    """Aggregate the additive `MEASURES` per group, plus any extra measures passed as SQL in `further`.

    Unused measures are pruned from the plan and never computed.
    """
    measures = MEASURES | further
    if "price_sum" in sales.columns:
        measures = {name: f"sum({name})" for name in measures}
    return sales.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def price_counts(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the number of sales, `n`, per group and `price`, including null prices."""
    is_aggregated = "n" in sales.columns
    return sales.groupBy(*keys, "price").agg(
        expr("sum(n) AS n" if is_aggregated else "count(*) AS n")
    )
