"""Tests that results are unchanged when part of every shuffle and all cached data must be recomputed."""

import pytest

from deedbook.catalog import discover_queries
from tests.comparing import assert_same_rows, collect_rows


class ShuffleTracker:
    """Track the shuffles that Spark starts after this object is created."""

    def __init__(self, spark) -> None:
        spark_env = spark._jsc.sc().env()
        self._tracker = spark_env.mapOutputTracker()
        self._executor = spark_env.blockManager().blockManagerId()
        self._first = spark._jsc.sc().newShuffleId()

    def lose_first_outputs(self) -> list:
        """Unregister the first map output of each tracked shuffle and return the shuffle statuses."""
        statuses_by_id = self._tracker.shuffleStatuses()
        status_options = [
            statuses_by_id.get(key)
            for key in map(int, statuses_by_id.keys().mkString(" ").split())
            if key > self._first
        ]
        statuses = [option.get() for option in status_options if option.isDefined()]
        for status in statuses:
            status.removeMapOutput(0, self._executor)
        self._tracker.incrementEpoch()
        return statuses


@pytest.mark.parametrize(
    "name",
    [
        "by_property_type",
        "iqr_outlier_flags",
        "repeat_sale_pairs",
        "apply_sale_changes",
        "figures_by_release",
    ],
)
def test_query_recovers_from_executor_loss(spark, odd_data, as_if_huge, name):
    result_df = discover_queries()[name](spark, odd_data)
    tracker = ShuffleTracker(spark)
    expected = collect_rows(result_df)

    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    shuffle_statuses = tracker.lose_first_outputs()
    remaining_outputs = sum(
        status.numAvailableMapOutputs() for status in shuffle_statuses
    )

    assert_same_rows(result_df, expected)
    assert (
        sum(status.numAvailableMapOutputs() for status in shuffle_statuses)
        > remaining_outputs
    )
