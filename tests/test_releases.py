"""Tests for metrics as of each release and for late registrations."""

from datetime import date, datetime

from deedbook.revisions.releases import (
    figures_by_release,
    nowcast_volumes,
    compute_registration_delays,
)
from deedbook.schema import CHANGE_SCHEMA
from tests.building import make_change, make_df, record
from tests.comparing import assert_same_rows


def test_release_metrics_reflect_sale_update_delete_and_reinsert(spark):
    history = [
        record(price=10),
        record(price=10),
        record(transaction_id=None, price=40),
    ]
    changes = [
        make_change(2, 1, "C", price=30, property_type="D"),
        make_change(1, 1, "C", price=999),
        make_change(3, 2, "D"),
        make_change(4, 3, "a", price=999),
        make_change(5, 4, "A", price=None),
    ]
    expected = [
        (None, "T", 3, 3, 20.0),
        (date(2026, 1, 28), "T", 1, -2, 40.0),
        (date(2026, 1, 28), "D", 1, 1, 30.0),
        (date(2026, 2, 28), "D", 0, -1, None),
        (date(2026, 4, 28), "T", 2, 1, 40.0),
    ]
    metrics_df = figures_by_release(
        make_df(spark, history), make_df(spark, changes * 2, CHANGE_SCHEMA)
    )
    assert_same_rows(metrics_df, expected)


def test_registration_delays_count_only_deduplicated_inserts_with_valid_dates(spark):
    def make_march_change(sequence_number, status, transfer_date):
        return make_change(sequence_number, 3, status, date_of_transfer=transfer_date)

    sales = [
        ("A", datetime(2026, 3, 30)),
        ("A", datetime(2026, 2, 28)),
        ("A", datetime(2026, 2, 1)),
    ]
    sales += [
        ("A", datetime(2024, 3, 1)),
        ("A", datetime(2026, 4, 1)),
        ("A", None),
        ("C", datetime(2026, 1, 1)),
    ]
    changes = [make_march_change(i, *sale) for i, sale in enumerate(sales)]
    delays_df = compute_registration_delays(make_df(spark, changes * 2, CHANGE_SCHEMA))
    assert_same_rows(
        delays_df, [(0, 1, 25.0), (1, 2, 75.0), (24, 1, 100.0)], ordered=True
    )


def test_nowcast_recovers_constant_volume_despite_registration_delays(spark):
    def get_transfer_date(release, delay):
        year_offset, month = divmod(release - 1 - delay, 12)
        return datetime(2026 + year_offset, month + 1, 15)

    release_delay_pairs = [
        (release, delay)
        for release in range(1, 5)
        for delay in [0] * 2 + [1] * 5 + [3] * 3
    ]
    changes = [
        make_change(i, pair[0], "A", date_of_transfer=get_transfer_date(*pair))
        for i, pair in enumerate(release_delay_pairs)
    ]
    expected = [(1, 3, 10, 100.0), (2, 2, 7, 70.0), (3, 1, 7, 70.0), (4, 0, 2, 20.0)]
    nowcast_df = nowcast_volumes(make_df(spark, changes, CHANGE_SCHEMA))
    assert_same_rows(nowcast_df, [(2026, *row, 10.0) for row in expected], ordered=True)
