"""Tests for comparable sales: shuffle volume and consistent results across execution paths."""

import pytest

from deedbook import settings
from deedbook.definitions import load_sql_definition
from deedbook.functions.sales import records_to_sales
from deedbook.market.comparables import comparable_sales
from deedbook.sources.datasets import read_sales
from tests.building import generate_records, write_data_folder
from tests.comparing import assert_matches_sql, count_rows_shuffled

# Synthetic, skewed sales: half are in one area, and one property sells on many successive dates.
SYNTHETIC_COLUMN_EXPRESSIONS = {
    "postcode": "concat('A', if(id % 2 = 0, 0, id % 7), ' ', pmod(hash(id), 9), 'AA')",
    "paon": "string(if(id % 3 = 0, id % 11, 1))",
    "date_of_transfer": "timestamp_ntz'2020-01-01' + make_dt_interval(pmod(hash(id, 1), 400) * 5, id % 4)",
    "price": "100000 + id % 3",
}


def test_each_sale_is_shuffled_only_once(spark):
    sales = records_to_sales(
        generate_records(spark, 2000, **SYNTHETIC_COLUMN_EXPRESSIONS)
    )
    assert count_rows_shuffled(spark, lambda: comparable_sales(sales).collect()) < 2100


@pytest.mark.parametrize("sales_per_task", [0, 400, 10_000])
def test_comparables_match_sql_for_small_and_large_markets(
    spark, tmp_path, configure, sales_per_task
):
    configure(settings.SALES_PER_TASK.key, sales_per_task)
    data_dir = write_data_folder(
        tmp_path,
        transfers=generate_records(spark, 1500, **SYNTHETIC_COLUMN_EXPRESSIONS)
        .toArrow()
        .to_pylist(),
    )
    assert_matches_sql(
        comparable_sales(read_sales(spark, data_dir)),
        load_sql_definition("comparable_sales"),
        data_dir,
    )
