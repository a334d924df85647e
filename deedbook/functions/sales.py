"""Row-level derived columns and shared filter predicates for sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    get,
    lit,
    month,
    regexp_extract_all,
    trim,
    upper,
    when,
)

from deedbook.schema import (
    PLACE_COLUMNS,
    PROPERTY_TYPE_LABELS,
    SALES_COLUMNS,
    NOMINAL_PRICE_THRESHOLD,
)

# Type O covers offices, land and bulk deals. This predicate also excludes sales with a null type.
IS_RESIDENTIAL = "property_type <> 'O'"
HAS_MARKET_PRICE = f"price > {NOMINAL_PRICE_THRESHOLD}"
HAS_PRICE = "price IS NOT NULL"
HAS_DATE = "date_of_transfer IS NOT NULL"
HAS_ADDRESS = "postcode <> '' AND paon <> ''"

NORMALISED_PLACE_COLUMNS = tuple(f"tidy_{name}" for name in PLACE_COLUMNS)


def regexp_extract_or_null(text: Column | str, pattern: str) -> Column:
    """Return the first regex match, or null if there is none (`regexp_extract` returns an empty string)."""
    return get(regexp_extract_all(text, lit(pattern), 0), 0)


def postcode_area() -> Column:
    """Return the untrimmed postcode up to its first Unicode whitespace, or null if that prefix is empty."""
    prefix = "substring_index(postcode, ' ', 1)"
    # Fast path: nearly every area is ASCII followed by an ordinary space, so the regex can be skipped.
    fast_path_checks = [f"{prefix} <> ''", f"length({prefix}) = octet_length({prefix})"]
    fast_path_checks += [
        f"NOT contains({prefix}, chr({ord(char)}))" for char in "\t\n\v\f\r"
    ]
    return when(expr(" AND ".join(fast_path_checks)), expr(prefix)).otherwise(
        regexp_extract_or_null("postcode", r"(?U)\A\S+")
    )


def property_type_label() -> Column:
    """Map a property type code to its label, falling back to the code if it is unknown."""
    return expr(
        f"{build_label_sql('property_type', PROPERTY_TYPE_LABELS)} AS property_type_label"
    )


def build_label_sql(code_expr: str, labels: dict[str, str]) -> str:
    """Build a CASE expression that maps known codes to labels and passes through other values, including null."""
    cases = " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in labels.items())
    return f"CASE {code_expr} {cases} ELSE {code_expr} END"


def records_to_sales(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert typed records to sales: their fields and the two derived columns, then any `passthrough_cols`."""
    derived_cols = {
        "postcode_area": postcode_area(),
        "property_type_label": property_type_label(),
    }
    available_cols = {*records.columns, *derived_cols}
    return records.withColumns(derived_cols).selectExpr(
        *(name for name in SALES_COLUMNS if name in available_cols), *passthrough_cols
    )


def with_year_month(sales: DataFrame) -> DataFrame:
    """Add the `year` and `month` of the sale. Aggregated input with no `date_of_transfer` is returned unchanged."""
    if "date_of_transfer" not in sales.columns:
        return sales
    return sales.withColumns(
        {"year": F.year("date_of_transfer"), "month": month("date_of_transfer")}
    )


def month_index(date_col: str = "date_of_transfer") -> Column:
    """Convert a date to a sequential month index, so that consecutive months differ by 1."""
    return expr(f"year({date_col}) * 12 + month({date_col}) - 1 AS month_index")


def year_month_from_index() -> list[Column]:
    """Convert the `month_index` column back to `year` and `month` columns."""
    return [
        expr("int(floor(month_index / 12)) AS year"),
        expr("pmod(month_index, 12) + 1 AS month"),
    ]


def timestamp_ntz_literal(text: str) -> Column:
    """Build a TIMESTAMP_NTZ literal. A Python `datetime` would be interpreted in the system time zone instead."""
    return lit(text).cast("timestamp_ntz")


def start_of_year(year: int) -> Column:
    """Return the first timestamp of a year, for date predicates that can be pushed down to a Parquet scan."""
    return expr(f"make_timestamp_ntz({year}, 1, 1, 0, 0, 0)")


def with_normalised_places(sales: DataFrame) -> DataFrame:
    """Add `NORMALISED_PLACE_COLUMNS`, trimmed and uppercased so that variants of a place name group together."""
    return sales.withColumns(
        {
            target: upper(trim(source))
            for target, source in zip(NORMALISED_PLACE_COLUMNS, PLACE_COLUMNS)
        }
    )


def filter_sales_with_address(sales: DataFrame) -> DataFrame:
    """Keep sales with a postcode and a house number or name; fill null `saon` and `street` with empty strings."""
    return sales.where(HAS_ADDRESS).fillna("", ["saon", "street"])
