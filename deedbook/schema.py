"""Schemas, column groups and code mappings for sales data, from raw extract to stored table."""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The columns of a register record, in extract order.
RECORD_COLUMNS = (
    "transaction_id",
    "price",
    "date_of_transfer",
    "postcode",
    "property_type",
    "new_build",
    "duration",
    "paon",
    "saon",
    "street",
    "locality",
    "town",
    "district",
    "county",
    "ppd_category",
    "record_status",
)

# Display labels for the register's property type and tenure codes.
PROPERTY_TYPE_LABELS = {
    "D": "Detached",
    "S": "Semi-detached",
    "T": "Terraced",
    "F": "Flat/Maisonette",
    "O": "Other",
}
TENURE_LABELS = {"F": "Freehold", "L": "Leasehold"}

# Prices up to this many pounds are nominal (gifts, transfers within a family), not market prices.
NOMINAL_PRICE_THRESHOLD = 1000

# Columns that hold a one-character code.
CODE_COLUMNS = (
    "property_type",
    "new_build",
    "duration",
    "ppd_category",
    "record_status",
)
# Columns used to filter sales in lookups.
LOOKUP_COLUMNS = (
    "property_type",
    "district",
    "county",
    "date_of_transfer",
    "postcode_area",
)
# Geographic columns, from coarsest to finest.
PLACE_COLUMNS = ("county", "district", "postcode_area")
# Columns that identify a property: paon is the house number or name, saon the flat or unit.
ADDRESS_COLUMNS = ("postcode", "paon", "saon", "street")

# The sales table has two derived columns, each placed directly after its source column.
_DERIVED_COLUMNS_BY_SOURCE = {
    "postcode": ("postcode_area",),
    "property_type": ("property_type_label",),
}
SALES_COLUMNS = tuple(
    name
    for field in RECORD_COLUMNS
    for name in (field, *_DERIVED_COLUMNS_BY_SOURCE.get(field, ()))
)

_NON_TEXT_TYPES = {
    "price": LongType(),
    "date_of_transfer": TimestampNTZType(),
    "change_id": LongType(),
    "published_at": TimestampNTZType(),
    "line_id": LongType(),
    "filter_id": LongType(),
    "date_from": DateType(),
    "date_to": DateType(),
}


def _build_schema(*names: str) -> StructType:
    return StructType(
        [StructField(name, _NON_TEXT_TYPES.get(name, StringType())) for name in names]
    )


EXTRACT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in RECORD_COLUMNS]
)
RECORD_SCHEMA = _build_schema(*RECORD_COLUMNS)
SALES_SCHEMA = _build_schema(*SALES_COLUMNS)
CHANGE_SCHEMA = _build_schema("change_id", "published_at", *RECORD_COLUMNS)
# Version used to order changes to the same sale; the highest version takes precedence.
CHANGE_VERSION_TYPE = "STRUCT<published_at TIMESTAMP_NTZ, change_id BIGINT>"
LINE_SCHEMA = _build_schema("line_id", "file_name", "line")
FILTER_SCHEMA = _build_schema(
    "filter_id",
    "property_type",
    "district",
    "county",
    "postcode_area",
    "date_from",
    "date_to",
)
