"""Normalise case, accents, punctuation and abbreviations in address components.

Each function returns null when the component is missing.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    substring_index,
    translate,
    try_element_at,
    upper,
    when,
)

from deedbook.functions.sales import regexp_extract_or_null

# Common street suffix abbreviations.
STREET_ABBREVIATIONS = {
    "AV": "AVENUE",
    "AVE": "AVENUE",
    "CL": "CLOSE",
    "CRES": "CRESCENT",
    "CT": "COURT",
    "DR": "DRIVE",
    "GDNS": "GARDENS",
    "GR": "GROVE",
    "LN": "LANE",
    "PK": "PARK",
    "PL": "PLACE",
    "RD": "ROAD",
    "SQ": "SQUARE",
    "ST": "STREET",
    "TER": "TERRACE",
}

# A number that follows one of these words is not a house number.
DESIGNATORS = (
    "APARTMENT",
    "BLOCK",
    "BUILDING",
    "CHALET",
    "FLAT",
    "GARAGE",
    "LOT",
    "PHASE",
    "PLOT",
    "SUITE",
    "UNIT",
)
_HOUSE_NUMBER_PATTERN = r"\d+[A-Z]?(?: \d+[A-Z]?)?\z"
# Postcode format, with the space removed.
VALID_POSTCODE_PATTERN = r"\A[A-Z]{1,2}[0-9][A-Z0-9]?[0-9][A-Z]{2}\z"

# Maps accented uppercase Latin letters to their base letters.
_BASE_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, [*range(0xC0, 0x180), *range(0x1E80, 0x1E86), 0x1EF2])
    if letter.isupper() and len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}


def standard_words(text: Column) -> Column:
    """Normalise text to unaccented, uppercase alphanumeric words separated by single spaces."""
    unaccented = translate(
        upper(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    words = regexp_replace(
        regexp_replace(unaccented, r"[\p{M}'’]", ""), r"[^\p{L}\p{N}]+", " "
    )
    # Spark does no codegen inside a lambda, where `isin` would cost more than the rest of the expression combined.
    is_missing = (text == "") | (text == "NULL")
    # Fast path: most values are already normalised, so one cheap regex check skips the remaining work.
    return (
        when(is_missing, None)
        .when(text.rlike(r"\A[A-Z0-9]++(?: [A-Z0-9]++)*+\z"), text)
        .otherwise(regexp_extract_or_null(words, r"\S(?:.*\S)?"))
    )


def normalise_postcode() -> Column:
    """Uppercase the postcode and strip spaces and other non-alphanumeric characters."""
    without_spaces = replace("postcode", lit(" "))
    normalised = nullif(regexp_replace(upper("postcode"), "[^A-Z0-9]", ""), lit(""))
    return when(without_spaces.rlike(r"\A[A-Z0-9]++\z"), without_spaces).otherwise(
        normalised
    )


def normalise_street(words: Column) -> Column:
    """Expand the abbreviated suffix of a street name already normalised by `standard_words`."""
    last_word = substring_index(words, " ", -1)
    abbreviations = create_map(
        *(lit(text) for pair in STREET_ABBREVIATIONS.items() for text in pair)
    )
    prefix = left(words, length(words) - length(last_word))
    return coalesce(concat(prefix, try_element_at(abbreviations, last_word)), words)


def normalise_building(words: Column) -> Column:
    """Return the trailing house number, which is more stable than a name, or else the name without a leading THE.

    A number after a designator such as PLOT or BLOCK is treated as part of the name, not as a house number.
    """
    house_number = regexp_extract_or_null(words, rf"\b{_HOUSE_NUMBER_PATTERN}")
    has_designator = words.rlike(
        rf"\b(?:{'|'.join(DESIGNATORS)})S? (?:NO )?{_HOUSE_NUMBER_PATTERN}"
    )
    normalised = coalesce(
        when(~has_designator, house_number), regexp_replace(words, r"\ATHE ", "")
    )
    return when(words.rlike(r"\A\d++[A-Z]?\z"), words).otherwise(normalised)


def normalise_unit(words: Column) -> Column:
    """Strip prefixes such as FLAT or APARTMENT from a unit identifier."""
    return regexp_replace(words, r"\A(?:FLAT|FLT|APARTMENT|APT) (?:NO )?", "")
