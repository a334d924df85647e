"""Entity resolution: assign the same id to all sales of a property, despite variations in its address.

Addresses are never compared pairwise. They are normalized, and each part is then repaired using only
aggregations over other sales in the same neighbourhood:

- a spelling exactly one edit away from a significantly more frequent one is corrected to it, unless it is a
  real name elsewhere;
- a missing part is imputed when the neighbourhood has exactly one distinct value for it.

Streets and postcodes are corrected in a separate, much smaller lookup table. Full addresses are shuffled only if
they are repair candidates or neighbours that could supply a missing value.
House and flat numbers are never spell-corrected, since the number next door is also one edit away.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    md5,
    overlay,
    regexp_replace,
    reverse,
    sequence,
    stack,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)

from deedbook.functions import addresses as standard
from deedbook.operators.joins import lookup_join, bloom_filter_join
from deedbook.runtime.concurrency import run_together
from deedbook.runtime.workspace import ScratchSpace, materialize
from deedbook.schema import ADDRESS_COLUMNS

OUTPUT_COLUMNS = (
    "transaction_id",
    "date_of_transfer",
    "price",
    *ADDRESS_COLUMNS,
    "town",
)
_PROPERTY_KEYS = ("code", "road", "building", "unit")
_ADDRESS_PARTS = (*_PROPERTY_KEYS, "place")
_STREET_KEYS = ("place", "code", "road")
# A missing part is imputed from addresses that match on these keys.
_IMPUTATION_KEYS = {
    "code": ("place", "road", "building"),
    "road": ("code", "building"),
    "building": ("code", "road", "unit"),
}
_SHARED_KEY_COLUMNS = ("shared_1", "shared_2", "shared_3")
# In shorter strings, a single edit is more likely to be a different name than a typo.
_MIN_CORRECTABLE_LENGTH = 5
# Minimum ratios of sale counts needed to replace a spelling and a well-formed postcode, respectively.
_MIN_FREQUENCY_RATIO = 2
_DOMINANT_FREQUENCY_RATIO = 4
# The same typo is unlikely to occur in this many postcodes, unless the correct name occurs in far more.
_REAL_NAME_POSTCODE_THRESHOLD = 3


def match_properties(
    records: DataFrame, shown: Sequence[str] = OUTPUT_COLUMNS, among: str = "true"
) -> DataFrame:
    """Return the `shown` columns of every sale, plus its `property_id` and `match` type.

    `match` is `direct` if the normalized address was sufficient, `repaired` if a part was corrected or
    imputed, and `unmatched` if too much is missing. An unmatched record gets an id derived from its own fields.
    Repairs are learned only from sales that satisfy `among`, a SQL predicate on the `shown` columns.
    """
    sales = materialize(
        _with_normalized_address(
            records.select(*dict.fromkeys([*OUTPUT_COLUMNS, *shown]))
        ),
        "standard-addresses",
    )
    with ScratchSpace(records.sparkSession, "addresses") as scratch:
        repairs = materialize(
            _find_address_repairs(sales.where(among), scratch), "address-repairs"
        )

    repaired = bloom_filter_join(sales, repairs, _ADDRESS_PARTS, "left").withColumns(
        {part: coalesce(f"repaired_{part}", part) for part in _PROPERTY_KEYS}
    )
    is_matchable = expr(
        "building IS NOT NULL AND (code IS NOT NULL OR (road IS NOT NULL AND place IS NOT NULL))"
    )
    # Normalized parts are never empty and never contain a pipe, so distinct addresses produce distinct keys.
    address_key = array_join(
        array(*_PROPERTY_KEYS, when(col("code").isNull(), col("place"))), "|", ""
    )
    record_struct = struct(*(col(name).cast("string") for name in OUTPUT_COLUMNS))
    property_key = when(is_matchable, address_key).otherwise(to_json(record_struct))
    match_type = (
        when(~is_matchable, "unmatched")
        .when(col("is_repaired"), "repaired")
        .otherwise("direct")
    )
    return repaired.select(
        *shown, md5(property_key).alias("property_id"), match_type.alias("match")
    )


def _with_normalized_address(records: DataFrame) -> DataFrame:
    # Transforming an array compiles the expression once; four copies would generate a method too large for the JIT.
    words = transform(array("street", "paon", "saon", "town"), standard.standard_words)
    street, paon, saon, town = (col("words")[index] for index in range(4))
    parts = {
        "code": standard.normalise_postcode(),
        "road": standard.normalise_street(street),
        "building": standard.normalise_building(paon),
        "unit": standard.normalise_unit(saon),
        "place": town,
    }
    return records.withColumn("words", words).withColumns(parts).drop("words")


def _find_address_repairs(sales: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the small set of normalized addresses that need repair, with their `repaired_` columns."""

    def materialize_concurrently(**corrections: DataFrame) -> dict[str, DataFrame]:
        writes = {name: partial(scratch.store, df) for name, df in corrections.items()}
        return run_together(sales.sparkSession, writes)

    street_counts = scratch.store(
        sales.groupBy(*_STREET_KEYS).agg(count("*").alias("n"))
    )
    street_corrections = materialize_concurrently(
        road=_find_spelling_corrections(street_counts, "road", ["code"]),
        code=_find_spelling_corrections(street_counts, "code", ["place", "road"]),
    )
    addresses = _with_corrected_streets(
        sales, street_counts, street_corrections, scratch
    )

    is_repaired = expr(
        " OR ".join(f"NOT {part} <=> written.{part}" for part in _PROPERTY_KEYS)
    )
    has_missing_part = expr("code IS NULL OR road IS NULL OR building IS NULL")
    candidates = addresses.where(
        is_repaired | has_missing_part | _is_name(col("building"))
    )
    candidates = scratch.store(
        candidates.groupBy(*addresses.columns).agg(count("*").alias("n"))
    )
    repairs = materialize_concurrently(
        name=_find_spelling_corrections(candidates, "building", ["code", "road"]),
        gap=_find_imputations(addresses, candidates, scratch),
    )
    code, road, building = (
        _get_part_imputations(repairs["gap"], part)
        for part in ("code", "road", "building")
    )
    for part, corrections in (
        ("code", code),
        ("road", road),
        ("building", repairs["name"]),
        ("building", building),
    ):
        candidates = _apply_corrections(candidates, part, corrections)
    return candidates.where(is_repaired).selectExpr(
        "written.*",
        "true AS is_repaired",
        *(f"{part} AS repaired_{part}" for part in _PROPERTY_KEYS),
    )


def _with_corrected_streets(
    sales: DataFrame,
    streets: DataFrame,
    corrections: Mapping[str, DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each sale's address parts with `road` and `code` corrected, and the originals in the `written` struct."""
    streets = streets.withColumn("written", struct(*_STREET_KEYS))
    changed_streets = (
        _apply_corrections(
            _apply_corrections(streets, "road", corrections["road"]),
            "code",
            corrections["code"],
        )
        .where("road <> written.road OR code <> written.code")
        .selectExpr("written.*", "road AS respelt_road", "code AS respelt_code")
    )
    addresses = bloom_filter_join(
        sales.select(*_ADDRESS_PARTS),
        scratch.store(changed_streets),
        _STREET_KEYS,
        "left",
    )
    return (
        addresses.withColumn("written", struct(*_ADDRESS_PARTS))
        .withColumns({part: coalesce(f"respelt_{part}", part) for part in corrections})
        .select(*_ADDRESS_PARTS, "written")
    )


def _is_name(spelling: Column) -> Column:
    return spelling.rlike(r"\p{L}{3}")


def _find_spelling_corrections(
    counts: DataFrame, part: str, group_keys: Sequence[str]
) -> DataFrame:
    """Return a `correction` for each spelling of `part` that is one edit from a much more frequent one in its group.

    Numbers and single letters in a name distinguish neighbours, so they must match exactly. A street has many
    postcodes that are one edit apart, so a well-formed postcode is corrected only if it has just one sale there.
    """
    spelling = col(part)
    correction = col(f"commonest.{part}")
    frequency_ratio = col("commonest.n") / col("n")
    spellings = counts.dropna(subset=group_keys).where(
        length(spelling) >= _MIN_CORRECTABLE_LENGTH - (part == "code")
    )
    blocking_keys = [*group_keys]
    is_confident = frequency_ratio >= _MIN_FREQUENCY_RATIO
    if part == "code":
        is_valid = spelling.rlike(standard.VALID_POSTCODE_PATTERN)
        is_confident = when(
            is_valid, (col("n") == 1) & (frequency_ratio >= _DOMINANT_FREQUENCY_RATIO)
        ).otherwise(col("commonest.is_sound"))
    else:
        spellings = spellings.where(_is_name(spelling))
        is_valid = lit(True)
        blocking_keys.append(regexp_replace(spelling, r"\p{L}{2,}| ", ""))
    candidate = struct(is_valid.alias("is_sound"), "n", part)
    corrections = (
        spellings.groupBy(*group_keys, part)
        .agg(F.sum("n").alias("n"), xxhash64(*blocking_keys).alias("context"))
        .withColumn("slip_key", explode(_deletion_hashes(spelling, col("context"))))
        # Spellings that share a key differ by at most two characters, so the window partitions stay small.
        .withColumn(
            "commonest",
            F.max(candidate).over(Window.partitionBy("slip_key", "context")),
        )
        .where(
            (correction != spelling)
            & is_confident
            & _is_one_edit_apart(spelling, correction)
        )
        .groupBy(*group_keys, part)
        .agg(F.max("commonest")[part].alias("correction"))
    )
    return (
        corrections
        if part == "code"
        else _exclude_real_names(corrections, spellings, part)
    )


def _exclude_real_names(
    corrections: DataFrame, spellings: DataFrame, part: str
) -> DataFrame:
    """Drop corrections where the original spelling is nearly as widespread, e.g. MILL HOUSE and HILL HOUSE."""
    postcode_counts = spellings.groupBy(part).agg(
        count_distinct("code").alias("postcodes")
    )
    return (
        corrections.join(postcode_counts, part)
        .join(postcode_counts.toDF("correction", "its_postcodes"), "correction")
        .where(
            f"postcodes < {_REAL_NAME_POSTCODE_THRESHOLD} OR its_postcodes >= {_DOMINANT_FREQUENCY_RATIO} * postcodes"
        )
        .select(corrections.columns)
    )


def _is_one_edit_apart(left: Column, right: Column) -> Column:
    """Check whether two strings differ by one deletion, insertion, substitution or adjacent transposition."""

    def is_transposed_at(position: Column) -> Column:
        return overlay(left, reverse(substr(left, position, lit(2))), position) == right

    return (levenshtein(left, right, 1) == 1) | exists(
        sequence(lit(1), length(left) - 1), is_transposed_at
    )


def _deletion_hashes(spelling: Column, blocking_key: Column) -> Column:
    """Hash a string and each of its single-character deletions, together with the blocking key.

    Two strings share a hash if they differ by one deletion, insertion, substitution or adjacent transposition.
    Some strings that are two edits apart also share one, such as EAST and WEST.
    """

    def hash_without_char(index: Column) -> Column:
        return xxhash64(
            blocking_key, concat(F.left(spelling, index), substr(spelling, index + 2))
        )

    return transform(sequence(lit(0), length(spelling)), hash_without_char)


def _find_imputations(
    addresses: DataFrame, candidates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return a `correction` for each missing `part` where neighbouring addresses agree on a single value.

    All parts are looked up together so that the addresses are scanned only once.
    """
    join_keys = ["part", *_SHARED_KEY_COLUMNS]
    missing_parts = scratch.store(
        _unpivot_address_parts(candidates)
        .where("value IS NULL")
        .select(*join_keys)
        .distinct()
    )
    return (
        bloom_filter_join(
            _unpivot_address_parts(addresses).where("value IS NOT NULL"),
            missing_parts,
            join_keys,
            "semi",
        )
        .groupBy(*join_keys)
        .agg(F.min("value").alias("correction"), F.max("value").alias("highest"))
        .where("correction = highest")
        .select(*join_keys, "correction")
    )


def _unpivot_address_parts(addresses: DataFrame) -> DataFrame:
    """Unpivot each address into one row per imputable `part`, with its `value` and imputation keys."""
    stack_args = []
    for part, keys in _IMPUTATION_KEYS.items():
        stack_args += [
            lit(part),
            part,
            *keys,
            *[lit("")] * (len(_SHARED_KEY_COLUMNS) - len(keys)),
        ]
    stack_expr = stack(lit(len(_IMPUTATION_KEYS)), *stack_args).alias(
        "part", "value", *_SHARED_KEY_COLUMNS
    )
    return addresses.select(stack_expr).dropna(subset=_SHARED_KEY_COLUMNS)


def _get_part_imputations(imputations: DataFrame, part: str) -> DataFrame:
    """Filter the output of `_find_imputations` to one part and restore the original key column names."""
    key_columns = (
        col(shared_key).alias(name)
        for shared_key, name in zip(_SHARED_KEY_COLUMNS, _IMPUTATION_KEYS[part])
    )
    return imputations.where(col("part") == part).select(*key_columns, "correction")


def _apply_corrections(
    addresses: DataFrame, part: str, corrections: DataFrame
) -> DataFrame:
    corrected = lookup_join(addresses, corrections, corrections.columns[:-1], "left")
    return corrected.withColumn(part, coalesce("correction", part)).drop("correction")
