"""Tests for matching sales to properties. The misspelt addresses are synthetic."""

import random
from collections import Counter
from datetime import datetime

from deedbook import settings
from deedbook.quality import queries
from deedbook.quality.properties import match_properties
from deedbook.quality.repeats import (
    find_duplicate_registrations,
    flag_duplicates,
    with_registered_id,
)
from deedbook.runtime.workspace import ScratchSpace
from tests.building import make_df, generate_records, record, write_data_folder
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    collect_rows,
    count_rows_shuffled,
)

# Each list holds the address variants of one property, as overrides of the default record.
PROPERTIES = {
    "house": [
        {},
        {},
        {"street": "Ash Rd."},
        {"street": "AHS ROAD"},
        {"street": ""},
        {"street": None, "saon": None},
        {"saon": "NULL", "paon": "1\\"},
        {"postcode": " aa1\u00a01aa"},
        {"postcode": "AA1 1AB"},
        {"postcode": None},
        {"paon": 'THE "OLD" FORGE, 1'},
    ],
    "next door": [{"paon": "2"}],
    "annex": [{"paon": "1A"}, {"paon": "1a"}],
    "flat": [
        {"paon": "ASH COURT", "saon": "FLAT 1"},
        {"paon": "ASH COURT", "saon": "Apt 1"},
        {"paon": "", "saon": "FLAT 1"},
    ],
    "other flat": [{"paon": "ASH COURT", "saon": "FLAT 11"}],
    "cottage": [
        {"paon": "TŴR COTTAGE"},
        {"paon": "The Tw\u0302r Cottage"},
        {"paon": "TWR COTAGE"},
    ],
    "first block": [{"paon": "BLOCK A"}],
    "second block": [{"paon": "BLOCK B"}],
    "other town": [{"postcode": "ZZ9 9ZZ", "town": "BRAY"}],
    "east corner": [{"postcode": "CC1 1CC", "street": "EAST STREET"}],
    "west corner": [{"postcode": "CC1 1CC", "street": "WEST STREET"}] * 3,
    "east lodge": [{"paon": "EAST LODGE"}],
    "west lodge": [{"paon": "WEST LODGE"}] * 3,
    "mill": [{"paon": "MILL HOUSE"}],
    "hill": [{"paon": "HILL HOUSE"}],
    "plot": [{"paon": "PLOT 2"}],
    "numbered block": [{"paon": "BLOCK 2"}],
    "inner area": [{"postcode": "N1 2AB", "street": "HIGH STREET"}],
    "outer area": [{"postcode": "N12 2AB", "street": "HIGH STREET"}] * 2,
    "near end": [{"postcode": "VM3 9JU", "street": "LONG LANE"}],
    "far end": [{"postcode": "VM3 9UW", "street": "LONG LANE"}] * 5,
    "either corner": [{"postcode": "CC1 1CC", "street": ""}],
    "no number": [{"paon": None, "price": 1}],
    "another without a number": [{"paon": "", "price": 2}],
}


def count_intra_cluster_pairs(labels) -> int:
    return sum(size * (size - 1) // 2 for size in Counter(labels).values())


def test_address_variants_share_property_id_and_neighbours_do_not(spark, either_scale):
    records = [
        record(transaction_id=name, **fields)
        for name, variants in PROPERTIES.items()
        for fields in variants
    ]
    matched_rows = match_properties(make_df(spark, records)).collect()

    ids_by_property = {
        name: {sale.property_id for sale in matched_rows if sale.transaction_id == name}
        for name in PROPERTIES
    }
    assert {name: len(ids) for name, ids in ids_by_property.items()} == dict.fromkeys(
        PROPERTIES, 1
    )
    assert len(set.union(*ids_by_property.values())) == len(PROPERTIES)
    assert Counter(sale.match for sale in matched_rows) == {
        "direct": 39,
        "repaired": 7,
        "unmatched": 2,
    }


def test_matching_preserves_common_names_but_repairs_their_recurring_typos(spark):
    def make_other_town_records(num_postcodes: int, **fields) -> list[dict]:
        return [
            record(postcode=f"Z{i} 1ZZ", town=f"TOWN {i}", **fields)
            for i in range(num_postcodes)
        ]

    name_counts = {"HILL HOUSE": 4, "MILL HOUSE": 1, "HILL HOUES": 1}
    records = [
        record(transaction_id="here", paon=name)
        for name in Counter(name_counts).elements()
    ]
    records += [
        record(transaction_id="here", street="ASHE ROAD", paon="HILL HOUSE"),
        *make_other_town_records(5, street="ASHE ROAD"),
    ]
    records += [
        *make_other_town_records(15, paon="HILL HOUSE"),
        *make_other_town_records(5, paon="MILL HOUSE"),
        *make_other_town_records(2, paon="HILL HOUES"),
    ]
    matched_rows = (
        match_properties(make_df(spark, records))
        .where("transaction_id = 'here'")
        .collect()
    )
    assert [sale.paon for sale in matched_rows if sale.match == "repaired"] == [
        "HILL HOUES"
    ]
    assert sorted(Counter(sale.property_id for sale in matched_rows).values()) == [
        1,
        1,
        5,
    ]


def test_resale_precision_and_recall_with_ten_percent_corrupted_addresses(
    spark, sample_data
):
    sql = """
        SELECT postcode, paon, saon, street, town FROM transfers
        WHERE regexp_full_match(postcode, '[A-Z0-9]+ [A-Z0-9]+') AND regexp_full_match(paon, '[A-Z0-9, ]+')
            AND saon <> 'NULL' AND regexp_full_match(street, '[A-Z]+ (WAY|[A-Z]{4,})') AND town <> ''"""
    rng = random.Random(4)

    def add_typo(text: str) -> str:
        index = rng.randrange(len(text.split()[0]) - 1)
        return text[:index] + rng.choice(["", "X", text[index] * 2]) + text[index + 1 :]

    records = []
    for postcode, paon, saon, street, town in query_duckdb(sql, sample_data):
        address = {"postcode": postcode, "paon": paon, "saon": saon, "street": street}
        corruptions = [
            {"street": add_typo(street)},
            {"street": ""},
            {"postcode": add_typo(postcode)},
            {"postcode": None},
        ]
        noisy_address = address | (
            rng.choice(corruptions) if rng.random() < 0.1 else {}
        )
        records.append(record(transaction_id=str(address), town=town, **noisy_address))

    matched_rows = collect_rows(
        match_properties(make_df(spark, records)).select(
            "transaction_id", "property_id"
        )
    )
    true_pairs, predicted_pairs = (
        count_intra_cluster_pairs(column) for column in zip(*matched_rows)
    )
    exact_match_pairs = count_intra_cluster_pairs(
        (row["transaction_id"], row["postcode"], row["street"]) for row in records
    )
    assert exact_match_pairs / true_pairs < 0.85
    assert count_intra_cluster_pairs(matched_rows) / true_pairs > 0.98
    assert count_intra_cluster_pairs(matched_rows) / predicted_pairs > 0.98


def test_matching_returns_each_edge_case_row_once_with_property_id(spark, odd_data):
    matched_df = queries.match_property_addresses(spark, odd_data)
    columns = (
        "transaction_id, date_of_transfer, price, postcode, paon, saon, street, town"
    )
    assert_matches_sql(
        matched_df.drop("property_id", "match"),
        f"SELECT {columns} FROM transfers",
        odd_data,
    )
    assert matched_df.where("property_id IS NULL OR match IS NULL").isEmpty()


def test_duplicate_registration_requires_two_ids_for_same_property_date_and_price(
    spark,
):
    day = datetime(2024, 1, 5)
    later_same_day = datetime(2024, 1, 5, 14)
    rows = [
        ("A", "P", day, 5),
        ("A", "P", day, 5),
        ("B", "P", later_same_day, 5),
        (None, "P", day, 5),
        ("C", "P", day, 6),
    ]
    rows += [
        ("D", "Q", day, 5),
        ("D", "Q", day, 5),
        ("E", "R", None, 5),
        ("F", "R", None, 5),
    ]
    schema = "transaction_id STRING, property_id STRING, date_of_transfer TIMESTAMP_NTZ, price BIGINT"
    duplicates_df = find_duplicate_registrations(spark.createDataFrame(rows, schema))
    assert_same_rows(
        duplicates_df,
        [("P", day.date(), 5, "A", 2, 2), ("P", day.date(), 5, "B", 1, 2)],
    )


def test_duplicate_registrations_and_paper_transfers_match_across_address_variants(
    spark, tmp_path
):
    streets_by_id = {"A": "ASH ROAD", "B": "Ash Rd", "C": "AHS ROAD", "D": None}
    registered_records = [
        record(transaction_id=sale_id, street=street)
        for sale_id, street in streets_by_id.items()
    ]
    registered_records += [
        record(transaction_id=name, paon=name) for name in ("EAST LODGE", "WEST LODGE")
    ]
    paper_records = [
        record(transaction_id="P", street="ASSH RD.", postcode="aa11aa"),
        record(transaction_id="Q", price=7),
    ]
    data_dir = write_data_folder(
        tmp_path, transfers=registered_records, paper_transfers=paper_records
    )

    duplicates_df = queries.double_registrations(spark, data_dir)
    assert_same_rows(
        duplicates_df.select("transaction_id", "id_count"),
        [(sale_id, 4) for sale_id in streets_by_id],
    )
    paper_matches_df = queries.paper_sale_matches(spark, data_dir).select(
        "transaction_id", "property_id", "registered_id"
    )
    assert_same_rows(
        paper_matches_df,
        [
            ("P", duplicates_df.first().property_id, "A"),
            ("Q", duplicates_df.first().property_id, None),
        ],
    )


def test_registered_sales_without_paper_transfer_are_not_shuffled(spark):
    registered_df = generate_records(spark, 20_000, paon="string(id DIV 2)").selectExpr(
        "*", "paon AS property_id"
    )
    paper_df = make_df(spark, [record(paon="21"), record(paon="NEW")] * 2).selectExpr(
        "*", "paon AS property_id"
    )
    linked_rows = []
    assert (
        count_rows_shuffled(
            spark,
            lambda: linked_rows.extend(
                with_registered_id(paper_df, registered_df).collect()
            ),
        )
        < 100
    )
    assert Counter((row.paon, row.registered_id) for row in linked_rows) == {
        ("21", "T42"): 2,
        ("NEW", None): 2,
    }


def test_flag_duplicates_shuffles_about_one_hash_per_record(spark, configure):
    configure(settings.BROADCAST_BYTES.key, 0)
    matched_df = generate_records(spark, 20_000, paon="string(id % 19900)").selectExpr(
        "*", "paon AS property_id"
    )
    flagged_rows = []
    with ScratchSpace(spark, "repeats") as scratch:
        assert (
            count_rows_shuffled(
                spark,
                lambda: flagged_rows.extend(
                    flag_duplicates(matched_df, scratch).collect()
                ),
            )
            < 23_000
        )
    assert len(flagged_rows) == 20_000
    assert sorted(int(row.paon) for row in flagged_rows if not row.is_repeat) == list(
        range(19_900)
    )


def test_addresses_not_involved_in_repairs_are_not_shuffled(spark, configure):
    configure(settings.BROADCAST_BYTES.key, 0)
    street_expr = (
        "CASE id % 1000 WHEN 0 THEN NULL WHEN 2 THEN 'AHS ROAD' ELSE 'ASH ROAD' END"
    )
    records_df = generate_records(
        spark, 20_000, paon="string(id DIV 2)", street=street_expr
    )
    matched_rows = []
    assert (
        count_rows_shuffled(
            spark, lambda: matched_rows.extend(match_properties(records_df).collect())
        )
        < 5000
    )
    assert Counter(row.match for row in matched_rows) == {
        "direct": 19_960,
        "repaired": 40,
    }
    assert len({row.property_id for row in matched_rows}) == 10_000
