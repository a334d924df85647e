"""Data quality checks on the sales history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedbook.quality import repeats
from deedbook.quality.deals import find_deals
from deedbook.quality.place_names import find_spelling_variants
from deedbook.quality.profile import profile_columns
from deedbook.quality.properties import OUTPUT_COLUMNS, match_properties
from deedbook.sources.datasets import read_dataset


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 16 columns for missing, empty, padded and unknown values."""
    return profile_columns(read_dataset(spark, data_dir, "transfers"))


def repeated_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction ids that occur more than once, as exact duplicates or conflicting records."""
    return repeats.find_duplicate_ids(read_dataset(spark, data_dir, "transfers"))


def match_property_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a property id to every sale, tolerating misspelt, abbreviated or missing address parts."""
    return match_properties(read_dataset(spark, data_dir, "transfers"))


def double_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales registered under multiple transaction ids, returning one row per sale and id."""
    return repeats.find_duplicate_registrations(
        match_property_addresses(spark, data_dir)
    )


def paper_sale_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale submitted on paper with its property id and its existing registered id, if any."""
    registered_sales, paper_sales = (
        read_dataset(spark, data_dir, name) for name in ("transfers", "paper_transfers")
    )
    all_sales = registered_sales.selectExpr("*", "false AS on_paper").union(
        paper_sales.selectExpr("*", "true")
    )
    matched = match_properties(all_sales, [*OUTPUT_COLUMNS, "on_paper"])
    return repeats.with_registered_id(
        matched.where("on_paper").drop("on_paper"), matched.where("NOT on_paper")
    )


def portfolio_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category B multi-property deals where the deal total was registered as the price of each property."""
    return find_deals(read_dataset(spark, data_dir, "transfers"))


def place_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants that split a county, district or town in the rankings to their canonical spelling."""
    return find_spelling_variants(read_dataset(spark, data_dir, "transfers"))
