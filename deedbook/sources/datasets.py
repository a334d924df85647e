"""Read the Parquet datasets in a data directory with explicit schemas.

A data directory contains `<name>.parquet` (a file or a directory of files) for each of:

transfers           the history of registered sales, typed but not cleaned
reissued_transfers  a reissue of the most recent years
paper_transfers     sales that were submitted on paper and entered manually
transfer_changes    monthly additions, corrections and deletions
extract_lines       raw CSV extracts, archived line by line
saved_filters       lookup filters saved by users
"""

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.sales import records_to_sales
from deedbook.schema import CHANGE_SCHEMA, FILTER_SCHEMA, LINE_SCHEMA, RECORD_SCHEMA

DATASET_SCHEMAS = {
    "transfers": RECORD_SCHEMA,
    "reissued_transfers": RECORD_SCHEMA,
    "paper_transfers": RECORD_SCHEMA,
    "transfer_changes": CHANGE_SCHEMA,
    "extract_lines": LINE_SCHEMA,
    "saved_filters": FILTER_SCHEMA,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset without transforming it."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )


def read_sales(
    spark: SparkSession, data_dir: str, name: str = "transfers"
) -> DataFrame:
    """Read a dataset of register records and convert it to the 18-column sales schema."""
    return records_to_sales(read_dataset(spark, data_dir, name))
