"""Dashboard queries over the sales history in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from deedbook.runtime.workspace import create_scratch_folder
from deedbook.sources.datasets import read_sales
from deedbook.sources.sales_table import SalesTable
