"""Corpus tables in a data directory, and default settings shared by the queries and the pipeline.

documents   doc_id, text, lang, source, n_chars
labels      doc_id, quality and toxic (0 or 1), for a subset of the documents
pages       page_id, url, html
embeddings  vec_id, embedding, label
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from deedbook.sources.datasets import dataset_path

MIN_QUALITY_SCORE = 0.3
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(dataset_path(data_dir, name))


def resolve_tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(tokenizer_dir, file_name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Folds are deterministic, and null ids belong to none."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
