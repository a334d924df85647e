"""Pipeline from raw documents to packed training sequences: filter by language and quality, deduplicate, and pack.

Each stage takes a session, the full output of the previous stage, and the data directory. All but the last
return a subset of their input rows with every column unchanged, including extra columns. Empty input gives empty
output. The two filters evaluate each row independently, including duplicates and rows with a null id; from
deduplication onward, rows with a null id are dropped and rows that share an id are treated as one document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from deedbook.llm import corpus
from deedbook.llm.exact_dedup import drop_exact_duplicates
from deedbook.llm.jaccard_join import drop_similar_documents
from deedbook.llm.language import train_language_identifier
from deedbook.llm.packing import tokenize_and_split, pack_pieces
from deedbook.llm.quality import train_quality_classifier
from deedbook.runtime.workspace import ScratchSpace

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match one of the corpus's languages with a probability of at least 0.5.

    Null text and text with no letters are dropped. If no document has a `lang` to train on, only those are dropped.
    """
    identifier = train_language_identifier(docs)
    if not identifier.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    return docs.where(identifier.identify("text").score >= MIN_LANGUAGE_SCORE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold, using a classifier trained on the `labels` table.

    Null text is scored as an empty string. If no document is labelled, all are kept.
    """
    classifier = train_quality_classifier(
        docs, corpus.read_table(spark, sf_dir, "labels")
    )
    return docs.where(classifier.score("text") >= corpus.MIN_QUALITY_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (word 5-gram Jaccard >= 0.8). Texts with no words are kept."""
    return drop_similar_documents(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 4,096-token sequences. Null or empty text counts as one token."""
    chunks = tokenize_and_split(
        docs,
        corpus.resolve_tokenizer_path(corpus.PACKING_TOKENIZER_FILE),
        corpus.END_OF_DOCUMENT_ID,
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = ScratchSpace(spark, name)
        docs = scratch.store(stage(spark, docs, sf_dir))
        if previous_scratch is not None:
            previous_scratch.close()
        previous_scratch = scratch
    return docs
