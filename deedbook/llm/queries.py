"""Queries that run each corpus operator with its default settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, regexp_extract

from deedbook.llm import corpus
from deedbook.llm.archive import PAGE_ID_PREFIX, archive_pages, read_archive
from deedbook.llm.corpus import in_fold, read_table, resolve_tokenizer_path
from deedbook.llm.exact_dedup import find_exact_duplicates
from deedbook.llm.html_text import extract_visible_text
from deedbook.llm.jaccard_join import find_similar_documents
from deedbook.llm.language import train_language_identifier
from deedbook.llm.neighbour_descent import find_similar_vectors
from deedbook.llm.packing import tokenize_and_split, pack_pieces
from deedbook.llm.quality import train_quality_classifier
from deedbook.llm.unigram import UnigramTokenizer, read_pieces
from deedbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    mine_url_rules,
    create_rule_table,
    url_path,
)
from deedbook.llm.warc import extract_warc_field
from deedbook.runtime.workspace import create_scratch_folder

URL_LIST_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one of five folds when training the classifier."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 5)
    classifier = train_quality_classifier(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scored = documents.select(
        "doc_id", is_held_out.alias("held_out"), classifier.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= corpus.MIN_QUALITY_SCORE).cast("int")
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    tokenizer = UnigramTokenizer(
        read_pieces(resolve_tokenizer_path(corpus.SENTENCEPIECE_MODEL_FILE))
    )
    documents = read_table(spark, data_dir, "documents")
    encoded = documents.select(
        "doc_id", tokenizer.encode_checked("text").alias("pieces")
    )
    return encoded.selectExpr(
        "doc_id",
        "pieces.ids",
        "size(pieces.ids) AS n_tokens",
        "pieces.restores AS round_trip",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    documents = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        documents,
        resolve_tokenizer_path(corpus.PACKING_TOKENIZER_FILE),
        corpus.END_OF_DOCUMENT_ID,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of four folds when training the frequency model."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    identifier = train_language_identifier(documents.where(~is_held_out))
    predictions = documents.select(
        "doc_id",
        is_held_out.alias("held_out"),
        identifier.identify("text").alias("guess"),
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component among same-label vectors with cosine similarity >= 0.8 + 0.18."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate links and cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return find_similar_documents(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and return metadata for the WARC records rebuilt from the archive."""

    def extract_page_id(field: str) -> Column:
        return regexp_extract(
            extract_warc_field("record", field), f"<{PAGE_ID_PREFIX}(.*)>", 1
        ).cast("long")

    archive_dir = f"{create_scratch_folder(spark, 'archive')}/pages"
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        extract_page_id("WARC-Record-ID").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        extract_warc_field("record", "WARC-Type").alias("record_type"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the allow/block list, falling back to mined rules.

    Rules are mined from all pages. A page is labelled as blocked if the list blocks it, or if the trailing number
    in its path is the id of a document labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    list_rules = create_rule_table(spark, URL_LIST_RULES)
    flagged_docs = (
        read_table(spark, data_dir, "labels")
        .where("toxic = 1 OR quality = 0")
        .select("doc_id")
    )
    url_doc_id = regexp_extract(url_path("url"), r"/([0-9]+)[^/]*/?$", 1).try_cast(
        "long"
    )
    labelled = (
        classify_urls(pages, list_rules)
        .join(flagged_docs, url_doc_id == col("doc_id"), "left")
        .withColumn("blocked", (col("verdict") == BLOCK) | col("doc_id").isNotNull())
    )
    return classify_urls(pages, list_rules, mine_url_rules(labelled)).drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    return read_table(spark, data_dir, "pages").select(
        "page_id", extract_visible_text("html").alias("text")
    )
