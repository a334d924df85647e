"""Builders for small test corpora. All texts, pages, addresses and languages are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedbook.sources.datasets import dataset_path
from tests.building import to_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG",
    "labels": "doc_id LONG, quality INT, toxic INT",
    "pages": "page_id LONG, url STRING, html STRING",
    "embeddings": "vec_id LONG, embedding ARRAY<FLOAT>, label INT",
}
SYLLABLES = {
    "aa": "ka lo mi ne ru sa ti vo pe du".split(),
    "bb": "sch ung ber ein keit ach zü öl ß pf".split(),
    "cc": "да ро ми ску че бы ль ще жи то".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "x",
    "  two  spaces  ",
    "12 34 !!",
    "tab\tnul\0 no break　wide é ́ İstanbul ΟΔΟΣ it's DON'T",
    "语言没有空格 \U0001f3e0 ▁marker <|endoftext|> <s> <0x41>",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id node root cell bucket digest ids length piece score group vector payload header count".split()


def make_prose(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    """Generate random sentences in which short words are common and long words are rare."""
    rng = random.Random(seed)
    words = []
    is_sentence_start = True
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 2, 3, 4])))
        punctuation = rng.choices(["", ",", ".", ".\n"], [24, 2, 2, 1])[0]
        words.append((word.capitalize() if is_sentence_start else word) + punctuation)
        is_sentence_start = "." in punctuation
    return " ".join(words).replace("\n ", "\n")


def make_low_quality_text(seed: int, lang: str = "aa") -> str:
    """Generate prose with one of four quality defects, selected by `seed`."""
    words = make_prose(seed, lang=lang).split()
    variants = [
        [f"{word.upper()}!!" for word in words],
        words[:1] * 90,
        [f"{word} |" for word in words],
    ]
    return " ".join(
        [*variants, [f"{word}{i * seed}" for i, word in enumerate(words)]][seed % 4]
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def make_corpus_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a corpus DataFrame from positional rows, filling omitted trailing columns with nulls."""
    return make_df(spark, _rows_to_dicts(table_name, rows), SCHEMAS[table_name])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: df[0].cast("string") for name in CONFLICTING_COLUMN_NAMES}
    )


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each corpus table as Parquet (empty if not provided) and return the folder path."""
    for name, ddl in SCHEMAS.items():
        table = to_arrow_table(
            _rows_to_dicts(name, tables.get(name, [])), StructType.fromDDL(ddl)
        )
        pq.write_table(table, dataset_path(str(folder), name))
    return str(folder)


def query_corpus(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'")
        return conn.execute(sql).fetchall()


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node id to its degree and the smallest id in its connected component."""
    adjacency = {node: set() for node in ids}
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    components = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = len(adjacency[node]), root
                stack += adjacency[node]
    return components


def _rows_to_dicts(table_name: str, rows: Iterable[Sequence]) -> list[dict]:
    column_names = [column.split()[0] for column in SCHEMAS[table_name].split(", ")]
    return [dict(zip(column_names, row)) for row in rows]
