"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_arrow_table, make_df
from tremorline.llm.corpus import DOCUMENTS_SCHEMA, EMBEDDINGS_SCHEMA

# Syllables for three synthetic languages.
SYLLABLES = {
    "north": "th er ing on and st wh ly ed sh".split(),
    "south": "ci ón que ado ra ll ez ño ta mi".split(),
    "east": "ко на ст ов при ли же да ум ря".split(),
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "key row rest name level bucket shift slice serial group bytes record found wanted label place a.b".split()


def prose(seed: int, words: int = 80, language: str = "north") -> str:
    """Generate random text in ten-word sentences, where about a third of the words have one syllable."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 3, 4])))
        for _ in range(words)
    )
    return " ".join(
        word + "." * (index % 10 == 9) for index, word in enumerate(random_words)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def documents(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return documents(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def edge_case_documents() -> list[dict]:
    """Return documents covering nulls in every column, empty and very long texts, duplicate rows and duplicate ids."""
    return [
        *(make_document(doc_id, prose(doc_id)) for doc_id in range(8)),
        *(
            make_document(doc_id, prose(doc_id, language="south"), "south", "books")
            for doc_id in range(8, 12)
        ),
        make_document(12, None),
        make_document(13, ""),
        make_document(14, " \t\n"),
        make_document(15, "12345 ... 67"),
        make_document(16, prose(16), lang=None, source=None),
        make_document(17, prose(17, words=30_000)),
        make_document(18, "é😀\x00 İstanbul ß"),
        *[make_document(19, prose(19))] * 3,
        make_document(20, prose(20)),
        make_document(20, prose(21)),
        make_document(None, prose(22)),
        make_document(None, prose(0)),
        make_document(None, None, None, None),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {
            **{name: lit(name) for name in CONFLICTING_COLUMNS},
            "tags": create_map(lit(1), lit(2)),
        }
    )


def assert_columns_preserved(rows: Sequence) -> None:
    """Assert that the columns added by ``with_conflicting_columns`` are unchanged."""
    assert rows
    assert all(
        [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
        and row["tags"] == {1: 2}
        for row in rows
    )


def write_corpus(
    output_dir: Path, docs: Iterable[dict] = (), vectors: Iterable[dict] = ()
) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), output_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(EMBEDDINGS_SCHEMA, vectors), output_dir / "embeddings.parquet"
    )
    return str(output_dir)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(query))
