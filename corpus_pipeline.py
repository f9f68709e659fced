"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the document columns.
Null, duplicate and empty rows are handled as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession

from tremorline.llm import exact_dedup, language, mixing, packing, simhash
from tremorline.llm.corpus import read_documents
from tremorline.llm.steps import one_step
from tremorline.scratch import run_with_scratch_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters or are not predominantly in one of the corpus languages."""
    return language.filter_by_language_score(
        docs, language.fit_language_model(docs.filter(~language.held_out()))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents to downweight large languages and sources."""
    return mixing.rebalance_corpus(docs).drawn


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into pieces that pack into 4096-token sequences."""
    return packing.pack_with_word_bpe(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on a dataset's documents.

    Each stage's output is materialized as Parquet in the shared directory and read back by the next stage.
    Only the final output is retained.
    """

    def run_stages() -> DataFrame:
        docs = read_documents(spark, sf_dir)
        for _, stage in STAGES:
            docs = one_step(stage)(spark, docs, sf_dir)
        return docs

    return run_with_scratch_cleanup(run_stages)
