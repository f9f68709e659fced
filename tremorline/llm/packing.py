"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes each partition and keeps a running token count. The second adds the totals of the preceding
partitions, giving every document its global token offset. Assigning tokens to sequences does not shuffle them.
Token ids are stored as little-endian unsigned 32-bit integers in binary columns, ready for ``numpy.frombuffer``.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)
from tokenizers import Tokenizer

from tremorline.llm.arrays import (
    Words,
    to_binary_array,
    byte_view,
    lengths_to_offsets,
    chunk_by_bytes,
)
from tremorline.llm.corpus import read_documents, sanitize_text
from tremorline.llm.steps import settle

SEQUENCE_TOKENS = 4096
ID_TYPE = np.dtype("<u4")
# A worker clears its token cache once the cached words and ids exceed this many bytes.
MEMO_BYTES = 48 << 20
# Bytes of text per tokenizer call. Limited because the tokenizer uses a few hundred bytes of memory per token.
_CALL_BYTES = 1 << 16


class _CachingTokenizer:
    """A tokenizer that can cache token ids per word."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism because each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def whole(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each full text, without using the cache."""
        ids, lengths = [], []
        for chunk in chunk_by_bytes(texts, _CALL_BYTES):
            for encoding in self.tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return to_binary_array(
            np.array(ids, ID_TYPE),
            lengths_to_offsets(np.array(lengths)) * ID_TYPE.itemsize,
        )

    def by_word(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated token ids of each text's words, tokenizing only cache misses."""
        if self.words.nbytes + self.ids.nbytes > MEMO_BYTES:
            self._forget()
        words = Words.of(texts)
        vocabulary, codes = words.vocabulary()
        # Build the hash table on the batch vocabulary, which is much smaller than the cache.
        vocab_indices = pc.index_in(self.words, vocabulary)
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )
        misses = vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.words) + np.arange(len(misses))
        self.words, self.ids = pa.concat_arrays([self.words, misses]), pa.concat_arrays(
            [self.ids, self.whole(misses)]
        )
        data, byte_offsets = byte_view(self.ids.take(cache_idx[codes]))
        return to_binary_array(data, byte_offsets[words.offsets])


def _tokenize_partition(
    shared: Broadcast, end_id: int, by_word: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's ``ids``, token count, partition id (``part``) and offset in the partition (``before``)."""
    # Workers reuse broadcast values across tasks, so an encoder stored there is reused too.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _CachingTokenizer(shared.value["definition"])
    encode = (
        shared.value["encoder"].by_word if by_word else shared.value["encoder"].whole
    )
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    partition_id = TaskContext.get().partitionId()
    total_tokens = 0
    for batch in batches:
        keys = batch["key"]
        for texts in chunk_by_bytes(batch["text"]):
            ids = pc.binary_join_element_wise(encode(texts), end_bytes, b"")
            token_counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
            )
            offsets = total_tokens + lengths_to_offsets(token_counts)
            metadata = {
                "doc_tokens": token_counts,
                "part": np.full(len(ids), partition_id),
                "before": offsets[:-1],
            }
            yield pa.record_batch({"key": keys[: len(ids)], "ids": ids, **metadata})
            keys, total_tokens = keys[len(ids) :], offsets[-1]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    by_word: bool = False,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. All sequences but the last are full.

    The columns are the key, ``start`` (the piece's token offset in the document), ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's token offset in the sequence). ``end_id`` is appended to every
    document, so a null or empty text is one token. Documents are packed in input order; sort or shuffle them first
    for a different order. Every row is packed, including those with null or duplicate ids.

    ``by_word`` tokenizes each distinct word once, which is several times faster. It gives the same ids only with a
    tokenizer that splits on whitespace and discards it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    texts = docs.select(col(key).alias("key"), sanitize_text(text).alias("text"))
    schema = f"{texts.select('key').schema.toDDL()}, ids binary, doc_tokens bigint, part bigint, before bigint"
    tokenized = settle(
        texts.mapInArrow(partial(_tokenize_partition, shared, end_id, by_word), schema)
    )

    # One row per partition, so the unpartitioned window and the broadcast stay small.
    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    offsets = totals.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias("base"),
    )
    with_offsets = tokenized.join(broadcast(offsets), "part").withColumn(
        "begin", col("base") + col("before")
    )

    doc_start = col("begin")
    sequence_start = col("window")
    doc_end = doc_start + (length("ids") / ID_TYPE.itemsize).cast("bigint")
    sequence_starts = sequence(
        doc_start - doc_start % sequence_tokens, doc_end - 1, lit(sequence_tokens)
    )
    start = greatest(doc_start, sequence_start)
    end = least(doc_end, sequence_start + sequence_tokens)
    byte_offset, byte_length = (
        (tokens * ID_TYPE.itemsize).cast("int")
        for tokens in (start - doc_start, end - start)
    )
    return with_offsets.withColumn("window", explode(sequence_starts)).select(
        col("key").alias(key),
        (start - doc_start).alias("start"),
        (end - start).alias("length"),
        substring("ids", byte_offset + 1, byte_length).alias("ids"),
        "doc_tokens",
        expr(f"window div {sequence_tokens:d}").alias("sequence_id"),
        (start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame,
    pad_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    key: str = "doc_id",
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and the ``boundaries`` of its pieces."""
    piece_struct = struct("offset", "length", key, "start", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("pieces")
    )
    all_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return grouped.select(
        "sequence_id",
        rpad(
            all_ids,
            sequence_tokens * ID_TYPE.itemsize,
            lit(np.array([pad_id], ID_TYPE).tobytes()),
        ).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )


def pack_with_word_bpe(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_documents`` with the 49k word BPE tokenizer and end id 2, and add each piece's ``ids_crc32``.

    The tokenizer directory defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return pack_documents(docs, tokenizer_file, end_id=2, by_word=True).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 4096-token sequences, with a checksum of its token ids."""
    return pack_with_word_bpe(read_documents(spark, data_dir)).drop("ids")
