import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import make_documents_df, prose, read_rows
from tremorline.llm import packing
from tremorline.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    pack_documents,
    packed_pieces,
)


def tokenizer_file(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_pieces_cover_documents_and_fill_sequences_contiguously(spark, corpus):
    docs = read_rows(corpus)
    expected, position = [], 0
    for doc, token_ids in zip(docs, reference_token_ids([doc["text"] for doc in docs])):
        start = 0
        while start < len(token_ids):
            piece = np.array(token_ids[start : start + 4096 - position % 4096], "<u4")
            expected.append(
                (
                    doc["doc_id"],
                    start,
                    len(piece),
                    zlib.crc32(piece),
                    len(token_ids),
                    *divmod(position, 4096),
                )
            )
            start = start + len(piece)
            position = position + len(piece)
    assert Counter(map(tuple, packed_pieces(spark, corpus).collect())) == Counter(
        expected
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(
    spark, many_slices, monkeypatch, name, by_word
):
    monkeypatch.setattr(packing, "MEMO_BYTES", 4000)
    edge_cases = [
        None,
        "",
        " \n ",
        "it's  ΟΔΟΣ İ\t'll",
        "e ́ é",
        "a b　c\x1cd\x85",
        "x<|endoftext|>y 😀 12",
    ]
    texts = [*edge_cases, *(prose(seed, words=seed % 30) for seed in range(300))]
    pieces = pack_documents(
        make_documents_df(spark, texts),
        tokenizer_file(name),
        end_id=2,
        sequence_tokens=61,
        by_word=by_word,
    )
    sequences = sorted(
        assemble_sequences(pieces, pad_id=7, sequence_tokens=61).collect()
    )
    restored = [[] for _ in texts]
    for index, (sequence_id, packed, boundaries) in enumerate(sequences):
        token_ids = np.frombuffer(packed, ID_TYPE).tolist()
        offset = 0
        for piece in boundaries:
            assert (piece.offset, piece.start) == (offset, len(restored[piece.doc_id]))
            offset += piece.length
            restored[piece.doc_id] += token_ids[piece.offset : offset]
        assert sequence_id == index and token_ids[offset:] == [7] * (61 - offset)
        assert offset == 61 or index == len(sequences) - 1
    assert restored == reference_token_ids(texts, name)


def test_packing_ignores_extra_columns(cluttered):
    first_pieces = (
        pack_documents(cluttered, tokenizer_file(), end_id=2, by_word=True)
        .filter("start = 0")
        .collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        row.doc_id for row in cluttered.collect()
    )
