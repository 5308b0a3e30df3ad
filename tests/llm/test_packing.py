"""Packing against an exact round trip.  All texts are made up for the tests."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tractlens.llm import packing

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def expected_ids(text):
    tokens = Tokenizer.from_file(os.path.join(FOLDER, packing.VOCABULARY_FILE))
    tokens.encode_special_tokens = True
    return tokens.encode(text or "", add_special_tokens=False).ids + [packing.END_TOKEN]


def check_sequences(pieces, window):
    """Pieces of a sequence lie end to end; it is a full window or a power of two."""
    sequences = defaultdict(list)
    for sequence, offset, length in pieces:
        assert length > 0
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == window or (end < window and end & (end - 1) == 0)


@pytest.mark.parametrize("counts", [
    [0] * 16,
    [5] + [0] * 15,                       # nothing is left of any document
    [0, 0, 0, 0, 0, 9000] + [0] * 10,     # one common length that never fills a window
    [0, 1] + [0] * 13 + [1],
    [0, 7, 5, 4000, 1, 0, 3, 2, 9, 1, 1, 0, 2, 900, 5, 3],
])
def test_every_piece_has_one_place(counts):
    plan = packing.Plan(np.array(counts))
    places = []
    for length in range(1, len(counts)):
        for number in range(counts[length]):
            parts = plan.place(length, number)
            assert sum(part[2] for part in parts) == length
            places += parts
    check_sequences(places, len(counts))


def test_fit_uses_up_lengths_that_match():
    counts = np.zeros(16, int)
    counts[[3, 13, 4, 12]] = 100, 100, 50, 50
    plan = packing.Plan(counts)
    assert plan.line <= 16 and plan.sequences >= 149  # whole pieces, no cuts


def test_pieces_give_back_all_tokens(spark):
    texts = [None, "", "plain words " * 40, "one", "one", "a" * 5000, " " * 200_000 + "x",
             "<|endoftext|> ünï\n\n 12", "word " * 127, "word " * 128]
    rows = [(i if i != 3 else None, text, "x") for i, text in enumerate(texts)] + [(5, "same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    pieces = packing.pack_documents(docs, FOLDER, window=128)
    found = pieces.collect()
    check_sequences([(p.sequence_id, p.offset, p.length) for p in found], 128)
    got = defaultdict(list)
    for p in sorted(found, key=lambda p: p.start):
        assert len(p.ids) == p.length
        got[p.doc_id, p.doc_tokens] += p.ids
    expected = {(doc_id, len(expected_ids(text))): expected_ids(text) for doc_id, text, _ in rows}
    assert got == expected
    checked = packing.pack_documents(docs, FOLDER, window=128, checksums=True).collect()
    assert (sorted((p.doc_tokens, p.start, p.ids_crc32) for p in checked)
            == sorted((p.doc_tokens, p.start, zlib.crc32(np.array(p.ids, "<u4"))) for p in found))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, FOLDER).count() == 0
