"""Render conversations for training, with a mask of the words to learn.

A turn becomes ``<|im_start|>role`` + newline + text + ``<|im_end|>`` +
newline.  Texts that contain control strings are escaped so that they can be
read back: one backslash is put between ``<`` and ``|``, after any that are
there.  The loss mask covers the text of every assistant turn.

Rendering is columnar: for a whole batch of turns the lengths of all pieces
give their offsets, and headers, texts and endings are copied into one buffer
at once.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.llm.batches import in_slices

START, END = b"<|im_start|>", b"<|im_end|>\n"
LEARNED_ROLE = "assistant"
TURN = re.compile(rb"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)

PIECES = "conv_id long, piece int, text string, loss_spans array<struct<start: int, end: int>>"


def escape(texts: pa.Array) -> pa.Array:
    """Break up every ``<|``; ``unescape`` undoes it exactly."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: bytes) -> bytes:
    return re.sub(rb"<\\(\\*)\|", rb"<\1|", text)


def role_header(roles: pa.Array) -> pa.Array:
    """Roles as they stand in a header line: without line breaks, reversibly."""
    for plain, safe in (("%", "%25"), ("\n", "%0A")):
        roles = pc.replace_substring(roles, plain, safe)
    return escape(roles)


def read_role(header: bytes) -> bytes:
    return unescape(header).replace(b"%0A", b"\n").replace(b"%25", b"%")


def scatter(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Join string columns row by row into one buffer.

    Returns the bytes and, for each row and column, where the piece starts;
    the last start is the end.
    """
    parts = []
    for column in columns:
        _, offsets, data = column.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        parts.append((offsets, np.frombuffer(data or b"", np.uint8)))
    lengths = np.stack([np.diff(offsets) for offsets, _ in parts], axis=1)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(starts[-1], np.uint8)
    for i, (offsets, data) in enumerate(parts):
        to = starts[i:-1:len(parts)]
        shift = np.repeat(to - offsets[:-1], lengths[:, i])
        out[np.arange(offsets[0], offsets[-1]) + shift] = data[offsets[0]:offsets[-1]]
    return out, starts


def render(batch: pa.RecordBatch, first_piece: int) -> pa.RecordBatch:
    """One row for each conversation of a sorted batch of turns.

    ``first_piece`` numbers the first one, which may go on from the batch
    before; the others start at 0.
    """
    n = batch.num_rows
    roles = batch.column("role").fill_null("")
    column = [pa.array([mark] * n, pa.binary()) for mark in (START, b"\n", END)]
    out, starts = scatter([column[0], role_header(roles), column[1],
                           escape(batch.column("text").fill_null("")), column[2]])
    keys = batch.column("conv_id").fill_null(0).to_numpy()
    missing = batch.column("conv_id").is_null().to_numpy(zero_copy_only=False)
    change = (np.diff(keys) != 0) | np.diff(missing)
    first = np.concatenate([[0], np.flatnonzero(change) + 1])
    texts = starts[3::5], starts[4::5]
    learned = pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False)
    spans = np.searchsorted(np.flatnonzero(learned), np.append(first, n)).astype(np.int32)
    base = np.repeat(starts[5 * first], np.diff(np.append(first, n)))[learned]
    ends = np.append(starts[5 * first], starts[-1]).astype(np.int32)
    pairs = pa.StructArray.from_arrays(
        [pa.array((t[learned] - base).astype(np.int32)) for t in texts], ["start", "end"])
    pieces = np.zeros(len(first), np.int32)
    pieces[0] = first_piece
    return pa.RecordBatch.from_arrays([
        batch.column("conv_id").take(pa.array(first)), pa.array(pieces),
        pa.StringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(out)),
        pa.ListArray.from_arrays(pa.array(spans), pairs),
    ], names=["conv_id", "piece", "text", "loss_spans"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, piece, text, loss_spans`` from ``conv_id, turn, role, text``.

    Turns are ordered by ``turn`` (null first), ties by role and text.  Null
    roles and texts are empty; turns without ``conv_id`` form one
    conversation.  ``loss_spans`` are byte offsets in the piece.  A
    conversation is one piece unless it lies across Arrow batches; its pieces
    follow each other, and a task never holds more than one batch.
    """
    def run(batches):
        last, piece = object(), 0
        for batch in in_slices(batches, "text"):
            if batch.num_rows:
                ids = batch.column("conv_id")
                piece = piece + 1 if ids[0].as_py() == last else 0
                yield render(batch, piece)
                piece = piece if ids[0].as_py() == ids[-1].as_py() else 0
                last = ids[-1].as_py()

    return (
        turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, PIECES)
    )


def read_turns(text: bytes):
    """Yield (role, text) of every turn of a rendered piece."""
    for match in TURN.finditer(text):
        yield read_role(match[1]), unescape(match[2])


class _Summary:
    """Running counts and digests of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.n_turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: bytes, spans: list[dict]) -> None:
        self.chars += len(text.decode())
        for role, said in read_turns(text):
            self.n_turns += 1
            self.turns.update(role + b"\n" + said + b"\n")
        for span in spans:
            learned = unescape(text[span["start"]:span["end"]])
            self.loss_chars += len(learned.decode())
            self.loss.update(learned)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars)


SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse rendered conversations and summarise each in one row.

    The pieces of a conversation must follow each other, as
    ``format_conversations`` returns them.
    """
    names = [part.split()[0] for part in SUMMARY.split(", ")]

    def run(batches):
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row["piece"] == 0:
                    done += [current.row()] if current else []
                    current = _Summary(row["conv_id"])
                current.add(row["text"].encode(), row["loss_spans"])
            yield _table(done)
        if current:
            yield _table([current.row()])

    def _table(rows):
        ints = pa.int64()
        types = [ints, ints, pa.string(), ints, pa.string(), ints]
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return formatted.mapInArrow(run, SUMMARY)
