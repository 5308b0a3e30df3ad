"""Pack tokenised documents into sequences of a fixed window, without padding.

Whole windows of long documents are sequences of their own.  What remains of
each document is one piece shorter than the window.  Pieces matter only by
their length, so a histogram of lengths, never longer than the window, decides
how they are combined:

1. Combinations of two or three lengths that fill a window exactly are listed.
2. Non-negative least squares finds how often to repeat each combination so
   that together they use up the histogram.  Repeats are rounded down.
3. Lengths that are left over fill further combinations greedily, then they
   are laid end to end and cut wherever a window is full.

Every piece finds its place from its length and its number among the pieces of
that length, so documents are neither moved nor gathered, whatever lengths are
common.  The last window that cannot be filled is split at powers of two.

Null and empty texts are documents that hold the end token only.  Rows that
repeat, or have no ``doc_id``, are documents of their own.  An empty table has
no pieces.  Columns other than ``doc_id`` and ``text`` are left out.
"""

from __future__ import annotations

import base64
import os
import uuid
import zlib
from collections.abc import Callable
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tractlens.llm.batches import in_slices
from tractlens.session import shared_folder
from tractlens.sources.stages import broadcast_if_small

WINDOW = 2048
END_TOKEN = 1

#: One vocabulary in the forms that two libraries read, and the pattern that splits its texts.
VOCABULARY_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Combinations listed for each longest piece, those of the most common lengths.
PATTERNS_PER_LENGTH = 8
FIT_STEPS = 2000

#: Text bytes that are tokenised at once; one longer text is done alone.
TEXT_BYTES = 4 << 20

#: Token ids that a writing task holds in memory.
ROW_GROUP_BYTES = 16 << 20

#: Sequences of one block of documents start at a multiple of this number.
BLOCK_SEQUENCES = 1 << 40

TOKENS = "block long, doc_id long, ids array<int>, tail int, tail_rank long, windows_before long"
PLACES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def encoder(folder: str) -> Callable[[str], np.ndarray]:
    """Token ids of one text; strings that name special tokens are ordinary text."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cache
    def steady() -> Tokenizer:
        tokens = Tokenizer.from_file(os.path.join(folder, VOCABULARY_FILE))
        tokens.encode_special_tokens = True
        return tokens

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # its split pattern gives up on very long runs of white space
            return np.array(steady().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def tokenize(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW) -> DataFrame:
    """Token ids of each text with an end token, and how its last piece is numbered.

    ``tail`` is the length of what whole windows leave of the document and
    ``tail_rank`` its number among the equal ones of the same ``block`` (one
    task's documents); ``windows_before`` counts the block's earlier whole
    windows.  Write the result before using it: blocks are those of one run.
    """
    def run(batches):
        encode = encoder(tokenizer_dir)
        block, seen, windows = TaskContext.get().partitionId(), [0] * window, 0
        for batch in in_slices(batches, "text", limit=TEXT_BYTES):
            ids = [np.append(encode(text or ""), np.uint32(END_TOKEN))
                   for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0] + [len(document) for document in ids], dtype=np.int32)
            tails, ranks, before = [], [], []
            for size in np.diff(ends).tolist():
                whole, tail = divmod(size, window)
                tails.append(tail)
                ranks.append(seen[tail])
                before.append(windows)
                seen[tail] += 1
                windows += whole
            yield pa.RecordBatch.from_arrays([
                pa.array([block] * len(ids), pa.int64()), batch.column("doc_id").cast(pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))),
                pa.array(tails, pa.int32()),
                pa.array(ranks, pa.int64()), pa.array(before, pa.int64()),
            ], names=["block", "doc_id", "ids", "tail", "tail_rank", "windows_before"])

    return docs.select("doc_id", "text").mapInArrow(run, TOKENS)


def filling_patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of up to three lengths, ascending, that add up to the window; 0 stands for none.

    ``counts[n]`` is the number of pieces of length ``n``; the window is
    ``len(counts)``.
    """
    window = len(counts)
    present = np.flatnonzero(counts)
    present = present[present > 0]
    short, middle = np.meshgrid(np.append(0, present), present, indexing="ij")
    longest = window - short - middle
    fits = (short <= middle) & (middle <= longest)
    rows = np.stack([short[fits], middle[fits], longest[fits]], axis=1)
    rows = rows[counts[rows[:, 2]] > 0]
    supply = np.where(rows > 0, counts[rows], counts.max(initial=0)).min(axis=1)
    rows = rows[np.lexsort((rows[:, 1], -supply, rows[:, 2]))]
    first = np.searchsorted(rows[:, 2], rows[:, 2])
    return rows[np.arange(len(rows)) - first < PATTERNS_PER_LENGTH]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Repeats >= 0 of each pattern whose pieces come closest to ``counts`` in least squares.

    Accelerated projected gradient descent; the histogram bounds its work.
    """
    used = patterns > 0
    goal = counts.astype(float)
    goal[0] = 0

    def pieces(repeats):
        return np.bincount(patterns.ravel(), (repeats[:, None] * used).ravel(), len(counts))

    def gradient(repeats):
        return ((pieces(repeats) - goal)[patterns] * used).sum(axis=1)

    # No row of the normal matrix adds up to more than this, so steps never overshoot.
    limit = max((pieces(np.ones(len(patterns)))[patterns] * used).sum(axis=1).max(initial=0), 1)
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        before, repeats = repeats, np.maximum(ahead - gradient(ahead) / limit, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = repeats + (pace - 1) / faster * (repeats - before)
        pace = faster
    return repeats


class Plan:
    """Places for pieces shorter than the window, by length and number."""

    def __init__(self, counts: np.ndarray):
        self.window = len(counts)
        left = counts.astype(np.int64)
        left[0] = 0
        patterns = filling_patterns(left)
        repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
        order = np.argsort(-repeats, kind="stable")
        #: for each length: (first number, first sequence, pieces in a sequence, offset of the first)
        self.runs = [[] for _ in counts]
        self.sequences = 0
        for wanted in (repeats, None):  # the fitted repeats, then whatever can still be filled
            for i in order:
                self._take(patterns[i], None if wanted is None else int(wanted[i]), counts, left)
        self.used = np.where(np.arange(self.window) > 0, counts - left, 0)
        sizes = left * np.arange(self.window)
        self.line_start = np.cumsum(sizes) - sizes
        self.line = int(sizes.sum())

    def _take(self, pattern, wanted, counts, left) -> None:
        lengths, times = np.unique(pattern[pattern > 0], return_counts=True)
        possible = int((left[lengths] // times).min())
        repeats = possible if wanted is None else min(possible, wanted)
        if not repeats:
            return
        offset = 0
        for length, count in zip(lengths.tolist(), times.tolist()):
            self.runs[length].append((int(counts[length] - left[length]), self.sequences, count, offset))
            left[length] -= repeats * count
            offset += length * count
        self.sequences += repeats

    def place(self, length: int, number: int) -> list[tuple[int, int, int]]:
        """``(sequence, offset, length)`` of each part of a piece; most are not cut."""
        if number < self.used[length]:
            runs = self.runs[length]
            low, high = 0, len(runs)
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (middle, high) if runs[middle][0] <= number else (low, middle)
            first, sequence, count, offset = runs[low]
            turn, slot = divmod(number - first, count)
            return [(sequence + turn, offset + slot * length, length)]
        start = int(self.line_start[length]) + (number - int(self.used[length])) * length
        parts = []
        while length:
            sequence, begin, end = self._stretch(start)
            part = min(length, end - start)
            parts.append((sequence, start - begin, part))
            start, length = start + part, length - part
        return parts

    def _stretch(self, position: int) -> tuple[int, int, int]:
        """The sequence that holds a position of the line, with its begin and end there."""
        index, begin = position // self.window, position // self.window * self.window
        sequence, rest = self.sequences + index, self.line - begin
        if rest >= self.window:
            return sequence, begin, begin + self.window
        while True:  # the last window: one sequence for each power of two in its length
            size = 1 << (rest.bit_length() - 1)
            if position < begin + size:
                return sequence, begin, begin + size
            sequence, begin, rest = sequence + 1, begin + size, rest - size


def pack(tokens: DataFrame, window: int = WINDOW, checksums: bool = False) -> DataFrame:
    """Cut the documents of a written ``tokenize`` result into pieces with their places.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``;
    the pieces of a sequence fill it from offset 0 without gaps.  With
    ``checksums``, ``ids_crc32`` stands for the ids: the checksum of them as
    little-endian 32-bit numbers.
    """
    shared_folder(tokens.sparkSession)
    by_block = tokens.groupBy("block", "tail").agg(F.count("*").alias("pieces")).checkpoint()
    counts = np.zeros(window, np.int64)
    for row in by_block.groupBy("tail").agg(F.sum("pieces").alias("pieces")).collect():  # at most one per length
        counts[row["tail"]] = row["pieces"]
    plan = Plan(counts)

    earlier = Window.partitionBy("tail").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_block.select("block", "tail", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("first"))

    def run(batches):
        for batch in batches:
            rows = {name: batch.column(name).to_pylist()
                    for name in ("block", "doc_id", "tail", "tail_rank", "windows_before", "first")}
            ids = batch.column("ids")
            bounds = ids.offsets.to_numpy()
            kept, found = [], []
            for i in range(batch.num_rows):
                size = int(bounds[i + 1] - bounds[i])
                whole = (rows["block"][i] + 1) * BLOCK_SEQUENCES + rows["windows_before"][i]
                parts = [(whole + n, 0, window) for n in range(size // window)]
                if rows["tail"][i]:
                    parts += plan.place(rows["tail"][i], rows["first"][i] + rows["tail_rank"][i])
                start = 0
                for sequence, offset, length in parts:
                    found.append((start, length, size, sequence, offset))
                    kept.append(rows["doc_id"][i])
                    start += length
            # Pieces follow each other as the ids do, so the ids stay as they are.
            start, length, size, sequence, offset = np.array(found, np.int64).reshape(-1, 5).T
            ends = np.append(0, np.cumsum(length)).astype(np.int32)
            if checksums:
                data = ids.flatten().to_numpy().astype("<u4", copy=False)
                content = pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            else:
                content = pa.ListArray.from_arrays(pa.array(ends), ids.flatten())
            yield pa.RecordBatch.from_arrays(
                [pa.array(kept, pa.int64()), pa.array(start), pa.array(length), pa.array(size),
                 pa.array(sequence), pa.array(offset), content],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", last.split()[0]])

    last = "ids_crc32 long" if checksums else "ids array<int>"
    return tokens.join(broadcast_if_small(firsts), ["block", "tail"]).mapInArrow(run, f"{PLACES}, {last}")


def pack_documents(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW, checksums: bool = False) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack them; token ids are written once to the shared folder."""
    spark = docs.sparkSession
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    tokenize(docs, tokenizer_dir, window).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return pack(spark.read.parquet(path), window, checksums)


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], checksums=True)
