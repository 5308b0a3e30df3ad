"""Find benchmark passages in documents.

Every run of ten consecutive words of a benchmark item is searched in all
documents at once, by the method of Wu and Manber on words instead of bytes:
a table tells for the last two words under the window how far it may move
without passing an occurrence; where it may not move, the test strings ending
in these two words are compared directly.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.batches import map_batches, utf8
from tractlens.session import shared_folder

WINDOW = 10
#: Benchmark text that one pass over the documents searches for.
PASS_BYTES = 8 << 20

#: Letters in lower case; digits, letters and all non-ASCII bytes are kept.
WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if chr(c).isdigit() or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)


def words(text: bytes) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


class PhraseTable:
    """Phrases of one length, searched together."""

    def __init__(self, phrases: dict[tuple[bytes, ...], set[str]], length: int):
        self.phrases, self.length = phrases, length
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets = defaultdict(list)
        for phrase in phrases:
            for end in range(self.block, length + 1):
                part = phrase[end - self.block:end]
                self.shifts[part] = min(self.shifts.get(part, self.far), length - end)
            self.buckets[phrase[-self.block:]].append(phrase)

    def find(self, text: list[bytes]):
        """Yield ``(start, phrase)`` of every occurrence."""
        end = self.length
        while end <= len(text):
            last = tuple(text[end - self.block:end])
            shift = self.shifts.get(last, self.far)
            if not shift:
                start = end - self.length
                for phrase in self.buckets[last]:
                    if phrase[0] == text[start] and phrase == tuple(text[start:end]):
                        yield start, phrase
                shift = 1
            end += shift


class PassageFinder:
    """Searches the windows of ``items``, a list of (id, text)."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.items, self.window = items, window

    @cached_property
    def tables(self) -> list[PhraseTable]:
        """Built on first use, so that tasks receive only the items."""
        by_length = defaultdict(lambda: defaultdict(set))
        for item, text in self.items:
            if found := words(text):
                length = min(self.window, len(found))
                for start in range(len(found) - length + 1):
                    by_length[length][tuple(found[start:start + length])] |= {item} - {None}
        return [PhraseTable(phrases, length) for length, phrases in by_length.items()]

    def __call__(self, batch) -> dict:
        out = {"n_words": [], "hit_spans": [], "items": []}
        earlier = zip(batch.column("hit_spans").to_pylist(), batch.column("items").to_pylist())
        for text, (spans, items) in zip(utf8(batch.column("text")), earlier):
            text, items = words(text), set(items)
            hit = bytearray(len(text))
            for span in spans:
                hit[span["start"]:span["end"]] = b"x" * (span["end"] - span["start"])
            for table in self.tables:
                for start, phrase in table.find(text):
                    hit[start:start + table.length] = b"x" * table.length
                    items |= table.phrases[phrase]
            out["n_words"].append(len(text))
            out["hit_spans"].append([{"start": m.start(), "end": m.end()} for m in re.finditer(b"x+", hit)])
            out["items"].append(sorted(items))
        return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words, hit_spans, items, contaminated`` to every document.

    ``hit_spans`` are the word ranges (end exclusive) covered by occurrences
    of any window of ``benchmark(item_id, text)``; ``items`` the ids, as text,
    of the items they come from.  An item shorter than a window is searched
    whole; one without words never occurs.  Null texts have no words, items
    with a null id mark words but are not listed, and repeated rows change
    nothing.  The benchmark goes to the tasks in parts of bounded size, with
    one pass over the documents for each part; usually there is one.  ``keep``
    names the document columns to return.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // PASS_BYTES
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    docs = docs.withColumns({
        "hit_spans": F.expr("cast(array() as array<struct<start: int, end: int>>)"),
        "items": F.expr("cast(array() as array<string>)"),
    })
    for i in range(passes):
        searched = [(row[0], row[1].encode()) for row in items.where(part == i).toLocalIterator()]
        if i:
            shared_folder(spark)
            docs = docs.checkpoint()
        docs = map_batches(
            docs, PassageFinder(searched, window),
            "n_words long, hit_spans array<struct<start: int, end: int>>, items array<string>",
            keep if i == passes - 1 else None,
        )
    return docs.withColumn("contaminated", F.size("hit_spans") > 0)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words hit and a digest of the items found, for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words",
        F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
