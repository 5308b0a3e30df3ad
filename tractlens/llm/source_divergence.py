"""Audit how the words of each source differ from the other sources of a language.

For every source of a language the audit gives its chi-square-like distance
from each other source and the words it uses more than the language as a
whole.  Words are runs of letters, A-Z in lower case; a language keeps those
that are in at least ``MIN_DOCUMENTS`` of its documents.  Shares count from
one, so that no share is zero: ``1 + floor(SCALE * (count + 1) / (total +
words))``.  All arithmetic is on integers.

The most telling words come from a dominance skyband.  A word dominates
another of the same source if it is at least as frequent there, at most as
frequent in the language and earlier in byte order: it then ranks before the
other whatever the totals are.  So each partition keeps only words that fewer
than ``TOP`` others dominate, and only the merged skybands are ranked exactly.  No
source is ever sorted whole.

Null texts, languages and sources count as empty ones.  Rows that repeat are
documents of their own.  A source without words still has its distances; an
empty table gives no rows.  Columns other than these three are left out.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.llm.batches import in_slices

SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
TOP = 200

#: Different words that a task counts before it hands the counts on.
COUNTED_AT_ONCE = 500_000
#: Words compared with each other at once: few while nothing is known, then more.
FIRST_STEP, LAST_STEP = 512, 8192
#: Cells of a word-by-source table that a task works on at once.
CELLS = 1 << 20

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
#: Lower-cases A-Z and turns every other byte below 128 that is no letter into a space.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c in _LETTERS else 32 for c in range(256))

COUNTS = "lang string, source string, term string, n long, docs long"
TELLING = "lang string, source string, term string, n long, lang_n long"


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: partial counts, several rows for a word.

    Every source has a row with an empty term, which no word is.
    """
    def run(batches):
        words, documents = defaultdict(Counter), defaultdict(Counter)
        for batch in in_slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(),
                                          texts):
                found = (text.as_py() or b"").translate(TO_WORDS).split()
                group = lang or "", source or ""
                words[group].update(found)
                documents[group].update(set(found))
            if sum(map(len, words.values())) > COUNTED_AT_ONCE:
                yield from rows(words, documents)
                words.clear()
                documents.clear()
        yield from rows(words, documents)

    def rows(words, documents):
        for (lang, source), counted in words.items():
            terms = [b"", *counted]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(terms)), pa.array([source] * len(terms)),
                pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array([0, *counted.values()], pa.int64()),
                pa.array([0, *map(documents[lang, source].get, counted)], pa.int64()),
            ], names=["lang", "source", "term", "n", "docs"])

    return docs.select("lang", "source", "text").mapInArrow(run, COUNTS)


def language_words(counts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, term, lang_n, by_source``: kept words with their count in each source that has them.

    The empty term is kept too; it lists every source of the language.
    """
    return (
        # One exchange serves both groupings: tasks have added up their own counts already.
        counts.repartition("lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"),
             F.collect_list(F.struct("source", "n")).alias("by_source"))
        .where((F.col("docs") >= min_documents) | (F.col("term") == "")).drop("docs")
    )


class Totals:
    """Words of each source and language; one number for each source of a language."""

    def __init__(self, words: DataFrame):
        # As many rows as there are sources; the audit itself has a row for each pair of them.
        found = (words.select("lang", F.explode("by_source").alias("s"), "term")
                 .groupBy("lang", "s.source").agg(F.sum("s.n").alias("n")).orderBy("lang", "source").collect())
        kept = words.where("term <> ''").groupBy("lang").count().collect()
        self.words = defaultdict(int, {row["lang"]: row["count"] for row in kept})
        self.sources, self.counts = defaultdict(list), defaultdict(list)
        for row in found:
            self.sources[row["lang"]].append(row["source"])
            self.counts[row["lang"]].append(row["n"])

    def of(self, lang: str) -> np.ndarray:
        """What counts of each source are divided by."""
        return np.array(self.counts[lang], np.int64) + self.words[lang]


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (counts + 1) / totals)``, digit by digit so that nothing overflows."""
    whole, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def distances(words: DataFrame, totals: Totals) -> DataFrame:
    """``lang, source, item, value`` for each two sources of a language: partial sums over words."""
    places = {lang: {s: i for i, s in enumerate(sources)} for lang, sources in totals.sources.items()}

    def run(batches):
        sums = {}
        for batch in batches:
            by_lang = defaultdict(list)
            for lang, found in zip(batch.column("lang").to_pylist(), batch.column("by_source").to_pylist()):
                by_lang[lang].append(found)
            for lang, rows in by_lang.items():
                size = len(places[lang])
                total = sums.setdefault(lang, np.zeros((size, size), np.int64))
                step = max(1, CELLS // size)
                for start in range(0, len(rows), step):
                    table = np.zeros((len(rows[start:start + step]), size), np.int64)
                    for i, found in enumerate(rows[start:start + step]):
                        for entry in found:
                            table[i, places[lang][entry["source"]]] = entry["n"]
                    share = shares(table, totals.of(lang)).T
                    for i in range(size):
                        total[i] += ((share[i] - share) ** 2 // share).sum(axis=1)
        for lang, total in sums.items():
            names = np.array(totals.sources[lang], object)
            for i, source in enumerate(names):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(names)), pa.array([source] * len(names)), pa.array(names),
                     pa.array(total[i])], names=["lang", "source", "item", "value"])

    return (words.where("term <> ''").select("lang", "by_source")
            .mapInArrow(run, "lang string, source string, item string, value long"))


def skyband(frequent: np.ndarray, rare: np.ndarray, top: int) -> np.ndarray:
    """Indices of rows, given in byte order, that fewer than ``top`` earlier ones dominate.

    One row dominates a later one if ``frequent`` is no lower and ``rare`` no higher.
    """
    kept, start, step = np.zeros(0, np.int64), 0, FIRST_STEP
    while start < len(frequent):
        new = np.arange(start, min(start + step, len(frequent)))
        new = new[frequent[new] > _bar(frequent[kept], rare[kept], rare[new], top)]
        # Whoever is dominated often enough is so by kept rows and its own step alone.
        seen = np.append(kept, new)
        dominated = [((frequent[seen] >= frequent[i]) & (rare[seen] <= rare[i]) & (seen < i)).sum() for i in new]
        kept = np.append(kept, new[np.array(dominated, np.int64) < top])
        start, step = start + step, min(2 * step, LAST_STEP)
    return kept


def _bar(frequent: np.ndarray, rare: np.ndarray, limits: np.ndarray, top: int) -> np.ndarray:
    """For each limit the ``top``-th highest ``frequent`` among rows with ``rare`` up to it, else -1."""
    order = np.argsort(rare, kind="stable")
    highest, bars = [], []
    for value in frequent[order].tolist():
        if len(highest) < top:
            heapq.heappush(highest, value)
        else:
            heapq.heappushpop(highest, value)
        bars.append(highest[0] if len(highest) == top else -1)
    return np.array([-1, *bars])[np.searchsorted(rare[order], limits, "right")]


def telling_words(rows: DataFrame, top: int = TOP) -> DataFrame:
    """Reduce ``lang, source, term, n, lang_n`` to the skyband of each source in each partition."""
    def run(batches):
        group, held = None, []
        for batch in batches:
            keys = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if keys[start] != group:
                    yield from held
                    group, held = keys[start], []
                held = reduced([*held, batch.slice(start, end - start)])
        yield from held

    def reduced(parts):
        whole = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        kept = skyband(whole.column("n").to_numpy(), whole.column("lang_n").to_numpy(), top)
        return [whole.take(pa.array(kept))]

    return (rows.select("lang", "source", "term", "n", "lang_n")
            .sortWithinPartitions("lang", "source", "term").mapInArrow(run, TELLING))


def _share(count: str, total: str) -> str:
    return f"(1 + (cast({SCALE} as decimal(10)) * ({count} + 1)) div {total})"


def audit_sources(docs: DataFrame, top: int = TOP, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang, source, part, item, value, rank``.

    Part ``pair`` ranks all other sources of the language by distance, part
    ``term`` at most ``top`` words that the source uses more than its language.
    """
    spark = docs.sparkSession
    words = language_words(count_words(docs), min_documents).checkpoint()
    totals = Totals(words)
    langs = [(lang, source, count + totals.words[lang], sum(totals.counts[lang]) + totals.words[lang])
             for lang, sources in totals.sources.items() for source, count in zip(sources, totals.counts[lang])]
    groups = spark.createDataFrame(langs, "lang string, source string, total long, lang_total long")

    others = groups.select("lang", "source").join(
        groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    summed = distances(words, totals).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = others.join(summed, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    used = (words.where("term <> ''").select("lang", "term", "lang_n", F.explode("by_source").alias("s"))
            .select("lang", "s.source", "term", "s.n", "lang_n"))
    terms = (
        telling_words(used, top).join(F.broadcast(groups), ["lang", "source"])
        .withColumns({"p": F.expr(_share("n", "total")), "q": F.expr(_share("lang_n", "lang_total"))})
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    # Each partition hands on only its first ``top`` words of a source.
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", ranked).unionByName(terms.withColumn("rank", ranked).where(F.col("rank") <= top))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all documents of ``data_dir``."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
