"""Link documents whose word shingles overlap almost completely, exactly.

Sets that are similar enough differ in few elements.  Dividing the hash space
into somewhat more parts than that leaves parts in which two such sets differ
in at most one element.  Every part is divided in three again, and two of the
three are then equal: documents that share the hash of two thirds of a part
are candidates (PartEnum signatures).  The number of parts depends on the size
of the sets, which are therefore joined in bands of similar size.

Candidates are compared exactly, but not all pairs of them.  Equal sets count
once.  The others are first compared with the most central document of each
group that shares a signature; only members that this does not connect are compared with
the rest.  Large groups of near copies thus take as many comparisons as they
have members.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.llm.batches import LAST_ID, document_id, in_slices, utf8
from tractlens.llm.components import connected_components
from tractlens.llm.skew import join_skewed
from tractlens.session import shared_folder
from tractlens.sources.stages import broadcast_if_small

THIRDS = 3
SKETCH = 16
#: Members of a group that a task compares with as many others at a time.
BLOCK = 500
SEARCHING, SEARCHED = 1, 2


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: bytes, length: int) -> np.ndarray:
    """Sorted hashes of the different runs of ``length`` words.

    Words lie between ASCII white space, in ASCII lower case.  A shorter text
    is one shingle; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(length, len(words))
    total = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        total = mix(total + hashes[i:i + len(total)])
    return np.unique(total)


class Signatures:
    """PartEnum signatures for pairs whose Jaccard similarity is at least ``percent``."""

    def __init__(self, percent: int):
        self.percent = percent
        self.edges = [1]

    def band(self, size: int) -> int:
        """The size band that holds ``size``; bands grow geometrically."""
        while self.edges[-1] <= size:
            self.edges.append(self.edges[-1] * 10_000 // self.percent**2 + 1)
        return int(np.searchsorted(self.edges, size, "right")) - 1

    def of(self, elements: np.ndarray) -> np.ndarray:
        """Signatures of one set, in its own band and in that of smaller partners."""
        size = len(elements)
        smallest = -(-size * self.percent // 100)
        bands = range(self.band(smallest), self.band(size) + 1) if size else ()
        found = [self._in_band(elements, band) for band in bands]
        return np.concatenate([np.empty(0, np.uint64), *found])

    def _in_band(self, elements: np.ndarray, band: int) -> np.ndarray:
        # at most so many elements are in only one of two similar sets
        differ = (self.edges[band + 1] - 1) * (100 - self.percent) // self.percent
        if not differ:
            return elements[:0]  # only equal sets are similar
        worse = differ // 2  # parts that can differ in two or more
        spare = worse // 10
        parts = worse + 1 + 2 * spare
        spread = mix(elements + np.uint64(band))
        third = (spread % np.uint64(parts * THIRDS)).astype(np.int64)
        order = np.argsort(third, kind="stable")
        counts = np.bincount(third, minlength=parts * THIRDS)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(spread[order]))])
        ends = np.concatenate([[0], np.cumsum(counts)])
        held = (sums[ends[1:]] - sums[ends[:-1]]).reshape(parts, THIRDS)
        counts = counts.reshape(parts, THIRDS)
        without = held.sum(1, keepdims=True, dtype=np.uint64) - held
        left = counts.sum(1, keepdims=True) - counts
        # Similar sets agree in 1 + 2 * spare parts.  Each may leave out the
        # smallest signatures, which say least, as long as that concerns no
        # more than ``spare`` parts: one part remains that both have whole.
        least = np.partition(left.min(1), spare)[spare]
        place = np.arange(parts * THIRDS, dtype=np.uint64).reshape(parts, THIRDS)
        return mix(without + mix(place + np.uint64(band << 40)))[left >= least]


def odd_parts(elements: np.ndarray, words: int) -> list[int]:
    """Whether the number of elements in each of ``64 * words`` parts is odd, as bits."""
    odd = np.bincount((elements % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def sketches(elements: np.ndarray) -> dict:
    """Parity bits of a set: always ``64 * SKETCH``; for a larger set also one or more per element."""
    words = SKETCH
    while 64 * words < len(elements):
        words *= 2
    return {"sketch": odd_parts(elements, SKETCH),
            "long_sketch": odd_parts(elements, words) if words > SKETCH else None}


def few_odd(odd: Column, a: str, b: str, percent: int) -> Column:
    """Whether two similar sets can differ in ``odd`` parts; each stands for a difference."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & ((100 + percent) * odd <= (100 - percent) * (sizes[0] + sizes[1])))


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """False for sets that differ too much by their short sketches."""
    bits = [F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH)]
    return few_odd(reduce(Column.__add__, bits), a, b, percent)


def may_be_similar_in_full(a: str, b: str, percent: int) -> Column:
    """False for large sets that differ too much by their long sketches.

    Short sketches of large sets are always about half odd and say nothing.
    The longer of two long ones is folded to the length of the other.
    """
    x, y = F.col(f"{a}.long_sketch"), F.col(f"{b}.long_sketch")
    words = F.least(F.size(x), F.size(y))

    def folded(bits: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.size(bits), words), F.array_repeat(F.lit(0).cast("long"), words),
                           lambda sums, start: F.zip_with(sums, F.slice(bits, start, words), Column.bitwiseXOR))

    differing = F.zip_with(folded(x), folded(y), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    odd = F.aggregate(differing, F.lit(0).cast("long"), lambda n, bits: n + bits)
    return x.isNull() | y.isNull() | few_odd(odd, a, b, percent)


def describe_sets(docs: DataFrame, length: int) -> DataFrame:
    """``doc, n_shingles, set_key`` and sketches; the key is equal for equal sets."""
    def run(batches):
        for batch in in_slices(batches, "text"):
            sets = [shingles(text, length) for text in utf8(batch.column("text"))]
            bits = [sketches(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                *[pa.array([b[name] for b in bits], pa.list_(pa.int64())) for name in ("sketch", "long_sketch")],
            ], ["doc", "n_shingles", "set_key", "sketch", "long_sketch"])

    return docs.mapInArrow(
        run, "doc long, n_shingles long, set_key binary, sketch array<long>, long_sketch array<long>")


def signature_rows(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``signature, doc`` for every different set that a task meets."""
    def run(batches):
        signatures, seen = Signatures(percent), set()
        for batch in in_slices(batches, "text"):
            ids, found = [], [np.empty(0, np.uint64)]
            for doc, text in zip(batch.column("doc").to_pylist(), utf8(batch.column("text"))):
                elements = shingles(text, length)
                key = xxhash.xxh3_128_digest(elements.tobytes())
                if key not in seen:
                    seen.add(key)
                    ids.append(doc)
                    found.append(signatures.of(elements))
            owners = np.repeat(np.array(ids, np.int64), [len(f) for f in found[1:]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(owners)], ["signature", "doc"])

    return docs.mapInArrow(run, "signature long, doc long")


def candidate_groups(signatures: DataFrame, copies: DataFrame) -> DataFrame:
    """``members, n, doc``: the different groups of ``n`` sets that share a signature.

    ``copies(a, b)`` names the first document ``b`` with the same set as ``a``,
    for documents that have one set only.
    """
    same = Window.partitionBy("signature")
    shared = (
        signatures.withColumns({"low": F.min("doc").over(same), "high": F.max("doc").over(same)})
        .where("low < high").select("signature", "doc")
        .join(copies.withColumnRenamed("a", "doc"), "doc", "left")
        .select("signature", F.coalesce("b", "doc").alias("doc")).distinct()
    )
    return (
        shared.withColumns({"n": F.count("*").over(same), "x": F.bit_xor(F.xxhash64("doc")).over(same)})
        .where("n > 1").select(F.xxhash64("n", "x").alias("members"), "n", "doc").distinct()
    )


def similar_pairs(near: DataFrame, docs: DataFrame, sets: DataFrame, length: int, percent: int) -> DataFrame:
    """The rows of ``near(a, b)`` whose shingle sets are similar enough.

    Long sketches sort out most unlike pairs before any text is read.
    """
    def exact(batches):
        for batch in in_slices(batches, "text_a"):
            keep = []
            for texts in zip(utf8(batch.column("text_a")), utf8(batch.column("text_b"))):
                a, b = (shingles(text, length) for text in texts)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(table: DataFrame, end: str) -> DataFrame:
        return table.select(*[F.col(c).alias(end if c == "doc" else f"{c}_{end}") for c in table.columns])

    bits = sets.select("doc", "n_shingles", "long_sketch")
    near = (near.join(bits.alias("x"), F.expr("a = x.doc")).join(bits.alias("y"), F.expr("b = y.doc"))
            .where(may_be_similar_in_full("x", "y", percent)).select("a", "b").distinct().checkpoint())
    needed = near.select(F.col("a").alias("doc")).union(near.select("b")).distinct()
    texts = docs.join(broadcast_if_small(needed), "doc", "left_semi").checkpoint()
    return (near.join(side(texts, "a"), "a").join(side(texts, "b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(exact, "a long, b long").distinct())


def centre_pairs(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pair every member of a group with the group's central document.

    That is the one with the most neighbours over all groups: an original has
    every signature of its copies, a copy lacks those that its changes touch.
    """
    weights = groups.groupBy("doc").agg(F.sum("n").alias("weight"))
    group = Window.partitionBy("members")
    pairs = (
        groups.join(weights, "doc")
        .withColumn("centre", F.max(F.struct("weight", (-F.col("doc")).alias("doc"))).over(group))
        .select(F.col("doc"), (-F.col("centre.doc")).alias("centre")).where("doc <> centre")
        .select(F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")).distinct()
    )
    return (
        pairs.join(sets.alias("x"), F.expr("a = x.doc"))
        .join(sets.alias("y"), (F.col("b") == F.col("y.doc")) & may_be_similar("x", "y", percent))
        .select("a", "b").distinct()
    )


def whole_cells(batches):
    """Tables of the rows with the same ``cell``, from sorted batches."""
    current, pieces = None, []
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                if pieces and cells[start] != current:
                    yield pa.Table.from_batches(pieces)
                    pieces = []
                current = cells[start]
                pieces.append(batch.slice(start, end - start))
    if pieces:
        yield pa.Table.from_batches(pieces)


def odd_in_full(sketched: list, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Parts odd in only one of sets ``i`` and ``j``, by long sketches; 0 if either has none.

    The longer of two sketches is folded to the length of the other.
    """
    odd = np.zeros(len(i), np.int64)
    lengths = np.array([0 if s is None else len(s) for s in sketched])
    words = np.minimum(lengths[i], lengths[j])
    for length in np.unique(words[words > 0]):
        pairs = np.flatnonzero(words == length)
        used, place = np.unique(np.concatenate([i[pairs], j[pairs]]), return_inverse=True)
        folded = np.stack([np.bitwise_xor.reduce(sketched[k].reshape(-1, length)) for k in used])
        left, right = place[:len(pairs)], place[len(pairs):]
        order = np.argsort(left, kind="stable")
        starts = np.flatnonzero(np.diff(left[order], prepend=-1))
        for mine in np.split(order, starts[1:]):
            bits = folded[left[mine[0]]] ^ folded[right[mine]]
            odd[pairs[mine]] = np.bitwise_count(bits).sum(1, dtype=np.int64)
    return odd


def near_in_cell(rows: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a cell's searching and searched sets that are not connected and may be similar."""
    doc, component, size, role = (rows.column(c).to_numpy() for c in ("doc", "component", "n_shingles", "role"))
    sketch = rows.column("sketch").combine_chunks().flatten().to_numpy().reshape(-1, SKETCH)
    x, y = np.flatnonzero(role & SEARCHING), np.flatnonzero(role & SEARCHED)
    odd = np.zeros((len(x), len(y)), np.int64)
    for word in range(SKETCH):
        odd += np.bitwise_count(sketch[x, word][:, None] ^ sketch[y, word])
    a, b = size[x][:, None], size[y]
    near = ((component[x][:, None] != component[y]) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
            & ((100 + percent) * odd <= (100 - percent) * (a + b)))
    i, j = (side[found] for side, found in zip((x, y), np.nonzero(near)))
    if len(i):
        full = odd_in_full(list(rows.column("long_sketch").to_numpy()), i, j)
        keep = (100 + percent) * full <= (100 - percent) * (size[i] + size[j])
        i, j = i[keep], j[keep]
    return np.minimum(doc[i], doc[j]), np.maximum(doc[i], doc[j])


def left_over_pairs(groups: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs within a group that are not connected yet and may be similar.

    Members outside the component that most of a group belongs to search the
    whole group.  A large group is cut into cells of at most about ``BLOCK``
    searching and ``BLOCK`` searched members, which tasks compare on their own.
    """
    placed = (groups.select("members", "doc").join(components.withColumnRenamed("id", "doc"), "doc", "left")
              .withColumn("component", F.coalesce("component", "doc")))
    parts = placed.groupBy("members", "component").count()
    cut = (parts.groupBy("members").agg(F.max(F.struct("count", "component")).alias("most"), F.sum("count").alias("n"))
           .where("n > most.count")
           .select("members", F.col("most.component").alias("main"), F.ceil(F.col("n") / BLOCK).alias("ys"),
                   F.ceil((F.col("n") - F.col("most.count")) / BLOCK).alias("xs")))
    roles = (F.when(F.col("component") == F.col("main"), F.array(F.lit(SEARCHED)))
             .when(F.col("ys") == 1, F.array(F.lit(SEARCHING | SEARCHED)))
             .otherwise(F.array(F.lit(SEARCHING), F.lit(SEARCHED))))
    searching, place = F.col("role") == SEARCHING, F.xxhash64("doc")
    others = F.sequence(F.lit(0).cast("long"), F.when(searching, F.col("ys")).otherwise(F.col("xs")) - 1)
    cell = F.when(searching, F.xxhash64("members", F.pmod(place, "xs"), "other")).otherwise(
        F.xxhash64("members", "other", F.pmod(place, "ys")))
    dealt = (placed.join(cut, "members").withColumn("role", F.explode(roles)).withColumn("other", F.explode(others))
             .select(cell.alias("cell"), "doc", "component", "role")
             .join(sets.select("doc", "n_shingles", "sketch", "long_sketch"), "doc"))

    def run(batches):
        for rows in whole_cells(batches):
            yield pa.RecordBatch.from_arrays([pa.array(end) for end in near_in_cell(rows, percent)], ["a", "b"])

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long").distinct()


def group_similar(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``length``-word shingles is at least ``percent`` hundredths; a component
    is named by the smallest ``doc_id`` that links lead to.  Texts with fewer
    words are one shingle.  Null texts and texts without words link with
    nothing.  Rows with the same id are one document, linked where any of
    them is; rows without id are one that comes last.
    """
    shared_folder(docs.sparkSession)
    docs = docs.select(document_id().alias("doc"), "text")
    sets = describe_sets(docs, length).checkpoint()
    firsts = (sets.where("n_shingles > 0").groupBy("set_key")
              .agg(F.min("doc").alias("b"), F.count("*").alias("n")).where("n > 1"))
    copies = (join_skewed(sets.select("set_key", F.col("doc").alias("a")), firsts, "set_key", "n")
              .where("a <> b").select("a", "b").distinct().checkpoint())
    # Where rows with different texts share an id, another document stands for some of them only.
    mixed = (sets.where("n_shingles > 0").groupBy(F.col("doc").alias("a"))
             .agg(F.min(F.xxhash64("set_key")).alias("low"), F.max(F.xxhash64("set_key")).alias("high"))
             .where("low < high").select("a").checkpoint())
    replaced = copies.join(broadcast_if_small(mixed), "a", "left_anti")
    groups = candidate_groups(signature_rows(docs, length, percent), replaced).checkpoint()
    sketched = sets.select("doc", "n_shingles", "sketch")
    first = centre_pairs(groups, sketched, percent).checkpoint()
    links = similar_pairs(first, docs, sets, length, percent).checkpoint()
    rest = left_over_pairs(groups, connected_components(links), sets.drop("set_key"), percent)
    rest = rest.join(first, ["a", "b"], "left_anti")
    links = links.union(similar_pairs(rest, docs, sets, length, percent)).union(copies)
    found = connected_components(links).withColumnRenamed("id", "doc")
    named = sets.select("doc", "n_shingles").join(found, "doc", "left")
    missing = F.lit(LAST_ID)
    return named.select(
        F.nullif("doc", missing).alias("doc_id"), "n_shingles",
        F.nullif(F.coalesce("component", "doc"), missing).alias("component_id"),
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return group_similar(spark.read.parquet(f"{data_dir}/documents.parquet"), length=3, percent=90)
