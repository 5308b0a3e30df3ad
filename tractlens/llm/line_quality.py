"""Document quality from the quality of its lines.

A linear-chain conditional random field labels every line good or bad from
its own look and that of its neighbours.  The probability that a line is good
is averaged over the document, long lines counting more, and calibrated so
that the score is the probability of a good document.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm.batches import map_batches, utf8

#: The model is fitted on at most so many labelled documents.
MAX_TRAINING_DOCS = 2000
#: Of a longer document, the model is fitted on so many lines in a row.
PASSAGE_LINES = 64
STEPS = 150
ACCEPTED = 0.3

UPPER = bytes(range(0x41, 0x5B))
DIGITS = bytes(range(0x30, 0x3A))
SYMBOLS = b"!#$%&*+/<=>@[]^_`{|}~\\"
N_FEATURES = 9


def line_features(line: bytes) -> tuple[float, ...]:
    """Shares of kinds of characters and words, and lengths."""
    size, words = len(line) or 1, line.split()
    count = len(words) or 1
    return (
        np.log(size), np.log(count), len(line) / count / 10,
        1 - len(line.translate(None, UPPER)) / size,
        1 - len(line.translate(None, DIGITS)) / size,
        min(1.0, 5 * (1 - len(line.translate(None, SYMBOLS)) / size)),
        len(set(words)) / count,
        sum(map(bytes.__eq__, words, words[1:])) / count,
        float(line.rstrip()[-1:] in (b".", b"?", b"!")),
    )


def document_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per line, with those of both neighbours; line weights."""
    lines = text.split(b"\n")
    own = np.array([line_features(line) for line in lines])
    framed = np.pad(own, ((1, 1), (0, 0)))
    features = np.hstack([own, framed[:-2], framed[2:], np.ones((len(own), 1))])
    return features, np.array([len(line) + 1.0 for line in lines])


class LineField:
    """The conditional random field, with the document calibration."""

    def __init__(self):
        self.weights = np.zeros(3 * N_FEATURES + 1)
        self.steps = np.zeros((2, 2))  # from bad or good to bad or good
        self.mean, self.scale = np.zeros_like(self.weights), np.ones_like(self.weights)
        self.slope, self.offset = 1.0, 0.0

    def _pad(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Line scores for "good" in one table, a row per document."""
        lengths = np.array([len(d) for d in docs])
        scores = (np.concatenate(docs) - self.mean) / self.scale @ self.weights
        inside = np.arange(lengths.max()) < lengths[:, None]
        table = np.zeros(inside.shape)
        table[inside] = scores
        return table, inside

    def _messages(self, table: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log-odds sums for both states of every line."""
        n, length = table.shape
        own = np.stack([np.zeros_like(table), table], 2)
        ahead, back = np.zeros((n, length, 2)), np.zeros((n, length, 2))
        ahead[:, 0] = own[:, 0]
        for t in range(1, length):
            moved = ahead[:, t - 1, :, None] + self.steps
            ahead[:, t] = np.logaddexp(moved[:, 0], moved[:, 1]) + own[:, t]
        for t in range(length - 2, -1, -1):
            moved = self.steps + (own[:, t + 1] + back[:, t + 1])[:, None, :]
            back[:, t] = np.where(inside[:, t + 1, None], np.logaddexp(moved[..., 0], moved[..., 1]), 0)
        return ahead, back

    def line_probabilities(self, docs: list[np.ndarray]) -> list[np.ndarray]:
        """The probability that each line is good, given the whole document."""
        table, inside = self._pad(docs)
        total = np.add(*self._messages(table, inside))
        good = 1 / (1 + np.exp(np.clip(total[..., 0] - total[..., 1], -50, 50)))
        return [row[keep] for row, keep in zip(good, inside)]

    def fit(self, docs: list[np.ndarray], weights: list[np.ndarray], labels: np.ndarray) -> LineField:
        """Every line of a training document carries the document's label."""
        if len(set(labels)) < 2:
            return self
        lines = np.concatenate(docs)
        self.mean, self.scale = lines.mean(0), lines.std(0) + 1e-6
        self.mean[-1], self.scale[-1] = 0, 1
        x = (lines - self.mean) / self.scale
        truth = np.repeat(labels, [len(d) for d in docs])
        state = [np.zeros(len(self.weights) + 4) for _ in range(2)]  # Adam's moments
        for step in range(1, STEPS + 1):
            table, inside = self._pad(docs)
            ahead, back = self._messages(table, inside)
            total = ahead + back
            norm = np.logaddexp(total[:, 0, 0], total[:, 0, 1])
            good = np.exp(total[..., 1] - norm[:, None])[inside]
            own = np.stack([np.zeros_like(table), table], 2)
            pairs = np.exp(ahead[:, :-1, :, None] + self.steps
                           + (own + back)[:, 1:, None, :] - norm[:, None, None, None])
            expected = pairs[inside[:, 1:]].sum(0)
            seen = np.zeros((2, 2))
            for label in (0, 1):
                seen[label, label] = sum(len(d) - 1 for d, y in zip(docs, labels) if y == label)
            slope = np.concatenate([x.T @ (truth - good), (seen - expected).ravel()]) / len(x)
            slope -= 1e-3 * np.concatenate([self.weights, self.steps.ravel()])
            state[0] = 0.9 * state[0] + 0.1 * slope
            state[1] = 0.99 * state[1] + 0.01 * slope**2
            move = 0.05 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
            self.weights = self.weights + move[:-4]
            self.steps = self.steps + move[-4:].reshape(2, 2)
        self._calibrate(self._averages(docs, weights), labels)
        return self

    def _averages(self, docs, weights) -> np.ndarray:
        good = self.line_probabilities(docs)
        share = np.array([p @ w / w.sum() for p, w in zip(good, weights)])
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def _calibrate(self, odds: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression of the label on the averaged log-odds."""
        x = np.stack([odds, np.ones_like(odds)], 1)
        found = np.array([0.1, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
            bend = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
            found = found + np.clip(np.linalg.solve(bend, x.T @ (labels - p) - 1e-3 * found), -1, 1)
        self.slope, self.offset = max(found[0], 1e-3), found[1]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each document is good.

        Documents are worked on in groups of similar length, so that a long
        one does not widen the table of the others.
        """
        out = np.empty(len(texts))
        order = sorted(range(len(texts)), key=lambda i: texts[i].count(b"\n"))
        while order:
            lines = texts[order[0]].count(b"\n") + 1
            group = [i for i in order[:2000] if texts[i].count(b"\n") < 2 * lines]
            order = order[len(group):]
            docs, weights = zip(*[document_features(texts[i]) for i in group])
            odds = self._averages(docs, weights)
            out[group] = 1 / (1 + np.exp(-(self.slope * odds + self.offset)))
        return out


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by id, never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LineField:
    """Fit on a fixed random choice of at most ``max_docs`` labelled documents.

    A document of more than ``PASSAGE_LINES`` lines is represented by a passage
    of at most that many, from a place that depends on its id.
    ``labels(doc_id, quality)`` marks good documents with 1.  Held-out
    documents are not used.  Without labels of both kinds every document gets
    the same score.
    """
    chosen = (
        labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    lines = F.split("text", "\n")
    place = F.pmod(F.xxhash64("doc_id"), F.ceil(F.size(lines) / PASSAGE_LINES)).cast("int")
    passage = F.array_join(F.slice(lines, place * PASSAGE_LINES + 1, PASSAGE_LINES), "\n")
    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", passage.alias("text"), "quality").collect())
    rows.sort(key=lambda r: (r.doc_id, r.text))
    if not rows:
        return LineField()
    features, weights = zip(*[document_features(r.text.encode()) for r in rows])
    return LineField().fit(list(features), list(weights), np.array([r.quality for r in rows]))


def score_quality(docs: DataFrame, model: LineField, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, to every document; null texts count as empty.

    ``keep`` names the document columns to return.
    """
    return map_batches(docs, lambda batch: {"score": model.scores(utf8(batch.column("text")))},
                       "score double", keep)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
