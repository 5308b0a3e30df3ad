"""Mix sources to target weights that change over training time.

Every source has a weight at the start and at the end of training and moves
evenly from one to the other.  The area under that line decides how many words
the source contributes; the line itself decides when.  A document's place in
its source's running word count is turned into a training position by
inverting the source's cumulative demand, and documents are then sorted by
position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
#: A source's running count is built from this many slices, so that no task
#: holds more than one slice of the largest source.
SLICES = 1024


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_schedule(sources: DataFrame, weights=(1, 2, 3), ramps=(0.5, 0.0, -0.5)) -> DataFrame:
    """Give ``weights`` in turn to the sources in code-point order, null last.

    A ramp of 0.5 starts at one and a half times the weight and ends at half
    of it; the mean over training is always the weight.  Returns ``source,
    weight, ramp``.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)

    def pick(values) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                            (turn % len(values) + 1).cast("int"))

    return sources.select("source", pick(weights).alias("weight"), pick(ramps).alias("ramp"))


def source_targets(sizes: DataFrame, schedule: DataFrame,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source so that the mix is as large as the corpus.

    ``sizes`` has ``source, source_size``.  No source gives more than
    ``max_repeats`` times its size; what is cut off is shared among the others
    by weight.  With sources sorted by size per weight, the share per unit of
    weight is the largest of the shares that result from capping the first
    0, 1, 2, ... of them.
    """
    cap = F.col("source_size") * max_repeats
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    share = (F.sum("source_size").over(everything) - capped) / open_weight
    return (
        sizes.alias("s").join(schedule.alias("w"), F.expr("s.source <=> w.source"))
        .select("s.source", "source_size", "weight", "ramp")
        .withColumn("share", share)
        .withColumn("share", F.max("share").over(everything))
        .withColumn("target", F.least(cap.cast("double"), F.col("share") * F.col("weight")))
        .drop("share")
    )


def training_position(demand: Column, ramp: Column) -> Column:
    """The time in [0, 1] at which a source has met this share of its demand.

    Cumulative demand at time t is ``(1 + ramp) t - ramp t^2``.
    """
    rate = 1 + ramp
    root = F.sqrt(F.greatest(rate * rate - 4 * ramp * demand, F.lit(0.0)))
    return F.when(demand <= 0, 0.0).otherwise(F.least(2 * demand / (rate + root), F.lit(1.0)))


def measure(docs: DataFrame) -> DataFrame:
    """Add ``size`` (words) and ``order_key`` (a fixed random order)."""
    return docs.withColumns({
        "size": word_count(F.col("text")),
        "order_key": F.xxhash64("doc_id", "text"),
    })


def mix_sources(docs: DataFrame, schedule=cyclic_schedule,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``source_size, target, taken, positions`` to measured documents.

    ``docs`` needs ``source, size, order_key``; ``schedule`` turns the table
    of sources into ``source, weight, ramp``.  A source that gives less than
    its size gives the first documents of its random order; one that gives
    more repeats the whole order and then part of it.  The document at which
    the target is reached is taken up to that word, so sources meet their
    targets exactly.  ``positions`` has one training position for each time
    the document is used; it is empty for a document left out.

    Null sources form one source, documents without words are used as often
    as their neighbours, repeated rows count each, and an empty table stays
    empty.  Columns of ``docs`` named like the added ones are replaced.
    """
    added = ["source_size", "target", "taken", "positions"]
    docs = docs.drop(*added).select(
        F.struct("*").alias("doc"), "source", "size", "order_key",
        F.pmod("order_key", F.lit(SLICES)).alias("slice"),
    )
    slices = docs.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sizes, schedule(sizes.select("source")), max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        slices.withColumn("start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).alias("a")
        .join(targets.alias("b"), F.expr("a.source <=> b.source"))
        .select("a.source", "a.slice", "start", "source_size", "ramp", "target",
                F.round("target").cast("long").alias("words"))
    )
    inside = (Window.partitionBy("d.source", "d.slice").orderBy("order_key", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (
        docs.alias("d").join(starts.alias("s"), F.expr("d.source <=> s.source and d.slice = s.slice"))
        .withColumn("before", F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .withColumn("rounds", F.expr("coalesce(words div nullif(source_size, 0), 0)"))
        .withColumn("rest", F.expr("words - rounds * source_size"))
        .withColumn("copies", F.expr("rounds + if(before < rest, 1, 0)"))
    )

    def position(copy: Column) -> Column:
        demand = (copy * F.col("source_size") + F.col("before")) / F.col("target")
        return training_position(demand, F.col("ramp"))

    return placed.select(
        "doc.*", "source_size", "target",
        F.expr("rounds * size + greatest(least(rest - before, size), 0)").alias("taken"),
        F.transform(F.expr("if(copies > 0, sequence(0L, copies - 1), array())"), position)
        .alias("positions"),
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each use of a document, sorted by training ``position``."""
    return (
        mixed.withColumn("position", F.explode("positions")).drop("positions")
        .orderBy("position", "order_key")
    )


def document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, in training order.

    Sources weigh 1, 2 and 3 in turn; documents left out come first.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mix_sources(measure(docs).select("doc_id", "source", "size", "order_key"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken",
        F.get("positions", F.lit(0)).alias("first_position"),
    ).orderBy("first_position", "doc_id")
