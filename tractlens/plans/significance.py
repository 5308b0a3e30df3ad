"""Whether one combination strategy is better than another, or just luckier.

Locations that share an address succeed or fail together, so they are no
independent trials: the standard error is taken over addresses (clusters).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.functions.labels import address_key
from tractlens.plans.strategies import STRATEGIES, all_picks
from tractlens.plans.workspace import Workspace
from tractlens.sources.stages import reuse

PAIRS = list(combinations(sorted(STRATEGIES), 2))
#: Standard errors on either side of a 95% interval.
INTERVAL = 1.96


def identified_by(picks: DataFrame) -> DataFrame:
    """``id`` and, for each strategy, whether one of its picks lies in the true tract."""
    right = F.coalesce(F.col("tract_geoid") == F.col("tract_geoid_true"), F.lit(False))
    return picks.groupBy("id").agg(*[
        F.bool_or(right & (F.col("strategy") == s)).alias(s) for s in STRATEGIES])


def compare_pairs(found: DataFrame) -> DataFrame:
    """Paired difference of every two strategies with its clustered interval.

    ``found`` has one row per location: ``address``, ``id`` and a flag for each
    strategy.  Locations without an address are a cluster each.
    """
    alone = F.when(F.col("address").isNull(), F.col("id"))
    only = {}
    for a, b in PAIRS:
        only |= {f"{a}_not_{b}": F.col(a) & ~F.col(b), f"{b}_not_{a}": F.col(b) & ~F.col(a)}
    clusters = reuse(found.groupBy("address", alone.alias("alone")).agg(
        F.count("*").alias("n"), *[F.count_if(flag).alias(name) for name, flag in only.items()]))
    total = clusters.agg(F.count("*").alias("clusters"), *[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", *only)]).first()

    def squares(a: str, b: str):
        mean = (total[f"{a}_not_{b}"] - total[f"{b}_not_{a}"]) / max(total["n"], 1)
        off = F.col(f"{a}_not_{b}") - F.col(f"{b}_not_{a}") - F.col("n") * mean
        return F.struct(
            F.lit(a).alias("strategy_a"), F.lit(b).alias("strategy_b"),
            F.lit(total[f"{a}_not_{b}"]).cast("long").alias("only_a"),
            F.lit(total[f"{b}_not_{a}"]).cast("long").alias("only_b"), F.sum(off * off).alias("squares"))

    n, g = (F.lit(total[c]).cast("long") for c in ("n", "clusters"))
    pairs = clusters.agg(F.array(*[squares(a, b) for a, b in PAIRS]).alias("pairs")).select(F.inline("pairs"))
    error = F.when(g > 1, F.try_divide(F.lit(100.0), n) * F.sqrt(F.try_divide(F.col("squares") * g, g - 1)))
    margin = INTERVAL * F.col("se_pct")
    return (
        pairs.withColumns({"n_locations": n, "n_groups": g, "se_pct": error,
                           "diff_pct": F.try_divide(100.0 * (F.col("only_a") - F.col("only_b")), n)})
        .select("strategy_a", "strategy_b", "n_locations", "n_groups", "only_a", "only_b", "diff_pct", "se_pct",
                (F.col("diff_pct") - margin).alias("low_pct"), (F.col("diff_pct") + margin).alias("high_pct"))
    )


def strategy_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of strategies: how much more often the first finds the right tract, with its 95% interval."""
    ws = Workspace(spark, data_dir)
    screened = ws.comparison(screened=True)
    locations = screened.groupBy("id").agg(
        F.nullif(address_key(F.min("location_source_value")), F.lit("")).alias("address"))
    found = locations.join(identified_by(all_picks(ws, screened)), "id", "left").na.fill(False, list(STRATEGIES))
    return compare_pairs(found)
