"""Report shaping: from wide tables to one long table of figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def figures(report: DataFrame, section: str, group: str | None = None) -> DataFrame:
    """``section, geocoder, grp, measure, value``: one row per number of ``report``.

    ``group`` names the key column beside ``geocoder``; other text is left out.
    """
    missing = F.lit(None).cast("string")
    numbers = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name != group]
    pairs = [F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers]
    return report.select(
        F.lit(section).alias("section"),
        (F.col("geocoder") if "geocoder" in report.columns else missing).alias("geocoder"),
        (F.col(group).cast("string") if group else missing).alias("grp"), F.inline(F.array(*pairs)))
