"""Repeated candidate keys are found without sorting or shuffling whole replies.

All candidates are made up for the test.
"""
from tractlens.plans.workspace import Workspace
from tractlens.sources.tables import SCHEMAS


def test_candidates_are_compared_whole_but_only_their_key_columns_are_shuffled(spark, tmp_path):
    def row(key, name="a", kind=None, city=None, road=None):
        return (key, 1, 7, "40.5", "-80.25", name, "place", kind, None, (None, road, None, city, *[None] * 5))

    rows = [row("1"), row("1"), row("2"), row("2", name="b"), row("3", city="x"), row("3", road="x"), row("4", kind="k")]
    spark.createDataFrame(rows, SCHEMAS["nominatim_gc"]).write.parquet(f"{tmp_path}/nominatim_gc.parquet")
    keyed = Workspace(spark, str(tmp_path))._keyed_rows("nominatim")
    assert {r.location_id: r.mixed for r in keyed.collect()} == {"1": False, "2": True, "3": True, "4": False}
    assert {(r.place_id, r.lat, r.lon) for r in keyed.collect()} == {(7, 40.5, -80.25)}
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
