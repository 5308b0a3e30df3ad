"""Input rules at their edges, and results that follow their input files."""

import math
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tractlens.functions.geo import parse_coordinate
from tractlens.plans import comparison, distributions, locations, reports
from tractlens.plans.workspace import Workspace
from tractlens.sources.crosswalk import clean_crosswalk
from tractlens.sources.layers import describe_parts
from tractlens.streaming import replies


def test_decimal_text_only(spark):
    texts = ["12.5", " -3 ", "1e2", ".5", "12.5d", "0x1p3", "NaN", "", "1\n2", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_coordinate("t")).collect()
    assert [r[0] for r in rows] == [12.5, -3.0, 100.0, 0.5, None, None, None, None, None, None]


def test_tract_keys_have_eleven_digits_and_nothing_else(spark):
    keys = spark.createDataFrame([("01001020100", "1"), ("01001020100\n", "1"), ("0100102010", "1")],
                                 "geoid10 string, ruca string")
    assert [r.geoid10 for r in clean_crosswalk(keys).collect()] == ["01001020100"]


def test_a_part_without_rings_is_described(spark):
    parts = spark.createDataFrame([("tract2020", "1", 1, [])],
                                  "layer string, feature_key string, part_id int, rings array<array<array<double>>>")
    assert describe_parts(parts).first().min_lon is None


def test_rating_density_equals_its_formula(spark, odd):
    rows = comparison.build_comparison(spark, odd, write=False).where(
        "geocoder = 'postgis' and postgis_rating is not null")
    ratings = [r[0] for r in rows.select("postgis_rating").collect()]
    found = distributions.rating_density(spark, odd).orderBy("grid_index").collect()
    h = (found[0].x - min(ratings)) / -3
    for point in found:
        mean = sum(math.exp(-((point.x - r) / h) ** 2 / 2) for r in ratings) / len(ratings)
        assert point.density == pytest.approx(mean / (h * math.sqrt(2 * math.pi)), rel=1e-7)


def test_results_follow_replaced_inputs_and_folders(spark, sf0001, odd, tmp_path):
    folder = str(tmp_path / "tables")
    shutil.copytree(sf0001, folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)  # the samples may be read-only
    before = comparison.distinct_location_count(spark, folder).first()[0]
    half = spark.read.parquet(f"{sf0001}/reference_locs.parquet").where("location_id % 2 = 0").toPandas()
    half.to_parquet(f"{folder}/reference_locs.parquet")
    assert comparison.distinct_location_count(spark, folder).first()[0] < before
    one = locations.prepare_locations(spark, sf0001, run_id="same-name").count()
    other = locations.prepare_locations(spark, odd, run_id="same-name").count()
    assert one != other


def test_reports_read_only_their_columns(spark, sf0001):
    plan = reports.match_rate(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "location_source_value" not in plan and "shared_comparison" in plan


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/geocode_responses.parquet")
    log.repartition(3).write.parquet(str(tmp_path / "geocode_responses.parquet"))
    for query in (replies.streaming_request_outcomes, replies.stream_responses_to_candidates):
        from_file, from_folder = query(spark, sf0001), query(spark, str(tmp_path))
        assert from_file.count() == from_folder.count() > 0
        assert from_file.exceptAll(from_folder).count() == 0


def test_streams_follow_replaced_added_and_removed_log_files(spark, sf0001, tmp_path, tmp_path_factory):
    log = pq.read_table(f"{sf0001}/geocode_responses.parquet")
    first, second = log[:log.num_rows // 2], log[log.num_rows // 2:]
    one, two = tmp_path / "geocode_responses.parquet", tmp_path / "geocode_responses_2.parquet"

    def check(rows):
        whole = tmp_path_factory.mktemp("whole")
        pq.write_table(rows, whole / "geocode_responses.parquet")
        for query in (replies.streaming_request_outcomes, replies.stream_responses_to_candidates):
            found, expected = query(spark, str(tmp_path)), query(spark, str(whole))
            assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))

    pq.write_table(first, one)
    check(first)
    pq.write_table(second, one)
    check(second)
    pq.write_table(first, two)
    os.utime(two, (1e9, 1e9))
    check(log)
    assert len({replies._job_root(spark, "request_outcomes", str(tmp_path)) for _ in range(2)}) == 1
    two.unlink()
    check(second)


def test_counts_survive_a_stop_before_the_commit_record(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path / "job")
    monkeypatch.setattr(replies, "_job_root", lambda *_: root)
    first = {tuple(r) for r in replies.streaming_request_outcomes(spark, sf0001).collect()}
    moved = str(tmp_path / "restarted")
    shutil.copytree(root, moved, ignore=lambda folder, names: names if os.path.basename(folder) == "commits" else [])
    monkeypatch.setattr(replies, "_job_root", lambda *_: moved)
    for _ in range(2):
        assert {tuple(r) for r in replies.streaming_request_outcomes(spark, sf0001).collect()} == first


def test_shared_addresses_leave_out_missing_ones(spark, odd):
    found = reports.shared_address_profile(spark, odd)
    assert found.where(F.col("address_key").isNull()).count() == 0


def test_inputs_version_changes_with_a_file(spark, sf0001):
    space = Workspace(spark, sf0001)
    assert space.inputs_version("ruca_codes") == space.inputs_version("ruca_codes")
    assert space.inputs_version("ruca_codes") != space.inputs_version("tracts_2020")
