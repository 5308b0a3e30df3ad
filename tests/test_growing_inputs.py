"""A reply log in many files is read without a batch for each file.

All replies are made up for the test.
"""

import datetime as dt

from tractlens.sources.stages import stage_versions
from tractlens.sources.tables import SCHEMAS
from tractlens.streaming import replies


def test_waiting_log_files_make_one_batch(spark, tmp_path):
    for number in range(3):
        reply = (number, "postgis", str(number), "q", 1, dt.datetime(2026, 4, 6, number), 200, '[{"lat": 1, "long": 2}]')
        spark.createDataFrame([reply], SCHEMAS["geocode_responses"]).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/geocode_responses.parquet")
    source = str(tmp_path)
    assert replies.stream_request_outcomes(spark, source).count() == 3
    assert replies.stream_replies_to_candidates(spark, source).count() == 3
    for job, table in (("request_outcomes", "outcomes"), ("reply_candidates", "candidates")):
        assert len(stage_versions(spark, f"{replies._job_root(spark, job, source)}/{table}")) == 1
