"""Input validation: per table and check, how many rows break it.

Every check is a count computed with aggregations over the whole table; the
report always lists every (table, check) pair, with 0 where nothing breaks,
and it is written even when checks fail so that a bad delivery leaves a
record before anything downstream stops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.functions.geo import parse_coordinate
from tractlens.sources.layers import LAYERS
from tractlens.sources.responses import parsed_body
from tractlens.sources.stages import run_for, write_stage
from tractlens.sources.tables import CANDIDATE_TABLES, read_table

POINT_COLUMNS = {"postgis_gc": ("long", "lat"), "degauss_gc": ("lon", "lat"),
                 "nominatim_gc": ("lon", "lat")}


def _report(table: str, n_rows: DataFrame, checks: list[tuple[str, DataFrame]]) -> DataFrame:
    """Stack one-row count frames into (table_name, check_name, rows, violations)."""
    frames = [df.select(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"),
                        F.col("v").cast("long").alias("violations")) for name, df in checks]
    stacked = reduce(DataFrame.unionByName, frames)
    rows = n_rows.select(F.lit(table).alias("table_name"), F.col("n").cast("long").alias("rows"))
    return stacked.join(F.broadcast(rows), "table_name")


def _counts(df: DataFrame, exprs: dict[str, Column]) -> list[tuple[str, DataFrame]]:
    row = df.agg(*[F.count_if(e).alias(name) for name, e in exprs.items()])
    return [(name, row.select(F.col(name).alias("v"))) for name in exprs]


def _repeated_rows(df: DataFrame) -> DataFrame:
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    return copies.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("v"))


def _repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("v"))


def _n(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _ring_checks(df: DataFrame) -> list[tuple[str, DataFrame]]:
    open_ring = F.exists("rings", lambda r: (F.size(r) == 0) | (r[0] != F.element_at(r, -1)))
    short_ring = F.exists("rings", lambda r: F.size(r) < 4)
    return _counts(df, {"open_ring": open_ring, "short_ring": short_ring})


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    locs = read_table(spark, data_dir, "reference_locs")
    lat, lon = F.col("latitude"), F.col("longitude")
    checks = _counts(locs, {
        "null_id": F.col("location_id").isNull(),
        "null_latitude": lat.isNull(),
        "null_longitude": lon.isNull(),
        "lat_out_of_range": ~lat.between(-90, 90),
        "lon_out_of_range": ~lon.between(-180, 180),
        "null_state_abbr": F.col("state_abbr").isNull(),
    })
    checks.insert(1, ("repeated_id", _repeated_keys(locs, ["location_id"])))
    parts.append(_report("reference_locs", _n(locs), checks))

    ids = locs.select(F.col("location_id").cast("string").alias("location_id")).distinct()
    for table in CANDIDATE_TABLES.values():
        df = read_table(spark, data_dir, table)
        x, y = POINT_COLUMNS[table]
        missing = parse_coordinate(x).isNull() | parse_coordinate(y).isNull()
        orphans = df.join(ids, "location_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))
        checks = [("repeated_row", _repeated_rows(df)),
                  ("repeated_key", _repeated_keys(df, ["location_id", "result_id"])),
                  ("orphan_location", orphans)] + _counts(df, {"missing_point": missing})
        parts.append(_report(table, _n(df), checks))

    replies = read_table(spark, data_dir, "geocode_responses")
    bad_json = (F.col("status") == 200) & parsed_body("body").isNull()
    parts.append(_report("geocode_responses", _n(replies),
                         [("repeated_row", _repeated_rows(replies))]
                         + _counts(replies, {"bad_json": bad_json})))

    ruca = read_table(spark, data_dir, "ruca_codes")
    bad_key = ~F.coalesce(F.col("geoid10").rlike(r"\A[0-9]{11}\z"), F.lit(False))
    parts.append(_report("ruca_codes", _n(ruca), _counts(ruca, {"bad_key": bad_key})))

    for table, _key in LAYERS.values():
        df = read_table(spark, data_dir, table)
        parts.append(_report(table, _n(df), _ring_checks(df)))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "check_name", "rows", "violations")


def validate_inputs(spark: SparkSession, data_dir: str, write: bool = True,
                    run_id: str | None = None) -> DataFrame:
    """Row counts breaking each input check; written first when ``write``."""
    report = validation_report(spark, data_dir)
    if write:
        write_stage(report, "validation_report", run_for(data_dir, run_id))
    return report


# Reference SQL (DuckDB, input tables as views).
VALIDATE_INPUTS_SQL = """
WITH
locs AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE location_id IS NULL) AS null_id,
  count(*) FILTER (WHERE latitude IS NULL) AS null_latitude,
  count(*) FILTER (WHERE longitude IS NULL) AS null_longitude,
  count(*) FILTER (WHERE latitude < -90 OR latitude > 90) AS lat_out_of_range,
  count(*) FILTER (WHERE longitude < -180 OR longitude > 180) AS lon_out_of_range,
  count(*) FILTER (WHERE state_abbr IS NULL) AS null_state_abbr
  FROM reference_locs),
rep_id AS (SELECT coalesce(sum(c), 0) AS v FROM
  (SELECT count(*) AS c FROM reference_locs GROUP BY location_id HAVING count(*) > 1)),
ids AS (SELECT DISTINCT CAST(location_id AS VARCHAR) AS location_id FROM reference_locs),
cand AS (
  SELECT 'postgis_gc' AS t, location_id, result_id,
         NOT coalesce(isfinite(lat), false) OR NOT coalesce(isfinite(long), false) AS missing
  FROM postgis_gc
  UNION ALL SELECT 'degauss_gc', location_id, result_id,
         NOT coalesce(isfinite(lat), false) OR NOT coalesce(isfinite(lon), false)
  FROM degauss_gc
  UNION ALL SELECT 'nominatim_gc', location_id, result_id,
         NOT coalesce(isfinite(TRY_CAST(trim(lat) AS DOUBLE)), false)
         OR NOT coalesce(isfinite(TRY_CAST(trim(lon) AS DOUBLE)), false)
  FROM nominatim_gc),
rep_rows AS (
  SELECT 'postgis_gc' AS t, coalesce(sum(c - 1), 0) AS v FROM
    (SELECT count(*) AS c FROM postgis_gc GROUP BY location_id, result_id, rating, lat, long)
  UNION ALL SELECT 'degauss_gc', coalesce(sum(c - 1), 0) FROM
    (SELECT count(*) AS c FROM degauss_gc
     GROUP BY location_id, result_id, score, precision, lat, lon)
  UNION ALL SELECT 'nominatim_gc', coalesce(sum(c - 1), 0) FROM
    (SELECT count(*) AS c FROM nominatim_gc GROUP BY location_id, result_id, place_id, lat, lon,
     display_name, class, type, importance, address)
  UNION ALL SELECT 'geocode_responses', coalesce(sum(c - 1), 0) FROM
    (SELECT count(*) AS c FROM geocode_responses GROUP BY response_id, geocoder, request_key,
     request_text, attempt, fetched_at, status, body)),
rep_keys AS (
  SELECT t, coalesce(sum(c), 0) AS v FROM
    (SELECT t, count(*) AS c FROM cand GROUP BY t, location_id, result_id HAVING count(*) > 1)
  GROUP BY t),
orphans AS (SELECT t, count(*) AS v FROM cand c
            WHERE NOT EXISTS (SELECT 1 FROM ids i WHERE i.location_id = c.location_id)
            GROUP BY t),
cand_counts AS (SELECT t, count(*) AS n, count(*) FILTER (WHERE missing) AS missing
                FROM cand GROUP BY t),
resp AS (SELECT count(*) AS n, count(*) FILTER (WHERE status = 200 AND NOT coalesce(
           CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)) AS bad
         FROM geocode_responses),
ruca AS (SELECT count(*) AS n, count(*) FILTER (WHERE NOT coalesce(
           regexp_full_match(geoid10, '[0-9]{11}'), false)) AS bad FROM ruca_codes),
layers AS (
  SELECT 'tracts_2020' AS t, rings FROM tracts_2020
  UNION ALL SELECT 'tracts_2010', rings FROM tracts_2010
  UNION ALL SELECT 'state_bounds', rings FROM state_bounds
  UNION ALL SELECT 'tribal_areas', rings FROM tribal_areas),
ring_checks AS (
  SELECT t, count(*) AS n,
         count(*) FILTER (WHERE list_bool_or([len(r) = 0 OR r[1] <> r[len(r)] FOR r IN rings]))
           AS open_ring,
         count(*) FILTER (WHERE list_bool_or([len(r) < 4 FOR r IN rings])) AS short_ring
  FROM layers GROUP BY t)
SELECT 'reference_locs' AS table_name, c.check_name, l.n AS rows, c.v AS violations
FROM locs l, (
  SELECT 'null_id' AS check_name, null_id AS v FROM locs
  UNION ALL SELECT 'repeated_id', v FROM rep_id
  UNION ALL SELECT 'null_latitude', null_latitude FROM locs
  UNION ALL SELECT 'null_longitude', null_longitude FROM locs
  UNION ALL SELECT 'lat_out_of_range', lat_out_of_range FROM locs
  UNION ALL SELECT 'lon_out_of_range', lon_out_of_range FROM locs
  UNION ALL SELECT 'null_state_abbr', null_state_abbr FROM locs) c
UNION ALL
SELECT cc.t, x.check_name, cc.n, coalesce(x.v, 0) FROM cand_counts cc, LATERAL (
  SELECT 'repeated_row' AS check_name, (SELECT v FROM rep_rows r WHERE r.t = cc.t) AS v
  UNION ALL SELECT 'repeated_key', (SELECT v FROM rep_keys r WHERE r.t = cc.t)
  UNION ALL SELECT 'orphan_location', (SELECT v FROM orphans r WHERE r.t = cc.t)
  UNION ALL SELECT 'missing_point', cc.missing) x
UNION ALL SELECT 'geocode_responses', 'repeated_row', (SELECT n FROM resp),
                 (SELECT v FROM rep_rows WHERE t = 'geocode_responses')
UNION ALL SELECT 'geocode_responses', 'bad_json', n, bad FROM resp
UNION ALL SELECT 'ruca_codes', 'bad_key', n, bad FROM ruca
UNION ALL SELECT t, 'open_ring', n, open_ring FROM ring_checks
UNION ALL SELECT t, 'short_ring', n, short_ring FROM ring_checks
"""
