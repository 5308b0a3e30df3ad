"""The shared stage tables every report is built from.

A ``Workspace`` reads the inputs of one data folder and builds, lazily and
once per workspace, the stage DataFrames the queries share: prepared
locations, the polygon lookups of the true points, location classes, the
state check, candidate tables with their tracts, and the comparison table
(plain and screened).  Building a query from one workspace lets Spark reuse
identical exchanges instead of recomputing shared subplans.

Partitioning notes (what the plans do at scale):

* True points and candidate points are looked up where their rows are, in
  broadcast polygon leaves (see ``operators.spatial``).  Where the leaves are
  too many to broadcast, points are reduced to distinct coordinates first and
  the layer keys come back through one equi-join on the coordinates, which
  deals the rows of a common point to several tasks.
* Candidates and locations are dealt by location id; the grid is formed after
  that, and the result-count window reuses the partitioning and adds no exchange.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractlens.functions.geo import great_circle_m, parse_coordinate
from tractlens.functions.labels import location_class, territory_flag
from tractlens.operators.skew import join_spread
from tractlens.operators.spatial import PolygonIndex
from tractlens.sources.crosswalk import clean_crosswalk, ruca_definitions
from tractlens.sources.layers import LAYERS, read_layer, read_layers
from tractlens.sources.stages import (
    broadcast_if_small,
    committed_path,
    files_version,
    reuse,
    stage_dir,
    write_stage,
)
from tractlens.sources.tables import CANDIDATE_TABLES, GEOCODERS, read_table

COMPARED_TABLES = ["reference_locs", *CANDIDATE_TABLES.values(), "tracts_2020", "tracts_2010",
                   "state_bounds", "tribal_areas", "ruca_codes"]

TRUE_POINT_LAYERS = ("tract2020", "tract2010", "state", "tribal")

CANDIDATE_COLUMNS = ["geocoder", "location_id", "result_id", "rating", "score",
                     "precision", "place_id", "lat", "lon"]

#: What each provider fills of these, besides the key.
PROVIDER_COLUMNS = {"postgis": ["rating", "lat", "lon"], "degauss": ["score", "precision", "lat", "lon"],
                    "nominatim": ["place_id", "lat", "lon"]}

COMPARISON_COLUMNS = [
    "id", "location_source_value", "lat_input", "long_input", "input_qc_fail",
    "loc_class", "tract_geoid_true", "geocoder", "result_id", "degauss_precision",
    "degauss_score", "postgis_rating", "lat_gc", "long_gc", "tract_geoid",
    "failure", "gc_diff_m", "gc_tract_correct", "result_count",
]


_SHARED_INDEXES: dict[tuple, PolygonIndex] = {}


def row_hash(df: DataFrame) -> Column:
    """A hash of all columns and fields, which also tells where nulls are."""
    leaves = [F.col(f"{field.name}.{name}") for field in df.schema if isinstance(field.dataType, StructType)
              for name in field.dataType.names]
    columns = [F.col(c) for c in df.columns]
    return F.xxhash64(*columns, *[c.isNull() for c in columns + leaves])


def normalize_provider(df: DataFrame, geocoder: str, *more: Column) -> DataFrame:
    """One provider's candidate rows in the common long shape, and ``more`` columns."""
    null_d, null_s, null_l = (F.lit(None).cast("double"), F.lit(None).cast("string"),
                              F.lit(None).cast("bigint"))
    if geocoder == "postgis":
        cols = [F.col("rating"), null_d.alias("score"), null_s.alias("precision"),
                null_l.alias("place_id"), parse_coordinate("lat").alias("lat"),
                parse_coordinate("long").alias("lon")]
    elif geocoder == "degauss":
        cols = [null_d.alias("rating"), F.col("score"), F.col("precision"),
                null_l.alias("place_id"), parse_coordinate("lat").alias("lat"),
                parse_coordinate("lon").alias("lon")]
    elif geocoder == "nominatim":
        cols = [null_d.alias("rating"), null_d.alias("score"), null_s.alias("precision"),
                F.col("place_id"), parse_coordinate("lat").alias("lat"),
                parse_coordinate("lon").alias("lon")]
    else:
        raise ValueError(f"unknown geocoder {geocoder!r}")
    return df.select(F.lit(geocoder).alias("geocoder"), "location_id", "result_id", *cols, *more)


def stack(frames: list[DataFrame]) -> DataFrame:
    """Union by name; columns missing from a frame become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


class Workspace:
    """Inputs of one data folder and the stage tables derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._indexes: dict[tuple, PolygonIndex] = {}
        self._located: dict[tuple, DataFrame] = {}

    # ---- inputs -----------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def layer(self, name: str) -> DataFrame:
        return read_layer(self.spark, self.data_dir, name)

    def index(self, *layers: str) -> PolygonIndex:
        """The grid index of some layers, built once per session and folder.

        Boundary layers are fixed-size inputs, so their index is kept
        (persisted, recomputable from the layer files) and shared by every
        workspace of the same session instead of being rebuilt per query.
        """
        key = tuple(sorted(layers))
        if key not in self._indexes:
            tables = [LAYERS[name][0] for name in key]
            shared = (self.spark.sparkContext.applicationId, self.inputs_version(*tables), key)
            if shared not in _SHARED_INDEXES:
                _SHARED_INDEXES[shared] = PolygonIndex(
                    read_layers(self.spark, self.data_dir, key), persist=True)
            self._indexes[key] = _SHARED_INDEXES[shared]
        return self._indexes[key]

    @cached_property
    def locs(self) -> DataFrame:
        return self.table("reference_locs")

    def provider_rows(self, geocoder: str) -> DataFrame:
        return self.table(CANDIDATE_TABLES[geocoder])

    # ---- locations --------------------------------------------------------
    @cached_property
    def prepared(self) -> DataFrame:
        """Locations with a known latitude, a text id and a point flag."""
        lat, lon = F.col("latitude"), F.col("longitude")
        return (self.locs.where(lat.isNotNull())
                .select(F.col("location_id").cast("string").alias("id"),
                        "location_source_value", "address_1", "city", "state", "zip",
                        "state_abbr", lat.alias("lat_input"), lon.alias("long_input"),
                        (lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90)
                         & lon.between(-180, 180)).alias("point_ok")))

    def point_keys(self, rows: DataFrame, lon: str, lat: str, layers) -> DataFrame:
        """Per distinct point ``(px, py)`` of ``rows``: sorted containing keys of each layer."""
        located = self.index(*layers).locate(rows, lon, lat, distinct=False)
        aggs = [F.array_sort(F.collect_set(F.when(F.col("layer") == name, F.col("feature_key"))))
                .alias(f"{name}_keys") for name in layers]
        return located.groupBy("px", "py").agg(*aggs)

    def placed(self, rows: DataFrame, lon: str, lat: str, layers) -> DataFrame:
        """``rows`` with the sorted keys of each layer containing their point, as ``{layer}_keys``."""
        names = {name: f"{name}_keys" for name in layers}
        if self.index(*layers).broadcastable:
            return self.index(*layers).attach(rows, names, lon, lat)
        joined = join_spread(rows, self.point_keys(rows, lon, lat, layers), {lon: "px", lat: "py"})
        empty = F.array().cast("array<string>")
        return joined.withColumns({keys: F.coalesce(F.col(keys), empty) for keys in names.values()})

    def located(self, layers=TRUE_POINT_LAYERS) -> DataFrame:
        """Every location with the sorted keys of each given layer containing it.

        Only the layers a query needs are looked up; the result is cached per
        layer set within the workspace.
        """
        key = tuple(layers)
        if key not in self._located:
            self._located[key] = self.placed(self.locs, "longitude", "latitude", key)
        return self._located[key]

    @property
    def located_locs(self) -> DataFrame:
        """Every location with the keys of all four layers."""
        return self.located(TRUE_POINT_LAYERS)

    @cached_property
    def state_check(self) -> DataFrame:
        """Per location with a latitude: containing state and the QC verdict."""
        states = F.col("state_keys")
        in_any = F.size(states) > 0
        matches = F.exists(states, lambda s: s == F.col("state_abbr"))
        qc_fail = (F.when(F.coalesce(matches, F.lit(False)), F.lit(False))
                   .when(~in_any, F.lit(True))
                   .when(F.col("state_abbr").isNotNull(), F.lit(True)))
        return (self.located(("state",)).where(F.col("latitude").isNotNull())
                .select("location_id", "state_abbr",
                        F.when(in_any, states[0]).alias("state_spatial"),
                        qc_fail.alias("qc_fail"), "state_keys"))

    @cached_property
    def crosswalk(self) -> DataFrame:
        """One RUCA code per 2010 tract (the smallest when a tract has two)."""
        return (clean_crosswalk(self.table("ruca_codes"))
                .groupBy("geoid10").agg(F.min("ruca").alias("ruca")))

    @cached_property
    def crosswalk_side(self) -> DataFrame:
        return broadcast_if_small(self.crosswalk)

    @cached_property
    def classes(self) -> DataFrame:
        """Per location: territory status, RUCA code and flag, tribal status."""
        tract10 = F.when(F.size("tract2010_keys") > 0, F.col("tract2010_keys")[0])
        base = self.located(("tract2010", "tribal")).select(
            "location_id",
            territory_flag("state_abbr").alias("state_territory"),
            tract10.alias("geoid10"),
            F.when(F.size("tribal_keys") > 0, F.lit("tribal"))
            .otherwise(F.lit("nontribal")).alias("tribal"))
        # The crosswalk has one row per 2010 tract (about 74,000 nationwide):
        # broadcast after a size check.  The code table has 11 rows.
        with_code = base.join(self.crosswalk_side, "geoid10", "left")
        with_def = with_code.join(F.broadcast(ruca_definitions(self.spark)), "ruca", "left")
        return with_def.select("location_id", "state_territory", "ruca", "ruca_urban",
                               "ruca_desc", "tribal")

    @cached_property
    def location_profile(self) -> DataFrame:
        """Prepared locations with QC verdict, class and true 2020 tract.

        All columns derive from one row per location, so no join is needed
        beyond the point lookup.
        """
        states = F.col("state_keys")
        in_any = F.size(states) > 0
        matches = F.exists(states, lambda s: s == F.col("state_abbr"))
        qc_fail = (F.when(F.coalesce(matches, F.lit(False)), F.lit(False))
                   .when(~in_any, F.lit(True))
                   .when(F.col("state_abbr").isNotNull(), F.lit(True)))
        tract10 = F.when(F.size("tract2010_keys") > 0, F.col("tract2010_keys")[0])
        tribal = F.when(F.size("tribal_keys") > 0, F.lit("tribal")).otherwise(F.lit("nontribal"))
        base = (self.located_locs.where(F.col("latitude").isNotNull())
                .select(F.col("location_id").cast("string").alias("id"),
                        F.upper("location_source_value").alias("location_source_value"),
                        F.col("latitude").alias("lat_input"),
                        F.col("longitude").alias("long_input"),
                        qc_fail.alias("input_qc_fail"),
                        territory_flag("state_abbr").alias("state_territory"),
                        tribal.alias("tribal"),
                        tract10.alias("geoid10"),
                        F.when(F.size("tract2020_keys") > 0, F.col("tract2020_keys")[0])
                        .alias("tract_geoid_true")))
        with_code = base.join(self.crosswalk_side, "geoid10", "left")
        with_def = with_code.join(F.broadcast(ruca_definitions(self.spark)), "ruca", "left")
        return with_def.select(
            "id", "location_source_value", "lat_input", "long_input", "input_qc_fail",
            location_class("state_territory", "tribal", "ruca_urban").alias("loc_class"),
            "tract_geoid_true")

    # ---- candidates -------------------------------------------------------
    def normalized(self, distinct_rows: bool = False) -> DataFrame:
        """All providers stacked in the long shape (repeats kept unless asked)."""
        frames = []
        for g in GEOCODERS:
            rows = self.provider_rows(g)
            if distinct_rows:
                rows = rows.distinct()
            frames.append(normalize_provider(rows, g))
        return stack(frames)

    def _keyed_rows(self, geocoder: str) -> DataFrame:
        """Per candidate key: its columns in the long shape, and whether its rows differ (``mixed``).

        Only these columns and a hash of the whole row are sorted or shuffled,
        however wide the provider's replies are.  Identical repeated rows
        collapse before the shuffle.
        """
        rows = self.provider_rows(geocoder)
        long = normalize_provider(rows, geocoder, row_hash(rows).alias("__row"))
        return long.groupBy("geocoder", "location_id", "result_id").agg(
            *[F.min(c).alias(c) for c in PROVIDER_COLUMNS[geocoder]],
            (F.min("__row") != F.max("__row")).alias("mixed"))

    @cached_property
    def clean_candidates(self) -> DataFrame:
        """Distinct candidate rows whose key is not repeated with other content.

        Identical repeated rows count once; a ``(location, geocoder,
        result_id)`` key still repeated after that is quarantined (left out).
        """
        return stack([self._keyed_rows(g).where("not mixed") for g in GEOCODERS]).select(*CANDIDATE_COLUMNS)

    def quarantined_candidates(self) -> DataFrame:
        """Keys repeated with different content."""
        return stack([self._keyed_rows(g).where("mixed").select("geocoder", "location_id", "result_id")
                      for g in GEOCODERS])

    def with_tract(self, rows: DataFrame, lon: str, lat: str, name: str = "tract_geoid",
                   points: DataFrame | None = None) -> DataFrame:
        """Attach the smallest containing 2020 tract of each row's point.

        ``points`` may hold the same points, or more, and be cheaper to read.
        """
        index = self.index("tract2020")
        if index.broadcastable:
            return index.attach(rows, {"tract2020": name}, lon, lat).withColumn(name, F.array_min(name))
        points = rows if points is None else points
        first = index.first_feature(points, "tract2020", lon, lat)
        return join_spread(rows, first.withColumnRenamed("feature_key", name), {lon: "px", lat: "py"}, counted=points)

    # ---- comparison -------------------------------------------------------
    def comparison(self, screened: bool = False, materialize: bool = True) -> DataFrame:
        """The comparison table; ``screened`` drops QC failures and zip matches.

        Reports aggregate the comparison in several branches (counts, exact
        quantiles, joins back), so by default it is written once as a stage
        table, of which each report reads only the columns it needs.  Later
        workspaces of the session share it while the input files are the same.
        """
        cache_name = ("_screened" if screened else "_comparison") + ("_m" if materialize else "")
        if not hasattr(self, cache_name):
            if materialize:
                version = f"{self.spark.sparkContext.applicationId}-{self.inputs_version(*COMPARED_TABLES)}"
                table = "shared_screened_comparison" if screened else "shared_comparison"
                path = committed_path(self.spark, stage_dir(self.spark), table, version)
                path = path or write_stage(self._build_comparison(screened), table, version)
                setattr(self, cache_name, self.spark.read.parquet(path))
            else:
                setattr(self, cache_name, self._build_comparison(screened))
        return getattr(self, cache_name)

    def inputs_version(self, *tables: str) -> str:
        """Changes when a file of these tables is added, removed or replaced."""
        return files_version(self.spark, [f"{self.data_dir}/{name}.parquet" for name in tables])

    def _build_comparison(self, screened: bool) -> DataFrame:
        locs = self.location_profile
        cands = self.clean_candidates
        if screened:
            locs = locs.where(F.col("input_qc_fail") == F.lit(False))
            cands = cands.where(~((F.col("geocoder") == "degauss")
                                  & (F.col("precision").isNull() | (F.col("precision") == "zip"))))
        return self.compare(locs, cands, self.normalized()).select(*COMPARISON_COLUMNS)

    def compare(self, locs: DataFrame, cands: DataFrame, points: DataFrame | None = None,
                only: DataFrame | None = None) -> DataFrame:
        """Cross locations with each geocoder's candidates, or a placeholder for a miss.

        ``only`` may limit the result to some ``(id, geocoder)``; ``points`` is
        as for ``with_tract``.
        """
        cands = self.with_tract(cands, "lon", "lat", points=points)
        cands = cands.select(
            F.col("location_id").alias("id"), "geocoder", "result_id",
            F.col("precision").alias("degauss_precision"),
            F.col("score").alias("degauss_score"),
            F.col("rating").alias("postgis_rating"),
            F.col("lat").alias("lat_gc"), F.col("lon").alias("long_gc"), "tract_geoid")
        # Both sides are dealt by id alone, so a location is shuffled once and not per geocoder.
        # Geocoders are compared through an array: an equality would become a key to deal by.
        locs = locs.repartition("id") if only is None else locs
        grid = locs.withColumn("geocoder", F.explode(F.array(*[F.lit(g) for g in GEOCODERS])))
        if only is not None:
            grid = grid.join(only, ["id", "geocoder"], "left_semi")
        cands = cands.withColumnsRenamed({"id": "__id", "geocoder": "__geocoder"})
        same = (F.col("id") == F.col("__id")) & F.array_contains(F.array("geocoder"), F.col("__geocoder"))
        joined = grid.join(cands, same, "left").drop("__id", "__geocoder")
        w = Window.partitionBy("id", "geocoder")
        return joined.withColumns({
            "failure": F.col("lat_gc").isNull() | F.col("long_gc").isNull(),
            "gc_diff_m": great_circle_m("long_gc", "lat_gc", "long_input", "lat_input"),
            "gc_tract_correct": F.col("tract_geoid_true") == F.col("tract_geoid"),
            "result_count": F.count(F.lit(1)).over(w),
        })
