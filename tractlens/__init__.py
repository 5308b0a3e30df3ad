"""tractlens: evaluate and combine geocoder output with Spark.

Given addresses with known coordinates, candidate coordinates returned by
several geocoders and census boundary layers, the library assigns points to
tracts, classifies locations (urban, nonurban, tribal, territory), builds the
comparison table of every candidate against the truth, reports match rates,
distance errors and tract agreement, and backtests strategies that pick or
merge candidates.  Every step is a DataFrame transformation.

Sub-packages:

* ``sources``    -- declared input schemas, table loading, boundary layers,
                    the RUCA crosswalk, geocoder requests and reply parsing,
                    versioned stage-table writes.
* ``functions``  -- column expressions: great-circle distance, tiers,
                    classes, regions, confidence bands.
* ``operators``  -- reusable DataFrame operators: grid-indexed
                    point-in-polygon join, group centroid and spread,
                    candidate clusters, distribution statistics.
* ``plans``      -- the stage tables and reports, each a function of
                    ``(spark, data_dir)`` returning a DataFrame.
* ``streaming``  -- Structured Streaming jobs over the geocoder reply log.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
