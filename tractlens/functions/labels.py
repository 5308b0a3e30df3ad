"""Labelling rules as column expressions: territory, class, region, tiers, bands.

These are the study's business rules.  Each is a single ``when`` chain so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-letter postal codes of the 50 states; with DC they are "state or DC",
# any other declared code (or none) is a territory.
STATE_CODES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
)
HOME_CODES = STATE_CODES + ("DC",)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def territory_flag(state_abbr="state_abbr", home_codes=HOME_CODES) -> Column:
    """'state or DC' for an exact home code, else 'territory' (NULL included)."""
    is_home = F.coalesce(_col(state_abbr).isin(list(home_codes)), F.lit(False))
    return F.when(is_home, F.lit("state or DC")).otherwise(F.lit("territory"))


def location_class(state_territory="state_territory", tribal="tribal",
                   ruca_urban="ruca_urban") -> Column:
    """Four-way class by first match; NULL when nothing applies."""
    return (F.when(_col(state_territory) == "territory", F.lit("territory"))
            .when(_col(tribal) == "tribal", F.lit("tribal"))
            .when(_col(ruca_urban) == "urban", F.lit("urban nontribal"))
            .when(_col(ruca_urban) == "nonurban", F.lit("nonurban nontribal")))


def report_region(tract_geoid="tract_geoid") -> Column:
    """Map region from the state prefix (first two characters) of a tract id."""
    prefix = F.substring(_col(tract_geoid), 1, 2)
    code = prefix.try_cast("int")
    return (F.when(prefix.isin("72", "78"), F.lit("Puerto Rico & USVI"))
            .when(prefix == "02", F.lit("Alaska"))
            .when(prefix == "15", F.lit("Hawaii"))
            .when(prefix == "60", F.lit("American Samoa"))
            .when(code > 60, F.lit("Guam & Northern Marianas"))
            .otherwise(F.lit("Continental US")))


ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def address_key(text="location_source_value") -> Column:
    """Address key: ASCII letters upper-cased, white-space runs collapsed, ends trimmed.

    Letters outside ASCII are kept as they are, so only case and spacing
    differences collapse.
    """
    upper = F.translate(_col(text), ASCII_LOWER, ASCII_LOWER.upper())
    return F.trim(F.regexp_replace(upper, r"\s+", " "))


# Tier rule sets.  Lower tiers are trusted more; the first matching rule wins.
# cutoff: highest PostGIS rating still in tier 3.  nominatim: whether
# Nominatim results reach tier 4.  tier6: PostGIS above the cut-off gets
# tier 6 instead of 999.  verdict_first: a missing tract verdict forces 999.
TIER_RULES = {
    "best": {"cutoff": 20.0, "nominatim": True, "tier6": False, "verdict_first": True},
    "A": {"cutoff": 20.0, "nominatim": True, "tier6": False, "verdict_first": False},
    "A2": {"cutoff": 10.0, "nominatim": False, "tier6": False, "verdict_first": False},
    "B": {"cutoff": 10.0, "nominatim": True, "tier6": True, "verdict_first": False},
}

# Labels of the best-geocode tiers, as the report prints them.
BEST_TIER_LABELS = {
    1: '1 - Postgis Rating = 0',
    2: '2 - Degauss Precision = "range"',
    3: '3 - Postgis Rating <= 20',
    4: '4 - Nominatim',
    5: '5 - Degauss Precision = "street"',
    999: '999 - None',
}

UNRESOLVED_TIER = 999


def tier(rules: str = "best", geocoder="geocoder", rating="postgis_rating",
         precision="degauss_precision", verdict="gc_tract_correct",
         cutoff: float | None = None) -> Column:
    """Tier number of a comparison row under a named rule set."""
    spec = dict(TIER_RULES[rules])
    if cutoff is not None:
        spec["cutoff"] = cutoff
    g, r, p = _col(geocoder), _col(rating), _col(precision)
    chain = None

    def add(cond, value):
        nonlocal chain
        cond = F.coalesce(cond, F.lit(False))
        chain = F.when(cond, F.lit(value)) if chain is None else chain.when(cond, F.lit(value))

    if spec["verdict_first"]:
        add(_col(verdict).isNull(), UNRESOLVED_TIER)
    add((g == "postgis") & (r == 0), 1)
    add((g == "degauss") & (p == "range"), 2)
    add((g == "postgis") & (r <= spec["cutoff"]), 3)
    if spec["nominatim"]:
        add(g == "nominatim", 4)
    add((g == "degauss") & (p == "street"), 5)
    if spec["tier6"]:
        add((g == "postgis") & (r > spec["cutoff"]), 6)
    return chain.otherwise(F.lit(UNRESOLVED_TIER)).cast("int")


def best_tier_label(tier_col="tier") -> Column:
    t = _col(tier_col)
    chain = None
    for number, label in BEST_TIER_LABELS.items():
        chain = F.when(t == number, F.lit(label)) if chain is None \
            else chain.when(t == number, F.lit(label))
    return chain


def confidence_band(geocoder="geocoder", precision="degauss_precision",
                    rating="postgis_rating") -> Column:
    """One confidence label across providers, without stray spaces."""
    g, p, r = _col(geocoder), _col(precision), _col(rating)
    postgis = (F.when(r.isNull(), F.lit("postgis"))
               .when(r == 0, F.lit("postgis - Rating = 0"))
               .when(r <= 20, F.lit("postgis - Rating ∈ (0,20]"))
               .otherwise(F.lit("postgis - Rating > 20")))
    degauss = F.when(p.isNull(), F.lit("degauss")).otherwise(
        F.trim(F.concat(F.lit("degauss "), p)))
    return (F.when(g == "postgis", postgis)
            .when(g == "degauss", degauss)
            .otherwise(g))


def multiplicity(count_col) -> Column:
    return F.when(_col(count_col) == 1, F.lit("Single")).otherwise(F.lit("Multiple"))
