"""Repair what lines say about their place: misspelled states and regions, and
missing site ids.

Spellings repeat over and over, so only the distinct ones are compared; lines
then look theirs up. Only lines whose spelling names no place meet the site
registry, and only lines without a site id look for one.
"""

from __future__ import annotations

import unicodedata
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions import validation as V
from voltaic.operators import cleaning
from voltaic.sources.store import stored

PLACES = (("state", "states"), ("region", "regions"))


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without outer spaces, composed (NFC) and in lower case; Spark itself cannot compose."""
    return names.map(lambda name: unicodedata.normalize("NFC", name.strip(" ")).lower(), na_action="ignore")


def proper_names(spellings: DataFrame, names: DataFrame, codes: DataFrame) -> DataFrame:
    """Map each distinct ``spelling`` to its proper ``name``, or to null.

    ``names`` has proper ``name`` values, ``codes`` has ``code`` and ``full_name``. A
    code's exact spelling comes first, then a name that reads alike, then a code
    that does; of several, the smallest name.
    """
    exact = codes.groupBy(F.col("code").alias("spelling")).agg(F.min("full_name").alias("by_code"))
    names = names.unionByName(codes.select(F.col("full_name").alias("name"))).distinct()
    alike = names.groupBy(plain_name("name").alias("plain")).agg(F.min("name").alias("by_name"))
    alike_code = codes.groupBy(plain_name("code").alias("plain")).agg(F.min("full_name").alias("by_plain_code"))
    return (spellings.withColumn("plain", plain_name("spelling")).join(exact, "spelling", "left")
            .join(alike, "plain", "left").join(alike_code, "plain", "left")
            .select("spelling", F.coalesce("by_code", "by_name", "by_plain_code").alias("name")))


def repair_place_names(raw: DataFrame, code_map: DataFrame, registry: DataFrame) -> DataFrame:
    """Every valid line with its proper state and region, and whether its site told them.

    Keeps all columns of ``raw`` and adds those of readings. A place whose spelling
    names none is that of the line's site, else null. The distinct spellings are
    stored once in between.
    """
    lines = cleaning.valid_lines(raw)
    for place, column in PLACES:
        codes = code_map.where(F.col("kind") == place)
        names = stored(proper_names(raw.select(F.col(column).alias("spelling")).distinct(),
                                    registry.select(F.col(place).alias("name")), codes), "spellings")
        lines = lines.join(names.select(F.col("spelling").alias(column), F.col("name").alias(place)), column, "left")
    sites = registry.groupBy("site_id").agg(*[F.min(place).alias(f"site_{place}") for place, _ in PLACES])
    named = F.col("state").isNotNull() & F.col("region").isNotNull()
    columns = [c for c in lines.columns if c not in ("state", "region")]
    known = lines.where(named).select(*columns, "state", "region", F.lit(False).alias("state_from_site"),
                                      F.lit(False).alias("region_from_site"))
    asked = lines.where(~named).join(sites, "site_id", "left").select(
        *columns, *[F.coalesce(place, f"site_{place}").alias(place) for place, _ in PLACES],
        *[(F.col(place).isNull() & F.col(f"site_{place}").isNotNull()).alias(f"{place}_from_site") for place, _ in PLACES])
    return known.unionByName(asked)


def recover_site_ids(repaired: DataFrame, registry: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find the site of every line that was sent without one.

    ``repaired`` holds lines with repaired places. A site fits a line if it agrees
    in gateway and in whatever the line tells of coordinates, state and region.
    Sites are counted once for each choice of told facts, so a line finds the
    number of fitting sites in one lookup and never meets the sites one by one.
    """
    facts = (("latitude", "longitude"), ("state",), ("region",))
    keys = ["gateway", *(column for fact in facts for column in fact)]
    sites = registry.select("site_id", *keys)
    choices = F.array(*[F.struct(F.lit(n).alias("told"), *[
        (F.col(c) if told else F.lit(None).cast(sites.schema[c].dataType)).alias(c)
        for told, fact in zip(choice, facts) for c in fact])
        for n, choice in enumerate(product((False, True), repeat=len(facts)))])
    fitting = (sites.select("site_id", "gateway", F.inline(choices)).groupBy("told", *keys)
               .agg(F.count("*").alias("fitting_sites"), F.min("site_id").alias("site_id")))
    gateways = manifest.groupBy("file_name").agg(F.min("gateway").alias("gateway"))
    latitude, longitude = V.coordinate("latitude"), V.coordinate("longitude")
    located = latitude.isNotNull() & longitude.isNotNull()
    told = 4 * located.cast("int") + 2 * F.col("state").isNotNull().cast("int") + F.col("region").isNotNull().cast("int")
    lines = (repaired.where(F.col("site_id").isNull()).join(gateways, "file_name", "left")
             .select("file_name", "received_at", "reading_date", "usage_mw", told.alias("told"), "gateway",
                     F.when(located, latitude).alias("latitude"), F.when(located, longitude).alias("longitude"),
                     "state", "region"))
    # Facts that a line does not tell are null on both sides and must match as such.
    same = [lines[c].eqNullSafe(fitting[c]) for c in keys[1:]]
    found = lines.join(fitting, [lines.told == fitting.told, lines.gateway == fitting.gateway, *same], "left")
    return found.select(lines.file_name, lines.received_at, lines.reading_date, lines.usage_mw,
                        F.coalesce(fitting.fitting_sites, F.lit(0)).alias("fitting_sites"),
                        F.when(fitting.fitting_sites == 1, fitting.site_id).alias("site_id"))


# ---------------------------------------------------------------- reference SQL

def _repaired_sql(place: str, column: str) -> str:
    """DuckDB text: the spelled name of a line's place."""
    plain = "lower(nfc_normalize(trim({}, ' ')))"
    names = f"(SELECT {place} AS name FROM site_registry UNION SELECT full_name FROM code_map WHERE kind = '{place}')"
    return f"""coalesce(
        (SELECT min(full_name) FROM code_map WHERE kind = '{place}' AND code = d.{column}),
        (SELECT min(name) FROM {names} WHERE {plain.format('name')} = {plain.format('d.' + column)}),
        (SELECT min(full_name) FROM code_map WHERE kind = '{place}' AND {plain.format('code')} = {plain.format('d.' + column)}))"""


REPAIRED_SQL = cleaning.READINGS_SQL + f"""
, s AS (SELECT states, {_repaired_sql('state', 'states')} AS name FROM (SELECT DISTINCT states FROM _lines) d),
g AS (SELECT regions, {_repaired_sql('region', 'regions')} AS name FROM (SELECT DISTINCT regions FROM _lines) d),
repaired AS (
    SELECT l.*, CAST(trim(l.usage, ' ') AS DOUBLE) AS usage_mw, coalesce(s.name, r.state) AS state,
           coalesce(g.name, r.region) AS region, s.name IS NULL AND r.state IS NOT NULL AS state_from_site,
           g.name IS NULL AND r.region IS NOT NULL AS region_from_site
    FROM _lines l JOIN s ON s.states = l.states JOIN g ON g.regions = l.regions
    LEFT JOIN site_registry r ON r.site_id = l.site_id
    WHERE l.reading_date IS NOT NULL AND l.usage_dec IS NOT NULL)
"""

REPAIR_PLACE_NAMES_SQL = REPAIRED_SQL + """
SELECT site_id, reading_date, state, region, usage_mw, state_from_site, region_from_site FROM repaired
"""

RECOVER_SITE_IDS_SQL = REPAIRED_SQL + """
, q AS (SELECT row_number() OVER () AS n, file_name, received_at, reading_date, usage_mw, state, region,
               TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
        FROM repaired WHERE site_id IS NULL)
SELECT any_value(q.file_name) AS file_name, any_value(q.received_at) AS received_at,
       any_value(q.reading_date) AS reading_date, any_value(q.usage_mw) AS usage_mw, count(r.site_id) AS fitting_sites,
       CASE WHEN count(r.site_id) = 1 THEN min(r.site_id) END AS site_id
FROM q LEFT JOIN delivery_manifest m ON m.file_name = q.file_name
LEFT JOIN site_registry r ON r.gateway = m.gateway
     AND (q.lat IS NULL OR q.lon IS NULL OR (r.latitude = q.lat AND r.longitude = q.lon))
     AND (q.state IS NULL OR r.state = q.state) AND (q.region IS NULL OR r.region = q.region)
GROUP BY q.n
"""
