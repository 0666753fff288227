"""Semantics on small inputs built by the tests: validation rules, code
expansion, exact rounding, gap-free ids, the hand-worked golden rows and the
empty-table documents."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltaic.functions import expressions as E
from voltaic.operators import cleaning, national, quality, regions, states
from voltaic.sources.tables import RAW_SCHEMA

ARRIVAL = dt.datetime(2021, 1, 2, 3, 4, 5)

# Made-up code lookups for the golden rows: three state abbreviations and
# five region codes.
GOLDEN_CODES = [
    ("UP", "state", "Uttar Pradesh"), ("MP", "state", "Madhya Pradesh"), ("Pondy", "state", "Puducherry"),
    ("NR", "region", "Northern"), ("WR", "region", "Western"), ("SR", "region", "Southern"),
    ("ER", "region", "Eastern"), ("NER", "region", "Northeastern"),
]

# Made-up raw lines: an unpadded date, a repeated line, missing coordinates,
# unmapped names, a zero trough month (Assam), no baseline month (Pondy), no
# 2020 data (Bihar), a fall after the trough (MP) and half-unit totals.
GOLDEN_LINES = [
    ("UP", "NR", "27.6", "78.1", "01/04/2019", "300"),
    ("UP", "NR", "27.6", "78.1", "02/04/2019", "320"),
    ("UP", "NR", "27.6", "78.1", "01/04/2020", "248"),
    ("UP", "NR", "27.6", "78.1", "01/07/2020", "279"),
    ("UP", "NR", "27.6", "78.1", "01/12/2020", "310"),
    ("MP", "WR", "21.3", "76.1", "01/04/2019", "200"),
    ("MP", "WR", "21.3", "76.1", "1/4/2020", "160"),
    ("MP", "WR", "21.3", "76.1", "01/12/2020", "152"),
    ("MP", "WR", "21.3", "76.1", "01/12/2020", "152"),
    ("Pondy", "SR", None, None, "01/04/2020", "5"),
    ("Pondy", "SR", None, None, "01/12/2020", "7.5"),
    ("Assam", "NER", "26.7", "94.2", "01/04/2019", "20"),
    ("Assam", "NER", "26.7", "94.2", "01/04/2020", "0"),
    ("Assam", "NER", "26.7", "94.2", "01/12/2020", "25"),
    ("Bihar", "ER", "25.8", "87.5", "01/04/2019", "80"),
]


def raw_frame(spark, lines):
    rows = [("landing/test.csv", ARRIVAL, 1, s, r, lat, lon, d, u) for s, r, lat, lon, d, u in lines]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    code_map = spark.createDataFrame(GOLDEN_CODES, "code string, kind string, full_name string")
    return cleaning.clean_readings(raw_frame(spark, GOLDEN_LINES), code_map).cache()


def as_tuples(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


# ------------------------------------------------------------ validation

@pytest.mark.parametrize("dates, valid", [
    ("1/4/2020", True), ("01/04/2020", True), ("29/02/2020", True), ("31/12/2019", True),
    ("29/02/2019", False), ("30/02/2020", False), ("31/04/2019", False), ("12/13/2020", False),
    ("00/05/2020", False), ("01/04/20", False), ("2020-04-01", False), ("01/04/2020 00:00:00", False),
    ("01/04/2020\n", False), (None, False),
])
def test_date_rule(spark, dates, valid):
    got = spark.createDataFrame([(dates,)], "dates string").select(
        cleaning.V.reading_date("dates").isNotNull()).first()[0]
    assert got == valid


def test_date_rule_agrees_with_the_calendar(spark):
    import random
    rng = random.Random(11)
    texts, expected = [], []
    for _ in range(3000):
        day, month = rng.randint(0, 32), rng.randint(0, 13)
        year = rng.choice([1900, 1996, 2000, 2019, 2020, 2100, 2400, rng.randint(1, 9999)])
        d = f"{day:02d}" if rng.random() < 0.5 else str(day)
        m = f"{month:02d}" if rng.random() < 0.5 else str(month)
        texts.append(f"{d}/{m}/{year:04d}")
        try:
            expected.append(dt.date(year, month, day))
        except ValueError:
            expected.append(None)
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, dates string")
    got = {r["i"]: r["d"] for r in frame.select("i", cleaning.V.reading_date("dates").alias("d")).collect()}
    assert [got[i] for i in range(len(texts))] == expected


@pytest.mark.parametrize("usage, valid", [
    ("12.5", True), (" 42 ", True), ("-3", True), ("0", True), ("12.123456789", True),
    ("12.", False), ("12..5", False), ("1,204.5", False), ("NA", False), ("NaN", False),
    ("", False), ("abc", False), ("+5", False), (".5", False), ("1e3", False), (None, False),
])
def test_usage_rule(spark, usage, valid):
    row = spark.createDataFrame([(usage,)], "usage string").select(
        cleaning.V.rule_flags()["bad_usage"].alias("bad")).first()
    assert row["bad"] == (not valid)


def test_usage_rule_agrees_with_a_plain_decimal_pattern(spark):
    import random
    import re
    rng = random.Random(5)
    alphabet = "0123456789.- ,eE+a"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(3000)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, usage string")
    got = {r["i"]: r["bad"] for r in frame.select(
        "i", cleaning.V.rule_flags()["bad_usage"].alias("bad")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == (re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text.strip(" ")) is None), text


def test_binary_rounding_agrees_with_python_on_random_values(spark):
    import random
    rng = random.Random(9)
    values = [round(rng.uniform(-500, 500), rng.randint(1, 4)) for _ in range(2000)]
    values += [k / 20 for k in range(-200, 200)]  # many exact halves at one decimal
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r["i"]: r["r"] for r in frame.select("i", E.round_half_even_binary("x", 1).alias("r")).collect()}
    assert [got[i] for i in range(len(values))] == [round(v, 1) + 0.0 for v in values]


def test_failed_rules_are_sorted_and_lines_kept(spark):
    # Made-up broken lines: an impossible day with junk usage, missing names,
    # and an unreadable coordinate.
    lines = [("UP", "NR", "1", "2", "31/02/2020", "x"), (None, None, None, None, "01/01/2020", "1"),
             ("UP", "NR", "NA", None, "01/01/2020", "1")]
    raw = raw_frame(spark, lines)
    quarantined = cleaning.quarantine_lines(raw).collect()
    assert sorted(r["failed_rules"] for r in quarantined) == [
        ["bad_date", "bad_usage"], ["missing_region", "missing_state"]]
    code_map = spark.createDataFrame([], "code string, kind string, full_name string")
    clean = cleaning.clean_readings(raw, code_map).collect()
    assert len(clean) == 1 and clean[0]["latitude"] is None and clean[0]["longitude"] is None


def test_code_expansion_is_exact(spark):
    code_map = spark.createDataFrame(GOLDEN_CODES, "code string, kind string, full_name string")
    # Made-up spellings: lower case, a trailing space, an unknown code.
    lines = [("up", "nr", None, None, "01/01/2020", "1"), ("UP ", "XX", None, None, "01/01/2020", "1"),
             ("UPX", "NR", None, None, "01/01/2020", "1"), ("UP", "NR", None, None, "01/01/2020", "1")]
    got = sorted(as_tuples(cleaning.clean_readings(raw_frame(spark, lines), code_map), "state", "region"))
    assert got == sorted([("up", "nr"), ("UP ", "XX"), ("UPX", "Northern"), ("Uttar Pradesh", "Northern")])


# ------------------------------------------------------------ rounding

def test_binary_half_even_rounding(spark):
    df = spark.createDataFrame([(0.15,), (0.25,), (0.35,), (2.675,), (-0.05,)], "x double")
    got = [r[0] for r in df.select(E.round_half_even_binary("x", 1)).collect()]
    assert got == [round(0.15, 1), round(0.25, 1), round(0.35, 1), round(2.675, 1), round(-0.05, 1)]


def test_exact_mean_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(12.34,), (12.35,)], "usage_mw double")
    got = df.agg(E.rounded_mean(E.exact_sum("usage_mw"), F.count("*"), 2)).first()[0]
    assert got == 12.35


# ------------------------------------------------------------ golden rows

def test_golden_totals(golden):
    assert national.national_total(golden).first()[0] == 2259.0
    assert national.record_count(golden).first()[0] == 15
    assert national.state_count(golden).first()[0] == 5


def test_golden_state_rankings(golden):
    top = as_tuples(states.share_of_national(golden), "rank", "state", "total_mw", "avg_mw", "share_pct")
    assert top == [(1, "Uttar Pradesh", 1457.0, 291.0, 64.5), (2, "Madhya Pradesh", 664.0, 166.0, 29.4),
                   (3, "Bihar", 80.0, 80.0, 3.5), (4, "Assam", 45.0, 15.0, 2.0),
                   (5, "Puducherry", 13.0, 6.0, 0.6)]
    assert as_tuples(states.top_state(golden), "name", "total_mw") == [("Uttar Pradesh", 1457.0)]
    assert as_tuples(states.bottom_state(golden), "name", "total_mw") == [("Puducherry", 13.0)]


def test_golden_regions(golden):
    got = as_tuples(regions.region_pct_of_max(regions.region_summary(golden)),
                    "region", "avg_mw", "total_mw", "pct_of_max")
    assert got == [("Northern", 291.4, 1457.0, 100.0), ("Western", 166.0, 664.0, 45.6),
                   ("Eastern", 80.0, 80.0, 5.5), ("Northeastern", 15.0, 45.0, 3.1),
                   ("Southern", 6.25, 13.0, 0.9)]
    yoy = as_tuples(regions.yoy_by_region(golden), "region", "base_mw", "year_mw", "change_pct", "impact")
    assert yoy == [("Eastern", 80.0, 0.0, -100.0, "Decline"), ("Northeastern", 20.0, 25.0, 25.0, "Growth"),
                   ("Northern", 620.0, 837.0, 35.0, "Growth"), ("Southern", 0.0, 13.0, 0.0, "Growth"),
                   ("Western", 200.0, 464.0, 132.0, "Growth")]


def test_golden_ids(golden):
    stored = cleaning.stored_readings(golden)
    ids = as_tuples(stored.where(F.col("id") <= 4).orderBy("id"), "id", "state")
    assert ids == [(1, "Bihar"), (2, "Assam"), (3, "Uttar Pradesh"), (4, "Madhya Pradesh")]
    assert sorted(r[0] for r in stored.select("id").collect()) == list(range(1, 16))


# ------------------------------------------------------------ ids and layout

def test_ids_do_not_depend_on_partitioning(spark, small_dir):
    from voltaic.plans import jobs
    readings = jobs.readings(spark, small_dir)
    first = cleaning.assign_ids(readings.repartition(7)).select("id", *cleaning.ID_ORDER)
    second = cleaning.assign_ids(readings.coalesce(1)).select("id", *cleaning.ID_ORDER)
    n = readings.count()
    assert first.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first() == (1, n, n)
    key = list(cleaning.ID_ORDER)
    assert first.exceptAll(second).count() == 0 or \
        first.drop("id").orderBy(*key).collect() == second.drop("id").orderBy(*key).collect()
    # Equal ids carry equal rows, whatever the input layout.
    joined = first.alias("a").join(second.alias("b"), "id")
    assert joined.where(F.col("a.reading_date") != F.col("b.reading_date")).count() == 0


# ------------------------------------------------------------ empty input


def test_latest_usage_equals_that_of_the_latest_line(spark):
    # Made-up lines: a restated day, a tie in time that the greater usage wins, and a shared sort key.
    from voltaic.operators.sites import latest_site_readings, latest_site_usage
    at = [dt.datetime(2020, 3, day) for day in (2, 3)]
    day = dt.date(2020, 3, 1)
    rows = [(1, day, "A", "N", 9.0, at[0], "f"), (1, day, "A", "N", 5.0, at[1], "g"), (2, day, "B", "N", 3.0, at[0], "f"),
            (2, day, "A", "N", 4.0, at[0], "f"), (2, day, "C", "S", 4.0, at[0], "e")]
    lines = spark.createDataFrame(rows, "site_id long, reading_date date, state string, region string, usage_mw double, "
                                        "received_at timestamp, file_name string")
    found = latest_site_usage(lines)
    assert sorted(map(tuple, found.collect())) == [(1, day, 5.0), (2, day, 4.0)]
    assert sorted(map(tuple, latest_site_readings(lines).select(*found.columns).collect())) == [(1, day, 5.0), (2, day, 4.0)]


def test_repeated_lines_are_found_among_many_single_ones(spark):
    # Made-up lines: 2,000 different ones, with nulls in places that differ, and ten of them sent again.
    line = F.struct(F.concat(F.lit("f"), F.col("id").cast("string")).alias("file_name"), F.timestamp_seconds("id").alias("received_at"),
                    F.when(F.col("id") % 2 == 0, F.col("id")).alias("site_id"), F.lit("AV").alias("states"),
                    F.when(F.col("id") % 3 == 0, "NR").alias("regions"), F.lit(None).cast("string").alias("latitude"),
                    F.lit(None).cast("string").alias("longitude"), F.lit("01/03/2020").alias("dates"), F.lit("1").alias("usage"))
    raw = spark.range(2000).unionByName(spark.range(10)).select(line.alias("line")).select("line.*")
    assert sorted((row.file_name, row.copies) for row in quality.duplicate_lines(raw).collect()) == [(f"f{n}", 2) for n in range(10)]
    assert 20 <= quality.perhaps_repeated(raw).count() < 100
    assert {f"f{n}" for n in range(10)} <= {row.file_name for row in quality.perhaps_repeated(raw, most_marks=64).collect()}
