"""Stored tables and streams: snapshots survive failed loads, strict loads are
all-or-nothing, streams resume after the last committed batch without loss
or duplication, and plans push filters to the scan."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltaic.operators import cleaning
from voltaic.operators.sites import latest_site_readings
from voltaic.plans import jobs, materialize
from voltaic.sources import store
from voltaic.sources.tables import RAW_SCHEMA
from voltaic.streaming import feeds

CODES = [("NR", "region", "Northern"), ("AV", "state", "Avelora")]


def t(day: int, hour: int = 6) -> dt.datetime:
    return dt.datetime(2020, 3, 1, hour) + dt.timedelta(days=day)


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture()
def code_map(spark):
    return spark.createDataFrame(CODES, "code string, kind string, full_name string")


# Made-up deliveries: three files, each a day's lines from two sites, with a
# restated value, a repeated line, an invalid usage and a zero reading.
FILES = {
    "f1.csv": [("f1.csv", t(1), 1, "AV", "NR", None, None, "01/03/2020", "10.5"),
               ("f1.csv", t(1), 2, "AV", "NR", None, None, "01/03/2020", "0"),
               ("f1.csv", t(1), 2, "AV", "NR", None, None, "01/03/2020", "0")],
    "f2.csv": [("f2.csv", t(2), 1, "AV", "NR", None, None, "01/03/2020", "12.5"),
               ("f2.csv", t(2), 3, "Kestria", "NR", None, None, "02/03/2020", "abc"),
               ("f2.csv", t(2), 2, "AV", "NR", None, None, "01/03/2020", "0")],
    "f3.csv": [("f3.csv", t(40), 1, "AV", "NR", None, None, "02/03/2020", "7"),
               ("f3.csv", t(40), None, "AV", "NR", None, None, "02/03/2020", "8")],
}


def land(spark, folder, names):
    for name in names:
        lines_frame(spark, FILES[name]).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


def stream_of(spark, folder):
    return feeds.raw_line_stream(spark, f"{folder}/*", file_glob="*.parquet", max_files=1)


# ------------------------------------------------------------ CSV exports

def test_csv_export_is_read_by_column_name(spark, code_map, tmp_path):
    from voltaic.sources.tables import read_raw_csv
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up export with reordered columns, an extra column and text tokens.
    (folder / "export.csv").write_text(
        "Usage,Extra,Dates,Regions,States,longitude,latitude\n"
        "12.5,x,1/4/2020,NR,AV,78.1,27.6\n"
        "NA,y,02/04/2020,NR,AV,,\n")
    raw = read_raw_csv(spark, str(folder))
    assert raw.columns == ["file_name", "received_at", "site_id", "states", "regions",
                           "latitude", "longitude", "dates", "usage"]
    clean = cleaning.clean_readings(raw, code_map).collect()
    assert [(r["reading_date"], r["state"], r["region"], r["usage_mw"], r["latitude"]) for r in clean] == [
        (dt.date(2020, 4, 1), "Avelora", "Northern", 12.5, 27.6)]
    assert cleaning.quarantine_lines(raw).first()["failed_rules"] == ["bad_usage"]
    (folder / "broken.csv").write_text("Usage,Dates\n1,1/1/2020\n")
    with pytest.raises(ValueError):
        read_raw_csv(spark, str(folder / "broken.csv"))


def test_csv_files_bind_columns_by_their_own_header(spark, code_map, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up exports: other column orders, a quoted line break, missing-value spellings.
    (folder / "a.csv").write_text("Dates,States,Regions,Usage,latitude,longitude\n1/4/2020,AV,NR,1.5,2,3\n")
    (folder / "b.csv").write_text('longitude,Usage,Regions,latitude,States,Dates\n3,2.5,NR,2,"A, ""b""\nc",2/4/2020\n'
                                  "3,4,NR,2,NA,3/4/2020\n")
    stored = jobs.load_readings_from_csv(spark, str(folder), code_map).orderBy("id").collect()
    assert [(r["id"], r["state"], r["region"], r["usage_mw"], r["latitude"], r["longitude"]) for r in stored] == [
        (1, "Avelora", "Northern", 1.5, 2.0, 3.0), (2, 'A, "b"\nc', "Northern", 2.5, 2.0, 3.0)]


def test_csv_text_is_parsed_once(spark, tmp_path):
    from voltaic.sources.tables import read_raw_csv
    # Made-up export; the load reads its lines several times.
    (tmp_path / "a.csv").write_text("Dates,States,Regions,Usage,latitude,longitude\n1/4/2020,AV,NR,1.5,,\n")
    raw = read_raw_csv(spark, str(tmp_path / "a.csv"))
    assert [(row["usage"], row["latitude"]) for row in raw.collect()] == [("1.5", None)]
    assert "Scan csv" not in raw._jdf.queryExecution().executedPlan().toString()


def test_summary_is_written_to_the_given_path(spark, small_dir, tmp_path):
    path = str(tmp_path / "summary")
    given = jobs.summary_json_export(spark, small_dir, path).first()["json"]
    assert spark.read.text(path).first()["value"] == given


# ------------------------------------------------------------ the clean table

def test_clean_table_is_written_in_landed_order(spark, code_map, tmp_path):
    # Made-up lines, newest first: a task that sorted them would have to hold its whole split.
    days = ["04/03/2020", "03/03/2019", "02/03/2018", "01/03/2017"] * spark.sparkContext.defaultParallelism
    raw = lines_frame(spark, [("f.csv", t(1), 1, "AV", "NR", None, None, day, "1") for day in days])
    snapshot = materialize.write_clean_readings(spark, raw, code_map, str(tmp_path / "clean"))
    stored = store.read_snapshot(spark, snapshot, schema=materialize.CLEAN_SCHEMA)
    files = stored.groupBy(F.input_file_name()).agg(F.collect_list(F.year("reading_date")).alias("years")).collect()
    assert [year for row in files for year in row["years"]] == [2020, 2019, 2018, 2017] * spark.sparkContext.defaultParallelism


# ------------------------------------------------------------ snapshots and loads


# ------------------------------------------------------------ streams

def test_incremental_load_resumes_without_loss_or_duplication(spark, code_map, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, ["f1.csv", "f2.csv"])
    feeds.incremental_load(stream_of(spark, landing), code_map, out, ckpt)
    feeds.incremental_load(stream_of(spark, landing), code_map, out, ckpt)  # restart, nothing new
    assert feeds.loaded_readings(spark, out).count() == 5
    land(spark, landing, ["f3.csv"])
    feeds.incremental_load(stream_of(spark, landing), code_map, out, ckpt)
    got = feeds.loaded_readings(spark, out)
    expected = cleaning.clean_readings(lines_frame(spark, sum(FILES.values(), [])), code_map, keep=("file_name",))
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    quarantined = feeds.read_batches(spark, out, "quarantine", cleaning.quarantine_lines(
        lines_frame(spark, FILES["f2.csv"])).schema)
    assert quarantined.count() == 1


def test_replayed_batch_adds_nothing(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    rows = lines_frame(spark, FILES["f1.csv"])
    feeds.write_batch({"lines": rows}, out, 3)
    feeds.write_batch({"lines": rows}, out, 3)  # the same micro-batch, replayed
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        # The run stops after the data is written and before the marker is.
        stopped.setattr(store, "touch", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        feeds.write_batch({"lines": rows}, out, 4)
    assert feeds.read_batches(spark, out, "lines", RAW_SCHEMA).count() == 3
    feeds.write_batch({"lines": rows}, out, 4)
    assert feeds.read_batches(spark, out, "lines", RAW_SCHEMA).count() == 6


def test_registered_streams_read_part_files_and_resume(spark, code_map, tmp_path):
    data = str(tmp_path / "data")
    code_map.write.parquet(f"{data}/code_map.parquet")
    lines_frame(spark, FILES["f1.csv"] + FILES["f2.csv"]).repartition(2).write.parquet(f"{data}/usage_raw.parquet")
    assert jobs.incremental_load_by_file(spark, data).count() == 5
    assert jobs.incremental_load_by_file(spark, data).count() == 5  # nothing new
    lines_frame(spark, FILES["f3.csv"]).coalesce(1).write.mode("append").parquet(f"{data}/usage_raw.parquet")
    assert jobs.incremental_load_by_file(spark, data).count() == 7
    current = {(r["site_id"], r["reading_date"].day): r["usage_mw"]
               for r in jobs.upsert_latest_readings(spark, data).collect()}
    assert current == {(1, 1): 12.5, (2, 1): 0.0, (1, 2): 7.0}
    # Loads of three days; the second restates site 1's value.
    summary = {r["load_date"].day: tuple(r)[1:] for r in jobs.readings_data_quality_summary(spark, data).collect()}
    assert summary == {2: (3, 3, 0, 1, 0), 3: (3, 2, 1, 0, 1), 10: (2, 2, 0, 0, 0)}


def test_a_new_load_adds_its_row(spark, code_map, tmp_path, monkeypatch):
    data = str(tmp_path / "data")
    code_map.write.parquet(f"{data}/code_map.parquet")
    lines_frame(spark, FILES["f1.csv"] + FILES["f2.csv"]).coalesce(1).write.parquet(f"{data}/usage_raw.parquet")
    first = sorted(jobs.readings_data_quality_summary(spark, data).collect())
    computed = []
    whole = jobs.Q.readings_data_quality_summary
    monkeypatch.setattr(jobs.Q, "readings_data_quality_summary",
                        lambda *args: computed.append(whole(*args).count()) or whole(*args))
    assert sorted(jobs.readings_data_quality_summary(spark, data).collect()) == first and not computed
    # Restates a value of the first load's site-day.
    late = [("f4.csv", t(50), 1, "AV", "NR", None, None, "01/03/2020", "9"), *FILES["f3.csv"]]
    lines_frame(spark, late).coalesce(1).write.mode("append").parquet(f"{data}/usage_raw.parquet")
    second = sorted(jobs.readings_data_quality_summary(spark, data).collect())
    assert second[:2] == first and [tuple(r)[1:] for r in second[2:]] == [(2, 2, 0, 0, 0), (1, 1, 0, 0, 1)] and computed == [2]
    assert sorted(jobs.readings_data_quality_summary(spark, data, since=second[1].load_date).collect()) == second
    assert computed == [2, 3]


def test_clean_table_follows_replaced_nested_files(spark, code_map, tmp_path):
    data = tmp_path / "data"
    code_map.write.parquet(f"{data}/code_map.parquet")
    nested = data / "usage_raw.parquet" / "day=1"
    line = FILES["f1.csv"][0][:-1]
    lines_frame(spark, [(*line, "10")]).coalesce(1).write.parquet(str(nested))
    assert jobs.national_total(spark, str(data)).first()[0] == 10
    part = next(nested.glob("*.parquet"))
    lines_frame(spark, [(*line, "20")]).coalesce(1).write.parquet(str(tmp_path / "new"))
    part.write_bytes(next((tmp_path / "new").glob("*.parquet")).read_bytes())
    next(nested.glob(".*.parquet.crc")).write_bytes(next((tmp_path / "new").glob(".*.parquet.crc")).read_bytes())
    assert jobs.national_total(spark, str(data)).first()[0] == 20


def test_upsert_keeps_latest_value_in_any_merge_order(spark, code_map, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, ["f1.csv", "f2.csv", "f3.csv"])
    feeds.upsert_latest(stream_of(spark, landing), code_map, out, ckpt)
    current = {(r["site_id"], r["reading_date"].day): r["usage_mw"]
               for r in feeds.current_site_values(spark, out).collect()}
    assert current == {(1, 1): 12.5, (2, 1): 0.0, (1, 2): 7.0}
    versions = cleaning.clean_readings(lines_frame(spark, sum(FILES.values(), [])).where("site_id is not null"), code_map,
                                       keep=("site_id", "received_at", "file_name"))
    forward = latest_site_readings(versions).collect()
    backward = latest_site_readings(versions.orderBy(F.desc("received_at")).coalesce(1)).collect()
    assert sorted(forward) == sorted(backward)


def test_rewritten_landing_folder_adds_nothing(spark, code_map, tmp_path):
    data = str(tmp_path / "data")
    code_map.write.parquet(f"{data}/code_map.parquet")
    everything = lines_frame(spark, sum(FILES.values(), []))
    streams = (jobs.incremental_load_by_file, jobs.streaming_monthly_totals, jobs.streaming_state_day_totals,
               jobs.streaming_zero_usage_alerts, jobs.upsert_latest_readings)
    everything.where("file_name <> 'f3.csv'").repartition(2).write.parquet(f"{data}/usage_raw.parquet")
    for stream in streams:
        stream(spark, data)
    # The folder is written anew with the same lines, one more repeat of a line, and another delivery.
    more = everything.unionByName(lines_frame(spark, FILES["f1.csv"][:1]))
    more.repartition(3).write.mode("overwrite").parquet(f"{data}/usage_raw.parquet")
    after = [sorted(stream(spark, data).collect()) for stream in streams]
    fresh = str(tmp_path / "fresh")
    code_map.write.parquet(f"{fresh}/code_map.parquet")
    more.write.parquet(f"{fresh}/usage_raw.parquet")
    assert after == [sorted(stream(spark, fresh).collect()) for stream in streams]
    assert len(after[0]) == 8


def test_merge_rewrites_only_touched_groups(spark, code_map, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # Made-up deliveries: the second one restates a day of March and leaves April alone.
    for n, dates in enumerate([("01/03/2020", "01/04/2020"), ("01/03/2020",)]):
        rows = [(f"{n}.csv", t(n), 1, "AV", "NR", None, None, date, str(n + 1)) for date in dates]
        lines_frame(spark, rows).coalesce(1).write.parquet(f"{landing}/{n}")
        feeds.upsert_latest(stream_of(spark, landing), code_map, out, ckpt)
    first, second = sorted((tmp_path / "out" / "current").iterdir())
    assert len(list(first.glob("group=*"))) == 2 and [g.name[:13] for g in second.glob("group=*")] == ["group=2020-03"]
    assert {r.reading_date.month: r.usage_mw for r in feeds.current_site_values(spark, out).collect()} == {3: 2.0, 4: 1.0}


def test_zero_alerts_are_emitted_once(spark, code_map, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, ["f1.csv"])
    feeds.zero_usage_alerts_stream(stream_of(spark, landing), code_map, out, ckpt)
    land(spark, landing, ["f2.csv"])
    feeds.zero_usage_alerts_stream(stream_of(spark, landing), code_map, out, ckpt)
    alerts = feeds.zero_usage_alerts_table(spark, out).collect()
    assert len(alerts) == 1
    assert (alerts[0]["site_id"], alerts[0]["alert_at"], alerts[0]["lines"]) == (2, t(1), 3)
    assert [r.lines for r in feeds.read_batches(spark, out, "raised", feeds.ALERT_SCHEMA).collect()] == [2]


def test_state_day_totals_split_late_lines(spark, code_map, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(spark, landing, ["f1.csv", "f2.csv", "f3.csv"])
    feeds.state_day_totals_stream(stream_of(spark, landing), code_map, out, ckpt)
    got = {(r["state"], r["reading_date"].day): (r["accepted"], r["total_mw"], r["dropped_late"])
           for r in feeds.state_day_totals_table(spark, out).collect()}
    assert got == {("Avelora", 1): (5, 23.0, 0), ("Avelora", 2): (0, None, 2)}
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{out}/late").count() == 2


def test_state_day_totals_parse_lines_once(spark, code_map, tmp_path, monkeypatch):
    plans, write = [], feeds.write_batch

    def seen(tables, *rest):
        plans.extend(tables[name]._jdf.queryExecution().toString() for name in ("partials", "late"))
        write(tables, *rest)

    monkeypatch.setattr(feeds, "write_batch", seen)
    land(spark, str(tmp_path / "landing"), ["f1.csv"])
    feeds.state_day_totals_stream(stream_of(spark, tmp_path / "landing"), code_map, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert len(plans) == 2 and not any("RLIKE" in plan.upper() for plan in plans)


def test_monthly_totals_stream_equals_batch(spark, small_dir):
    got = jobs.streaming_monthly_totals(spark, small_dir)
    readings = jobs.readings(spark, small_dir)
    expected = (readings.groupBy(F.date_format("reading_date", "yyyy-MM").alias("year_month"))
                .agg(F.sum(F.col("usage_mw").cast("decimal(38,9)")).cast("double").alias("total_mw"),
                     F.count("*").alias("readings"), F.count_distinct("state").alias("states")))
    assert sorted(got.collect()) == sorted(expected.collect())
