"""Record, CSV and view sources on inputs written by the tests."""

import json
import os
import tempfile

from farebox import jobs
from farebox.sources import read_records
from farebox.sources.csv import read_csv_strings, read_csv_typed
from farebox.schemas import FHV_TRIPS


def test_records_normalise_names_and_grow_columns(spark):
    base = tempfile.mkdtemp(prefix="farebox-records-")
    # Made-up records: one lacks a field, one has a field of its own, one repeats.
    batches = [
        [{"ID": 7, "Name": "Zoë", "City": " Lund"}, {"ID": 7, "Name": "Zoë", "City": " Lund"}],
        [{"ID": 8, "Name": "12", "Age": 50, "City": "Ystad", "Occupation": "baker"}],
    ]
    for n, batch in enumerate(batches):
        with open(os.path.join(base, f"batch{n}.json"), "w") as f:
            f.write("\n".join(json.dumps(r) for r in batch))
    df = read_records(spark, base)
    assert sorted(df.columns) == ["age", "city", "id", "name", "occupation"]
    rows = sorted(tuple(r) for r in df.select("id", "name", "city").collect())
    assert rows == [(7, "Zoë", " Lund"), (7, "Zoë", " Lund"), (8, "12", "Ystad")]
    assert df.where("occupation IS NULL").count() == 2 and df.agg({"age": "sum"}).first()[0] == 50


def test_csv_typed_and_text_reads_of_odd_lines(spark):
    base = tempfile.mkdtemp(prefix="farebox-csv-")
    header = ",".join(FHV_TRIPS.fieldNames())
    # Made-up lines: a good one, unparseable cells, a short line, an extra field and an empty line.
    lines = [
        header,
        "B00001,2019-01-01 00:10:00,2019-01-01 00:20:00,7,8,,B00001",
        "B00002,2019-02-30 25:61:00,x,N/A,9,1, b00002 ",
        "B00003,2019-01-02 00:00:00",
        "B00004,2019-01-03 00:00:00,,1,5,5,B00004,extra",
        "",
    ]
    with open(os.path.join(base, "fhv.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    typed = {r["dispatching_base_num"]: r for r in read_csv_typed(spark, base, FHV_TRIPS).collect()}
    assert len(typed) == 4
    assert typed["B00001"]["PUlocationID"] == 7 and typed["B00001"]["SR_Flag"] is None
    bad = typed["B00002"]
    assert (bad["pickup_datetime"], bad["dropOff_datetime"], bad["PUlocationID"], bad["DOlocationID"]) == (None, None, None, 9)
    assert bad["Affiliated_base_number"] == " b00002 "
    assert typed["B00003"]["DOlocationID"] is None
    assert typed["B00004"]["Affiliated_base_number"] == "B00004"
    text = {r["dispatching_base_num"]: r for r in read_csv_strings(spark, base, FHV_TRIPS.fieldNames()).collect()}
    assert text["B00002"]["pickup_datetime"] == "2019-02-30 25:61:00" and text["B00002"]["PUlocationID"] == "N/A"


def test_staged_models_are_queryable_as_views(spark, small_root):
    staged = jobs.stage_green_trips(spark, small_root)
    via_sql = spark.sql("SELECT count(*) AS n, count(DISTINCT tripid) AS k FROM stg_green_tripdata").first()
    assert via_sql["n"] == staged.count() == via_sql["k"]


def test_command_line_lists_jobs(capsys):
    from farebox.__main__ import main

    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "monthly_zone_revenue:" in out and "people_merge_upsert:" in out


def test_command_line_runs_a_job_and_writes_its_result(spark, small_root):
    from farebox.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="farebox-cli-"), "zones")
    assert main(["zone_pickup_counts", small_root, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.zone_pickup_counts(spark, small_root).count()


def test_csv_columns_bind_by_each_files_header(spark, tmp_path):
    # Made-up files: the second has its location columns swapped and a line of spaces only.
    names = FHV_TRIPS.fieldNames()
    swapped = [*names[:3], names[4], names[3], *names[5:]]
    (tmp_path / "a.csv").write_text(",".join(names) + "\nB1,,,7,8,,\n")
    (tmp_path / "b.csv").write_text(",".join(swapped) + "\nB2,,,8,7,,\n   \n\n")
    rows = {r[0]: tuple(r)[3:5] for r in read_csv_typed(spark, str(tmp_path), FHV_TRIPS).select(names).collect()}
    assert rows == {"B1": (7, 8), "B2": (7, 8), "   ": (None, None)}


def test_only_the_first_line_of_a_csv_file_is_its_header(spark, tmp_path):
    # Made-up files; one repeats its header in the middle.
    (tmp_path / "a.csv").write_text("id,name\n1,x\nid,name\n2,y\n")
    (tmp_path / "b.csv").write_text("name,id\nz,3\n")
    got = read_csv_strings(spark, str(tmp_path), ["id", "name"]).collect()
    assert sorted(map(tuple, got)) == [("1", "x"), ("2", "y"), ("3", "z"), ("id", "name")]
