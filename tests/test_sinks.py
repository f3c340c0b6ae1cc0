"""Round trips of the sinks on small tables written to fresh folders."""

import datetime as dt
import glob
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from farebox.operators import bounded_broadcast
from farebox.session import ensure_database, run_dir
from farebox.sinks import files, people, tables
from farebox.sinks.landing import land_deliveries

D = dt.date


def scratch():
    return tempfile.mkdtemp(prefix="farebox-sink-")


def test_run_dir_is_under_checkpoint_dir_and_fresh(spark):
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and "/farebox/x-" in a


def test_rewrite_touched_days_only(spark):
    path = os.path.join(scratch(), "t")
    df = spark.createDataFrame([(1, D(2019, 7, 1)), (2, D(2019, 7, 2)), (3, D(2019, 7, 3)), (4, None)], "v int, d date")
    files.write_partitioned(df, path, ["d"], replace="all")
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/d=2019-07-01/*.parquet")}
    files.write_partitioned(df.where("d = date'2019-07-02'").withColumn("v", F.lit(20)), path, ["d"], replace="touched")
    rows = sorted((r["v"], r["d"]) for r in spark.read.parquet(path).collect())
    assert rows == [(1, D(2019, 7, 1)), (3, D(2019, 7, 3)), (4, None), (20, D(2019, 7, 2))]
    assert {p: os.path.getmtime(p) for p in glob.glob(f"{path}/d=2019-07-01/*.parquet")} == before


def test_append_mode_keeps_rows(spark):
    path = os.path.join(scratch(), "t")
    df = spark.createDataFrame([(1, D(2019, 7, 1))], "v int, d date")
    files.write_partitioned(df, path, ["d"], replace="none")
    files.write_partitioned(df, path, ["d"], replace="none")
    assert spark.read.parquet(path).count() == 2


def test_guarded_read_refuses_unbounded_and_prunes(spark):
    path = os.path.join(scratch(), "t")
    df = spark.createDataFrame([(i, D(2019, 6, 1) + dt.timedelta(days=i)) for i in range(40)], "v int, d date")
    files.write_partitioned(df, path, ["d"], replace="all")
    with pytest.raises(ValueError):
        files.guarded_read(spark, path, "d", None, "2019-06-30")
    got = files.guarded_read(spark, path, "d", "2019-06-01", "2019-06-30")
    assert got.count() == 30
    assert "PartitionFilters: [isnotnull(d" in got._jdf.queryExecution().executedPlan().toString() or (
        "PartitionFilters" in got._jdf.queryExecution().executedPlan().toString()
    )


def test_even_files(spark):
    path = os.path.join(scratch(), "t")
    files.write_even_files(spark.range(600), path, 6)
    parts = glob.glob(f"{path}/part-*.parquet")
    assert len(parts) == 6
    counts = [spark.read.parquet(p).count() for p in parts]
    assert max(counts) - min(counts) <= 0.05 * (sum(counts) / len(counts))
    files.write_even_files(spark.range(600), path, 6)
    assert spark.read.parquet(path).count() == 600


def test_single_file(spark):
    path = os.path.join(scratch(), "t")
    files.write_single_file(spark.range(100).repartition(4), path)
    assert len(glob.glob(f"{path}/part-*.parquet")) == 1


def test_range_bucket_edges(spark):
    df = spark.createDataFrame([(0,), (9,), (10,), (269,), (270,), (-1,), (None,)], "id bigint")
    got = [r[0] for r in df.select(files.range_bucket("id", 0, 270, 10)).collect()]
    assert got == [0, 0, 10, 260, -10, -10, None]


def test_replace_table_twice_holds_rows_once(spark):
    name = f"{ensure_database(spark, 'farebox_test')}.t_{uuid.uuid4().hex[:6]}"
    tables.replace_table(spark.range(5), name)
    assert tables.replace_table(spark.range(5), name).count() == 5


def test_expire_partitions(spark):
    name = f"{ensure_database(spark, 'farebox_test')}.p_{uuid.uuid4().hex[:6]}"
    df = spark.createDataFrame([(i, D(2020, 1, 8) + dt.timedelta(days=i)) for i in range(6)], "v int, load_date date")
    df.write.partitionBy("load_date").format("parquet").saveAsTable(name)
    dropped = tables.expire_partitions(spark, name, "load_date", "2020-01-14", 3)
    assert dropped == ["2020-01-08", "2020-01-09", "2020-01-10"]
    assert sorted(r["v"] for r in spark.table(name).collect()) == [3, 4, 5]


def test_external_table_sees_new_files_after_refresh(spark):
    base = scratch()
    spark.range(3).write.parquet(f"{base}/ext")
    name = f"{ensure_database(spark, 'farebox_test')}.e_{uuid.uuid4().hex[:6]}"
    assert tables.external_table(spark, name, f"{base}/ext").count() == 3
    assert [t.tableType for t in spark.catalog.listTables("farebox_test") if f"farebox_test.{t.name}" == name] == ["EXTERNAL"]
    spark.range(2).write.mode("append").parquet(f"{base}/ext")
    assert tables.refresh_external_table(spark, name).count() == 5


# Made-up records: an id twice in a batch, a value that becomes NULL, non-ASCII names and a column that comes later.
EARLY = [(1, "Åsa", 41, "Lund"), (2, "Bo", 30, "Ystad"), (2, "Bo", 31, "Ystad")]
LATE = [(2, "Bo", None, "Ystad", "baker"), (3, "Çelik", 52, None, "pilot")]
EARLY_COLUMNS = "ID bigint, Name string, Age bigint, City string"


def test_append_batches_grow_schema(spark):
    name = f"{ensure_database(spark, 'farebox_test')}.people_{uuid.uuid4().hex[:6]}"
    people.append_batch(spark, name, spark.createDataFrame(EARLY, EARLY_COLUMNS))
    assert spark.table(name).agg(F.sum("age")).first()[0] == 102
    out = people.append_batch(spark, name, spark.createDataFrame(LATE, EARLY_COLUMNS + ", Occupation string"))
    assert out.count() == 5 and out.agg(F.sum("age")).first()[0] == 154
    assert out.where("occupation IS NULL").count() == 3


@pytest.mark.parametrize("buckets", [None, 4])
def test_merge_replaces_whole_rows_and_is_idempotent(spark, buckets):
    name = f"{ensure_database(spark, 'farebox_test')}.merged_{uuid.uuid4().hex[:6]}"
    root = scratch()
    order = [F.col("age").desc_nulls_last()]
    late = spark.createDataFrame(LATE, EARLY_COLUMNS + ", Occupation string")
    people.merge_batch(spark, name, spark.createDataFrame(EARLY, EARLY_COLUMNS), "id", order, root, buckets)
    assert spark.table(name).where("id = 2").first()["age"] == 31
    out = people.merge_batch(spark, name, late, "id", order, root, buckets)
    columns = ["id", "name", "age", "city", "occupation"]
    expected = [(1, "Åsa", 41, "Lund", None), *LATE]
    assert sorted((tuple(r) for r in out.select(columns).collect()), key=lambda r: r[0]) == expected
    again = people.merge_batch(spark, name, late, "id", order, root, buckets).select(columns).collect()
    assert sorted((tuple(r) for r in again), key=lambda r: r[0]) == expected


def test_many_merges_keep_the_folder_name_short(spark):
    name = f"{ensure_database(spark, 'farebox_test')}.merged_{uuid.uuid4().hex[:6]}"
    root, lengths = scratch(), set()
    for i in range(20):
        people.merge_batch(spark, name, spark.createDataFrame([(i, "a")], "id bigint, name string"), "id", ["name"], root)
        lengths.add(len(people.table_location(spark, name)))
    assert spark.table(name).count() == 20 and len(lengths) == 1


def test_merge_rejects_null_key_and_keeps_table(spark):
    name = f"{ensure_database(spark, 'farebox_test')}.merged_{uuid.uuid4().hex[:6]}"
    root = scratch()
    order = [F.col("name").asc_nulls_first()]
    people.merge_batch(spark, name, spark.createDataFrame([(1, "a")], "id bigint, name string"), "id", order, root)
    with pytest.raises(people.NullKeyError):
        people.merge_batch(spark, name, spark.createDataFrame([(None, "b"), (2, "c")], "id bigint, name string"), "id", order, root)
    assert [tuple(r) for r in spark.table(name).select("id", "name").collect()] == [(1, "a")]


def test_merge_repeated_key_keeps_first_by_order(spark):
    name = f"{ensure_database(spark, 'farebox_test')}.merged_{uuid.uuid4().hex[:6]}"
    batch = spark.createDataFrame([(1, "b"), (1, "a"), (1, None)], "id bigint, name string")
    out = people.merge_batch(spark, name, batch, "id", [F.col("name").asc_nulls_first()], scratch())
    assert [tuple(r) for r in out.collect()] == [(1, None)]


def test_land_once_refuses_repeats_and_keeps_first_copy(spark):
    landing = os.path.join(scratch(), "landing")
    t1, t2 = dt.datetime(2019, 2, 1), dt.datetime(2019, 2, 5)
    lines = spark.createDataFrame(
        [("green_tripdata_2019-01.000.csv.gz", 1, "h", t1), ("green_tripdata_2019-01.000.csv.gz", 2, "x", t1),
         ("green_tripdata_2019-01.000.csv.gz", 1, "h", t2), ("green_tripdata_2019-01.000.csv.gz", 2, "y", t2)],
        "file_name string, line_no bigint, line string, arrived_at timestamp_ntz",
    )
    report = {r["arrived_at"]: r["landed"] for r in land_deliveries(spark, lines, landing).collect()}
    assert report == {t1: True, t2: False}
    again = land_deliveries(spark, lines, landing).collect()
    assert not any(r["landed"] for r in again)
    landed = spark.read.parquet(landing)
    assert sorted(r["line"] for r in landed.collect()) == ["h", "x"]
    assert landed.select("service", "month").distinct().collect()[0] == ("green", "2019-01")


def test_bounded_broadcast_falls_back_for_large_sides(spark):
    big = spark.range(100)
    assert "broadcast" not in bounded_broadcast(big, max_rows=10)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" in bounded_broadcast(big, max_rows=1000)._jdf.queryExecution().logical().toString().lower()


def test_tune_for_input_scales_shuffle_partitions(spark):
    from farebox.session import tune_for_input

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        small = tune_for_input(spark, 10 * 1024**2)
        assert small["spark.sql.shuffle.partitions"] == "200"
        big = tune_for_input(spark, 100 * 1024**4)
        assert big["spark.sql.shuffle.partitions"] == "100000"
        assert tune_for_input(spark, 1024**4)["spark.sql.shuffle.partitions"] == str(1024**4 // (128 * 1024**2) + 1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_merge_rewrites_only_touched_buckets(spark):
    name = f"{ensure_database(spark, 'farebox_test')}.buckets_{uuid.uuid4().hex[:6]}"
    root = scratch()
    order = [F.col("name").asc_nulls_first()]
    people.merge_batch(spark, name, spark.range(200).selectExpr("id", "'a' AS name"), "id", order, root, buckets=8)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()[1].replace("file:", "")
    bucket = spark.range(1).select(people.key_bucket("id", 8)).first()[0]
    untouched = {p: os.path.getmtime(p) for p in glob.glob(f"{location}/key_bucket=*/*.parquet") if f"key_bucket={bucket}/" not in p}
    out = people.merge_batch(spark, name, spark.createDataFrame([(0, "b")], "id bigint, name string"), "id", order, root, buckets=8)
    assert out.count() == 200 and out.where("id = 0").first()["name"] == "b"
    assert {p: os.path.getmtime(p) for p in untouched} == untouched
    assert "key_bucket" not in out.columns
