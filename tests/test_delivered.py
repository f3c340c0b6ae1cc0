"""Delivered line tables bound by header name, with odd lines."""

import datetime as dt

from farebox.sources import delivered
from farebox.schemas import FHV_TRIPS, GREEN_TRIPS

A1, A2 = dt.datetime(2019, 8, 2), dt.datetime(2019, 8, 9)
OLD = ",".join(GREEN_TRIPS.fieldNames())
NEW_ORDER = GREEN_TRIPS.fieldNames()
NEW_ORDER = NEW_ORDER[:9] + ["payment_type", "trip_type"] + [c for c in NEW_ORDER[9:] if c not in ("payment_type", "trip_type")]
NEW = ",".join(NEW_ORDER)


def line(values: dict, order) -> str:
    return ",".join("" if values.get(c) is None else str(values[c]) for c in order)


def test_header_binding_validation_and_earliest_delivery(spark):
    good = {"VendorID": 2, "lpep_pickup_datetime": "2019-07-01 10:00:00", "passenger_count": 1,
            "trip_distance": "1.5", "payment_type": 2, "trip_type": 1, "total_amount": "9.80"}
    # Made-up delivery lines; some are deliberately corrupted (bad cells, a cut line).
    rows = [
        ("green_tripdata_2019-06.000.csv.gz", 1, OLD, A1),
        ("green_tripdata_2019-06.000.csv.gz", 2, line(good, GREEN_TRIPS.fieldNames()), A1),
        ("green_tripdata_2019-06.000.csv.gz", 3, "", A1),
        ("green_tripdata_2019-07.000.csv.gz", 1, NEW, A1),
        ("green_tripdata_2019-07.000.csv.gz", 2, line(good, NEW_ORDER), A1),
        ("green_tripdata_2019-07.000.csv.gz", 3, line({**good, "passenger_count": "x"}, NEW_ORDER), A1),
        ("green_tripdata_2019-07.000.csv.gz", 4, "2,2019-07-01 10:00:00", A1),
        ("green_tripdata_2019-07.000.csv.gz", 5, line({**good, "lpep_pickup_datetime": "2019-02-30 25:61:00"}, NEW_ORDER), A1),
        # a later repeat delivery of the same file is ignored
        ("green_tripdata_2019-07.000.csv.gz", 1, NEW, A2),
        ("green_tripdata_2019-07.000.csv.gz", 2, line({**good, "VendorID": 9}, NEW_ORDER), A2),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, arrived_at timestamp_ntz")
    parsed = delivered.parse_delivered_lines(delivered.earliest_deliveries(lines), GREEN_TRIPS)
    got = {(r["file_name"][15:22], r["line_no"]): r for r in parsed.collect()}
    assert len(got) == 5
    for key in (("2019-06", 2), ("2019-07", 2)):
        r = got[key]
        assert r["reason"] is None
        assert (r["VendorID"], r["payment_type"], r["trip_type"], r["total_amount"]) == (2, 2, 1, 9.8)
    assert got[("2019-07", 3)]["reason"] == "bad_value" and got[("2019-07", 3)]["passenger_count"] is None
    short = got[("2019-07", 4)]
    assert short["reason"] == "field_count" and short["VendorID"] == 2 and short["total_amount"] is None
    assert got[("2019-07", 5)]["reason"] == "bad_value" and got[("2019-07", 5)]["lpep_pickup_datetime"] is None
    bad = delivered.quarantined(parsed).collect()
    assert sorted(r["line_no"] for r in bad) == [3, 4, 5]


def test_extra_fields_are_ignored_but_reported(spark):
    header = ",".join(FHV_TRIPS.fieldNames())
    # A made-up line with one field too many.
    rows = [("fhv_tripdata_2019-03.000.csv.gz", 1, header, A1),
            ("fhv_tripdata_2019-03.000.csv.gz", 2, "B1,2019-03-01 00:00:00,,1,5,,b1 ,extra", A1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, arrived_at timestamp_ntz")
    r = delivered.parse_delivered_lines(lines, FHV_TRIPS).first()
    assert r["reason"] == "field_count"
    assert (r["PUlocationID"], r["DOlocationID"], r["Affiliated_base_number"]) == (1, 5, "b1 ")
