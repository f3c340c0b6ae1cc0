"""People recorded under several ids: made-up people with planted slips, and a brute-force comparison."""

import datetime as dt
import random

from pyspark.sql import functions as F

from farebox.plans.matching import match_people, one_slip_apart, tidy_name

SCHEMA = "id bigint, name string, age bigint, city string, loaded_at timestamp_ntz"
LOADED = dt.datetime(2019, 5, 1)
LETTERS = "abcdefghijklmnoprstuvøë"


def slip(rng, name):
    i = rng.randrange(len(name) - 1)
    return rng.choice([
        name[:i] + name[i + 1 :],
        name[:i] + rng.choice(LETTERS) + name[i:],
        name[:i] + rng.choice(LETTERS) + name[i + 1 :],
        name[:i] + name[i + 1] + name[i] + name[i + 2 :],
    ])


def test_planted_repeats_are_found_and_others_left_alone(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(LETTERS) for _ in range(rng.randint(4, 8))).capitalize()
    people = [(i, f"{word()} {word()}", rng.randint(18, 80), rng.choice(["Tessby", "Portvale"])) for i in range(1500)]
    change = [lambda n: slip(rng, n), lambda n: f"{n} Jr", str.upper, lambda n: f" {n.replace(' ', '  ')}", lambda n: slip(rng, n) + " Ro"]
    copies = [(5000 + i, rng.choice(change)(n), a + rng.randint(-1, 1), f" {c.upper()}") for i, n, a, c in people[:500]]
    rows = [(*p, LOADED) for p in people + copies]
    found = {r["id"]: r["same_as"] for r in match_people(spark.createDataFrame(rows, SCHEMA)).collect()}
    right = sum(found.get(5000 + i) == i for i in range(500))
    assert right / 500 >= 0.98 and right / len(found) >= 0.98


def test_evidence_and_rows_that_match_nothing(spark):
    rows = [
        (1, "Karo Roha", 51, "Tessby", LOADED),
        (2, "KARO  roha", 51, " tessby", LOADED),
        (3, "Karo Roha Zu", 50, "Tessby", LOADED),
        (4, "Kaor Roha", 52, "Tessby", LOADED),
        (5, "Karo Roha", 53, "Tessby", LOADED),  # one year from 4, a slip away
        (6, "Karo Roha", 51, "Portvale", LOADED),
        (7, "Karo", 51, "Tessby", LOADED),
        (8, None, 51, "Tessby", LOADED),
        (9, "Karo Roha", None, "Tessby", LOADED),
        (10, "", 51, "Tessby", LOADED),
        (11, "Karo Roha", 51, None, LOADED),
        (None, "Karo Roha", 51, "Tessby", LOADED),
    ]
    people = spark.createDataFrame(rows + rows[:3], SCHEMA)
    got = {r["id"]: (r["same_as"], r["evidence"]) for r in match_people(people).collect()}
    assert got == {2: (1, "name"), 3: (1, "extended"), 4: (1, "misspelt"), 5: (4, "misspelt")}
    assert match_people(people.limit(0)).count() == 0


def test_equals_comparing_all_pairs(spark, small_root):
    people = spark.read.parquet(f"{small_root}/person_batches.parquet")
    tidy = people.select("id", tidy_name("name").alias("n"), (F.year("loaded_at") - F.col("age")).alias("born"), tidy_name("city").alias("town"))
    forms = tidy.select("id", "born", "town", "n").union(
        tidy.where("size(split(n, ' ')) > 2").select("id", "born", "town", F.regexp_replace("n", " [^ ]+$", ""))
    ).distinct()
    a, b = forms.alias("a"), forms.alias("b")
    near = a.join(b, F.expr("a.town = b.town AND abs(a.born - b.born) <= 1 AND b.id < a.id"))
    plain = near.where(one_slip_apart(F.col("a.n"), F.col("b.n"))).groupBy("a.id").agg(F.min("b.id").alias("same_as"))
    assert {tuple(r) for r in match_people(people).select("id", "same_as").collect()} == {tuple(r) for r in plain.collect()}


def test_profiles_are_shuffled_once_for_both_sides_of_the_comparison(spark, capsys):
    people = spark.createDataFrame([(1, "Karo Roha", 51, "Tessby", LOADED)], SCHEMA)
    # Without adaptive execution the plan shows, before it runs, which shuffles are used twice.
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        match_people(people).explain()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "ReusedExchange" in capsys.readouterr().out


def test_years_one_apart_match_wherever_they_fall(spark):
    years = range(1960, 1973)
    rows = [(y, "Karo Roha", 2019 - y, f"Town {y}", LOADED) for y in years]
    rows += [(10_000 * (gap + 3) + y, "Karo Rohan", 2019 - y - gap, f"Town {y}", LOADED) for y in years for gap in (-2, 1, 2)]
    got = {(r["id"], r["same_as"]) for r in match_people(spark.createDataFrame(rows, SCHEMA)).collect()}
    # The third record is also a year from the second.
    assert got == {(40_000 + y, y) for y in years} | {(50_000 + y, 40_000 + y) for y in years}
