"""Find people who were recorded under several ids, by near-equal names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Birth years that are filed together when profiles are compared.
PERIOD_YEARS = 4


def tidy_name(name: str | Column) -> Column:
    """A name in lower case, its words separated by single spaces."""
    return F.lower(F.btrim(F.regexp_replace(name, r"\s+", " ")))


def one_slip_apart(a: Column, b: Column) -> Column:
    """True for texts that differ by at most one added, lost or changed character, or two swapped neighbours."""
    at = F.array_position(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(a), F.lit(1))), lambda i: a.substr(i, F.lit(1)) != b.substr(i, F.lit(1))),
        True,
    ).cast("int")
    swapped = F.concat(a.substr(F.lit(1), at - 1), a.substr(at + 1, F.lit(1)), a.substr(at, F.lit(1)), a.substr(at + 2, F.length(a)))
    return (F.levenshtein(a, b, 1) >= 0) | ((at > 0) & (swapped == b))


def match_people(records: DataFrame) -> DataFrame:
    """For each id that seems to repeat an earlier person, the smallest id of that person.

    ``records`` has id, name, age, city and loaded_at; an id may have many records.
    Two ids match when they have a record each with

    - the same name but for case, spacing, a word added at the end (from the third
      word on) and one slip of the pen in what remains,
    - birth years, reckoned from age and load time, at most one apart, and
    - the same city, but for case and spacing.

    A record without a name, age or city matches nothing. Returns id, name, same_as,
    same_as_name and ``evidence``: 'name' for equal names, 'extended' for an added
    word, 'misspelt' for a slip. Matches are direct: chains of slips aren't followed.

    Records are first reduced to one row per distinct name, birth year and city, which
    holds its smallest id, so a common name costs no more than a rare one. Such
    profiles meet under each text that is left when one character of the name is
    taken out. Names under one such text differ only by a character put back, which
    bounds every group by the length of the name times the size of the alphabet and
    the years filed together. Each profile is filed in one form for both sides of the
    meeting, so its rows are shuffled once, and only smaller ids leave a meeting.
    """
    words = F.split(tidy_name("name"), " ")
    full = F.array_join(words, " ")
    shorter = F.when(F.size(words) > 2, F.array_join(F.slice(words, 1, F.size(words) - 1), " "))
    forms = F.array_compact(F.array(full, shorter))
    held = (
        records.where("id IS NOT NULL AND age IS NOT NULL")
        .select(
            "id",
            "name",
            (F.year("loaded_at") - F.col("age")).alias("born"),
            tidy_name("city").alias("town"),
            F.explode(forms).alias("form"),
        )
        .where("form <> '' AND town <> '' AND born IS NOT NULL")
    )
    profile = ["form", "born", "town"]
    profiles = held.groupBy(*profile).agg(F.min(F.struct("id", "name")).alias("first"))
    places = F.sequence(F.lit(0), F.length("form"))
    left_out = F.transform(
        places, lambda i: F.concat(F.col("form").substr(F.lit(1), i - 1), F.col("form").substr(i + 1, F.length("form")))
    )
    # Years one apart share a period, since the last year of each is also filed under the next.
    periods = F.array_distinct(F.array(F.floor(F.col("born") / PERIOD_YEARS), F.floor((F.col("born") + 1) / PERIOD_YEARS)))
    # The hash only brings profiles together; what they hold is compared in full.
    filed = (
        profiles.withColumn("period", F.explode(periods))
        .withColumn("rest", F.explode(F.array_distinct(left_out)))
        .select(F.xxhash64("rest", "period").alias("place"), "town", "born", F.struct("first.id", "first.name", "form").alias("person"))
    )
    mine, theirs = filed.alias("mine"), filed.alias("theirs")
    smaller = (
        mine.join(theirs, ["place", "town"])
        .where("abs(mine.born - theirs.born) <= 1 AND theirs.person < mine.person")
        .where(one_slip_apart(F.col("mine.person.form"), F.col("theirs.person.form")))
        .select(F.col("mine.person.form").alias("form"), "mine.born", "town", F.col("theirs.person").alias("match"))
    )
    own = profiles.select(*profile, F.struct("first.id", "first.name", "form").alias("match"))
    close = smaller.union(own).groupBy(*profile).agg(F.min("match").alias("match"))
    found = held.join(close, profile).where(F.col("match.id") < F.col("id"))
    evidence = (
        F.when(tidy_name("name") == tidy_name("match.name"), "name")
        .when(F.col("form") == F.col("match.form"), "extended")
        .otherwise("misspelt")
    )
    best = F.min(F.struct(F.col("match.id").alias("same_as"), evidence.alias("evidence"), F.col("match.name").alias("same_as_name"), "name"))
    return found.groupBy("id").agg(best.alias("b")).select("id", "b.name", "b.same_as", "b.same_as_name", "b.evidence")
