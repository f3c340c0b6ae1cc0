"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Every source is a random order of its documents, cut into blocks of words. The
mix takes an exact number of words of each source: whole passes over it and the
first words of one more pass. A tree splits each source's block quota exactly
among the output shards: at every node the left half of the shards draws its
blocks without replacement from what the node holds. Shards then take disjoint
blocks of a permutation and shuffle their documents locally.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.llm.common import stored, word_count


@dataclass(frozen=True)
class SourceQuota:
    """What the mix takes of one source. ``target`` is in words, ``draws`` in blocks."""

    source: str | None
    size: int
    target: float
    draws: int


def by_code_point(sources: list[str | None]) -> list[str | None]:
    """Sources by code point, null last."""
    return sorted(sources, key=lambda s: (s is None, s or ""))


def share_targets(sizes: list[int], weights: list[float], max_repeats: float) -> list[float]:
    """Split the sum of ``sizes`` by weight, none above ``max_repeats`` times its size.

    What a capped source cannot take is shared again by weight among the others.
    """
    targets = [0.0] * len(sizes)
    free = [i for i, s in enumerate(sizes) if s > 0]
    left = float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        capped = [i for i in free if left * weights[i] / total > max_repeats * sizes[i]]
        if not capped:
            for i in free:
                targets[i] = left * weights[i] / total
            break
        for i in capped:
            targets[i] = float(max_repeats * sizes[i])
            left -= targets[i]
        free = [i for i in free if i not in set(capped)]
    return targets


def split_quotas(draws: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (rows) for each shard (columns); row sums are ``draws``."""
    rng = np.random.default_rng(seed)
    out = np.zeros((len(draws), shards), dtype=np.int64)

    def hypergeometric(quotas: np.ndarray, taken: int) -> np.ndarray:
        """Blocks of each source among ``taken`` drawn from all; one source after another."""
        got, rest = np.zeros_like(quotas), int(quotas.sum())
        for i, have in enumerate(quotas.tolist()):
            rest -= have
            # The sampler takes counts below 1e9; larger urns are split in proportion.
            if have + rest >= 10**9:
                got[i] = min(have, max(taken - rest, round(taken * have / (have + rest))))
            else:
                got[i] = rng.hypergeometric(have, rest, taken) if taken and have else 0
            taken -= int(got[i])
        return got

    def split(quotas: np.ndarray, first: int, last: int) -> None:
        if last - first == 1:
            out[:, first] = quotas
            return
        middle = (first + last) // 2
        left = hypergeometric(quotas, int(quotas.sum()) * (middle - first) // (last - first))
        split(left, first, middle)
        split(quotas - left, middle, last)

    split(np.asarray(draws, dtype=np.int64), 0, shards)
    return out


def plan_mix(
    totals: dict[str | None, int], weights: tuple[float, ...], max_repeats: float, block_words: int
) -> list[SourceQuota]:
    """Targets and block quotas; weights repeat over the sources by code point, null last."""
    sources = by_code_point(list(totals))
    sizes = [totals[s] for s in sources]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], max_repeats)
    return [
        SourceQuota(s, n, t, -(-round(t) // block_words)) for s, n, t in zip(sources, sizes, targets)
    ]


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: float = 3,
    words_per_shard: int = 2_000_000,
    max_shards: int = 4096,
    block_words: int = 100_000,
    docs_per_bucket: int = 1_000,
    seed: int = 17,
) -> DataFrame:
    """Choose what the mix takes of every document (``doc_id``, ``text``, ``source``).

    Returns one row per document and pass over its source: doc_id, text_hash and
    copy (which tell apart rows that share an id), source, size
    (words), source_size, target, pass (from 0; null if the mix takes nothing of
    the document), words (taken from the document's start; below its size only
    for the one document per source where the target is met), shard and position
    (the local shuffle: order within the shard). Equal inputs give equal mixes.

    One pass over the texts counts words; after that only ids and sizes are
    shuffled. The running word count of a source is split over buckets of the
    random order, so a source with most documents spreads over many tasks. The
    driver holds one row per source. Shards hold about ``words_per_shard`` words
    until there are ``max_shards``, and grow beyond.

    A null text has no words and is never taken; null is a source of its own;
    rows repeated with one doc_id each count; other columns are ignored; an empty
    table gives no rows.
    """
    spark = docs.sparkSession
    copies = Window.partitionBy("doc_id", "text_hash").orderBy("source")
    sized = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64("text").alias("text_hash"),
            F.col("source").cast("string").alias("source"),
            word_count("text").alias("size"),
        )
        .withColumn("copy", F.row_number().over(copies))
        .withColumn("order", F.xxhash64(F.lit(seed), F.coalesce("doc_id", "text_hash"))),
        "mix-sizes",
    )
    per_source = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
    if not per_source:
        return spark.createDataFrame([], MIX_SCHEMA)
    quotas = plan_mix({r["source"]: r["words"] for r in per_source}, weights, max_repeats, block_words)
    shards = min(max_shards, max(1, -(-sum(q.size for q in quotas) // words_per_shard)))
    leaves = np.cumsum(split_quotas([q.draws for q in quotas], shards, seed), axis=1)
    plan = F.broadcast(
        spark.createDataFrame(
            [
                (q.source, q.size, q.target, round(q.target), q.draws, *_permutation(q.draws, seed + i), leaves[i].tolist())
                for i, q in enumerate(quotas)
            ],
            "src string, source_size long, target double, take long, draws long, "
            "factor long, shift long, leaves array<long>",
        )
    )
    buckets = max(1, -(-max(r["docs"] for r in per_source) // docs_per_bucket))
    placed = sized.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("bucket_words"))
        .select(
            F.col("source").alias("src_"),
            F.col("bucket").alias("bucket_"),
            F.coalesce(F.sum("bucket_words").over(before), F.lit(0)).alias("bucket_start"),
        )
    )
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "text_hash", "copy").rowsBetween(Window.unboundedPreceding, -1)
    started = (
        placed.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("src_")) & (F.col("bucket") == F.col("bucket_")))
        .withColumn("start", F.col("bucket_start") + F.col("within"))
        .join(plan, F.col("source").eqNullSafe(F.col("src")))
    )
    passes = F.when((F.col("size") > 0) & (F.col("take") > 0), F.sequence(F.lit(0), F.floor((F.col("take") - 1) / F.col("source_size")).cast("int")))
    taken = started.withColumn("pass", F.explode_outer(passes)).withColumn(
        "words",
        F.greatest(
            F.lit(0), F.least(F.col("size"), F.col("take") - F.col("pass") * F.col("source_size") - F.col("start"))
        ),
    )
    # A document goes with the block it starts in; the permuted block number finds its shard.
    block = F.floor((F.col("pass") * F.col("source_size") + F.col("start")) / F.lit(block_words))
    permuted = F.pmod(block * F.col("factor") + F.col("shift"), F.col("draws"))
    is_taken = F.col("words") > 0
    shard = F.size(F.filter("leaves", lambda end: end <= F.col("permuted")))
    return (
        taken.withColumn("permuted", permuted)
        .where(is_taken | F.col("pass").isNull() | (F.col("pass") == 0))
        .select(
            "doc_id",
            "text_hash",
            "copy",
            "source",
            "size",
            "source_size",
            "target",
            F.when(is_taken, F.col("pass")).alias("pass"),
            F.coalesce("words", F.lit(0)).cast("long").alias("words"),
            F.when(is_taken, shard).alias("shard"),
            F.when(is_taken, F.xxhash64(F.lit(seed), F.coalesce("doc_id", "text_hash"), "pass")).alias("position"),
        )
    )


MIX_SCHEMA = (
    "doc_id long, text_hash long, copy int, source string, size long, source_size long, target double, pass int, words long, shard int, position long"
)


def _permutation(n: int, seed: int) -> tuple[int, int]:
    """factor and shift for which i -> (i * factor + shift) mod n visits each i once."""
    if n < 2:
        return 1, 0
    rng = np.random.default_rng(seed)
    factor = int(rng.integers(1, min(n, 2**31)))
    while np.gcd(factor, n) != 1:
        factor = factor % (n - 1) + 1
    return factor, int(rng.integers(0, n))


def taken_per_document(mix: DataFrame) -> DataFrame:
    """One row per document: its sizes, its source's target and the words taken, repeats counted."""
    own = ["doc_id", "source", "size", "source_size", "target"]
    return mix.groupBy(*own, "text_hash", "copy").agg(F.sum("words").alias("taken")).select(*own, "taken")
