"""Near-duplicate documents by SimHash with covering locality-sensitive hashing.

For a radius of r bits, every bit position gets a non-zero vector of r + 1 bits.
Mask v keeps the positions whose vector has an odd product with v. Up to r
differing positions always leave some v for which all their products are even,
so each pair within the radius agrees under at least one of the 2^(r+1) - 1
masks: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored, utf8
from farebox.llm.components import connected_components

BITS = 64
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text's word shingles, repeats included; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    ends = ends[min(shingle_words, len(words)) - 1 :] - 1
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(ends), 65536):
        spans = zip(starts[at : at + 65536].tolist(), ends[at : at + 65536].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), shingle_words) for text in batch.column(1)]
            values = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def covering_masks(radius: int, positions: list[int]) -> list[int]:
    """Masks over ``positions`` such that values within ``radius`` bits agree under one of them."""
    vectors = {p: 1 + i % (2 ** (radius + 1) - 1) for i, p in enumerate(positions)}
    return [
        sum(1 << p for p, vector in vectors.items() if (vector & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _tables(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """One row per fingerprint and mask: table, key (the bits it keeps), fingerprint."""
    kept = F.posexplode(masks).alias("table", "mask")
    return fingerprints.select("*", kept).withColumn("key", F.col("mask").bitwiseAND(F.col("fingerprint")))


def spanning_pairs(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``radius`` bits that connect all that such links connect; one fewer than members."""
    left = values.copy()
    parents, children = [], []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            node = frontier.pop()
            near = np.bitwise_count(left ^ node) <= radius
            if near.any():
                found = left[near]
                parents.append(np.full(len(found), node))
                children.append(found)
                frontier.extend(found)
                left = left[~near]
    empty = np.array([], dtype=np.uint64)
    return np.concatenate([empty, *parents]), np.concatenate([empty, *children])


def _link_buckets(rows: DataFrame, keys: list[str], radius: int, most: int | None) -> DataFrame:
    """Links among fingerprints that agree on ``keys``: a, b.

    Buckets of more than ``most`` members are passed on: a, null and their table.
    A task reads its buckets in order and holds one of them at a time.
    """
    ordered = rows.select(*keys, "fingerprint").repartition(*keys).sortWithinPartitions(*keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("table", pa.int32())])

        def links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            pair = [pa.array(x.astype(np.uint64).view(np.int64)) for x in (a, b)]
            return pa.RecordBatch.from_arrays([*pair, pa.nulls(len(a), pa.int32())], schema=schema)

        def passed_on(values: np.ndarray, table: int) -> pa.RecordBatch:
            n = len(values)
            columns = [pa.array(values.view(np.int64)), pa.nulls(n, pa.int64()), pa.array([table] * n, pa.int32())]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        held_key, held, too_large = None, np.array([], dtype=np.uint64), False
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            values = columns.pop().view(np.uint64)
            changed = np.any([np.diff(c) != 0 for c in columns], axis=0)
            cuts = np.concatenate(([0], np.flatnonzero(changed) + 1, [len(values)]))
            sizes = np.diff(cuts)
            # Buckets of two that lie within the batch are compared at once, the others one by one.
            pairs = cuts[1:-2][sizes[1:-1] == 2] if len(sizes) > 2 else np.array([], dtype=np.int64)
            near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= radius]
            if len(near):
                yield links(values[near], values[near + 1])
            single = np.flatnonzero(sizes > 2)
            for i in sorted({0, len(sizes) - 1, *single.tolist()}) if len(values) else ():
                key = tuple(int(c[cuts[i]]) for c in columns)
                bucket = values[cuts[i] : cuts[i + 1]]
                if key != held_key:
                    if len(held) > 1:
                        yield links(*spanning_pairs(held, radius))
                    held_key, held, too_large = key, bucket, False
                else:
                    held = np.concatenate((held, bucket))
                if too_large or (most and len(held) > most):
                    yield passed_on(held, key[0])
                    held, too_large = held[:0], True
        if len(held) > 1:
            yield links(*spanning_pairs(held, radius))

    return ordered.mapInArrow(run, "a long, b long, table int")


def link_fingerprints(fingerprints: DataFrame, radius: int = 3, largest_bucket: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits.

    Each bucket of a mask gives at most one link per member, not all its pairs. A
    bucket above ``largest_bucket`` is split by covering masks over the bits that
    its mask left free. What these leave free is about a quarter of the bits,
    which bounds every bucket at some 2^16 members.
    """
    masks = covering_masks(radius, list(range(BITS)))
    distinct = fingerprints.select("fingerprint").distinct()
    first = stored(
        _link_buckets(_tables(distinct, F.array(*[F.lit(_signed(m)) for m in masks])), ["table", "key"], radius, largest_bucket),
        "simhash-links",
    )
    finer = [
        F.array(*[F.lit(_signed(m | s)) for s in covering_masks(radius, [p for p in range(BITS) if not m >> p & 1])])
        for m in masks
    ]
    large = first.where("table is not null").select(F.col("a").alias("fingerprint"), F.col("table").alias("outer"))
    second = _tables(large, F.element_at(F.array(*finer), F.col("outer") + 1))
    refined = _link_buckets(second, ["outer", "table", "key"], radius, None)
    return first.where("table is null").select("a", "b").union(refined.select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose fingerprints are linked by steps of up to ``radius`` bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id of the group. Null and blank texts have fingerprint zero and group like
    any other; a text of fewer than ``shingle_words`` words is one shingle; rows
    that repeat a doc_id each give a row; other columns are ignored; an empty
    table gives no rows. Copies share a fingerprint and enter the search once.
    """
    prints = stored(fingerprint_documents(docs, shingle_words), "fingerprints")
    components = connected_components(link_fingerprints(prints, radius))
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = stored(
        smallest.join(components, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
        ),
        "simhash-members",
    )
    ids = stored(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "simhash-ids")
    found = stored(grouped.join(ids, "component").select("fingerprint", "component_id"), "simhash-groups")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
