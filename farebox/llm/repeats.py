"""Remove passages that repeat anywhere in the corpus, by distributed prefix doubling.

A rank names the string of a given length at a position: two positions have equal
ranks exactly if their strings are equal. The rank of a string twice as long is
made from the pair of ranks at the position and at an offset from it. Ranks here
are 64-bit hashes, so each task doubles them over its own texts without asking
others, and Spark brings positions together only where a rank may be shared:

1. At 64 bytes, only anchors take part: of the ranks inside each window of the
   wanted length, the smallest. Equal windows have equal anchors, and one anchor
   serves a run of windows. Runs whose anchor occurs nowhere else drop out.
2. At the full span of an anchor's run, where all occurrences agree the whole run
   repeats and is settled.
3. At the wanted length, the windows of the runs that are left are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored, utf8

ANCHOR_BYTES = 64

_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)


def pair_rank(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The rank of strings whose halves have the given ranks."""
    mixed = first * _MIX[0] ^ (second * _MIX[1] + (first >> np.uint64(29)))
    mixed ^= mixed >> np.uint64(32)
    return mixed * _MIX[1]


def double_ranks(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the strings of ANCHOR_BYTES and of ``length`` bytes at every position."""
    ranks, size, anchors = _BYTES[text], 1, None
    while size * 2 <= length:
        ranks = pair_rank(ranks[:-size], ranks[size:])
        size *= 2
        if size == ANCHOR_BYTES:
            anchors = ranks
    rest = length - size
    return anchors, pair_rank(ranks[: len(ranks) - rest], ranks[rest:]) if rest else ranks


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchor_runs(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: first window, number of windows, anchor rank, rank of the span, folded.

    A run is folded if its anchor occurs in it again, so that its own windows may be equal.
    """
    anchors, windows = double_ranks(text, length)
    most = length - ANCHOR_BYTES + 1
    smallest = sliding_minimum(anchors, most)
    starts = np.concatenate(([0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1))
    counts = np.diff(np.append(starts, len(smallest)))
    if counts.max() > most:  # text that repeats itself can have one rank at many positions
        starts = np.concatenate([np.arange(s, s + n, most) for s, n in zip(starts, counts)])
        counts = np.diff(np.append(starts, len(smallest)))
    span = pair_rank(windows[starts], windows[starts + counts - 1]) + counts.astype(np.uint64)
    times = np.add.reduceat((anchors[: len(smallest)] == smallest).astype(np.int64), starts)
    after = np.lib.stride_tricks.sliding_window_view(anchors, most - 1)[starts + counts]
    times += (after == smallest[starts][:, None]).sum(axis=1)
    return starts, counts, smallest[starts], span, times > 1


def find_runs(docs: DataFrame, length: int) -> DataFrame:
    """The anchor runs of all texts: doc_id, text_key, start, windows, anchor, span, folded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8) if text.as_buffer() else np.zeros(0, np.uint8)
                if len(data) >= length:
                    runs = anchor_runs(data, length)
                    found.append((np.full(len(runs[0]), row), *runs))
            if found:
                row, start, windows, anchor, span, folded = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row)),
                        batch.column(1).take(pa.array(row)),
                        pa.array(start.astype(np.int32)),
                        pa.array(windows.astype(np.int32)),
                        pa.array(anchor.view(np.int64)),
                        pa.array(span.view(np.int64)),
                        pa.array(folded),
                    ],
                    ["doc_id", "text_key", "start", "windows", "anchor", "span", "folded"],
                )

    return docs.mapInArrow(
        run, "doc_id long, text_key int, start int, windows int, anchor long, span long, folded boolean"
    )


def compressed(docs: DataFrame) -> DataFrame:
    """Texts compressed for the shuffle; lz4 alone leaves them nearly twice as large."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = pa.array([pack(t.as_buffer() or b"") for t in batch.column(2)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], packed, batch.column(3)], ["doc_id", "text_key", "packed", "given_id"])

    return docs.mapInArrow(run, "doc_id long, text_key int, packed binary, given_id long")


def cut_spans(packed: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Fetch the bytes of ``wanted`` runs (doc_id, text_key, start, windows, anchor, span, copies)."""
    lists = wanted.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "windows", "anchor", "span", "copies")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(0), batch.column(1).to_pylist()):
                text = unpack(text.as_buffer())
                rows += [(r["anchor"], r["span"], r["copies"], text[r["start"] : r["start"] + r["windows"] - 1 + length]) for r in runs]
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["anchor", "span", "copies", "bytes"]
                )

    return packed.join(lists, ["doc_id", "text_key"]).select("packed", "runs").mapInArrow(
        run, "anchor long, span long, copies long, bytes binary"
    )


def compare_windows(spans: DataFrame, length: int) -> DataFrame:
    """Which windows of each span repeat: anchor, span and a bit mask.

    All spans of an anchor meet in one task, which holds one anchor at a time.
    """
    ordered = spans.repartition("anchor").sortWithinPartitions("anchor")

    def judge(rows: list[tuple]) -> Iterator[tuple]:
        ranks = [double_ranks(np.frombuffer(data, np.uint8), length)[1] for *_, data in rows]
        sizes = np.array([len(r) for r in ranks])
        _, which, times = np.unique(np.concatenate(ranks), return_inverse=True, return_counts=True)
        repeated = (times[which] > 1) | np.repeat([copies > 1 for _, _, copies, _ in rows], sizes)
        for row, mask in zip(rows, np.split(repeated, np.cumsum(sizes)[:-1])):
            if mask.any():
                yield row[0], row[1], np.packbits(mask).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[0] != held[0][0]:
                    found += judge(held)
                    held = []
                held.append(row)
            if found:
                yield _masks(found)
        if held and (found := list(judge(held))):
            yield _masks(found)

    return ordered.mapInArrow(run, "anchor long, span long, mask binary")


def count_windows(spans: DataFrame, length: int) -> DataFrame:
    """As :func:`compare_windows`, for anchors with more spans than one task should hold.

    Every window becomes a row. Spark counts equal ranks with partial sums before
    the shuffle, and the join back can split a rank that very many spans share.
    """

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some = batch.slice(at, 1024)
                ranks = [double_ranks(np.frombuffer(data.as_buffer(), np.uint8), length)[1] for data in some.column(3)]
                row = pa.array(np.repeat(np.arange(len(ranks)), [len(r) for r in ranks]))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(some.column(i).take(row) for i in range(3)),
                        pa.array(np.concatenate([np.arange(len(r), dtype=np.int32) for r in ranks])),
                        pa.array(np.concatenate(ranks).view(np.int64)),
                    ],
                    ["anchor", "span", "copies", "at", "rank"],
                )

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, spans, windows = (c.to_pylist() for c in batch.columns)
            if anchors:
                bits = [np.packbits(np.isin(np.arange(max(w) + 1), w)).tobytes() for w in windows]
                yield _masks(list(zip(anchors, spans, bits)))

    ranks = stored(spans.mapInArrow(rank, "anchor long, span long, copies long, at int, rank long"), "window-ranks")
    repeated = stored(ranks.groupBy("rank").agg(F.sum("copies").alias("times")).where("times > 1").select("rank"), "repeated-ranks")
    windows = ranks.join(repeated, "rank").groupBy("anchor", "span").agg(F.collect_set("at").alias("windows"))
    return windows.mapInArrow(mask, "anchor long, span long, mask binary")


def _masks(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))], ["anchor", "span", "mask"])


def remove_marked(text: bytes, marks: list[dict], length: int) -> tuple[bytes, int]:
    """The text without the bytes that marked windows cover, and the number of gaps."""
    edges = np.zeros(len(text) + 1, dtype=np.int32)
    for mark in marks:
        first = np.array([mark["start"]])
        last = first + mark["windows"] - 1
        if mark["mask"] is not None:
            first = last = mark["start"] + np.flatnonzero(np.unpackbits(np.frombuffer(mark["mask"], np.uint8)))
        np.add.at(edges, first, 1)
        np.add.at(edges, last + length, -1)
    removed = np.cumsum(edges[:-1]) > 0
    gaps = int(removed[0]) + int(np.count_nonzero(removed[1:] & ~removed[:-1]))
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), gaps


def remove_repeats(docs: DataFrame, length: int = 200, spans_per_task: int = 20_000) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts more than once in the corpus.

    ``docs`` has doc_id and text. Returns doc_id, n_bytes, n_spans (runs removed)
    and kept (the bytes left, joined). Strings are judged on the texts as given and
    never cross documents; the second start may be in the same text. ``length``
    is at least 128. A task compares the spans around one anchor by itself up to
    ``spans_per_task``; beyond that Spark counts their windows, with equal results.

    Null and empty texts keep nothing and lose nothing; repeated rows are copies
    of each other, so all that is long enough goes; a null id is kept and its text
    treated like any other; other columns are ignored; an empty table gives no rows.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"length must be at least {2 * ANCHOR_BYTES}")
    given_id = F.col("doc_id").cast("long")
    # Joins never match null, so a text without an id goes by its hash until the end.
    texts = docs.select(
        F.coalesce(given_id, F.xxhash64("text")).alias("doc_id"),
        F.hash("text").alias("text_key"),
        utf8("text").alias("text"),
        given_id.alias("given_id"),
    )
    runs = stored(find_runs(texts.drop("given_id"), length), "anchor-runs")
    shared = (
        runs.groupBy(F.col("anchor").alias("key"))
        .agg(F.count("*").alias("times"), (F.min("span") != F.max("span")).alias("differ"), F.max("folded").alias("folded"))
        .where("times > 1 or folded")
        .select("key", F.expr("differ or times = 1").alias("mixed"))
    )
    shared = stored(shared, "shared-anchors")
    repeated = stored(runs.drop("folded").join(shared, F.col("anchor") == F.col("key")).drop("key"), "shared-runs")
    different = stored(
        repeated.where("mixed")
        .groupBy("anchor", "span")
        .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "start", "windows")).alias("one"))
        .select("one.*", "anchor", "span", "copies"),
        "differing-spans",
    )
    crowded = stored(different.groupBy("anchor").count().where(F.col("count") > spans_per_task).select("anchor"), "crowded-anchors")
    packed = compressed(texts)
    masks = compare_windows(cut_spans(packed, different.join(crowded, "anchor", "left_anti"), length), length).union(
        count_windows(cut_spans(packed, different.join(crowded, "anchor", "left_semi"), length), length)
    )
    settled = repeated.where("not mixed").select("doc_id", "text_key", "start", "windows", F.lit(None).cast("binary").alias("mask"))
    judged = repeated.where("mixed").join(masks, ["anchor", "span"]).select("doc_id", "text_key", "start", "windows", "mask")
    marks = (
        settled.union(judged)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "windows", "mask")).alias("marks"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed_text, found in zip(batch.column(1), batch.column(2).to_pylist()):
                text = unpack(packed_text.as_buffer())
                rows.append((len(text), *(remove_marked(text, found, length)[::-1] if found else (0, text))))
            sizes, gaps, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(gaps, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_spans", "kept"],
            )

    return packed.join(marks, ["doc_id", "text_key"], "left").select("given_id", "packed", "marks").mapInArrow(
        run, "doc_id long, n_bytes long, n_spans long, kept binary"
    )
