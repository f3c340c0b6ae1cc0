"""Product quantization of vectors with adaptive distance bounds.

Vectors are cut into equal parts, and every part position has a codebook of its
own. Rounds of assignment and averaging improve the codebooks. Between rounds
each part keeps its closest entries with a lower bound on the distance to each,
and one outer bound for all other entries. When codebooks move, the bounds move
along, and a part only computes the distances that its bounds leave open. How
many entries are kept adapts to how many were needed. Bounds are floating-point
numbers rounded to the safe side; every decision they leave uncertain is made
from exact integer distances.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored
from farebox.llm.vectors import matrix, width

# Rows whose distances to all entries are computed at once.
BLOCK_ROWS = 2048
# Rounding up or down by this share covers every floating-point error of a bound.
SLACK = 1e-6


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 over all entries' numbers by part, entry and place, in decimal, comma-joined."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def whole_components(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, held to a size whose squared distances fit 62 bits."""
    most = math.isqrt(2**62 // max(vectors.shape[1], 1)) // 2
    return np.clip(np.floor(vectors * scale), -most, most).astype(np.int64)


def assign(parts: np.ndarray, entries: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """The nearest of all entries for every part, ties to the smaller index, and bounds for later rounds.

    Returns the entry's index and squared distance, the next ``keep`` closest
    entries in order, lower bounds on their distances, and the outer bound: no
    other entry is nearer than that.
    """
    squares = ((parts[:, None, :] - entries[None]) ** 2).sum(axis=2)
    order = np.argsort(squares, axis=1, kind="stable")[:, : keep + 2]
    found = np.take_along_axis(squares, order, axis=1)
    bounds = np.sqrt(found.astype(float)) * (1 - SLACK)
    outer = bounds[:, keep + 1] if len(entries) > keep + 1 else np.full(len(parts), np.inf)
    return order[:, 0], found[:, 0], order[:, 1 : keep + 1], bounds[:, 1 : keep + 1], outer


def reassign(
    parts: np.ndarray, entries: np.ndarray, moves: np.ndarray, keep: int, state: tuple[np.ndarray, ...]
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """What :func:`assign` returns, found from the codes and bounds before the entries moved by ``moves``.

    Of the kept entries only the first ``keep`` stay. Also returns how many of them
    had bounds that did not rule them out; one more than there are means all entries
    had to be compared.
    """
    code, near, bounds, outer = state
    bounds = np.maximum(bounds - moves[near] * (1 + SLACK), 0)
    outer = np.maximum(outer - moves.max(initial=0) * (1 + SLACK), 0)
    # From the outside in, no bound exceeds the one after it: so they are in order again.
    ordered = np.minimum.accumulate(np.column_stack((bounds, outer))[:, ::-1], axis=1)[:, ::-1] * (1 - SLACK)
    near, bounds, outer = near[:, :keep], ordered[:, : min(keep, near.shape[1])], ordered[:, min(keep, near.shape[1])]

    squares = ((parts - entries[code]) ** 2).sum(axis=1)
    reach = np.sqrt(squares.astype(float)) * (1 + SLACK)
    open_ = np.column_stack((bounds, outer)) <= reach[:, None]
    needed = open_.sum(axis=1)
    code, near, bounds, outer = code.copy(), near.copy(), bounds.copy(), outer.copy()

    some = np.flatnonzero((needed > 0) & ~open_[:, -1])
    if len(some):
        options = np.column_stack((code[some], near[some]))
        exact = ((parts[some, None, :] - entries[options]) ** 2).sum(axis=2)
        order = np.lexsort((options, exact), axis=1)
        options, exact = np.take_along_axis(options, order, axis=1), np.take_along_axis(exact, order, axis=1)
        code[some], near[some], squares[some] = options[:, 0], options[:, 1:], exact[:, 0]
        bounds[some] = np.sqrt(exact[:, 1:].astype(float)) * (1 - SLACK)
    every = np.flatnonzero(open_[:, -1])
    if len(every):
        fresh = assign(parts[every], entries, near.shape[1])
        code[every], squares[every], near[every], bounds[every], outer[every] = fresh
    return (code, squares, near, bounds, outer), needed


class _Rounds:
    """Assignment rounds over a table that keeps each vector's numbers, codes and bounds.

    Every column of the table but the carried ones holds the numbers of one vector
    as little-endian bytes.
    """

    COLUMNS = {"numbers": "<i4", "code": "u1", "squares": "<i8", "near": "u1", "bounds": "<f4", "outer": "<f4"}

    def __init__(self, carried: DataFrame, parts: int, dims: int):
        self.carried = len(carried.columns)
        self.parts, self.size = parts, dims // parts
        kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema]
        self.schema = ", ".join([*kinds, *[f"{c} binary" for c in self.COLUMNS], "needed int"])

    def _read(self, batch: pa.RecordBatch, name: str) -> np.ndarray:
        column = batch.column(batch.schema.get_field_index(name))
        data = np.frombuffer(b"".join(v.as_py() for v in column), dtype=self.COLUMNS[name])
        return data.reshape(len(column), self.parts, len(data) // max(len(column) * self.parts, 1))

    def _batch(self, batch: pa.RecordBatch, numbers: np.ndarray, states: list[tuple], needed: np.ndarray) -> pa.RecordBatch:
        """The carried columns of ``batch`` with the new state, given by part position."""
        columns = {"numbers": numbers}
        for name, values in zip(list(self.COLUMNS)[1:], zip(*states)):
            columns[name] = np.stack(values, axis=1)
        packed = []
        for name, values in columns.items():
            data = np.ascontiguousarray(values, dtype=self.COLUMNS[name]).reshape(len(numbers), -1)
            packed.append(pa.array([row.tobytes() for row in data], pa.binary()))
        names = [*batch.schema.names[: self.carried], *self.COLUMNS, "needed"]
        return pa.RecordBatch.from_arrays([*batch.columns[: self.carried], *packed, pa.array(needed, pa.int32())], names)

    def first(self, rows: DataFrame, codebooks: np.ndarray, scale: int, keep: int) -> DataFrame:
        """Compare all vectors (the column after the carried ones) with all entries."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches):
                numbers = whole_components(matrix(batch.column(self.carried), self.parts * self.size), scale)
                numbers = numbers.reshape(-1, self.parts, self.size)
                states = [assign(numbers[:, p], codebooks[p], keep) for p in range(self.parts)]
                yield self._batch(batch, numbers, states, np.full(len(numbers), keep))

        return rows.mapInArrow(run, self.schema)

    def next(self, state: DataFrame, before: np.ndarray, codebooks: np.ndarray, keep: int) -> DataFrame:
        """Assign again after the codebooks moved from ``before``."""
        moves = np.sqrt(((codebooks - before) ** 2).sum(axis=2).astype(float))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slices(batches):
                numbers = self._read(batch, "numbers").astype(np.int64)
                code, near, bounds, outer = (self._read(batch, c) for c in ("code", "near", "bounds", "outer"))
                states, needed = [], np.zeros(len(numbers), dtype=int)
                for p in range(self.parts):
                    own = (code[:, p, 0], near[:, p], bounds[:, p].astype(float), outer[:, p, 0].astype(float))
                    found, looked = reassign(numbers[:, p], codebooks[p], moves[p], keep, own)
                    states.append(found)
                    needed = np.maximum(needed, looked)
                yield self._batch(batch, numbers, states, needed)

        return state.mapInArrow(run, self.schema)

    def averaged(self, state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
        """Every entry replaced by the floor of its parts' mean; unused entries stay.

        Each task adds up its own parts first, so what is shuffled does not grow with the vectors.
        """
        entries, places = codebooks.shape[1], [f"s{i}" for i in range(self.size)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((self.parts * entries, self.size + 1), dtype=np.int64)
            for batch in batches:
                numbers, code = self._read(batch, "numbers"), self._read(batch, "code")[:, :, 0]
                slots = code.astype(np.int64) + np.arange(self.parts) * entries
                np.add.at(sums, slots.ravel(), np.pad(numbers, ((0, 0), (0, 0), (0, 1)), constant_values=1).reshape(-1, self.size + 1))
            used = np.flatnonzero(sums[:, -1])
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, sums[used].T.copy())], ["slot", *places, "n"])

        schema = ", ".join(f"{c} long" for c in ["slot", *places, "n"])
        parts = state.select("numbers", "code").mapInArrow(run, schema)
        out = codebooks.reshape(-1, self.size).copy()
        # One row comes back for each entry of each codebook.
        for slot, *sums, n in parts.groupBy("slot").agg(*[F.sum(c) for c in [*places, "n"]]).collect():
            out[slot] = [s // n for s in sums]
        return out.reshape(codebooks.shape)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(at, BLOCK_ROWS)


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, carry: Sequence[str] = ()
) -> tuple[DataFrame, np.ndarray]:
    """Encode every vector (``vec_id``, ``embedding``) as one codebook entry per part.

    Returns a table of vec_id, the ``carry`` columns, code (two hex digits a part)
    and error (squared distance to the vector that the code stands for), and the
    codebooks: part position, entry, number. Components count as whole numbers,
    floor(scale * x). Codebooks start from the vectors with the smallest ids and
    take ``rounds`` rounds of assigning all parts and averaging.

    Vectors that are null or hold null or non-finite components are left out; zero
    vectors are kept; shorter vectors count as padded with zeros, up to a multiple
    of ``parts``. The table is computed when it is read; store it before reading it
    twice. Components beyond what exact distances allow (2^27 for 64 of them)
    count as that limit. With fewer than ``entries`` vectors, codebooks are that much
    smaller. Repeated rows each give a row; an empty table gives no rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so codebooks hold 1 to 256 entries")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    names = ["vec_id", *carry]
    kept = vectors.where(F.coalesce(finite, F.lit(False))).select(
        *[F.col(c).alias(f"carried_{i}") for i, c in enumerate(names)], F.col("embedding").cast("array<double>").alias("vector")
    )
    dims = -(-max(width(kept), 1) // parts) * parts
    first = kept.orderBy(F.col("carried_0").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    table = _Rounds(kept.drop("vector"), parts, dims)
    start = np.zeros((max(len(first), 1), dims))
    for row, (vector,) in zip(start, first):
        row[: len(vector)] = vector
    codebooks = np.ascontiguousarray(whole_components(start, scale).reshape(-1, parts, dims // parts).swapaxes(0, 1))

    keep = max(entries // 16, 1)
    state = table.first(kept, codebooks, scale, keep)
    for _ in range(rounds):
        state = stored(state.drop("squares"), "vector-codes")
        # Keep as many entries as nine in ten vectors needed for all their parts.
        keep = min(keep, max(state.agg(F.percentile_approx("needed", 0.9)).first()[0] or 0, 1))
        before, codebooks = codebooks, table.averaged(state, codebooks)
        state = table.next(state, before, codebooks, keep)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array([v.as_py().hex() for v in batch.column(batch.num_columns - 2)], pa.string())
            errors = [int(np.frombuffer(v.as_py(), dtype="<i8").sum()) for v in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], codes, pa.array(errors, pa.int64())], [*batch.schema.names[:-2], "code", "error"]
            )

    carried = state.select(*[f"carried_{i}" for i in range(len(names))])
    schema = ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in carried.schema], "code string", "error long"])
    coded = state.select(*carried.columns, "code", "squares").mapInArrow(finish, schema)
    return coded.toDF(*names, "code", "error"), codebooks
