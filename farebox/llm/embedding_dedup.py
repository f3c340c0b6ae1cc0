"""Near-duplicate vectors by an exact metric range join over pivots.

Cosine on unit vectors is a distance, so vectors are dealt to the cell of their
nearest pivot. By the triangle inequality a vector can only be within the radius
of something in another cell if it lies that close to the plane halfway between
the two pivots; then a copy visits that cell. Cells are compared independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored
from farebox.llm.components import connected_components
from farebox.llm.vectors import matrix, runs, unusable, usable, width

# Single precision decides similarities farther than this from the threshold.
SINGLE_MARGIN = 1e-4
LINKS_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def deal_to_cells(groups: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Rows (cell, home, id, copies, vector): each vector at home once and as a visitor where it must be.

    Visits go to cells of higher number only, so every pair meets once.
    """
    dims = pivots.shape[1]
    between = np.linalg.norm(pivots[:, None] - pivots[None], axis=2) if len(pivots) <= 256 else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                unit = _unit(matrix(batch.column(2), dims))
                squared = 2 - 2 * unit @ pivots.T
                home = squared.argmin(axis=1)
                apart = between[home] if between is not None else np.sqrt(np.maximum(0, 2 - 2 * pivots[home] @ pivots.T))
                to_plane = squared - squared[np.arange(len(home)), home][:, None]
                visits = (to_plane <= 2 * (radius + 1e-9) * apart + 1e-9) & (np.arange(len(pivots)) > home[:, None])
                row, cell = np.nonzero(visits)
                rows = np.concatenate((np.arange(len(home)), row))
                is_home = np.arange(len(rows)) < len(home)
                sent = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate((home, cell)).astype(np.int32)),
                        pa.array(is_home),
                        sent.column(0),
                        sent.column(1),
                        pa.array([v.tobytes() for v in unit[rows]], pa.binary()),
                    ],
                    ["cell", "home", "id", "copies", "vector"],
                )

    return groups.select("id", "copies", "vector").mapInArrow(run, "cell int, home boolean, id long, copies long, vector binary")


class Homes:
    """The home vectors of one block, with what links them so far."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, unit: np.ndarray, threshold: float):
        self.ids, self.copies, self.unit, self.threshold = ids, copies, unit, threshold
        self.single = unit.astype(np.float32)
        near = self.near(unit)
        np.fill_diagonal(near, False)
        self.links = near @ copies
        self.group = np.full(len(ids), -1)
        for i in range(len(ids)):
            if self.group[i] < 0:
                self.group[i], frontier = i, [i]
                while frontier:
                    found = np.flatnonzero(near[frontier.pop()] & (self.group < 0))
                    self.group[found] = i
                    frontier.extend(found)

    def near(self, unit: np.ndarray) -> np.ndarray:
        """Which homes (rows) reach the threshold with which vectors (columns)."""
        similar = self.single @ unit.astype(np.float32).T
        near = similar >= self.threshold - SINGLE_MARGIN
        home, other = np.nonzero(near & (similar < self.threshold + SINGLE_MARGIN))
        near[home, other] = np.einsum("ij,ij->i", self.unit[home], unit[other]) >= self.threshold
        return near

    def own_links(self) -> pa.RecordBatch:
        linked = self.group != np.arange(len(self.ids))
        return _links(self.ids[self.group[linked]], self.ids[linked], self.ids, self.links)

    def meet(self, ids: np.ndarray, copies: np.ndarray, unit: np.ndarray) -> pa.RecordBatch:
        """Links of visitors: their counts, and one link to each group of homes that a visitor reaches."""
        near = self.near(unit)
        touched = np.flatnonzero(near.any(axis=1))
        a, b = [ids[:0]], [ids[:0]]
        order = touched[np.argsort(self.group[touched], kind="stable")]
        for members in np.split(order, np.flatnonzero(np.diff(self.group[order])) + 1) if len(order) else ():
            reached = np.flatnonzero(near[members].any(axis=0))
            a.append(np.full(len(reached), self.ids[self.group[members[0]]]))
            b.append(ids[reached])
        return _links(
            np.concatenate(a),
            np.concatenate(b),
            np.concatenate((self.ids[touched], ids)),
            np.concatenate((near[touched] @ copies, self.copies @ near)),
        )


def _links(a: np.ndarray, b: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Links as (a, b, null), counts above zero as (id, null, n)."""
    ids, counts = ids[counts > 0], counts[counts > 0]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate((a, ids)), pa.int64()),
            pa.concat_arrays([pa.array(b, pa.int64()), pa.nulls(len(ids), pa.int64())]),
            pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(counts, pa.int64())]),
        ],
        schema=LINKS_SCHEMA,
    )


def link_cells(dealt: DataFrame, threshold: float, homes_per_block: int) -> DataFrame:
    """Compare each cell's homes with one another and with its visitors: (a, b, null) and (id, null, n).

    A cell with more than ``homes_per_block`` homes is split into blocks; each block
    holds its homes and reads everything else past them, so memory stays bounded.
    """
    spark = dealt.sparkSession
    counts = dealt.where("home").groupBy("cell").count().collect()
    blocks = F.broadcast(
        spark.createDataFrame([(r["cell"], -(-r["count"] // homes_per_block)) for r in counts] or [(0, 1)], "cell int, blocks long")
    )
    own = F.when(F.col("home"), F.pmod(F.xxhash64("id"), F.col("blocks"))).otherwise(F.lit(-1))
    placed = dealt.join(blocks, "cell").withColumn("own", own)
    first = F.greatest(F.col("own"), F.lit(0))
    rows = placed.select(
        "cell",
        F.explode(F.sequence(first, F.col("blocks") - 1)).alias("block"),
        "own",
        "id",
        "copies",
        "vector",
    ).select("cell", "block", (F.col("own") != F.col("block")).cast("int").alias("visiting"), "id", "copies", "vector")
    ordered = rows.repartition("cell", "block").sortWithinPartitions("cell", "block", "visiting")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, homes = None, [], None

        def settle() -> Homes | None:
            return Homes(*(np.concatenate(x) for x in zip(*parts)), threshold) if parts else None

        for whole in batches:
            for (cell, block, visiting), rows in runs(whole, 3):
                if (cell, block) != at:
                    if homes is None and (homes := settle()):
                        yield homes.own_links()
                    at, parts, homes = (cell, block), [], None
                for start in range(0, rows.num_rows, homes_per_block):
                    some = rows.slice(start, homes_per_block)
                    unit = np.frombuffer(b"".join(some.column(5).to_pylist())).reshape(some.num_rows, -1)
                    part = (some.column(3).to_numpy(), some.column(4).to_numpy(), unit)
                    if not visiting:
                        parts.append(part)
                        continue
                    if homes is None and (homes := settle()):
                        yield homes.own_links()
                    if homes:
                        yield homes.meet(*part)
        if homes is None and (homes := settle()):
            yield homes.own_links()

    return ordered.mapInArrow(run, "a long, b long, n long")


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, homes_per_block: int = 4096, max_pivots: int = 1024
) -> DataFrame:
    """Link all vectors (``vec_id``, ``embedding``) whose cosine is at least ``threshold``.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept (whether that is the vector
    itself). Exact: every pair at or above the threshold is found. Equal vectors
    are compared once and counted as often as they occur.

    Null vectors, zero vectors and those with null or non-finite components link
    with nothing; vectors of different lengths compare as if padded with zeros;
    other columns are ignored; an empty table gives no rows. Every row counts as
    a vector of its own and gets its own result, also where rows repeat; different
    vectors under one ``vec_id`` share their links. Rows without a ``vec_id`` link
    with nothing. The driver holds at most ``max_pivots`` vectors.
    """
    good = usable(vectors)
    groups = stored(
        good.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-groups"
    )
    dims = width(groups)
    wanted = min(max_pivots, -(-groups.count() // homes_per_block))
    chosen = [r["vector"] for r in groups.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()]
    pivots = _unit(matrix(pa.array(chosen, pa.list_(pa.float64())), dims)) if chosen else np.zeros((1, dims))
    radius = float(np.sqrt(max(0.0, 2 - 2 * threshold)))
    dealt = stored(deal_to_cells(groups, pivots, radius), "vector-cells")
    found = stored(link_cells(dealt, threshold, homes_per_block), "vector-links")
    counts = found.where("n is not null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    components = connected_components(found.where("n is null").select("a", "b"))
    labelled = stored(
        groups.join(counts, "id", "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select(
            "vector",
            (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "vector-labels",
    )
    linked = good.join(labelled, "vector").select("vec_id", F.col("n_links").cast("long").alias("n_links"), "component_id")
    alone = unusable(vectors).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
