"""Approximate nearest neighbours with a hash-prefix forest.

Every tree is a sorted array of long hash strings, one bit per random direction.
A query descends to its longest prefix match in each tree, then all trees ascend
together, one bit at a time, until their matches hold enough candidates. These
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.llm.vectors import matrix, runs, usable, width

HASH_BITS = 32


class Forest:
    """Sorted hash strings of one block of vectors, for the largest inner product.

    Vectors are scaled into the unit ball and given one more component that lifts
    them onto the sphere, where the largest inner product is the smallest angle.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        self.ids, self.vectors, self.trees = ids, vectors, trees
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((vectors.shape[1] + 1, trees * HASH_BITS))
        scaled = vectors / np.linalg.norm(vectors, axis=1).max()
        lift = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
        codes = self._codes(np.column_stack((scaled, lift)))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, lifted: np.ndarray) -> np.ndarray:
        """Hash strings as numbers, first bit highest: one row per tree."""
        out = np.empty((self.trees, len(lifted)), dtype=np.uint64)
        for at in range(0, len(lifted), 4096):
            bits = (lifted[at : at + 4096] @ self.directions > 0).reshape(-1, self.trees, HASH_BITS)
            out[:, at : at + 4096] = np.packbits(bits, axis=2).view(">u4")[:, :, 0].T
        return out

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> Iterator[tuple]:
        """Per query: its best ``k`` candidates other than itself, as (query, ids, scores)."""
        codes = self._codes(np.column_stack((queries, np.zeros(len(queries)))))
        wanted = max(4 * k, int(share * len(self.ids)))
        low = np.empty((HASH_BITS + 1, self.trees, len(queries)), dtype=np.int64)
        high = np.empty_like(low)
        for depth in range(HASH_BITS + 1):
            rest = np.uint64((1 << (HASH_BITS - depth)) - 1)
            for t in range(self.trees):
                low[depth, t] = np.searchsorted(self.sorted[t], codes[t] & ~rest, side="left")
                high[depth, t] = np.searchsorted(self.sorted[t], codes[t] | rest, side="right")
        matches = (high - low).sum(axis=1)
        for q, own in enumerate(query_ids):
            depth = int(np.flatnonzero(matches[:, q] >= min(wanted, self.trees * len(self.ids)))[-1])
            seen = np.zeros(len(self.ids), dtype=bool)
            while True:
                for t in range(self.trees):
                    seen[self.order[t, low[depth, t, q] : high[depth, t, q]]] = True
                if depth == 0 or np.count_nonzero(seen) >= min(wanted, len(self.ids)):
                    break
                depth -= 1
            found = np.flatnonzero(seen & (self.ids != own))
            scores = self.vectors[found] @ queries[q]
            if len(found) > k:
                # Everything that ties with the k-th best stays until ids break the tie.
                best = scores >= np.partition(scores, -k)[-k]
                found, scores = found[best], scores[best]
            top = np.lexsort((self.ids[found], -scores))[:k]
            yield own, self.ids[found[top]], scores[top]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    trees: int = 24,
    candidate_share: float = 0.6,
    vectors_per_block: int = 8192,
    seed: int = 11,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables have ``vec_id`` and ``embedding``. Returns query_id, rank (from 1),
    vec_id and score, ties going to the smaller vec_id. A query's own row is no
    candidate. Vectors are indexed in blocks of about ``vectors_per_block``; each
    query visits every block, which compares at least ``candidate_share`` of its
    vectors, and only the best ``k`` of a block are passed on. A larger share
    raises recall and cost.

    Null vectors, zero vectors and those with null or non-finite components take
    no part, nor do rows without a ``vec_id``; shorter vectors count as padded with
    zeros; other columns are ignored; empty tables give no rows. A ``vec_id`` given
    several times counts once, with its smallest vector.
    """
    index, asked = usable(vectors), usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows, longest = index.agg(F.count("*"), F.max(F.size("vector"))).first()
    dims = max(longest or 0, width(asked))
    blocks = max(1, -(-rows // vectors_per_block))
    placed = index.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(0).alias("asking"), "vec_id", "vector")
    sent = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(1).alias("asking"), "vec_id", "vector")
    ordered = placed.union(sent).repartition("block").sortWithinPartitions("block", "asking", "vec_id", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, forest = None, [], None
        for whole in batches:
            for (block, asking), rows in runs(whole, 2):
                if block != at:
                    at, parts, forest = block, [], None
                part = rows.column(2).to_numpy(), matrix(rows.column(3), dims)
                if not asking:
                    parts.append(part)
                    continue
                if forest is None and parts:
                    ids, stored_vectors = (np.concatenate(x) for x in zip(*parts))
                    # Rows of one vec_id share a block, smallest vector first.
                    ids, first = np.unique(ids, return_index=True)
                    forest = Forest(ids, stored_vectors[first], trees, seed)
                for start in range(0, rows.num_rows, 256) if forest else ():
                    found = list(forest.search(part[0][start : start + 256], part[1][start : start + 256], k, candidate_share))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.concatenate([np.full(len(ids), own) for own, ids, _ in found]), pa.int64()),
                            pa.array(np.concatenate([ids for _, ids, _ in found]), pa.int64()),
                            pa.array(np.concatenate([scores for *_, scores in found]), pa.float64()),
                        ],
                        ["query_id", "vec_id", "score"],
                    )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = ordered.mapInArrow(run, "query_id long, vec_id long, score double")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
