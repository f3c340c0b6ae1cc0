"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text into tokens that end at certain bytes. Merging the two
sorted lists of ends shows which tokens overlap, and where both end together. The
merge is cut into pieces of equal work by binary searches along its diagonals, so
a very long text is spread over tasks like many short ones. Pieces give their
overlaps on their own; only the groups of texts in several pieces are put
together again, in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import stored, utf8
from farebox.llm.subwords import LONG_TEXT, LONGEST_CACHED, SPACE, ByteLevelTokenizer, PieceTokenizer

# Texts of one task are numbered from its partition's number times 2^33.
TASK_TEXTS_BITS = 33
# Words that a worker remembers.
CACHED_WORDS = 500_000
# Words of a long text that are looked up together; short texts share a lookup.
WORDS_AT_ONCE = 100_000
# White space, then what follows it up to a space: no token of either kind reaches across such a cut.
# (Old Unicode versions class U+180E as white space.)
WORDS = re.compile(r"[\s\u180E]*+(?:[^\s\u180E]++(?:(?! )[\s\u180E]++)?+)++|[\s\u180E]++")
# Byte-level tokenizers, and nearly all piece tokenizers, also cut between a Latin letter and an ASCII sign or digit.
LETTER, SIGN = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F", r"!-@\[-`{-~"
SHORT_WORDS = re.compile(
    rf" [{LETTER}]++(?=[ {SIGN}])"
    rf"|(?!\Z)[\s\u180E]*+(?:[^\s\u180E{LETTER}]++|[{LETTER}]++(?![{SIGN}])|(?! )[\s\u180E]++)*+[{LETTER}]*+"
)
# A word that such a cut can follow.
LETTER_WORD = " a"


def cut_merge(a_ends: np.ndarray, b_ends: np.ndarray, work: int) -> np.ndarray:
    """Cut the merge of two sorted arrays into pieces of about ``work`` ends: rows of (first of a, first of b).

    Each cut is found by a binary search along its diagonal of the merge, all at
    once. Equal ends stay in one piece.
    """
    diagonal = np.arange(work, len(a_ends) + len(b_ends), work)
    low, high = np.maximum(diagonal - len(b_ends), 0), np.minimum(diagonal, len(a_ends))
    while (open_ := low < high).any():
        middle = (low + high)[open_] // 2
        taken = a_ends[middle] <= b_ends[diagonal[open_] - middle - 1]
        low[open_], high[open_] = np.where(taken, middle + 1, low[open_]), np.where(taken, high[open_], middle)
    other = diagonal - low
    split = (low > 0) & (other < len(b_ends))
    split[split] = a_ends[low[split] - 1] == b_ends[other[split]]
    cuts = np.column_stack((low, other + split))
    ends = np.array([len(a_ends), len(b_ends)])
    return np.unique(np.vstack(([0, 0], cuts[(cuts < ends).all(axis=1)], ends)), axis=0)


class TokenPair:
    """Two tokenizers with the ids of the words they have met, up to ``CACHED_WORDS``."""

    def __init__(self, a_file: str, b_file: str):
        self.tokenizers = ByteLevelTokenizer(a_file, plain_specials=True), PieceTokenizer(b_file)
        self.bytes = [t.token_bytes() for t in self.tokenizers]
        # Two bytes an id where that is enough.
        self.kind = np.dtype("<u2" if max(map(len, self.bytes)) <= 1 << 16 else "<u4")
        self.lengths = [np.array([len(b) for b in own], dtype=np.int64) for own in self.bytes]
        # A word that a tokenizer does not spell has no ids.
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        short = self._ids(LETTER_WORD) and not self.tokenizers[1].joins(f"[{LETTER}][{SIGN}]")
        self.words = SHORT_WORDS if short else WORDS

    def _ids(self, text: str) -> list[np.ndarray] | None:
        """Ids of both tokenizers over ``text``; None if either does not spell it."""
        both = []
        for tokenizer, own in zip(self.tokenizers, self.bytes):
            ids = tokenizer.encode(text)
            if b"".join(map(own.__getitem__, ids)) != text.encode():
                return None
            both.append(np.array(ids, dtype=self.kind))
        return both

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one go, as a text that has them in a row."""
        # Words without a space in front follow a letter, as they do in texts.
        row = [part for word in words for part in ((word,) if word[0] == " " else (LETTER_WORD, word))]
        both = self._ids("".join(row))
        if both:
            ends = np.cumsum([len(word.encode()) for word in row])
            for side, ids in enumerate(both):
                packed = ids.tobytes()
                cuts = ((np.searchsorted(self.ends(side, ids), ends) + 1) * self.kind.itemsize).tolist()
                self.known[side].update(zip(row, [packed[a:b] for a, b in zip([0, *cuts], cuts)]))
        elif len(words) > 1:
            self._learn(words[: len(words) // 2])
            self._learn(words[len(words) // 2 :])
        else:
            for known in self.known:
                known[words[0]] = b""

    def _encode_words(self, words: Sequence[str]) -> list[pa.LargeBinaryArray]:
        """Both tokenizers' ids of every word."""
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        needed = {LETTER_WORD, *distinct}
        new = needed.difference(self.known[0])
        if (surplus := len(self.known[0]) + len(new) - CACHED_WORDS) > 0:
            # Forget the words that were learned first, a quarter at a time.
            for word in list(islice((w for w in self.known[0] if w not in needed), surplus + CACHED_WORDS // 4)):
                for known in self.known:
                    del known[word]
        # Only a text's last word may end in white space, which would join that of a next one.
        gaps = [word for word in new if word[-1].isspace() or word[-1] == "\u180E"]
        for group in (list(new.difference(gaps)) + gaps[:1], *([word] for word in gaps[1:])):
            if group:
                self._learn(group)
        ids = [pa.array(map(known.__getitem__, distinct), pa.large_binary()).take(coded.indices) for known in self.known]
        for word in new:
            if len(word) > LONGEST_CACHED:
                for known in self.known:
                    del known[word]
        return ids

    def _encode_together(self, texts: list[str]) -> Iterator[list[np.ndarray]]:
        words = [self.words.findall(" " + text) if text else [] for text in texts]
        cuts = np.cumsum([0, *map(len, words)])
        both = [self._unpacked(ids) for ids in self._encode_words(list(chain.from_iterable(words)))]
        unspelled = np.flatnonzero(np.diff(both[0][1]) == 0)
        without = set((np.searchsorted(cuts, unspelled, "right") - 1).tolist())
        bounds = [ends[cuts].tolist() for _, ends in both]
        for i in range(len(texts)):
            yield [ids[:0] if i in without else ids[own[i] : own[i + 1]] for (ids, _), own in zip(both, bounds)]

    def _unpacked(self, ids: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where those of each word start and end."""
        _, ends, packed = ids.buffers()
        ends = np.frombuffer(ends, dtype=np.int64)[: len(ids) + 1] // self.kind.itemsize
        return np.frombuffer(packed or b"", dtype=self.kind, count=ends[-1]), ends

    def _encode_alone(self, text: str) -> list[np.ndarray]:
        """Ids over a long text, or one with the sign that pieces write for a space."""
        if SPACE in text:
            return self._ids(" " + text) or [np.array([], dtype=self.kind)] * 2
        parts = []
        for words in batched((found[0] for found in self.words.finditer(" " + text)), WORDS_AT_ONCE):
            parts.append([self._unpacked(ids) for ids in self._encode_words(words)])
            if (np.diff(parts[-1][0][1]) == 0).any():
                return [np.array([], dtype=self.kind)] * 2
        return [np.concatenate([ids for ids, _ in side]) for side in zip(*parts)]

    def encode_all(self, texts: Iterable[str]) -> Iterator[list[np.ndarray]]:
        """Ids of both tokenizers over a space and each text; none if either does not spell that."""
        together, size = [], 0
        for text in texts:
            alone = len(text) > LONG_TEXT or SPACE in text
            if together and (alone or size + len(text) > LONG_TEXT):
                yield from self._encode_together(together)
                together, size = [], 0
            if alone:
                yield self._encode_alone(text)
            else:
                together.append(text)
                size += len(text)
        if together:
            yield from self._encode_together(together)

    def encode(self, text: str) -> list[np.ndarray]:
        return next(self.encode_all([text]))

    def ends(self, side: int, ids: np.ndarray, start: int = 0) -> np.ndarray:
        return start + np.cumsum(self.lengths[side][ids])

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for each pair of ids."""
        return a.astype(np.int64) * len(self.lengths[1]) + b


@lru_cache(maxsize=1)
def opened(a_file: str, b_file: str) -> TokenPair:
    """The tokenizers of this worker; its later tasks find them open and their words encoded."""
    return TokenPair(a_file, b_file)


PIECE = "text long, doc_id long, piece int, pieces int, a binary, b binary, a_start long, b_start long"


def token_pieces(docs: DataFrame, a_file: str, b_file: str, work: int) -> DataFrame:
    """Both tokenizers' ids of every document, in pieces of about ``work`` token ends.

    A piece that is not the last also holds the next token of both sides, which may reach into it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, number = opened(a_file, b_file), TaskContext.get().partitionId() << TASK_TEXTS_BITS
        names, kinds = zip(*[(c.split()[0], {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split()[1]]) for c in PIECE.split(", ")])
        for batch in batches:
            rows, size = [], 0
            texts = (text.as_py().decode("utf-8", "replace") for text in batch.column(1))
            for doc_id, (a, b) in zip(batch.column(0).to_pylist(), both.encode_all(texts)):
                if len(a) + len(b) <= work:
                    rows.append((number, doc_id, 0, 1, a.tobytes(), b.tobytes(), 0, 0))
                else:
                    a_ends, b_ends = both.ends(0, a), both.ends(1, b)
                    cuts = cut_merge(a_ends, b_ends, work).tolist()
                    for i, ((a0, b0), (a1, b1)) in enumerate(zip(cuts, cuts[1:])):
                        starts = int(a_ends[a0 - 1]) if a0 else 0, int(b_ends[b0 - 1]) if b0 else 0
                        rows.append((number, doc_id, i, len(cuts) - 1, a[a0 : a1 + 1].tobytes(), b[b0 : b1 + 1].tobytes(), *starts))
                number, size = number + 1, size + len(a) + len(b)
                if size > 8_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("content")).mapInArrow(run, PIECE)


class Piece:
    """Tokens whose ends lie in one piece, and what they overlap."""

    def __init__(self, both: TokenPair, row: dict):
        a, b = (np.frombuffer(row[c], dtype=both.kind) for c in "ab")
        ahead = row["piece"] + 1 < row["pieces"]
        self.n_a, self.n_b = len(a) - ahead, len(b) - ahead
        a_ends, b_ends = both.ends(0, a, row["a_start"]), both.ends(1, b, row["b_start"])
        self.a, self.b = a[: self.n_a], b[: self.n_b]
        # Every end closes one overlap: between its own token and the other side's token that reaches it.
        b_at, a_at = np.searchsorted(b_ends, a_ends[: self.n_a]), np.searchsorted(a_ends, b_ends[: self.n_b])
        alone = a_ends[a_at] != b_ends[: self.n_b] if self.n_b else np.array([], dtype=bool)
        self.links = np.concatenate((both.pair(self.a, b[b_at]), both.pair(a[a_at[alone]], self.b[alone])))
        # Places of the tokens, on either side, at which both end.
        self.b_last = np.flatnonzero(~alone)
        self.a_last = a_at[self.b_last]


class GroupText:
    """Groups as text: ids of both sides up to each common end, ``a1,a2|b1;a3|b2``."""

    def __init__(self, sizes: list[int]):
        self.b_from = 2 * sizes[0]
        self.parts = pa.array([b"%d%s" % (i, end) for size, ends in zip(sizes, (b",|", b",;")) for i in range(size) for end in (ends[:1], ends[1:])])

    def write(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> bytes:
        """The text of groups that end at these places, each with ``;`` after it."""
        codes = a.astype(np.int64) * 2, b.astype(np.int64) * 2 + self.b_from
        codes[0][a_last] += 1
        codes[1][b_last] += 1
        # The tokens of a group stand together, those of A first.
        sizes = np.column_stack((np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1))).ravel()
        of_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        out = np.empty(len(of_b), dtype=np.int64)
        out[~of_b], out[of_b] = codes
        # The values of an Arrow array lie next to each other.
        return self.parts.take(pa.array(out)).buffers()[2].to_pybytes()


def _pieces(batches: Iterator[pa.RecordBatch], both: TokenPair) -> Iterator[tuple[list[dict], list[Piece]]]:
    """Rows in small blocks, with their pieces."""
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            rows = batch.slice(at, 64).to_pylist()
            yield rows, [Piece(both, row) for row in rows]


def pair_counts(pieces: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How many texts link each pair of ids: pair, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, pieces_ in _pieces(batches, opened(a_file, b_file)):
            found = [np.unique(piece.links) for piece in pieces_]
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in found])))
            pairs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([pa.array([r["text"] for r in rows], pa.int64()), pairs], ["text", "pairs"])

    def linked(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(run, "text long, pairs array<long>").select("text", F.explode("pairs").alias("pair"))

    # A text in several pieces may link a pair in more than one of them.
    several = linked(pieces.where("pieces > 1")).distinct()
    return linked(pieces.where("pieces = 1")).union(several).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))


def _digests(pieces: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """SHA-256 of the groups of every text in several pieces, read in order: text, groups_sha256."""
    ordered = pieces.where("pieces > 1").repartition("text").sortWithinPartitions("text", "piece")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = opened(a_file, b_file)
        groups = GroupText(list(map(len, both.bytes)))
        for rows, found in _pieces(batches, both):
            done = []
            for row, piece in zip(rows, found):
                if row["piece"] == 0:
                    digest, a, b, held = hashlib.sha256(), piece.a[:0], piece.b[:0], b""
                # A group that an earlier piece left open comes first.
                a_last, b_last = piece.a_last + len(a), piece.b_last + len(b)
                a, b = np.concatenate((a, piece.a)), np.concatenate((b, piece.b))
                if len(a_last):
                    a_cut, b_cut = a_last[-1] + 1, b_last[-1] + 1
                    written = held + groups.write(a[:a_cut], b[:b_cut], a_last, b_last)
                    digest.update(written[:-1])
                    a, b, held = a[a_cut:], b[b_cut:], written[-1:]
                if row["piece"] + 1 == row["pieces"]:
                    done.append((row["text"], digest.hexdigest()))
            if done:
                texts, digests = zip(*done)
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.int64()), pa.array(digests)], ["text", "groups_sha256"])

    return ordered.mapInArrow(run, "text long, groups_sha256 string")


TOTALS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_tokenizers(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    work: int = 65_536,
    frequent_pairs: int = 524_288,
) -> DataFrame:
    """Align the tokens of a byte-level (A) and a piece tokenizer (B) over every document (``doc_id``, ``text``).

    Both encode a space and the text, without special tokens. Tokens of A and B are
    linked where their bytes overlap, and grouped up to each byte where both end. A
    pair of ids counts once for every document that links it. Returns doc_id, the
    numbers of A and B tokens, groups and links (n_a, n_b, n_groups, n_links), n_best
    (links whose pair has its A id's highest count), count_sum (counts over all
    links) and groups_sha256 (of all groups as ``a1,a2|b1;a3|b2``, ids in decimal).

    Counts of the ``frequent_pairs`` most frequent pairs are sent to all tasks; the
    others, each in few documents, are joined. ``work`` and
    ``frequent_pairs`` do not change the result. The files must be at the same path on
    every machine.

    Null and empty texts, and texts that either tokenizer does not spell exactly, have
    no tokens: zeros and an empty groups_sha256. Texts of any length are taken whole;
    repeated rows each give a row and count as documents of their own; other columns
    are ignored; an empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, a_file, b_file, work), "token-pieces")
    b_size = len(PieceTokenizer(b_file).token_bytes())
    # One A id has at most as many pairs as B has ids.
    highest = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / b_size)))
    counts = stored(stored(pair_counts(pieces, a_file, b_file), "pair-counts").withColumn("best", F.col("n") == highest), "best-pairs")
    table = counts.orderBy(F.col("n").desc(), "pair").limit(frequent_pairs).toArrow().sort_by("pair")
    frequent = docs.sparkSession.sparkContext.broadcast([c.to_numpy() for c in table.columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = opened(a_file, b_file)
        groups = GroupText(list(map(len, both.bytes)))
        pairs, n, best = frequent.value
        for rows, found in _pieces(batches, both):
            out = []
            for row, piece in zip(rows, found):
                at = np.minimum(np.searchsorted(pairs, piece.links), len(pairs) - 1)
                known = pairs[at] == piece.links if len(pairs) else np.zeros(0, dtype=bool)
                digest = "" if row["pieces"] == 1 else None
                if piece.n_a and row["pieces"] == 1:
                    digest = hashlib.sha256(groups.write(piece.a, piece.b, piece.a_last, piece.b_last)[:-1]).hexdigest()
                sums = int(best[at[known]].sum()), int(n[at[known]].sum())
                sizes = piece.n_a, piece.n_b, len(piece.a_last), len(piece.links)
                out.append((row["text"], row["doc_id"], *sizes, *sums, digest, piece.links[~known]))
            *columns, rare = zip(*out)
            kinds = [pa.int64()] * (len(columns) - 1) + [pa.string()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)] + [pa.array(rare, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["text", "doc_id", *TOTALS, "groups_sha256", "rare"])

    kinds = ", ".join(f"{c} long" for c in ["text", "doc_id", *TOTALS])
    parts = stored(pieces.mapInArrow(run, f"{kinds}, groups_sha256 string, rare array<long>"), "aligned-pieces")
    rare = parts.select("text", F.explode("rare").alias("pair")).join(counts, "pair")
    rare = rare.groupBy("text").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    whole = parts.drop("rare").unionByName(rare, allowMissingColumns=True)
    whole = whole.unionByName(_digests(pieces, a_file, b_file), allowMissingColumns=True)
    totals = [F.sum(c).alias(c) for c in TOTALS]
    return whole.groupBy("text").agg(F.max("doc_id").alias("doc_id"), *totals, F.max("groups_sha256").alias("groups_sha256")).drop("text")
