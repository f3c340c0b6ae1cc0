"""Chat formatting with a loss mask aligned to tokens.

Turns are rendered between markers that the tokenizer treats as single tokens,
whole conversations are encoded once with character offsets, and the spans of
assistant text are found among the token offsets by binary search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKERS = (TURN, TEXT, END)
FORMATTED_SCHEMA = (
    "conv_id long, part int, formatted string, token_ids array<int>, "
    "token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"
)


def escape(text: str) -> str:
    r"""Make a text free of ``<|``: every ``<``, backslashes, ``|`` gains one backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        role, _, text = turn.removesuffix(END).partition(TEXT)
        turns.append((unescape(role), unescape(text)))
    return turns


def loss_texts(formatted: str, starts: list[int], ends: list[int], mask: list[bool]) -> list[str]:
    """The texts that the loss mask covers, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.asarray(mask, dtype=np.int8), [0]))))
    return [unescape(formatted[starts[a] : ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2])]


def load_tokenizer(tokenizer_file: str):
    """A byte-level tokenizer whose offsets keep white space and which knows the markers."""
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(m, normalized=False, special=True) for m in MARKERS])
    return tokenizer


def format_part(tokenizer, turns: list[tuple[str, str]], loss_role: str) -> tuple[str, list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Render turns, encode them once and mask the tokens of ``loss_role`` texts."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        pieces += [head, body, END]
        if role == loss_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    formatted = "".join(pieces)
    encoded = tokenizer.encode(formatted, add_special_tokens=False)
    starts, ends = np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2).T
    mask = np.zeros(len(starts), dtype=bool)
    if spans:
        span_starts, span_ends = np.array(spans).T
        first = np.searchsorted(ends, span_starts, side="right")
        last = np.searchsorted(starts, span_ends, side="left")
        for a, b in zip(first, last):
            mask[a:b] = True
    return formatted, encoded.ids, starts, ends, mask


def format_conversations(
    turns: DataFrame, tokenizer_file: str, loss_role: str = "assistant", part_chars: int = 4_000_000
) -> DataFrame:
    """Format conversations given one row per turn (``conv_id``, ``turn``, ``role``, ``text``).

    Returns conv_id, part, formatted, token_ids, token_starts, token_ends (code
    points in ``formatted``) and loss_mask. A conversation is one row, unless its
    text passes ``part_chars``: then it continues in further parts, cut between
    turns, where tokens never join. Parts of a conversation stand together and in
    order in one partition, so memory holds one part whatever a conversation's size.

    Null roles and texts are empty; a null turn comes first; rows that tie on
    their turn are ordered by role, then text, and repeated rows all stay. Other
    columns are ignored; an empty table gives no rows.
    """
    ordered = (
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            F.coalesce(F.col("role"), F.lit("")).alias("role"),
            F.coalesce(F.col("text"), F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    names = ["conv_id", "part", "formatted", "token_ids", "token_starts", "token_ends", "loss_mask"]
    ints = pa.list_(pa.int32())
    kinds = [pa.int64(), pa.int32(), pa.string(), ints, ints, ints, pa.list_(pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        current, part, held, chars = None, 0, [], 0

        def flush() -> pa.RecordBatch:
            row = (current, part, *format_part(tokenizer, held, loss_role))
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (conv_id != current or chars + len(text) > part_chars):
                    yield flush()
                    part = part + 1 if conv_id == current else 0
                    held, chars = [], 0
                current = conv_id
                held.append((role, text))
                chars += len(text)
        if held:
            yield flush()

    return ordered.mapInArrow(run, FORMATTED_SCHEMA)


DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation: what its formatted text and loss mask say when read back.

    Takes :func:`format_conversations`' rows as they come, part after part, and
    returns the number of turns, a digest of all roles and texts, the characters
    and digest of the text under the loss mask, and the formatted length.
    """
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, list] = {n: [] for n in ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")}
        current, started = None, False

        def close() -> None:
            for name, value in zip(rows, (current, n_turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), length)):
                rows[name].append(value)

        for batch in batches:
            for conv_id, part, text, starts, ends, mask in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    if started:
                        close()
                    started = True
                    current, n_turns, loss_chars, length = conv_id, 0, 0, 0
                    all_turns, loss = hashlib.sha256(), hashlib.sha256()
                for role, said in parse_turns(text):
                    n_turns += 1
                    all_turns.update(f"{role}\n{said}\n".encode())
                for said in loss_texts(text, starts, ends, mask):
                    loss_chars += len(said)
                    loss.update(said.encode())
                length += len(text)
        if started:
            close()
        yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([(n, pa.string() if "sha256" in n else pa.int64()) for n in rows]))

    return formatted.select("conv_id", "part", "formatted", "token_starts", "token_ends", "loss_mask").mapInArrow(run, DIGEST_SCHEMA)
