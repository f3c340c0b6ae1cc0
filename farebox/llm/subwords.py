"""Subword tokenizers whose texts can be encoded word by word, and a memory for the words.

A tokenizer never joins characters across certain boundaries, so the tokens of a
text are those of its parts between them. Each part is encoded once and kept in a
bounded cache.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

# How byte-level tokenizers cut a text before they merge: contractions, then runs
# of letters, digits, other signs and white space, each with one space before it.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Piece tokenizers write a space as this sign.
SPACE = "\u2581"
# Texts above this many characters are read word by word instead of as one list.
LONG_TEXT = 1_000_000
# Longer words are hardly ever repeated, and would fill the cache.
LONGEST_CACHED = 100


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer of the ``tokenizers`` library, from its JSON file.

    ``plain_specials`` treats the strings of special tokens inside texts as ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_specials
        settings = json.loads(self.tokenizer.to_str())
        cut = settings["pre_tokenizer"] or {}
        if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex") or settings["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.whole = [] if plain_specials else [t["content"] for t in settings["added_tokens"]]
        self.pattern = regex.compile(BYTE_LEVEL_WORDS)
        self.same: set[str] = set()
        self.other: set[str] = set()

    def _library_words(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _compare(self, signs: set[str]) -> None:
        """Sort new characters by whether pattern and library class them alike (their Unicode versions differ)."""
        for c in signs - self.other:
            probe = f"a{c}a1{c}1.{c}. {c}{c} x{c}"
            (self.same if self.pattern.findall(probe) == self._library_words(probe) else self.other).add(c)

    def words(self, text: str) -> Iterable[str]:
        """The parts of ``text`` that are encoded on their own; all of it if it holds a special token."""
        if any(token in text for token in self.whole):
            return [text]
        signs = set(text)
        if not signs <= self.same:
            self._compare(signs - self.same)
            if not signs <= self.same:
                return self._library_words(text)
        if len(text) <= LONG_TEXT:
            return self.pattern.findall(text)
        return (found[0] for found in self.pattern.finditer(text))

    def encode(self, word: str) -> tuple[int, ...]:
        return tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        # Printable Latin-1 signs stand for themselves; the other bytes, in order, for the signs from U+0100.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        signs = {chr(b): b for b in plain}
        signs |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in signs)}
        return [
            bytes(map(signs.__getitem__, token)) if set(token) <= signs.keys() else token.encode()
            for token in map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        ]


class PieceTokenizer:
    """A BPE tokenizer of the ``sentencepiece`` library, from its model file.

    It puts a space before every text, so :meth:`encode` takes texts with that space in front.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as f:
            model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        rules = model.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError(f"{path} changes texts before it encodes them")
        if any(SPACE in piece.piece.lstrip(SPACE) for piece in model.pieces):
            raise ValueError(f"{path} has pieces that go on after a space")
        self.model = SentencePieceProcessor(model_file=path)

    def joins(self, signs: str) -> bool:
        """Whether a piece that texts can give holds a match of the pattern ``signs``."""
        special = self.model.is_control, self.model.is_unknown, self.model.is_byte
        return any(re.search(signs, self.model.id_to_piece(i)) and not any(of(i) for of in special) for i in range(self.model.get_piece_size()))

    def encode(self, word: str) -> tuple[int, ...]:
        # An empty text gets no space in front, so a word of one space cannot come from one.
        return tuple(self.model.encode(word[1:], num_threads=1)) if word != " " else (self.model.piece_to_id(SPACE),)

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        return [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        ]


class Remembered(dict):
    """word -> ``compute(word)``, kept for up to ``most`` words beside those given at the start."""

    def __init__(self, compute, most: int, given: dict | None = None):
        super().__init__(given or {})
        self.compute, self.most, self.given = compute, most + len(self), given or {}

    def __missing__(self, word: str):
        value = self.compute(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= self.most:
                self.clear()
                self.update(self.given)
            self[word] = value
        return value
