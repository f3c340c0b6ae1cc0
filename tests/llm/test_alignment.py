"""Token alignment against a version that compares all tokens of a text byte by byte."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from farebox.llm import alignment, jobs
from farebox.llm.jobs import tokenizer_path
from farebox.sources import read_table
from tests.llm.test_tokenizers import odd_texts

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def brute_force(rows):
    """One expected row per (doc_id, text), sorted."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, pre_tokenizers

    a_model, b_model = Tokenizer.from_file(tokenizer_path(A_FILE)), SentencePieceProcessor(model_file=tokenizer_path(B_FILE))
    a_model.encode_special_tokens = True
    signs = {}
    for c in map(chr, [*range(0x801), *range(0x1000, 0x10000, 0x1000), *range(0x10000, 0x110000, 0x10000)]):
        signs |= dict(zip(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0], c.encode()))
    out, pairs = [], Counter()
    for doc_id, text in rows:
        a = a_model.encode(" " + text, add_special_tokens=False) if text else None
        b = b_model.encode(text) if text else []
        a_ids = a.ids if a else []
        a_bytes = [bytes(signs.get(c, 63) for c in t) for t in (a.tokens if a else [])]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(b_model.id_to_piece, b))]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            out.append((doc_id, 0, 0, [], []))
            continue
        a_at, b_at, links, at = spans(a_bytes), spans(b_bytes), [], 0
        for i, (start, end) in enumerate(a_at):
            while b_at[at][1] <= start:
                at += 1
            j = at
            while j < len(b) and b_at[j][0] < end:
                links.append((a_ids[i], b[j]))
                j += 1
        ends = sorted({e for _, e in a_at} & {e for _, e in b_at})
        groups, i, j = [], 0, 0
        for e in ends:
            own = [[], []]
            while i < len(a_at) and a_at[i][1] <= e:
                own[0].append(str(a_ids[i]))
                i += 1
            while j < len(b_at) and b_at[j][1] <= e:
                own[1].append(str(b[j]))
                j += 1
            groups.append("|".join(",".join(x) for x in own))
        pairs.update(set(links))
        out.append((doc_id, len(a_ids), len(b), groups, links))
    best = Counter()
    for (a, _), n in pairs.items():
        best[a] = max(best[a], n)
    return sorted(
        (doc_id, n_a, n_b, len(groups), len(links), sum(pairs[p] == best[p[0]] for p in links), sum(pairs[p] for p in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, n_a, n_b, groups, links in out
    )


@pytest.mark.parametrize("work, frequent", [(7, 5), (65_536, 524_288)])
def test_alignment_equals_brute_force(spark, work, frequent):
    rows = [(i % 150, t) for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame([(i, t, "-") for i, t in rows], "doc_id long, text string, n_a string").repartition(3)
    if work < 100:
        rows = [(i, t) for i, t in rows if len(t or "") < 100_000]
        docs = docs.where("coalesce(length(text), 0) < 100000")
    got = alignment.align_tokenizers(docs, tokenizer_path(A_FILE), tokenizer_path(B_FILE), work, frequent)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_alignment_of_the_corpus_and_of_nothing(spark, odd_root):
    docs = read_table(spark, odd_root, "documents")
    got = jobs.align_document_tokens(spark, odd_root)
    assert sorted(map(tuple, got.collect())) == brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()])
    assert alignment.align_tokenizers(docs.limit(0), tokenizer_path(A_FILE), tokenizer_path(B_FILE)).count() == 0


def test_merge_is_cut_into_even_pieces():
    rng = np.random.default_rng(3)
    for _ in range(200):
        last = int(rng.integers(50, 400))
        a, b = (np.unique([*rng.integers(1, last, int(rng.integers(0, 150))), last]) for _ in range(2))
        cuts = alignment.cut_merge(a, b, 16)
        assert cuts[0].tolist() == [0, 0] and cuts[-1].tolist() == [len(a), len(b)]
        assert np.diff(cuts.sum(axis=1)).max() <= 17
        for i, j in cuts[1:-1]:
            assert max(a[i - 1] if i else 0, b[j - 1] if j else 0) < min(a[i], b[j])


def test_new_words_of_a_text_are_encoded_together(monkeypatch):
    both, calls = alignment.TokenPair(tokenizer_path(A_FILE), tokenizer_path(B_FILE)), []
    for tokenizer in both.tokenizers:
        monkeypatch.setattr(tokenizer, "encode", lambda text, encode=tokenizer.encode: calls.append(text) or encode(text))
    text = "It's  a made-up\n text,\twith  12 words\u3000 and   gaps \n " * 3
    first = [ids.tolist() for ids in both.encode(text)]
    assert len(calls) == 2
    assert [ids.tolist() for ids in both.encode(text)] == first and len(calls) == 2
    whole = both.tokenizers[0].tokenizer.encode(" " + text, add_special_tokens=False).ids, both.tokenizers[1].model.encode(text)
    assert first == list(map(list, whole))


def test_long_texts_and_forgotten_words_keep_their_tokens(monkeypatch):
    both = alignment.TokenPair(tokenizer_path(A_FILE), tokenizer_path(B_FILE))
    # Made-up texts: gaps, a word too long to remember, and the sign that pieces write for a space.
    texts = ["one two  three\n\n four " * 5 + "x" * 150 + end for end in ("", " ", "\n  ", " \u2581 y")]
    plain = [[ids.tolist() for ids in both.encode(text)] for text in texts]
    for name, value in {"LONG_TEXT": 20, "WORDS_AT_ONCE": 3, "CACHED_WORDS": 4}.items():
        monkeypatch.setattr(alignment, name, value)
    assert [[ids.tolist() for ids in both.encode(text)] for text in texts] == plain
    assert len(both.known[0]) <= 4


def test_words_of_several_texts_are_encoded_once_without_their_signs(monkeypatch):
    both, lengths = alignment.TokenPair(tokenizer_path(A_FILE), tokenizer_path(B_FILE)), []
    for tokenizer in both.tokenizers:
        monkeypatch.setattr(tokenizer, "encode", lambda text, encode=tokenizer.encode: lengths.append(len(text)) or encode(text))
    # Made-up texts with the same few words before many signs.
    texts = [f"tokens{a} aligned{b} tokens{b}{a}" for a in ".,;:!?" for b in ".,;:!?"]
    got = [[ids.tolist() for ids in pair] for pair in both.encode_all(texts)]
    assert len(lengths) == 2 and max(lengths) < 300
    a_model, b_model = both.tokenizers[0].tokenizer, both.tokenizers[1].model
    assert got == [[a_model.encode(" " + t, add_special_tokens=False).ids, b_model.encode(t)] for t in texts]


@pytest.mark.parametrize("extra", ["s,", "zzz"])
def test_pieces_across_signs_and_unspelled_texts(tmp_path, extra):
    from sentencepiece import sentencepiece_model_pb2 as pb

    with open(tokenizer_path(B_FILE), "rb") as f:
        model = pb.ModelProto.FromString(f.read())
    # A made-up model without bytes for rare signs, and with one more piece.
    model.trainer_spec.byte_fallback = False
    for i, piece in enumerate(model.pieces):
        if piece.type == piece.BYTE:
            piece.piece, piece.type = chr(0xE000 + i), piece.UNUSED
    model.pieces.add(piece=extra, score=0, type=pb.ModelProto.SentencePiece.USER_DEFINED)
    file = tmp_path / "pieces.model"
    file.write_bytes(model.SerializeToString())
    both = alignment.TokenPair(tokenizer_path(A_FILE), str(file))
    texts = ["words, zzz words", "a rare \U0001F9FF, sign", "", "words, again"]
    got = [ids.tolist() for _, ids in both.encode_all(texts)]
    assert got == [both.tokenizers[1].model.encode(texts[0]), [], [], both.tokenizers[1].model.encode(texts[3])]
    assert len(model.pieces) - 1 in got[0]
