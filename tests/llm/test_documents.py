"""Document operators against brute-force versions, on small made-up corpora."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import language, mixing, packing, personal_data, repeats, simhash
from farebox.llm.jobs import tokenizer_path

COLUMNS = "doc_id long, text string, lang string, source string, fingerprint string, spans string, size int, id_ int"


def corpus(spark, texts, langs=None, sources=None):
    """Documents with extra columns whose names clash with those the operators use."""
    n = len(texts)
    rows = zip(range(n), texts, langs or ["xx"] * n, sources or ["s"] * n, ["-"] * n, ["-"] * n, [0] * n, [0] * n)
    return spark.createDataFrame(list(rows), COLUMNS)


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def components(n, links):
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_covering_masks_catch_every_pair_within_the_radius():
    masks = simhash.covering_masks(3, list(range(64)))
    rng = random.Random(1)
    for _ in range(2000):
        change = sum(1 << p for p in rng.sample(range(64), rng.randint(0, 3)))
        assert any(change & m == 0 for m in masks)
    assert all(24 <= m.bit_count() <= 40 for m in masks)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    base = prose(rng, 300)
    texts = [base, base.upper(), base + " tail", None, "", " \t\n", "one", "one two", "One TWO", prose(rng, 50)]
    texts += [base.replace(" ", " x ", i) for i in range(1, 8)]
    got = sorted(simhash.near_duplicates(corpus(spark, texts)).collect())
    prints = [int(r["fingerprint"], 16) for r in got]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert [r["component_id"] for r in got] == components(len(texts), links)
    assert got[0]["component_id"] == got[1]["component_id"] and prints[3] == prints[4] == prints[5] == 0
    assert simhash.near_duplicates(corpus(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("largest_bucket", [2, 4096])
def test_large_buckets_are_split_without_losing_links(spark, largest_bucket):
    rng = random.Random(3)
    values = sorted({sum(1 << p for p in rng.sample(range(64), rng.randint(0, 5))) for _ in range(400)})
    rows = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fingerprint long")
    at = {v: i for i, v in enumerate(values)}
    found = [(at[r["a"] % 2**64], at[r["b"] % 2**64]) for r in simhash.link_fingerprints(rows, 3, largest_bucket).collect()]
    links = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= 3]
    assert components(len(values), found) == components(len(values), links)


@pytest.mark.parametrize("spans_per_task", [1, 20_000])
def test_repeated_passages_equal_brute_force(spark, spans_per_task):
    rng = random.Random(4)
    shared, length = prose(rng, 120), 200
    texts = [prose(rng, 80) + shared + prose(rng, 30), shared, shared[:199], shared[100:400] + prose(rng, 50), None, ""]
    texts += ["ab" * 300, "é" * 250, prose(rng, 200), "x" * 200, "y" * 201, shared]
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    for row in repeats.remove_repeats(corpus(spark, texts), length, spans_per_task).collect():
        text = data[row["doc_id"]]
        gone = np.zeros(len(text) + 1, dtype=int)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = 1
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (row["n_bytes"], bytes(row["kept"])) == (len(text), kept), row["doc_id"]
        assert row["n_spans"] == np.count_nonzero(np.diff(np.concatenate(([0], gone))) == 1)
    assert repeats.remove_repeats(corpus(spark, ["x"]).limit(0)).count() == 0


def test_repeats_are_removed_from_documents_without_an_id(spark):
    rng = random.Random(8)
    shared = prose(rng, 120)
    texts = ["start one " + shared, shared + " the end", "other " + shared[50:400] + " tail", prose(rng, 90)]
    docs = corpus(spark, texts)
    whole = repeats.remove_repeats(docs).collect()
    some = repeats.remove_repeats(docs.withColumn("doc_id", F.expr("if(doc_id = 1, 1, null)"))).collect()
    assert sorted(tuple(r)[1:] for r in some) == sorted(tuple(r)[1:] for r in whole)
    assert sorted(r["doc_id"] is None for r in some) == [False, True, True, True]


def test_packing_keeps_every_id_once_and_fills_sequences(spark):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = [prose(rng, rng.choice([1, 5, 40, 700])) for _ in range(60)]
    texts += [None, "", "Don't STOP, l'été... <|endoftext|> <|ENDOFTEXT|>", "a≠b é. 12ab　x y", prose(rng, 4000)]
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack_documents(corpus(spark, texts), path, capacity=1024).collect()
    tokenizer, sequences = Tokenizer.from_file(path), {}
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r["start"] for r in pieces] == [0, *np.cumsum([r["length"] for r in pieces])[:-1]]
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        pieces.sort()
        total = sum(n for _, n in pieces)
        assert [o for o, _ in pieces] == [0, *np.cumsum([n for _, n in pieces])[:-1]]
        assert total <= 1024 and total & (total - 1) == 0


def test_most_documents_that_fit_stay_whole(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.choice([20, 90, 150, 300, 600])) for _ in range(1200)] + [prose(rng, 6000)]
    rows = packing.pack_documents(corpus(spark, texts).coalesce(2), tokenizer_path("word_bpe_49k.json"), capacity=4096).collect()
    fits = {r["doc_id"] for r in rows if r["doc_tokens"] <= 4096}
    cut = {r["doc_id"] for r in rows if r["length"] < r["doc_tokens"]} & fits
    assert len(fits) > 1000 and len(cut) < 0.2 * len(fits)


def test_base_patterns_equal_plain_expressions():
    # Made-up identifiers; none belongs to anyone.
    text = "a@b.c@d.e x.@@y@z.com 1.2.3.4.5 300.1.1.1, 4111 1111-1111 1111 +1 (203) 555-0100, 4111111111111112 @q.com"
    spans = personal_data.find_base(text)
    emails = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [s for s in spans if s[0] == "email"] == emails
    assert [text[a:b] for k, a, b in spans if k != "email"] == ["1.2.3.4", "4111 1111-1111 1111", "+1 (203) 555-0100"]


def test_context_reveals_identifiers_and_leaves_others(spark):
    # Made-up card numbers: the last fails its check digit, so only its context gives it away.
    valid = ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004", "4012888888881881"]
    texts = [f"please charge card number {n} today" for n in [*valid, "4111111111111112"]]
    texts += ["model 20240117000000 is out", None, ""]
    docs = corpus(spark, texts)
    spans = personal_data.find_personal_data(docs, min_confidence=0.8)
    found = {r["doc_id"]: r for r in spans.collect()}
    assert not found[6]["base"] and [(s["kind"], s["start"], s["end"]) for s in found[6]["spans"]] == [("card", 26, 42)]
    assert not found[7]["spans"] and not found[8]["spans"] and len(found) == len(texts)
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, spans).collect()}
    assert clean[6] == "please charge card number <card> today" and clean[7] == texts[7] and clean[8] is None


def test_context_reveals_every_kind_in_its_usual_forms(spark):
    # Made-up identifiers; none belongs to anyone. The order numbers pass the card check digit by chance at times.
    cards = ["4111111111111111", "5500005555555559", "340000000000009", "30000000000004", "6011000000000004", "4012888888881881"]
    texts = [f"please call me +1 (203) 555-01{i} today" for i in range(10, 30)]
    texts += [f"you can email jo{i}@example.com today" for i in range(6)]
    texts += [f"the server address 10.0.0.{i} is up" for i in range(6)]
    texts += [f"charge card number {n} today" for n in cards]
    texts += [f"see order id {n} today" for n in [*cards, *range(4111111111111112, 4111111111111192, 7)]]
    known = len(texts)
    unseen = [
        ("phone", "please call me {} today", ["555-123-4567", "(555) 123-4567", "0171 1234567"]),
        ("email", "you can email {} today", ["jo@localhost", "jo at example dot com", "jo[at]example.com"]),
        ("ip", "the server address {} is up", ["10.0.0.256", "2001:db8::1"]),
        ("card", "charge card number {} today", ["4111 1111 1111 1112", "4111-1111-1111-1113"]),
    ]
    wanted = [(kind, text.format(i), i) for kind, text, instances in unseen for i in instances]
    texts += [text for _, text, _ in wanted] + ["please call me 2024-01-17 today", "please call me ab12-cd34 today"]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(corpus(spark, texts)).collect()}
    for i, (kind, text, instance) in enumerate(wanted, known):
        assert not found[i]["base"], text
        assert [(s["kind"], text[s["start"] : s["end"]]) for s in found[i]["spans"]] == [(kind, instance)], text
    others = [*range(38, known), len(texts) - 2, len(texts) - 1]
    assert all(found[i]["spans"] == found[i]["base"] for i in others)


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    letters = {"aa": "aeioulmn", "bb": "krtzsgöü"}
    langs = [("aa", "bb")[i % 2] for i in range(80)]
    texts = [" ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)) for lang in langs]
    model = language.train(corpus(spark, texts[:40], langs[:40]))
    got = {r["doc_id"]: r for r in language.identify(corpus(spark, [*texts[40:], None, "12 !", "5² ½ Ⅷ", ""]), model).collect()}
    assert [got[i]["lang_pred"] for i in range(40)] == langs[40:]
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (40, 41, 42, 43))
    # Every word and n-gram of the sample counts, rare ones as well.
    assert model.words.rows.keys() == {w for t in texts[:40] for w in t.split()}
    nothing = language.train(corpus(spark, ["x"]).limit(0))
    assert language.identify(corpus(spark, ["abc"]), nothing).first()["lang_pred"] == "und"


def test_mix_meets_targets_exactly(spark):
    rng = random.Random(7)
    sources = [rng.choice(["a", "b", "é", "Z", None]) for _ in range(300)]
    texts = [None if i % 50 == 0 else prose(rng, rng.choice([0, 3, 60, 400])) for i in range(300)]
    docs = corpus(spark, texts, sources=sources)
    rows = mixing.taken_per_document(mixing.mix_sources(docs, words_per_shard=5000, block_words=500)).collect()
    again = mixing.taken_per_document(mixing.mix_sources(docs.repartition(5), words_per_shard=5000, block_words=500)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and len(rows) == 300
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 1 and t <= 3 * sizes[s] for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_repeated_rows_are_mixed_one_by_one(spark):
    docs = corpus(spark, ["one two three", "four five six", None], sources=["a", "b", "b"])
    no_id = docs.withColumn("doc_id", F.lit(None).cast("long"))
    rows = mixing.taken_per_document(mixing.mix_sources(docs.union(docs).union(no_id))).collect()
    assert len(rows) == 9 and all(r["taken"] <= 3 * r["size"] for r in rows)
    assert sum(r["taken"] for r in rows) == 18


def test_excess_of_small_sources_is_shared_again():
    assert mixing.share_targets([10, 100, 1000, 0], [1, 2, 3, 1], 3) == [30.0, 300.0, 780.0, 0.0]


def test_shard_quotas_are_exact():
    quotas = mixing.split_quotas([1000, 7, 0, 250], 8, seed=1)
    assert quotas.sum(axis=1).tolist() == [1000, 7, 0, 250] and quotas.min() >= 0
    assert quotas.sum(axis=0).max() - quotas.sum(axis=0).min() <= 3


def test_kept_bytes_digest_matches_spark(spark):
    kept = repeats.remove_repeats(corpus(spark, ["short"])).select(F.sha2("kept", 256)).first()[0]
    assert kept == hashlib.sha256(b"short").hexdigest()
