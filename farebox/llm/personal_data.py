"""Personal data by fixed patterns and by bootstrapped context.

Emails, IP addresses, card and phone numbers are found by their form. They seed
a search for identifiers of no valid form, such as phone numbers without a country
code: the words before known ones are patterns; Spark scores the graph of patterns
and instances in rounds, and trusted patterns make new instances known, if these
look like the pattern's kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
FORMED_BY_CHANCE = ("ip", "card")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Runs of digits are taken whole, which finds the same matches in linear time.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Addresses that are spelled out, spaced or otherwise malformed.
_ADDRESS = re.compile(
    r"(?<![^\s\"'(<\[:=,;])[\w.%+-]++(?:"
    r"(?: ?@ ?| ?[\[(](?:at|@)[\])] ?)[\w-]+(?:(?:\.| ?[\[(](?:dot|\.)[\])] ?| dot )[\w-]+)+"
    r"|@+\.*[\w-]+(?:\.+[\w-]+)*"
    r"| at [\w-]+(?: dot [\w-]+)+)",
    re.IGNORECASE,
)
_SPELLED = re.compile(r"[\[(]at[\])]| dot ", re.IGNORECASE)
# Dates, IPv6 addresses, digits in groups of a card, other groups of digits, and
# runs of letters, digits and joining marks with a digit and six characters at least.
_CANDIDATE = re.compile(
    r"(?<![\w@/+-])(?<![0-9]\.)(?:"
    r"(?P<date>(?:(?:19|20)[0-9]{2}([-./])(?:0?[1-9]|1[0-2])\2(?:3[01]|[12][0-9]|0?[1-9])"
    r"|(?:3[01]|[12][0-9]|0?[1-9])([-./])(?:3[01]|[12][0-9]|0?[1-9])\3(?:19|20)[0-9]{2})(?![./-]?\w))"
    r"|(?P<ip>(?=[0-9A-Fa-f:]{0,38}[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![\w:]))"
    r"|(?P<card>[0-9]{4}[ -](?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}(?:[ -][0-9]{3})?|[0-9]{6}[ -][0-9]{4,5})(?!\w))"
    r"|(?P<number>(?>[+(]{0,2}[0-9]++(?:(?:[().\/-]| [(]|[)] ?)[(]?[0-9]++| [0-9]{2,}+)*+)(?!\w|-\w)))"
    r"|(?<![^\s\"'(<\[:=])(?P<other>(?=[A-Za-z._-]*[0-9])[A-Za-z0-9](?:[A-Za-z0-9._-]{4,62})[A-Za-z0-9](?![^\s\"')>\],.;:!?]))"
)
_SPACED = re.compile(r"\S+")
_DIGIT = re.compile(r"[0-9]")
_NUMBERED_WORDS = re.compile(r"\S+(?: (?=[^\s0-9]*[0-9])\S+)*+")
_WORD_BEFORE = re.compile(r"\S+")


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_emails(text: str) -> Iterator[Span]:
    last = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            yield "email", start, match.end()
            last = match.end()


def find_base(text: str) -> list[Span]:
    """Spans of valid form by start, then kind; none of a kind overlap."""
    spans = list(find_emails(text)) if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def digit_groups(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """A run of digit groups as one number, or as several if it has too many digits for one."""
    if sum(map(str.isdigit, text[start:end])) <= 19:
        yield start, end
        return
    first, digits, last = start, 0, start
    for group in _SPACED.finditer(text, start, end):
        if digits >= 10:
            yield first, last
            first, digits = group.start(), 0
        digits += sum(map(str.isdigit, group[0]))
        last = group.end()
    yield first, last


def possible_kinds(number: str) -> list[str]:
    """The kinds that a number of no valid form may have by its digits and marks."""
    digits, marks = sum(map(str.isdigit, number)), {c for c in number if not c.isdigit()}
    fits = {
        "ip": marks == {"."} and number.count(".") >= 2,
        "card": 12 <= digits <= 19 and marks <= {" ", "-"},
        "phone": 7 <= digits <= 15,
    }
    return [kind for kind, fit in fits.items() if fit]


def find_candidates(text: str, base: list[Span]) -> Iterator[tuple[int, int, list[str]]]:
    """Identifiers between the base spans, with the kinds they may have: none for dates, codes and the like."""
    taken = [(start, end) for _, start, end in base]
    if "@" in text or _SPELLED.search(text):
        for start, end in _gaps(taken, len(text)):
            for m in _ADDRESS.finditer(text, start, end):
                taken.append(m.span())
                yield *m.span(), ["email"]
    for start, end in _numbered_words(text, _gaps(taken, len(text))):
        for m in _CANDIDATE.finditer(text, start, end):
            if m.lastgroup == "number":
                for a, b in digit_groups(text, *m.span()):
                    if (kinds := possible_kinds(text[a:b])) or b - a >= 6:
                        yield a, b, kinds
            else:
                yield *m.span(), [m.lastgroup] if m.lastgroup in KINDS else []


def _gaps(taken: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    gaps, at = [], 0
    for start, end in sorted(taken):
        if start > at:
            gaps.append((at, start))
        at = max(at, end)
    return [*gaps, (at, size)]


def _numbered_words(text: str, gaps: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Runs of words with digits inside the gaps; the rest of a text needs no closer look."""
    for at, end in gaps:
        while digit := _DIGIT.search(text, at, end):
            start = digit.start()
            while start > at and not text[start - 1].isspace():
                start -= 1
            at = _NUMBERED_WORDS.match(text, start, end).end()
            yield start, at


def context(text: str, start: int) -> str:
    """The pattern of an instance: the two words before it."""
    return " ".join(w.lower() for w in _WORD_BEFORE.findall(text, max(0, start - 48), start)[-2:])


def find_mentions(text: str, base: list[Span]) -> list[dict]:
    """Every base span and every other identifier, with its pattern.

    ``kind`` is null for the others; ``may_be`` has a bit for each of the KINDS they may have.
    """
    found = [(start, end, kind, [kind]) for kind, start, end in base]
    found += [(start, end, None, kinds) for start, end, kinds in find_candidates(text, base)]
    return [
        {"start": s, "end": e, "kind": k, "may_be": sum(1 << KINDS.index(f) for f in fits), "pattern": context(text, s), "instance": text[s:e].lower()}
        for s, e, k, fits in found
    ]


MENTION = "struct<start:int,end:int,kind:string,may_be:int,pattern:string,instance:string>"


def scan(docs: DataFrame) -> DataFrame:
    """One pass over the texts: doc_id, text_hash and the mentions of every document."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("text_hash", pa.int64()),
            (
                "mentions",
                pa.list_(
                    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("may_be", pa.int32()), ("pattern", pa.string()), ("instance", pa.string())])
                ),
            ),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mentions = [find_mentions(text, find_base(text)) for text in (t.as_py() or "" for t in batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(mentions, schema.field(2).type)], schema=schema
            )

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"
    ).mapInArrow(run, f"doc_id long, text_hash long, mentions array<{MENTION}>")


def bootstrap(
    mentions: DataFrame, rounds: int = 2, min_support: int = 5, min_confidence: float = 0.9
) -> DataFrame:
    """Instances that trusted patterns identify: instance, found_kind.

    ``mentions`` has pattern, instance, kind (null where unknown) and may_be. In
    every round a pattern is trusted for a kind if it precedes at least
    ``min_support`` different known instances of it, and these are at least
    ``min_confidence`` of all that speak for or against it. Against it speak known
    instances of other kinds and identifiers that cannot be of this kind; unknown
    ones that can be do not. Other numbers have the valid form of a card or an IP
    address by chance, though (order numbers, versions), so for these kinds the
    known instances must also be no fewer than the unknown ones that fit.

    An unknown instance becomes known if the patterns trusted for a kind it may have
    outweigh its others. Only distinct pairs are counted, after partial sums.
    """
    pairs = stored(
        mentions.groupBy("pattern", "instance").agg(F.min("kind").alias("kind"), F.max("may_be").alias("may_be")), "identifier-graph"
    )
    fits = {k: F.col("may_be").bitwiseAND(1 << i) != 0 for i, k in enumerate(KINDS)}
    learned = None
    for _ in range(rounds):
        known = pairs
        if learned is not None:
            known = pairs.join(learned, "instance", "left").select("pattern", "instance", F.coalesce("kind", "found_kind").alias("kind"), "may_be")
        per_kind = [F.count_if(F.col("kind") == k).alias(k) for k in KINDS]
        unknown = [F.count_if(F.col("kind").isNull() & fits[k]).alias(f"open_{k}") for k in KINDS]
        best = F.greatest(*KINDS)

        def is_trusted(k: str):
            sure = (F.col(k) == best) & (best >= min_support) & (best >= min_confidence * (F.col("all") - F.col(f"open_{k}")))
            return sure & (best >= F.col(f"open_{k}")) if k in FORMED_BY_CHANCE else sure

        trusted = stored(
            known.groupBy("pattern")
            .agg(F.count("*").alias("all"), *per_kind, *unknown)
            .select("pattern", F.coalesce(*[F.when(is_trusted(k), F.lit(k)) for k in KINDS]).alias("trusted_kind"))
            .where("trusted_kind is not null"),
            "trusted-patterns",
        )
        votes = [F.count_if((F.col("trusted_kind") == k) & fits[k]).alias(k) for k in KINDS]
        learned = stored(
            pairs.where("kind is null and may_be <> 0")
            .join(trusted, "pattern", "left")
            .groupBy("instance")
            .agg(F.count("*").alias("patterns"), *votes)
            .where(2 * best > F.col("patterns"))
            .select("instance", F.coalesce(*[F.when(F.col(k) == best, F.lit(k)) for k in KINDS]).alias("found_kind")),
            "identifiers",
        )
    return learned


def find_personal_data(docs: DataFrame, rounds: int = 2, min_support: int = 5, min_confidence: float = 0.9) -> DataFrame:
    """Find personal data in every document (``doc_id``, ``text``).

    Returns doc_id, text_hash (of the text the spans belong to), base and spans:
    arrays of (start, kind, end) in code points, end exclusive. ``base`` holds
    what has a valid form; ``spans`` adds what the context reveals. A null or
    empty text has none; repeated rows each give a row; other columns are
    ignored; an empty table gives no rows.
    """
    scanned = stored(scan(docs), "mentions")
    each = scanned.select("doc_id", "text_hash", F.inline("mentions"))
    learned = bootstrap(each.select("pattern", "instance", "kind", "may_be"), rounds, min_support, min_confidence)
    order = {k: i for i, k in enumerate(KINDS)}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])

    def as_span(start, kind, end):
        return F.struct(start.alias("start"), rank[kind].alias("rank"), kind.alias("kind"), end.alias("end"))

    added = (
        each.where("kind is null")
        .join(learned, "instance")
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
        .agg(F.collect_set(as_span(F.col("start"), F.col("found_kind"), F.col("end"))).alias("added"))
    )
    base = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: as_span(m["start"], m["kind"], m["end"]))
    joined = scanned.withColumn("base", base).join(
        added, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left"
    )
    everything = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))
    return joined.select("doc_id", "text_hash", F.array_sort("base").alias("base"), F.array_sort(everything).alias("spans"))


def as_text(spans: str):
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Replace every span of ``found`` in the texts of ``docs`` by its kind in angle brackets."""
    if clashing := {"__id", "__hash", "__spans"} & set(docs.columns):
        raise ValueError(f"columns {sorted(clashing)} are reserved")
    spans = (
        found.where(F.size("spans") > 0)
        .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("spans").alias("__spans"))
        .distinct()
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_at, spans_at = batch.schema.names.index("text"), batch.schema.names.index("__spans")
            texts = []
            for text, marked in zip(batch.column(text_at).to_pylist(), batch.column(spans_at).to_pylist()):
                parts, at = [], 0
                for span in marked or ():
                    if span["start"] >= at:
                        parts += [text[at : span["start"]], f"<{span['kind']}>"]
                    at = max(at, span["end"])
                texts.append("".join(parts) + text[at:] if marked else text)
            columns = [pa.array(texts, pa.string()) if i == text_at else c for i, c in enumerate(batch.columns) if i != spans_at]
            yield pa.RecordBatch.from_arrays(columns, [n for n in batch.schema.names if n != "__spans"])

    marked = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left")
    return marked.select(*docs.columns, "__spans").mapInArrow(run, docs.schema)
