"""Personal data in texts, and the terms that give it away.

Four patterns find e-mail addresses, IP addresses, card numbers and phone numbers. A
term can disclose such an entity without naming it, because it hardly ever occurs
without it. How much it discloses is measured over the corpus: the pointwise mutual
information of term and entity, as a share of the entity's own information. Terms
above the threshold, seen near the entity in several different contexts, become spans
of their own. Terms are names, user names and ids: words of letters, digits, hyphens and
underscores, without the punctuation around them.

1. One pass finds the entities and the terms within a few words of them.
2. Pairs of entity and term are counted over different contexts, so that copies of one
   text are one piece of evidence.
3. Candidate terms are counted in all documents: a filter of fixed size picks their
   occurrences in a second pass, and an exact join removes what it let through by chance.
4. A last pass finds the disclosing terms in all texts; they join the entities' own spans.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.graph import saved
from panelkit.llm.words import LOWER, Words, hash_spans, slices, split_words

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

# Words on either side of an entity that count as its context.
CONTEXT = 5
# Different contexts in which entity and term must meet.
MIN_CONTEXTS = 3
# Share of an entity's information that a term may disclose.
DISCLOSURE = 0.8
FILTER_BITS = 27

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# By code point below 2**16: punctuation and symbols, which do not belong to a word at its ends.
MARKS = np.array([unicodedata.category(chr(c))[0] in "PS" for c in range(1 << 16)])
MARK_CHARS = "".join(map(chr, np.flatnonzero(MARKS).tolist()))


def luhn(digits: str) -> bool:
    """Check digit rule of card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Going back from each @ keeps long runs of letters without one linear.
    after = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > after and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            after = m.end()


def _digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def find_entities(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by kind, then start; code points, end exclusive."""
    text = text or ""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def join_spans(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def bare_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of some texts without the punctuation at their ends; those of punctuation alone are left out."""
    words = split_words(data, offsets)
    mark = MARKS[data]
    mark[data >= 0x80] = False
    for low, high, size in ((0xC2, 0xE0, 2), (0xE0, 0xF0, 3)):
        lead = np.flatnonzero((data >= low) & (data < high))
        point = data[lead].astype(np.int64) & (0x1F if size == 2 else 0x0F)
        for k in range(1, size):
            point = point << 6 | data[lead + k] & 0x3F
        lead = lead[MARKS[point]]
        for k in range(size):
            mark[lead + k] = True
    place = np.arange(len(data))
    following = np.minimum.accumulate(np.where(mark, len(data), place)[::-1])[::-1]
    before = np.maximum.accumulate(np.where(mark, 0, place + 1))
    full = following[words.start] < words.end
    return words._replace(start=following[words.start[full]], end=before[words.end[full] - 1], row=words.row[full])


def is_term(word: str) -> bool:
    """True for names, user names and ids."""
    return word != "" and all(c.isalnum() or c in "-_" or unicodedata.category(c)[0] == "M" for c in word)


def contexts(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, list[str]]]:
    """(entity, context, lower-case terms) for every entity: hashes of its value and of the words around it.

    Words that are part of an entity, or written together with one, are no terms.
    """
    taken = sorted((a, b) for _, a, b in spans)
    ends = [-1, *accumulate((b for _, b in taken), max)]

    def free(m: re.Match) -> bool:
        return ends[bisect_left(taken, (m.end() + 1,))] < m.start()

    for _, start, end in spans:
        before = list(WORD.finditer(text, max(0, start - 40 * CONTEXT), start))[-CONTEXT:]
        after = list(WORD.finditer(text, end, end + 40 * CONTEXT))[:CONTEXT]
        terms = [w for m in before + after if free(m) and is_term(w := m[0].strip(MARK_CHARS))]
        if terms:
            yield _hash(text[start:end].lower()), _hash(" ".join(terms)), [t.encode().lower().decode() for t in terms]


def entities(df: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the text column by ``text_id``, the base spans and digests, and ``near``: (entity, context, term) hashes."""
    others = [c for c in df.columns if c != text]
    names = ["text_id", *(f"n_{k}" for k in KINDS), "base_sha256", "base", "near"]
    near_type = pa.list_(pa.struct([("entity", pa.int64()), ("context", pa.int64()), ("term", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, near = [], []
            for value in batch.column(len(others) + 1):
                t = value.as_py() or ""
                spans = find_entities(t)
                rows = []
                for entity, context, terms in contexts(t, spans):
                    data = np.frombuffer(" ".join(terms).encode(), np.uint8)
                    words = split_words(data, np.array([0, len(data)]))
                    ids = hash_spans(data, words.start, words.end).view(np.int64).tolist()
                    rows += [{"entity": entity, "context": context, "term": i} for i in ids]
                found.append(spans)
                near.append(rows)
            joined = [join_spans(s) for s in found]
            columns = [
                *(pa.array([sum(s[0] == k for s in spans) for spans in found], pa.int64()) for k in KINDS),
                pa.array([hashlib.sha256(j.encode()).hexdigest() for j in joined], pa.string()),
                pa.array(joined, pa.string()),
                pa.array(near, near_type),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*others, *names])

    types = ["long"] * 5 + ["string"] * 2 + ["array<struct<entity:long,context:long,term:long>>"]
    schema = df.select(*others, *[F.lit(None).cast(t).alias(n) for n, t in zip(names, types)]).schema
    return df.select(*others, F.xxhash64(text).alias("text_id"), text).mapInArrow(run, schema)


def occurrences(df: DataFrame, terms: np.ndarray, text: str = "text") -> DataFrame:
    """(text_id, term, start, end) of every bare word whose hash passes the bit filter ``terms``."""
    shared = df.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                data = LOWER[data]
                words = bare_words(data, offsets)
                ids = hash_spans(data, words.start, words.end)
                at = ids >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
                if not len(hit):
                    continue
                # Code points before each byte: all bytes but continuation bytes.
                points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                base = points[offsets[words.row[hit]]]
                rows = batch.column(0).take(pa.array(row + words.row[hit]))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array(ids[hit].view(np.int64)), pa.array(points[words.start[hit]] - base), pa.array(points[words.end[hit]] - base)],
                    ["text_id", "term", "start", "end"],
                )

    return df.select(F.xxhash64(text).alias("text_id"), text).mapInArrow(run, "text_id long, term long, start long, end long")


def term_filter(terms: DataFrame) -> np.ndarray | None:
    """Bit filter of the column ``term``, 16 MB whatever their number; None without terms."""
    shift = 64 - FILTER_BITS
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    some = False
    words = terms.select(F.shiftrightunsigned("term", shift).alias("bit")).groupBy(F.shiftright("bit", 3).alias("byte")).agg(
        F.expr("bit_or(shiftleft(1, cast(bit & 7 AS int)))").alias("value")
    )
    for row in words.toLocalIterator():
        bits[row["byte"]] = row["value"]
        some = True
    return bits if some else None


def disclosing_terms(found: DataFrame, documents: DataFrame, text: str = "text") -> DataFrame | None:
    """Occurrences (text_id, start, end) of terms that disclose an entity; None if no pair has enough contexts."""
    pairs = found.select(F.explode("near").alias("n"), "text_id").select("n.*", "text_id")
    counted = (
        pairs.groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
        .groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("n").alias("together"))
        .where(F.col("contexts") >= MIN_CONTEXTS)
    )
    candidates = saved(counted)
    bits = term_filter(candidates.select("term").distinct())
    if bits is None:
        return None
    # Counted in each task before the shuffle, so frequent words cost one row per task.
    everywhere = occurrences(documents, bits, text).groupBy("term").agg(F.count("*").alias("n_term"))
    sizes = pairs.select("entity", "context", "text_id").groupBy("entity", "context", "text_id").agg(F.count("*").alias("n"))
    per_entity = sizes.groupBy("entity").agg(F.sum("n").alias("n_entity"))
    total = float(documents.count())
    # PMI / information of the entity = log(p(e|t) / p(e)) / log(1 / p(e)); p(e|t) is the term's share next to the entity.
    p_entity = F.least(F.col("n_entity") / F.lit(2.0 * CONTEXT * total), F.lit(0.5))
    share = F.least(F.col("together") / F.col("n_term"), F.lit(1.0))
    terms = saved(
        candidates.join(everywhere, "term").join(per_entity, "entity")
        .where(F.log(share / p_entity) >= DISCLOSURE * -F.log(p_entity))
        .select("term").distinct()
    )
    bits = term_filter(terms)
    if bits is None:
        return None
    return occurrences(documents, bits, text).join(terms, "term", "left_semi").select("text_id", "start", "end")


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the text column by counts per kind, ``base_sha256`` of the entities' spans and all ``spans``.

    Spans of disclosing terms follow those of the entities. Null and empty texts have none.
    Input columns with the name of a result give way to it.
    """
    df = df.drop(*{"base_sha256", "spans", *(f"n_{k}" for k in KINDS)} - {text})
    others = [c for c in df.columns if c != text]
    found = saved(entities(df, text))
    extra = disclosing_terms(found, df, text)
    result = [*others, *(f"n_{k}" for k in KINDS), "base_sha256"]
    if extra is None:
        return found.select(*result, F.col("base").alias("spans"))
    # A text's own words bound each group.
    spans = extra.distinct().groupBy("text_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("terms"))
    written = F.transform("terms", lambda s: F.concat_ws(":", F.lit(TERM), s["start"], s["end"]))
    return found.join(spans, "text_id", "left").select(
        *result, F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), F.when(F.size("terms") > 0, F.array_join(written, ","))).alias("spans")
    )


def generalise(text: str, spans: str) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans by the first one's."""
    cuts = sorted((int(a), -int(b), kind) for kind, a, b in (s.split(":") for s in spans.split(",") if s))
    out, at = [], 0
    for start, end, kind in cuts:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, -end)
    return "".join([*out, text[at:]])
