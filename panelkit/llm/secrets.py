"""Secrets in texts: key patterns, and values that would be hard to guess.

Three patterns find assigned values, access keys and long hexadecimal strings. Beyond
them, every value that stands in a credential context ("the password is ...") is
rated by the number of guesses an attacker needs. A dynamic programme over its
characters finds the cheapest way to write it as a chain of known words, dates,
repeats, keyboard walks and random stretches. Values above the threshold are secrets;
placeholders such as "changeme123" are not. Words are known by how often the documents
themselves use them outside such values, so the rating follows their languages.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
GUESSED = "guess"

# Letters of the keywords match in either case; ASCII keeps look-alike letters out.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Words that announce a credential, the glue after them, and the value.
CONTEXT = re.compile(
    r"""(?<![a-z])(?:password|passwd|passphrase|passcode|pwd|secret|token|credentials?|api[_ -]?key|access[_ -]?key|private[_ -]?key)"""
    r"""["']?(?:\x20+(?:is|was)\b|\x20*(?:[:=]|=>|->))\x20*["']?([^\s"'<>,;]{6,})""",
    re.IGNORECASE | re.ASCII,
)
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "key")

# Words of the documents that every task holds, the most frequent first, and their length in letters.
# Letters alone cost less than a rank does below three.
KNOWN_WORDS = 1 << 17
WORD_LETTERS = (3, 64)

# Base-10 logarithm of the guesses from which a value counts as a secret.
SECRET_GUESSES = 10.0

# Frequent parts of passwords and placeholders, most frequent first.
COMMON_WORDS = """
password pass word admin user login welcome letmein changeme change secret token test testing example sample demo
default guest root master access key api public private none null true false empty value string your here enter
insert replace placeholder dummy fake foo bar baz hello world dragon monkey shadow sunshine princess football
baseball summer winter spring autumn love money freedom computer internet server service system account data base
database backup office company home house mother father the and for with this that from have not you are was
""".split()
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
LEET = str.maketrans("4@301!5$7", "aaeoiisst")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")

_RANKS = {w: i + 1 for i, w in enumerate(COMMON_WORDS)}
_KEYS = {c: (x + 0.5 * y, y) for y, row in enumerate(KEYBOARD_ROWS) for x, c in enumerate(row)}


def _alphabet(c: str) -> int:
    """Size of the set a random character like ``c`` is drawn from."""
    return 10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 100


def _adjacent(a: str, b: str) -> bool:
    p, q = _KEYS.get(a), _KEYS.get(b)
    return p is not None and q is not None and a != b and abs(p[0] - q[0]) <= 1 and abs(p[1] - q[1]) <= 1


def word_ranks(df: DataFrame, text: str = "text") -> dict[str, int]:
    """Rank by frequency of the words in all texts, together with the frequent parts of passwords.

    Values in credential contexts are left out: a secret that many copies repeat is no word.
    """
    values = f"(?i){CONTEXT.pattern}|{ASSIGN.pattern}"
    words = F.explode(F.split(F.lower(F.regexp_replace(text, F.lit(values), F.lit(" "))), r"[^\p{L}\p{M}]+"))
    counts = df.select(words.alias("word")).where(F.length("word").between(*WORD_LETTERS)).groupBy("word").agg(F.count("*").alias("n"))
    found = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow().column("word").to_pylist()
    ranks = {w: i + 1 for i, w in enumerate(found)}
    return ranks | {w: min(r, ranks.get(w, r)) for w, r in _RANKS.items()}


def guess_cost(value: str, ranks: Mapping[str, int] = _RANKS, longest: int = WORD_LETTERS[1]) -> float:
    """Base-10 logarithm of the guesses needed under the cheapest segmentation of ``value``.

    ``ranks`` holds the known words, none with more than ``longest`` letters.
    """
    plain, n = value.lower(), len(value)
    leet = plain.translate(LEET)
    cost = [0.0] + [math.inf] * n
    run = walk = 1
    per_part = math.log10(2)  # the attacker must also try where parts end
    for end in range(1, n + 1):
        c = value[end - 1]
        options = [cost[end - 1] + math.log10(_alphabet(c))]
        for start in range(max(0, end - longest), end - 2):
            for word, changed in ((plain[start:end], 0), (leet[start:end], 1)):
                if rank := ranks.get(word):
                    capital = value[start:end] != plain[start:end]
                    options.append(cost[start] + per_part + math.log10(rank * 2 ** (changed + capital) + 1))
                    break
        for start in range(max(0, end - 10), end - 3):
            if DATE.fullmatch(value, start, end):
                options.append(cost[start] + per_part + math.log10(365 * 100 if end - start > 4 else 100))
        run = run + 1 if end > 1 and c == value[end - 2] else 1
        if run >= 3:
            options.append(cost[end - run] + per_part + math.log10(_alphabet(c) * run))
        walk = walk + 1 if end > 1 and _adjacent(plain[end - 2], plain[end - 1]) else 1
        if walk >= 4:
            options.append(cost[end - walk] + per_part + math.log10(47 * 4 * walk))
        step = [ord(plain[end - k]) - ord(plain[end - k - 1]) for k in (1, 2)] if end >= 3 else [0, 1]
        if step[0] == step[1] in (1, -1):  # abc, 321
            options.append(cost[end - 3] + per_part + math.log10(_alphabet(c) * 3))
            options.append(cost[end - 1] + math.log10(2))
        cost[end] = min(options)
    return cost[n]


def rater(ranks: Mapping[str, int]) -> Callable[[str], bool]:
    """Tells whether a value's cheapest segmentation takes at least 10 ** SECRET_GUESSES guesses."""
    longest = max(map(len, ranks))
    return lru_cache(maxsize=4096)(lambda value: guess_cost(value, ranks, longest) >= SECRET_GUESSES)


is_secret = rater(_RANKS)


def find_secrets(text: str | None, hard: Callable[[str], bool] = is_secret) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind; code points, end exclusive.

    ``hard`` tells which values in credential contexts are hard to guess.
    """
    text = text or ""
    lower = text.lower() if text.isascii() else text.encode().lower().decode()
    spans = []
    if any(k in lower for k in KEYWORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(k in lower for k in CONTEXT_WORDS):
        known = sorted((a, b) for _, a, b in spans)
        ends = [-1, *accumulate((b for _, b in known), max)]
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            end -= len(m[1]) - len(m[1].rstrip(".:!?)"))
            if ends[bisect_left(known, (end,))] <= start and hard(text[start:end]):
                spans.append((GUESSED, start, end))
    order = {k: i for i, k in enumerate((*KINDS, GUESSED))}
    return sorted(spans, key=lambda s: (s[1], order[s[0]]))


def join_spans(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan(df: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the text column by counts per kind, ``base_sha256`` of the pattern spans and all ``spans``.

    Null and empty texts have no spans. Input columns with the name of a result give way to it.
    """
    names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    others = [c for c in df.columns if c not in (text, *names)]
    ranks = df.sparkSession.sparkContext.broadcast(word_ranks(df, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hard = rater(ranks.value)
        for batch in batches:
            found = [find_secrets(t.as_py(), hard) for t in batch.column(len(others))]
            base = [[s for s in spans if s[0] != GUESSED] for spans in found]
            columns = [
                *(pa.array([sum(s[0] == k for s in spans) for spans in base], pa.int64()) for k in KINDS),
                pa.array([hashlib.sha256(join_spans(spans).encode()).hexdigest() for spans in base], pa.string()),
                pa.array([join_spans(spans) for spans in found], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*others, *names])

    added = [F.lit(None).cast("long" if n.startswith("n_") else "string").alias(n) for n in names]
    return df.select(*others, text).mapInArrow(run, df.select(*others, *added).schema)


def mask_secrets(text: str, mark: str = "<secret>", hard: Callable[[str], bool] = is_secret) -> str:
    """The text with every secret, overlapping ones together, replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in sorted(find_secrets(text, hard), key=lambda s: s[1:]):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(df: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``df`` with its secrets masked and, where it has that column, the length brought up to date.

    Texts without secrets, null among them, stay as they are.
    """
    place = df.columns.index(text)
    ranks = df.sparkSession.sparkContext.broadcast(word_ranks(df, text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hard = rater(ranks.value)
        for batch in batches:
            masked = [None if (t := x.as_py()) is None else mask_secrets(t, hard=hard) for x in batch.column(place)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(masked, batch.schema.field(place).type))

    out = df.mapInArrow(run, df.schema)
    if length not in df.columns:
        return out
    return out.withColumn(length, F.when(F.col(length).isNotNull(), F.length(text)).cast(df.schema[length].dataType))
