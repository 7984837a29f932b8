"""Phrases whose words belong together, counted over prefix-free parses of the texts.

*Parsing.* Texts are cut at punctuation and line ends into pieces, and each piece into chunks
that begin wherever the next four words hash to a trigger value. The content alone decides where
a chunk begins, so a passage that many documents share gives the same chunks everywhere, and each
distinct chunk is kept once with its number of occurrences. A chunk runs on to the end of the next
one's trigger words, so every phrase of up to five words lies whole in the chunk where it starts,
and is counted only there.

*Counting.* Phrases are counted inside distinct chunks, weighted by occurrences. A phrase can only
be frequent if its parts are, so bits of the hashes of frequent words, then of frequent pairs, are
sent to the tasks and most phrases are never shuffled. Two hashes may share a bit; that lets a few
rare phrases through, and the exact count at the end drops them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.copies import attach
from panelkit.llm.graph import saved
from panelkit.llm.words import LOWER, Words, hash_spans, mix, slices, split_words
from panelkit.operators.joins import lookup_join

LONGEST = 5
OVERLAP = LONGEST - 1
LEAST = 100
TOP = 2000
# One in so many places begins a chunk.
TRIGGER = 16
# Distinct chunks, then distinct phrases, are counted over about this many rows in a task before Spark adds them up.
CHUNK_ROWS, PHRASE_ROWS = 1 << 18, 1 << 20
# Bytes of text that are worked on at once; the places of all phrases' characters take many times that.
TEXT_BYTES = 1 << 18
# Bits per frequent hash, and the most bits that are sent to the tasks.
BITS_EACH, MOST_BITS = 32, 1 << 28

ENDS = LOWER.copy()
ENDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 0x0A


def take_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte spans of ``data`` as strings; spans may overlap."""
    offsets = np.zeros(len(start) + 1, np.int64)
    np.cumsum(end - start, out=offsets[1:])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[at])))


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """(text number, chunk, whether it ends its piece) for every chunk of the texts between ``offsets``.

    A-Z is lower-cased and one space stands between words.
    """
    data = ENDS[data]
    words = split_words(data, offsets)
    n = len(words.start)
    if not n:
        return np.empty(0, np.int64), pa.array([], pa.large_string()), np.empty(0, bool)
    piece = np.cumsum(data == 0x0A)[words.start] + words.row
    last = np.append(piece[1:] != piece[:-1], True)
    begins = np.append(True, last[:-1])

    hashes = hash_spans(data, words.start, words.end)
    if n >= OVERLAP:
        ahead = np.zeros(n - OVERLAP + 1, np.uint64)
        for i in range(OVERLAP):
            ahead = mix(ahead + hashes[i : n - OVERLAP + 1 + i])
        whole = piece[OVERLAP - 1 :] == piece[: n - OVERLAP + 1]
        begins[: n - OVERLAP + 1] |= whole & (ahead % np.uint64(TRIGGER) == 0)
    first = np.flatnonzero(begins)
    ends_piece = np.append(piece[first[1:]] != piece[first[:-1]], True)
    final = np.flatnonzero(last)
    to = np.where(ends_piece, final[np.searchsorted(final, first)], np.append(first[1:], n) + OVERLAP - 1)

    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, words.start, 1)
    np.add.at(inside, words.end, -1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    place = np.cumsum(keep) - 1
    single = np.where(inside, data, 0x20)[keep]
    return words.row[first], take_spans(single, place[words.start[first]], place[words.end[to] - 1] + 1), ends_piece


def tallied(tables: Iterator[pa.Table], keys: list[str], at_once: int) -> Iterator[pa.RecordBatch]:
    """Adds up column n of rows with equal keys, for about ``at_once`` rows at a time."""

    def total(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        if parts:
            summed = pa.concat_tables(parts).group_by(keys).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
            large = [i for i, t in enumerate(summed.schema.types) if t == pa.large_string()]
            for i in large:
                summed = summed.set_column(i, summed.column_names[i], summed.column(i).cast(pa.string()))
            yield from summed.select([*keys, "n"]).to_batches(max_chunksize=10_000)

    held, rows = [], 0
    for table in tables:
        held.append(table)
        rows += len(table)
        if rows >= at_once:
            yield from total(held)
            held, rows = [], 0
    yield from total(held)


def parse(df: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, chunk, ends_piece, n): every distinct chunk and how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[pa.Table]:
            for batch in batches:
                for begin, data, offsets in slices(batch.column(1), TEXT_BYTES):
                    row, chunk, ends = chunks(data, offsets)
                    yield pa.table({"lang": batch.column(0).take(pa.array(row + begin)), "chunk": chunk, "ends_piece": ends, "n": np.ones(len(row), np.int64)})

        yield from tallied(found(), ["lang", "chunk", "ends_piece"], CHUNK_ROWS)

    named = df.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = named.mapInArrow(run, "lang string, chunk string, ends_piece boolean, n long")
    return counted.groupBy("lang", "chunk", "ends_piece").agg(F.sum("n").alias("n"))


def salts(langs: pa.Array) -> np.ndarray:
    """A number per row that differs between languages, to keep their hashes apart."""
    langs = langs.dictionary_encode()
    each = np.array([hash_spans(d := np.frombuffer(f"{x} ".encode(), np.uint8), np.array([0]), np.array([len(d)]))[0] for x in langs.dictionary.to_pylist()], np.uint64)
    return each[langs.indices.to_numpy()] if len(langs) else np.empty(0, np.uint64)


def bit_of(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = mix(hashes) & np.uint64(64 * len(bits) - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def marked(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> Broadcast:
    """Bits that are set for each row's hash: more for more rows, up to MOST_BITS.

    ``hashes`` runs in the step that sets the bits: every further Python step would hold a process of its own.
    """
    size = 1 << 16
    count = rows.count()
    while size < min(MOST_BITS, BITS_EACH * count):
        size *= 2

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in (h for batch in batches for h in hashes(batch)):
            at = mix(found) & np.uint64(size - 1)
            bit = np.uint64(1) << (at & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bit.view(np.int64))], ["at", "bit"])

    places_set = rows.mapInArrow(places, "at long, bit long").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[places_set["at"].to_numpy()] = places_set["bits"].to_numpy().view(np.uint64)
    return rows.sparkSession.sparkContext.broadcast(bits)


def per_chunk(parsed: DataFrame, phrases: Callable[[Words, np.ndarray, np.ndarray], Iterator[dict]], keys: list[str], schema: str) -> DataFrame:
    """Sums what ``phrases`` finds in the chunks, by ``keys``.

    It gets the words of some chunks, their languages' salts by word, and whether a phrase that
    starts at a word counts here; it yields columns, with ``at``, the number of the first word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[pa.Table]:
            for batch in batches:
                salt, ends, n = salts(batch["lang"]), batch["ends_piece"].to_numpy(zero_copy_only=False), batch["n"].to_numpy()
                for begin, data, offsets in slices(batch["chunk"], TEXT_BYTES):
                    words = split_words(data, offsets)
                    row = words.row + begin
                    after = np.searchsorted(words.row, words.row, side="right")
                    counts = ends[row] | (np.arange(len(row)) < after - OVERLAP)
                    for columns in phrases(words, salt[row], counts):
                        of = row[columns.pop("at")]
                        lang = {"lang": batch["lang"].take(pa.array(of))} if "lang" in keys else {}
                        yield pa.table({**lang, **columns, "n": n[of]})

        yield from tallied(found(), keys, PHRASE_ROWS)

    return parsed.mapInArrow(run, schema).groupBy(*keys).agg(F.sum("n").alias("n"))


def frequent_phrases(parsed: DataFrame, words: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, phrase, size, n) of all phrases of two to LONGEST words that occur ``least`` times or more."""

    def word_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        salt = salts(batch["lang"])
        for begin, data, offsets in slices(batch["phrase"]):
            yield hash_spans(data, offsets[:-1], offsets[1:]) ^ salt[begin : begin + len(offsets) - 1]

    known_words = marked(words.where(F.col("n") >= least).select("lang", "phrase"), word_hashes)

    def pairs(w: Words, salt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where two words of a chunk follow each other, and the pair's hash."""
        at = np.flatnonzero(w.row[1:] == w.row[:-1])
        return at, hash_spans(w.data, w.start[at], w.end[at + 1]) ^ salt[at]

    def pair_hashes(w: Words, salt: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
        known = bit_of(hash_spans(w.data, w.start, w.end) ^ salt, known_words.value)
        at, h = pairs(w, salt)
        use = known[at] & known[at + 1] & counts[at]
        yield {"at": at[use], "hash": h[use].view(np.int64)}

    frequent_pairs = saved(per_chunk(parsed, pair_hashes, ["hash"], "hash long, n long").where(F.col("n") >= least))
    known_pairs = marked(frequent_pairs.select("hash"), lambda batch: iter([batch["hash"].to_numpy().view(np.uint64)]))

    def phrases(w: Words, salt: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
        at, h = pairs(w, salt)
        known = np.zeros(len(w.row) + 1, bool)
        known[at] = bit_of(h, known_pairs.value)
        run = known[:-1] & counts
        for size in range(2, LONGEST + 1):
            start = np.flatnonzero(run)
            yield {"at": start, "phrase": take_spans(w.data, w.start[start], w.end[start + size - 1]), "size": np.full(len(start), size, np.int32)}
            fits = max(0, len(run) - size + 1)
            run[:fits] &= known[size - 1 : size - 1 + fits]
            run[fits:] = False

    schema = "lang string, phrase string, size int, n long"
    return per_chunk(parsed, phrases, ["lang", "phrase", "size"], schema).where(F.col("n") >= least)


def score(candidates: DataFrame, words: DataFrame) -> DataFrame:
    """Adds to each candidate its lowest-scoring cut: l, r and score = floor(1000 * n * total / (l * r))."""
    known = candidates.select("lang", "phrase", "n").union(words.select("lang", "phrase", "n"))
    cuts = candidates.select("lang", "phrase", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    both = cuts.select("*", F.expr("substring_index(phrase, ' ', cut)").alias("first")).select(
        "lang", "phrase", "cut", F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.col("first").alias("part")),
            F.struct(F.lit(1).alias("side"), F.expr("substring(phrase, length(first) + 2)").alias("part")),
        )).alias("p"),
    ).select("lang", "phrase", "cut", "p.side", "p.part")
    # A common word is part of very many candidates; `attach` keeps those rows from one task.
    asked = both.groupBy("lang", "part").agg(F.count("*").alias("asked"))
    found = saved(asked.join(known.select("lang", F.col("phrase").alias("part"), F.col("n").alias("f")), ["lang", "part"]))
    total = found.agg(F.sum("asked")).first()[0] or 0
    sides = attach(both, found, ["lang", "part"], "asked", total).groupBy("lang", "phrase", "cut").agg(
        F.max(F.when(F.col("side") == 0, F.col("f"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("f"))).alias("r")
    )
    langs = words.groupBy("lang").agg(F.sum("n").alias("total"))
    rated = lookup_join(sides.join(candidates.select("lang", "phrase", "n"), ["lang", "phrase"]), langs, ["lang"])
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "total", "l", "r")}
    rated = rated.select(
        "*", (F.lit(1000).cast("decimal(4,0)") * wide["n"] * wide["total"]).alias("above"), (wide["l"] * wide["r"]).alias("below")
    ).withColumn("score", F.expr("above div below"))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("low")
    return rated.groupBy("lang", "phrase").agg(F.first("n").alias("a"), F.first("total").alias("n"), lowest).select(
        "lang", "phrase", "a", "low.l", "low.r", "n", "low.score"
    )


def uncovered(candidates: DataFrame) -> DataFrame:
    """(lang, phrase) of the candidates that occur more often than every longer candidate around them.

    It is enough to look at phrases one word longer: a phrase between two equally frequent ones is as frequent.
    """
    inner = F.array(F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"), F.expr("substring_index(phrase, ' ', size - 1)"))
    around = candidates.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.lit(0).cast("long").alias("own"), F.col("n").alias("longer"))
    own = candidates.select("lang", "phrase", F.col("n").alias("own"), F.lit(0).cast("long").alias("longer"))
    return own.union(around).groupBy("lang", "phrase").agg(F.max("own").alias("own"), F.max("longer").alias("longer")).where("own > longer").select("lang", "phrase")


def collocations(df: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together most beyond chance.

    Candidates are phrases of two to five words within a piece of text that occur ``least`` times
    or more, but for those that only occur inside one longer candidate. Columns: lang, rank,
    phrase, a (occurrences), l and r (those of its two parts at the weakest cut), n (words of the
    language) and score = floor(1000 * a * n / (l * r)). Ties go to more occurrences, then to the
    phrase that is first in byte order. A null text counts as empty, a null language as "und";
    repeated rows all count. Without candidates the result is empty.
    """
    parsed = saved(parse(df, text, lang))

    def single(w: Words, salt: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
        at = np.flatnonzero(counts)
        yield {"at": at, "phrase": take_spans(w.data, w.start[at], w.end[at])}

    words = saved(per_chunk(parsed, single, ["lang", "phrase"], "lang string, phrase string, n long"))
    candidates = saved(frequent_phrases(parsed, words, least))
    kept = score(candidates, words).join(uncovered(candidates), ["lang", "phrase"], "left_semi")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts of each language, so that no task sorts all phrases of one.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
