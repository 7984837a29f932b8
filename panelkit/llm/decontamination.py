"""Benchmark passages in training documents.

A document leaks a benchmark item if some stretch of it, as long as the item, is nearly the
same text. A document shorter than the item is one stretch as a whole. Both are compared as sets of five-word shingles, weighted by how few items have
them, so a phrase that many items share counts for little. Similarity is the shared weight
over the weight of the union.

1. Every document is read whole. Stretches are considered at every word and for every item
   length. Those in which known shingles hold too little weight to reach the similarity with
   any item are left out; this loses nothing.
2. The others get a 128-bit SimHash, from running sums over the document.
3. A multi-index lookup finds the items within the radius: fingerprints are cut into 16 blocks,
   and of two that differ in at most 31 bits some block differs in at most one.
4. The exact weighted similarity decides.

Items of fewer than five words have no shingle; a document leaks them if it holds all their words
in a row. Such a match may be mere chance, so documents are dropped only for items whose words would
hardly meet by chance in as much text as there is. Case and ASCII punctuation are ignored. In scripts written without spaces every character
counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import LOWER, Words, hash_spans, mix, slices, split_words

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS = 16
RADIUS = 2 * BLOCKS - 1
# Places in all documents where an item's words may be expected to meet by chance, as a power of two.
CHANCE = -20
# Items that one pass over the documents looks for; more take further passes.
ITEMS_PER_PASS = 32_768
WINDOWS_AT_ONCE = 4096

PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
# By the first two UTF-8 bytes of a character: whether its script is written without spaces.
UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in (
    (0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F),  # Thai and Lao, Burmese, Khmer
    (0xE380, 0xE383), (0xE390, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0BF),  # kana, Chinese characters
):
    UNSPACED[_first : _last + 1] = True
# For each byte: the bytes that differ from it in at most one bit.
CLOSE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= 1


class Items(NamedTuple):
    """Index of the benchmark items of one pass."""

    ids: np.ndarray
    sizes: np.ndarray  # words of each item
    shingles: list[tuple[np.ndarray, np.ndarray]]  # distinct shingles of each item and their counts
    known: np.ndarray  # all their shingles, sorted
    weights: np.ndarray
    other: float  # weight of shingles that no item has
    filter: np.ndarray  # by the highest 20 bits of a shingle: whether any item has such a one
    prints: np.ndarray  # (item, block)
    near: np.ndarray  # (block, byte, item as bits): items whose block differs from the byte in at most one bit
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words below five: sorted hashes and their items
    words: list[np.ndarray]  # hashes of each item's words


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of some texts without case and punctuation, and their hashes."""
    keep = ~PUNCTUATION[data]
    offsets = np.append(0, np.cumsum(keep))[offsets]
    data = LOWER[data[keep]]
    lead = np.flatnonzero(data[:-1] >= 0xE0)
    lead = lead[UNSPACED[data[lead].astype(np.int64) << 8 | data[lead + 1]]]
    if len(lead):
        edges = np.union1d(lead, lead + np.where(data[lead] >= 0xF0, 4, 3))
        data = np.insert(data, edges, 0x20)
        offsets = offsets + np.searchsorted(edges, offsets)
    words = split_words(data, offsets)
    return words, hash_spans(data, words.start, words.end)


def shingles(words: Words, ids: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes of ``size`` words in a row, the text of each, its first word's place in that text)."""
    n = max(len(words.start) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + n]
    whole = words.row[:n] == words.row[size - 1 :][:n]
    first = np.searchsorted(words.row, np.arange(len(words.offsets)))
    place = np.arange(n) - first[words.row[:n]]
    return mix(total)[whole], words.row[:n][whole], place[whole]


def _signs(hashes: np.ndarray) -> np.ndarray:
    """128 values of 1 or -1 per shingle."""
    both = np.stack([mix(hashes), mix(hashes + np.uint64(0x632BE59BD9B4E019))], axis=1)
    return np.unpackbits(both.view(np.uint8).reshape(len(hashes), BLOCKS), axis=1).astype(np.float32) * 2 - 1


def index_items(ids: list, texts: list[str | None]) -> Items | None:
    """The index of some items; None if no text has a word."""
    found, short, texts_words = [], [], []
    column = pa.array(texts, pa.string())
    for first, data, offsets in slices(column):
        words, hashed = plain_words(data, offsets)
        counts = np.bincount(words.row, minlength=len(offsets) - 1)
        texts_words += np.split(hashed, np.cumsum(counts)[:-1])
        for size in range(1, SHINGLE + 1):
            hashes, row, _ = shingles(words, hashed, size)
            edges = np.searchsorted(row, np.arange(len(offsets)))
            if size == SHINGLE:
                found += [(first + i, hashes[a:b]) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
            else:
                short += [(size, hashes[edges[i]], first + i) for i in np.flatnonzero(counts == size).tolist()]
    if not found and not short:
        return None
    sets = [np.unique(h, return_counts=True) for _, h in found]
    known, items_with = np.unique(np.concatenate([np.empty(0, np.uint64), *(s for s, _ in sets)]), return_counts=True)
    weights = np.log1p(len(found) / items_with)
    prints = np.array(
        [np.packbits((_signs(h) * weights[np.searchsorted(known, h)][:, None]).sum(axis=0) > 0) for _, h in found], np.uint8
    ).reshape(-1, BLOCKS)
    near = np.stack([np.packbits(CLOSE[:, prints[:, b]], axis=1) for b in range(BLOCKS)])
    lookup = np.zeros(1 << 20, bool)
    lookup[known >> np.uint64(44)] = True
    # Short items are numbered after the others.
    order = [*(i for i, _ in found), *(i for *_, i in short)]
    by_size = {}
    for size in sorted({s for s, *_ in short}):
        pairs = sorted((h, len(found) + i) for i, (s, h, _) in enumerate(short) if s == size)
        by_size[size] = np.array([h for h, _ in pairs], np.uint64), np.array([i for _, i in pairs])
    return Items(
        np.array([ids[i] for i in order], dtype=object),
        np.array([len(h) + SHINGLE - 1 for _, h in found]), sets,
        known, weights, float(np.log1p(len(found))), lookup, prints, near, by_size,
        [texts_words[i] for i in order],
    )


def similarity(window: np.ndarray, item: tuple[np.ndarray, np.ndarray], items: Items) -> float:
    """Shared weight over united weight of two shingle multisets."""
    values, counts = np.unique(window, return_counts=True)
    at = np.minimum(np.searchsorted(items.known, values), len(items.known) - 1)
    total = (counts * np.where(items.known[at] == values, items.weights[at], items.other)).sum()
    weight = items.weights[np.searchsorted(items.known, item[0])]
    at = np.minimum(np.searchsorted(values, item[0]), len(values) - 1)
    shared = (np.where(values[at] == item[0], np.minimum(counts[at], item[1]), 0) * weight).sum()
    return float(shared / (total + (item[1] * weight).sum() - shared))


def document_leaks(hashes: np.ndarray, items: Items, least: float) -> dict[int, tuple[float, int]]:
    """Item -> (similarity, first shingle) of the best stretch, over all shingles of one document."""
    at = np.minimum(np.searchsorted(items.known, hashes), len(items.known) - 1)
    known = items.known[at] == hashes
    weight = np.where(known, items.weights[at], items.other)
    total = np.append(0, np.cumsum(weight))
    shared = np.append(0, np.cumsum(np.where(known, weight, 0)))
    best: dict[int, tuple[float, int]] = {}
    sums = None
    for size in np.unique(items.sizes):
        n = int(size) - SHINGLE + 1
        # The whole document is the one stretch to compare with all items longer than it.
        last = n > len(hashes)
        n = min(n, len(hashes))
        starts = np.flatnonzero(shared[n:] - shared[:-n] >= least * (total[n:] - total[:-n]) - 1e-9)
        if not len(starts):
            if last:
                break
            continue
        if sums is None:
            # Running sums over the stretches around known shingles; all others stay out of every window.
            low, high = max(np.flatnonzero(known)[0] - items.sizes.max(), 0), np.flatnonzero(known)[-1] + items.sizes.max()
            part = _signs(hashes[low:high]) * weight[low:high, None]
            sums = np.vstack([np.zeros(part.shape[1]), np.cumsum(part, axis=0, dtype=np.float64)])
        sized = np.packbits(items.sizes >= size if last else items.sizes == size)
        for i in range(0, len(starts), WINDOWS_AT_ONCE):
            some = starts[i : i + WINDOWS_AT_ONCE]
            prints = np.packbits(sums[some - low + n] - sums[some - low] > 1e-9, axis=1)
            for start, fingerprint in zip(some.tolist(), prints):
                near = np.bitwise_or.reduce(items.near[np.arange(BLOCKS), fingerprint], axis=0) & sized
                for item in np.flatnonzero(np.unpackbits(near, count=len(items.sizes))).tolist():
                    if np.bitwise_count(items.prints[item] ^ fingerprint).sum() <= RADIUS:
                        value = similarity(hashes[start : start + n], items.shingles[item], items)
                        if value >= least and value > best.get(item, (0.0, 0))[0]:
                            best[item] = (value, start)
        if last:
            break
    return best


def short_leaks(words: Words, ids: np.ndarray, items: Items) -> Iterator[tuple[int, int, float, int, int]]:
    """(text, item, 1.0, first word, words) for the first place of every short item in each text."""
    for size, (wanted, which) in items.short.items():
        hashes, row, place = shingles(words, ids, size)
        hit = np.flatnonzero(np.isin(hashes, wanted))
        _, first = np.unique(np.stack([row[hit].astype(np.uint64), hashes[hit]]), axis=1, return_index=True)
        for k in hit[first].tolist():
            for item in which[np.searchsorted(wanted, hashes[k]) : np.searchsorted(wanted, hashes[k], side="right")]:
                yield int(row[k]), int(item), 1.0, int(place[k]), size


def batch_leaks(texts: pa.Array, items: Items, least: float = SIMILARITY) -> list[tuple[int, int, float, int, int]]:
    """(row, item, similarity, first word, words) for every leak in a column of texts."""
    out = []
    for first, data, offsets in slices(texts):
        words, ids = plain_words(data, offsets)
        out += [(first + r, *rest) for r, *rest in short_leaks(words, ids, items)]
        hashes, row, place = shingles(words, ids)
        maybe = np.flatnonzero(items.filter[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(items.known, hashes[maybe]), len(items.known) - 1)
        for r in np.unique(row[maybe[items.known[at] == hashes[maybe]]]).tolist():
            a, b = np.searchsorted(row, [r, r + 1])
            for item, (value, start) in sorted(document_leaks(hashes[a:b], items, least).items()):
                out.append((first + r, item, value, int(place[a + start]), min(int(items.sizes[item]), int(b - a) + SHINGLE - 1)))
    return out


def _passes(benchmark: DataFrame, key: str, text: str) -> Iterator[Items]:
    """Indexes of at most about ``ITEMS_PER_PASS`` items each."""
    items = benchmark.select(F.col(key).alias("id"), F.col(text).alias("text"))
    parts = -(-items.count() // ITEMS_PER_PASS)
    for i in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == i).toArrow()
        index = index_items(rows.column("id").to_pylist(), rows.column("text").to_pylist())
        if index:
            yield index


def leaks(
    df: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text", least: float = SIMILARITY
) -> DataFrame:
    """One row per document and benchmark item that it leaks: keys, similarity, first_word, n_words.

    The stretch is given in words that are not mere punctuation. Null and empty texts on either side
    match nothing; repeated documents and items each count.
    """
    context = df.sparkSession.sparkContext
    source = df.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    none = F.lit(None)
    schema = df.select(F.col(key)).limit(0).crossJoin(benchmark.select(F.col(item)).limit(0)).select(
        key, item, none.cast("double").alias("similarity"), none.cast("long").alias("first_word"), none.cast("long").alias("n_words")
    ).schema
    types = [pa.float64(), pa.int64(), pa.int64()]
    out = df.sparkSession.createDataFrame([], schema)
    for index in _passes(benchmark, item, text):
        shared = context.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = batch_leaks(batch.column(1), shared.value, least)
                if found:
                    row, which, *rest = zip(*found)
                    ids = pa.array([shared.value.ids[i] for i in which])
                    columns = [batch.column(0).take(pa.array(row)), ids, *(pa.array(c, t) for c, t in zip(rest, types))]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

        out = out.union(source.mapInArrow(run, schema))
    return out


def telling_items(df: DataFrame, index: Items, text: str = "text") -> np.ndarray:
    """Whether each item says more than chance would: its words, drawn as often as ``df`` has them, would hardly meet.

    With word shares p in N words of text, the words of an item are expected to meet in N * p1 * p2 * ... places.
    """
    wanted = np.unique(np.concatenate(index.words))
    shared = df.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts, total = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                ids, n = np.unique(plain_words(data, offsets)[1], return_counts=True)
                at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
                hit = known[at] == ids
                counts[at[hit]] += n[hit]
                total += int(n.sum())
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], total))], ["word", "n"])

    # One row per word of the items at most; -1 stands for all words.
    rows = df.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(rows.column("word").to_pylist(), rows.column("n").to_pylist()))
    total = np.log2(max(found.pop(-1, 0), 1))
    counts = np.ones(len(wanted))
    counts[list(found)] = list(found.values())
    bits = total - np.log2(counts)
    return np.array([total - bits[np.searchsorted(wanted, words)].sum() <= CHANCE for words in index.words])


def drop_leaking(df: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """The rows of ``df`` whose text leaks no benchmark item that says more than chance would, unchanged.

    Rows with a null or empty text stay; so does every row if either table is empty.
    """
    place, documents = df.columns.index(text), df
    for index in _passes(benchmark, item, text):
        shared = df.sparkSession.sparkContext.broadcast((index, telling_items(documents, index, text)))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                items, telling = shared.value
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, which, *_ in batch_leaks(batch.column(place), items, least) if telling[which]]] = False
                yield batch.filter(pa.array(clean))

        df = df.mapInArrow(run, df.schema)
    return df
