"""Log probabilities of texts from a hashed maximum-entropy language model.

A word's probability is that of its class given the words before it, times its share
of the class. Classes follow from a word's last letters, so words never seen have
one too. The class is predicted by a softmax over hashed features: the previous
word, the previous two, and the second and third words back on their own (skips).

*Counts.* Words are counted over all training texts. The most frequent ones form a
table of fixed size that every task holds; occurrences of all others are joined to
their counts, so the vocabulary may grow without bound.

*Features.* The weight table has a row for every distinct training word or more, so
that contexts of a larger corpus do not crowd the same rows, up to what a task can hold.

*Training.* One pass over all training texts. Every task updates its own copy of the
weights by gradient steps on small batches of tokens; the copies are then averaged
per feature over the tasks that saw it.

*Scoring.* One pass over all texts, in batches of feature rows gathered from the
weight table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.graph import saved
from panelkit.llm.toxicity import hash_fold
from panelkit.llm.words import LOWER, hash_spans, mix, slices, split_words

CLASSES = 32
# Rows of the weight table: a power of two between these, as a hash's leading bits name the row.
# The upper one bounds the memory of a task: 32 MB of weights.
LEAST_BITS, MOST_BITS = 14, 18
CONTEXTS = 4
# Tokens that a task trains on at least: each one hands on a whole weight table, however small its share of the texts.
TRAINED_AT_ONCE = 1 << 22
BATCH = 4096
RATE = 0.3
FREQUENT = 1 << 18
SMOOTHING = 0.1
# Distinct words a task collects before it hands their counts on.
COUNTED_AT_ONCE = 1 << 20

# Class 0 holds the end of a text alone.
END = np.uint64(CLASSES)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(token ids, first token of each text): the words in lower case, then one end.

    An id is a 64-bit hash of the word whose lowest bits are its class.
    """
    data = LOWER[data]
    words = split_words(data, offsets)
    last = data[words.end - 1].astype(np.uint64)
    before = np.where(words.end - words.start > 1, data[np.maximum(words.end, 2) - 2], 0).astype(np.uint64)
    group = (last * np.uint64(37) + before * np.uint64(101)) % np.uint64(CLASSES - 1) + np.uint64(1)
    ids = (hash_spans(data, words.start, words.end) & ~np.uint64(CLASSES - 1)) | group
    texts = len(offsets) - 1
    sizes = np.bincount(words.row, minlength=texts) + 1
    first = np.cumsum(sizes) - sizes
    out = np.full(len(ids) + texts, END)
    out[np.arange(len(ids)) + words.row] = ids
    return out, first


def feature_bits(words: int) -> int:
    """Leading hash bits that name a feature's row, for a corpus of so many distinct words."""
    return min(max(words.bit_length(), LEAST_BITS), MOST_BITS)


def context_features(ids: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Feature rows (token, CONTEXTS) below ``size``, a power of two, from the words before each token of the same text."""
    place = np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids))))

    def back(k: int) -> np.ndarray:
        shifted = np.zeros_like(ids)
        shifted[k:] = ids[:-k] if k < len(ids) else ids[:0]
        return np.where(place >= k, shifted, np.uint64(1))

    one, two = back(1), back(2)
    parts = [one, one * np.uint64(31) + two, two, back(3)]
    shift = np.uint64(65 - size.bit_length())
    salted = [mix(x + np.uint64(0x9E3779B97F4A7C15 * (i + 1) % (1 << 64))) for i, x in enumerate(parts)]
    return np.stack([x >> shift for x in salted], axis=1).astype(np.int32)


def class_chances(weights: np.ndarray, features: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Probability of every class (columns) for each feature row."""
    z = weights.take(features[:, 0], axis=0)
    for k in range(1, CONTEXTS):
        z += weights.take(features[:, k], axis=0)
    z += bias
    np.exp(np.minimum(z, 60, out=z), out=z)
    z /= (z @ np.ones(CLASSES, np.float32))[:, None]
    return z


def group_sums(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of the groups of ``rows`` that start at ``at``; most have one row, which is only copied."""
    sizes = np.diff(at, append=len(rows))
    total = rows.take(at, axis=0)
    several = np.flatnonzero(sizes > 1)
    if len(several):
        starts = np.cumsum(sizes[several]) - sizes[several]
        total[several] = np.add.reduceat(rows[np.repeat(sizes > 1, sizes)], starts, axis=0)
    return total


def gradient_step(weights: np.ndarray, squares: np.ndarray, features: np.ndarray, classes: np.ndarray, bias: np.ndarray) -> None:
    """One step on a batch of tokens, in place; ``squares`` scales the steps of each feature (AdaGrad)."""
    error = class_chances(weights, features, bias)
    error[np.arange(len(classes)), classes] -= 1
    # Places sorted by feature: both share one number, which sorts faster than an index does.
    ranked = np.sort(features.ravel().astype(np.int64) << 32 | np.arange(features.size))
    flat, order = ranked >> 32, ranked & 0xFFFFFFFF
    at = np.flatnonzero(np.diff(flat, prepend=-1))
    touched = flat[at]
    total = group_sums(error.take(order // CONTEXTS, axis=0), at)
    squares[touched] += np.einsum("ij,ij->i", total, total) / CLASSES
    weights[touched] -= total * (RATE / np.sqrt(squares[touched] + 1))[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Everything a task needs to score texts; its size is bounded whatever the corpus."""

    weights: np.ndarray
    bias: np.ndarray
    class_totals: np.ndarray
    frequent: np.ndarray
    counts: np.ndarray
    train_tokens: int
    train_words: int


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the column ``text``: occurrences of every token id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, size = [], [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            values, place = np.unique(np.concatenate(ids), return_inverse=True)
            return values, np.bincount(place, np.concatenate(counts)).astype(np.int64)

        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                found, n = np.unique(tokens(data, offsets)[0], return_counts=True)
                ids.append(found)
                counts.append(n)
                size += len(found)
                if size > COUNTED_AT_ONCE:
                    values, n = merged()
                    ids, counts, size = [values], [n], len(values)
                    if size > COUNTED_AT_ONCE // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["word", "n"])
                        ids, counts, size = [], [], 0
        if ids:
            values, n = merged()
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def feature_means(found: DataFrame) -> DataFrame:
    """Per feature the mean of each class weight (w0, w1, ...) over the rows (feature, w) of ``found``.

    A task has each feature once, so nothing can be summed before the shuffle; partial sums and counts
    would only take four times the room of the weights. The weights themselves are shuffled instead.
    """
    means = [F.avg(F.col("w")[k]).cast("float").alias(f"w{k}") for k in range(CLASSES)]
    return found.repartition("feature").groupBy("feature").agg(*means)


def train_weights(texts: DataFrame, bias: np.ndarray, size: int) -> np.ndarray:
    """Class weights of ``size`` feature rows: the mean over all tasks that met the feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((size, CLASSES), np.float32)
        squares = np.zeros(size, np.float32)
        for batch in batches:
            for _, data, offsets in slices(batch.column(0)):
                ids, first = tokens(data, offsets)
                features = context_features(ids, first, size)
                classes = (ids & np.uint64(CLASSES - 1)).astype(np.int64)
                for i in range(0, len(ids), BATCH):
                    gradient_step(weights, squares, features[i : i + BATCH], classes[i : i + BATCH], bias)
        seen = np.flatnonzero(squares)
        if len(seen):
            values = pa.FixedSizeListArray.from_arrays(pa.array(weights[seen].ravel()), CLASSES).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), values], ["feature", "w"])

    table = feature_means(texts.select("text").mapInArrow(run, "feature int, w array<float>")).toArrow()  # size rows at most
    weights = np.zeros((size, CLASSES), np.float32)
    weights[table.column(0).to_numpy()] = np.stack([table.column(k + 1).to_numpy() for k in range(CLASSES)], axis=1)
    return weights


def train(texts: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """The model and the saved word counts (word, n) of all rows of ``texts`` (column ``text``)."""
    counts = saved(count_words(texts))
    by_class = {r["class"]: r for r in counts.groupBy(F.col("word").bitwiseAND(CLASSES - 1).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    n, v = (np.array([by_class[k][c] if k in by_class else 0 for k in range(CLASSES)], float) for c in ("n", "v"))
    bias = np.log((n + 1) / (n.sum() + CLASSES)).astype(np.float32)
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    shares = texts.coalesce(int(n.sum()) // TRAINED_AT_ONCE + 1)
    model = LanguageModel(
        train_weights(shares, bias, 1 << feature_bits(int(v.sum()))), bias, n + SMOOTHING * (v + 1), words[order],
        frequent.column("n").to_numpy()[order], int(n.sum()), int(v.sum()),
    )
    return model, counts


def score(df: DataFrame, model: LanguageModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the text column by n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the log10 probability under smoothed word counts alone, ``score`` that of
    the model. A null or empty text is its end token alone. Input columns with the name of a
    result give way to it.
    """
    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [c for c in df.columns if c not in (text, *results)]
    extra = "n_tokens long, n_known long, counted double, chosen double, rare array<long>"
    names = [x.split()[0] for x in extra.split(", ")]
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        logs, totals = np.log10(m.counts + SMOOTHING), np.log10(m.class_totals)
        for batch in batches:
            for row, data, offsets in slices(batch.column(len(others))):
                ids, first = tokens(data, offsets)
                features = context_features(ids, first, len(m.weights))
                classes = (ids & np.uint64(CLASSES - 1)).astype(np.int64)
                chance = np.empty(len(ids))
                for i in range(0, len(ids), BATCH):
                    p = class_chances(m.weights, features[i : i + BATCH], m.bias)
                    chance[i : i + BATCH] = p[np.arange(len(p)), classes[i : i + BATCH]]
                values, place = np.unique(ids, return_inverse=True)
                at = np.minimum(np.searchsorted(m.frequent, values), max(len(m.frequent) - 1, 0))
                known = m.frequent[at] == values if len(m.frequent) else np.zeros(len(values), bool)
                counted = np.where(known, logs[at], 0.0)[place] if len(m.frequent) else np.zeros(len(ids))
                rare = ~known[place]
                sizes = np.add.reduceat(rare.astype(np.int32), first)
                columns = [
                    np.diff(np.append(first, len(ids))),
                    np.add.reduceat((~rare).astype(np.int64), first),
                    np.add.reduceat(counted, first),
                    np.add.reduceat(np.log10(np.maximum(chance, 1e-30)) - totals[classes], first),
                ]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(ids[rare].view(np.int64)))
                rest = [c.slice(row, len(first)) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*rest, *map(pa.array, columns), lists], [*others, *names])

    schema = df.select(*others, *[F.lit(None).cast(x.split(" ", 1)[1]).alias(x.split()[0]) for x in extra.split(", ")]).schema
    local = saved(df.select(*others, text).mapInArrow(run, schema)).withColumn("_row", F.monotonically_increasing_id())
    # Words outside the table of frequent ones: none is common, so no key of this join is hot.
    found = (
        local.select("_row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("_row")
        .agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + SMOOTHING)).alias("_counted"))
    )
    n_known = F.coalesce("_known", F.lit(0))
    unseen = F.size("rare") - n_known
    counted = F.col("counted") + F.coalesce("_counted", F.lit(0.0)) + unseen * F.lit(float(np.log10(SMOOTHING)))
    everything = float(np.log10(model.train_tokens + SMOOTHING * (model.train_words + 1)))
    return local.join(found, "_row", "left").select(
        *others,
        "n_tokens",
        (F.col("n_known") + n_known).alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * everything).alias("base_score"),
        (counted + F.col("chosen")).alias("score"),
    )


def score_documents(documents: DataFrame) -> DataFrame:
    """Trains on all documents outside fold 0 of 10 and scores every document."""
    rows = documents.select("doc_id", (hash_fold(F.col("doc_id"), 10) == 0).alias("held_out"), "text")
    model, counts = train(rows.where("not held_out").select("text"))
    return score(rows, model, counts)
