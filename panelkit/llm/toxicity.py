"""Toxicity scores from a subsequence string kernel and a support vector machine.

*Kernel.* Two words are similar when they share subsequences of three characters,
also with other characters in between; each costs ``DECAY`` to the power of the
stretch it spans. Insults with inserted or swapped endings stay close to the
plain form. The edges of a word count as characters, so stems are recognised by
where they stand.

*Nystrom landmarks.* A few hundred words of the labelled sample span the feature
space: a word's features are its kernel values with the landmarks, whitened by the
landmarks' own kernel matrix. A linear support vector machine is trained on them.

*Scoring.* Its decision value is a weighted sum of kernel values, and the kernel is a
sum over shared subsequences, so all landmarks fold into one table with a weight
per three-character subsequence. Texts are scored whole against this table of one
megabyte, vectorised over Arrow buffers; its size never depends on the data. Words
broken up by punctuation ("w.o-rd") and letters standing alone one after the other
("w o r d") are scored in parts and joined.

Labels belong to documents, not words. Training alternates between choosing the
most toxic word of every toxic document and fitting the machine to those words
against all words of clean documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import SPACE, slices

DECAY = 0.6
SYMBOLS = 64
# Distances between the first and second, and second and third character of a subsequence.
GAPS = [(1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1)]

# Most documents of either label that a model is trained on; which ones, is decided by a hash of their key.
TRAINING_DOCS = 2000
LANDMARKS = 256
# Clean words that the machine starts from, and those added after each round.
CLEAN_WORDS = 15_000
HARD_WORDS = 3_000
ROUNDS = 4

#: Byte -> symbol: 0 for white space and punctuation, letters 1 to 26, digits 27, other alphabets by their second byte.
CODES = np.zeros(256, np.int32)
CODES[0x61:0x7B] = CODES[0x41:0x5B] = np.arange(1, 27)
CODES[0x30:0x3A] = 27
CODES[0x80:0xC0] = 28 + np.arange(64) % 36


def encode(data: np.ndarray) -> np.ndarray:
    """Symbols of UTF-8 bytes; lead bytes of longer characters are left out, their continuation bytes count."""
    return CODES[data[data < 0xC0]]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of all subsequences, the machine's offset, and the line that turns values into probabilities."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def probability(self, value: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * value + self.shift, -30, 30)))


def _occurrences(codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(first positions, subsequence indexes, weight) of every pattern of gaps.

    ``word`` counts the zeros up to each position. Subsequences start and end in one word, edges included.
    """
    for a, b in GAPS:
        n = len(codes) - a - b
        if n > 0:
            last = codes[a + b :]
            at = np.flatnonzero(word[a + b :] - word[:n] <= (last == 0))
            yield at, (codes[at] * SYMBOLS + codes[at + a]) * SYMBOLS + last[at], DECAY ** (a + b - 2)


def _norm(length: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector when no subsequence repeats; ``length`` counts both edges."""
    total = sum(np.maximum(length - a - b, 0) * DECAY ** (2 * (a + b - 2)) for a, b in GAPS)
    return np.sqrt(np.maximum(total, 1))


def _bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the zeros before and after every word."""
    edges = np.flatnonzero(codes == 0)
    full = np.diff(edges) > 1
    return edges[:-1][full], edges[1:][full]


def word_values(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Decision value, without the offset, of every word between zeros in ``codes``."""
    first, last = _bounds(codes)
    total = np.zeros(len(codes) + 1)
    for at, index, w in _occurrences(codes, np.cumsum(codes == 0)):
        total[at + 1] += weights[index] * w
    total = np.cumsum(total)
    return (total[last] - total[first]) / _norm(last - first + 1)


def word_codes(words: list[str]) -> np.ndarray:
    """Symbols of the words, a zero before, between and after them."""
    return np.concatenate([[0], encode(np.frombuffer(" ".join([*words, ""]).encode(), np.uint8))]).astype(np.int32)


def _values_of(words: list[str], weights: np.ndarray) -> np.ndarray:
    """:func:`word_values` of a list of words, worked through in parts to keep the arrays small."""
    parts = [word_values(word_codes(words[i : i + 20_000]), weights) for i in range(0, len(words), 20_000)]
    return np.concatenate(parts)


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised subsequences of each word as (word, subsequence, value) triples in the order of words."""
    codes = word_codes(words)
    count = np.cumsum(codes == 0)
    found = list(_occurrences(codes, count))
    at, index = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    row = count[at] - 1
    first, last = _bounds(codes)
    value = np.concatenate([np.full(len(f[0]), f[2]) for f in found]) / _norm(last - first + 1)[row]
    order = np.argsort(row, kind="stable")
    return row[order], index[order], value[order].astype(np.float32)


def _landmark_table(landmarks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(subsequences, place, table): the landmarks' subsequences, and one table row for each with a column per landmark.

    ``place`` gives the row of every subsequence; those that no landmark has share the last row, which is empty.
    """
    word, index, value = features(landmarks)
    subsequences = np.unique(index)
    place = np.full(SYMBOLS**3, len(subsequences), np.int32)
    place[subsequences] = np.arange(len(subsequences))
    table = np.zeros((len(subsequences) + 1, len(landmarks)), np.float32)
    np.add.at(table, (place[index], word), value)
    return subsequences, place, table


def _kernel(words: list[str], place: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of words (rows) with the landmarks of a table (columns)."""
    out = np.zeros((len(words), landmarks.shape[1]), np.float32)
    for low in range(0, len(words), 1000):
        row, index, value = features(words[low : low + 1000])
        part = landmarks[place[index]]
        part *= value[:, None]
        out[low + row[np.flatnonzero(np.diff(row, prepend=-1))]] = np.add.reduceat(part, np.flatnonzero(np.diff(row, prepend=-1)), axis=0)
    return out


def _svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last weight is the offset."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros(x.shape[1])
    ridge = penalty * weight.sum() * np.eye(len(w))
    ridge[-1, -1] *= 1e-3
    active = np.ones(len(y), bool)
    for _ in range(steps):
        a = x[active] * weight[active, None]
        w = np.linalg.solve(a.T @ x[active] + ridge, a.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def fit(documents: list[tuple[list[str], int]], seed: int = 1) -> ToxicityModel:
    """Fits a model to labelled documents, each given as its distinct words and 0 or 1."""
    rng = np.random.default_rng(seed)
    clean = sorted({w for words, label in documents if not label for w in words})
    known = set(clean)
    toxic = [[w for w in words if w not in known] for words, label in documents if label]
    toxic = [words for words in toxic if words]
    if not clean or not toxic:
        share = np.mean([label for _, label in documents]) if documents else 0.0
        return ToxicityModel(np.zeros(SYMBOLS**3, np.float32), 0.0, 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))

    candidates = sorted({w for words in toxic for w in words})
    found = {w: 0 for w in candidates}
    for words in toxic:
        for w in words:
            found[w] += 1
    # Landmarks: words that most toxic documents share, and as many random clean ones.
    shared = sorted(candidates, key=lambda w: (-found[w], w))[: LANDMARKS // 2]
    landmarks = shared + [clean[i] for i in rng.permutation(len(clean))[: LANDMARKS - len(shared)]]
    subsequences, row, table = _landmark_table(landmarks)
    scale, basis = np.linalg.eigh(_kernel(landmarks, row, table).astype(np.float64))
    useful = scale > 1e-6 * scale.max()
    whiten = basis[:, useful] / np.sqrt(scale[useful])

    negatives = [clean[i] for i in rng.permutation(len(clean))[:CLEAN_WORDS]]
    negative_x = _kernel(negatives, row, table) @ whiten
    # First the words that toxic documents share most, then those that the machine finds most toxic.
    chosen = {max(words, key=lambda w: (found[w], w)) for words in toxic}
    weights = np.zeros(SYMBOLS**3)
    for _ in range(ROUNDS):
        p = _kernel(sorted(chosen), row, table) @ whiten
        x = np.vstack([p, negative_x])
        y = np.r_[np.ones(len(p)), -np.ones(len(negative_x))]
        w = _svm(x, y, np.r_[np.full(len(p), 0.5 / len(p)), np.full(len(negative_x), 0.5 / len(negative_x))] * 1000)
        weights[subsequences] = table[:-1] @ (whiten @ w[:-1])
        # Clean words that come out most toxic join the negatives.
        known = set(negatives)
        worst = [clean[i] for i in np.argsort(-_values_of(clean, weights))[:HARD_WORDS]]
        worst = [w for w in worst if w not in known]
        negatives += worst
        negative_x = np.vstack([negative_x, _kernel(worst, row, table) @ whiten])
        value = dict(zip(candidates, _values_of(candidates, weights)))
        chosen = {max(words, key=value.get) for words in toxic}

    offset = float(w[-1])
    values = document_value([" ".join(words) for words, _ in documents], weights, offset, joined=False)
    slope, shift = _sigmoid(values, np.array([label for _, label in documents], float))
    return ToxicityModel(weights.astype(np.float32), offset, slope, shift)


def _sigmoid(value: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from values to labels; every document weighs the same, so scores follow the labels' shares."""
    x = np.stack([value, np.ones_like(value)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (p - label) / len(x) + 1e-3 * w
        hess = (x * (p * (1 - p))[:, None]).T @ x / len(x) + 1e-3 * np.eye(2)
        w = w - np.linalg.solve(hess, grad)
    return float(w[0]), float(w[1])


def _joined(codes: np.ndarray, first: np.ndarray, last: np.ndarray, together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, first part of each) of the words that come from joining parts.

    ``first`` and ``last`` bound the parts, ``together`` tells which belong to the part before. Results under three symbols are left out.
    """
    begins = np.flatnonzero(~together)
    sizes = np.add.reduceat(last - first - 1, begins) if len(begins) else begins
    parts = np.diff(np.append(begins, len(first)))
    chosen = (parts > 1) & (sizes > 2)
    some = np.repeat(chosen, parts)
    inside = np.zeros(len(codes) + 1, np.int32)
    inside[first[some] + 1] += 1
    inside[last[some]] -= 1
    keep = np.cumsum(inside[:-1]) > 0
    keep[first[begins[chosen]]] = True
    return np.append(codes[keep], 0).astype(codes.dtype), begins[chosen]


def document_value(texts: list[str] | pa.Array, weights: np.ndarray, offset: float, joined: bool = True) -> np.ndarray:
    """Decision value of each whole text: that of its most toxic word; -1 for texts without one.

    With ``joined``, words broken up by punctuation or white space count in one piece too.
    """
    column = texts if isinstance(texts, (pa.Array, pa.ChunkedArray)) else pa.array(texts, pa.string())
    out = np.full(len(column), -1.0)
    for first, data, offsets in slices(column, 1 << 18):
        # One separator before every text and one at the end keep words of different texts apart.
        spaced = np.insert(data, offsets, 0x20)
        begins = offsets + np.arange(len(offsets))
        keep = spaced < 0xC0
        codes = CODES[spaced[keep]]
        starts, ends = _bounds(codes)
        value = word_values(codes, weights) + offset
        row = np.searchsorted((np.cumsum(keep) - 1)[begins], starts, side="right") - 1
        if joined and len(starts):
            blank = np.cumsum(SPACE[spaced[keep]])[starts + 1]
            alone = ends - starts == 2
            same_word = np.diff(blank, prepend=-1) == 0
            letters = np.append(False, alone[1:] & alone[:-1] & (row[1:] == row[:-1]))
            for together in (same_word, letters):
                whole, part = _joined(codes, starts, ends, together)
                if len(part):
                    value = np.append(value, word_values(whole, weights) + offset)
                    row = np.append(row, row[part])
        if len(value):
            top = np.full(len(offsets) - 1, -np.inf)
            np.maximum.at(top, row, value)
            out[first : first + len(top)] = np.where(np.isfinite(top), top, -1.0)
    return out


def train(documents: DataFrame, labels: DataFrame, docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Trains on at most ``docs`` labelled documents of either kind, picked by a hash of their doc_id.

    Only the distinct words of their whole texts reach the driver. Scoring covers every document.
    """
    picked = None
    for value in (0, 1):
        part = labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(docs)
        picked = part if picked is None else picked.union(part)
    words = F.array_distinct(F.split(F.lower("text"), r"[\s\p{Punct}]+"))
    rows = (
        documents.where(F.col("text").isNotNull())
        .join(F.broadcast(picked), "doc_id")  # 2 * docs rows at most
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select(words.alias("words"), F.col("toxic").cast("int").alias("label"))
        .toArrow()
    )
    return fit([([w for w in r["words"] if w.isalnum()], r["label"]) for r in rows.to_pylist()])


def score(df: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Replaces the text column by its probability of being toxic; null and empty texts get a score too."""
    others = [c for c in df.columns if c not in (text, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = document_value(batch.column(len(others)), model.weights, model.offset)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(model.probability(value))], [*others, name])

    schema = df.select(*others, F.lit(0.0).alias(name)).schema
    return df.select(*others, text).mapInArrow(run, schema)


def hash_fold(key: Column, folds: int) -> Column:
    """Fold of a row: CRC-32 of its key as text, modulo ``folds``; null keys go to fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Trains on the labelled documents outside fold 2 of 4 and scores all: doc_id, held_out, score, predicted.

    A document with several labels counts as toxic if any says so. Scores depend on the text alone.
    """
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.where(hash_fold(F.col("doc_id"), 4) != 2)
    model = train(documents.select("doc_id", "text"), known)
    rows = documents.select("doc_id", (hash_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "text")
    return score(rows, model).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
