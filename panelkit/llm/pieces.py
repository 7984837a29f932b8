"""Encoding and decoding with SentencePiece models through the tokenizers library.

The model file is read as a protocol buffer: pieces with their scores and kinds, the
kind of model, and the normaliser's settings. From these an equivalent tokenizer is
rebuilt: the character map, the marker that stands for spaces, merge ranks or unigram
scores, and the fallback to single bytes. Batches are then encoded by several threads
per task.

Every model is compared with the SentencePiece library on probe texts before use, and
every encoded text is decoded again; the result says whether it came back unchanged.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
THREADS = "2"
# Characters encoded at once in a task; an encoding takes about a hundred times the memory of its text.
BATCH_CHARS = 1 << 19
# The same where only new words are encoded.
WORD_BATCH_CHARS = 1 << 21
# Words whose ids a process remembers, and the longest such word.
CACHED_WORDS = 1 << 18
CACHED_CHARS = 64
# What an unknown piece decodes to, unless the model names something else.
UNKNOWN_TEXT = " \u2047 "
# A word with the spaces before it, in normalised text.
CHUNK = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")

PROBES = (
    "", " ", "a", "Hello world", "  two  spaces ", "tab\tnew\nline\r\n", "naïve café — ß", "漢字とかな",
    "\U0001f642\U0001f469‍\U0001f4bb", "x" * 300, "1234567890 3.14", "<s> </s> <unk> <0x41>", f"{MARK}mark{MARK}{MARK}", "é ﬁ ½  ",
)


class Model(NamedTuple):
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]]
    kind: int
    character_map: bytes
    dummy_prefix: bool
    strip_spaces: bool
    unknown_text: str = UNKNOWN_TEXT


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of every field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(data):
        tag = number()
        wire = tag & 7
        if wire == 0:
            yield tag >> 3, number()
            continue
        size = number() if wire == 2 else {1: 8, 5: 4}[wire]
        yield tag >> 3, data[at : at + size]
        at += size


def read_model(path: str) -> Model:
    """Parses a SentencePiece model file."""
    with open(path, "rb") as file:
        data = file.read()
    pieces, trainer, normalizer = [], {}, {}
    for number, value in fields(data):
        if number == 1:
            piece = dict(fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(fields(value))
        elif number == 3:
            normalizer = dict(fields(value))
    return Model(
        pieces, trainer.get(3, UNIGRAM), normalizer.get(2, b""), bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)),
        trainer[44].decode() if 44 in trainer else UNKNOWN_TEXT,
    )


def merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best result first."""
    usable = {p for p, _, kind in pieces if kind == NORMAL}
    ranked = sorted((-score, i, p) for i, (p, score, kind) in enumerate(pieces) if kind == NORMAL and len(p) > 1)
    return [(p[:i], p[i:]) for _, _, p in ranked for i in range(1, len(p)) if p[:i] in usable and p[i:] in usable]


def crosses_words(model: Model) -> bool:
    """Whether a piece may go on past the end of a word. If none does, words can be encoded one by one."""
    return any(kind == USER_DEFINED or MARK in piece.lstrip(MARK) for piece, _, kind in model.pieces)


def build_tokenizer(model: Model):
    """A tokenizer with the same ids as the SentencePiece model."""
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    names = [p for p, _, _ in model.pieces]
    kinds = [kind for _, _, kind in model.pieces]
    unknown = kinds.index(UNKNOWN)
    fallback = BYTE in kinds
    if model.kind == BPE:
        core = models.BPE({p: i for i, p in enumerate(names)}, merges(model.pieces), unk_token=names[unknown], fuse_unk=True, byte_fallback=fallback)
    elif model.kind == UNIGRAM:
        # Normalised text has no spaces, so control and byte pieces under these names never match it.
        core = models.Unigram([(p if kind in (NORMAL, USER_DEFINED) else f" {i}", s) for i, (p, s, kind) in enumerate(model.pieces)], unknown, False)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.strip_spaces:
        # The library also takes markers at the end for spaces, but no other white space.
        steps += [normalizers.Replace(Regex(r), to) for r, to in ((" {2,}", " "), (r"\A ", ""), (rf"[ {MARK}]+\z", ""))]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if not crosses_words(model):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(CHUNK.pattern), "isolated")
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
    tokenizer.add_tokens([AddedToken(p, normalized=False) for p, _, kind in model.pieces if kind == USER_DEFINED])
    return tokenizer


class Encoder:
    """Encodes and decodes batches of texts with a rebuilt tokenizer, each distinct word once while it is remembered."""

    def __init__(self, model: Model) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = build_tokenizer(model)
        self.by_word = not crosses_words(model)
        self.words: dict[str, tuple[array, str | None]] = {}
        self.plain = Tokenizer(self.tokenizer.model)  # for words that are normalised already
        self.only_marks = model.dummy_prefix and not model.strip_spaces and not model.character_map
        self.drops_marks = model.strip_spaces
        self.drops_mark = model.dummy_prefix or model.strip_spaces
        texts = {UNKNOWN: model.unknown_text, CONTROL: ""}
        self.texts = [texts.get(kind, piece) for piece, _, kind in model.pieces]
        kinds = [kind for _, _, kind in model.pieces]
        self.unknown = kinds.index(UNKNOWN)
        # Unknown characters become bytes here, where the rebuilt model leaves them as they are.
        self.bytes = [i for i, kind in enumerate(kinds) if kind == BYTE] if model.kind == UNIGRAM else []

    def ids_of(self, tokenizer, texts: list[str]) -> list[list[int]]:
        if not self.bytes:
            return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        found = []
        for e in tokenizer.encode_batch(texts, add_special_tokens=False):
            ids = e.ids
            if self.unknown in ids:
                parts = ([self.bytes[b] for b in t.encode()] if i == self.unknown else [i] for i, t in zip(ids, e.tokens))
                ids = list(chain.from_iterable(parts))
            found.append(ids)
        return found

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of every text."""
        if self.by_word and self.only_marks:
            return self.encode_words(pa.array(texts, pa.large_string()))[0].to_pylist()
        return self.ids_of(self.tokenizer, texts)

    def encode_words(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids of every text, and whether they decode to it, for models that only mark the spaces.

        Every text gets the space that the model puts before it; words then start with their
        spaces and fill the texts' buffer without gaps. Each distinct word is encoded and decoded
        once, and the ids and the decoded texts are put together from those.
        """
        none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        spaced = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(none, texts, space))
        n = len(spaced)
        offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + n + 1]
        low, high = offsets[0], offsets[-1]
        data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[low:high]
        if not len(data):
            return pa.array([[]] * n, pa.list_(pa.int32())), pa.array([True] * n, pa.bool_())
        offsets = offsets - low
        begins = data == 0x20
        begins[1:] &= data[:-1] != 0x20
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.append(np.flatnonzero(begins), len(data))
        first = np.searchsorted(start, offsets)  # each text's first word
        coded = pa.LargeStringArray.from_buffers(len(start) - 1, pa.py_buffer(start), pa.py_buffer(data)).dictionary_encode()
        words, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()

        new = [w for w in words if w not in self.words]
        ids = self.ids_of(self.plain, [w.replace(" ", MARK) for w in new])
        # The space before a word is dropped when decoding; most words then come back as they were.
        back = (None if w[1:] == text else " " + text for w, text in zip(new, self.decode(ids)))
        self.words.update(zip(new, zip((array("i", i) for i in ids), back)))
        known = [self.words[w] for w in words]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        for w in new:
            if len(w) > CACHED_CHARS:
                self.words.pop(w, None)

        sizes = np.array([len(i) for i, _ in known])
        flat = np.fromiter(chain.from_iterable(i for i, _ in known), np.int32, sizes.sum())
        ends = np.append(0, np.cumsum(sizes[which]))
        at = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], sizes[which])
        token_ids = pa.ListArray.from_arrays(pa.array(ends[first].astype(np.int32)), pa.array(flat[at]))

        back = pa.array([w if text is None else text for w, (_, text) in zip(words, known)], pa.large_string()).take(pa.array(which))
        edges = np.frombuffer(back.buffers()[1], np.int64)[: len(back) + 1][first]
        decoded = pa.LargeStringArray.from_buffers(n, pa.py_buffer(edges), back.buffers()[2])
        return token_ids, pc.equal(spaced, decoded)

    def decode(self, ids: list[list[int]]) -> list[str]:
        """Text of every list of ids."""
        texts, decode = self.texts, self.tokenizer.decoder.decode
        return [decode(self.without_first_mark([texts[i] for i in part])) if part else "" for part in ids]

    def without_first_mark(self, parts: list[str]) -> list[str]:
        """Drops the mark before a text; a model that strips spaces drops those of all pieces up to the first word."""
        for i, part in enumerate(parts):
            if self.drops_mark and part.startswith(MARK):
                parts[i] = part[1:]
            if parts[i] or part and not self.drops_marks:
                break
        return parts


def mismatches(encoder: Encoder, path: str, texts: list[str]) -> list[str]:
    """The texts that the SentencePiece library encodes to other ids."""
    from sentencepiece import SentencePieceProcessor

    wanted = SentencePieceProcessor(model_file=path).encode(texts, num_threads=1)
    return [t for t, a, b in zip(texts, wanted, encoder.encode(texts)) if a != b]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """The encoder for a model file, once per process; raises if it disagrees with SentencePiece on the probes."""
    os.environ.setdefault("RAYON_NUM_THREADS", THREADS)
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    encoder = Encoder(read_model(path))
    if wrong := mismatches(encoder, path, list(PROBES)):
        raise ValueError(f"the rebuilt tokenizer differs from {os.path.basename(path)} on {wrong!r}")
    return encoder


def groups(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive texts of about ``size`` bytes together."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = min(len(texts), int(np.searchsorted(ends, before + size)) + 1)
        yield texts.slice(first, last - first)
        first = last


def encode(df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Adds ``token_ids``, ``n_tokens`` and ``round_trip`` in place of the text column.

    ``model_path`` is readable where the job is submitted; Spark hands the file to the executors.
    ``round_trip`` is true if the decoded ids give the text again. Null and empty texts have no ids.
    """
    df.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)
    added = ("token_ids", "n_tokens", "round_trip")
    others = [c for c in df.columns if c != text and c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(SparkFiles.get(name))
        words = encoder.by_word and encoder.only_marks
        for batch in batches:
            row = 0
            texts = pc.fill_null(batch.column(len(others)).cast(pa.large_string()), "")
            for part in groups(texts, WORD_BATCH_CHARS if words else BATCH_CHARS):
                if words:
                    ids, same = encoder.encode_words(part)
                else:
                    found = encoder.encode(part.to_pylist())
                    ids, same = pa.array(found, pa.list_(pa.int32())), pc.equal(part, pa.array(encoder.decode(found), pa.large_string()))
                rest = [c.slice(row, len(part)) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*rest, ids, pc.list_value_length(ids).cast(pa.int64()), same], [*others, *added])
                row += len(part)

    types = [F.lit(None).cast(t).alias(n) for n, t in zip(added, ("array<int>", "long", "boolean"))]
    return df.select(*others, text).mapInArrow(run, df.select(*others, *types).schema)


def decode(df: DataFrame, model_path: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Replaces the id column by the text it stands for; null ids give null."""
    df.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)
    others = [c for c in df.columns if c not in (ids, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(SparkFiles.get(name))
        for batch in batches:
            rows = batch.column(len(others)).to_pylist()
            back = encoder.decode([r or [] for r in rows])
            texts = pa.array([None if r is None else t for r, t in zip(rows, back)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*others, text])

    return df.select(*others, ids).mapInArrow(run, df.select(*others, F.lit("").alias(text)).schema)
