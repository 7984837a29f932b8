"""Encoding and decoding against the SentencePiece library, with models put together in the test."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from panelkit.llm import pieces
from panelkit.llm.queries import piece_model

MARK = pieces.MARK
TEXTS = [
    "", " ", "the tide", "  the  tides ", "tidal the", "nothing known: xyz!", "é tide ß", "\U0001f642", "<s> </s> <unk> <0x41>", f"{MARK}the{MARK}",
    "the\nthe\tthe", "t", "thethethe " * 50,
]


def field(number, value):
    """One field of a protocol buffer message."""
    def varint(n):
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def unigram_model(path, fallback, strip):
    """A model of a few pieces with made-up scores."""
    listed = [("<unk>", 0.0, pieces.UNKNOWN), ("<s>", 0.0, pieces.CONTROL), ("</s>", 0.0, pieces.CONTROL)]
    if fallback:
        listed += [(f"<0x{b:02X}>", 0.0, pieces.BYTE) for b in range(256)]
    normal = [MARK, f"{MARK}the", f"{MARK}ti", "de", "dal", "the", "s", *"thedialnok<>/"]
    listed += [(p, -2.0 - 0.37 * i, pieces.NORMAL) for i, p in enumerate(dict.fromkeys(normal))]
    data = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, kind)) for p, s, kind in listed)
    data += field(2, field(3, pieces.UNIGRAM) + field(35, int(fallback)))
    data += field(3, field(1, b"identity") + field(3, 1) + field(4, int(strip)) + field(5, 1))
    path.write_bytes(data)
    return str(path)


@pytest.mark.parametrize("fallback", [True, False])
@pytest.mark.parametrize("strip", [True, False])
def test_unigram_models(spark, tmp_path, fallback, strip):
    path = unigram_model(tmp_path / f"unigram_{fallback}_{strip}.model", fallback, strip)
    library = SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices(["the", " ", "tide", "s", "é", "  ", "<s>", "\n"], k=30)) for _ in range(100)]
    df = spark.createDataFrame([*enumerate(texts), (999, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in pieces.encode(df, path).collect()}
    wanted = library.encode(texts)
    assert [got[i]["token_ids"] for i in range(len(texts))] == wanted
    decoded = library.decode(wanted)
    assert [got[i]["round_trip"] for i in range(len(texts))] == [a == b for a, b in zip(texts, decoded)]
    assert got[999]["token_ids"] == [] and got[999]["round_trip"]
    assert pieces.load_encoder(path).decode(wanted) == decoded


def test_words_fill_a_sliced_column():
    encoder = pieces.load_encoder(piece_model())
    texts = pa.array(["left out", "a  b", "", " c ", "left out"], pa.large_string()).slice(1, 3)
    ids, same = encoder.encode_words(texts)
    assert ids.to_pylist() == [encoder.encode([t])[0] for t in ["a  b", "", " c "]] and same.to_pylist() == [True] * 3
