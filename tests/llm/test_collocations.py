"""Phrase mining against plain counting of every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql.classic.dataframe import DataFrame

from panelkit.llm.collocations import collocations, parse

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "text string, lang string, phrase int, n string, chunk int"


def counted(rows, least, top):
    """Every phrase counted in plain Python."""
    found, total, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            p[i : i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]
        }
        rated = []
        for p in candidates.keys() - covered:
            a = f[p]
            score, _, l, r = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rated.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(rated)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(t, g, 1, "x", 2) for t, g in rows], SCHEMA)


def test_equals_plain_counts(spark):
    rng = random.Random(4)
    words = ["Élan", "tide", "Rock", "a", "b c", "x\x01", "\U0001f642", "of", "THE", "Z"]
    weights = [1, 2, 3, 9, 1, 1, 1, 6, 8, 2]
    shared = " ".join(rng.choices(words, weights, k=60))
    rows = []
    for i in range(400):
        text = "".join(w + rng.choice(["  ", " ", " ", " ", " ", "\t", ", ", ".", "\n"]) for w in rng.choices(words, weights, k=rng.randrange(50)))
        rows.append((text + (shared if i % 3 else ""), rng.choice(["en", "en", "de", None, "und", ""])))
    # One word over and over, no words, only marks, null; repeated rows.
    rows += [("tide " * 3000, "en"), ("", "en"), (" \t", "de"), ("?!..", None), (None, "en"), (None, None)] + rows[:40]
    for least, top in ((5, 2000), (30, 7)):
        assert sorted(map(tuple, collocations(table(spark, rows), least=least, top=top).collect())) == counted(rows, least, top)


def test_shared_passages_are_parsed_alike(spark):
    rng = random.Random(5)
    passage = " ".join(f"w{rng.randrange(1000)}" for _ in range(400))
    rows = [(f"start{i} " + passage, "en") for i in range(50)]
    found = parse(table(spark, rows)).collect()
    # Only the first chunk of each text holds its own word.
    assert sum(r["n"] == 1 for r in found) == 50 and {r["n"] for r in found} == {1, 50}


def test_no_rows(spark):
    assert collocations(table(spark, [])).count() == 0


def test_a_task_never_holds_two_python_steps(spark, monkeypatch):
    apply = DataFrame.mapInArrow

    def checked(df, *args, **kwargs):
        assert "MapInArrow" not in df._jdf.queryExecution().optimizedPlan().toString()
        return apply(df, *args, **kwargs)

    monkeypatch.setattr(DataFrame, "mapInArrow", checked)
    assert collocations(table(spark, [("salt and pepper", "en")] * 9), least=5).count() == 1


def test_fewer_words_than_the_longest_phrase(spark):
    found = collocations(table(spark, [("salt and", "en")] * 5), least=5).collect()
    assert [tuple(r) for r in found] == [("en", 1, "salt and", 5, 5, 5, 10, 2000)]
