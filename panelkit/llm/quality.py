"""Quality rules whose thresholds adapt to each language and source.

Every document gets measures of its text: word and symbol counts, repeated lines,
words in repeated five-word windows, and shares of symbols, capitals and
punctuation. Two fixed rules reject texts that are too short or too repetitive.
All further rules compare a share with a fence computed from the corpus itself:
one mergeable quantile sketch per measure, language and source gives the upper
quartile and the spread, and a document far above the fence of its own group is
rejected. The fewer documents a group has, the more its fence leans on that of its
language, and a small language's on that of the whole corpus, without any switch.

Everything is a built-in Spark expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.graph import saved
from panelkit.operators.joins import lookup_join

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Upper fence: third quartile + REACH * max(interquartile range, least spread of the measure).
REACH = 4.0
# Measure -> least spread, so that a group where nearly all documents have the same value keeps some room.
SPREADS = {"symbol_share": 0.01, "capital_share": 0.02, "mark_share": 0.02, "word_length": 1.0, "copied_lines": 0.1}
# The wider group's quartiles count as much as this many documents of the group itself.
PRIOR_DOCS = 20
SKETCH_SIZE = 400

SPACE = r" \t-\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Number of words that lie in a ``size``-word window found more than once in ``words``."""

    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(rows: Column) -> Column:
            def same(i: Column, row: Column) -> Column:
                return F.coalesce(F.get(rows, i)["h"] == row["h"], F.lit(False))

            return F.filter(rows, lambda row, i: same(i - 1, row) | same(i + 1, row))

        starts = F.array_sort(F.transform(let(ranked, repeats), lambda row: row["i"]))
        first = F.struct(F.lit(-size).alias("last"), F.lit(0).cast("long").alias("total"))
        return F.aggregate(
            starts,
            first,
            lambda acc, i: F.struct(i.alias("last"), (acc["total"] + F.least(F.lit(size), i - acc["last"])).alias("total")),
            lambda acc: acc["total"],
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]),
    )
    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(words) > size, counted).otherwise(F.lit(0).cast("long"))


def with_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds the struct column ``measures`` for the whole text; null counts as empty."""

    def measure(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
        return let(
            F.array_remove(F.split(t, f"[{SPACE}]+"), ""),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
                F.size(lines).cast("long").alias("n_lines"),
                repeated_words(words).alias("n_repeat_words"),
                F.regexp_count(t, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
                F.regexp_count(t, F.lit(r"\p{Punct}")).cast("long").alias("n_marks"),
            ),
        )

    return df.withColumn("measures", let(F.coalesce(F.col(text), F.lit("")), measure))


def shares(m: Column) -> dict[str, Column]:
    """The measures as shares that do not depend on the text's length."""
    chars, words = F.greatest(m["word_chars"], F.lit(1)), F.greatest(m["n_words"], F.lit(1))
    return {
        "symbol_share": m["n_symbols"] / chars,
        "capital_share": m["n_capitals"] / chars,
        "mark_share": m["n_marks"] / chars,
        "word_length": m["word_chars"] / words,
        "copied_lines": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
    }


def base_failed(m: Column) -> Column:
    """The fixed rules: fewer than 10 words, or over 20 % of them in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def fences(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per (lang, source): the upper fence of every share.

    Sketches are aggregated partially before the shuffle, so a source with a third of all
    rows costs no more than any other, then merged upwards for small groups.
    """
    usable = measured.where(~base_failed(F.col("measures"))).select(lang, source, *[c.alias(k) for k, c in shares(F.col("measures")).items()])
    groups = saved(
        usable.groupBy(lang, source).agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(k, SKETCH_SIZE).alias(k) for k in SPREADS]
        )
    )

    def merged(keys: list[str], prefix: str) -> DataFrame:
        return groups.groupBy(*keys).agg(
            F.sum("n").alias(f"{prefix}n"), *[F.kll_merge_agg_double(k).alias(prefix + k) for k in SPREADS]
        )

    by_lang = merged([lang], "lang_").withColumnRenamed(lang, "_lang")
    joined = groups.join(by_lang, groups[lang].eqNullSafe(by_lang["_lang"]), "left").crossJoin(F.broadcast(merged([], "all_")))

    def fence(k: str) -> Column:
        def quartile(q: float) -> Column:
            value = F.kll_sketch_get_quantile_double(f"all_{k}", F.lit(q))
            for prefix in ("lang_", ""):
                n = F.col(f"{prefix}n")
                value = (n * F.kll_sketch_get_quantile_double(prefix + k, F.lit(q)) + PRIOR_DOCS * value) / (n + PRIOR_DOCS)
            return value

        low, high = quartile(0.25), quartile(0.75)
        return high + REACH * F.greatest(high - low, F.lit(SPREADS[k]))

    return joined.select(F.col(lang).alias("_lang"), F.col(source).alias("_source"), F.struct(*[fence(k).alias(k) for k in SPREADS]).alias("fences"))


def with_verdict(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Adds ``base_failed`` and ``kept``. A group without fences (all its rows fail the fixed rules) has no further rule."""
    joined = lookup_join(
        measured, limits, measured[lang].eqNullSafe(limits["_lang"]) & measured[source].eqNullSafe(limits["_source"])
    )
    m = F.col("measures")
    above = F.lit(False)
    for k, value in shares(m).items():
        above = above | F.coalesce(value > F.col("fences")[k], F.lit(False))
    return joined.select(*[measured[c] for c in measured.columns], base_failed(m).alias("base_failed"), (~base_failed(m) & ~above).alias("kept"))


def assess(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per document: key, the counts, ``base_failed`` and ``kept``.

    Null or empty texts have no words and fail the fixed rules; null languages and sources
    form groups of their own; an empty table gives an empty result.
    """
    slim = df.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text"))
    measured = saved(with_measures(slim).drop("text"))
    judged = with_verdict(measured, fences(measured))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(F.col("key").alias(key), *[F.col("measures")[c].alias(c) for c in counts], "base_failed", "kept")


def keep_good(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``df`` that pass the fixed and the adaptive rules, with their columns unchanged.

    Null and empty texts fail the fixed rules; an empty table stays empty.
    Texts are measured twice, once for the fences and once to judge, instead of being shuffled or stored.
    """
    slim = df.select(F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text).alias("text"))
    limits = saved(fences(saved(with_measures(slim).drop("text"))))
    row = df.select(F.struct(*df.columns).alias("row"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source"))
    return with_verdict(with_measures(row), limits).where("kept").select("row.*")
