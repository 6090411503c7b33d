"""Quality rules whose limits adapt to each language and source.

Every document gets a few measurements: odd symbols, repeated lines, repeated passages,
capitals and emphasis. A limit for a measurement isn't fixed: it comes from mergeable
quantile sketches of the documents with the same language and source, so that a source of
source code or of lists is judged by its own habits. Groups too small to judge use the merged
sketches of their language, or of the whole corpus. All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horaria.llm.tables import saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Shares of a document that are judged, each 0 for plain prose, with the least spread that a
# group is taken to have: a few marks, or one repeated line, never reject a document.
SHARES = {"symbol_share": 0.02, "repeat_share": 0.05, "line_share": 0.1, "capital_share": 0.05,
          "emphasis_share": 0.01}

def _repeat_words(ordered: Column) -> Column:
    """Words inside windows that occur twice or more, from windows ordered by hash."""
    twice = F.filter(ordered, lambda x, i: x["h"].eqNullSafe(F.get(ordered, i - 1)["h"])
                     | x["h"].eqNullSafe(F.get(ordered, i + 1)["h"]))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n")),
        lambda acc: acc["n"])
    return F.when(ordered.isNull(), 0).otherwise(covered).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each document as a struct ``doc`` of its own columns, with a struct ``measured`` beside it.

    Counts are over the whole text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words`` (words in
    eight-word windows found twice or more), and the shares that are judged. A null text
    counts as empty; all its counts and shares are 0.
    """
    body = F.coalesce(F.col("doc")[text], F.lit(""))
    step = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"))
    # Each array below is named more than once where it is used, so Catalyst computes it once.
    step = step.withColumn("words", F.array_remove(F.split(body, WHITE_SPACE), ""))
    step = step.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    step = step.withColumn("windows", F.when(
        F.size("hashes") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("hashes") - (WINDOW - 1)),
                    lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))))
    step = step.withColumn("ordered", F.when(
        F.size("windows") > F.size(F.array_distinct("windows")),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    step = step.withColumn("lines", F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    counts = step.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        _repeat_words(F.col("ordered")).alias("n_repeat_words"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count(body, F.lit("[!?]")).alias("n_emphasis"))
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)).cast("double")
    return counts.select("doc", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("line_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_emphasis", "word_chars").alias("emphasis_share")).alias("measured"))


def limits(measured: DataFrame, lang: str = "lang", source: str = "source", least_docs: int = 300,
           reach: float = 4.0, sketch_size: int = 1000) -> DataFrame:
    """For each language and source (null is a value of its own), the highest accepted shares.

    A limit is the upper quartile plus ``reach`` times the distance between the quartiles, which is
    taken as the measurement's least spread or more. Sketches of one group merge into those of its language and of the corpus, so
    the documents are read once; a group with fewer than ``least_docs`` uses the smallest of them
    with enough documents.
    """
    groups = measured.groupBy(F.col("doc")[lang].alias("lang"), F.col("doc")[source].alias("source")).agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(F.col("measured")[name], F.lit(sketch_size)).alias(name) for name in SHARES])
    groups = saved(groups, "quality-sketches")
    levels = groups.rollup("lang", "source").agg(
        F.sum("n").alias("n"), F.grouping_id().alias("level"),
        *[F.kll_merge_agg_double(name, F.lit(sketch_size)).alias(name) for name in SHARES])

    def limit(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.25, 0.75))
        return (high + reach * F.greatest(high - low, F.lit(SHARES[name]))).alias(name)

    levels = levels.select("lang", "source", "level", "n", F.struct(*map(limit, SHARES)).alias("limits"))
    wanted = groups.select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        F.explode(F.array(F.lit(0), F.lit(1), F.lit(3))).alias("at"))
    wanted = wanted.withColumn("key_lang", F.when(F.col("at") < 3, F.col("of_lang"))) \
                   .withColumn("key_source", F.when(F.col("at") < 1, F.col("of_source")))
    usable = (F.col("n") >= least_docs) | (F.col("level") == 3)
    found = wanted.join(levels.where(usable), (F.col("at") == F.col("level"))
                        & F.col("key_lang").eqNullSafe(F.col("lang"))
                        & F.col("key_source").eqNullSafe(F.col("source")))
    return found.groupBy("of_lang", "of_source").agg(F.min_by("limits", "level").alias("limits"))


def judge(measured: DataFrame, lang: str = "lang", source: str = "source", least_words: int = 20,
          most_repeats: float = 0.3, **options) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to the struct ``measured`` of documents from ``measure``.

    ``base_failed``: too few words, or too many of them in repeated passages. ``kept``: not so, and no
    share above the limit of the document's language and source. ``measured`` is read twice, so pass a
    saved table. Repeated rows are judged alike and all stay; an empty table gives an empty result.
    """
    bounds = saved(limits(measured, lang, source, **options), "quality-limits")
    m = F.col("measured")
    base = (m["n_words"] < least_words) | (100 * m["n_repeat_words"] > round(100 * most_repeats) * m["n_words"])
    within = reduce(Column.__and__, [m[name] <= F.col("limits")[name] for name in SHARES])
    joined = measured.join(bounds, F.col("doc")[lang].eqNullSafe(F.col("of_lang"))
                           & F.col("doc")[source].eqNullSafe(F.col("of_source")), "left")
    verdict = m.withField("base_failed", base).withField("kept", ~base & F.coalesce(within, F.lit(True)))
    return joined.select("doc", verdict.alias("measured"))


def accepted(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their own columns."""
    judged = judge(saved(measure(docs), "quality-measured", "zstd"))
    return judged.where("measured.kept").select("doc.*")
