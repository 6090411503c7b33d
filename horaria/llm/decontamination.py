"""Documents that hold benchmark items, found by SimHash of item-sized windows.

All steps are Spark SQL expressions:

1. Texts become hashes of five-word shingles (words of letters and digits, in lower case).
2. A window as long as an item is cut from a document wherever one of the item's rarest shingles
   occurs. Enough of these are watched that any window as similar as asked has one of them.
3. Each distinct window gets a 64-bit SimHash. Fingerprints of items and windows are compared in
   four blocks of 16 bits: an item is indexed under all values within ``BLOCK_FLIPS`` bits of each of
   its blocks, so by the pigeonhole principle every fingerprint within ``RADIUS`` bits is found.
4. The pairs found are verified by the exact similarity of their weighted shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from horaria.llm.tables import saved

SHINGLE = 5
BLOCKS = 4
BLOCK_BITS = 16
BLOCK_FLIPS = 4
RADIUS = BLOCKS * (BLOCK_FLIPS + 1) - 1
# Marks of watched shingles: 2**14 numbers of 64 bits, whatever the size of the benchmark.
MARKS = 1 << 14


def _shingles(rows: DataFrame, text: Column) -> DataFrame:
    """Adds ``shingles``: hashes of all runs of five words, empty for shorter texts."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    rows = rows.withColumn("words", F.transform(words, lambda w: F.xxhash64(w)))
    return rows.withColumn("shingles", F.when(
        F.size("words") >= SHINGLE,
        F.transform(F.sequence(F.lit(1), F.size("words") - (SHINGLE - 1)),
                    lambda i: F.xxhash64(F.slice("words", i, SHINGLE)))
    ).otherwise(F.array().cast("array<bigint>"))).drop("words")


def _simhash(shingles: Column) -> Column:
    """64 bits, each 1 if it is set in over half of the shingle hashes."""
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda acc, bit: F.when(
        2 * F.size(F.filter(shingles, lambda h: F.getbit(h, bit) == 1)) > F.size(shingles),
        acc.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(acc))


def _weighted(ordered: Column) -> Column:
    """Ordered hashes with each repetition as an element of its own, so that sets weigh like multisets."""
    return F.transform(ordered, lambda h, i: F.xxhash64(h, i - F.array_position(ordered, h)))


def _block(fingerprint: Column, number: Column) -> Column:
    return F.call_function("shiftrightunsigned", fingerprint, (number * BLOCK_BITS).cast("int")) \
            .bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def _contents(rows: DataFrame) -> DataFrame:
    """Adds ``fingerprint`` and ``weighted`` to rows with ``shingles``."""
    rows = rows.withColumn("ordered", F.sort_array("shingles"))
    return rows.withColumn("fingerprint", _simhash(F.col("ordered"))) \
               .withColumn("weighted", _weighted(F.col("ordered"))).drop("ordered", "shingles")


def _watched(items: DataFrame, similarity: float) -> DataFrame:
    """For each item, its rarest shingles: ``shingle``, ``at`` (first position), ``size`` of the item.

    A window that has none of them shares too few shingles with the item to be similar.
    """
    places = items.select("item", F.size("shingles").alias("size"), F.posexplode("shingles").alias("at", "shingle"))
    ranked = places.groupBy("item", "size", "shingle").agg(F.min("at").alias("at"), F.count("*").alias("n"))
    spread = ranked.groupBy("shingle").agg(F.count("*").alias("items"))
    before = Window.partitionBy("item").orderBy("items", "shingle").rowsBetween(Window.unboundedPreceding, -1)
    enough = F.col("size") - F.ceil(similarity * F.col("size")) + 1
    return ranked.join(spread, "shingle").withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))) \
                 .where(F.col("before") < enough).select("shingle", "at", "size")


def _windows(docs: DataFrame, watched: DataFrame, longest: int) -> DataFrame:
    """``row``, ``start``, ``size`` and ``shingles`` of the item-sized windows around watched shingles.

    A small table of marks, the same size for any benchmark, tells which positions of a
    document can matter; only those leave it, each with as many shingles around it as a window needs.
    """
    slot = lambda h: h.bitwiseAND(F.lit(MARKS - 1))
    bit = lambda h: F.call_function("shiftrightunsigned", h, F.lit(14)).bitwiseAND(F.lit(63)).cast("int")
    marks = watched.groupBy(slot(F.col("shingle")).alias("id")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("shingle")))).alias("bits"))
    table = docs.sparkSession.range(MARKS).join(marks, "id", "left").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))),
        lambda x: x["bits"]).alias("marks"))
    s, bits = F.col("shingles"), F.col("marks")
    # No filter here: Catalyst would push it below the steps that make the shingles, and repeat them.
    near = docs.withColumn("marks", saved(table, "marks").scalar()).withColumn("at", F.when(
        (F.size(s) > 0) & (F.size(bits) > 0),
        F.filter(F.sequence(F.lit(0), F.size(s) - 1),
                 lambda i: F.getbit(F.get(bits, slot(F.get(s, i)).cast("int")), bit(F.get(s, i))) == 1)))
    begin = lambda i: F.greatest(i - (longest - 1), F.lit(0))
    near = near.select("row", F.size(s).alias("length"), F.inline_outer(F.transform("at", lambda i: F.struct(
        i.alias("at"), F.get(s, i).alias("shingle"), begin(i).alias("begin"),
        F.slice(s, begin(i) + 1, F.lit(2 * longest)).alias("around")))))
    hits = near.join(watched.withColumnRenamed("at", "within"), "shingle")
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("within"), F.col("length") - F.col("size")))
    return hits.withColumn("start", start).select(
        "row", "start", "size", F.slice("around", F.col("start") - F.col("begin") + 1, F.col("size")).alias("shingles"))


def find_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Documents that hold a passage like a benchmark item.

    One row per document text and item, for its most similar window: ``key``, ``text_hash`` (XXH64 of the
    text, which tells rows with equal or null keys apart), ``item``, ``start`` (word), ``n_words``,
    ``distance`` (bits) and ``similarity`` (of shingle multisets: shared over all). Items and documents of
    fewer than five words, or null, match nothing. Repeated rows of a document give one row.
    """
    # Texts are told apart by their shingles, as different ones can share an id or have none.
    named = saved(_shingles(benchmark.select(F.col(item).alias("id"), F.col(item_text).alias("text")), F.col("text"))
                  .drop("text").withColumn("item", F.xxhash64("shingles")).distinct(), "benchmark-items").where(F.size("shingles") > 0)
    items = named.select("item", "shingles").dropDuplicates(["item"])
    longest = items.agg(F.max(F.size("shingles"))).first()[0] or 1
    watched = saved(_watched(items, similarity), "watched-shingles")
    rows = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash")).alias("row"),
                       F.col(text).alias("text"))
    windows = _windows(_shingles(rows, F.col("text")).drop("text"), watched, longest) \
        .withColumn("content", F.xxhash64("shingles"))
    windows = saved(windows.dropDuplicates(["row", "start", "size", "content"]), "windows")

    flips = F.filter(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)), lambda x: F.bit_count(x) <= BLOCK_FLIPS)
    numbers = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    known = saved(_contents(items.withColumn("size", F.size("shingles"))), "item-fingerprints")
    index = known.select("item", "size", "fingerprint", numbers).select(
        "item", "size", "block", _block(F.col("fingerprint"), F.col("block")).alias("own"), F.explode(flips).alias("flip")
    ).select("item", "size", "block", F.col("own").bitwiseXOR(F.col("flip")).alias("value"))
    # Written out, so that the join below goes by its true size and not by that of the items.
    index = saved(index, "item-index")
    distinct = saved(_contents(windows.groupBy("size", "content").agg(F.first("shingles").alias("shingles"))),
                     "window-fingerprints")
    probes = distinct.select("size", "content", "fingerprint", numbers).select(
        "size", "content", "block", _block(F.col("fingerprint"), F.col("block")).alias("value"))
    pairs = probes.join(index, ["size", "block", "value"]).select("size", "content", "item").distinct()

    a, b = distinct.alias("a"), known.alias("b")
    checked = pairs.join(a, ["size", "content"]).join(b, "item").select(
        "item", F.col("a.size").alias("size"), "content",
        F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))).alias("distance"),
        F.size(F.array_intersect("a.weighted", "b.weighted")).alias("shared"),
        (F.size("a.weighted") + F.size("b.weighted")).alias("both"))
    checked = checked.withColumn("similarity", F.col("shared") / (F.col("both") - F.col("shared")))
    checked = saved(checked.where((F.col("distance") <= RADIUS) & (F.col("similarity") >= similarity))
                    .drop("shared", "both"), "verified-windows")
    found = windows.select("row", "start", "size", "content").join(checked, ["size", "content"])
    found = found.join(named.select("item", "id"), "item")
    best = found.groupBy("row", "id").agg(F.max_by(
        F.struct("start", (F.col("size") + (SHINGLE - 1)).alias("n_words"), "distance", "similarity"),
        F.struct("similarity", -F.col("start"))).alias("best"))
    return best.select(F.col("row.key").alias(key), "row.text_hash", F.col("id").alias(item), "best.*")


def without_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = find_items(docs, benchmark, key, text, **options)
    held = saved(found.select(F.col(key).alias("of"), "text_hash").distinct(), "contaminated")
    return docs.join(held, docs[key].eqNullSafe(held["of"]) & (F.xxhash64(docs[text]) == held["text_hash"]), "left_anti")
