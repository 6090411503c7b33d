"""Language-model scores from a probabilistic suffix tree.

The tree predicts a text word by word. Its symbols are the common words, and the endings of all others, so that it
knows which kind of word comes next even where the word is rare. Contexts are the last symbols, of variable length: one
is kept if its next symbols diverge enough from what the context one symbol shorter predicts, and a word is
predicted from the longest one that is kept. The probability of a rare word among those of its ending comes from how often the
corpus has it; all words never seen count as one.

Contexts and successors need a fixed least count, so the tree grows with the corpus. It is a table; its common entries
also go to every task, where most lookups end. A bitmap of fixed size tells which others can be in the table, and those are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horaria.llm.tables import saved
from horaria.llm.words import Remembered, chunks, mixed

DEPTH = 2
MARK_BITS = 27  # the bitmap of rarer entries has 2**27 bits, 16 MB
CHUNK_BYTES = 4_000_000
SCORED_BYTES = 1_500_000  # scoring holds several numbers for each word and each length of context
KINDS = 2 * DEPTH  # contexts and successors of each length have keys of their own
MARKS = bytes(x for x in range(33, 128) if not chr(x).isalnum())
LAST = np.iinfo(np.int64).max  # closes each sorted array of keys, so that every search ends at an entry


def _code_of(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) & ~0xFFFF | int.from_bytes(word.rstrip(MARKS)[-2:], "big")


_codes = Remembered(_code_of, 800_000)


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words of all texts, each with an end (code 0) after its last; and where each text begins.

    The last 16 bits of a word's code are its ending, the others a hash.
    """
    lists = [text.lower().split() for text in texts]
    starts = np.zeros(len(lists) + 1, np.int64)
    np.cumsum([len(words) + 1 for words in lists], out=starts[1:])
    codes = np.zeros(starts[-1], np.int64)
    is_word = np.ones(starts[-1], bool)
    is_word[starts[1:] - 1] = False
    found = map(_codes.__getitem__, chain.from_iterable(lists))
    codes[is_word] = np.fromiter(found, np.uint64, count=int(starts[-1]) - len(lists)).view(np.int64)
    return codes, starts


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is or would be in ``keys``, and whether it is there."""
    at = np.searchsorted(keys[:-1], wanted)
    return at, keys[at] == wanted


def counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs: ``code`` (0 is the end of a text) and ``n``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches, "text", CHUNK_BYTES):
            code, n = np.unique(_tokens(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], ["code", "n"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "code long, n long")
    return found.groupBy("code").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Level:
    """Common contexts of one length. The log10 of how much likelier than on its own a symbol is in its context is the sum of ``rest``
    of the context, ``gain`` of the symbol if it is a successor there, and the same of all shorter contexts."""

    contexts: np.ndarray
    rest: np.ndarray
    successors: np.ndarray
    gain: np.ndarray


@dataclass(frozen=True)
class Tree:
    """Symbols are 0 for the end of a text, then common ``words``, then endings (``of_ending``); ``share`` is that of each.

    ``table`` has all contexts and successors: ``key``, ``gain`` and ``n``. ``marks`` is the bitmap of those that ``levels`` lacks,
    which occur less than ``often``.
    """

    words: np.ndarray
    of_word: np.ndarray
    of_ending: np.ndarray
    share: np.ndarray
    levels: list[Level] = field(default_factory=list)
    marks: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    table: DataFrame | None = None
    often: float = 0.0

    def marked(self, keys: np.ndarray) -> np.ndarray:
        """Whether the table can have each key as a rarer entry."""
        if not len(self.marks):
            return np.zeros(len(keys), bool)
        slot, bit = _slots(keys)
        return self.marks[slot] & bit != 0

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        at, found = _find(self.words, codes)
        return np.where(found, self.of_word[at], self.of_ending[codes & 0xFFFF])

    def contexts(self, symbols: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` symbols before each as one number; a text begins as after ends."""
        found = np.zeros(len(symbols), np.int64)
        since = np.arange(len(symbols)) - np.repeat(starts[:-1], np.diff(starts))
        for back in range(width, 0, -1):
            found = found * len(self.share) + np.where(since >= back, np.roll(symbols, back), 0)
        return found

    def lookups(self, contexts: list[np.ndarray], symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For contexts and successors of each length: the keys, their gains, and which of them the table may have instead."""
        for number, (level, context) in enumerate(zip(self.levels, contexts)):
            for kind, known, gain, codes in ((0, level.contexts, level.rest, context),
                                             (1, level.successors, level.gain, context * len(self.share) + symbols)):
                at, found = _find(known, codes)
                keys = codes * KINDS + 2 * number + kind
                yield keys, np.where(found, gain[at], 0.0), ~found & self.marked(keys)

    def gains(self, contexts: list[np.ndarray], symbols: np.ndarray) -> np.ndarray:
        """The gain of each symbol by the common entries; ``contexts`` has those of length 1, 2 and so on."""
        return sum((gain for _, gain, _ in self.lookups(contexts, symbols)), np.zeros(len(symbols)))


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each key in the bitmap: number of its word, and its bit there."""
    places = mixed(keys.view(np.uint64)) >> np.uint64(64 - MARK_BITS)
    return (places >> np.uint64(6)).astype(np.int64), np.uint64(1) << (places & np.uint64(63))


def _alphabet(counted: DataFrame, least_share: float, enough: int) -> Tree:
    """A tree without contexts."""
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = min(least_share * total, enough)
    common = (F.col("n") >= least) | (F.col("code") == 0)
    words = counted.where(common).orderBy("code").select("code", "n").toArrow()
    ending = F.col("code").bitwiseAND(F.lit(0xFFFF)).alias("ending")
    others = counted.where(~common).groupBy(ending).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    codes, n = (words.column(name).to_numpy() for name in ("code", "n"))
    of_word = np.zeros(len(codes) + 1, np.int64)
    of_word[:-1][codes != 0] = np.arange(1, 1 + (codes != 0).sum())
    first = int(of_word.max()) + 1  # the symbol of all rare endings
    ending, times, kinds = (others.column(name).to_numpy() for name in ("ending", "n", "words"))
    often = times >= least
    of_ending = np.full(1 << 16, first)
    of_ending[ending[often]] = first + 1 + np.arange(often.sum())
    # As in the base, each word has half a count more.
    share = np.bincount(np.concatenate((of_word[:-1], of_ending[ending])), np.concatenate((n + 0.5, times + 0.5 * kinds)),
                        minlength=int(of_ending.max()) + 1)
    if KINDS * len(share) ** (DEPTH + 1) >= LAST:
        raise ValueError(f"{len(share)} symbols are too many for 64-bit keys; raise symbol_count")
    return Tree(np.append(codes, LAST), of_word, of_ending, np.maximum(share, 0.5) / (total + 0.5 * (distinct + 1)))


def _successors(docs: DataFrame, tree: Tree, text: str) -> DataFrame:
    """How often each symbol follows each context one longer than the tree has, if the tree has that context as successor."""
    width = len(tree.levels) + 1
    tree = replace(tree, table=None)  # tasks have the common entries only

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches, "text", CHUNK_BYTES):
            codes, starts = _tokens(texts)
            symbols = tree.symbols(codes)
            context = tree.contexts(symbols, starts, width)
            code = context * len(tree.share) + symbols
            if tree.levels:
                code = code[_find(tree.levels[-1].successors, context)[1] | tree.marked(context * KINDS + 2 * width - 3)]
            code, n = np.unique(code, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], ["code", "n"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "code long, n long")
    return found.groupBy("code").agg(F.sum("n").alias("n"))


def _marks(rare: DataFrame) -> np.ndarray:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot, bit = _slots(batch.column("key").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(bit.view(np.int64))], ["slot", "bit"])

    found = rare.select("key").mapInArrow(run, "slot long, bit long").groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    marks = np.zeros((1 << MARK_BITS - 6) if found.num_rows else 0, np.uint64)
    marks[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return marks


def learn(docs: DataFrame, counted: DataFrame, text: str = "text", symbol_share: float = 1e-4, symbol_count: int = 1000,
          least_count: int = 4, least_gain: float = 20.0, common: float = 3e-7) -> Tree:
    """The tree of ``docs``, whose words are ``counted``.

    A word or ending is a symbol if it occurs ``symbol_count`` times or has ``symbol_share`` of all words; a successor needs
    ``least_count`` to be told from the rest. A context is kept if it gains ``least_gain`` (log-likelihood) over the next shorter one.
    Entries with a share of ``common`` of all words go to every task.
    """
    tree = _alphabet(counted, symbol_share, symbol_count)
    size = len(tree.share)
    often = common * (counted.agg(F.sum("n")).first()[0] or 0)
    shares = docs.sparkSession.createDataFrame(pa.table({"symbol": np.arange(size), "share": tree.share}))
    for width in range(1, DEPTH + 1):
        kind = 2 * width - 2
        told = F.col("n") >= least_count
        kept = _successors(docs, tree, text).groupBy(F.expr(f"code div {size}").alias("context")).agg(
            F.sum("n").alias("all"), F.sum(F.when(told, F.col("n"))).alias("told"), F.count_if(told).alias("kinds"),
            F.collect_list(F.when(told, F.struct("code", "n"))).alias("next")).where("kinds > 0")
        # Witten-Bell smoothing: what the rare successors had, and as much as there are others, goes to the shorter context.
        rows = kept.select("context", "all", "told", "kinds", F.expr("(all - told + kinds) / (all + kinds)").alias("rest"),
                           F.inline("next")).withColumn("symbol", F.expr(f"code % {size}")).join(shares, "symbol")
        shorter = F.lit(0.0)
        for back in range(1, width):
            for more, code in ((0, f"context % {size ** back}L"), (1, f"code % {size ** (back + 1)}L")):
                name = f"gain_{back}_{more}"
                rows = rows.withColumn("key", F.expr(f"({code}) * {KINDS} + {2 * back - 2 + more}")).join(
                    tree.table.select("key", F.col("gain").alias(name)), "key", "left").drop("key")
                shorter = shorter + F.coalesce(name, F.lit(0.0))
        rows = rows.withColumn("shorter", shorter).withColumn(
            "gain", F.expr("log10(n / (all + kinds) / share + rest * pow(10, shorter))"))
        chosen = rows.groupBy("context", "all", "told", "rest").agg(
            F.sum(F.expr("n * (gain - shorter)")).alias("more"), F.collect_list(F.struct(
                F.expr(f"code * {KINDS} + {kind + 1}").alias("key"), F.expr("gain - shorter - log10(rest)").alias("gain"), "n")).alias("next")
        ).where(f"(more + (all - told) * log10(rest)) * {log(10)} >= {least_gain}")
        own = F.struct(F.expr(f"context * {KINDS} + {kind}").alias("key"), F.log10("rest").alias("gain"), F.col("all").alias("n"))
        entries = saved(chosen.select(F.inline(F.concat(F.array(own), "next"))), "tree-level")
        known = entries.where(F.col("n") >= often).orderBy("key").select("key", "gain").toArrow()
        keys, gain = (known.column(name).to_numpy() for name in ("key", "gain"))
        parts = []
        for number in (kind, kind + 1):
            own_kind = keys % KINDS == number
            parts += [np.append(keys[own_kind] // KINDS, LAST), np.append(gain[own_kind], 0.0)]
        table = entries if tree.table is None else tree.table.union(entries)
        tree = replace(tree, levels=[*tree.levels, Level(*parts)], table=table, often=often,
                       marks=_marks(table.where(F.col("n") < often)))
    return tree


def score(docs: DataFrame, tree: Tree, counted: DataFrame, key: str = "doc_id", text: str = "text",
          common: float = 3e-7) -> DataFrame:
    """Scores of every whole text; a null text counts as empty, and repeated rows are scored each.

    ``key``; ``n_tokens`` (words and the end); ``n_known`` of them in the counts; ``train_tokens``; ``base_score``, the log10
    probability from counts of single words with half a count added; ``score``, that of the tree. Words that make
    up a share of ``common`` or more, so at most 1 / ``common`` words, go to every task; the others are joined.
    """
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = counted.where(F.col("n") >= common * total).orderBy("code").select("code", "n").toArrow()
    codes = np.append(often.column("code").to_numpy(), LAST)
    times = np.append(np.log10(often.column("n").to_numpy() + 0.5), 0.0)
    names = ["key", "n_tokens", "n_known", "base", "gain", "entries", "rare"]
    table, tree = tree.table, replace(tree, table=None)  # tasks have the common entries only

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, "text", SCORED_BYTES):
            tokens, starts = _tokens(texts)
            symbols = tree.symbols(tokens)
            keys, gains, joined = map(np.stack, zip(*tree.lookups(
                [tree.contexts(symbols, starts, width) for width in range(1, DEPTH + 1)], symbols)))
            keys, gains, joined = keys.T, gains.sum(0), joined.T
            at, found = _find(codes, tokens)
            until = lambda counts: np.concatenate(([0], np.cumsum(counts)))
            known = until(found)[starts]
            # Entries to join: of the common words here, of the others with their word, as unknown words have none.
            times_joined = joined.sum(1)
            entries = pa.ListArray.from_arrays(pa.array(until(times_joined * found)[starts].astype(np.int32)),
                                               pa.array(keys[found][joined[found]]))
            more = pa.ListArray.from_arrays(pa.array(until(times_joined[~found]).astype(np.int32)),
                                            pa.array(keys[~found][joined[~found]]))
            rest = pa.StructArray.from_arrays([pa.array(tokens[~found]), pa.array(gains[~found].astype(np.float32)), more],
                                              ["code", "gain", "entries"])
            columns = [pa.array(np.diff(starts)), pa.array(np.diff(known)),
                       *(pa.array(np.add.reduceat(np.where(found, x, 0.0), starts[:-1])) for x in (times[at], gains)), entries,
                       pa.ListArray.from_arrays(pa.array((starts - known).astype(np.int32)), rest)]
            yield from pa.table([rows.column("key"), *columns], names=names).to_batches()

    kind = docs.schema[key].dataType.simpleString()
    marked = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, n_tokens long, n_known long, base double, gain double, "
             "entries array<long>, rare array<struct<code: long, gain: float, entries: array<long>>>")
    marked = saved(marked.withColumn("row", F.monotonically_increasing_id()), "scored")

    def part(entry: Column, base: Column = F.lit(0.0), gain: Column = F.lit(0.0), known: int = 0) -> Column:
        return F.struct(entry.alias("entry"), base.alias("more_base"), gain.cast("double").alias("more_gain"),
                        F.lit(known).cast("long").alias("more_known"))

    # Unknown words drop out here. A word's own part has an entry of its own, so that it spreads like the others.
    words = marked.select("row", F.inline("rare")).join(counted.where(F.col("n") < common * total).select("code", "n"), "code")
    own = part(-1 - F.col("row"), F.log10(F.col("n") + 0.5), F.col("gain"), 1)
    parts = words.select("row", F.inline(F.concat(F.array(own), F.transform("entries", lambda key: part(key))))).union(
        marked.select("row", F.inline(F.transform("entries", lambda key: part(key)))))
    rarer = table.where(F.col("n") < tree.often).select(F.col("key").alias("entry"), F.col("gain").alias("of_entry"))
    sums = parts.join(rarer, "entry", "left").groupBy("row").agg(
        F.sum("more_base").alias("more_base"), F.sum("more_known").alias("more_known"),
        F.sum(F.col("more_gain") + F.coalesce("of_entry", F.lit(0.0))).alias("more_gain"))
    sum_of = lambda name: F.col(name) + F.coalesce(f"more_{name.removeprefix('n_')}", F.lit(0))
    scored = marked.drop("rare", "entries").join(sums, "row", "left").withColumn("n_known", sum_of("n_known"))
    unknown = (F.col("n_tokens") - F.col("n_known")) * log(0.5, 10)
    base = sum_of("base") + unknown - F.col("n_tokens") * log(total + 0.5 * (distinct + 1), 10)
    return scored.select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + sum_of("gain")).alias("score"))
