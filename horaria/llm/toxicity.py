"""Toxic texts by compression distance.

Two zstandard dictionaries are made: one from ordinary text, one that also holds the segments which toxic
texts use far more often. A window of text that compresses better with the second is a hit.
A logistic curve over a document's hits, fitted on labelled documents that the dictionaries have not seen,
gives its score. Windows are single words, so that equal ones are compressed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as z
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from horaria.llm.tables import saved
from horaria.llm.words import Remembered, as_bytes

MARKS = bytes(x for x in range(33, 128) if not chr(x).isalnum())
# Bytes that no word has. They stand before each entry of a dictionary and before each window, so that a short word
# is matched together with them; a match of its own would cost more than it saves.
LEAD = bytes(range(1, 9)) + bytes(range(14, 30))


def _windows(text: bytes) -> list[bytes]:
    return text.lower().split()


@dataclass(frozen=True)
class Model:
    """Dictionaries of equal length, the least distance of a hit, and the weights of the curve."""

    toxic: bytes
    ordinary: bytes
    least: int = 1
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)


class _Distance:
    """Bytes that a word saves with the toxic dictionary."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        settings = z.ZstdCompressionParameters(
            window_log=16, hash_log=12, chain_log=16, search_log=8, min_match=4, target_length=64,
            strategy=z.STRATEGY_BTLAZY2, write_content_size=0, write_checksum=0, write_dict_id=0,
            format=z.FORMAT_ZSTD1_MAGICLESS)
        self._by = []
        for content in dictionaries:
            own = z.ZstdCompressionDict(content, dict_type=z.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(compression_params=settings)
            self._by.append(z.ZstdCompressor(dict_data=own, compression_params=settings))
        self._plain = Remembered(self._measure, 1_500_000)
        self.of = Remembered(lambda word: self._plain[word.translate(None, MARKS)], 300_000)

    def _measure(self, word: bytes) -> int:
        toxic, ordinary = (len(c.compress(LEAD + b" " + word + b" ")) for c in self._by)
        return ordinary - toxic


_distances = Remembered(_Distance)


def _features(model: Model, text: bytes, least: int | None = None) -> tuple[float, float, float]:
    of = _distances[model.toxic, model.ordinary].of
    words = _windows(text)
    hits = sum(of[word] >= (least or model.least) for word in words)
    return 1.0, float(np.log1p(hits)), float(np.log1p(len(words)))


def _used(texts: list[bytes]) -> Counter:
    """How often each word is used, counting equal surroundings once, so that copies weigh nothing."""
    places = set()
    for text in texts:
        words = [b"", *(word.translate(None, MARKS) for word in _windows(text)), b""]
        places.update(zip(words, words[1:], words[2:]))
    return Counter(place[1] for place in places)


def _segments(word: bytes) -> set[bytes]:
    word = b" " + word + b" "
    return {word[i:i + n] for n in range(4, 13) for i in range(len(word) - n + 1)}


def _telling(toxic: list[bytes], ordinary: list[bytes], least: int = 12, ratio: float = 20.0) -> list[bytes]:
    """Segments of words ``ratio`` times as frequent in toxic texts, those that save most first."""
    mine, other = _used(toxic), _used(ordinary)
    counts: Counter = Counter()
    for word, n in mine.items():
        for part in _segments(word):
            counts[part] += n
    counts = Counter({part: n for part, n in counts.items() if n >= least})
    elsewhere: Counter = Counter()
    for word, n in other.items():
        for part in _segments(word):
            if part in counts:
                elsewhere[part] += n
    scale = ratio * max(1, mine.total()) / max(1, other.total())
    left = {word: (n, [part for part in _segments(word) if part in counts and counts[part] >= scale * (elsewhere[part] + 0.5)])
            for word, n in mine.items()}
    found = []
    while True:
        left = {word: x for word, x in left.items() if x[1]}
        saves: Counter = Counter()
        for n, parts in left.values():
            for part in parts:
                saves[part] += n * (len(part) - 3)
        part = max(saves, key=lambda x: (saves[x], x), default=None)
        if part is None or saves[part] < least * (len(part) - 3):
            return found
        found.append(part)
        left = {word: x for word, x in left.items() if part not in b" " + word + b" "}


def train(toxic: list[bytes], ordinary: list[bytes], size: int = 12_000) -> Model:
    """A model from labelled texts; every second one of each kind only calibrates it."""
    telling = _telling(toxic[::2], ordinary[::2])
    usual = [b" " + word + b" " for word, _ in _used(ordinary[::2]).most_common(400) if word]
    samples = [b" ".join(words[i:i + 8]) + b" " for text in ordinary[::2]
               for words in [_windows(text)] for i in range(0, len(words), 8)]
    try:
        common = z.train_dictionary(size, samples[:200_000], level=3).as_bytes()
    except z.ZstdError:  # too few samples to choose from
        common = b"".join(samples)[-size:]
    common += b"".join(LEAD + word for word in usual)
    # Both begin with as many bytes of their own, so that common text lies equally far away in both.
    own = b"".join(LEAD + part for part in telling)
    model = Model(own + common, bytes((127,)) * len(own) + common)
    labels = np.array([1.0] * len(toxic[1::2]) + [0.0] * len(ordinary[1::2]))
    if not 0 < labels.sum() < len(labels):
        return Model(model.toxic, model.ordinary, 1, (-2.0, 0.0, 0.0))
    weigh = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    best = None
    for least in range(1, 7):
        x = np.array([_features(model, text, least) for text in [*toxic[1::2], *ordinary[1::2]]])
        weights = np.zeros(3)
        for _ in range(25):  # Newton's steps, with a little shrinkage
            p = 1 / (1 + np.exp(-x @ weights))
            slope = x.T @ (weigh * (labels - p)) - 0.1 * weights
            weights = weights + np.linalg.solve((x * (weigh * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
        p = np.clip(1 / (1 + np.exp(-x @ weights)), 1e-9, 1 - 1e-9)
        loss = -(weigh * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).mean()
        if best is None or loss < best[0]:
            best = loss, least, tuple(weights.tolist())
    return Model(model.toxic, model.ordinary, *best[1:])


def labelled_texts(docs: DataFrame, labels: DataFrame, learn: Column, most: int) -> tuple[list[bytes], list[bytes]]:
    """Up to ``most`` different toxic and ``2 * most`` ordinary texts of documents that satisfy ``learn``.

    Chosen by the smallest hashes of the texts, so the choice is the same each time and copies count once.
    """
    marked = docs.where(learn).select("doc_id", F.xxhash64("text").alias("hash"))
    marked = saved(marked.join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
                   .groupBy("hash").agg(F.max("toxic").alias("toxic")), "labelled-hashes")
    parts = [marked.where(F.col("toxic") == kind).orderBy("hash").limit(n) for kind, n in ((1, most), (0, 2 * most))]
    chosen = saved(parts[0].union(parts[1]), "chosen-texts")
    texts = docs.where(learn).select("text", F.xxhash64("text").alias("hash")).join(chosen, "hash") \
                .groupBy("hash", "toxic").agg(F.first("text").alias("text")).orderBy("hash").toArrow()
    found: tuple[list[bytes], list[bytes]] = ([], [])
    for kind, text in zip(texts.column("toxic").to_pylist(), as_bytes(texts.column("text").combine_chunks())):
        found[0 if kind else 1].append(text)
    return found


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every whole text; a null text counts as empty."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([_features(model, body) for body in as_bytes(batch.column(1))]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-x @ np.array(model.weights))))],
                                             ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")) \
               .mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)
