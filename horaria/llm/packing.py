"""Packing of tokenized documents into training sequences, by Karmarkar-Karp differencing.

Documents longer than a sequence are cut into full sequences and a rest. The rests are dealt to
windows by multiway differencing: each partial partition is a list of window sums, and the two
whose sums differ most are merged, largest sums onto smallest, until one near-equal partition is left. If
a window then exceeds the capacity, the same pieces are dealt to more windows. Where that would leave
too much padding, as with many rests of over half a sequence, what exceeds the capacity is cut off and
fills the room of other windows.
"""

from __future__ import annotations

import heapq
import os
import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.llm.words import Remembered, chunks

# Text packed together; its last window may be half empty, among about 300.
CHUNK_BYTES = 5_000_000
# Share of padding up to which rests stay whole.
PADDING = 0.02
# Words that are tokenized as one text.
JOINED_WORDS = 100
MARKS = punctuation.encode()


def balanced(sizes: list[int], windows: int) -> list[list[int]]:
    """Indices of ``sizes`` in ``windows`` groups with near-equal sums."""
    if windows == 1 or not sizes:
        return [list(range(len(sizes))), *([] for _ in range(windows - 1))]
    # Partial partitions are numbered; a number from len(sizes) on is a merged one.
    heap = [(-size, i, np.array([size] + [0] * (windows - 1))) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merged = []
    while len(heap) > 1:
        _, first, a = heapq.heappop(heap)
        _, second, b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(sizes) + len(merged), sums))
        merged.append((first, second, order))
    groups: list[list[int]] = [[] for _ in range(windows)]
    waiting = [(heap[0][1], np.arange(windows))]
    while waiting:
        at, places = waiting.pop()
        if at < len(sizes):
            groups[places[0]].append(at)
            continue
        first, second, order = merged[at - len(sizes)]
        before = np.empty_like(places)
        before[order] = places
        waiting += [(first, before), (second, before[::-1])]
    return groups


def packed(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length), each of at most ``capacity`` tokens."""
    full = [[(i, at, capacity)] for i, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    rests = [(i, n - n % capacity, n % capacity) for i, n in enumerate(lengths) if n % capacity]
    sizes = [n for _, _, n in rests]
    total = sum(sizes)
    windows = least = -(-total // capacity)
    fewest = None
    while windows and (windows == least or windows * capacity * (1 - PADDING) <= total):
        groups = balanced(sizes, windows)
        most = max(sum(sizes[i] for i in group) for group in groups)
        if most <= capacity:
            return full + [[rests[i] for i in group] for group in groups if group]
        fewest = fewest or groups
        # As many more as leave room for the imbalance just seen.
        room = capacity - (most - total // windows)
        windows = max(windows + 1, -(-total // room) if room > 0 else least * 2)
    return full + levelled([[rests[i] for i in group] for group in fewest or []], capacity)


def levelled(groups: list[list[tuple[int, int, int]]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """The pieces of ``groups`` with what exceeds the capacity of one moved to others, which must have room for it."""
    kept, over = [], []
    for group in groups:
        room, pieces = capacity, []
        for i, start, length in group:
            fits = min(length, room)
            if fits:
                pieces.append((i, start, fits))
            if fits < length:
                over.append((i, start + fits, length - fits))
            room -= fits
        kept.append((room, pieces))
    for room, pieces in kept:
        while room and over:
            i, start, length = over.pop()
            fits = min(length, room)
            pieces.append((i, start, fits))
            if fits < length:
                over.append((i, start + fits, length - fits))
            room -= fits
    return [pieces for _, pieces in kept if pieces]


def _ends_in_letter(word: bytes) -> bool:
    """Whether the last character is a letter or an ASCII digit, in lower case and composed form too."""
    if word[-1] < 128:
        return word[-1:].isalnum()
    return unicodedata.normalize("NFC", word[-4:].decode(errors="ignore")[-1]).lower().isalpha()


class Encoder:
    """Token ids of texts, as little-endian 32-bit values; equal words are tokenized once.

    The tokenizer must drop white space and never join text across it. If it also parts letters from the marks after
    them, or ignores case, words that differ only in that are tokenized once too.
    """

    def __init__(self, path: str, limit: int = 2_000_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer = Tokenizer.from_file(path)
        self._ids: dict[bytes, bytes] = {}
        self._limit = limit
        # Added tokens are sought in the text as it is, so words with one stay whole.
        added = [re.escape(token.content.encode()) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(b"|".join(added) or b"(?!)", re.IGNORECASE)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        letters, marks = ascii_lowercase + digits, [chr(x) for x in MARKS]
        of = dict(zip([*letters, *marks], self._encoded([*letters, *marks])))
        pairs = [(letter, mark) for letter in letters for mark in marks]
        self._parts_marks = self._encoded([a + b for a, b in pairs]) == [of[a] + of[b] for a, b in pairs]
        self._ignores_case = self._encoded([*ascii_uppercase]) == [of[x] for x in ascii_lowercase]

    def _encoded(self, words: list[str]) -> list[bytes]:
        return [np.array(found.ids, "<u4").tobytes()
                for found in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _joined(self, words: list[str]) -> list[bytes]:
        """The same for words of letters, many at once; the token that ends a word tells where the next begins.

        Every word has at least one such token, so if there are as many as words, each has its own.
        """
        groups = [words[i:i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        found = []
        for group, ids in zip(groups, self._encoded([" ".join(group) for group in groups])):
            ends = 4 * (np.flatnonzero(self._ends_word[np.frombuffer(ids, "<u4")]) + 1)
            if len(ends) == len(group) and ends[-1] == len(ids):
                ends = ends.tolist()
                found += [ids[start:end] for start, end in zip([0, *ends], ends)]
            else:
                found += self._encoded(group)
        return found

    def _parted(self, word: bytes) -> tuple[bytes, bytes]:
        """The word and the marks at its end, as far as the tokenizer treats them apart."""
        if self._added.search(word):
            return word, b""
        stem = word.rstrip(MARKS) if self._parts_marks else word
        if not stem or len(stem) < len(word) and not _ends_in_letter(stem):
            stem = word
        return stem.lower() if self._ignores_case else stem, word[len(stem):]

    def _learned(self, words: list[bytes]) -> list[bytes]:
        """Tokenizes words that are not known yet."""
        parted = list(map(self._parted, words))
        new = set(chain.from_iterable(parted)).difference(self._ids)
        of_letters, others = [], []
        for part in new:
            word = part.decode()
            (of_letters if word.isalpha() else others).append(word)
        for parts, ids in ((of_letters, self._joined(of_letters)), (others, self._encoded(others))):
            self._ids.update(zip(map(str.encode, parts), ids))
        ids = [self._ids[stem] + self._ids[marks] if marks else self._ids[stem] for stem, marks in parted]
        self._ids.update(zip(words, ids))
        return ids

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if len(self._ids) > self._limit:
            self._ids.clear()
        lists = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._ids.get, words))
        new = [i for i, known in enumerate(ids) if known is None]
        for i, learned in zip(new, self._learned([words[i] for i in new])):
            ids[i] = learned
        # All ids of the words in their order: where each word's begin, and how many it has.
        sizes = np.fromiter(map(len, ids), np.int64, count=len(ids)) // 4
        which = coded.indices.to_numpy()
        lengths = sizes[which]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        places = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], lengths) + np.arange(ends[-1])
        found = np.frombuffer(b"".join(ids), "<u4")[places].tobytes()
        bounds = (4 * ends[lists.offsets.to_numpy()]).tolist()
        return [found[start:end] for start, end in zip(bounds, bounds[1:])]


_encoders = Remembered(Encoder)


def pack(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text",
         capacity: int = 4096, end: int = 2) -> DataFrame:
    """One row per piece of a document: where it starts in the document and in its sequence.

    Columns: ``key``, ``start``, ``length``, ``ids_crc32`` (of the piece's ids), ``doc_tokens``, ``sequence_id``,
    ``offset``. A null text counts as empty and is one ``end`` token; repeated rows are packed each. Rows
    are packed where they lie, without a shuffle. ``tokenizer`` is a file that every executor can open; it
    defaults to ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    names = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoders[path]
        sequence = TaskContext.get().partitionId() << 32
        for rows, texts in chunks(batches, "text", CHUNK_BYTES):
            ids = [body + last for body in encode(texts)]
            out = []
            for pieces in packed([len(x) // 4 for x in ids], capacity):
                offset = 0
                for i, start, length in pieces:
                    crc = zlib.crc32(memoryview(ids[i])[4 * start:4 * (start + length)])
                    out.append((i, start, length, crc, len(ids[i]) // 4, sequence, offset))
                    offset += length
                sequence += 1
            which, *rest = zip(*out)
            keys = rows.column("key").take(pa.array(which)).combine_chunks()
            yield from pa.table([keys, *(pa.array(x, pa.int64()) for x in rest)], names=names).to_batches()

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, " + ", ".join(f"{name} long" for name in names[1:])
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")) \
               .mapInArrow(run, schema).withColumnRenamed("key", key)
