"""Vector codes against brute force with Python's integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from horaria.llm import vector_codes


@pytest.mark.parametrize("peak", [100, 10 ** 6, 2 ** 55])
@pytest.mark.parametrize("width", [1, 3, 8, 16])
def test_nearest_entry_with_ties_and_large_values(peak, width):
    rng = np.random.default_rng(width)
    parts = rng.integers(-peak, peak, (150, width))
    entries = parts[rng.integers(0, 150, 16)] + rng.integers(-3, 4, (16, width))
    entries[5] = entries[2]
    chosen, errors = vector_codes.nearest(parts, entries)
    distances = [[sum((a - b) ** 2 for a, b in zip(x, y)) for y in entries.tolist()] for x in parts.tolist()]
    assert errors.tolist() == [min(row) for row in distances]
    assert chosen.tolist() == [row.index(min(row)) for row in distances]


def brute_force(vectors, parts, entries, rounds):
    width = max(map(len, vectors)) // parts
    whole = [[math.floor(4096 * x) for x in vector] for vector in vectors]
    codes, errors, text = [[] for _ in whole], [0] * len(whole), []
    for part in range(parts):
        rows = [vector[part * width:(part + 1) * width] for vector in whole]
        known = rows[:entries]
        near = lambda row: min((sum((a - b) ** 2 for a, b in zip(row, entry)), i) for i, entry in enumerate(known))
        for _ in range(rounds):
            own = [near(row)[1] for row in rows]
            groups = [[row for row, i in zip(rows, own) if i == entry] for entry in range(len(known))]
            known = [[sum(x) // len(group) for x in zip(*group)] if group else old for group, old in zip(groups, known)]
        for at, row in enumerate(rows):
            error, i = near(row)
            codes[at].append(i)
            errors[at] += error
        text += [str(x) for entry in known for x in entry]
    return [bytes(code).hex() for code in codes], errors, hashlib.sha256(",".join(text).encode()).hexdigest()


def test_codes_equal_brute_force(spark):
    rng = random.Random(3)
    vectors = [[rng.gauss(0, 1) for _ in range(24)] for _ in range(120)]
    vectors[4] = vectors[2]
    odd = [(500, None), (501, [1.0] * 23 + [None]), (502, [math.nan] * 24), (503, [math.inf] + [0.0] * 23)]
    rows = [(key, vector, key % 3, "x") for key, vector in [*enumerate(vectors), *odd]]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string")
    usable = vector_codes.usable(table)
    books = vector_codes.learn(usable)
    found = {row.vec_id: row for row in vector_codes.encode(usable, books).collect()}
    codes, errors, digest = brute_force(vectors, 8, 16, 6)
    assert books.digest() == digest and len(found) == len(vectors)
    for key, (code, error) in enumerate(zip(codes, errors)):
        assert (found[key].code, found[key].error, found[key].label) == (code, error, key % 3)


def test_few_short_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], None), (1, [1.0, 2.0], None), (2, [1.0] * 9, 0), (None, [], 1)],
                                  "vec_id long, embedding array<float>, label int")
    usable = vector_codes.usable(table)
    books = vector_codes.learn(usable)
    assert books.entries.shape == (8, 4, 2)
    assert [row.error for row in vector_codes.encode(usable, books).collect()] == [0] * 4
    empty = vector_codes.usable(table.limit(0))
    assert vector_codes.encode(empty, vector_codes.learn(empty)).collect() == []
