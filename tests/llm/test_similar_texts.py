"""Groups of similar texts against brute force on made-up texts."""

import random

from horaria.llm import similar_texts

SCHEMA = "doc_id long, text string, node int, band string, n int"


def brute_force(rows, shingle, percent):
    """The smallest id reachable from each id, by comparing every pair of sets."""
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        some = {tuple(words[i:i + shingle]) for i in range(len(words) - shingle + 1)} or ({tuple(words)} if words else set())
        sets[key] = some
    low = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a, one in sets.items():
            for b, other in sets.items():
                if one and 100 * len(one & other) >= percent * len(one | other) and low[a] < low[b]:
                    low[b], changed = low[a], True
    return {key: (len(some), low[key]) for key, some in sets.items()}


def texts():
    """A family whose members differ in a few words each, a chain of small steps, other texts, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base = [word() for _ in range(60)]
    rows = []
    for _ in range(60):
        copy = list(base)
        for at in rng.sample(range(60), rng.randint(0, 4)):
            copy[at] = word()
        rows.append(" ".join(copy))
    chain = [word() for _ in range(50)]
    for at in range(0, 50, 2):
        chain[at] = word()
        rows.append(" ".join(chain))
    rows += [" ".join(word() for _ in range(30)) for _ in range(30)]
    rows += [rows[0].upper(), rows[-1], None, "", " \n", "one", "ONE", "one two", "x " * 3000, word() + " é " * 5]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_groups_equal_brute_force(spark):
    rows = texts()
    docs = spark.createDataFrame([(key, text, 1, "x", 2) for key, text in rows], SCHEMA)
    for shingle in (2, 5):
        found = {row.doc_id: (row.n_shingles, row.component) for row in
                 similar_texts.similar_groups(docs, shingle=shingle).collect()}
        assert found == brute_force(rows, shingle, 80)


def test_repeated_rows_and_rows_without_a_key(spark):
    text = "a text that occurs several times in the table"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, "alone here"), (7, text), (None, None)],
                                 "doc_id long, text string")
    found = sorted(similar_texts.similar_groups(docs, shingle=2).select("doc_id", "component").collect(), key=str)
    assert [tuple(row) for row in found] == [(3, 3), (3, 3), (7, 3), (None, 3), (None, None), (None, None)]
    assert similar_texts.similar_groups(docs.limit(0)).collect() == []
