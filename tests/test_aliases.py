"""Alias closure against a direct walk, chains and cycles included."""

from horaria.operators.aliases import alias_closure


def walk(edges):
    out = {}
    for start in edges:
        seen, cur = [start], edges[start]
        while cur in edges and cur not in seen:
            seen.append(cur)
            cur = edges[cur]
        if cur in seen:
            cycle = seen[seen.index(cur):]
            out[start] = (min(cycle), len(seen))
        else:
            out[start] = (cur, len(seen))
    return out


def test_chains_and_cycles(spark):
    # Made-up spelling variants: chains, a self loop, a two-cycle with tails and a long cycle.
    edges = {"a": "b", "b": "c", "c": "D", "x": "x", "p": "q", "q": "p", "t": "p", "u": "t",
             "m1": "m2", "m2": "m3", "m3": "m4", "m4": "m1", "k": "m3"}
    for i in range(40):
        edges[f"z{i:02d}"] = f"z{i + 1:02d}"
    df = spark.createDataFrame(list(edges.items()), "client string, canonical string")
    got = {r["client"]: (r["canonical_final"], r["hops"]) for r in alias_closure(df).collect()}
    assert got == walk(edges)
