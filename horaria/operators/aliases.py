"""Client alias chains resolved to their final canonical name.

Pointer jumping: every alias keeps a pointer to the name it reaches after
``hops`` replacements, and each round follows the pointer's own pointer, so
the hops double per round and a chain of length L resolves in about log2(L)
joins.  A pointer that is still an alias after more hops than there are
aliases is on a cycle.  The cycle's smallest name is found by carrying the
minimum name seen along the way; the names visited are the steps to reach the
cycle plus the cycle's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horaria.session import checkpoint_root


def _jump(state: DataFrame, max_rounds: int, limit: int) -> DataFrame:
    """Double pointers until each is terminal or has walked past ``limit`` hops."""
    cur = state
    for i in range(max_rounds):
        nxt = cur.select(F.col("client").alias("_c"), F.col("ptr").alias("_p"),
                         F.col("hops").alias("_h"), F.col("low").alias("_l"), F.col("open").alias("_o"))
        j = cur.join(nxt, cur["ptr"] == nxt["_c"], "left")
        go = F.col("open") & F.col("_c").isNotNull() & (F.col("hops") <= limit)
        cur = j.select(
            "client",
            F.when(go, F.col("_p")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(go, F.col("hops") + F.col("_h")).otherwise(F.col("hops")).alias("hops"),
            F.when(go, F.least("low", "_l")).otherwise(F.col("low")).alias("low"),
            F.when(go, F.col("_o")).otherwise(F.col("open")).alias("open"),
        )
        # Each round joins the pointers with themselves, so an uncut lineage
        # would double per round; a checkpoint keeps every round one join.
        cur = cur.checkpoint()
        if cur.where(F.col("open") & (F.col("hops") <= limit)).limit(1).count() == 0:
            break
    return cur


def alias_closure(aliases: DataFrame) -> DataFrame:
    """``client, canonical_final, hops`` for every alias client."""
    checkpoint_root(aliases.sparkSession)
    edges = aliases.select("client", "canonical").dropDuplicates(["client"])
    n = edges.count()
    rounds = max(1, n.bit_length() + 1)
    is_alias = edges.select(F.col("client").alias("_a"))
    start = (edges.join(is_alias, edges["canonical"] == is_alias["_a"], "left")
             .select("client", F.col("canonical").alias("ptr"), F.lit(1).alias("hops"),
                     F.least("client", "canonical").alias("low"), F.col("_a").isNotNull().alias("open")))
    walked = _jump(start, rounds + 1, n).cache()
    done = walked.where(~F.col("open")).select("client", F.col("ptr").alias("canonical_final"), "hops")
    cyc = walked.where(F.col("open"))
    # Pointers of cyclic walks are on the cycle; a cycle member's ``low`` after
    # more than n hops covers the whole cycle.
    members = cyc.select(F.col("ptr").alias("member")).distinct()
    member_low = cyc.select(F.col("client").alias("member"), "low").join(members, "member", "left_semi")
    cycle_of = member_low.select("member", F.col("low").alias("cycle"))
    cycle_len = cycle_of.groupBy("cycle").agg(F.count(F.lit(1)).alias("length"))
    # Steps from each cyclic alias to its first cycle member: walk again with
    # cycle members as terminals.
    tail_edges = edges.join(members, edges["client"] == members["member"], "left_anti")
    tails = tail_edges.join(cyc.select("client"), "client", "left_semi")
    tail_names = tails.select(F.col("client").alias("_t"))
    tail_start = (tails.join(tail_names, tails["canonical"] == tail_names["_t"], "left")
                  .select("client", F.col("canonical").alias("ptr"), F.lit(1).alias("hops"),
                          F.col("client").alias("low"), F.col("_t").isNotNull().alias("open")))
    tail_walk = _jump(tail_start, rounds + 1, n).select(
        "client", F.col("ptr").alias("entry"), F.col("hops").alias("tail"))
    on_cycle = members.select(F.col("member").alias("client"), F.col("member").alias("entry"), F.lit(0).alias("tail"))
    entry = tail_walk.unionByName(on_cycle)
    cyclic = (entry.join(cycle_of, entry["entry"] == cycle_of["member"], "inner").join(cycle_len, "cycle")
              .select("client", F.col("cycle").alias("canonical_final"),
                      (F.col("tail") + F.col("length")).cast("int").alias("hops")))
    return done.select("client", "canonical_final", F.col("hops").cast("int")).unionByName(cyclic)
