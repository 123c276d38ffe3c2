"""Walking parent links to the top of a hierarchy by pointer jumping.

Every node starts pointing at its parent (a top node at itself).  Each round
replaces a node's pointer by its pointer's pointer and adds up the steps,
so after r rounds a node has looked 2**r steps up: seven rounds cover the
100-step limit.  A node that does not end at a top node is on, or leads
into, a loop (or is deeper than the limit).  Each round is one small join;
lineage is cut with ``checkpoint()`` so the plan never grows with depth.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.session import work_root


def walk_to_root(edges: DataFrame, node: str, parent: str, max_steps: int = 100) -> DataFrame:
    """``(node, root, depth, cyclic)`` for every node of ``edges``.

    ``parent`` is NULL for a top node.  Walks longer than ``max_steps`` are
    reported as cyclic with NULL root and depth.
    """
    work_root(edges.sparkSession)
    state = edges.select(F.col(node).alias("_n"),
                         F.coalesce(F.col(parent), F.col(node)).alias("_p"),
                         F.when(F.col(parent).isNull(), 0).otherwise(1).alias("_d"),
                         F.col(parent).isNull().alias("_top"))
    tops = state.where("_top").select(F.col("_n").alias("_t"))
    rounds = max(1, math.ceil(math.log2(max_steps + 1)))
    cur = state.select("_n", "_p", "_d").checkpoint()
    for _ in range(rounds):
        nxt = cur.select(F.col("_n").alias("_pn"), F.col("_p").alias("_pp"), F.col("_d").alias("_pd"))
        cur = (cur.join(nxt, cur["_p"] == nxt["_pn"], "left")
               .select("_n", F.coalesce("_pp", "_p").alias("_p"),
                       (F.col("_d") + F.coalesce("_pd", F.lit(0))).alias("_d"))
               .checkpoint())
    j = cur.join(tops, cur["_p"] == tops["_t"], "left")
    ok = F.col("_t").isNotNull() & (F.col("_d") <= max_steps)
    return j.select(F.col("_n").alias(node), F.when(ok, F.col("_p")).alias("root"),
                    F.when(ok, F.col("_d")).cast("int").alias("depth"), (~ok).alias("cyclic"))
