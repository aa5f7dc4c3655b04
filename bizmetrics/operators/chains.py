"""Following ownership chains in a graph where every node has at most one owner.

Pointer doubling: each pass joins every node's current pointer with the
pointer of the node it points to, so after pass i a node has moved 2^i
steps, or stopped at a node without an owner.  A chain of length L is
resolved after about log2(L) passes, each one distributed join.  Nodes
whose pointer never reaches an owner-less node lead into a cycle; they
are found when a pass resolves nothing new.  Each pass is checkpointed so
lineage stays short and a lost executor recomputes one pass only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session


def follow_to_root(owner: DataFrame, node: str = "node", parent: str = "owner") -> DataFrame:
    """For each node with an owner: the last node of its chain and the steps taken.

    ``owner`` holds one row per node with its (non-NULL) owner.  Returns
    ``node, root, steps, in_cycle``; root and steps are NULL for nodes
    whose chain returns to a node already visited.
    """
    spark = owner.sparkSession
    session.ensure_checkpoint_dir(spark)
    edges = owner.select(F.col(node).alias("n"), F.col(parent).alias("o")).where(
        F.col("o").isNotNull()
    )
    # state: node -> current pointer 'p' after 'd' steps; 'done' when p has no owner
    state = edges.select("n", F.col("o").alias("p"), F.lit(1).cast("long").alias("d"))
    state = _mark(state, edges).checkpoint()
    open_count = state.where(~F.col("done")).count()
    while open_count:
        jump = state.select(F.col("n").alias("_jn"), F.col("p").alias("_jp"), F.col("d").alias("_jd"))
        stepped = state.join(jump, (state["p"] == jump["_jn"]) & ~state["done"], "left").select(
            "n",
            F.coalesce("_jp", "p").alias("p"),
            (F.col("d") + F.coalesce("_jd", F.lit(0))).alias("d"),
        )
        state = _mark(stepped, edges).checkpoint()
        still_open = state.where(~F.col("done")).count()
        if still_open == open_count:
            break  # only nodes leading into cycles are left
        open_count = still_open
    return state.select(
        F.col("n").alias("node"),
        F.when(F.col("done"), F.col("p")).alias("root"),
        F.when(F.col("done"), F.col("d")).alias("steps"),
        (~F.col("done")).alias("in_cycle"),
    )


def _mark(state: DataFrame, edges: DataFrame) -> DataFrame:
    has_owner = edges.select(F.col("n").alias("_hn"), F.lit(True).alias("_h"))
    out = state.join(has_owner, state["p"] == has_owner["_hn"], "left")
    return out.select("n", "p", "d", F.col("_h").isNull().alias("done"))
