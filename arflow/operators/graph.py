"""Parent-link (hierarchy) walks over an edge DataFrame ``(id, parent)``.

Fixed-depth walks are chains of left self-joins. Unbounded walks use pointer doubling: every
round joins the frontier with itself, so a chain of length d resolves in ceil(log2 d) rounds,
and lineage is cut with a checkpoint after each round. Only the count of newly resolved nodes
reaches the driver, as the convergence test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.session import cut_lineage


def spread_key(key: str, id_col: str) -> Column:
    """``key`` for a left join; rows where it is NULL get keys of their own that match nothing.

    NULL keys would all be shuffled to one task.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), id_col))


def ancestors(edges: DataFrame, depth: int, id_col: str = "custid", parent_col: str = "parent",
              prefix: str = "h") -> DataFrame:
    """Columns h1..h<depth>: the parent, its parent and so on, NULL after the first missing link.

    The edge list is materialised once, so the self-joins do not each recompute its lineage. Each level
    is one left join.
    """
    edges = cut_lineage(edges.select(id_col, parent_col))
    links = edges.select(F.col(id_col).alias("_node"), F.col(parent_col).alias("_up"))
    out = edges.select(id_col, F.col(parent_col).alias(f"{prefix}1"))
    for level in range(2, depth + 1):
        prev, cur = f"{prefix}{level - 1}", f"{prefix}{level}"
        step = links.withColumnRenamed("_up", cur)
        out = out.withColumn("_at", spread_key(prev, id_col)).join(step, F.col("_at") == F.col("_node"), "left")
        out = out.drop("_at", "_node")
    return out.select(id_col, *[f"{prefix}{i}" for i in range(1, depth + 1)])


def _initial_state(edges: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    nodes = edges.select(F.col(id_col).alias("node"), F.col(parent_col).alias("up"))
    known = nodes.select(F.col("node").alias("up"), F.lit(True).alias("_known"))
    roots = nodes.filter(F.col("up").isNull()).withColumn("_known", F.lit(None).cast("boolean"))
    nodes = nodes.filter(F.col("up").isNotNull()).join(known, "up", "left").unionByName(roots)
    end = F.col("up").isNull() | F.col("_known").isNull()
    return nodes.select(
        "node",
        F.when(end, F.col("node")).otherwise(F.col("up")).alias("ptr"),
        F.when(end, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        end.alias("done"),
    )


def _double(state: DataFrame) -> DataFrame:
    """One pointer-doubling round for unresolved nodes."""
    target = state.select(
        F.col("node").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("dist").alias("dist2"),
        F.col("done").alias("done2"),
    )
    open_rows = state.filter(~F.col("done")).join(target, "ptr", "left")
    advanced = open_rows.select(
        "node", F.col("ptr2").alias("ptr"), (F.col("dist") + F.col("dist2")).alias("dist"),
        F.col("done2").alias("done"),
    )
    return state.filter(F.col("done")).unionByName(advanced)


def resolve_roots(edges: DataFrame, id_col: str = "custid", parent_col: str = "parent") -> DataFrame:
    """Root, depth and loop flag of every node, with no depth limit.

    A chain ends at a node without a parent (a parent id with no row also ends it); a chain that
    revisits a node never ends, so its root and depth are NULL and ``in_loop`` is true.
    """
    edges = cut_lineage(edges.select(id_col, parent_col))
    state = cut_lineage(_initial_state(edges, id_col, parent_col))
    resolved = state.filter("done").count()
    while True:
        state = cut_lineage(_double(state))
        now_resolved = state.filter("done").count()
        if now_resolved == resolved:
            break
        resolved = now_resolved
    return state.select(
        F.col("node").alias(id_col),
        F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        (~F.col("done")).alias("in_loop"),
    )


def loop_members(edges: DataFrame, id_col: str = "custid", parent_col: str = "parent") -> DataFrame:
    """Nodes that lie on a parent loop of any length, with the loop's size and smallest id.

    Nodes that only lead into a loop are not members. After R doubling rounds with 2^R at least
    the number of unresolved nodes, every unresolved node points at a loop member, and every
    member is pointed at; the loop's smallest id then labels it.
    """
    roots = resolve_roots(edges, id_col, parent_col)
    looping = roots.filter("in_loop").select(F.col(id_col).alias("node"))
    links = edges.select(F.col(id_col).alias("node"), F.col(parent_col).alias("ptr"))
    state = cut_lineage(looping.join(links, "node").withColumn("low", F.least("node", "ptr")))
    size = state.count()
    span = 1
    while span < max(size, 1):
        nxt = state.select(F.col("node").alias("ptr"), F.col("ptr").alias("ptr2"),
                           F.col("low").alias("low2"))
        state = cut_lineage(
            state.join(nxt, "ptr").select(
                "node", F.col("ptr2").alias("ptr"), F.least("low", "low2").alias("low")
            )
        )
        span *= 2
    members = state.select(F.col("ptr").alias("member")).distinct()
    labelled = state.join(members, state["node"] == members["member"]).select("node", "low")
    sizes = labelled.groupBy("low").agg(F.count("*").cast("int").alias("loop_size"))
    return labelled.join(sizes, "low").select(
        F.col("node").alias(id_col), "loop_size", F.col("low").alias("loop_min")
    )
