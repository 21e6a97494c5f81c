"""Reporting chains of employees, resolved with pointer doubling.

Following ``reports_to`` one step per round would take as many rounds as the
longest chain.  Pointer doubling lets every employee jump to the node its
current target jumps to, so after ``k`` rounds each pointer spans ``2**k``
steps and any chain resolves in about ``log2(n)`` rounds.  Each round is a
join of the employee table with itself.  The state is written between rounds,
which keeps the plan short and tells the planner the real size of the next
join.  A round that resolves nobody is the last one: chains of every smaller
depth would exist below a deeper one.  Who is left then reports into a loop.

The team roll-up uses the same doubling on subtree sums: in round ``k`` a
node adds the partial sums of the nodes ``2**k`` steps below it, so every
node ends with the sum over its whole subtree.  Employees caught in a
reporting loop form components (one loop plus the chains leading into it);
everyone in a component reaches every loop member, so a loop member's team
is its whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import saved


def _checkpoint(df: DataFrame) -> DataFrame:
    return saved(df, "hierarchy")


def _edges(employees: DataFrame) -> DataFrame:
    """id, mgr (reports_to) and whether the manager exists."""
    e = employees.select(F.col("employee_id").alias("id"), F.col("reports_to").alias("mgr"))
    known = employees.select(F.col("employee_id").alias("known_id")).distinct()
    return e.join(known, F.col("mgr") == F.col("known_id"), "left").select(
        "id", "mgr", F.col("known_id").isNotNull().alias("mgr_exists")
    )


def resolve_chains(employees: DataFrame) -> DataFrame:
    """employee_id, top_id, depth, status ('ok', 'missing_manager' or 'cycle')."""
    edges = _edges(employees)
    state = _checkpoint(edges.select(
        "id",
        F.when(F.col("mgr_exists"), F.col("mgr")).alias("jump"),
        F.lit(1).alias("dist"),
        (~F.col("mgr_exists")).alias("done"),
        F.when(~F.col("mgr_exists"), F.col("id")).alias("top"),
        F.when(~F.col("mgr_exists"), F.lit(0)).alias("depth"),
        F.when(F.col("mgr").isNull(), F.lit("ok")).when(~F.col("mgr_exists"), F.lit("missing_manager")).alias("status"),
    ))
    before, left = None, state.where(~F.col("done")).count()
    while left and left != before:
        t = state.select(*[F.col(c).alias(f"t_{c}") for c in state.columns])
        nxt = state.join(t, F.col("jump") == F.col("t_id"), "left")
        resolved = (~F.col("done")) & F.col("t_done")
        state = _checkpoint(nxt.select(
            "id",
            F.when(F.col("done") | resolved, F.lit(None)).otherwise(F.col("t_jump")).alias("jump"),
            F.when(F.col("done") | resolved, F.col("dist")).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
            (F.col("done") | resolved).alias("done"),
            F.when(resolved, F.col("t_top")).otherwise(F.col("top")).alias("top"),
            F.when(resolved, F.col("dist") + F.col("t_depth")).otherwise(F.col("depth")).alias("depth"),
            F.when(resolved, F.col("t_status")).otherwise(F.col("status")).alias("status"),
        ))
        before, left = left, state.where(~F.col("done")).count()
    return state.select(
        F.col("id").alias("employee_id"),
        F.when(F.col("done"), F.col("top")).alias("top_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("status")).otherwise(F.lit("cycle")).alias("status"),
    )


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """For a forest given as (id, parent, own, one): sums of own and one over each subtree."""
    state = _checkpoint(nodes.select("id", F.col("parent").alias("anc"), F.col("own").alias("s"), F.col("one").alias("c")))
    while state.where(F.col("anc").isNotNull()).limit(1).count() > 0:
        up = state.where(F.col("anc").isNotNull()).groupBy(F.col("anc").alias("uid")).agg(
            F.sum("s").alias("us"), F.sum("c").alias("uc")
        )
        jumps = state.select(F.col("id").alias("jid"), F.col("anc").alias("janc"))
        state = _checkpoint(
            state.join(up, F.col("id") == F.col("uid"), "left")
            .join(jumps, F.col("anc") == F.col("jid"), "left")
            .select(
                "id",
                F.col("janc").alias("anc"),
                (F.col("s") + F.coalesce(F.col("us"), F.lit(0.0))).alias("s"),
                (F.col("c") + F.coalesce(F.col("uc"), F.lit(0))).alias("c"),
            )
        )
    return state.select("id", F.col("s").alias("team_revenue"), F.col("c").alias("team_size"))


def _loop_components(cyclic: DataFrame) -> DataFrame:
    """For employees whose chain loops: id, comp (smallest id on its loop), on_loop."""
    n = cyclic.count()
    state = _checkpoint(cyclic.select("id", F.col("mgr").alias("jump"), F.col("id").alias("low")))
    span = 1
    while span < 2 * max(n, 1):
        t = state.select(F.col("id").alias("tid"), F.col("jump").alias("tjump"), F.col("low").alias("tlow"))
        state = _checkpoint(state.join(t, F.col("jump") == F.col("tid"), "inner").select(
            "id", F.col("tjump").alias("jump"), F.least("low", "tlow").alias("low")
        ))
        span *= 2
    # After the pointers span all of these employees, each one points at a loop member and
    # every loop member is pointed at; a loop member's ``low`` is its loop's smallest id.
    on_loop = state.select(F.col("jump").alias("loop_id")).distinct()
    loop_low = state.select(F.col("id").alias("lid"), F.col("low").alias("comp"))
    return (
        state.join(loop_low, F.col("jump") == F.col("lid"), "inner")
        .join(on_loop, F.col("id") == F.col("loop_id"), "left")
        .select("id", "comp", F.col("loop_id").isNotNull().alias("on_loop"))
    )


def team_rollup(employees: DataFrame, own_revenue: DataFrame) -> DataFrame:
    """employee_id, own_revenue, team_revenue, team_size for every employee row.

    ``own_revenue`` has (employee_id, own_revenue) for employees with sales.
    """
    edges = _edges(employees)
    chains = resolve_chains(employees)
    nodes = _checkpoint(
        edges.join(chains.select(F.col("employee_id").alias("id"), "status"), "id")
        .join(own_revenue.select(F.col("employee_id").alias("id"), F.col("own_revenue").alias("own")), "id", "left")
        .withColumn("own", F.coalesce(F.col("own"), F.lit(0.0)))
    )
    cyclic = nodes.where(F.col("status") == "cycle")
    comps = _checkpoint(_loop_components(cyclic))
    loop_members = comps.where(F.col("on_loop")).select(F.col("id").alias("loop_member"))
    # Tree edges: a chain that ends (or leads into a loop) points at its manager,
    # except that loop members are roots of the trees hanging off them.
    tree = nodes.join(comps.where(F.col("on_loop")).select(F.col("id").alias("skip")), F.col("id") == F.col("skip"),
                      "left_anti")
    tree = tree.join(loop_members, F.col("mgr") == F.col("loop_member"), "left").select(
        "id",
        F.when(F.col("mgr_exists") & F.col("loop_member").isNull(), F.col("mgr")).alias("parent"),
        "own",
        F.lit(1).cast("bigint").alias("one"),
    )
    tree_sums = _subtree_sums(tree)
    comp_sums = comps.join(nodes.select("id", "own"), "id").groupBy("comp").agg(
        F.sum("own").alias("comp_revenue"), F.count(F.lit(1)).alias("comp_size")
    )
    loop_sums = comps.where(F.col("on_loop")).join(comp_sums, "comp").select(
        "id", F.col("comp_revenue").alias("team_revenue"), F.col("comp_size").alias("team_size")
    )
    sums = tree_sums.unionByName(loop_sums)
    return (
        nodes.select("id", "own")
        .join(sums, "id", "left")
        .select(
            F.col("id").alias("employee_id"),
            F.col("own").alias("own_revenue"),
            "team_revenue",
            F.col("team_size").cast("bigint").alias("team_size"),
        )
    )
