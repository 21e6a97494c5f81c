"""Order lines that arrive as numbered loads: new, corrected, cancelled and repeated.

``order_id`` and ``line_no`` name a line.  Entries of a load are numbered, and
the last one of a line in a load counts.  What a load does to a line depends only
on the line's state after the loads before it, so all loads are applied in one
pass: the states of a line stand side by side, ordered by load.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE = ["order_id", "line_no"]
VALUES = ["product_id", "unit_price", "quantity", "discount"]


class Applied(NamedTuple):
    lines: DataFrame  # LINE and VALUES of every current line
    report: DataFrame  # load_id, refused, entries, added, removed, changed


def refused_loads(entries: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """The load_id of each load that names an order or a product that does not exist."""
    missing = lambda key, known: entries.select("load_id", key).distinct().join(known.select(key), key, "left_anti").select("load_id")
    return missing("order_id", orders).unionByName(missing("product_id", products)).distinct()


def apply_loads(current: DataFrame, loads: DataFrame, orders: DataFrame, products: DataFrame) -> Applied:
    """Apply ``loads`` by ascending load_id to the ``current`` lines; a refused load changes nothing.

    Rows with equal load_id and entry_no are copies and count once.  A null
    ``cancelled`` means false, and removing a line that is not there does nothing.
    """
    entries = loads.dropDuplicates(["load_id", "entry_no"])
    refused = refused_loads(entries, orders, products).withColumn("refused", F.lit(True))
    entries = entries.join(refused, "load_id", "left").withColumn("refused", F.coalesce("refused", F.lit(False)))

    state = F.struct(*VALUES)
    last = (entries.where("not refused").groupBy(*LINE, "load_id")
            .agg(F.max_by(F.struct((~F.coalesce("cancelled", F.lit(False))).alias("there"), state.alias("now")), "entry_no").alias("x"))
            .select(*LINE, "load_id", "x.*"))
    # Lines from before stand first: null sorts before any load.
    states = last.unionByName(current.select(*LINE, F.lit(None).cast("long").alias("load_id"), F.lit(True).alias("there"), state.alias("now")))
    by_load = Window.partitionBy(*LINE).orderBy("load_id")
    steps = states.select("*", F.coalesce(F.lag("there").over(by_load), F.lit(False)).alias("was_there"),
                          F.lag("now").over(by_load).alias("before"), F.lead("there").over(by_load).isNull().alias("is_last"))
    lines = steps.where("is_last and there").select(*LINE, "now.*")

    there, was_there = F.col("there"), F.col("was_there")
    effects = steps.where("load_id is not null").groupBy("load_id").agg(
        F.count_if(there & ~was_there).alias("added"), F.count_if(was_there & ~there).alias("removed"),
        F.count_if(there & was_there & ~F.col("now").eqNullSafe(F.col("before"))).alias("changed"))
    counts = entries.groupBy("load_id", "refused").agg(F.count("*").alias("entries"))
    none = {c: 0 for c in ("added", "removed", "changed")}
    report = counts.join(effects, "load_id", "left").fillna(none).select("load_id", "refused", "entries", *none)
    return Applied(lines, report)


def resent_or_genuine(loads: DataFrame) -> DataFrame:
    """For each order and product that came more than once, how many rows were further lines, repeats and corrections.

    Rows are first counted for each state of a line, then for each line, so a
    product that comes very often is added up before it is shuffled.
    """
    states = loads.groupBy("order_id", "product_id", "line_no", "unit_price", "quantity", "discount",
                           F.coalesce("cancelled", F.lit(False)).alias("cancelled")).agg(F.count("*").alias("rows"))
    lines = states.groupBy("order_id", "product_id", "line_no").agg(F.sum("rows").alias("rows"), F.count("*").alias("states"))
    return (lines.groupBy("order_id", "product_id")
            .agg(F.sum("rows").alias("deliveries"), F.count("*").alias("lines"), F.sum("states").alias("states"))
            .where("deliveries > 1")
            .select("order_id", "product_id", "deliveries", "lines", (F.col("deliveries") - F.col("states")).alias("resent"),
                    (F.col("states") - F.col("lines")).alias("corrected")))
