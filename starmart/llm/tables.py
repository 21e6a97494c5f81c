"""Helpers shared by the text operators: words, work tables and running positions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import saved

# Words are maximal runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# A group is numbered in this many independent parts, so that one group may hold most of all rows.
PARTS = 1024


def words(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def beside(documents: DataFrame, operator: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """``operator`` applied to the usual columns of documents; all others come back as they were, whatever their names.

    Of the columns that the operator adds, those named in ``added`` are kept.
    """
    usual = ("doc_id", "text", "lang", "source", "n_chars")
    others = [c for c in documents.columns if c not in usual]
    packed = documents.select(*(c for c in documents.columns if c in usual), F.struct(*(F.col(f"`{c}`") for c in others)).alias("_others"))
    back = lambda c: F.col("_others").getField(c).alias(c) if c in others else F.col(c)
    return operator(packed if others else documents).select(*(back(c) for c in documents.columns if c not in added), *added)


def with_start(df: DataFrame, group: str, size: Column, order: list[str], name: str = "start") -> DataFrame:
    """Add ``name``: the summed ``size`` of the rows that come earlier in the same ``group``.

    Rows are ordered by a hashed part of the first column of ``order`` and then
    by ``order``, which must tell different rows apart.  No task holds a whole group: each part is summed on
    its own and shifted by the total of the parts before it.  ``df`` is read
    twice and ``group`` must not be null.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(order[0]), F.lit(PARTS))).withColumn("_size", size.cast("long"))
    totals = parted.groupBy(group, "_part").agg(F.sum("_size").alias("_total"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(group, "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (parted.withColumn("_within", F.sum("_size").over(within) - F.col("_size"))
            .join(shifts, [group, "_part"])
            .withColumn(name, F.col("_within") + F.col("_shift"))
            .drop("_part", "_size", "_within", "_shift"))
