"""Differences between two states of a table, as multisets of rows.

Tables are compared by their keys and a 64-bit digest of each row, so that
pictures and long texts are not shuffled.  The first column of a table is its
key; it need not be unique, because all rows of a changed key are exchanged
together.

Rows are looked up among keys in steps, as both may be too many for one
machine.  Marks of bounded size, which every machine gets, tell most of the
other rows apart where they lie.  Of the rest only the keys are shuffled, to
find those that share a mark by chance; marks of these leave few whole rows
for an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import saved

# Marks are bits, kept in rows of 64: at most a million rows.
MARKS = 1 << 26


def row_text(df: DataFrame) -> Column:
    """A whole row as JSON, in which null and empty text differ."""
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty text as null, which is how staging holds it."""
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if kind == "string" else F.col(c) for c, kind in df.dtypes])


def _digests(df: DataFrame) -> DataFrame:
    return df.select(F.col(df.columns[0]).alias("key"), F.xxhash64(row_text(df)).alias("digest"))


def unequal_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each different row that both states do not hold equally often: key, digest, ``before`` and ``after``."""
    both = _digests(before).withColumn("is_after", F.lit(0)).unionByName(_digests(after).withColumn("is_after", F.lit(1)))
    counts = both.groupBy("key", "digest").agg(
        F.count_if(F.col("is_after") == 0).alias("before"), F.count_if(F.col("is_after") == 1).alias("after"))
    return counts.where(F.col("before") != F.col("after"))


def unequal_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each key (key) whose rows differ between both states.

    Digests are added up for each key, in two halves that cannot overflow, so
    rows of one key that lie together are shuffled as one.
    """
    def side(df: DataFrame, sign: int) -> DataFrame:
        high, low = F.shiftright("digest", 32), F.col("digest").bitwiseAND(F.lit(0xFFFFFFFF))
        return _digests(df).select("key", (high * sign).alias("high"), (low * sign).alias("low"))

    sums = side(before, -1).unionByName(side(after, 1)).groupBy("key").agg(*(F.sum(c).alias(c) for c in ("high", "low")))
    return sums.where("high != 0 or low != 0").select("key")


def unequal_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``unequal_counts`` with their ``record`` as JSON."""
    found = saved(unequal_counts(before, after), "unequal-rows")
    rows = before.unionByName(after)
    texts = rows.select(F.col(rows.columns[0]).alias("_key"), row_text(rows).alias("record")).withColumn("_digest", F.xxhash64("record"))
    same = F.col("_key").eqNullSafe(F.col("key")) & (F.col("_digest") == F.col("digest"))
    return (_marked(texts, "_digest", found.select("digest")).where("_marked").drop("_marked")
            .join(found, same).dropDuplicates(["key", "digest"]).drop("digest", "_key", "_digest"))


def _marked(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Add ``_marked``: true if ``column`` is among the only column of ``keys``, and for few other rows."""
    slot = lambda name: F.pmod(F.xxhash64(name), F.lit(MARKS))
    marks = keys.select(slot(keys.columns[0]).alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_row")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_slot % 64 as int)))").alias("_bits"))
    marked = F.expr("coalesce(shiftright(_bits, cast(_slot % 64 as int)) & 1L, 0L) = 1L")
    return (df.withColumn("_slot", slot(column)).join(F.broadcast(marks), F.shiftright("_slot", 6) == F.col("_row"), "left")
            .select(*df.columns, marked.alias("_marked")))


def near_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that ``with_keys`` finds and few others, found without a shuffle.

    The others are the same keys for every table, so they cancel out wherever
    two states are compared that differ in rows of ``keys`` only.
    """
    return _marked(df, df.columns[0], keys.select("key")).where("_marked").drop("_marked")


def with_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose first column is among ``keys`` (key), or with ``left_anti`` is not; null equals null."""
    name = df.columns[0]
    joined = lambda rows, kind: rows.join(keys.select(F.col("key").alias("__key")), F.col(name).eqNullSafe(F.col("__key")), kind)
    marked = _marked(df, name, keys.select("key"))
    near = marked.where("_marked").drop("_marked")
    by_chance = _marked(near, name, joined(near.select(name), "left_anti"))
    exact = joined(by_chance.where("_marked").drop("_marked"), how)
    told = by_chance if how == "left_semi" else marked
    return told.where("not _marked").drop("_marked").unionByName(exact)


def row_changes(before: DataFrame, after: DataFrame, keys: DataFrame) -> DataFrame:
    """One row: rows_before, removed, added and rows_after, where only rows of ``keys`` may differ."""
    more = lambda a, b: F.coalesce(F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0))), F.lit(0))
    moved = unequal_counts(near_keys(before, keys), near_keys(after, keys)).agg(
        more("before", "after").alias("removed"), more("after", "before").alias("added"))
    rows = lambda df, name: df.agg(F.count(F.lit(1)).alias(name))
    return rows(before, "rows_before").crossJoin(moved).crossJoin(rows(after, "rows_after"))


def no_changes(df: DataFrame) -> DataFrame:
    """The row of ``row_changes`` for a table that stayed as it was."""
    none = F.lit(0).cast("long")
    return df.agg(F.count(F.lit(1)).alias("rows_before")).select("rows_before", none.alias("removed"), none.alias("added"), F.col("rows_before").alias("rows_after"))
