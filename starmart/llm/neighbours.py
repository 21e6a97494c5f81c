"""Approximate nearest vectors by cosine, through a permutation index.

A vector is represented by the order in which it sees a set of pivots.  Each
pivot has an inverted file that holds at which place every vector has it.  A
query reads the files of its nearest pivots and adds up how far the places
are from its own: the footrule distance.  The vectors with the smallest sums
are then compared by their true cosine.

Vectors and queries are dealt into blocks, and every pair of blocks is a task
of bounded size, which keeps only the best of each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import saved

PIVOTS = 256
# Files that a query reads, and the share of a block that is compared by cosine, with its least number.
FILES = 128
SHARE, LEAST = 0.04, 100
VECTORS, QUERIES = 4096, 2048


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null, has only finite components, and not only zeros."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.exists(vector, lambda x: x != 0) & ~bad, F.lit(False))


def nearest(vectors: DataFrame, queries: Column, count: int = 5) -> DataFrame:
    """The ``count`` nearest other vectors of each query: (query_id, rank, vec_id, score).

    ``vectors`` has vec_id and embedding; rows for which ``queries`` holds are
    looked up among all rows with another vec_id.  ``score`` is the cosine in
    double precision; ties go to the smaller vec_id.  Vectors without a
    direction and rows with a null vec_id take no part; of rows that share a
    vec_id, the smallest vector counts.  ``queries`` may only depend on vec_id.  Only vectors of equal length are compared.
    The index is fitted to at most 8 times PIVOTS rows, chosen by a hash of
    their id, and holds every row.
    """
    used = saved(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                 .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
                 .select("vec_id", "embedding", F.size("embedding").alias("length"), queries.alias("query")), "vectors")
    sizes = used.groupBy("length").agg(F.count("*").alias("n"), F.count_if("query").alias("q"))
    sample = used.select("embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * PIVOTS).distinct()
    pivots: dict[int, np.ndarray] = {}
    for row in sample.orderBy(F.xxhash64("embedding")).collect():
        pivots.setdefault(len(row.embedding), []).append(row.embedding)
    pivots = {k: _unit(np.array(v[:PIVOTS], dtype=float)) for k, v in pivots.items()}

    blocks = sizes.select("length", F.ceil(F.col("n") / VECTORS).alias("blocks"), F.greatest(F.ceil(F.col("q") / QUERIES), F.lit(1)).alias("query_blocks"))
    dealt = used.join(F.broadcast(blocks) if len(pivots) < 1000 else blocks, "length")
    own = lambda of: F.pmod(F.xxhash64("vec_id"), F.col(of))
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    held = dealt.select("length", "vec_id", "embedding", own("blocks").alias("block"), every("query_blocks").alias("query_block"))
    asked = dealt.where("query").select(F.col("length").alias("asked_length"), F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"),
                                        own("query_blocks").alias("asked_by"), every("blocks").alias("asked_of"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("vec_id")
        ids, found = held["vec_id"].to_numpy(), []
        all_vectors, all_queries = (np.stack(x.to_numpy()).astype(float) for x in (held["embedding"], asked["query"]))
        basis = pivots.get(all_vectors.shape[1], _unit(all_vectors[:PIVOTS]))
        files = np.ascontiguousarray(_places(all_vectors, basis).T)
        take = max(LEAST, int(SHARE * len(ids)))
        lengths = np.sqrt((all_vectors ** 2).sum(1))
        for query_id, query, places in zip(asked["query_id"], all_queries, _places(all_queries, basis)):
            rows = np.arange(len(ids))
            if len(ids) > take:
                near = np.argsort(places)[:FILES]
                footrule = np.abs(files[near] - places[near, None]).sum(0, dtype=np.int32)
                rows = np.flatnonzero(footrule <= np.partition(footrule, take)[take])
            rows = rows[ids[rows] != query_id]
            score = (all_vectors[rows] * query).sum(1) / (lengths[rows] * np.sqrt((query ** 2).sum()))
            best = np.lexsort((ids[rows], -score))[:count]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][best], "score": score[best]}))
        return pd.concat(found)

    found = asked.groupBy("asked_length", "asked_of", "asked_by").cogroup(held.groupBy("length", "block", "query_block")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """At which place each vector has each pivot, the nearest at 0."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, dtype=np.int16)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None, :], 1)
    return places
