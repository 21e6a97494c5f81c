"""How document filters interact: what each removes, alone and after others, in every order.

Words become columns of a sparse document-term matrix.  The dictionary is
global: a word's column is half of its 128-bit hash, and the words of the
corpus that share this half, hardly ever any, are found beforehand and get
columns of their own.  So no task needs the whole dictionary.  Every batch of
documents is one shard of the matrix in compressed sparse rows: the sum of a
row is a document's number of words, and its number of entries that of
different ones.

Documents are never joined with each other to find copies: all documents are
counted by the filters that they fail, and so is the first one of each text;
the others are copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations
from math import factorial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import saved

# The filters in the order of their bits in ``fails``.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
COUNTS = ("words", "different", "chars", "capitals", "marks")


class Shard(NamedTuple):
    """Rows of the document-term matrix: row i has the ``columns`` and ``counts`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    def row_sums(self) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(self.counts)])[self.starts])

    def row_entries(self) -> np.ndarray:
        return np.diff(self.starts)


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The text and the number in the batch of every word, and the hash of each different word by that number."""
    split = [text.split() for text in texts]
    found = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode()
    hashes = [xxhash.xxh3_128_intdigest(word.as_py()) for word in found.dictionary]
    return np.repeat(np.arange(len(texts)), [len(words) for words in split]), found.indices.to_numpy(zero_copy_only=False), hashes


def _signed(number: int) -> int:
    return (number & (1 << 64) - 1) - ((number & 1 << 63) << 1)


def shared_columns(documents: DataFrame) -> dict[int, int]:
    """A column of its own for each word that shares half of its hash with another one: its whole hash and the column.

    Of V different words about V * V / 2**64 do: fewer than ten of ten billion.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, hashes = _words([(text.as_py() or "").encode() for text in batch["text"]])
            halves = [pa.array([_signed(h >> shift) for h in hashes], pa.int64()) for shift in (0, 64)]
            yield pa.RecordBatch.from_arrays(halves, ["low", "high"])

    halves = documents.select("text").mapInArrow(hashed, "low long, high long")
    shared = halves.groupBy("low").agg(F.min("high").alias("one"), F.max("high").alias("other")).where("one != other")
    low = [row.low for row in shared.select("low").collect()]
    if not low:
        return {}
    whole = lambda half: half & (1 << 64) - 1
    words = halves.where(F.col("low").isin(low)).distinct().collect()
    # These columns lie above all others.
    return {whole(high) << 64 | whole(at): (1 << 64) + i for i, (at, high) in enumerate(sorted(map(tuple, words)))}


def matrix(texts: list[bytes], shared: dict[int, int]) -> Shard:
    """The shard of some texts."""
    rows, words, hashes = _words(texts)
    entries, counts = np.unique(rows * max(1, len(hashes)) + words, return_counts=True)
    own = [shared.get(h, h & (1 << 64) - 1) for h in hashes]
    columns = np.array(own, dtype=object if shared else np.uint64)
    starts = np.searchsorted(entries, np.arange(len(texts) + 1) * max(1, len(hashes)))
    return Shard(starts, columns[entries % max(1, len(hashes))], counts)


def measured(documents: DataFrame, shared: dict[int, int]) -> DataFrame:
    """``documents`` (text, ...) with the numbers of COUNTS and a ``digest`` in place of the text."""
    kept = [c for c in documents.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py() or "" for text in batch["text"]]
            raw = [text.encode() for text in texts]
            shard = matrix(raw, shared)
            found = [shard.row_sums(), shard.row_entries(), [len(text) for text in texts],
                     *([len(text) - len(text.translate(None, some)) for text in raw] for some in (CAPITALS, MARKS))]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *(pa.array(x, pa.int64()) for x in found), pa.array([sha256(text).digest() for text in raw])],
                [*kept, *COUNTS, "digest"])

    new = [F.lit(None).cast("long").alias(c) for c in COUNTS] + [F.lit(None).cast("binary").alias("digest")]
    return documents.select(*kept, "text").mapInArrow(measure, documents.select(*kept, *new).schema)


def failed() -> Column:
    """The filters but the last that a measured document fails, as bits: few words, few different ones, capitals, marks."""
    conditions = (F.col("words") < 50, 100 * F.col("different") < 65 * F.col("words"), 100 * F.col("capitals") > 5 * F.col("chars"),
                  F.col("marks") > 0)
    return sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(conditions)), F.lit(0))


def steps(spark: SparkSession, filters: str = FILTERS) -> DataFrame:
    """For every set of failed filters (``fails``) and every step of every order, what becomes of such a document.

    ``orders_removing`` says in how many of all orders the step's filter removes
    it.  The table has a fixed size: 19,200 rows for five filters.
    """
    rows = []
    for order in permutations(range(len(filters))):
        name = "".join(filters[i] for i in order)
        for step, i in enumerate(order, 1):
            before = sum(1 << j for j in order[:step - 1])
            for fails in range(1 << len(filters)):
                fits, earlier = bool(fails >> i & 1), bool(fails & before)
                rows.append((fails, name, step, int(not earlier and not fits), int(fits and not earlier), int(fits and earlier),
                             int(fails == 1 << i), factorial(len(filters)) // fails.bit_count() if fits else 0))
    return spark.createDataFrame(rows, "fails int, filter_order string, step int, kept int, removed int, redundant int, alone int, orders_removing int")


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters does at each step of all their 120 orders, for every source of the documents.

    ``documents`` (doc_id, text, source) and ``labels`` (doc_id, quality,
    toxic).  The filters: A under 50 words, B too few different words, C many
    capitals, D a special character, E a text that a smaller doc_id has too.
    Null text counts as empty and a null source as ''.  Null ids come last, and
    of rows equal in text and id all but one are copies.  A document has a label if any
    row of ``labels`` with its id gives it.  Other columns are ignored; an
    empty table gives no rows.
    """
    shared = shared_columns(documents)
    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    given = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = saved(measured(rows, shared).select("doc_id", "part", "digest", failed().alias("fails")).join(given, "doc_id", "left"), "filters")

    counts = (F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "fails", "quality", "toxic")).alias("first")
    firsts = rows.groupBy("digest").agg(first).select("first.*").groupBy("part", "fails").agg(*counts)
    # All documents count as copies first; then the first of each text is taken out again.
    names = ("n", "good", "toxic")
    copies = (F.col("fails") + COPY).alias("fails")
    groups = (rows.groupBy("part", "fails").agg(*counts).select("part", copies, *names).unionByName(firsts)
              .unionByName(firsts.select("part", copies, *((-F.col(c)).alias(c) for c in names)))
              .groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in names)))

    total = lambda role, what="n": F.sum(F.col(role) * F.col(what))
    return (groups.join(F.broadcast(steps(documents.sparkSession)), "fails").groupBy("part", "filter_order", "step").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("alone").alias("unique_fails"), total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"),
        total("orders_removing").alias("shapley")))
