"""A corpus mixed to target weights per source, from blocks of fixed length.

The documents of each source stand in one line and are cut into blocks of
equally many words, fewer in a small source, so that it can meet its target
too.  For every source, multinomial counts say how many of its
blocks each output shard gets; a source's slots are numbered through all
shards, and a pseudorandom permutation of its blocks says which block fills
which slot.  Once all blocks are used, the next permutation begins, so no
block is taken twice before every other was taken once.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from starmart.llm.tables import WORD, beside, saved, with_start

BLOCK = 256
# A source has at least so many blocks, if it has as many words.
BLOCKS = 64
SHARD_SLOTS = 8192
MOST = 3
WEIGHTS = (5.0, 2.0, 1.0)


def targets(sources: DataFrame, most: float = MOST) -> DataFrame:
    """Add ``target`` to sources (source_size, weight): the total size, shared by weight.

    No target exceeds ``most`` times its source's size.  What a source cannot
    take is shared among the others by weight, until all fit.
    """
    cap = F.col("source_size") * most
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share = 0.0
    while True:
        full = F.col("weight") * share >= cap
        taken, weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        more = (total - (taken or 0)) / weight if weight else share
        if more <= share * (1 + 1e-12):
            return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * share).cast("double"))
        share = more


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of range(size), chosen by ``key``, sends each index.

    Four Feistel rounds permute the next power of four; what falls outside
    the range goes round again.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key + turn * 0x9E3779B9) & 0xFFFFFFFF)) * np.uint64(0xFF51AFD7ED558CCD)
            mixed ^= mixed >> np.uint64(33)
            mixed *= np.uint64(0xC4CEB9FE1A85EC53)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        out[todo] = left << half | right
        todo = out >= size
    return out.astype(np.int64)


def slots(sources: DataFrame, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """The mix as (source_id, block, shard), one row for each block taken.

    ``sources`` has source_id, source_size and target.  A source takes as many
    blocks as come closest to its target.
    """
    shards = 1 + int((sources.agg(F.sum("target")).first()[0] or 0) // (block * SHARD_SLOTS))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, size, target in zip(batch["source_id"], batch["source_size"], batch["target"]):
                blocks = -(-int(size) // min(block, -(-int(size) // BLOCKS)))
                rounds, rest = divmod(float(target), float(size))
                number = min(int(rounds) * blocks + round(rest / size * blocks), MOST * blocks)
                counts = np.random.default_rng([seed, int(source)]).multinomial(number, np.full(shards, 1 / shards))
                yield pd.DataFrame({"source_id": source, "blocks": blocks, "shard": np.arange(shards),
                                    "first": np.cumsum(counts) - counts, "slots": counts})

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, blocks, shard, first, number in batch.itertuples(index=False):
                slot = first + np.arange(number)
                for turn in np.unique(slot // blocks):
                    key = zlib.crc32(f"{seed} {source} {turn}".encode())
                    now = slot[slot // blocks == turn] % blocks
                    yield pd.DataFrame({"source_id": source, "block": permuted(now, blocks, key), "shard": shard})

    drawn = (sources.where("source_size > 0").select("source_id", "source_size", "target")
             .mapInPandas(draw, "source_id long, blocks long, shard long, first long, slots long").where("slots > 0"))
    return drawn.repartition("source_id", "shard").mapInPandas(fill, "source_id long, block long, shard long")


def sized(documents: DataFrame) -> DataFrame:
    """The documents with their ``size`` in words and a ``row`` number, saved to the work folder; null text has no words."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    kept = [c for c in documents.columns if c not in ("size", "row")]
    return documents.select(*kept, size.alias("size"), F.monotonically_increasing_id().alias("row"))


def ranked_sources(rows: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """(source, source_id, source_size, target) of every source of ``rows`` (source, size).

    Sources are taken by code point, null last, and weigh ``weights`` in turn.
    One task numbers them, a row for each source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = (rows.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_id", F.row_number().over(order).cast("long") - 1))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    return saved(targets(saved(ranked.withColumn("weight", weight.cast("double")), "sources")).drop("weight"), "sources")


def mix(rows: DataFrame, sources: DataFrame, block: int = BLOCK, seed: int = 0, sharded: bool = False) -> DataFrame:
    """The parts of documents that the mix takes: (row, from, to, times), in words of the document.

    With ``sharded``, ``times`` counts within each output ``shard``, a further column.

    ``rows`` has row, doc_id, source and size, ``sources`` source, source_id,
    source_size and target.  A part is what one block holds of one document;
    parts taken no times are left out.  The same documents and seed give the
    same mix.
    """
    placed = with_start(rows.select("row", "doc_id", "source", "size").where("size > 0")
                        .join(sources.select(F.col("source").alias("_source"), "source_id", "source_size"), F.col("source").eqNullSafe(F.col("_source"))),
                        "source_id", F.col("size"), ["doc_id", "size", "row"])
    placed = placed.withColumn("length", F.least(F.lit(block), F.ceil(F.col("source_size") / BLOCKS)))
    last, block_length = F.col("start") + F.col("size") - 1, F.col("length")
    parts = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_length), F.floor(last / block_length))))
    parts = parts.select("source_id", "block", "row",
                         F.greatest(F.col("block") * block_length - F.col("start"), F.lit(0)).alias("from"),
                         F.least((F.col("block") + 1) * block_length - F.col("start"), F.col("size")).alias("to"))
    shard = ["shard"] if sharded else []
    # Saved, because its size cannot be told from the few sources it is made from.
    taken = saved(slots(sources, block, seed).groupBy("source_id", "block", *shard).agg(F.count("*").alias("times")), "slots")
    return parts.join(taken, ["source_id", "block"]).select("row", "from", "to", "times", *shard)


def mixed_texts(text: str, parts: list[tuple[int, int, int]]) -> list[str]:
    """The texts that ``parts`` (from, to, times) make of a document; neighbouring parts stay together."""
    spans = None
    out = []
    for turn in range(max((times for *_, times in parts), default=0)):
        runs: list[list[int]] = []
        for start, end, times in sorted(parts):
            if times > turn:
                if runs and runs[-1][1] == start:
                    runs[-1][1] = end
                else:
                    runs.append([start, end])
        spans = spans or [m.span() for m in re.finditer(WORD, text)]
        out += [text if (a, b) == (0, len(spans)) else text[spans[a][0]:spans[b - 1][1]] for a, b in runs]
    return out


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, block: int = BLOCK, seed: int = 0,
                    sharded: bool = False) -> DataFrame:
    """The mixed corpus with the columns of ``documents`` (text, source, ...).

    A document comes as often as its blocks are taken.  Where only some of
    them are, the row holds that part of the text; ``n_chars``, if there is
    such a column, is counted again.  Texts without words have no block and
    stay as they are.

    With ``sharded``, ``shard`` says which output shard a row belongs to, and
    each shard holds the blocks drawn for it: a document is cut where its
    blocks go to different shards.  Texts without words belong to shard 0.
    Otherwise documents stay whole, as suits a corpus that is packed anew.

    Null text has no words, and a null source is a source of its own.
    Repeated rows are documents of their own.  Other columns are kept, except
    for a ``shard`` that is replaced.  An empty table stays empty.
    """
    added = ("shard",) if sharded else ()
    return beside(documents, lambda docs: _mixed(docs, weights, block, seed, sharded), *added)


def _mixed(documents: DataFrame, weights: tuple[float, ...], block: int, seed: int, sharded: bool) -> DataFrame:
    rows = saved(sized(documents), "sized")
    taken = mix(rows, ranked_sources(rows, weights), block, seed, sharded)
    shard = [F.coalesce("shard", F.lit(0)).alias("shard")] if sharded else []
    per_row = taken.groupBy("row", *(["shard"] if sharded else [])).agg(F.collect_list(F.struct("from", "to", "times")).alias("parts"))
    joined = rows.join(per_row, "row", "left").where("size = 0 or parts is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [mixed_texts(text.as_py(), [tuple(p.values()) for p in parts.as_py()]) if parts.is_valid else [text.as_py()]
                     for text, parts in zip(batch["text"], batch["parts"])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.list_(pa.string()))],
                                             [*batch.schema.names[:-1], "texts"])

    joined = joined.select(*(c for c in rows.columns if c not in ("row", "size")), *shard, "parts")
    schema = StructType([*joined.schema.fields[:-1], StructField("texts", ArrayType(StringType()))])
    out = joined.mapInArrow(cut, schema).withColumn("text", F.explode("texts")).drop("texts")
    return out.withColumn("n_chars", F.length("text").cast(out.schema["n_chars"].dataType)) if "n_chars" in out.columns else out
