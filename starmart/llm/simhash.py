"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie.

Two fingerprints that differ in at most ``bits`` bits agree on at least one of
``bits + 1`` blocks.  The fingerprints are therefore put into one trie for
each block, turned so that this block comes first, and only pairs of nodes
with the same first block are followed down: both nodes of a pair are expanded
together, the bits in which they differ add up, and a pair is given up as soon
as it has more than ``bits``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.tables import saved

# Fingerprints that one task joins at a time, and node pairs that it expands at a time.
CELL = 20_000
PAIRS = 2_000_000
STEP = 8
ONES = np.array([bin(i).count("1") for i in range(1 << STEP)], dtype=np.uint8)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text: the majority, bit by bit, over the hashes of its word shingles.

    A-Z are lower-cased; repeated shingles count again; a text with fewer
    words is one shingle; without words the fingerprint is zero.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    grams = zip(*(found[i:] for i in range(shingle))) if len(found) >= shingle else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<i8")[0])


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]``; every element of ``root`` points at the smallest of its set."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def trie_links(subtree: np.ndarray, turned: np.ndarray, lead: int, bits: int) -> np.ndarray:
    """For each fingerprint, the index of the first one it is linked with, directly or over others.

    Fingerprints are sorted by (subtree, turned) and differ within a subtree.
    All of a subtree share their first ``lead`` bits.
    """
    starts, labels = [], []
    depths = [*range(lead, 64, STEP), 64]
    for above, depth in zip([lead, *depths], depths):
        prefix = turned >> np.uint64(64 - depth)
        new = np.ones(len(turned), dtype=bool)
        new[1:] = (prefix[1:] != prefix[:-1]) | (subtree[1:] != subtree[:-1])
        starts.append(np.flatnonzero(new))
        labels.append((prefix[new] & np.uint64((1 << (depth - above)) - 1)).astype(np.int64))
    first, width = [], []
    for above, below in zip(starts, starts[1:]):
        at = np.searchsorted(below, above)
        first.append(at)
        width.append(np.diff(np.append(at, len(below))))
    root = np.arange(len(turned))
    top = np.arange(len(starts[0]))
    waiting = [(0, top, top, np.zeros(len(top), dtype=np.uint8))]
    while waiting:
        level, a, b, spent = waiting.pop()
        if level == len(first):
            _unite(root, a, b)
            continue
        grown = np.cumsum(width[level][a] * width[level][b])
        if len(a) > 1 and grown[-1] > PAIRS:
            half = min(max(1, int(np.searchsorted(grown, grown[-1] // 2))), len(a) - 1)
            waiting += [(level, a[:half], b[:half], spent[:half]), (level, a[half:], b[half:], spent[half:])]
            continue
        pair = np.repeat(np.arange(len(a)), np.diff(grown, prepend=0))
        nth = np.arange(len(pair)) - np.repeat(grown - np.diff(grown, prepend=0), np.diff(grown, prepend=0))
        wide = width[level][b][pair]
        x, y = first[level][a][pair] + nth // wide, first[level][b][pair] + nth % wide
        differ = spent[pair] + ONES[labels[level + 1][x] ^ labels[level + 1][y]]
        keep = (x <= y) & (differ <= bits)
        if keep.any():
            waiting.append((level + 1, x[keep], y[keep], differ[keep]))
    return root


def close_fingerprints(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (``fingerprint``: long) within ``bits`` bits.

    Within one task the links of a group are reduced to one per fingerprint.
    A first block that very many fingerprints share is split into parts, and
    every two parts meet in a task of their own.
    """
    lead = 64 // (bits + 1)
    turns = [F.shiftleft("fingerprint", lead * i).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - lead * i))
             if i else F.col("fingerprint") for i in range(bits + 1)]
    turned = prints.select("fingerprint", F.explode(F.array(*(F.struct(F.lit(i).alias("turn"), t.alias("turned"))
                                                              for i, t in enumerate(turns)))).alias("x"))
    turned = turned.select("fingerprint", "x.*", F.shiftrightunsigned("x.turned", 64 - lead).alias("block"))
    crowded = (turned.groupBy("turn", "block").count().where(F.col("count") > CELL)
               .select("turn", "block", F.ceil(F.col("count") / (CELL // 2)).alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    dealt = (turned.join(crowded, ["turn", "block"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    cells = 1 + prints.count() * (bits + 1) // CELL
    key = F.xxhash64("turn", "block", "low", "high")

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        subtree, value = rows["subtree"].to_numpy(), rows["turned"].to_numpy().view(np.uint64)
        order = np.lexsort((value, subtree))
        prints_ = rows["fingerprint"].to_numpy()[order]
        root = trie_links(subtree[order], value[order], lead, bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": prints_[linked], "b": prints_[root[linked]]})

    return (dealt.select("fingerprint", "turned", key.alias("subtree"), F.pmod(key, F.lit(cells)).alias("cell"))
            .groupBy("cell").applyInPandas(join, "a long, b long"))


def fingerprints(documents: DataFrame, shingle: int, *kept: str) -> DataFrame:
    """The columns ``kept`` and the ``fingerprint`` of every document, saved to the work folder."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), found], [*kept, "fingerprint"])

    schema = ", ".join(f"{c} long" for c in (*kept, "fingerprint"))
    return saved(documents.select(*(F.col(c).cast("long") for c in kept), "text").mapInArrow(prints, schema), "fingerprints")


def grouped_fingerprints(docs: DataFrame, bits: int) -> DataFrame:
    """(fingerprint, first, component) of each different fingerprint; ``first`` is its smallest doc_id."""
    distinct = saved(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    found = components(close_fingerprints(distinct, bits)).withColumnRenamed("node", "fingerprint")
    return saved(distinct.join(found, "fingerprint", "left")
                 .withColumn("component", F.coalesce("component", "fingerprint")), "fingerprints")


def near_duplicates(documents: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document (doc_id, text).

    Fingerprints within ``bits`` bits are linked; the component is the
    smallest doc_id that can be reached over links.  Texts without words have
    fingerprint 0 and link like others; a null doc_id never names a component
    unless all of its ids are null.  Repeated rows return repeated rows; other
    columns are ignored.
    """
    docs = fingerprints(documents, shingle, "doc_id")
    grouped = grouped_fingerprints(docs, bits)
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return (docs.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def one_of_each(documents: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """The documents without all but one of each group of near duplicates.

    The row with the smallest doc_id stays, null last; of rows in a group that
    share this id, one stays.  Documents that are not near duplicates all stay,
    even if they share an id or have none.
    """
    # Saved, so that a row has the same number whenever it is read.
    rows = saved(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    docs = fingerprints(rows, shingle, "_row", "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = (docs.join(grouped_fingerprints(docs, bits).select("fingerprint", "component"), "fingerprint")
            .groupBy("component").agg(first.alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").drop("_row")
