"""Token sequences of fixed length, packed by a linear grouping scheme.

How documents are packed depends only on how many there are of each length,
so the plan is made from that table of at most ``capacity`` counts:

1. The larger lengths are put into groups of equally many documents, and each
   group counts as its largest length.
2. With so few sizes, the best mix of configurations (which sizes share a
   sequence) is a small linear programme, solved by generating configurations.
3. Actual documents take the places of their group, so most sequences keep
   some more room than planned.
4. Everything else, in order of length, goes where it fits best.

The plan is a list of runs: "documents 100 to 180 of length 75 go to sequences
7 to 47, two in each".  Its size depends on ``capacity`` and not on the number
of documents, which look their places up in it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.llm.tables import saved, with_start

CAPACITY = 2048
END = 0
GROUPS = 48
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, piece int, start long, length long, tokens binary"


def _encoder(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def cut_documents(documents: DataFrame, ranks_file: str, capacity: int = CAPACITY, end: int = END, narrow: bool = False) -> DataFrame:
    """Pieces (doc_id, piece, start, length, tokens) of the documents (doc_id, text).

    A document is its token ids and then ``end``.  Only a longer one is cut,
    into pieces of ``capacity`` tokens of which the first may be shorter.
    Null text counts as empty and gives one token.  ``tokens`` holds unsigned
    32-bit integers, little-endian, or with ``narrow`` 16-bit ones, which take
    half the room and suffice for ids below 65,536.  Every row gives its own
    pieces, repeated ones too; other columns are left out.
    """
    width = 2 if narrow else 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_file)
        last = np.array([end], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"]):
                # A whole text at once: word by word, rare words cost more than remembering frequent ones saves.
                ids = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4", copy=False).tobytes() + last
                total = len(ids) // 4
                ids = np.frombuffer(ids, "<u4").astype("<u2").tobytes() if narrow else ids
                cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                rows += [(at, i, a, b - a, ids[width * a:width * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            at, *rest = zip(*rows) if rows else [()] * 5
            types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at, pa.int32())), *map(pa.array, rest, types)],
                ["doc_id", "piece", "start", "length", "tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _best_configuration(worth: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that the total worth within ``capacity`` is largest."""
    best, picks = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        more, pick = best.copy(), np.full(capacity + 1, -1)
        for i, size in enumerate(sizes):
            gain = best[:capacity + 1 - size] + worth[i]
            better = gain > more[size:] + 1e-12
            more[size:][better] = gain[better]
            pick[size:][better] = i
        best = more
        picks.append(pick)
    taken, room = np.zeros(len(sizes)), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            taken[pick[room]] += 1
            room -= sizes[pick[room]]
    return taken


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many sequences take each, rounded down from the best fractional solution."""
    used = np.diag((capacity // sizes).astype(float))
    amount = np.linalg.solve(used, demand.astype(float))
    for _ in range(20 * len(sizes)):
        worth = np.linalg.solve(used.T, np.ones(len(sizes)))
        new = _best_configuration(worth, sizes, capacity)
        if new @ worth <= 1 + 1e-7:
            break
        change = np.linalg.solve(used, new)
        falls = change > 1e-9
        ratio = np.where(falls, amount / np.where(falls, change, 1), np.inf)
        out = int(ratio.argmin())
        amount = amount - ratio[out] * change
        amount[out] = ratio[out]
        used[:, out] = new
    return [(used[:, i].astype(int), int(n + 1e-6)) for i, n in enumerate(amount) if n + 1e-6 >= 1]


def plan(counts: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS) -> pd.DataFrame:
    """Runs (length, first, count, sequence, each, offset) that place ``counts[n]`` documents of every length n.

    Document ``first + i`` of its length goes to sequence ``sequence + i //
    each``, at ``offset + i % each * length``.
    """
    left = counts.astype(np.int64).copy()
    done = np.zeros_like(left)
    runs: list[tuple[int, int, int, int, int, int]] = []
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    sequences = 0

    def place(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        runs.append((length, int(done[length]), count, sequence, each, offset))
        done[length] += count
        left[length] -= count

    large = np.flatnonzero(left * (np.arange(capacity + 1) > capacity // 8))
    if len(large):
        amount = left[large]
        group = np.minimum((np.cumsum(amount) - 1) * groups // amount.sum(), groups - 1)
        members = [large[group == g] for g in np.unique(group)]
        sizes = np.array([m[-1] for m in members])
        for taken, number in configurations(sizes, np.array([left[m].sum() for m in members]), capacity):
            slots = np.repeat(np.arange(len(sizes)), taken)
            while number > 0 and len(slots):
                lengths, spans, room = [], [number], capacity
                for slot in slots[::-1]:
                    # The last place goes to the longest document that still fits, whatever its group.
                    most = room if len(lengths) == len(slots) - 1 else min(room, int(sizes[slot]))
                    fits = np.flatnonzero(left[:most + 1])
                    length = next((int(n) for n in fits[::-1] if left[n] > lengths.count(n)), 0)
                    if length:
                        lengths.append(length)
                        spans.append(int(left[length]) // lengths.count(length))
                        room -= length
                span, offset = max(1, min(spans)), 0
                if not lengths:
                    break
                for length in lengths:
                    place(length, span, sequences, 1, offset)
                    offset += length
                free[capacity - offset].append((sequences, span))
                sequences += span
                number -= span

    for length in range(capacity, 0, -1):
        room = length
        while left[length] > 0:
            while room <= capacity and not free[room]:
                room += 1
            if room > capacity:
                each = capacity // length
                number = -(-int(left[length]) // each)
                sequence, room = sequences, capacity
                sequences += number
            else:
                each = room // length
                sequence, number = free[room].pop()
            whole = min(number, int(left[length]) // each)
            offset = capacity - room
            if whole:
                place(length, whole * each, sequence, each, offset)
                free[room - each * length].append((sequence, whole))
            if whole < number:
                rest = int(left[length])
                if rest:
                    place(length, rest, sequence + whole, rest, offset)
                    free[room - rest * length].append((sequence + whole, 1))
                    whole += 1
                if whole < number:
                    free[room].append((sequence + whole, number - whole))
    return pd.DataFrame(runs, columns=["length", "first", "count", "sequence", "each", "offset"])


def pack(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS, narrow: bool = False) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length, ...), each at most ``capacity`` long.

    Sequences are filled without gaps from offset 0.  Every row gets a place,
    repeated ones too; other columns are kept.  An empty table stays empty.
    With ``narrow``, ``tokens`` comes in 16-bit and leaves in 32-bit integers.
    """
    pieces = saved(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    runs = plan(counts, capacity, groups)
    # All documents stand in one line, by length; a run is found by its first one.
    before = np.cumsum(counts) - counts
    table = {c: runs[c].to_numpy(dtype=np.int64) for c in runs.columns}
    at = before[table["length"]] + table["first"]
    order = np.argsort(at)
    at, table = at[order], {c: v[order] for c, v in table.items()}

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = batch["length"].to_numpy(), batch["_nth"].to_numpy()
            run = np.searchsorted(at, before[length] + nth, side="right") - 1
            i, each = nth - table["first"][run], table["each"][run]
            places = [table["sequence"][run] + i // each, table["offset"][run] + i % each * length]
            columns = dict(zip(batch.schema.names[:-1], batch.columns))
            if narrow:
                columns["tokens"] = pa.array([np.frombuffer(t.as_py(), "<u2").astype("<u4").tobytes() for t in columns["tokens"]], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns.values(), *map(pa.array, places)], [*columns, "sequence_id", "offset"])

    numbered = with_start(pieces, "length", F.lit(1), ["_row"], "_nth").drop("_row")
    numbered = numbered.select(*(c for c in pieces.columns if c != "_row"), "_nth")
    schema = StructType([*numbered.schema.fields[:-1], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.mapInArrow(look_up, schema)


def ranks_path(folder: str | None = None) -> str:
    """The token ranks in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
