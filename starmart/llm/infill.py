"""Fill-in-middle transformation: documents cut in three and reordered, so that a model learns to fill gaps.

One match of the regular expression "any number of units" over the whole text
keeps the end of every unit, which gives their number and both cuts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A unit is a word with the white space before it; white space at the end of a text is one more.
# Nothing that a unit has taken is given back, so the time grows with the length of the text.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = regex.compile("<[PSM]>")
PSM, SPM, PLAIN = "psm", "spm", "plain"
COLUMNS = "n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Rates:
    """How many of a hundred documents are transformed, and how many of those put the suffix first."""

    transformed: int = 50
    suffix_first: int = 80


def draws(seed: int, doc_id: int | None) -> tuple[int, int, int, int]:
    """Four numbers below 2**32 that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4]) for i in (0, 4, 8, 12))


def transform(text: str, numbers: tuple[int, int, int, int], rates: Rates = Rates()) -> tuple[int, str, int | None, int | None, str]:
    """The number of units, the form, the lengths of prefix and middle, and the transformed text."""
    ends = UNITS.fullmatch(text).ends(1)
    n = len(ends)
    if not n or numbers[2] % 100 >= rates.transformed or MARKS.search(text):
        return n, PLAIN, None, None, text
    first, second = sorted(number % (n + 1) for number in numbers[:2])
    a, b = (ends[cut - 1] if cut else 0 for cut in (first, second))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if numbers[3] % 100 < rates.suffix_first:
        return n, SPM, a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, PSM, a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def restored(output: Column, form: Column) -> Column:
    """The text that a transformed output was made from."""
    parts = F.split(output, "<[PSM]>")
    joined = lambda *places: F.concat(*(F.get(parts, F.lit(i)) for i in places))
    return F.when(form == PSM, joined(1, 3, 2)).when(form == SPM, joined(2, 3, 1)).otherwise(output)


def transformed(documents: DataFrame, seed: int = 42, rates: Rates = Rates()) -> DataFrame:
    """The documents (doc_id, text, ...) with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` counts the units of the text; lengths are in code points and null
    for the form ``plain``, in which the output is the text itself.  Texts
    without units or with one of the marks stay plain.  Null text counts as
    empty.  The cuts depend on ``doc_id`` alone: repeated rows are cut alike,
    and so are all rows without an id.  Other columns are kept, except those
    named like a new one.
    """
    new = [c.split()[0] for c in COLUMNS.split(", ")]
    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
    kept = documents.select(*(c for c in documents.columns if c not in new))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [transform(text.as_py() or "", draws(seed, doc_id.as_py()), rates)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, zip(*rows) if rows else [()] * 5, types)],
                                             [*batch.schema.names, *new])

    schema = kept.select("*", *(F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in COLUMNS.split(", "))).schema
    return kept.mapInArrow(cut, schema)
