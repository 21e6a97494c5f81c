"""Removal of repeated and nearly repeated lines across a corpus, by a deletion-neighbourhood join.

Two lines are near when one word added, removed or replaced makes them equal.
Every line gives hashed keys for each of its words left out, one that knows
where the gap is and one that does not:

* Lines with an equal key for a known gap differ in the word there at most.
* A line whose own hash equals another's key without a gap lacks one word of it.

Lines are never paired with all others that share a key: only the earliest of
each kind counts.  Before that, equal lines are made one, and lines that share
neither half with another are set aside, because one edit leaves a half alone.
Short lines go only if they are equal: one word is too much of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import saved

# In shorter lines, such as headings and by-lines, another word makes another line: only equal ones repeat.
MIN_WORDS = 10
LINE = ["line_a", "line_b"]
DOC = ["_id", "_digest"]
# Words whose running totals are worked out in one list.
STRETCH = 256
GAP, SHORTER, WHOLE = 0, 1, 2


def _keyed(documents: DataFrame) -> DataFrame:
    """Documents with the columns of DOC, which order them and tell different ones apart."""
    return documents.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), "_digest": F.xxhash64("text")})


def _filled(line: Column) -> Column:
    """Whether a line has more than white space; blank lines only part paragraphs."""
    return F.ltrim(line, F.lit(" \t\v\f\r")) != ""


def _long(line: Column, min_words: int) -> Column:
    """Whether a line has at least ``min_words`` words, which single spaces separate."""
    return F.substring_index(line, " ", min_words - 1) != line


def _lines(documents: DataFrame) -> DataFrame:
    """All lines but blank ones: DOC, line number, ``plain`` text and its two hashes."""
    lines = _keyed(documents.select("doc_id", "text")).select(*DOC, F.posexplode(F.split("text", "\n")).alias("line", "plain"))
    return lines.where(_filled(F.col("plain"))).withColumns({"line_a": F.xxhash64("plain"), "line_b": F.xxhash64(F.lit(1), "plain")})


def _halves(min_words: int) -> list[Column]:
    """Hashes of the first and last half: for the line's own number of words, and as if it had one word less.

    They are null for lines of fewer than ``min_words`` words.
    """
    halves = []
    for length in ("words", "words - 1"):
        half = f"cast(floor(({length}) / 2) as int)"
        halves += [F.expr(f"xxhash64(0, {length}, substring_index(plain, ' ', {half}))"),
                   F.expr(f"xxhash64(1, {length}, substring_index(plain, ' ', {half} - ({length})))")]
    return [F.when(F.col("words") >= min_words, half).alias(f"half_{i}") for i, half in enumerate(halves)]


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _named(value: Column, use) -> Column:
    """``use`` of a value that is worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _before(values: Column) -> Column:
    """For each of some numbers, the exclusive or of those before it.

    The result is a list that grows by copying, so a long one is put together
    from stretches: the time grows little faster than the number of words.
    """
    none = F.lit(0).cast("long")

    def plain(some: Column) -> Column:
        start = F.struct(none.alias("now"), F.array().cast("array<long>").alias("all"))
        return F.aggregate(some, start, lambda state, x: F.struct(
            _xor(state["now"], x).alias("now"), F.concat(state["all"], F.array(state["now"])).alias("all")))

    def joined(stretches: Column) -> Column:
        return F.flatten(F.zip_with(stretches, plain(F.transform(stretches, lambda s: s["now"]))["all"],
                                    lambda s, start: F.transform(s["all"], lambda x: _xor(x, start))))

    starts = F.sequence(F.lit(1), F.size(values), F.lit(STRETCH))
    return F.when(F.size(values) <= STRETCH, plain(values)["all"]).otherwise(
        _named(F.transform(starts, lambda at: plain(F.slice(values, at, STRETCH))), joined))


def _keys(words: Column) -> Column:
    """All keys (key, kind) of a line.

    A line's hash is the exclusive or of its words' hashes, each taken with
    its place.  Leaving out word i takes its hash away and moves all later
    words up by one place; ``moved`` holds what that changes before word i.
    """
    xor = _xor
    hashes = F.transform(words, lambda w, i: F.struct(F.xxhash64(i, w).alias("own"), F.xxhash64(i - 1, w).alias("up")))
    total = lambda rows, name: F.aggregate(rows, F.lit(0).cast("long"), lambda state, x: xor(state, x[name]))
    moved = lambda rows: _named(F.transform(rows, lambda x: xor(x["own"], x["up"])), _before)
    key = lambda value, kind: F.struct(value.alias("key"), F.lit(kind).cast("byte").alias("kind"))

    def of(line: Column) -> Column:
        rows, own, up = line["rows"], line["own"], line["up"]
        return F.concat(
            F.transform(rows, lambda x, i: key(F.xxhash64(i, xor(own, x["own"])), GAP)),
            F.zip_with(rows, line["moved"], lambda x, before: key(xor(xor(up, before), x["up"]), SHORTER)),
            F.array(key(own, WHOLE)))

    # One-element lists give a value a name, so that it is worked out once a line and not once a word.
    lines = F.transform(F.array(hashes), lambda rows: F.struct(
        rows.alias("rows"), total(rows, "own").alias("own"), total(rows, "up").alias("up"), moved(rows).alias("moved")))
    return F.flatten(F.transform(lines, of))


def _near(a: Column, b: Column) -> Column:
    """Whether two lists of words are at most one edit apart, where ``b`` is not the shorter one."""
    at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    rest = lambda words, start: F.slice(words, start, F.size(b) + 1)
    after = F.when(F.size(a) == F.size(b), rest(a, at + 1) == rest(b, at + 1)).otherwise(
        (F.size(a) + 1 == F.size(b)) & (rest(a, at) == rest(b, at + 1)))
    return (at == 0) | after


def near_repeats(documents: DataFrame, different: DataFrame, min_words: int) -> DataFrame:
    """(line_a, line_b) of each different line that is near an earlier one, both of at least ``min_words`` words.

    ``different`` has a row per different line: its hashes, its ``first``
    place in the corpus and the hashes of its halves, null for short lines.
    """
    different = different.where("first.half_0 is not null")
    halves = different.select(*LINE, F.explode(F.array(*(f"first.half_{i}" for i in range(4)))).alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    places = [*DOC, "line"]
    candidates = (different.join(halves.join(shared, "half").select(*LINE).distinct(), LINE, "left_semi")
                  .select(*(f"first.{c}" for c in places)))
    texts = _lines(documents).where(_long(F.col("plain"), min_words)).join(candidates, places, "left_semi").dropDuplicates(places)
    # Sorted partitions are numbered in order, so a smaller rank is an earlier line.
    candidates = saved(texts.orderBy(*places).select(F.monotonically_increasing_id().alias("rank"), *LINE, "plain"), "lines")

    keys = candidates.select("rank", F.explode(_keys(F.split("plain", " "))).alias("x")).select("rank", "x.*")
    earliest = keys.groupBy("key").agg(*(F.min(F.when(F.col("kind") == kind, F.col("rank"))).alias(f"first_{kind}")
                                         for kind in (GAP, SHORTER, WHOLE)), F.count("*").alias("n")).where("n > 1").drop("n")
    other = (F.when(F.col("kind") == GAP, F.col(f"first_{GAP}")).when(F.col("kind") == WHOLE, F.col(f"first_{SHORTER}"))
             .otherwise(F.col(f"first_{WHOLE}")))
    pairs = keys.join(earliest, "key").withColumn("other", other).where("other < rank").select("rank", "other").distinct()
    words = candidates.select("rank", *LINE, F.split("plain", " ").alias("words"))
    others = words.select(F.col("rank").alias("other"), F.col("words").alias("other_words"))
    a, b = F.col("words"), F.col("other_words")
    near = F.when(F.size(a) >= F.size(b), _near(b, a)).otherwise(_near(a, b))
    return pairs.join(words, "rank").join(others, "other").where(near).select(*LINE).distinct()


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents (doc_id, text, ...) without lines that repeat an earlier one; adds ``removed_lines``.

    A line goes if an earlier line of the corpus is equal to it, or one word
    away where both have at least ``min_words`` words; earlier means a smaller
    doc_id (null last) or further up in the same text.  Earlier lines count
    whether they stay or go, so of a chain of lines one word apart only the
    first stays; to judge by lines that stay would take a pass over the
    corpus for every link of the longest chain.  Words are what single
    spaces separate.  Blank lines stay.  ``removed_lines`` lists the numbers of
    removed lines, from 0.  Null text stays null.  Rows equal in doc_id and text are
    one document and keep the same lines.  Other columns are kept.  An
    empty table stays empty.
    """
    words = F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) + 1
    different = _lines(documents).withColumn("words", words).select(*LINE, F.struct(*DOC, "line", *_halves(min_words)).alias("first"))
    different = saved(different.groupBy(*LINE).agg(F.min("first").alias("first")), "lines")
    kept = different.join(near_repeats(documents, different, min_words), LINE, "left_anti")
    kept = kept.groupBy(*(F.col(f"first.{c}").alias(f"_{c}") for c in DOC)).agg(F.collect_list("first.line").alias("_kept"))

    none = F.array().cast("array<int>")
    columns = [c for c in documents.columns if c != "removed_lines"]
    filled = F.array_compact(F.transform(F.split("text", "\n"), lambda line, i: F.when(_filled(line), i)))
    marked = (_keyed(documents.select(*columns)).join(kept, [F.col(c) == F.col(f"_{c}") for c in DOC], "left")
              .withColumn("removed_lines", F.coalesce(F.array_except(filled, F.coalesce("_kept", none)), none)))
    cut = F.transform(F.array(F.struct(F.split("text", "\n").alias("lines"), "removed_lines")), lambda doc: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(doc["lines"]) - 1), doc["removed_lines"]),
                    lambda i: F.get(doc["lines"], i)), "\n"))
    text = F.when(F.size("removed_lines") == 0, F.col("text")).otherwise(F.get(cut, F.lit(0)))
    return marked.select(*(text.alias(c) if c == "text" else F.col(c) for c in columns), "removed_lines")
