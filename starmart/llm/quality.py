"""Quality rules: a table of thresholds, compiled into one projection without user functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import words

WINDOW = 5
# Very frequent words of some languages.
STOP_WORDS = {
    "en": ("the", "and", "of", "to", "in", "is", "that", "it", "was", "for", "on", "are", "with", "as", "at", "be", "this", "have", "by"),
    "de": ("der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht", "ein", "eine"),
    "fr": ("le", "la", "les", "de", "et", "des", "un", "une", "du", "que", "est", "pour", "dans", "par", "sur", "pas", "qui"),
    "es": ("el", "los", "las", "y", "en", "del", "se", "por", "con", "para", "una", "su", "al", "lo"),
}
# (statistic, least value, greatest value) of a text worth keeping; None is no bound.
RULES = (
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.3),
    ("marks_per_word", None, 0.5),
    ("stop_word_share", 0.01, None),
    ("repeated_line_share", None, 0.5),
)


def _named(value: Column, use) -> Column:
    """``use`` of a value that is worked out once; inside list functions it would be worked out for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(found: Column, window: int = WINDOW) -> Column:
    """How many words stand in a run of ``window`` words that occurs at least twice in the text."""
    size = F.size(found)
    runs = F.when(size >= window, F.transform(F.sequence(F.lit(0), size - window),
                                              lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(window)))))

    def covered(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["run"] == x["run"], F.lit(False))
        starts = F.sort_array(F.array_compact(F.transform(ordered, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["at"]))))
        return F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("sum")), lambda state, at: F.struct(
            (at + window).alias("end"), (state["sum"] + at + window - F.greatest(state["end"], at)).alias("sum")), lambda state: state["sum"])

    ordered = lambda all_runs: F.sort_array(F.transform(all_runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    # Most texts repeat nothing, which is cheaper to see than to sort.
    return F.coalesce(_named(runs, lambda all_runs: F.when(F.size(F.array_distinct(all_runs)) < F.size(all_runs),
                                                           _named(ordered(all_runs), covered))), F.lit(0))


def measured(documents: DataFrame) -> DataFrame:
    """Counts and ratios of each text (text, ...) beside the other columns; null text has no words.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line of the text.  The share of
    stop words, in any case, counts one more than there are, so that a short text
    without any is not judged by chance.  It is null, and no rule applies to
    it, where ``lang`` names a language without a list or none; tables
    without that column count as written in the languages of STOP_WORDS.
    """
    text = F.coalesce("text", F.lit(""))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *(name for name, *_ in RULES))
    columns = [c for c in documents.columns if c not in names]
    stop_words = sorted({w for some in STOP_WORDS.values() for w in some})
    listed = F.col("lang").isin(*STOP_WORDS) if "lang" in documents.columns else F.lit(True)
    split = documents.select(*columns, words(F.col("text")).alias("_words"), listed.alias("_listed"),
                             F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    n = F.greatest(F.col("n_words"), F.lit(1))
    counted = split.select(
        *columns, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^!?]++", "")).alias("_marks"),
        F.when(F.col("_listed"), F.size(F.filter("_words", lambda w: F.lower(w).isin(*stop_words)))).alias("_stop"),
        F.size("_lines").alias("_n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"))
    return counted.select(
        *columns, *names[:5], (F.col("word_chars") / n).alias("mean_word_chars"), (F.col("n_symbols") / n).alias("symbols_per_word"),
        (F.col("_marks") / n).alias("marks_per_word"), ((F.col("_stop") + 1) / n).alias("stop_word_share"),
        (F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))).alias("repeated_line_share"))


def passes(rules=RULES) -> Column:
    """One condition for a whole table of thresholds, over the columns of ``measured``; what is null passes."""
    verdict = F.lit(True)
    for name, least, greatest in rules:
        if least is not None:
            verdict = verdict & F.coalesce(F.col(name) >= least, F.lit(True))
        if greatest is not None:
            verdict = verdict & F.coalesce(F.col(name) <= greatest, F.lit(True))
    return verdict
