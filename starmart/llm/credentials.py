"""Credentials in text, told apart from copied examples by who owns them.

An example key from a manual turns up in the texts of many owners; a working
one belongs to a single owner.  Candidates are therefore hashed, and for each
hash the whole corpus is counted: in how many repositories and of how many
owners it occurs.  One that very many repositories of a single owner hold is an
example as well: a template's, say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import saved

# (kind, pattern, group that holds the secret, its least length)
BASE = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 18),
    ("hex", r"([0-9a-f]{16,}+)", 1, 16),
)
# Kinds that count only when they belong to one owner.
OWNED = (
    ("bearer", r"(?i:bearer)\x20+([A-Za-z0-9+/_.=-]+)", 1, 20),
    ("prefixed", r"\b((?:gh[pousr]|xox[abprs]|sk|pk|rk|glpat)[_-][A-Za-z0-9_-]+)", 1, 20),
    ("signed", r"\b(eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+)", 1, 30),
)

# In more repositories than that, a secret is taken for an example, whoever owns them.
REPOSITORIES = 20


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches (start, rank, end, kind, secret) from left to right, places in code points, without short secrets.

    What lies between the matches and the matches themselves add up to the
    places.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"))
    empty = F.array().cast("array<struct<start:int,end:int,secret:string>>")
    placed = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("found")), lambda state, part: F.when(
        part["match"].isNull(), state).otherwise(F.struct(
            (state["at"] + F.length(part["gap"]) + F.length(part["match"])).alias("at"),
            F.when(F.length(part["secret"]) < least, state["found"]).otherwise(F.concat(state["found"], F.array(F.struct(
                (state["at"] + F.length(part["gap"])).alias("start"),
                (state["at"] + F.length(part["gap"]) + F.length(part["match"])).alias("end"),
                part["secret"].alias("secret"))))).alias("found"))), lambda state: state["found"])
    rank = [k for k, *_ in BASE + OWNED].index(kind)
    return F.transform(placed, lambda x: F.struct(x["start"], F.lit(rank).alias("rank"), x["end"], F.lit(kind).alias("kind"),
                                                  F.xxhash64(x["secret"]).alias("secret")))


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def find_secrets(texts: DataFrame) -> DataFrame:
    """Secrets in texts (doc_id, repository, owner, text): doc_id, ``base``, ``spans`` and ``live``.

    ``base`` holds all matches of the base kinds and ``spans`` also those of
    other kinds whose secret is no widely copied example.  ``live`` is the
    number of spans with such a secret: one owner has it, in at most
    REPOSITORIES repositories.  Spans
    are (start, rank, end, kind, secret), in order; the secret is a hash.
    Null text has none; a null owner or repository counts as one more.  Every
    row gives a row.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = {kind: spans(text, kind, *rest) for kind, *rest in BASE + OWNED}
    found = saved(texts.select("doc_id", F.xxhash64("repository").alias("repository"), F.xxhash64("owner").alias("owner"),
                               F.monotonically_increasing_id().alias("row"),
                               F.sort_array(F.concat(*(kinds[k] for k, *_ in BASE))).alias("base"),
                               F.concat(*(kinds[k] for k, *_ in OWNED)).alias("owned")), "secrets")
    each = found.select("row", "repository", "owner", F.explode(F.concat("base", "owned")).alias("span"))
    # Counting the different owners first leaves one row for each owner of a secret, however often it is copied.
    owners = (each.select("span.secret", "owner", "repository").distinct().groupBy("secret")
              .agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")))
    copied = owners.where((F.col("owners") > 1) | (F.col("repositories") > REPOSITORIES)).select("secret")
    single = each.withColumn("secret", F.col("span.secret")).join(copied, "secret", "left_anti")
    single = single.groupBy("row").agg(F.collect_list("span").alias("single"))
    none = F.array().cast(found.schema["owned"].dataType)
    single = found.join(single, "row", "left").withColumn("single", F.coalesce("single", none))
    return single.select("doc_id", "base", F.sort_array(F.concat("base", F.array_intersect("owned", "single"))).alias("spans"),
                         F.size("single").alias("live"))
