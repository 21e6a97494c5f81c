"""Allow and block rules for web addresses, found through an index of literal tokens.

Each rule is a regular expression that cannot match without certain literal
tokens.  It is filed under the one of them that the fewest addresses hold.
The tokens of an address fetch its candidate rules, and only those are tried.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words in a host name that mark advertising, gambling, fake medicine and adult sites.
BAD_HOST_WORDS = ("ads", "adserver", "banner", "betting", "casino", "doubleclick", "escort", "pills", "poker", "porn",
                  "track", "tracker", "viagra", "warez", "xxx")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is tried on host and path; ``tokens`` are in every address it matches.

    Of several rules that fit, the one with the highest ``rank`` and then the
    longest ``name`` decides.
    """

    name: str
    action: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 1


def site_rule(site: str, action: str) -> Rule:
    """A rule for a host with all its subdomains, and for paths that start as in ``site`` (``host/path``)."""
    whole = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", site.lower())
    return Rule(site, action, r"^(?:[^/]*\.)?\Q" + site + r"\E", tuple(whole))


def host_word_rule(word: str, action: str = "block") -> Rule:
    """A rule for hosts that hold a word between dots or hyphens; rules for sites come first."""
    return Rule(f"*{word}*", action, rf"^(?:[^/]*[.-])?\Q{word}\E(?:[.-]|/|$)", (word,), 0)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    """Rules as a table (rule, action, pattern, tokens, rank)."""
    return spark.createDataFrame([(r.name, r.action, r.pattern, list(r.tokens), r.rank) for r in rules],
                                 "rule string, action string, pattern string, tokens array<string>, rank int")


def judged(pages: DataFrame, rules: DataFrame | list[Rule], otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``rank`` and ``verdict`` to pages (url, ...).

    Rules come as a list or as a table like that of ``rule_table``, which may
    be of any size.

    Each different address is judged once, however often it occurs.  Where no
    rule fits, as for null and empty addresses, ``rule`` and ``rank`` are null
    and the verdict is ``otherwise``.  All rows and other columns are kept;
    columns of these names are replaced.
    """
    address = F.concat(host_of(F.col("url")), path_of(F.col("url")))
    tokens = F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))
    urls = pages.select("url").where("url is not null").distinct().select("url", address.alias("address"), F.explode(tokens).alias("token"))
    listed = rules if isinstance(rules, DataFrame) else rule_table(pages.sparkSession, rules)
    filed = saved(listed.withColumn("token", F.explode("tokens")).drop("tokens"), "rules")
    held = urls.join(filed.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = F.min_by(F.struct("token", "action", "pattern", "rank"), F.struct(F.coalesce("n", F.lit(0)), "token"))
    index = saved(filed.join(held, "token", "left").groupBy("rule").agg(rarest.alias("x")).select("rule", "x.*"), "rules")
    best = (urls.join(index, "token").where(F.expr("address rlike pattern")).groupBy("url")
            .agg(F.max(F.struct("rank", F.length("rule").alias("length"), "rule", "action")).alias("_best")))
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "rank", "verdict")]
    return (pages.select(*columns).join(best, "url", "left")
            .select(*columns, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "_best.rule", "_best.rank",
                    F.coalesce("_best.action", F.lit(otherwise)).alias("verdict")))
