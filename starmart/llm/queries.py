"""The text operators applied to the tables of a folder: functions of (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import credentials, filter_audit, infill, licenses, lines, main_text, mixing, neighbours, packing, quality, simhash, toxicity, urls


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.cut_documents(_table(spark, source_dir, "documents"), packing.ranks_path())
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix to target weights per source takes, and for which output shards."""
    rows = mixing.saved(mixing.sized(_table(spark, source_dir, "documents").select("doc_id", "source", "text"))
                        .drop("text"), "sized")
    sources = mixing.ranked_sources(rows)
    taken = mixing.mix(rows, sources, sharded=True).groupBy("row").agg(
        F.sum((F.col("to") - F.col("from")) * F.col("times")).alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards"))
    return (rows.join(taken, "row", "left")
            .join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source",
                    F.coalesce("shards", F.array().cast("array<long>")).alias("shards")))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, up to one word."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(documents)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def abuse_grades(labels: DataFrame) -> DataFrame:
    """Whether each labelled document is abusive, as a grade of 0 or 1; null labels stay null."""
    return labels.select("doc_id", F.col("toxic").alias("grade"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The expected severity of abuse in every document, and whether it counts as toxic."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(documents, abuse_grades(_table(spark, source_dir, "labels")))
    return toxicity.with_severity(documents, model).drop("text")


# Which parts of which sites may be used.
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the address of each page is allowed, and the site rule that says so."""
    rules = [urls.site_rule(*r) for r in SITE_RULES] + [urls.host_word_rule(w) for w in urls.BAD_HOST_WORDS]
    found = urls.judged(_table(spark, source_dir, "pages").select("page_id", "url"), rules)
    given = F.when(F.col("rank") == 1, F.col("rule"))
    return found.select("page_id", "host", "path", given.alias("rule"), "verdict", F.col("rule").alias("decided_by"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The places of credentials in every document; each document counts as a repository of its source."""
    texts = _table(spark, source_dir, "documents").select(
        "doc_id", "text", F.col("source").alias("owner"), F.col("doc_id").alias("repository"))
    found = credentials.find_secrets(texts)
    number = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(number(kind) for kind, *_ in credentials.BASE), F.sha2(credentials.listed(F.col("base")), 256).alias("base_sha256"),
                        credentials.listed(F.col("spans")).alias("spans"), "live")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts for every document, and whether it passes the quality rules."""
    found = quality.measured(_table(spark, source_dir, "documents").select("doc_id", "text", "lang"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                        (~failed & quality.passes()).alias("kept"), *(name for name, *_ in quality.RULES))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.nearest(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.scan(_table(spark, source_dir, "documents").select("doc_id", "text")).drop("text")


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five filters remove from each source, at every step of all their orders."""
    return filter_audit.audit(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extracted(_table(spark, source_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def infilling_checksums(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is cut for learning to fill gaps, with checksums of the result and of the text restored from it."""
    found = infill.transformed(_table(spark, source_dir, "documents").select("doc_id", "text"))
    checksum = lambda text, name: F.sha2(text, 256).alias(name)
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", checksum(F.col("output"), "output_sha256"),
                        checksum(infill.restored(F.col("output"), F.col("form")), "restored_sha256"))
