"""From raw documents to packed training sequences, stage by stage.

Every stage gets what the one before it kept, and all but the last return the
columns of ``documents``: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import lines, mixing, packing, queries, simhash, toxicity
from starmart.llm.tables import WORD, beside, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely abusive than not, by a model fitted to the labelled ones.

    Null and empty texts stay; repeated rows stay or go together.
    """
    model = toxicity.fit(docs, queries.abuse_grades(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return beside(docs, lambda documents: toxicity.with_severity(documents, model).where("not toxic"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and documents of which no word is left.

    Documents without repeated lines stay as they are, null and empty ones too.
    """
    changed = F.size("removed_lines") > 0
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return beside(docs, lambda documents: lines.without_repeated_lines(documents)
                  .where(~changed | F.col("text").rlike(WORD)).withColumn("n_chars", n_chars))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest doc_id.

    Null and empty texts are near duplicates of each other; a null doc_id comes last.
    """
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until each source has its target share of all words.

    Texts without words stay; a null source is one of its own.
    """
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of 2048 tokens.

    A null or empty text is one token, and repeated rows are packed repeatedly.
    """
    return packing.pack(packing.cut_documents(docs, packing.ranks_path(), narrow=True), narrow=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is saved before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
