"""Toxicity, mixing, packing and vector search: held-out accuracy, exact round trips and recall."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import mixing, neighbours, packing, toxicity
from tests.llm.helpers import documents, invented_texts, odd_documents


def test_severity_separates_held_out_texts(spark):
    # The insults are made up for the test.
    pick, insults = random.Random(3), ["blorghead", "blorgface", "snurfling"]
    clean = invented_texts(400, 7)
    grade = [pick.choice((0, 0, 1, 2)) for _ in clean]
    texts = [" ".join([t, *pick.choices(insults, k=2 * g)]) for t, g in zip(clean, grade)]
    table = documents(spark, texts)
    grades = spark.createDataFrame([(i, g) for i, g in enumerate(grade) if i % 2] + [(0, None), (None, 1)], "doc_id long, grade int")
    model = toxicity.fit(table, grades)
    found = toxicity.with_severity(table, model).orderBy("doc_id").collect()
    right = [r.toxic == (g > 0) for r, g in zip(found, grade) if r.doc_id % 2 == 0]
    assert np.mean(right) > 0.97
    assert (np.diff(model.thresholds) >= 0).all()


def test_severity_grows_with_the_amount_of_abuse(spark):
    # The insults are made up for the test; labels only tell whether there are any.
    pick, insults = random.Random(4), [f"blorg{x}" for x in "abcdefgh"]
    amount = [pick.choice((0, 0, 1, 6)) for _ in range(600)]
    texts = [" ".join([t, *pick.sample(insults, n)]) for t, n in zip(invented_texts(600, 8), amount)]
    labels = spark.createDataFrame([(i, int(n > 0)) for i, n in enumerate(amount) if i % 2], "doc_id long, grade int")
    table = documents(spark, texts)
    found = toxicity.with_severity(table, toxicity.fit(table, labels)).where("doc_id % 2 = 0").collect()
    mean = [np.mean([r.severity for r in found if amount[r.doc_id] == n]) for n in (0, 1, 6)]
    assert mean[0] < 0.2 < 0.7 < mean[1] < mean[2] - 0.3


def test_toxicity_without_labels_rejects_nothing(spark):
    odd = odd_documents(spark).withColumn("toxic", F.lit(1))
    model = toxicity.fit(odd, spark.createDataFrame([], "doc_id long, grade int"))
    found = toxicity.with_severity(odd, model)
    assert found.count() == odd.count() and found.where("toxic").count() == 0


def test_targets_stop_at_three_times_the_size(spark):
    table = spark.createDataFrame([(100, 5.0), (1000, 2.0), (900, 1.0), (0, 5.0)], "source_size long, weight double")
    found = {r.source_size: r.target for r in mixing.targets(table).collect()}
    assert found == pytest.approx({100: 300.0, 1000: 1700 * 2 / 3, 900: 1700 / 3, 0: 0.0})


def test_small_sources_meet_their_targets_too(spark):
    texts = invented_texts(180, 3, 150)
    table = documents(spark, texts).withColumn("source", F.format_string("s%02d", F.col("doc_id") % 60))
    rows = mixing.saved(mixing.sized(table), "sized")
    sources = mixing.ranked_sources(rows)
    words = F.sum((F.col("to") - F.col("from")) * F.col("times")).alias("taken")
    found = mixing.mix(rows, sources).join(rows, "row").groupBy("source").agg(words).join(sources, "source").collect()
    assert len(found) == 60 and all(abs(r.taken - r.target) <= 1 + r.source_size / 50 for r in found)


def test_permutation_reaches_every_index_once():
    for size in (1, 2, 3, 17, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 42)) == list(range(size))


def test_the_mix_meets_its_targets_and_is_repeatable(spark):
    table = documents(spark, invented_texts(300, 2, 400))
    rows = mixing.saved(mixing.sized(table), "sized")
    sources = mixing.ranked_sources(rows)
    taken = mixing.mix(rows, sources, block=32)
    assert sorted(map(tuple, taken.collect())) == sorted(map(tuple, mixing.mix(rows, sources, block=32).collect()))
    words = F.sum((F.col("to") - F.col("from")) * F.col("times"))
    for r in taken.join(rows, "row").groupBy("source").agg(words.alias("taken")).join(sources, "source").collect():
        assert abs(r.taken - r.target) <= 64
    assert taken.join(rows, "row").groupBy("row", "size").agg(words.alias("taken")).where("taken > 3 * size").count() == 0


def test_mixed_texts_are_parts_of_their_documents(spark):
    texts = invented_texts(60, 4, 300)
    for r in mixing.mixed_documents(documents(spark, texts), block=16).collect():
        assert r.text in texts[r.doc_id] and r.n_chars == len(r.text)
    assert mixing.mixed_texts("a  b c", [(0, 2, 1), (2, 3, 2)]) == ["a  b c", "c"]
    odd = odd_documents(spark).withColumn("size", F.lit(1))
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns and {r["size"] for r in mixed.collect()} == {1}
    assert mixing.mixed_documents(odd.limit(0)).count() == 0


def test_each_shard_holds_the_blocks_drawn_for_it(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 100)
    table = documents(spark, [*invented_texts(60, 4, 300), ""])
    sources = mixing.ranked_sources(mixing.sized(table))
    drawn = mixing.slots(sources, 16).join(sources, "source_id").groupBy("source", "shard").count().collect()
    words = F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("words")
    mixed = mixing.mixed_documents(table, block=16, sharded=True)
    found = {(r.source, r.shard): r.words for r in mixed.groupBy("source", "shard").agg(words).collect()}
    assert len({r.shard for r in drawn}) > 2 and set(found) == {(r.source, r.shard) for r in drawn}
    # Only the last block of a source may be shorter, and it is taken three times at most.
    assert all(16 * (r["count"] - 3) < found[r.source, r.shard] <= 16 * r["count"] for r in drawn)
    assert sum(found.values()) == mixing.mixed_documents(table, block=16).agg(words).first().words


def test_tokens_and_places_survive_a_round_trip(spark):
    texts = [*invented_texts(80, 1, 900), "  two  spaces\n\n  x \t", "it's 'quoted' <|endoftext|> ünï 𝔘", "nul \0 here", "word " * 9000, "", None]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    table = documents(spark, texts)
    found = packing.pack(packing.cut_documents(table, packing.ranks_path())).toPandas()
    narrow = packing.pack(packing.cut_documents(table, packing.ranks_path(), narrow=True), narrow=True).toPandas()
    key = ["doc_id", "piece", "length", "tokens"]
    assert narrow.sort_values(key[:2])[key].to_numpy().tolist() == found.sort_values(key[:2])[key].to_numpy().tolist()
    for doc_id, pieces in found.sort_values("start").groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(pieces["tokens"]), "<u4").tolist() == ids
        assert (pieces["length"].iloc[1:] == 2048).all() and (pieces["start"] == pieces["length"].cumsum() - pieces["length"]).all()
    ordered = found.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ends - ordered["length"] == ordered["offset"]).all() and ends.max() <= 2048
    assert found["sequence_id"].nunique() <= 1.03 * found["length"].sum() / 2048 + 1


def test_a_plan_places_every_document(spark):
    lengths = np.random.default_rng(0).lognormal(6.5, 0.8, 5000).astype(int).clip(1, 2048)
    runs = packing.plan(np.bincount(lengths, minlength=2049))
    assert runs.groupby("length")["count"].sum().to_dict() == dict(zip(*np.unique(lengths, return_counts=True)))
    assert (runs["sequence"] + (runs["count"] - 1) // runs["each"]).max() + 1 <= 1.02 * lengths.sum() / 2048


def test_packing_takes_odd_rows(spark):
    odd = packing.cut_documents(odd_documents(spark), packing.ranks_path())
    assert packing.pack(odd.withColumn("offset", F.lit("mine"))).count() == odd.count()
    assert packing.pack(odd.limit(0)).count() == 0


def test_vector_search_finds_most_true_neighbours(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 32)).astype("f4")
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 32), (5100, [None] + [1.0] * 31), (5150, [float("nan")] * 32), (5200, [1.0, 2.0]), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows + rows[100:110] + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        true = np.lexsort((np.arange(3000), -score))[:5]
        mine = found[found["query_id"] == query].sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5]
        assert mine["score"].to_numpy() == pytest.approx(unit[mine["vec_id"]] @ unit[query])
        hits += len(set(true) & set(mine["vec_id"]))
    assert hits >= 0.9 * 5 * 60
    assert found[found["query_id"] == 100].sort_values("rank")["vec_id"].tolist() == [101, 102, 103, 104, 105]
    assert set(found["query_id"]) == set(range(0, 3000, 50))
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
