"""Line removal and SimHash groups against brute force."""

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import components, lines, simhash
from tests.llm.helpers import documents, invented_texts, odd_documents


def near(a, b):
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1:]


def test_lines_go_if_an_earlier_one_is_within_one_word(spark):
    texts = ["\n".join(invented_texts(6, seed, 14)) for seed in (1, 2, 3, 1, 4)] + [None, "", "short line\n\nshort line\n\nshort lines"]
    table = documents(spark, texts)
    found = {r.doc_id: r for r in lines.without_repeated_lines(table, min_words=4).collect()}
    seen = []
    for doc_id, text in enumerate(texts):
        removed = []
        for i, line in enumerate((text or "").split("\n")):
            words = line.split(" ")
            if any(words == x or min(len(words), len(x)) >= 4 and near(words, x) for x in seen if line):
                removed.append(i)
            seen.append(words)
        assert sorted(found[doc_id].removed_lines) == removed
        kept = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in removed)
        assert found[doc_id].text == kept


def test_running_totals_of_long_lines(spark, monkeypatch):
    monkeypatch.setattr(lines, "STRETCH", 7)
    numbers = np.random.default_rng(2).integers(-2**63, 2**63, 40)
    for size in (0, 1, 7, 8, 14, 40):
        table = spark.createDataFrame([([int(x) for x in numbers[:size]],)], "x array<long>")
        expected = [int(np.bitwise_xor.reduce(numbers[:i])) if i else 0 for i in range(size)]
        assert table.select(lines._before(F.col("x")).alias("x")).first().x == expected


def test_short_lines_go_only_if_they_are_equal(spark):
    texts = ["All rights reserved\n\nOne", "Two\n \t\r\n\nAll rights reserved", "No rights reserved\n \t\r\nTwo\nTwo"]
    found = lines.without_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [texts[0], "Two\n \t\r\n", "No rights reserved\n \t\r"]
    assert [sorted(r.removed_lines) for r in found] == [[], [3], [2, 3]]


def test_line_removal_takes_odd_rows(spark):
    odd = odd_documents(spark).withColumns({c: F.lit("mine") for c in ("id", "digest", "removed_lines")})
    found = lines.without_repeated_lines(odd)
    assert {(r.id, r.digest) for r in found.collect()} == {("mine", "mine")}
    assert found.count() == odd.count() and found.columns == odd.columns
    assert lines.without_repeated_lines(odd.limit(0)).count() == 0


def groups(prints, ids, bits):
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= bits
    smallest = ids.copy()
    while True:
        new = np.array([smallest[row].min() for row in linked])
        if (new == smallest).all():
            return smallest
        smallest = new


def test_trie_join_links_all_close_fingerprints(spark, monkeypatch):
    pick = np.random.default_rng(5)
    centres = pick.integers(0, 2**64, 30, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in pick.choice(64, pick.integers(0, 5), replace=False))) for _ in range(600)]
    prints = np.unique(np.array([centres[i % 30] ^ f for i, f in enumerate(flips)]))
    for bits, cell in ((3, 20_000), (3, 8), (2, 50), (0, 50)):
        monkeypatch.setattr(simhash, "CELL", cell)
        table = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
        found = {r.node: r.component for r in components.components(simhash.close_fingerprints(table, bits)).collect()}
        signed = prints.view(np.int64)
        assert [found.get(int(x), int(x)) for x in signed] == groups(prints, signed, bits).tolist()


def test_documents_are_grouped_by_their_smallest_id(spark):
    texts = [t + " tail" * 40 for t in invented_texts(60)] + ["", None, "THE same Words here", "the same words here"]
    found = simhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    prints = np.array([simhash.fingerprint(t) for t in texts])
    assert [r.fingerprint for r in found] == prints.tolist()
    assert [r.component_id for r in found] == groups(prints.view(np.uint64), np.arange(len(texts)), 3).tolist()


def test_fingerprint_hashes_like_the_database_function(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("the same words"))).first()
    assert simhash.fingerprint("The same\n words") == row[0] and simhash.fingerprint(" ") == 0


def test_one_document_of_each_group_stays(spark):
    odd = odd_documents(spark)
    kept = simhash.one_of_each(odd)
    assert sorted((r.doc_id or 0, r.text[:12]) for r in kept.collect()) == [
        (0, "no id here"), (1, "another text"), (1, "one two thre"), (2, ""), (4, odd.where("doc_id = 4").first().text[:12]), (5, "ünï çødé 𝔘 t")]
    assert kept.columns == odd.columns
    assert simhash.one_of_each(odd.limit(0)).count() == 0


def test_different_documents_stay_without_ids_of_their_own(spark):
    texts = ["red green blue", "one two three four", "seven eight nine", "red green blue"]
    for ids in ([None] * 4, [7] * 4, [None, 7, 7, 3]):
        table = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        kept = simhash.one_of_each(table).collect()
        assert sorted(r.text for r in kept) == sorted(set(texts))
        assert ids[3] != 3 or (3, "red green blue") in map(tuple, kept)
