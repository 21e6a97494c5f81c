"""Main text of pages, the filter audit and the fill-in-middle transformation against plain Python."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from starmart.llm import filter_audit, infill, main_text
from tests.llm.helpers import documents, invented_texts, odd_documents

BODY = "<h1>Head</h1><p>First <b>part</b>y &amp; more.<br>Next<p>Short.</p><ul><li>One</li><li>Two</li></ul>"
TEXT = "Head First party & more. Next Short. One Two"
LONG = "A long sentence that could well belong to an article, if only its length counted, which it does not do here. "

# Invented pages, each with the article above and different things around it.
PAGES = {
    "menu, header and footer": f"<body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><article>{BODY}</article><footer>{LONG}</footer>",
    "notices and sidebar": f"<div id='cookie-notice'>{LONG}</div><main>{BODY}</main><aside>{LONG}</aside><div class=Sidebar>{LONG}</div>",
    "comments and adverts inside": f"<article class='has-comments'>{BODY}<div class=adBox>{LONG}</div><section id=comments><p>{LONG}</section></article>",
    "form inside": f"<article>{BODY}<form><label>{LONG}</label><button>Send</button></form></article>",
    "form around": f"<form id=page><div role=navigation>{LONG}</div><main>{BODY}</main></form>",
    "script and style": f"<title>No</title><style>p > b {{}}</style><article>{BODY}<script>var x = '</p>{LONG}';</script></article>",
    "article header": f"<article><header class=entry-header>{BODY}</header></article>",
    "cut off": f"<article>{BODY}<p cla",
}


def test_only_the_article_is_kept():
    tree = main_text.trained()
    assert {name: main_text.main_text(page, tree) for name, page in PAGES.items()} == dict.fromkeys(PAGES, TEXT)


def test_density_decides_where_a_page_marks_nothing():
    page = (f"<ul><li><a>Home</a><li><a>About us</a></ul><h2>Head</h2><p>{LONG}<p>Yes.<p>{LONG}"
            "<table><tr><td><a>Older news</a><td><a>More</a></table>")
    assert main_text.main_text(page, main_text.trained()) == " ".join(f"Head {LONG} Yes. {LONG}".split())


def test_held_out_blocks_are_classified_by_a_tree_that_never_saw_their_page():
    pages = main_text.labelled_pages()
    hits = Counter()
    for i, (page, labels) in enumerate(pages):
        tree = main_text.trained(pages[:i] + pages[i + 1:])
        hits.update(main_text.is_main(tree, known) == bool(label) for known, label in zip(main_text.features(page), labels))
    assert hits[True] >= 0.85 * hits.total()


@pytest.mark.parametrize("page", ["<p>" * 100_000, "<!--" * 100_000, "<div>" * 50_000 + "</p>" * 50_000, "<a '" * 50_000, "&" * 100_000])
def test_broken_pages_of_any_length_are_read_once(page):
    main_text.main_text(page, main_text.trained())


def test_pages_keep_their_rows_and_columns(spark):
    rows = [(1, f"<article>{BODY}</article>", "x"), (1, f"<article>{BODY}</article>", "x"), (2, None, None), (None, "", "y")]
    found = main_text.extracted(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert found.columns == ["page_id", "text"]
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [(0, ""), (1, TEXT), (1, TEXT), (2, "")]


def audit_by_hand(rows, labels):
    """The audit, one document and one order at a time."""
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    fails = {}
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc_id] = source or "", {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id > first[text]}
    found = {(part, "".join(order), step + 1): Counter() for part, _ in fails.values() for order in permutations("ABCDE") for step in range(5)}
    by_filter = Counter()
    for doc_id, (part, failing) in fails.items():
        quality, toxic = labels.get(doc_id, (None, None))
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order):
                removed = failing[name] and not gone
                found[part, "".join(order), step + 1].update({
                    "kept": not gone and not failing[name], "removed": removed, "redundant": failing[name] and gone,
                    "unique_fails": failing[name] and sum(failing.values()) == 1,
                    "good_lost": removed and quality == 1, "toxic_lost": removed and toxic == 1})
                by_filter[part, name] += removed
                gone = gone or failing[name]
    for (part, order, step), counts in found.items():
        counts["shapley"] = by_filter[part, order[step - 1]]
    return found


def test_the_audit_equals_one_document_at_a_time(spark):
    texts = [*invented_texts(60, most=120), "", None, "", "A B C", "a #b", "a #b", "ÄÖ", *["same text"] * 5]
    rows = [(i * 7 % 101, text, [None, "", "x", "y"][i % 4]) for i, text in enumerate(texts)]
    labels = {i: (i % 3 % 2, i % 5 % 2) for i in range(0, 101, 2)}
    found = filter_audit.audit(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                               spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int"))
    names = found.columns[3:]
    expected = {key: tuple(int(counts[n]) for n in names) for key, counts in audit_by_hand(rows, labels).items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == expected


def test_words_with_equal_hashes_get_columns_of_their_own(monkeypatch, spark):
    # With hashes this short, many of the words share one.
    monkeypatch.setattr(filter_audit, "_signed", lambda number: number & 15)
    assert len(filter_audit.shared_columns(documents(spark, invented_texts(5)))) > 10
    monkeypatch.undo()
    texts = [b"a b a c", b"", b"b b b"]
    whole = [filter_audit.xxhash.xxh3_128_intdigest(w) for w in (b"a", b"b")]
    shard = filter_audit.matrix(texts, {whole[0]: 1 << 64, whole[1]: (1 << 64) + 1})
    assert (list(shard.row_sums()), list(shard.row_entries())) == ([4, 0, 3], [3, 0, 1])
    assert shard.columns[-1] == (1 << 64) + 1


def test_the_audit_takes_odd_rows_and_empty_tables(spark):
    odd, labels = odd_documents(spark), spark.createDataFrame([(1, None, 1), (1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(odd.withColumn("fails", F.lit("mine")), labels).where("filter_order = 'EABCD' and step = 1")
    assert found.agg(F.sum("kept"), F.sum("removed"), F.sum("toxic_lost")).first() == (odd.count() - 2, 2, 1)
    assert filter_audit.audit(odd.limit(0), labels).count() == 0


def test_units_and_cuts_equal_a_plain_split():
    pick = random.Random(1)
    unit = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    for _ in range(2000):
        text = "".join(pick.choices("ab \t\n\x0b\x85é<", k=pick.randrange(12)))
        numbers = tuple(pick.randrange(1 << 32) for _ in range(4))
        n, form, prefix, middle, output = infill.transform(text, numbers, infill.Rates(100, 50))
        units = unit.findall(text)
        assert n == len(units)
        if not text:
            assert (form, output) == ("plain", "")
            continue
        a, b = sorted(x % (n + 1) for x in numbers[:2])
        one, two, three = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        assert (prefix, middle) == (len(one), len(two))
        assert output == (f"<S>{three}<P>{one}<M>{two}" if form == "spm" else f"<P>{one}<S>{three}<M>{two}")


def test_every_text_is_restored(spark):
    texts = [*invented_texts(200), "", None, " ", "with <M> inside", "ends in <", " lead and trail \n"]
    found = infill.transformed(documents(spark, texts).withColumn("form", F.lit("mine")), rates=infill.Rates(90, 50))
    rows = found.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert all(r.back == (texts[r.doc_id] or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and len(rows) == len(texts)
    odd = odd_documents(spark)
    assert infill.transformed(odd).count() == odd.count() and infill.transformed(odd.limit(0)).count() == 0
