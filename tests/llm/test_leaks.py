import re

from forecourt.llm.decontamination import find_leaks
from tests.llm import cases


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _leaks(text, items):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        item_words = _words(item_text)
        size = min(10, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found |= {str(item)} if item is not None else set()
    return len(words), len(hit), sorted(found)


ITEMS = [
    (1, cases.prose(1)[40:200]), (10, cases.prose(1)[100:300]), (2, "One"), (3, "a, B c"), (4, cases.prose(77)), (5, None), (6, " ?! "),
    (7, "é  x漢字"), (None, cases.prose(3, 3000)[:90]), (1, cases.prose(1)[40:200]), (8, " ".join(["same"] * 12)), (9, "one !!! 123"),
]


def test_leaks_match_a_scan_of_all_windows(spark):
    texts = [*cases.texts(), " ".join(["same"] * 30), "xx " + cases.prose(1)[60:190] + " yy", "B C a b c", "w1 w2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as words", "2 as item_id", "3 as place")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string").selectExpr("*", "4 as words", "5 as doc_id")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in find_leaks(docs, benchmark).collect()}
    assert found == {i: _leaks(text, ITEMS) for i, text in enumerate(texts)}


def test_repeated_rows_and_empty_tables(spark):
    docs, benchmark = cases.with_repeats(spark), spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_leaks(docs, benchmark).collect()
    assert len(found) == docs.count()
    assert {(r["n_words"], r["n_hit"]) for r in found if r["doc_id"] is None} == {_leaks(cases.texts()[i], ITEMS)[:2] for i in (0, 7)}
    assert find_leaks(cases.empty(spark), benchmark).count() == 0
    assert {r["n_hit"] for r in find_leaks(docs, benchmark.limit(0)).collect()} == {0}


def test_a_passage_that_every_document_holds(spark):
    passage = cases.prose(5, 40)
    docs = spark.range(3000).selectExpr("id doc_id", f"concat('own', id, ' ', '{passage}', ' own', id) text")
    found = find_leaks(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {(r["n_words"], r["n_hit"]) for r in found.collect()} == {(42, 40)}
