import re
from collections import Counter

import pytest

from forecourt.llm.host_reputation import judge_urls
from forecourt.llm.language import held_out, predict_language, train_language_model
from forecourt.llm.mixing import mix_sources, source_targets
from forecourt.llm.quality_ledger import BASE_POLICY, FULL_POLICY, ablation, quality_ledger
from tests.llm import cases


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_ledger_measures_match_plain_python(spark):
    texts = [*cases.texts(), "a b c a b c a b c\nx|y\nx|y\n \n", "a a a a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_ledger(docs).collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == measured(texts[r["doc_id"]])


def test_ablation_counts_what_only_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,)], "failed long")
    found = {r["rule"]: (r["n_failed"], r["n_only_this_rule"]) for r in ablation(ledger, BASE_POLICY).collect()}
    assert found == {"few_words": (2, 1), "repeated_words": (3, 2)}
    assert FULL_POLICY.mask & BASE_POLICY.mask == BASE_POLICY.mask


def test_targets_stop_at_three_times_a_source():
    targets = source_targets({"b": 10, "a": 1000, None: 90}, (1, 2, 3))
    assert targets["b"] == 30 and targets[None] == 270 and sum(targets.values()) == pytest.approx(1100)


def test_mix_reaches_targets_and_repeats_itself(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i * 7 % 90), f"s{i % 4}") for i in range(4000)], "doc_id long, text string, source string")
    mixed = mix_sources(docs, (1, 2, 3))
    for r in mixed.groupBy("source").agg({"taken": "sum", "target": "max"}).collect():
        assert r["sum(taken)"] == pytest.approx(r["max(target)"], rel=0.01)
    again = mix_sources(docs.repartition(7), (1, 2, 3))
    assert sorted(mixed.select("doc_id", "taken").collect()) == sorted(again.select("doc_id", "taken").collect())


def test_url_rules_and_reputation(spark):
    bad = [(i, f"http://bad.shop.org/{i}") for i in range(60)]
    good = [(i, f"http://good{i % 9}.example.com/{i}") for i in range(60, 400)]
    # made-up addresses for the rules
    ruled = [(900, "https://Sub.a.net/x?y#z"), (901, "x://example.net/en/1"), (902, "x://a.net"), (903, None), (904, "no url"), (905, "x://notexample.net.org/fr/?q")]
    pages = spark.createDataFrame(bad + good + ruled, "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i >= 60), 0) for i in range(400)], "doc_id long, quality int, toxic int")
    found = {r["page_id"]: r for r in judge_urls(pages, labels, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).collect()}
    assert found[0]["verdict"] == "block" and found[100]["verdict"] == "allow"
    assert [found[i]["rule"] for i in range(900, 906)] == ["net/", "example.net/en/", None, None, None, "org/fr/"]
    assert (found[900]["host"], found[900]["path"], found[903]["host"], found[904]["path"]) == ("sub.a.net", "/x", "", "")
    assert judge_urls(pages.limit(0), labels.limit(0), ["net/"], []).count() == 0


def test_strangers_share_no_domain(spark):
    from pyspark.sql import functions as F

    from forecourt.llm.host_reputation import _domain_and_suffix

    expected = {
        "10.0.1.2": ("10.0.1.2", "10.0.1.2"), "a.b.com:8080": ("b.com", "com"), "x.gov.uk": ("x.gov.uk", "gov.uk"), "y.x.com.mx": ("x.com.mx", "com.mx"),
        "me.blog.host.io": ("me.blog.host.io", "blog.host.io"), "a.b.de": ("b.de", "de"), "co.uk": ("co.uk", "co.uk"), "local": ("local", "local"), "": ("", ""),
    }
    hosts = spark.createDataFrame([(h,) for h in expected], "host string")
    found = hosts.select("host", *_domain_and_suffix(F.col("host"), ["blog.host.io"])).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == expected


def test_languages_are_told_apart_on_unseen_documents(spark):
    words = {"en": "the and of that with from which", "de": "der und die das nicht mit eine", "fr": "le les des une dans pour avec"}
    rows = [(i, " ".join(words[lang].split()[(i * k) % 7] for k in range(1, 30)), lang) for i in range(300) for lang in [list(words)[i % 3]]]
    docs = spark.createDataFrame([*rows, (1000, None, "en"), (1001, "12 !", None)], "doc_id long, text string, lang string")
    model = train_language_model(docs.where(~held_out()))
    found = predict_language(docs.where(held_out() | (docs.doc_id >= 1000)), model, ("doc_id", "lang")).collect()
    assert all(r["lang_pred"] == r["lang"] and 0.5 < r["score"] <= 1 for r in found if r["doc_id"] < 1000)
    assert all(r["lang_pred"] == "und" for r in found if r["doc_id"] >= 1000)
    assert {r["lang_pred"] for r in predict_language(docs, train_language_model(docs.limit(0))).collect()} == {"und"}


@pytest.mark.parametrize("operator", [quality_ledger, lambda d: mix_sources(d, (1, 2)), lambda d: predict_language(d, train_language_model(d))])
def test_odd_tables(spark, operator):
    assert operator(cases.empty(spark)).count() == 0
    docs = cases.with_repeats(spark)
    assert operator(docs).count() == docs.count()
