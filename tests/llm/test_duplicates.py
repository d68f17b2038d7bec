import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from forecourt.llm import near_dedup, repeats
from forecourt.llm.components import connected_components
from forecourt.llm.exact_dedup import exact_groups
from forecourt.llm.near_dedup import near_groups
from forecourt.llm.tables import Scratch
from tests.llm import cases

SPACE = r"[\x20\x09-\x0D]+"


def rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_groups_match_a_plain_grouping(spark):
    groups = defaultdict(list)
    for doc, text in enumerate(cases.texts()):
        groups[re.sub(SPACE, " ", text or "")].append(doc)
    found = rows(exact_groups(cases.documents(spark)))
    for text, docs in groups.items():
        for doc in docs:
            r = found[doc]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(docs), len(docs), doc == min(docs))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def _shingles(text):
    words = [w for w in re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _short_texts():
    """Texts of eight and nine words that differ by a word at either end."""
    words = [cases.prose(seed, 9).split() for seed in range(50, 75)]
    return [" ".join(part) for w in words for part in (w, w[1:], w[:-1])]


@pytest.mark.parametrize("percent", [85, 80])
def test_near_groups_match_all_pairs(spark, percent):
    texts = cases.texts() + _short_texts()
    sets = [_shingles(t) for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= percent * len(one | other):
                    root[a] = root[b] = min(root[a], root[b])
    short = spark.createDataFrame(list(enumerate(_short_texts(), len(cases.texts()))), "doc_id long, text string")
    found = rows(near_groups(cases.documents(spark).select("doc_id", "text").union(short), percent))
    assert [found[i]["component_id"] for i in range(len(sets))] == root
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]


@pytest.mark.parametrize(("percent", "common", "own", "cut"), [(85, 9, 2, 1), (80, 11, 3, 2)])
def test_short_near_copies_are_found_in_a_crowd(spark, percent, common, own, cut):
    """Thousands of texts share a line; some have a copy that lacks their last words."""
    line = [f"line{i}" for i in range(common)]
    crowd = [" ".join(line + [f"own{i}x{k}" for k in range(own)]) for i in range(3000)]
    copies = [text.rsplit(" ", cut)[0] for text in crowd[:100]]
    docs = spark.createDataFrame(list(enumerate(crowd + copies)), "doc_id long, text string")
    found = rows(near_groups(docs, percent))
    assert [found[i]["component_id"] for i in range(3100)] == [*range(3000), *range(100)]


def test_a_shared_template_is_no_cluster(spark, monkeypatch):
    """Texts that share 70% of their shingles are parted before any are compared; near copies among them stay together."""
    monkeypatch.setattr(near_dedup, "COMPARED_BLOCKS", 1)
    template = cases.prose(7, 154).split()
    crowd = [" ".join(template + [f"own{i}x{k}" for k in range(30)]) for i in range(600)]
    texts = crowd + [text.rsplit(" ", 3)[0] for text in crowd[:50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    members = docs.selectExpr("doc_id", "0L as cluster", "180L as n_shingles")
    parts = near_dedup._parted(members, docs, 85, Scratch(spark, "template")).groupBy("cluster").count().collect()
    assert {(r["cluster"], r["count"]) for r in parts} == {(i, 2) for i in range(50)}
    found = rows(near_groups(docs, 85))
    assert [found[i]["component_id"] for i in range(650)] == [*range(600), *range(50)]


def test_links_of_a_large_group_grow_with_its_documents(spark, monkeypatch):
    """Near copies in twelve blocks are tied once each, not once for every other block."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 25)
    text = cases.prose(8, 100).split()
    copies = [" ".join(text[:i % 90] + [f"own{i}"] + text[i % 90 + 1 :]) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    members = docs.selectExpr("doc_id", "0L as cluster", "96L as n_shingles")
    links = near_dedup._confirmed(members, docs, 80)
    assert 299 <= links.count() <= 300 + 12 * 11 / 2
    groups = connected_components(links, Scratch(spark, "links"), "groups").collect()
    assert sorted(map(tuple, groups)) == [(i, 0) for i in range(1, 300)]


def test_components_of_paths_and_random_links(spark):
    rng = np.random.default_rng(5)
    path = rng.permutation(200)
    links = [*zip(path, path[1:]), *(200 + rng.integers(0, 300, (200, 2)))]
    root = np.arange(500)
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame([(int(a), int(b)) for a, b in links], "a long, b long"), Scratch(spark, "paths"), "all")
    assert sorted(map(tuple, found.collect())) == [(i, r) for i, r in enumerate(root.tolist()) if i != r]


def test_lists_go_on_across_partitions(spark):
    sketch = bytearray(np.array([5], dtype=np.uint64).tobytes())
    sets = spark.createDataFrame([(i, sketch) for i in range(200)], "doc_id long, sketch binary")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pairs = near_dedup._index_neighbours(sets, 85, Scratch(spark, "lists")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(i, i + 1) for i in range(199)} <= set(map(tuple, pairs))


def _without_repeats(texts):
    seen, result = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        runs = len(re.findall(b"\1+", bytes(gone)))
        result.append((len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone, strict=True) if not g)))
    return result


@pytest.mark.parametrize("together", [20_000, 0])
def test_repeats_match_a_scan_of_all_strings(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)  # 0: every anchor counts as too common for one task
    found = rows(repeats.remove_repeats(cases.documents(spark).repartition(5)))
    for doc, expected in enumerate(_without_repeats(cases.texts())):
        r = found[doc]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == expected


@pytest.mark.parametrize("operator", [exact_groups, near_groups, repeats.remove_repeats])
def test_odd_tables(spark, operator):
    assert operator(cases.empty(spark)).count() == 0
    docs = cases.with_repeats(spark)
    assert operator(docs).count() == docs.count()


def test_sketch_estimate_is_exact_for_small_sets():
    from forecourt.llm.near_dedup import estimated_similarity

    one, other = np.arange(10, dtype=np.uint64), np.arange(5, 15, dtype=np.uint64)
    assert estimated_similarity(one, other) == pytest.approx(5 / 15)
