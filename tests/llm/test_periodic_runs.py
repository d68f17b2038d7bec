import random
import re

import numpy as np
import pytest

from forecourt.llm.periodic_runs import WaveletTree, periodic_runs, runs_report
from tests.llm import cases


def _runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _periodic_texts():
    """Made-up texts over few words, with stretches that repeat."""
    dice, texts = random.Random(3), []
    for _ in range(150):
        words = [f"w{dice.randrange(dice.choice([1, 2, 4]))}" for _ in range(dice.choice([5, 20, 90]))]
        root = words[: dice.randint(1, len(words) // 2)]
        texts.append(" ".join(words + root * dice.randint(0, 6) + root[: dice.randint(0, len(root))] + words))
    return texts


@pytest.fixture(scope="module")
def texts():
    return [*cases.texts(), *_periodic_texts(), "a " * 20_000, "\n".join([cases.prose(9, 40)] * 7)]


def test_runs_match_a_search_of_all_periods(spark, texts):
    texts = [t for t in texts if len(t or "") < 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as runs", "2 as start")
    found = {r["doc_id"]: r for r in periodic_runs(docs.repartition(3)).collect()}
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words)
        assert [tuple(r) for r in found[doc]["runs"]] == sorted(runs, key=lambda r: (r[0], r[2]))
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[doc]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
        assert found[doc]["n_words"] == len(words)


def test_report_names_the_longest_run(spark, texts):
    docs = spark.createDataFrame([(1, "a " * 20_000), (2, "x y " * 6 + "c d e " * 4), (3, "plain")], "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:6] for r in runs_report(docs).collect()}
    assert found == {1: (1, 0, 20_000, 1, 20_000_000), 2: (2, 0, 12, 2, 6000), 3: (0, None, None, None, None)}


def test_odd_tables(spark):
    assert periodic_runs(cases.empty(spark)).count() == 0
    docs = cases.with_repeats(spark)
    assert periodic_runs(docs).count() == docs.count()


def test_range_successor():
    dice = np.random.default_rng(1)
    values = dice.permutation(300)
    low, high = np.sort(dice.integers(0, 301, (2, 2000)), axis=0)
    least = dice.integers(0, 301, 2000)
    expected = [min([v for v in values[a:b] if v >= x], default=300) for a, b, x in zip(low, high, least, strict=True)]
    assert WaveletTree(values).successor(low, high, least).tolist() == expected
