"""Small made-up documents with the odd rows that every corpus operator must take."""

import random

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, anchor string, cluster long"


def prose(seed, n=120):
    dice = random.Random(seed)
    return " ".join(dice.choice(WORDS) for _ in range(n))


def texts():
    base = prose(1)
    near = [base.replace(f" {base.split()[i]} ", " changed ", 1) for i in (20, 60, 90)]
    return [
        base, base.replace(" ", "  \n", 3), *near, prose(2), prose(3, 3000), None, "", " \t\n", "one", "One", "a b c d",
        "!!! 123", prose(4) + " " + base, "é" * 300, "ab" * 200, None, prose(2), "é\u00a0 x漢字", prose(5, 20_000),
    ]


def documents(spark):
    """Columns beyond doc_id and text have names that operators use inside."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 5 else None, 0, "x", "y", i) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def with_repeats(spark):
    """The documents, some rows again, and rows without an id."""
    docs = documents(spark)
    return docs.unionByName(docs.where("doc_id < 4")).unionByName(docs.where("doc_id in (0, 7)").selectExpr("cast(null as long) doc_id", *docs.columns[1:]))
