"""Benchmark passages in training documents, by a prefix-filtered join of word shingles.

A benchmark item leaks into a document where ten of its words in a row occur there. Such a
window can only occur where its shingles do, so one of them is enough to look for it: the
one that documents hold least often. The steps are

1. read the documents once and keep the places of shingles that some item has, each with
   the words around it; a bit filter over the items' shingles drops all others at once,
2. count the shingles kept and choose every window's rarest one,
3. join documents and windows on it, keep places where the window fits into the document,
   and compare all words of the window with those around the place.

Everything is a DataFrame expression, and no step is limited by the number of items: a
larger benchmark only makes the filter let more through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.tables import Scratch

#: Words in a window, and in a shingle.
WINDOW, SHINGLE = 10, 3
#: What parts words: ASCII characters other than digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits that the filter has for each shingle of the benchmark, and its least and greatest size in bits.
BITS_PER_SHINGLE, LEAST_BITS, MOST_BITS = 64, 1 << 16, 1 << 26


def words(text: str) -> Column:
    """The words of a text, with A-Z in lower case; an empty array for NULL."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS)
    return F.array_remove(parts, "")


def _shingle(words: str, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(F.col(words), at + i) for i in range(size)])


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every window of every item: its words as one phrase, and its shingles with their offsets."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    cut = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, window))).alias("words")).distinct()
    size = F.least(F.size("words"), F.lit(SHINGLE))
    placed = cut.select(
        "item_id", F.array_join("words", " ").alias("phrase"), F.size("words").alias("length"), size.alias("shingle_words"),
        "words", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("offset"),
    )
    # missing words change nothing in a hash, so shorter items have shorter shingles
    return placed.select("item_id", "phrase", "length", "shingle_words", "offset", _shingle("words", F.col("offset"), SHINGLE).alias("shingle"))


def _filter_places(shingle: Column, bits: int) -> list[Column]:
    return [shingle.bitwiseAND(F.lit(bits - 1)), F.shiftrightunsigned(shingle, 32).bitwiseAND(F.lit(bits - 1))]


def _bit_filter(windows: DataFrame, bits: int) -> DataFrame:
    """One row: an array of 64-bit words in which two bits are set for every shingle."""
    places = windows.select(F.explode(F.array(*_filter_places(F.col("shingle"), bits))).alias("place"))
    known = places.groupBy((F.col("place") / 64).cast("long").alias("id")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("set")
    )
    full = windows.sparkSession.range(bits // 64).join(known, "id", "left")
    return full.agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("set", F.lit(0)).alias("set"))))["set"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of every document stems from benchmark items, and from which.

    An item leaks where ``window`` of its words in a row, or all if it has fewer, occur in a
    document. Returns doc_id, n_words, n_hit (words inside such an occurrence) and items (the
    ids of the items found, as sorted text). A NULL text has no words. Rows are judged one by
    one, so repeated rows and NULL ids keep their own result. Items without an id mark words
    but are not listed; items without words are found nowhere. Other columns are left out.
    """
    scratch = Scratch(docs.sparkSession, "leaks")
    windows = scratch.keep(_windows(benchmark, window), "windows")
    sizes = sorted(r[0] for r in windows.select("shingle_words").distinct().collect())
    shingles = windows.select(F.count_distinct("shingle")).first()[0]
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_SHINGLE * shingles).bit_length()))
    bit_filter = _bit_filter(windows, bits).scalar()

    def known(shingle: Column) -> Column:
        first, second = (F.getbit(bit_filter[F.shiftright(place, 6)], place.bitwiseAND(F.lit(63))) == 1 for place in _filter_places(shingle, bits))
        return first & second

    # The place behind the last word stands for the document itself, so the outer explode adds no row. For a
    # plain one, Spark would split each text twice to see whether it has words.
    texts = docs.select(F.col("doc_id"), F.xxhash64("text").alias("text_hash"), F.array_append(words("text"), F.lit("")).alias("words"))
    places = texts.select("*", F.posexplode_outer("words").alias("place", "word"))
    here = {size: _shingle("words", F.col("place"), size) for size in sizes}
    end = F.size("words") - 1
    kept = F.col("place") == end
    for shingle in here.values():
        kept = kept | known(shingle)
    before = F.greatest(F.col("place") - (window - 1), F.lit(0))
    seen = scratch.keep(
        places.where(kept).select(
            "doc_id", "text_hash", "place", end.alias("n_words"), before.alias("from"),
            F.slice("words", before + 1, F.lit(2 * window - 1)).alias("around"),
            F.array(*here.values()).cast("array<bigint>").alias("shingles"),
        ),
        "seen",
    )
    rows = seen.where("place = n_words").select("doc_id", "text_hash", "n_words")
    found = seen.where("place < n_words").withColumn("shingle", F.explode("shingles"))

    counts = found.groupBy("shingle").agg(F.count("*").alias("rows"))
    rarest = windows.join(counts, "shingle", "left").groupBy("item_id", "phrase", "length").agg(
        F.min(F.struct(F.coalesce("rows", F.lit(0)).alias("rows"), "shingle", "offset")).alias("rarest")
    )
    wanted = rarest.where("rarest.rows > 0").select("item_id", "phrase", "length", "rarest.shingle", "rarest.offset")

    start = F.col("place") - F.col("offset")
    phrase = F.array_join(F.slice("around", F.col("start") - F.col("from") + 1, F.col("length")), " ")
    leaks = found.join(wanted, "shingle").withColumn("start", start).where(
        (F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.col("n_words"))
    ).where(phrase == F.col("phrase")).select("doc_id", "text_hash", "item_id", "start", (F.col("start") + F.col("length")).alias("end"))

    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    leaking = leaks.withColumn("fresh", fresh).groupBy(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).agg(
        F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")
    )
    same = rows["doc_id"].eqNullSafe(leaking["leak_id"]) & (rows["text_hash"] == leaking["leak_hash"])
    return rows.join(leaking, same, "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
