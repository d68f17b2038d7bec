"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character two- and three-grams, hashed into a fixed
number of buckets. The document frequencies cover all learning documents; the
weights are fitted on a bounded sample of them with the follow-the-regularised-
leader update and elastic-net penalties, which leaves most weights at zero.
Another part of the sample sets the temperature that makes scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from forecourt.llm.hashing import mix, text_chunks

BUCKETS = 1 << 15
#: Learning documents per language in the sample that fits the weights (about; chosen by a hash of their id).
SAMPLE_PER_LANGUAGE = 400
NO_LANGUAGE = "und"
_SCALE = 100.0
#: Share of labels taken to be wrong when scores are calibrated; keeps them below 1 where languages never mix.
_DOUBT = 0.005

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = [c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 else 32 for c in range(128)]
_GRAM = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def gram_buckets(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """For each text, the buckets of its character two- and three-grams, one for each place.

    A-Z and accented capitals of Latin-1 are lower-cased; other ASCII characters than
    letters count as spaces.
    """
    for _, data, offsets in text_chunks(column):
        first = (data & 0xC0) != 0x80
        starts = np.flatnonzero(first)
        padded = np.concatenate([data, np.zeros(4, dtype=np.uint8)])
        letters = _FOLD[data[starts]].astype(np.uint64)
        for k in (1, 2, 3):
            more = padded[starts + k]
            wide = data[starts] >= (0xC0, 0xE0, 0xF0)[k - 1]
            capital = wide & (k == 1) & (data[starts] == 0xC3) & (more < 0x9F)
            letters = np.where(wide, (letters << np.uint64(8)) | (more + 32 * capital.astype(np.uint8)), letters)
        bounds = np.searchsorted(starts, offsets)
        two = letters[:-1] * _GRAM[0] + letters[1:] * _GRAM[1]
        three = two[:-1] + letters[2:] * _GRAM[2]
        two, three = ((mix(x) >> np.uint64(49)).astype(np.int32) for x in (two, three))
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.concatenate([two[start : max(start, end - 1)], three[start : max(start, end - 2)]])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, a row of weights per bucket (IDF included), a bias and a temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, buckets: np.ndarray) -> np.ndarray:
        scores = self.bias + (self.weights[buckets].mean(axis=0) if len(buckets) else 0)
        scores = np.exp((scores - scores.max()) / self.temperature)
        return scores / scores.sum()


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for buckets in gram_buckets(batch.column(0)):
                found[:-1] += np.bincount(buckets, minlength=BUCKETS) > 0
                found[-1] += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["bucket", "n"])

    sums = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(BUCKETS + 1, dtype=np.int64)
    totals[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return totals[:-1], int(totals[-1])


def _sample(learning: DataFrame) -> pa.Table:
    """lang, part (0 to 1), and the n-gram counts of about SAMPLE_PER_LANGUAGE documents each."""
    counts = {r["lang"]: r["count"] for r in learning.groupBy("lang").count().collect()}
    if not counts:
        return pa.table({"lang": pa.array([], pa.string())})
    share = F.create_map(*(x for lang, n in counts.items() for x in (F.lit(lang), F.lit(SAMPLE_PER_LANGUAGE / n))))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    chosen = learning.select("lang", "text", place.alias("place"), share[F.col("lang")].alias("share")).where("place < share")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(b, return_counts=True) for b in gram_buckets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("part"), *(pa.array([f[i].tolist() for f in found], pa.list_(pa.int32())) for i in (0, 1))],
                names=["lang", "part", "buckets", "counts"],
            )

    rows = chosen.select("lang", "text", (F.col("place") / F.col("share")).alias("part"))
    return rows.mapInArrow(count, "lang string, part double, buckets array<int>, counts array<int>").toArrow()


def _follow_regularised_leader(
    rows: list[tuple[int, np.ndarray, np.ndarray]], languages: int,
    rate: float = 0.5, l1: float = 0.02, l2: float = 0.1, epochs: int = 5,
) -> np.ndarray:
    """Weights (buckets and a last row for the bias, by language) after FTRL-proximal passes."""
    z, n = np.zeros((BUCKETS + 1, languages)), np.zeros((BUCKETS + 1, languages))

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((1 + np.sqrt(n[at])) / rate + l2))

    dice = np.random.default_rng(0)
    for _ in range(epochs):
        for k in dice.permutation(len(rows)):
            language, at, x = rows[k]
            w = weights(at)
            scores = x @ w
            chances = np.exp(scores - scores.max())
            chances /= chances.sum()
            chances[language] -= 1
            slope = x[:, None] * chances
            more = n[at] + slope**2
            z[at] += slope - (np.sqrt(more) - np.sqrt(n[at])) / rate * w
            n[at] = more
    return weights(slice(None))


def train_language_model(learning: DataFrame) -> LanguageModel | None:
    """Fit on rows with doc_id, text and lang; NULL in lang is left out. None if nothing is left."""
    learning = learning.select("doc_id", "text", "lang").where("lang is not null")
    sample = _sample(learning)
    if not sample.num_rows:
        return None
    frequencies, total = _document_frequencies(learning.select("text"))
    idf = np.log((1 + total) / (1 + frequencies)) + 0.1
    languages = sorted(set(sample["lang"].to_pylist()))
    order = np.lexsort((sample["part"].to_numpy(), np.array(sample["lang"].to_pylist())))
    fit, check = [], []
    for row in sample.take(order).to_pylist():
        at, counts = np.array(row["buckets"], dtype=np.int64), np.array(row["counts"], dtype=float)
        x = counts / max(1.0, counts.sum()) * idf[at] * _SCALE
        (check if row["part"] > 0.8 else fit).append((languages.index(row["lang"]), np.append(at, BUCKETS), np.append(x, 1.0)))
    w = _follow_regularised_leader(fit or check, len(languages))
    scored = [(language, x @ w[at]) for language, at, x in check or fit]

    def loss(temperature: float) -> float:
        return sum(
            np.logaddexp.reduce(s / temperature) - ((1 - _DOUBT) * s[language] + _DOUBT * s.mean()) / temperature
            for language, s in scored
        )

    temperature = min(np.geomspace(0.1, 10, 81), key=loss)
    return LanguageModel(languages, w[:-1] * idf[:, None] * _SCALE, w[-1], float(temperature))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, model: LanguageModel | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with lang_pred and score (probability of that language).

    Texts that are NULL or have no letter are ``und`` with score 0, as are all if there is
    no model. Every row is judged on its own text alone.
    """
    kept = [F.col(name).alias(f"{i}") for i, name in enumerate(keep)]
    rows = docs.select(F.struct(*kept).alias("kept"), "text", has_letter(F.col("text")).alias("letter"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for letter, buckets in zip(batch.column(2).to_pylist(), gram_buckets(batch.column(1)), strict=True):
                chances = model.probabilities(buckets) if letter and model else None
                names.append(NO_LANGUAGE if chances is None else model.languages[int(chances.argmax())])
                scores.append(0.0 if chances is None else float(chances.max()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["kept", "lang_pred", "score"]
            )

    schema = StructType([rows.schema["kept"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    judged = rows.mapInArrow(predict, schema)
    return judged.select(*(F.col(f"kept.{i}").alias(name) for i, name in enumerate(keep)), "lang_pred", "score")


def held_out() -> Column:
    """Whether a document is kept from learning: one in four, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
