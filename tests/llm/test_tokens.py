import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from forecourt.llm.packing import SEQUENCE, pack_documents
from forecourt.llm.token_store import read_documents, read_token_store, write_token_store
from forecourt.llm.tokens import PieceEncoder
from forecourt.llm.unigram_count import PieceCounter, count_tokens, ranked_vocabulary
from tests.llm import cases


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ENCODERS = {name: PieceEncoder(path(name)) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}


@pytest.mark.parametrize("name", ENCODERS)
@settings(deadline=None, max_examples=150)
@given(texts=st.lists(st.text(alphabet=st.sampled_from("abZ 's\n\t.,1é\u00a0\u0301ñ漢<|>") | st.characters(codec="utf-8"), max_size=30), max_size=5))
def test_pieces_give_the_tokenizers_ids(name, texts):
    encoder = ENCODERS[name]
    found = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
    assert found == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def expected_ids(name, text):
    return np.array([*ENCODERS[name].tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()


def test_token_store_round_trip(spark, tmp_path):
    write_token_store(cases.documents(spark), str(tmp_path / "store"), path("word_bpe_49k.json"))
    start = 0
    for r in read_token_store(spark, str(tmp_path / "store")).orderBy("doc_id").collect():
        assert bytes(r["ids"]) == expected_ids("word_bpe_49k.json", cases.texts()[r["doc_id"]])
        assert r["start"] == start and r["n_tokens"] == len(r["ids"]) // 4
        start += r["n_tokens"]
    few = read_documents(spark, str(tmp_path / "store"), [3, 7]).collect()
    assert sorted(r["doc_id"] for r in few) == [3, 7]


def test_packing_uses_every_id_once_without_gaps(spark):
    pieces = pack_documents(cases.documents(spark), path("byte_bpe_50k.json")).collect()
    for doc, text in enumerate(cases.texts()):
        mine = sorted((r for r in pieces if r["doc_id"] == doc), key=lambda r: r["start"])
        assert zlib.crc32(b"".join(bytes(r["ids"]) for r in mine)) == zlib.crc32(expected_ids("byte_bpe_50k.json", text))
    ends = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= SEQUENCE and n & (n - 1) == 0 for n in ends.values())


def test_related_documents_share_sequences_wherever_they_stand(spark):
    known = ENCODERS["byte_bpe_50k.json"].tokenizer.get_vocab()
    words = sorted(w[1:] for w in known if w[0] == "Ġ" and len(w) > 5 and w[1:].isascii() and w[1:].isalpha())
    dice = random.Random(1)
    topics = [words[300 + 5 * i : 305 + 5 * i] for i in range(400)]
    # made-up texts: each topic has one in the first half of the table and one in the second;
    # all are longer than a sequence, so that each is asked for its neighbours
    texts = [" ".join(["", *topic * 200, *dice.choices(words[:300], k=1200)]) for topic in topics * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pieces = pack_documents(docs, path("byte_bpe_50k.json")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    used = [set() for _ in texts]
    for r in pieces:
        used[r["doc_id"]].add(r["sequence_id"])
    assert sum(bool(used[i] & used[i + 400]) for i in range(400)) > 360


def test_unigram_counts_match_the_library(spark):
    vocabulary = ranked_vocabulary(path("piece_bpe_32k.model"))
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    counter = PieceCounter(vocabulary)
    for word in {w for t in cases.texts() for w in (t or "").split()[:300]} | {"漢字x☃☃y", "internationalisation"}:
        assert counter.count(word) == len(model.encode("▁" + word).ids)
    assert count_tokens(cases.with_repeats(spark), vocabulary).where("(n_words = 0) != (n_tokens = 0)").count() == 0


def test_odd_tables(spark, tmp_path):
    for i, docs in enumerate((cases.empty(spark), cases.with_repeats(spark))):
        write_token_store(docs, str(tmp_path / f"{i}"), path("word_bpe_49k.json"))
        assert read_token_store(spark, str(tmp_path / f"{i}")).count() == docs.count()
        tokens = pack_documents(docs, path("byte_bpe_50k.json")).groupBy().sum("length").first()[0] or 0
        assert (tokens > 0) == (i > 0)
