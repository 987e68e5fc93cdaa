"""Packing against the tokenizer and the rules of a sequence; all texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hydrorank.llm import packing, queries

SCHEMA = "doc_id long, text string, part int, ids int"


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def tokenizer(definition):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition)


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check_packed(pieces, want, window):
    """Every id is in one piece, sequences have no gaps, and padding is small; returns the share of padding."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    assert documents.keys() == want.keys()
    for doc_id, own in documents.items():
        own.sort(key=lambda p: p["start"])
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:i]) for i in range(len(own))]
        assert {p["doc_tokens"] for p in own} == {sum(p["length"] for p in own)} == {len(want[doc_id])}
        for p in own:
            assert p["ids_crc32"] == zlib.crc32(np.array(want[doc_id][p["start"]:p["start"] + p["length"]], "<u4").tobytes())
    padded = 0
    for own in sequences.values():
        own.sort(key=lambda p: p["offset"])
        size = sum(p["length"] for p in own)
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:i]) for i in range(len(own))] and size <= window
        padded += 0 if size & (size - 1) == 0 else window - size
    return padded / (padded + sum(map(len, want.values())))


def rows_of(packed):
    return [{**r.asDict(), "length": len(r.ids) // 4, "ids_crc32": zlib.crc32(r.ids)} for r in packed.collect()]


@pytest.mark.parametrize("window", [64, 2048])
def test_every_id_is_packed_once(spark, definition, tokenizer, window):
    draw = random.Random(8)
    texts = [" ".join(draw.choices(["word", "Other,", "don't", "x1y2", "été!", "日本語", "a.b", "…"], k=draw.randint(0, 400))) for _ in range(300)]
    texts += [None, "", " \n\t ", "long " * 60_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(7)
    pieces = rows_of(packing.pack(docs, definition, window))
    assert check_packed(pieces, {i: ids_of(tokenizer, t) for i, t in enumerate(texts)}, window) < 0.12 * 64 / window


def test_encoder_equals_the_tokenizer(definition, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "WORD_MEMORY", 8)
    encoder = packing.WordEncoder(definition)
    texts = ["It's HERE, isn't it?!", "été. É,", "<|endoftext|> a<|endoftext|>, <|startoftext|>", "ΣΑΣ, İx a b c,", "x='s' 's, 12,3 --a-- don't.",
             None, "", "  ", "A" * 900, "\x00 \x85a,\x1c b", "ﬁn Ǆ, ß. ͅ", "a'll, ''s", "x,̸ ≠ ≮."]
    for _ in range(2):
        got = encoder.encode(pa.array(texts, pa.string()))
        assert [g.tolist() for g in got] == [ids_of(tokenizer, t)[:-1] for t in texts]


def test_each_part_of_a_word_is_encoded_once(definition, tokenizer):
    encoder, given = packing.WordEncoder(definition), []

    class Counting:
        def __init__(self, inner):
            self.inner = inner

        def encode_batch_fast(self, texts, **options):
            given.extend(word for text in texts for word in text.split())
            return self.inner.encode_batch_fast(texts, **options)

    encoder.tokenizer, encoder.letters = Counting(encoder.tokenizer), Counting(encoder.letters)
    texts = ["Water water, WATER!! (water) été été, x1", "water. été... Water, x1 x1", None]
    for _ in range(2):
        assert [g.tolist() for g in encoder.encode(pa.array(texts))] == [ids_of(tokenizer, t)[:-1] for t in texts]
    assert sorted(given) == sorted(["water", "(water", ")", "été", "x1", ",", "!!", ".", "..."])


def test_words_with_marks_are_encoded_apart(definition, tokenizer):
    texts = ["İstanbul יִ plain Words élan J̌a ǅ", "ﬁn été ªº ʼn ŉa"]
    got = packing.WordEncoder(definition).encode(pa.array(texts))
    assert [g.tolist() for g in got] == [ids_of(tokenizer, t)[:-1] for t in texts]


def test_long_texts_are_encoded_in_stretches(definition, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "TEXT_BYTES", 40)
    monkeypatch.setattr(packing, "ID_BYTES", 15)
    texts = ["", None, "one two", "three " * 20, "", "four, five", "six", None, "seven eight nine ten", ""]
    for type_ in (pa.string(), pa.large_string()):
        got = list(packing.WordEncoder(definition).encode(pa.array(["x", *texts], type_).slice(1)))
        assert [g.tolist() for g in got] == [ids_of(tokenizer, t)[:-1] for t in texts]
    assert list(packing.WordEncoder(definition).encode(pa.array([], pa.string()))) == []


def test_open_windows_stay_bounded():
    draw, done = random.Random(1), []
    packer = packing.Packer(done.append, 100, 5)
    for i in range(2000):
        packer.add(i, draw.randint(1, 90))
        assert len(packer.held) == len(packer.free) <= 5
    assert all(100 - packing.LEAST_PIECE < sum(length for *_, length in window) <= 100 for window in done)


def test_no_documents(spark, definition):
    assert packing.pack(spark.createDataFrame([], SCHEMA), definition).count() == 0


def test_packing_of_a_folder(spark, odd, tokenizer):
    pieces = [r.asDict() for r in queries.packed_pieces(spark, odd).collect()]
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    assert check_packed(pieces, {r.doc_id: ids_of(tokenizer, r.text) for r in docs}, 2048) < 0.01
