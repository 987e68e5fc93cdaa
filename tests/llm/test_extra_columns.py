"""Extra columns named like the operators' own pass through every stage; all texts are made up for the tests."""

import pytest

from hydrorank.llm import decontamination, mixing, secrets, simhash_dedup, toxicity

NAMES = ["content", "kinds", "secret_spans", "_id", "_content", "_leaked", "others", "document", "row", "draw", "cut", "whole", "chance",
         "copy", "bits", "words", "a.b"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [f"text number {i} of the test with some more words {i * i} and an end" for i in range(40)] + [None, "", "token=abcdefghijklmnop1 x"]
    return spark.createDataFrame([(i, t, "xx", f"s{i % 3}", *[f"{n}{i}" for n in NAMES]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` string" for n in NAMES))


def test_values_come_out_unchanged(spark, docs):
    benchmark = spark.createDataFrame([(1, "text number 7 of the test with some more words 49 and an end")], "item_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    for kept in (secrets.mask_secrets(docs), simhash_dedup.keep_first(docs), decontamination.keep_clean(docs, benchmark),
                 toxicity.keep_clean(docs, toxicity.fit(docs, labels), 1.1), mixing.mix(docs)):
        assert kept.columns[:len(docs.columns)] == docs.columns
        rows = kept.collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in NAMES)
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert len(masked) == 43 and "abcdefghijklmnop1" not in masked[42]
