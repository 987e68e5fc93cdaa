"""Source divergence against a plain count; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from hydrorank.llm import divergence, queries

SCHEMA = "doc_id long, text string, lang string, source string, term int, times int"


def plain(rows, top=200):
    """The whole report from Python integers; ``rows`` are (text, lang, source)."""
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        uses[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    found = []
    for lang in {g[0] for g in uses}:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        groups = {s: uses[lang, s] for l, s in uses if l == lang}
        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (total + len(kept)) for t in kept}
        whole, own = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for source, count in groups.items():
            p = own[source]
            pairs = [(s, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for s, q in own.items() if s != source]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if count[t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                found += [(lang, source, part, item, value, i) for i, (item, value) in enumerate(ordered, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    stems = ["".join(draw.choices("abcdeé日", k=draw.randint(1, 22))) for _ in range(900)]
    out = [(" ".join(draw.choices(stems[:900 - 200 * (i % 3)], k=draw.randint(0, 60))).title() + f" 5{i},x-y_z q", ["xx", "yy"][i % 2],
            "hot" if i % 3 else f"s{i % 7}") for i in range(300)]
    return out + [(None, None, None), ("", "zz", "a"), ("once", "zz", "b"), ("long" * 40_000, "xx", "hot"), out[5], out[5],
                  (out[5][0], None, "hot"), ("WORD word", "xx", "É")]


def test_report_equals_a_plain_one(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(i, *r, 1, 2) for i, r in enumerate(rows)], SCHEMA).repartition(5)
    want = plain(rows)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == want
    monkeypatch.setattr(divergence, "PREFIX_BYTES", (1, 4, 9))
    monkeypatch.setattr(divergence, "CELLS", 500)
    monkeypatch.setattr(divergence, "TEXT_AT_ONCE", 1000)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == want


def test_rare_prefixes_are_dropped(spark, rows, monkeypatch):
    """Words under prefixes of too few documents aren't counted at all at the later levels."""
    docs = spark.createDataFrame([(i, *r, 1, 2) for i, r in enumerate(rows)], SCHEMA)
    kept = divergence._frequent_prefixes(docs.na.fill("", ["lang", "source"]), 3, None, 3)
    seen = defaultdict(set)
    for i, (text, lang, _) in enumerate(rows):
        for word in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            seen[lang or "", word.encode()[:3]].add(i)
    assert int(sum(int(b).bit_count() for b in kept[1].value)) == sum(len(d) >= 3 for d in seen.values())


def test_large_counts_stay_exact():
    import numpy as np
    times = np.array([10 ** 13, 3, 0])
    assert divergence._shares(times, 10 ** 13 + 3, 3).tolist() == [1 + 10 ** 9 * (t + 1) // (10 ** 13 + 6) for t in times.tolist()]


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_report_of_a_folder(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, queries.source_divergence(spark, odd).collect())) == plain([tuple(r) for r in docs])
