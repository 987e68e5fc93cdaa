"""Corpus operators against brute force on small rows; all texts, keys and pages are made up for the tests."""

import html
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hydrorank.llm import (components, decontamination, html_text, language_id, lm_scoring, mixing, neighbours, secrets,
                           simhash_dedup, token_counts, toxicity)

DOCS = "doc_id long, text string, lang string, source string, size int"
SYLLABLES = {"xx": ["ba", "do", "ki", "lu"], "yy": ["sch", "ung", "ich", "zen"], "zz": ["eau", "oux", "ent", "ai"]}


def words(draw, lang, n):
    return [draw.choice(SYLLABLES[lang]) + draw.choice(SYLLABLES[lang]) + draw.choice(SYLLABLES[lang]) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Texts in three invented languages, near copies, repeated rows, nulls, blanks and one long text."""
    draw = random.Random(5)
    out = [(i, " ".join(words(draw, ["xx", "yy", "zz"][i % 3], draw.randint(30, 80))), ["xx", "yy", "zz"][i % 3], f"s{i % 4}", i)
           for i in range(240)]
    near = out[3][1].split()
    out += [(300 + i, " ".join([*near, *["more"] * (i > 1)]), "xx", "s0", 0) for i in range(4)]
    return out + [out[7], out[7], (400, None, None, None, 1), (401, "", "xx", None, 1), (402, " \n\t ", None, "s1", 1),
                  (None, out[9][1], "xx", "s2", 1), (403, "ba " * 30_000, "xx", "s3", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100 + i, 999) for i in range(30)] + [(5, 5)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(41)}) == 1 and len({found[100 + i] for i in range(30)} | {found[999]}) == 1
    assert found[0] != found[999]


def test_simhash_groups(docs, rows, empty):
    def plain(text):
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        h = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    got = simhash_dedup.near_duplicates(docs).collect()
    prints = {t: plain(t) for t in {r[1] for r in rows}}
    assert Counter((r.doc_id, int(r.fingerprint, 16)) for r in got) == Counter((r[0], prints[r[1]]) for r in rows)
    group = {p: {p} for p in prints.values()}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    first = {p: min(r[0] for r in rows if r[0] is not None and prints[r[1]] in members) for p, members in group.items()}
    assert all(r.component_id == first[int(r.fingerprint, 16)] for r in got)
    kept = [r.doc_id for r in simhash_dedup.keep_first(docs).collect()]
    assert sorted(kept) == sorted(set(first.values()))
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_linked_pairs_in_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BLOCK", 16)
    draw = random.Random(1)
    near = {draw.getrandbits(60) for _ in range(50)} | {1 << a | 1 << b for a in range(30) for b in range(a)}
    links = simhash_dedup.near_links(spark.createDataFrame([(x,) for x in near], "bits long"), 4)
    found = {r.node: r.root for r in components.components(links).collect()}
    assert len({found[1 << a | 1 << b] for a in range(30) for b in range(a)}) == 1
    assert all((r.a ^ r.b).bit_count() <= 4 for r in links.collect())


def test_token_counts_match_the_tokenizer(docs, rows, empty):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, model = token_counts.read_vocabulary(path), SentencePieceProcessor(model_file=path)
    got = Counter(tuple(r) for r in token_counts.count_tokens(docs, vocabulary).collect())
    assert got == Counter((r[0], len(model.encode(r[1] or ""))) for r in rows)
    counter = token_counts.TokenCounter(vocabulary)
    for text in ["Hello  world\n\tab é 日本 \x01", "   a ", "▁ ▁a", "aaaaaaaaaaaaa", "🙂🙂x", "x" * 500]:
        assert counter.count(text) == len(model.encode(text))
    assert token_counts.count_tokens(empty, vocabulary).count() == 0


def test_unigram_counts_match_the_tokenizer():
    from tokenizers import Tokenizer, models
    draw = random.Random(2)
    pieces = {p: -draw.randint(1, 6) / 2 for p in
              {*"abc▁", *("".join(draw.choices("abc", k=draw.randint(2, 4))) for _ in range(25)), "▁a", "▁ab"}}
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0, False))
    counter = token_counts.TokenCounter(token_counts.Vocabulary(pieces, "unigram", False))
    for _ in range(200):
        text = "".join(draw.choices("abc", k=draw.randint(1, 12)))
        assert counter.count(text) == len(model.encode("▁" + text).ids), text


def test_toxicity_learns_marked_stems(spark, docs, rows, empty):
    bad = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit(" nastiest nasty nastily"))).otherwise(F.col("text")))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(bad, labels, F.col("doc_id") % 5 != 0)
    got = {r.doc_id: r.score for r in toxicity.score(bad, model).collect()}
    assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(240)) and all(0 <= s <= 1 for s in got.values())
    assert toxicity.keep_clean(bad, model).where("doc_id < 240 and doc_id % 4 = 0").count() == 0
    assert toxicity.score(empty, toxicity.fit(empty, labels.limit(0))).count() == 0


def test_toxicity_learns_short_unspaced_and_many_words(spark, docs):
    """Marks made up for the test: a word of two letters, a word within unspaced text, and 700 different words."""
    plain = [r.text for r in docs.where("doc_id < 240").orderBy("doc_id").collect()]
    marks = [lambda i: " zq zq", lambda i: " 今日坏蛋来了", lambda i: "".join(f" {chr(97 + n % 26)}{chr(97 + n // 26)}q" for n in range(i % 7 * 100, i % 7 * 100 + 100))]
    for mark in marks:
        table = spark.createDataFrame([(i, t + (mark(i) if i % 4 == 0 else "")) for i, t in enumerate(plain)], "doc_id long, text string")
        labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int")
        got = {r.doc_id: r.score for r in toxicity.score(table, toxicity.fit(table, labels, F.col("doc_id") % 5 != 0)).collect()}
        assert all((got[i] >= 0.5) == (i % 4 == 0) for i in range(240))


def test_nearest_examples_are_exact(monkeypatch):
    draw = np.random.default_rng(3)
    rows, terms = np.repeat(np.arange(1500), 4), np.concatenate([np.sort(draw.choice(20, 4, False)) for _ in range(1500)])
    times, idf = draw.integers(1, 5, 6000), draw.random(20) + 1
    for common in (0, 5, 20):
        monkeypatch.setattr(toxicity, "COMMON_TERMS", common)
        index = toxicity.ExampleIndex(rows, terms, times, np.zeros(1500), np.ones(1500), np.arange(1500), idf)
        dense = np.zeros((1500, 20))
        dense[rows, terms] = index._unit(rows, terms, times, 1500)
        found = list(index.nearest(rows[:200], terms[:200], times[:200], 50))
        for i, (cosines, places) in enumerate(found):
            cosine = (dense @ dense[i]).round(9)
            assert np.allclose(cosines, np.sort(cosine)[::-1][:15], atol=1e-8)
            assert np.allclose(cosine[index.ids[places]], cosines, atol=1e-8)


def test_languages(docs, rows, empty):
    model = language_id.fit(docs, F.col("doc_id") % 3 != 5)
    got = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert all(got[r[0]].lang_pred == r[2] for r in rows if r[0] is not None and r[0] < 240)
    assert [got[i].lang_pred for i in (400, 401, 402)] == ["und"] * 3
    assert language_id.predict(docs, language_id.fit(empty)).where("lang_pred <> 'und'").count() == 0


def test_language_model_scores(docs, rows, empty):
    train = F.col("doc_id") % 7 != 2
    got = lm_scoring.score(docs, lm_scoring.fit(docs, train)).collect()
    split = {r[1]: [*(r[1] or "").lower().split(), None] for r in rows}
    seen = Counter(w for r in rows if r[0] is not None and r[0] % 7 != 2 for w in split[r[1]])
    total, distinct = sum(seen.values()), len(seen)
    base = {t: sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in ws) for t, ws in split.items()}
    want = sorted((str(r[0]), len(split[r[1]]), sum(w in seen for w in split[r[1]]), round(base[r[1]], 6)) for r in rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert sum(r.score for r in got) > sum(r.base_score for r in got) and all(r.score <= 0 for r in got)
    assert lm_scoring.score(empty, lm_scoring.fit(empty)).count() == 0


def test_language_model_keeps_every_pair(spark, docs, monkeypatch):
    numbers = np.arange(60_000)
    texts = [(int(i), " ".join(f"w{n}" for n in part), "xx", "s0", 1) for i, part in enumerate(np.split(numbers, 60))]
    table = docs.unionByName(spark.createDataFrame(texts, DOCS))
    model = lm_scoring.fit(table)
    once = lm_scoring._pair_hashes(lm_scoring._word_hashes()(texts[0][1]))
    assert (model.filter.counts(once) >= 1).all()
    want = sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in lm_scoring.score(table, model).collect())
    monkeypatch.setattr(lm_scoring, "TRAVELLING_BYTES", 0)
    large = lm_scoring.fit(table)
    got = lm_scoring.score(table, large).collect()
    assert large.filter is None
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in got) == want


def test_log_frequency_filter_reads_levels():
    grams = np.random.default_rng(4).integers(0, 1 << 63, 20_000).astype(np.uint64) * np.uint64(2) // np.uint64(512) * np.uint64(512)
    levels = np.arange(20_000) % 5 + 1
    table = lm_scoring.LogFrequencyFilter({0: lm_scoring.LogFrequencyFilter.segment(grams, levels)})
    counts, exact = table.counts(grams), lm_scoring._level_count(levels)
    assert (counts >= exact).all() and (counts == exact).mean() > 0.9


def test_benchmark_overlaps(spark, docs, rows, empty):
    draw = random.Random(8)
    items = [(i, " ".join(words(draw, "yy", n))) for i, n in enumerate([8, 15, 40, 60])] + [(9, None), (10, "too short")]
    changed = [w if i % 6 else "changed" for i, w in enumerate(items[2][1].split())]
    extra = [(501, f"ba do {items[0][1]} ki", "xx", "s0", 0), (502, " ".join(changed).upper(), "xx", "s0", 0),
             (503, "x " * 50 + items[3][1].replace(" ", ", "), "xx", "s0", 0), (504, " ".join(items[3][1].split()[::-1]), "xx", "s0", 0)]
    table = docs.unionByName(spark.createDataFrame(extra, DOCS))
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(table, bench).collect()} == {(501, 0), (502, 2), (503, 3)}
    assert decontamination.keep_clean(table, bench).count() == table.count() - 3
    assert decontamination.benchmark_overlaps(empty, bench).count() == 0


def test_benchmark_overlaps_wherever_words_differ(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in (1, 3, 7, 8, 10, 15)]
    texts = [(n, f"before {text} after") for n, text in items if n < 8]
    for n, changes in ((8, 1), (10, 2), (15, 3)):
        texts += [(n, " ".join("other" if i in places else f"w{n}x{i}" for i in range(n))) for places in combinations(range(n), changes)]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)] + [(9999, "w7x0 w7x1 w7x2 other w7x4 w7x5 w7x6")], "doc_id long, text string")
    found = decontamination.benchmark_overlaps(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, n) for i, (n, _) in enumerate(texts)}


def test_neighbours_recall_and_scores(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(600, 16)).astype(np.float32)
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (720, [0.0] * 16), (740, [None] * 16), (760, [float("nan")] * 16)]
    got = neighbours.nearest(spark.createDataFrame(table, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 10).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    hits = [r.vec_id in np.argsort(-exact[r.query_id])[:10] for r in got]
    assert len(got) == 300 and np.mean(hits) >= 0.9
    assert all(abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9 for r in got)


def test_secrets(spark, docs, empty):
    texts = ['é🙂 Token = "abcdefghijkl" end', 'token="password: abcdefghijklmn"', "AKIA" + "X1" * 7 + " AKIASHORT", "0123456789abcdef0",
             "api_key:aaaa api-key=aaaaaaaaaaaaaa", None, "", "secret=" + "deadbeef" * 3, "-----BEGIN RSA PRIVATE KEY-----"]
    rules = secrets.BASE_RULES
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secrets.find_secrets(table.select("doc_id", "text"), rules).select(
        "doc_id", secrets.describe(F.col("secret_spans"), rules).alias("spans")).collect()}
    for i, text in enumerate(texts):
        found = sorted((m.start(), n, m.end()) for n, r in enumerate(rules) for m in re.finditer(r.pattern, text or "") if len(m[r.group]) >= r.least)
        assert got[i] == ",".join(f"{rules[n].kind}:{a}:{b}" for a, n, b in found)
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(table.select("doc_id", "text")).collect()}
    assert masked[0] == 'é🙂 [secret]" end' and masked[5] is None and masked[7] == "[secret]" and masked[8] == "[secret]"
    assert secrets.trigram_query("[0-9a-f]+") == [] and secrets.mask_secrets(empty).count() == 0


def test_page_texts(spark):
    def page(i, article):
        return (f"<html><head><title>t {i}</title><script>'</p>'</script></head><body><nav><a href='/x'>menu {i}</a></nav>"
                f"<div class=\"ad\">buy this now {i}</div><article>{article}</article><footer>&copy; site</footer></body></html>")
    table = [(i, "u", page(i, f"<h1>Head {i}</h1><p>One &amp; two<br>\n three</p><p><b>bold</b>er")) for i in range(60)]
    table += [(100, "u", None), (101, None, ""), (102, "u", page(1, "<p>Text</p><div class='comments'><p>I disagree</p></div><p>End"))]
    pages = spark.createDataFrame(table, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract(pages, html_text.fit(pages)).collect()}
    assert all(got[i] == f"Head {i}\nOne & two three\nbolder" for i in range(60))
    assert got[100] == got[101] == "" and got[102] == "Text\nEnd" and html.unescape("&amp;") == "&"


def test_source_mix(spark, docs, rows, empty):
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(rows)
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight, capped, total = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, set(), sum(sizes.values())
    while True:  # share, stop those above three times their size, share again
        left = total - sum(3 * sizes[s] for s in capped)
        target = {s: 3 * sizes[s] if s in capped else left * weight[s] / sum(weight[o] for o in order if o not in capped) for s in order}
        over = {s for s in order if s not in capped and target[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    taken = Counter()
    for r in mixed:
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source] and 0 <= r.copies <= 3
        taken[r.source] += r["size"] * r.copies
    assert all(abs(taken[s] - target[s]) <= 80 for s in order if s not in ("s3",))
    assert {(r.doc_id, r.copies) for r in mixing.mix(docs.repartition(3)).collect()} == {(r.doc_id, r.copies) for r in mixed}
    assert mixing.mix(empty).count() == 0


def test_copies_follow_each_documents_own_chance(spark):
    """Longer documents are taken more often, each size as often as expected, and targets are still met."""
    draw = random.Random(8)
    rows = [(i, "w " * draw.choice([3, 10, 40, 150]), "xx", draw.choice(["a", "b", "c", None]), 0) for i in range(20_000)]
    rows += [(20_000, None, "xx", "a", 0), (20_001, "", "xx", "empty", 0)]
    runs = [mixing.mix(spark.createDataFrame(rows, DOCS), seed=s).select("doc_id", "source", "size", "target", "expected", "copies").collect()
            for s in (1, 2)]
    for mixed in runs:
        groups, taken = defaultdict(list), Counter()
        for r in mixed:
            assert int(r.expected) <= r.copies <= min(3, int(r.expected) + 1)
            groups[r.source, r["size"]].append(r)
            taken[r.source] += r["size"] * r.copies
        assert all(abs(taken[r.source] - r.target) <= 150 for r in mixed)
        for rs in groups.values():
            chance = rs[0].expected % 1
            assert abs(sum(r.copies for r in rs) / len(rs) - rs[0].expected) <= 5 * (chance * (1 - chance) / len(rs)) ** 0.5 + 0.01 or len(rs) == 1
        assert groups["b", 3][0].expected < groups["b", 40][0].expected < groups["b", 150][0].expected
    assert {(r.doc_id, r.copies) for r in runs[0]} != {(r.doc_id, r.copies) for r in runs[1]}
