"""Language of a text by error-correcting output codes over character n-grams.

Every learned language gets a binary codeword.  For each bit, a classifier
weighs character n-grams by how much more frequent they are in the languages
whose bit is 1 than in the others.  A text gets the language whose codeword
fits its bits with the least loss, each bit counting as far as it tells that
language apart; a small lead over the runner-up marks the text as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrorank.llm.common import hash_share, map_rows

ORDERS = (1, 2, 3)
BUCKETS = 1 << 14
# Training documents per language, about; chosen by a hash of their id.
DOCUMENTS_PER_LANGUAGE = 4000
CODE_BITS = 31
AMBIGUOUS_LEAD = 0.2
UNDETERMINED = "und"
SHARPNESS = 4.0
PIECE = 1 << 20


def ngram_buckets(text: str):
    """Yield arrays of hashed n-gram numbers of a text, in pieces of bounded size."""
    for at in range(0, len(text), PIECE):
        points = np.frombuffer(f" {text[at:at + PIECE].lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        mixed = np.zeros(len(points), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            mixed = (mixed[:len(points) - order + 1] * np.uint32(0x9E3779B1)) ^ (points[order - 1:] + np.uint32(order))
            if order in ORDERS:
                yield ((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(18)).astype(np.int64)


def codewords(languages: int) -> np.ndarray:
    """A +1/-1 codeword per language: all distinct splits for few languages, else far-apart random ones."""
    if languages == 1:
        return np.ones((1, 1))
    if 2 ** (languages - 1) - 1 <= CODE_BITS:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    draw = np.random.default_rng(7)
    bits = max(CODE_BITS, int(np.ceil(10 * np.log2(languages))))
    best, gap = None, -1.0
    for _ in range(50):
        code = np.sign(draw.random((languages, bits)) - 0.5)
        code[:, np.abs(code.sum(axis=0)) == languages] *= np.where(np.arange(languages) % 2, 1, -1)[:, None]
        apart = (bits - code @ code.T + 2 * bits * np.eye(languages)).min()
        if apart > gap:
            best, gap = code, apart
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray      # language x bit: +1 or -1
    weights: np.ndarray   # n-gram bucket x bit: log odds
    typical: np.ndarray   # bit: mean absolute log odds of a training text
    trust: np.ndarray     # language x bit: how well the bit tells the language, summing to 1

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, confidence from 0 to 1, ambiguous)."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        total, grams = np.zeros(self.code.shape[1]), 0
        for buckets in ngram_buckets(text):
            total += np.bincount(buckets, minlength=BUCKETS) @ self.weights if len(buckets) > BUCKETS \
                else self.weights[buckets].sum(axis=0)
            grams += len(buckets)
        margin = np.clip(total / grams / self.typical, -3, 3)
        loss = (self.trust * np.exp(-self.code * margin)).sum(axis=1)
        order = np.argsort(loss, kind="stable")
        fit = np.exp(-SHARPNESS * (loss - loss[order[0]]))
        lead = float(loss[order[1]] - loss[order[0]]) if len(order) > 1 else 1.0
        return self.languages[order[0]], float(1 / fit.sum()), lead < AMBIGUOUS_LEAD


def fit(docs: DataFrame, learn_from: Column | None = None) -> LanguageModel:
    """Learn from the text and non-null lang of documents.

    ``learn_from`` restricts the documents (a condition on doc_id).  About
    ``DOCUMENTS_PER_LANGUAGE`` documents of a language are used, whole.
    """
    known = docs.select("doc_id", "lang", "text").where("lang is not null and doc_id is not null")
    if learn_from is not None:
        known = known.where(learn_from)
    size = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(size)
    if not languages:
        return LanguageModel([], *[np.zeros((0, 0))] * 4)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, DOCUMENTS_PER_LANGUAGE / size[k])])
    chosen = known.where(hash_share("doc_id") < share[F.col("lang")])

    def count(rows):
        counts: dict[str, np.ndarray] = {}
        for lang, text in zip(rows["lang"], rows["text"]):
            own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for buckets in ngram_buckets(text or ""):
                own += np.bincount(buckets, minlength=BUCKETS)
        at = [(lang, int(b), int(c[b])) for lang, c in counts.items() for b in np.nonzero(c)[0]]
        return {"lang": [x[0] for x in at], "bucket": [x[1] for x in at], "n": [x[2] for x in at]}

    counts = np.zeros((len(languages), BUCKETS))
    summed = map_rows(chosen.select("lang", "text"), count, "lang string, bucket int, n long") \
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    for r in summed.collect():  # at most languages x BUCKETS rows
        counts[languages.index(r["lang"]), r["bucket"]] = r["n"]

    rates = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    on, off = (code > 0).astype(float), (code < 0).astype(float)
    weights = np.log((rates.T @ on + 1e-12) / np.maximum(on.sum(axis=0), 1)) \
        - np.log((rates.T @ off + 1e-12) / np.maximum(off.sum(axis=0), 1))
    expected = rates @ weights * code  # language x bit: mean log odds in favour of the right side
    typical = np.maximum(np.abs(expected).mean(axis=0), 1e-9)
    trust = np.clip(expected / typical, 0.05, None)
    return LanguageModel(languages, code, weights, typical, trust / trust.sum(axis=1, keepdims=True))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score, ambiguous.

    ``lang_pred`` is ``und``, with score 0, for a text that is null or has no letter.
    """
    def run(rows):
        found = [model.predict(text) for text in rows["text"]]
        return {"doc_id": rows["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found],
                "ambiguous": [x[2] for x in found]}

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                    "doc_id long, lang_pred string, score double, ambiguous boolean")
