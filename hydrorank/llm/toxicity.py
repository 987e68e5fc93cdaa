"""Toxicity scores from the nearest labelled documents.

Documents are compared by the cosine of their TF-IDF vectors over all words of
the labelled documents.  A word that these lack is read as one of theirs with
the same beginning, so that inflected forms meet; scripts without spaces are read
by characters and pairs of them.  A term weighs more the better it tells the classes apart: by IDF
alone, texts would mostly find others of their language.  The search is exact:
an inverted index over the labelled examples keeps, for each term, its largest
weight in each block of examples.  The few terms that many examples share are
compared first, for many texts at once; blocks whose bound over the other terms
stays below the neighbours already found are skipped.
Neighbours vote with their similarity, and each class counts as often as it
occurs among all labelled documents, so a score reads as a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrorank.llm.common import any_columns, checkpointed, hash_share, map_rows

STEM_LENGTHS = range(8, 3, -1)
# Scripts written without spaces: Thai to Myanmar, Khmer, kana and Han.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]+")
# Labelled documents used for each class, about; chosen by a hash of their id.
EXAMPLES_PER_CLASS = 4000
NEIGHBOURS = 15
INDEX_BLOCK = 512
COMMON_TERMS = 512  # the most frequent terms, whose weights are kept as a matrix instead of lists
# Similarity with the average labelled document that each vote starts from.
PRIOR_WEIGHT = 0.05
WORD_MEMORY = 300_000
TEXTS_AT_ONCE = 256


def terms_of(word: str) -> set[str]:
    """The terms that stand for a lower-case word: itself, and characters and pairs of unspaced scripts."""
    found = {word}
    if not word.isascii():
        for run in UNSPACED.findall(word):
            found.update(run, (run[i:i + 2] for i in range(len(run) - 1)))
    return found


def _stretches(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions first[0] .. first[0] + size[0] - 1, first[1] .., one after another."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


class Vocabulary:
    """Counts the terms of texts; ``names`` are all terms in ascending order."""

    def __init__(self, names: list[str]):
        self.numbers = dict(zip(names, range(len(names))))
        self.known: dict[str, tuple] = {"": ()}

    @cached_property
    def beginnings(self) -> dict[str, int]:
        found: dict[str, int] = {}
        for name, number in self.numbers.items():  # of several terms with a beginning, the first in order
            for n in STEM_LENGTHS:
                if n <= len(name):
                    found.setdefault(name[:n], number)
        return found

    def numbers_of(self, word: str) -> tuple:
        """Numbers of a word's terms; of an unknown word, the first term with its longest shared beginning."""
        own = self.known.get(word)
        if own is None:
            own = tuple(self.numbers[s] for s in terms_of(word) if s in self.numbers)
            if not own:
                own = tuple(self.beginnings[word[:n]] for n in STEM_LENGTHS if n <= len(word) and word[:n] in self.beginnings)[:1]
            if len(self.known) >= WORD_MEMORY:
                self.known = {"": ()}
            if len(word) < 64:
                self.known[word] = own
        return own

    def count(self, texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, times) of an Arrow array of texts, ordered by text and term."""
        import pyarrow.compute as pc
        words = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
        of_text = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        terms = np.array([self.numbers.get(word, -1) for word in distinct], np.int64)
        size = np.ones(len(terms), np.int64)
        other = (terms < 0) | (pc.binary_length(coded.dictionary).to_numpy() > pc.utf8_length(coded.dictionary).to_numpy())
        if other.any():  # words that are no term, or may hold several
            own = [self.numbers_of(distinct[i]) for i in np.flatnonzero(other).tolist()]
            size[other] = [len(o) for o in own]
            terms = np.repeat(terms, size)
            terms[np.repeat(other, size)] = [number for o in own for number in o]
        codes = coded.indices.to_numpy()
        size_of = size[codes]
        keys = np.repeat(of_text, size_of) * len(self.numbers) + terms[_stretches((np.cumsum(size) - size)[codes], size_of)]
        keys, times = np.unique(keys, return_counts=True)
        return *np.divmod(keys, max(1, len(self.numbers))), times


class ExampleIndex:
    """A block-max inverted index over unit TF-IDF vectors of labelled examples.

    ``rows, terms, times`` are the examples' term counts, ordered by row and term.
    """

    def __init__(self, rows, terms, times, toxic, weight, ids, idf: np.ndarray):
        n = len(ids)
        self.idf = idf
        values = self._unit(rows, terms, times, n)
        # Like examples stand together (by their strongest term), which keeps block bounds tight.
        lead = np.full(n, -1)
        strongest = np.lexsort((terms, -values, rows))
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        lead[rows[first]] = terms[strongest[first]]
        order = np.lexsort((ids, lead))
        self.toxic, self.weight, self.ids = (np.asarray(c)[order] for c in (toxic, weight, ids))
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        rows = place[rows]
        self.blocks = max(1, -(-n // INDEX_BLOCK))
        self.top = np.zeros((len(idf), self.blocks), np.float32)
        np.maximum.at(self.top, (terms, rows // INDEX_BLOCK), (values * (1 + 1e-6)).astype(np.float32))  # never rounded below
        common = np.argsort(-np.bincount(terms, minlength=len(idf)), kind="stable")[:COMMON_TERMS]
        self.column = np.full(len(idf), -1)
        self.column[common] = np.arange(len(common))
        shared = self.column[terms] >= 0
        self.matrix = np.zeros((len(common), n))
        self.matrix[self.column[terms[shared]], rows[shared]] = values[shared]
        rows, terms, values = rows[~shared], terms[~shared], values[~shared]
        at = np.lexsort((rows, terms))
        self.rows, self.values = rows[at].astype(np.int32), values[at]
        # Postings of a term in a block stand at start[term, block] .. start[term, block + 1].
        listed = terms[at] * (self.blocks + 1) + self.rows // INDEX_BLOCK
        self.start = np.searchsorted(listed, np.arange(len(idf) * (self.blocks + 1) + 1)).astype(np.int32)
        total = self.weight.sum()
        self.prior = float((self.toxic * self.weight).sum() / total) if n else 0.0
        blank = lead[order] < 0
        self.blank = (float((self.toxic * self.weight)[blank].sum()) + self.prior) / (self.weight[blank].sum() + 1) if n else 0.0

    def _unit(self, rows, terms, times, n: int) -> np.ndarray:
        values = (1 + np.log(times)) * self.idf[terms]
        length = np.sqrt(np.bincount(rows, values ** 2, n))
        return values / np.where(length > 0, length, 1.0)[rows]

    def nearest(self, rows, terms, times, n: int, k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of ``n`` texts, the ``k`` examples of largest cosine above zero: (cosines, positions)."""
        k = min(k, len(self.ids))
        values = self._unit(rows, terms, times, n)
        column = self.column[terms]
        shared = column >= 0
        weights = np.zeros((n, len(self.matrix)))
        weights[rows[shared], column[shared]] = values[shared]
        partial = weights @ self.matrix
        rows, terms, values = rows[~shared], terms[~shared], values[~shared]
        begin = np.searchsorted(rows, np.arange(n + 1)).tolist()
        for i, score in enumerate(partial if k else [np.zeros(0)] * n):
            own, weight = terms[begin[i]:begin[i + 1]], values[begin[i]:begin[i + 1]]
            if k and len(own):
                bound = weight @ self.top[own] + np.maximum.reduceat(score, np.arange(self.blocks) * INDEX_BLOCK)
                blocks = np.flatnonzero(bound * (1 + 1e-6) >= np.partition(score, -k)[-k])
                at = (own[:, None] * (self.blocks + 1) + blocks).ravel()
                size = self.start[at + 1] - self.start[at]
                listed = _stretches(self.start[at], size)
                score += np.bincount(self.rows[listed], np.repeat(np.repeat(weight, len(blocks)), size) * self.values[listed],
                                     len(score))
            score = score.round(9)
            found = np.flatnonzero(score >= max(np.partition(score, -k)[-k], 1e-9)) if k else np.zeros(0, np.int64)
            found = found[np.lexsort((found, -score[found]))][:k]
            yield score[found], found

    def score(self, rows, terms, times, n: int) -> Iterator[tuple[float, list[int]]]:
        """For each text, the probability that it is toxic and the ids of its three nearest examples."""
        known = np.bincount(rows, minlength=n)
        pull = PRIOR_WEIGHT * self.weight.mean() if len(self.ids) else 1.0
        for words, (near, at) in zip(known, self.nearest(rows, terms, times, n)):
            votes = near * self.weight[at]
            score = (float((votes * self.toxic[at]).sum()) + pull * self.prior) / (float(votes.sum()) + pull)
            yield (score if words else self.blank), self.ids[at[:3]].tolist()


@dataclass
class ToxicityModel:
    """``examples`` holds the labelled examples as packed arrays; each worker process builds its index once."""
    examples: Broadcast


def _scores(examples: Broadcast, texts) -> Iterator[tuple[float, list[int]]]:
    """Score and evidence of each text of an Arrow array."""
    data = examples.value
    if "index" not in data:
        data["vocabulary"] = Vocabulary(data["names"].to_pylist())
        data["index"] = ExampleIndex(*(data[c] for c in ("rows", "terms", "times", "toxic", "weight", "ids", "idf")))
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        some = texts[at:at + TEXTS_AT_ONCE]
        yield from data["index"].score(*data["vocabulary"].count(some), len(some))


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> ToxicityModel:
    """Learn from documents that ``labels(doc_id, toxic)`` marks 0 or 1.

    ``learn_from`` restricts the labelled rows (a condition on doc_id).  A document
    labelled more than once is toxic if any label says so; null ids and other
    labels are left out.  At most about ``EXAMPLES_PER_CLASS`` examples of a class
    are used, which also give the terms and their frequencies.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)")
    if learn_from is not None:
        marked = marked.where(learn_from)
    marked = marked.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    size = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, EXAMPLES_PER_CLASS / max(1, size.get(1, 0))) \
        .otherwise(EXAMPLES_PER_CLASS / max(1, size.get(0, 0)))
    chosen = marked.where(hash_share("doc_id") < share)  # bounded: about two classes of EXAMPLES_PER_CLASS ids
    examples = checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                            .dropDuplicates(["doc_id"]))

    def term_documents(rows):
        found = [Counter(), Counter()]
        for text, toxic in zip(rows["text"], rows["toxic"]):
            words = set((text or "").lower().split())
            found[toxic].update(set().union(*map(terms_of, words)))
        both = list(found[0].keys() | found[1].keys())
        return {"term": both, "clean": [found[0][s] for s in both], "toxic": [found[1][s] for s in both]}

    counted = map_rows(examples.select("text", "toxic"), term_documents, "term string, clean long, toxic long") \
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    terms = counted.toArrow().sort_by("term")  # bounded: the words of the examples
    names = terms["term"].combine_chunks()

    def example_counts(batches):
        import pyarrow as pa
        vocabulary = None
        for batch in batches:
            vocabulary = vocabulary or Vocabulary(names.to_pylist())
            row, term, times = vocabulary.count(batch.column("text"))
            first = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.ListArray.from_arrays(first, pa.array(term.astype(np.int32))),
                 pa.ListArray.from_arrays(first, pa.array(times.astype(np.int32)))], ["doc_id", "toxic", "terms", "times"])

    rows = examples.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic", "text").mapInArrow(
        example_counts, "doc_id long, toxic int, terms array<int>, times array<int>").toArrow().combine_chunks()
    toxic = rows["toxic"].to_numpy().astype(float)
    n1, n0 = max(1.0, toxic.sum()), max(1.0, (1 - toxic).sum())
    clean, bad = terms["clean"].to_numpy().astype(float), terms["toxic"].to_numpy().astype(float)
    common = (clean + bad) / (n1 + n0)
    evidence = (bad / n1 - clean / n0) ** 2 / (common * (1 - common) * (1 / n1 + 1 / n0) + 1e-12)
    lists = rows["terms"].combine_chunks()
    return ToxicityModel(docs.sparkSession.sparkContext.broadcast({
        "names": names, "idf": (np.log((n1 + n0 + 1) / (clean + bad + 1)) + 1) * evidence,
        "rows": np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy()),
        "terms": lists.flatten().to_numpy(), "times": rows["times"].combine_chunks().flatten().to_numpy(),
        "toxic": toxic, "weight": np.where(toxic == 1, size.get(1, 0) / n1, size.get(0, 0) / n0),
        "ids": rows["doc_id"].to_numpy()}))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), evidence (ids of the nearest labelled examples).

    Texts without a known word, null and empty ones included, score as the
    labelled documents without any do.  Repeated rows are scored each.
    """
    examples = model.examples

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            found = list(_scores(examples, batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([e for _, e in found], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, evidence array<long>")


@any_columns("text")
def keep_clean(docs: DataFrame, model: ToxicityModel, toxic_from: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``toxic_from``, all columns as they are."""
    examples = model.examples

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            yield batch.filter(pa.array([s < toxic_from for s, _ in _scores(examples, batch.column("text"))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
