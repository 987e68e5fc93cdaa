"""Language-model scores from n-gram counts held in a log-frequency Bloom filter.

Word and word-pair counts of the training documents are quantised on a
logarithmic scale.  An n-gram of level q is entered q times, once for each level,
so reading a count means probing level after level until one is missing.  All
n-grams are entered.  They are dealt into segments by their hashes, and each
segment is as large as its entries need.  A filter of moderate size travels to
the tasks; a larger one stays a table, and the n-grams of the texts are sent to
the segments that hold them.

A word's probability after another is their pair count, smoothed towards the
word's own add-one probability.  Exact add-one scores are returned beside it:
counts of frequent words travel with the model, those of rare words are joined.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hydrorank.llm.common import checkpointed

HASH_SEED = 42
LEAST_SEGMENTS = 512
TEXT_PER_SEGMENT = 8 << 20        # characters; bounds the memory that building a segment takes
TRAVELLING_BYTES = 128 << 20      # filters up to this size are sent to the tasks
BITS_PER_ENTRY = 8                # three probes at this load err in about 3 % of the readings
LEVEL_BASE = 2.0 ** 0.5
MAX_LEVEL = 100
FREQUENT_WORDS = 1 << 18          # exact counts that travel with the model: 4 MB
PAIR_SMOOTHING = 2000.0
TOKENS_AT_ONCE = 300_000
WORD_MEMORY = 300_000

_END = b""  # closes every text; no word is empty


class _Hashes(dict):
    """Hashes of words, each computed when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxh64_intdigest(word, HASH_SEED)
        return value


def _word_hashes():
    """A function from a text to the hashes of its words and the closing token."""
    known = _Hashes()

    def hashes(text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()  # on bytes: A-Z only, and only ASCII white space
        words.append(_END)
        if len(known) > WORD_MEMORY:
            known.clear()
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    return hashes


def _pair_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each word with the one before it; the closing token comes before the first."""
    before = np.roll(words, 1)
    mixed = (before ^ (before >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def level(count):
    """Quantised count: 1 for a single occurrence, two more for each doubling."""
    return 1 + np.floor(np.log(count) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def _level_count(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level; 0 for level 0."""
    low = np.ceil(LEVEL_BASE ** (levels - 1.0) - 1e-6)
    high = np.ceil(LEVEL_BASE ** levels - 1e-6) - 1
    return np.where(levels > 0, np.maximum(low, (low + high) / 2), 0.0)


def _segment_of(grams: np.ndarray, segments: int) -> np.ndarray:
    """The leading bits of the hashes, so that sorted n-grams stand by segment; ``segments`` is a power of two."""
    return ((grams >> np.uint64(1)) >> np.uint64(64 - segments.bit_length())).astype(np.int64)


def _places(grams: np.ndarray, at_level: int, blocks) -> list[np.ndarray]:
    """Three bit positions within its segment of so many blocks for each n-gram at a level.

    All positions of an n-gram lie in one block of 512 bits, so that reading them touches memory once.
    """
    block = (grams & np.uint64(0xFFFFFFFF)) * blocks >> np.uint64(32) << np.uint64(9)
    mixed = (grams ^ np.uint64(at_level * 0x632BE59BD9B4E019 & (1 << 64) - 1)) * np.uint64(0x94D049BB133111EB)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return [block | (mixed >> np.uint64(shift)) & np.uint64(511) for shift in (55, 46, 37)]


class LogFrequencyFilter:
    """Approximate n-gram counts by membership probes."""

    def __init__(self, segments: dict[int, bytes], number: int = 1):
        sizes = np.array([len(segments.get(s, b"")) for s in range(number)], np.uint64)
        self.number = number
        self.blocks = sizes // np.uint64(64)
        self.start = np.cumsum(sizes) - sizes
        self.bits = np.frombuffer(b"".join(segments.get(s, b"") for s in range(number)), np.uint8)

    @staticmethod
    def segment(grams: np.ndarray, levels: np.ndarray) -> bytes:
        """The bits of one segment that holds these n-grams up to these levels."""
        blocks = max(1, -(-int(levels.sum()) * BITS_PER_ENTRY // 512))
        bits = np.zeros(blocks * 512, np.uint8)
        for at_level in range(1, int(levels.max(initial=0)) + 1):
            for place in _places(grams[levels >= at_level], at_level, np.uint64(blocks)):
                bits[place] = 1
        return np.packbits(bits, bitorder="little").tobytes()

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Level of each n-gram: 0 if it was never entered, but for rare errors."""
        levels = np.zeros(len(grams), np.int64)
        segment = _segment_of(grams, self.number)
        here = np.flatnonzero(self.blocks[segment])
        base, blocks = self.start[segment], self.blocks[segment]
        for at_level in range(1, MAX_LEVEL):
            first, second, third = _places(grams[here], at_level, blocks[here])
            hit = self._set(base[here], first)
            here, second, third = here[hit], second[hit], third[hit]
            here = here[self._set(base[here], second) & self._set(base[here], third)]
            if not len(here):
                break
            levels[here] = at_level
        return levels

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Estimated count of each n-gram."""
        return _level_count(self.levels(grams))

    def _set(self, base: np.ndarray, place: np.ndarray) -> np.ndarray:
        return (self.bits[base + (place >> np.uint64(3))] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _log_probabilities(own: np.ndarray, both: np.ndarray, ways: int) -> np.ndarray:
    """For each token: log10 of its probability after the one before it, from the counts of words and pairs."""
    before = np.roll(own, 1)
    both = np.minimum(both, np.minimum(own, before))
    return np.log10((both + PAIR_SMOOTHING * (own + 1) / ways) / (before + PAIR_SMOOTHING))


@dataclass
class NgramModel:
    tokens: int                 # training tokens
    words: int                  # different training tokens
    number: int                 # of segments
    segments: DataFrame         # (segment, bits, words, n): filter bits, sorted hashes of the words and their exact counts
    filter: LogFrequencyFilter | None = None    # all segments, if they are small enough to travel
    frequent: np.ndarray | None = None          # sorted hashes of frequent words
    frequent_counts: np.ndarray | None = None

    @property
    def ways(self) -> int:
        return self.tokens + self.words + 1

    def log_probabilities(self, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token: log10 of its probability after the one before it, and its exact count if it is frequent."""
        distinct, place = np.unique(words, return_inverse=True)
        own = self.filter.counts(distinct)[place]
        both = np.zeros(len(words))
        likely = np.flatnonzero((own > 0) & (np.roll(own, 1) > 0))
        both[likely] = self.filter.counts(pairs[likely])
        exact = np.zeros(len(distinct), np.int64)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, distinct), len(self.frequent) - 1)
            exact = np.where(self.frequent[at] == distinct, self.frequent_counts[at], 0)
        return _log_probabilities(own, both, self.ways), exact[place]


def _cut(values: np.ndarray, grams: np.ndarray, segments: int):
    """An Arrow array with the bytes of the ``values`` of each segment; they belong to the sorted ``grams``."""
    import pyarrow as pa
    bounds = np.searchsorted(_segment_of(grams, segments), np.arange(segments + 1))
    return pa.Array.from_buffers(pa.binary(), segments, [
        None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(parts, kind) -> np.ndarray:
    return np.frombuffer(b"".join(p for p in parts if p is not None), kind)


def _summed(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different n-grams in order, and their total counts."""
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
    return grams[first], np.add.reduceat(n[order].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)


def fit(docs: DataFrame, learn_from: Column | None = None) -> NgramModel:
    """Count the words and word pairs of all documents (those that meet ``learn_from``)."""
    train = docs.where(learn_from) if learn_from is not None else docs
    length = train.select(F.sum(F.length("text"))).first()[0] or 0
    number = max(LEAST_SEGMENTS, 1 << (length // TEXT_PER_SEGMENT).bit_length())

    def grams(batches):
        import pyarrow as pa
        hashes = _word_hashes()

        def counted(texts):
            columns = [pa.array(np.arange(number, dtype=np.int32))]
            for found in (texts, [_pair_hashes(t) for t in texts]):
                gram, n = np.unique(np.concatenate(found), return_counts=True)
                columns += [_cut(gram, gram, number), _cut(n.astype(np.uint32), gram, number)]
            return pa.RecordBatch.from_arrays(columns, ["segment", "words", "word_n", "pairs", "pair_n"])

        waiting, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(hashes(text.as_py()))
                size += len(waiting[-1])
                if size > 10 * TOKENS_AT_ONCE:
                    yield counted(waiting)
                    waiting, size = [], 0
        if waiting:
            yield counted(waiting)

    def build(key, frame):
        import pandas as pd
        words, n = _summed(_joined(frame["words"], np.uint64), _joined(frame["word_n"], np.uint32))
        pairs, pair_n = _summed(_joined(frame["pairs"], np.uint64), _joined(frame["pair_n"], np.uint32))
        bits = LogFrequencyFilter.segment(np.concatenate([words, pairs]), level(np.concatenate([n, pair_n])))
        return pd.DataFrame({"segment": [key[0]], "bits": [bits], "words": [words.tobytes()], "n": [n.tobytes()]})

    segments = checkpointed(
        train.select("text").mapInArrow(grams, "segment int, words binary, word_n binary, pairs binary, pair_n binary")
        .groupBy("segment").applyInPandas(build, "segment int, bits binary, words binary, n binary"))
    levels = (F.floor(F.log2(F.col("n").cast("double")) + 1e-9)).cast("int")
    spread = (_word_counts(segments).groupBy(levels.alias("level"))
              .agg(F.count("*").alias("words"), F.sum("n").alias("n"), F.min("n").alias("least")).collect())
    model = NgramModel(sum(r["n"] for r in spread), sum(r["words"] for r in spread), number, segments)
    if (segments.select(F.sum(F.length("bits"))).first()[0] or 0) > TRAVELLING_BYTES:
        return model
    model.filter = LogFrequencyFilter({r["segment"]: bytes(r["bits"]) for r in segments.select("segment", "bits").collect()}, number)
    least, room = 1 << 62, FREQUENT_WORDS
    for r in sorted(spread, key=lambda r: -r["level"]):
        room -= r["words"]
        if room < 0:
            break
        least = r["least"]
    frequent = _word_counts(segments).where(F.col("n") >= least).toPandas()
    frequent = frequent.assign(gram=frequent["gram"].to_numpy(np.int64).view(np.uint64)).sort_values("gram")
    model.frequent, model.frequent_counts = frequent["gram"].to_numpy(np.uint64), frequent["n"].to_numpy(np.int64)
    return model


def _word_counts(segments: DataFrame) -> DataFrame:
    """Exact counts of all words: gram, n."""
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for words, n in zip(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(words.as_py(), np.int64)),
                                                  pa.array(np.frombuffer(n.as_py(), np.int64))], ["gram", "n"])

    return segments.select("words", "n").mapInArrow(run, "gram long, n long")


def _score_at_segments(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Scores by a filter that stays a table.

    Texts are taken in groups.  The different n-grams of a group go to their
    segments and come back with their counts, so that a frequent word is asked
    for once in a group.
    """
    number, ways, tokens = model.number, model.ways, model.tokens
    asked = "segment int, part long, ids array<long>, sizes array<long>, words binary, pairs binary"

    def ask(batches):
        import pyarrow as pa
        from pyspark import TaskContext
        hashes, part = _word_hashes(), TaskContext.get().partitionId() << 32

        def questions(ids, texts):
            words = np.concatenate(texts)
            distinct, pairs = np.unique(words), np.unique(np.concatenate([_pair_hashes(t) for t in texts]))
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            names = ["segment", "part", "ids", "sizes", "words", "pairs"]
            # The texts themselves pass by the segments, under a negative number.
            own = [[-1 - part % 1_000_003], [part], [ids], [[len(t) for t in texts]], [words.tobytes()], [None]]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(own, kinds)], names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(number, dtype=np.int32)), pa.array(np.full(number, part)), pa.nulls(number, kinds[2]),
                 pa.nulls(number, kinds[3]), _cut(distinct, distinct, number), _cut(pairs, pairs, number)], names)

        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(hashes(text.as_py()))
                size += len(texts[-1])
                if size > 10 * TOKENS_AT_ONCE:
                    yield from questions(ids, texts)
                    ids, texts, size, part = [], [], 0, part + 1
        if texts:
            yield from questions(ids, texts)

    def answer(batches):
        import pyarrow as pa
        segment, table, known, counts = None, None, None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["bits"] is not None:  # sorted before the questions to this segment
                    segment, table = row["segment"], LogFrequencyFilter({0: row["bits"]})
                    known, counts = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["n"], np.int64)
                    continue
                made = {name: row[name] for name in ("part", "ids", "sizes", "words", "pairs")}
                if row["ids"] is None:
                    words, pairs = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["pairs"], np.uint64)
                    exact, levels, pair_levels = np.zeros(len(words), np.int64), np.zeros(len(words)), np.zeros(len(pairs))
                    if segment == row["segment"]:
                        levels, pair_levels = table.levels(words), table.levels(pairs)
                        if len(known):
                            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                            exact = np.where(known[at] == words, counts[at], 0)
                    made |= {"n": exact.tobytes(), "levels": levels.astype(np.uint8).tobytes(),
                             "pair_levels": pair_levels.astype(np.uint8).tobytes()}
                out.append(made)
            yield pa.RecordBatch.from_pylist(out, schema=answers)

    def finish(frame):
        import pandas as pd
        own = frame["ids"].notna()
        texts, found = frame[own].iloc[0], frame[~own]
        sizes = np.asarray(texts["sizes"], np.int64)
        words = np.frombuffer(texts["words"], np.uint64)
        starts = np.cumsum(sizes) - sizes
        pairs = np.concatenate([_pair_hashes(t) for t in np.split(words, starts[1:])])

        def read(grams, name, *columns):
            there = _joined(found[name], np.uint64)
            order = np.argsort(there)
            at = order[np.searchsorted(there, grams, sorter=order)]
            return [_joined(found[c], kind)[at] for c, kind in columns]

        levels, exact = read(words, "words", ("levels", np.uint8), ("n", np.int64))
        both, = read(pairs, "pairs", ("pair_levels", np.uint8))
        log_p = _log_probabilities(_level_count(levels.astype(np.int64)), _level_count(both.astype(np.int64)), ways)
        base = np.log10(exact + 1.0)
        return pd.DataFrame({
            "doc_id": pd.array([None if i is None or i != i else int(i) for i in texts["ids"]], "Int64"), "n_tokens": sizes,
            "n_known": np.add.reduceat((exact > 0).astype(np.int64), starts), "train_tokens": tokens,
            "base_score": np.add.reduceat(base, starts) - sizes * np.log10(ways), "score": np.add.reduceat(log_p, starts)})

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    answered = ("part long, ids array<long>, sizes array<long>, words binary, pairs binary, n binary, levels binary, "
                "pair_levels binary")
    answers = to_arrow_schema(StructType.fromDDL(answered))
    questions = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(ask, asked)
    held = model.segments.withColumn("part", F.lit(-1).cast("long"))
    return (questions.unionByName(held, allowMissingColumns=True).repartition("segment")
            .sortWithinPartitions("segment", "part").mapInArrow(answer, answered).groupBy("part")
            .applyInPandas(finish, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Null and blank texts hold the closing token only.  Repeated rows are scored each.
    """
    if model.filter is None:
        return _score_at_segments(docs, model)
    model, counts = replace(model, segments=None), _word_counts(model.segments)  # the table itself does not travel to the tasks

    def run(batches):
        import pyarrow as pa
        hashes = _word_hashes()

        def scored(ids, texts):
            words = np.concatenate(texts)
            starts = np.concatenate(([0], np.cumsum([len(t) for t in texts])[:-1]))
            pairs = np.concatenate([_pair_hashes(t) for t in texts])
            # The token before a text's first one is the closing token of the text before: the same hash.
            log_p, exact = model.log_probabilities(words, pairs)
            known, base = exact > 0, np.log10(exact + 1.0)
            rare = [t[~known[s:s + len(t)]].view(np.int64) for s, t in zip(starts, texts)]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(np.add.reduceat(known.astype(np.int64), starts)), pa.array(np.add.reduceat(base, starts)),
                 pa.array(np.add.reduceat(log_p, starts)), pa.array(rare, pa.list_(pa.int64()))],
                ["doc_id", "n_tokens", "n_known", "base", "score", "rare"])

        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(hashes(text.as_py()))
                size += len(texts[-1])
                if size > TOKENS_AT_ONCE:
                    yield scored(ids, texts)
                    ids, texts, size = [], [], 0
            if texts:
                yield scored(ids, texts)

    rows = checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    rare = (rows.select("row", F.explode("rare").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("times"))
            .join(counts, "gram").groupBy("row")
            .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_base")))
    all_ways = float(np.log10(model.ways))
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * all_ways).alias("base_score"), "score")
