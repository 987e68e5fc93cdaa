"""Packing documents into training sequences of a fixed length.

Every task packs the documents of its partition as they come and keeps a fixed number
of windows open.  A document goes to the window that it fills best.  If it fits into
none, the fullest window is filled with the document's beginning, or left as it is if
only a few tokens are free, and emitted.  What is still open when the partition ends
is bounded by the number of windows; these leftovers of all partitions are laid end to
end and cut at full windows.  The last, partial window is cut at powers of two, which
need no padding either.
"""

from __future__ import annotations

import os
import uuid
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrorank.llm.common import shared_folder
from hydrorank.operators.common import checked_broadcast

WINDOW = 2048
OPEN_WINDOWS = 32
LEAST_PIECE = 16          # a free stretch shorter than this is not worth a cut
END = 1                   # id after each document
MERGED = 1 << 62          # sequences made of leftovers are numbered from here
TEXT_BYTES = 1 << 25      # texts of about this size are split into words at once
ID_BYTES = 1 << 22        # and ids are laid out for about this much text at once
PIECES_AT_ONCE = 1024
WORDS_AT_ONCE = 500
WORD_MEMORY = 1_000_000
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def _stretches(texts, most: int) -> list[tuple[int, int]]:
    """Position and number of successive texts that have about ``most`` bytes together; a longer text is on its own."""
    import pyarrow.compute as pc
    end = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = np.flatnonzero(np.diff(end // most, prepend=-1))
    return list(zip(first.tolist(), np.diff(first, append=len(end)).tolist()))


def _joined(ids: np.ndarray, first: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the numbered entries end to end, and where each begins; entry n is ids[first[n]:first[n + 1]]."""
    size = first[numbers + 1] - first[numbers]
    begin = np.concatenate([[0], np.cumsum(size)])
    return ids[np.arange(begin[-1]) + np.repeat(first[numbers] - begin[:-1], size)], begin


class WordEncoder:
    """Token ids of texts under a tokenizer that treats every word by itself, whatever white space is around.

    Punctuation after a letter starts a token of its own, so words are taken apart there.  Each distinct part is encoded once.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit
        self.tokenizer = Tokenizer.from_str(definition)
        # The bare model: lower-case ASCII letters pass the tokenizer's text stages unchanged.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = WhitespaceSplit()
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word, if the vocabulary marks them
        self.last[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        import pyarrow as pa
        self.known = pa.array([], pa.string())     # the ids of part n are ids[first[n]:first[n + 1]]
        self.ids, self.first = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encoded(self, tokenizer, words: list[str], together: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of successive words end to end, and how many each has; words of letters only may be encoded as one text."""
        if not together:
            own = [encoded.ids for encoded in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            yield np.fromiter(chain.from_iterable(own), np.uint32), np.fromiter(map(len, own), np.int64, len(own))
            return
        groups = [words[at:at + WORDS_AT_ONCE] for at in range(0, len(words), WORDS_AT_ONCE)]
        for group, encoded in zip(groups, tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(encoded.ids, np.uint32)
            end = np.flatnonzero(self.last[ids]) + 1
            if len(end) == len(group):
                yield ids, np.diff(end, prepend=0)
            else:                                  # some word has no marked end, or more than one
                yield from self._encoded(tokenizer, group, False)

    def _learn(self, parts) -> None:
        import pyarrow as pa
        import pyarrow.compute as pc
        plain, letters = pc.match_substring_regex(parts, "^[a-z]+$"), pc.match_substring_regex(parts, r"^\p{L}+$")
        for chosen, tokenizer, together in ((plain, self.letters, True), (pc.and_not(letters, plain), self.tokenizer, True),
                                            (pc.invert(letters), self.tokenizer, False)):
            some = parts.filter(chosen)
            ids, sizes = zip((self.ids, np.diff(self.first)), *self._encoded(tokenizer, some.to_pylist(), together))
            self.known = pa.concat_arrays([self.known, some])
            self.ids, self.first = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])

    def _numbers(self, parts) -> np.ndarray:
        """The number of each part; new ones are learned."""
        import pyarrow.compute as pc
        coded = parts.dictionary_encode()
        distinct = coded.dictionary
        new = distinct.filter(pc.invert(pc.is_in(distinct, value_set=self.known)))
        if len(self.known) + len(new) > WORD_MEMORY:
            self._forget()
            new = distinct
        self._learn(new)
        return pc.index_in(distinct, value_set=self.known).to_numpy()[coded.indices.to_numpy()]

    def _encoded_words(self, words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and where each word begins."""
        import pyarrow as pa
        import pyarrow.compute as pc
        stem = pc.ascii_rtrim(words, PUNCTUATION)
        apart = pc.match_substring_regex(stem, r"\p{L}$")
        for special in self.special:
            apart = pc.and_not(apart, pc.match_substring(words, special))
        stem = pc.if_else(apart, stem, words)
        rest = pc.if_else(apart, pc.replace_substring_regex(words, r"(?s)^.*[^[:punct:]]", ""), "")
        stem = pc.if_else(pc.match_substring_regex(stem, "^[A-Za-z]+$"), pc.ascii_lower(stem), stem)
        numbers = self._numbers(pa.concat_arrays([stem, rest])).reshape(2, -1).T.ravel()
        ids, begin = _joined(self.ids, self.first, numbers)
        return ids, begin[::2]

    def encode(self, texts) -> Iterator[np.ndarray]:
        """Ids of each text of an Arrow array; null is empty."""
        import pyarrow as pa
        import pyarrow.compute as pc
        for at, count in _stretches(texts, TEXT_BYTES):
            some = pc.fill_null(texts.slice(at, count), "")
            words = pc.ascii_split_whitespace(some)
            coded = words.flatten().dictionary_encode()
            own, first = self._encoded_words(coded.dictionary.cast(pa.string()))
            number, offsets = coded.indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
            for start, size in _stretches(some, ID_BYTES):
                bounds = offsets[start:start + size + 1]
                ids, begin = _joined(own, first, number[bounds[0]:bounds[-1]])
                yield from np.split(ids, begin[bounds[1:-1] - bounds[0]])


class Packer:
    """Packs pieces of documents into windows; ``emit(window)`` gets each finished one."""

    def __init__(self, emit, window: int = WINDOW, open_windows: int = OPEN_WINDOWS):
        self.emit, self.window, self.most = emit, window, open_windows
        self.free: list[tuple[int, int]] = []   # (free tokens, number), ascending
        self.held: dict[int, list] = {}
        self.made = 0

    def add(self, document, size: int) -> None:
        """Place a document of ``size`` tokens; pieces are (document, start, length)."""
        start = 0
        while size - start >= self.window:
            self.emit([(document, start, self.window)])
            start += self.window
        while start < size:
            at = bisect_left(self.free, (size - start, 0))
            if at < len(self.free):                       # the window that it fills best
                free, number = self.free.pop(at)
            elif len(self.free) < self.most:
                free, number, self.made = self.window, self.made, self.made + 1
                self.held[number] = []
            else:                                         # none fits: the fullest goes
                free, number = self.free.pop(0)
                if free >= LEAST_PIECE:
                    self.held[number].append((document, start, free))
                    start += free
                self.emit(self.held.pop(number))
                continue
            self.held[number].append((document, start, size - start))
            free, start = free - (size - start), size
            if free:
                insort(self.free, (free, number))
            else:
                self.emit(self.held.pop(number))


PIECES = "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long"


def _pack_partitions(docs: DataFrame, tokenizer: str, window: int) -> DataFrame:
    """Pieces of all documents; those of windows that were still open have no sequence yet, but a partition and position."""
    shared = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer})

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks themselves keep all cores busy
        state = shared.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(state["definition"])  # later tasks of this worker know its words
        encoder = state["encoder"]
        part, done, sequence = TaskContext.get().partitionId(), [], 0

        def emit(pieces):
            nonlocal sequence
            offset = 0
            for (doc_id, ids), start, length in pieces:
                done.append((doc_id, start, len(ids), ids[start:start + length].tobytes(), (part << 33) + sequence, offset, None, None))
                offset += length
            sequence += 1

        def rows():
            columns = zip(*done) if done else [[]] * 8
            batch = pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, [
                pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()])],
                ["doc_id", "start", "doc_tokens", "ids", "sequence_id", "offset", "part", "position"])
            done.clear()
            return batch

        packer = Packer(emit, window)
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                ids = np.append(ids, np.uint32(END))
                packer.add((doc_id, ids), len(ids))
                if len(done) >= PIECES_AT_ONCE:
                    yield rows()
        position = 0
        for pieces in packer.held.values():
            for (doc_id, ids), start, length in pieces:
                done.append((doc_id, start, len(ids), ids[start:start + length].tobytes(), None, None, part, position))
                position += length
        yield rows()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES + ", part long, position long")


def _merged(left: DataFrame, window: int) -> DataFrame:
    """Leftover pieces laid end to end and cut into sequences."""
    size = F.octet_length("ids") / 4
    # One row for each partition that left something.
    parts = left.groupBy("part").agg(F.sum(size).cast("long").alias("tokens"))
    before = parts.select(F.col("part").alias("_part"), (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    total = parts.agg(F.sum("tokens")).first()[0] or 0
    full, rest = divmod(total, window)
    stops, at = [], full * window
    for power in reversed(range(window.bit_length())):
        if rest >> power & 1:
            stops.append((full + len(stops), at, at + (1 << power)))
            at += 1 << power
    tail = F.array(*[F.struct(*[F.lit(v).cast("long").alias(n) for n, v in zip(("number", "first", "stop"), s)]) for s in stops]) \
        .cast("array<struct<number:bigint,first:bigint,stop:bigint>>")
    placed = left.join(checked_broadcast(before), F.col("part") == F.col("_part")) \
        .withColumn("begin", F.col("before") + F.col("position")).withColumn("finish", (F.col("begin") + size).cast("long"))
    whole = F.transform(F.sequence(F.floor(F.col("begin") / window), F.floor((F.col("finish") - 1) / window)),
                        lambda k: F.struct(k.alias("number"), (k * window).alias("first"), ((k + 1) * window).alias("stop")))
    cuts = F.filter(F.concat(F.filter(whole, lambda s: s["number"] < full), tail),
                    lambda s: (s["first"] < F.col("finish")) & (s["stop"] > F.col("begin")))
    first = F.greatest("begin", "cut.first")
    skipped = first - F.col("begin")
    return placed.withColumn("cut", F.explode(cuts)).select(
        "doc_id", (F.col("start") + skipped).alias("start"), "doc_tokens",
        F.substring("ids", (skipped * 4 + 1).cast("int"), ((F.least("finish", "cut.stop") - first) * 4).cast("int")).alias("ids"),
        (F.col("cut.number") + MERGED).alias("sequence_id"), (first - F.col("cut.first")).alias("offset"))


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pack all documents of ``docs(doc_id, text)`` into sequences of at most ``window`` tokens, a power of two.

    ``tokenizer`` is the definition (JSON) of a word-wise tokenizer.  Each document's ids
    are followed by ``END``; null and empty texts have that id only.  One row per piece:
    doc_id, start (ids of the document before it), doc_tokens (all its ids), ids (32-bit
    little-endian), sequence_id, offset (where it begins in the sequence).  Repeated rows
    are packed each; an empty table gives no rows.  Other columns of ``docs`` play no part.
    """
    path = f"{shared_folder(docs.sparkSession)}/packed-{uuid.uuid4().hex}"
    _pack_partitions(docs, tokenizer, window).write.option("compression", "zstd").parquet(path)
    packed = docs.sparkSession.read.parquet(path)
    columns = [c.split()[0] for c in PIECES.split(", ")]
    return packed.where("sequence_id is not null").select(columns).unionByName(
        _merged(packed.where("sequence_id is null"), window).select(columns))
