"""How the sources of a corpus differ in their use of words, per language.

Words that occur in few documents say nothing about a source and are most of the
vocabulary.  They are found as an iceberg is, from the top: first the documents of
every short prefix of words are counted, and prefixes in too few documents are
dropped with all words below them.  Longer prefixes are counted under the remaining
ones only, and at last the complete words.  Between the levels, a set of bits of
fixed size says which prefixes remain, so nothing that grows with the vocabulary is
sent to the tasks; where two prefixes share a bit, a word is counted in vain, not lost.

The kept words of a language are then compared between all its sources in blocks of
words.  Shares are whole numbers of billionths, and all arithmetic is exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrorank.llm.common import checkpointed, shared_folder
from hydrorank.operators.common import checked_broadcast

MIN_DOCUMENTS = 3
# Lengths of the prefixes that are counted before the complete words.  Each costs a pass over the texts; shorter
# ones than this are shared by so many words that they drop hardly any (3 in 100 at 6 bytes, 68 in 100 at 12).
PREFIX_BYTES = (12,)
SLOTS = 1 << 27                 # bits for the remaining prefixes of a level: 16 MB
WORDS_PER_SOURCE = 200          # kept in the report, most telling first
UNIT = 10 ** 9
TEXT_AT_ONCE = 8 << 20          # bytes of text that a task takes apart at a time
CELLS = 1 << 18                 # words times sources that a task compares at a time
# What becomes of each byte: A-Z lower-cased, other letters and all of non-ASCII characters kept, the rest a blank.
BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def _letters(texts):
    """An Arrow array of texts with ``BYTES`` applied; null becomes empty."""
    import pyarrow as pa
    import pyarrow.compute as pc
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    changed = pa.py_buffer(BYTES[np.frombuffer(data, np.uint8)]) if data else None
    return pa.StringArray.from_buffers(len(texts), offsets, changed, offset=texts.offset)


def _documents_of(batch) -> Iterator[tuple]:
    """(language, row numbers, texts) for each language of a batch, ``TEXT_AT_ONCE`` bytes or one text at a time."""
    import pyarrow as pa
    import pyarrow.compute as pc
    texts, language = _letters(batch.column("text")), batch.column("lang").dictionary_encode()
    for code, name in enumerate(language.dictionary.to_pylist()):
        rows = np.flatnonzero(language.indices.to_numpy() == code)
        part = np.cumsum(pc.binary_length(texts).to_numpy()[rows].astype(np.int64)) // TEXT_AT_ONCE
        for some in np.split(rows, np.flatnonzero(np.diff(part)) + 1):
            yield name, some, texts.take(pa.array(some))


def _words(texts):
    """(text, word, times, words): how often text number ``text`` has the word at ``word`` in the binary array ``words``."""
    import pyarrow as pa
    import pyarrow.compute as pc
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    size = max(1, len(coded.dictionary))
    found, times = np.unique(text * size + coded.indices.to_numpy(), return_counts=True)
    text, word = np.divmod(found, size)
    words = coded.dictionary.cast(pa.binary())
    real = (pc.binary_length(words).to_numpy() > 0)[word] if len(words) else np.zeros(0, bool)
    return text[real], word[real], times[real], words


def _keys(language: str, words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(key of each distinct prefix of ``length`` bytes, its number for each word)."""
    import pandas as pd
    import pyarrow.compute as pc
    coded = pc.binary_slice(words, 0, length).dictionary_encode()
    keys = pd.util.hash_array(np.array([*coded.dictionary.to_pylist(), None], object)[:-1], categorize=False)
    seed = pd.util.hash_array(np.array([language], object), categorize=False)
    return (keys * np.uint64(0x9E3779B97F4A7C15) ^ seed).view(np.int64), coded.indices.to_numpy()


def _remaining(language: str, words, kept) -> np.ndarray:
    """Whether each word lies under a remaining prefix; ``kept`` is (length, bits) or None for all."""
    if kept is None:
        return np.ones(len(words), bool)
    keys, of_word = _keys(language, words, kept[0])
    slot = keys % SLOTS
    return ((kept[1].value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1).astype(bool)[of_word]


def _frequent_prefixes(docs: DataFrame, length: int, kept, least: int):
    """(length, bits) of the prefixes of ``length`` bytes that at least ``least`` documents of a language hold."""

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for language, _, texts in _documents_of(batch):
                text, word, _, words = _words(texts)
                keys, of_word = _keys(language, words, length)
                under = _remaining(language, words, kept)[word]
                size = max(1, len(keys))
                prefix = np.unique(text[under] * size + of_word[word[under]]) % size
                documents = np.bincount(prefix, minlength=len(keys))
                there = documents > 0
                yield pa.RecordBatch.from_arrays([pa.array(keys[there]), pa.array(documents[there])], ["key", "documents"])

    slot = F.pmod("key", F.lit(SLOTS)) + 1
    rows = (docs.select("lang", "text").mapInArrow(run, "key long, documents long")
            .groupBy("key").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least)
            .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())  # at most 16 MB
    bits = np.zeros((SLOTS >> 15, 1 << 12), np.uint8)
    for row in rows:
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return length, docs.sparkSession.sparkContext.broadcast(bits.ravel())


def frequent_words(docs: DataFrame, least: int = MIN_DOCUMENTS) -> DataFrame:
    """Uses of each word that at least ``least`` documents of its language hold: lang, source, term, times.

    Words are runs of letters and non-ASCII characters, A-Z lower-cased.  Each row of
    ``docs(lang, source, text)`` is a document; null texts are empty, null languages
    and sources are read as empty names.
    """
    docs = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    kept = None
    for length in PREFIX_BYTES:
        kept = _frequent_prefixes(docs, length, kept, least)

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            source = batch.column("source").dictionary_encode()
            for language, rows, texts in _documents_of(batch):
                text, word, times, words = _words(texts)
                under = _remaining(language, words, kept)[word]
                text, word, times = text[under], word[under], times[under]
                size = max(1, len(words))
                used, of = np.unique(source.indices.to_numpy()[rows][text] * np.int64(size) + word, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(used), pa.string()), source.dictionary.take(pa.array(used // size)),
                     words.take(pa.array(used % size)).cast(pa.string()), pa.array(np.bincount(of, minlength=len(used))),
                     pa.array(np.bincount(of, times, len(used)).astype(np.int64))], ["lang", "source", "term", "documents", "times"])

    # Written compactly: this is the one table that grows with the vocabulary.
    path = f"{shared_folder(docs.sparkSession)}/word-counts-{uuid.uuid4().hex}"
    docs.mapInArrow(run, "lang string, source string, term string, documents long, times long").groupBy("lang", "source", "term") \
        .agg(F.sum("documents").alias("documents"), F.sum("times").alias("times")).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    frequent = counts.groupBy("lang", "term").agg(F.sum("documents").alias("n")).where(F.col("n") >= least).select("lang", "term")
    return counts.join(frequent, ["lang", "term"]).select("lang", "source", "term", "times")


def _shares(times: np.ndarray, total, kept: int) -> np.ndarray:
    """Smoothed shares in billionths, exact for counts of any size."""
    if times.size and int(times.max()) >= 2 ** 63 // UNIT - 1:
        times = times.astype(object)
    return (1 + UNIT * (times + 1) // (total + kept)).astype(np.int64)


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare(key, table):
    """Compare all sources over one block of words; rows without a word name the sources and their totals."""
    import pyarrow as pa
    import pyarrow.compute as pc
    kept = table["kept"][0].as_py()
    head, uses = table.filter(pc.is_null(table["term"])), table.filter(pc.is_valid(table["term"]))
    names, totals = head["source"].combine_chunks(), head["times"].to_numpy()
    words = uses["term"].combine_chunks().dictionary_encode()
    words, word = words.dictionary, words.indices.to_numpy()
    times = np.zeros((len(names), len(words)), np.int64)
    times[pc.index_in(uses["source"], names).to_numpy(), word] = uses["times"].to_numpy()
    share = _shares(times, totals[:, None], kept) if kept else np.zeros(times.shape, np.int64)
    whole = _shares(times.sum(axis=0), totals.sum(), kept) if kept else np.zeros(len(words), np.int64)
    place = np.empty(len(words), np.int64)
    place[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    made = []
    for i in range(len(names)):
        others = np.flatnonzero(np.arange(len(names)) != i)
        made.append((i, "pair", names.take(pa.array(others)), _divergence(share[i], share).sum(axis=1)[others]))
        own = np.flatnonzero((times[i] > 0) & (share[i] > whole))
        value = _divergence(share[i][own], whole[own])
        first = np.lexsort((place[own], -value))[:WORDS_PER_SOURCE]  # no other word of the block can reach the report
        made.append((i, "term", words.take(pa.array(own[first])), value[first]))
    return pa.table({
        "lang": pa.array([key[0].as_py()] * sum(len(m[3]) for m in made), pa.string()),
        "source": names.take(pa.array(np.repeat([m[0] for m in made], [len(m[3]) for m in made]).astype(np.int64))),
        "part": pa.array([m[1] for m in made for _ in m[3]], pa.string()),
        "item": pa.chunked_array([m[2] for m in made], pa.string()),
        "value": np.concatenate([m[3] for m in made]).astype(np.int64)})


def source_divergence(docs: DataFrame, least: int = MIN_DOCUMENTS) -> DataFrame:
    """How far each source of a language is from the others, and its most telling words.

    Rows (lang, source, part, item, value, rank).  Part ``pair``: item is another source
    of the language, value their divergence over all kept words.  Part ``term``: item is
    a word that the source uses more than its language does, with its share of the
    divergence; the first ``WORDS_PER_SOURCE`` are given.  Largest values come first,
    ties by name.  Sources without any kept word are compared like all others; a
    language without kept words has divergences of 0.  No documents give no rows.
    """
    counts = checkpointed(frequent_words(docs, least))
    totals = counts.groupBy("lang", "source").agg(F.sum("times").alias("times"))
    sources = checkpointed(docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
                           .distinct().join(totals, ["lang", "source"], "left").fillna(0, ["times"]))
    languages = checkpointed(
        sources.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
        .join(counts.select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("kept")), "lang", "left")
        .fillna(0, ["kept"]).select("lang", "kept", F.ceil(F.greatest(F.col("kept") * F.col("sources"), F.lit(1)) / CELLS).alias("blocks")))
    languages = checked_broadcast(languages)
    rows = counts.join(languages, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "times", "kept")
    heads = sources.join(languages, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source",
        F.lit(None).cast("string").alias("term"), "times", "kept")
    compared = rows.unionByName(heads).groupBy("lang", "block").applyInArrow(
        _compare, "lang string, source string, part string, item string, value long")
    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= WORDS_PER_SOURCE))
