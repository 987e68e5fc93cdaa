"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Each document gets a 64-bit fingerprint: a bit is set when it is set in over
half of the hashes of the document's word shingles.  Two fingerprints link at
``max_bits`` or fewer differing bits, and documents group by those links.

Linked pairs are found by the generalised pigeonhole principle.  The 64 bits
are cut into parts; if the parts are given thresholds that add up to
``max_bits - parts + 1``, any linked pair is within its threshold in at least
one part.  Bits that vary together share a part, so that the other parts stay
selective, and dynamic programming gives each part the threshold with the least
expected work.  The plan steers only the cost: every plan finds every link.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrorank.llm.common import any_columns, checkpointed, hash_share, map_rows
from hydrorank.llm.components import components
from hydrorank.operators.common import checked_broadcast

BITS = 64
HASH_SEED = 42
# Fingerprints whose key is shared by more than this many others are compared in blocks of about this size.
BLOCK = 4096
# Fingerprints sampled to estimate how selective each part is.
PLAN_SAMPLE = 2048
# Estimated cost of one row sent to the comparison, in compared pairs.
ROW_COST = 100.0


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 when it has no words."""
    from xxhash import xxh64_intdigest
    words = (text or "").encode().lower().split()  # on bytes: A-Z only, and only ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    ends = ends[-last:]
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, last, 1 << 15):  # long texts in pieces, so that memory stays bounded
        some = slice(at, at + (1 << 15))
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[:last][some].tolist(), ends[some].tolist())], dtype=">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    packed = np.packbits(set_bits * 2 > last)
    return int(packed.view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, content, bits): one row per document with a hash of its text and its fingerprint."""
    return map_rows(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("content"),
                    F.col(text_col).alias("text")),
        lambda rows: {"doc_id": rows["doc_id"], "content": rows["content"],
                      "bits": [fingerprint(t, shingle_words) for t in rows["text"]]},
        "doc_id long, content long, bits long")


def _grouped_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bit positions into equal parts, each grown from one bit by its most correlated free bits."""
    on = (sample[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(float)
    on -= on.mean(axis=0)
    norm = np.sqrt((on ** 2).sum(axis=0)) + 1e-9
    near = np.abs(on.T @ on) / np.outer(norm, norm)
    free, out = list(range(BITS)), []
    for left in range(parts, 0, -1):
        seed, size = free[0], len(free) // left
        part = sorted(free, key=lambda b: (b != seed, -near[seed, b], b))[:size]
        out.append(sorted(part))
        free = [b for b in free if b not in part]
    return out


def _mask(bits) -> int:
    return reduce(lambda m, b: m | 1 << b, bits, 0)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def search_plan(sample: np.ndarray, rows: int, max_bits: int) -> list[tuple[list[int], int]]:
    """The cheapest plan: (bit positions, threshold) for each part that is searched.

    ``sample`` holds fingerprints as unsigned numbers, ``rows`` is how many there
    are in all.  A part may get threshold -1, which leaves it out of the search.
    """
    best = None
    for parts in range(2, max_bits + 2):
        cut = _grouped_bits(sample, parts)
        cost = []
        for part in cut:
            own = sample & np.uint64(_mask(part))
            apart = np.bitwise_count(own[:, None] ^ own[None, :])
            near = np.bincount(apart[np.triu_indices(len(own), 1)], minlength=BITS + 1).cumsum()
            costs = {-1: 0.0}
            for t in range(max_bits + 1):
                keys = sum(comb(len(part), j) for j in range(t + 1))
                share = max(near[t] / max(1, len(own) * (len(own) - 1) / 2), keys / 2.0 ** len(part))
                costs[t] = ROW_COST * rows * (keys + (t > 0)) + share * rows * rows / 2
            cost.append(costs)
        # States: threshold total so far -> (cost, thresholds).
        states = {0: (0.0, ())}
        for costs in cost:
            reached: dict[int, tuple[float, tuple]] = {}
            for total, (spent, chosen) in states.items():
                for t, c in costs.items():
                    option = (spent + c, (*chosen, t))
                    reached[total + t] = min(option, reached.get(total + t, option))
            states = reached
        found = states.get(max_bits - parts + 1)
        if found and (best is None or found[0] < best[0]):
            best = (found[0], [(part, t) for part, t in zip(cut, found[1]) if t >= 0])
    return best[1]


def _linked(keys: np.ndarray, bits: np.ndarray, exact: np.ndarray, max_bits: int):
    """Links among rows sorted by key: rows of one key whose unsigned ``bits`` differ in ``max_bits`` or fewer.

    Compares rows at distance 1, 2, ... in the sorted order, as long as keys
    agree.  A link within an already connected group is left out, so a group of
    near copies gives about as many links as it has members.
    """
    group = np.arange(len(keys))

    def top(i):
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    here, lag = np.arange(len(keys)), 1
    while True:
        here = here[here + lag < len(keys)]
        here = here[keys[here] == keys[here + lag]]
        if not len(here):
            return
        there = here + lag
        hit = (exact[here] | exact[there]) & (np.bitwise_count(bits[here] ^ bits[there]) <= max_bits)
        hit &= group[here] != group[there]
        for i, j in zip(here[hit].tolist(), there[hit].tolist()):
            a, b = top(i), top(j)
            if a != b:
                group[max(a, b)] = min(a, b)
                yield int(bits[i]), int(bits[j])
        if hit.any():
            while (flat := group[group]).tobytes() != group.tobytes():
                group[:] = flat
        lag += 1


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct(bits)`` within ``max_bits``."""
    rows = distinct.count()
    sample = np.array([r.bits for r in distinct.orderBy(hash_share("bits"), "bits").limit(PLAN_SAMPLE).collect()],
                      dtype=np.int64).view(np.uint64)
    if rows < 2:
        return distinct.select(F.col("bits").alias("a"), F.col("bits").alias("b")).limit(0)
    entries = []
    for number, (part, threshold) in enumerate(search_plan(sample, rows, max_bits)):
        own = F.col("bits").bitwiseAND(F.lit(_signed(_mask(part))))
        for flips in range(threshold + 1):
            for changed in combinations(part, flips):
                key = own.bitwiseXOR(F.lit(_signed(_mask(changed)))) if changed else own
                entries.append(F.struct(F.lit(number).alias("part"), key.alias("key"), F.lit(not changed).alias("exact")))
    keyed = distinct.select("bits", F.inline(F.array(*entries)))

    # A key with many rows is cut into slices, and each pair of slices is compared on its own.
    hot = (keyed.groupBy("part", "key").count().where(F.col("count") > BLOCK)
           .select("part", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("slices")))
    slices = F.coalesce("slices", F.lit(1))
    mine = F.pmod(F.xxhash64("bits"), slices).cast("int")
    dealt = (keyed.join(hot, ["part", "key"], "left")
             .select("part", "key", "bits", "exact", mine.alias("mine"),
                     F.explode(F.sequence(F.lit(0), slices - 1)).alias("other"))
             .select("part", "key", "bits", "exact", F.least("mine", "other").alias("low"),
                     F.greatest("mine", "other").alias("high")))
    where = ["part", "key", "low", "high"]
    ordered = dealt.repartition(*where).sortWithinPartitions(*where)

    def link(frames):
        import pandas as pd
        rest = None
        for frame in frames:
            if rest is not None:
                frame = pd.concat([rest, frame], ignore_index=True)
            run = (frame[where] != frame[where].shift()).any(axis=1).cumsum().to_numpy()
            rest = frame[run == run[-1]] if len(run) else None  # its run may go on in the next batch
            yield compared(frame[run != run[-1]], run[run != run[-1]] if len(run) else run)
        if rest is not None:
            yield compared(rest, np.zeros(len(rest), np.int64))

    def compared(frame, run):
        import pandas as pd
        bits = frame["bits"].to_numpy(np.int64).view(np.uint64)
        found = np.array(list(_linked(run, bits, frame["exact"].to_numpy(bool), max_bits)), np.uint64).reshape(-1, 2)
        return pd.DataFrame(found.view(np.int64), columns=["a", "b"])

    return ordered.mapInPandas(link, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """(documents with content and bits, one row per fingerprint with the root of its group)."""
    marked = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = checkpointed(marked.select("bits").distinct())
    roots = components(near_links(distinct, max_bits)).toDF("bits", "root")
    return marked, distinct.join(roots, "bits", "left").select("bits", F.coalesce("root", "bits").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id that links reach from the document,
    itself included.  Null and blank texts have fingerprint zero and link like
    any other.  Repeated rows stay repeated; a row with a null doc_id keeps it
    and takes its group's id (null if the group has no other).
    """
    marked, rooted = _grouped(docs, shingle_words, max_bits, id_col, text_col)
    # Summed up by fingerprint first, so that a group of many copies is one row in the joins.
    first = checkpointed(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).join(rooted, "bits"))
    groups = first.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = first.join(groups, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


@any_columns("doc_id", "text")
def keep_first(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each near-duplicate group of ``docs(doc_id, text, ...)``, all columns as they are.

    The row with the smallest doc_id stays (any id before none); if a whole row
    is repeated, one of them.
    """
    marked, rooted = _grouped(docs, shingle_words, max_bits, "doc_id", "text")
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "content")
    first = checkpointed(marked.groupBy("bits").agg(F.min(row).alias("first")).join(rooted, "bits"))
    groups = first.groupBy("root").agg(F.min("first").alias("first"))
    named = first.select("bits", "root").join(groups, "root").select("bits", "first")
    placed = checkpointed(marked.groupBy("bits", "doc_id", "content").count().join(named, "bits")
                          .select(F.col("doc_id").alias("_id"), F.col("content").alias("_content"),
                                  (row == F.col("first")).alias("stays"), "count"))

    def rows_of(chosen: DataFrame, how: str) -> DataFrame:
        keys = checked_broadcast(chosen.select("_id", "_content"))
        return docs.join(keys, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_content")), how)

    repeated = placed.where("stays and count > 1")
    single = rows_of(placed.where("not stays or count > 1"), "left_anti")
    return single if repeated.isEmpty() else single.unionByName(
        rows_of(repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
