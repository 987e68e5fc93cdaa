"""Token counts of texts without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character, and dynamic programming carries the piece count of the best way to
reach it.  Two kinds of piece vocabulary are counted exactly:

* ``unigram``: the way with the highest total score; among equals the one whose
  last piece is longest, as unigram tokenizers choose.
* ``bpe``: merge-based tokenizers leave exactly one way in which no two
  neighbouring pieces would have been merged differently, so a piece extends a
  way only if merging it with the piece before it gives those same two pieces.

Spaces become the word mark and a text starts with one.  No piece has a mark
after another character, so words are counted on their own and remembered.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



MARK = "▁"
WORD_MEMORY = 300_000
PAIR_MEMORY = 1_000_000
UNKNOWN_PENALTY = 10.0
_SEGMENT = re.compile(f"{MARK}*[^{MARK}]*")


@dataclass
class Vocabulary:
    """Pieces with their scores; ``bytes_for_unknown``: an unknown character costs one token per UTF-8 byte."""
    scores: dict[str, float]
    kind: str = "bpe"
    bytes_for_unknown: bool = True


def read_vocabulary(path: str, kind: str = "bpe") -> Vocabulary:
    """Read a SentencePiece model file (on the machine that starts the job)."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    return Vocabulary({model.id_to_piece(i): model.get_score(i) for i in plain}, kind,
                      any(model.is_byte(i) for i in range(model.get_piece_size())))


class TokenCounter:
    """Counts tokens of texts for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        from ahocorasick import Automaton
        self.scores, self.per_byte = vocabulary.scores, vocabulary.bytes_for_unknown
        self.best_way = {"unigram": self._highest_score, "bpe": self._merged}[vocabulary.kind]
        self.automaton = Automaton()
        for piece in self.scores:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.letters = {p for p in self.scores if len(p) == 1}
        self.unknown = min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.by_word = not any(re.search(f"[^{MARK}]{MARK}", p) for p in self.scores)
        self.words: dict[str, int] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def count(self, text: str | None) -> int:
        """Number of tokens; null and empty texts have none."""
        if not text:
            return 0
        marked = MARK + text.replace(" ", MARK)
        words, total = self.words, 0
        for segment in _SEGMENT.findall(marked) if self.by_word else [marked]:
            known = words.get(segment)
            if known is None:
                known = self.best_way(segment)
                if len(words) >= WORD_MEMORY:
                    words.clear()
                if len(segment) < 64:
                    words[segment] = known
            total += known
        return total

    def _pieces(self, text: str):
        """(position of its last character, (piece, length)), longest first at each position; unknown characters too."""
        if self.letters.issuperset(text):
            return self.automaton.iter(text)
        unknown = [(at, (char, 1)) for at, char in enumerate(text) if char not in self.letters]
        return sorted([*self.automaton.iter(text), *unknown], key=lambda x: (x[0], -x[1][1]))

    def _merged(self, text: str) -> int:
        """The count of the one way whose neighbours all stay apart."""
        last = [""] + [None] * len(text)  # the last piece of the way to each position
        counts = [0] * (len(text) + 1)
        pairs = self.pairs
        for end, (piece, length) in self._pieces(text):
            end += 1
            before = last[end - length]
            if before is None or last[end] is not None:
                continue
            if before:
                apart = pairs.get((before, piece))
                if apart is None:
                    apart = self._apart(before, piece)
                if not apart:
                    continue
            last[end] = piece
            counts[end] = counts[end - length] + (1 if length > 1 else self._cost(piece, before))
        return counts[-1]

    def _highest_score(self, text: str) -> int:
        """The count of the way with the highest total score."""
        last = [""] + [None] * len(text)
        counts, totals = [0] * (len(text) + 1), [0.0] * (len(text) + 1)
        for end, (piece, length) in self._pieces(text):
            end += 1
            total = totals[end - length] + self.scores.get(piece, self.unknown)
            if last[end] is None or total > totals[end]:
                before = last[end - length]
                last[end], totals[end] = piece, total
                counts[end] = counts[end - length] + self._cost(piece, before)
        return counts[-1]

    def _cost(self, piece: str, before: str) -> int:
        if piece in self.scores:
            return 1
        if self.per_byte:
            return len(piece.encode("utf-8", "surrogatepass"))
        return int(not before or before in self.scores)  # a run of unknown characters is one token

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of ``left + right`` ends in these two pieces."""
        scores, parts = self.scores, list(left + right)
        joined = [scores.get(a + b) for a, b in zip(parts, parts[1:])]
        while joined:
            top, at = None, 0
            for i, score in enumerate(joined):
                if score is not None and (top is None or score > top):
                    top, at = score, i
            if top is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = scores.get(parts[at - 1] + parts[at])
            if at < len(joined):
                joined[at] = scores.get(parts[at] + parts[at + 1])
        known = parts == [left, right]
        if len(self.pairs) >= PAIR_MEMORY:
            self.pairs.clear()
        self.pairs[left, right] = known
        return known


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens.  Null and empty texts have 0."""

    def run(batches):
        import pyarrow as pa
        counter = TokenCounter(vocabulary)
        for batch in batches:
            counts = [counter.count(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, n_tokens long")
