"""Token counts of texts for a piece vocabulary, without making token ids.

The vocabulary is a byte-pair model of the sentencepiece library.  An input
starts as one symbol per character.  A heap holds the adjacent pairs that form
a piece, best score first and leftmost first among equals; a linked list of
symbols tells each pair's neighbours.  Every merge lowers the number of symbols
by one, so the count is the number of characters minus the merges, plus the
further bytes of characters that the vocabulary lacks.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: The mark that stands for a space.
SPACE = "▁"
#: Chunks whose count a Python worker remembers at most, and their length.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64


class PieceCounter(dict):
    """Counts tokens; as a dictionary it maps known chunks to their counts."""

    def __init__(self, model: bytes):
        super().__init__()
        sp = SentencePieceProcessor(model_proto=model)
        usable = [
            i
            for i in range(sp.get_piece_size())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))
        ]
        self.rank = {sp.id_to_piece(i): -sp.get_score(i) for i in usable}
        self.characters = {piece for piece in self.rank if len(piece) == 1}
        # No merge crosses the start of a word if no piece has a space mark behind
        # another character; chunks can then be counted by themselves.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.rank)
        self.chunks = re.compile("(?s).+" if crossing else f"{SPACE}+[^{SPACE}]*").findall

    def merged(self, chunk: str) -> int:
        """The number of tokens of a chunk."""
        rank, n = self.rank, len(chunk)
        end = list(range(1, n + 1))  # of the symbol that starts here; 0: merged away
        before = list(range(-1, n - 1))  # start of the symbol on the left
        heap = [(rank[p], i, i + 2) for i in range(n - 1) if (p := chunk[i : i + 2]) in rank]
        heapify(heap)
        merges = 0
        while heap:
            _, left, stop = heappop(heap)
            middle = end[left]
            if not middle or middle >= stop or end[middle] != stop:
                continue  # one of the two symbols has changed meanwhile
            merges += 1
            end[left], end[middle] = stop, 0
            if stop < n:
                before[stop] = left
                if (p := chunk[left : end[stop]]) in rank:
                    heappush(heap, (rank[p], left, end[stop]))
            if left:
                start = before[left]
                if (p := chunk[start:stop]) in rank:
                    heappush(heap, (rank[p], start, stop))
        if self.characters.issuperset(chunk):
            return n - merges
        return n - merges + sum(len(c.encode()) - 1 for c in chunk if c not in self.characters)

    def __missing__(self, chunk: str) -> int:
        count = self.merged(chunk)
        if len(chunk) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = count
        return count

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.chunks(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=2)
def counter(model: bytes) -> PieceCounter:
    """One PieceCounter for each Python worker and vocabulary."""
    return PieceCounter(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default the 32 thousand pieces in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        return f.read()


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of each text, without begin or end marks.

    The model must keep texts as they are (the ``identity`` normalizer with a
    leading space), as models with byte fallback do.  Null and empty texts have
    no tokens.  Strings that look like special tokens count as ordinary text.
    """

    @F.arrow_udf("bigint")
    def counts(texts: pa.Array) -> pa.Array:
        c = counter(model)
        return pa.array((c.count(t.as_py()) for t in texts), pa.int64())

    return counts(text)
