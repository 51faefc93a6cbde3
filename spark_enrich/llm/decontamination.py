"""Search for benchmark items inside training documents, also where they were edited.

Every short run of words of an item is a seed, so an edited copy is looked at wherever any
such run is left unchanged. Where a document holds a seed, the words around it are compared
with the item: passages that share too few words to reach the least score are passed over,
the others are aligned by Smith-Waterman, which tolerates replaced, missing and added words.

Items are handled in blocks of bounded size that are sent to the tasks; documents are
never shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z and turns ASCII punctuation into spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 128 and not chr(c).isalnum() else c for c in range(256))

MATCH, MISMATCH, GAP = 2, -1, -1


def plain_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


def _runs(words: list[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*[words[i:] for i in range(size)])


def alignment_score(item: np.ndarray, passage: np.ndarray) -> int:
    """Smith-Waterman score of the best local alignment of two sequences of word numbers."""
    steps = -GAP * np.arange(len(passage) + 1)
    above, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        here = np.zeros_like(above)
        here[1:] = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        np.maximum(here, 0, out=here)
        here = np.maximum.accumulate(here + steps) - steps  # gaps along the passage
        best, above = max(best, int(here.max())), here
    return best


class ItemIndex:
    """Benchmark items by their seeds."""

    def __init__(self, items: list[tuple[int, list[bytes]]], seed_words: int, min_score: float):
        self.seed_words, self.min_score = seed_words, min_score
        self.ids, self.words = zip(*items)
        self.counts = [Counter(words) for words in self.words]
        self.numbers = [{w: i for i, w in enumerate(counts)} for counts in self.counts]
        self.seeds: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
        for item, words in enumerate(self.words):
            for at, run in enumerate(_runs(words, seed_words)):
                self.seeds[run].append((item, at))

    def _passages(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``item, start, end`` of the words around seeds, where passages of one item that overlap are merged."""
        around = defaultdict(list)
        for i, run in enumerate(_runs(words, self.seed_words)):
            if run in self.seeds:
                for item, at in self.seeds[run]:
                    size = len(self.words[item])
                    around[item].append((max(0, i - at - size // 4), i - at + size + size // 4))
        for item, spans in around.items():
            start, end = None, None
            for a, b in sorted(spans):
                if start is None or a > end:
                    if start is not None:
                        yield item, start, end
                    start, end = a, b
                end = max(end, b)
            yield item, start, end

    def matches(self, text: str | None) -> list[dict]:
        words, best = plain_words(text), {}
        for item, start, end in self._passages(words):
            target, numbers = self.words[item], self.numbers[item]
            passage = words[start:end]
            shared = (self.counts[item] & Counter(passage)).total()
            if shared < self.min_score * len(target):  # the score cannot exceed MATCH for each shared word
                continue
            score = alignment_score(np.array([numbers[w] for w in target]), np.array([numbers.get(w, -1) for w in passage]))
            score = score / (MATCH * len(target))
            if score >= self.min_score:
                found = (score, -start)
                best[self.ids[item]] = max(found, best.get(self.ids[item], found))
        return [{"item_id": item, "score": score, "near_word": -start} for item, (score, start) in sorted(best.items())]


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    seed_words: int = 3,
    min_score: float = 0.5,
    block_items: int = 5_000,
) -> Column:
    """A column for ``docs``: array of ``item_id, score, near_word`` for each item found in ``text_col``.

    ``score`` is the alignment's share of the best possible one; items below ``min_score``
    are left out, as are copies without ``seed_words`` unchanged words in a row. Case and
    ASCII punctuation do not count. Items without an id, without a text or with fewer than
    ``seed_words`` words are never found; a null or empty text holds none. All texts that
    share an id are searched, and the best match of any counts.
    """
    usable = benchmark.select(F.col(f"`{item_col}`").cast("long").alias("item"), F.col(f"`{item_text_col}`").alias("text")).dropna()
    blocks = max(1, -(-usable.count() // block_items))
    kind = "array<struct<item_id:long,score:double,near_word:int>>"
    columns = []
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toPandas().drop_duplicates()
        items = [(i, w) for i, t in zip(rows["item"].tolist(), rows["text"]) if len(w := plain_words(t)) >= seed_words]
        if not items:
            continue
        columns.append(_matcher(items, seed_words, min_score, kind)(F.col(f"`{text_col}`")))
    return F.concat(*columns) if columns else F.array().cast(kind)


def _matcher(items: list[tuple[int, list[bytes]]], seed_words: int, min_score: float, kind: str):
    @F.pandas_udf(kind)
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(items, seed_words, min_score)
        for texts in batches:
            yield pd.Series([index.matches(t) for t in texts], dtype=object)

    return match


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item is found."""
    return docs.where(F.size(benchmark_matches(docs, benchmark, **options)) == 0)
