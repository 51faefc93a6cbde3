"""Removal of passages that an earlier document already holds, wherever they stand in the text.

Documents are parsed relative to a reference, in the manner of relative Lempel-Ziv: the
reference is the text of all documents with a smaller id, and a document is cut greedily
into the longest stretches found there. Stretches of at least ``phrase_words`` words are
duplicate spans.

The reference is indexed by its phrases of that length, spread over blocks by phrase hash;
a block keeps the smallest document id of each phrase. Every document is factored against
every block, by looking up each of its phrases where it would be. Consecutive phrases that
are found make up one factor. Two neighbouring factors may come from different documents,
so the phrases across their boundary are looked up as well, and a word is removed exactly
when some phrase over it starts in an earlier document.

Phrases travel packed, one row per task and block, and a document sends each phrase once,
so the commonest passage adds at most one entry per document to its block. The number of
blocks follows from the size of the texts, which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of text whose phrases one block indexes, and whose words one task cuts.
BLOCK_CHARACTERS = 16_000_000


def phrase_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash for every ``size`` consecutive words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
    return np.array([xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(starts, ends[size - 1 :].tolist())], np.uint64)


def _by_block(keys: np.ndarray, blocks: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each remainder of the keys modulo ``blocks``, the positions of its keys, in order."""
    block = keys % keys.dtype.type(blocks)
    order = np.argsort(block, kind="stable")
    numbers, first = np.unique(block[order], return_index=True)
    for number, positions in zip(numbers.tolist(), np.split(order, first[1:])):
        yield number, positions


def _packed(docs: np.ndarray, hashes: np.ndarray) -> tuple[bytes, bytes]:
    """Document ids as differences, which compress well, and hashes."""
    return np.diff(docs, prepend=np.int64(0)).tobytes(), hashes.tobytes()


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    docs = [np.cumsum(np.frombuffer(d, np.int64)) for d in rows["docs"]]
    hashes = [np.frombuffer(h, np.uint64) for h in rows["hashes"]]
    return (np.concatenate(docs), np.concatenate(hashes)) if docs else (np.empty(0, np.int64), np.empty(0, np.uint64))


def remove_repeated_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", phrase_words: int = 13
) -> DataFrame:
    """``id, n_words, kept_text, removed`` per row: kept words joined by one space, removed ``[start, end]`` word spans.

    Null and empty texts have no words. Rows that share an id are the same document to each
    other, so they do not make each other lose words. Rows without an id neither lose words
    nor make others lose any.
    """
    # Ids are text inside the tasks: pandas would turn a whole column with one null into inexact floats.
    chosen = docs.select(F.col(f"`{id_col}`").cast("long").cast("string").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    characters = chosen.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-characters // BLOCK_CHARACTERS))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = batch[batch["id"].notna()]
            hashes = [np.unique(phrase_hashes(t.encode().split(), phrase_words)) for t in known["text"]]
            if not hashes:
                continue
            ids = np.repeat(known["id"].to_numpy().astype(np.int64), [len(h) for h in hashes])
            every = np.concatenate(hashes)
            rows = [(block, *_packed(ids[at], every[at])) for block, at in _by_block(every, blocks)]
            yield pd.DataFrame(rows, columns=["block", "docs", "hashes"])

    def find_later(rows: pd.DataFrame) -> pd.DataFrame:
        ids, hashes = _unpacked(rows)
        order = np.lexsort((ids, hashes))
        ids, hashes = ids[order], hashes[order]
        starts = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] ^ np.uint64(1)))
        first = np.repeat(ids[starts], np.diff(starts, append=len(hashes)))
        ids, hashes = ids[ids > first], hashes[ids > first]
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        found = [(block, *_packed(ids[at], hashes[at])) for block, at in _by_block(ids, blocks)]
        return pd.DataFrame(found, columns=["part", "docs", "hashes"])

    def cut(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        ids, hashes = _unpacked(found)
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        rows = []
        for doc, text in zip(texts["id"], texts["text"]):
            words, removed = text.encode().split(), []
            n_words = len(words)
            first, last = (0, 0) if pd.isna(doc) else np.searchsorted(ids, [int(doc), int(doc) + 1])
            if last > first:
                starts = np.flatnonzero(np.isin(phrase_hashes(words, phrase_words), hashes[first:last]))
                edges = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + phrase_words, minlength=n_words + 1)
                covered = np.cumsum(edges)[:n_words] > 0
                bounds = np.flatnonzero(np.diff(covered, prepend=False, append=False))
                removed = bounds.reshape(-1, 2).tolist()
                words = [w for w, gone in zip(words, covered.tolist()) if not gone]
            rows.append((doc, n_words, b" ".join(words).decode(), removed))
        return pd.DataFrame(rows, columns=["id", "n_words", "kept_text", "removed"])

    later = (chosen.mapInPandas(send, "block long, docs binary, hashes binary")
             .groupBy("block").applyInPandas(find_later, "part long, docs binary, hashes binary"))
    parted = chosen.withColumn("part", F.coalesce(F.pmod(F.col("id").cast("long"), F.lit(blocks)), F.lit(0)).cast("long"))
    return parted.groupBy("part").cogroup(later.groupBy("part")).applyInPandas(
        cut, "id string, n_words long, kept_text string, removed array<array<int>>").withColumn("id", F.col("id").cast("long"))
