"""Packing of tokenized documents into training sequences of a fixed length.

Harmonic packing: a piece of ``n`` tokens belongs to class ``k`` if ``k`` pieces of its
length fit in one sequence and ``k + 1`` do not, and every sequence of class ``k`` takes
exactly ``k`` pieces. Each task fills its own sequences, so there is no shuffle and no
state shared between tasks.

Plain harmonic classes waste up to half a sequence, so documents are cut to fit them: a
piece that would leave more than ``slack`` of its share empty is cut to the full share of
the next class, and the rest is placed again. Pieces too short for a class of their own,
and the sequences still open when a task ends, are laid end to end.

Sequence numbers start from the task's partition number. Read the documents straight from
files, as a retried task then sees the same rows in the same order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000


def _printable_bytes() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, computed when a word is first looked up.

    For byte-level tokenizers that normalize to composed lower-case letters and treat runs
    of letters and punctuation apart. They never join characters across white space, so a
    text's ids are those of its words one after the other. A run of letters goes straight
    to the merge rules; any other word goes through the whole tokenizer.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.printable = {b: c for b, c in _printable_bytes().items() if b > 127}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        letters = word.rstrip(b".,;:!?")
        if letters.isalpha():  # ASCII letters only
            plain = letters.lower().decode()
        else:
            plain = letters.decode()
            if not plain.isalpha() or "\u03a3" in plain or not is_normalized("NFC", plain):  # the sigma's lower case depends on its place
                plain = None
            elif not (plain := plain.lower()).isalpha():
                plain = None
            else:
                plain = plain.encode().decode("latin-1").translate(self.printable)
        if plain is None:
            ids = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        elif len(letters) < len(word):
            ids = self[letters] + self.punctuation(word[len(letters) :])
        else:
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(plain)])
        self[word] = ids
        return ids

    def punctuation(self, run: bytes) -> bytes:
        return self.get(run) or self.setdefault(
            run, np.array(self.tokenizer.encode(run.decode(), add_special_tokens=False).ids, "<u4").tobytes())

    def of_text(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, (text or "").encode().split())), "<u4")


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    """One per worker process, so that what it remembers outlives a task."""
    return WordIds(definition)


class Sequences:
    """The sequences that one task fills."""

    def __init__(self, capacity: int, slack: float, max_class: int, first_id: int):
        self.capacity, self.slack, self.max_class, self.next_id = capacity, slack, max_class, first_id
        self.open: dict[int, list[tuple]] = {}
        self.crumbs: list[tuple] = []
        self.crumb_tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        at, total = 0, len(ids)
        while left := total - at:
            per_sequence = self.capacity // left  # 0: longer than a sequence
            if per_sequence == 0 or per_sequence * left < (1 - self.slack) * self.capacity:
                per_sequence += 1
            size = min(left, self.capacity // per_sequence)
            piece = (doc_id, at, ids[at : at + size], total)
            if per_sequence > self.max_class:
                self._lay(piece)
            else:
                pieces = self.open.setdefault(per_sequence, [])
                pieces.append(piece)
                if len(pieces) == per_sequence:
                    self._close(self.open.pop(per_sequence))
            at += size

    def _lay(self, piece: tuple) -> None:
        """Put a piece after the previous crumbs, cut where a sequence ends."""
        doc_id, start, ids, total = piece
        while len(ids):
            head = ids[: self.capacity - self.crumb_tokens]
            self.crumbs.append((doc_id, start, head, total))
            self.crumb_tokens += len(head)
            start, ids = start + len(head), ids[len(head) :]
            if self.crumb_tokens == self.capacity:
                self._close(self.crumbs)
                self.crumbs, self.crumb_tokens = [], 0

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Close what is open: the last tokens go to sequences of powers of two, which need no padding."""
        for k in sorted(self.open):
            for piece in self.open[k]:
                self._lay(piece)
        self.open, rest = {}, self.crumbs
        while rest:
            room = 1 << (sum(len(p[2]) for p in rest).bit_length() - 1)
            full, later = [], []
            for doc_id, start, ids, total in rest:
                head, tail = ids[:room], ids[room:]
                room -= len(head)
                if len(head):
                    full.append((doc_id, start, head, total))
                if len(tail):
                    later.append((doc_id, start + len(head), tail, total))
            self._close(full)
            rest = later
        self.crumbs, self.crumb_tokens = [], 0

    def taken(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 2,
    slack: float = 0.02,
    max_class: int = 64,
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    A document is its token ids followed by ``end_id``; a null or empty text is ``end_id``
    alone. ``start`` counts the document's ids before the piece, ``offset`` the ids before
    it in its sequence. Every id is in exactly one piece; repeated rows are packed each. A
    sequence shorter than ``capacity`` is to be padded to it unless its length is a power
    of two. ``tokenizer_file`` is read once, here, and sent to the tasks; its tokenizer must
    drop white space.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = _word_ids(definition)
        sequences = Sequences(capacity, slack, max_class, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], "<u4")
        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"], strict=True):
                sequences.add(doc_id, np.concatenate([ids.of_text(text), end]))
            yield sequences.taken()
        sequences.finish()
        yield sequences.taken()

    # Ids are text inside the tasks: pandas would turn a whole column with one null into inexact floats.
    chosen = docs.select(F.col(f"`{id_col}`").cast("long").cast("string").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return chosen.mapInPandas(
        fill, "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))
