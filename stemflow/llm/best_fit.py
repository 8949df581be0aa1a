"""Best-fit decreasing packing of tokenised documents into fixed windows.

Longest documents first, each goes into the open sequence with the least room
that still holds it. Sequences with the same room are alike, so a segment tree
over the possible amounts of room finds the tightest one in logarithmic time,
and documents of one length are placed together: the plan is made from the
number of pieces of each length, however many documents there are.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemflow.llm.packing import place_pieces
from stemflow.session import work_root

WINDOW = 1024
END_ID = 2
TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"

# How byte-level vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space longer than this is more than the fast encoder's patterns can take.
LONG_GAP = re.compile(r"\s{50000}")


class ByteEncoder:
    """Token ids of whole texts for a byte-level BPE vocabulary in a ``tokenizers`` file.

    Ids equal those of the ``tokenizers`` library; the same vocabulary is run
    by ``tiktoken``, which takes a quarter of the time.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        self.file = os.path.expandvars(tokenizer_file)
        with open(self.file, encoding="utf-8") as file:
            saved = json.load(file)
        # Vocabularies write each byte as one printable letter: itself where it is one, else the next from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.special = {token["content"]: token["id"] for token in saved["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): rank
                 for token, rank in saved["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens=self.special)
        self.names = set(self.special)

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.uint32)
        if len(text) >= 50000 and LONG_GAP.search(text):
            from tokenizers import Tokenizer
            ids = Tokenizer.from_file(self.file).encode(text, add_special_tokens=False).ids
            return np.array(ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special=self.names, disallowed_special=())


class Rooms:
    """Open sequences by the room they have left, as a segment tree over 0 to ``window``.

    A leaf holds runs of consecutive sequences with exactly that room; a node
    above tells whether any leaf below it holds some.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, sequences: int) -> None:
        self.runs.setdefault(room, []).append((first, sequences))
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = True
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The least room of an open sequence that holds ``length``."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:         # nothing lies to the right under this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:   # down to the leftmost leaf that holds some
            node = 2 * node + (not self.filled[2 * node])
        return node - self.leaves

    def take(self, room: int) -> tuple[int, int]:
        """Remove and return one run of sequences with that room."""
        run = self.runs[room].pop()
        node = room + self.leaves
        self.filled[node] = bool(self.runs[room])
        while node > 1 and not self.filled[node]:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]
        return run


def plan_best_fit(counts: dict[int, int], window: int) -> list[tuple[int, ...]]:
    """Assign pieces, known by length and rank, to sequences.

    The outcome is that of placing piece by piece: once a sequence takes one
    piece, it stays the tightest for that length until it is too full, and
    then comes the next one like it. Returns rows ``(length, rank, sequence,
    per sequence, offset)`` as ``place_pieces`` takes them.
    """
    rooms, placed, opened = Rooms(window), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                room, sequences = window, -(-left // (window // length))
                first, opened = opened, opened + sequences
            else:
                first, sequences = rooms.take(room)
            each = min(room // length, left)
            used = min(sequences, left // each)
            placed.append((length, rank, first, each, window - room))
            rooms.add(room - each * length, first, used)
            if used < sequences:
                rooms.add(room, first + used, sequences - used)
            rank, left = rank + used * each, left - used * each
    return sorted(placed)


def document_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    tokenizer_file: str = TOKENIZER, window: int = WINDOW, end_id: int = END_ID,
                    with_ids: bool = False) -> DataFrame:
    """Each document's ids, closed by ``end_id``; longer ones than ``window`` are cut, the first piece short."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_file)
        for batch in batches:
            out = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % window + 1, len(ids) + 1, window)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    held = ids[start:end]
                    out.append((key, piece, start, end - start, zlib.crc32(held.tobytes()), held.astype("i4")))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    fields = [("doc_id", "long", pa.int64()), ("piece", "int", pa.int32()), ("start", "long", pa.int64()),
              ("length", "long", pa.int64()), ("ids_crc32", "long", pa.int64()),
              ("ids", "array<int>", pa.list_(pa.int32()))][:5 + with_ids]
    names, types = [f[0] for f in fields], [f[2] for f in fields]
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(per_batch, ", ".join(f"{name} {kind}" for name, kind, _ in fields)))


def pack_best_fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  tokenizer_file: str = TOKENIZER, window: int = WINDOW, end_id: int = END_ID,
                  with_ids: bool = False) -> DataFrame:
    """Pack all documents into few sequences of at most ``window`` ids; one row per piece.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length``, ``ids_crc32`` (of the ids as unsigned
    little-endian 32-bit integers), ``sequence_id`` and ``offset`` (its place
    there, without gaps); with ``with_ids`` also the ids themselves. Only
    documents longer than a window are cut.

    Null and empty texts consist of ``end_id`` alone. Repeated rows are packed
    as often as they occur. Other columns are ignored, whatever their names;
    an empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    pieces = document_pieces(docs, id_col, text_col, tokenizer_file, window, end_id, with_ids).checkpoint()
    return (place_pieces(pieces, lambda counts: plan_best_fit(counts, window))
            .withColumnRenamed("doc_id", id_col))
