"""Packing of tokenised documents into fixed windows by minimum bin slack.

Documents longer than a window first fill whole windows; what remains of each
is a piece shorter than a window. Only the number of pieces of each length
matters for packing, so the plan is made from that short table: a subset-sum
search over bitsets finds the lengths that fill a window closest to its
capacity, the choice is traced back to counts, and it is repeated as often as
the pieces allow. Pieces no exact filling has room for are cut at powers of
two, which again fill windows exactly; the few parts left at the very end
make up shorter sequences, whose lengths are powers of two.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stemflow.session import work_root

WINDOW = 2048
END_ID = 1
TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"
CACHED_WORDS = 400_000    # words whose ids a task remembers
PUNCTUATION = string.punctuation.encode()
SEQUENCE_BITS = 20        # of a sequence's number that count it within its stretch
RANKED_TOGETHER = 1_000   # pieces of one length that one task numbers at once, about

PIECES = "doc_id long, doc_tokens long, start long, length long, ids_crc32 long, part_crcs array<long>"


def powers_of(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]


class WordEncoder:
    """Token ids of whole texts, word by word; ids of recent words are remembered.

    For BPE vocabularies that ignore case, drop white space and keep letters
    apart from punctuation: the ids of a text are then those of its words in
    order, and those of a word are its letters' and its final punctuation's.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(os.path.expandvars(tokenizer_file))
        self.merged = self.tokenizer.model.tokenize
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """Ids as unsigned little-endian 32-bit integers."""
        words = (text or "").encode().split()
        known = self.known
        if len(known) > CACHED_WORDS:  # the words met first are mostly the common ones
            known = self.known = dict(islice(known.items(), CACHED_WORDS // 2))
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join(map(known.__getitem__, words))

    def _word(self, word: bytes) -> bytes:
        letters = word.rstrip(PUNCTUATION)
        if letters.isalpha():
            ids = array("I", [token.id for token in self.merged(letters.lower().decode())]).tobytes()
        elif letters.decode().lower().isalpha():
            ids = self._ids(letters)
        else:
            return self._ids(word)
        end = word[len(letters):]
        if end and end not in self.known:
            self.known[end] = self._ids(end)
        return ids + self.known[end] if end else ids

    def _ids(self, word: bytes) -> bytes:
        return array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_file: str = TOKENIZER, window: int = WINDOW,
                 end_id: int = END_ID) -> DataFrame:
    """Each document's ids, closed by ``end_id``, in pieces of at most ``window`` ids.

    Carries a checksum of each piece and, for pieces shorter than the window,
    of its parts should it be cut at powers of two.
    """
    end = np.array([end_id], "<u4").tobytes()

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            out = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                for at in range(0, len(ids), 4 * window):
                    piece, parts = ids[at:at + 4 * window], []
                    if len(piece) < 4 * window:
                        done = 0
                        for size in powers_of(len(piece) // 4):
                            parts.append(zlib.crc32(piece[4 * done:4 * (done + size)]))
                            done += size
                    out.append((key, len(ids) // 4, at // 4, len(piece) // 4, zlib.crc32(piece), parts))
            if out:
                long = pa.int64()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [long] * 5 + [pa.list_(long)])],
                    names=["doc_id", "doc_tokens", "start", "length", "ids_crc32", "part_crcs"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(per_batch, PIECES))


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` with the least slack, long ones first.

    Bit s of ``reached`` is set when some choice of pieces adds up to s; each
    step that widens it is kept, and walking the steps back gives the counts.
    """
    reached, steps, room = 1, [], (1 << capacity + 1) - 1
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], capacity // length), 1
        while left:
            taken = min(times, left)
            steps.append((reached, length, taken))
            reached |= reached << length * taken & room
            left, times = left - taken, times * 2
        if reached >> capacity:
            break
    total, chosen = reached.bit_length() - 1, {}
    for before, length, taken in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + taken
            total -= length * taken
    return chosen


def plan_windows(counts: dict[int, int], window: int, first_sequence: int,
                 last_round: bool) -> tuple[list[tuple[int, ...]], int]:
    """Assign pieces, known by length and rank, to sequences.

    Returns placements ``(length, rank, sequence, per sequence, offset)``, each
    holding from that rank on, and the next free sequence. Sequence -1 marks
    pieces without an exact filling. In the last round all lengths are powers
    of two: once too few are left for a window, they fill halves, quarters
    and so on.
    """
    left, ranks, placed = dict(counts), dict.fromkeys(counts, 0), []
    while left:
        longest = max(left)
        rest = {**left, longest: left[longest] - 1}
        chosen = fullest({k: v for k, v in rest.items() if v}, window - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        full = sum(k * v for k, v in chosen.items()) == window
        if not full and last_round:
            window //= 2
            continue
        if not full:
            chosen = {longest: 1}
        times = min(left[k] // v for k, v in chosen.items())
        offset = 0
        for length in sorted(chosen, reverse=True):
            placed.append((length, ranks[length], first_sequence if full else -1,
                           chosen[length], offset))
            offset += length * chosen[length]
            ranks[length] += times * chosen[length]
            left[length] -= times * chosen[length]
            if not left[length]:
                del left[length]
        if full:
            first_sequence += times
    return sorted(placed), first_sequence


def _ranked(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0; a common length is numbered by many tasks."""
    groups = F.ceil(F.col("n") / RANKED_TOGETHER)
    salted = (pieces.join(F.broadcast(counts), "length")  # one row per length up to the window
              .withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), groups)))
    earlier = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("size"))
               .select("length", "salt", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "start", "ids_crc32")
    return (salted.withColumn("within", F.row_number().over(within))
            .join(offsets, ["length", "salt"])
            .withColumn("rank", F.col("before") + F.col("within") - 1)
            .select(*pieces.columns, "rank"))


def place_pieces(pieces: DataFrame, plan_lengths: Callable[[dict[int, int]], list[tuple[int, ...]]]) -> DataFrame:
    """Give every piece the ``sequence_id`` and ``offset`` that a plan made from lengths alone sets.

    ``plan_lengths`` gets the number of pieces of each length and returns rows
    ``(length, rank, sequence, per sequence, offset)``: from that rank on,
    pieces of the length fill sequences in turn, so many in each. Sequence -1
    marks pieces left out. ``pieces`` needs ``doc_id``, ``start``, ``length``
    and ``ids_crc32``; further columns are kept.
    """
    counts = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n"))
    plan = plan_lengths({r.length: r.n for r in counts.collect()})
    table = np.array(plan or np.empty((0, 5)), dtype=np.int64)
    sent = pieces.sparkSession.sparkContext.broadcast(table)
    kept = pieces.columns

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, per_sequence, offsets = sent.value.T
        starts = lengths << 48 | ranks
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted(starts, length << 48 | rank, side="right") - 1
            nth = rank - ranks[at]
            sequence = np.where(sequences[at] < 0, -1, sequences[at] + nth // per_sequence[at])
            offset = offsets[at] + nth % per_sequence[at] * length
            columns = [batch.column(c) for c in kept] + [pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "sequence_id", "offset"])

    schema = StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long")
    return _ranked(pieces, counts).mapInArrow(per_batch, schema)


def _placed(pieces: DataFrame, window: int, first_sequence: int,
            last_round: bool) -> tuple[DataFrame, int]:
    following = []

    def plan(counts: dict[int, int]) -> list[tuple[int, ...]]:
        rows, next_sequence = plan_windows(counts, window, first_sequence, last_round)
        following.append(next_sequence)
        return rows

    return place_pieces(pieces, plan), following[0]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer_file: str = TOKENIZER, window: int = WINDOW,
                   end_id: int = END_ID) -> DataFrame:
    """Pack all documents; one row per piece with its place in a sequence.

    Returns ``id_col``, ``start`` and ``length`` (ids of the document before
    and in the piece), ``ids_crc32`` (of the ids as unsigned little-endian
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``. Every id
    lies in exactly one piece; a sequence is full or its length is a power of
    two. ``window`` must be a power of two.

    Null and empty texts consist of ``end_id`` alone. Repeated rows are packed
    as often as they occur. Other columns are ignored, whatever their names;
    an empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    pieces = token_pieces(docs, id_col, text_col, tokenizer_file, window, end_id).checkpoint()
    placed, next_sequence = _placed(pieces, window, 0, last_round=False)
    placed = placed.checkpoint()
    # binary digits of the length, largest first, are the sizes of the parts
    sizes = F.filter(F.transform(F.sequence(F.lit(window.bit_length() - 1), F.lit(0), F.lit(-1)),
                                 lambda k: F.col("length").bitwiseAND(F.call_function(
                                     "shiftleft", F.lit(1).cast("long"), k))), lambda size: size > 0)
    parts = (placed.where("sequence_id < 0").withColumn("sizes", sizes)
             .select("*", F.posexplode("part_crcs").alias("nth", "crc"))
             .select("doc_id", "doc_tokens",
                     (F.col("start") + F.aggregate(F.slice("sizes", F.lit(1), F.col("nth")),
                                                   F.lit(0).cast("long"), lambda a, b: a + b)).alias("start"),
                     F.element_at("sizes", F.col("nth") + 1).alias("length"), F.col("crc").alias("ids_crc32"),
                     F.array().cast("array<long>").alias("part_crcs")))
    cut, _ = _placed(parts, window, next_sequence, last_round=True)
    return (placed.where("sequence_id >= 0").unionByName(cut)
            .select(F.col("doc_id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                    "sequence_id", "offset"))


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, which keeps the words it has met."""
    return WordEncoder(tokenizer_file)


def pack_together(pieces: list[tuple], window: int) -> list[tuple]:
    """Pack pieces ``(document, its ids, start, ids)``, ids as bytes; adds sequence from 0 and offset to each.

    Pieces without an exact filling are cut at powers of two and packed in a second round.
    """
    placed, following = [], 0
    for last_round in (False, True):
        alike = defaultdict(list)
        for piece in pieces:
            alike[len(piece[3]) // 4].append(piece)
        plan, following = plan_windows({k: len(v) for k, v in alike.items()}, window, following, last_round)
        pieces = []
        for (length, rank, sequence, each, offset), then in zip(plan, [*plan[1:], (0, 0)]):
            for nth, piece in enumerate(alike[length][rank:then[1] if then[0] == length else None]):
                if sequence >= 0:
                    placed.append((*piece, sequence + nth // each, offset + nth % each * length))
                    continue
                document, tokens, start, ids = piece
                for size in powers_of(length):
                    pieces.append((document, tokens, start, ids[:4 * size]))
                    start, ids = start + size, ids[4 * size:]
    return placed


def pack_in_order(docs: DataFrame, stretch_col: str, id_col: str = "doc_id", text_col: str = "text",
                  tokenizer_file: str = TOKENIZER, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack documents so that sequences follow the order of ``stretch_col``; returns their token ids.

    Only documents of one stretch share sequences, and a later stretch has
    larger ``sequence_id``s. A stretch is packed by one task, so it should
    hold some thousand documents; it must be a whole number from 0 to 2**42.
    Returns what ``pack_documents`` does and ``ids``, and treats nulls, empty
    texts, repeated rows and empty tables alike.
    """
    def pack(stretch: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        encoder, end, pieces = _encoder(tokenizer_file), np.array([end_id], "<u4").tobytes(), []
        for document, text in zip(group.column("id").to_pylist(), group.column("text")):
            ids = encoder.encode(text.as_py()) + end
            pieces += [(document, len(ids) // 4, at // 4, ids[at:at + 4 * window])
                       for at in range(0, len(ids), 4 * window)]
        first = stretch[0].as_py() << SEQUENCE_BITS
        rows = [(document, start, len(ids) // 4, zlib.crc32(ids), tokens, first + sequence, offset,
                 np.frombuffer(ids, "<i4")) for document, tokens, start, ids, sequence, offset
                in pack_together(pieces, window)]
        types = [pa.int64()] * 7 + [pa.list_(pa.int32())]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                        names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    return (docs.select(F.col(stretch_col).cast("long").alias("stretch"), F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).alias("text"))
            .groupBy("stretch").applyInArrow(
                pack, "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                      "offset long, ids array<int>")
            .withColumnRenamed("id", id_col))
