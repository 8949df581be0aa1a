"""Best-fit packing against placing piece by piece, and its ids against the tokenizer's."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from stemflow.llm.best_fit import TOKENIZER, ByteEncoder, pack_best_fit, plan_best_fit

SCHEMA = "doc_id long, text string, length string, rank string, sequence_id string"


def rooms_piece_by_piece(lengths: list[int], window: int) -> list[int]:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(window - length)
    return sorted(rooms)


def test_plan_equals_placing_piece_by_piece():
    rng = random.Random(1)
    for _ in range(300):
        window = rng.choice([1, 5, 16, 37, 64])
        lengths = [rng.randint(1, window) for _ in range(rng.randrange(80))]
        held = defaultdict(int)
        plan, counts = plan_best_fit(Counter(lengths), window), Counter(lengths)
        for length, count in counts.items():
            starts = [row for row in plan if row[0] == length]
            for rank in range(count):
                _, first, sequence, each, _ = [row for row in starts if row[1] <= rank][-1]
                held[sequence + (rank - first) // each] += length
        assert sorted(window - used for used in held.values()) == rooms_piece_by_piece(lengths, window)


def test_ids_equal_the_tokenizers():
    encoder, exact = ByteEncoder(TOKENIZER), Tokenizer.from_file(os.path.expandvars(TOKENIZER))
    rng = random.Random(2)
    alphabet = "ab Z\n\t'sé1٣²_!<|>  ​\x1c\x85İß中😀́﻿\0"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(3000)]
    for text in [*texts, "a  <|endoftext|> b", " " * 1_200_000 + "x", "ab" * 50_000]:
        assert encoder.encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_id_once(spark):
    rng = random.Random(3)
    docs = [(i, " ".join("word" for _ in range(rng.randrange(40)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "a b " * 100), (202, "a b " * 100), (None, "no id")]
    table = spark.createDataFrame([(*d, "x", "x", "x") for d in docs], SCHEMA)
    found = pack_best_fit(table, window=32, with_ids=True).collect()
    sequences, texts = defaultdict(dict), defaultdict(list)
    for piece in found:
        assert piece.offset not in sequences[piece.sequence_id]
        sequences[piece.sequence_id][piece.offset] = piece.length
        texts[piece.doc_id].append((piece.start, piece.ids))
        assert len(piece.ids) == piece.length == 32 or piece.piece == 0
    for held in sequences.values():
        ends = [offset + held[offset] for offset in sorted(held)]
        assert sorted(held) == [0, *ends[:-1]] and ends[-1] <= 32
    encoder = ByteEncoder(TOKENIZER)
    for doc, text in docs:
        copies = [d for d, _ in docs].count(doc)
        whole = [i for start, ids in sorted(texts[doc]) for i in ids]
        assert len(whole) == copies * (len(encoder.encode(text)) + 1)
        if copies == 1:
            assert whole == [*encoder.encode(text), 2]


def test_an_empty_table_needs_no_sequences(spark):
    assert pack_best_fit(spark.createDataFrame([], SCHEMA)).count() == 0
