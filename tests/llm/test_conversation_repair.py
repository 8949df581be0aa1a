"""Conversation repair against a search over all edits, on messages made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from stemflow.llm.conversation_repair import (
    cheapest_repairs, conversation_digests, re_pair, repair_conversations)

SCHEMA = "conv_id long, turn long, role string, text string, step int, audit string"


def least_by_search(symbols: str) -> tuple[int, str]:
    """Try every edit at every message; states: nothing yet, after system, after user, after assistant."""
    follows = (2, 2, 3, 2)

    @cache
    def best(at: int, state: int, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(symbols) and state in (0, 3) else []
        if inserted < 3:
            ways.append(add(2, "I", best(at, follows[state], inserted + 1)))
        if at < len(symbols):
            role, cut = symbols[at].lower(), symbols[at].isupper()
            ways.append(add(3, "D", best(at + 1, state, 0)))
            if role != "x":
                ways.append(add(2 + cut, "R", best(at + 1, follows[state], 0)))
            if role == "s" and state == 0:
                ways.append(add(cut, "K", best(at + 1, 1, 0)))
            if role in "ua" and follows[state] == 2 + (role == "a"):
                ways.append(add(cut, "K", best(at + 1, follows[state], 0)))
        return min(ways, default=(10**9, ""))

    def add(cost: int, edit: str, rest: tuple[int, str]) -> tuple[int, str]:
        return cost + rest[0], edit + rest[1]

    return best(0, 0, 0)


def test_repairs_equal_a_search_over_all_edits():
    rng = random.Random(5)
    sequences = ["".join(rng.choices("xsuaoSUAO", [2, 1, 6, 6, 1, 1, 2, 2, 1], k=rng.randrange(1, 12)))
                 for _ in range(1500)] + ["u" * 40, "ua" * 30]
    assert cheapest_repairs(sequences) == [least_by_search(s) for s in sequences]


def test_rules_expand_to_the_sequences():
    rng = random.Random(6)
    sequences = ["".join(rng.choices("xsuao", k=rng.randrange(1, 30))) for _ in range(200)] + ["aaaaaaa", "aaaa"]
    compressed, rules = re_pair(sequences)

    def expanded(number: int) -> str:
        return "xsuaoSUAO"[number - 1] if number < 10 else "".join(map(expanded, rules[number - 10]))

    assert rules and ["".join(map(expanded, c)) for c in compressed] == sequences


def test_faults_edits_and_repaired_text(spark):
    turns = [(1, 0, "system", "Be brief.", 0, ""), (1, 1, "user", "Hello.", 0, ""), (1, 2, "assistant", "Yes?", 0, ""),
             (1, 5, "user", "And now", 0, ""),                                  # cut off, and no answer follows
             (2, None, None, None, None, None), (2, None, "user", "\t ", 0, ""),  # nothing but blanks
             (3, 0, "user", "Go!", 0, ""), (3, 0, "user", "Go!", 0, ""), (3, 1, "user", "x" * 100_000 + ".", 0, "")]
    repair = repair_conversations(spark.createDataFrame(turns, SCHEMA))
    found = {r.conv_id: tuple(r)[1:] for r in repair.conversations.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").collect()}
    assert found == {1: (2, 0, 0, 1, 0, 3, "KKKD"), 2: (0, 2, 0, 0, 1, 6, "DD"), 3: (0, 0, 1, 0, 2, 5, "KDR")}
    said = {1: "system:Be brief.\nuser:Hello.\nassistant:Yes?", 3: "user:Go!\nassistant:" + "x" * 100_000 + "."}
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repair.messages).collect()}
    assert digests == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in said.items()}


def test_no_turns_give_no_conversations(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.conversations.count() == repair.messages.count() == 0
    assert conversation_digests(repair.messages).count() == 0
