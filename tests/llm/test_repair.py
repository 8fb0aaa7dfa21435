"""Repairs against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np

from creditpath.llm import repair

SOUND = re.compile(r"(s?(ua)+)?")


def _search(turns: list[tuple[str, str, bool]]) -> tuple[int, str, list[str]]:
    """The cheapest edits of turns (role, text, must go), by trying cheaper ones first."""
    queue = [(0, "", 0, "", [])]
    while True:
        cost, audit, row, roles, lines = heapq.heappop(queue)
        if row == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, lines
        for role in ("user", "assistant"):
            if len(roles) < len(turns) + 2:
                heapq.heappush(queue, (cost + 5, audit + "I", row, roles + role[0], [*lines, f"{role}:"]))
        if row == len(turns):
            continue
        role, text, must_go = turns[row]
        heapq.heappush(queue, (cost + 2, audit + "D", row + 1, roles, lines))
        if not must_go:
            late = 5 * (text.rstrip(" \t\n\v\f\r")[-1] not in ".!?")
            for new, more, edit in ((role, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R")):
                if new and (SOUND.fullmatch(roles + new[:1]) or SOUND.fullmatch(roles + new[:1] + "a") or SOUND.fullmatch(roles + new[:1] + "ua")):
                    heapq.heappush(queue, (cost + more + late, audit + edit, row + 1, roles + new[:1], [*lines, f"{new}:{text}"]))


def _expected(turns: list[tuple]) -> dict:
    turns = sorted(((n, role or "", text or "") for n, role, text in turns), key=lambda t: (t[0] is not None, *[x for x in t if x is not None]))
    counts, seen, judged = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, role, text in turns:
        bare = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        judged.append((role, text, fault in ("blank", "duplicate")))
    cost, audit, lines = _search(judged)
    numbers = {n for n, _, _ in turns if n is not None}
    initials = [role[:1] for _, role, _ in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **counts,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def test_equals_search(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "", "tool", None, "User"]
    texts = ["Yes.", "No!", "Why?  \n", "cut off", "é", " \t", "", None, "Sure ", "One.", "Two.", "Three."]
    chats = {k: [(rng.choice([None, n, n, n, n * 2]), rng.choice(roles), rng.choice(texts)) for n in range(rng.randint(1, 6))] for k in range(120)}
    chats[None] = [(0, "user", "No conversation.")]
    rows = [(conv, *turn, 1, 2) for conv, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, at int, step int").repartition(4)
    more = spark.createDataFrame([(1,), (1,), (500,)], "conv_id long")
    got = {r["conv_id"]: r.asDict() for r in repair.repair_digest(turns, more).collect()}
    assert got.keys() == {*chats, 500}
    empty = got.pop(500)
    assert empty == {"conv_id": 500, **dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    for conv, turns_of in chats.items():
        assert got[conv] == {"conv_id": conv, **_expected(turns_of)}, turns_of


def test_long_and_shared_sequences():
    rng = random.Random(4)
    long = "".join(rng.choices(repair.KINDS, weights=[1, 20, 20, 1, 1, 3, 3, 1, 2], k=20_000))
    (cost, audit), *others = repair.cheapest_edits([long, long[:7], long[:7], "", "ua" * 5000])
    assert len(audit) - audit.count("I") == len(long)
    assert others[0] == others[1] and others[2] == (0, "") and others[3] == (0, "K" * 10_000)
    best = {repair.START: (0, "")}  # the same program, turn by turn
    for kind in long[:300]:
        row: dict = {}
        for state, (c, e) in best.items():
            for after, (more, edits) in repair._of_turn(kind)[state].items():
                row[after] = min(row.get(after, (c + more, e + edits.text())), (c + more, e + edits.text()))
        best = row
    ends = {0: "", 1: "II", 2: "I", 3: ""}
    assert repair.cheapest_edits([long[:300]])[0] == min((c + 5 * len(ends[s]), e + ends[s]) for s, (c, e) in best.items())


def test_rules_restore_the_text():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 3, n) for n in (0, 1, 50, 400)] + [np.zeros(9, int)]
    rules, short = repair.re_pair(texts, 3)

    def whole(x: int) -> list[int]:
        return [x] if x < 3 else [*whole(rules[x - 3][0]), *whole(rules[x - 3][1])]

    assert rules and [[y for x in s for y in whole(x)] for s in short] == [t.tolist() for t in texts]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_digest(turns).count() == 0
    assert repair.repair_digest(turns, spark.createDataFrame([(3,)], "conv_id long")).count() == 1
