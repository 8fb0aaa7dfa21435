"""Repair the order of turns in conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by one or more pairs of a
user and an assistant turn. Turns can be kept, given to another speaker, deleted or, with
empty text, inserted. The cheapest edits come from a dynamic program over four states.

Conversations have few kinds of turns (speaker and fault), so many share whole stretches.
Re-Pair finds these: it replaces the most frequent pair of neighbours by a new symbol, again
and again. A symbol's matrix tells, for each state before and after it, the least cost and
the edits; it is the min-plus product of those of its two parts and is computed once for all
conversations of a batch. Edits are kept as ropes, which share their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpath.llm.storage import stored

WHITE = " \t\n\v\f\r"
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: States: nothing yet, or the speaker of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Kinds of turns: the initials of speakers, in capitals if truncated, and "x" for turns that must go.
KINDS = "suaoSUAOx"


class Rope:
    """A text made of two others, with its length and a hash to compare it by."""

    __slots__ = ("parts", "size", "mark")
    PRIME, BASE = 2**61 - 1, 1_000_003

    def __init__(self, parts: str | tuple[Rope, Rope]):
        self.parts = parts
        if isinstance(parts, str):
            self.size, self.mark = len(parts), 0
            for c in parts:
                self.mark = (self.mark * self.BASE + ord(c)) % self.PRIME
        else:
            a, b = parts
            self.size = a.size + b.size
            self.mark = (a.mark * pow(self.BASE, b.size, self.PRIME) + b.mark) % self.PRIME

    def text(self) -> str:
        out, left = [], [self]
        while left:
            parts = left.pop().parts
            if isinstance(parts, str):
                out.append(parts)
            else:
                left += parts[::-1]
        return "".join(out)


def _before(a: tuple[Rope, ...], b: tuple[Rope, ...]) -> bool:
    """Whether the joined text of ``a`` comes before that of ``b``; equal parts are skipped by their hash."""
    a, b = list(a[::-1]), list(b[::-1])
    while a and b:
        x, y = a.pop(), b.pop()
        if (x.size, x.mark) == (y.size, y.mark):
            continue
        if isinstance(x.parts, str) and isinstance(y.parts, str):
            n = min(x.size, y.size)
            if x.parts[:n] != y.parts[:n]:
                return x.parts < y.parts
            a += [Rope(x.parts[n:])] if x.size > n else []
            b += [Rope(y.parts[n:])] if y.size > n else []
        elif isinstance(y.parts, str) or (x.size >= y.size and not isinstance(x.parts, str)):
            a += x.parts[::-1]
            b.append(y)
        else:
            a.append(x)
            b += y.parts[::-1]
    return bool(b)


Matrix = dict[int, dict[int, tuple[int, Rope]]]


def _of_turn(kind: str) -> Matrix:
    """The matrix of one turn, with insertions before it.

    As edits of equally many turns end with a turn's own edit, none is the start of another;
    so the better of two stays better whatever follows.
    """
    role, late = kind.lower(), TRUNCATED * kind.isupper()
    out: Matrix = {}
    for start in NEXT:
        row, state = {}, start
        for inserted in range(3):
            moves = [(DELETE, "D", state)]
            if kind != "x":
                after = NEXT[state]
                moves.append((RETYPE + late, "R", after))
                if role == ROLES[after][0]:
                    moves.append((late, "K", after))
                if role == "s" and state == START:
                    moves.append((late, "K", SYSTEM))
            for cost, edit, after in moves:
                found = (cost + INSERT * inserted, "I" * inserted + edit)
                row[after] = min(row.get(after, found), found)
            state = NEXT[state]
        out[start] = {after: (cost, Rope(edits)) for after, (cost, edits) in row.items()}
    return out


def _product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest way through both, for each state before and after; of equal ones, the first in order of text."""
    out: Matrix = {}
    for start, row in a.items():
        best: dict[int, tuple[int, tuple[Rope, Rope]]] = {}
        for between, (cost, edits) in row.items():
            for after, (more, rest) in b[between].items():
                old, new = best.get(after), (cost + more, (edits, rest))
                if old is None or new[0] < old[0] or (new[0] == old[0] and _before(new[1], old[1])):
                    best[after] = new
        out[start] = {after: (cost, Rope(parts)) for after, (cost, parts) in best.items()}
    return out


def re_pair(sequences: list[np.ndarray], symbols: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Rules for pairs that occur often, and the sequences written with them.

    Rule k is the symbol ``symbols + k``. Pairs rarer than one in 256 symbols get no rule, so
    that the number of passes does not grow with the text.
    """
    text = np.concatenate([np.r_[s, -1] for s in sequences]).astype(np.int64)
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        base = symbols + len(rules)
        inside = (text[:-1] >= 0) & (text[1:] >= 0)
        counts = np.bincount((text[:-1] * base + text[1:])[inside], minlength=1)
        top = int(counts.argmax())
        if counts[top] < max(2, len(text) // 256):
            break
        pair = divmod(top, base)
        at = np.flatnonzero((text[:-1] == pair[0]) & (text[1:] == pair[1]))
        if pair[0] == pair[1]:  # in a run of one symbol, take every other place
            heads = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(heads, np.diff(np.r_[heads, len(at)]))) % 2 == 0]
        text[at] = base
        text = np.delete(text, at + 1)
        rules.append(pair)
    ends = np.flatnonzero(text < 0)
    return rules, [text[a:b] for a, b in zip(np.r_[0, ends[:-1] + 1], ends, strict=True)]


def cheapest_edits(kinds: list[str]) -> list[tuple[int, str]]:
    """The cost and the edits (K, R, D, I) for each sequence of turn kinds."""
    distinct = sorted(set(kinds))
    rules, short = re_pair([np.array([KINDS.index(c) for c in s], np.int64) for s in distinct], len(KINDS))
    matrices = [_of_turn(kind) for kind in KINDS]
    for a, b in rules:
        matrices.append(_product(matrices[a], matrices[b]))
    nothing = Rope("")
    found = {}
    for own, sequence in zip(distinct, short, strict=True):
        parts = [matrices[x] for x in sequence] or [{START: {START: (0, nothing)}}]
        while len(parts) > 1:
            parts = [_product(*parts[k : k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
        ends = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
        found[own] = min((cost + INSERT * len(ends[last]), edits.text() + ends[last]) for last, (cost, edits) in parts[0][START].items())
    return [found[s] for s in kinds]


def _steps(edits: str, kinds: str, places: list[int]) -> list[dict]:
    """The turns of the repaired conversation: their place (None: inserted) and new role (None: their own)."""
    out, state, row = [], START, 0
    for edit in edits:
        if edit != "D":
            keeps_system = edit == "K" and kinds[row] in "sS"
            state = SYSTEM if keeps_system else NEXT[state]
            out.append({"at": None if edit == "I" else places[row], "role": None if edit == "K" else ROLES[state]})
        row += edit != "I"
    return out


PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, steps array<struct<at:long,role:string>>"


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the faults of whole conversations and find their edits."""
    for batch in batches:
        rows, kinds = [], []
        for turns in batch["turns"].to_pylist():
            seen, own, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
            for t in turns:
                fault = "blank" if not t["last"] else "duplicate" if t["digest"] in seen else "truncated" if t["last"] not in ".!?" else None
                seen.add(t["digest"])
                if fault:
                    faults[fault] += 1
                kind = t["initial"] if t["initial"] and t["initial"] in "sua" else "o"
                own += kind if not fault else kind.upper() if fault == "truncated" else "x"
            numbers = {t["turn"] for t in turns} - {None}
            pairs = zip(turns, turns[1:], strict=False)
            rows.append({
                "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                **faults,
                "illegal": sum(a["initial"] + b["initial"] not in ("su", "ua", "au") for a, b in pairs),
            })
            kinds.append(own)
        for row, own, turns, (cost, audit) in zip(rows, kinds, batch["turns"].to_pylist(), cheapest_edits(kinds) if kinds else [], strict=True):
            row |= {"cost": cost, "audit": audit, "steps": _steps(audit, own, [t["at"] for t in turns])}
        steps = pa.list_(pa.struct([("at", pa.int64()), ("role", pa.string())]))
        types = {"audit": pa.string(), "steps": steps}
        columns = {name: pa.array([r[name] for r in rows], types.get(name, pa.int64())) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "steps")}
        yield pa.RecordBatch.from_pydict({"conv_id": batch["conv_id"], **columns})


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and how it is mended, and the mended turns.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. The first table
    has one row for each conversation: conv_id, gaps in the turn numbers, how many turns are
    blank, duplicate or truncated (each by its first fault), how many neighbours do not follow
    each other, cost and audit (the edits in order), and steps. The second has conv_id, step,
    role and text.

    Turns go by number, those without one first, then by role and text. Null roles and texts
    are empty, and turns without a conversation form one. ``conversations`` may name more
    conversations (conv_id), which have no turns. Repeated rows are duplicates. Empty tables
    give empty ones. Texts are never gathered; of a whole conversation, one task holds about
    a hundred bytes for each turn.
    """
    text, role = F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role")
    rows = turns.select("conv_id", F.col("turn").cast("long"), role, text).repartitionByRange("conv_id", "turn")
    # stored, so that places stay the same when a lost task runs again
    rows = stored(rows.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)), 1, 16)
    mark = F.struct("at", "turn", F.left("role", F.lit(1)).alias("initial"), F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1)).alias("last"), digest.alias("digest"))
    marks = rows.select("conv_id", mark.alias("mark"))
    if conversations is not None:
        marks = marks.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    gathered = marks.groupBy("conv_id").agg(F.sort_array(F.collect_list("mark")).alias("turns"))
    plan = stored(gathered.mapInArrow(_planned, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {PLAN}"))
    steps = plan.select("conv_id", F.posexplode("steps").alias("step", "edit"))
    own = rows.select("at", F.col("role").alias("own_role"), "text")
    mended = steps.join(own, F.col("edit.at") == F.col("at"), "left")
    return plan, mended.select("conv_id", "step", F.coalesce("edit.role", "own_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of the lines of each conversation, which come one after the other."""
    now = None
    for batch in batches:
        done = []
        for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
            if now and now[0] == conv:
                now[1].update(b"\n")
            else:
                done += [now] if now else []
                now = (conv, hashlib.sha256())
            now[1].update(line.encode())
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([c for c, _ in done], batch.schema.field("conv_id").type), "repaired_sha256": pa.array([h.hexdigest() for _, h in done], pa.string())})
    if now:
        yield pa.RecordBatch.from_pydict({"conv_id": pa.array([now[0]], batch.schema.field("conv_id").type), "repaired_sha256": [now[1].hexdigest()]})


def repair_digest(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's faults and edits, and the hash of its mended turns as ``role:text`` lines.

    Takes what ``repair`` takes and treats odd rows like it.
    """
    plan, mended = repair(turns, conversations)
    lines = mended.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    hashes = lines.mapInArrow(_hashed, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string").withColumnRenamed("conv_id", "own_id")
    found = plan.drop("steps").join(hashes, plan["conv_id"].eqNullSafe(F.col("own_id")), "left").drop("own_id")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
