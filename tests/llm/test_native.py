"""Personal data and chat formatting against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

from conftest import documents

from creditpath.llm.chat import conversation_digest
from creditpath.llm.pii import span_digest

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, value: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", value)]
    if kind == "card":
        twice = [d * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in twice) % 10 == 0
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else True, "phone": 9 <= len(digits) <= 15}[kind]


def test_base_spans(spark):
    rng = random.Random(8)
    # Made-up addresses and numbers, whole and broken.
    parts = ["a.b@c.de", "x@y", "@", "+1 (555) 555-0100", "+", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "256.1.1.1", "1.2.3.4.5.6.7.8.9", "007.1.1.1", "é𝄞", "\n", " ", "-", "_", ".", "12", "GB82 WEST 1234 5698 7654 32", "\x01", "\x02"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(400)]
    texts += [None, "", "1 2" * 30000, "a" * 50000, "1" * 50000, "a@b" + ".c" * 30000, "mail a@b.cc_x@d.e"]
    rows = {r.doc_id: r for r in span_digest(documents(spark, texts)).collect()}
    seen = 0
    for i, text in enumerate(texts):
        if len(text or "") > 1000:
            continue  # the plain patterns need too long for these
        spans = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if passes(k, m[0])]
        assert [rows[i][f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in spans) for k in PATTERNS], text
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert rows[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert rows[i].spans.startswith(joined)
        seen += len(spans)
    assert seen > 300
    assert any("iban" in r.spans for r in rows.values())


def test_conversations_read_back(spark):
    rng = random.Random(9)
    # Made-up turns full of control strings.
    parts = ["<|", "|>", "<|/|>", "<|&|>", "\\", "\\|", "</s>", "[INST]", "[/INST]", "<\\|", "é", "\n", "hello ", "/", "I"]
    rows, expected = [], {}
    for conv in range(80):
        turns = [(conv, k, rng.choice(["user", "assistant", "tool |>&"]), "".join(rng.choices(parts, k=rng.randint(0, 9)))) for k in range(rng.randint(1, 9))]
        rows += turns
        expected[conv] = turns
    rows.append((99, 1, None, None))
    expected[99] = [(99, 1, "", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    got = {r.conv_id: r for r in conversation_digest(table).collect()}
    assert got.keys() == expected.keys()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, turns in expected.items():
        loss = "".join(t[3] for t in turns if t[2] == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{t[2]}\n{t[3]}\n" for t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
    assert conversation_digest(table.limit(0)).count() == 0
