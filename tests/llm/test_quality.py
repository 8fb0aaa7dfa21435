"""Quality statistics against plain Python, and the verdict on made-up sites."""

from __future__ import annotations

import random
import re

from conftest import documents

from creditpath.llm.quality import quality_rules


def statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows: dict = {}
    for k in range(len(words) - 7):
        windows.setdefault(tuple(words[k : k + 8]), []).append(k)
    repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics(spark, odd_texts):
    lines = "one two three\n" * 12
    texts = [*odd_texts, lines, "a b c d e f g h | a b c d e f g h #x <y>\n\n a\n a\na"]
    got = {r.doc_id: r for r in quality_rules(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        expected = statistics(text)
        assert tuple(got[i])[1:6] == expected
        assert got[i].base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])


def test_furniture_goes_and_copies_stay(spark):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    menu = "Home About " + text(30)
    texts = [f"{menu}\n{text(80)}" for _ in range(100)] + [f"{menu}\n{text(15)}" for _ in range(30)]
    article = f"{text(50)}\n{text(50)}"
    texts += [article] * 120
    got = {r.doc_id: r for r in quality_rules(documents(spark, texts), with_rest=True).collect()}
    assert all(got[i].kept and menu not in got[i].text and got[i].rest.lang == "en" for i in range(100))
    assert not any(got[i].kept for i in range(100, 130))
    assert all(got[i].kept and got[i].text == article for i in range(130, 250))


def test_pages_made_mostly_of_furniture(spark):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    notice = text(60)
    texts = [text(80) for _ in range(200)] + [f"{notice}\n{text(rng.randint(5, 15))}" for _ in range(100)]
    got = {r.doc_id: r for r in quality_rules(documents(spark, texts)).collect()}
    assert all(got[i].kept for i in range(200))
    assert not any(got[i].kept or got[i].n_words_left > 15 for i in range(200, 300))


def test_copies_on_other_hosts_do_not_hide_furniture(spark):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    menu = text(10)
    texts = [x for _ in range(30) for x in [f"{menu}\n{text(40)}"] * 2]  # one on each of two hosts
    assert all(r.kept and r.n_words_left == 40 for r in quality_rules(documents(spark, texts)).collect())


def test_empty_table(spark):
    assert quality_rules(documents(spark, [])).count() == 0
