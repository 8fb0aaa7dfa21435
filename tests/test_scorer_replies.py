"""Fields of scorer replies against a plain walk, and credit of journeys sent in parts."""

from __future__ import annotations

import datetime
import json
from collections import Counter

import pytest

from creditpath.operators import part_replies, reply_fields

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2024, 5, n)


def walk(value, path="$"):
    yield path, NAMES[type(value)]
    if isinstance(value, dict):
        for name, member in value.items():
            yield from walk(member, f"{path}.{name}")
    elif isinstance(value, list):
        for member in value:
            yield from walk(member, f"{path}[]")


def test_fields_match_a_plain_walk(spark):
    # Made-up replies, some of them damaged.
    bodies = [
        '{"statusCode": 200, "value": [{"a": 1}, {"a": null}, {"a": 1.5e300, "new": {"deep": [[], [[true]]]}}]}',
        ' { "value" : { } , "statusCode" : "200" } ',
        '{"text": "brackets ]]}} and \\"quotes\\" [[[[", "a.b": [1, "x", {}], "": 0}',
        "[]",
        "null",
        '"text"',
        '{"statusCode": 200, "value": [{"a"',
        "",
        None,
    ]
    rows = [(i, day(i + 1), body) for i, body in enumerate(bodies)]
    found = reply_fields.fields(spark.createDataFrame(rows, "response_id long, received_at timestamp_ntz, body string")).collect()
    values, replies, seen = Counter(), Counter(), {}
    for i, at, body in rows[:6]:
        per_reply = Counter(walk(json.loads(body)))
        values += per_reply
        replies.update(per_reply.keys())
        for key in per_reply:
            seen.setdefault(key, []).append(at)
    expected = {(*k, n, replies[k], min(seen[k]), max(seen[k])) for k, n in values.items()}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_fields_of_no_replies(spark):
    none = spark.createDataFrame([], "response_id long, received_at timestamp_ntz, body string")
    assert reply_fields.fields(none).count() == 0


def element(session: str, credit: float | None) -> dict:
    return {"conversion_id": "c", "session_id": session, "initializer": credit, "holder": credit, "closer": credit, "ihc": credit}


def reply(*elements: dict, status: int = 200) -> str:
    return json.dumps({"statusCode": status, "partialFailureErrors": [], "value": list(elements)})


def test_credit_of_parts(spark):
    rows = [
        # Cut in two: the first part was answered twice, and the later answer counts.
        (1, "c", 1, 2, day(1), reply(element("old", 1.0))),
        (2, "c", 1, 2, day(2), reply(element("a", 0.5), element("b", 0.25), element("b", 0.25), element("both", 0.25))),
        (3, "c", 2, 2, day(1), reply(element("both", 1.0))),
        (4, "c", 2, 2, day(3), reply(status=500)),
        # Cut in three, and one part never got a usable answer.
        (5, "c", 1, 3, day(4), reply(element("x", 1.0))),
        (6, "c", 2, 3, day(4), reply(element("y", 1.0))),
        (7, "c", 3, 3, day(4), '{"statusCode": 200, "val'),
        (8, "c", 4, 3, day(4), reply(element("z", 1.0))),
        # Never complete, and null credit.
        (9, "d", 2, 2, day(1), reply(element("a", 1.0))),
        (10, "e", 1, 1, day(1), reply(element("a", None))),
        (11, None, None, None, day(1), None),
    ]
    schema = "response_id long, conversion_id string, part_no int, parts int, received_at timestamp_ntz, body string"
    replies = spark.createDataFrame(rows, schema)
    parts = part_replies.latest_parts(replies)
    found = {(r["conversion_id"], r["session_id"]): (r["ihc"], r["parts"]) for r in part_replies.combined_credit(parts).collect()}
    assert found == {
        ("c", "a"): (pytest.approx(0.375), 2),
        ("c", "b"): (pytest.approx(0.1875), 2),
        ("c", "both"): (pytest.approx(0.25 * 0.75 + 0.25), 2),
        ("e", "a"): (None, 1),
    }
    missing = {tuple(r) for r in part_replies.missing_parts(replies, parts).collect()}
    assert missing == {("c", 3, 3, False), ("d", 2, 1, True)}
