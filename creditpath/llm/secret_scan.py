"""Find secrets (keys, tokens, passwords) and leave what only looks like one.

Patterns propose long strings with digits, and whatever is assigned to the name of a
credential. A random forest then judges each by its length, the changes between kinds of
characters, the share of it that dictionary words cover, whether it reads like a word, a
path or a placeholder, and the words beside it. It is trained on labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpath.llm.storage import in_small_batches
from creditpath.llm.text import portions

CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/.-])(?=[A-Za-z_+/.-]*[0-9])[A-Za-z0-9_+/.-]{12,}={0,2}")
#: The name of a credential and the sign before its value.
NAME = r"""(?:(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|private)[ _-]?key)[\w-]{0,20}|(?<![a-z])(?:pass|pw|auth|key|bearer)(?:[_-][\w-]{0,20})?)["'\]]{0,2}[ \t]{0,3}(?:=>|[:=]{1,3})[ \t]{0,3}"""
#: Such a name with its value: what is quoted, or all up to a blank or the next name.
NAMED = re.compile(rf"""{NAME}(?:"((?:\\.|[^"\\\n])++)"|'((?:\\.|[^'\\\n])++)'|((?:(?!{NAME})\S)+))""", re.IGNORECASE)
AFTER_NAME = re.compile(rf"""{NAME}["']?$""", re.IGNORECASE)
#: What stands for a value: a variable, a call, a masked or an empty one.
PLACEHOLDER = re.compile(r"""<.*>|\$\{.*|\$[A-Z_]+|\{.*|%.*%|\[.*\]|(.)\1*|[A-Za-z_.]+[(\[].*|["']{2}.?""")
#: A word as in prose, with the signs around it.
PLAIN = re.compile(r"[(\"']?[^\W\d_]?[^\W\d_A-Z]*[.,;:!?)\"']*")
WORD = re.compile(r"[^\W\d_]+")
#: Characters read on each side of a candidate.
REACH = 40
#: Words beside secrets, and beside strings that are none.
TELLS = ("password", "passwd", "pwd", "secret", "token", "key", "api", "auth", "credential", "bearer")
CLEARS = ("sha", "sha256", "md5", "hash", "checksum", "commit", "revision", "uuid", "id", "digest", "etag", "version", "file", "path", "example", "isbn", "order")
#: Words that names in code and paths are made of.
DICTIONARY = re.compile("|".join(sorted(
    "user name file test data main index image config value list item page home login admin build source model table view http www com net org static assets lib bin local share doc docs example sample default service client server request response version release report total count number string array object type class function import export update create delete select order product customer account message error status".split(),
    key=len, reverse=True)), re.IGNORECASE)
FOUND = "doc_id long, text_hash long, start int, end int, value string, features array<double>, inside boolean, around array<double>"


def features(text: str, start: int, end: int) -> list[float]:
    """What the forest sees of the string at [start, end)."""
    value = text[start:end]
    kinds = np.array([0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value])
    changes = np.zeros((4, 4))
    np.add.at(changes, (kinds[:-1], kinds[1:]), 1)
    before, after = text[max(0, start - REACH) : start].lower(), text[end : end + REACH].lower()
    beside = WORD.findall(before)[-3:] + WORD.findall(after)[:2]
    covered = sum(len(m[0]) for m in DICTIONARY.finditer(value))
    letters = [c for c in value.lower() if c.isalpha()]
    return [
        float(len(value)),
        *(changes / max(1, len(value) - 1)).ravel().tolist(),
        len(set(value)) / len(value),
        float(set(value.lower()) <= set("0123456789abcdef")),
        covered / len(value),
        float(value.count("/") + value.count(".")),
        float(any(w in TELLS for w in beside)),
        float(any(w in CLEARS for w in beside)),
        float(before.rstrip(" \"'").endswith(("=", ":"))),
        float(bool(AFTER_NAME.search(before))),
        float(len(set(kinds.tolist()))),
        sum(c in "aeiouyàâäáéèêëíîïóôöúùûü" for c in letters) / max(1, len(letters)),
        float(all(PLAIN.fullmatch(x) for x in value.split())),
        float(bool(PLACEHOLDER.fullmatch(value))),
    ]


def proposed(text: str) -> Iterator[tuple[int, int, tuple[int, int] | None]]:
    """Start and end of each string to judge, and for a part of a named value the place of the whole."""
    named = [m.span(m.lastindex) for m in NAMED.finditer(text)]
    yield from ((*span, None) for span in named)
    at = 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(named) and named[at][1] <= start:
            at += 1
        whole = named[at] if at < len(named) and named[at][0] < end else None
        if whole != (start, end):
            yield start, end, whole


def candidates(docs: DataFrame) -> DataFrame:
    """Every proposed string with its place and features.

    ``inside``: it is part of a named value, whose features are in ``around``.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows: list[list] = [[], [], [], [], [], [], [], []]
            for doc_id, key, text in zip(*(batch[x].to_pylist() for x in ("doc_id", "text_hash", "text")), strict=True):
                judged: dict[tuple[int, int], list[float]] = {}  # named values; long ones have many parts
                for start, end, whole in proposed(text):
                    own = judged[start, end] = features(text, start, end)
                    for column, value in zip(rows, (doc_id, key, start, end, text[start:end], own, whole is not None, judged[whole] if whole else own), strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.float64()), pa.bool_(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(rows, kinds, strict=True)], [x.split()[0] for x in FOUND.split(", ")])

    rows = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.where(F.col("text").rlike("[0-9=:]")).mapInArrow(find, FOUND)


def labelled_findings(spark: SparkSession, count: int = 4000, seed: int = 3) -> DataFrame:
    """Made-up findings (features, label): half are secrets, half false positives of the usual kinds."""
    rng = np.random.default_rng(seed)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    some = lambda alphabet, low, high: "".join(rng.choice(alphabet, int(rng.integers(low, high + 1))))
    pick = lambda *options: str(rng.choice(options))
    hexa, upper, digits = letters[np.r_[26:32, 52:62]], letters[np.r_[:26, 52:62]], letters[52:]
    word = lambda: some(letters[26:52], 2, 9)
    words = lambda low, high: " ".join(word() for _ in range(int(rng.integers(low, high))))
    named = lambda: pick("password", "token", "secret", "api_key", "auth_token", "pwd") + pick("=", ": ", " = ", '="', ' = "')
    symbols = np.array(list("!#$%&*+-./:;<=>?@^_~"))
    syllables = lambda low, high: "".join(pick(*"bcdfglmnprst") + pick(*"aeiou") + pick("", "", *"nrst") for _ in range(int(rng.integers(low, high))))
    plain = lambda: pick(syllables(1, 5), syllables(1, 5), "required", "string", "none", "null", "true", "false", "changed", "expired", "the", "must")
    swapped = lambda text: "".join({"a": "4", "e": "3", "i": "1", "o": "0", "s": "5"}.get(c, c) if rng.random() < 0.6 else c for c in text)
    shuffled = lambda *parts: "".join(rng.permutation(list("".join(parts))))
    secrets = (
        lambda: ("", pick("AKIA", "ASIA") + some(upper, 16, 16)),
        lambda: ("", pick("ghp_", "gho_", "sk-", "sk_live_", "glpat-", "xoxb-") + some(letters, 20, 40)),
        lambda: (named(), some(hexa, 16, 64)),
        lambda: (named(), some(letters, 14, 48)),
        lambda: (named(), shuffled(some(letters, 1, int(rng.integers(2, 21))), some(digits, 1, 3), some(symbols, 1, 4))),
        lambda: (named(), swapped(syllables(2, 5)).capitalize() + pick("", some(symbols, 1, 1)) + some(digits, 1, 4) + pick("", some(symbols, 1, 1), some(letters, 1, 3))),
        lambda: (named(), shuffled(some(letters[:26], 3, 20), some(letters[26:52], 3, 20))),
        lambda: (named(), shuffled(some(letters[:52], 5, 20), some(symbols, 1, 4))),
        lambda: (named(), some(letters, 12, 40) + "&" + word() + "=" + word()),
        lambda: (named(), some(digits, 6, 10)),
    )
    others = (
        lambda: (pick("commit ", "sha256:", "md5 ", "checksum ", "digest: "), some(hexa, 32, 64)),
        lambda: (pick("uuid ", "id=", "id: "), "-".join(some(hexa, n, n) for n in (8, 4, 4, 4, 12))),
        lambda: (pick("order ", "isbn ", "", ""), some(digits, 12, 19)),
        lambda: (pick("file ", "path ", "see ", ""), "/".join(pick("src", "docs", "static", "user", "image", word()) for _ in range(4)) + some(digits, 1, 4) + pick(".png", ".html", "")),
        lambda: ("", pick("version", "release", "figure", "table", "user", "example") + "-" + word() + "-" + some(digits, 1, 4)),
        lambda: ("", word() + word() + "." + some(digits, 1, 3) + pick("", word())),
        lambda: ("", ".".join(some(digits, 1, 3) for _ in range(4)) + pick("", "/24")),
        lambda: (named(), pick(plain(), plain().capitalize()) + pick("", "", ".", ",", ";")),
        lambda: (named(), " ".join([plain().capitalize(), *(plain() for _ in range(int(rng.integers(1, 6))))])),
        lambda: (named(), pick("<" + plain() + ">", "${" + plain().upper() + "}", "$" + plain().upper(), "{{" + plain() + "}}", "*" * int(rng.integers(3, 12)), "x" * int(rng.integers(3, 12)), '""', "[" + plain() + "]")),
        lambda: (named(), plain() + pick(".", "_") + plain() + pick("()", "(" + plain() + ")", "['" + plain() + "']")),
        lambda: (named(), some(digits, 1, 4) + pick("", ",", ".")),
    )
    rows = []
    while len(rows) < count:
        label = len(rows) % 2
        lead, value = (secrets if label else others)[int(rng.integers(len(secrets if label else others)))]()
        text = f"{words(0, 6)} {lead}{value} {words(0, 6)}"
        start = text.index(lead + value) + len(lead)
        rows.append((features(text, start, start + len(value)), float(label)))
    return spark.createDataFrame(rows, "features array<double>, label double")


def train(findings: DataFrame, trees: int = 30, depth: int = 8) -> PipelineModel:
    """A random forest for labelled findings."""
    rows = findings.select(array_to_vector("features").alias("vector"), "label")
    return RandomForestClassifier(featuresCol="vector", numTrees=trees, maxDepth=depth, seed=5).fit(rows)


def find_secrets(docs: DataFrame, model: PipelineModel, least: float = 0.5) -> DataFrame:
    """One row for each secret: doc_id, start and end in characters, value and score, the forest's probability.

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty texts have
    none, repeated rows are reported each time, and an empty table gives an empty one.
    ``text_hash`` tells texts apart that share a doc_id. Spans do not overlap: part of a
    named value is reported only if the whole is none.
    """

    def scored(rows: DataFrame, name: str, score: str) -> DataFrame:
        found = model.transform(rows.withColumn("vector", array_to_vector(name)))
        return found.select(*rows.columns, vector_to_array("probability")[1].alias(score))

    rows = scored(scored(candidates(docs), "features", "score"), "around", "whole")
    secret = (F.col("score") >= least) & ~(F.col("inside") & (F.col("whole") >= least))
    return rows.where(secret).select("doc_id", "text_hash", "start", "end", "value", "score")


def without_secrets(docs: DataFrame, model: PipelineModel, instead: str = "[secret]") -> DataFrame:
    """The documents with ``instead`` in the place of each secret; all columns stay, n_chars follows the text."""
    spans = find_secrets(docs, model).select("doc_id", "text_hash", "start", "end").distinct()
    spans = spans.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("own"))
    own, text = F.col("found.own"), F.col("docs.text")
    ends = F.concat(F.array(F.lit(0)), own["end"])
    starts = F.concat(own["start"], F.array(F.length(text)))
    parts = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")), lambda part: F.substr(text, part["a"] + 1, part["b"] - part["a"]))
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64(text) == F.col("found.text_hash"))
    new = F.when(own.isNull(), text).otherwise(F.array_join(parts, instead))
    joined = docs.alias("docs").join(spans.alias("found"), same, "left")
    made = {"text": new, "n_chars": F.length(new).cast("long")}
    return joined.select(*[made[c].cast(docs.schema[c].dataType).alias(c) if c in made else F.col(f"docs.`{c}`") for c in docs.columns])
