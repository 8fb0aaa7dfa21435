"""Quality rules: text statistics, and lines that many documents of a host carry.

Lines found in more than a set share of a host's documents are site furniture
(menus, notices). They are removed, and a document with too little left is rejected.

Copies of a text on one host count once, or a popular article would look like furniture.
Only whole texts are compared: pages that share all but a few words are different documents,
since that is what pages made mostly of furniture look like.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from creditpath.llm.blocks import Blocks, in_earlier_block, total
from creditpath.llm.text import NOT_SPACE, column_bytes, covered, mix, window_ids, window_starts, word_ids, words

#: Characters that pile up in tables, code and broken markup.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SPACES = re.compile(rb"[\x20\x09-\x0D]+")
DIGITS = re.compile(rb"[0-9]+")
COLUMNS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, n_words_left long"


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring offsets."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])


def _repeated_words(units: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """For each text, its words in windows of ``width`` words that it holds twice or more."""
    offsets = np.r_[0, np.cumsum(lengths)]
    places = np.flatnonzero(window_starts(lengths, width)[: max(0, len(units) - width + 1)])
    texts = np.searchsorted(offsets, places, side="right") - 1
    own = window_ids(units, width)[places] ^ mix(texts.astype(np.uint64) + np.uint64(1))
    _, back, times = np.unique(own, return_inverse=True, return_counts=True)
    return _sums(covered(len(units), places[times[back] > 1], width), offsets)


def quality_rules(docs: DataFrame, most_share: float = 0.1, least_documents: int = 20, least_words: int = 20, least_left: float = 0.3, repeat_share: float = 0.3, with_rest: bool = False) -> DataFrame:
    """Statistics and a verdict for each document.

    ``docs`` needs doc_id, text and source, the host; other columns are ignored. A line
    is compared without case, with its digits as one and white space joined. It goes if
    more than ``most_share`` of the host's documents have it, and at least
    ``least_documents``. ``base_failed``: fewer than ``least_words`` words, or more than
    ``repeat_share`` of them in repeated 8-word windows. ``kept``: not failed, and after
    the removal ``least_words`` words and a share of ``least_left`` are left
    (``n_words_left``). With ``with_rest`` the remaining text comes too, and ``rest``, a
    struct of the other columns of ``docs``.

    A null text is empty and fails; rows without a source form a host of their own.
    Repeated rows are judged alike. An empty table gives an empty one.
    """
    schema = StructType.fromDDL(COLUMNS)
    also = ("source",)
    if with_rest:
        docs = docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("rest"))
        schema, also = schema.add("text", "string").add(docs.schema["rest"]), ("source", "rest")
    blocks = Blocks(docs, also=also)

    def hosts_of(table: pa.Table) -> list[int]:
        hosts = {x: xxh64_intdigest(b"" if x is None else b"=" + str(x).encode(), 1) for x in table["source"].unique().to_pylist()}
        return [hosts[x] for x in table["source"].to_pylist()]

    def texts_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the block's different texts, each with its host, and the first row of each."""
        rows = zip(table["text"].to_pylist(), hosts_of(table), strict=True)
        return np.unique(np.fromiter((xxh64_intdigest(text.encode(), host) for text, host in rows), np.uint64), return_index=True)

    def lines_of(table: pa.Table) -> list[tuple[int, list[tuple[int, bytes]]]]:
        """For each document its host's number, and its lines with theirs; 0 for a line without words."""
        out = []
        for text, seed in zip(table["text"].to_pylist(), hosts_of(table), strict=True):
            rows = []
            for line in text.encode().split(b"\n"):
                plain = SPACES.sub(b" ", DIGITS.sub(b"0", line.lower())).strip()
                rows.append((xxh64_intdigest(plain, seed) if plain else 0, line))
            out.append((seed, rows))
        return out

    def documents_with(table: pa.Table, heard: bytes) -> tuple[np.ndarray, np.ndarray]:
        """For each host and line, the documents that have it and are no copies of earlier ones."""
        _, first = texts_of(table)
        new = np.zeros(len(table), np.int64)
        new[first[np.frombuffer(heard, np.uint8, len(first)) == 0]] = 1
        sums: dict[int, int] = {}
        for own, (host, lines) in zip(new.tolist(), lines_of(table), strict=True):
            for key in {host, *(key for key, _ in lines if key)}:
                sums[key] = sums.get(key, 0) + own
        keys = np.fromiter(sums, np.uint64, len(sums))
        order = np.argsort(keys)
        return keys[order], np.fromiter(sums.values(), np.int64, len(sums))[order]

    def judge(table: pa.Table, heard: bytes) -> pa.Table:
        data, offsets = column_bytes(table["text"])
        starts, ends, lengths = words(data, offsets)
        chars = _sums(NOT_SPACE[data] & ((data & 0xC0) != 0x80), offsets)
        symbols = _sums(SYMBOLS[data], offsets)
        repeats = _repeated_words(word_ids(data, starts, ends), lengths, 8)
        documents = lines_of(table)
        keys = np.unique(np.fromiter((k for host, lines in documents for k in (host, *(x for x, _ in lines if x))), np.uint64))
        counts = dict(zip(keys.tolist(), np.frombuffer(heard, np.int64, len(keys)).tolist(), strict=True))
        rows = []
        for doc_id, (host, lines), n, c, s, r in zip(table["doc_id"].to_pylist(), documents, lengths.tolist(), chars.tolist(), symbols.tolist(), repeats.tolist(), strict=True):
            limit = max(least_documents, most_share * counts[host])
            full = [line for key, line in lines if key]
            left = [line for key, line in lines if not key or counts[key] <= limit]
            words_left = n if len(left) == len(lines) else sum(len(SPACES.sub(b" ", line).split()) for line in left)
            failed = n < least_words or r > repeat_share * n
            kept = not failed and words_left >= max(least_words, least_left * n)
            rows.append((doc_id, n, c, s, len(full) - len(set(full)), r, failed, kept, words_left, b"\n".join(left).decode() if with_rest else None))
        columns = {name: [row[k] for row in rows] for k, name in enumerate(schema.names[:10])}
        return pa.table(columns | ({"rest": table["rest"]} if with_rest else {}))

    return blocks.map(judge, schema, blocks.ask(documents_with, total, blocks.ask(lambda table: (texts_of(table)[0], None), in_earlier_block)))
