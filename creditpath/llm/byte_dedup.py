"""Remove byte passages that an earlier document holds, by bucket-pointer refinement.

All places of all texts start in buckets of equal first bytes. A bucket's identifier
depends on its content alone, so all machines agree on it. Identifiers are refined by
pairing each with the identifier found some bytes later, each level reusing the last: 1,
2, 4, 8, 16 and 20 bytes, then the whole window from 20-byte identifiers at later offsets.

Buckets are sorted over the corpus twice. The first time, each window is stood for by the
smallest 20-byte bucket inside it, which equal windows have in common. Neighbouring windows
mostly share it, so one place is sent for each run of them, with an identifier of all the
bytes around it. A run that an earlier block of documents has byte for byte is settled, and
so is one whose bucket has no other member. Only buckets whose members go on differently
are refined to whole windows and sorted again.

Identifiers have 64 bits: among 10**13 different windows, one is taken for another with
a chance below one in a million.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditpath.llm.blocks import Blocks, in_earlier_block
from creditpath.llm.text import BYTE_IDS, ODD, all_window_ids, column_bytes, covered, in_earlier_text, landmarks, mix, spread, windows_at

COLUMNS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


#: What a run of windows learns: nothing to do, an earlier block has all of it, or its bucket must be refined.
ALONE, SETTLED, OPEN = 0, 1, 2


def _states(bucket: np.ndarray, blocks: np.ndarray, around: np.ndarray) -> np.ndarray:
    """The state of each run, given its bucket, block and the bytes around it."""
    order = np.lexsort((blocks, around, bucket))
    new = np.ones(len(order), bool)
    new[1:] = (bucket[order[1:]] != bucket[order[:-1]]) | (around[order[1:]] != around[order[:-1]])
    heads = np.flatnonzero(new)
    first = np.empty(len(order), np.int64)
    first[order] = np.repeat(blocks[order[heads]], np.diff(np.r_[heads, len(order)]))
    kinds = np.bincount(bucket[order[heads]])
    low, high = np.full(len(kinds), np.iinfo(np.int64).max), np.full(len(kinds), -1)
    np.minimum.at(low, bucket, blocks)
    np.maximum.at(high, bucket, blocks)
    state = np.where((kinds > 1) & (high > low), OPEN, ALONE)[bucket]
    return np.where(first < blocks, SETTLED, state).astype(np.uint8)


def remove_repeated_bytes(docs: DataFrame, width: int = 50, with_kept: bool = False) -> DataFrame:
    """What is left of each document without the bytes that lie in a ``width``-byte string which also starts in a document with a smaller doc_id.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row for each
    document: its length, the bytes and the longest runs of bytes removed, the SHA-256
    of what is kept and, if ``with_kept``, the kept bytes themselves (binary, since a cut
    may fall inside a character). Strings are judged on the input. A null text is empty,
    texts shorter than ``width`` stay whole, rows with the same doc_id do not remove from
    each other, and a null doc_id counts as the largest number. An empty table gives an
    empty one.
    """
    gram = max(1, 2 * width // 5)
    blocks = Blocks(docs)

    def runs(table: pa.Table):
        data, offsets = column_bytes(table["text"])
        grams = all_window_ids(lambda a, b: BYTE_IDS[data[a:b]], len(data), gram)
        starts, ends, values = landmarks(grams, np.diff(offsets), width, gram)
        around = windows_at(grams, starts, width, gram) * ODD + windows_at(grams, ends - 1, width, gram) + (ends - starts).astype(np.uint64)
        # Two windows do not cover a longer run; no other run is taken for equal to it.
        long = ends - starts > width
        around[long] = mix(starts[long].astype(np.uint64) + np.uint64(table["block"][0].as_py() << 32))
        order = np.lexsort((around, values))
        new = np.ones(len(order), bool)
        new[1:] = (values[order[1:]] != values[order[:-1]]) | (around[order[1:]] != around[order[:-1]])
        where = np.empty(len(order), np.int64)
        where[order] = np.cumsum(new) - 1
        return data, offsets, grams, starts, ends, values[order[new]], around[order[new]], where

    def first_buckets(table: pa.Table):
        *_, values, around, _ = runs(table)
        return values, around.view(np.int64)

    def refined(table: pa.Table, heard: bytes):
        """Settled runs; places and whole-window buckets of the others, and which of these other blocks may have; later answers."""
        data, offsets, grams, starts, ends, values, _, where = runs(table)
        split = len(heard) - len(values)
        state = np.frombuffer(heard, np.uint8)[split:][where]
        _, bucket, times = np.unique(values[where], return_inverse=True, return_counts=True)
        open_runs = (state != SETTLED) & ((state == OPEN) | (times[bucket] > 1))
        places = spread(starts[open_runs], ends[open_runs])
        asked = np.repeat(state[open_runs] == OPEN, (ends - starts)[open_runs])
        settled = spread(starts[state == SETTLED], ends[state == SETTLED])
        return data, offsets, settled, places, windows_at(grams, places, width, gram), asked, heard[:split]

    def full_buckets(table: pa.Table, heard: bytes):
        *_, numbers, asked, _ = refined(table, heard)
        return np.unique(numbers[asked]), None

    def cut(table: pa.Table, heard: bytes) -> pa.Table:
        data, offsets, settled, places, numbers, asked, earlier = refined(table, heard)
        ids = table["doc_id"].to_numpy()
        repeated = in_earlier_text(numbers, np.searchsorted(offsets, places, side="right") - 1, ids)
        own = numbers[asked]
        repeated[asked] |= np.frombuffer(earlier, np.uint8)[np.searchsorted(np.unique(own), own)] > 0
        gone = covered(len(data), np.concatenate([settled, places[repeated]]), width)
        rows = []
        for doc_id, a, b in zip(ids.tolist(), offsets[:-1], offsets[1:], strict=True):
            own = gone[a:b]
            n = int(own.sum())
            kept = data[a:b][~own].tobytes() if n else data[a:b].tobytes()
            spans = int(own[0]) + int((own[1:] & ~own[:-1]).sum()) if n else 0
            rows.append((doc_id, int(b - a), n, spans, hashlib.sha256(kept).hexdigest(), kept))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 5 + with_kept]
        return pa.table({name: [row[k] for row in rows] for k, name in enumerate(names)})

    answers = blocks.ask(full_buckets, in_earlier_block, blocks.ask(first_buckets, _states))
    return blocks.map(cut, COLUMNS + ", kept binary" * with_kept, answers)
