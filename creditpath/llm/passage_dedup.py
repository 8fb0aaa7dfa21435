"""Remove word passages that an earlier document holds, by level-wise doubling.

Windows repeated at one length are the only ones extended to twice that length. The
lengths end at the full window: for 50 words they are 13, 25 and 50. At the shortest
length one window stands for all full windows around it, the smallest one inside them,
which equal passages have in common. Each level asks the whole corpus about the windows
still alive; a level without any asks nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditpath.llm.blocks import Blocks, in_earlier_block, in_other_blocks
from creditpath.llm.text import all_window_ids, column_bytes, covered, in_earlier_text, landmarks, spread, windows_at, word_ids, words

COLUMNS = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def remove_repeated_passages(docs: DataFrame, width: int = 50, with_kept: bool = False) -> DataFrame:
    """What is left of each document without the words covered by a window of ``width`` words that also starts in a document with a smaller doc_id.

    ``docs`` needs doc_id and text; other columns are ignored. Words are separated by
    ASCII white space and compared as they are. Returns one row for each document: its
    words, the words removed, the SHA-256 of the kept words joined by single spaces and,
    if ``with_kept``, that text itself. Windows are judged on the input. A null text has
    no words, texts shorter than ``width`` words stay whole, rows with the same doc_id do
    not remove from each other, and a null doc_id counts as the largest number. An empty
    table gives an empty one.
    """
    half = (width + 1) // 2
    least = (half + 1) // 2
    blocks = Blocks(docs)

    def read(table: pa.Table):
        data, offsets = column_bytes(table["text"])
        starts, ends, lengths = words(data, offsets)
        units = word_ids(data, starts, ends)
        return data, starts, ends, lengths, all_window_ids(lambda a, b: units[a:b], len(units), least)

    def short_windows(table: pa.Table):
        *_, lengths, grams = read(table)
        return np.unique(landmarks(grams, lengths, width, least)[2]), None

    def alive(grams: np.ndarray, lengths: np.ndarray, heard: bytes) -> tuple[np.ndarray, bytes]:
        """Places of full windows whose shortest part is repeated, and the answers of later levels."""
        starts, ends, values = landmarks(grams, lengths, width, least)
        keys, where, runs = np.unique(values, return_inverse=True, return_counts=True)
        split = len(heard) - len(keys)
        repeated = (np.frombuffer(heard, np.uint8)[split:] > 0) | (runs > 1)
        return spread(starts[repeated[where]], ends[repeated[where]]), heard[:split]

    def halves(grams: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the first and of the last half of each window."""
        return windows_at(grams, places, half, least), windows_at(grams, places + width - half, half, least)

    def half_windows(table: pa.Table, heard: bytes):
        *_, lengths, grams = read(table)
        return np.unique(np.concatenate(halves(grams, alive(grams, lengths, heard)[0]))), None

    def doubled(grams: np.ndarray, lengths: np.ndarray, heard: bytes) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Places and numbers of the full windows both halves of which are repeated, and the last level's answers."""
        places, heard = alive(grams, lengths, heard)
        first, last = halves(grams, places)
        keys = np.unique(np.concatenate([first, last]))
        split = len(heard) - len(keys)
        a, b = np.searchsorted(keys, first), np.searchsorted(keys, last)
        _, once = np.unique(np.concatenate([places, places + width - half]), return_index=True)
        where = np.concatenate([a, b])[once]
        repeated = (np.frombuffer(heard, np.uint8)[split:] > 0) | (np.bincount(where, minlength=len(keys)) > 1)
        places = places[repeated[a] & repeated[b]]
        return places, windows_at(grams, places, width, least), heard[:split]

    def full_windows(table: pa.Table, heard: bytes):
        *_, lengths, grams = read(table)
        return np.unique(doubled(grams, lengths, heard)[1]), None

    def cut(table: pa.Table, heard: bytes) -> pa.Table:
        data, starts, ends, lengths, grams = read(table)
        places, numbers, earlier = doubled(grams, lengths, heard)
        ids = table["doc_id"].to_numpy()
        offsets = np.r_[0, np.cumsum(lengths)]
        repeated = in_earlier_text(numbers, np.searchsorted(offsets, places, side="right") - 1, ids)
        repeated |= np.frombuffer(earlier, np.uint8)[np.searchsorted(np.unique(numbers), numbers)] > 0
        kept = ~covered(len(starts), places[repeated], width)
        raw, rows = data.tobytes(), []
        for doc_id, a, b in zip(ids.tolist(), offsets[:-1], offsets[1:], strict=True):
            left = kept[a:b]
            text = b" ".join([raw[s:e] for s, e in zip(starts[a:b][left].tolist(), ends[a:b][left].tolist(), strict=True)])
            rows.append((doc_id, int(b - a), int((~left).sum()), hashlib.sha256(text).hexdigest(), text.decode() if with_kept else None))
        names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"][: 4 + with_kept]
        return pa.table({name: [row[k] for row in rows] for k, name in enumerate(names)})

    answers = blocks.ask(short_windows, in_other_blocks)
    answers = blocks.ask(half_windows, in_other_blocks, answers)
    return blocks.map(cut, COLUMNS + ", kept string" * with_kept, blocks.ask(full_windows, in_earlier_block, answers))
