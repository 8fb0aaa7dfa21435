"""Find passages of benchmark items in documents, also with some words replaced.

Spaced seeds: a mask lays over neighbouring words and ignores some of them, so a replaced
word at an ignored place leaves the hash as it is. Hashes of all benchmark windows are
joined with those of all document windows. Around each hit, the words of both texts are
then compared place by place.

Before the join, document hashes are checked against a bit table of the benchmark's.
Its size is fixed, whatever the benchmark's, so it can go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpath.llm.storage import in_small_batches
from creditpath.llm.text import ALNUM, LOWER, ODD, column_bytes, mix, portions, word_ids, words

#: 1: the word counts; 0: it may differ. Wherever two of 13 words are replaced, one of these fits.
MASKS = ("11111111", "110110101101", "1101010011011", "11100101001011", "11110010111", "110101110011", "11101100111")
#: Bits of the table of benchmark hashes: 2 MB.
TABLE_BITS = 24
#: Words on each side of a hit that are compared.
REACH = 24

WORDS = "array<long>"


def whole_masks(length: int, share: float) -> list[str]:
    """Masks over all words of a short item, one of which fits wherever as many are replaced as ``share`` allows."""
    replaced = sum(length - k >= share * length for k in range(1, length))
    groups = min(length, replaced + 3)  # each mask ignores as many groups of words as words may be replaced
    return ["".join("0" if k % groups in out else "1" for k in range(length)) for out in combinations(range(groups), replaced)]


def _seeds(units: np.ndarray, lengths: np.ndarray, masks: tuple[str, ...], whole: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the places where it fits into a text, and the hashes there.

    Masks from number ``whole`` on only fit texts of their own length.
    """
    ends = np.repeat(np.cumsum(lengths), lengths)
    for number, mask in enumerate(masks):
        n = len(units) - len(mask) + 1
        if n > 0:
            value = np.full(n, number + 1, np.uint64)
            for k, counts in enumerate(mask):
                if counts == "1":
                    value = value * ODD + units[k : k + n]
            fits = np.arange(n) + len(mask) <= ends[:n]
            if whole is not None and number >= whole:
                fits &= np.repeat(lengths, lengths)[:n] == len(mask)
            places = np.flatnonzero(fits)
            yield places, mix(value[places])


def _hits(batches: Iterator[pa.RecordBatch], name: str, masks: tuple[str, ...], table: np.ndarray | None, whole: int | None = None) -> Iterator[pa.RecordBatch]:
    """A row for each seed that is in the table (None: for all), with the words around it."""
    for batch in portions(batches):
        data, offsets = column_bytes(batch["text"])
        data = LOWER[data]
        starts, ends, lengths = words(data, offsets, ALNUM)
        units = word_ids(data, starts, ends)
        first = np.r_[0, np.cumsum(lengths)]
        out: list[list] = [[], [], [], [], [], []]
        for places, seeds in _seeds(units, lengths, masks, whole):
            if table is not None:
                ok = table[seeds >> np.uint64(64 - TABLE_BITS)]
                places, seeds = places[ok], seeds[ok]
            texts = np.searchsorted(first, places, side="right") - 1
            for at, seed, text in zip(places.tolist(), seeds.view(np.int64).tolist(), texts.tolist(), strict=True):
                lo, hi = max(at - REACH, int(first[text])), min(at + REACH, int(first[text + 1]))
                for column, value in zip(out, (batch[name][text].as_py(), seed, at - int(first[text]), at - lo, units[lo:hi].view(np.int64), int(lengths[text])), strict=True):
                    column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(out, kinds, strict=True)], [name, "seed", "at", "back", "around", "n_words"])


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each text."""
    for batch in portions(batches):
        data, offsets = column_bytes(batch["text"])
        yield pa.RecordBatch.from_arrays([pa.array(words(data, offsets, ALNUM)[2], pa.int64())], ["n_words"])


def _overlaps(batches: Iterator[pa.RecordBatch], least: int, share: float) -> Iterator[pa.RecordBatch]:
    """The hits around which a long enough stretch agrees, with the longest such stretch."""
    for batch in batches:
        keep, found = [], []
        columns = [batch[x].to_pylist() for x in ("back", "around", "item_back", "item_around", "item_words")]
        for k, (back, own, item_back, item, item_words) in enumerate(zip(*columns, strict=True)):
            shift = min(back, item_back)
            a, b = own[back - shift :], item[item_back - shift :]
            same = np.array([x == y for x, y in zip(a, b, strict=False)])
            need = min(least, item_words)
            if len(same) < need:
                continue
            sums = np.r_[0, np.cumsum(same)]
            if (sums[need:] - sums[:-need]).max() >= share * need:
                keep.append(k)
                found.append(int(same.sum()))
        rows = batch.take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["item_id"], rows["at"], pa.array(found, pa.int64())], ["doc_id", "item_id", "at", "n_equal"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, share: float = 0.8, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Which documents hold passages of which benchmark items.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Words are runs of letters and digits, A-Z as lower case. An item is found
    in a document if, in some alignment of the two, ``least_words`` neighbouring words (all
    words of a shorter item) agree in a share of ``share``, and a mask fits there. With the
    standard values one always does; items under ``least_words`` words get masks of their own. Returns
    one row for each such pair: doc_id, item_id, the place of the first hit in words, and
    the most equal words around one hit.

    Null and empty texts match nothing. Repeated rows give one pair. Rows without an id are left out, as nothing
    could name them. Without documents or items the result is empty.
    """
    columns = "seed long, at long, back int, around array<long>, n_words long"
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    short = items.mapInArrow(_lengths, "n_words long").where(F.col("n_words").between(1, least_words - 1)).distinct().collect()
    whole = len(masks)
    masks = (*masks, *(mask for row in sorted(short) for mask in whole_masks(row.n_words, share)))
    seeds = items.mapInArrow(lambda batches: _hits(batches, "item_id", masks, None, whole), f"item_id long, {columns}")
    slot = F.shiftrightunsigned("seed", 64 - TABLE_BITS)
    table = np.zeros(1 << TABLE_BITS, bool)
    bits = seeds.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - TABLE_BITS}) & 63 as int))")).alias("bits"))
    rows = bits.toArrow()  # at most 2**18 rows
    if rows.num_rows:
        own = np.unpackbits(rows["bits"].to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        table.reshape(-1, 64)[rows["word"].to_numpy()] = own
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(table))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _hits(batches, "doc_id", masks, np.unpackbits(shared.value).view(bool))

    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    hits = docs.mapInArrow(find, f"doc_id long, {columns}")
    other = seeds.select("seed", "item_id", F.col("back").alias("item_back"), F.col("around").alias("item_around"), F.col("n_words").alias("item_words"))
    pairs = hits.join(other, "seed").mapInArrow(lambda batches: _overlaps(batches, least_words, share), "doc_id long, item_id long, at long, n_equal long")
    return pairs.groupBy("doc_id", "item_id").agg(F.min("at").alias("first_word"), F.max("n_equal").alias("n_equal"))
