"""Near-duplicate documents by SimHash, found with pigeonring filtering.

A fingerprint's 64 bits form a ring of 8 segments. If two fingerprints differ in at most
3 bits, then from some segment on, every chain of n consecutive segments differs in at
most n * 3/8 bits. So the first two segments of that chain are equal, and so are two of
the next three. These 32 equal bits are the key that brings candidates together, in 24
ways; the chain is then checked segment by segment before the full distance.

Keys are compared per distinct fingerprint, so exact copies cost nothing. A key that
more than ``GROUP`` fingerprints share is not compared in one task: its members get finer
keys of 13 equal segments of 4 bits, which at most 4,096 different fingerprints can share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from creditpath.llm.components import components
from creditpath.llm.storage import in_small_batches, stored
from creditpath.llm.text import LOWER, column_bytes, portions, words

DISTANCE = 3
GROUP = 4096
U = np.uint64


def _mask(segments: tuple[int, ...], bits: int) -> int:
    mask = sum(((1 << bits) - 1) << (bits * s) for s in segments)
    return mask - (1 << 64) if mask >> 63 else mask


#: (first segment of the chain, equal bits): two segments, then two of the next three.
CHAINS = [(start, _mask(tuple((start + k) % 8 for k in (0, 1, *pair)), 8)) for start in range(8) for pair in combinations((2, 3, 4), 2)]

#: Of 16 segments of 4 bits, at least 13 are equal in fingerprints that differ in 3 bits.
FINE = [(-1, _mask(segments, 4)) for segments in combinations(range(16), 13)]


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    shifts = np.arange(64, dtype=U)
    for batch in portions(batches):
        data, offsets = column_bytes(batch["text"])
        data = LOWER[data]
        starts, ends, lengths = words(data, offsets)
        out, last = np.zeros(len(lengths), U), 0
        raw = data.tobytes()
        for k, n in enumerate(lengths.tolist()):
            first, last = last, last + n
            if not n:
                continue
            own = [raw[a:b] for a, b in zip(starts[first:last].tolist(), ends[first:last].tolist(), strict=True)]
            grams = map(b" ".join, zip(*(own[j:] for j in range(min(shingle, n)))))
            hashes = np.fromiter((xxh64_intdigest(g, 42) for g in grams), U)
            ones = np.zeros(64, np.int64)
            for at in range(0, len(hashes), 1 << 14):
                ones += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            out[k] = np.bitwise_or.reduce((2 * ones > len(hashes)).astype(U) << shifts)
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fingerprint": out.view(np.int64)})


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of each document."""
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(lambda batches: _fingerprints(batches, shingle), "doc_id long, fingerprint long")


def _near(own: np.ndarray, others: np.ndarray, start: int) -> np.ndarray:
    """Which others differ from ``own`` in at most DISTANCE bits; chains from segment ``start`` are checked first."""
    if start < 0:
        return np.bitwise_count(own ^ others) <= DISTANCE
    left = np.arange(len(others))
    differ, seen = own ^ others, 0
    for n in range(1, 9):
        segment = (differ[left] >> U(8 * ((start + n - 1) % 8))) & U(255)
        seen = seen + np.bitwise_count(segment).astype(np.int64)
        ok = seen <= n * DISTANCE // 8
        left, seen = left[ok], seen[ok]
    near = np.zeros(len(others), bool)
    near[left] = np.bitwise_count(differ[left]) <= DISTANCE
    return near


def _spanning(prints: np.ndarray, start: int) -> tuple[list[int], list[int]]:
    """Links that connect all fingerprints of a group that any chain of near ones connects."""
    left, a, b = np.arange(len(prints)), [], []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = _near(prints[at], prints[left], start)
            found, left = left[near], left[~near]
            a += [int(at)] * len(found)
            b += found.tolist()
            queue += found.tolist()
    return a, b


def _link_groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links inside runs of equal keys; the members of a run longer than ``most`` come back alone (b null)."""
    held = None

    def solve(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        way, key, prints = rows
        heads = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (way[1:] != way[:-1])])
        ends = np.r_[heads[1:], len(key)]
        several = ends - heads > 1
        a, b = [], []
        for lo, hi in zip(heads[several].tolist(), ends[several].tolist(), strict=True):
            if hi - lo > most:
                a += prints[lo:hi].tolist()
                b += [None] * (hi - lo)
                continue
            one, two = _spanning(prints[lo:hi].view(U), int(way[lo]) // 1000 - 1)
            a += [int(prints[lo + i]) for i in one]
            b += [int(prints[lo + i]) for i in two]
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        new = tuple(batch[name].to_numpy() for name in ("way", "key", "fingerprint"))
        if not len(new[0]):
            continue
        if held is not None:
            new = tuple(np.concatenate(x) for x in zip(held, new, strict=True))
        way, key = new[:2]
        other = np.flatnonzero((key != key[-1]) | (way != way[-1]))
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield solve(tuple(x[:cut] for x in new))
        held = tuple(x[cut:] for x in new)
        if len(held[0]) > 4 * most:  # a long run needs no more than to be known as one
            yield solve(tuple(x[: -most - 1] for x in held))
            held = tuple(x[-most - 1 :] for x in held)
    if held is not None:
        yield solve(held)


def _links(nodes: DataFrame, ways: list[tuple[int, int]], most: int) -> DataFrame:
    """Links between near fingerprints of ``nodes`` that agree in one of the ``ways``."""
    keys = [F.struct(F.lit((start + 1) * 1000 + k).alias("way"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key")) for k, (start, mask) in enumerate(ways)]
    rows = nodes.select("fingerprint", F.inline(F.array(*keys))).select("way", "key", "fingerprint")
    grouped = rows.repartition("way", "key").sortWithinPartitions("way", "key")
    return grouped.mapInArrow(lambda batches: _link_groups(batches, most), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, group: int = GROUP) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id that links of at most 3 differing bits reach from it.

    ``docs`` needs doc_id and text; other columns are ignored. A-Z count as lower case;
    shingles are ``shingle`` words joined by spaces, repeats included, or the whole text
    if it has fewer words. Null, empty and blank texts have fingerprint zero and are
    linked like any other. Rows with the same doc_id are judged each by its own text. Rows
    without a doc_id are fingerprinted and link nothing; their component is null. An
    empty table gives an empty one.
    """
    prints = stored(fingerprints(docs, shingle))
    nodes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    found = stored(_links(nodes, CHAINS, group))
    crowded = found.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
    links = found.where("b is not null").select("a", "b")
    if not crowded.isEmpty():
        links = links.union(_links(crowded, FINE, max(group, 1 << 12)).select("a", "b"))
    roots = components(links).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").select("fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select("doc_id", _hex(F.col("fingerprint")).alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def _hex(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")
