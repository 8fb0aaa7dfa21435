"""Pack tokenized documents into sequences of a fixed length by a grouping genetic algorithm.

Documents longer than a sequence are cut into full ones; what is left of each document
is packed with the others. A plan is a set of bins. Crossover puts the fullest bins of
one parent into another plan whole, drops the bins there that hold the same documents,
and places the documents this displaces by best fit; mutation empties the worst bins.

The documents are dealt over tribes of bounded size. Each tribe's plans evolve on several
islands, each a task with its own random start. After an epoch every island gets the
best plans of its tribe's islands. After the last one the fullest bins are final, at least
half of them, and the documents in the others go on to the next round, where fewer, new
tribes pack them together, until one tribe is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from creditpath.llm.storage import in_small_batches, stored
from creditpath.llm.text import portions

LENGTH = 4096
#: Documents that a tribe packs, islands of a tribe, plans of an island, generations of an epoch and epochs of a round.
TRIBE, ISLANDS, PLANS, GENERATIONS, EPOCHS = 2000, 2, 8, 40, 2
#: Bins filled to this share are final after a round.
FULL = 0.998
#: Words whose tokens a worker remembers.
MEMORY = 400_000

#: The characters by which byte-level vocabularies name the bytes 0 to 255: visible ones as they are, others from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_NAMES = {b: b for b in VISIBLE} | {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(VISIBLE)))}


class Words:
    """Token ids of words, each tokenized once and remembered.

    Most of a tokenizer's time goes into its regular expressions. If it lower-cases words
    and then merges their bytes, words of letters go straight to the merges.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.whole.model)
        self.merges.pre_tokenizer = WhitespaceSplit()
        self.last = np.zeros(self.whole.get_vocab_size(), bool)
        self.last[[k for token, k in self.whole.get_vocab().items() if token.endswith("</w>")]] = True
        self.special = [token.content.lower() for token in self.whole.get_added_tokens_decoder().values()]
        self.seen: dict[str, bytes] = {}
        probe = ["Hello", "WORLD", "été", "Straße", "слово", "x"]
        plain, direct = list(self._each(probe)), [x.ids for x in self.merges.encode_batch_fast([self._named(w.lower()) for w in probe])]
        self.direct = plain == [np.array(x, "<u4").tobytes() for x in direct]

    @staticmethod
    def _named(word: str) -> str:
        return word.encode().decode("latin-1").translate(BYTE_NAMES)

    def _each(self, words: list[str]) -> Iterator[bytes]:
        for own in self.whole.encode_batch_fast(words, add_special_tokens=False):
            yield np.array(own.ids, "<u4").tobytes()

    def _of_letters(self, words: list[str]) -> Iterator[bytes]:
        """Many words go as one text, as each call costs more than a word does; their last tokens tell them apart."""
        for at in range(0, len(words), 4096):
            some = words[at : at + 4096]
            ids = np.array(self.merges.encode_batch_fast([" ".join(map(self._named, some))])[0].ids, "<u4")
            ends = 4 * (np.flatnonzero(self.last[ids]) + 1)
            if len(ends) == len(some):
                code, start = ids.tobytes(), 0
                for end in ends.tolist():
                    yield code[start:end]
                    start = end
            else:
                yield from self._each(some)

    def of(self, text: str) -> list[str]:
        """The words of a text as they are remembered."""
        if self.direct:
            # a capital sigma has one small form here, whatever follows it
            plain = (text if text.isascii() else normalize("NFC", text).replace("\u03a3", "\u03c3")).lower()
            text = text if any(token in plain for token in self.special) else plain
        # Four control characters end words for split() but not for the tokenizer.
        return [text] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def learn(self, words: set[str]) -> None:
        if len(self.seen) > MEMORY:
            self.seen.clear()
        new, letters, others = [], set(), set()
        for word in words.difference(self.seen):
            # Marks after a word's letters are tokens of their own.
            stem = word.rstrip(punctuation) if self.direct else ""
            if not stem.isalpha() or stem != stem.lower():
                others.add(word)
            elif len(stem) == len(word):
                letters.add(word)
            else:
                marks = word[len(stem) :]
                letters.add(stem)
                others.add(marks)
                new.append((word, stem, marks))
        for known, encode in ((letters, self._of_letters), (others, self._each)):
            own = list(known.difference(self.seen))
            self.seen.update(zip(own, encode(own), strict=True))
        for word, stem, marks in new:
            self.seen[word] = self.seen[stem] + self.seen[marks]


_known: dict[str, Words] = {}


def _token_bytes(path: str, texts: list[str]) -> Iterator[bytes]:
    """The token ids of each text as little-endian 32-bit numbers; no token reaches over white space."""
    if path not in _known:
        _known[path] = Words(path)
    words = _known[path]
    parts = list(map(words.of, texts))
    words.learn(set().union(*parts))
    for own in parts:
        yield b"".join(map(words.seen.__getitem__, own))


def _pieces(batches: Iterator[pa.RecordBatch], path: str, length: int, end: int) -> Iterator[pa.RecordBatch]:
    last = np.array([end], "<u4").tobytes()
    for batch in portions(batches):
        ids, texts = batch["doc_id"].to_pylist(), [x or "" for x in batch["text"].to_pylist()]
        rows = []
        for doc_id, code in zip(ids, _token_bytes(path, texts), strict=True):
            code += last
            for piece, at in enumerate(range(0, len(code), 4 * length)):
                own = code[at : at + 4 * length]
                rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
        doc_id, piece, start, size, crc = zip(*rows, strict=True) if rows else ((),) * 5
        yield pa.RecordBatch.from_arrays([pa.array(doc_id, pa.int64()), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, size, crc))], ["doc_id", "piece", "start", "length", "ids_crc32"])


def _fill(own: list[int], sizes: list[int]) -> int:
    return sum(sizes[i] for i in own)


def best_fit(bins: list[list[int]], free: list[int], sizes: list[int], items: list[int], length: int) -> None:
    """Put each item, largest first, into the bin with the least room that it fits; open new bins where none has."""
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    open_rooms = 0  # bit r: a bin has r units of room
    for k, room in enumerate(free):
        by_room[room].append(k)
        open_rooms |= 1 << room
    for item in sorted(items, key=lambda i: -sizes[i]):
        size = sizes[item]
        fits = open_rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, k = length, len(bins)
            bins.append([])
            free.append(length)
        bins[k].append(item)
        free[k] = room - size
        by_room[free[k]].append(k)
        open_rooms |= 1 << free[k]


Plan = list[list[int]]


def _fitness(plan: Plan, sizes: list[int], length: int) -> float:
    """Mean square of the bins' fill: few full bins beat many half-full ones."""
    return float(np.mean([(_fill(own, sizes) / length) ** 2 for own in plan]))


def _dealt(bins: Plan, sizes: list[int], loose: list[int], length: int, rng: np.random.Generator | None = None) -> Plan:
    """The bins with the loose documents placed by best fit, all at once or, with ``rng``, in small random lots."""
    free = [length - _fill(own, sizes) for own in bins]
    lot = len(loose)
    if rng is not None:
        loose, lot = rng.permutation(loose).tolist(), int(rng.integers(4, 40))
    for at in range(0, len(loose), max(1, lot)):
        best_fit(bins, free, sizes, loose[at : at + lot], length)
    return bins


def cross(giver: Plan, taker: Plan, sizes: list[int], length: int, rng: np.random.Generator) -> Plan:
    """The taker's plan with some of the giver's well-filled bins put in whole.

    Bins of the taker that hold the same documents go; best fit places what else was in them.
    """
    by_fill = sorted(giver, key=lambda own: -_fill(own, sizes))
    well = sum(_fill(own, sizes) >= FULL * length for own in giver)
    given = by_fill[: int(rng.integers(1, max(2, well + 1)))]
    taken = {i for own in given for i in own}
    kept = [list(own) for own in taker if taken.isdisjoint(own)]
    loose = [i for own in taker if not taken.isdisjoint(own) for i in own if i not in taken]
    return _dealt([list(own) for own in given] + kept, sizes, loose, length)


def _mutate(plan: Plan, sizes: list[int], length: int, rng: np.random.Generator) -> Plan:
    """The plan with up to half of the bins that are not full dealt out again."""
    poor = [k for k, own in enumerate(plan) if _fill(own, sizes) < FULL * length]
    if not poor:
        return plan
    out = set(rng.choice(poor, min(len(poor), int(rng.integers(2, max(3, len(poor) // 2 + 1)))), replace=False).tolist())
    return _dealt([own for k, own in enumerate(plan) if k not in out], sizes, [i for k in out for i in plan[k]], length, rng)


def evolve(sizes: list[int], plans: list[Plan], length: int, rng: np.random.Generator) -> list[Plan]:
    """One epoch of an island: its plans after some generations, best first. None given: new ones.

    It ends early with at most one sequence in 200 more than the tokens need: the next
    round packs the emptiest bins again.
    """
    enough = -(-sum(sizes) // length) * 1.005
    every = list(range(len(sizes)))
    plans = plans or [_dealt([], sizes, every, length)]
    if min(map(len, plans)) <= enough:
        return sorted(plans, key=len)
    plans = plans + [_dealt([], sizes, every, length, rng) for _ in range(PLANS - len(plans))]
    ranked = sorted(((_fitness(plan, sizes, length), plan) for plan in plans), key=lambda x: -x[0])
    for _ in range(GENERATIONS):
        if len(ranked[0][1]) <= enough:
            break
        a, b = rng.choice(len(ranked), 2, replace=False)
        child = _mutate(cross(ranked[a][1], ranked[b][1], sizes, length, rng), sizes, length, rng)
        ranked = sorted([*ranked, (_fitness(child, sizes, length), child)], key=lambda x: -x[0])[:PLANS]
    return sorted((plan for _, plan in ranked), key=len)


def _epoch(batches: Iterator[pa.RecordBatch], epoch: int, length: int) -> Iterator[pa.RecordBatch]:
    """Each row is an island; its plans after another epoch, best first. A plan lists each document's bin."""
    for batch in batches:
        out = []
        for tribe, island, sizes, codes in zip(*(batch[x].to_pylist() for x in ("tribe", "island", "sizes", "plans")), strict=True):
            plans = []
            for code in codes:
                bins: dict[int, list[int]] = {}
                for item, k in enumerate(code):
                    bins.setdefault(k, []).append(item)
                plans.append(list(bins.values()))
            found = []
            for plan in evolve(sizes, plans, length, np.random.default_rng([epoch, tribe, island])):
                code = [0] * len(sizes)
                for k, own in enumerate(plan):
                    for item in own:
                        code[item] = k
                found.append(code)
            out.append(found)
        yield batch.set_column(batch.schema.get_field_index("plans"), "plans", pa.array(out, PLAN_LISTS))


PLAN_LISTS = pa.list_(pa.list_(pa.int32()))
ITEM = ["doc_id", "piece", "start", "length", "ids_crc32"]


def _pack_tribes(items: DataFrame, turn: int, tribes: int, length: int) -> DataFrame:
    """The items with their tribe and their bin in the best plan of its islands."""
    tribe = F.pmod(F.xxhash64(F.lit(turn), *ITEM), F.lit(tribes)).alias("tribe")
    own = items.groupBy(tribe).agg(F.sort_array(F.collect_list(F.struct(*ITEM))).alias("items"))
    state = own.select("tribe", "items", F.col("items.length").cast("array<int>").alias("sizes"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.expr("cast(array() as array<array<int>>)").alias("plans"))
    state = state.repartition("tribe", "island")
    for epoch in range(EPOCHS):
        state = state.mapInArrow(lambda batches, epoch=epoch: _epoch(batches, epoch, length), state.schema)
        elites = F.collect_list(F.struct(F.array_max(F.col("plans")[0]).alias("last"), F.col("plans")[0].alias("plan")))
        state = state.groupBy("tribe").agg(F.first("items").alias("items"), F.first("sizes").alias("sizes"), F.sort_array(elites).alias("elites"))
        state = state.select("tribe", "items", "sizes", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.col("elites.plan").alias("plans"))
    best = state.where("island = 0").select("tribe", F.inline(F.arrays_zip("items", F.col("plans")[0].alias("bin"))))
    return best.select("tribe", "bin", "items.*")


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = 1) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``length`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored. ``tokenizer`` is the path of
    a tokenizer file on every machine whose tokens do not reach over white space. A
    document is its tokens, then ``end``. Returns for each piece: doc_id, piece (from 0),
    start (tokens of the document before it), length, the CRC-32 of its ids as
    little-endian 32-bit numbers, sequence_id and offset in that sequence. A null or empty
    text is the end token alone; repeated rows are packed one by one. An empty table
    gives an empty one.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = stored(docs.mapInArrow(lambda batches: _pieces(batches, tokenizer, length, end), "doc_id long, piece int, start long, length long, ids_crc32 long"))
    done = pieces.where(F.col("length") == length).select(*ITEM, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    open_items = pieces.where(F.col("length") < length)
    count, turn = open_items.count(), 0
    while count:
        tribes = -(-count // TRIBE)
        placed = _pack_tribes(open_items, turn, tribes, length).withColumn("sequence_id", F.lit(turn << 56) + F.col("tribe") * (1 << 20) + F.col("bin"))
        own = Window.partitionBy("sequence_id")
        order = own.orderBy("doc_id", "piece", "start", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
        placed = placed.select(*ITEM, "tribe", "sequence_id", F.coalesce(F.sum("length").over(order), F.lit(0)).alias("offset"), F.sum("length").over(own).alias("filled"))
        placed = stored(placed.withColumn("usual", F.median("filled").over(Window.partitionBy("tribe"))))
        full = F.col("filled") >= F.least(F.lit(FULL * length), F.col("usual"))
        left, last = placed.where(~full).count(), tribes == 1
        done = done.union((placed if last else placed.where(full)).select(*ITEM, "sequence_id", "offset"))
        open_items, count, turn = placed.where(~full).select(*ITEM), 0 if last else left, turn + 1
    return done
