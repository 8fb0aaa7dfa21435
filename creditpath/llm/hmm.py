"""A hidden Markov language model over word classes.

A word's class follows from its last letters, so there is a fixed number of classes for
any vocabulary. Latent states emit classes, a class emits its words by their counts:
P(word | class) = (count + 1) / (tokens of the class + distinct words of the class + 1),
the last 1 being for unseen words. As this part does not depend on the state, the exact
likelihood of a text is that of its classes under the forward recursion times the word
factors.

Word counts come from the whole corpus by one exchange between blocks of documents.
Baum-Welch then passes over all training texts several times. Each partition sends its
expected counts, which Spark sums; only the sums, of fixed size, reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpath.llm.blocks import Blocks, in_earlier_block, total
from creditpath.llm.storage import stored
from creditpath.llm.text import LOWER, ODD, column_bytes, mix, word_ids, words

CLASSES = 1024
#: The class and the key of the end of a text.
END = 0
END_KEY = np.uint64(1 << 63)
U = np.uint64

CODED = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, classes binary, sizes binary"


@dataclass
class Model:
    """Log-free parameters: first states, steps between states, and classes given the state (states by classes)."""

    first: np.ndarray
    steps: np.ndarray
    emits: np.ndarray


def is_held_out(doc_id: int, folds: int = 7, fold: int = 2) -> bool:
    """Whether a document is kept from training, by the CRC-32 of its id as text."""
    return zlib.crc32(str(doc_id).encode()) % folds == fold


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, end tokens included, and each text's number of them. A key's low bits are its class."""
    data, offsets = column_bytes(table["text"])
    data = LOWER[data]
    starts, ends, lengths = words(data, offsets)
    ids = word_ids(data, starts, ends)
    tail = np.zeros(len(starts), U)
    for k in (1, 2, 3):
        tail = tail * U(256) + np.where(ends - k >= starts, data[np.maximum(ends - k, 0)] if len(data) else 0, 0).astype(U)
    kinds = U(1) + mix(tail * ODD) % U(CLASSES - 1)
    keys = (ids & ~U(CLASSES - 1)) | kinds
    return np.insert(keys, np.cumsum(lengths), END_KEY), lengths + 1


def _total_and_owner(group: np.ndarray, blocks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Twice a key's count in the corpus, and 1 more for the first block that holds it."""
    return 2 * total(group, blocks, counts) + (in_earlier_block(group, blocks, counts) == 0)


def _coded(docs: DataFrame) -> DataFrame:
    """Texts as classes with their summed log counts. The first text of a block also has the sizes of the classes that the block owns."""
    blocks = Blocks(docs, block_bytes=4 << 20)

    def training(table: pa.Table) -> np.ndarray:
        return np.array([not is_held_out(x) for x in table["doc_id"].to_pylist()], bool)

    def counts(table: pa.Table):
        keys, lengths = _tokens(table)
        keys, back = np.unique(keys, return_inverse=True)
        return keys, np.bincount(back, np.repeat(training(table), lengths), len(keys)).astype(np.int64)

    def code(table: pa.Table, heard: bytes) -> pa.Table:
        tokens, lengths = _tokens(table)
        keys, back = np.unique(tokens, return_inverse=True)
        answers = np.frombuffer(heard, np.int64)
        counts = answers // 2
        own = (answers % 2 > 0) & (counts > 0)
        kinds = (keys[own] & U(CLASSES - 1)).astype(np.int64)
        sizes = np.stack([np.bincount(kinds, counts[own], CLASSES), np.bincount(kinds, minlength=CLASSES)]).astype(float)
        cuts = np.r_[0, np.cumsum(lengths)]
        classes = (tokens & U(CLASSES - 1)).astype(np.uint16)
        return pa.table({
            "doc_id": table["doc_id"],
            "held_out": ~training(table),
            "n_tokens": lengths.astype(np.int64),
            "n_known": np.add.reduceat(counts[back] > 0, cuts[:-1], dtype=np.int64),
            "log_counts": np.add.reduceat(np.log10(counts[back] + 1.0), cuts[:-1]),
            "classes": pa.array([classes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
            "sizes": pa.array([sizes.tobytes()] + [None] * (len(lengths) - 1), pa.binary()),
        })

    return stored(blocks.map(code, CODED, blocks.ask(counts, _total_and_owner)))


def _summed(df: DataFrame, size: int, gather: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all batches of an array of ``size`` numbers."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            sums += gather(batch)
        yield pa.RecordBatch.from_pydict({"at": np.arange(size), "value": sums})

    rows = df.mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[rows["at"].to_numpy()] = rows["value"].to_numpy()
    return out


def _cut(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in pieces of ``size`` classes, longest first, as columns of an array (size by pieces); each piece's length and text."""
    data = np.frombuffer(b"".join(texts), np.uint16)
    lengths = np.array([len(x) // 2 for x in texts])
    counts = -(-lengths // size)
    text = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = (np.cumsum(lengths) - lengths)[text] + number * size
    own = np.minimum(size, lengths[text] - number * size)
    order = np.lexsort((number, -own))
    at = np.minimum(begin[order] + np.arange(size)[:, None], max(len(data) - 1, 0))
    return data[at], own[order], text[order]


def _through(model: Model, classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each piece does to the state before it (pieces by states by states), scaled, and the log10 of the scales."""
    states = len(model.first)
    active = np.searchsorted(-lengths, -np.arange(1, len(classes) + 1), side="right")
    emits = np.ascontiguousarray(model.emits.T)
    through = np.tile(np.eye(states), (len(lengths), 1, 1))
    logs = np.zeros(len(lengths))
    for t in range(int(lengths.max(initial=0))):
        n = active[t]
        now = (through[:n].reshape(-1, states) @ model.steps).reshape(n, states, states) * emits[classes[t, :n], None, :]
        if t % 16 == 15:
            top = now.max(axis=(1, 2))
            now /= top[:, None, None]
            logs[:n] += np.log10(top)
        through[:n] = now
    return through, logs


def _rounds(text: np.ndarray) -> list[np.ndarray]:
    """The first pieces of all texts, then the second ones, and so on; pieces of a text come in order."""
    order = np.argsort(text, kind="stable")
    turn = np.arange(len(text)) - np.searchsorted(text[order], text[order])
    return np.split(order[np.argsort(turn, kind="stable")], np.cumsum(np.bincount(turn))[:-1])


def _expected(model: Model, texts: list[bytes], size: int = 64) -> np.ndarray:
    """Expected counts of first states, steps and emissions over whole texts, by the scaled forward and backward recursion.

    Both run over all pieces of all texts at once. What a piece does to any state before it
    tells the forward values at its start and the backward values at its end.
    """
    states = len(model.first)
    classes, lengths, text = _cut(texts, size)
    if not len(text):
        return np.zeros(states + states**2 + states * CLASSES)
    active = np.searchsorted(-lengths, -np.arange(1, size + 1), side="right")
    emits = np.ascontiguousarray(model.emits.T)
    through, _ = _through(model, classes, lengths)
    rounds = _rounds(text)
    start, back = np.empty((len(text), states)), np.empty((len(text), states))
    at, to = np.tile(model.first, (len(texts), 1)), np.ones((len(texts), states))
    for pieces in rounds:
        own = text[pieces]
        start[pieces] = at[own]
        now = np.einsum("pi,pij->pj", at[own], through[pieces])
        at[own] = now / now.sum(axis=1, keepdims=True)
    for pieces in reversed(rounds):
        own = text[pieces]
        back[pieces] = to[own]
        now = np.einsum("pij,pj->pi", through[pieces], to[own])
        to[own] = now / now.max(axis=1, keepdims=True)
    forward, scale = [], []
    now = start
    for t in range(int(lengths.max())):
        n = active[t]
        now = (now[:n] @ model.steps) * emits[classes[t, :n]]
        scale.append(now.sum(axis=1, keepdims=True))
        now = now / scale[-1]
        forward.append(now)
    steps, emitted = np.zeros((states, states)), np.zeros((CLASSES, states))
    last = np.concatenate([f[n:] for f, n in zip(forward, [*active[1 : len(forward)], 0], strict=True)][::-1])
    back /= (last * back).sum(axis=1, keepdims=True)  # now forward times backward values sum to 1 everywhere
    seen: list[np.ndarray] = []
    for t in range(len(forward) - 1, -1, -1):
        n = active[t]
        seen.append(forward[t] * back[:n])
        right = emits[classes[t, :n]] * back[:n] / scale[t]
        left = forward[t - 1][:n] if t else start
        steps += left.T @ right
        back[:n] = right @ model.steps.T
    where = np.concatenate([classes[t, : active[t]] for t in range(len(forward) - 1, -1, -1)])
    weight = np.concatenate(seen)
    for k in range(states):
        emitted[:, k] = np.bincount(where, weight[:, k], CLASSES)
    first = (model.first * back[rounds[0]]).sum(axis=0)
    return np.concatenate([first, (steps * model.steps).ravel(), emitted.T.ravel()])


def log10_likelihood(model: Model, texts: list[bytes], size: int = 128) -> np.ndarray:
    """The exact log10 probability of each text's classes, piece by piece."""
    classes, lengths, text = _cut(texts, size)
    through, logs = _through(model, classes, lengths)
    out, at = np.zeros(len(texts)), np.tile(model.first, (len(texts), 1))
    for pieces in _rounds(text) if len(text) else []:
        own = text[pieces]
        now = np.einsum("pi,pij->pj", at[own], through[pieces])
        total_now = now.sum(axis=1)
        out[own] += np.log10(total_now) + logs[pieces]
        at[own] = now / total_now[:, None]
    return out


def train(coded: DataFrame, tokens: np.ndarray, states: int, passes: int) -> Model:
    """Baum-Welch over all coded texts, from class frequencies with random differences between states."""
    rng = np.random.default_rng(11)
    usual = (tokens + 1) / (tokens + 1).sum()
    emits = usual * rng.gamma(1.0, size=(states, CLASSES))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.2 / states) + 0.8 * np.eye(states), emits / emits.sum(axis=1, keepdims=True))
    for _ in range(passes):
        sums = _summed(coded, states + states**2 + states * CLASSES, lambda batch, model=model: _expected(model, batch["classes"].to_pylist()))
        first, steps, emitted = np.split(sums, [states, states + states**2])
        steps = steps.reshape(states, states) + 1 / states
        emitted = emitted.reshape(states, CLASSES) + usual
        model = Model((first + 1) / (first + 1).sum(), steps / steps.sum(axis=1, keepdims=True), emitted / emitted.sum(axis=1, keepdims=True))
    return model


def score_texts(docs: DataFrame, states: int = 8, passes: int = 6) -> DataFrame:
    """Each document's log10 probability under the model and under word counts alone.

    ``docs`` needs doc_id and text; other columns are ignored. Tokens are words between
    ASCII white space, A-Z as lower case, and one end for each text. Documents that
    ``is_held_out`` names are scored but not learned from. Returns doc_id, held_out,
    n_tokens, n_known (tokens that occur in training), train_tokens, base_score (word
    counts with one added, and one place for unseen words) and score.

    A null or empty text is its end token. A repeated row counts each time; a null doc_id
    counts as the largest number. An empty table gives an empty one.
    """
    coded = _coded(docs)
    sizes = _summed(coded.where("sizes is not null").select("sizes"), 2 * CLASSES, lambda batch: np.frombuffer(b"".join(batch["sizes"].to_pylist())).reshape(-1, 2 * CLASSES).sum(axis=0))
    tokens, distinct = np.split(sizes, 2)
    all_tokens, all_words = int(tokens.sum()), int(distinct.sum())
    model = train(coded.where("not held_out").select("classes"), tokens, states, passes)
    places = np.log10(tokens + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["classes"].to_pylist()
            in_class = np.array([places[np.frombuffer(x, np.uint16)].sum() for x in texts])
            counts = batch["log_counts"].to_numpy()
            n = batch["n_tokens"].to_numpy()
            yield pa.RecordBatch.from_pydict({
                **{name: batch[name] for name in ("doc_id", "held_out", "n_tokens", "n_known")},
                "train_tokens": np.full(len(n), all_tokens),
                "base_score": counts - n * np.log10(all_tokens + all_words + 1),
                "score": log10_likelihood(model, texts) + counts - in_class,
            })

    return coded.drop("sizes").mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
