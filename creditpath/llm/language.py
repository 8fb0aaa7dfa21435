"""Tell the language of texts with a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions and gives every byte a probability for
each language; a text's probabilities are the means over its bytes. Long texts are read in
windows, which overlap so that each byte is judged with its neighbours on both sides.

Training is backpropagation through time in numpy, on a sample of short passages whose size
depends on the number of languages only. The trained network has some thousand numbers and
goes to all tasks; texts never leave theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpath.llm.storage import in_small_batches
from creditpath.llm.text import column_bytes, portions

#: What stands beside the ends of a text; it leaves the state as it is.
OUTSIDE = 256
UNKNOWN = "und"
#: Bytes that a window judges, and those that it only reads, on each side.
WINDOW, BESIDE = 256, 16

Arrays = dict[str, np.ndarray]


@dataclass
class Network:
    """Languages and weights. ``inputs`` (2, 3 units, 257), ``steps`` (2, 3 units, units), ``out`` (2, languages, units), ``bias``.

    The first axis is the direction. The three groups of units are the reset gate, the
    update gate and the new state.
    """

    languages: list[str]
    weights: Arrays


def _squash(x: np.ndarray, scratch: np.ndarray) -> None:
    """x / (1 + abs(x)), in place; as smooth as a hyperbolic tangent for this purpose, and much faster."""
    np.abs(x, out=scratch)
    scratch += 1
    x /= scratch


def _table(weights: Arrays, way: int) -> np.ndarray:
    table = weights["inputs"][way].copy()
    units = len(table) // 3
    table[:, OUTSIDE] = 0
    table[units : 2 * units, OUTSIDE] = -1e9  # closes the update gate
    return table


def _read(weights: Arrays, way: int, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """The states (length, units, texts) after each byte of ``codes`` (length, texts); ``keep`` collects what training needs."""
    table, steps = _table(weights, way), weights["steps"][way]
    units, count = len(table) // 3, codes.shape[1]
    states = np.empty((len(codes), units, count), np.float32)
    state = np.zeros((units, count), np.float32)
    x, a, scratch = (np.empty((3 * units, count), np.float32) for _ in range(3))
    for t in range(len(codes)) if way == 0 else range(len(codes) - 1, -1, -1):
        np.take(table, codes[t], axis=1, out=x, mode="clip")
        np.matmul(steps, state, out=a)
        gates, new = x[: 2 * units], x[2 * units :]
        gates += a[: 2 * units]
        _squash(gates, scratch[: 2 * units])
        gates += 1
        gates *= 0.5
        memory = a[2 * units :].copy() if keep is not None else None
        a[2 * units :] *= gates[:units]
        new += a[2 * units :]
        _squash(new, scratch[:units])
        if keep is not None:
            keep.append((t, state, gates.copy(), new.copy(), memory))
        new -= state
        new *= gates[units:]
        state = np.add(state, new, out=states[t])
    return states


def _probabilities(weights: Arrays, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Each byte's probabilities (length, languages, texts)."""
    scores = np.matmul(weights["out"][0], forward)
    scores += np.matmul(weights["out"][1], backward)
    scores += weights["bias"][:, None]
    np.exp(scores, out=scores)  # training keeps the weights so small that this stays finite
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _gradients(weights: Arrays, codes: np.ndarray, labels: np.ndarray) -> Arrays:
    """The slope of the mean log loss over all bytes, by backpropagation through time."""
    kept: tuple[list, list] = [], []
    states = [_read(weights, way, codes, kept[way]) for way in (0, 1)]
    error = _probabilities(weights, *states)
    error[:, labels, np.arange(len(labels))] -= 1
    inside = codes != OUTSIDE
    error *= (inside / max(1, inside.sum())).astype(np.float32)[:, None, :]
    slopes = {name: np.zeros_like(w) for name, w in weights.items()}
    slopes["bias"] += error.sum(axis=(0, 2))
    units = weights["steps"].shape[2]
    for way in (0, 1):
        slopes["out"][way] = np.einsum("tln,tun->lu", error, states[way], optimize=True)
        passed = np.matmul(weights["out"][way].T, error)
        at_inputs = np.empty((len(codes), 3 * units, codes.shape[1]), np.float32)
        later = np.zeros_like(passed[0])
        for t, before, gates, new, memory in reversed(kept[way]):
            later += passed[t]
            reset, update = gates[:units], gates[units:]
            to_new = later * update * (1 - np.abs(new)) ** 2
            to_gates = np.concatenate([to_new * memory, later * (new - before)]) * 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
            at_inputs[t] = np.concatenate([to_gates, to_new])
            to_steps = np.concatenate([to_gates, to_new * reset])
            slopes["steps"][way] += to_steps @ before.T
            later = later * (1 - update) + weights["steps"][way].T @ to_steps
        flat = codes.ravel()
        for k in range(3 * units):
            slopes["inputs"][way, k] = np.bincount(flat, at_inputs[:, k].ravel(), OUTSIDE + 1)
    return slopes


def _windows(data: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """``length`` bytes from each place of ``first``, as columns; those before ``begin`` or from ``end`` on are outside."""
    at = first + np.arange(length)[:, None]
    codes = data.take(at, mode="clip").astype(np.intp) if len(data) else np.full(at.shape, OUTSIDE)
    codes[(at < begin) | (at >= end)] = OUTSIDE
    return codes


def train(passages: list[str], labels: list[str], units: int = 8, passes: int = 4, batch: int = 256) -> Network:
    """A network that tells the languages of ``passages`` apart, trained with Adam."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(5)
    small = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    weights = {"inputs": small(2, 3 * units, OUTSIDE + 1), "steps": small(2, 3 * units, units), "out": small(2, len(languages), units), "bias": np.zeros(len(languages), np.float32)}
    data, offsets = column_bytes(pa.array(passages, pa.string()))
    target = np.searchsorted(languages, labels)
    order = np.argsort(np.array(labels), kind="stable")
    means, squares = ({name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2))
    step, steps = 0, passes * -(-len(order) // batch)
    for _ in range(passes):
        rng.shuffle(order)
        for some in np.split(order, range(batch, len(order), batch)):
            begin, end = offsets[some], offsets[some + 1]
            slopes = _gradients(weights, _windows(data, begin, end, begin, int((end - begin).max())), target[some])
            step += 1
            rate = 0.02 * (1 - 0.95 * step / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for name, slope in slopes.items():
                means[name] += 0.1 * (slope - means[name])
                squares[name] += 0.01 * (slope**2 - squares[name])
                weights[name] -= (rate * means[name] / (np.sqrt(squares[name]) + 1e-8)).astype(np.float32)
            limit = 80 / (2 * units + 1)  # states are below 1, so no score exceeds 80
            for name in ("out", "bias"):
                np.clip(weights[name], -limit, limit, out=weights[name])
    return Network(languages, weights)


def probabilities(network: Network, data: np.ndarray, offsets: np.ndarray, group: int = 2048) -> np.ndarray:
    """The mean probability of each language over all bytes of each text (texts, languages)."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    core = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    end = offsets[text + 1]
    lengths = np.minimum(end - core, WINDOW)
    sums = np.zeros((len(sizes), len(network.languages)))
    order = np.argsort(lengths, kind="stable")
    for some in np.split(order, range(group, len(order), group)):
        if len(some):
            longest = int(lengths[some].max())
            codes = _windows(data, offsets[text[some]], end[some], core[some] - BESIDE, longest + 2 * BESIDE)
            states = [_read(network.weights, way, codes) for way in (0, 1)]
            found = np.zeros((len(network.languages), len(some)), np.float32)
            for t in range(BESIDE, BESIDE + longest, 16):
                here = slice(t, min(t + 16, BESIDE + longest))
                chances = _probabilities(network.weights, states[0][here], states[1][here])
                if codes[here].max() == OUTSIDE:
                    chances *= (codes[here] != OUTSIDE)[:, None, :]
                found += chances.sum(axis=0)
            np.add.at(sums, text[some], found.T)
    return sums / np.maximum(sizes, 1)[:, None]


def passages(docs: DataFrame, each: int, length: int = 128) -> DataFrame:
    """About ``each`` passages (text, lang) of ``length`` characters for every language of ``docs``, from anywhere in its texts."""
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return docs.select("text", "lang")
    count = F.element_at(F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]), F.col("lang"))

    def chance(*more: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id", "text", *more), F.lit(1 << 30)) / (1 << 30)

    some = docs.where(chance(F.lit(-1)) * count < each).withColumn("k", F.explode(F.sequence(F.lit(1), F.ceil(each / count).cast("int"))))
    first = F.floor(chance(F.col("k")) * F.greatest(F.length("text") - length + 1, F.lit(1))) + 1
    return some.select(F.substr("text", first.cast("int"), F.lit(length)).alias("text"), "lang")


def predict_languages(docs: DataFrame, held_out: Column, each: int = 1500) -> DataFrame:
    """The language of each document (doc_id, held_out, lang_pred, score), learned from the others' ``lang``.

    ``docs`` needs doc_id, text and lang; other columns are ignored. Documents that
    ``held_out`` names are not learned from. ``each`` bounds the passages to learn from for a
    language. The score is the mean probability of the language over all bytes of the text.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if no
    document has a known language. A null ``held_out`` counts as false. Repeated rows are
    predicted each time. An empty table gives an empty one.
    """
    docs = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    sample = passages(docs.where("not held_out"), each).orderBy("lang", "text").toArrow()
    network = train(sample["text"].to_pylist(), sample["lang"].to_pylist()) if len(sample) else None

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 4 << 20):
            known = batch["known"].to_numpy(zero_copy_only=False)
            best, score = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            if network:
                found = probabilities(network, *column_bytes(batch["text"]))
                best[known] = np.array(network.languages, object)[found.argmax(axis=1)][known]
                score[known] = np.minimum(found.max(axis=1), 1)[known]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "lang_pred": pa.array(best, pa.string()), "score": score})

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = in_small_batches(docs).select("doc_id", "held_out", F.when(known, F.col("text")).alias("text"), known.alias("known"))
    return texts.mapInArrow(label, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double")
