"""Language identification by a bidirectional gated recurrent network over bytes.

The network labels every byte of a text. Each direction reads the bytes in turn and keeps
a small state behind one gate; both states together give the language probabilities of a
position, and a document's are the mean over its positions. Whole texts are read, in
segments that run side by side through vectorised numpy steps.

Training is numpy too, by backpropagation through time on short windows of a bounded
sample of labelled rows. Bytes enter through learned tables, and the activation
``a / (1 + |a|)`` stands in for the hyperbolic tangent because it needs no exponentials.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmap.llm.tables import hashed_sample, stored

UNDETERMINED = "und"

_SEGMENT = 128
_SIDE_BY_SIDE = 2048
_PREDICTION = "lang_pred string, score double"


@dataclass
class ByteNetwork:
    """``languages`` and, for each direction, ``table``, ``state`` and ``out`` weights."""

    languages: list[str]
    table: np.ndarray  # direction, gate and candidate rows, byte
    state: np.ndarray  # direction, gate and candidate rows, state
    out: np.ndarray  # direction, language, state
    bias: np.ndarray  # language

    def states(self, direction: int, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Position, activations of gate and candidate, their slopes, and the new state."""
        table, state = self.table[direction], self.state[direction]
        h = np.zeros((state.shape[1], codes.shape[1]), np.float32)
        for t in range(len(codes))[:: -1 if direction else 1]:
            a = table.take(codes[t], axis=1)
            a += state @ h
            slope = np.abs(a)
            slope += 1
            a /= slope
            gate, candidate = a[: len(h)], a[len(h) :]
            change = candidate - h
            change *= 0.5 * gate + 0.5
            h = h + change
            yield t, a, slope, h

    def label(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities of every position: position, language, segment."""
        scores = np.empty((len(codes), len(self.languages), codes.shape[1]), np.float32)
        for t, _, _, h in self.states(0, codes):
            np.matmul(self.out[0], h, out=scores[t])
        for t, _, _, h in self.states(1, codes):
            scores[t] += self.out[1] @ h + self.bias
            p = np.exp(scores[t] - scores[t].max(0))
            np.divide(p, p.sum(0), out=scores[t])
        return scores

    def gradients(self, codes: np.ndarray, target: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross entropy over positions, by parameter."""
        runs = [{t: (a, slope, h) for t, a, slope, h in self.states(d, codes)} for d in (0, 1)]
        size, length = self.state.shape[2], len(codes)
        h = np.stack([[runs[d][t][2] for t in range(length)] for d in (0, 1)])
        scores = self.out[0] @ h[0] + self.out[1] @ h[1] + self.bias
        p = np.exp(scores - scores.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        error = (p - target) * (weight / weight.sum())[:, None, :]
        d_out = np.stack([np.einsum("tcs,ths->ch", error, h[d]) for d in (0, 1)])
        d_table, d_state = np.zeros_like(self.table), np.zeros_like(self.state)
        for d in (0, 1):
            order = range(length)[:: 1 if d else -1]
            back = np.zeros_like(h[d, 0])
            before = -1 if d == 0 else 1
            d_a = np.empty((length, 2 * size, codes.shape[1]), np.float32)
            for t in order:
                a, slope, _ = runs[d][t]
                earlier = h[d, t + before] if 0 <= t + before < length else np.zeros_like(back)
                back = back + self.out[d].T @ error[t]
                gate = 0.5 * a[:size] + 0.5
                d_a[t, :size] = 0.5 * back * (a[size:] - earlier)
                d_a[t, size:] = back * gate
                d_a[t] /= slope * slope
                d_state[d] += d_a[t] @ earlier.T
                back = back * (1 - gate) + self.state[d].T @ d_a[t]
            flat = d_a.transpose(1, 0, 2).reshape(2 * size, -1)
            d_table[d] = [np.bincount(codes.ravel(), row, 256) for row in flat]
        return [d_table, d_state, d_out, error.sum((0, 2))[:, None]]


def train(
    windows: list[bytes], languages: list[str], size: int = 8, steps: int = 350, batch: int = 256, seed: int = 1
) -> ByteNetwork:
    """Fit a network to byte windows and their languages, each language drawn equally often."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    longest = max(map(len, windows))
    codes = np.array([np.frombuffer(w.ljust(longest, b"\0"), np.uint8) for w in windows]).T
    lengths = np.array([len(w) for w in windows])
    labels = np.array([names.index(x) for x in languages])
    rows = [np.flatnonzero(labels == i) for i in range(len(names))]
    normal = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    zeros = np.zeros((len(names), 1), np.float32)
    net = ByteNetwork(names, normal(2, 2 * size, 256), normal(2, 2 * size, size), normal(2, len(names), size), zeros)
    values = [net.table, net.state, net.out, net.bias]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        drawn = np.array([random.choice(rows[i]) for i in np.arange(batch) % len(names)])
        target = (labels[drawn] == np.arange(len(names))[:, None]).astype(np.float32)
        weight = (np.arange(longest)[:, None] < lengths[drawn]).astype(np.float32)
        rate = 0.03 * (1 - step / (steps + 1))
        for v, g, m, s in zip(values, net.gradients(codes[:, drawn], target, weight), first, second, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def document_probabilities(net: ByteNetwork, texts: pa.Array) -> np.ndarray:
    """Mean language probabilities over all bytes of each text; empty texts get zeros."""
    data = texts.cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    sizes = np.diff(offsets)
    codes = np.frombuffer(data.buffers()[2] or b"", np.uint8)
    segments = -(-sizes // _SEGMENT)
    owner = np.repeat(np.arange(len(sizes)), segments)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(segments) - segments, segments)
    starts = offsets[owner] + nth * _SEGMENT
    lengths = np.minimum(_SEGMENT, offsets[owner + 1] - starts)
    order = np.argsort(lengths, kind="stable")
    total = np.zeros((len(net.languages), len(sizes)))
    for at in range(0, len(order), _SIDE_BY_SIDE):
        some = order[at : at + _SIDE_BY_SIDE]
        step = np.arange(lengths[some].max())[:, None]
        inside = step < lengths[some]
        block = np.where(inside, codes[np.minimum(starts[some] + step, len(codes) - 1)], 0)
        pooled = np.einsum("tcs,ts->cs", net.label(block), inside.astype(np.float32))
        for language, row in zip(total, pooled, strict=True):
            language += np.bincount(owner[some], row, len(sizes))
    return (total / np.maximum(sizes, 1)).T


def unlike_language(windows: list[bytes], seed: int = 1) -> list[bytes]:
    """The windows with their bytes shuffled, and a third as many of random letters."""
    random = np.random.default_rng(seed)
    shuffled = [random.permutation(np.frombuffer(w, np.uint8)).tobytes() for w in windows]
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz     ", np.uint8)
    return shuffled + [random.choice(letters, len(w)).tobytes() for w in windows[::3]]


def fit_language_model(
    labelled: DataFrame, sample: int = 6000, window: int = 64, know_others: bool = False
) -> ByteNetwork | None:
    """Train on one window from each of at most ``sample`` rows of ``doc_id, text, lang``.

    Rows without language or text are left out. The sample is the rows whose hashed ids
    come first, so it does not depend on how the table is stored. None without such rows.
    With ``know_others`` the network also learns ``und``, from text that is no language, and
    gives it to most texts in languages that it has not learned.
    """
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - window, F.lit(1))) + 1
    rows = labelled.where("lang is not null and text > ''").select(
        "doc_id", "lang", F.substr("text", start, F.lit(window)).alias("part")
    )
    rows = stored(hashed_sample(rows, "doc_id", sample)).orderBy("doc_id", "lang", "part").collect()
    if not rows:
        return None
    windows, languages = [r["part"].encode()[:window] for r in rows], [r["lang"] for r in rows]
    others = unlike_language(windows) if know_others else []
    return train(windows + others, languages + [UNDETERMINED] * len(others))


def predict_language(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score`` (0 to 1) from its whole text.

    Null texts, texts without a letter, and all texts when there is no model get ``und``
    and score 0. Columns of these names are replaced; others pass through.
    """

    @F.pandas_udf(_PREDICTION)
    def predict(texts):
        import pandas as pd

        texts = pa.array(texts, pa.large_string(), from_pandas=True).fill_null("")
        if net is None:
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
        found = document_probabilities(net, texts)
        lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        names = np.array([*net.languages, UNDETERMINED], object)
        best = np.where(lettered, found.argmax(1), len(net.languages))
        score = np.where(lettered, np.clip(found.max(1), 0, 1), 0.0)
        return pd.DataFrame({"lang_pred": names[best], "score": score})

    docs = docs.drop("lang_pred", "score")
    return docs.withColumn("_found", predict("text")).select(*docs.columns, "_found.*")
