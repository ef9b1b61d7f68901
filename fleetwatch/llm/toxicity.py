"""A convolutional text classifier for toxic documents, trained in numpy.

A word's vector is the sum of hashed embeddings of the whole word and of its
first letters, so inflected forms of a known word count too. Filters of one,
two and three words slide over the text, each keeps its strongest response, and
a logistic layer weighs these. Training takes a bounded sample of labelled
documents; scoring reads every text as a whole, in the tasks that hold it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.words import slices, words_of

WIDTHS = (1, 2, 3)
BUCKETS, SIZE, FILTERS = 1 << 16, 8, 8
#: Bytes at the start of a word that have an embedding of their own; the last stands for whole words.
STARTS = (4, 6, 8, 1 << 30)
#: Documents that training takes at a time.
BATCH = 64
#: Batches that training sees at least, however few documents there are.
LEAST_STEPS = 400
#: A document counts as toxic from this score on.
CUTOFF = 0.7


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word (one column for each entry of STARTS), and each text's first word."""
    words = words_of(texts, lower=True, letters=True)
    rows = [(words.starts_hashed(n) * np.uint64(2 * i + 1) >> np.uint64(48)).astype(np.uint16) for i, n in enumerate(STARTS)]
    return np.stack(rows, 1), words.first


@dataclass
class Classifier:
    """Weights of the network, and the cutoffs that calibration found."""

    table: np.ndarray
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    middle: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, rows: np.ndarray, first: np.ndarray, where: bool = False):
        """Strongest response of each filter in each text (0 without words), and at which word."""
        distinct, which = np.unique(rows.view(np.uint64).ravel(), return_inverse=True)
        vectors = self.table[distinct.view(np.uint16).reshape(-1, len(STARTS))].sum(1)
        full = np.flatnonzero(np.diff(first))
        last = np.repeat(first[1:], np.diff(first))
        best, at = [], []
        for width, weights in self.filters.items():
            response = (vectors @ weights[0])[which]
            for k in range(1, width):
                inside = np.flatnonzero(np.arange(len(which)) + k < last)
                response[inside] += (vectors @ weights[k])[which[inside + k]]
            top = np.zeros((len(first) - 1, FILTERS), np.float32)
            if len(full):
                top[full] = np.maximum.reduceat(response, first[full], axis=0)
            best.append(top)
            if where:
                at.append(np.stack([first[i] + response[first[i] : first[i + 1]].argmax(0) if first[i + 1] > first[i] else np.full(FILTERS, -1) for i in range(len(first) - 1)]))
        return np.concatenate(best, 1), (np.concatenate(at, 1) if where else None)

    def logits(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.maximum(self.pooled(rows, first)[0], 0) @ self.output + self.bias

    def scores(self, logits: np.ndarray) -> np.ndarray:
        """0 to 1; CUTOFF is where calibration parts the classes best."""
        return 1 / (1 + np.exp(-np.clip(logits - self.middle + np.log(CUTOFF / (1 - CUTOFF)), -30, 30)))


def _best_cut(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the best F1, halfway to the next lower value."""
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(1, toxic.sum()))
    i = int(f1.argmax())
    return float(logits[order[i]] + logits[order[min(i + 1, len(order) - 1)]]) / 2


def train(texts: pa.Array, toxic: np.ndarray, langs: list[str | None], epochs: int = 5, rate: float = 0.02, seed: int = 5) -> Classifier:
    """Fit the network on four fifths of the texts by Adam, and calibrate the cutoffs on the rest.

    The first component of each embedding starts from how far its words are more common in toxic documents than by chance.
    Languages with fewer than 20 toxic texts to calibrate on share the common cutoff. With texts of
    one class only, no text counts as toxic or all do.
    """
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, np.float32)
    n = len(toxic)
    parts = range(0, n, BATCH)  # texts and responses take many times their size, so never all at once
    hashed = [_hashed(texts.slice(i, BATCH)) for i in parts] or [_hashed(texts)]
    rows = np.concatenate([r for r, _ in hashed])
    first = np.append(0, np.cumsum(np.concatenate([np.diff(f) for _, f in hashed])))
    held = rng.permutation(n) % 5 == 0
    seen = np.zeros((2, BUCKETS), np.float32)
    for i in np.flatnonzero(~held):
        seen[int(toxic[i]), np.unique(rows[first[i] : first[i + 1]])] += 1
    expected = seen.sum(0) * toxic[~held].mean() if (~held).any() else seen[1]
    excess = (seen[1] - expected) / np.sqrt(expected + 1)
    table = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    table[:, 0] = np.sign(excess) * np.clip(np.abs(excess) - 2, 0, 3)  # less is chance
    filters = {w: rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][:, 0] += 0.5 / w
    model = Classifier(table, filters, np.full(FILTERS * len(WIDTHS), 0.1, np.float32), -1.0)
    if 0 < toxic.sum() < n:
        _descend(model, rows, first, toxic, np.flatnonzero(~held), epochs, rate, rng)
    else:
        model.output[:], model.bias = 0, 4.0 if n and toxic.all() else -4.0
        return model
    logits = np.concatenate([model.logits(r, f) for r, f in hashed])
    checked = held if toxic[held].any() else np.ones(n, bool)
    model.middle = _best_cut(logits[checked], toxic[checked])
    for lang in {x for x in langs if x is not None}:
        own = checked & np.array([x == lang for x in langs])
        if toxic[own].sum() >= 20:
            cut = (_best_cut(logits[own], toxic[own]) + model.middle) / 2  # drawn to the common cutoff: the sample is small
            model.thresholds[lang] = float(model.scores(np.array([cut]))[0])
    return model


def _descend(model: Classifier, rows, first, toxic, sample, epochs, rate, rng) -> None:
    """Adam over batches of documents. Only the words that a filter picked pass the slope on."""
    weights = {"table": model.table, "output": model.output, **{w: f for w, f in model.filters.items()}}
    state = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    step = 0
    for _ in range(max(epochs, -(-LEAST_STEPS * BATCH // len(sample)))):
        for part in np.array_split(rng.permutation(sample), max(1, len(sample) // BATCH)):
            step += 1
            own = np.concatenate([rows[first[i] : first[i + 1]] for i in part])
            start = np.append(0, np.cumsum(first[part + 1] - first[part]))
            top, at = model.pooled(own, start, where=True)
            kept = np.maximum(top, 0)
            miss = (1 / (1 + np.exp(-np.clip(kept @ model.output + model.bias, -30, 30))) - toxic[part]) / len(part)
            model.bias -= rate * float(miss.sum())
            slopes = {k: np.zeros_like(v) for k, v in weights.items() if k != "table"}
            slopes["output"] = kept.T @ miss + 1e-4 * model.output
            back = np.where(top > 0, miss[:, None] * model.output, 0)
            touched, deltas = [], []
            for b, w in enumerate(WIDTHS):
                doc, f = np.nonzero(back[:, b * FILTERS : (b + 1) * FILTERS])
                slope = back[doc, b * FILTERS + f][:, None]
                for k in range(w):
                    word = at[doc, b * FILTERS + f] + k
                    ok = word < start[doc + 1]
                    picked = own[word[ok]]
                    np.add.at(slopes[w][k].T, f[ok], slope[ok] * model.table[picked].sum(1))
                    touched.append(picked.ravel())
                    deltas.append(np.repeat(slope[ok] * model.filters[w][k].T[f[ok]], len(STARTS), 0))
            bucket, where = np.unique(np.concatenate(touched), return_inverse=True)
            slope = np.zeros((len(bucket), SIZE), np.float32)
            np.add.at(slope, where, np.concatenate(deltas))
            for k, g in [*slopes.items(), ("table", slope)]:
                m, v = state[k]
                i = bucket if k == "table" else slice(None)
                m[i] = 0.9 * m[i] + 0.1 * g
                v[i] = 0.99 * v[i] + 0.01 * g * g
                weights[k][i] -= rate * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.99**step)) + 1e-6)


def fit(documents: DataFrame, labels: DataFrame, learn: Column, most: int = 2000) -> Classifier:
    """Train on up to ``most`` toxic and ``most`` other documents among those where ``learn`` holds.

    ``labels`` has doc_id and toxic (1 or 0; null rows are left out). The sample is drawn by a hash of doc_id.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic").where(learn).withColumn("draw", F.xxhash64("doc_id", F.lit(3)))
    drawn = known.where("toxic = 1").orderBy("draw", "doc_id").limit(most).unionAll(known.where("toxic = 0").orderBy("draw", "doc_id").limit(most))
    rows = documents.select("doc_id", "text", "lang").join(F.broadcast(drawn), "doc_id").orderBy("draw", "doc_id").select("text", "lang", "toxic").toArrow()
    return train(rows.column("text"), rows.column("toxic").to_numpy(), rows.column("lang").to_pylist())


def score(documents: DataFrame, model: Classifier) -> DataFrame:
    """doc_id, lang, ``score`` (0 to 1) and ``toxic`` for each document.

    ``toxic`` compares the score with the cutoff of the document's language, or CUTOFF for others and
    null. Null and empty texts get the score of a text without any sign of toxicity. Other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                scores = model.scores(model.logits(*_hashed(part.column("text")))).astype(float)
                cut = np.array([model.thresholds.get(x, CUTOFF) for x in part.column("lang").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), pa.array(scores), pa.array(scores >= cut)], ["doc_id", "lang", "score", "toxic"])

    return documents.select("doc_id", "text", "lang").mapInArrow(run, "doc_id long, lang string, score double, toxic boolean")
