"""Toxic spans and documents by a linear-chain conditional random field.

The field labels every word as toxic or not from the word, its first letters and
its neighbours' labels. Documents are labelled, words are not, so the words that
mark toxic documents are found first: words and word beginnings that occur in
toxic documents far more often than in others. They label the training tokens,
and the field learns from those how much each feature counts and how toxic words
follow each other.

Forward-backward gives every word's marginal probability. A word without any
weighted feature changes the chain only by its transition, so runs of such words
are one power of the transition matrix, and scoring visits the others alone.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import exp, inf, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.llm.text import text_function

EDGES = b".,;:!?\"'()[]{}*_|#&%$<>-"
PREFIXES = (4, 5, 6)
STEPS = 64  # words in a training sequence
CLEAR = 6.0  # standard errors by which a difference is no chance, however many words are compared


def word_features(word: bytes) -> list[bytes]:
    """The word without outer punctuation, and its first letters marked by a trailing ``-``."""
    core = word.strip(EDGES)
    return [core, *(core[:n] + b"-" for n in PREFIXES if len(core) > n)] if core else []


@dataclass
class Tagger:
    """A trained field: weights of features for the toxic label, label transitions, and the document calibration."""

    weights: dict[bytes, float]
    bias: float
    moves: np.ndarray  # 2 x 2 potentials; label 0 is harmless
    slope: float
    intercept: float

    def marginals(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words with features and their probabilities of being toxic; ``values`` holds each word's sum of weights."""
        at = np.flatnonzero(values)
        if not len(at):
            return at, np.zeros(0)
        plain = self.moves * np.array([1.0, exp(self.bias)])  # one step onto a word without features
        plain = plain / plain.max()
        gaps = np.diff(at, prepend=-1, append=len(values)) - 1
        powers = {int(n): _power(plain, int(n)) for n in np.unique(gaps)}
        emit = np.exp(np.clip(self.bias + values[at], -30, 30))
        start = np.array([1.0, 0.0])  # a text begins as if after a harmless word
        forward = np.empty((len(at), 2))
        state = start
        for i, toxic in enumerate(emit.tolist()):
            state = (state @ powers[int(gaps[i])]) @ self.moves
            state = state * (1.0, toxic)
            forward[i] = state = state / state.sum()
        state = powers[int(gaps[-1])].sum(axis=1)
        result = np.empty(len(at))
        for i in range(len(at) - 1, -1, -1):
            both = forward[i] * state
            result[i] = both[1] / both.sum()
            state = powers[int(gaps[i])] @ (self.moves @ (state * (1.0, emit[i])))
            state = state / state.sum()
        return at, result

    def document_score(self, marginals: np.ndarray) -> float:
        """Probability that a document with these word marginals is toxic."""
        return 1 / (1 + exp(-(self.intercept + self.slope * log(marginals.sum() + 1e-3))))


def _power(matrix: np.ndarray, n: int) -> np.ndarray:
    """The ``n``-th power up to a factor: by squaring, brought back to 1 each time so that it never overflows."""
    result = np.eye(len(matrix))
    while n:
        if n & 1:
            result = result @ matrix
            result = result / result.max()
        matrix = matrix @ matrix
        matrix = matrix / matrix.max()
        n >>= 1
    return result / result.max()


def token_labels(
    docs: list[list[bytes]], toxic: np.ndarray, least_docs: int = 3, least_share: float = 0.005, least_odds: float = 3.0
) -> set[bytes]:
    """Features that mark toxic documents: in at least that many and that share of them, with log odds against the others.

    Toxic documents that are labelled clean lower the odds of every mark. So where even
    the best odds are low, half of them suffice, unless the difference may be chance.
    """
    least_docs = max(least_docs, int(least_share * toxic.sum()))
    inside, outside = Counter(), Counter()
    for words, label in zip(docs, toxic):
        (inside if label else outside).update({f for w in set(words) for f in word_features(w)})
    n_in, n_out = toxic.sum() + 1, len(toxic) - toxic.sum() + 1
    odds = {f: log((n + 0.5) / n_in * n_out / (outside[f] + 0.5)) for f, n in inside.items() if n >= least_docs}

    def is_clear(feature: bytes) -> bool:
        a, b, both = inside[feature] / n_in, outside[feature] / n_out, (inside[feature] + outside[feature]) / (n_in + n_out)
        return a - b >= CLEAR * sqrt(both * (1 - both) * (1 / n_in + 1 / n_out))

    clear = {f: x for f, x in odds.items() if x > 0 and is_clear(f)}
    enough = max(clear.values(), default=0.0) / 2
    return {f for f, x in odds.items() if x >= least_odds or f in clear and x >= enough}


def train_tagger(texts: list[bytes], toxic: np.ndarray, *, rounds: int = 80, rate: float = 0.3, decay: float = 1e-3) -> Tagger:
    """Fit the field to token labels derived from document labels; if no words mark the toxic ones, every score is 0."""
    docs = [t.lower().split() for t in texts]
    marks = token_labels(docs, toxic)
    if not marks:
        return Tagger({}, -5.0, np.ones((2, 2)), 0.0, -inf)
    names = sorted(marks)
    index = {f: i for i, f in enumerate(names)}
    found = {w: [index[f] for f in word_features(w) if f in index] for w in set().union([b""], *docs)}
    padded = [w for words in docs for w in (*words, *[b""] * (-len(words) % STEPS))]
    flat = [found[w] for w in padded]
    real = np.array([w != b"" for w in padded]).reshape(-1, STEPS)
    owner = np.repeat(toxic, [-(-len(words) // STEPS) for words in docs])
    marked = np.array([bool(f) for f in flat]).reshape(-1, STEPS)
    # Full sequences without any feature are all alike: one stands for them all.
    alike = np.flatnonzero(~marked.any(1) & real.all(1))
    used = np.delete(np.arange(len(real)), alike[1:])
    times = np.ones(len(used))
    times[np.isin(used, alike)] = len(alike)
    real, owner, marked = real[used], owner[used], marked[used]
    flat = [flat[i * STEPS + j] for i in used.tolist() for j in range(STEPS)]
    token = np.repeat(np.arange(len(flat)), [len(f) for f in flat])
    feature = np.array([i for f in flat for i in f], np.int64)
    truth = marked & owner.astype(bool)[:, None]
    weights, bias, moves = np.zeros(len(names)), -3.0, np.zeros((2, 2))
    squares = [np.full(len(names), 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    both = real[:, 1:] * times[:, None]
    pairs = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b)) @ np.ones(STEPS - 1) @ times for b in (0, 1)] for a in (0, 1)])
    pairs[0, 0] -= ((1 - real[:, 1:]) * ~truth[:, :-1] * times[:, None]).sum()
    pairs[1, 0] -= ((1 - real[:, 1:]) * truth[:, :-1] * times[:, None]).sum()
    n = (real * times[:, None]).sum()
    for _ in range(rounds):
        scores = bias + np.bincount(token, weights[feature], minlength=len(flat)).reshape(-1, STEPS)
        p, expected = _forward_backward(scores.T, moves, real.T, both.T)
        error = np.where(real, truth - p.T, 0.0) * times[:, None]
        steps = (
            np.bincount(feature, error.ravel()[token], minlength=len(names)) / n - decay * weights / len(names),
            error.sum() / n,
            (pairs - expected) / n,
        )
        squares = [s + g * g for s, g in zip(squares, steps)]
        weights, bias, moves = (v + rate * g / np.sqrt(s) for v, g, s in zip((weights, bias, moves), steps, squares))
    kept = {f: float(w) for f, w in zip(names, weights) if abs(w) > 0.05}
    tagger = Tagger(kept, float(bias), np.exp(moves - moves.max()), 1.0, 0.0)
    values = word_values(tagger)
    sums = np.array([log(tagger.marginals(values(words))[1].sum() + 1e-3) for words in docs])
    tagger.slope, tagger.intercept = _logistic(sums, toxic)
    return tagger


def _forward_backward(
    scores: np.ndarray, moves: np.ndarray, real: np.ndarray, pair_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of label 1 and expected label pairs, for many padded sequences side by side (steps x sequences).

    The chain is kept as the ratio of label 1 to label 0, which never overflows.
    """
    steps, count = scores.shape
    (m00, m01), (m10, m11) = np.exp(moves)
    emit = np.exp(np.clip(scores, -30, 30))
    forward, backward = np.empty((steps, count)), np.ones((steps, count))
    forward[0] = emit[0]
    for t in range(1, steps):
        r = forward[t - 1]
        forward[t] = np.where(real[t], emit[t] * (m01 + r * m11) / (m00 + r * m10), r)
    for t in range(steps - 2, -1, -1):
        r = emit[t + 1] * backward[t + 1]
        backward[t] = np.where(real[t + 1], (m10 + m11 * r) / (m00 + m01 * r), 1.0)
    ratio = forward * backward
    after = (emit * backward)[1:]
    joint = [m00 * np.ones_like(after), m01 * after, m10 * forward[:-1], m11 * forward[:-1] * after]
    weight = pair_weights / sum(joint)
    return ratio / (1 + ratio), np.array([(j * weight).sum() for j in joint]).reshape(2, 2)


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept by Newton steps."""
    design, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = design.T * (p * (1 - p)) @ design + ridge * np.eye(2)
        w = w + np.linalg.solve(hessian, design.T @ (y - p) - ridge * w)
    return float(w[0]), float(w[1])


def word_values(tagger: Tagger, most: int = 1 << 19):
    """A function from words to their sums of weights that remembers words it has seen."""

    weight = tagger.weights.get

    class Values(dict):
        def __missing__(self, word: bytes) -> float:
            if len(self) >= most:
                self.clear()
            value = self[word] = sum([weight(f, 0.0) for f in word_features(word)])
            return value

    known = Values()
    return lambda words: np.fromiter(map(known.__getitem__, words), np.float64, len(words))


def tag_text(tagger: Tagger, values, text: bytes, least: float = 0.5) -> tuple[float, list[dict]]:
    """Document score and toxic spans (byte offsets of words whose marginal is at least ``least``, neighbours merged)."""
    words = text.lower().split()
    at, marginals = tagger.marginals(values(words))
    spans: list[dict] = []
    toxic = at[marginals >= least].tolist()
    if toxic:
        lowered, place, word = text.lower(), 0, 0
        for i in toxic:
            while word <= i:
                place = lowered.index(words[word], place)
                word, begin, place = word + 1, place, place + len(words[word])
            if spans and last == i - 1:
                spans[-1]["stop"] = place
            else:
                spans.append({"start": begin, "stop": place})
            last = i
    return tagger.document_score(marginals), spans


def toxicity(tagger: Tagger) -> Column:
    """Column function: ``score`` from 0 to 1 and the offending ``spans`` of a text. Null counts as empty."""
    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])

    def make():
        values = word_values(tagger)

        def block(texts: list[bytes]) -> pa.Array:
            found = [tag_text(tagger, values, t) for t in texts]
            scores, spans = pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(span))
            return pa.StructArray.from_arrays([scores, spans], names=["score", "spans"])

        return block

    return text_function("struct<score: double, spans: array<struct<start: int, stop: int>>>", make)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = 1_000,
    windows: int = 20,
    window: int = 1_000,
) -> Tagger:
    """Train on at most ``sample_rows`` documents of each label, (id, toxic) in ``labels``, drawn by a hash of the id.

    Of longer texts training reads ``windows`` pieces of ``window`` characters, spread evenly from start to
    end, which bounds what the driver holds.
    """
    known = labels.where("toxic IN (0, 1)").select(F.col(id_column).alias("id"), "toxic")
    order = [F.xxhash64("id"), "id"]
    chosen = known.where("toxic = 1").orderBy(*order).limit(sample_rows).unionByName(
        known.where("toxic = 0").orderBy(*order).limit(sample_rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id")
    step = (F.length("text") - window) / (windows - 1)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(windows - 1)), lambda i: F.substring("text", (i * step).cast("int") + 1, F.lit(window)))
    long = F.length("text") > windows * window
    sample = sample.withColumn("text", F.when(long, F.array_join(pieces, " ")).otherwise(F.col("text")))
    sample = sample.orderBy(*order, "toxic", "text").toPandas()
    return train_tagger([t.encode() for t in sample["text"]], sample["toxic"].to_numpy(np.int64))
