"""Quality filtering: rules on text statistics, then gradient-boosted trees.

Every text is reduced to counts in one pass. Texts that fail the plain rules are
dropped; the others are scored by trees trained on labelled documents. Some
statistics may only lower the score (repetition, symbols, shouting), which the
trees are held to while they grow. A trained ensemble is a handful of flat node
arrays, so a batch of documents walks all trees with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.llm.components import stored
from claimstar.llm.text import text_function

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
    "n_upper", "n_digits", "n_marks", "n_distinct_words",
)
# Statistic and the direction its score may take: 1 up, -1 down, 0 either.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeated": -1,
    "line_words": 0, "upper": -1, "digits": 0, "marks": -1, "distinct": 0,
}
WINDOW = 8  # words in a repeated passage
_SPACES, _SYMBOLS, _MARKS = b" \t\n\r\x0b\x0c", b"#*$%&|<>", b"!?"
_CLASSES = np.zeros((256, 5), np.int64)  # characters outside white space, symbols, upper case, digits, marks
_CLASSES[[b for b in range(256) if b >> 6 != 2 and b not in _SPACES], 0] = 1  # a UTF-8 sequence counts at its first byte
_CLASSES[list(_SYMBOLS), 1] = 1
_CLASSES[65:91, 2] = 1
_CLASSES[48:58, 3] = 1
_CLASSES[list(_MARKS), 4] = 1
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def repeated_words(words: Sequence[bytes]) -> int:
    """Words inside any ``WINDOW``-word passage that occurs at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    keys = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for step, mix in zip((1, 2, 4), _MIX):
        keys = keys[:-step] * mix + (keys[step:] ^ keys[step:] >> np.uint64(29))
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(keys, again))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int((np.cumsum(change[:-1]) > 0).sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    words = text.split()
    chars, symbols, upper, digits, marks = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words), int(chars), int(symbols), len(lines) - len(set(lines)), repeated_words(words), len(lines),
        int(upper), int(digits), int(marks), len(set(words)),
    )


def text_statistics() -> Column:
    """Column function: struct of ``COUNTS``. Null has none of anything."""

    def block(texts: list[bytes]) -> pa.Array:
        rows = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=list(COUNTS))

    return text_function(f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>", lambda: block)


def features(counts: np.ndarray) -> np.ndarray:
    """Rows of ``FEATURES`` from rows of ``COUNTS``."""
    words, chars, symbols, dup_lines, repeated, lines, upper, digits, marks, distinct = counts.astype(np.float64).T
    some_words, some_chars, some_lines = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.column_stack(
        [
            np.log1p(words), chars / some_words, symbols / some_chars, dup_lines / some_lines, repeated / some_words,
            words / some_lines, upper / some_chars, digits / some_chars, marks / some_chars, distinct / some_words,
        ]
    )


@dataclass
class Trees:
    """An ensemble as flat node arrays. A leaf is its own child, so every row can take the same number of steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def train_trees(
    x: np.ndarray,
    y: np.ndarray,
    directions: Sequence[int],
    *,
    rounds: int = 60,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    least: float = 4.0,
    ridge: float = 2.0,
) -> Trees:
    """Boosted trees for the logistic loss; each feature's effect only goes in its direction.

    A split on a constrained feature needs child values in that order, and the
    middle between them then bounds everything below either child.
    """
    share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)]) if len(x) else x
    nodes: list[list] = []  # feature, threshold, left, right, value
    roots, total = [], np.full(len(x), base)

    def leaf(value: float) -> int:
        nodes.append([0, 0.0, len(nodes), len(nodes), value * rate])
        return len(nodes) - 1

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[rows], weight[rows]
        own = float(np.clip(g.sum() / (h.sum() + ridge), low, high))
        best = (1e-6, None)
        if level < depth:
            for f, cuts in enumerate(edges):
                gl = np.cumsum(np.bincount(binned[rows, f], g, len(cuts) + 1))
                hl = np.cumsum(np.bincount(binned[rows, f], h, len(cuts) + 1))
                gr, hr = gl[-1] - gl, hl[-1] - hl
                a, b = np.clip(gl / (hl + ridge), low, high), np.clip(gr / (hr + ridge), low, high)
                gain = (2 * a * gl - a**2 * (hl + ridge)) + (2 * b * gr - b**2 * (hr + ridge)) - (2 * own * gl[-1] - own**2 * (hl[-1] + ridge))
                gain[(hl < least) | (hr < least) | (directions[f] * (b - a) < 0)] = 0
                if len(cuts) and gain[:-1].max() > best[0]:
                    cut = int(gain[:-1].argmax())
                    best = (float(gain[cut]), (f, cut, float(a[cut]), float(b[cut])))
        if best[1] is None:
            value = own
            total[rows] += value * rate
            return leaf(value)
        f, cut, a, b = best[1]
        middle = (a + b) / 2
        bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
        at = leaf(0.0)
        goes_left = binned[rows, f] <= cut
        (la, ha), (lb, hb) = bounds[directions[f]]
        left = grow(rows[goes_left], level + 1, la, ha)
        right = grow(rows[~goes_left], level + 1, lb, hb)
        nodes[at] = [f, float(edges[f][cut]), left, right, 0.0]
        return at

    for _ in range(rounds if len(x) else 0):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        roots.append(grow(np.arange(len(x)), 0, -np.inf, np.inf))
    columns = list(zip(*nodes)) if nodes else [[]] * 5
    kinds = (np.int64, np.float64, np.int64, np.int64, np.float64)
    return Trees(*(np.array(c, k) for c, k in zip(columns, kinds)), np.array(roots, np.int64), base, depth)


def trees_score(trees: Trees) -> Column:
    """Column function: the ensemble's score of an array of ``COUNTS`` values."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            counts = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(COUNTS))
            yield pa.array(trees.score(features(counts)))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "double")


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = 20_000,
    threshold: float = 0.5,
) -> DataFrame:
    """(id, counts..., base_failed, score, kept) per row of ``docs``.

    Rules: a text fails with under 20 words, or when repeated passages cover over
    30% of its words. The trees learn from at most ``sample_rows`` labelled rows,
    (id, quality) in ``labels`` with quality 1 or 0; without labels they keep
    everything that the rules keep. A text is dropped when its score is below
    ``threshold``. That holds for texts labelled good as well, as some may be junk.
    """
    rows = stored(docs.select(F.col(id_column).alias("id"), text_statistics()(F.col(text_column)).alias("c")).select("id", "c.*"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    labelled = rows.join(labels.where("quality IS NOT NULL").select(F.col(id_column).alias("id"), "quality"), "id")
    usable = labelled.where(~failed)
    # Every task sends its first rows to the sort; without this bound they would be all labelled rows.
    share = min(1.0, (2 * sample_rows + 1000) / max(usable.count(), 1))
    bound = min(int(share * 2**64) - 2**63, 2**63 - 1)
    sample = usable.where(F.xxhash64("id") <= F.lit(bound)).orderBy(F.xxhash64("id"), "id", *COUNTS, "quality").limit(sample_rows).toPandas()
    x, y = features(sample[list(COUNTS)].to_numpy(np.int64)), sample["quality"].to_numpy(np.float64)
    trees = train_trees(x, y, list(FEATURES.values()))
    bar = threshold if (y == 1).any() and (y == 0).any() else 0.0
    scored = rows.withColumn("base_failed", failed).withColumn("score", trees_score(trees)(F.array(*COUNTS)))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= bar)).withColumnRenamed("id", id_column)
