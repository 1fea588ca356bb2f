"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text; the
strongest response of each filter in a window feeds a softmax over languages,
and a text's prediction is the mean over all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.session import ship_package

#: Bytes in a window, and windows computed at once.
WINDOW, BATCH = 256, 128
WIDTHS, FILTERS = (2, 3, 4), 16
#: At most so many labelled texts are drawn for training, an excerpt of each.
TRAIN_ROWS, EXCERPT_CHARS = 6000, 700
#: Texts cut out for each one drawn; covers the error of the estimated count.
DRAW_MARGIN = 1.3
UNDETERMINED = "und"


def _letters_only() -> np.ndarray:
    """Lower-cases ASCII letters and turns other ASCII bytes into spaces."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    return table


LETTERS = _letters_only()


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of all texts in rows of ``WINDOW`` bytes, the last row of each
    text filled up with spaces, and the number of rows of each text."""
    raw = [t.encode() for t in texts]
    counts = np.array([max(1, -(-len(r) // WINDOW)) for r in raw], np.int64)
    filled = b"".join(r.ljust(n * WINDOW) for r, n in zip(raw, counts))
    return LETTERS[np.frombuffer(filled, np.uint8)].reshape(-1, WINDOW), counts


@dataclass
class ByteConvNet:
    labels: list[str]
    #: For each width, an array (width, 256, filters): a filter's weight for each byte at each offset.
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    @classmethod
    def new(cls, labels: list[str], seed: int = 7) -> ByteConvNet:
        rng = np.random.default_rng(seed)
        pooled = len(WIDTHS) * FILTERS
        return cls(labels, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                   np.zeros(pooled, np.float32),
                   rng.normal(0, 0.2, (pooled, len(labels))).astype(np.float32),
                   np.zeros(len(labels), np.float32))

    def _pool(self, x: np.ndarray, where: bool) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter in each window, and its position.
        Positions come first in memory, so each step adds whole rows of filters."""
        best, at, by_place = [], [], np.ascontiguousarray(x.T)
        for kernel in self.filters:
            span = WINDOW - len(kernel) + 1
            out = np.take(kernel[0], by_place[:span], axis=0)
            for j in range(1, len(kernel)):
                out += np.take(kernel[j], by_place[j:j + span], axis=0)
            best.append(out.max(0))
            if where:
                at.append(out.argmax(0))
        return np.maximum(np.concatenate(best, 1) + self.bias, 0), at

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.dense_bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def window_odds(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self._softmax(self._pool(x[i:i + BATCH], False)[0]) for i in range(0, len(x), BATCH)])

    def text_odds(self, texts: list[str]) -> np.ndarray:
        """Probability of each label for each text, the mean over its windows."""
        x, counts = windows_of(texts)
        return np.add.reduceat(self.window_odds(x), np.cumsum(counts) - counts) / counts[:, None]

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 4, rate: float = 0.01, seed: int = 11) -> ByteConvNet:
        """Adam on the cross-entropy of single windows."""
        rng, step = np.random.default_rng(seed), 0
        weights = [*self.filters, self.bias, self.dense, self.dense_bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for i in range(0, len(order), 64):
                rows = order[i:i + 64]
                pooled, at = self._pool(x[rows], True)
                error = self._softmax(pooled)
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = (error @ self.dense.T) * (pooled > 0)
                grads = []
                for k, kernel in enumerate(self.filters):
                    part, grad = back[:, k * FILTERS:(k + 1) * FILTERS], np.zeros_like(kernel)
                    for j in range(len(kernel)):
                        byte = np.take_along_axis(x[rows], at[k] + j, 1)
                        np.add.at(grad[j], (byte, np.arange(FILTERS)[None, :]), part)
                    grads.append(grad)
                grads += [back.sum(0), pooled.T @ error, error.sum(0)]
                step += 1
                for w, g, m, v in zip(weights, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def train(labelled: DataFrame, text: str, label: str, max_rows: int = TRAIN_ROWS) -> ByteConvNet | None:
    """Fit a network on at most ``max_rows`` different texts of ``labelled``, drawn
    by a hash of the text, with an excerpt from anywhere in each.

    The hash range that holds about as many texts is cut out first, so no more than
    the drawn rows reach the driver, however large the table is.  Rows with a null
    label or no letters teach nothing; None where none is left."""
    drawn = F.xxhash64(text)
    known = labelled.filter(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}"))
    texts = known.agg(F.approx_count_distinct(drawn)).first()[0]
    share = min(1.0, DRAW_MARGIN * max_rows / max(texts, 1))
    last = min(2**63 - 1, int(share * 2**64) - 2**63)
    start = 1 + F.pmod(drawn, F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(0)) + 1)
    excerpt = F.substring(F.col(text), start.cast("int"), F.lit(EXCERPT_CHARS))
    rows = (known.filter(drawn <= last)
            .select(drawn.alias("drawn"), excerpt.alias("excerpt"), F.col(label).cast("string").alias("label")).distinct()
            .orderBy("drawn", "label", "excerpt").limit(max_rows).toPandas())
    if rows.empty:
        return None
    labels = sorted(rows["label"].unique())
    x, counts = windows_of(list(rows["excerpt"]))
    y = np.repeat(rows["label"].map({name: k for k, name in enumerate(labels)}).to_numpy(), counts)
    return ByteConvNet.new(labels).fit(x, y)


def predict(df: DataFrame, text: str, net: ByteConvNet | None) -> Column:
    """A struct of ``label`` and ``score`` (its probability, 0 to 1) for the whole
    of column ``text``; ``und`` and 0 for null, for texts without a letter and
    where there is no network."""
    ship_package(df.sparkSession)
    sent = df.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf(StructType([StructField("label", StringType()), StructField("score", DoubleType())]))
    def classify(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"label": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
        held = np.flatnonzero(texts.notna().to_numpy()) if sent.value else []
        for i in range(0, len(held), BATCH):
            rows = held[i:i + BATCH]
            odds = sent.value.text_odds([texts.iloc[r] for r in rows])
            best = odds.argmax(1)
            out.loc[rows, "label"] = [sent.value.labels[b] for b in best]
            out.loc[rows, "score"] = np.clip(odds[np.arange(len(rows)), best], 0, 1).astype(float)
        return out

    return classify(F.when(F.col(text).rlike(r"\p{L}"), F.col(text)))
