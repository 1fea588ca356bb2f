"""Drawing documents so that their word features follow a target's.

Each run of one or two words counts towards a bucket of its CRC-32.  A bucket's gain
is the logarithm of how much more often the target's texts fall into it, and a
document's weight the mean gain of its features (S. Xie et al.: Data Selection for
Language Models via Importance Resampling, 2023).  Noise from a hash of the key turns
the highest scores into a draw without replacement.  The score of the last drawn row
is found by halving the range of scores, with one exact count over the written
scores for each step, so no sort of all rows is needed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.llm.common import settle
from tessera.llm.hashing import byte_batches
from tessera.session import ship_package

BUCKETS = 10_000
#: Bytes of the longest word whose CRC is taken together with those of other words.
SHORT_WORD = 32

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.array([k >= 128 or chr(k).isalnum() for k in range(256)])
_CRC = np.array([zlib.crc32(bytes([k]), 0xFFFFFFFF) ^ 0xFFFFFFFF for k in range(256)], np.uint32)


def _zero_steps() -> np.ndarray:
    """What 1, 2, 4, ... zero bytes do to each of the four bytes of a CRC: tables
    whose looked-up values are combined by exclusive or."""
    byte = np.arange(256, dtype=np.uint32)
    one = np.stack([_CRC, *(byte << np.uint32(8 * k) for k in range(3))])
    steps = [one]
    for _ in range(31):
        steps.append(np.stack([_through(steps[-1], _through(steps[-1], byte << np.uint32(8 * k))) for k in range(4)]))
    return np.stack(steps)


def _through(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = tables[0][crc & np.uint32(255)]
    for k in range(1, 4):
        out = out ^ tables[k][crc >> np.uint32(8 * k) & np.uint32(255)]
    return out


_STEPS = _zero_steps()


def joined_crc(first: np.ndarray, second: np.ndarray, second_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of each first part followed by its second part, from those of the parts."""
    first = first.copy()
    for k in range(int(second_bytes.max(initial=0)).bit_length()):
        rows = np.flatnonzero(second_bytes >> k & 1)
        first[rows] = _through(_STEPS[k], first[rows])
    return first ^ second


def word_crcs(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of the ``size`` bytes of ``data`` from each ``start``."""
    crc = np.full(len(start), 0xFFFFFFFF, np.uint32)
    rows = np.flatnonzero(size <= SHORT_WORD)
    for k in range(SHORT_WORD):
        rows = rows[size[rows] > k]
        crc[rows] = _CRC[(crc[rows] ^ data[start[rows] + k]) & np.uint32(255)] ^ (crc[rows] >> np.uint32(8))
    crc ^= np.uint32(0xFFFFFFFF)
    for k in np.flatnonzero(size > SHORT_WORD):
        crc[k] = zlib.crc32(data[start[k]:start[k] + size[k]])
    return crc


def feature_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of all texts, the text that each belongs to, and
    the number of words of each text.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII, with
    A to Z in lower case; features are single words and neighbouring words with a space between."""
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _IN_WORD[data]]).astype(np.int8)))
    start, size = edges[::2], edges[1::2] - edges[::2]
    text_of = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, "right")
    one = word_crcs(data, start, size)
    pair = np.flatnonzero(text_of[1:] == text_of[:-1])
    spaced = joined_crc(one[pair], np.full(len(pair), zlib.crc32(b" "), np.uint32), np.ones(len(pair), np.int64))
    two = joined_crc(spaced, one[pair + 1], size[pair + 1])
    return (np.concatenate([one, two]) % np.uint32(BUCKETS), np.concatenate([text_of, text_of[pair]]),
            np.bincount(text_of, minlength=len(texts)))


def bucket_counts(df: DataFrame, text: str) -> np.ndarray:
    """How many features of column ``text`` fall into each bucket."""
    ship_package(df.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, texts in byte_batches(batch["text"]):
                total += np.bincount(feature_buckets(texts)[0], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "times": total[held]})

    rows = (df.select(F.col(text).alias("text")).mapInPandas(count, "bucket int, times long")
            .groupBy("bucket").agg(F.sum("times").alias("times")).toPandas())
    out = np.zeros(BUCKETS, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["times"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share of the target over its share of
    the source, one feature added to every bucket; rounded down."""
    share = (target + 1.0) * (source.sum() + BUCKETS) / ((source + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weigh(df: DataFrame, key: str, text: str, gains: np.ndarray) -> DataFrame:
    """``row_key``, ``n_words``, ``n_features`` and ``weight``, the mean gain of the row's
    features, rounded down (0 without any)."""
    sent = df.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weight(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for _, texts in byte_batches(batch):
                bucket, text_of, words = feature_buckets(texts)
                features = np.bincount(text_of, minlength=len(texts))
                total = np.zeros(len(texts), np.int64)
                np.add.at(total, text_of, sent.value[bucket])
                parts.append(pd.DataFrame({"n_words": words, "n_features": features, "weight": total // np.maximum(features, 1)}))
            yield pd.concat(parts)

    return df.select(F.col(key).alias("row_key"), weight(F.col(text)).alias("found")).select("row_key", "found.*")


def halved(low: int, high: int, enough) -> int:
    """The smallest number from ``low`` to ``high`` for which ``enough`` holds; it holds
    for ``high`` and for all numbers above one that it holds for."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def first_rows(scores: DataFrame, wanted: int) -> Column:
    """A condition that the ``wanted`` rows with the highest ``score`` meet, those with
    smaller ``row_key`` first among equals and null keys last.  Further rows meet it only
    if they agree with the last one in both."""
    if wanted <= 0:
        return F.lit(False)
    count = lambda condition: scores.filter(condition).count()
    ends = scores.agg(F.min("score"), F.max("score")).first()
    cut = -halved(-ends[1], -ends[0], lambda s: count(F.col("score") >= -s) >= wanted)
    tied = F.col("score") == cut
    left = wanted - count(F.col("score") > cut)
    low, high, keys = scores.filter(tied).agg(F.min("row_key"), F.max("row_key"), F.count("row_key")).first()
    if left > keys:
        return F.col("score") >= cut
    last = halved(low, high, lambda k: count(tied & (F.col("row_key") <= k)) >= left)
    return (F.col("score") > cut) | (tied & F.coalesce(F.col("row_key") <= last, F.lit(False)))


def ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank``, from 1 by falling ``score`` and rising ``row_key`` (null last).  The rows are
    dealt out over consecutive ranges of that order; each range is ranked by itself, after the
    rows of the ranges before it."""
    order = [F.desc("score"), F.asc_nulls_last("row_key"), "weight", "n_features", "n_words"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = settle(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "drawn-rows")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("part").count()
              .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return dealt.withColumn("place", within).join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + F.col("place")).drop("part", "place", "start")


def resample(df: DataFrame, key: str, text: str, target: DataFrame, target_text: str,
             percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the rows with ``least_words`` or more, likelier the more their text
    resembles the texts of ``target``.

    Returns for every row ``key`` (an integer column), ``n_features``, ``weight``, ``score`` and ``rank``:
    1, 2, 3 and so on for the drawn rows by falling score, null for the others.  Equal scores
    go by smaller key, null keys last.  Null and wordless texts have no features and weight 0.
    Rows that repeat a key and a score are told apart by weight and number of words, and are otherwise
    interchangeable: as many as fit are drawn."""
    gains = bucket_gains(bucket_counts(df, text), bucket_counts(target, target_text))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row_key").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scores = settle(weigh(df, key, text, gains)
                    .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))).cast("long")), "scores")
    long_enough = F.col("n_words") >= least_words
    wanted = scores.filter(long_enough).count() * percent // 100
    drawn = long_enough & first_rows(scores.filter(long_enough), wanted)
    places = ranked(scores.filter(drawn)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank").cast("long")))
    return (places.unionByName(scores.filter(~drawn), allowMissingColumns=True)
            .select(F.col("row_key").alias(key), "n_features", "weight", "score", "rank"))
