"""Detection of benchmark passages in documents, with a few edits allowed.

By the q-gram lemma, a passage of m characters that holds an item with at most k
edits shares at least m + 1 - q (k + 1) of the item's q-grams with it, on
neighbouring diagonals (text place minus item place).  Shared q-grams are counted
in overlapping bands of diagonals; bands that reach the bound are verified by a
banded alignment.  Items too short for that are looked for word by word, without
edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.hashing import RangeHash, byte_batches, mix, words_at
from tessera.session import ship_package

#: Length of the q-grams in bytes, edits allowed for each byte of an item, and
#: the length below which an item has to be matched without edits.
Q, EDIT_SHARE, MIN_ITEM_BYTES = 12, 0.05, 40
#: Benchmark text sent to the executors at once.
SENT_BYTES = 16 << 20
_FILTER_BITS = 22
#: Longest pattern whose repeats are folded, and shared q-grams counted at once.
PERIOD, COUNTED = 4, 1 << 20
#: Bands of an item in a text that are aligned first.
FIRST_BANDS = 16

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_IN_WORD = np.array([k >= 128 or chr(k).isalnum() for k in range(256)])


def folded(text: bytes | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with ASCII letters in lower case and each run of white space as
    one space, and the place of each in the original.  Fill-in lines, table rules and other
    patterns of up to ``PERIOD`` bytes without a letter or digit that go on for more than ``Q``
    are cut there, so that lines of all lengths are alike."""
    data = _FOLD[np.frombuffer(text, np.uint8)]
    space = data == 32
    kept = np.flatnonzero(~(space & np.append(False, space[:-1])))
    for period in range(1, PERIOD + 1):
        now = data[kept]
        differ = np.flatnonzero((now[period:] != now[:-period]) | _IN_WORD[now[period:]]) + period
        starts = np.concatenate([[period - 1], differ])  # the last byte that began something new
        gaps = np.diff(starts, append=max(len(now), starts[-1] + 1)) - 1
        for start, gap in zip(starts[gaps > Q], gaps[gaps > Q]):
            kept[start + 1 + Q:start + 1 + gap] = -1
        kept = kept[kept >= 0]
    return data[kept], kept


def _qgrams(data: np.ndarray) -> np.ndarray:
    """A hash of the Q bytes from each place."""
    words, n = words_at(data), max(0, len(data) - Q + 1)
    return mix(words[:n] * np.uint64(0x9E3779B97F4A7C15) + words[Q - 8:Q - 8 + n])


@dataclass
class ItemIndex:
    """Folded items and the places of their q-grams."""
    ids: list
    texts: list[np.ndarray]

    def __post_init__(self):
        grams = [_qgrams(t) for t in self.texts]
        gram = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(gram, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.gram, self.first, self.times = np.unique(gram, return_index=True, return_counts=True)
        self.first = np.searchsorted(gram[order], self.gram)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.gram >> np.uint64(64 - _FILTER_BITS)] = True
        self.size = np.array([len(t) for t in self.texts], np.int64)
        # as many edits as leave the bound at one shared q-gram or more
        self.edits = np.minimum((self.size * EDIT_SHARE).astype(np.int64), self.size // Q - 1)

    def bands(self, data: np.ndarray, text_of: np.ndarray) -> np.ndarray:
        """Rows (text, item, first diagonal) of the bands that reach their bound."""
        grams = _qgrams(data)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(64 - _FILTER_BITS)])
        known = np.minimum(np.searchsorted(self.gram, grams[at]), len(self.gram) - 1)
        same = self.gram[known] == grams[at]
        at, known = at[same], known[same]
        part = np.cumsum(self.times[known]) // COUNTED  # a frequent q-gram is shared many times over
        most = int(self.size.max()) + 1
        span = len(data) + 2 * most  # of bands, from the first that begins before the text
        keys, shared = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
            text, item, band = self._shared(at[own], known[own], text_of)
            found, times = np.unique(((text * len(self.size) + item) * span + band + most)[None] - [[0], [1]], return_counts=True)
            if len(keys):
                found, group = np.unique(np.concatenate([keys, found]), return_inverse=True)
                times = np.bincount(group, np.concatenate([shared, times])).astype(np.int64)
            keys, shared = found, times
        pair, band = np.divmod(keys, span)
        rows = np.stack([*np.divmod(pair, len(self.size)), band - most], 1)
        item = rows[:, 1]
        rows = rows[shared >= self.size[item] + 1 - Q * (self.edits[item] + 1)]
        rows[:, 2] *= self.edits[rows[:, 1]] + 1
        return rows

    def _shared(self, at: np.ndarray, known: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, item and band of each place in an item that has a known q-gram at one of the
        places ``at``.  The diagonal also lies in the band before, as bands are twice as wide."""
        times = self.times[known]
        entry = np.repeat(self.first[known] - np.cumsum(times) + times, times) + np.arange(times.sum())
        at, item = np.repeat(at, times), self.item[entry]
        return text_of[at], item, (at - self.place[entry]) // (self.edits[item] + 1)

    def align(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits between each row's item and any part of ``data`` on the
        diagonals of its band, and where that part ends."""
        item, low = rows[:, 1], rows[:, 2]
        width = int(2 * (self.edits[item].max() + 1))
        offset = np.arange(width)
        padded = np.concatenate([np.zeros(width, np.uint8), data, np.zeros(self.size.max() + 2 * width, np.uint8)])
        cost = np.zeros((len(rows), width), np.int64)
        best, end = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for i in range(int(self.size[item].max())):
            byte = np.array([t[i] if i < len(t) else 0 for t in (self.texts[k] for k in item)])
            seen = padded[np.clip(low[:, None] + i + offset + width, 0, len(padded) - 1)]
            step = cost + (seen != byte[:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - offset, 1) + offset
            done = self.size[item] == i + 1
            best[done], end[done] = cost[done].min(1), (low + i + 1)[done] + cost[done].argmin(1)
        return best, end

    def search(self, texts: list[bytes]) -> list[list[tuple]]:
        """For each text its leaked items: (id, edits, first byte, byte after)."""
        out: list[dict] = [{} for _ in texts]
        parts = [folded(t + b"\0" * Q) for t in texts]  # zeros keep q-grams within one text
        ends = np.cumsum([len(p[0]) for p in parts])
        data, text_of = np.concatenate([p[0] for p in parts]), np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        rows = self.bands(data, text_of) if len(self.gram) else np.zeros((0, 3), np.int64)
        done, most_bands = 0, FIRST_BANDS
        pair = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1)) if len(rows) else np.zeros(0, bool)
        nth = np.arange(len(rows)) - np.maximum.accumulate(np.where(pair, np.arange(len(rows)), 0))
        while done <= nth.max(initial=-1):
            # an item found without edits needs no look at its other bands in the text
            now = np.flatnonzero((nth >= done) & (nth < most_bands))
            now = rows[[k for k in now if out[rows[k, 0]].get(rows[k, 1], (1,))[0]]]
            done, most_bands = most_bands, 16 * most_bands
            if not len(now):
                continue
            for (text, item, _), edits, end in zip(now, *self.align(data, now)):
                if edits <= self.edits[item] and edits < out[text].get(item, (edits + 1,))[0]:
                    end -= ends[text] - len(parts[text][0])
                    place, most = parts[text][1], len(texts[text])
                    span = place[max(0, end - self.size[item])], min(place[end - 1] + 1, most)
                    out[text][item] = int(edits), int(span[0]), int(span[1])
        return [[(self.ids[item], *found) for item, found in sorted(one.items())] for one in out]


class ShortItems:
    """Folded items that are found only as they are, between word boundaries."""

    def __init__(self, ids: list, texts: list[np.ndarray]):
        self.by_size: dict[int, dict[int, list]] = {}
        for name, text in zip(ids, texts):
            hashed = int(RangeHash(text).of(np.array([0]), np.array([len(text)]))[0])
            self.by_size.setdefault(len(text), {}).setdefault(hashed, []).append(name)

    def search(self, texts: list[bytes]) -> list[list[tuple]]:
        """For each text its items where they first occur: (id, 0, first byte, byte after)."""
        out: list[list[tuple]] = [[] for _ in texts]
        if not self.by_size:
            return out
        parts = [folded(t + b"\0") for t in texts]  # zeros keep items within one text
        ends = np.cumsum([len(p[0]) for p in parts])
        data, place = (np.concatenate(column) for column in zip(*parts))
        hashes, inside = RangeHash(data), _IN_WORD[data]
        edge = np.append(True, ~(inside[1:] & inside[:-1]))
        starts = np.flatnonzero(edge)
        for size, items in self.by_size.items():
            first = starts[starts + size < len(data)]
            first = first[edge[first + size]]
            found = hashes.of(first, first + size)
            held = np.isin(found, np.array(list(items), np.uint64))
            first, found = first[held], found[held]
            text_of = np.searchsorted(ends, first, "right")
            _, once = np.unique(np.stack([text_of.astype(np.uint64), found]), axis=1, return_index=True)
            for k in once:
                span = int(place[first[k]]), int(place[first[k] + size - 1]) + 1
                out[text_of[k]] += [(name, 0, *span) for name in items[int(found[k])]]
        return out


def leaks_in(df: DataFrame, text: str, benchmark: DataFrame, item_id: str, item_text: str) -> Column:
    """An array of the benchmark items found in column ``text`` of ``df``: structs of
    ``item``, ``edits``, and the bytes from ``first`` up to ``last`` that hold it.

    Null and empty texts hold none; items that are null or have no letter or digit
    are never looked for.  Those shorter than ``MIN_ITEM_BYTES`` match whole words
    only, without edits.  A large benchmark is sent to the
    executors in parts of about ``SENT_BYTES``."""
    ship_package(df.sparkSession)
    kind = benchmark.schema[item_id].dataType.simpleString()
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).filter(F.octet_length("text") > 0)
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // SENT_BYTES)
    schema = f"array<struct<item: {kind}, edits: int, first: int, last: int>>"
    found = F.array().cast(schema)
    for k in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).distinct().collect()
        held = [(r.id, folded(r.text.encode())[0]) for r in rows]
        long = [(i, t) for i, t in held if len(t) >= MIN_ITEM_BYTES]
        short = [(i, np.frombuffer(t.tobytes().strip(b" "), np.uint8)) for i, t in held if len(t) < MIN_ITEM_BYTES and _IN_WORD[t].any()]
        found = F.concat(found, _search(df, long, short, schema)(F.col(text)))
    return found


def _search(df: DataFrame, long: list[tuple], short: list[tuple], schema: str):
    sent = df.sparkSession.sparkContext.broadcast([([i for i, _ in held], [t for _, t in held]) for held in (long, short)])

    @F.pandas_udf(schema)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index, words = ItemIndex(*sent.value[0]), ShortItems(*sent.value[1])
        for batch in batches:
            yield pd.Series([[dict(zip(("item", "edits", "first", "last"), hit)) for hit in [*edited, *exact]]
                             for _, bodies in byte_batches(batch)
                             for edited, exact in zip(index.search(bodies), words.search(bodies))], dtype=object)

    return search
