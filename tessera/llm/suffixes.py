"""Removal of long strings that occur more than once in a corpus.

A string is a number of bytes, or of words.  A byte or word goes when a string of
``length`` of them that covers it also starts anywhere
else, in the same text or another.  Finding such strings takes a sort of the
suffixes at all places; this module shares the sort out so that only suffixes
that can match are sorted, next to those they can match:

1. Each string of ``length`` is filed under the smallest hash of the short
   strings within it, its anchor.  Equal strings have equal anchors, and
   neighbouring strings mostly share one, so a run of them travels as one short
   piece of text.  Pieces whose anchor occurs nowhere else are done with.
2. Equal pieces become one with a count.  The pieces of an anchor are cut into
   tiles in which any two of them meet.
3. The suffixes of a tile are sorted deep-shallow (G. Manzini, P. Ferragina:
   Engineering a Lightweight Suffix Array Construction Algorithm, 2004): a
   multikey sort by machine words down to a shallow depth, then blind tries for
   the groups that still agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tessera.llm.common import packed, pair_tiles, settle
from tessera.llm.hashing import RangeHash, byte_batches, words_at
from tessera.session import ship_package

#: Places hashed at once.
CHUNK = 1 << 18
#: Bytes compared by the multikey sort before blind tries take over.
SHALLOW = 16
#: Pieces in a slice of a large group, and in a pack of small tiles.
SLICE_PIECES, PACK_PIECES = 128, 1000
#: Bytes or words of a text whose runs are merged by themselves first.
SPAN_BLOCK = 1 << 16
#: Places in a span's number; see :func:`merged_spans`.
SPAN = 1 << 32

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 ``data`` start and end.  Words are runs without white
    space; kana and ideographs, written without spaces, are each a word."""
    space, alone = _SPACE[data], (data >= 0xE3) & (data <= 0xE9)
    begins = alone.copy()
    begins[:1] = True
    begins[1:] |= space[:-1]
    begins[3:] |= alone[:-3]
    start = np.flatnonzero(begins & ~space)
    stops = np.append(np.flatnonzero(begins | space), len(data))
    return start, stops[np.searchsorted(stops, start, "right")]


class Bytes:
    """Strings measured in bytes."""
    width = 1

    @staticmethod
    def units(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray, None, None]:
        return np.frombuffer(b"".join(bodies), np.uint8), np.array([len(b) for b in bodies]), None, None


class Words:
    """Strings measured in words, each taken as a hash of its bytes."""
    width = 8

    @staticmethod
    def units(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All words one after the other, their number in each body, and the bytes of its
        body where each starts and ends."""
        data = np.frombuffer(b"\n".join(bodies) + b"\n", np.uint8)
        start, end = word_places(data)
        text_ends = np.cumsum([len(b) + 1 for b in bodies])
        counts = np.diff(np.searchsorted(start, text_ends), prepend=0)
        base = np.repeat(np.append(0, text_ends[:-1]), counts)
        return RangeHash(data).of(start, end), counts, start - base, end - base


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each place, from minima that run
    forwards and backwards within blocks."""
    blocks = np.append(x, np.full(-len(x) % width, x.max(), x.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring places whose strings of ``length`` units hold the same
    anchor at the same place.

    ``data`` holds the units of texts one after the other and ``ends`` where each text ends;
    strings never reach over an end.  Returns for each run its first place, the number of
    places, the anchor, and a hash of all units that its strings cover."""
    gram = max(1, length // 4)
    width, found = length - gram + 1, []
    end_of = np.repeat(ends, np.diff(ends, prepend=0))
    for at in range(0, len(data) - length + 1, CHUNK):
        part = data[at:at + CHUNK + length - 1]
        hashes = RangeHash(part)
        short = hashes.every(gram)
        anchor = _sliding_min(short, width)
        places = np.arange(at, at + len(anchor))
        fits = places + length <= end_of[places]
        first = np.ones(len(anchor) + 1, bool)
        # A run also ends where its anchor is left behind and found again further on:
        # strings that repeat within a few bytes are then in different runs.
        first[1:-1] = (anchor[1:] != anchor[:-1]) | (short[:len(anchor) - 1] == anchor[:-1]) | ~fits[:-1]
        first[:-1] |= ~fits
        edges = np.flatnonzero(first)
        inside = fits[edges[:-1]]
        starts, counts = edges[:-1][inside], np.diff(edges)[inside]
        found.append((starts + at, counts, anchor[starts], hashes.of(starts, starts + counts + length - 1)))
    if not found:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(column) for column in zip(*found))


def _regroup(keys: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows that agree with another in all keys, sorted by the keys
    (the last one first), and a number for each such group."""
    order = np.lexsort(keys)
    new = np.zeros(len(order) + 1, bool)
    for key in keys:
        held = key[order]
        new[1:-1] |= held[1:] != held[:-1]
    new[0] = new[-1] = True
    group = np.cumsum(new[:-1])
    several = ~(new[:-1] & new[1:])
    return order[several], group[several]


def repeated_places(data: np.ndarray, places: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes of ``data`` at ``places`` agree in their first
    ``length`` bytes with another one of the same ``group``."""
    words, repeated = words_at(data), np.zeros(len(places), bool)
    rows, group = _regroup((group,))
    for depth in range(0, min(SHALLOW, length // 8 * 8), 8):
        kept, group = _regroup((words[places[rows] + depth], group))
        rows = rows[kept]
    # Blind tries, all groups at once.  A group's first suffix is the trunk: the others
    # leave it where they differ, and those that leave at the same place with the same
    # byte are the next groups.  Bytes in between are never branched on.
    depth = np.zeros(len(rows), np.int64)
    while len(rows):
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(np.append(heads, len(rows)))
        trunk, own = places[rows[np.repeat(heads, sizes)]], places[rows]
        common = np.full(len(rows), length)
        open_ = np.arange(len(rows))
        for at in range(int(depth.min()) // 8 * 8, length, 8):
            differ = words[own[open_] + at] ^ words[trunk[open_] + at]
            out = differ != 0
            same_bytes = sum((differ[out] < np.uint64(1 << (64 - 8 * k))).astype(np.int64) for k in range(1, 8))
            common[open_[out]] = np.minimum(at + same_bytes, length)
            open_ = open_[~out]
            if not len(open_):
                break
        whole = common >= length
        several = np.add.reduceat(whole, heads) > 1
        repeated[rows[whole & np.repeat(several, sizes)]] = True
        left = np.flatnonzero(~whole)
        kept, new_group = _regroup((data[own[left] + common[left]], common[left], group[left]))
        rows, depth, group = rows[left[kept]], common[left[kept]], new_group
    return repeated


def _runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def sort_pieces(pack: pd.DataFrame, length: int, kind: type[Bytes] | type[Words]) -> pd.DataFrame:
    """For each piece of text in the tiles of ``pack``, the runs of places whose
    strings occur in another piece of the tile."""
    data, sizes, _, _ = kind.units(pack["body"].tolist())
    counts, base = sizes - length + 1, np.cumsum(sizes) - sizes
    tile = pack.groupby(["anchor", "tile_a", "tile_b"], sort=False).ngroup().to_numpy()
    piece = np.repeat(np.arange(len(pack)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    found = repeated_places(data.view(np.uint8), (base[piece] + within) * kind.width, tile[piece], length * kind.width)
    # a gap between pieces keeps their runs apart
    flags = np.zeros(counts.sum() + len(counts), bool)
    flags[np.arange(len(found)) + piece] = found
    first, end = _runs_of(flags)
    owner = np.searchsorted(np.cumsum(counts + 1), first, "right")
    start = np.cumsum(counts + 1) - counts - 1
    return pd.DataFrame({"anchor": pack["anchor"].to_numpy()[owner], "digest": pack["digest"].to_numpy()[owner],
                         "low": first - start[owner], "high": end - start[owner]})


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """The same places in as few spans as possible.  A span is one number: its first place
    times ``SPAN``, plus the place after its last."""
    if len(spans) < 2:
        return spans
    first, last = np.divmod(np.sort(spans), SPAN)
    last = np.maximum.accumulate(last)
    new = np.flatnonzero(first[1:] > last[:-1]) + 1
    return first[np.append(0, new)] * SPAN + last[np.append(new, len(last)) - 1]


def cut_out(body: bytes, spans: np.ndarray, kind: type[Bytes] | type[Words]) -> tuple[bytes, int, int]:
    """``body`` without the units in ``spans``, the number of bytes removed, and the
    number of removed runs.  The white space after removed words goes with them."""
    runs = [divmod(span, SPAN) for span in merged_spans(spans).tolist()]
    if kind is Words:
        start, _ = word_places(np.frombuffer(body, np.uint8))
        start = np.append(start, len(body))
        runs = [(start[first], start[last]) for first, last in runs]
    edges = [0, *(edge for run in runs for edge in run), len(body)]
    rest = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return rest, len(body) - len(rest), len(runs)


def trimmed_texts(df: DataFrame, text: str, length: int, kind: type[Bytes] | type[Words] = Bytes) -> DataFrame:
    """The distinct texts of column ``text`` that lose something: every string of
    ``length`` bytes or words, by ``kind``, that occurs twice.

    Returns ``text_id`` and ``n_bytes`` (see :func:`text_key`), ``kept`` (the
    bytes that stay, UTF-8), ``n_removed`` (bytes) and ``n_spans`` (removed runs).  Nulls
    and texts of fewer than ``length`` units never match.  Rows with equal texts
    are copies of each other, so each of them counts."""
    ship_package(df.sparkSession)
    key = ["text_id", "n_bytes"]
    texts = df.filter(F.col(text).isNotNull()).select(*text_key(text), F.col(text).alias("text")).filter(F.col("n_bytes") >= length)
    where = ["at", "size"] if kind is Words else []  # bytes of a run; for bytes, the run says so itself
    at, size = (F.col("at"), F.col("size")) if where else (F.col("first"), F.col("places") + (length - 1))

    def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, bodies in byte_batches(batch["text"]):
                data, counts, start, end = kind.units(bodies)
                ends = np.cumsum(counts)
                starts, places, anchor, digest = anchored_runs(data, ends, length)
                owner = np.searchsorted(ends, starts, "right")
                rows = batch.iloc[first + owner]
                found = pd.DataFrame({
                    "text_id": rows["text_id"].to_numpy(), "n_bytes": rows["n_bytes"].to_numpy(),
                    "first": starts - np.append(0, ends)[owner], "places": places,
                    "anchor": anchor.view(np.int64), "digest": digest.view(np.int64)})
                if where:
                    found["at"], found["size"] = start[starts], end[starts + places + length - 2] - start[starts]
                yield found

    columns = ["text_id long", "n_bytes long", "first int", "places int", "anchor long", "digest long", *(f"{c} int" for c in where)]
    runs = settle(texts.mapInPandas(find_runs, ", ".join(columns)), "anchored-runs")
    # written before they are joined, so that the rows of a frequent anchor can be split over tasks
    again = settle(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("anchor"), "repeated-anchors")
    shared = settle(runs.join(again, "anchor", "left_semi"), "shared-runs")

    bodies = settle(texts.dropDuplicates(key).join(shared.select(key).distinct(), key, "left_semi")
                    .select(*key, F.encode("text", "UTF-8").alias("body")), "shared-texts")
    pieces = settle(shared.groupBy("anchor", "digest")
                    .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*key, "first", "places", *where)).alias("one"))
                    .select("anchor", "digest", "copies", "one.*"), "pieces")
    mixed = settle(pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("anchor"), "mixed-anchors")
    compared = settle(pieces.join(mixed, "anchor", "left_semi").join(bodies, key)
                      .select("anchor", "digest", F.substring(F.col("body"), at + 1, size).alias("body")), "compared-pieces")

    tiles = pair_tiles(compared, "anchor", F.col("digest"), SLICE_PIECES)
    matched = (packed(tiles, ["anchor", "tile_a", "tile_b"], compared.count(), PACK_PIECES)
               .applyInPandas(lambda pack: sort_pieces(pack, length, kind), "anchor long, digest long, low int, high int"))
    copied = pieces.filter("copies > 1").select("anchor", "digest", F.lit(0).alias("low"), F.col("places").alias("high"))

    @F.pandas_udf("array<long>")
    def merge(spans: pd.Series) -> pd.Series:
        return spans.map(merged_spans)

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def trim(body: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_out(b, s, kind) for b, s in zip(body, spans)], columns=["kept", "n_removed", "n_spans"])

    # merged block by block first: a text can have a run at each of its bytes
    spans = (shared.distinct().join(settle(matched.union(copied).distinct(), "repeated-places"), ["anchor", "digest"])
             .select(*key, (F.col("first") + F.col("low")).alias("from"), (F.col("first") + F.col("high") + (length - 1)).alias("to"))
             .select(*key, (F.col("from") * F.lit(SPAN) + F.col("to")).alias("span"))
             .groupBy(*key, F.floor(F.col("span") / (SPAN * SPAN_BLOCK))).agg(merge(F.collect_set("span")).alias("spans"))
             .groupBy(*key).agg(F.flatten(F.collect_list("spans")).alias("spans")))
    return bodies.join(spans, key).select(*key, trim("body", "spans").alias("trimmed")).select(*key, "trimmed.*")


def text_key(text: str) -> list:
    """Columns that name a text: a 64-bit hash and its length in UTF-8."""
    return [F.xxhash64(text).alias("text_id"), F.octet_length(text).cast("long").alias("n_bytes")]
