"""Similarity join of documents on their sets of word n-grams.

Two documents are linked when their sets' Jaccard similarity reaches a
threshold.  The join works in three steps:

1. Every set is put into several global orders of all n-grams.  Two sets that
   reach the threshold begin with the same few n-grams in at least one order,
   but for a chance near ``MISS``, higher for sets of a few n-grams; passages that many documents share don't
   make such beginnings equal.
2. Sets joined by chains of equal beginnings form blocks.  Each set travels to
   its block once; large blocks are cut into tiles in which any two sets meet.
3. In a tile the sets are stored in a trie, most frequent n-grams first.  One
   walk of it counts the overlap of every set with every branch, shared by all
   sets below the branch, and leaves a branch when too few n-grams remain to
   reach the threshold.

Equal sets are one set from step 1 on, and only links that join two components
are kept, so large groups of copies never become lists of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tessera.llm.common import components, packed, pair_tiles, settle, smallest_member
from tessera.llm.hashing import RangeHash, byte_batches, mix
from tessera.session import ship_package

#: N-grams that a beginning holds, and the chance that a pair just at the
#: threshold has no equal beginning.
LEAD, MISS = 3, 1e-9
#: Sets in a slice of a large block, and in a pack of small tiles.
SLICE_SETS, PACK_SETS = 128, 2000

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, with ASCII letters in lower case, and the
    number of words of each text.  Words end at spaces and at bytes 9 to 13."""
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    space = _SPACE[data]
    before = np.concatenate([[True], space[:-1]])
    starts, ends = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return RangeHash(data).of(starts, ends), np.diff(np.searchsorted(starts, text_ends), prepend=0)


def ngram_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct word ``n``-grams of each text.  A text of
    fewer words has its whole sequence of words as its only member; a text
    without words has none."""
    words, counts = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        rolled = rolled * _STEP + words[k:k + len(rolled)]
    rolled, out, at = mix(rolled), [], 0
    for count in counts:
        if count >= n:
            out.append(np.unique(rolled[at:at + count - n + 1]))
        elif count:
            whole = np.uint64(count)
            for word in words[at:at + count, None]:
                whole = word * _STEP + whole
            out.append(mix(whole))
        else:
            out.append(np.zeros(0, np.uint64))
        at += count
    return out


def set_id(members: np.ndarray) -> int | None:
    """A 64-bit name of a set; None for the empty set."""
    if not len(members):
        return None
    total = members.sum(keepdims=True, dtype=np.uint64) + np.bitwise_xor.reduce(mix(members), keepdims=True) * _STEP
    return int(mix(total).view(np.int64)[0])


def global_orders(percent: int) -> np.ndarray:
    """Odd factors, each of which orders all n-grams by their hash times it; as
    many as it takes for a miss below ``MISS`` at ``percent``."""
    often = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** LEAD))
    return np.random.default_rng(17).integers(1, 2**63, often).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def beginnings(members: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """A hash of the set's first ``LEAD`` members in each order."""
    placed = members * orders[:, None]
    if len(members) > LEAD:
        placed = np.partition(placed, LEAD - 1, 1)[:, :LEAD]
    placed.sort(1)
    out = orders.copy()
    for k in range(placed.shape[1]):
        out = out * _STEP + placed[:, k]
    return mix(out)


def trie_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label for each set; sets have equal labels when links join them.

    ``sets`` are arrays of distinct members, none of them empty."""
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    owner = np.repeat(label, sizes)
    _, member, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(-often, kind="stable")] = np.arange(len(often))
    shared = often[member] > 1  # a member of one set alone adds to no overlap
    member, owner = rank[member[shared]], owner[shared]
    order = np.lexsort((member, owner))
    member, owner = member[order], owner[order]
    holds = np.zeros((int(member.max(initial=-1)) + 1, len(sets)), np.uint8)
    holds[member, owner] = 1
    paths = np.split(member, np.searchsorted(owner, np.arange(1, len(sets))))
    by_path = sorted(range(len(sets)), key=lambda k: paths[k].astype(">u4").tobytes())
    paths, length = [paths[k] for k in by_path], np.array([len(paths[k]) for k in by_path])
    fork = np.zeros(len(sets), np.int64)  # members that a path shares with the one before it
    for k in range(1, len(paths)):
        n = min(length[k - 1], length[k])
        differ = paths[k - 1][:n] != paths[k][:n]
        fork[k] = differ.argmax() if differ.any() else n
    leaf_size = sizes[by_path]
    total = np.bincount(owner, minlength=len(sets))

    # A branch: paths low to high - 1 that share their first `depth` members, the sets
    # that can still reach one of them, and how many of those members each of them holds.
    stack = [(0, len(sets), 0, np.arange(len(sets)), np.zeros(len(sets), np.int64))]
    while stack:
        low, high, depth, alive, overlap = stack.pop()
        leaf = high - low == 1
        to = length[low] if leaf else fork[low + 1:high].min()
        if leaf:
            other = label[alive] != label[by_path[low]]
            alive, overlap = alive[other], overlap[other]
        if to > depth and len(alive):
            overlap = overlap + holds[paths[low][depth:to]][:, alive].sum(0, dtype=np.int64)
        left = np.minimum(total[alive] - overlap, length[low:high].max() - to)
        smallest = leaf_size[low:high].min()
        reach = (100 + percent) * (overlap + left) >= percent * (sizes[alive] + smallest)
        alive, overlap = alive[reach], overlap[reach]
        if not len(alive):
            continue
        if leaf:
            joined = np.unique(label[np.append(alive, by_path[low])])
            label[np.isin(label, joined)] = joined[0]
            continue
        cuts = [low, *(low + 1 + np.flatnonzero(fork[low + 1:high] == to)), high]
        stack += [(a, b, to, alive, overlap) for a, b in zip(cuts, cuts[1:])]
    return label


def ngram_components(df: DataFrame, key: str, text: str, n: int = 5, percent: int = 80) -> DataFrame:
    """Return ``key``, ``n_shingles`` (distinct word n-grams of the whole text) and
    ``component_id``, the smallest key of the documents that links lead to.

    Null and blank texts have no n-grams and stay alone.  Rows with equal keys
    each get a row; a null key never names a component that has another.  Sets
    are told apart by 64-bit hashes."""
    ship_package(df.sparkSession)
    rows = df.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    orders = global_orders(percent)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in byte_batches(batch["text"]):
                sets = ngram_sets(texts, n)
                yield pd.DataFrame({
                    "doc": batch["doc"].iloc[first:first + len(texts)].astype(object).where(lambda d: d.notna(), None).to_numpy(),
                    "n_shingles": [len(s) for s in sets],
                    "class_id": pd.array([set_id(s) for s in sets], "Int64"),
                    "leads": [beginnings(s, orders).view(np.int64) if len(s) else [] for s in sets]})

    kind = df.schema[key].dataType.simpleString()
    sketches = settle(rows.mapInPandas(sketch, f"doc {kind}, n_shingles long, class_id long, leads array<long>"), "ngram-sketches")

    leads = sketches.select("class_id", F.explode("leads").alias("lead"))
    shared = (leads.groupBy("lead").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b"))
              .filter("a <> b").select("lead", "a"))
    blocks = settle(components(leads.join(shared, "lead").select("a", F.col("class_id").alias("b"))), "ngram-blocks")

    chosen = (sketches.groupBy("class_id").agg(F.min("doc").alias("doc"))
              .join(blocks.withColumnRenamed("node", "class_id"), "class_id").withColumnRenamed("root", "block"))

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in byte_batches(batch["text"]):
                sets, part = ngram_sets(texts, n), batch.iloc[first:first + len(texts)]
                fits = [set_id(s) == c for s, c in zip(sets, part["class_id"])]  # keys can repeat
                yield part.loc[fits, ["block", "class_id"]].assign(members=[s.tobytes() for s, f in zip(sets, fits) if f])

    sets = settle(rows.join(chosen.withColumnRenamed("doc", "chosen"), F.col("doc").eqNullSafe(F.col("chosen")))
                  .select("block", "class_id", "text")
                  .mapInPandas(full_sets, "block long, class_id long, members binary"), "ngram-sets")

    def link(pack: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, tile in pack.groupby(["block", "tile_a", "tile_b"], sort=False):
            ids = tile["class_id"].to_numpy()
            label = trie_components([np.frombuffer(m, np.uint64) for m in tile["members"]], percent)
            found.append(pd.DataFrame({"a": ids, "b": ids[label]})[ids != ids[label]])
        return pd.concat(found)

    tiles = pair_tiles(sets, "block", F.col("class_id"), SLICE_SETS)
    links = packed(tiles, ["block", "tile_a", "tile_b"], sets.count(), PACK_SETS).applyInPandas(link, "a long, b long")
    return (smallest_member(sketches.drop("leads"), links, "doc")
            .select(F.col("doc").alias(key), "n_shingles", "component_id"))
