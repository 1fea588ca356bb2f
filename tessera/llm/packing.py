"""Tokenizing documents and packing the pieces into training sequences.

Packing is shortest-pack-first over the histogram of lengths (M. Krell et al.:
Efficient Sequence Packing without Cross-contamination, 2021).  Lengths are
placed from longest to shortest, each into the packs with the most room, and
whole groups of equal packs are extended at once.  The histogram has one entry
for each length, so it stays small however many documents there are; the
patterns are joined back to the pieces by their rank among pieces of equal
length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from tessera.llm.common import gapless_rank, settle
from tessera.session import ship_package

#: How byte-level BPE vocabularies of this family cut text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens of these vocabularies that stand beside the merges: wherever a text holds
#: one, it has this single id.
ADDED = {"<|endoftext|>": 50256}

_ENCODERS: dict[int, Encoder] = {}


class Encoder:
    """The ids of texts, by the faster of two libraries that agree on them.  It gives up on
    texts with very long white space, which the other one takes."""

    def __init__(self, ranks: bytes, vocabulary: str):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=ADDED)
        self.vocabulary = vocabulary

    @cached_property
    def thorough(self) -> Tokenizer:
        return Tokenizer.from_str(self.vocabulary)

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            return self.thorough.encode(text, add_special_tokens=False).ids


def _encoder(ranks: bytes, vocabulary: str) -> Encoder:
    """Built once in each process."""
    key = hash(ranks)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(ranks, vocabulary)
    return _ENCODERS[key]


def token_pieces(df: DataFrame, key: str, text: str, tokenizer: tuple[str, str], end_id: int, size: int) -> DataFrame:
    """Encode column ``text`` (null is empty), add ``end_id`` and cut the ids into
    pieces of at most ``size``.

    Returns ``key``, ``start`` (ids before the piece), ``length``, ``doc_tokens``
    and ``ids``, unsigned 32-bit little-endian.  ``ADDED`` tokens in a text get their
    own ids.  ``tokenizer`` names the vocabulary's rank file and its ``tokenizers`` file; both
    are read on the driver."""
    ship_package(df.sparkSession)
    with open(tokenizer[0], "rb") as ranks, open(tokenizer[1], encoding="utf-8") as vocabulary:
        files = df.sparkSession.sparkContext.broadcast((ranks.read(), vocabulary.read()))
    kind = df.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(*files.value)
        for batch in batches:
            rows = []
            for name, body in zip(batch["piece_key"].astype(object), batch["piece_text"]):
                ids = np.array([*encoder.encode(body or ""), end_id], "<u4")
                rows += [(None if pd.isna(name) else name, at, min(size, len(ids) - at), len(ids), ids[at:at + size].tobytes())
                         for at in range(0, len(ids), size)]
            yield pd.DataFrame(rows, columns=["piece_key", "start", "length", "doc_tokens", "ids"]).astype({"piece_key": object})

    return (df.select(F.col(key).alias("piece_key"), F.coalesce(F.col(text), F.lit("")).alias("piece_text"))
            .mapInPandas(cut, f"piece_key {kind}, start long, length long, doc_tokens long, ids binary")
            .withColumnRenamed("piece_key", key))


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Patterns (how often, lengths) that hold ``counts[length]`` pieces of each
    length, none longer than ``size`` in all."""
    by_room: dict[int, list[tuple[int, list[int]]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r in by_room if r >= length), default=None)
            if room is None:
                fits = size // length
                if left >= fits:
                    by_room.setdefault(size - fits * length, []).append((left // fits, [length] * fits))
                if left % fits:
                    by_room.setdefault(size - left % fits * length, []).append((1, [length] * (left % fits)))
                break
            often, lengths = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
            fits = min(room // length, max(1, left // often))
            used = min(often, left // fits)
            by_room.setdefault(room - fits * length, []).append((used, lengths + [length] * fits))
            if often > used:
                by_room.setdefault(room, []).append((often - used, lengths))
            left -= used * fits
    return [pattern for room in sorted(by_room) for pattern in by_room[room]]


def pack_rows(df: DataFrame, length: str, order: list[str], size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the row's place in its sequence) so that
    the lengths in each sequence add up to at most ``size``.

    ``length`` holds numbers from 1 to ``size``; ``order`` names columns that tell
    rows of equal length apart.  Pass narrow rows: they are shuffled once."""
    ship_package(df.sparkSession)
    counts = {r[0]: r[1] for r in df.groupBy(length).count().collect()}
    if any(n is None or not 0 < n <= size for n in counts):
        raise ValueError(f"lengths must be between 1 and {size}")
    ranges: dict[int, list[tuple[int, int, int, int]]] = {n: [] for n in counts}
    placed, sequence = dict.fromkeys(counts, 0), 0
    for often, lengths in pack_histogram(counts, size):
        at = 0
        for n in lengths:
            ranges[n].append((placed[n], sequence, at, often))
            placed[n] += often
            at += n
        sequence += often
    sent = df.sparkSession.sparkContext.broadcast({n: np.array(r, np.int64).T for n, r in ranges.items()})

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        n, rank, out = lengths.to_numpy(), ranks.to_numpy(), np.empty((2, len(lengths)), np.int64)
        for one in np.unique(n):
            rows = np.flatnonzero(n == one)
            first, sequence, at, _ = sent.value[one]
            k = np.searchsorted(first, rank[rows], "right") - 1
            out[:, rows] = sequence[k] + rank[rows] - first[k], at[k]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    return (gapless_rank(df, [length], order, "length_rank")
            .withColumn("placed", place(F.col(length), F.col("length_rank")))
            .withColumns({"sequence_id": F.col("placed.sequence_id"), "offset": F.col("placed.offset")})
            .drop("placed", "length_rank"))


def pack_documents(df: DataFrame, key: str, text: str, tokenizer: tuple[str, str], end_id: int, size: int) -> DataFrame:
    """``token_pieces`` with the CRC-32 of each piece's ids in their place, and the
    sequence and offset where :func:`pack_rows` puts each piece."""
    pieces = (token_pieces(df, key, text, tokenizer, end_id, size)
              .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return pack_rows(settle(pieces, "pieces"), "length", [key, "start", "ids_crc32", "doc_tokens"], size)
