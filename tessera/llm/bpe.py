"""Byte-pair encoding and decoding with a published vocabulary.

Text is first split into short words, which are encoded one by one.  A word's parts
are held as a list of boundaries beside the rank at which each part merges with
the next.  The lowest rank is looked for, its boundary deleted, and only the ranks
on both sides looked up again, until no neighbours merge.  Words repeat, so the ids
of each are kept for the next time.
"""

from __future__ import annotations

import heapq
import json
import sys
import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession, functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tessera.session import ship_package

#: How vocabularies of this kind split text into words: letters, digits, English
#: endings, other characters, and white space, of which the last goes with what follows.
WORDS = regex.compile(r" ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
#: Bytes of the longest word that is searched from end to end for each merge, and
#: words whose ids are held at once.
SHORT_WORD, HELD_WORDS = 256, 1 << 18
NO_MERGE = 1 << 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand
    for themselves, the others for the letters from number 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def recent_letters() -> frozenset[str]:
    """Letters and numbers so new to Unicode that libraries disagree on them."""
    known = regex.compile(r"[\p{L}\p{N}]")
    return frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn" and known.match(c))


class Vocabulary:
    """The merges and tokens of a ``tokenizers`` file with a byte-level BPE model.

    Files with settings that would change the ids (a normalizer, prefix spaces, dropout
    and the like) are refused."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, split, join = (spec[part] or {} for part in ("model", "pre_tokenizer", "decoder"))
        changes = [spec["normalizer"], split.get("add_prefix_space"), not split.get("use_regex"),
                   *(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")),
                   *(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))]
        if [part.get("type") for part in (model, split, join)] != ["BPE", "ByteLevel", "ByteLevel"] or any(changes):
            raise ValueError("the file is not a plain byte-level BPE vocabulary")
        letters, ids = byte_letters(), model["vocab"]
        self.ids = ids
        self.byte_ids = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda pair: pair[1])]
        # (left id, right id) -> the merge's rank, and by rank the id that it makes
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.made = [ids[a + b] for a, b in model["merges"]]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None
        self.held, self.splitter = WordIds(self), ByteLevel(add_prefix_space=False)

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        letters = byte_letters()
        return {k: bytes(letters[c] for c in token) for token, k in self.ids.items()} | {k: token.encode() for token, k in self.added.items()}

    @cached_property
    def recent(self) -> frozenset[str]:
        return recent_letters()

    def words(self, text: str) -> list[str]:
        """``text`` cut into the words that are encoded one by one.  Texts with recent letters
        are cut by the library that the vocabulary was made with."""
        if text.isascii() or self.recent.isdisjoint(text):
            return WORDS.findall(text)
        return [text[first:end] for _, (first, end) in self.splitter.pre_tokenize_str(text)]

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, unsigned 32-bit little-endian."""
        parts = self.marks.split(text) if self.marks else [text]
        return b"".join(self.added[part].to_bytes(4, "little") if k % 2 else b"".join(map(self.held.__getitem__, self.words(part)))
                        for k, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; ids without a token add nothing, and bytes that are no
        UTF-8 become replacement characters."""
        return b"".join([self.tokens.get(k, b"") for k in np.frombuffer(ids, "<u4").tolist()]).decode(errors="replace")


class WordIds(dict):
    """The ids of each word seen, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        parts = [self.vocabulary.byte_ids[b] for b in word.encode()]
        merge = merge_short if len(parts) <= SHORT_WORD else merge_long
        ids = np.array(merge(parts, self.vocabulary.ranks, self.vocabulary.made), "<u4").tobytes()
        if len(self) >= HELD_WORDS:
            self.clear()
        if len(parts) <= SHORT_WORD:
            self[word] = ids
        return ids


def merge_short(parts: list[int], ranks: dict, made: list[int]) -> list[int]:
    """Merge neighbours, lowest rank first and from the left, in one contiguous list."""
    look_up = ranks.get
    joins = [look_up(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
    while joins and (rank := min(joins)) != NO_MERGE:
        at = joins.index(rank)
        parts[at] = made[rank]
        del parts[at + 1], joins[at]
        if at:
            joins[at - 1] = look_up((parts[at - 1], parts[at]), NO_MERGE)
        if at < len(joins):
            joins[at] = look_up((parts[at], parts[at + 1]), NO_MERGE)
    return parts


def merge_long(parts: list[int], ranks: dict, made: list[int]) -> list[int]:
    """The same for words of any length: merges wait in a heap, and each part knows
    its neighbours, so that no merge costs a look at the whole word."""
    n = len(parts)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    waiting = [(ranks[pair], at) for at, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
    heapq.heapify(waiting)
    while waiting:
        rank, at = heapq.heappop(waiting)
        right = after[at]
        if parts[at] is None or right == n or ranks.get((parts[at], parts[right])) != rank:
            continue  # one of the two has merged since
        parts[at], parts[right], after[at] = made[rank], None, after[right]
        if after[at] < n:
            before[after[at]] = at
        for left, to in ((before[at], at), (at, after[at])):
            if left >= 0 and to < n and (parts[left], parts[to]) in ranks:
                heapq.heappush(waiting, (ranks[parts[left], parts[to]], left))
    return [part for part in parts if part is not None]


_VOCABULARIES: dict[str, Vocabulary] = {}


def _vocabulary(content: str) -> Vocabulary:
    """Built once in each process."""
    if content not in _VOCABULARIES:
        _VOCABULARIES[content] = Vocabulary(content)
    return _VOCABULARIES[content]


class Codec:
    """Column functions that encode and decode with the tokenizer file at ``path``,
    which is read on the driver."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        with open(path, encoding="utf-8") as file:
            self.content = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column | str) -> Column:
        """The ids of ``text`` as binary, unsigned 32-bit little-endian.  A null text has
        none; the vocabulary's added tokens in a text get their own ids."""
        content = self.content

        @F.pandas_udf("binary")
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            vocabulary = _vocabulary(content.value)
            for batch in batches:
                yield pd.Series([vocabulary.encode(text or "") for text in batch], dtype=object)

        return encoded(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of ``ids`` as :meth:`encode` gives them; null ids give an empty one."""
        content = self.content

        @F.pandas_udf("string")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            vocabulary = _vocabulary(content.value)
            for batch in batches:
                yield pd.Series([vocabulary.decode(held or b"") for held in batch], dtype=object)

        return decoded(ids)

    def round_trip(self, text: Column | str) -> Column:
        """``ids`` as :meth:`encode` gives them and the ``text`` that they decode to, in one pass
        through Python: half the worker processes that two functions would take."""
        content = self.content

        @F.pandas_udf("ids binary, text string")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            vocabulary = _vocabulary(content.value)
            for batch in batches:
                ids = [vocabulary.encode(text or "") for text in batch]
                yield pd.DataFrame({"ids": ids, "text": map(vocabulary.decode, ids)})

        return both(text)


def token_count(ids: Column | str) -> Column:
    """How many ids a binary column of them holds."""
    return (F.octet_length(ids) / 4).cast("long")
