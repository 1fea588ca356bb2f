"""Column functions for morphology class strings and file names.

Class codes carry optional one-letter flags in parentheses, such as ``(r)``
for a ring or ``(m)`` for a merger.  A class "is flagged" when it contains an
opening parenthesis, exactly one character and a closing parenthesis; a
double-letter group such as ``(rr)`` is not a flag.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character (any character, line breaks included) inside parentheses.
FLAG_REGEX = r"(?s)\(.\)"


def is_flagged(cls: Column) -> Column:
    """True when the class carries a one-character flag; null for a null class."""
    return cls.rlike(FLAG_REGEX)


def contains_all(cls: Column, substrings: tuple[str, ...]) -> Column:
    """True when every literal substring occurs in the class (case-sensitive)."""
    cond = F.lit(True)
    for text in substrings:
        cond = cond & cls.contains(F.lit(text))
    return cond


@dataclass(frozen=True)
class Rule:
    """A relabelling rule: rows whose class contains ``pattern`` and every
    string in ``also`` get ``label``.  Flagged classes are dropped, except
    for the merger-flag rule whose pattern is ``(m)`` itself."""

    pattern: str
    label: str
    also: tuple[str, ...] = ()

    @property
    def keeps_flagged(self) -> bool:
        return self.pattern == "(m)"

    def matches(self, cls: Column) -> Column:
        cond = contains_all(cls, (self.pattern, *self.also))
        if not self.keeps_flagged:
            cond = cond & ~is_flagged(cls)
        return F.coalesce(cond, F.lit(False))


# Barred spirals by arm count: the class contains "SB" and the digit 1..4.
BARRED_ARM_RULES = tuple(Rule(str(n), f"SB{n}", ("SB",)) for n in range(1, 5))


def file_name(path: Column) -> Column:
    """Last segment of a path, after the final ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def asset_id_from_name(name: Column, ext: str = "jpg") -> Column:
    """The integer id named by ``<digits>.<ext>``, or null for any other name
    (including ids too large for 64 bits)."""
    digits = F.regexp_extract(name, rf"^([0-9]+)\.{ext}$", 1)
    return F.when(name.rlike(rf"^[0-9]+\.{ext}$"), digits.try_cast("bigint"))


def is_file_of(name: Column, asset_id: Column, ext: str = "jpg") -> Column:
    """Whether ``name`` is exactly ``<asset_id>.ext``, without leading zeros."""
    return name == F.concat(asset_id.cast("string"), F.lit(f".{ext}"))


def asset_path(root: str, folder: Column, asset_id: Column, ext: str = "png") -> Column:
    """``root/folder/<asset_id>.ext`` joined as plain text, without escaping."""
    return F.concat_ws("/", F.lit(root), folder,
                       F.concat(asset_id.cast("string"), F.lit(f".{ext}")))
