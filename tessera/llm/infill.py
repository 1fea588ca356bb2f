"""Fill-in-the-middle samples: texts cut in three and put together in another order.

A text is cut between words, each with the white space before it.  One match
of a repeated group over the whole text keeps where every repetition ended, so the
number of words and any place to cut are read off the match.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, functions as F

from tessera.session import ship_package

#: Marks before the prefix, the suffix and the middle of a rearranged text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Per cent of the texts that are rearranged, and of those that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80

#: A word with the white space before it, or the white space at the end; possessive,
#: because no word has to be given back for the rest to match.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")


def cut_places(text: str, first: int, second: int) -> tuple[int, int, int]:
    """The number of units in ``text``, and the two places to cut it that the draws
    ``first`` and ``second`` choose: after 0 to all units each, smaller place first."""
    ends = UNITS.fullmatch(text).ends(1)
    low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    return len(ends), ends[low - 1] if low else 0, ends[high - 1] if high else 0


def rearrange(df: DataFrame, key: str, text: str, seed: int = 42) -> DataFrame:
    """Return ``key``, ``n`` (units of the text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (characters; null in plain texts), and ``output``.

    ``psm`` outputs hold prefix, suffix and middle, ``spm`` outputs the suffix first,
    each part after its mark.  ``plain`` outputs are the text as it is: those that
    the draw leaves alone, empty texts, and texts that hold a mark already.  All draws
    come from a hash of ``seed`` and the key.  A null text counts as empty and a null
    key as an empty string; rows with equal keys and texts get equal outputs."""
    ship_package(df.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    body = F.coalesce(F.col(text), F.lit(""))

    @F.pandas_udf("n long, low long, high long")
    def cut(texts: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(cut_places, texts, first, second), columns=["n", "low", "high"])

    plain = (body == "") | body.contains(PREFIX) | body.contains(SUFFIX) | body.contains(MIDDLE) | (draw(2) % 100 >= REARRANGED)
    rows = df.select(F.col(key).alias("row_key"), body.alias("body"), cut(body, draw(0), draw(1)).alias("cut"),
                     F.when(plain, "plain").when(draw(3) % 100 < SUFFIX_FIRST, "spm").otherwise("psm").alias("form"))
    low, high, whole = F.col("cut.low").cast("int"), F.col("cut.high").cast("int"), F.col("body")
    prefix = F.concat(F.lit(PREFIX), F.substring(whole, F.lit(1), low))
    middle = F.concat(F.lit(MIDDLE), F.substring(whole, low + 1, high - low))
    suffix = F.concat(F.lit(SUFFIX), F.substring(whole, high + 1, F.length(whole)))
    moved = F.col("form") != "plain"
    return rows.select(
        F.col("row_key").alias(key), F.col("cut.n").alias("n"), "form",
        F.when(moved, low.cast("long")).alias("prefix_chars"), F.when(moved, (high - low).cast("long")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(whole).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` made ``output`` from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = F.when(form == "plain", output)
    for name, places in order.items():
        text = text.when(form == name, F.concat(*[F.get(part, F.lit(k)) for k in places]))
    return text
