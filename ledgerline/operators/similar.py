"""Join texts that are one edit apart, without comparing all of them.

Deleting one character at the place of the edit makes both texts equal, or one
equal to the other.  So each text is joined by the hashes of itself and of all
its versions with one character less.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _versions(text: Column) -> Column:
    """Hashes of the text, which comes first, and of all texts that result from deleting one character (code point)."""
    n = F.char_length(text)
    # Deleting any character of a run of equal ones gives the same text, so only the last of each run is deleted.
    places = F.filter(F.sequence(F.lit(0), n), lambda i: (i == 0) | (F.substring(text, i, F.lit(1)) != F.substring(text, i + 1, F.lit(1))))
    shorter = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, n))
    return F.transform(places, lambda i: F.xxhash64(F.when(i == 0, text).otherwise(shorter(i))))


def join_one_edit_apart(left: DataFrame, right: DataFrame, left_text: str, right_text: str, on: Sequence[str]) -> DataFrame:
    """Pairs whose texts differ by at most one inserted, removed or replaced character.

    The columns ``on`` must be equal too, and also spread the work.  Rows
    without a text have no partner; all other column names must differ.
    """
    on = list(on)
    # Texts are only taken apart where the other table has the same values at all.
    right = right.join(left.select(*on).distinct(), on, "left_semi")
    a = left.select("*", F.posexplode(_versions(F.col(left_text))).alias("_deleted", "_version"))
    b = right.select("*", F.explode(_versions(F.col(right_text))).alias("_version"))
    # Versions are many times the rows that they come from, so neither side is ever sent whole to every task.
    pairs = a.join(b.hint("merge"), [*on, "_version"])
    # Equal texts meet in all their versions and count in the first; others that are one edit apart share only one.
    once = (F.col(left_text) != F.col(right_text)) | (F.col("_deleted") == 0)
    return pairs.filter(once & (F.levenshtein(left_text, right_text, 1) >= 0)).drop("_deleted", "_version")
