"""Column expressions over whole texts, shared by the corpus operators."""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def blanks_only(text: Column) -> Column:
    """``text`` with tab, line feed, vertical tab, form feed and carriage return made blanks.

    Plain replacements and a one-character split run several times faster
    than the same thing with a pattern.
    """
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\v\f\r", F.coalesce(text, F.lit("")))


def words(blank_text: Column) -> Column:
    """The words of a text from :func:`blanks_only`: maximal runs without a blank."""
    return F.array_remove(F.split(blank_text, " "), "")


def without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c)), characters, text)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside a lambda is computed again for each element; one
    bound as a lambda's argument is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def kept(key, make):
    """``make()``, kept for as long as this Python process lives.

    Functions that travel to the executors get new module globals with each
    task, so what is slow to build can't be kept there.
    """
    store = sys.__dict__.setdefault("_staffline_kept", {})
    if key not in store:
        store[key] = make()
    return store[key]


def long_text_chunks(docs: DataFrame, text: str, chunk: int, overlap: int) -> DataFrame:
    """The rows of ``docs`` whose text has over ``chunk`` characters, one row per chunk.

    ``row`` numbers the rows, ``keep`` has their other columns, ``k`` counts
    the chunks from 0, and ``part`` has the chunk with up to ``overlap``
    characters of the next. The chunks are dealt out anew, so that one long
    text is worked on by many tasks.
    """
    others = [c for c in docs.columns if c != text]
    # The lone flag keeps the struct valid when there are no other columns; no table has a column without a name.
    rows = docs.filter(F.length(text) > chunk).select(
        F.monotonically_increasing_id().alias("row"), F.struct(F.lit(True).alias(""), *others).alias("keep"), F.col(text).alias("_text"))
    starts = F.sequence(F.lit(0), F.length("_text") - 1, F.lit(chunk))
    return rows.select("row", "keep", "_text", F.posexplode(starts).alias("k", "at")).select(
        "row", "keep", "k", F.substr("_text", F.col("at") + 1, F.lit(chunk + overlap)).alias("part")).repartition("row", "k")
