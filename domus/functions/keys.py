"""Surrogate keys for dimension rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks a NULL part of a composite key; no length-prefixed value can look like it.
NULL_PART = "~"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_payload(*cols) -> Column:
    """An injective text encoding of the parts: each is length-prefixed, NULL has its own marker.

    ``('a', NULL, 'b')`` and ``('a', 'b', NULL)`` encode differently, unlike a
    hash that simply skips NULL inputs.
    """
    parts = [F.coalesce(F.concat(F.length(_col(c)).cast("string"), F.lit(":"), _col(c)),
                        F.lit(NULL_PART)) for c in cols]
    return F.concat_ws("|", *parts)


def surrogate_key(*cols) -> Column:
    """A stable 64-bit key determined only by the parts' values.

    The same values give the same key in every run and on any data; the 64-bit
    hash of an injective encoding makes collisions vanishingly rare.
    """
    return F.xxhash64(key_payload(*cols))
