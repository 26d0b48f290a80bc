"""Reproducible ids and choices for generated tables.

Values are hashes of ``(seed, field, row id)``, so they do not depend on how
rows are partitioned (``rand(seed)`` does).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from(seed: int, kind: str, i) -> Column:
    """A UUID-shaped id: the MD5 of ``"seed:kind:i"`` cut 8-4-4-4-12."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(kind), i.cast("string")))
    parts = [F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)]
    return F.concat_ws("-", *parts)


def pick(seed: int, field: str, i, n: int) -> Column:
    """A uniform choice in ``0 .. n-1`` from the first 32 bits of the MD5 of
    ``"seed:field:i"``."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), i.cast("string")))
    return F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint"), F.lit(n))


def choose(seed: int, field: str, i, values: tuple[str, ...]) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (pick(seed, field, i, len(values)) + 1).cast("int"))
