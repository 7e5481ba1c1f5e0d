"""Deterministic pseudorandom values that are stable across task retries and repartitioning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class SeededRandom:
    """Generates uniform pseudorandom values for the row identified by ``key``.

    Each value is a hash of the seed, a tag and the key. Different tags give independent values,
    and a row's values can be recomputed from its key without a join.
    """

    seed: int | str
    key: Column

    def integer(self, tag: str, low: int, high: int | Column) -> Column:
        """Return an integer between ``low`` and ``high``, inclusive."""
        hashed = F.xxhash64(F.lit(f"{self.seed}:{tag}"), self.key)
        return F.pmod(hashed, F.lit(high - low + 1)) + low

    def choice(self, tag: str, values: Sequence[str]) -> Column:
        """Return a random element of ``values``."""
        return F.get(
            F.lit(list(values)), self.integer(tag, 0, len(values) - 1).cast("int")
        )

    def uuid(self, tag: str) -> Column:
        """Return a lowercase UUID string in version 4 format, with 120 bits taken from the hash."""
        hex_digest = F.md5(
            F.concat(F.lit(f"{self.seed}:{tag}:"), self.key.cast("string"))
        )
        return F.regexp_replace(
            hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        )
