"""Deterministic pseudorandom column expressions.

`rand(seed)` depends on partitioning. These expressions hash the seed, a salt and the row's key
instead, so results are reproducible across task retries and repartitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import element_at, lit, pmod, xxhash64

_FRACTION_STEPS = 2**53


@dataclass(frozen=True)
class DeterministicRandom:
    """Random values keyed by the `identity` columns. Different salts give independent values."""

    seed: int
    identity: Sequence[str]

    def bits(self, salt: str) -> Column:
        """Return a uniformly distributed 64-bit integer."""
        return xxhash64(lit(f"{self.seed}/{salt}"), *self.identity)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer from `low` to `high`, inclusive."""
        return pmod(self.bits(salt), lit(high - low + 1)) + low

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Return one of `options`, chosen with equal probability."""
        position = self.integer(salt, 1, len(options)).cast("int")
        return element_at(lit(list(options)), position)

    def fraction(self, salt: str) -> Column:
        """Return a uniformly distributed double in [0, 1)."""
        return self.integer(salt, 0, _FRACTION_STEPS - 1) / _FRACTION_STEPS

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.fraction(salt) < probability
