"""Deterministic, bounded-size sampling for model training."""

from pyspark.sql import Column, DataFrame

# Extra rows expected to pass the prefilter, on top of twice the sample size.
_OVERSAMPLE_ROWS = 100


def bottom_k_sample(df: DataFrame, hash_col: Column, k: int) -> DataFrame:
    """Return the `k` rows with the smallest `hash_col`, a 64-bit hash, in ascending order.

    Rows with hashes well above the expected cutoff are filtered out first. Otherwise every task
    would send its local bottom `k` rows to the single task that selects the sample.
    """
    fraction = (2 * k + _OVERSAMPLE_ROWS) / max(df.count(), 1)
    if fraction < 1:
        df = df.filter(hash_col < int((fraction - 0.5) * 2**64))
    return df.orderBy(hash_col).limit(k)
