"""Seeded pseudo-random numbers that do not depend on partitioning, row order or retries."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

HASH_BITS = 60


def seeded_hash(seed: int, salt: str, *cols: Column | str) -> Column:
    """Return a uniform integer below ``2 ** HASH_BITS`` from the leading bits of an MD5 digest.

    The digest input is ``seed:salt:col:...``, so any engine can reproduce it, and different salts
    give independent values for the same row.
    """
    digest = md5(concat_ws(":", lit(f"{seed}:{salt}"), *cols))
    return conv(substring(digest, 1, HASH_BITS // 4), 16, 10).cast("long")
