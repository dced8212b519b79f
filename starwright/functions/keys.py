"""Surrogate keys and row fingerprints."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key of each dimension's default member, referenced by unmatched fact rows.
DEFAULT_KEY = "NA"


def hash_key(*parts: Column | str) -> Column:
    """Return the hex MD5 of the parts concatenated as strings with no separator, or null if any part is null.

    Hash keys are deterministic and need no coordination between tasks. Parts should be strings,
    integers, decimals or timestamps, because engines format doubles differently.
    """
    columns = (F.col(part) if isinstance(part, str) else part for part in parts)
    return F.md5(F.concat(*(column.cast("string") for column in columns)))


def packed_key(name: str) -> Column:
    """Encode a key as binary, halving the shuffle size of hash keys. The encoding is collision-free.

    Only hash keys encode to 16 bytes. Keys under 16 bytes are unchanged, and all others get a one-byte prefix.
    """
    key = F.col(name)
    text_key = F.when(F.octet_length(key) < 16, key).otherwise(
        F.concat(F.lit(" "), key)
    )
    return F.when(key.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(key)).otherwise(
        text_key.cast("binary")
    )


def unpacked_key(name: str) -> Column:
    """Decode a `packed_key` value back to the original string key."""
    key, num_bytes = F.col(name), F.octet_length(name)
    text_key = F.when(num_bytes < 16, key).otherwise(F.substring(key, 2, num_bytes))
    return F.when(num_bytes == 16, F.lower(F.hex(key))).otherwise(
        text_key.cast("string")
    )


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 128-bit hash of the columns. Spark's hash functions skip nulls, so null flags are hashed too."""
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    return F.expr(f"struct(xxhash64(1, {hash_args}), xxhash64(2, {hash_args}))")
