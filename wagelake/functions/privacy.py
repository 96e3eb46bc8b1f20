"""Hashing expressions for masking PII.

Hashing is pseudonymisation, not anonymisation: without a secret salt, common names can be recovered
with a dictionary attack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelake.functions.text import to_column, is_full_match

# PII columns that are stored in the lake only as hashes.
MASKED_COLUMNS = ("lastname", "email")


def digest(value: Column | str, salt: str = "") -> Column:
    """Return the SHA-256 hex digest of ``salt + value``, without normalising the value. Preserves nulls."""
    return F.sha2(F.concat(F.lit(salt), to_column(value).cast("string")), 256)


def is_clear(value: Column | str) -> Column:
    """Check whether a value is unmasked: non-null and not a lowercase hex digest. Never returns null."""
    return to_column(value).isNotNull() & ~is_full_match(value, "[0-9a-f]{64}")


def digest_once(value: Column | str) -> Column:
    """Hash unmasked values and leave existing digests unchanged, so that remasking is idempotent."""
    return F.when(is_clear(value), digest(value)).otherwise(to_column(value))
