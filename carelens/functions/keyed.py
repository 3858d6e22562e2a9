"""Deterministic pseudorandom values derived from a secret, a purpose and a key.

Values come from hashing rather than a random number generator, so they are consistent across task retries, reruns
and tables without shared state.
"""

import hmac
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    timestamp_add,
    translate,
)

from carelens.functions.dates import time_literal

_MILLIS_PER_DAY = 86_400_000


def derive_key(secret: str, purpose: str) -> str:
    return hmac.new(secret.encode(), purpose.encode(), "sha256").hexdigest()


class KeyedRandom:
    """Derives pseudorandom values from a key column and a secret. Values for different purposes are independent."""

    def __init__(self, secret: str, key: Column):
        self._secret = secret
        self._key = key.cast("string")

    def digest(self, purpose: str) -> Column:
        """Return a 64-character hex digest. The query plan contains a per-purpose derived key, never the secret."""
        return sha2(concat(lit(derive_key(self._secret, purpose)), self._key), 256)

    def between(self, purpose: str, low: Column | int, high: Column | int) -> Column:
        """Return a uniformly distributed integer from `low` to `high` inclusive, or null if either bound is null."""
        hash_value = conv(substring(self.digest(purpose), 1, 15), 16, 10).cast("bigint")
        return pmod(hash_value, lit(high - low + 1)) + low

    def uuid(self, purpose: str) -> Column:
        """Return a lowercase version 4 UUID."""
        digest = self.digest(purpose)
        variant_digit = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
        return concat(
            digest.substr(1, 8),
            lit("-"),
            digest.substr(9, 4),
            lit("-4"),
            digest.substr(14, 3),
            lit("-"),
            variant_digit,
            digest.substr(18, 3),
            lit("-"),
            digest.substr(21, 12),
        )

    def time(self, purpose: str, start: date, days: int) -> Column:
        """Return a uniformly distributed, millisecond-precision timestamp in the `days` days from midnight on `start`."""
        offset_ms = self.between(purpose, 0, days * _MILLIS_PER_DAY - 1)
        return timestamp_add(
            "MILLISECOND", offset_ms, time_literal(datetime.combine(start, time()))
        )
