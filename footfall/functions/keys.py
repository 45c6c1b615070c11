"""Surrogate keys and pseudonymization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_FUNCTIONS = {"sha1": F.sha1, "sha256": lambda text: F.sha2(text, 256)}


def key_text() -> Column:
    """Return the natural key ``session_id:user_id:device_type``, or null if any part is null.

    Clients reuse session ids across users and devices, so all three are needed to identify a session.
    """
    separator = F.lit(":")
    return F.concat("session_id", separator, "user_id", separator, "device_type")


def session_key(algorithm: str = "sha256") -> Column:
    """Return the hex digest of :func:`key_text`, using ``"sha256"`` or ``"sha1"``."""
    return _HASH_FUNCTIONS[algorithm](key_text())


def pseudonymize(value: Column | str, salt: str) -> Column:
    """Pseudonymize a value as the SHA-256 hex digest of ``salt:value``."""
    return F.sha2(F.concat(F.lit(f"{salt}:"), value), 256)
