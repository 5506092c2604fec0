"""String expressions for names, ids and codes."""

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, sha2, translate, trim, unhex, upper, when

# Block size and inner and outer pad bytes of HMAC-SHA256 (RFC 2104).
_HMAC_BLOCK = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` with a space. Return null if either is null."""
    return concat("first_name", lit(" "), "last_name")


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and convert to uppercase for comparisons that ignore padding and case."""
    return upper(trim(text))


def normalize_text_or_null(text: Column | str) -> Column:
    """Apply :func:`normalize_text`, returning null for blank strings."""
    return when(trim(text) != "", normalize_text(text))


def normalized_diagnosis_code() -> Column:
    """Return ``diagnosis_code`` normalized to match the diagnosis lookup table, aliased as ``code``."""
    return normalize_text_or_null("diagnosis_code").alias("code")


def text_format_mask(text: Column | str) -> Column:
    """Trim spaces, then replace each ASCII digit with ``9`` and each ASCII letter with ``a``."""
    mask_chars = "9" * len(string.digits) + "a" * len(string.ascii_letters)
    return translate(trim(text), string.digits + string.ascii_letters, mask_chars)


def hmac_sha256(text: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``text`` using ``secret`` as the key. Nulls are preserved.

    The key is passed as data rather than as a literal to keep it out of query plans and event logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    if len(key) > _HMAC_BLOCK:
        key = hashlib.sha256(key).digest()

    def hash_with_key(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK, b"\0"))
        return sha2(concat(_hide_from_plan(padded_key), message), 256)

    return hash_with_key(
        _OUTER_PAD, unhex(hash_with_key(_INNER_PAD, text.cast("binary")))
    )


def _hide_from_plan(value: bytes) -> Column:
    """Return ``value`` as a scalar subquery on a local relation, built in the JVM so executors do not need Python."""
    spark = SparkSession.active()
    java_dataset = spark._jsparkSession.createDataset(
        [value], spark._jvm.org.apache.spark.sql.Encoders.BINARY()
    )
    return DataFrame(java_dataset.toDF(), spark).scalar()
