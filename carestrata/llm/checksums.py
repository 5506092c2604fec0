"""Checksum and format validators that distinguish real credentials from false positives."""

import base64
import hashlib
import json
import string
import zlib

# Encoding alphabets, ordered by digit value.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Bech32 checksum generator coefficients from BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32_suffix(token: str) -> bool:
    """Check whether the last six characters are the base62 CRC-32 of the payload after the first underscore."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], _BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(token: str) -> bool:
    """Check whether the last four decoded bytes match the first four of the payload's double SHA-256."""
    value = _decode_base_n(token, _BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def is_bech32(token: str) -> bool:
    """Check whether the last six characters are the Bech32 checksum of the human-readable part (HRP) and data."""
    hrp, _, data = token.lower().rpartition("1")
    values = [
        *(ord(char) >> 5 for char in hrp),
        0,
        *(ord(char) & 31 for char in hrp),
        *map(_BECH32.index, data),
    ]
    remainder = 1
    for value in values:
        top = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            if top >> bit & 1:
                remainder ^= term
    return remainder == 1


def has_signing_header(token: str) -> bool:
    """Check whether the segment before the first dot is a JWT header: an encoded JSON object with an ``alg`` key."""
    try:
        header = json.loads(base64.urlsafe_b64decode(token.partition(".")[0] + "=="))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value
