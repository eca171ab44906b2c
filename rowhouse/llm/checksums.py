"""Validate the checksums embedded in public credential formats to rule out false positives."""

from __future__ import annotations

import hashlib
import string
import zlib
from functools import reduce

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Bech32 checksum generator constants, from BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_crc32(token: str) -> bool:
    """Check whether a ``prefix_body`` token ends with the Base62 CRC-32 of the rest of its body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def has_base58_check(token: str) -> bool:
    """Check whether the last four bytes match the first four of the payload's double SHA-256.

    Assumes that the payload has no leading zero bytes.
    """
    value = _decode_base_n(token, BASE58)
    decoded = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def has_bech32_check(token: str) -> bool:
    prefix, _, data = token.lower().rpartition("1")
    expanded_prefix = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
    ]
    remainder = 1
    for value in [*expanded_prefix, *map(BECH32.index, data)]:
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
