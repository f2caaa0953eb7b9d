"""Validate the checksums that issuers embed in their keys, to rule out false positives."""

from __future__ import annotations

import hashlib
import string
import zlib

# The alphabet of each encoding, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# Generator constants for the Bech32 checksum (BIP 173).
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def has_crc32_suffix(token: str) -> bool:
    """Check that ``prefix_<random><6 digits>`` ends in the base-62 CRC-32 of its random part."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def is_base58check(token: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    value = _decode_base_n(token, BASE58)
    leading_zeros = len(token) - len(token.lstrip(BASE58[0]))
    decoded = value.to_bytes(leading_zeros + (value.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(token: str) -> bool:
    """Check that ``<prefix>1<data>`` has a valid Bech32 checksum."""
    prefix, _, data = token.lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(character), 32) for character in prefix))
    checksum = 1
    for value in (*high_bits, 0, *low_bits, *map(BECH32.index, data)):
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, generator in enumerate(_BECH32_GENERATOR):
            if top_bits >> bit & 1:
                checksum ^= generator
    return checksum == 1
