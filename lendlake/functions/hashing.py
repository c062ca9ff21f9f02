"""HMACs and deterministic UUIDs using Spark's built-in SHA-256."""

import hashlib

from lendlake.functions.sql import literal

# Block size and padding bytes of HMAC-SHA256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(message: str, secret: str) -> str:
    """Compute the lowercase hex HMAC-SHA256 of a string's UTF-8 bytes; null for null input."""
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK_BYTES, b"\0")
    inner = literal(bytes(byte ^ _INNER_PAD for byte in key))
    outer = literal(bytes(byte ^ _OUTER_PAD for byte in key))
    return f"sha2(concat({outer}, unhex(sha2(concat({inner}, binary({message})), 256))), 256)"


def derived_uuid(namespace: str, name: str) -> str:
    """Generate a deterministic version 8 UUID, so retried tasks assign the same id."""
    digest = f"sha2(concat({literal(namespace + ':')}, {name}), 256)"
    return f"regexp_replace({digest}, '^(.{{8}})(.{{4}})(...)(...)(.{{12}}).*', '$1-$2-8$3-a$4-$5')"
