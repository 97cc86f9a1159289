"""Keys that stand for ids and can't be traced back without a secret."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def keyed_hash(value: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA256 of a text in hexadecimal digits, or null.

    Keys made for one ``purpose`` tell nothing about those of another.
    """
    key = hashlib.sha256(f"{purpose}:{secret}".encode()).digest().ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ mask for b in key)) for mask in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)
