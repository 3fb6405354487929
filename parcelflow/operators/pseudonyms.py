"""Pseudonyms for the ids that point to people, orders and sellers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSONAL_IDS = ("customer_id", "customer_unique_id", "order_id", "review_id", "seller_id")
PERSONAL_TEXTS = ("review_comment_title", "review_comment_message")
_BLOCK = 64


def pseudonym(value: Column, key: bytes) -> Column:
    """The first 128 bits of the value's HMAC-SHA256 as 32 lower-case hex characters; NULL stays NULL.

    A plain hash could be tested against a list of known ids. This one can't
    be worked out without the key.
    """
    padded = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.substring(F.sha2(F.concat(outer, digest), 256), 1, 32)


def pseudonymize(rows: DataFrame, key: bytes) -> DataFrame:
    """The rows with pseudonyms for personal ids and without review texts."""
    replaced = {c: pseudonym(F.col(c), key) for c in PERSONAL_IDS}
    replaced |= {c: F.lit(None).cast("string") for c in PERSONAL_TEXTS}
    return rows.select(*(replaced[c].alias(c) if c in replaced else F.col(c) for c in rows.columns))
