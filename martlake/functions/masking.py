"""Column expressions that hide who a row is about."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BLOCK = 64  # bytes that SHA-256 takes at once


def keyed_token(spark: SparkSession, value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of the value's text under `secret`, in lower-case hex; NULL stays NULL.

    Without the secret nobody can find a value by hashing all candidates. The secret reaches the
    tasks through a one-row table, so it stands in no plan, and thus in no event log.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    pads = spark.createDataFrame([(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner binary, outer binary")
    first = F.sha2(F.concat(pads.select("inner").scalar(), value.cast("string").cast("binary")), 256)
    return F.sha2(F.concat(pads.select("outer").scalar(), F.unhex(first)), 256)


def masked_email(email: Column) -> Column:
    """The first character and a fixed rest."""
    return F.concat(F.substring(email, 1, 1), F.lit("XXX@XXXX.com"))


def masked_phone(phone: Column) -> Column:
    """The last four digits behind fixed ones."""
    return F.concat(F.lit("XXX-XXX-"), F.right(phone, F.lit(4)))
