"""Pseudonymization using keyed hashes."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# HMAC-SHA-256 block size and inner/outer key padding bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(spark: SparkSession, text: Column, secret: str) -> Column:
    """Compute the hex-encoded HMAC-SHA-256 of a string column using Spark built-in functions.

    The key is passed through a scalar subquery. A literal would leak it into query plans, and
    from there into event logs and error messages.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK_BYTES, b"\0")
    pads = [bytes(byte ^ pad for byte in key) for pad in (_INNER_PAD, _OUTER_PAD)]
    pads_subquery = spark.createDataFrame(pa.table({"pads": [pads]})).scalar()
    inner_digest = F.unhex(F.sha2(F.concat(pads_subquery[0], text.cast("binary")), 256))
    return F.sha2(F.concat(pads_subquery[1], inner_digest), 256)
