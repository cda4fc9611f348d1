"""Text encoders: a text Column in, an ``array<float>`` Column out.

An encoder is any callable ``Column -> Column``.  A neural sentence encoder is
plugged in as an (iterator) pandas UDF; the built-in default is a feature-
hashing encoder (Weinberger et al., 2009) that runs offline and is exactly
reproducible: token counts hashed into ``dim`` buckets with MD5.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

Encoder = Callable[[Column], Column]

DEFAULT_DIM = 384

# Tokens: maximal runs of Unicode letters (any L category) or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def hash_buckets(text: Column, dim: int = DEFAULT_DIM) -> Column:
    """Bucket of every token: the first 16 hex digits of its MD5, as an unsigned
    64-bit number, modulo ``dim``.  Computed on the JVM for each token."""
    tokens = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    return F.transform(tokens, lambda t: F.pmod(
        F.conv(F.substring(F.md5(t), 1, 16), 16, 10).cast("decimal(20,0)"),
        F.lit(dim)).cast("int"))


def _bincount_udf(dim: int):
    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def bincount(buckets: pa.Array) -> pa.Array:
        # One vectorised bincount per Arrow batch: value i of row r lands in
        # cell r * dim + bucket.  Null rows stay null.
        n = len(buckets)
        rows = buckets.value_parent_indices().to_numpy(zero_copy_only=False)
        vals = buckets.flatten().to_numpy(zero_copy_only=False)
        flat = np.bincount(rows.astype(np.int64) * dim + vals.astype(np.int64),
                           minlength=n * dim).astype(np.float32)
        offsets = pa.array(np.arange(0, (n + 1) * dim, dim, dtype=np.int32))
        return pa.ListArray.from_arrays(offsets, pa.array(flat), mask=buckets.is_null())
    return bincount


def hash_embed(text: Column | str, dim: int = DEFAULT_DIM) -> Column:
    """Feature-hashed token counts of ``text``; a text without tokens gives zeros."""
    text = F.col(text) if isinstance(text, str) else text
    return _bincount_udf(dim)(hash_buckets(text, dim))


def hashing_encoder(dim: int = DEFAULT_DIM) -> Encoder:
    return lambda c: hash_embed(c, dim)


def checked_embedding(vector: Column, dim: int = DEFAULT_DIM) -> Column:
    """``vector`` unchanged, failing the query when its length is not ``dim``."""
    return F.when(F.size(vector) == dim, vector).otherwise(
        F.raise_error(F.concat(F.lit(f"embedding dimension mismatch: expected {dim}, got "),
                               F.size(vector).cast("string"))))


def embed(text: Column | str, encoder: Encoder | None = None, dim: int = DEFAULT_DIM) -> Column:
    """Encode ``text`` with ``encoder`` (default: hashing) and check the dimension."""
    text = F.col(text) if isinstance(text, str) else text
    encoder = encoder or hashing_encoder(dim)
    return checked_embedding(encoder(text), dim)
