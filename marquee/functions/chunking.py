"""Word-aware splitting of long descriptions into overlapping chunks.

Greedy packing is sequential within one text, so it runs as a small Python
helper inside an Arrow-batched pandas UDF; Spark distributes the texts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_SIZE = 500
CHUNK_OVERLAP = 100


def split_text(text: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> list[str]:
    """Pack whitespace-separated words greedily into chunks of at most ``size``
    characters, joined by single spaces.  Each next chunk restarts with the
    longest run of the previous chunk's trailing words that fits in
    ``overlap`` characters (shortened if the next word would not fit); a word
    longer than ``size`` is cut into ``size``-character pieces."""
    words: list[str] = []
    for w in text.split():
        if len(w) > size:
            words.extend(w[i:i + size] for i in range(0, len(w), size))
        else:
            words.append(w)
    chunks: list[str] = []
    cur: list[str] = []
    cur_len = 0
    for w in words:
        if cur and cur_len + 1 + len(w) > size:
            chunks.append(" ".join(cur))
            keep, keep_len = [], 0
            for x in reversed(cur):
                new_len = len(x) if not keep else keep_len + 1 + len(x)
                if new_len > overlap:
                    break
                keep.insert(0, x)
                keep_len = new_len
            cur, cur_len = keep, keep_len
            while cur and cur_len + 1 + len(w) > size:
                dropped = cur.pop(0)
                cur_len = 0 if not cur else cur_len - len(dropped) - 1
        cur_len = len(w) if not cur else cur_len + 1 + len(w)
        cur.append(w)
    if cur:
        chunks.append(" ".join(cur))
    return chunks


def chunk_text(text: Column | str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> Column:
    """``array<string>`` of chunks; null or empty text gives an empty array."""
    @F.pandas_udf("array<string>")
    def _chunks(s: pd.Series) -> pd.Series:
        return s.map(lambda t: split_text(t, size, overlap) if isinstance(t, str) and t else [])

    text = F.col(text) if isinstance(text, str) else text
    return _chunks(text)
