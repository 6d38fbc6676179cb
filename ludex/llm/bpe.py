"""Byte-level BPE encoding as a reduction over the halves of a text, and decoding up the same tree."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.columns import small_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a text, and bytes of one match of the pattern, that are encoded in one go.
LEAF, PIECE_LEAF = 1024, 512

# No match of the pattern goes on over a blank that follows a non-blank, whatever stands further off.
_STABLE = re.compile(r"(?<=\S)(?=[ \t\r\n])")


class TreeEncoder:
    """Encodes and decodes texts by the ranks of byte sequences ({bytes: id})."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token = {i: b for b, i in ranks.items()}
        self.pattern = regex.compile(PATTERN)

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        """The ids of text[start:end] by itself."""
        if end - start <= LEAF:
            return self.encoding.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Encode a window around the middle anew. It grows to both sides until it ends at stable places:
        what lies beyond them has the same matches with or without the other half."""
        width, low, high = 16, None, None
        while low is None or high is None:
            if low is None:
                found = [m.start() for m in _STABLE.finditer(text, max(start + 1, middle - width), min(end, middle + 1))]
                low = found[-1] if found else start if middle - width <= start else None
            if high is None:
                found = _STABLE.search(text, middle, min(end, middle + width))
                high = found.start() if found else end if middle + width >= end else None
            width *= 2
        if low < high:
            left = self._without(left, len(text[low:middle].encode()), last=True)
            right = self._without(right, len(text[middle:high].encode()), last=False)
        return left + self._window(text[low:high]) + right

    def _without(self, ids: list[int], n_bytes: int, last: bool) -> list[int]:
        """ids without those of the last or first n_bytes."""
        n = 0
        while n_bytes > 0:
            n += 1
            n_bytes -= len(self.token[ids[-n if last else n - 1]])
        return ids[:len(ids) - n] if last else ids[n:]

    def _window(self, text: str) -> list[int]:
        if len(text) <= LEAF:
            return self.encoding.encode_ordinary(text)
        return [i for m in self.pattern.finditer(text) for i in self._piece(m[0].encode())]

    def _piece(self, piece: bytes) -> list[int]:
        """One match of the pattern. Halves of a long one are joined by encoding a growing number of tokens
        at the seam anew, until the tokens next to the window would not merge with it: a sequence is the
        encoding of its bytes if every two neighbours are the encoding of theirs."""
        encode = self.encoding._encode_single_piece
        if len(piece) <= PIECE_LEAF:
            return encode(piece)
        half = len(piece) // 2
        left, right = self._piece(piece[:half]), self._piece(piece[half:])
        n = 4
        while True:
            a, b = min(n, len(left)), min(n, len(right))
            seam = b"".join(self.token[i] for i in (*left[-a:], *right[:b]))
            window = encode(seam) if len(seam) <= 2 * PIECE_LEAF or (a, b) != (len(left), len(right)) else encode(piece)
            if ((a == len(left) or self._stays(left[-a - 1], window[0]))
                    and (b == len(right) or self._stays(window[-1], right[b]))):
                return left[:-a] + window + right[b:]
            n *= 2

    def _stays(self, one: int, other: int) -> bool:
        return self.encoding._encode_single_piece(self.token[one] + self.token[other]) == [one, other]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF:
            return self.encoding.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@lru_cache(maxsize=2)
def encoder_of(rank_file: bytes) -> TreeEncoder:
    return TreeEncoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())})


def _shared_ranks(docs: DataFrame, ranks_path: str | None):
    """The vocabulary file, read by the driver and sent to the executors; its size doesn't depend on the corpus."""
    small_batches(docs)
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ids, the token ids of the text. A null or empty text has none; other columns stay as they are."""
    ranks = _shared_ranks(docs, ranks_path)

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        encoder = encoder_of(ranks.value)
        return pd.Series([np.array(encoder.encode(t or ""), np.int32) for t in texts], dtype="object")

    return docs.withColumn("ids", ids("text"))


def decode_ids(tokens: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add decoded, the bytes of ids. Null ids give no bytes."""
    ranks = _shared_ranks(tokens, ranks_path)

    @F.pandas_udf("binary")
    def decoded(rows: pd.Series) -> pd.Series:
        encoder = encoder_of(ranks.value)
        return pd.Series([encoder.decode([] if r is None else r.tolist()) for r in rows], dtype="object")

    return tokens.withColumn("decoded", decoded("ids"))


def token_report(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Number and checksum of each document's ids, and a checksum of what they decode to."""
    @F.pandas_udf("binary")
    def as_bytes(rows: pd.Series) -> pd.Series:
        return pd.Series([r.astype("<u4").tobytes() for r in rows], dtype="object")

    return decode_ids(encode_texts(docs.select("doc_id", "text"), ranks_path), ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(as_bytes("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
