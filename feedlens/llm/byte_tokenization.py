"""Encode and decode whole texts with a byte-level BPE tokenizer given as a table of ranks.

Token sequences are joined like numbers in a sum: a long text is cut in halves until they are short,
the halves are encoded, and neighbours are joined on the way up. Only tokens near the seam can
change, so a window around it is encoded again, and grows until its outer tokens equal those that both
sides already have. Two facts prove that everything outside is then final:

- the split pattern reads from left to right, and where a match ends follows from any of its characters
  alone, except next to an apostrophe, so no window begins or meets a side there;
- tokens are the encoding of a match if and only if every two neighbours among them are
  the encoding of their own bytes.

Decoding joins the bytes of both halves.
"""

from __future__ import annotations

import base64
import os
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from feedlens.llm.tables import add_columns, read_table, share

# The tokenizer's split pattern: contractions, then words, numbers and marks with a space before, then spaces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 16_384
LEAF_TOKENS = 8192
WINDOW_TOKENS = 8
LONGEST_CONTRACTION = 3


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class TreeTokenizer:
    """Exact encoding and decoding of texts of any length, half by half."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf_bytes: int = LEAF_BYTES):
        import tiktoken

        self.tokens = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.sizes = {number: len(token) for token, number in ranks.items()}
        self.leaf = leaf_bytes

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a text; a null has none."""
        if not text:
            return []
        if len(text) * 4 <= self.leaf:
            return self.tokens.encode_ordinary(text)
        data = text.encode()
        return self._encode(data, 0, len(data))

    def _encode(self, data: bytes, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.tokens.encode_ordinary(data[start:end].decode())
        middle = (start + end) // 2
        while not _is_character(data, middle):
            middle -= 1
        return self._join(data, (start, middle, end), self._encode(data, start, middle), self._encode(data, middle, end))

    def _join(self, data: bytes, bounds: tuple[int, int, int], left: list[int], right: list[int]) -> list[int]:
        start, seam, end = bounds
        reach = WINDOW_TOKENS
        while True:
            before, after = left[-reach:], right[:reach]
            begins = list(accumulate((self.sizes[t] for t in before[:-1]), initial=seam - sum(self.sizes[t] for t in before)))
            ends = list(accumulate(self.sizes[t] for t in after))
            # the window: from the first fit token of the left side to the last whole character of the right side
            first = 0 if begins[0] == start else next((i for i, at in enumerate(begins) if _is_fit(data, at)), None)
            last = next((e for e in reversed(ends) if seam + e == end or _is_character(data, seam + e)), None)
            if first is not None and last is not None:
                begin, stop = begins[first], seam + last
                window = self.tokens.encode_ordinary(data[begin:stop].decode())
                if begin == start or window[0] == before[first]:
                    kept = left[:len(left) - len(before) + first]
                    if stop == end:
                        return kept + window
                    meeting = self._meet(data, window, begin, dict(zip([seam] + [seam + e for e in ends], range(len(after)))),
                                         after, stop)
                    if meeting:
                        return kept + window[:meeting[0]] + right[meeting[1]:]
            reach *= 2

    def _meet(self, data: bytes, window: list[int], at: int, starts: dict[int, int], after: list[int],
              stop: int) -> tuple[int, int] | None:
        """Places in the window and in the right side of a token that both have, away from the window's end."""
        for place, token in enumerate(window):
            other = starts.get(at)
            if (other is not None and after[other] == token and _is_fit(data, at)
                    and at + self.sizes[token] + LONGEST_CONTRACTION <= stop):
                return place, other
            at += self.sizes[token]
        return None

    def decode(self, ids: list[int] | None) -> bytes:
        """Bytes of a sequence of token ids; a null has none."""
        if not ids or len(ids) <= LEAF_TOKENS:
            return self.tokens.decode_bytes(ids or [])
        return self.decode(ids[:len(ids) // 2]) + self.decode(ids[len(ids) // 2:])


def _is_character(data: bytes, at: int) -> bool:
    return data[at] & 0xC0 != 0x80


def _is_fit(data: bytes, at: int) -> bool:
    """True where a character begins and no contraction can lie across."""
    return _is_character(data, at) and b"'" not in data[max(at - LONGEST_CONTRACTION + 1, 0):at + 1]


def with_byte_tokens(df: DataFrame, ranks: dict[bytes, int], text: str = "text", output: str = "token_ids",
                     decoded: str | None = None) -> DataFrame:
    """``df`` with the token ids of each whole text as an array of integers.

    ``decoded`` names a further column for the bytes that these ids give back, as a check of the round trip.
    Null and empty texts have no tokens. Columns of these names are replaced.
    """
    shared = share(df.sparkSession, ranks)

    def kernel():
        tokenizer = TreeTokenizer(shared())

        def encode(texts: list) -> list:
            ids = [tokenizer.encode(t) for t in texts]
            return [ids, [tokenizer.decode(i) for i in ids]] if decoded else [ids]
        return encode

    fields = [StructField(output, ArrayType(IntegerType()))] + ([StructField(decoded, BinaryType())] if decoded else [])
    return add_columns(df, text, fields, kernel)


def with_decoded_bytes(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``df`` with the bytes that each array of token ids stands for; a null or empty array has none.

    They are UTF-8 if the ids come from a whole text. A column of that name is replaced.
    """
    shared = share(df.sparkSession, ranks)

    def kernel():
        tokenizer = TreeTokenizer(shared())
        return lambda rows: [[tokenizer.decode(r) for r in rows]]

    return add_columns(df, ids, [StructField(output, BinaryType())], kernel)


def byte_tokenized_documents(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes decoded from them.

    ``ranks_path`` defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder that the environment
    variable TOKENIZER_DIR names. Returns doc_id, n_tokens, ids_sha256 (of the decimal ids, joined
    by commas) and decoded_sha256.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = read_ranks(file.read())
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return with_byte_tokens(documents, ranks, decoded="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
