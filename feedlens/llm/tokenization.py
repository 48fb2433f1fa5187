"""Encode and decode whole texts with a word-level BPE tokenizer.

Such tokenizers drop white space, so a text is encoded run by run of other characters,
and each task remembers the runs it has met. A long run without white space is encoded
as a tree: its parts are encoded in parallel, and at each join a growing window around the
seam is encoded again until its tokens meet those of both sides. Neighbouring tokens
of a BPE encoding depend on each other only, so tokens that agree on both sides of the
seam make the joined encoding exact.
"""

from __future__ import annotations

import gc
import json
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from feedlens.llm.tables import add_columns, read_table, share

LEAF_CHARACTERS = 2048      # longest piece of a run that is encoded at once
REMEMBERED_RUNS = 400_000
REMEMBERED_CHARACTERS = 16_000_000
CLOSING_MARKS = ".,;:!?"
LAST_LATIN = "\xff"         # lower case maps letters up to here one to one
# control characters that Python takes for white space and the tokenizer does not
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class TreeEncoder:
    """Exact BPE encoding of one word of any length, from parts encoded in parallel."""

    def __init__(self, tokenizer, leaf: int = LEAF_CHARACTERS):
        from tokenizers import Tokenizer

        self.bare = Tokenizer(tokenizer.model)  # takes its whole input for one word
        self.leaf = leaf
        self.ending = tokenizer.model.end_of_word_suffix or ""

    def _tokens(self, encoding, start: int) -> list[tuple[int, int]]:
        """(id, end position) of an encoding that begins at ``start``."""
        out = []
        for token, number in zip(encoding.tokens, encoding.ids):
            start += len(token.removesuffix(self.ending) if self.ending else token)
            out.append((number, start))
        return out

    def encode(self, word: str) -> list[int]:
        cuts = list(range(0, len(word), self.leaf)) + [len(word)]
        leaves = self.bare.encode_batch([word[a:b] for a, b in zip(cuts, cuts[1:])])
        parts = [(a, self._tokens(e, a)) for a, e in zip(cuts, leaves)]
        while len(parts) > 1:
            pairs = [(parts[i], parts[i + 1]) for i in range(0, len(parts) - 1, 2)]
            parts = [(left[0], self._join(word, *left, right[1])) for left, right in pairs] + (
                parts[-1:] if len(parts) % 2 else [])
        return [number for number, _ in parts[0][1]]

    def _join(self, word: str, start: int, left: list, right: list) -> list:
        reach = 8
        while True:
            keep, skip = max(len(left) - reach, 0), min(reach, len(right))
            begin = left[keep - 1][1] if keep else start
            end = right[skip - 1][1]
            window = self._tokens(self.bare.encode(word[begin:end]), begin)
            # the last token of a window ends a word, which the text does not do there
            seam = left[-1][1]
            whole = skip == len(right)
            known = {} if whole else {token: i for i, token in enumerate(right[:skip])}
            starts = {seam} | {e for _, e in right[:skip]}
            meets = len(window) if whole else next(
                (i for i in range(len(window) - 2, 0, -1)
                 if window[i] in known and window[i - 1][1] in starts and window[i - 1][1] >= seam
                 and (known[window[i]] == 0 or right[known[window[i]] - 1][1] == window[i - 1][1])), 0)
            if meets and (not keep or (window[0] == left[keep] and len(window) > 1)):
                rest = [] if whole else right[known[window[meets]]:]
                return left[:keep] + window[:meets] + rest
            reach *= 2


class IdDecoder:
    """Text of packed token ids, as the tokenizer decodes them with special tokens kept."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        size = max(self.tokenizer.get_vocab(with_added_tokens=True).values(), default=-1) + 1
        # a tokenizer without a decoder joins the names of its tokens
        self.names = [self.tokenizer.id_to_token(i) for i in range(size)] if self.tokenizer.decoder is None else None

    def decode(self, packed: bytes | None) -> str:
        """An id that the tokenizer does not know gives nothing, as does a null."""
        ids = np.frombuffer(packed or b"", "<u4").tolist()
        if self.names is None:
            return self.tokenizer.decode(ids, skip_special_tokens=False)
        try:
            return " ".join([self.names[i] for i in ids])
        except (IndexError, TypeError):
            size = len(self.names)
            return " ".join([self.names[i] for i in ids if i < size and self.names[i] is not None])


class RunEncoder(dict):
    """Run of characters without white space to its ids as little-endian bytes."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.characters = 0     # of the runs remembered
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        a, b, both = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("ab", "c", " ab \n c "))
        if a + b != both:
            raise ValueError("the tokenizer keeps white space; only those that drop it are supported")
        added = [t["content"] for t in json.loads(definition).get("added_tokens") or []]
        self.added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.tree = TreeEncoder(self.tokenizer)
        self.words: dict[str, bytes] = {}
        # how the model spells the letters beyond ASCII
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else None
        self.letters = {c: spell(chr(c))[0][0] for c in range(128, ord(LAST_LATIN) + 1)
                        if chr(c).isalpha()} if spell else {}
        # true of tokenizers that ignore case and split marks from letters
        parts = [self.tokenizer.encode(t, add_special_tokens=False).tokens for t in ("Marks.,", ".,")]
        self.separable = parts[0] == [t.value for t in self.tokenizer.model.tokenize("marks")] + parts[1]

    def _long(self, run: str) -> list[int]:
        ids: list[int] = []
        for piece in self.added.split(run) if self.added else [run]:
            if self.added and self.added.fullmatch(piece):
                ids.append(self.tokenizer.token_to_id(piece))
            elif piece:
                plain = self.tokenizer.normalizer.normalize_str(piece) if self.tokenizer.normalizer else piece
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain):
                    ids += self.tree.encode(word)
        return ids

    def _word(self, word: str) -> bytes:
        """A run without closing marks; Latin letters go straight to the model in lower case."""
        letters = self.separable and word.isalpha() and max(word) <= LAST_LATIN
        key = word.lower() if letters else word
        found = self.words.get(key)
        if found is None:
            ids = ([t.id for t in self.tokenizer.model.tokenize(key.translate(self.letters))] if letters
                   else self.tokenizer.encode(word, add_special_tokens=False).ids)
            found = self.words[key] = np.array(ids, "<u4").tobytes()
        return found

    def __missing__(self, run: str) -> bytes:
        if len(run) > LEAF_CHARACTERS:
            return np.array(self._long(run), "<u4").tobytes()
        word = run.rstrip(CLOSING_MARKS)
        if self.separable and word and len(word) < len(run) and word[-1].lower().isalpha():
            result = self._word(word) + self._word(run[len(word):])
        else:
            result = self._word(run)
        self[run] = result
        self.characters += len(run)
        return result

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; a null is an empty text."""
        if not text:
            return b""
        if len(self) >= REMEMBERED_RUNS or self.characters >= REMEMBERED_CHARACTERS:
            self.clear()
            self.words.clear()
            self.characters = 0
        runs = [r for r in SPACES.split(text) if r] if SEPARATOR_CONTROLS.search(text) else text.split()
        return b"".join([self[r] for r in runs])


def with_tokens(df: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``df`` with n_tokens, token_ids (packed little-endian unsigned 32-bit numbers) and decoded_text.

    ``definition`` is the JSON text of a tokenizer that drops white space. The text is decoded from
    the ids, as a check of the round trip. Null texts count as empty and have no tokens. Columns of
    these names are replaced.
    """
    shared = share(df.sparkSession, definition)

    def kernel():
        gc.disable()  # millions of remembered runs hold no cycles, and looking for some takes long
        encoder, decoder = RunEncoder(shared()), IdDecoder(shared())

        def encode(texts: list) -> list:
            ids = [encoder.encode(t) for t in texts]
            return [[len(i) // 4 for i in ids], ids, [decoder.decode(i) for i in ids]]
        return encode

    return add_columns(df, text, [StructField("n_tokens", LongType()), StructField("token_ids", BinaryType()),
                                  StructField("decoded_text", StringType())], kernel)


def with_decoded_text(df: DataFrame, definition: str, ids: str = "token_ids", output: str = "decoded_text") -> DataFrame:
    """``df`` with the text of its packed token ids; null and empty ids give an empty text.

    A column of that name is replaced.
    """
    shared = share(df.sparkSession, definition)

    def kernel():
        decoder = IdDecoder(shared())
        return lambda rows: [[decoder.decode(r) for r in rows]]

    return add_columns(df, ids, [StructField(output, StringType())], kernel)


def document_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens and token_ids of every document, with the SHA-256 digests of its ids and decoded text."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    return with_tokens(documents.select("doc_id", "text"), definition).select(
        "doc_id", "n_tokens", "token_ids", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    import os

    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return document_tokens(read_table(spark, folder, "documents"), path).drop("token_ids")
