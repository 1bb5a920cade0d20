"""Count the tokens of whole texts without encoding most of them.

Byte-level BPE splits a text into pre-tokens and merges each on its own. Most
pre-tokens are whole vocabulary entries, and nearly all of those encode as that
one token. :func:`whole_tokens` proves it once for every entry; pre-tokens on
its list count one by lookup, and only the rest goes through the merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casaflow.llm.chunk_encoder import BYTE_LETTERS
from casaflow.llm.tables import slices

#: The split pattern of byte-level BPE.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Letters and marks that every Unicode version classes alike; other chunks are left to the tokenizer.
COMMON = regex.compile(r"[\t\n\r\x20-\x7EÀ-ſ]*")


def open_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in the file, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary entries, as written in the vocabulary, that the merges turn into that one token."""
    model, tokenizer = {}, open_tokenizer(path)
    model = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(entry for entry in model if len(tokenizer.model.tokenize(entry)) == 1)


class TokenCounter:
    """Counts tokens; remembers each distinct chunk between two spaces.

    ``capacity`` bounds the memory as in :class:`~casaflow.llm.chunk_encoder.ChunkEncoder`.
    """

    def __init__(self, path: str, whole: frozenset[str], capacity: int = 1_000_000) -> None:
        self.tokenizer, self.whole, self.capacity = open_tokenizer(path), whole, capacity
        with open(path, encoding="utf-8") as file:
            self.special = [token["content"].encode() for token in json.load(file)["added_tokens"]]
        self.pattern = regex.compile(PATTERN)
        self.known: dict[bytes, int] = {}
        self.older: dict[bytes, int] = {}

    def _library(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _pieces(self, text: str) -> int:
        """Tokens of a text or part of one that starts and ends between pre-tokens."""
        if not COMMON.fullmatch(text):
            return self._library(text)
        count = 0
        for piece in self.pattern.findall(text):
            entry = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
            count += 1 if entry in self.whole else len(self.tokenizer.model.tokenize(entry))
        return count

    def count(self, text: bytes | None) -> int:
        """Tokens of one UTF-8 text; null has none."""
        if not text:
            return 0
        if any(special in text for special in self.special):
            return self._library(text.decode())
        if b"  " in text or text[-1:].isspace():
            return self._pieces(text.decode())  # a run of white space may span chunks
        # a single space always starts a pre-token, so the chunks' counts add up
        first, *rest = text.split(b" ")
        if len(self.known) > self.capacity // 2:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        for chunk in set(rest).difference(known):
            n = older.get(chunk)
            known[chunk] = self._pieces(f" {chunk.decode()}") if n is None else n
        return self._pieces(first.decode()) + sum(map(known.__getitem__, rest))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Bytes and tokens of each whole text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file, readable on every
    executor. Strings of special tokens inside a text count as the library
    counts them by default. A null or empty text has 0 tokens. Columns other
    than doc_id and text are ignored; repeated rows give repeated results.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))  # bounded by the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer, whole.value)
        for batch in batches:
            for rows in slices(batch, "text"):
                texts = rows.column("text").to_pylist()
                sizes = pa.array([len(text or b"") for text in texts], "int64")
                counts = pa.array([counter.count(text) for text in texts], "int64")
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sizes, counts], ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
