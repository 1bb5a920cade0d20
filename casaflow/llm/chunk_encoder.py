"""Token ids of whole texts, encoding each distinct chunk between white space once.

Tokenizers that drop white space, such as word-end BPE, encode every chunk
between two white spaces on its own, so a text's ids are its chunks' ids in a
row. Natural text repeats most chunks: a lookup replaces the merges.
"""

from __future__ import annotations

import json
import os
import re
import struct

from tokenizers import Tokenizer

PROBES = ("ab  cd\n\tef gh", "x 's it's  12 3!? é\u0301 \u0301e", " lead and trail ", "Word, ÉCOLE. straße; (a-, 12%")
#: Marks that the split pattern separates from a letter or digit before them.
MARKS = b".,;:!?%&*#$"
#: Words whose letters have one composed form and one lower case in every library.
LATIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")


class ChunkEncoder:
    """Encodes texts with the ``tokenizers`` file at ``path``, without special tokens added.

    ``capacity`` bounds the remembered chunks: half of it is the newest ones,
    the other half the generation before, from which chunks in use move over.
    A tokenizer that keeps white space in its tokens fails the probe at start
    and encodes whole texts instead, with the same ids.
    """

    def __init__(self, path: str, capacity: int = 1_600_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.capacity = capacity
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.plain = True
        self.by_chunk = all(
            self._whole(text) == b"".join(self._whole(chunk) for chunk in text.split()) for text in PROBES
        )
        self.plain = all(
            self._chunk(chunk.encode()) == self._whole(chunk) for text in PROBES for chunk in text.split()
        )

    def _whole(self, text: str) -> bytes:
        return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _merge(self, letters: str) -> bytes:
        """Ids of one lower-case word straight from the merges, past the normalizer and the splitter."""
        return _as_bytes([token.id for token in self.tokenizer.model.tokenize(letters)])

    def _chunk(self, chunk: bytes) -> bytes:
        if self.plain:
            if chunk.isalpha():  # ASCII letters only: their vocabulary letters are themselves
                return self._merge(chunk.lower().decode())
            word = chunk.rstrip(MARKS)
            if word != chunk and word[-1:].isalnum():
                return self._recall(word) + self._recall(chunk[len(word) :])
            text = chunk.decode()
            if LATIN.fullmatch(text):
                return self._merge(text.lower().encode().decode("latin-1").translate(BYTE_LETTERS))
        return self._whole(chunk.decode())

    def _recall(self, chunk: bytes) -> bytes:
        ids = self.known.get(chunk)
        if ids is None:
            ids = self.older.get(chunk)
            ids = self.known[chunk] = self._chunk(chunk) if ids is None else ids
        return ids

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Each UTF-8 text's ids as little-endian unsigned 32-bit integers; null gives none."""
        if not self.by_chunk:
            encoded = self.tokenizer.encode_batch_fast(
                [(text or b"").decode() for text in texts], add_special_tokens=False
            )
            return [_as_bytes(one.ids) for one in encoded]
        # bytes.split() cuts at space and \t\n\v\f\r only, which every tokenizer counts as white space
        chunks = [text.split() if text else [] for text in texts]
        if len(self.known) > self.capacity // 2:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        for chunk in set().union(*chunks).difference(known):
            ids = older.get(chunk)
            known[chunk] = self._chunk(chunk) if ids is None else ids
        find = self.known.__getitem__
        return [b"".join(map(find, own)) for own in chunks]


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(256 + k) for k, byte in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def id_width(path: str) -> int:
    """Bytes that hold any id of the tokenizer: 2 or 4."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    top = max([*data["model"]["vocab"].values(), *(token["id"] for token in data["added_tokens"])])
    return 2 if top < 1 << 16 else 4
