"""Token counts, token files and packing against the tokenizers library run on whole texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casaflow.llm import packing, token_counts, token_files
from casaflow.llm.chunk_encoder import ChunkEncoder


def _ids(path, texts):
    return [Tokenizer.from_file(str(path)).encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_encoder_gives_the_ids_of_whole_texts(tokenizers_folder, odd_rows, name):
    texts = [t for _, t, _ in odd_rows]
    encoder = ChunkEncoder(str(tokenizers_folder / name), capacity=40)
    encoded = [list(np.frombuffer(ids, "<u4")) for ids in encoder.encode([t if t is None else t.encode() for t in texts])]
    assert encoded == _ids(tokenizers_folder / name, texts)


def test_token_counts(tokenizers_folder, odd_docs, odd_rows, no_docs):
    path = str(tokenizers_folder / "byte_bpe_50k.json")
    got = {r.doc_id: r for r in token_counts.count_tokens(odd_docs, path, 50).collect()}
    for (doc_id, text, _), ids in zip(odd_rows, _ids(path, [t for _, t, _ in odd_rows])):
        row = got[doc_id]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), len(ids), len(ids) > 50)
    assert token_counts.count_tokens(no_docs, path, 50).count() == 0


def test_token_counts_around_white_space(tokenizers_folder):
    path = str(tokenizers_folder / "byte_bpe_50k.json")
    counter = token_counts.TokenCounter(path, token_counts.whole_tokens(path), capacity=10)
    texts = ["a \n b", "a\n b", "a \n", "a  b", "\n a", " a", "a\t b\n\n c", "don't we'll", "a  b", "ſt İ ª x²", "\x1c a\x1c b"]
    assert [counter.count(t.encode()) for t in texts] == [len(i) for i in _ids(path, texts)]


def test_token_files_round_trip(spark, scratch, tokenizers_folder, odd_docs, odd_rows, no_docs):
    path = str(tokenizers_folder / "word_bpe_49k.json")
    folder = str(scratch / "token-files")
    index = token_files.write_token_files(odd_docs, path, 1, folder)
    records = token_files.read_token_files(index.orderBy(F.rand(3)), folder).join(token_files.file_starts(index), "file")
    start = 0
    rows = sorted(records.collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(odd_rows)
    for row, ids in zip(rows, _ids(path, [t for _, t, _ in odd_rows])):
        assert list(np.frombuffer(row.ids, "<u4")) == [*ids, 1]
        assert row.file_start + row.before == start
        start += row.n_tokens
    assert token_files.write_token_files(no_docs, path, 1, str(scratch / "none")).count() == 0


def test_damaged_records_are_found():
    record = token_files.frame(b"made-up body")
    assert token_files.unframe(record) == b"made-up body"
    for place in range(len(record)):
        with pytest.raises(ValueError):
            token_files.unframe(record[:place] + bytes([record[place] ^ 1]) + record[place + 1 :])


def test_packing_covers_every_id_once(tokenizers_folder, odd_docs, odd_rows, no_docs):
    path = str(tokenizers_folder / "word_bpe_49k.json")
    pieces = packing.pack_documents(odd_docs, path, end_id=2, length=64).cache()
    rows = pieces.collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(row.ids) and len(row.ids) == 4 * row.length
        by_doc.setdefault(row.doc_id, []).append((row.start, row.ids, row.doc_tokens))
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for (doc_id, _, _), ids in zip(odd_rows, _ids(path, [t for _, t, _ in odd_rows])):
        joined = b"".join(own for _, own, _ in sorted(by_doc[doc_id]))
        assert list(np.frombuffer(joined, "<u4")) == [*ids, 2] and by_doc[doc_id][0][2] == len(ids) + 1
    ends = []
    for sequence in sorted(by_sequence):
        place = 0
        for offset, length in sorted(by_sequence[sequence]):
            assert offset == place
            place += length
        ends.append(place)
    assert sorted(by_sequence) == list(range(len(ends))) and set(ends[:-1]) == {64} and 0 < ends[-1] <= 64
    for row in packing.packed_sequences(pieces).collect():
        own = sorted((r.offset, r.ids) for r in rows if r.sequence_id == row.sequence_id)
        assert row.ids == b"".join(ids for _, ids in own) and row.n_tokens == ends[row.sequence_id]
    assert packing.pack_documents(no_docs, path, end_id=2).count() == 0
