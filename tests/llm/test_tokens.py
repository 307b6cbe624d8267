"""Token ids, their files, packing and byte-level BPE against the public libraries."""

import base64
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from corpora import corpus, odd_rows, texts
from zonepulse.llm import byte_bpe, packing, token_coder, token_files
from zonepulse.llm.tokenizing import WordTokenizer, tokenizer_path

WORD_BPE = tokenizer_path("word_bpe_49k.json")
RANKS = tokenizer_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain_ids():
    model = Tokenizer.from_file(WORD_BPE)
    return [model.encode(t or "", add_special_tokens=False).ids for t in texts()]


def test_words_encoded_once_equal_whole_texts(plain_ids):
    model = WordTokenizer(WORD_BPE)
    for _ in range(2):
        ids, bounds = model.encode(pa.array(texts() + [model.mark]), 2)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])][:-1] == [i + [2] for i in plain_ids]


@pytest.mark.parametrize("n", [1, 2, 511, 1025, 40_000])
def test_coded_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (np.zeros(n, int), rng.integers(0, 50_000, n), rng.zipf(1.3, n) % 900, np.arange(n) % 7, np.full(n, 2**20)):
        assert (token_coder.decode_block(token_coder.encode_block(ids)) == ids).all()


def test_repetitive_ids_shrink_and_damage_is_noticed():
    block = token_coder.encode_block(np.tile(np.random.default_rng(1).integers(0, 40_000, 50), 2000))
    assert len(block) < 100_000 * 16 / 8 / 3
    with pytest.raises(ValueError):
        token_coder.decode_block(block[:-9] + bytes([block[-9] ^ 1]) + block[-8:])


def test_token_files_keep_every_document_in_order(spark, tmp_path, plain_ids):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(corpus(spark), path, WORD_BPE, end_id=2, block_ids=3000)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == [i + [2] for i in plain_ids]
    assert [r.start for r in rows] == np.cumsum([0] + [len(i) + 1 for i in plain_ids])[:-1].tolist()


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(5)
    for window in (1, 7, 64):
        sizes = np.array([rng.randint(0, 3 * window) for _ in range(400)])
        pieces, used = packing.best_fit(sizes, window)
        rest = sorted((s % window for s in sizes.tolist() if s % window), reverse=True)
        room = []
        for size in rest:  # the plain form: look through all open windows
            fits = [r for r in room if r >= size]
            if fits:
                room.remove(min(fits))
            room.append((min(fits) if fits else window) - size)
        assert used == len(room) + int((sizes // window).sum())
        filled = np.zeros(used, int)
        for _, _, length, sequence, offset in sorted(pieces.tolist(), key=lambda p: (p[3], p[4])):
            assert filled[sequence] == offset
            filled[sequence] += length
        assert filled.max() <= window and sorted(window - filled[filled < window]) == sorted(r for r in room if r)
        assert (np.bincount(pieces[:, 0], pieces[:, 2], len(sizes)) == sizes).all()


def test_packed_pieces_hold_every_id_once(spark, plain_ids):
    found = {}
    for r in sorted(packing.pack_documents(corpus(spark), WORD_BPE, end_id=1, window=256, group_ids=2000).collect()):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.offset + len(ids) <= 256
        found[r.doc_id] += ids
    assert found == {i: ids + [1] for i, ids in enumerate(plain_ids)}


def test_byte_bpe_equals_tiktoken(spark):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    model = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    parts = ["a", " ", "  ", "\n", "é", " ", "　", "1", "²", "'s", "!!", "aaa", "漢字", "😀", " the", "\x1c", "\x85", "x" * 150, "ab" * 90, "<|endoftext|>"]
    values = texts() + ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(500)] + ["a" * 5000]
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(corpus(spark, values), RANKS), RANKS).collect()
    assert len(rows) == len(values)
    for r in rows:
        text = values[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == model.encode_ordinary(text) and bytes(r.body).decode() == text


def test_odd_and_empty_tables(spark, tmp_path):
    odd = odd_rows(spark)
    for name, docs, n in (("odd", odd, 7), ("none", odd.limit(0), 0)):
        token_files.write_token_files(docs, str(tmp_path / name), WORD_BPE, end_id=2)
        read = token_files.read_token_files(spark, str(tmp_path / name)).collect()
        assert len(read) == n and len({r.start for r in read}) == n
        assert packing.pack_documents(docs, WORD_BPE, end_id=1).count() == n
        assert byte_bpe.encode_texts(docs, RANKS).count() == n
    assert zlib.crc32(b"") == 0
