"""Packing and token files against the tokenizer's own ids; unigram pieces against the sentencepiece library."""

from __future__ import annotations

import os
import random
import time
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from spotmarket.llm import packing, token_files, unigram
from spotmarket.session import work_root

TOKENIZER = "byte_bpe_50k.json"


def _ids(tokenizers, text):
    from tokenizers import Tokenizer

    return [*Tokenizer.from_file(os.path.join(tokenizers, TOKENIZER)).encode(text or "", add_special_tokens=False).ids, 0]


def _crc(ids):
    return crc32(np.array(ids, "<u4").tobytes())


def test_best_fit_fills_the_tightest_open_sequence():
    packer = packing.BestFit(10)
    assert [packer.place(n) for n in (6, 7, 3, 4, 10)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0)]
    with pytest.raises(ValueError):
        packer.place(11)


def test_the_fullest_sequence_closes_first():
    packer = packing.BestFit(10, most_open=2)
    for n in (9, 8, 7):
        packer.place(n)
    assert packer.place(1) == (1, 8)  # the one with a single free place is closed


def test_packed_documents_hold_every_token_once(docs, tokenizers):
    rows = packing.pack_documents(docs, os.path.join(tokenizers, TOKENIZER), 128).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    for row in docs.filter("doc_id is not null and doc_id != 3").collect():
        ids, own = _ids(tokenizers, row.text), sorted(pieces[row.doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == 128 for r in own[1:])
        assert [r.ids_crc32 for r in own] == [_crc(ids[r.start : r.start + r.length]) for r in own]
        assert sum(r.length for r in own) == len(ids)
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 128 + 2
    assert packing.pack_documents(docs.limit(0), os.path.join(tokenizers, TOKENIZER)).count() == 0


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 20_000))
    assert sorted(token_files.PerfectHash.over(keys).places(keys)) == list(range(len(keys)))
    with pytest.raises(ValueError):
        token_files.PerfectHash.over(np.array([4, 4]))


def test_token_files_return_every_document(spark, docs, tokenizers):
    folder = token_files.new_folder(work_root(spark))
    token_files.write_shards(docs, folder, os.path.join(tokenizers, TOKENIZER))
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in token_files.read_documents(docs, folder).collect())
    want, start = [], 0
    for row in docs.orderBy("doc_id", "text").collect():
        ids = _ids(tokenizers, row.text)
        want.append((start, row.doc_id, len(ids), _crc(ids)))
        start += len(ids)
    assert got == want
    unknown = spark.createDataFrame([(10**9,), (-5,)], "doc_id long")
    assert token_files.read_documents(unknown, folder).count() == 0
    empty = token_files.new_folder(work_root(spark))
    token_files.write_shards(docs.limit(0), empty, os.path.join(tokenizers, TOKENIZER))
    assert token_files.read_documents(docs, empty).count() == 0


def test_unigram_pieces_score_as_high_as_the_librarys(docs, tokenizers):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    own = unigram.encoder(path)
    scores = own.vocabulary.scores
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for piece, score in zip(model.pieces, scores, strict=True):
        piece.score = float(score) if np.isfinite(score) else piece.score
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    total = lambda ids: sum(scores[i] for i in ids if np.isfinite(scores[i]))
    texts = {r.doc_id: r.text or "" for r in docs.filter("doc_id is not null").collect()}
    for row in unigram.encode_documents(docs.filter("doc_id is not null"), path).collect():
        assert row.round_trip
        assert total(row.ids) == pytest.approx(total(library.encode(texts[row.doc_id])), rel=1e-5)


def test_cut_texts_encode_as_whole_ones(tokenizers):
    from spotmarket.llm.encoding import TextEncoder

    encoder, rng = TextEncoder(os.path.join(tokenizers, TOKENIZER)), random.Random(3)
    texts = ["".join(rng.choices(["a", "Bc", " ", " ", "\n", "\t", "'s", "1", "é", " ", "\x1c", "<|endoftext|>", "."], k=rng.randint(0, 30))) for _ in range(2000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == _ids_of(encoder, text)


def _ids_of(encoder, text):
    return [*encoder._tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_long_text_without_spaces(tokenizers, monkeypatch):
    """Made-up text of random characters: the same pieces as in a batch, and in time that follows its length."""
    own = unigram.encoder(os.path.join(tokenizers, "piece_bpe_32k.model"))
    rng = random.Random(6)
    text = "".join(rng.choices("\u65e5\u672c\u8a9e\u306e\u6587abcde\u00fc\U0001d518", k=100_000))
    start = time.process_time()
    ids = np.frombuffer(own.encode([text])[0], "<i4")
    assert time.process_time() - start < 10
    assert own.decode(ids) == text
    words = [text[i : i + 300].encode() for i in range(0, 3000, 300)]
    long = [own._traced(word, *own._best_of_long(word)) for word in words]
    monkeypatch.setattr(unigram, "LONG_WORD", 10_000)
    assert own.best(words) == long
