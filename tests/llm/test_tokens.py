"""Token ids: packing and Huffman-coded files give back exactly what the tokenizer says."""

import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linkrank.llm.jobs import PIECES, tokenizer_file
from linkrank.llm.packing import pack_by_length, piece_lengths, write_buckets
from linkrank.llm.pieces import decode_pieces, encode_pieces
from linkrank.llm.token_files import Decoder, canonical_codes, code_lengths, pack_bits, read_token_files, write_token_files
from linkrank.llm.tokens import encoder

from .texts import documents, empty


def ids_of(docs, end):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = docs.select("doc_id", "text").collect()
    return [(r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [end]) for r in rows]


def order(row):
    return (row[0] is not None, row[0] or 0, row[1])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_by_word_equals_encoding_whole_texts(name):
    path = tokenizer_file().replace("word_bpe_49k.json", name)
    whole = Tokenizer.from_file(path)
    for text in ["", " a  b\n", "They'RE x86 l'été ÉTÉ; ÷½ İß ́x", "<|endoftext|> it's", "\x1c\x0b\x85z", "日本 語"]:
        assert np.frombuffer(encoder(path).encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pieces_are_powers_of_two_and_cover_each_document(spark, tmp_path):
    docs = documents(spark)
    packed = pack_by_length(docs, tokenizer_file(), 1, longest=256)
    write_buckets(packed, str(tmp_path / "packed"))
    rows = spark.read.parquet(str(tmp_path / "packed")).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length & (r.length - 1) == 0 and r.length == 2**r.bucket <= 256 and r.offset == 0 for r in rows)
    found = {}
    for r in rows:
        found.setdefault((r.doc_id, r.start), []).append(np.frombuffer(bytes(r.tokens), "<u4").tolist())
    for doc, ids in ids_of(docs, 1):
        start = 0
        for n in piece_lengths(len(ids), 256):
            assert ids[start : start + n] in found[doc, start]
            start += n
        assert start == len(ids)
    assert pack_by_length(empty(spark), tokenizer_file(), 1).count() == 0


def test_code_is_complete_and_no_longer_than_allowed():
    counts = np.array([0, *[2**i for i in range(40)], 7, 7])
    lengths = code_lengths(counts, 8)
    used = lengths[lengths > 0].astype(int)
    assert lengths[0] == 0 and used.max() <= 8 and sum(2.0**-used) == 1
    plain = code_lengths(np.array([5, 9, 12, 13, 16, 45]))
    assert (plain * np.array([5, 9, 12, 13, 16, 45])).sum() == 224  # cost of the known optimal code


def test_blocks_decode_on_their_own():
    r = np.random.default_rng(3)
    for n in (1, 127, 128, 129, 5000):
        ids = r.geometric(0.05, n)
        lengths = code_lengths(np.bincount(ids))
        bits, checkpoints = pack_bits(ids, canonical_codes(lengths), lengths)
        assert Decoder(lengths).decode(bits, checkpoints, n).tolist() == ids.tolist()


def test_token_files_give_back_every_document_in_order(spark, tmp_path):
    docs = documents(spark)
    write_token_files(docs, str(tmp_path / "files"), tokenizer_file(), 2)
    rows = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    got = [(r.doc_id, np.frombuffer(bytes(r.tokens), "<u4").tolist()) for r in rows]
    assert sorted(got, key=order) == sorted(ids_of(docs, 2), key=order)
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    write_token_files(empty(spark), str(tmp_path / "none"), tokenizer_file(), 2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert os.path.isdir(tmp_path / "none" / "code")


def test_piece_ids_equal_those_of_the_library_and_decode_to_the_text(spark):
    path = tokenizer_file(name=PIECES)
    odd = ["\n\n x\n", "日本語 漢字", "\x00\t<s> <0x41>", "e\u0300 🎉", "=" * 100, "a" * 300, *(" " * n + x for n in range(1, 40) for x in ("", "(", "word", "ᚠ"))]
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 100)), "doc_id long, text string"))
    whole = SentencePieceProcessor(model_file=path)
    got = [(r.doc_id, np.frombuffer(bytes(r.tokens), "<u4").tolist(), r.text) for r in decode_pieces(encode_pieces(docs, path), path).collect()]
    assert sorted(got, key=order) == sorted(((r.doc_id, whole.encode(r.text or ""), r.text or "") for r in docs.collect()), key=order)
    assert encode_pieces(empty(spark), path).count() == 0
