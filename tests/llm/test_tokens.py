from __future__ import annotations

import os
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripmart.llm.memo import Memo
from tripmart.llm.pieces import PieceModel, decode_pieces, encode_pieces, model_bytes
from tripmart.llm.token_files import WordEncoder, from_planes, read_token_digests, to_planes, tokenizer_text, write_token_chunks

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")

TEXTS = ["", " ", "a", "  two  gaps ", "line\n\n next\tone", "日本語のテキスト" * 40, "x" * 5000, "ab" * 3000, "it's <s> 12345 <|endoftext|>", "\0\x1c é 👩‍👩‍👧",
         "thon thndwhat, thndwhat. thon", "\u200b\ufeff \u00a0 end "]


def test_pieces_match_the_library():
    model, library = PieceModel(model_bytes()), sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    for text in TEXTS:
        ids = np.frombuffer(model.encode(text), "<i4")
        assert ids.tolist() == library.encode(text)
        assert model.decode(ids) == text


PUNCTUATED = "thonde, thonde. thonde!! (thonde) thonde,&&& thonde thonde's thonde,thonde .thonde\nthonde; été, été."


def test_pieces_of_a_word_are_found_once_whatever_marks_follow_it():
    pieces, library = PieceModel(model_bytes()), sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    assert np.frombuffer(pieces.encode(PUNCTUATED), "<i4").tolist() == library.encode(PUNCTUATED)
    assert {" thonde", " été"} <= set(pieces.memo) and not {" thonde,", " thonde.", " été,"} & set(pieces.memo)


def test_ids_of_a_word_are_found_once_whatever_marks_follow_it():
    words, searched = WordEncoder(tokenizer_text()), []
    model = words.model
    words.model = SimpleNamespace(tokenize=lambda word: searched.append(word) or model.tokenize(word))
    assert np.frombuffer(words.encode(PUNCTUATED), "<u4").tolist() == words.tokenizer.encode(PUNCTUATED, add_special_tokens=False).ids
    assert len(searched) == len(set(searched)) == 2


def test_search_commits_inside_long_words():
    model = PieceModel(model_bytes())
    for text in ("thentionwhat" * 500, "a" * 700, "zq" * 300 + "日本"):
        assert list(model.search(text)) == model.merged(text)


def test_encoded_documents(docs):
    rows = {r.doc_id: r for r in encode_pieces(docs([(1, None, "a"), (2, "a ▁ b", "a"), (3, "plain text", "a")]), model_bytes()).collect()}
    assert (rows[1].ids, rows[1].restored, rows[2].restored, rows[3].restored) == ([], True, False, True)


def test_encoded_documents_decode_to_their_texts(spark, docs):
    coded = encode_pieces(docs([(i, text, "a") for i, text in enumerate(TEXTS)] + [(90, None, "b"), (None, "no key", "b")]), model_bytes())
    got = {r.doc_id: r.text for r in decode_pieces(coded, model_bytes()).collect()}
    assert got == dict(enumerate(TEXTS)) | {90: "", None: "no key"}
    library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes())
    ids = library.encode("unbelievable whitening")
    rows = [(1, None, "x"), (2, [], "x"), (3, [None, -1, 10**9, *ids], "x"), (4, ids[1:], "x"), (4, ids[1:], "x")]
    odd = decode_pieces(spark.createDataFrame(rows, "doc_id long, ids array<int>, text string"), model_bytes()).collect()
    rest = "".join(library.id_to_piece(i) for i in ids[1:]).replace("\u2581", " ").removeprefix(" ")
    assert sorted(map(tuple, odd)) == [(1, None), (2, ""), (3, "unbelievable whitening"), (4, rest), (4, rest)]
    empty = encode_pieces(docs([]), model_bytes())
    assert empty.collect() == [] and decode_pieces(empty, model_bytes()).collect() == []


def test_planes_round_trip():
    for n in (0, 1, 65_536, 150_001):
        ids = (np.arange(n) * 7919 % 50_257).astype("<u4")
        planes, ends = to_planes(ids)
        assert (from_planes(planes, ends) == ids).all() and len(ends) == 4 * -(-n // 65_536)


@pytest.mark.parametrize("spelled", [False, True])
def test_stored_chunks_give_back_all_ids(docs, spelled):
    tokenizer = Tokenizer.from_str(tokenizer_text())
    tokenizer.encode_special_tokens = spelled
    texts = [*TEXTS, "<|endoftext|>", "a  <|endoftext|>b <|endoftext|>\n<|endof"]
    rows = [(10 * i, text, "a") for i, text in enumerate(texts)] + [(5, None, "a")]
    chunks = write_token_chunks(docs(rows), tokenizer_text(), 2, spell_specials=spelled)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_digests(chunks).collect()}
    start = 0
    for key, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert got[key] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_token_digests(write_token_chunks(docs([]), tokenizer_text(), 2)).collect() == []


def test_memo_keeps_frequent_words_and_stays_small():
    asked = []
    memo = Memo(lambda w: asked.append(w) or w.encode(), 10)
    for i in range(200):
        assert memo["often"] == b"often" and memo[f"word{i}"] == f"word{i}".encode()
        assert len(memo) + len(memo.older) <= 20
    assert asked.count("often") == 1 and len(asked) == 201
