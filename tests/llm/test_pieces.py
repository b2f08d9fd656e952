"""Piece encoding against the SentencePiece library. All texts are made up for the tests."""

import hashlib
import os
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from scoreline.llm import pieces

ALPHABETS = ["abet s", "  ▁a\n\t", "aaaaaab", "éß½中文字的 ", "0123 9.,", "the in er an s"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as fh:
        return fh.read()


def odd_texts():
    pick = random.Random(4)
    texts = ["".join(pick.choices(pick.choice(ALPHABETS), k=pick.randrange(60))) for _ in range(3000)]
    return texts + ["", " ", "\x00", "a\x00b", "<s> </s> <0x0A>", "\U0001F600" * 5, "word" * 9000, "的" * 9000, "a b " * 9000]


def test_ids_are_those_of_the_library(model, monkeypatch):
    library, texts = SentencePieceProcessor(model_proto=model), odd_texts()
    for room in (pieces.KNOWN, 200):  # with all words kept, and with hardly any
        monkeypatch.setattr(pieces, "KNOWN", room)
        encoder = pieces.PieceEncoder(model)
        for text in texts:
            ids = library.encode(text, add_bos=True, add_eos=True)
            assert encoder.encode(text) == struct.pack(f"<{len(ids)}I", *ids), text[:80]


def test_encoding_and_decoding_tables(spark, model):
    texts = ["Two words", None, "", "tab\tand  blanks ", "Two words"]
    rows = [(i, t, f"x{i}", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, key string, IDS string")
    encoded = pieces.encode_texts(docs, model)
    assert encoded.columns == ["doc_id", "key", "ids"]
    back = pieces.decode_texts(encoded, model).orderBy("doc_id").collect()
    assert [(r.key, r.text) for r in back] == [(f"x{i}", t or "") for i, t in enumerate(texts)]
    digests = pieces.encoding_digests(docs, model).orderBy("doc_id").collect()
    assert digests[1].n_tokens == digests[2].n_tokens == 2
    assert digests[1].ids_sha256 == hashlib.sha256(struct.pack("<2I", 1, 2)).hexdigest()
    assert digests[3].decoded_sha256 == hashlib.sha256(texts[3].encode()).hexdigest()
    assert pieces.encode_texts(docs.limit(0), model).count() == 0
