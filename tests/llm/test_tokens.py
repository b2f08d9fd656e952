"""Token counts against the tokenizer library, with a vocabulary made for the test."""

import json

from tokenizers import Tokenizer

from scoreline.llm.tokens import WordCounter, count_long, count_tokens


def vocabulary():
    letters = {c: i for i, c in enumerate("abcdefgh")}
    tokens = {**letters, **{c + "</w>": i + 8 for i, c in enumerate("abcdefgh")}, "ab": 16, "abc</w>": 17}
    return json.dumps({"version": "1.0", "added_tokens": [], "normalizer": {"type": "Lowercase"},
                       "pre_tokenizer": {"type": "WhitespaceSplit"}, "model": {
                           "type": "BPE", "end_of_word_suffix": "</w>", "vocab": tokens,
                           "merges": [["a", "b"], ["ab", "c</w>"]]}})


def test_long_texts_are_spliced_exactly():
    plain, counter = Tokenizer.from_str(vocabulary()), WordCounter(vocabulary())
    for text in ("abc ab ABCD\n" * 300, "ab" * 2000 + " c", "", " \n a"):
        want = len(plain.encode(text, add_special_tokens=False).ids)
        for chunk, overlap in ((50, 10), (333, 20), (10_000, 100)):
            assert count_long(counter, text, chunk, overlap) == want


def test_counts_of_odd_rows(spark):
    df = spark.createDataFrame([(1, "abc ab", 5), (2, None, 5), (3, "", 5)], "doc_id int, text string, n_tokens int")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(df, vocabulary(), limit=2).collect()}
    assert got == {1: (6, 3, True), 2: (0, 0, False), 3: (0, 0, False)}
