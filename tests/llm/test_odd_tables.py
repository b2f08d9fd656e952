"""Every operator on tables with extra columns called like its helpers, without rows, and
with repeated rows. All texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from scoreline.llm import (chats, decontamination, embeddings, lines, mixing, near_duplicates, pages,
                           quality, repair, whitening)

HELPERS = ("key _key weight before h _host node bucket component spans _spans template size _size copies _lap limit grid _others "
           "part fault place words").split()
TEXT = "one line of words here\nanother line of words there\nand a third line to end"
DOCS = [(1, TEXT, "a"), (2, "new start\n" + TEXT, "b"), (2, "new start\n" + TEXT, "b"), (3, None, None), (None, "", "a")]


def table(spark, rows, schema):
    names = [part.split()[0] for part in schema.split(", ")]
    df = spark.createDataFrame(rows, schema)
    return df.select("*", *(F.lit(f"was {n}").alias(n) for n in HELPERS if n not in names))


def scored(docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality")).where("doc_id IS NOT NULL").distinct()
    return quality.score(docs, quality.fit(docs, labels))


def found(docs):
    return decontamination.find_benchmark(docs, docs.select(F.col("doc_id").alias("item_id"), "text"))


OPERATORS = {
    "lines": (lines.remove_repeated_lines, 5), "mix": (mixing.mix, None), "schedule": (mixing.schedule, 5),
    "one per group": (near_duplicates.keep_one_per_group, 2), "quality": (scored, 5), "benchmark": (found, 5)}


@pytest.mark.parametrize("name", OPERATORS)
def test_documents(spark, name):
    operate, rows = OPERATORS[name]
    docs = table(spark, DOCS, "doc_id long, text string, source string")
    got = operate(docs)
    kept = [n for n in HELPERS if n in got.columns]
    assert len(kept) >= len(HELPERS) - 3  # the others are called like a column that is added
    result = got.collect()
    assert rows in (None, len(result)) and result
    assert all(r[n] == f"was {n}" for r in result for n in kept if n not in ("size", "copies", "spans"))
    assert operate(docs.limit(0)).count() == 0


def test_pages(spark):
    html = "<body><article><p>A story</p><p class='advert'>Buy</p><li class=ad>Now</li><h2 class='story-header'>B</h2></article>"
    rows = table(spark, [(1, "http://a.example/1", html)] * 2 + [(2, None, None)], "page_id long, url string, html string")
    got = pages.extract_text(rows)
    assert sorted((r.page_id, r.text, r.h, r._others) for r in got.collect()) == [
        (1, "A story\n\nB", "was h", "was _others")] * 2 + [(2, "", "was h", "was _others")]
    assert pages.extract_text(rows.limit(0)).count() == 0


def test_vectors(spark):
    rows = [(1, [1e-200, 0.0]), (2, [0.0, 1e-200]), (3, [1e200, 0.0]), (3, [1e200, 0.0])]
    vectors = table(spark, rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.key) for r in embeddings.link_vectors(vectors).collect()}
    assert got == {1: (2, 1, "was key"), 2: (0, 2, "was key"), 3: (2, 1, "was key")}
    assert embeddings.link_vectors(vectors.limit(0)).count() == 0
    assert whitening.whiten(vectors).where("grid = 'was grid'").count() == 4


def test_conversations(spark):
    turns = table(spark, [(1, 0, "user", "Hi.")] * 2, "conv_id long, turn long, role string, text string")
    assert chats.conversation_digests(turns).first().n_turns == 2
    assert repair.repair_report(turns).first().duplicate == 1
    assert chats.conversation_digests(turns.limit(0)).count() == 0
