"""Rows without an id, repeated rows, columns with clashing names and empty tables. All texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratebook.llm import fingerprints, jaccard_join, packing, quality_rules, quotations, secret_scan, sentence_pieces, token_counts, toxicity, url_filters

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
#: Names that the operators use for columns of their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place int, range long, group long, sketch string, secrets string, score string, spans string, part string, length string"
LONG = " ".join(f"word{i}" for i in range(60))
ROWS = [(1, LONG), (1, LONG), (None, LONG), (None, None), (None, "short one"), (2, LONG + " more"), (3, None), (4, ""), (5, "token: abcdefgh12345"), (6, "other words " * 4)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([row + (None,) * 12 for row in ROWS], SCHEMA)


def ids(frame, column="doc_id"):
    return Counter(row[column] for row in frame.select(column).collect())


def test_every_row_gets_its_result(docs):
    every = Counter(row[0] for row in ROWS)
    assert ids(quality_rules.ledger(docs)) == every
    assert ids(secret_scan.find_secrets(docs.drop("secrets"))) == every
    assert ids(fingerprints.compared_with_edit(docs)) == every
    assert ids(jaccard_join.similar_documents(docs)) == every
    assert ids(toxicity.with_scores(docs, toxicity.fit([], []))) == every
    assert secret_scan.redact(docs).columns == docs.columns


def test_repeated_rows_are_one_document_to_the_join(docs):
    found = {row["doc_id"]: row["component_id"] for row in jaccard_join.similar_documents(docs.where("doc_id is not null")).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6}
    kept = ids(jaccard_join.keep_first_of_similar(docs))
    assert kept[2] == 0 and kept[1] == 2 and all(kept[i] == 1 for i in (3, 4, 5, 6))


def test_one_row_of_similar_ones_stays(spark):
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(0, 1, LONG), (1, 1, LONG), (2, None, LONG), (3, 2, LONG + " more"), (4, 2, other), (5, None, other), (6, None, None), (7, None, None)]
    kept = jaccard_join.keep_one_row_of_similar(spark.createDataFrame(rows, "row long, doc_id long, text string"), "row")
    assert Counter(map(tuple, kept.collect())) == {(1, LONG): 1, (2, other): 1, (None, None): 2}


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_tokenizing_operators_keep_every_row(docs):
    every = Counter(row[0] for row in ROWS)
    assert ids(token_counts.with_token_counts(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.json"))) == every
    assert ids(sentence_pieces.encode_documents(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model"))) == every
    packed = packing.pack_documents(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    assert ids(packed) == every
    assert packed.groupBy("sequence_id", "offset").count().where("count > 1").isEmpty()


def test_pages_and_messages_without_ids(spark):
    pages = spark.createDataFrame([(None, None, None, "x"), (1, "http://a.net/es/", None, None), (1, "http://a.net/es/", None, None)], "page_id long, url string, html string, node string")
    redirects = spark.createDataFrame([(None, "http://a.net/es/")], "source string, target string")
    assert ids(url_filters.judge(pages, redirects), "page_id") == {None: 1, 1: 2}
    assert url_filters.judge(pages.limit(0), redirects.limit(0)).isEmpty()
    messages = [(None, 0, None, "hello"), (1, None, None, "> hello\nwhat"), (1, 0, None, "hello"), (1, 0, None, "hello"), (1, 1, None, "> hello\nyes"), (1, 1, None, "> hello\nyes")]
    talks = spark.createDataFrame(messages, "conv_id long, turn int, role string, text string").withColumn("root", F.lit("x"))
    found = quotations.ordered_conversations(talks).collect()
    assert Counter((r["conv_id"], r["turn"], r["reply_to"]) for r in found) == {(None, 0, None): 1, (1, None, None): 1, (1, 0, None): 2, (1, 1, 0): 2}
    assert quotations.ordered_conversations(talks.limit(0)).isEmpty()


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
@pytest.mark.parametrize("rows", ["odd", "empty"])
def test_pipeline_on_odd_and_empty_tables(spark, scratch, docs, rows):
    folder = f"{scratch}/corpus-{rows}"
    docs = docs if rows == "odd" else docs.limit(0)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, None, 0), (2, None, None), (None, None, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    packed = ids(corpus_pipeline.run(spark, folder))
    assert packed == ({1: 1} if rows == "odd" else {})
