"""Operators that keep all columns of a table do so whatever the columns are called, and take empty tables."""

from __future__ import annotations

import os

import pytest

from tillroll.llm import byte_bpe, html_extract, jaccard_join, line_dedup, mixing, quality_classifier, quality_rules, sharding

# Names that the operators use inside, and ones that they add.
CLASHING = (
    "_keep _hash _doc _dropped _main _score _features _counts _encoded _taken _runs _row _gone _position _arc _one _rank _slot _piece "
    "score predicted n_lines slot token_ids found"
).split()
SCHEMA = ", ".join(["doc_id bigint", "text string", "source string", *[f"{c} string" for c in CLASHING]])
LINE = "a line of made-up words that several documents share"


def _model(spark):
    labels = [(i, i % 2, 0) for i in range(40)]
    texts = [(i, f"{LINE} number {i}" if i % 2 else "### $$$ %%% &&&") for i, *_ in labels]
    labelled = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    return spark.createDataFrame(texts, "doc_id bigint, text string"), labelled


def _operators(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    model, rules = quality_classifier.fit_quality(*_model(spark)), quality_rules.fit_rules(*_model(spark))
    return {
        "lines": line_dedup.dedup_lines,
        "main text": lambda d: html_extract.extract_main_text(d, "text", "main"),
        "quality": lambda d: quality_classifier.score_quality(d, model),
        "rules": lambda d: quality_rules.apply_rules(d, rules),
        "tokens": lambda d: byte_bpe.encode_texts(d, ranks, verify=True),
        "shards": lambda d: sharding.shard_rows(d, ["doc_id"], 4),
        "near duplicates": jaccard_join.one_of_each,
        "mix": mixing.mixed_texts,
    }


@pytest.fixture(scope="module")
def operators(spark):
    return _operators(spark)


@pytest.mark.parametrize("name", ["lines", "main text", "quality", "rules", "tokens", "shards", "near duplicates", "mix"])
def test_columns_stay_and_empty_tables_work(spark, operators, name):
    rows = [(i, f"{LINE}\nown words of document {i}" if i else None, "s", *[f"{c} {i}" for c in CLASHING]) for i in range(6)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = operators[name](table)
    assert len(found.columns) == len(set(found.columns)) and set(CLASHING) <= set(found.columns)
    for row in found.collect():
        assert all(row[c] == f"{c} {row.doc_id}" for c in CLASHING if c.startswith("_")), name
    assert operators[name](table.where("doc_id < 0")).count() == 0
