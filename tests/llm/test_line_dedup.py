"""Very common lines take a way of their own. All lines are made up."""

from __future__ import annotations

import pytest

from tests.llm import brute
from tillroll.llm import line_dedup


@pytest.mark.parametrize("common", [1, 3, 1000])
def test_common_lines_are_dropped_like_others(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON_LINES", common)
    texts = {i: "\n".join(["a line that all share", f"a line that few share {i // 3}", f"own line of {i}", " A line that all share"]) for i in range(90)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.dedup_lines(rows).collect()} == brute.kept_lines(texts)


def test_hashes_are_shuffled_once(spark):
    """The only exchange below the window is the one by range."""
    rows = spark.createDataFrame([(i, f"line number {i % 5}") for i in range(50)], "doc_id bigint, text string")
    plan = line_dedup.keep_bitmaps(rows)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Window [") :]
    assert "rangepartitioning" in below and "hashpartitioning" not in below
