"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tillroll.llm import spelling

SCHEMA = "doc_id bigint, text string, word string, n int"


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def groups(texts: list[str | None]) -> dict[str, tuple]:
    """word -> (form, root, n, n_near, form_n), word by word."""
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: k for w, k in Counter(runs).items() if len(w) >= 6 and k >= 5}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_texts() -> list[str | None]:
    """Invented words with edits of edits, so that chains of forms arise, and odd rows."""
    draw = random.Random(5)
    letters = "abcdeéÀz"
    texts: list[str | None] = [None, "", "12 34", "short words only", "Straße" * 3]
    for _ in range(12):
        word = "".join(draw.choice(letters) for _ in range(draw.randint(6, 9)))
        for count in (2000, 300, 50, 8, 5):
            texts.append(f"{word} 7,{word.upper().replace('É', 'é')}-" * (count // 2))
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", draw.choice(letters), word[at] + draw.choice(letters)]) + word[at + 1 :]
    return texts + ["stolen, stolne, lentos " * 6]


def test_groups_equal_those_of_comparing_all_words(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spellings(rows).collect()}
    expected = groups(texts)
    assert found == expected
    assert any(form and root != form for form, root, *_ in expected.values()), "a chain of forms"


def test_no_documents_give_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="at least 6"):
        spelling.count_words(spark.createDataFrame([], SCHEMA), min_letters=3)
