"""The corpus operators against plain Python versions, on small made-up tables with odd rows."""

from __future__ import annotations

import os
import random
import tempfile
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tests.llm import brute
from tillroll.llm import byte_bpe, embedding_dedup, html_extract, jaccard_join, line_dedup, mixing, quality_classifier, quality_rules, sharding, warc

# "h1", "rep" and "pos" clash with names that the operators use inside.
SCHEMA = "doc_id bigint, text string, source string, h1 int, rep string, pos int"


def made_up_texts() -> dict[int, str | None]:
    """Invented texts: near copies of one another, shared lines, and odd cases."""
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "e", "Io", "üu", "ß")]
    line = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = [line(12) for _ in range(4)]
    texts: dict[int, str | None] = {}
    base = [line(200) for _ in range(3)]
    for i in range(60):
        own = base[i % 3].split()
        for _ in range(draw.choice((0, 0, 1, 2, 6, 30))):
            own[draw.randrange(len(own))] = draw.choice(words)
        texts[i] = "\n".join([" ".join(own), draw.choice(shared).upper() + "\t", line(draw.randrange(30)), "short"])
    odd = [None, "", "\n\n", " \t", "one", "one two", "ONE two", "x" * 5000, "a b c d e " * 400, "\n".join(["same line here"] * 200)]
    return texts | dict(enumerate(odd, 100))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, [None, "a", "b"][i % 3], 1, "x", 2) for i, t in made_up_texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def test_lines_stay_in_the_first_document_only(documents):
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.dedup_lines(documents).collect()}
    assert found == brute.kept_lines(made_up_texts())


@pytest.mark.parametrize(("words", "percent"), [(3, 90)])
def test_jaccard_components(documents, words, percent):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(documents, words, percent).collect()}
    assert found == brute.jaccard_components(made_up_texts(), percent)


def test_split_groups_find_the_same_links(spark, documents):
    texts = made_up_texts()
    sets = [(0, i, jaccard_join.shingle_set(t, 3).tobytes()) for i, t in texts.items() if brute.shingles(t)]
    members = spark.createDataFrame(sets, "group bigint, rep bigint, hashes binary")
    found = {r.node: r.component for r in jaccard_join.linked_components(members, 90, capacity=500).collect()}
    assert {i: found.get(i, i) for i in texts} == {i: c for i, (_, c) in brute.jaccard_components(texts).items()}


def test_linked_sets_have_an_equal_part():
    draw = np.random.default_rng(6)
    for n in (1, 2, 8, 9, 10, 17, 18, 19, 40, 99, 300, 2500):
        for percent in (90, 95):
            for _ in range(20):
                lost = draw.integers(0, n * (100 - percent) // 100 + 1)
                new = draw.integers(0, ((n - lost) * 100 - percent * n) // percent + 1)
                one = np.unique(draw.integers(0, 2**64, n, "u8"))
                other = np.unique(np.append(draw.permutation(one)[lost:], draw.integers(0, 2**64, new, "u8")))
                parts = [jaccard_join.part_hashes(x, percent) for x in (one, other)]
                assert np.isin(*parts).any(), (n, percent, lost, new)


def test_texts_that_share_a_phrase_are_not_compared(spark, monkeypatch):
    phrase = lambda i: " ".join(f"p{i}x{k}" for k in range(12))
    texts = [f"{phrase(i)} {' '.join(f'w{i}x{k}' for k in range(60))} {phrase(i + 1)}" for i in range(60)]
    texts.append(texts[0] + " more")
    compared = []
    links = jaccard_join.linked_components
    monkeypatch.setattr(jaccard_join, "linked_components", lambda members, *a: compared.append(members.count()) or links(members, *a))
    found = jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 3, 90)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 60 for i in range(61)}
    assert compared == [2]


def test_one_of_each_judges_every_text_of_an_id(spark):
    text, other = (" ".join(f"{w}{i}" for i in range(100)) for w in "ab")
    rows = [(1, text), (1, text), (2, text + " more"), (2, other), (3, other), (3, other), (4, ""), (4, ""), (5, text), (None, text), (None, text)]
    kept = jaccard_join.one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, text), (2, other), (4, ""), (None, text), (None, text)])


def test_archives_read_back(spark):
    pages = {1: None, 2: "", 3: "<p>WARC/1.1\r\n\r\n\r\nWARC/1.1\r\n", 5: "é" * 3000, 4: "é" * 3000, 6: "x\r\n" * 2000}
    rows = [(i, "http://a b/\n", h) for i, h in pages.items()]
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "warc")
    warc.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path, segment_bytes=1000)
    found = warc.read_archive(spark, path).collect()
    assert {r.page_id: (r.payload_bytes, r.digest, r.record_type, r.refers_to) for r in found} == brute.page_records(pages)
    assert all(r.payload == (pages[r.page_id] or "").encode() for r in found if r.record_type == "response")


def test_main_text_leaves_boilerplate_out():
    page = (
        "<title>T</title><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies, a long text about nothing much.</div>"
        "<article><h1>Head &amp; line</h1><p>First<b>ly</b>, a\n paragraph.<p>Short.<div class=share>Share</div></article>"
        "<section class=comments><p>A reader's long comment that goes on and on and on.</p></section><footer>(c)</footer>"
    )
    assert html_extract.main_text(page) == "Head & line Firstly, a paragraph. Short."
    assert html_extract.main_text(None) == html_extract.main_text("<script>x</script>") == ""


def test_article_keeps_its_own_header_and_sections():
    body, remark = "Body text goes on. " * 10, "Some remark. " * 20
    page = (
        "<header><h2>Site</h2></header><article><header><h1>Headline</h1></header><p>{}</p>"
        "<section id='comments-on-law'><p>{}</p></section><section id='comments'><p>{}</p></section></article>"
    )
    assert html_extract.main_text(page.format(body, body, remark)) == f"Headline {body}{body}".strip()


@pytest.mark.parametrize("piece", [
    "<p>Hello</p><a b=\"", "<a href='x", "<!a ", "<div>some text ", "<p a='x\">text ",
    "<p>Some words of a paragraph that go on for a while.</p><p><a href='/x'>link text</a></p>",
])
def test_time_grows_with_the_page(piece):
    """Pages of a megabyte, most of them broken, take seconds; with the square of the length it would be hours."""
    start = time.monotonic()
    html_extract.main_text(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 15


@pytest.mark.parametrize(
    "page",
    [
        "<p>First.</p><script>for(i=0;i<n;i++)f(i)</script><p>Second.</p>",
        "<head><script>if(a<b)document.write('</p>')</SCRIPT ><title>a <b</title></head><p>First.</p><p>Second.</p>",
        "<html><head><meta charset=utf-8><title>T</title><body><p>First.</p><p>Second.</p>",
        "<head><style>a>b{}</style>First.<p>Second.</p>",
        "<p>First.<p hidden>Unseen.<p>Second.",
        "<p>First.</p><div hidden><div>Unseen.</div>Unseen.</div><p>Second.</p>",
        "<div>First.<span hidden><i>Unseen.</div>Second.",
    ],
)
def test_silent_elements_end_where_they_should(page):
    assert html_extract.main_text(page) == "First. Second."


@pytest.mark.parametrize(
    ("attributes", "seen"),
    [
        ("title='The hidden valley'", True),
        ("class='content hidden md:block'", True),
        ('title="Say display:none" data-hidden=1 alt=hidden', True),
        ("data-a='x' hidden", False),
        ("HIDDEN=''", False),
        ("aria-hidden = true", False),
        ('title="a" style="color:red; Display : none"', False),
    ],
)
def test_only_hiding_attributes_hide(attributes, seen):
    assert ("Second." in html_extract.main_text(f"<p>First.</p><div {attributes}>Second.</div>")) == seen


BODY = "A paragraph of the text that a reader came for. " * 12


@pytest.mark.parametrize(
    "page",
    [
        "<form id=form1><div class=header>Site</div><div><p>{}</p></div><div class=footer>(c)</div></form>",
        "<div class='layout with-sidebar'><p>{}</p><div class=sidebar>Other things to read.</div></div>",
        "<div class=sidebar-left><form><nav>Menu</nav><article><p>{}</p></article><aside>Other things.</aside></form></div>",
        "<p>Some words that stand before all others on this page, in no element of a name.</p><div class=sidebar-left><article><p>{}</p></article></div>",
        "<p>Some words before.</p><div class=nav-fixed><p>Words.</p><main><p>{}</p><div class=share>Share</div></main></div>",
    ],
)
def test_wrappers_named_like_boilerplate_keep_their_text(page):
    assert BODY.strip() in html_extract.main_text(page.format(BODY))
    assert not {"Site", "(c)", "Other", "Menu", "Share"} & set(html_extract.main_text(page.format(BODY)).split())


@pytest.mark.parametrize(
    "page",
    [
        "<article><p>{0}</p></article><div class=comments><div class=comment>{1}</div><div class=comment>{1}</div></div>",
        "<div><p>{0}</p></div><aside><article>{1}</article></aside><footer>{1}</footer>",
        "<div><p>{0}</p></div><div class=related><article>{1}</article><article>{1}</article></div>",
    ],
)
def test_boilerplate_longer_than_the_text_stays_out(page):
    short = "A short text that is all there is to read here, in one line of its own."
    assert html_extract.main_text(page.format(short, "Some remark. " * 20)) == short


def test_minimum_cut_equals_the_best_of_all_labellings():
    draw = random.Random(1)
    for _ in range(100):
        n = draw.randint(1, 7)
        source, sink = ([draw.randint(0, 9) for _ in range(n)] for _ in range(2))
        edges = {(a, b): draw.randint(0, 6) for a in range(n) for b in range(a) if draw.random() < 0.5}

        def cost(kept, source=source, sink=sink, edges=edges):
            ends = sum(t if k else s for s, t, k in zip(source, sink, kept, strict=True))
            return ends + sum(c for (a, b), c in edges.items() if kept[a] != kept[b])

        best = min(cost([m >> i & 1 for i in range(n)]) for m in range(2**n))
        assert cost(html_extract.source_side(n, edges, source, sink)) == best


def test_classifier_ranks_unseen_documents(spark):
    draw = random.Random(2)
    prose = lambda: " ".join(draw.choice("a river runs under old stone bridges near the quiet town".split()) + str(draw.random())[2:5] for _ in range(50))
    rows = [(i, prose() if i % 3 else "### $$$ | " * 30, int(i % 3 > 0)) for i in range(200)] + [(900, None, None), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality_classifier.fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    found = quality_classifier.score_quality(table, model).collect()
    assert len(found) == 202 and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == r.quality for r in found if r.quality is not None)


def test_every_label_counts(spark):
    # The few poor documents have the highest hashes of their ids.
    rows = spark.range(25_000).selectExpr("id as doc_id", "int(xxhash64(id) < 9000000000000000000) as quality")
    table = rows.selectExpr("*", "if(quality = 1, concat('a quiet river runs by the town ', doc_id), '### $$$ | ### $$$ |') as text")
    assert 50 < table.where("quality = 0").count() < 1000
    model = quality_classifier.fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    assert quality_classifier.score_quality(table, model).where("predicted != quality").count() == 0


def test_statistics_and_learned_rules(spark, documents):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = {r.doc_id: tuple(r[n] for n in names) for r in quality_rules.text_statistics(documents).collect()}
    assert found == {i: brute.statistics(t) for i, t in made_up_texts().items()}
    rows = [(i, " ".join(f"w{i}x{k}" + ("%%" if i % 4 == 0 else "") for k in range(30)), int(i % 4 > 0)) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    rules = quality_rules.fit_rules(table, table)
    assert rules and all(r.kept == bool(r.quality) for r in quality_rules.apply_rules(table, rules).collect())
    assert quality_rules.fit_rules(table.limit(0), table) == []


def test_mix_meets_its_targets(documents):
    placed, pieces = mixing.mix(documents, block_words=16, shard_blocks=50)
    rows = mixing.taken_words(placed, pieces).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(brute.WORD.findall(t or "")) for i, t in made_up_texts().items()}
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source, r.target] += r.taken
    assert len(taken) == 3 and all(abs(n - target) <= 16 for (_, target), n in taken.items())
    texts = mixing.mixed_texts(documents, block_words=16, shard_blocks=50)
    assert texts.columns == documents.columns
    assert sum(len(brute.WORD.findall(r.text)) for r in texts.collect()) == sum(taken.values())


def test_permutation_is_one():
    for n in (1, 2, 3, 64, 1000):
        assert sorted(mixing.permuted(np.arange(n), n, 9)) == list(range(n))


def test_tokens_equal_those_of_merging(spark, documents):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    merging = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.model(ranks).ranks, special_tokens={})
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(documents, ranks, verify=True), ranks).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == merging.encode_ordinary(r.text or "")
        assert r.exact and r.decoded == (r.text or "").encode()


def test_vector_links_equal_all_cosines(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 40))
    vectors = {i: (centres[i % 12] + draw.normal(size=40) * draw.choice([0.1, 0.3, 0.5])).tolist() for i in range(150)}
    odd = {200: None, 201: [0.0] * 40, 202: [float("nan")] * 40, 203: [None] * 40, 204: [1.0, 2.0], 205: []}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id bigint, embedding array<double>")
    rows = np.array(list(vectors.values()))
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    links = [(int(a), int(b)) for a, b in np.argwhere(units @ units.T >= 0.9) if a != b]
    expected, groups = Counter(a for a, _ in links), brute.components([*vectors, *odd], links)
    for chunk in (20, 1000):
        found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.link_vectors(table, chunk_vectors=chunk).collect()}
        assert found == {i: (expected[i], groups[i]) for i in groups}


def test_vectors_are_stored_once_however_many_meet(spark):
    vectors = spark.range(500).selectExpr("id as vec_id", "array(1D, id / 1000, 0D) as vector")
    stored = embedding_dedup._chunks(vectors, 25).collect()
    assert sorted(i for r in stored for i in np.frombuffer(r.ids, "<i8")) == list(range(500))
    assert len(stored) == 25 and sum(len(r.vectors) for r in stored) == 500 * 3 * 8


def test_shards_are_even_and_hardly_move(spark):
    rows = spark.range(1000).selectExpr("if(id % 3 = 0, 7, id) as key")
    found = sharding.shard_rows(rows, ["key"], 8).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert all(slots[s] == list(range(125)) for s in range(8))
    before, after = ({r.id: r.shard for r in sharding.shard_rows(spark.range(4000), ["id"], n).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 2000  # dealing anew would move 8 of 9


def test_empty_tables(documents):
    none = documents.limit(0)
    assert not line_dedup.dedup_lines(none).count() and not jaccard_join.near_duplicates(none).count()
    assert not mixing.mixed_texts(none).count() and not sharding.shard_rows(none, ["doc_id"]).count()
