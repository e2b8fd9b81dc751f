"""Word hashing, token encoding and the numpy models, each against a plain version."""

from __future__ import annotations

import os
import time

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.boosting import fit_boosted_trees
from starmart.llm.hashing import HashIndex
from starmart.llm.packing import plan_patterns
from starmart.llm.page_text import parse_page
from starmart.llm.suffixes import sorted_suffixes
from starmart.llm.token_files import pack, unpack
from starmart.llm.tokens import TextEncoder

ODD = [
    "a\x1cb  c\n\n d's 'S it's x <|endoftext|> b", "  x  \n", "", None, "-́b “x”!? ¿qué? —a—", "a,b... c--d 1,234.50 x_y é. À!", " ", "a×b ж,д x", "\n\nab \n c",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_tokenizers_ids(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), max_pieces=5)
    for texts in (ODD, ODD[::-1], []):
        ids, bounds = encoder.encode(pa.array(texts, pa.string()))
        for row, text in enumerate(texts):
            assert ids[bounds[row] : bounds[row + 1]].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packed_ranks_come_back():
    for ranks in ([], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1, 3]):
        assert unpack(*pack(np.array(ranks, np.uint32)), len(ranks)).tolist() == ranks


def test_hash_index_finds_what_was_added():
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64))
    index = HashIndex(bits=4)
    index.add(hashes[::2])
    found = index.find(hashes)
    assert found[::2].tolist() == list(range(len(hashes[::2])))
    assert (found[1::2] == -1).all()


def test_suffix_order_against_sorting():
    random = np.random.default_rng(0)
    for trial in range(60):
        text = random.integers(0, (2, 4, 256)[trial % 3] + 1, random.integers(1, 60))
        text[-1] = max(1, text[-1])
        text = np.append(text, 0)
        found = sorted_suffixes(text, 100, limit=(3, 1000)[trial % 2])
        assert found.tolist() == sorted(range(len(text)), key=lambda at: text[at:].tolist())


def test_plan_uses_each_piece_once_and_fills_sequences():
    random = np.random.default_rng(3)
    histogram = np.bincount(random.integers(1, 65, 4000), minlength=65)
    plan = plan_patterns(histogram)
    used = np.zeros(65, int)
    for pattern, count in plan:
        assert sum(pattern) <= 64
        np.add.at(used, list(pattern), count)
    assert (used == histogram).all()
    least = (np.arange(65) * histogram).sum() / 64
    assert sum(count for _, count in plan) <= 1.02 * least + 1
    assert plan_patterns(np.zeros(9, int)) == []


def test_trees_learn_a_rule_and_survive_one_class():
    rows = np.random.default_rng(4).normal(size=(2000, 3))
    labels = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    model = fit_boosted_trees(rows[:1500], labels[:1500])
    assert ((model.probability(rows[1500:]) > 0.5) == labels[1500:]).mean() > 0.95
    assert 0 < fit_boosted_trees(rows[:10], np.ones(10)).probability(rows[:1])[0] < 1
    assert fit_boosted_trees(np.zeros((0, 3)), np.zeros(0)).probability(rows[:1])[0] == 0.5


def test_page_blocks():
    html = """<html><head><title>no</title><script>var a = "</p><p>no";</script></head><body><nav><a>no</a></nav>
      <article><header><h1>Head &amp; tail</h1></header><p><b>one<br>two <p>three&nbsp; four</b><div class="ad x">no</div><ul><li>a<li>b</ul>
      <form>no</form></article><aside>no</aside><footer>no</footer>"""
    assert parse_page(html)[0] == ["Head & tail", "one two", "three four", "a", "b"]
    assert parse_page("") == ([], [], False)
    assert parse_page("plain < text")[0] == ["plain < text"]
    assert parse_page("<p>open <!-- never closed")[0] == ["open"]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<div id="main"><header>Site name</header><article><p>Text</p></article><p>Related links</p></div>', "Text"),
        ('<div class="main">One</div><div role="main">Two</div>', "Two"),
        ("<main><p>Around</p><article>Text</article></main>", "Text"),
        ('<p>The <span class="share">price share</span> fell</p>', "The price share fell"),
        ("""<p class="x" it's>One</p><p>don't</p>""", "One|don't"),
        ("""<p title="a"b">One</p><p title='>' x>Two</p>""", "One|Two"),
        ('<p>Text</p><div class="user-comments">no</div><div class="comment-body">no</div><div id="ad-slot">no</div><div class="cookie_bar">no</div>', "Text"),
        ('<div class="has-sidebar">Text</div>', "Text"),
        ("<p>a <b hidden>no</b>b</p><div hidden>no</div>", "a b"),
        ("a < b <p", "a < b <p"),
    ],
)
def test_page_text_without_its_surroundings(html, text):
    assert "|".join(parse_page(html)[0]) == text


def test_equal_subtrees_have_equal_marks():
    _, subtrees, _ = parse_page("<div class=a><p>One</p><ul><li>x<li>y</ul></div><div class=b><p>One</p></div><div><ul><li>x<li>z</ul></div>")
    marks = {(first, end): mark for mark, first, end in subtrees}
    assert set(marks) == {(0, 1), (1, 2), (2, 3), (1, 3), (0, 3), (3, 4), (4, 5), (5, 6), (4, 6)}
    assert marks[0, 1] == marks[3, 4]
    assert marks[1, 2] == marks[4, 5]
    assert len(set(marks.values())) == 7


@pytest.mark.parametrize("html", ["<div>" * 20_000 + "x", '<a x="' * 30_000, "<a b='c " * 30_000, "<a " * 50_000, "<b hidden>" * 20_000, "</div>" * 50_000])
def test_bad_pages_take_no_longer_than_others(html):
    start = time.perf_counter()
    parse_page(html)
    assert time.perf_counter() - start < 5
