"""The main text of pages whose layouts the model has not seen.  All pages are made up."""

from __future__ import annotations

import time

import pytest

from wardflow.llm.html_text import _labels, default_model, extract_text, looks, parse
from wardflow.llm.labelled_pages import labelled_pages

STORY = ("The river rose again overnight, and the lower road is closed until the water falls.",
         "Residents of the valley were told to keep their cellars clear & their cars on higher ground.")
PAGES = {
    "blog": "<body><header><h1>My Blog</h1></header><nav><a href=/>Home</a> <a href=/a>About us</a></nav>"
            f"<main><article><h2>Flood</h2><p>{STORY[0]}<p>{STORY[1].replace('&', '&amp;')}</article></main>"
            "<section id=comments><p>I saw it too, and it was worse than in the year before, believe me.</p></section>"
            "<footer>&copy; 2020 My Blog. All rights reserved.</footer></body>",
    "old tables": "<table><tr><td class=sidebar><ul><li><a href=1>News</a><li><a href=2>Sport</a></ul></td>"
                  f"<td class='content'><h2>Flood</h2><p>{STORY[0]}</p><p>{STORY[1]}</p></td></tr></table>",
    "bare": f"<div class='cookie-banner'>We use cookies to improve your visit. <button>Accept</button></div>"
            f"<div class='post-body'><h2>Flood</h2><div>{STORY[0]}</div>"
            f"<div class='ad'>Buy boots now, they are cheap and dry.</div><div>{STORY[1]}</div></div>"
            "<form><label>Your mail</label><input></form><script>if (a < b) { x('</p>'); }</script>",
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    assert default_model().main_text(PAGES[name]) == "\n\n".join(["Flood", *STORY])


def test_held_out_labelled_pages():
    right = total = 0
    for html in labelled_pages(100, seed=99):
        elements, blocks = parse(html)
        labels, (likely, _) = _labels(elements), default_model().marginals(elements, looks(elements))
        total += len(blocks)
        right += sum((likely[owner] >= 0.5) == labels[owner] for owner, _ in blocks)
    assert right / total > 0.98


def test_marginals_match_enumeration():
    from itertools import product
    from math import exp
    model = default_model()
    elements, _ = parse("<div class=ad>x<p>y y</p></div><article><p>long text, here</p></article>")
    names, n = looks(elements), len(elements)
    sums, total = [0.0] * n, 0.0
    for values in product((0, 1), repeat=n):
        weight = exp(sum(v * sum(model.weights.get(f, 0) for f in fs) for v, fs in zip(values, names))
                     + sum(model.pairs[values[elements[i].parent], values[i]] for i in range(1, n)))
        total += weight
        sums = [s + weight * v for s, v in zip(sums, values)]
    assert model.marginals(elements, names)[0] == pytest.approx([s / total for s in sums])


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", None), (3, "<", "b"), (3, "<p>1 &lt; 2 \t\n é</p>", "b"),
            (None, "<div" * 3000 + "<p>" * 3000 + "<!-- never closed", "c"), (4, "<b>" * 500_000, "d")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    texts = [(r.page_id, r.text, r.n_chars) for r in got.collect()]
    assert texts[0] == (1, "", 0) and texts[1] == (2, "", 0) and texts[3] == (3, "1 < 2 é", 7)
    assert len(texts) == 6 and got.limit(0).count() == 0


@pytest.mark.parametrize("unit", ["<a ", "<b x='", "<b x='\">", "<div></x>", "<i a='>"])
def test_long_malformed_pages_take_linear_time(unit):
    default_model()
    start = time.process_time()
    parse("<ul><li><ul>" + unit * (1_000_000 // len(unit)))
    assert time.process_time() - start < 10


def test_unclosed_quotes_and_tags():
    def texts(html):
        return [text for _, text in parse(html)[1]]

    assert texts("<p title='a > b'>one</p><p title='>two</p><p>three") == ["one", "two", "three"]
    assert texts("<p>one <b two") == ["one <b two"]
    assert texts("<p>one<!-- two <p>three") == ["one"]
