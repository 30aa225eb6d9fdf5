"""Labelled pages for fitting the main-text model.

The pages are made up from parts that web pages commonly consist of, each in
several usual markups, with invented words.  An attribute ``data-keep`` states
whether an element and all below it, unless stated otherwise, is main text.  The
model never sees that attribute.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

KEEP = re.compile(r'data-keep="([01])"')

#: Elements that hold main text, and elements that hold each kind of other content.
ARTICLES = ("article", 'article class="post"', 'main id="main"', 'div class="entry-content"', "section",
            'div id="content"', 'div class="story-body"', 'div itemprop="articleBody"', "div", "main", "td",
            'div class="page-text"')
OTHERS = {
    "menu": ("nav", 'ul class="menu"', 'div id="navbar"', 'div class="breadcrumbs"', 'div role="navigation"', "div"),
    "header": ("header", 'div id="header"', 'div class="site-header top"', 'div role="banner"'),
    "footer": ("footer", 'div id="footer"', 'div class="copyright"', 'div role="contentinfo" class="foot"'),
    "side": ("aside", 'div class="sidebar"', 'div id="side-rail"', 'td class="sidebar"', 'div class="widget"'),
    "notice": ('div class="cookie-notice"', 'div id="gdpr-consent"', 'div role="alert"', 'section class="notice"',
               'div class="popup overlay"', "dialog"),
    "advert": ('div class="ad"', 'div class="ads sponsored"', 'div id="advert-top"', 'aside class="promo"',
               'section class="advertisement"'),
    "form": ("form", 'form class="search"', 'div class="newsletter"', 'form id="login"'),
    "comment": ('div id="comments"', 'section class="comments"', 'ol class="comment-list"', 'div class="replies"',
                'div id="disqus_thread"'),
    "more": ('div class="related"', 'div class="share social"', 'section class="recommended"', 'div class="tags"',
             'ul class="trending"'),
}


class _Writer:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        rng = self.rng
        return " ".join("".join(rng.choices("aeiounrstlmd", k=rng.randint(2, 8)))
                        for _ in range(rng.randint(low, high)))

    def inside(self, start: str, content: str, keep: int | None = None) -> str:
        label = "" if keep is None else f' data-keep="{keep}"'
        return f"<{start}{label}>{content}</{start.split()[0]}>"

    def text(self) -> str:
        """A sentence or several, now and then with a link or emphasis."""
        rng, sentences = self.rng, []
        for _ in range(rng.choice((1, 1, 2, 4, 8))):
            sentence = self.words(2, 20).capitalize() + rng.choice(".....!?")
            if rng.random() < 0.15:
                sentence += f" <a href='/x'>{self.words(1, 4)}</a>"
            sentences.append(self.inside("b", sentence) if rng.random() < 0.05 else sentence)
        return " ".join(sentences)

    def article(self) -> str:
        rng = self.rng
        parts = [self.inside(rng.choice(("h1", "h1", "h2")), self.words(2, 10))] if rng.random() < 0.8 else []
        for _ in range(rng.choice((1, 2, 4, 8, 12))):
            kind = rng.random()
            if kind < 0.7:
                parts.append(self.inside(rng.choice(("p", "p", "p", "p", "div")), self.text()))
            elif kind < 0.78:
                parts.append(self.inside(rng.choice(("h2", "h3")), self.words(1, 6)))
            elif kind < 0.86:
                items = "".join(self.inside("li", self.text()) for _ in range(rng.randint(2, 5)))
                parts.append(self.inside(rng.choice(("ul", "ol")), items))
            elif kind < 0.9:
                parts.append(self.inside("blockquote", self.inside("p", self.text())))
            elif kind < 0.93:
                parts.append(self.inside("pre", self.words(3, 30)))
            elif kind < 0.96:
                row = self.inside("tr", "".join(self.inside("td", self.words(1, 3)) for _ in range(3)))
                parts.append(self.inside("table", row * 2))
            else:
                parts.append(self.other(rng.choice(("advert", "more", "form", "notice"))))
        return "".join(parts)

    def other(self, kind: str) -> str:
        rng, start = self.rng, self.rng.choice(OTHERS[kind])
        links = "".join(self.inside("li", f"<a href='/'>{self.words(1, 3)}</a>") for _ in range(rng.randint(2, 8)))
        if start.split()[0] in ("ul", "ol") and kind != "comment":
            return self.inside(start, links, 0)
        links = self.inside("ul", links)
        content = {
            "menu": lambda: links,
            "header": lambda: rng.choice((self.inside("h1", self.words(1, 4)), self.words(1, 6))) + rng.choice(("", links)),
            "footer": lambda: rng.choice((f"&copy; {self.words(2, 12)}", self.inside("p", self.text()) + links)),
            "side": lambda: self.inside("h3", self.words(1, 3)) + rng.choice((links, self.inside("p", self.text()))),
            "notice": lambda: rng.choice((self.text(), self.inside("p", self.text()))) + "<button>OK</button>",
            "advert": lambda: rng.choice((self.text(), self.inside("p", self.text()), f"<a href='/'>{self.words(2, 9)}</a>")),
            "form": lambda: f"<label>{self.words(1, 4)}</label><input><select><option>a<option>b</select>"
                            f"<p>{self.words(2, 12)}</p><button>{self.words(1, 2)}</button>",
            "comment": lambda: "".join(self.inside(rng.choice(("li", 'div class="comment"', "article", "p")),
                                                   self.inside("p", self.text())) for _ in range(rng.randint(1, 5))),
            "more": lambda: rng.choice((links, self.inside("h4", self.words(1, 3)) + links, self.words(2, 6))),
        }[kind]()
        return self.inside(start, content, 0)

    def page(self) -> str:
        rng = self.rng
        before = [self.other(k) for k in ("notice", "header", "menu", "advert", "side") if rng.random() < 0.5]
        after = [self.other(k) for k in ("more", "comment", "side", "advert", "form", "footer") if rng.random() < 0.5]
        body = "".join([*before, self.inside(rng.choice(ARTICLES), self.article(), 1), *after])
        for _ in range(rng.randint(0, 2)):
            body = self.inside(rng.choice(('div id="page"', 'div class="wrapper"', "div")), body)
        return f"<html><head><title>x</title></head><body>{body}</body></html>"


def labelled_pages(count: int = 250, seed: int = 11) -> Iterator[str]:
    """``count`` labelled pages; equal arguments give equal pages."""
    for number in range(count):
        yield _Writer(seed * 100_003 + number).page()
