"""The main text of web pages, by a graphical model over the page's element tree.

Every block element is a variable: part of the main text, or not.  Its own looks
(tag, words in class and id, length of its text, links in it) speak for one or
the other, and each parent and child prefer certain pairs of values.  One pass of
messages up the tree and one down gives the exact probability of each element,
so a short line in an article is kept for its surroundings and a long one in a
side column goes.  All weights are learned from labelled pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from html import unescape
from math import exp

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.labelled_pages import KEEP, labelled_pages
from wardflow.llm.tables import read_corpus_table

MARKUP = re.compile(r"<!--|<(/?)([a-zA-Z][^\s/>]*+)|<[!?/][^>]*>")
TAG_STOP = re.compile(r"""[>"']""")
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q "
                   "ruby rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup, and of these all that hold no text of the page.
RAW = frozenset("script style textarea title noembed noframes iframe xmp".split())
UNSEEN = frozenset("script style title head template noscript noembed noframes iframe object svg "
                   "canvas audio video".split())
IN_HEAD = frozenset("title meta link base script style noscript template".split())
#: Elements that a new one of the same group ends, and the elements that shield them.
GROUPS = {tag: group for group in ("li", "dt dd", "tr", "td th", "option", "thead tbody tfoot")
          for tag in group.split()}
SHIELDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"},
           "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"},
           "thead": {"table"}, "tbody": {"table"}, "tfoot": {"table"}}

#: Words in class, id and role, by what they tend to mark.
CUES = {word: cue for cue, words in {
    "menu": "nav navigation navbar menu menubar breadcrumb breadcrumbs crumbs pagination pager "
            "toc tabs toolbar skip",
    "header": "header masthead topbar top logo branding banner hero",
    "footer": "footer foot bottom colophon copyright legal imprint",
    "side": "sidebar side aside rail widget widgets complementary secondary",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay dialog toast warning "
              "announcement privacy",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion "
              "banner adslot dfp",
    "form": "form search login signin signup register newsletter subscribe subscription contact",
    "comment": "comment comments reply replies discussion disqus respond responses feedback",
    "more": "related share sharing social recommended recommendations trending popular tags tag "
            "author byline bio meta next previous",
    "content": "article content main body post entry story text prose page document",
}.items() for word in words.split()}


class Element:
    """A block element with the texts that belong to it directly."""

    __slots__ = ("attributes", "length", "linked", "own", "own_linked", "parent", "tag")

    def __init__(self, tag: str, parent: int, attributes: str):
        self.tag, self.parent, self.attributes = tag, parent, attributes
        self.own = self.own_linked = self.length = self.linked = 0


class TagEnds:
    """Finds where the tags of a page end, in time that grows with the page's length only.

    Quotes that never close would make each tag read on to the end of the page,
    so those that led nowhere once are remembered.
    """

    def __init__(self, html: str):
        self.html, self.unpaired = html, set()

    def find(self, at: int) -> int:
        """The first ``>`` outside quotes from ``at`` on; if there is none, the first of all."""
        if self.html[at] == ">":
            return at
        place, opened = at, []
        while stop := TAG_STOP.search(self.html, place):
            if stop[0] == ">":
                return stop.start()
            if stop.start() in self.unpaired:
                break
            opened.append(stop.start())
            place = self.html.find(stop[0], stop.end()) + 1
            if not place:
                break
        self.unpaired.update(opened)
        return self.html.find(">", at)


def parse(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The block elements of a page, parents first, and its texts with the element of each.

    Text runs on through inline elements and ends where a block begins or ends.
    Markup is taken as browsers take it where end tags are missing or misplaced.
    """
    elements, open_, blocks = [Element("html", -1, "")], [(0, "html")], []
    run, at, links, unseen = [], 0, 0, 0
    # At which depths each tag is open, and up to where tags can be complete.
    depths, tag_ends, last = defaultdict(list), TagEnds(html), html.rfind(">") + 1

    def nearest(tags: Iterable[str]) -> int:
        return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)

    def end_run() -> None:
        text = " ".join("".join(part for part, _ in run).split())
        if text:
            owner = elements[open_[-1][0]]
            owner.own += len(text)
            owner.own_linked += min(len(text), sum(len(part) for part, linked in run if linked))
            blocks.append((open_[-1][0], text))
        run.clear()

    def end(depth: int) -> None:
        nonlocal unseen
        end_run()
        for _, tag in open_[depth:]:
            unseen -= tag in UNSEEN
            depths[tag].pop()
        del open_[depth:]

    while at < len(html):
        token = MARKUP.search(html, at, last)
        # Behind the last complete tag, only a comment can begin.
        start = token.start() if token else html.find("<!--", at)
        text = html[at:start if start >= 0 else len(html)]
        if text and not unseen:
            run.append((unescape(text), links > 0))
        if not token:
            break
        at, close, tag = token.end(), *token.groups()
        if token[0] == "<!--":
            at = html.find("-->", at) + 3
            if at < 3:
                break
        if not tag:
            continue
        attributes = html[at:tag_ends.find(at)]
        at += len(attributes) + 1
        tag = tag.lower()
        if tag in INLINE:
            links = max(0, links + (-1 if close else 1)) if tag == "a" else links
        elif tag == "br":
            run.append((" ", False))
        elif close:
            if depth := nearest([tag]):
                end(depth)
                links = 0
        else:
            end_run()
            links = 0
            if open_[-1][1] == "head" and tag not in IN_HEAD:
                end(len(open_) - 1)
            if tag in ("html", "body"):
                elements[0].attributes += attributes
                continue
            if tag in GROUPS and (depth := nearest(GROUPS[tag].split())) > nearest(SHIELDS[tag]):
                end(depth)
            if open_[-1][1] == "p":
                end(len(open_) - 1)
            if tag in VOID:
                continue
            if tag in RAW:
                closing = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                at = closing.start() if closing else len(html)
                after = html.find(">", at)
                at = after + 1 if after >= 0 else len(html)
                continue
            elements.append(Element(tag, open_[-1][0], attributes))
            depths[tag].append(len(open_))
            open_.append((len(elements) - 1, tag))
            unseen += tag in UNSEEN
    end_run()
    return elements, blocks


def _step(value: float, *borders: float) -> int:
    return sum(value >= border for border in borders)


def looks(elements: Sequence[Element]) -> list[list[str]]:
    """What speaks for or against each element, as names of features."""
    for element in elements:
        element.length, element.linked = element.own, element.own_linked
    for element in reversed(elements):
        if element.parent >= 0:
            above = elements[element.parent]
            above.length += element.length
            above.linked += element.linked
    page = elements[0].length or 1
    found = []
    for element in elements:
        names = ["any", f"tag {element.tag}", f"share {_step(element.length / page, .02, .1, .3, .6)}"]
        if element.own:
            names += [f"own {_step(element.own, 25, 80, 250)}",
                      f"own links {_step(element.own_linked / element.own, .01, .3, .7)}"]
        if element.length:
            names.append(f"links {_step(element.linked / element.length, .1, .3, .6)}")
        if element.attributes:
            for name, *values in ATTRIBUTE.findall(element.attributes):
                value, name = "".join(values), name.lower()
                if name in ("class", "id", "role", "itemprop"):
                    names += {f"cue {CUES[w]}" for w in map(str.lower, NAME_WORD.findall(value)) if w in CUES}
                elif name == "hidden" or name == "aria-hidden" and value == "true" \
                        or name == "style" and re.search(r"display\s*:\s*none", value):
                    names.append("hidden")
        found.append(names)
    return found


class TreeModel:
    """Weights of looks and of (parent, child) values; value 1 is main text."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.pairs = {(0, 0): 1.0, (0, 1): -1.0, (1, 0): 0.0, (1, 1): 0.5}

    def marginals(self, elements: Sequence[Element], names: Sequence[list[str]]):
        """The probability of each element, and of each pair of values with its parent."""
        get, pair = self.weights.get, {k: exp(v) for k, v in self.pairs.items()}
        n = len(elements)
        # Beliefs are pairs of numbers for values 0 and 1, scaled to add up to 1.
        belief, message = [(1.0, 1.0)] * n, [(1.0, 1.0)] * n
        for i in range(n):
            odds = exp(max(-30.0, min(30.0, sum(get(name, 0.0) for name in names[i]))))
            belief[i] = (1 / (1 + odds), odds / (1 + odds))
        for i in range(n - 1, 0, -1):  # upwards: all children come after their parent
            no, yes = belief[i]
            up = (pair[0, 0] * no + pair[0, 1] * yes, pair[1, 0] * no + pair[1, 1] * yes)
            message[i] = up
            above = elements[i].parent
            no, yes = belief[above][0] * up[0], belief[above][1] * up[1]
            belief[above] = (no / (no + yes), yes / (no + yes))
        joint = [None] * n
        for i in range(1, n):  # downwards: the parent's belief is final by now
            above, up, own = belief[elements[i].parent], message[i], belief[i]
            both = {(a, b): above[a] / up[a] * pair[a, b] * own[b] for a in (0, 1) for b in (0, 1)}
            total = sum(both.values())
            joint[i] = {k: v / total for k, v in both.items()}
            belief[i] = (joint[i][0, 0] + joint[i][1, 0], joint[i][0, 1] + joint[i][1, 1])
        return [yes for _, yes in belief], joint

    def fit(self, pages: Iterable[str], rounds: int = 60, rate: float = 0.3, decay: float = 2e-3) -> TreeModel:
        """Climb the likelihood of the labels of ``pages``; see ``labelled_pages`` for their form."""
        parsed = []
        for html in pages:
            elements, _ = parse(html)
            parsed.append((elements, looks(elements), _labels(elements)))
        squares: dict = {}

        def move(table: dict, key, slope: float) -> None:
            slope -= decay * table.get(key, 0.0)
            squares[key] = squares.get(key, 1e-3) + slope * slope
            table[key] = table.get(key, 0.0) + rate * slope / squares[key] ** 0.5

        for _ in range(rounds):
            for elements, names, labels in parsed:
                probability, joint = self.marginals(elements, names)
                slopes: dict = {}
                for i, label in enumerate(labels):
                    for name in names[i]:
                        slopes[name] = slopes.get(name, 0.0) + label - probability[i]
                for name, slope in slopes.items():
                    move(self.weights, name, slope)
                for key in self.pairs:
                    move(self.pairs, key, sum(
                        ((labels[elements[i].parent], labels[i]) == key) - joint[i][key]
                        for i in range(1, len(elements))))
        return self

    def main_text(self, html: str | None) -> str:
        """The blocks of main text, joined by blank lines; empty if there are none."""
        if not html:
            return ""
        elements, blocks = parse(html)
        if not blocks:
            return ""
        probability, _ = self.marginals(elements, looks(elements))
        return "\n\n".join(text for owner, text in blocks if probability[owner] >= 0.5)


def _labels(elements: Sequence[Element]) -> list[int]:
    """An element has the label stated nearest above it; what holds main text counts as such."""
    labels = []
    for element in elements:
        stated = KEEP.search(element.attributes)
        labels.append(int(stated[1]) if stated else labels[element.parent] if element.parent >= 0 else 0)
    for i in range(len(elements) - 1, 0, -1):
        if labels[i]:
            labels[elements[i].parent] = 1
    return labels


@cache
def default_model() -> TreeModel:
    """The model fitted on the labelled pages of this package."""
    return TreeModel().fit(labelled_pages())


def extract_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """Adds ``text``, the main text of ``html``, and ``n_chars``, its length in code points.

    Rows stay as they are, repeated ones too; a missing or empty page has an
    empty text.  Columns that have these names are replaced.
    """
    model = model or default_model()

    @F.arrow_udf("string")
    def main_text(pages: pa.Array) -> pa.Array:
        return pa.array([model.main_text(page.as_py()) for page in pages], pa.string())

    return pages.withColumn("text", main_text("html")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
