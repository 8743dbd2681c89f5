"""A web page as a tree of blocks and their text runs, and what describes each node."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import log1p

#: Elements that start on a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never read as text.
HIDDEN = frozenset("head script style template noscript title textarea select button svg iframe object canvas audio video".split())
#: Open elements that end where one of these starts.
_ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}
_NAMING = ("class", "id", "role", "itemprop")
_WORD = re.compile("[a-z]+")
FEATURES = 17


class PageTree(HTMLParser):
    """Nodes in page order: the page itself, its blocks, and their runs of text (``texts`` is None for others).

    Tags that are missing are implied as browsers do for paragraphs, list
    items and table cells; an end tag closes all that is open inside.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.words, self.texts, self.linked = [-1], [[]], [None], [0]
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._run: list[str] = []
        self._run_linked, self._link = 0, False
        # A comment that never ends hides the rest of the page.
        self.feed(html + "-->" if html.rfind("<!--") > html.rfind("-->") else html)
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        text = " ".join("".join(self._run).split())
        if text:
            self.parents.append(next(node for _, node in reversed(self._open) if node is not None))
            self.words.append([])
            self.texts.append(text)
            self.linked.append(min(self._run_linked, len(text)))
        self._run, self._run_linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self._link = True
        elif tag in ("br", "hr"):
            self._run.append(" ")
        if tag not in BLOCKS and tag not in HIDDEN:
            return
        ends = _ENDS.get(tag, ())
        while self._open[-1][0] in ends or (self._open[-1][0] == "p" and tag in BLOCKS):
            self._pop()
        if tag in HIDDEN or self._open[-1][1] is None:
            self._open.append((tag, None))
            return
        self._end_run()
        self._link = False
        words = [f"<{tag}>"]
        for name, value in attrs:
            if value and name in _NAMING:
                words += _WORD.findall(value.lower())
            elif name == "data-part":
                words.append(f"={value}")
        self.parents.append(self._open[-1][1])
        self.words.append(words)
        self.texts.append(None)
        self.linked.append(0)
        self._open.append((tag, len(self.parents) - 1))

    def _pop(self) -> None:
        if self._open[-1][1] is not None:
            self._end_run()
            self._link = False
        self._open.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link = False
        elif any(tag == name for name, _ in self._open[1:]):
            while self._open[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._run.append(data)
            self._run_linked += len(data) if self._link else 0


def features(tree: PageTree, evidence: dict[str, float]) -> list[list[float]]:
    """Each node's features: depth, text and link density of its subtree, its siblings, and the evidence of its and its ancestors' names."""
    parents, n = tree.parents, len(tree.parents)
    chars = [len(t) if t else 0 for t in tree.texts]
    marks = [sum(map(t.count, ".,;:!?")) if t else 0 for t in tree.texts]
    linked, blocks, start, total = list(tree.linked), [t is None for t in tree.texts], [], 0
    for size in chars:
        start.append(total)
        total += size
    for k in range(n - 1, 0, -1):
        for of in (chars, marks, linked, blocks):
            of[parents[k]] += of[k]
    children: list[list[int]] = [[] for _ in range(n)]
    for k in range(1, n):
        children[parents[k]].append(k)
    place = {c: (i, own) for own in children for i, c in enumerate(own)}
    depth, lowest, highest, rows = [0] * n, [0.0] * n, [0.0] * n, []
    for k in range(n):
        up, (i, beside) = max(parents[k], 0), place.get(k, (0, [k]))
        own = sum(evidence.get(w, 0.0) for w in tree.words[k])
        depth[k] = depth[up] + 1
        lowest[k], highest[k] = min(lowest[up], own), max(highest[up], own)
        size = chars[k] or 1
        rows.append([
            float(tree.texts[k] is not None), float(depth[k]), log1p(chars[k]), linked[k] / size, log1p(size / (1 + blocks[k])), marks[k] / size,
            start[k] / (total or 1), chars[k] / (total or 1), log1p(len(beside)), i / len(beside),
            log1p(chars[beside[i - 1]]) if i else 0.0, log1p(chars[beside[i + 1]]) if i + 1 < len(beside) else 0.0,
            own, lowest[k], highest[k], linked[up] / (chars[up] or 1), log1p(chars[up]),
        ])
    return rows


def main_blocks(parents: list[int], scores: list[float]) -> list[bool]:
    """The likeliest choice of nodes in which whatever is inside a node that is left out is left out too.

    ``scores`` are log-odds.  A node's worth is its own score with that of all
    nodes inside it that are worth keeping.
    """
    worth = list(scores)
    for k in range(len(parents) - 1, 0, -1):
        worth[parents[k]] += max(worth[k], 0.0)
    kept = [True] * len(parents)
    for k in range(1, len(parents)):
        kept[k] = kept[parents[k]] and worth[k] > 0
    return kept
