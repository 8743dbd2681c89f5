"""Made-up web pages with known main text, to learn from how pages are built.

Each page lays out an article among menus, notices, adverts, forms, comments and
the like, as semantic elements or as plain ones with usual class names, or with
none.  ``data-part`` tells main text (1) from the rest (0); it is no feature.
"""

from __future__ import annotations

import random

#: Usual elements and class names of each part of a page.
PARTS = {
    "main": ("article", "main article post entry content story text page body blog news single"),
    "menu": ("nav", "nav menu navbar navigation breadcrumb breadcrumbs topics links tabs pagination"),
    "header": ("header", "header masthead banner branding logo top tagline"),
    "footer": ("footer", "footer copyright bottom colophon legal imprint"),
    "side": ("aside", "sidebar aside widget related recommended trending popular more rail teaser"),
    "notice": ("div", "notice cookie consent alert popup modal overlay newsletter subscribe paywall gdpr message disclaimer"),
    "advert": ("div", "ad ads advert advertisement sponsor sponsored promo banner commercial"),
    "form": ("form", "form search login signup register contact survey poll"),
    "comments": ("section", "comments comment discussion replies respond reply thread disqus reader"),
    "share": ("div", "share social follow tags toolbar buttons"),
}
_WRAPPERS = "wrapper container layout row site grid inner outer wrap region column"


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices("etaoinsrhldcumfpgwybvk", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
    for k in range(len(words)):
        if rng.random() < 0.1 or k == len(words) - 1:
            words[k] += rng.choice(".,.!?;")
    return " ".join(words).capitalize()


def _open(rng: random.Random, tag: str, names: str, part: int | None = None) -> str:
    named = rng.choice(["", "class", "class", "id"])
    value = rng.choice(["", "site-", "c-", "main-"] if part == 0 else ["", "site-", "c-"]) + rng.choice(names.split())
    return f"<{tag}" + (f' {named}="{value}"' if named else "") + ("" if part is None else f' data-part="{part}"') + ">"


def _links(rng: random.Random) -> str:
    items = [f'<a href="#">{_words(rng, 1, 6)}</a>' for _ in range(rng.randint(1, 9))]
    return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if rng.random() < 0.7 else " | ".join(items)


def _other(rng: random.Random, part: str) -> str:
    semantic, names = PARTS[part]
    tag = semantic if rng.random() < 0.5 else "div"
    start = _open(rng, tag, names, 0)
    if tag == "div" and "=" not in start.split(" data-part")[0]:
        start = f'<div class="{rng.choice(names.split())}" data-part="0">'
    if part in ("menu", "share"):
        inner = _links(rng)
    elif part == "comments":
        inner = "".join(f"<div><b>{_words(rng, 1, 2)}</b><p>{_words(rng, 2, 60)}</p></div>" for _ in range(rng.randint(1, 8)))
    elif part == "form":
        inner = f'<label>{_words(rng, 1, 4)}</label><input name="q"><button>{_words(rng, 1, 2)}</button>'
    elif part == "side" and rng.random() < 0.6:
        inner = f"<h3>{_words(rng, 1, 3)}</h3>{_links(rng)}"
    else:
        text = _words(rng, 1, 40)
        inner = text if rng.random() < 0.5 else f"<p>{text}</p>"
    return f"{start}{inner}</{tag}>"


def _article(rng: random.Random) -> str:
    blocks = [f"<h1>{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 1, 2, 4, 8, 20])):
        kind, text = rng.random(), _words(rng, 1, rng.choice([3, 20, 120]))
        if kind < 0.8:
            blocks.append(f"<p>{text}</p>")
        elif kind < 0.85:
            blocks.append("<ul>" + "".join(f"<li>{_words(rng, 1, 15)}</li>" for _ in range(rng.randint(1, 6))) + "</ul>")
        elif kind < 0.9:
            blocks.append(f"<h2>{_words(rng, 1, 6)}</h2>")
        else:
            blocks.append(rng.choice(["<blockquote>{}</blockquote>", "<div>{}</div>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>"]).format(text))
    for part in ("advert", "share", "side", "comments", "notice", "form"):
        if rng.random() < 0.12:
            blocks.insert(rng.randint(1, len(blocks)), _other(rng, part))
    semantic, names = PARTS["main"]
    tag = rng.choice([semantic, "main", "div", "div", "section"])
    start = _open(rng, tag, names, 1)
    return f"{start}{''.join(blocks)}</{tag}>"


def made_up_page(seed: int) -> str:
    """A page of its own for each seed."""
    rng = random.Random(seed)
    before = [_other(rng, p) for p in ("notice", "header", "menu", "form", "advert", "side") if rng.random() < 0.5]
    behind = [_other(rng, p) for p in ("share", "advert", "comments", "side", "notice", "footer") if rng.random() < 0.5]
    inner = "".join(before) + _article(rng) + "".join(behind)
    for _ in range(rng.choice([0, 0, 1, 2])):
        inner = f"{_open(rng, 'div', _WRAPPERS)}{inner}</div>"
    return f"<html><head><title>{_words(rng, 1, 9)}</title></head><body>{inner}</body></html>"
