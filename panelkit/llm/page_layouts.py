"""Labelled pages to learn from: common layouts, filled with meaningless words.

Each layout is a list of parts; ``data-content`` marks the elements whose text is the article. The layouts
cover marked-up and plain pages, so that the model learns both names and the looks of running text.
"""

from __future__ import annotations

import random

ARTICLES = (
    "<article data-content><h1>{title}</h1>{body}</article>",
    "<main><article class='post' data-content><h2>{title}</h2>{body}</article></main>",
    "<main data-content><h1>{title}</h1>{body}</main>",
    "<div id='content'><div class='entry-content' data-content>{body}</div></div>",
    "<div class='story-body article-text' data-content><h1>{title}</h1>{body}</div>",
    "<div data-content><h1>{title}</h1>{body}</div>",
    "<div><div data-content>{body}</div></div>",
    "<div id='main' data-content>{body}</div>",
    "<div id='page'><div id='main' class='column' data-content>{body}</div></div>",
    "<section data-content><h1>{title}</h1>{body}</section>",
)
#: Names that sites give to what surrounds an article, by the kind of text it holds.
AROUND = {
    "{links}": "menu nav navigation navbar breadcrumb breadcrumbs toc pagination pager tags categories related "
               "recommended popular trending more share social links sitemap skip",
    "{short}": "header masthead topbar banner hero footer copyright legal disclaimer credits meta byline notice alert warning message "
               "cookie consent gdpr popup modal overlay toast ad ads advert advertisement adsense sponsor sponsored "
               "promo promotion widget sidebar aside newsletter subscribe paywall complementary contentinfo",
    "{form}": "search login signup register contact feedback poll form",
    "{comments}": "comment comments reply replies discussion respond responses disqus thread reviews",
}
TAGS = {"{links}": ("nav", "aside", "ul"), "{short}": ("header", "footer", "aside", "dialog"), "{form}": ("form",), "{comments}": ("section",)}


def labelled_pages(count: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeiourstnldmkp") for _ in range(rng.randint(2, 9)))
    words = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high)))
    sentences = lambda low, high: " ".join(f"{words(4, 18).capitalize()}." for _ in range(rng.randint(low, high)))

    def fill(kind: str) -> str:
        if kind == "{links}":
            items = "".join(f"<li><a href='#'>{words(1, 4)}{rng.choice(('', '', '.', ','))}</a></li>" for _ in range(rng.randint(1, 8)))
            return rng.choice((items, f"<ul>{items}</ul>"))
        if kind == "{form}":
            return f"<label>{words(1, 3)}</label><input><p>{words(2, 9)}</p>"
        if kind == "{comments}":
            head = rng.choice(("", f"<h2>{words(1, 2)}</h2>"))
            return head + "".join(f"<div><b>{word()}</b><p>{sentences(1, 4)}</p></div>" for _ in range(rng.randint(1, 5)))
        return rng.choice((f"<p>{sentences(1, 2)}</p>", sentences(1, 3), f"<p>{words(2, 8)}</p>", f"© {words(1, 6)}"))

    def around() -> str:
        kind = rng.choice(list(AROUND))
        name = rng.choice(AROUND[kind].split())
        tag, named = ("div", True) if rng.random() < 0.6 else (rng.choice(TAGS[kind]), rng.random() < 0.5)
        return f"<{tag} class='{name}'>{fill(kind)}</{tag}>" if named else f"<{tag}>{fill(kind)}</{tag}>"

    def block() -> str:
        return rng.choices((
            f"<p>{sentences(1, 7)}</p>", f"<p>{words(1, 6)}.</p>", f"<p><a href='#'>{words(2, 12)}.</a></p>", f"<h2>{words(1, 7)}</h2>",
            f"<ul>{''.join(f'<li>{words(2, 14)}</li>' for _ in range(3))}</ul>", f"<blockquote>{sentences(1, 3)}</blockquote>",
            f"<table><tr><td>{words(1, 3)}</td><td>{words(1, 3)}</td></tr></table>", f"<pre>{words(3, 20)}</pre>", around(),
        ), (12, 3, 2, 2, 1, 1, 1, 1, 2))[0]

    pages = []
    for _ in range(count):
        body = "".join(block() for _ in range(rng.choice((0, 0, 1, 2, 3, 5, 8, 12))))
        article = rng.choice(ARTICLES).format(title=words(2, 12), body=f"<p>{sentences(1, 5)}</p>{body}")
        before, after = ("".join(around() for _ in range(rng.randint(0, 4))) for _ in range(2))
        pages.append(f"<html><body>{before}{article}{after}</body></html>")
    return pages
