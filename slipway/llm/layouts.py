"""Labelled example pages for the main-text model, drawn from common page layouts.

The text is made up; only the markup, the names of its parts and the kind of text in each
part matter to the model. Elements that hold the article carry the attribute ``data-main``.
"""

from __future__ import annotations

import random
from html import escape

#: Names that sites give to the parts around an article, the tags that hold them, and what stands in them.
AROUND = {
    "nav navbar menu main-menu top-nav navigation breadcrumb breadcrumbs site-nav links toc": ("nav ul div", "links"),
    "header site-header masthead topbar page-header branding logo": ("header div", "slogan links"),
    "footer site-footer page-footer bottom copyright legal imprint colophon": ("footer div", "slogan links prose"),
    "sidebar aside rail widget related recommended popular trending more-stories latest": ("aside div section", "links teasers prose"),
    "ad ads advert advertisement sponsored sponsor promo banner promotion adsense": ("div aside section", "slogan prose links"),
    "cookie cookies cookie-notice consent gdpr notice alert popup modal overlay disclaimer warning": ("div section p", "slogan prose button"),
    "newsletter subscribe signup search login search-box contact-form poll": ("form div", "form"),
    "comments comment comment-list discussion replies responses reader-comments disqus reviews": ("section div ol", "comments"),
    "share social sharing tags byline-links pagination pager post-nav tools": ("div ul", "links slogan"),
}

#: Names of elements that hold the article, and of those that hold everything.
MAIN = "article post entry content article-body post-content entry-content story main-text story-body body-text text prose".split()
WHOLE = "page wrapper container site main layout row column col grid inner wrap outer app root primary".split()


class Layout:
    """Draws the pages of one random state."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        word = lambda: "".join(self.draw.choices("aeinorstlu", k=self.draw.randint(2, 9)))
        return " ".join(word() for _ in range(self.draw.randint(least, most)))

    def prose(self, most: int = 5) -> str:
        return " ".join(f"{self.words(1, 18).capitalize()}{self.draw.choice(', ; '.split() + [''])} {self.words(1, 12)}." for _ in range(self.draw.randint(1, most)))

    def element(self, tag: str, name: str, inside: str, more: str = "") -> str:
        named = self.draw.choice([f' class="{name}"', f' id="{name}"', f' class="{name} {self.words(1, 1)}"', ""]) if name else ""
        return f"<{tag}{named}{more}>{inside}</{tag}>"

    def around(self) -> str:
        """One part that isn't the article."""
        names = self.draw.choice(list(AROUND))
        tags, kinds = (x.split() for x in AROUND[names])
        tag, kind, name = self.draw.choice(tags), self.draw.choice(kinds), self.draw.choice(names.split())
        link = lambda: f'<a href="/{self.words(1, 1)}">{self.words(1, 4)}</a>'
        if kind == "links":
            several = [link() for _ in range(self.draw.randint(2, 9))]
            inside = "".join(f"<li>{x}</li>" for x in several) if tag in ("ul", "ol") or self.draw.random() < 0.5 else " | ".join(several)
            inside = f"<ul>{inside}</ul>" if inside.startswith("<li>") and tag not in ("ul", "ol") else inside
        elif kind == "teasers":
            inside = "".join(f"<div><h3>{link()}</h3><p>{self.prose(1)}</p></div>" for _ in range(self.draw.randint(1, 5)))
        elif kind == "comments":
            one = lambda: f'<p class="author">{self.words(1, 2)}</p><p>{self.prose(4)}</p>'
            item = "li" if tag == "ol" else "div"
            inside = "".join(self.element(item, "comment", one()) for _ in range(self.draw.randint(1, 6)))
        elif kind == "form":
            inside = f"<label>{self.words(1, 4)}</label><input name=q><button>{self.words(1, 2)}</button>"
        elif kind == "button":
            inside = f"<p>{self.prose(2)}</p><button>{self.words(1, 2)}</button>"
        else:
            inside = self.prose(3) if kind == "prose" else self.draw.choice(["", "&copy; 2020 "]) + self.words(1, 9)
            inside = f"<p>{inside}</p>" if tag != "p" and self.draw.random() < 0.5 else inside
        # What a part is must show somewhere: in its tag or in its name.
        return self.element(tag, name, inside) if tag in ("nav", "footer", "aside", "form") or kind in ("links", "form") else f'<{tag} class="{name}">{inside}</{tag}>'

    def article(self) -> str:
        blocks = [f"<h1>{self.words(2, 12)}</h1>"] if self.draw.random() < 0.9 else []
        for _ in range(self.draw.randint(1, 14)):
            kind = self.draw.random()
            if kind < 0.75:
                inside = self.prose(6) if self.draw.random() < 0.8 else self.words(1, 4)
                blocks.append(f"<p>{inside if self.draw.random() < 0.8 else f'<a href=/x>{self.words(1, 3)}</a> {inside}'}</p>")
            elif kind < 0.85:
                blocks.append(f"<h2>{self.words(1, 8)}</h2>")
            elif kind < 0.9:
                blocks.append(f"<ul>{''.join(f'<li>{self.words(1, 15)}</li>' for _ in range(self.draw.randint(2, 6)))}</ul>")
            elif kind < 0.93:
                blocks.append(f"<blockquote><p>{self.prose(2)}</p></blockquote>")
            elif kind < 0.96:
                blocks.append(f"<table><tr><th>{self.words(1, 2)}</th><td>{self.words(1, 4)}</td></tr></table>")
            else:
                blocks.append(f"<figure><img src=x><figcaption>{self.words(2, 12)}</figcaption></figure>")
        if self.draw.random() < 0.5:
            blocks.insert(self.draw.randint(1, len(blocks)), self.around().replace(">", " data-other>", 1))
        if self.draw.random() < 0.1:  # nothing holds the article
            return "".join(b.replace(">", " data-main>", 1) for b in blocks if " data-other" not in b)
        tag = self.draw.choice(["article", "article", "main", "div", "div", "section"])
        return self.element(tag, self.draw.choice(MAIN), "".join(blocks), " data-main")

    def page(self) -> str:
        before, after = ([self.around() for _ in range(self.draw.randint(0, 5))] for _ in range(2))
        body = "".join([*before, self.article(), *after])
        for _ in range(self.draw.randint(0, 2)):
            body = self.element(self.draw.choice(["div", "div", "main", "section"]), self.draw.choice(WHOLE), body)
        outside = [self.around() if self.draw.random() < 0.5 else "" for _ in range(2)]
        return f"<html><head><title>{escape(self.words(2, 6))}</title></head><body>{outside[0]}{body}{outside[1]}</body></html>"


def labelled_pages(n: int = 1500, seed: int = 1) -> list[str]:
    """``n`` pages; ``data-main`` marks the element that holds the article, ``data-other`` a foreign part inside it."""
    layout = Layout(seed)
    return [layout.page() for _ in range(n)]
