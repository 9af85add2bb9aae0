"""Generate a small training set of synthetic pages with known main text, for when no labelled pages are available.

The classifier uses only structural features, so the words are placeholders. As on real pages, sections are marked by
tag, by class, or not at all.
"""

from __future__ import annotations

import random
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ticketlake.session import create_local_df

DEFAULT_PAGE_COUNT = 400
_MARKUP_STYLES = (
    ["element"],
    ["class"],
    ["none"],
    ["none", "flat"],
    ["element", "class", "none"],
)


def generate_labelled_pages(
    spark: SparkSession, num_pages: int = DEFAULT_PAGE_COUNT, seed: int = 0
) -> DataFrame:
    """Return synthetic ``html, main_text`` rows. The output is deterministic for the same arguments."""
    rng = random.Random(seed)
    return create_local_df(
        spark,
        [_PageGenerator(rng).render() for _ in range(num_pages)],
        "html string, main_text string",
    )


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance, self.serial = rng, count()
        self.styles = rng.choice(_MARKUP_STYLES)
        self.main: list[str] = []

    def render(self) -> tuple[str, str]:
        before = [
            self.part(
                "dialog",
                "cookie-notice",
                f"<p>{self.words(8, 35)} {self.link(1, 3)}</p>",
            ),
            self.part(
                "header",
                "masthead",
                f"<div>{self.link(1, 3)}</div><div>{self.words(2, 9)}</div>",
            ),
            self.part("nav", "menu", self.link_list(1, 2)),
            self.part(
                "nav", "breadcrumbs", " / ".join(self.link(1, 2) for _ in range(3))
            ),
            self.part("aside", "ad", self.words(3, 25)),
        ]
        comments = (
            f"<div><div>{self.words(1, 4)}</div><p>{self.words(3, 50)}</p></div>"
            for _ in self.some(1, 4)
        )
        about_html = f"<h3>{self.words(1, 3)}</h3><p>{self.words(5, 35)}</p>"
        after = [
            self.part(
                "aside", "comments", f"<h3>{self.words(1, 2)}</h3>{''.join(comments)}"
            ),
            self.part("aside", "sidebar", about_html + self.link_list(3, 9)),
            self.part(
                "form", "newsletter", f"<label>{self.words(3, 14)}</label><input>"
            ),
            self.part(
                "aside", "sponsored", f"<p>{self.words(3, 20)} {self.link(1, 4)}</p>"
            ),
            self.part(
                "footer",
                "footer",
                f"<p>{self.words(4, 30)}</p>{self.link(1, 2)} | {self.link(1, 2)}",
            ),
        ]
        keep_prob = self.chance.choice([0.1, 0.5, 0.9])
        before, after = (
            "".join(part for part in parts if self.chance.random() < keep_prob)
            for parts in (before, after)
        )
        return f"<html><body>{before}{self.article()}{after}</body></html>", " ".join(
            self.main
        )

    def article(self) -> str:
        title = f"<h1>{self.content(2, 14)}</h1>" if self.chance.random() < 0.9 else ""
        tag = self.chance.choice(["p", "p", "p", "div"])
        wrapper = "<div>{}</div>" if self.chance.random() < 0.3 else "{}"
        sections = range(self.chance.choice([1, 1, 1, 3]))
        max_passages = self.chance.choice([2, 9, 9])
        body = "".join(
            wrapper.format(
                "".join(self.passage(tag) for _ in self.some(1, max_passages))
            )
            for _ in sections
        )
        if self.chance.random() < 0.15:
            return title + self.part("article", "post", body)
        return self.part("article", "post", title + body)

    def passage(self, tag: str) -> str:
        match self.chance.choices(
            ["long", "short", "linked", "heading", "list", "links"], [10, 4, 3, 1, 1, 1]
        )[0]:
            case "long":
                return f"<{tag}>{self.content(15, 160)}</{tag}>"
            case "short":
                return f"<{tag}>{self.content(1, 14)}</{tag}>"
            case "linked":
                return f'<{tag}>{self.content(1, 25)} <a href="/">{self.content(1, 6)}</a></{tag}>'
            case "heading":
                return f"<h2>{self.content(1, 8)}</h2><{tag}>{self.content(15, 90)}</{tag}>"
            case "list":
                return f"<ul>{''.join(f'<li>{self.content(1, 18)}' for _ in self.some(2, 5))}</ul>"
        return self.part("aside", "related", self.link_list(1, 8))

    def part(self, tag: str, class_name: str, inner_html: str) -> str:
        html_by_style = {
            "element": f"<{tag}>{inner_html}</{tag}>",
            "class": f'<div class="{class_name}">{inner_html}</div>',
            "none": f"<div>{inner_html}</div>",
            "flat": f"<hr>{inner_html}<hr>",
        }
        return html_by_style[self.chance.choice(self.styles)]

    def link_list(self, min_words: int, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self.link(min_words, max_words)}</li>' for _ in self.some(2, 6))}</ul>"

    def link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self.words(min_words, max_words)}</a>'

    def content(self, min_words: int, max_words: int) -> str:
        self.main.append(self.words(min_words, max_words))
        return self.main[-1]

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self.serial):04d}" for _ in self.some(min_words, max_words)
        )

    def some(self, min_count: int, max_count: int) -> range:
        return range(self.chance.randint(min_count, max_count))
