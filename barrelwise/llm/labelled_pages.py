"""Generate labelled training pages for the extractor without manual annotation.

Pages with a single plain `<article>` are labelled automatically and cover the corpus's own layouts.
Synthetic pages cover the remaining cases: sites without semantic tags, and boilerplate inside and
after the article.
"""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.llm.dom import LABEL_ATTRIBUTE
from barrelwise.llm.main_text import hash_sample

_CONTENT = f' {LABEL_ATTRIBUTE}="content"'
_CLUTTER = f' {LABEL_ATTRIBUTE}="clutter"'

# Page component -> (semantic HTML tag, common CSS class names).
_PARTS = {
    "advert": (None, "ad advert sponsored ad-slot promo"),
    "article": ("article", "content post story entry-content article-body"),
    "column": ("main", "main content page-content container"),
    "comment": ("article", "comment comment-body reply item"),
    "comments": (None, "comments comment-list discussion responses"),
    "footer": ("footer", "footer site-footer legal copyright"),
    "header": ("header", "header masthead site-header topbar"),
    "links": ("nav", "related share tags pagination"),
    "menu": ("nav", "menu navbar main-nav breadcrumbs"),
    "notice": (None, "cookie-banner notice consent newsletter"),
    "sidebar": ("aside", "sidebar widget rail trending"),
    "wrapper": (None, "wrapper page container row has-sidebar"),
}
_TITLES = (
    *["<h1>{}</h1>", ""] * 4,
    "<h2>{}</h2>",
    "<header><h1>{}</h1></header>",
    f"<header{_CLUTTER}><p>{{}}</p></header>",
)


def build_training_pages(
    pages: DataFrame, sample_size: int = 100, num_synthetic: int = 800
) -> DataFrame:
    """Return labelled `html` for training.

    Combines the self-labelled pages in a sample of `sample_size` with `num_synthetic` generated pages.
    """
    sample = hash_sample(pages.select("html"), sample_size)
    return select_self_labelled_pages(sample).union(
        generate_synthetic_pages(pages.sparkSession, range(num_synthetic))
    )


def select_self_labelled_pages(pages: DataFrame) -> DataFrame:
    """Select pages with a single, prose-only `<article>` and label that element as content."""
    article = F.regexp_extract("html", r"(?is)<article\b[^>]*>(.*)</article>", 1)
    boilerplate_pattern = (
        r"(?i)<(?:aside|div|footer|form|header|nav|section|ul)\b|\b(?:class|id|role)="
    )
    is_plain = (article != "") & ~article.rlike(boilerplate_pattern)
    has_single_article = F.regexp_count("html", F.lit(r"(?i)<article\b")) == 1
    labelled_html = F.regexp_replace("html", r"(?i)<article\b", f"$0{_CONTENT}")
    return pages.where(has_single_article & is_plain).select(
        labelled_html.alias("html")
    )


def generate_synthetic_pages(spark: SparkSession, seeds: range) -> DataFrame:
    """Generate one labelled page per seed, with filler text and a random layout."""

    @F.arrow_udf("string")
    def generate_html(seed_batch: pa.Array) -> pa.Array:
        return pa.array(
            [_PageGenerator(seed).page() for seed in seed_batch.to_pylist()],
            pa.string(),
        )

    return spark.range(seeds.start, seeds.stop).select(
        generate_html("id").alias("html")
    )


class _PageGenerator:
    """Random page generator with one dominant markup style: semantic tags, class names or neither."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.style = self.random.choice(["tags", "names", "none"])
        self.codes = self.random.choice([1, 999, 999])
        rare_formats = ["<div>{}</div>", "{}<br><br>", "<div><p>{}</p></div>"]
        self.paragraph = self.random.choice(["<p>{}</p>"] * 5 + rare_formats)

    def page(self) -> str:
        after_article = self.some(
            0.35, self.links, self.advert, self.comments, self.form
        )
        main_column = (
            self.some(0.2, self.advert)
            + self.article() * self.chance(0.97)
            + after_article
        )
        if self.chance(0.5):
            main_column = self.part("column", main_column)
        columns = self.random.sample([main_column, self.some(0.5, self.sidebar)], 2)
        if self.chance(0.1):
            columns = [
                "<table><tr><td>",
                "</td><td>".join(columns),
                "</td></tr></table>",
            ]
        top = self.some(0.6, self.header, self.menu, self.notice, self.advert)
        bottom = self.some(0.8, self.footer) + self.some(0.2, self.notice)
        body = top + self.maybe_wrapped("".join(columns)) + bottom
        body = f"<form>{body}</form>" if self.chance(0.04) else self.maybe_wrapped(body)
        return f"<html><body>{body}</body></html>" if self.chance(0.9) else body

    def article(self) -> str:
        num_blocks = self.random.choice([1, 1, 2, 3, 5, 8, 12])
        blocks = [self.prose(), *(self.block() for _ in range(num_blocks - 1))]
        if self.chance(0.2):
            blocks = [
                f"<section>{''.join(blocks[i:i + 3])}</section>"
                for i in range(0, num_blocks, 3)
            ]
        body = "".join(blocks)
        if self.chance(0.25):
            body = self.part(
                "article", body, style=self.random.choice(["names", "none"])
            )
        title = self.random.choice(_TITLES)
        trailer = self.some(
            0.15, self.links, self.comments, self.footer, self.form, marked=True
        )
        html = title.format(self.words(1, 12)) + body + trailer
        if self.chance(0.06):
            return f"<table><tr><td>{self.link_list()}</td><td{_CONTENT}>{html}</td></tr></table>"
        return self.part("article", html, _CONTENT)

    def block(self) -> str:
        items = [self.words(1, 15) for _ in range(self.random.randint(2, 4))]
        variants = [
            f"<h2>{self.words(1, 8)}</h2>",
            f"<ul><li>{'</li><li>'.join(items)}</li></ul>",
            f"<table><tr><td>{'</td><td>'.join(items)}</td></tr></table>",
            f"<blockquote><p>{self.words(5, 40)}</p></blockquote>",
            f"<pre>{self.words(2, 30)}</pre>",
            f"<figure><img><figcaption>{self.words(2, 12)}</figcaption></figure>",
            f"<div><p>{self.words(5, 60)}</p></div>",
        ]
        clutter = self.some(
            0.04, self.advert, self.links, self.notice, self.sidebar, marked=True
        )
        return clutter + (
            self.prose() if self.chance(0.65) else self.random.choice(variants)
        )

    def prose(self) -> str:
        text = self.words(1, 6) if self.chance(0.2) else self.words(8, 120)
        return self.paragraph.format(
            f"{text} {self.link()}" if self.chance(0.25) else text
        )

    def header(self, marked: bool) -> str:
        tag = self.random.choice(["h1", "div", "p"])
        title = (
            f"<{tag}>{self.link() if self.chance(0.5) else self.words(1, 8)}</{tag}>"
        )
        return self.clutter("header", title + self.some(0.4, self.menu), marked)

    def menu(self, marked: bool) -> str:
        return self.clutter("menu", self.link_list(), marked)

    def links(self, marked: bool) -> str:
        title = f"<h3>{self.words(1, 3)}</h3>" * self.chance(0.5)
        return self.clutter(
            "links", title + self.link_list(), marked and self.chance(0.5)
        )

    def advert(self, marked: bool) -> str:
        return self.clutter("advert", self.remark(), marked)

    def notice(self, marked: bool) -> str:
        return self.clutter("notice", self.remark(), marked)

    def footer(self, marked: bool) -> str:
        return self.clutter(
            "footer", self.link_list() * self.chance(0.4) + self.remark(), marked
        )

    def sidebar(self, marked: bool) -> str:
        about = f"<p>{self.words(10, 70)}</p>" * self.chance(0.5)
        inner_html = (
            f"<h3>{self.words(1, 3)}</h3>{about}{self.link_list() * self.chance(0.7)}"
        )
        return self.clutter("sidebar", inner_html, marked)

    def comments(self, marked: bool) -> str:
        author = self.random.choice(
            [f"<div>{self.link()}</div>", f"<b>{self.words(1, 3)}</b>", ""]
        )
        comment_template = self.part("comment", author + "<p>{}</p>")
        entries = "".join(
            comment_template.format(self.words(3, 90))
            for _ in range(self.random.randint(1, 5))
        )
        return self.clutter("comments", f"<h3>{self.words(1, 2)}</h3>{entries}", marked)

    def form(self, marked: bool) -> str:
        return f"<form{_CLUTTER}>{self.remark()}<input></form>"

    def remark(self) -> str:
        text = self.words(3, 30) + f" {self.link()}" * self.chance(0.4)
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def link_list(self) -> str:
        links = [self.link() for _ in range(self.random.randint(2, 5))]
        if self.chance(0.6):
            return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
        return " | ".join(links)

    def link(self) -> str:
        return f'<a href="/">{self.words(1, 5)}</a>'

    def maybe_wrapped(self, inner_html: str) -> str:
        return self.part("wrapper", inner_html) if self.chance(0.35) else inner_html

    def clutter(self, role: str, inner_html: str, marked: bool) -> str:
        """Render a component labelled as clutter.

        `marked` forces a semantic tag or class name, because unmarked clutter inside an article is
        indistinguishable from content.
        """
        style = self.random.choice(["tags", "names"]) if marked else None
        return self.part(role, inner_html, _CLUTTER, style)

    def part(
        self, role: str, inner_html: str, label: str = "", style: str | None = None
    ) -> str:
        tag, class_names = _PARTS[role]
        style = style or (
            self.style if self.chance(0.8) else self.random.choice(["names", "none"])
        )
        if style == "tags" and tag:
            return f"<{tag}{label}>{inner_html}</{tag}>"
        opaque_name = f"x{self.random.randrange(self.codes)}"
        class_name = (
            opaque_name if style == "none" else self.random.choice(class_names.split())
        )
        return f'<div class="{class_name}"{label}>{inner_html}</div>'

    def some(self, probability: float, *renderers, marked: bool = False) -> str:
        return "".join(
            render(marked) for render in renderers if self.chance(probability)
        )

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(["filler"] * self.random.randint(min_words, max_words))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
