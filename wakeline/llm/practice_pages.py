"""Generate synthetic pages with known main text, to train the extractor when no labelled data is available.

Each page has a random layout, boilerplate and markup style. Some use semantic tags, some only descriptive
class names and some neither, so the model cannot rely on any single type of signal.
"""

import random
from collections.abc import Iterator
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wakeline.llm.dom import CUE_WORDS
from wakeline.session import configure_session

PAGES_PER_TASK = 250
WRAPPER_NAMES = (
    "wrap",
    "container",
    "row",
    "page",
    "content",
    "main",
    "layout has-sidebar",
    "page fixed-header",
)
# Content management systems also add class names for an article's features and topics.
MISLEADING_NAMES = (
    "has-comments",
    "tag-social",
    "category-legal",
    "top",
    "no-ads",
    "with-sidebar",
)
PARAGRAPH_TEMPLATES = (
    '<p class="x3">{}</p>',
    '<p class="text">{}</p>',
    "<div>{}</div>",
    '<div class="x3">{}</div>',
    '<div class="x3"><p>{}</p></div>',
    "<div><p>{}</p></div>",
    "<li>{}</li>",
    "{}<br>",
)


class SyntheticPage:
    """A randomly generated page. `blocks` collects the ground-truth main text as `html` is built."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.semantic_rate, self.naming_rate = self.draw.choice(
            [0, 0.6, 1, 1]
        ), self.draw.choice([0, 0, 0.7, 1, 1])
        self.paragraph_form = (
            self.draw.choice(PARAGRAPH_TEMPLATES) if self.chance(0.45) else "<p>{}</p>"
        )
        self.paragraph_words = self.draw.choice([2, 8, 20, 30, 50, 80])
        self.blocks = []
        self.html = self.page()

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability

    def some(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self.draw.randint(min_count, max_count))
        )

    def maybe(self, probability: float, *builders) -> str:
        """Call each builder with the given probability, in random order, and concatenate the results."""
        return "".join(
            builder()
            for builder in self.draw.sample(builders, len(builders))
            if self.chance(probability)
        )

    def words(self, min_words: int, max_words: int) -> str:
        lengths = self.draw.choices(
            range(2, 10), k=self.draw.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self.draw.choices(ascii_lowercase, k=length)) for length in lengths
        )

    def prose(self, median_words: int) -> str:
        count = max(1, round(median_words * self.draw.lognormvariate(0, 0.8)))
        suffixes = self.draw.choices(
            ["", ",", "."], [self.draw.choice([8, 14, 30]), 1, 1], k=count - 1
        )
        suffixes.append("." * self.chance(0.5 if count < 12 else 0.9))
        return " ".join(
            word + suffix
            for word, suffix in zip(self.words(count, count).split(), suffixes)
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def box(self, content: str, tag: str = "div", cue: str | None = None) -> str:
        """Wrap `content` in an element, using `tag` at `semantic_rate` and a class name for `cue` at `naming_rate`."""
        tag = tag if self.chance(self.semantic_rate) else "div"
        class_name = "x1" if self.chance(0.7 if tag == "div" else 0.2) else ""
        if cue and self.chance(self.naming_rate):
            class_name = self.draw.choice(
                CUE_WORDS[f"{cue}_cue"].split()
            ) + self.draw.choice([""] * 7 + ["-content"])
            if cue == "content" and self.chance(0.2):
                class_name = " ".join(
                    [
                        class_name,
                        *self.draw.sample(MISLEADING_NAMES, self.draw.randint(1, 2)),
                    ]
                )
        return (
            f'<{tag} class="{class_name}">{content}</{tag}>'
            if class_name
            else f"<{tag}>{content}</{tag}>"
        )

    def wrapped(self, content: str) -> str:
        while self.chance(0.3):
            class_name = (
                self.draw.choice(WRAPPER_NAMES)
                if self.chance(self.naming_rate)
                else "x2"
            )
            content = f'<div class="{class_name}">{content}</div>'
        return content

    def remark(self, median_words: int = 12) -> str:
        text = f"{self.prose(median_words)} {self.maybe(0.3, self.link)}"
        return self.draw.choice(
            [f"<p>{text}</p>", f"<p>{text}</p>", f"<div>{text}</div>", f"{text}<br>"]
        )

    def label(self) -> str:
        return f"<h3>{self.words(1, 4)}</h3>"

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.3):
            return self.some(lambda: self.link(max_words) + " | ", 2, 8)
        return f"<ul>{self.some(lambda: f'<li>{self.link(max_words)}</li>', 1, 7)}</ul>"

    def button(self) -> str:
        return f"<button>{self.words(1, 2)}</button>"

    def menu(self) -> str:
        return self.box(self.links(), "nav", "menu")

    def masthead(self) -> str:
        site_name = self.draw.choice([self.link(), self.prose(2)])
        site_name = (
            f"<h1>{site_name}</h1>" if self.chance(0.45) else self.box(site_name)
        )
        return self.box(
            site_name + self.maybe(0.4, self.remark, self.menu, self.form),
            "header",
            "header",
        )

    def footer(self) -> str:
        return self.box(
            self.maybe(0.4, self.links) + self.some(self.remark, 1, 2),
            "footer",
            "footer",
        )

    def notice(self) -> str:
        return self.box(
            self.remark(25) + self.some(self.button, 0, 2),
            self.draw.choice(["div", "dialog"]),
            "notice",
        )

    def advert(self) -> str:
        content = self.draw.choice([self.prose(10), self.remark(20), self.link(10)])
        return self.box(content, self.draw.choice(["div", "div", "aside"]), "advert")

    def form(self) -> str:
        fields = self.some(
            lambda: f"<label>{self.words(1, 4)}</label><input>", 0, 2
        ) + self.maybe(0.8, self.button)
        form = f"<form>{self.maybe(0.5, self.label, self.remark)}{fields}</form>"
        return (
            self.box(self.maybe(0.4, self.remark) + form, cue="form")
            if self.chance(0.4)
            else form
        )

    def sharing(self) -> str:
        return self.box(
            self.maybe(0.3, lambda: self.words(1, 2) + ": ") + self.links(),
            cue="social",
        )

    def hidden(self) -> str:
        return self.draw.choice(
            [f"<div hidden>{self.remark(30)}</div>", f"<p hidden>{self.prose(30)}</p>"]
        )

    def related(self) -> str:
        tag = self.draw.choice(["div", "div", "article"])
        teasers = self.some(
            lambda: self.box(f"<h4>{self.link(8)}</h4>{self.remark(20)}", tag), 1, 4
        )
        content = self.maybe(0.7, self.label) + (
            teasers if self.chance(0.4) else self.links(9)
        )
        return self.box(content, self.draw.choice(["aside", "section"]), "aside")

    def sidebar(self) -> str:
        about = self.maybe(0.6, self.label) + self.some(lambda: self.remark(30), 0, 3)
        widgets = self.links(6) * self.chance(0.7) + self.maybe(
            0.3, self.related, self.advert
        )
        return self.box(about + widgets, "aside", "aside")

    def comments(self) -> str:
        tag = self.draw.choice(["div", "div", "article", "li"])
        median_words = self.draw.choice([10, 25, 60, 150])
        has_author = self.chance(0.8)
        has_reply_link = self.chance(0.5)
        cue = self.draw.choice(["comment", None])

        def build_comment() -> str:
            author = (
                self.box(self.draw.choice([self.link(), self.words(1, 5)])) * has_author
            )
            body = self.some(lambda: f"<p>{self.prose(median_words)}</p>", 1, 2)
            body = self.box(body) if self.chance(0.3) else body
            return self.box(author + body + self.link(1) * has_reply_link, tag, cue)

        thread = self.some(
            build_comment if self.chance(0.7) else lambda: self.remark(median_words),
            1,
            6,
        )
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self.box(
            self.maybe(0.7, self.label) + thread + self.maybe(0.3, self.form),
            "section",
            "comment",
        )

    def block(self, wrapper: str, text: str) -> str:
        """Record `text` as main text and render it, possibly with a link. `wrapper` is a tag name or `{}` template."""
        self.blocks.append(text)
        words = text.split()
        if len(words) > 3 and self.chance(0.25):
            num_link_words = self.draw.randint(1, min(8, len(words) // 2))
            text = f'<a href="/">{" ".join(words[:num_link_words])}</a> {" ".join(words[num_link_words:])}'
        return (
            wrapper.format(text)
            if "{}" in wrapper
            else f"<{wrapper}>{text}</{wrapper}>"
        )

    def paragraph(self) -> str:
        return self.block(
            self.paragraph_form,
            self.prose(2 if self.chance(0.1) else self.paragraph_words),
        )

    def inset(self) -> str:
        def build_row() -> str:
            return f"<tr>{self.some(lambda: self.block('td', self.words(1, 4)), 2, 3)}</tr>"

        builders = [
            lambda: self.block("h2", self.words(1, 8)),
            lambda: self.block("h3", self.words(1, 8)),
            lambda: self.block(self.draw.choice(["pre", "blockquote"]), self.prose(20)),
            lambda: f"<blockquote>{self.block('p', self.prose(20))}</blockquote>",
            lambda: f"<figure><img>{self.block('figcaption', self.prose(8))}</figure>",
            lambda: f"<ul>{self.some(lambda: self.block('li', self.prose(8)), 1, 5)}</ul>",
            lambda: f"<ol>{self.some(lambda: self.block('li', self.words(1, 6)), 2, 5)}</ol>",
            lambda: f"<table>{self.some(build_row, 1, 3)}</table>",
        ]
        return self.draw.choice(builders)()

    def section(self, max_paragraphs: int) -> str:
        inset_rate = self.draw.choice([0, 0.3])
        boilerplate_rate = self.draw.choice([0, 0, 0.03])
        boilerplate = (
            self.advert,
            self.advert,
            self.related,
            self.form,
            self.sharing,
            self.notice,
            self.hidden,
        )

        def build_segment() -> str:
            return (
                self.paragraph()
                + self.maybe(inset_rate, self.inset)
                + self.maybe(boilerplate_rate, *boilerplate)
            )

        content = self.some(build_segment, 1, max_paragraphs)
        return (
            f"<ul>{content}</ul>" if self.paragraph_form.startswith("<li>") else content
        )

    def article(self) -> str:
        title = self.maybe(
            0.8,
            lambda: self.block(self.draw.choice(["h1"] * 3 + ["h2"]), self.prose(6)),
        )
        title = self.box(title, "header", "header") if self.chance(0.3) else title
        if self.chance(0.12):
            body = self.some(
                lambda: self.box(self.section(5), "section")
                + self.maybe(0.15, self.advert),
                2,
                4,
            )
        else:
            body = self.section(self.draw.choice([1, 2, 6, 12, 25]))
        body = self.box(body, cue="content") if self.chance(0.3) else body
        body += self.maybe(0.08, self.sharing, self.related, self.comments, self.footer)
        if self.chance(0.15):
            return title + body
        prefix_html, inner_html = (
            (title, body) if self.chance(0.1) else ("", title + body)
        )
        return prefix_html + self.box(inner_html, "article", "content")

    def page(self) -> str:
        if self.chance(0.12):
            return self.wrapped(self.article())
        if self.chance(0.08) and max(self.semantic_rate, self.naming_rate) == 1:
            return self.maybe(0.3, self.masthead, self.menu, self.sidebar, self.footer)
        if self.chance(0.04):
            return self.block(
                self.draw.choice(["h1", "p", "div", "article", "{}"]), self.prose(4)
            )
        main_content = self.maybe(0.15, self.menu) + self.maybe(0.92, self.article)
        main_content += self.maybe(
            0.2, self.comments, self.comments, self.related, self.sharing, self.form
        )
        main_content = (
            self.box(main_content, "main", "content")
            if self.chance(0.4)
            else main_content
        )
        columns = [
            self.maybe(0.2, self.sidebar),
            self.wrapped(main_content),
            self.maybe(0.4, self.sidebar),
        ]
        cells = "".join(f"<td>{column}</td>" for column in columns)
        layout = (
            f"<table><tr>{cells}</tr></table>"
            if self.chance(0.08)
            else self.wrapped("".join(columns))
        )
        header = self.maybe(0.6, self.masthead, self.menu) + self.maybe(
            0.3, self.notice, self.advert
        )
        body = self.wrapped(
            header
            + layout
            + self.maybe(0.15, self.advert, self.notice)
            + self.maybe(0.9, self.footer)
        )
        body += self.maybe(0.08, self.notice, self.hidden)
        return (
            f"<body><form>{body}</form></body>"
            if self.chance(0.03)
            else f"<body>{body}</body>"
        )


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 2500, first_seed: int = 0
) -> DataFrame:
    """Generate `num_pages` deterministic pages, each with its `html` and ground-truth main `text`."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds in batches:
            pages = [SyntheticPage(seed) for seed in seeds["id"].to_pylist()]
            yield pa.RecordBatch.from_pylist(
                [{"html": page.html, "text": "\n".join(page.blocks)} for page in pages]
            )

    seeds = configure_session(spark).range(
        first_seed,
        first_seed + num_pages,
        numPartitions=max(num_pages // PAGES_PER_TASK, 1),
    )
    return seeds.mapInArrow(generate_batches, "html string, text string")
