"""Synthetic training pages for the block labeller, with ground-truth labels known by construction.

Words from real pages are placed in random layouts. The markup may be informative, neutral or misleading: a part may
have a semantic tag, class or id, or a random one, and wrappers around the article may have boilerplate-like names.
Labels are never derived from markup heuristics, so the network cannot inherit a heuristic's errors.
"""

import re
from collections.abc import Iterator, Sequence
from html import escape
from random import Random
from string import ascii_lowercase
from typing import NamedTuple

from audiloom.llm.html_blocks import Page, parse_page

# Sentinel prepended to all article text. It is not a word character, so it cannot leak the label to the network.
ARTICLE_MARK = "\x01"

# Boilerplate part type -> (semantic tags, common class/id keywords, content templates).
_BOILERPLATE_PARTS = {
    "menu": (
        "nav nav menu",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar topbar",
        (
            "<ul{name}>{items}</ul>",
            "<ul>{items}</ul>",
            "<ol>{items}</ol>",
            "{links}",
            "{link}",
            "{phrase}",
        ),
    ),
    "header": (
        "header",
        "banner header masthead",
        (
            "<h1>{phrase}</h1><p>{sentence}</p>",
            "<h1>{link}</h1>",
            "<h1>{phrase}</h1>",
            "{link}{menu}",
            "{sentence}",
        ),
    ),
    "footer": (
        "footer",
        "contentinfo copyright foot footer legal",
        (
            "{sentence}",
            "{phrase}",
            "{prose}",
            "{links}",
            "<ul>{items}</ul><p>{sentence}</p>",
            "<p>{sentence}</p>",
        ),
    ),
    "sidebar": (
        "aside",
        "aside complementary recommended related share sharing side sidebar social tags widget",
        (
            "{heading}<ul>{items}</ul>",
            "{heading}<p>{prose}</p>",
            "<p>{prose}</p>",
            "{prose}",
            "{links}",
            "{teasers}",
        ),
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies dialog disclaimer gdpr modal notice popup",
        (
            "<p>{prose} {link}</p><button>{phrase}</button>",
            "{sentence} {link}",
            "{prose}",
            "<p>{sentence}</p>",
        ),
    ),
    "advert": (
        "",
        "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored",
        (
            "{sentence}",
            "{prose}",
            "{phrase}",
            "<p>{prose}</p>",
            "<a>{sentence}</a>",
            "{heading}<p>{sentence}</p>",
        ),
    ),
    "form": (
        "form",
        "form login newsletter search signup subscribe",
        (
            "<p>{sentence}</p><label>{phrase}</label><button>{phrase}</button>",
            "{heading}<textarea>{prose}</textarea>",
        ),
    ),
    "comments": (
        "",
        "comment commentlist comments discussion replies reply respond",
        (
            "{heading}{remarks}",
            "{heading}{remarks}",
            "{remarks}",
            "{remarks}",
            "<p>{prose}</p>",
            "{prose}",
        ),
    ),
}
_CONTENT_WORDS = "article articlebody content entry main post story".split()
_NEUTRAL_WORDS = "area block body box col container inner layout left page right row site text top wrap wrapper".split()
_BOILERPLATE_WORDS = [
    word for _, words, _ in _BOILERPLATE_PARTS.values() for word in words.split()
]
_PLAIN_TAGS = ("div", "section")

_PARTS_BEFORE_ARTICLE = "menu menu header header notice advert form sidebar".split()
_PARTS_WITHIN_ARTICLE = "advert advert advert sidebar sidebar form notice menu".split()
_PARTS_AFTER_ARTICLE = (
    "comments comments comments sidebar sidebar advert form menu notice".split()
)
_BARE_MENU_TEMPLATES = (
    "",
    "{links}",
    "{links}",
    "<center>{links}</center>",
    "<div>{links}</div>",
)
_COMMENT_TEMPLATES = (
    "<div{name}>{link}<p>{prose}</p></div>",
    "<div{name}><div{name}>{phrase}</div><div{name}>{prose}</div></div>",
    "<article{name}><p>{prose}</p></article>",
    "<article{name}><header>{phrase}</header><p>{prose}</p></article>",
    "<article{name}><footer>{phrase}</footer><p>{prose}</p></article>",
    "<ol><li><blockquote>{sentence}</blockquote><p>{prose}</p></li><li>{prose}</li></ol>",
    "<div{name}><p>{prose}</p></div>",
    "<p>{prose}</p>",
)
_ARTICLE_TEMPLATES = (
    "{heading}",
    "{heading}",
    "<p>{phrase}</p>",
    "<p>{sentence} <a{misleading}>{phrase}</a> {phrase}</p>",
    "<p>{link}</p>",
    "<ul{name}><li>{phrase}</li><li>{sentence}</li><li>{link}</li></ul>",
    "<ol><li><p>{sentence}</p></li><li>{prose}</li></ol>",
    "<dl><dt>{phrase}<dd>{sentence}</dl>",
    "<table{name}><caption>{phrase}</caption><tr><th>{phrase}<th>{phrase}<tr><td>{phrase}<td>{sentence}</table>",
    "<blockquote{name}><p>{prose}</p></blockquote>",
    "<blockquote>{sentence}</blockquote>",
    "<pre>{sentence}</pre>",
    "<details><summary>{phrase}</summary><p>{prose}</p></details>",
    "<figure{name}><figcaption>{sentence}</figcaption></figure>",
    "<section{anchor}>{heading}<p>{prose}</p></section>",
    "<section{anchor}>{heading}<p>{prose}</p><p>{sentence}</p></section>",
    "<section{anchor}><p>{prose}</p></section>",
    "<h2{anchor}>{phrase}</h2>",
    "<div{name}>{prose}</div>",
    "<div{name}><p>{prose}</p></div>",
    "{prose}",
)
_TITLE_TEMPLATES = (
    "",
    "<h1{name}>{phrase}</h1>",
    "<h1>{sentence}</h1>",
    "<h1{name}>{sentence}</h1>",
    "<h2>{sentence}</h2>",
    "<h2>{phrase}</h2>",
)
_FIELD_PATTERN = re.compile(r"\{(\w+)\}")
_WORD_COUNT_RANGES = {"phrase": (1, 4), "sentence": (5, 16), "prose": (8, 90)}


class LabelledPage(NamedTuple):
    """A parsed page with one label per block, true if the block belongs to the article."""

    page: Page
    labels: list[bool]


def generate_training_pages(
    pages: Sequence[str], count: int, seed: int = 0
) -> Iterator[LabelledPage]:
    """Yield `count` synthetic pages, cycling through `pages` for text. Falls back to random words if there is none."""
    rng = Random(seed)
    texts = (
        " ".join(block.text for block in parse_page(html).blocks).replace(
            ARTICLE_MARK, ""
        )
        for html in pages
    )
    word_lists = [words for text in texts if (words := text.split())] or [
        [_random_word(rng) for _ in range(999)]
    ]
    for i in range(count):
        page = parse_page(PageGenerator(word_lists[i % len(word_lists)], rng).page())
        yield LabelledPage(page, [ARTICLE_MARK in block.text for block in page.blocks])


class PageGenerator:
    """Generates random HTML pages. A template `{field}` expands to text, a boilerplate part or `self._field()`."""

    def __init__(self, words: list[str], rng: Random):
        self._words = words
        self._random = rng
        self._mark = ""
        # Probability of a descriptive class or id: a site may use them always, sometimes or never.
        self._telling = rng.choice([0.0, 0.5, 0.9, 1.0])
        self._nesting = rng.choice([0, 0, 1, 1, 2])
        self._naming = rng.choice([0.0, 0.5, 0.9])

    def page(self) -> str:
        rng = self._random
        if self._chance(0.03):
            return "".join(
                self._part(kind, True)
                for kind in rng.choices(list(_BOILERPLATE_PARTS), k=rng.randint(1, 4))
            )
        tag = rng.choice(
            ["article"] * 4 + ["main", "named", "named", "div", "div", "section"]
        )
        # If the article has no semantic tag, boilerplate prose needs a markup hint to be distinguishable from it.
        require_hint = tag == "named" or tag in _PLAIN_TAGS
        body = self._article(tag)
        if tag != "main" and self._chance(0.4):
            leading_parts = self._parts(["menu", "advert", "notice"], 1, require_hint)
            body = f"<main{self._wrapper_name()}>{leading_parts}{body}{self._parts(_PARTS_AFTER_ARTICLE, 2, require_hint)}</main>"
        body = self._wrapped(
            self._wrapped(body) + self._parts(_PARTS_AFTER_ARTICLE, 2, require_hint)
        )
        footer = self._part("footer", require_hint) if self._chance(0.7) else ""
        header = self._parts(_PARTS_BEFORE_ARTICLE, 4, require_hint)
        if self._chance(0.06):
            return self._in_cells(header, body, footer)
        if self._chance(0.08):
            top_menu, bottom_menu = map(
                self._fill, rng.choices(_BARE_MENU_TEMPLATES, k=2)
            )
            body = f"{top_menu}<hr>{body}<hr>{bottom_menu}"
        return self._wrapped(
            header + body + footer + self._parts(["notice"], 1, require_hint)
        )

    def _in_cells(self, header: str, body: str, footer: str) -> str:
        """Render a table-based page layout whose menus are plain cells of links."""
        top_menu, side_menu, bottom_menu = map(
            self._fill, self._random.choices(["", "{links}", "<ul>{items}</ul>"], k=3)
        )
        rows = [
            [header],
            [top_menu],
            self._random.sample([side_menu, body], 2),
            [bottom_menu],
            [footer],
        ]
        return f"<table>{''.join('<tr>' + ''.join(f'<td>{cell}</td>' for cell in row) for row in rows)}</table>"

    def _article(self, tag: str) -> str:
        rng = self._random
        num_paragraphs = rng.choice([1, 1, 2, 2, 3, 4, 6, 9]) * (
            8 if self._chance(0.01) else 1
        )
        body = rng.choices(
            ["<p>{prose}</p>", "<p>{prose}</p>", "<p{name}>{sentence}</p>"],
            k=num_paragraphs - 1,
        )
        body += rng.choices(_ARTICLE_TEMPLATES, k=rng.choice([0, 0, 1, 2, 4]))
        body.append(
            "<p>{phrase}</p>"
            if tag == "article" and self._chance(0.15)
            else "<p>{prose}</p>"
        )
        if self._chance(0.1):
            body = [part.replace("<p>{prose}</p>", "{prose}<br><br>") for part in body]
        elif self._chance(0.15):
            for attr in (self._name() for _ in range(rng.randint(1, 3))):
                body = [f"<div{attr}>{part}</div>" for part in body]
        title = rng.choice(
            _TITLE_TEMPLATES[1:4] if tag in _PLAIN_TAGS else _TITLE_TEMPLATES
        )
        if title and tag not in _PLAIN_TAGS and self._chance(0.3):
            lead = rng.choice(["", "<p>{sentence}</p>"])
            header_tag = rng.choice(["header", "header", "div"])
            header_attr = rng.choice(
                ["", f' class="{rng.choice(_CONTENT_WORDS)}-header"']
            )
            title = f"<{header_tag}{header_attr}>{title}{lead}</{header_tag}>"

        self._mark = ARTICLE_MARK
        title, body = self._fill(title), list(map(self._fill, body))
        self._mark = ""
        body += [
            self._part(kind, True, inside=True)
            for kind in rng.choices(_PARTS_WITHIN_ARTICLE, k=rng.choice([0, 0, 1, 3]))
        ]
        rng.shuffle(body)
        text = "".join(body)
        if self._chance(0.3):
            text = f"<div{self._content_name() if self._chance(self._telling) else self._name()}>{text}</div>"
        elif title and self._chance(0.12):
            # Page builders wrap the title and body in identical containers, whose class or id may be misleading.
            for attr in (self._misleading() for _ in range(rng.randint(1, 2))):
                title = f"<div{attr}>{title}</div>"
                text = f"<div{attr}>{text}</div>"
        trailing_kinds = (
            kind for kind in ("sidebar", "footer", "comments") if self._chance(0.15)
        )
        text += "".join(
            self._part(kind, True, inside=kind != "comments") for kind in trailing_kinds
        )
        if tag in _PLAIN_TAGS and self._chance(0.25):
            return title + text
        if tag == "named":
            return f"<div{self._content_name()}>{title}{text}</div>"
        return f"<{tag}{self._name() if tag in _PLAIN_TAGS else self._wrapper_name()}>{title}{text}</{tag}>"

    def _parts(self, kinds: list[str], max_count: int, require_hint: bool) -> str:
        count = self._random.randint(0, max_count) if self._chance(0.8) else 0
        return "".join(
            self._part(kind, require_hint)
            for kind in self._random.choices(kinds, k=count)
        )

    def _part(self, kind: str, require_hint: bool = False, inside: bool = False) -> str:
        """Render one boilerplate part.

        With `require_hint`, its tag, class, id or link density identifies it; otherwise hints depend on the site.
        """
        rng, (tags, keywords, templates) = self._random, _BOILERPLATE_PARTS[kind]
        template = rng.choice(templates)
        content = self._fill(template)
        if self._chance(0.15):
            content = f"<div{self._name()}>{content}</div>"
        elif not template.startswith(
            ("<", "{heading", "{remarks", "{teasers", "{link}{")
        ) and self._chance(0.05):
            return f"<div><span{self._named(rng.choice(keywords.split()))}>{content}</span></div>"
        use_semantic_tag = tags and self._chance(0.15 if kind == "notice" else 0.5)
        tag = rng.choice(
            tags.split()
            if use_semantic_tag
            else ["div"] * 4 + ["section"] * (not inside)
        )
        require_hint = require_hint and (
            inside or not template.endswith(("{links}", "{items}</ul>"))
        )
        use_keyword = (
            self._chance(self._telling / 2)
            if use_semantic_tag
            else require_hint or self._chance(self._telling)
        )
        attr = (
            self._named(rng.choice(keywords.split())) if use_keyword else self._name()
        )
        return f"<{tag}{attr}>{content}</{tag}>"

    def _wrapped(self, content: str) -> str:
        for _ in range(self._random.randint(0, self._nesting)):
            tags = self._random.choice(
                ["div"] * 7 + ["section", "form", "form", "center", "table tr td"]
            ).split()
            for tag in reversed(tags):
                content = f"<{tag}{self._wrapper_name()}>{content}</{tag}>"
        return content

    def _fill(self, template: str) -> str:
        def render_field(match: re.Match) -> str:
            if match[1] in _WORD_COUNT_RANGES:
                return self._text(*_WORD_COUNT_RANGES[match[1]])
            return (
                self._part(match[1])
                if match[1] in _BOILERPLATE_PARTS
                else getattr(self, f"_{match[1]}")()
            )

        return _FIELD_PATTERN.sub(render_field, template)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        length = round(self._random.triangular(min_words, max_words, min_words))
        return self._mark + escape(
            " ".join(self._words[(start + i) % len(self._words)] for i in range(length))
        )

    def _heading(self) -> str:
        level = self._random.choice("2223346")
        return self._fill(f"<h{level}>{{phrase}}</h{level}>")

    def _link(self) -> str:
        return self._fill("<a>{phrase}</a>")

    def _links(self) -> str:
        return self._fill("{link} " * self._random.randint(2, 6))

    def _items(self) -> str:
        return self._fill("<li>{link}</li>" * self._random.randint(1, 6))

    def _teasers(self) -> str:
        return self._fill(
            "<article><h3>{link}</h3><p>{sentence}</p></article>"
            * self._random.randint(1, 3)
        )

    def _remarks(self) -> str:
        count = (
            self._random.randint(12, 45)
            if self._chance(0.08)
            else self._random.choice([1, 1, 2, 3, 6])
        )
        return self._fill(self._random.choice(_COMMENT_TEMPLATES) * count)

    def _name(self) -> str:
        """Return an uninformative class or id attribute, or an empty string."""
        word = self._random.choice(
            [_random_word(self._random), self._random.choice(_NEUTRAL_WORDS)]
        )
        return self._named(word) if self._chance(self._naming) else ""

    def _content_name(self) -> str:
        name = "-".join(self._random.sample(_CONTENT_WORDS, self._random.randint(1, 2)))
        return self._named(name) if self._chance(0.3) else f' class="{name}"'

    def _misleading(self) -> str:
        """Return a boilerplate-like class or id attribute, such as `sidebar-right`, for a non-boilerplate element."""
        rng = self._random
        affix = rng.choice(
            [_random_word(rng), rng.choice(_NEUTRAL_WORDS), rng.choice(_CONTENT_WORDS)]
        )
        return self._named(
            "-".join(rng.sample([rng.choice(_BOILERPLATE_WORDS), affix], 2))
        )

    def _wrapper_name(self) -> str:
        return self._random.choice(
            [
                self._name,
                self._name,
                self._misleading,
                self._misleading,
                self._content_name,
            ]
        )()

    def _anchor(self) -> str:
        """Return an optional id attribute that mimics a heading slug, which may contain boilerplate keywords."""
        words = [
            _random_word(self._random),
            self._random.choice([*_BOILERPLATE_WORDS, *_NEUTRAL_WORDS]),
        ]
        return (
            f' id="{"-".join(self._random.sample(words, 2))}"'
            if self._chance(0.8)
            else ""
        )

    def _named(self, word: str) -> str:
        rng = self._random
        affix = rng.choice(
            [_random_word(rng), rng.choice(_NEUTRAL_WORDS * 2 + _CONTENT_WORDS)]
        )
        name = rng.choice(
            [
                word,
                word,
                f"{word}-{affix}",
                f"{affix}_{word}",
                f"{word} {_random_word(rng)}",
            ]
        )
        return f' {rng.choice(["class", "class", "id"])}="{name}"'

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(5, 9)))
