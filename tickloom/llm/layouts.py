"""Weakly labelled and synthetic pages for training the block labeller without manual annotation."""

from collections.abc import Sequence
from html import escape
from random import Random

from tickloom.llm.html_blocks import ARTICLE, FURNITURE, MAIN, Block, parse_blocks

LabelledPage = tuple[list[Block], list[bool]]

# Private-use character that marks the main content of a synthetic page. It is never part of a word.
_MAIN_CONTENT_MARKER = "\ue000"


def labelled_by_markup(blocks: list[Block]) -> LabelledPage | None:
    """Derive main-content labels from markup cues, or return None if they identify no content."""
    candidates = [block for block in blocks if not block.element.cues & FURNITURE]

    def count_non_link_chars(cue: int) -> float:
        return sum(
            len(b.text) * (1 - b.link_share) for b in candidates if b.element.cues & cue
        )

    if not count_non_link_chars(ARTICLE | MAIN):
        return None
    content_cue = (
        ARTICLE
        if 3 * count_non_link_chars(ARTICLE) >= count_non_link_chars(ARTICLE | MAIN)
        else MAIN
    )
    return blocks, [
        block.element.cues & (content_cue | FURNITURE) == content_cue
        and (content_cue == ARTICLE or block.link_share < 0.8)
        for block in blocks
    ]


class SyntheticPageGenerator:
    """Generate random layouts from sampled words so the labeller doesn't overfit to one template.

    Layouts use semantic tags, descriptive class names or only anonymous `div`s. In the last case,
    article blocks can be identified only from their text and context.
    """

    def __init__(self, words: Sequence[str], seed: int = 0):
        self.words = [
            escape(word.replace(_MAIN_CONTENT_MARKER, "")) or "word" for word in words
        ] or ["word"]
        self.random = Random(seed)
        self.markup = "anonymous"

    def page(self) -> LabelledPage:
        self.markup = self.random.choice(["semantic", "named", "anonymous"])
        prefix = self._some(
            self._header, self._menu, self._notice, self._advert, self._sidebar
        )
        suffix = self._some(
            self._comments, self._sidebar, self._advert, self._form, self._menu
        )
        content = self._box("article", "post", self._article(), told=0.8)
        if self.random.random() < 0.4:
            content = self._box("main", "content", content + suffix)
            suffix = ""
        html = prefix + content + suffix + self._some(self._footer, self._notice)
        blocks = parse_blocks("<div>" * self.random.randint(0, 2) + html)
        return blocks, [_MAIN_CONTENT_MARKER in block.text for block in blocks]

    def _article(self) -> str:
        def render(tag: str, min_words: int, max_words: int) -> str:
            link = f" <a>{self._text(1, 3)}</a>" if self.random.random() < 0.1 else ""
            return f"<{tag}>{_MAIN_CONTENT_MARKER}{self._text(min_words, max_words)}{link}</{tag}>"

        paragraph_tag = self.random.choice(["p", "p", "p", "div"])
        extra_builders = [
            lambda: render(self.random.choice(["h2", "h3", "h4", "figcaption"]), 1, 8),
            lambda: render(self.random.choice(["blockquote", "pre"]), 3, 60),
            lambda: f"<ul>{render('li', 1, 15)}{render('li', 1, 15)}{render('li', 1, 15)}</ul>",
            lambda: f"<table><tr>{render('td', 1, 4)}{render('td', 1, 4)}</tr></table>",
            lambda: f"<section>{render('h2', 1, 8)}{render(paragraph_tag, 10, 120)}</section>",
            lambda: self._box("aside", "related", self._links(), told=1),
        ]
        if self.markup != "anonymous":
            extra_builders.append(
                lambda: self._box("div", "ad", self._text(2, 30), told=1)
            )
            extra_builders.append(
                lambda: self._box("footer", "comments", self._replies(), told=1)
            )
        parts = [render("h1", 1, 14)] if self.random.random() < 0.9 else []
        parts.append(
            render(paragraph_tag, 10 if self.markup == "anonymous" else 1, 150)
        )
        for _ in range(self._count(1, 24) - 1):
            is_paragraph = self.random.random() < 0.7
            parts.append(
                render(paragraph_tag, 2, 200)
                if is_paragraph
                else self.random.choice(extra_builders)()
            )
        return "".join(parts)

    def _header(self) -> str:
        tag = self.random.choice(["h1", "div", "p"])
        return self._box("header", "header", f"<{tag}>{self._text(1, 10)}</{tag}>")

    def _menu(self) -> str:
        return self._box("nav", "menu", self._links())

    def _notice(self) -> str:
        return self._box(
            "div", "cookie", f"<p>{self._text(6, 45)} <a>{self._text(1, 2)}</a></p>"
        )

    def _advert(self) -> str:
        return self._box("div", "ad", self._text(2, 25))

    def _form(self) -> str:
        return f"<form><p>{self._text(2, 20)}</p><button>{self._text(1, 2)}</button></form>"

    def _sidebar(self) -> str:
        about = f"<p>{self._text(5, 50)}</p>" * self.random.randint(0, 1)
        return self._box(
            "aside", "sidebar", f"<h3>{self._text(1, 4)}</h3>{about}{self._links()}"
        )

    def _comments(self) -> str:
        return self._box(
            "div", "comments", f"<h3>{self._text(1, 3)}</h3>{self._replies()}"
        )

    def _footer(self) -> str:
        return self._box(
            "footer", "footer", self._some(self._links) + self._text(3, 30)
        )

    def _replies(self) -> str:
        return "".join(
            f"<div><b>{self._text(1, 3)}</b><p>{self._text(4, 70)}</p></div>"
            for _ in range(self._count(1, 6))
        )

    def _links(self) -> str:
        links = [f"<a>{self._text(1, 6)}</a>" for _ in range(self._count(2, 8))]
        as_list = self.random.random() < 0.7
        return f"<ul><li>{'<li>'.join(links)}</ul>" if as_list else " | ".join(links)

    def _box(
        self, tag: str, class_name: str, inner_html: str, told: float = 0.85
    ) -> str:
        """Wrap `inner_html`, using a descriptive tag or class with probability at most `told`."""
        if self.markup == "anonymous" or self.random.random() > told:
            tag = "div"
            class_name = "".join(self.random.choices("bcfgjkqvwxz", k=3))
        elif self.markup == "named":
            tag = "div"
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if tag == "div"
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def _some(self, *builders) -> str:
        sampled = self.random.sample(builders, self.random.randint(0, len(builders)))
        return "".join(builder() for builder in sampled)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        count = self._count(min_words, max_words)
        return " ".join(self.words[(start + k) % len(self.words)] for k in range(count))

    def _count(self, min_count: int, max_count: int) -> int:
        return round(min_count * (max_count / min_count) ** self.random.random())
