"""Generate labelled synthetic training pages from random combinations of common page components.

A crawl only provides labels for pages that use landmark elements. Synthetic pages cover the other cases:
components identifiable only by class name or structure, and boilerplate inside the article.
"""

import random

from evenbooks.llm.main_text.dom import LABEL_ATTRIBUTE, ROLES

_FILLER_WORDS = "lorem ipsum dolor sit amet, consectetur elit. sed do eiusmod tempor ut labore et magna aliqua.".split()


def generate_training_page(seed: int) -> str:
    """Generate an HTML page whose main text is marked with `LABEL_ATTRIBUTE`."""
    return _SyntheticSite(random.Random(seed)).page()


class _SyntheticSite:
    """Page generator with per-site probabilities of semantic tags (`_proper`) and descriptive classes (`_telling`)."""

    def __init__(self, rng: random.Random):
        self._rng = rng
        self._proper, self._telling = rng.choice(
            [(1, 1), (0.6, 1), (0, 1), (0.5, 0.6), (0, 0.5), (0, 0)]
        )

    def page(self) -> str:
        before = self._some(self._header, self._menu, self._notice, self._advert)
        after = self._some(
            self._comments,
            self._link_box,
            self._teasers,
            self._advert,
            self._form,
            chance=0.3,
        )
        columns = [
            self._wrapped(self._article() + after),
            self._sidebar() if self._chance(0.5) else "",
        ]
        self._rng.shuffle(columns)
        column_template = (
            "<table><tr><td>{}</td><td>{}</td></tr></table>"
            if self._chance(0.1)
            else "{}{}"
        )
        body = (
            before
            + self._wrapped(column_template.format(*columns))
            + self._some(self._footer, self._notice)
        )
        if self._chance(0.08):
            body = self._grid()
        return f"<form>{body}</form>" if self._chance(0.05) else self._wrapped(body)

    def _grid(self) -> str:
        """Generate a table-based layout with content placed directly in the cells."""
        top, side, bottom = (f"<td>{self._words(0, 25)}</td>" for _ in range(3))
        article = f'<td {LABEL_ATTRIBUTE}="1">{self._story()}</td>'
        return f"<table><tr>{top}</tr><tr><td>{self._links()}</td>{article}{side}</tr><tr>{bottom}</tr></table>"

    def _article(self) -> str:
        if self._telling == 1 and self._chance(0.1):
            return self._loose_story()
        return self._part("content", self._story())

    def _loose_story(self) -> str:
        """Generate an article with no wrapper element, so its blocks are siblings of other page components."""
        paragraph_template = self._weighted(
            {"<p>{}</p>": 3, "<section><p>{}</p></section>": 1}
        )
        blocks = [f"<h1>{self._words(1, 14)}</h1>"]
        for _ in range(self._rng.choice([1, 2, 5, 20])):
            blocks.append(
                self._structure()
                if self._chance(0.2)
                else paragraph_template.format(self._prose())
            )
        return "".join(
            block.replace(">", f' {LABEL_ATTRIBUTE}="1">', 1) for block in blocks
        )

    def _story(self) -> str:
        paragraph_template = self._weighted(
            {
                "<p>{}</p>": 7,
                "<div>{}</div>": 2,
                "{}<br><br>": 1,
                "<div><p>{}</p></div>": 1,
            }
        )
        title_weights = {
            "<h1>{}</h1>": 12,
            "<h1><a>{}</a></h1>": 1,
            "<h2>{}</h2>": 3,
            "<h2><a>{}</a></h2>": 1,
            "": 1,
        }
        title_weights[f'<header {LABEL_ATTRIBUTE}="1"><h1>{{}}</h1></header>'] = (
            3 * self._proper
        )
        title_weights['<h1 class="entry-header">{}</h1>'] = self._telling
        title_weights["<div><h1>{}</h1></div>"] = 2
        blocks = [self._weighted(title_weights).format(self._words(1, 14))]
        for position in range(self._rng.choice([1, 1, 2, 3, 5, 8, 14, 30])):
            if position and self._chance(0.25):
                blocks.append(
                    self._rng.choice(
                        [self._structure, self._structure, self._intrusion]
                    )()
                )
            blocks.append(
                self._structure()
                if self._chance(0.06)
                else paragraph_template.format(self._prose())
            )
        if self._chance(0.25):
            split_index = self._rng.randint(1, len(blocks))
            first, second = (
                f"<div>{''.join(part)}</div>"
                for part in (blocks[1:split_index], blocks[split_index:])
            )
            blocks[1:] = [first, self._some(self._intrusion, chance=0.4), second]
        if self._chance(0.25):
            blocks[1:] = [self._part("content", "".join(blocks[1:]), proper=0)]
        if self._chance(0.2):
            blocks.insert(self._rng.choice([0, len(blocks)]), self._intrusion())
        return "".join(blocks)

    def _prose(self) -> str:
        link = (
            f' <a href="/">{self._words(1, 4)}</a> {self._words(1, 20)}'
            if self._chance(0.25)
            else ""
        )
        if self._chance(0.03):
            return f"<a>{self._words(1, 5)}</a>"
        return self._words(1, self._rng.choice([4, 30, 80, 80, 200])) + link

    def _structure(self) -> str:
        cells = self._repeat(lambda: f"<td>{self._words(1, 4)}</td>", 2, 3)
        return self._rng.choice(
            [
                f"<h2>{self._words(1, 8)}</h2>",
                f"<pre>{self._words(3, 30)}</pre>",
                f"<blockquote><p>{self._prose()}</p></blockquote>",
                f"<figure><img><figcaption>{self._words(2, 40)}</figcaption></figure>",
                f"<ol><li>{self._prose()}</li></ol>",
                f"<section><h3>{self._words(1, 6)}</h3><p>{self._prose()}</p></section>",
                f"<section><h2><a>{self._words(1, 6)}</a></h2>{self._paragraphs(3)}</section>",
                f"<ul>{self._repeat(lambda: f'<li>{self._words(1, 25)}</li>', 1, 5)}</ul>",
                f"<table>{self._repeat(lambda: f'<tr>{cells}</tr>', 1, 3)}</table>",
            ]
        )

    def _intrusion(self) -> str:
        """Generate in-article boilerplate: a link list, or an element whose tag or class identifies its role."""
        if self._chance(0.3):
            return self._link_box()
        role = self._rng.choice([role for role in ROLES if role != "content"])
        return self._part(
            role,
            self._paragraphs(3) if self._chance(0.5) else self._words(1, 20),
            telling=1,
        )

    def _header(self) -> str:
        template = self._rng.choice(
            [
                '<h1><a href="/">{}</a></h1>',
                "<h1>{}</h1>",
                "<div>{}</div>",
                "<p>{}</p>",
                "{}",
            ]
        )
        return self._part(
            "frame",
            template.format(self._words(1, 4))
            + self._some(self._menu, self._form, chance=0.4),
        )

    def _footer(self) -> str:
        footer_text = self._rng.choice([self._words(3, 30), self._paragraphs(2)])
        return self._part("frame", footer_text + self._some(self._links))

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._paragraphs(1)
            + self._rng.choice(["", "<button>ok</button>", "<a>ok</a>"]),
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._rng.choice(["{}", "{}", "<p>{}</p>", "<a>{}</a>"]).format(
                self._words(1, 30)
            ),
        )

    def _form(self) -> str:
        return self._part(
            "form",
            f"{self._words(0, 12)}<label>{self._words(1, 3)}</label><input><button>ok</button>",
        )

    def _link_box(self) -> str:
        return self._part("sidebar", f"<h3>{self._words(1, 3)}</h3>{self._links()}")

    def _teasers(self) -> str:
        """Generate teaser cards for other articles, each with a linked heading and an excerpt."""
        card_tag = self._rng.choice(["article", "article", "div", "li"])
        level = self._rng.randint(2, 4)
        heading = self._rng.choice(
            ["<h{0}><a>{1}</a></h{0}>", "<a><h{0}>{1}</h{0}></a>"]
        )

        def render_teaser() -> str:
            return f"<{card_tag}>{heading.format(level, self._words(2, 10))}{self._paragraphs(1)}</{card_tag}>"

        return self._part(
            "sidebar", self._repeat(render_teaser, 1, 5), proper=0, telling=0.3
        )

    def _sidebar(self) -> str:
        return self._part(
            "sidebar",
            self._some(
                self._link_box, self._links, self._advert, lambda: self._paragraphs(2)
            ),
        )

    def _comments(self) -> str:
        body = self._rng.choice(
            [
                "{}",
                "<div>{}</div>",
                '<div class="content">{}</div>',
                "<article>{}</article>",
            ]
        )
        author = self._rng.choice(
            ["", "<b>{}</b>", "<div><a>{}</a></div>", "<h4>{}</h4>"]
        )
        entries = self._repeat(
            lambda: body.format(author.format(self._words(1, 2)) + self._paragraphs(2)),
            1,
            8,
        )
        class_hint_prob = 1 if "content" in body or "article" in body else None
        return self._part(
            "comments",
            self._rng.choice(["", "<h3>sed</h3>"]) + entries,
            telling=class_hint_prob,
        )

    def _links(self) -> str:
        styles = [
            ("<ul>{}</ul>", "<li><a>{}</a></li>"),
            ("{}", "<a>{}</a> | "),
            ("<p>{}</p>", "<a>{}</a> "),
        ]
        list_template, item_template = self._rng.choice(styles)
        max_words = self._rng.choice([1, 3, 12])
        return list_template.format(
            self._repeat(lambda: item_template.format(self._words(1, max_words)), 1, 8)
        )

    def _paragraphs(self, max_count: int) -> str:
        return self._repeat(lambda: f"<p>{self._words(3, 60)}</p>", 1, max_count)

    def _part(
        self,
        role: str,
        inner_html: str,
        proper: float | None = None,
        telling: float | None = None,
    ) -> str:
        tags, class_tokens = (names.split() for names in ROLES[role])
        tag = self._rng.choice(["div", "div", "section"])
        class_name = f"x{self._rng.randrange(99)}"
        if tags and self._chance(self._proper if proper is None else proper):
            tag = tags[0]
            class_name = (
                "post comments-open"
                if role == "content" and self._chance(0.15)
                else class_name
            )
        elif self._chance(self._telling if telling is None else telling):
            class_name = self._rng.choice(class_tokens) + (
                "-content" if self._chance(0.15) else ""
            )
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{int(role == "content")}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        class_name = self._weighted(
            {"row": 6, "main": 2 * self._telling, "has-sidebar": self._telling}
        )
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if self._chance(0.35)
            else inner_html
        )

    def _some(self, *renderers, chance: float = 0.65) -> str:
        return "".join(
            render()
            for render in self._rng.sample(renderers, len(renderers))
            if self._chance(chance)
        )

    def _repeat(self, render, min_count: int, max_count: int) -> str:
        return "".join(render() for _ in range(self._rng.randint(min_count, max_count)))

    def _words(self, min_count: int, max_count: int) -> str:
        return " ".join(
            self._rng.choices(_FILLER_WORDS, k=self._rng.randint(min_count, max_count))
        )

    def _weighted(self, weights: dict[str, float]) -> str:
        return self._rng.choices(list(weights), list(weights.values()))[0]

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
