"""Main text of web pages, by scoring the containers in the page's tree.

Every paragraph gives points for its length and its commas to the elements
around it, fewer the further out they are, and a container loses the share of its
text that is links. The best container is the article. Siblings with enough
points of their own belong to it, and prose and headings beside it too. Menus,
forms, adverts, reader comments and other furniture are left out before, by their
tags and by the names that pages commonly give them. Names can mislead, and some
pages are one large form, so neither takes out what holds the article. Nor do names
take words out of a sentence, or a section of the article that is mostly prose.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements without content or an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a new block of text.
BLOCK = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form "
                  "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
                  "thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Blocks that hold text for the element around them; other blocks keep their text's points.
PARAGRAPHS = HEADINGS | frozenset("p pre blockquote li dd dt figcaption address td th".split())
# Elements that are never part of an article.
LEFT_OUT = frozenset("annotation annotation-xml aside button canvas dialog embed footer head iframe input menu nav noscript "
                     "object script select style svg template textarea title".split())
# Elements whose names tell nothing: they stand in the article's text, and sites build such ids from headings.
PLAIN_NAMES = HEADINGS | {"li", "html", "body", "main"}
# A start tag of the first kind ends an open element of the second, looked for up to one of the third.
ENDED_BY_START = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
# Words in class, id or role that mark furniture.
FURNITURE = frozenset(
    "ad ads adslot advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr login menu modal nav navbar navigation "
    "newsletter notice notification notifications pager pagination popup promo promotion recommended related replies reply "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split())
# Furniture that can hold more prose than a short article.
LONG_FURNITURE = frozenset("comment comments consent cookie cookies disclaimer disqus gdpr replies reply respond".split())
# Names such as no-sidebar tell of furniture elsewhere.
ABOUT_OTHERS = re.compile(r"(?i)\b(?:has|hide|no|with|without)[-_]\w+")
PAGE_HEADER = frozenset("header masthead topbar".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Part of a paragraph's points that its container, the next element out and so on get.
SHARES = (1.0, 0.5, 0.25, 0.125)
# A sibling belongs to the article from this part of its score.
SIBLING_SHARE = 0.2
# A block is prose if it has so many characters and less than this share of them in links, or is a sentence without links.
PROSE_CHARS = 80
PROSE_LINKS = 0.25
SENTENCE_END = re.compile(r"[.!?…。！？][\"'”’»)\]]*$")


def is_prose(text: str, linked: int) -> bool:
    if len(text) >= PROSE_CHARS:
        return linked < PROSE_LINKS * len(text)
    return not linked and bool(SENTENCE_END.search(text))


class PageTree(HTMLParser):
    """Elements of a page (parent, tag, whether left out) and its blocks of text in order.

    ``doubtful`` has the blocks that look like furniture by name or are forms, and whether they may hold much prose;
    ``sections`` has those that can be sections of the article with a misleading id.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.out = [0], ["#page"], [False]
        self.doubtful: dict[int, bool] = {}
        self.sections: set[int] = set()
        self.named_inline: set[int] = set()
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.pieces: list[str] = []
        self.link_chars = 0
        self.words_outside = False  # whether the block has text outside inline elements with names of furniture

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text and self.words_outside:
                at = next(node for node in reversed(self.open) if self.tags[node] in BLOCK or not node)
                self.blocks.append((at, text, min(self.link_chars, len(text))))
            self.pieces, self.link_chars, self.words_outside = [], 0, False

    def close_to(self, tags: set[str], limits: set[str] | frozenset[str]) -> None:
        """End the innermost open element with one of these tags and all within it, if no limit lies between."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                if any(self.tags[node] in BLOCK for node in self.open[depth:]):
                    self.end_block()
                self.open_tags.subtract(self.tags[node] for node in self.open[depth:])
                del self.open[depth:]
                return
            if tag in limits:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
            return
        if tag in BLOCK:
            self.close_to({"p"}, {"button", "td", "th", "table"})
            self.end_block()
        if tag in ENDED_BY_START:
            self.close_to(*ENDED_BY_START[tag])
        if tag in VOID:
            return
        parent = self.open[-1]
        self.parents.append(parent)
        self.tags.append(tag)
        names = self.furniture_names(tag, attrs)
        self.out.append(self.out[parent] or tag in LEFT_OUT or self.is_hidden(tag, attrs))
        node = len(self.tags) - 1
        if names and tag in BLOCK:
            self.doubtful[node] = bool(names & LONG_FURNITURE)
            if tag == "section" and not names & LONG_FURNITURE and not self.furniture_names(
                    tag, [(name, value) for name, value in attrs if name != "id"]):
                self.sections.add(node)
        elif names or (parent in self.named_inline and tag not in BLOCK):
            self.named_inline.add(node)
        self.open.append(len(self.tags) - 1)
        self.open_tags[tag] += 1

    def furniture_names(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """Words in the element's tag and names that mark furniture."""
        if tag in PLAIN_NAMES:
            return set()
        in_article = self.open_tags["article"] or self.open_tags["main"]
        found = {tag} if tag == "form" or (tag == "header" and not in_article) else set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                parts = {part.lower() for part in NAME_PARTS.findall(ABOUT_OTHERS.sub(" ", value))}
                found |= parts & FURNITURE
                if not in_article:
                    found |= parts & PAGE_HEADER
        return found

    def is_hidden(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        return tag not in ("html", "body", "main") and any(
            name == "hidden" or (name == "aria-hidden" and value == "true") or (
                name == "style" and value and "display:none" in value.replace(" ", "").lower()) for name, value in attrs)

    def leave_out_furniture(self) -> None:
        """Decide on the doubtful elements, now that all text is known, and drop the text of those left out."""
        if not self.doubtful:
            return
        n = len(self.tags)
        prose, articles, titles, chars = [0] * n, [0] * n, [0] * n, [0] * n
        for at, text, linked in self.blocks:
            chars[at] += len(text)
            if is_prose(text, linked):
                prose[at] += len(text)
            titles[at] += self.tags[at] == "h1"
        in_article = [False] * n
        for node in range(1, n):
            parent = self.parents[node]
            in_article[node] = in_article[parent] or self.tags[parent] == "article"
            articles[node] = int(self.tags[node] == "article" and not (  # others are mostly comments
                in_article[node] or self.out[node] or self.doubtful.get(node)))
        for node in range(n - 1, 0, -1):
            for sums in (prose, articles, titles, chars):
                sums[self.parents[node]] += sums[node]

        def holds_article(node: int, long: bool) -> bool:
            is_article = self.tags[node] == "article"
            if is_article and articles[node]:
                return True
            if node in self.sections and in_article[node] and 2 * prose[node] > chars[node]:
                return True
            if articles[0]:
                found = articles[node] == articles[0] if long else articles[node] > 0
            else:
                found = is_article or titles[node] > 0 or not long
            return found and 2 * prose[node] > prose[0]

        for node in range(1, n):
            self.out[node] = self.out[node] or self.out[self.parents[node]] or (
                node in self.doubtful and not holds_article(node, self.doubtful[node]))
        self.blocks = [block for block in self.blocks if not self.out[block[0]]]

    def handle_endtag(self, tag: str) -> None:
        self.close_to({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if not self.out[self.open[-1]]:
            self.pieces.append(data)
            self.words_outside |= self.open[-1] not in self.named_inline and not data.isspace()
            if self.open_tags["a"]:
                self.link_chars += len(data)


def main_text_of(html: str) -> str:
    """Blocks of the article, one a line, with white space inside a block turned into single spaces."""
    page = PageTree()
    page.feed(html)
    page.close()
    page.end_block()
    page.leave_out_furniture()
    if not page.blocks:
        return ""
    n = len(page.tags)
    points, chars, link_chars, prose = [0.0] * n, [0] * n, [0] * n, [0] * n
    for at, text, linked in page.blocks:
        chars[at] += len(text)
        link_chars[at] += linked
        prose[at] += len(text) * is_prose(text, linked)
        worth = 1 + text.count(",") + min(len(text) / 100, 3)
        to = page.parents[at] if page.tags[at] in PARAGRAPHS else at
        for share in SHARES:
            points[to] += worth * share
            to = page.parents[to]
            if not to:
                break
    for node in range(n - 1, 0, -1):  # an element comes after the one around it
        chars[page.parents[node]] += chars[node]
        link_chars[page.parents[node]] += link_chars[node]
        prose[page.parents[node]] += prose[node]
    scores = [p * (1 - linked / size) if size else 0.0 for p, linked, size in zip(points, link_chars, chars)]
    best = max(range(n), key=scores.__getitem__)
    around = best
    while around and page.tags[around] != "article":
        around = page.parents[around]
    best = around or best  # a page that marks its article means all of it
    while page.tags[best] != "article" and page.parents[best] and chars[page.parents[best]] == chars[best]:
        best = page.parents[best]  # an element around it without other text: what belongs to it lies beside that one
    inside = [False] * n
    inside[best] = True
    for node in range(1, n):
        beside = page.parents[node] == page.parents[best] and best and page.tags[best] != "article" and (
            page.tags[node] in HEADINGS or scores[node] >= SIBLING_SHARE * scores[best] > 0
            or 2 * prose[node] > chars[node])
        inside[node] = inside[node] or inside[page.parents[node]] or beside
    return "\n".join(text for at, text, _ in page.blocks if inside[at])


def main_text(html: Column) -> Column:
    """Main text of every page; empty for null and for pages without text."""
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text_of(page) if page else "" for page in pages], dtype=object)

    return F.pandas_udf(extract, "string")(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; each row stands alone, null ids and repeated rows included."""
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
