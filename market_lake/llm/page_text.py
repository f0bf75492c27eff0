"""Main text of web pages."""

from collections import Counter, defaultdict
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text a reader never sees as text.
UNREAD = {"script", "style", "noscript", "template", "title", "iframe", "object", "svg", "select", "button", "textarea", "audio", "video", "canvas"}
#: Elements that run along inside a line; every other tag ends a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements and words in class, id or role that name the frame around an article.
FRAME_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
FRAME_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "aside", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "discussion", "footer", "gdpr", "login", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "reply", "respond", "search", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: The same, unless they stand inside an article.
HEAD_WORDS = {"header", "masthead", "topbar"}
ARTICLE_WORDS = {"article", "main"}
#: Unread elements that a paragraph or heading can't stand in, so that one ends them.
NO_PARAGRAPHS = {"button", "select"}
PARAGRAPHS = {"p", "h1", "h2", "article", "main"}
#: A frame that holds this share of a page's words and the start of its text is
#: a wrapper around everything; without any such start it takes the second share.
WRAPPER, SURE_WRAPPER = 0.5, 0.8
#: Elements that may lack an end tag: those that end where one starts, unless
#: they stand outside of one of the others.
LISTS = {
    "ul", "ol", "menu", "dl", "table", "td", "th", "article", "section", "main", "nav", "aside", "header", "footer", "form", "blockquote",
    "details", "fieldset", "figure",
}
ENDED_BY = {
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, LISTS), "dd": ({"dt", "dd"}, LISTS),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
}


class Block(NamedTuple):
    text: str
    linked: int
    frames: tuple[int, ...]
    article: bool

    @property
    def frame(self) -> bool:
        """Whether it stands in anything that is named like a frame."""
        return bool(self.frames)


class BlockReader(HTMLParser):
    """Cuts a page into flat blocks of text between block-level tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[int, ...], bool]] = []  # tag, numbers of the frames around, in an article
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag in open
        self.parts: list[str] = []
        self.unread: list[tuple[int, str]] = []  # how many elements were open, and the unread one's tag
        self.linked = self.frames = 0
        self.in_link = False
        self.starts: dict[str, tuple[int, ...]] = {}  # frames around the first article and the first headline

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, frames, article = self.open[-1] if self.open else ("", (), False)
            self.blocks.append(Block(text, self.linked, frames, article))
        self.parts, self.linked = [], 0

    def close_from(self, place: int) -> None:
        for tag, _, _ in self.open[place:]:
            self.places[tag].pop()
        del self.open[place:]

    def end_items(self, tag: str) -> None:
        """Close what ends where ``tag`` starts."""
        items, outside = ENDED_BY[tag]
        around = max((self.places[t][-1] for t in outside if self.places[t]), default=-1)
        ended = [self.places[t][-1] for t in items if self.places[t] and self.places[t][-1] > around]
        if ended:
            self.close_from(min(ended))

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.in_link = True
        if tag in UNREAD:
            self.unread.append((len(self.open), tag))
        if tag in VOID or tag in UNREAD:
            return
        if tag in PARAGRAPHS and self.unread:
            self.unread = [u for u in self.unread if u[1] not in NO_PARAGRAPHS]
        if tag not in INLINE:
            self.end_block()
        if tag in ENDED_BY:
            self.end_items(tag)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if tag in INLINE and not names or tag == "p" and not names:
            return
        words = set("".join(c if c.isalpha() else " " for c in names.lower()).split())
        _, frames, article = self.open[-1] if self.open else ("", (), False)
        outside = tag not in ("html", "body") and not article and (tag == "header" or bool(words & HEAD_WORDS))
        if tag in FRAME_TAGS or outside or tag not in ("html", "body", "article", "main") and words & FRAME_WORDS:
            if tag in INLINE:
                self.end_block()
            self.frames += 1
            frames += (self.frames,)
        if tag in ARTICLE_WORDS or tag == "h1":
            self.starts.setdefault("h1" if tag == "h1" else "article", frames)
        self.places[tag].append(len(self.open))
        self.open.append((tag, frames, article or tag in ARTICLE_WORDS or "article" in words))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if tag in UNREAD:
            del self.unread[-1:]
            return
        if tag not in INLINE:
            self.end_block()
        if self.places[tag]:
            i = self.places[tag][-1]
            # What was opened inside ends here, with or without its end tag.
            self.unread = [u for u in self.unread if u[0] <= i]
            if self.open[i][1] != (self.open[i - 1][1] if i else ()):
                self.end_block()
            self.close_from(i)

    def handle_data(self, data):
        if not self.unread:
            self.parts.append(data)
            if self.in_link:
                self.linked += _words(data)


    def wrappers(self) -> set[int]:
        """Frames around the whole page or article, whatever their names say:
        they hold most of the words, and the start of the article."""
        within, total = Counter(), 0
        for block in self.blocks:
            words = _words(block.text)
            total += words
            within.update({frame: words for frame in block.frames})
        around = self.starts.get("article", self.starts.get("h1"))
        if around is None:
            return {frame for frame, words in within.items() if words > SURE_WRAPPER * total}
        return {frame for frame in around if within[frame] > WRAPPER * total}


def _words(text: str) -> int:
    """Words of a text; long runs without spaces count by their length."""
    return max(len(text.split()), len(text) // 12)


def features(sizes: list[tuple[int, int, bool, bool]]) -> np.ndarray:
    """A row for each block of a page: its words and link density, those of
    the blocks before and after it, and where it stands.

    ``sizes`` has words, linked words, in a frame and in an article.
    """
    own = np.array([(w, min(1.0, linked / max(1, w))) for w, linked, _, _ in sizes], float).reshape(-1, 2)
    around = np.vstack([[0, 0], own, [0, 0]])
    return np.hstack([own, around[:-2], around[2:], np.array([s[2:] for s in sizes], float).reshape(-1, 2)])


#: Made-up pages, labelled by hand. Per block: words, linked words, whether it
#: stands in a frame and in an article, and whether it is main text.
LABELLED_PAGES = [
    # Menu, advert, title, paragraphs, footer.
    [(1, 1, 1, 0, 0), (1, 1, 1, 0, 0), (2, 2, 1, 0, 0), (8, 0, 1, 0, 0), (6, 0, 0, 1, 1), (40, 0, 0, 1, 1), (3, 0, 0, 1, 1), (95, 2, 0, 1, 1), (11, 0, 1, 0, 0)],
    # A single short paragraph between frames.
    [(3, 3, 1, 0, 0), (12, 0, 1, 0, 0), (2, 0, 0, 1, 1), (1, 0, 0, 1, 1), (14, 1, 1, 0, 0)],
    # Reader comments and a sign-up form inside the article.
    [(9, 0, 0, 1, 1), (120, 6, 0, 1, 1), (60, 0, 0, 1, 1), (35, 0, 1, 1, 0), (80, 0, 1, 1, 0), (5, 0, 1, 1, 0)],
    # A list of links that belongs to the article.
    [(7, 0, 0, 1, 1), (30, 0, 0, 1, 1), (4, 4, 0, 1, 1), (5, 5, 0, 1, 1), (25, 0, 0, 1, 1), (60, 0, 1, 0, 0)],
    # Text beside the article, without a frame's name.
    [(2, 2, 0, 0, 0), (10, 0, 0, 1, 1), (70, 0, 0, 1, 1), (2, 0, 0, 1, 1), (6, 5, 0, 0, 0), (3, 3, 0, 0, 0)],
    # Old pages without an article element.
    [(1, 1, 0, 0, 0), (2, 2, 0, 0, 0), (1, 1, 0, 0, 0), (7, 0, 0, 0, 1), (55, 1, 0, 0, 1), (80, 3, 0, 0, 1), (30, 0, 0, 0, 1), (3, 3, 0, 0, 0), (6, 5, 0, 0, 0)],
    [(4, 4, 0, 0, 0), (5, 0, 0, 0, 1), (22, 0, 0, 0, 1), (6, 0, 0, 0, 1), (45, 2, 0, 0, 1), (2, 2, 0, 0, 0), (3, 3, 0, 0, 0), (40, 30, 0, 0, 0)],
    [(9, 9, 0, 0, 0), (12, 0, 0, 0, 1), (15, 0, 0, 0, 1), (11, 0, 0, 0, 1), (50, 0, 1, 0, 0), (20, 0, 1, 0, 0), (4, 3, 0, 0, 0)],
    # A menu and a list of other pages inside the article, without a frame's name; and links between its paragraphs.
    [(2, 2, 0, 1, 0), (1, 1, 0, 1, 0), (2, 2, 0, 1, 0), (7, 0, 0, 1, 1), (50, 2, 0, 1, 1), (4, 4, 0, 1, 1), (40, 0, 0, 1, 1), (3, 3, 0, 1, 0), (4, 4, 0, 1, 0), (2, 2, 0, 1, 0)],
    [(3, 3, 0, 1, 0), (2, 2, 0, 1, 0), (9, 0, 0, 1, 1), (30, 0, 0, 1, 1), (6, 6, 0, 1, 1), (25, 1, 0, 1, 1), (5, 5, 0, 1, 0), (3, 3, 0, 1, 0)],
    # A menu right before long text, and links right after it.
    [(2, 2, 1, 0, 0), (60, 0, 0, 0, 1), (45, 0, 0, 0, 1), (4, 4, 1, 0, 0)],
    [(6, 6, 1, 1, 0), (90, 3, 0, 1, 1), (3, 3, 1, 1, 0), (50, 0, 0, 1, 1), (8, 8, 1, 1, 0)],
    # Short sentences with a link, at the end of an article.
    [(4, 0, 0, 1, 1), (9, 0, 0, 1, 1), (3, 1, 0, 1, 1), (15, 0, 1, 1, 0)],
    [(5, 0, 0, 1, 1), (25, 0, 0, 1, 1), (4, 2, 0, 1, 1), (8, 0, 1, 0, 0), (6, 0, 1, 0, 0)],
    [(6, 0, 0, 0, 1), (12, 0, 0, 0, 1), (5, 2, 0, 0, 1), (7, 0, 1, 0, 0)],
    # Articles that end the page with a linked sentence.
    [(6, 0, 0, 1, 1), (40, 0, 0, 1, 1), (12, 4, 0, 1, 1)],
    [(8, 0, 0, 1, 1), (30, 1, 0, 1, 1), (5, 2, 0, 1, 1)],
    [(5, 0, 0, 0, 1), (35, 0, 0, 0, 1), (14, 5, 0, 0, 1)],
    # Paragraphs with some links.
    [(2, 2, 0, 0, 0), (8, 0, 0, 0, 1), (45, 12, 0, 0, 1), (20, 6, 0, 0, 1), (60, 9, 0, 0, 1), (18, 5, 0, 0, 1), (3, 3, 0, 0, 0), (5, 4, 0, 0, 0)],
    # Only a sentence; only links.
    [(12, 0, 0, 0, 1)],
    [(5, 0, 0, 0, 1)],
    [(2, 2, 0, 0, 0), (3, 3, 0, 0, 0), (2, 2, 0, 0, 0)],
]


def grow(x: np.ndarray, y: np.ndarray, least: int = 2):
    """A decision tree by Gini impurity: a share, or (feature, limit, low, high)."""
    best = (0.0, 0, 0.0)
    impurity = 2 * y.mean() * (1 - y.mean()) * len(y)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= limit
            if least <= low.sum() <= len(y) - least:
                gain = impurity - sum(2 * s.mean() * (1 - s.mean()) * len(s) for s in (y[low], y[~low]))
                best = max(best, (gain, -f, limit))
    gain, f, limit = best
    if gain <= 1e-9:
        return float(y.mean())
    low = x[:, -f] <= limit
    return -f, limit, grow(x[low], y[low], least), grow(x[~low], y[~low], least)


@cache
def block_classifier():
    x = np.vstack([features([tuple(b[:4]) for b in page]) for page in LABELLED_PAGES])
    return grow(x, np.array([b[4] for page in LABELLED_PAGES for b in page], float))


def main_text(html: str | None) -> str:
    """Main text of a page, one line per block."""
    reader, tree = BlockReader(), block_classifier()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    wrappers, kept = reader.wrappers(), []
    sizes = [(_words(b.text), b.linked, not wrappers.issuperset(b.frames), b.article) for b in reader.blocks]
    for block, row in zip(reader.blocks, features(sizes)):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node >= 0.5:
            kept.append(block.text)
    return "\n".join(kept)


def extract_pages(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page.

    One row per input row: the id and URL columns, ``text`` and ``n_chars``
    (its code points). Null and empty pages, and pages without main text,
    give an empty text. Broken markup is read as far as it makes sense. Other
    columns are ignored, repeated rows stay, and no row moves.
    """

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    rows = df.select(id_col, url_col, text(F.col(html_col).cast("string")).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))
