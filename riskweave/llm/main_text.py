"""The main text of web pages.

The standard library's parser streams a page's tags and text.  Block elements
cut the text into lines, and each line gets its ratio of text to tags.  Prose
has much text and few tags, menus the reverse.  A Gaussian smooths the ratios
along the page, so that short paragraphs rise with their neighbours and
single long lines sink; lines over the page's threshold form clusters.  The
element that holds most of the clustered text is the content, or the article
around it.  All its lines belong to the text, but for parts whose markup names
them as menus, adverts, comments and the like.  Without an article around it,
clustered text beside the content belongs to it as well.

Site themes give such names to wrappers of the whole page, too, and older web
frameworks put it into a form.  So a part only counts as one if the page has an
article outside of it, or text enough.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import map_batches

#: Elements that start and end a block of text.
BLOCKS = set("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr
ul""".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of the article.
DROPPED = set("""audio button canvas datalist head iframe noscript object script select style svg template textarea title
video""".split())
#: Parts of a page beside the article.
BESIDE = set("aside dialog footer form menu nav".split())
#: Roles for the same.
DROPPED_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Names that sites give such parts in class and id.
PARTS = """ad adbox ads adsbygoogle adsense adslot advert adverts advertisement advertising banner banners breadcrumb
breadcrumbs comment commentlist comments consent cookie cookiebar cookies disclaimer disqus footer gdpr masthead menu menus
modal nav navbar navigation navlinks newsletter newsletters notice notices pager pagination popup popups promo promos promoted
promotion promotions related relatedposts respond share sharedaddy sharing sidebar sidebars signup skip skiplink social
sponsor sponsored sponsors subscribe subscription subscriptions toolbar widget widgets""".split()
#: Names of wrappers around one article.
_ARTICLE = re.compile(r"(?:h|(?:blog|main|news|page|single)[-_])?(?:article|content|entry|post|story)(?:[-_](?:body|content|main|text))?", re.I)
#: A part's name ends at a mark, a digit or, as in sidebarRight, a capital; address is no ad.
_PART = re.compile(rf"(?:(?!has|no|with|without|hide|show)[a-z0-9]+[-_])?(?:{'|'.join(PARTS)})"
                   r"(?:[-_][a-z0-9]+|[0-9]+|(?-i:(?<=[a-z])[A-Z])[a-z0-9]*)?", re.I)
#: Names that tell an article's subject, such as category-social.
_SUBJECT = re.compile(r"(?:post[-_])?(?:cat|category|tag|topic)[-_].*", re.I)
_COMMENT = re.compile(r"<!--(?:-?>|.*?--(?:!|\s*)>)", re.S)
#: An open element is closed by the start of one of these.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
              "th": {"td", "th", "tr"}, "option": {"option"}, "p": BLOCKS - {"body", "html"}}


@dataclass(slots=True)
class Element:
    """An open or closed element: ``part`` is the innermost named part it lies in (0 for none)."""

    name: str
    parent: int
    part: int
    dropped: bool
    in_article: bool


class PageLines(HTMLParser):
    """Collects a page's lines of text as ``(text, number of tags, innermost element)``.

    Elements are numbered as they open, from 1; number 0 is the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.elements = [Element("", 0, 0, False, False)]
        self.open = [0]
        self.open_names: Counter[str] = Counter()
        self.words: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.words).split()):
            self.lines.append((text, self.tags, self.open[-1]))
        self.words, self.tags = [], 0

    def _named_part(self, tag: str, found: dict[str, str | None], in_article: bool) -> bool:
        if tag in BESIDE:
            return True
        if tag == "header":
            return not in_article  # an article's own header holds its title
        if tag in ("html", "body", "main", "h1"):
            return False
        if (found.get("role") or "").lower() in DROPPED_ROLES:
            return True
        names = f"{found.get('class') or ''} {found.get('id') or ''}".split()
        names = [name for name in names if not _SUBJECT.fullmatch(name)]
        return any(_PART.fullmatch(name) or name.lower() == "header" and not in_article for name in names)

    def _close(self, at: int) -> None:
        self.open_names.subtract(self.elements[number].name for number in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        while tag in _CLOSED_BY.get(self.elements[self.open[-1]].name, ()):
            self._close(len(self.open) - 1)
        self.tags += 1
        if tag in VOID:
            self.words.append(" " * (tag == "br"))
            return
        if tag in ("td", "th"):
            self.words.append(" ")
        number, outer, found = len(self.elements), self.elements[self.open[-1]], dict(attrs)
        hidden = tag not in ("html", "body", "main", "h1") and (
            "hidden" in found or found.get("aria-hidden") == "true" or bool(re.search(r"display\s*:\s*none", found.get("style") or "")))
        wraps = tag in ("article", "main") or any(k in ("class", "id") and any(map(_ARTICLE.fullmatch, (v or "").split())) for k, v in attrs)
        self.elements.append(Element(tag, self.open[-1], number if self._named_part(tag, found, outer.in_article) else outer.part,
                                     outer.dropped or tag in DROPPED or hidden, outer.in_article or wraps))
        self.open.append(number)
        self.open_names[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if not self.open_names[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            name = self.elements[self.open[at]].name
            if name == tag:
                self._close(at)
                return
            if name in ("article", "main", "body", "table") and tag not in BLOCKS:
                return  # a stray end tag closes nothing outside

    def parse_comment(self, i: int, report: bool = True) -> int:
        """The end of the comment at ``i``; an open one lasts to the end of the page."""
        if self.open_names["textarea"] or self.open_names["title"]:
            return i + 4  # only text there
        found = _COMMENT.match(self.rawdata, i)
        return found.end() if found else len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if not self.elements[self.open[-1]].dropped:
            self.words.append(data)

    def article_lines(self, share: float) -> list[tuple[str, int, int]]:
        """The lines outside of named parts.

        A part with at least ``share`` of the text that isn't in other parts
        is the page's wrapper, unless there is an article outside of it.
        """
        sizes: Counter[int] = Counter()
        for text, _, element in self.lines:
            sizes[self.elements[element].part] += len(text)
        wrappers = {0}
        if not any(self.elements[e].in_article and not self.elements[e].part for _, _, e in self.lines):
            part, size = max(sizes.items(), key=lambda item: item[1], default=(0, 0))
            while part and size >= share * (size + sizes[0]):
                wrappers.add(part)
                part = self.elements[self.elements[part].parent].part
        return [line for line in self.lines if self.elements[line[2]].part in wrappers]


def smooth(values: np.ndarray, width: float) -> np.ndarray:
    """Gaussian average along ``values``; the ends weigh only what is there."""
    reach = int(3 * width)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    weights = np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]
    return np.convolve(values, kernel)[reach:reach + len(values)] / weights


def _without_open_end(html: str) -> str:
    """``html`` without a tag that the page's end cuts off."""
    at = html.rfind("<")
    return html[:at] if at >= 0 and ">" not in html[at:] and re.match(r"</?[a-zA-Z]|<!|</?$", html[at:at + 3]) else html


def main_text(html: str | None, width: float = 1.0, share: float = 0.8) -> str:
    """The article of a page: its blocks in order, an empty line between them.

    White space inside a block becomes one space.  The content is the
    innermost element with at least ``share`` of the clustered text; where
    several articles share the text, that is the element around them.  Empty
    for null and for pages without text.
    """
    if not html:
        return ""
    page = PageLines()
    page.feed(_without_open_end(html))
    page.close()
    page.end_line()
    lines, elements = page.article_lines(share), page.elements
    if not lines:
        return ""
    texts, tags, places = zip(*lines)
    sizes = np.array([len(text) for text in texts], float)
    ratios = smooth(sizes / np.maximum(tags, 1), width)
    clustered = ratios >= min(ratios.std(), ratios.max())
    whole, mass = np.zeros((2, len(elements)))  # text in each element, and clustered text
    np.add.at(whole, np.array(places), sizes)
    np.add.at(mass, np.array(places), sizes * clustered)
    for e in range(len(elements) - 1, 0, -1):
        whole[elements[e].parent] += whole[e]
        mass[elements[e].parent] += mass[e]
    # Elements are numbered as they open, so the last one with enough text lies innermost.
    enough = np.nonzero(mass >= share * (sizes * clustered).sum())[0].tolist()
    content = next((e for e in reversed(enough) if e and elements[e].name not in _TEXT_LEVEL), None)
    if content is None:
        return "\n\n".join(texts)
    around, at = [content], content
    while at := elements[at].parent:
        around.append(at)
    articles = [e for e in around if elements[e].name in ("article", "main")]
    if articles:
        kept, clustered = {articles[-1]}, np.zeros(len(lines), bool)
    else:  # no markup says where the text ends, so clustered blocks beside the content belong to it, such as an introduction
        kept = {content} | set(np.nonzero(2 * mass > whole)[0].tolist()) - {0, *around[1:]}
    within = [False] * len(elements)
    for e in range(1, len(elements)):
        within[e] = e in kept or within[elements[e].parent]
    return "\n\n".join(text for text, near, place in zip(texts, clustered, places, strict=True) if near or within[place])


#: Elements inside a text, which are never the whole content.
_TEXT_LEVEL = set("""a abbr b bdi bdo cite code del dfn em font i ins kbd label li mark p pre q s samp small span strong
sub sup td th time tr u var h1 h2 h3 h4 h5 h6 blockquote""".split())


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; a null page has an empty text."""

    def convert(columns: dict[str, list]) -> dict[str, list]:
        return {"page_id": columns["page_id"], "url": columns["url"], "text": [main_text(html) for html in columns["html"]]}

    texts = map_batches(pages.select("page_id", "url", "html"), "page_id long, url string, text string", convert)
    return texts.withColumn("n_chars", F.length("text").cast("long"))
