"""Main text of HTML pages by the distribution of text over lines.

The markup is stripped so that each block of the page is one line. Parts that
are never article text (scripts, forms, navigation, footers, adverts, comment
threads, ...) leave an empty stretch. Text lengths are summed over a sliding
window of lines, without text inside links, so link lists do not surge. The text
begins at the line where the sums first surge and ends where they last dive.

An article also has short lines at its ends, such as a date or a last remark. So a
headline just before the surge belongs to the text, and the smallest container
that holds headline, surge and dive is kept whole. Menus and short notices beside
that container go, however they are marked. A text without a container of its
own keeps all lines of the page but link lists at its ends. A long notice or
comment in plain markup cannot be told from a paragraph and stays.

Null and empty pages give an empty text. Pages whose text never surges are
taken to hold their text in their longest stretch of lines.
"""

from __future__ import annotations

import html as entities
import re
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines summed together, and the sum of text lengths that counts as a surge.
WINDOW = 3
SURGE = 80

# A tag, comment or quoted value without an end reaches to the end of the page, so no part of a page is read twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\"'>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.I | re.S,
)
_SPACE = re.compile(r"\s+")
# End of a tag that closes itself; the slash of <a href=/> belongs to the address.
_CLOSED = re.compile(r"(?:^|[\s\"'])/\Z")

# Elements that end the line before them.
BLOCKS = frozenset(
    "address article aside blockquote body br caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no article text.
BOILERPLATE = frozenset("aside button dialog footer form head menu nav select".split())
# Words of a class, id or role that mark such a part.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|"
    r"header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|"
    r"search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


# Names that say what an element has beside it, not what it is.
_BESIDE = re.compile(r"(?<![\w-])(?:has|with|without|no)[_-][\w-]+", re.I)
# A section named by its title, such as related-work, is told by the last word of the name.
_FIRST_WORDS = re.compile(r"[\w-]+[_-](?=\w)")
_COMPOUND = re.compile(r"[_-]")
# Elements that hold the parts of one text.
CONTAINERS = frozenset("article div main section td".split())
HEADLINES = frozenset(["h1", "h2"])


def _is_boilerplate(tag: str, attrs: str, open_tags: list[str], by_name: bool) -> bool:
    if tag in BOILERPLATE or (tag == "header" and "article" not in open_tags):
        return True
    # Names of elements within a line say how words look, not what the text is.
    if not by_name or not attrs or tag not in BLOCKS or tag in ("html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"):
        return False
    names = _BESIDE.sub(" ", " ".join(" ".join(m) for m in _NAMES.findall(attrs)))
    if tag == "p":  # a paragraph has to be named so outright
        names = " ".join(name for name in names.split() if not _COMPOUND.search(name))
    return bool(BOILERPLATE_NAMES.search(_FIRST_WORDS.sub("", names) if tag == "section" else names))


@dataclass
class Page:
    """The lines of a page; a left-out part is a run of empty ones."""

    lines: list[str] = field(default_factory=list)
    # Per line: length of its text outside links, whether it is a headline, and its container's number (0: none).
    weights: list[int] = field(default_factory=list)
    headlines: list[bool] = field(default_factory=list)
    homes: list[int] = field(default_factory=list)
    # Per container, in the order of opening: its tag, its first line and the line after its last.
    containers: list[list] = field(default_factory=list)

    def add(self, line: str, weight: int, headline: bool, home: int) -> None:
        self.lines.append(line)
        self.weights.append(weight)
        self.headlines.append(headline)
        self.homes.append(home)


def read_page(html: str, by_name: bool = True) -> Page:
    """The page's lines and containers. With ``by_name`` off, parts are left out by their tags only."""
    page = Page()
    around: list[tuple[int, int]] = []
    text: list[str] = []
    weight = skipped = links = at = 0
    open_tags: list[str] = []

    def end_line():
        nonlocal weight
        line = _SPACE.sub(" ", entities.unescape("".join(text))).strip()
        if line:
            headline = bool(open_tags) and open_tags[-1] in HEADLINES
            page.add(line, min(weight, len(line)), headline, around[-1][1] if around else 0)
        text.clear()
        weight = 0

    def add(piece: str):
        nonlocal weight
        if piece and not skipped:
            text.append(piece)
            weight += 0 if links else len(piece)

    for token in _TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS and not skipped:
            end_line()
        if token["close"]:
            if tag in open_tags:
                while open_tags:
                    last = open_tags.pop()
                    if last == tag:
                        break
                while around and around[-1][0] > len(open_tags):
                    page.containers[around.pop()[1] - 1][2] = len(page.lines)
                if skipped and len(open_tags) < skipped:
                    skipped = 0
            links = links and tag != "a"
        elif tag not in VOID and not _CLOSED.search(token["attrs"][-2:]):
            if tag == "p" and open_tags and open_tags[-1] == "p":
                open_tags.pop()
                if len(open_tags) < skipped:  # the paragraph left out ends where the next begins
                    skipped = 0
            open_tags.append(tag)
            if not skipped and _is_boilerplate(tag, token["attrs"], open_tags, by_name):
                end_line()
                for _ in range(WINDOW):
                    page.add("", 0, False, 0)
                skipped = len(open_tags)
            if tag in CONTAINERS:
                page.containers.append([tag, len(page.lines), None])
                around.append((len(open_tags), len(page.containers)))
            links = links or tag == "a"
    add(html[at:])
    end_line()
    for _, number in around:
        page.containers[number - 1][2] = len(page.lines)
    return page


def surge_and_dive(page: Page) -> tuple[int, int]:
    """First and last line of the page's body of text, which has to hold a line."""
    weights = page.weights
    surging = [i for i in range(len(weights)) if sum(weights[i : i + WINDOW]) >= SURGE]
    if surging:
        # Of a window's lines, those at least half as long as its longest make the sum surge.
        telling = []
        for start in (surging[0], surging[-1]):
            window = range(start, min(start + WINDOW, len(weights)))
            most = max(weights[i] for i in window)
            telling.append([i for i in window if 2 * weights[i] >= most])
        surge, dive = telling[0][0], telling[1][-1]
    else:
        stretches, start = [], None
        for i, line in enumerate([*page.lines, ""]):
            if line and start is None:
                start = i
            elif not line and start is not None:
                stretches.append((start, i - 1))
                start = None
        surge, dive = max(stretches, key=lambda s: sum(weights[s[0] : s[1] + 1]))
    before = [i for i in range(surge) if page.lines[i]][-WINDOW:]
    return min([i for i in before if page.headlines[i]], default=surge), dive


def main_text(html: str | None) -> str:
    """Text of the article, blocks joined by two newlines, character references decoded and white space collapsed."""
    page = read_page(html) if html else Page()
    if html and not any(page.lines):  # a name that marks other parts elsewhere stands on the whole text here
        page = read_page(html, by_name=False)
    if not any(page.lines):
        return ""
    surge, dive = surge_and_dive(page)
    filled = [0, *accumulate(bool(line) for line in page.lines)]
    # A container of one line is a paragraph's own and tells nothing of the rest.
    holding = [c for c in page.containers if c[1] <= surge and dive < c[2] and filled[c[2]] - filled[c[1]] > 1]
    holding = [c for c in holding if c[0] in ("article", "main")] or holding
    if holding:
        kept = page.lines[holding[-1][1] : holding[-1][2]]
    else:
        kept = [
            line for i, line in enumerate(page.lines) if surge <= i <= dive or page.weights[i] or not page.homes[i]
        ]
    return "\n\n".join(line for line in kept if line)


def extract_main_text(html: Column | str) -> Column:
    """Column of each page's main text; empty for a null page."""

    @F.pandas_udf("string")
    def extract(pages):
        return pages.map(main_text)

    return extract(html)
