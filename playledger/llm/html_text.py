"""Main text of web pages by two passes over their blocks.

The first pass decides what it can from a block's length, its share of function words and its share
of linked text.  On pages in a language whose function words are not known here, length and links decide.
Short blocks and those of mixed character stay open.  In the second pass they take
over the label of the nearest decided block, so a headline follows the article it stands above and
a caption follows the paragraph beside it.  What a page marks as an article only helps to choose between
neighbours, since teasers are often marked so too.

Mostly linked text is no main text, unless it is a single block between paragraphs of the article or the
main heading above them.  Reader comments are also known by their heading, and notices about cookies by
their words and their place at either end of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playledger.llm.words import slices

# Frequent function words of English, French, German, Spanish, Italian and Portuguese.
STOP_WORDS = frozenset(
    "the of and to in a is that it for was on are as with he be at by this have from or an not but which his they you were her all there been "
    "le la les de des du un une et est que qui dans pour pas sur au par plus ne ce il elle avec sont se "
    "der die das und zu den von mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach bei "
    "el los las y en por con para su al lo como más o pero sus si "
    "di che è per non sono della e os as do da em um uma com não".split()
)
SHORT = 70  # characters
PROSE = 0.2  # share of function words
LINKED = 0.4  # share of linked characters
HEADED = 200  # characters, such as a byline, that may stand between a headline and its text

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
UNSEEN = frozenset("button canvas iframe math noscript object script select style svg template textarea title".split())
# What these hold is no markup, up to the end of the page if they are never closed.
RAW = frozenset("iframe script style textarea title".split())
BESIDE = frozenset("aside dialog footer form menu nav".split())
# Whole names in class, id or role, without hyphens, that speak against a part of the page.
BESIDE_NAMES = frozenset(
    "ad adbanner adcontainer ads adslot advert advertisement adverts adwrapper banner breadcrumb breadcrumbs comment commentlist comments "
    "commentsarea complementary consent contentinfo cookie cookiebanner cookieconsent cookienotice cookies disqus disqusthread footer login "
    "mainmenu mainnav menu modal nav navbar navigation newsletter newslettersignup notice pagination popup promo related relatedarticles "
    "relatedposts replies share sharebuttons sharing sidebar signup sitefooter sitenav skip skiplink social sociallinks socialshare sponsor "
    "sponsored subscribe toolbar widget widgetarea".split()
)
# Headings of reader comments, with or without a number, and what a notice about cookies asks for.
COMMENTS = re.compile(
    r"(?:(?:\d+|all|reader|user|leave a|post a|add a) )?(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?|commenti|comentários?)(?: \(?\d+\)?)?:?",
    re.I,
)
CONSENT = re.compile(
    r"accept|agree|consent|continu|\buses? cookies|akzeptier|zustimm|verwende|einverstanden|utilis|acept|utiliza|usamos|accett|utilizz|aceit", re.I
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][\w:-]*+)([^>]*)>",
    re.S,
)
_CLOSING = {tag: re.compile(rf"</{tag}(?![\w:-])[^>]*(?:>|\Z)", re.I) for tag in UNSEEN}
# Chinese, Japanese and Korean characters, each of which says about as much as three letters.
_WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Block:
    """Text between two block tags, and where in the page it stands."""

    text: str
    linked: int
    beside: bool
    article: int
    heading: int  # 1 for a main heading up to 6, 0 for other text
    part: int  # the innermost part around it whose name speaks against it
    known: bool = True  # whether the page is in a language whose function words are known

    def decided(self) -> bool | None:
        """True for main text, False for anything else, None if the neighbours must tell."""
        if self.beside or self.mostly_linked():
            return False
        if not self.long() or self.heading:
            return None
        return True if not self.known or _reads_as_prose([self.text]) else None

    def mostly_linked(self) -> bool:
        return self.linked > LINKED * len(self.text)

    def long(self) -> bool:
        return len(self.text) >= SHORT or len(self.text) + 2 * len(_WIDE.findall(self.text)) >= SHORT


def _reads_as_prose(texts: list[str]) -> bool:
    words = [w for text in texts for w in text.lower().split()]
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= PROSE * len(words)


def _named_beside(attributes: str) -> bool:
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
    return not BESIDE_NAMES.isdisjoint(re.sub("[-_]", "", names).split())


def _heed_names(found: list[Block], around: list[int], central: list[int]) -> None:
    """Put blocks beside the article by the names of the parts they are in, except for a part that holds the main text.

    ``around`` has the part around each part, and part 0 is the page; ``central`` has the parts of main headings and
    of each <main>.  A part with one of them and prose holds the main text.  If there is none, it is a part with
    prose and most of the page's text, or nearly all of it where the main heading stands outside and no prose does.
    """
    sizes, prose, headed = [0] * len(around), [False] * len(around), [False] * len(around)
    for block in found:
        label = block.decided()
        sizes[block.part] += len(block.text) if label is not False else 0
        prose[block.part] |= label is True
    for part in central:
        headed[part] = True
    headed_outside, prose_outside = headed[0], prose[0]
    for part in reversed(range(1, len(around))):
        for sums in (sizes, prose, headed):
            sums[around[part]] += sums[part]
    holds = [bool(p and h) for p, h in zip(prose, headed)]
    if not any(holds[1:]) and not (headed_outside and prose_outside):
        least = (0.9 if headed_outside else 0.5) * sizes[0]
        holds = [bool(p and size > least) for p, size in zip(prose, sizes)]
    beside = [False] * len(around)
    for part in range(1, len(around)):
        beside[part] = beside[around[part]] or not holds[part]
    for block in found:
        block.beside = block.beside or beside[block.part]


def _heed_texts(found: list[Block]) -> None:
    """Put reader comments and notices about cookies beside the article, by what they say and where they stand.

    Comments reach from their heading, which must follow some text, to the next heading of its rank or the end of the article.
    """
    comments: Block | None = None
    prose = [i for i, b in enumerate(found) if b.decided()]
    headings = [i for i, b in enumerate(found) if b.heading]
    marked = any(found[i].article for i in prose)
    for i, block in enumerate(found):
        if block.heading and prose and i > prose[0] and COMMENTS.fullmatch(block.text):
            comments = block
        elif comments and (block.article != comments.article or 0 < block.heading <= comments.heading):
            comments = None
        at_an_end = i < (headings[0] if headings else 1) or i >= prose[-1] if prose else True
        notice = at_an_end and not (marked and block.article) and len(prose) > 1 and "cookie" in block.text.lower() and CONSENT.search(block.text)
        block.beside = block.beside or comments is not None or bool(notice)


def blocks(page: str) -> list[Block]:
    """The page's blocks with text, in order.  Unclosed and misplaced tags are tolerated."""
    found: list[Block] = []
    parts: list[str] = []
    linked = articles = links = 0
    around, central = [0], []
    # Open block tags, each with whether it lies beside the article, the article it belongs to, and its part with a telling name.
    open_tags: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]

    def close_block(heading: int = 0) -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            _, beside, article, part = open_tags[-1]
            found.append(Block(text, linked, beside, article, heading, part))
        parts.clear()
        linked = 0

    at = 0
    unclosed: set[str] = set()
    while token := _TOKEN.search(page, at):
        if token.start() > at:
            text = html.unescape(page[at : token.start()])
            parts.append(text)
            linked += len(text.strip()) if links else 0
        at = token.end()
        tag = (token[2] or token[5] or "").lower()
        ends = bool(token[1] or token[4])
        if tag in UNSEEN:
            if ends or tag in unclosed or (token[3] or "").endswith("/"):
                continue
            if closing := _CLOSING[tag].search(page, at):
                at = closing.end()
            elif tag in RAW:
                at = len(page)
            else:
                unclosed.add(tag)
        elif tag == "a":
            links = 0 if ends else 1
        elif tag in ("br", "img", "wbr"):
            parts.append(" ")
        elif tag in BLOCKS:
            close_block(heading=int(tag[1]) if ends and tag in HEADINGS else 0)
            links = 0
            if tag == "p" or tag == "hr":
                continue
            if not ends:
                _, beside, article, part = open_tags[-1]
                if tag in ("article", "main") and not article:
                    articles += 1
                    article = articles
                beside = beside or tag in BESIDE or (tag == "header" and not article)
                if _named_beside(token[3] or token[6] or ""):
                    around.append(part)
                    part = len(around) - 1
                if tag in ("h1", "main") and not beside:
                    central.append(part)
                open_tags.append((tag, beside, article, part))
            elif any(name == tag for name, *_ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
    parts.append(html.unescape(page[at:]))
    close_block()
    known = _reads_as_prose([b.text for b in found if b.long() and b.decided() is not False])
    for block in found:
        block.known = known
    _heed_texts(found)
    _heed_names(found, around, central)
    return found


def main_text(page: str | None) -> str:
    """The page's main text, its blocks separated by an empty line; empty if there is none."""
    found = blocks(page or "")
    labels = [b.decided() for b in found]
    if True not in labels:
        # Where nothing reads as prose, only the page's own marks can tell.
        labels = [True if label is None and b.article else label for b, label in zip(found, labels)]
    for i in range(1, len(found) - 1):
        # A link within the article's text; a byline below a heading or a list of links is none.
        if found[i].mostly_linked() and not found[i].beside and not found[i].heading and labels[i - 1] and labels[i + 1]:
            labels[i] = found[i - 1].article == found[i].article == found[i + 1].article
    kept = []
    before: list[tuple[int, bool]] = []
    last = (-len(found) - 1, True)
    for i, label in enumerate(labels):
        last = (i, label) if label is not None else last
        before.append(last)
    after = (2 * len(found) + 1, True)
    to_prose = HEADED + 1  # characters up to the next main text
    for i in reversed(range(len(found))):
        block, label = found[i], labels[i]
        to_prose = 0 if label else to_prose
        if block.heading == 1 and block.mostly_linked() and not block.beside:
            label = to_prose <= HEADED
        elif label is not None:
            after = (i, label)
        elif block.heading and to_prose <= HEADED:
            label = True
        else:
            ahead, behind = after[0] - i, i - before[i][0]
            forward = ahead < behind or (ahead == behind and block.heading)
            # A neighbour in the same article tells more than one outside of it.
            inside = [bool(block.article) and 0 <= k < len(found) and found[k].article == block.article for k in (before[i][0], after[0])]
            forward = inside[1] if inside[0] != inside[1] else forward
            label = after[1] if forward else before[i][1]
        if labels[i] is not True:
            to_prose += len(block.text)
        if label:
            kept.append(block.text)
    return "\n\n".join(reversed(kept))


def with_main_text(pages: DataFrame, columns: list[str], markup: str = "html") -> DataFrame:
    """``columns`` of ``pages`` and the main ``text`` of each whole page (empty for a null page)."""
    chosen = pages.select(*columns, F.col(markup).alias("page markup"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "page markup"):
            texts = pa.array([main_text(page) for page in batch["page markup"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*columns, "text"])

    return chosen.mapInArrow(run, T.StructType([*chosen.schema.fields[:-1], T.StructField("text", T.StringType())]))
