"""Extract the main text of web pages with two-pass block rules.

A page is read into blocks, the runs of text between block-level tags. Menus,
footers, scripts and the like are no blocks. The first pass judges each block by
itself: link-heavy ones are out; being long, having many function words and
standing in the page's article each speak for a block, and two of these are
enough. The second pass decides the rest, short or unusual blocks: each takes the
label of its nearest decided neighbour in the same part of the page.

Class names such as "sidebar" mark parts that are out, but not where they wrap
the page's article or most of its text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.sources.tables import read_table

# Elements whose text is never shown as such; they do not interrupt a sentence.
SILENT_TAGS = frozenset("script style noscript template iframe object svg canvas select textarea".split())
# Parts of a page that are never its main text.
OUTSIDE_TAGS = frozenset("head title nav footer aside dialog menu".split())
# Words in the class, id or role of an element that mark such a part.
OUTSIDE_NAMES = frozenset("""ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent
 notice notices comment comments respond disqus sidebar menu nav navigation navbar breadcrumb breadcrumbs footer share
 social related newsletter subscribe popup modal contentinfo complementary""".split())
COMMENT_NAMES = frozenset("comment comments respond disqus".split())
BLOCK_TAGS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
 figure footer form h1 h2 h3 h4 h5 h6 head header hr li main menu nav ol p pre section summary table tbody td tfoot th
 thead title tr ul""".split())
# Blocks of running text; a name on them says what they are about, not what part they are.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
LINK_TAGS = frozenset(("a", "button"))
# Common function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset("""a and are as at be by for from in is it of on or that the this to was were with
 au aux avec ce dans de des du elle en est et il la le les ne pas par pour que qui sur un une
 als auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu
 como con del el es esta las los más no para por se su una y""".split())
LONG_CHARS = 140
MIN_FUNCTION_SHARE = 0.15
MAX_LINK_SHARE = 0.5


class Element(NamedTuple):
    """An open element: whether its text is out, its number if named as such a part, and its article."""

    tag: str
    outside: bool
    names: tuple[int, ...]
    article: int | None


class Block(NamedTuple):
    text: str
    link_chars: int
    tag: str
    names: tuple[int, ...]  # the named elements around it
    article: int | None  # the outermost article or main element around it

    @property
    def linked(self) -> bool:
        return self.link_chars > MAX_LINK_SHARE * len(self.text)

    @property
    def merits(self) -> int:
        """How many of length and function words speak for it."""
        words = self.text.lower().split()
        known = sum(w.strip(".,;:!?") in FUNCTION_WORDS for w in words)
        return (len(self.text) >= LONG_CHARS) + (known >= MIN_FUNCTION_SHARE * len(words))


class BlockReader(HTMLParser):
    """Collects the blocks of one page in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element("", False, (), None)]
        self.comments: list[bool] = []  # for each named element, whether it is named after comments
        self.articles = 0
        self.parts: list[str] = []
        self.links = self.link_chars = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            last = next(e for e in reversed(self.open) if e.tag not in SILENT_TAGS)
            self.blocks.append(Block(text, self.link_chars, last.tag, last.names, last.article))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        elif tag in LINK_TAGS:
            self.links += 1
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.open[-1].tag == "p":  # a paragraph ends where the next block begins
                self.open.pop()
        if tag in VOID_TAGS or tag not in BLOCK_TAGS and tag not in SILENT_TAGS:
            return
        around = self.open[-1]
        article, names = around.article, around.names
        if tag in ARTICLE_TAGS and article is None:
            article, self.articles = self.articles, self.articles + 1
        marks = {word for name, value in attrs if name in ("class", "id", "role") and value
                 for word in re.split(r"[^a-z]+", value.lower())} & OUTSIDE_NAMES if tag not in TEXT_TAGS else set()
        if marks or tag == "form":
            names = (*names, len(self.comments))
            self.comments.append(bool(marks & COMMENT_NAMES))
        outside = around.outside or tag in OUTSIDE_TAGS or tag in SILENT_TAGS or tag == "header" and article is None
        self.open.append(Element(tag, outside, names, article))

    def handle_endtag(self, tag):
        if tag in LINK_TAGS:
            self.links = max(0, self.links - 1)
        depth = next((n for n in range(len(self.open) - 1, 0, -1) if self.open[n].tag == tag), None)
        if depth is not None:
            if tag in BLOCK_TAGS:
                self.end_block()
            del self.open[depth:]

    def handle_data(self, data):
        if not self.open[-1].outside:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data.strip())


def without_named_parts(blocks: list[Block], comments: list[bool]) -> list[Block]:
    """Leave out blocks in elements named as other parts of the page.

    A name is not believed if its element wraps most of the text, all of it for
    comments, unless an article stands outside.
    """
    total, held, articles = 0, Counter(), Counter()
    for block in blocks:
        size = len(block.text) - block.link_chars
        total += size
        held.update(dict.fromkeys(block.names, size))
        articles.update([block.article] if block.article is not None else [])
    wrapped = {name: Counter(b.article for b in blocks if name in b.names and b.article is not None) for name in held}
    believed = {name for name, size in held.items()
                if articles - wrapped[name] or (size < total if comments[name] else 2 * size <= total)}
    return [block for block in blocks if not believed.intersection(block.names)]


def central_part(blocks: list[Block]) -> int | None:
    """The article with most running text, or None if more of it stands outside articles."""
    prose, text = Counter(), Counter()
    for block in blocks:
        if not block.linked:
            prose[block.article] += len(block.text) * (block.merits == 2)
            text[block.article] += len(block.text) * (block.article is not None)
    return max(text, key=lambda part: (prose[part], text[part]), default=None)


def judged_alone(block: Block, central: bool) -> bool | None:
    """First pass: main text, not main text, or undecided."""
    if block.linked:
        # A heading or paragraph of the article may be a link as a whole.
        return None if central and block.tag in TEXT_TAGS else False
    return True if block.merits + central >= 2 else None


def main_blocks(blocks: list[Block]) -> list[str]:
    """Second pass: texts of the blocks that are main text, in page order."""
    centre = central_part(blocks)
    kept: dict[int, str] = {}
    for part in {block.article for block in blocks}:
        own = [n for n, block in enumerate(blocks) if block.article == part]
        alone = [judged_alone(blocks[n], part is not None and part == centre) for n in own]
        decided = [place for place, label in enumerate(alone) if label is not None]
        following = 0
        for place, n in enumerate(own):
            while following < len(decided) and decided[following] < place:
                following += 1
            near = decided[max(following - 1, 0): following + 1]
            closest = min((abs(place - other) for other in near), default=0)
            # Main text wins a tie. Where nothing is decided, the central part is kept.
            if any(alone[other] for other in near if abs(place - other) == closest) if near else part == centre:
                kept[n] = blocks[n].text
    return [kept[n] for n in sorted(kept)]


def main_text(html: str) -> str:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return "\n".join(main_blocks(without_named_parts(reader.blocks, reader.comments)))


def _extract(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["row", "text"])


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, one line per block.

    White space inside a block becomes one space and character references are
    decoded. Null, empty and text-free pages give an empty text. Adds
    ``n_chars``, its length in characters; both replace columns of those names. Repeated
    rows stay, and a very long page is read whole, in one task.
    """
    others = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    packed = pages.select(F.struct(*others).alias("row"), F.coalesce(html, F.lit("")).alias("html"))
    return (packed.mapInArrow(_extract, packed.select("row").schema.add("text", "string"))
            .select("row.*", "text", F.char_length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
