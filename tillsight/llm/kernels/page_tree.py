"""Parse HTML pages into text blocks and hash each element subtree that contains text."""

import html
import re
from collections.abc import Container, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash

from tillsight.llm.kernels.arrays import iter_chunks

# HTML tags grouped by parsing behavior and role in the page.
RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form menu nav object select svg template video".split()
)
# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar signup social sponsor
    sponsored subscribe toolbar""".split()
)
# A class with one of these prefixes describes content or layout (e.g. "has-sidebar") and does not mark boilerplate.
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())

# Centrality levels: how strongly the markup identifies an element as main content.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)
# An unmarked block whose fraction of link text exceeds this threshold is treated as a menu.
MAX_LINK_DENSITY = 0.7

_TAG_BODY = r"""(?:[^>=]+(?=[>=]|\Z)|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>])(?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_TAG_BODY})(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)
    | (?P<text>[^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate overlong character references: they are invalid anyway, and Python rejects ints with thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    if tag in ("html", "body", "main") or tag in HEADING_TAGS:
        return False
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in _NAME_WORD.findall(name)]
        if (
            not BOILERPLATE_KEYWORDS.isdisjoint(words)
            and words[0] not in MODIFIER_KEYWORDS
        ):
            return True
    return False


class Standing(NamedTuple):
    """Context used to classify an element's text, derived from the element and its ancestors."""

    centrality: int = UNMARKED
    furniture: bool = False
    # Whether the innermost article is nested in boilerplate, e.g. a comment or a teaser.
    enclosed: bool = False
    in_header: bool = False
    in_link: bool = False

    def inside(self, tag: str, attributes: dict[str, str]) -> "Standing":
        """Return the context for a child element."""
        centrality, boilerplate, nested, in_header, in_link = self
        if "main" in (tag, attributes.get("role")):
            centrality = max(centrality, IN_MAIN)
            boilerplate = False
            nested = False
            in_header = False
        elif (
            "article" in (tag, attributes.get("role"))
            or attributes.get("itemprop") == "articleBody"
        ):
            centrality, boilerplate, nested, in_header = (
                IN_ARTICLE,
                False,
                nested or boilerplate or in_header,
                False,
            )
        boilerplate = (
            boilerplate
            or tag in BOILERPLATE_TAGS
            or (bool(attributes) and _is_boilerplate(tag, attributes))
        )
        # Header content is boilerplate, except for headings within an article or main element.
        in_header = tag == "header" or (
            in_header and not (tag in HEADING_TAGS and centrality)
        )
        return Standing(
            centrality,
            boilerplate,
            nested,
            in_header,
            in_link or (tag == "a" and "href" in attributes),
        )


class _Element(NamedTuple):
    tag: str
    slot: int
    first_block: int
    standing: Standing
    content: list[str]


class Block(NamedTuple):
    text: str
    centrality: int
    furniture: bool
    enclosed: bool


class Subtree(NamedTuple):
    """A block-level element that contains text. ``slot`` is a hash of its tag path from the root.

    ``digest`` hashes the slot, tag names and text. Attributes are excluded because they often vary for the same menu.
    """

    slot: int
    digest: int
    first_block: int
    end_block: int


class Page:
    """An HTML page parsed in a single non-recursive pass. Tolerates missing, unmatched and misnested end tags."""

    def __init__(self, markup: str) -> None:
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._path = [_Element("", 0, 0, Standing(), [])]
        self._depths: dict[str, list[int]] = {}
        self._block_depths = [0]
        self._pieces: list[str] = []
        self._linked = 0
        for _, end_slash, tag, attributes, text in (
            token.groups() for token in _TOKEN.finditer(markup)
        ):
            if text:
                self._add_text(html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)))
            elif tag and end_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._close_from(1)
        self._end_block()

    def article(self, excluded: Container[int] = ()) -> list[int]:
        """Return the main content's block indices: the top-ranked blocks that are neither excluded nor boilerplate."""
        candidates = (
            (i, block)
            for i, block in enumerate(self.blocks)
            if i not in excluded and not block.furniture
        )
        ranks = {
            index: (not block.enclosed, block.centrality) for index, block in candidates
        }
        best_rank = max(ranks.values(), default=None)
        return [index for index, rank in ranks.items() if rank == best_rank]

    def covered_by(self, digests: pa.ListScalar) -> set[int]:
        """Return the indices of the blocks in any subtree whose digest is in ``digests``."""
        digest_set = set(digests.values.to_numpy().tolist() if digests.is_valid else ())
        covered = set()
        max_end = 0
        for start, end in sorted(
            (start, end)
            for _, digest, start, end in self.subtrees
            if digest in digest_set
        ):
            covered.update(range(max(start, max_end), end))
            max_end = max(max_end, end)
        return covered

    def text(self, block_indices: Iterable[int]) -> str:
        return "\n".join(self.blocks[index].text for index in block_indices)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag != "br" and self._depths.get("p"):
                self._close_from(self._depths["p"][-1])
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and raw_attrs.endswith("/") and tag != "a"
        ):
            return
        attrs = (
            {
                name.lower(): "".join(values)
                for name, *values in _ATTRIBUTE.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        self._depths.setdefault(tag, []).append(len(self._path))
        path_hash = _hash(f"{self._path[-1].slot}/{tag}")
        context = self._path[-1].standing.inside(tag, attrs)
        self._path.append(_Element(tag, path_hash, len(self.blocks), context, []))
        if tag in BLOCK_TAGS:
            self._block_depths.append(len(self._path) - 1)

    def _end(self, tag: str) -> None:
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if tag in BLOCK_TAGS:
            self._end_block()
        # An inline end tag does not close block elements that were opened inside it.
        if depth and (
            tag in BLOCK_TAGS
            or tag in BOILERPLATE_TAGS
            or depth > self._block_depths[-1]
        ):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._path) > depth:
            element = self._path[-1]
            if element.tag in BLOCK_TAGS:
                self._end_block()
                self._block_depths.pop()
            self._depths[self._path.pop().tag].pop()
            if element.content:
                digest = _hash("\0".join([element.tag, *element.content]))
                self._path[-1].content.append(f"<{digest}>")
                if element.tag in BLOCK_TAGS and element.first_block < len(self.blocks):
                    block_range = (element.first_block, len(self.blocks))
                    self.subtrees.append(
                        Subtree(element.slot, digest ^ element.slot, *block_range)
                    )

    def _add_text(self, text: str) -> None:
        element = self._path[-1]
        normalized = " ".join(text.split())
        if normalized:
            element.content.append(normalized)
        if (
            not element.standing.furniture
            or self._path[self._block_depths[-1]].standing.furniture
        ):
            self._pieces.append(text)
            self._linked += len(normalized) * element.standing.in_link

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                centrality, boilerplate, nested, in_header, _ = self._path[
                    self._block_depths[-1]
                ].standing
                is_menu = not centrality and self._linked > MAX_LINK_DENSITY * len(text)
                self.blocks.append(
                    Block(text, centrality, boilerplate or in_header or is_menu, nested)
                )
            self._pieces, self._linked = [], 0


def _rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[Page]]]:
    for chunk in iter_chunks(batches, "html"):
        yield chunk, (Page(markup or "") for markup in chunk["html"].to_pylist())


def list_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map ``host, html`` to ``host``, ``story`` (a hash of the main content) and the page's distinct ``subtrees``."""
    subtrees_type = pa.list_(pa.struct({"slot": pa.int64(), "digest": pa.int64()}))
    for chunk, pages in _rows(batches):
        hashes = [
            (
                _hash(page.text(page.article())),
                list({tree[:2] for tree in page.subtrees}),
            )
            for page in pages
        ]
        content_hashes, subtrees = zip(*hashes, strict=True)
        columns = [
            chunk["host"],
            pa.array(content_hashes, pa.int64()),
            pa.array(subtrees, subtrees_type),
        ]
        yield pa.record_batch(columns, ["host", "story", "subtrees"])


def strip_templates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map ``row, html`` and the host's ``recurring`` and ``constant`` subtrees to ``row, text, template_blocks``."""
    for chunk, pages in _rows(batches):
        texts, removed_counts = [], []
        for page, recurring, constant in zip(
            pages, chunk["recurring"], chunk["constant"], strict=True
        ):
            recurring_blocks = page.covered_by(recurring)
            outside_article = {
                index
                for index in recurring_blocks
                if page.blocks[index].centrality < IN_ARTICLE
            }
            template_blocks = outside_article | page.covered_by(constant)
            texts.append(page.text(page.article(template_blocks)))
            removed_counts.append(len(template_blocks))
        columns = [
            chunk["row"],
            pa.array(texts, pa.string()),
            pa.array(removed_counts, pa.int64()),
        ]
        yield pa.record_batch(columns, ["row", "text", "template_blocks"])
