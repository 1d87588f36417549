"""Parse an HTML page into a tree of block elements and text blocks."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, replace
from html.parser import HTMLParser

# Elements that start a new block.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable text.
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open blocks that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus "
    "foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class or id tokens that indicate the main content.
_ARTICLE_WORDS = set(
    "article articlebody body content entry main post story text".split()
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Out-of-range numeric character references; the parser fails on those with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(slots=True)
class Node:
    """A block element with its `tag`, or a text block with its `text`."""

    parent: int
    tag: str
    text: str = ""
    # Character counts for a text block: in total, and inside links.
    size: int = 0
    linked: int = 0
    furniture: bool = False
    named_article: bool = False


@dataclass(frozen=True, slots=True)
class _OpenElement:
    """An open element, the node index of its enclosing block, and the flags its text inherits."""

    tag: str
    block: int
    unread: bool = False
    linked: bool = False
    furniture: bool = False


def parse_nodes(html: str | None) -> list[Node]:
    """Parse any input into nodes in document order, fixing unclosed and stray tags as browsers do."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("&#xFFFD", html or ""))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, "body")]
        self._open = [_OpenElement("body", 0)]
        self._open_tags = Counter()
        self._runs: list[tuple[str, _OpenElement]] = []

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCK_TAGS:
            self._end_text_block()
            while (block_tag := self.nodes[self._open[-1].block].tag) in {
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            }:
                if any(self._open_tags[skipped_tag] for skipped_tag in _SKIPPED_TAGS):
                    break
                self.handle_endtag(block_tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent, attributes = self._open[-1], dict(attrs)
        attr_tokens = self._names(attributes)
        is_skipped = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        is_boilerplate = self._is_furniture(tag, attr_tokens)
        in_link = parent.linked or (tag == "a" and self._leads_away(attributes))
        element = _OpenElement(
            tag, parent.block, is_skipped, in_link, parent.furniture or is_boilerplate
        )
        if tag in _BLOCK_TAGS:
            node_tag = "main" if attributes.get("role") == "main" else tag
            has_article_token = not attr_tokens.isdisjoint(_ARTICLE_WORDS)
            element = replace(element, block=len(self.nodes), furniture=False)
            self.nodes.append(
                Node(
                    parent.block,
                    node_tag,
                    furniture=is_boilerplate,
                    named_article=has_article_token,
                )
            )
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_text_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data):
        if not self._open[-1].unread:
            self._runs.append((data, self._open[-1]))

    def parse_marked_section(self, start, report=1):
        """Skip `<![...>` as browsers do; the standard parser raises an error on unknown kinds."""
        return self.parse_bogus_comment(start, report)

    def close(self):
        super().close()
        self._open = self._open[:1]
        self._end_text_block()

    def _names(self, attributes: dict) -> set[str]:
        if not attributes or self._open_tags["pre"] or self._open_tags["code"]:
            return set()
        attr_text = " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role", "itemprop")
        )
        return {word.lower() for word in _NAME_WORDS.findall(attr_text)}

    def _leads_away(self, attributes: dict) -> bool:
        """Return whether an anchor counts as a link; fragment links in headings are plain text."""
        in_heading = self.nodes[self._open[-1].block].tag in HEADINGS
        is_fragment = (attributes.get("href") or "").startswith("#")
        return "href" in attributes and not (in_heading and is_fragment)

    def _is_furniture(self, tag: str, attr_tokens: set[str]) -> bool:
        """Return whether an element's tag or attribute tokens indicate boilerplate.

        Headings are exempt because their ids are often derived from their text. Article headers
        are exempt because they hold the title.
        """
        markers = (attr_tokens & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
        is_title = markers == {"header"} and (
            self._open_tags["article"] or attr_tokens & _ARTICLE_WORDS
        )
        return bool(markers) and not is_title and tag not in HEADINGS

    def _end_text_block(self):
        if self._open[-1].unread or not self._runs:
            return
        runs, self._runs = self._runs, []
        if text := " ".join("".join(data for data, _ in runs).split()):
            run_sizes = [(len(data.strip()), element) for data, element in runs]
            total_chars = sum(size for size, _ in run_sizes)
            link_chars = sum(size for size, element in run_sizes if element.linked)
            is_boilerplate = (
                2 * sum(size for size, element in run_sizes if element.furniture)
                > total_chars
            )
            self.nodes.append(
                Node(
                    runs[0][1].block, "", text, total_chars, link_chars, is_boilerplate
                )
            )


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style") or "")
    )
