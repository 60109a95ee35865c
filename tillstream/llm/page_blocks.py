"""Parse an HTML page into blocks of visible text, each annotated with context from its enclosing markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Main-content score of an `article` element. Name-based hints score lower.
IN_ARTICLE = 3

# HTML tags, grouped by their effect on text extraction.
_BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_IMPLICITLY_CLOSED_TAGS = {"dd", "dt", "li", "td", "th"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}

# Tokens in a class, id or role that indicate boilerplate, or main content with a confidence score.
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog discussion foot footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply respond share side sidebar signup social sponsor
    sponsored subscribe topbar widget""".split()
)
_CONTENT_NAMES = {
    "content": 1,
    "main": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}
# Classes such as "has-sidebar" describe the layout rather than the element itself.
_LAYOUT_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")


class Scope(NamedTuple):
    """An open element and the context that applies to its text.

    `block` is the tag of the nearest block element and `element` is its id. `parent` is the id of the enclosing block,
    or 0 for the page root. `content` is the main-content score, from 0 to `IN_ARTICLE`. `furniture` is the id of the
    nearest boilerplate element (such as a menu or form), or 0 if there is none.
    """

    tag: str = ""
    block: str = ""
    element: int = 0
    parent: int = 0
    content: int = 0
    furniture: int = 0
    unseen: bool = False
    link: bool = False


class Block(NamedTuple):
    text: str
    link_chars: int
    scope: Scope


def parse_blocks(html: str) -> list[Block]:
    parser = _BlockParser()
    # HTMLParser raises on unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<! [") + "<hr>")
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Scope()]
        self._open_tags = Counter()
        self._elements = 0
        self._parts = []
        self._link_chars = 0
        self._scope = None
        self._after_break = False

    def end_block(self) -> None:
        if self._scope:
            self.blocks.append(
                Block(
                    " ".join("".join(self._parts).split()),
                    self._link_chars,
                    self._scope,
                )
            )
        self._parts, self._link_chars, self._scope, self._after_break = (
            [],
            0,
            None,
            False,
        )

    def handle_starttag(self, tag: str, attrs: list) -> None:
        parent = self._open[-1]
        if tag in _BLOCK_TAGS and not parent.unseen:
            self.end_block()
            if (
                parent.block == "p"
                or parent.block == tag
                and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(parent.block)
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag == "br":
            # A single <br> counts as whitespace; two in a row end the block.
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open.append(self._entered(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        scope = self._open[-1]
        if scope.unseen:
            return
        self._parts.append(data)
        if data.strip():
            self._scope, self._after_break = self._scope or scope, False
            if scope.link:
                self._link_chars += sum(map(len, data.split()))

    def _entered(self, tag: str, attrs: dict[str, str | None]) -> Scope:
        parent = self._open[-1]
        attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        tokens = {
            token.lower()
            for token in re.findall(
                r"[A-Z]?[a-z]+|[A-Z]+", _LAYOUT_CLASS.sub("", attr_text)
            )
        }
        is_page_header = (tag == "header" or "header" in tokens) and not parent.content
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or not tokens.isdisjoint(_BOILERPLATE_NAMES)
        )
        is_hidden = "hidden" in attrs or "display:none" in (
            attrs.get("style") or ""
        ).replace(" ", "")
        skip_text = parent.unseen or is_hidden or tag in _NON_TEXT_TAGS
        if tag not in _BLOCK_TAGS:
            in_link = parent.link or tag == "a" and "href" in attrs
            return parent._replace(
                tag=tag, unseen=skip_text or is_boilerplate, link=in_link
            )

        self._elements += 1
        scores = (_CONTENT_NAMES.get(token, 0) for token in (tag, *tokens))
        content_score = IN_ARTICLE if tag == "article" else max(parent.content, *scores)
        # Treat a nested article as boilerplate: it is a comment or a teaser for another article.
        is_nested_article = tag == "article" and parent.content == IN_ARTICLE
        boilerplate_id = (
            0
            if tag == "main"
            else (
                self._elements
                if is_boilerplate or is_nested_article
                else parent.furniture
            )
        )
        return Scope(
            tag,
            tag,
            self._elements,
            parent.element,
            content_score,
            boilerplate_id,
            skip_text,
            parent.link,
        )
