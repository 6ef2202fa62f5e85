"""Tokenize HTML into a flat sequence of tag and text tokens, annotated with the features used for scoring."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps an opening tag to the open sibling elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
# Elements and class, id or role keywords that indicate boilerplate: menus, notices, adverts, forms and comments.
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|iframe|svg)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))"
    r"|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes such as "has-sidebar" or "tag-social" describe the page, not the element.
DESCRIPTIVE_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass
class Token:
    """An ``opening`` or ``closing`` tag (``text`` is ``None``), or the ``words`` between two tags.

    ``name`` is the block element (the enclosing one for text), ``inline``, ``link`` or ``furniture`` (boilerplate).
    ``zone`` is ``article`` or ``outside`` if the page marks up its main content, and ``unmarked`` otherwise.
    """

    kind: str
    name: str
    block: int
    text: str | None = None
    n_words: int = 0
    zone: str = "unmarked"


@dataclass
class _Element:
    tag: str
    context: str
    roles: set[str]
    start: int
    end: int = 0


def tokenize_page(page: str) -> list[Token]:
    """Tokenize a page in document order, skipping scripts, styles and comments. Malformed HTML is parsed best-effort.

    Boilerplate keeps only its outermost tags, so that an embedded link-heavy block does not split an article.
    """
    tokenizer = _HtmlTokenizer()
    position = 0
    for match in MARKUP_PATTERN.finditer(page):
        tokenizer.text(page[position : match.start()])
        position = match.end()
        if match[2]:
            tokenizer.close(match[3].lower())
        elif match[3]:
            tokenizer.open(match[3].lower(), match[4])
    tokenizer.text(page[position:])
    tokenizer.unwind(0)

    inner_tag_indices = _mark_boilerplate(tokenizer.tokens, tokenizer.notable)
    _mark_zones(tokenizer.tokens, tokenizer.notable)
    return [
        token for i, token in enumerate(tokenizer.tokens) if i not in inner_tag_indices
    ]


class _HtmlTokenizer:
    """Collects tokens and tracks the token span of each element that has a role."""

    def __init__(self) -> None:
        self.tokens: list[Token] = []
        self.notable: list[_Element] = []
        self.stack: list[_Element] = []
        self.n_open: Counter[str] = Counter()
        self.block = 0

    def text(self, raw: str) -> None:
        if raw:
            text = (
                html.unescape(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self.tokens.append(
                Token("words", self._context(), self.block, text, len(text.split()))
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_ELEMENTS and tag != "br":
            self._end("p")
        if self.stack and self.stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._end(self.stack[-1].tag)
        if tag not in VOID_ELEMENTS:
            context = (
                tag
                if tag in BLOCK_ELEMENTS
                else "link" if tag == "a" else self._context()
            )
            element = _Element(
                tag, context, _infer_element_roles(tag, attributes), len(self.tokens)
            )
            self.stack.append(element)
            self.n_open[tag] += 1
            if element.roles:
                self.notable.append(element)
        self._tag("opening", tag)

    def close(self, tag: str) -> None:
        self._tag("closing", tag)
        self._end(tag)

    def unwind(self, depth: int) -> None:
        while len(self.stack) > depth:
            element = self.stack.pop()
            element.end = len(self.tokens)
            self.n_open[element.tag] -= 1

    def _end(self, tag: str) -> None:
        if self.n_open[tag]:
            self.unwind(
                next(
                    depth
                    for depth in range(len(self.stack) - 1, -1, -1)
                    if self.stack[depth].tag == tag
                )
            )

    def _tag(self, kind: str, tag: str) -> None:
        self.block += tag in BLOCK_ELEMENTS
        self.tokens.append(
            Token(
                kind,
                tag if tag in BLOCK_ELEMENTS else "link" if tag == "a" else "inline",
                self.block,
            )
        )

    def _context(self) -> str:
        return self.stack[-1].context if self.stack else "body"


def _infer_element_roles(tag: str, attributes: str) -> set[str]:
    roles = (
        {"furniture"} if tag in BOILERPLATE_ELEMENTS else {tag} & {"article", "main"}
    )
    if attributes and tag not in ("html", "body", "main"):
        for name, value in ATTRIBUTE_PATTERN.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if (
                name == "hidden"
                or name == "style"
                and "display:none" in value.replace(" ", "").lower()
            ):
                roles.add("furniture")
            elif name == "role" and value in ("article", "main"):
                roles.add(value)
            elif name in ("class", "id", "role") and tag != "h1":
                parts = NAME_PART_PATTERN.findall(
                    DESCRIPTIVE_CLASS_PATTERN.sub("", value)
                )
                if not BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, parts)):
                    roles.add("furniture")
    return roles


def _mark_boilerplate(tokens: list[Token], elements: list[_Element]) -> set[int]:
    """Mark boilerplate tokens in place and return the indices of the tags nested inside boilerplate elements.

    A form or container with the headline and most of the page's words is a page wrapper, not boilerplate.
    The headline in an article's own header is also exempt.
    """
    words_before = [0, *accumulate(token.n_words for token in tokens)]
    headlines_before = [0, *accumulate(token.name == "h1" for token in tokens)]
    inner_tag_indices = set()
    boilerplate_end = 0
    article_end = 0
    for element in elements:
        start, end = element.start, element.end
        if start < boilerplate_end:
            continue
        is_page_wrapper = (
            element.tag in ("form", "div", "section", "article")
            and headlines_before[end] > headlines_before[start]
            and 2 * (words_before[end] - words_before[start]) > words_before[-1]
        )
        if "furniture" in element.roles and not is_page_wrapper:
            boilerplate_end = end
            inner_tag_indices.update(
                i for i in range(start + 1, end - 1) if tokens[i].text is None
            )
            for token in tokens[start:end]:
                if token.name != "h1" or start >= article_end:
                    token.name = "furniture"
        elif element.roles & {"article", "main"}:
            article_end = max(article_end, end)
    return inner_tag_indices


def _mark_zones(tokens: list[Token], elements: list[_Element]) -> None:
    """Set the article zone to the innermost article or main element with most of the non-link, non-boilerplate words.

    A page's only article qualifies as long as it contains the headline, since reader comments may be longer than it.
    """
    words_before = [
        0,
        *accumulate(
            0 if token.name in ("furniture", "link") else token.n_words
            for token in tokens
        ),
    ]
    non_empty = [
        element
        for element in elements
        if words_before[element.end] > words_before[element.start]
    ]
    articles = [element for element in non_empty if "article" in element.roles]
    candidates = [
        element
        for element in non_empty
        if element.roles & {"article", "main"}
        and 2 * (words_before[element.end] - words_before[element.start])
        > words_before[-1]
    ]
    if len(articles) == 1 and any(
        token.name == "h1" for token in tokens[articles[0].start : articles[0].end]
    ):
        candidates = articles
    if candidates:
        for i, token in enumerate(tokens):
            token.zone = (
                "article"
                if candidates[-1].start <= i < candidates[-1].end
                else "outside"
            )
