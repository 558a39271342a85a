"""Parse a web page, tolerating malformed HTML, into scored text containers."""

import dataclasses
import html
import re
from collections import Counter, defaultdict

# HTML tags, grouped by how they affect text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("article center div main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5
    h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords in a class, id or role attribute that indicate an element's purpose.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disclaimer disqus footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split()
)
CONTENT_WORDS = frozenset("article body content entry main post story text".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: (script|style|title|textarea|noscript|iframe) (?=[\s/>]) .*? (?: </\1[^>]*+>? | \Z )
           | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- .*? (?: --> | \Z )
           | [!?] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class names that describe an element's context, topic or state, e.g. "has-sidebar", "tag-social", "comments-open".
_IGNORED_CLASS_PATTERN = re.compile(
    r"(has|with|no|is|tag|category|author)[-_]|comments[-_](open|closed)$"
)
# Valid code points have at most seven digits, and Python raises an error when parsing very long integers.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Fraction of a child's score propagated to its parent, so a wrapper wins only if no child has most of the text.
_INHERITED_SHARE = 0.6
_ARTICLE_BONUS, _CONTENT_BONUS = 3.0, 1.5
_MAX_PATH_CHARS = 256


@dataclasses.dataclass(slots=True)
class Container:
    """A candidate element for the main content. Its text is the page's ``fragments[first:end]``."""

    path: str
    parent: "Container | None"
    first: int
    end: int | None = None
    bonus: float = 1.0
    weight: float = 0.0


def _classify_element(
    tag: str, attribute_text: str, in_article: bool
) -> tuple[str, set[str], bool]:
    """Return an element's normalized path segment, its class/id/role keywords, and whether it is boilerplate.

    The segment is the tag plus its sorted classes (or its id if it has none) with digits removed, so it is stable
    across pages that share a template.
    """
    is_boilerplate_tag = tag in BOILERPLATE_TAGS and not (
        tag == "header" and in_article
    )
    if not attribute_text:
        return tag, set(), is_boilerplate_tag
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    classes = [
        name
        for name in attributes.get("class", "").split()
        if not _IGNORED_CLASS_PATTERN.match(name)
    ]
    # Ignore heading and link ids, which usually repeat the element's text rather than describe its purpose.
    element_id = attributes.get("id", "") if tag in BLOCK_TAGS and tag[0] != "h" else ""
    keywords = set(
        re.findall(
            "[a-z]+", " ".join([*classes, element_id, attributes.get("role", "")])
        )
    )
    boilerplate_keywords = keywords & BOILERPLATE_WORDS - (
        {"header"} if in_article else set()
    )
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    segment = ".".join(
        [
            tag,
            *sorted(
                {re.sub("[0-9]+", "", name) for name in classes or element_id.split()}
            ),
        ]
    )
    return (
        segment,
        keywords,
        bool(is_boilerplate_tag or boilerplate_keywords or is_hidden),
    )


class ParsedPage:
    """A page's non-boilerplate text fragments and the containers that enclose them."""

    def __init__(self, source: str):
        self.fragments: list[str] = []
        self.containers = [Container("body", None, 0)]
        # One entry per open element: (tag, container or None inside boilerplate, depth of the nearest block).
        self._stack: list[tuple[str, Container | None, int]] = [
            ("body", self.containers[0], 0)
        ]
        self._open = Counter()
        parts = _MARKUP_PATTERN.split(source)
        self._text(parts[0])
        for is_end_tag, tag, attribute_text, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                self._end(tag) if is_end_tag else self._start(tag, attribute_text)
            if text:
                self._text(text)
        self._close_from(1)

    def _text(self, text: str) -> None:
        if container := self._stack[-1][1]:
            self.fragments.append(
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            )
            container.weight += len(text.strip()) * (-0.5 if self._open["a"] else 1)

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                block_tag := self._stack[self._stack[-1][2]][0]
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self._stack[-1][2])
        _, container, block_depth = self._stack[-1]
        if container and (tag in BLOCK_TAGS or tag == "br"):
            self.fragments.append(" ")
        if tag in VOID_TAGS or tag == "svg" and attribute_text.endswith("/"):
            return
        # Some templates wrap the whole page in a form or a "sidebar layout", so allow <main> inside boilerplate.
        container = container or (self.containers[0] if tag == "main" else None)
        if container:
            container = self._enter(container, tag, attribute_text)
        self._stack.append(
            (tag, container, len(self._stack) if tag in BLOCK_TAGS else block_depth)
        )
        self._open[tag] += 1

    def _enter(
        self, parent: Container, tag: str, attribute_text: str
    ) -> Container | None:
        segment, keywords, is_boilerplate = _classify_element(
            tag, attribute_text, self._open["article"] > 0
        )
        if is_boilerplate:
            return None
        if tag == "h1":
            parent.bonus = _ARTICLE_BONUS
        if tag not in CONTAINER_TAGS or self._open["article"]:
            return parent
        has_content_hint = tag == "main" or keywords & CONTENT_WORDS
        bonus = (
            _ARTICLE_BONUS
            if tag == "article"
            else _CONTENT_BONUS if has_content_hint else 1.0
        )
        path = f"{parent.path}>{segment}"[-_MAX_PATH_CHARS:]
        self.containers.append(
            Container(path, parent, len(self.fragments), bonus=bonus)
        )
        return self.containers[-1]

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self.fragments.append(" ")
        if self._open[tag]:
            self._close_from(
                next(
                    depth
                    for depth in reversed(range(len(self._stack)))
                    if self._stack[depth][0] == tag
                )
            )

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag, container, _ = self._stack.pop()
            self._open[tag] -= 1
            if container and container.parent and container is not self._stack[-1][1]:
                container.end = len(self.fragments)
                container.parent.weight += _INHERITED_SHARE * container.weight

    def scores(self) -> dict[str, float]:
        """Score each path by text length, with a penalty for link text and a bonus for content markup."""
        scores = defaultdict(float)
        for container in self.containers:
            scores[container.path] += container.bonus * container.weight
        return dict(scores)

    def text(self, path: str) -> str:
        """Return the text of the containers matching ``path``, in document order with whitespace collapsed.

        Containers before the one with the highest bonus (e.g. for a headline) precede the article and are skipped.
        """
        matches = [container for container in self.containers if container.path == path]
        selected_fragments = []
        cursor = max(matches, key=lambda container: container.bonus).first
        for container in matches:
            if container.first >= cursor:
                selected_fragments += [
                    *self.fragments[container.first : container.end],
                    " ",
                ]
                cursor = container.end or 0
        return " ".join("".join(selected_fragments).split())
