"""A small HTML tree builder and element selector, used inside extraction tasks.

The standard library tokenizer (``html.parser``) decodes entities and keeps
script and style content as text. On top of it, the builder applies the
parts of the HTML standard's tree construction that decide which element
a piece of text ends up in:

- void elements (``br``, ``img``, ...) never hold content;
- a block start tag (``div``, ``ul``, ``p``, ...) closes an open ``p``, and
  ``li``, ``dd``, ``dt`` close their open predecessor;
- an end tag closes every element opened inside the element it ends;
- an end tag that matches nothing open, or that would cross a "special"
  element such as ``p`` or ``div``, is ignored; ``</p>`` alone makes an
  empty paragraph;
- an ``a`` start tag closes an ``a`` that is still open.

It does not rebuild formatting elements after misnested end tags, which
changes no element's text content for the selectors used here.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr"
                 .split())
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button "
    "caption center col colgroup dd details dir div dl dt embed fieldset figcaption figure "
    "footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img "
    "input keygen li link listing main marquee menu meta nav noembed noframes noscript "
    "object ol p param plaintext pre script search section select source style summary "
    "table tbody td template textarea tfoot th thead title tr track ul wbr xmp".split())
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer header hgroup main menu nav ol p search section summary ul h1 h2 h3 h4 "
    "h5 h6 pre listing form hr table xmp plaintext li dd dt".split())
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
SCOPE = frozenset("applet caption html table td th marquee object template".split())
BUTTON_SCOPE = SCOPE | {"button"}
LIST_SCOPE = SCOPE | {"ol", "ul"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ASCII_SPACE = " \t\n\f\r"
_MARKUP = re.compile(r"<[A-Za-z/!?]")


class Element:
    __slots__ = ("tag", "classes", "id", "children")

    def __init__(self, tag: str, classes: list[str], id: str = ""):
        self.tag = tag
        self.classes = classes
        self.id = id
        self.children: list = []

    def text(self) -> str:
        """Concatenated text of all descendants, in document order."""
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self) -> Iterator[Element]:
        """This element and all descendant elements, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))


def _split_classes(value: str | None) -> list[str]:
    if not value:
        return []
    for ch in ASCII_SPACE[1:]:
        value = value.replace(ch, " ")
    return [t for t in value.split(" ") if t]


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", [])
        self.stack: list[Element] = [self.root]

    # -- helpers
    def _in_scope(self, tag: str, boundary: frozenset) -> bool:
        for node in reversed(self.stack):
            if node.tag == tag:
                return True
            if node.tag in boundary:
                return False
        return False

    def _pop_until(self, tag: str) -> None:
        while len(self.stack) > 1:
            if self.stack.pop().tag == tag:
                return

    def _implied_end(self, keep: str | None = None) -> None:
        while self.stack[-1].tag in IMPLIED_END and self.stack[-1].tag != keep:
            self.stack.pop()

    def _close_p(self) -> None:
        self._implied_end("p")
        self._pop_until("p")

    def _insert(self, tag: str, attrs, push: bool) -> None:
        # Of a repeated attribute, the first counts.
        first = dict(reversed(attrs))
        el = Element(tag, _split_classes(first.get("class")), first.get("id") or "")
        self.stack[-1].children.append(el)
        if push:
            self.stack.append(el)

    # -- tokenizer callbacks
    def parse_marked_section(self, i, report=1):
        # Sections such as <![CDATA[...]]> or <![if ...]> are comments in HTML.
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body") and any(n.tag == tag for n in self.stack):
            return
        if tag in CLOSES_P and self._in_scope("p", BUTTON_SCOPE):
            self._close_p()
        if tag in ("li", "dd", "dt"):
            peers = ("li",) if tag == "li" else ("dd", "dt")
            for node in reversed(self.stack):
                if node.tag in peers:
                    self._implied_end(node.tag)
                    self._pop_until(node.tag)
                    break
                if node.tag in SPECIAL and node.tag not in ("address", "div", "p"):
                    break
        elif tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        elif tag == "a" and any(n.tag == "a" for n in self.stack):
            self._pop_until("a")
        self._insert(tag, attrs, push=tag not in VOID)

    def handle_startendtag(self, tag, attrs):
        # The self-closing flag means nothing on non-void HTML elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self._insert("br", [], push=False)
            return
        if tag in ("html", "body", "head"):
            return
        if tag == "p":
            if not self._in_scope("p", BUTTON_SCOPE):
                self._insert("p", [], push=False)
            else:
                self._close_p()
            return
        if tag == "li":
            if self._in_scope("li", LIST_SCOPE):
                self._implied_end("li")
                self._pop_until("li")
            return
        if tag in CLOSES_P or tag in SPECIAL:
            if self._in_scope(tag, SCOPE):
                self._implied_end(tag)
                self._pop_until(tag)
            return
        for node in reversed(self.stack):
            if node.tag == tag:
                self._implied_end(tag)
                self._pop_until(tag)
                return
            if node.tag in SPECIAL:
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    """Parse a document into a tree of ``Element`` nodes and text strings."""
    b = _Builder()
    b.feed(html)
    if b.cdata_elem is None and _MARKUP.match(b.rawdata):
        # A tag or comment that the end of the document cuts off is no text.
        b.rawdata = ""
    b.close()
    return b.root


Matcher = Callable[[Element], bool]


def selector(tag: str, classes: Sequence[str] | str | None = None,
             exact: bool = False) -> Matcher:
    """Match ``tag`` and a class condition.

    With ``exact`` the element's class tokens must equal ``classes`` in
    order; otherwise every token in ``classes`` must be among them. No
    classes means any element with that tag.
    """
    want = _split_classes(classes) if isinstance(classes, str) else list(classes or [])

    def match(el: Element) -> bool:
        if el.tag != tag:
            return False
        if exact:
            return el.classes == want
        return all(t in el.classes for t in want)
    return match


def extract(html: str, container: Matcher,
            fields: Sequence[tuple[str, Matcher]]) -> list[list[str | None]]:
    """One record per container in document order: the text of each field's
    first matching descendant, or None."""
    root = parse(html)
    records = []
    for el in root.iter():
        if el is root or not container(el):
            continue
        row: list[str | None] = []
        for _, match in fields:
            hit = next((d for d in el.iter() if d is not el and match(d)), None)
            row.append(hit.text() if hit is not None else None)
        records.append(row)
    return records
