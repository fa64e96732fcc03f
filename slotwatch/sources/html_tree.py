"""A minimal element tree over the standard library's HTML tokenizer.

Enough for the portal's pages: descendant search by tag, class and id, text
with entities decoded, and whether an element was closed before the page
ended (a page cut off mid-body leaves its open elements unclosed).

Class matching follows the usual scraping convention: a class given as
several words must equal the whole attribute; a single word matches any one
of the element's classes.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "closed")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent
        self.closed = tag in VOID

    def text(self) -> str:
        out: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(out)

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def _matches(self, tag: str | None, cls: str | None, id_: str | None) -> bool:
        if tag is not None and self.tag != tag:
            return False
        if id_ is not None and self.attrs.get("id") != id_:
            return False
        if cls is not None:
            value = self.attrs.get("class")
            if value is None:
                return False
            if " " in cls.strip():
                return value == cls
            return cls in value.split()
        return True

    def find_all(self, tag: str | None = None, cls: str | None = None, id: str | None = None) -> list[Node]:
        """Matching descendants in document order."""
        found: list[Node] = []
        stack: list[Node | str] = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                continue
            if item._matches(tag, cls, id):
                found.append(item)
            stack.extend(reversed(item.children))
        return found

    def find(self, tag: str | None = None, cls: str | None = None, id: str | None = None) -> Node | None:
        stack: list[Node | str] = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                continue
            if item._matches(tag, cls, id):
                return item
            stack.extend(reversed(item.children))
        return None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: v for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: v for k, v in attrs}, self.stack[-1])
        node.closed = True
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                for node in self.stack[i:]:
                    node.closed = True
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    """The document tree; elements still open at the end stay unclosed."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root
