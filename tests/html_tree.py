"""A minimal element tree built with the standard library's parser, used to verify HTML extraction independently."""

from html.parser import HTMLParser


class Node:
    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def __bool__(self):
        return self.tag is not None

    @property
    def text(self):
        return (
            "".join(
                child if isinstance(child, str) else child.text
                for child in self.children
            )
            if self
            else None
        )

    def all(self, selector):
        tag, _, css_class = selector.partition(".")
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag and (
                    not css_class
                    or css_class in (child.attributes.get("class") or "").split()
                ):
                    matches.append(child)
                matches += child.all(selector)
        return matches

    def one(self, selector, nth=1):
        return next(iter(self.all(selector)[nth - 1 :]), Node())


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("root")

    def handle_starttag(self, tag, attributes):
        node = Node(tag, attributes, self.current)
        self.current.children.append(node)
        if tag not in ("br", "meta", "img"):
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.current = node.parent

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)


def parse(markup):
    builder = TreeBuilder()
    builder.feed(markup or "")
    builder.close()
    return builder.root
