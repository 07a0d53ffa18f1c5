"""Visible text of HTML pages.

Parsing markup is the one step that cannot be written with SQL functions: it
needs the stack of open elements to know a text node's parent.  It runs as an
Arrow-batched UDF over Python's standard ``html.parser``; everything
after it (visibility filter, cleaning, joining) is built-in Spark functions.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from corpus_themes.functions.text import HAS_ASCII_LETTER, trim_unicode

# Elements whose content is never shown.
HIDDEN_ELEMENTS = ("script", "style", "title")

# Elements that never have content (no end tag).
VOID_ELEMENTS = frozenset((
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
))

NODE_TYPE = StructType([
    StructField("pos", StringType()),
    StructField("parent", StringType()),
    StructField("hidden", BooleanType()),
    StructField("text", StringType()),
])
NODES_TYPE = ArrayType(StructType([
    StructField("parent", StringType()),
    StructField("hidden", BooleanType()),
    StructField("text", StringType()),
]))
ARROW_NODES = pa.list_(pa.struct([("parent", pa.string()), ("hidden", pa.bool_()), ("text", pa.string())]))
PARSED_CHARS = 1_000_000  # of markup whose nodes are held as Python objects at once


class _TextNodes(HTMLParser):
    """Collect text runs with their parent element and hidden-ancestor flag.

    Character references are decoded once, by the parser.  Comments,
    declarations and processing instructions are markup and yield nothing.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.hidden_depth = 0
        self.nodes: list[tuple[str | None, bool, str]] = []
        self.in_text = False  # nothing but text since the last node

    def handle_comment(self, data):
        self.in_text = False

    handle_decl = handle_pi = unknown_decl = handle_comment

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        if tag in VOID_ELEMENTS:
            return
        self.stack.append(tag)
        if tag in HIDDEN_ELEMENTS:
            self.hidden_depth += 1

    def handle_endtag(self, tag):
        self.in_text = False
        if tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            if top in HIDDEN_ELEMENTS:
                self.hidden_depth -= 1
            if top == tag:
                break

    def handle_data(self, data):
        # The parser may hand over one run in pieces, around a bare '<' for instance.
        if self.in_text:
            parent, hidden, before = self.nodes.pop()
            self.nodes.append((parent, hidden, before + data))
            return
        parent = self.stack[-1] if self.stack else None
        self.nodes.append((parent, self.hidden_depth > 0, data))
        self.in_text = True


def parse_text_nodes(html: str | None) -> list[tuple[str | None, bool, str]]:
    """Text nodes of one page in document order: ``(parent, hidden, text)``."""
    if not html:
        return []
    parser = _TextNodes()
    parser.feed(html)
    parser.close()
    return parser.nodes


@arrow_udf(NODES_TYPE)
def text_nodes(html: pa.Array) -> pa.Array:
    """All text nodes of each page, with parent tag and hidden flag.

    Nodes become Arrow arrays after every ``PARSED_CHARS`` of markup, since as Python objects
    they take many times the memory of their text.
    """
    parts, pages, held = [], [], 0
    for page in html:
        markup = page.as_py()
        pages.append(parse_text_nodes(markup))
        held += len(markup or "")
        if held >= PARSED_CHARS:
            parts.append(pa.array(pages, ARROW_NODES))
            pages, held = [], 0
    return pa.concat_arrays([*parts, pa.array(pages, ARROW_NODES)])


def is_visible(node: Column) -> Column:
    """Shown text: not under script/style/title, not directly in head, not at root."""
    return (~node["hidden"]) & node["parent"].isNotNull() & (node["parent"] != "head")


def clean_node_text(text: Column) -> Column:
    """Line feeds and no-break spaces to spaces, strip, drop digits and parentheses."""
    spaced = F.regexp_replace(text, "[\\n\\x{A0}]", " ")
    stripped = trim_unicode(spaced)
    return F.regexp_replace(F.regexp_replace(stripped, "[0-9]", ""), "[()]", "")


def visible_nodes(nodes: Column) -> Column:
    return F.filter(nodes, is_visible)


def cleaned_nodes(nodes: Column) -> Column:
    """Cleaned visible node texts that still hold an ASCII letter, in order."""
    cleaned = F.transform(visible_nodes(nodes), lambda n: clean_node_text(n["text"]))
    return F.filter(cleaned, lambda t: t.rlike(HAS_ASCII_LETTER))


def joined_text(cleaned: Column) -> Column:
    """A new line before each node, concatenated; '' when there is none."""
    return F.array_join(F.transform(cleaned, lambda t: F.concat(F.lit("\n"), t)), "")
