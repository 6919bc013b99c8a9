"""Extract the visible text, title and links from a web page in linear time, tolerating malformed HTML."""

import codecs
import re
from collections.abc import Iterator
from contextlib import suppress
from html import unescape
from typing import NamedTuple

# Elements whose content is not rendered, and elements that start a new line.
_HIDDEN_TAGS = "script|style|noscript|template|title"
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|caption|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main"
    "|nav|ol|option|p|pre|section|table|td|th|tr|ul"
)

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+(?:>|\Z)"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<hidden>{_HIDDEN_TAGS})(?![\w-]){_TAG_REST}(?P<content>.*?)(?:</(?P=hidden)\s*>|\Z)"
    rf"|/?(?P<block>{_BLOCK_TAGS})(?![\w-]){_TAG_REST}"
    rf"|a(?P<anchor>\s{_TAG_REST})"
    rf"|[a-z/!?]{_TAG_REST})",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_HREF = re.compile(
    r"""\shref\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{32,};?")

# A page must declare its charset within this many bytes.
_DECLARATION_BYTES = 1024

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}

# Pages that declare these charsets often use a superset, so browsers decode with the superset instead.
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}


class Page(NamedTuple):
    text: str
    title: str = ""
    links: tuple[str, ...] = ()


def decode_text(payload: bytes, content_type: str) -> str:
    """Decode `payload` using browser precedence: byte order mark, HTTP header, in-page declaration, then UTF-8.

    Unknown charsets are skipped, and invalid bytes are replaced with U+FFFD.
    """
    for charset in _iter_declared_charsets(payload, content_type):
        with suppress(LookupError, UnicodeError):
            name = codecs.lookup(charset).name
            return payload.decode(
                _CHARSET_SUPERSETS.get(name, name), errors="replace"
            ).removeprefix("\N{BYTE ORDER MARK}")
    return payload.decode(errors="replace")


def _iter_declared_charsets(payload: bytes, content_type: str) -> Iterator[str]:
    yield from (
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if payload.startswith(bom)
    )
    if header_match := _CHARSET.search(content_type.encode()):
        yield header_match[1].decode()
    # Skip in-page UTF declarations: one that is readable as ASCII rules out UTF-16/32, and UTF-8 is the default.
    if (
        page_match := _CHARSET.search(payload, 0, _DECLARATION_BYTES)
    ) and not page_match[1].lower().startswith(b"utf"):
        yield page_match[1].decode()


def parse_html(html: str) -> Page:
    """Parse HTML into one line of text per block element or source line, collapsing whitespace and unescaping entities."""
    titles, links = [], []

    def replace_markup(markup: re.Match) -> str:
        if markup["anchor"] and (href_match := _HREF.search(markup["anchor"])):
            links.append(_unescape_entities(href_match[href_match.lastindex]))
        elif markup["hidden"] and markup["hidden"].lower() == "title":
            titles.append(" ".join(_unescape_entities(markup["content"]).split()))
        return "\n" if markup["block"] else ""

    lines = (
        " ".join(line.split())
        for line in _unescape_entities(_MARKUP.sub(replace_markup, html)).split("\n")
    )
    return Page(
        "\n".join(filter(None, lines)), titles[0] if titles else "", tuple(links)
    )


def _unescape_entities(text: str) -> str:
    """Unescape HTML entities.

    Oversized numeric references become U+FFFD: Python refuses to parse very long integers, and they are not
    valid code points anyway.
    """
    return unescape(_OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
