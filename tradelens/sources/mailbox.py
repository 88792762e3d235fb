"""Mailboxes of e-mailed account statements.

A mailbox table has one row per stored file: ``path`` and the raw RFC 822
``content``. Decoding a message (MIME structure, transfer encodings,
charsets, HTML) is the one step with no Spark built-in; it runs as a
UDF over Arrow batches, calling the standard-library
``email`` and ``html.parser`` packages on the executors. Everything after
it (finding records, typing, grouping) is ordinary Spark SQL.
"""

from __future__ import annotations

import re
import sys
from email import message_from_bytes
from html.parser import HTMLParser
from typing import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.sources.tables import read_table

# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AT_ONCE = 64

BODY_TYPE = T.StructType([
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])


class _TextNodes(HTMLParser):
    """Collect the text nodes of an HTML document, entities decoded.

    Comments and the contents of script, style and template elements are
    not text of the document and are left out.
    """

    _hidden = {"script", "style", "template"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self._depth = 0

    def handle_starttag(self, tag, attrs):
        if tag in self._hidden:
            self._depth += 1

    def handle_endtag(self, tag):
        if tag in self._hidden and self._depth:
            self._depth -= 1

    def unknown_decl(self, data):
        """Marked sections such as <![foo[x]]> are no text, like comments."""

    def handle_data(self, data):
        if not self._depth and data:
            self.parts.append(data)


def html_text(markup: str) -> str:
    """Text nodes of ``markup`` joined by one space, so table cells become tokens."""
    parser = _TextNodes()
    try:
        parser.feed(markup)
        parser.close()
    except AssertionError:  # a marked section of an unknown kind
        return html_text(re.sub(r"<!\[.*?(\]>|\Z)", " ", markup, flags=re.S))
    return " ".join(parser.parts)


def _decoded(part) -> str:
    """A part's payload with its transfer encoding undone and its charset decoded.

    Text without a declared charset is read as ASCII; undecodable bytes
    become U+FFFD rather than failing the message.
    """
    payload = part.get_payload(decode=True)
    if not isinstance(payload, bytes):
        return ""
    if part.get_content_maintype() != "text":
        return payload.decode("utf-8", errors="replace")
    charset = part.get_content_charset() or "ascii"
    try:
        return payload.decode(charset, errors="replace")
    except (LookupError, UnicodeError):
        return payload.decode("utf-8", errors="replace")


def message_body(raw: bytes | None) -> tuple[str | None, str | None]:
    """The single body text that trade extraction reads, and its content type.

    Multipart: the first text/plain part in depth-first order (even if it
    holds no records), else the first text/html part as text, else nothing.
    Single part: its decoded content, HTML reduced to text.
    """
    if raw is None:
        return None, None
    msg = message_from_bytes(bytes(raw))
    if msg.is_multipart():
        parts = list(msg.walk())
        for wanted in ("text/plain", "text/html"):
            for part in parts:
                if part.get_content_type() == wanted:
                    text = _decoded(part)
                    return wanted, html_text(text) if wanted == "text/html" else text
        return None, ""
    ctype = msg.get_content_type()
    text = _decoded(msg)
    return ctype, html_text(text) if ctype == "text/html" else text


@F.arrow_udf(BODY_TYPE)
def decode_bodies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Bodies of the messages, a few at a time, so that a task never holds a whole batch decoded."""
    for content in batches:
        for first in range(0, len(content), AT_ONCE):
            pairs = [message_body(raw.as_py()) for raw in content.slice(first, AT_ONCE)]
            yield pa.StructArray.from_arrays([pa.array(column, pa.string()) for column in zip(*pairs)], ["content_type", "body"])


def is_statement_file(path: str | Column = "path") -> Column:
    """Statement files are the names ending in '.eml' (case-sensitive)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.coalesce(p.endswith(".eml"), F.lit(False))


def mailbox(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statement_mail")


def mailbox_bodies(messages: DataFrame) -> DataFrame:
    """(path, content_type, body) for each statement file of the mailbox.

    The path filter runs before the Python step, so other files are never
    shipped to a Python worker.
    """
    decoded = messages.filter(is_statement_file()).select(
        "path", decode_bodies(F.col("content")).alias("_m"))
    return decoded.select("path", "_m.content_type", "_m.body")
