"""Extract links from fetched directory listings. Spark has no HTML parser, so tasks parse the HTML in Python."""

import re
import sys
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters with the Unicode White_Space property. By default, str.strip() also removes four other control codes.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_LINKS_TYPE = pa.list_(
    pa.struct(
        {
            "link_no": pa.int32(),
            "link_text": pa.string(),
            "href": pa.string(),
            "target_url": pa.string(),
        }
    )
)

# Scheme, authority, path, query and fragment, each with its delimiter (RFC 3986, appendix B).
_URL_PARTS = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def with_links(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``links``: the page's anchors in document order, ignoring comments and scripts.

    Each link has a 1-based ``link_no``, ``link_text`` (its text nodes, stripped and concatenated), ``href``
    (empty if missing) and ``target_url``, resolved against the page's ``url``. Keeping a page's links in one
    array lets downstream steps rank and select them without a shuffle.
    """
    schema = StructType(
        [*pages.drop("html").schema, StructField("links", from_arrow_type(_LINKS_TYPE))]
    )
    return pages.mapInArrow(_parse_pages, schema)


def resolve_url(base_url: str, href: str) -> str | None:
    """Resolve ``href`` against ``base_url`` per RFC 3986, section 5.2. Return ``None`` if its host is malformed.

    ``urllib.parse.urljoin`` would also drop empty segments, queries and fragments and lower-case the scheme,
    so the target would no longer match the URL that was fetched.
    """
    if not href:
        return base_url
    scheme, authority, path, query, fragment = _URL_PARTS.match(href).groups("")
    base_scheme, base_authority, base_path, base_query, _ = _URL_PARTS.match(
        base_url
    ).groups("")
    if authority:
        try:
            urlsplit(authority)
        except ValueError:
            return None
    elif not scheme:
        authority = base_authority
        if not path:
            return (
                base_scheme + authority + base_path + (query or base_query) + fragment
            )
        if not path.startswith("/"):
            base_dir = base_path[: base_path.rfind("/") + 1]
            path = (base_dir or "/" if authority else base_dir) + path
    return (
        (scheme or base_scheme)
        + authority
        + _remove_dot_segments(path)
        + query
        + fragment
    )


def _remove_dot_segments(path: str) -> str:
    root = "/" if path.startswith("/") else ""
    segments = path.removeprefix("/").split("/")
    resolved_segments = []
    for segment in segments:
        if segment == "..":
            del resolved_segments[-1:]
        elif segment != ".":
            resolved_segments.append(segment)
    if segments[-1] in (".", ".."):
        resolved_segments.append("")
    return root + "/".join(resolved_segments)


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [
            _extract_links(url.as_py(), html.as_py())
            for url, html in zip(batch["url"], batch["html"])
        ]
        yield batch.drop_columns("html").append_column(
            "links", pa.array(links, _LINKS_TYPE)
        )


def _extract_links(url: str, html: str | None) -> list[tuple]:
    parser = _AnchorParser()
    parser.feed(html or "")
    parser.close()
    return [
        (
            link_no,
            "".join(text.strip(WHITE_SPACE) for text in text_nodes),
            href,
            resolve_url(url, href),
        )
        for link_no, (href, text_nodes) in enumerate(parser.anchors, start=1)
    ]


class _AnchorParser(HTMLParser):
    """Collect the href and text nodes of each anchor. As in a browser, a new anchor closes an open one."""

    def __init__(self):
        super().__init__()
        self.anchors = []
        self._pieces = None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._pieces = []
            href = next((value for name, value in attrs if name == "href"), None)
            self.anchors.append((href or "", self._pieces))
        self._start_piece()

    def handle_endtag(self, tag):
        if tag == "a":
            self._pieces = None
        self._start_piece()

    def handle_comment(self, data):
        self._start_piece()

    def handle_data(self, data):
        if self._pieces and self.cdata_elem not in ("script", "style"):
            self._pieces[-1] += data

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...`` as a comment, as browsers do. The base class raises on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def _start_piece(self):
        if self._pieces is not None:
            self._pieces.append("")
