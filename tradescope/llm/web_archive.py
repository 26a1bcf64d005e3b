"""Derive metadata and plain-text records from the responses of a web archive.

Each response record gives a metadata record (title, language, link targets) and a conversion record
(the page's text). Both name the response they come from and carry its address, date, payload digest
and chosen headers, so that a reader can go back from derived text to the page it came from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.memory import frees_memory
from tradescope.session import stored
from tradescope.sources.tables import read_table

VERSION = b"WARC/1.1"
#: Headers of a response that its derived records repeat.
SOURCE_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest")
#: Where comments and elements begin whose content is not text of the page. A head holds no other text than its title.
HIDDEN = re.compile(r"<!--|<(script|style|noscript|template|svg|title)\b[^>]*>?", re.I)
ENDS = {"": re.compile("-->")} | {name: re.compile(rf"</{name}\s*>", re.I)
                                  for name in ("script", "style", "noscript", "template", "svg", "title")}
#: What runs to the end of the page if it is never closed; comments have no name.
ENDLESS = ("", "script", "style")
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|main|blockquote|pre|hr)\b[^>]*>", re.I)
TAG = re.compile(r"<[/!?a-z][^>]*>", re.I)
TITLE = re.compile(r"<title\b[^>]*>", re.I)
TITLE_END = re.compile("</title", re.I)
ROOT = re.compile(r"<html\b[^>]*", re.I)
LANGUAGE = re.compile(r"""\blang\s*=\s*["']?([\w-]+)""", re.I)
ANCHOR = re.compile(r"<a\b[^>]*", re.I)
TARGET = re.compile(r"\bhref\s*=\s*", re.I)
VALUE = re.compile(r""""([^"]*)"|'([^']*)'|([^\s>"']+)""")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One archive record; line breaks in header values become spaces."""
    named = {"WARC-Type": kind, **headers, "WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    lines = [f"{k}: {' '.join(v.split())}".encode() for k, v in named.items()]
    return b"\r\n".join([VERSION, *lines, b"", block, b"", b""])


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record; raises ValueError where its length or digest does not fit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
    block = rest[:int(headers["Content-Length"])]
    stated = headers.get("WARC-Block-Digest", "")  # it may be left out, or made by another method
    if (not first.startswith("WARC/1.") or rest[len(block):] != b"\r\n\r\n"
            or stated.startswith("sha1:") and stated != digest(block)):
        raise ValueError(f"damaged record {headers.get('WARC-Record-ID')}")
    return headers, block


def record_id(*parts: str) -> str:
    """The same parts always give the same id, so that a repeated run writes the same records."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(0).join(parts))}>"


def without_hidden(page: str) -> str:
    """The page with a space for each comment and hidden element.

    Of an element that is never closed only the tag counts as hidden, so that no text after it is lost.
    """
    parts, at, unclosed = [], 0, set()
    for start in HIDDEN.finditer(page):
        name = (start[1] or "").lower()
        if start.start() < at or name in unclosed:
            continue
        end = start if name == "svg" and start[0].endswith("/>") else ENDS[name].search(page, start.end())
        if end or name in ENDLESS:
            parts += page[at:start.start()], " "
            at = end.end() if end else len(page)
        else:
            unclosed.add(name)
    return "".join(parts) + page[at:]


def page_title(page: str) -> str | None:
    """What the first title element holds."""
    start = TITLE.search(page, 0, page.rfind(">") + 1)
    end = start and TITLE_END.search(page, start.end())
    return " ".join(html.unescape(page[start.end():end.start()]).split()) if end else None


def page_language(page: str) -> str | None:
    """The language that the page's root element names."""
    for root in ROOT.finditer(page):
        named = LANGUAGE.findall(page, root.start(), root.end())
        if named:
            return named[-1]
    return None


def page_links(page: str) -> list[str]:
    """Targets of all links in order. Each tag is read once, closed or not."""
    links, at = [], 0
    for anchor in ANCHOR.finditer(page):
        if anchor.start() < at:  # inside the last target
            continue
        for name in TARGET.finditer(page, anchor.start(), anchor.end()):
            value = VALUE.match(page, name.end())
            if value:
                links.append(html.unescape(value[value.lastindex]))
                at = value.end()
                break
    return links


def page_text(page: str) -> str:
    """Visible text with a line for each block element."""
    page = without_hidden(page.replace("\r", " ").replace("\n", " "))
    tagged = page.rfind(">") + 1  # no tag ends after this, so none is looked for
    text = html.unescape(TAG.sub("", BREAKS.sub("\n", page[:tagged])) + page[tagged:])
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def derive(response: bytes) -> tuple[bytes, bytes]:
    """The metadata and the conversion record of a response record."""
    headers, block = parse(response)
    _, _, payload = block.partition(b"\r\n\r\n")
    page, source = payload.decode("utf-8", "replace"), headers["WARC-Record-ID"]
    shared = {k: headers[k] for k in SOURCE_HEADERS if k in headers} | {"WARC-Refers-To": source}
    converted = record_id(source, "conversion")
    about = {"title": page_title(page), "language": page_language(page), "conversion": converted,
             "links": page_links(page)}
    return (record("metadata", {"WARC-Record-ID": record_id(source, "metadata"), **shared,
                                "Content-Type": "application/json"}, json.dumps(about, ensure_ascii=False).encode()),
            record("conversion", {"WARC-Record-ID": converted, **shared, "Content-Type": "text/plain; charset=utf-8"},
                   page_text(page).encode()))


def response_records(pages: DataFrame, date: str) -> DataFrame:
    """page_id and ``record``, a response record of each page; null pages and addresses count as empty."""
    @frees_memory
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, url, body in zip(*(column.to_pylist() for column in batch.columns)):
                payload = (body or "").encode()
                block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
                out.append(record("response", {
                    "WARC-Record-ID": record_id(str(page), url or "", digest(payload)), "WARC-Target-URI": url or "",
                    "WARC-Date": date, "WARC-Payload-Digest": digest(payload),
                    "Content-Type": "application/http; msgtype=response"}, block))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["page_id", "record"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")
                        ).mapInArrow(build, "page_id long, record binary")


def derived_records(responses: DataFrame) -> DataFrame:
    """page_id, ``metadata`` and ``conversion``: the records derived from each response record."""
    @frees_memory
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [derive(x) for x in batch.column("record").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array([x[k] for x in both], pa.binary()) for k in (0, 1))],
                ["page_id", "metadata", "conversion"])

    return responses.select("page_id", "record").mapInArrow(
        build, "page_id long, metadata binary, conversion binary")


def read_derived(records: DataFrame) -> DataFrame:
    """One row for each pair of derived records, checked and taken apart."""
    @frees_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, *both in zip(*(column.to_pylist() for column in batch.columns)):
                (meta, about), (headers, text) = map(parse, both)
                about = json.loads(about)
                rows.append({"page_id": page, "url": headers["WARC-Target-URI"], "refers_to": headers["WARC-Refers-To"],
                             "metadata_id": meta["WARC-Record-ID"], "conversion_id": headers["WARC-Record-ID"],
                             "payload_digest": headers["WARC-Payload-Digest"], "title": about["title"],
                             "language": about["language"], "n_links": len(about["links"]), "text": text.decode()})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    names = "page_id url refers_to metadata_id conversion_id payload_digest title language n_links text".split()
    schema = pa.schema([(n, pa.int64() if n in ("page_id", "n_links") else pa.string()) for n in names])
    return records.select("page_id", "metadata", "conversion").mapInArrow(
        read, ", ".join(f"{n} {'long' if n in ('page_id', 'n_links') else 'string'}" for n in names))


def page_derivatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as responses, derive and store their records, and read these back."""
    responses = response_records(read_table(spark, sf_dir, "pages"), "2024-01-01T00:00:00Z")
    return read_derived(stored(derived_records(responses), "archive"))
