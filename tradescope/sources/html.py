"""Parsing stored HTML pages on the executors.

Spark has no HTML reader and ordinary HTML is not XML, so pages are parsed by
the standard library's ``html.parser`` inside ``mapInArrow``: each task
streams Arrow batches of pages and emits one row per table row or form
option, a few pages at a time, so its memory does not grow with the pages.
Entities are decoded by the parser. A page that cannot be parsed yields a
status row instead of failing the task.

The module is pickled by value, so executors need not have the package
installed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tradescope.memory import frees_memory

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Element names of the report page and of the country selection form.
REPORT_TABLE_ID = "example1"
COUNTRY_SELECT_NAME = "cwcimallcount"

REPORT_ROWS_SCHEMA = "page_id bigint, status string, row_no int, headers array<string>, cells array<string>"
FORM_OPTIONS_SCHEMA = "page_id bigint, position int, value string, text string"

#: Characters of HTML whose rows are held at once; a longer page is held alone.
PIECE = 1 << 20


def _colspan(attrs: list[tuple[str, str | None]]) -> int:
    for name, value in attrs:
        if name == "colspan" and value and value.strip().isdigit():
            return max(1, int(value.strip()))
    return 1


class ReportTableParser(HTMLParser):
    """Collects the header texts and body/footer rows of the first table with a given id."""

    def __init__(self, table_id: str = REPORT_TABLE_ID):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.found = False
        self.done = False
        self.depth = 0
        self.section: str | None = None
        self.headers: list[str] = []
        self.rows: list[list[str]] = []
        self._row: list[str] | None = None
        self._row_has_td = False
        self._cell: list[str] | None = None
        self._cell_tag = "td"
        self._span = 1

    def _close_cell(self) -> None:
        if self._cell is None:
            return
        text = "".join(self._cell).strip()
        if self._cell_tag == "th":
            self.headers.append(text)
        elif self._row is not None:
            self._row.extend([text] * self._span)
            self._row_has_td = True
        self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is None:
            return
        in_body = self.section in ("tbody", "tfoot")
        if in_body or (self.section is None and self._row_has_td):
            self.rows.append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if self.depth == 0:
                if not self.found and dict(attrs).get("id") == self.table_id:
                    self.found = True
                    self.depth = 1
            else:
                self.depth += 1
            return
        if self.depth != 1:
            return
        if tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = tag
        elif tag == "tr":
            self._close_row()
            self._row, self._row_has_td = [], False
        elif tag in ("td", "th"):
            self._close_cell()
            self._cell, self._cell_tag, self._span = [], tag, _colspan(attrs)

    def handle_endtag(self, tag):
        if self.done or self.depth == 0:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = None

    def handle_data(self, data):
        if self._cell is not None and not self.done:
            self._cell.append(data)


class SelectOptionsParser(HTMLParser):
    """Collects (value, text) of the options of the first <select> with a given name."""

    def __init__(self, select_name: str = COUNTRY_SELECT_NAME):
        super().__init__(convert_charrefs=True)
        self.select_name = select_name
        self.inside = False
        self.done = False
        self.options: list[tuple[str | None, str]] = []
        self._value: str | None = None
        self._text: list[str] | None = None

    def _close_option(self) -> None:
        if self._text is not None:
            self.options.append((self._value, "".join(self._text).strip()))
        self._text = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "select" and not self.inside and dict(attrs).get("name") == self.select_name:
            self.inside = True
        elif tag == "option" and self.inside:
            self._close_option()
            self._value, self._text = dict(attrs).get("value"), []

    def handle_endtag(self, tag):
        if not self.inside or self.done:
            return
        if tag == "option":
            self._close_option()
        elif tag == "select":
            self._close_option()
            self.inside = False
            self.done = True

    def handle_data(self, data):
        if self._text is not None and self.inside:
            self._text.append(data)


def parse_report_page(page_id: int, html: str | None, error: str | None = None) -> list[tuple]:
    """Rows of one report page: (page_id, status, row_no, headers, cells)."""
    if error is not None or html is None:
        return [(page_id, "fetch_error", None, None, None)]
    parser = ReportTableParser()
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        parser.found = False
    if not parser.found:
        return [(page_id, "no_table", None, None, None)]
    if not parser.rows:
        return [(page_id, "ok", None, list(parser.headers), None)]
    return [(page_id, "ok", i, list(parser.headers), row) for i, row in enumerate(parser.rows)]


def parse_form_page(page_id: int, html: str | None) -> list[tuple]:
    """Options of one form page: (page_id, position, value, text)."""
    parser = SelectOptionsParser()
    try:
        parser.feed(html or "")
        parser.close()
    except Exception:
        return []
    return [(page_id, i, value, text) for i, (value, text) in enumerate(parser.options)]


_REPORT_ARROW = pa.schema([("page_id", pa.int64()), ("status", pa.string()), ("row_no", pa.int32()),
                           ("headers", pa.list_(pa.string())), ("cells", pa.list_(pa.string()))])
_FORM_ARROW = pa.schema([("page_id", pa.int64()), ("position", pa.int32()), ("value", pa.string()), ("text", pa.string())])


def _parsed(parse: Callable[..., list[tuple]], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rows that ``parse`` makes of each page (page_id, html and further columns), in small batches."""
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for page in zip(*batch.columns):
                page_id, html, *more = (x.as_py() for x in page)
                rows += parse(page_id, html, *more)
                size += len(html or "")
                if rows and size >= PIECE:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return run


def report_table_rows(pages: DataFrame) -> DataFrame:
    """Rows of each page's report table, or one status row for a page without one.

    ``pages`` needs page_id, html and (optionally) error. Only those columns
    cross into Python; everything else stays on the JVM.
    """
    cols = ["page_id", "html"] + (["error"] if "error" in pages.columns else [])
    return pages.select(*cols).mapInArrow(_parsed(parse_report_page, _REPORT_ARROW), REPORT_ROWS_SCHEMA)


def form_options(pages: DataFrame) -> DataFrame:
    """Options of the country <select> of each form page, in document order."""
    return pages.select("page_id", "html").mapInArrow(_parsed(parse_form_page, _FORM_ARROW), FORM_OPTIONS_SCHEMA)


def _status_batches(keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.select(["html"] + (["error"] if "error" in batch.schema.names else []))
            statuses = [parse_report_page(0, *(x.as_py() for x in page))[0][1] for page in zip(*pages.columns)]
            yield pa.RecordBatch.from_arrays([*batch.select(keep).columns, pa.array(statuses, pa.string())], [*keep, "status"])
    return run


def report_page_status(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Each page's ``keep`` columns with its status: 'ok', 'no_table' or 'fetch_error'.

    Works on streaming DataFrames too, since each page is judged on its own.
    """
    cols = list(dict.fromkeys([*keep, "html"] + (["error"] if "error" in pages.columns else [])))
    fields = [pages.schema[name] for name in keep]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", status string"
    return pages.select(*cols).mapInArrow(_status_batches(keep), schema)
