"""Derived archive records, followed back to their responses."""

import time

import pytest

from tradescope.llm.web_archive import (
    derived_records,
    digest,
    page_language,
    page_links,
    page_text,
    page_title,
    parse,
    read_derived,
    response_records,
)

PAGE = """<html lang='en'><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><script>x="</p>"</script>
<h1>Head</h1><p>one <b>t</b>wo &lt; 3<br>four <a href="/x?a=1&amp;b=2">five</a><a href=y>six</a></p></body></html>"""


def test_records_refer_to_their_response(spark):
    pages = [(1, "http://a.example/\r\nX: y", PAGE), (2, None, None), (3, "http://b.example", "<p"), (None, "u", "é " * 50_000),
             (1, "http://a.example/\r\nX: y", PAGE)]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, record int")
    responses = response_records(table, "2024-01-01T00:00:00Z")
    sources = [parse(bytes(r.record))[0] for r in responses.collect()]
    found = read_derived(derived_records(responses)).collect()
    assert len(found) == len(pages)
    assert {r.refers_to for r in found} == {s["WARC-Record-ID"] for s in sources}
    first = next(r for r in found if r.page_id == 1)
    assert (first.title, first.language, first.n_links) == ("A & B", "en", 2)
    assert first.text == "Head\none two < 3\nfour fivesix"
    assert first.payload_digest == digest(PAGE.encode()) and first.url == "http://a.example/ X: y"
    assert next(r for r in found if r.page_id == 2).text == ""
    assert read_derived(derived_records(response_records(table.limit(0), ""))).count() == 0


def test_damage_is_noticed(spark):
    table = spark.createDataFrame([(1, "u", PAGE)], "page_id long, url string, html string")
    data = bytes(response_records(table, "").first().record)
    with pytest.raises(ValueError):
        parse(data.replace(b"Head", b"Hexd"))
    assert page_text("a<b>c</b> 1 < 2") == "ac 1 < 2"


def test_text_after_unclosed_elements_stays():
    assert page_text("<html><head><meta charset=utf-8><title>No</title><body><p>one<p>two") == "one\ntwo"
    assert page_text("<head><title>No</title><style>p{}</style><h1>one</h1>two") == "one\ntwo"
    assert page_text('one<svg width="1"/>two<svg><text>no</text></svg> three') == "one two three"
    assert page_text("one<svg>two<noscript>three<template>four") == "onetwothreefour"
    for hidden in ("<script>", "<style>", "<!--"):
        assert page_text(f"one{hidden}no<p>no") == "one"


def test_links_keep_their_targets():
    page = """<a class=x href="/a>b">1</a><a name=y>2</a><A HREF = '/c'>3</A><abbr href=no><a href=""><a href="/d"""
    assert page_links(page) == ["/a>b", "/c", ""]
    assert page_language("<html><html class=x lang='de-AT'>") == "de-AT"


@pytest.mark.parametrize("broken", ["<a ", "<title>", "<title ", "<html ", "<p", "<", "<svg>", "<!--", "<a href='", "</p "])
def test_long_broken_pages_end_soon(broken):
    page, start = "<b>" + broken * (10_000_000 // len(broken)), time.monotonic()
    page_links(page), page_title(page), page_language(page), page_text(page)
    assert time.monotonic() - start < 60


def test_records_of_other_writers():
    data = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    assert parse(data)[1] == b"ok"
