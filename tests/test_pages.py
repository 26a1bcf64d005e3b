"""Report pages and form pages parsed on the executors, on small invented pages."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa

from tradescope.operators import catalogue, extract
from tradescope.sources import html

# Invented report page: a notes table first, entities, a colspan total row in the footer.
REPORT = (
    '<html><body><table id="notes"><tr><td>Values in US $ Million</td></tr></table>'
    '<table id="example1"><thead><tr><th>S.No.</th><th>HSCode</th><th>Commodity</th><th>Jan-2025</th></tr></thead>'
    '<tbody><tr><td>1</td><td>27</td><td> Oils &amp; fuels, &lt; 2 kg </td><td>1,234.50</td></tr>'
    '<tr><td>2</td><td>85</td><td>Machines</td><td>-</td></tr></tbody>'
    '<tfoot><tr><td colspan="3">Total</td><td>1,234.50</td></tr></tfoot></table></body></html>')

# Invented form page with placeholder options, padding and a repeated code.
FORM = ('<select name="cwcimMonth"><option value="1">Jan</option></select>'
        '<select name="cwcimallcount"><option value="0">-- Select --</option><option>All</option>'
        '<option value="">  </option><option value="10">\n\t ALPHA \t</option>'
        '<option value="11">BETA</option><option value="11">BETA (OLD)</option></select>')


def _pages(spark):
    ts = datetime(2025, 4, 10)
    rows = [(1, 2025, 1, "10", "ALPHA", 1, ts, REPORT, None),
            (2, 2025, 1, "11", "BETA", 1, ts, "<html><p>busy</p></html>", None),
            (3, 2025, 1, "11", "BETA", 2, ts, None, "ReadTimeout"),
            (4, 2025, 1, "10", "ALPHA", 2, datetime(2025, 4, 11), REPORT, None)]
    schema = ("page_id bigint, year int, month int, country_code string, country_name string, metric int, "
              "fetched_at timestamp, html string, error string")
    return spark.createDataFrame(rows, schema)


def test_report_rows(spark):
    rows = extract.extract_report_rows(_pages(spark)).where("page_id <= 3").orderBy("page_id", "row_no").collect()
    assert [(r.page_id, r.status, r.row_no) for r in rows] == [
        (1, "ok", 0), (1, "ok", 1), (1, "ok", 2), (2, "no_table", None), (3, "fetch_error", None)]
    assert rows[0].headers == ["S.No.", "HSCode", "Commodity", "Jan-2025"]
    assert rows[0].cells == ["1", "27", "Oils & fuels, < 2 kg", "1,234.50"]
    assert rows[2].cells == ["Total", "Total", "Total", "1,234.50"]


def test_failures_and_summary(spark):
    outcomes = extract.page_outcomes(_pages(spark))
    fails = {r.page_id: (r.reason, r.metric) for r in extract.failure_log(outcomes).collect()}
    assert fails == {2: ("No table returned", "usd"), 3: ("ReadTimeout", "quantity")}
    line = extract.failure_log(outcomes).where("page_id = 3").first().line
    assert line == "2025-04-10T00:00:00.000000 | BETA | quantity | ReadTimeout"
    summary = extract.run_summary(outcomes).first()
    assert (summary.total, summary.succeeded, summary.failed) == (4, 2, 2)


def test_store_renders_loadable_csv(spark):
    from tradescope.operators import ingest
    from tradescope.schemas import LAKE_OBJECTS
    empty_lake = spark.createDataFrame([], LAKE_OBJECTS)
    objects, outcomes, _ = extract.store_raw_reports(_pages(spark), empty_lake)
    bodies = {r.path: r.body for r in objects.collect()}
    assert set(bodies) == {"raw/2025/01/alpha_usd.csv", "raw/2025/01/alpha_quantity.csv"}
    assert bodies["raw/2025/01/alpha_usd.csv"].splitlines()[1] == '1,27,"Oils & fuels, < 2 kg",1234.50'
    assert {r.outcome for r in outcomes.collect()} == {"stored", "failed"}
    again, outcomes2, _ = extract.store_raw_reports(_pages(spark), objects)
    assert again.count() == 0
    assert "stored" not in {r.outcome for r in outcomes2.collect()}
    tokens = ingest.tokenize(objects)
    assert ingest.skipped_files(tokens).count() == 2


def test_outcome_of_each_report(spark):
    from tradescope.schemas import LAKE_OBJECTS
    empty = REPORT.split("<tbody>")[0] + "</table>"
    first, second = datetime(2025, 4, 1), datetime(2025, 4, 2)
    # Invented fetches: a name with a slash, a padded one, two names with one path, and a table without rows.
    rows = [(1, "A/B", first, REPORT, None), (2, " GAMMA ", first, None, "Timeout"), (3, "GAMMA", second, REPORT, None),
            (4, "DEL-TA", second, REPORT, None), (5, "DEL TA", first, REPORT, None), (6, "EMPTY", first, empty, None),
            (7, "KEPT", first, REPORT, None), (8, "LOST", first, "<p>busy</p>", None), (9, "LOST", second, None, "Timeout")]
    pages = spark.createDataFrame(
        [(k, 2025, 1, "1", name, 1, at, html, error) for k, name, at, html, error in rows], _pages(spark).schema)
    lake = spark.createDataFrame([("raw/2025/01/kept_usd.csv", "", 0, first)], LAKE_OBJECTS)
    objects, outcomes, _ = extract.store_raw_reports(pages, lake)
    assert {r.country_name: (r.outcome, r.reason) for r in outcomes.collect()} == {
        "A/B": ("failed", "No table returned"), "GAMMA": ("stored", None), "DEL-TA": ("exists", None),
        "DEL TA": ("stored", None), "EMPTY": ("stored", None), "KEPT": ("exists", None), "LOST": ("failed", "Timeout")}
    bodies = {r.path: r.body for r in objects.collect()}
    assert set(bodies) == {f"raw/2025/01/{x}_usd.csv" for x in ("gamma", "del_ta", "empty")}
    assert bodies["raw/2025/01/empty_usd.csv"] == "S.No.,HSCode,Commodity,Jan-2025\n"


def test_stream_keeps_failures_and_outcomes_of_earlier_batches(spark):
    from tradescope.plans.warehouse import Warehouse
    from tradescope.session import new_run_dir
    from tradescope.streaming import jobs
    wh = Warehouse(spark, new_run_dir(spark, "stream-test"))
    pages = _pages(spark)
    late = pages.where("page_id = 1").selectExpr(
        "10L page_id", "year", "month", "'11' country_code", "'BETA' country_name", "metric", "fetched_at", "html", "error")
    for batch in (pages.where("page_id < 3"), pages.where("page_id >= 3").union(late)):
        batch.write.mode("append").parquet(f"{wh.root}/landing")
        jobs.extract_pages_stream(wh, f"{wh.root}/landing", f"{wh.root}/progress")
    assert {(r.country_name, r.metric): r.outcome for r in jobs.extracted_reports(wh).collect()} == {
        ("ALPHA", 1): "stored", ("ALPHA", 2): "stored", ("BETA", 1): "stored", ("BETA", 2): "failed"}
    assert {r.page_id for r in wh.read("failures").collect()} == {2, 3}
    assert wh.read("raw_files").count() == 3


def test_catalogue(spark):
    forms = spark.createDataFrame([(1, datetime(2025, 1, 1), FORM)], "page_id bigint, fetched_at timestamp, html string")
    got = {r.country_code: r.country_name for r in catalogue.extract_country_catalogue(forms).collect()}
    assert got == {"10": "ALPHA", "11": "BETA (OLD)"}
    conflicts = {(r.country_code, r.country_name) for r in catalogue.country_code_conflicts(forms).collect()}
    assert conflicts == {("11", "BETA"), ("11", "BETA (OLD)")}


def test_rows_of_few_pages_are_held_at_once(monkeypatch):
    monkeypatch.setattr(html, "PIECE", 2 * len(REPORT))
    seen = []
    monkeypatch.setattr(html, "parse_report_page", lambda *page, parse=html.parse_report_page: seen.append(page[0]) or parse(*page))
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(7)), "html": [REPORT] * 7})
    held = []

    class Pages:
        """Runs the function of a map over one batch."""
        columns = ["page_id", "html"]

        def select(self, *_):
            return self

        def mapInArrow(self, work, _):
            return work(iter([pages]))

    for batch in html.report_table_rows(Pages()):
        held.append((len(seen), batch.num_rows))
    assert held == [(2, 6), (4, 6), (6, 6), (7, 3)]
