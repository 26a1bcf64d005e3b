"""Hand-worked figures for checks of totals and history."""

import datetime

from tradescope import schemas
from tradescope.operators.analytics import value_anomaly_scores
from tradescope.operators.extract import extract_report_rows, report_revisions
from tradescope.operators.quality import (
    fiscal_ytd_consistency,
    total_row_reconciliation,
    unit_conflicts,
    yoy_from_history,
)


def line(country, year, month, sno, code, now, before=None, unit=None):
    row = {"country_name": country, "year": year, "month": month, "report_date": f"{year}-{month:02d}-01", "sno": sno,
           "hs_code": code, "commodity": "x", "month_curr_year": now, "month_prev_year": before, "unit": unit}
    return row


def table(spark, rows, schema):
    rows = [tuple(datetime.date.fromisoformat(r[f.name]) if f.name == "report_date" else r.get(f.name)
                  for f in schema.fields) for r in rows]
    return spark.createDataFrame(rows, schema)


def test_totals_keep_three_places(spark):
    usd = table(spark, [line("A", 2024, 1, 1, "01", 0.001), line("A", 2024, 1, 2, "02", 0.002),
                        line("A", 2024, 1, None, None, 0.003), line("B", 2024, 1, 1, "01", None)], schemas.IMPORTS_USD)
    rows = {r.country_name: r for r in total_row_reconciliation(usd, table(spark, [], schemas.IMPORTS_QUANTITY)).collect()}
    assert (rows["A"].stated_total, rows["A"].detail_sum, rows["A"].diff) == (0.003, 0.003, 0.0)
    assert (rows["B"].n_total_rows, rows["B"].stated_total, rows["B"].diff) == (0, None, None)


def test_history_uses_the_first_line(spark):
    usd = table(spark, [line("A", 2023, 1, 2, "01", 9.0), line("A", 2023, 1, 1, "01", 5.0), line("A", 2023, 1, 1, "01", 4.0),
                        line("A", 2024, 1, 1, "01", 7.0, 4.001), line("A", 2024, 1, 1, "nan", 7.0, 4.0)], schemas.IMPORTS_USD)
    rows = {r.report_date.year: (r.stated_prev, r.loaded_prev, r.matches) for r in yoy_from_history(usd).collect()}
    assert rows == {2023: (None, None, None), 2024: (4.001, 4.0, True)}


def test_a_missing_unit_is_no_conflict(spark):
    qty = table(spark, [line("A", 2024, 1, 1, "01", 1.0, unit=None), line("A", 2024, 1, 2, "01", 1.0, unit="KGS"),
                        line("B", 2024, 1, 1, "01", 1.0, unit="NOS"), line("B", 2024, 1, 2, "01", 1.0, unit="KGS")],
                schemas.IMPORTS_QUANTITY)
    assert [(r.country_name, r.units, r.n_rows) for r in unit_conflicts(qty).collect()] == [("B", ["KGS", "NOS"], 2)]


def test_links_without_a_unit_are_scored(spark):
    months = [(f"2024-{m:02d}-01", 10.0) for m in range(1, 12)] + [("2024-12-01", 1e7)]
    mart = spark.createDataFrame([("A", "01", None, datetime.date.fromisoformat(d), v + k / 10, None)
                                  for k, (d, v) in enumerate(months)],
                                 "country_name string, hs_code string, unit string, report_date date, "
                                 "month_curr_year_usd double, month_curr_year_qty double")
    found = {r.report_date.month: r for r in value_anomaly_scores(mart).collect()}
    assert [m for m, r in found.items() if r.is_anomaly] == [12] and found[12].z_history > 3


def test_year_to_date_adds_up_several_lines_of_a_code(spark):
    def month(m, sno, now, upto):
        return line("A", 2024, m, sno, "01", now) | {"ytd_curr_year": upto}

    april = [month(4, 1, 2.0, 2.0), month(4, 1, 2.0, 2.0), month(4, 2, 3.0, 3.0)]  # the first line was loaded twice
    may = [month(5, 1, 1.0, 3.0), month(5, 2, 1.0, 9.0)]
    usd = table(spark, april + may, schemas.IMPORTS_USD)
    found = {r.report_date.month: r for r in fiscal_ytd_consistency(usd, table(spark, [], schemas.IMPORTS_QUANTITY)).collect()}
    assert (found[4].stated_ytd, found[4].running_sum, found[4].status) == (5.0, 5.0, "consistent")
    assert (found[5].stated_ytd, found[5].running_sum, found[5].status) == (12.0, 7.0, "inconsistent")


def page(rows, total="5.00"):
    """A made-up report page with lines of code and value."""
    head = "".join(f"<th>{x}</th>" for x in ("S.No.", "HSCode", "Commodity", "a", "b", "c", "d", "e", "f"))
    body = "".join(f"<tr><td>{k}</td><td>{code}</td><td>x</td><td>1</td><td>{value}</td>{'<td>1</td>' * 4}</tr>"
                   for k, (code, value) in enumerate(rows, 1))
    foot = f'<tr><td colspan="3">Total</td><td>1</td><td>{total}</td>{"<td>1</td>" * 4}</tr>' if rows else ""
    return f'<table id="example1"><thead><tr>{head}</tr></thead><tbody>{body}</tbody><tfoot>{foot}</tfoot></table>'


def test_only_changed_lines_make_a_revision(spark):
    when = datetime.datetime(2025, 4, 1)
    pages = spark.createDataFrame(
        [(1, 2025, 1, 1, "1", "X", when, page([("01", "2.00"), ("02", "3.00")]), None),
         (2, 2025, 1, 1, "1", "X", when, page([("01", "2.50"), ("03", "3.00")], "5.50"), None)],
        "page_id long, year int, month int, metric int, country_code string, country_name string, fetched_at timestamp, "
        "html string, error string")
    for total in ("Total,Total,Total", ",,Total"):  # as this library stores it, and as older objects have it
        body = f"S.No.,HSCode,Commodity,a,b,c,d,e,f\n1,01,x,1,2.00,1,1,1,1\n2,02,x,1,3.00,1,1,1,1\n{total},1,5.00,1,1,1,1\n"
        lake = spark.createDataFrame([("raw/2025/01/x_usd.csv", body, 1, when)], schemas.LAKE_OBJECTS)
        assert [tuple(r) for r in report_revisions(pages, lake).collect()] == [("raw/2025/01/x_usd.csv", 2, 1, 1, 1)]


def test_a_report_table_without_rows_gives_none(spark):
    pages = spark.createDataFrame([(1, page([]), None), (2, page([("01", "1")]), None), (3, "<p>", None)],
                                  "page_id long, html string, error string")
    assert sorted((r.page_id, r.status, r.row_no) for r in extract_report_rows(pages).collect()) == [
        (2, "ok", 0), (2, "ok", 1), (3, "no_table", None)]
