"""Views, whole rebuilds, later revisions and the name history. All pages and files are made up for the tests."""

import datetime
from pathlib import Path

from tests.helpers import rows_of
from tests.test_history_checks import line, page, table
from tradescope import schemas
from tradescope.operators.catalogue import name_spells
from tradescope.plans import jobs, pipeline
from tradescope.plans.warehouse import Warehouse
from tradescope.session import new_run_dir
from tradescope.sources.tables import read_table


def test_views_follow_the_facts(spark):
    wh = Warehouse(spark, new_run_dir(spark, "views"), suffix="_v2")
    wh.append("imports_usd", table(spark, [line("A", 2024, 1, 1, "01", 2.0), line("A", 2024, 1, None, None, 2.0)], schemas.IMPORTS_USD))
    pipeline.publish_staging_views(wh)
    assert [tuple(r)[0:1] + tuple(r)[2:] for r in pipeline.staging_summary(wh).collect()] == [("stg_imports_usd", 2, 1, 2.0)]
    wh.append("imports_usd", table(spark, [line("B", 2024, 1, 1, "01", 5.0)], schemas.IMPORTS_USD))
    wh.append("imports_quantity", table(spark, [line("B", 2024, 2, 1, "01", None)], schemas.IMPORTS_QUANTITY))
    assert sorted(tuple(r)[0:1] + tuple(r)[2:] for r in pipeline.staging_summary(wh).collect()) == [
        ("stg_imports_quantity", 1, 0, None), ("stg_imports_usd", 3, 1, 7.0)]
    assert not [p for p in Path(wh.root.removeprefix("file:")).iterdir() if p.name.startswith("stg_")]


def test_a_second_rebuild_returns_the_same(spark, tiny):
    wh = jobs.fresh_warehouse(spark, tiny, "rebuild", ("raw_files",))
    pages, mapping = read_table(spark, tiny, "report_pages"), read_table(spark, tiny, "hs_code_mapping")
    first = rows_of(pipeline.rebuild(wh, pages, mapping).collect())
    objects = wh.read("raw_files").count()
    assert first == rows_of(pipeline.rebuild(wh, pages, mapping).collect()) and wh.read("raw_files").count() == objects
    tests = {r.column_name: r.passed for r in spark.table(wh.table("data_tests")).collect()}
    assert set(tests) == {"country_name", "report_date", "hs_code"} and tests["country_name"]
    mart = wh.read("mart_imports")
    total = sum(r.total_usd for r in spark.table(wh.table("tile_top_partners")).collect())
    assert 0 < total <= mart.agg({"month_curr_year_usd": "sum"}).first()[0] + 0.01


HEADER = "S.No.,HSCode,Commodity,a,b,c,d,e,f\n"


def test_later_fetches_replace_single_reports(spark):
    day = [datetime.datetime(2025, 4, d) for d in range(1, 9)]
    wh = Warehouse(spark, new_run_dir(spark, "revisions"))
    names = ["x", "early", "shared", "other", "bad"]
    body = HEADER + "1,01,x,1,2.00,1,1,1,1\n,,Total,1,2.00,1,1,1,1\n"
    wh.append("raw_files", spark.createDataFrame(
        [(f"raw/2025/01/{n}_usd.csv", "a,b\n1,2\n" if n == "bad" else body, 1, day[3]) for n in names], schemas.LAKE_OBJECTS))
    pipeline.load_periods(wh, [(2025, 1)])
    old = page([("01", "9.00")])
    fetches = [(1, "1", "X", day[4], old), (2, "1", "X", day[5], page([("01", "3.00"), ("02", "4.50")], "7.50")),
               (3, "1", "X", day[6], page([])), (4, "2", "Early", day[2], old), (5, "3", "Shared", day[5], old),
               (6, "4", "(Shared)", day[1], old), (7, "5", "Bad", day[5], old), (8, "6", "New", day[5], old),
               (9, "7", "Other", day[5], "<table id='example1'><tr><th>a</th></tr><tr><td>1</td></tr></table>")]
    pages = spark.createDataFrame([(k, 2025, 1, 1, code, name, when, html, None) for k, code, name, when, html in fetches],
                                  "page_id long, year int, month int, metric int, country_code string, country_name string, "
                                  "fetched_at timestamp, html string, error string")
    lake = rows_of(wh.read("raw_files").collect())
    found = sorted(tuple(r) for r in pipeline.apply_report_revisions(wh, pages).collect())
    assert found == [("raw/2025/01/bad_usd.csv", 7, day[5], 0, 2, None, 9.0), ("raw/2025/01/x_usd.csv", 2, day[5], 2, 3, 2.0, 7.5)]
    values = {}
    for r in wh.read("imports_usd").where("sno is not null and hs_code != 'Total'").collect():
        values.setdefault(r.country_name, []).append(r.month_curr_year)
    assert values == {"X": [3.0, 4.5], "Early": [2.0], "Shared": [2.0], "Other": [2.0], "Bad": [9.0]}
    assert rows_of(wh.read("raw_files").collect()) == lake


def form(*options):
    return '<select name="cwcimallcount">' + "".join(f"<option value={c}>{n}</option>" for c, n in options) + "</select>"


def test_new_pages_leave_closed_spells_alone(spark):
    listings = [[(1, "A"), (2, "B")], [(1, "A"), (2, "B2")], [(1, "A")], [(1, "A"), (2, "B2")], [(1, "A2"), (2, "B2")], [(2, "B2"), (3, "C")]]
    when = [datetime.datetime(2025, 1, d + 1) for d in range(len(listings))]
    forms = spark.createDataFrame([(k, when[k], form(*x)) for k, x in enumerate(listings)], "page_id long, fetched_at timestamp, html string")
    expected = sorted([("1", 0, "A", 4), ("1", 4, "A2", 5), ("2", 0, "B", 1), ("2", 1, "B2", 2), ("2", 3, "B2", None), ("3", 5, "C", None)], key=str)

    def plain(rows):
        return sorted(((r.country_code, when.index(r.valid_from), r.country_name, r.valid_to and when.index(r.valid_to))
                       for r in rows if r.is_current == (r.valid_to is None)), key=str)

    assert plain(name_spells(forms).collect()) == expected
    wh = Warehouse(spark, new_run_dir(spark, "history"))
    seen = {}
    for upto in (2, 3, 3, 6):
        history = pipeline.update_catalogue_history(wh, forms.where(f"page_id < {upto}")).collect()
        closed = {p: p.stat().st_mtime_ns for p in Path(wh.location("country_history").removeprefix("file:"), "closed").rglob("*.parquet")}
        assert seen.items() <= closed.items()
        seen = closed
    assert plain(history) == expected
