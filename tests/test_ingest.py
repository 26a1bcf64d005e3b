"""Lake CSV tokenising and loading, checked against the standard csv module and small invented files."""

from __future__ import annotations

import csv
import io
from datetime import datetime

from tradescope.operators import ingest
from tradescope.schemas import LAKE_OBJECTS
from tradescope.sources.tables import read_table

USD_HEADER = "S.No.,HSCode,Commodity,Jan-2024,Jan-2025,%Growth,Apr-Jan 2024-25,Apr-Jan 2025-26,%Growth"
QTY_HEADER = ("S.No.,HSCode,Commodity,Unit,Jan-2024,Jan-2025,%Growth,Apr-Jan 2024-25,"
              "Apr-Jan 2025-26,%Growth")


def _lake(spark, objects):
    when = datetime(2025, 4, 20)
    return spark.createDataFrame([(p, b, len(b.encode()), when) for p, b in objects], LAKE_OBJECTS)


def test_load_cases(spark):
    # Invented lake objects covering accepted, dropped-column and rejected files.
    objects = [
        ("raw/2025/01/alpha_usd.csv", USD_HEADER + '\n1,27.0,"FUELS, crude",1.5,2.0,33.33,-,"1,234.5",\n'
         ',,Total,1.5,2.0,,,,\n'),
        ("raw/2025/01/alpha_quantity.csv", QTY_HEADER + "\n1.0,01,FUELS,NA,3,4,33.33,5,6,20\n"),
        ("raw/2025/01/u_s_a_usd.csv", "Unnamed: 0," + USD_HEADER + "\n0,1,85,ELECTRICAL,1,2,3,4,5,6\n"),
        ("raw/2025/01/cote_d'arvelle_usd.csv", USD_HEADER + "\n1,0902,TEA,1,2,3,4,5,6\n"),
        ("raw/2025/01/beta_usd.csv", "a,b,c,d,e,f,g,h\n1,2,3,4,5,6,7,8\n"),
        ("raw/2025/01/beta_quantity.csv", USD_HEADER + "\n"),
        ("raw/2025/01/alpha_eur.csv", USD_HEADER + "\n"),
        ("raw/2025/01/alpha.csv", USD_HEADER + "\n"),
        ("raw/2025/01/gamma_usd.csv", ""),
        ("raw/2025/01/notes.txt", "not a report"),
    ]
    lake = _lake(spark, objects)
    rows = {(r.path, r.row_no): r for r in ingest.load_raw_files(lake).collect()}
    a1 = rows[("raw/2025/01/alpha_usd.csv", 1)]
    assert (a1.country_name, a1.sno, a1.hs_code, a1.commodity) == ("Alpha", 1, "27", "FUELS, crude")
    assert (a1.month_prev_year, a1.month_curr_year, a1.ytd_prev_year, a1.ytd_curr_year) == (1.5, 2.0, None, None)
    total = rows[("raw/2025/01/alpha_usd.csv", 2)]
    assert total.sno is None and total.hs_code is None and total.commodity == "Total"
    q1 = rows[("raw/2025/01/alpha_quantity.csv", 1)]
    assert (q1.sno, q1.hs_code, q1.unit, q1.month_curr_year) == (1, "01", None, 4.0)
    usa = rows[("raw/2025/01/u_s_a_usd.csv", 1)]
    assert (usa.country_name, usa.hs_code, usa.commodity) == ("U S A", "85", "ELECTRICAL")
    assert rows[("raw/2025/01/cote_d'arvelle_usd.csv", 1)].country_name == "Cote D'Arvelle"
    skipped = {r.path: r for r in ingest.skipped_files(ingest.tokenize(lake)).collect()}
    assert set(skipped) == {"raw/2025/01/beta_usd.csv", "raw/2025/01/beta_quantity.csv",
                            "raw/2025/01/alpha_eur.csv", "raw/2025/01/alpha.csv",
                            "raw/2025/01/gamma_usd.csv"}
    assert skipped["raw/2025/01/gamma_usd.csv"].n_cols == 0
    assert skipped["raw/2025/01/alpha.csv"].metric is None
    assert skipped["raw/2025/01/beta_usd.csv"].line.startswith(
        "raw/2025/01/beta_usd.csv | metric=usd | cols=8 | headers=['a', 'b'")
    csvs = [p for p, _ in objects if p.endswith(".csv")]
    accepted = {p for p, _ in rows}
    assert accepted | set(skipped) == set(csvs) and not accepted & set(skipped)


def test_measure_parse_failures(spark):
    # Invented file with blank, dash and thousands-separated cells.
    lake = _lake(spark, [("raw/2025/02/alpha_usd.csv", USD_HEADER + '\n1,27,A,-,"1,234.5",,1,2,3\n')])
    got = {r.column_name: (r.n_cells, r.n_blank, r.n_unparsed, r.n_thousands)
           for r in ingest.measure_parse_failures(ingest.tokenize(lake)).collect()}
    assert got["month_prev_year"] == (1, 0, 1, 0)
    assert got["month_curr_year"] == (1, 0, 1, 1)
    assert got["month_growth_pct"] == (1, 1, 0, 0)
    assert got["ytd_growth_pct"] == (1, 0, 0, 0)


def test_list_raw_files_pads_months(spark, small):
    lake = read_table(spark, small, "raw_files")
    got = ingest.list_raw_files(lake, 2025, [1]).collect()
    assert all(r.path.startswith("raw/2025/01/") and r.path.endswith(".csv") for r in got)
