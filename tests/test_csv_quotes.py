"""Report files with stray quotes and odd cells. All files are made up for the tests."""

from datetime import datetime

from tradescope.operators import ingest
from tradescope.schemas import LAKE_OBJECTS

HEADER = "S.No.,HSCode,Commodity,a,b,c,d,e,f\n"


def load(spark, body):
    lake = spark.createDataFrame([("raw/2025/01/x_usd.csv", body, 1, datetime(2025, 4, 1))], LAKE_OBJECTS)
    return sorted(ingest.load_raw_files(lake).collect(), key=lambda r: r.row_no)


def test_a_stray_quote_loses_no_rows(spark):
    body = HEADER + '1,01,PIPE 5" WIDE,1,2,3,4,5,6\n2,02,B,1,2,3,4,5,6\n3,03,ROD 2" X,1,2,3,4,5,6\n4,04,"D, ""x""",1,2,3,4,5,6\n'
    rows = load(spark, body)
    assert [r.commodity for r in rows] == ['PIPE 5" WIDE', "B", 'ROD 2" X', 'D, "x"']
    assert [r.month_curr_year for r in rows] == [2.0] * 4


def test_an_unclosed_quote_is_text(spark):
    rows = load(spark, HEADER + '1,01,"OPEN,1,2,3,4,5,6\n2,02,B,1,2,3,4,5,6\n')
    assert [r.commodity for r in rows] == ['"OPEN', "B"]


def test_over_long_serial_numbers_are_missing(spark):
    rows = load(spark, HEADER + "12345678901234567890123,01,A,1,2,3,4,5,6\n2.0,02,B,1,2,3,4,5,6\n")
    assert [(r.sno, r.hs_code) for r in rows] == [(None, "01"), (2, "02")]
