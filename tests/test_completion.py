"""Completed labels and months, against plain Python and by hand-worked figures."""

import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.helpers import rows_of
from tests.test_history_checks import line, table
from tradescope import schemas
from tradescope.operators import completion
from tradescope.operators.reports import clean_labels
from tradescope.operators.staging import detail_rows
from tradescope.plans import jobs, pipeline
from tradescope.sources.tables import read_table


def plain_mapping(usd, mapping):
    """Compare every code without a label with every labelled one."""
    words = defaultdict(set)
    for r in detail_rows(usd).where("hs_code is not null").select("hs_code", "commodity").distinct().collect():
        words[r.hs_code] |= set(re.findall(r"[^\W_]+", r.commodity.lower()))
    labels = {r.hs_code: r.label for r in clean_labels(mapping).collect() if r.hs_code in words}
    n = Counter(w for of in words.values() for w in of)
    weight = {code: sum(1 / n[w] for w in of) for code, of in words.items()}
    found = {code: (label, "mapping", None, None) for code, label in labels.items()}
    for code in words.keys() - labels.keys():
        best = (0.0, True, "")
        for other in labels:
            if common := sum(1 / n[w] for w in words[code] & words[other]):
                key = (-round(common / (weight[code] + weight[other] - common), 6), code[:2] != other[:2], other)
                best = min(best, key) if best[2] else key
        found[code] = (labels[best[2]], "similar", best[2], -best[0]) if best[2] else (None, "none", None, 0.0)
    return found


def test_labels_of_similar_codes(spark, tiny):
    texts = [("0101", "Live horses"), ("0102", "live HORSES, other"), ("0203", "horses; live"), ("0301", "of"), ("0302", "Fish of"),
             ("0401", "--"), ("0402", "unique"), ("0501", "fish of"), ("0303", "fish of"), (None, "horses"), ("0102", "LIVE horses, other")]
    usd = table(spark, [line("A", 2024, 1, 1, code, 1.0) | {"commodity": text} for code, text in texts], schemas.IMPORTS_USD)
    mapping = spark.createDataFrame([("0203", " Horses "), ("0101", "Animals"), ("0302", "Fish"), ("0501", "Fish, dried"),
                                     ("9999", "x"), ("0402", " ")], "hs_code string, commodity_clean string")
    found = {r.hs_code: tuple(r)[1:] for r in completion.complete_commodity_mapping(usd, mapping).collect()}
    assert found == plain_mapping(usd, mapping)
    assert found["0303"] == ("Fish", "similar", "0302", 1.0) and found["0102"][:3] == ("Animals", "similar", "0101")
    assert found["0402"] == found["0401"] == (None, "none", None, 0.0)
    usd, mapping = (read_table(spark, tiny, name) for name in ("imports_usd", "hs_code_mapping"))
    found = {r.hs_code: tuple(r)[1:] for r in completion.complete_commodity_mapping(usd, mapping).collect()}
    assert found == plain_mapping(usd, mapping)
    assert completion.complete_commodity_mapping(usd.limit(0), mapping).count() == 0


def test_estimates_leave_out_their_own_month(spark):
    def estimates(january):
        rows = [line("A", 2024, 1, 1, "01", january), line("A", 2024, 3, 1, "01", 10.0), line("A", 2024, 3, 1, "01", 10.0),
                line("A", 2024, 3, 2, "02", 2.0), line("A", 2024, 4, 1, "01", 24.0), line("B", 2023, 12, 1, "01", 5.0)]
        usd = table(spark, rows, schemas.IMPORTS_USD)
        return {r.report_date: (r.actual_usd, r.estimate_usd) for r in completion.estimate_missing_months(usd).collect()}
    found = estimates(6.0)
    assert sorted(found) == [date(2023, 12, 1)] + [date(2024, m, 1) for m in (1, 2, 3, 4)]
    near, far = 60 / 62, 60 / 63
    assert found[date(2024, 1, 1)] == (6.0, pytest.approx((12 * near + 24 * far) / (near + far)))
    assert found[date(2024, 2, 1)][0] is None
    assert estimates(500.0)[date(2024, 1, 1)] == (500.0, found[date(2024, 1, 1)][1])


def test_catching_up_twice_changes_nothing(spark, tiny):
    wh = jobs.fresh_warehouse(spark, tiny, "catch-up")
    pipeline.build_mart_table(wh)
    pages = read_table(spark, tiny, "report_pages")
    first = pipeline.catch_up(wh, pages).collect()
    assert any(r.rows_before == 0 and r.rank_before is None and r.rows_after for r in first)
    mart = rows_of(wh.read("mart_imports").collect())
    again = pipeline.catch_up(wh, pages).collect()
    assert all((r.rows_before, r.value_before, r.rank_before) == (r.rows_after, r.value_after, r.rank_after) for r in again)
    assert rows_of((r.report_date, r.country_name, r.rows_after, r.value_after) for r in first if r.rows_after) == rows_of(
        (r.report_date, r.country_name, r.rows_after, r.value_after) for r in again)
    assert mart == rows_of(pipeline.build_mart_table(wh).collect())
