"""Ranks and medians of groups of very different size, against plain Python; and months that are emptied."""

import random
from collections import defaultdict
from datetime import date

from tests.test_history_checks import line, table
from tradescope import schemas
from tradescope.operators.analytics import lower_median
from tradescope.operators.mart import value_ranks
from tradescope.plans.warehouse import Warehouse
from tradescope.session import new_run_dir


def test_ranks_and_medians(spark):
    rng = random.Random(7)
    rows = [("hot", round(rng.lognormvariate(0, 3), 2)) for _ in range(3000)] + [("hot", 5.0)] * 500
    rows += [("odd", v) for v in (None, None, 0.0, -0.0, -1.0, -1.001, 1.0, 1.0, 5e-324, 1e308, float("inf"))]
    rows += [(None, 2.0), (None, 3.0), ("one", 4.0), ("even", 1.0), ("even", 2.0)]
    frame = spark.createDataFrame(rows, "k string, v double")
    groups = defaultdict(list)
    for k, v in rows:
        groups[k].append(v)
    expected = {(k, v): 1 + sum(x is not None and (v is None or x > v) for x in groups[k]) for k, v in set(rows)}
    assert {(r.k, r.v): r.place for r in value_ranks(frame, ["k"], "v", "place").collect()} == expected
    medians = {r.k: r.middle for r in lower_median(frame.where("v is not null"), ["k"], "v", "middle").collect()}
    known = {k: sorted(x for x in of if x is not None) for k, of in groups.items() if k}
    assert medians == {k: of[(len(of) + 1) // 2 - 1] for k, of in known.items()}


def test_chosen_months_are_emptied_and_others_stay(spark):
    wh = Warehouse(spark, new_run_dir(spark, "months"))
    wh.append("imports_usd", table(spark, [line("A", 2024, m, 1, "01", 1.0) for m in (1, 2, 3)], schemas.IMPORTS_USD))
    new = table(spark, [line("B", 2024, 2, 1, "01", 2.0)], schemas.IMPORTS_USD)
    wh.replace_partitions("imports_usd", new, [{"report_date": date(2024, m, 1)} for m in (1, 2, 4)])
    assert sorted((r.country_name, r.month) for r in wh.read("imports_usd").collect()) == [("A", 3), ("B", 2)]
