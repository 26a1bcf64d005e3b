"""Report files in real folders. All files are made up for the tests."""

import datetime
from pathlib import Path
from tradescope.plans import pipeline
from tradescope.plans.warehouse import Warehouse
from tradescope.session import new_run_dir

HEADER = "S.No.,HSCode,Commodity,a,b,c,d,e,f\n"
FILES = {
    "raw/2025/01/x_usd.csv": HEADER + "1,01,A,1,2.5,3,4,5,6\n,,Total,1,2.5,3,4,5,6\n",
    "raw/2025/01/_hidden_usd.csv": HEADER + "1,01,A,1,7,3,4,5,6\n",
    "raw/2025/01/.dot_usd.csv": HEADER + "1,01,A,1,8,3,4,5,6\n",
    "raw/2025/02/a b%20+é_usd.csv": HEADER + "1,01,Café,1,-,3,4,5,6\n",
    "raw/2025/02/empty_usd.csv": "",
    "raw/2025/02/header_usd.csv": HEADER,
    "raw/2025/02/narrow_quantity.csv": HEADER + "1,01,A,1,2,3,4,5,6\n",
    "raw/2025/02/upper_usd.CSV": HEADER,
    "raw/2025/13/x_usd.csv": HEADER,
    "raw/notes.csv": "x",
}


def folder_with(tmp_path, files):
    for name, text in files.items():
        target = Path(tmp_path, name)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(text.encode())
    return str(tmp_path)


def test_every_csv_file_has_an_outcome(spark, tmp_path):
    folder = folder_with(tmp_path, FILES)
    wh = Warehouse(spark, new_run_dir(spark, "folder"))
    found = {r.path: (r.n_bytes, r.status, r.n_rows, r.value_sum) for r in pipeline.load_folder(wh, folder).collect()}
    expected = {"raw/2025/01/x_usd.csv": ("loaded", 2, 5.0), "raw/2025/01/_hidden_usd.csv": ("loaded", 1, 7.0),
                "raw/2025/01/.dot_usd.csv": ("loaded", 1, 8.0), "raw/2025/02/a b%20+é_usd.csv": ("loaded", 1, None),
                "raw/2025/02/empty_usd.csv": ("skipped", 0, None), "raw/2025/02/header_usd.csv": ("loaded", 0, None),
                "raw/2025/02/narrow_quantity.csv": ("skipped", 0, None)}
    assert found == {p: (len(FILES[p].encode()), *x) for p, x in expected.items()}
    assert {r.country_name for r in wh.read("imports_usd").collect()} == {"X", " Hidden", ".Dot", "A B%20+É"}
    assert {r.path for r in wh.read("skipped_files").collect()} == {p for p, x in expected.items() if x[0] == "skipped"}


def test_an_empty_folder_loads_nothing(spark, tmp_path):
    wh = Warehouse(spark, new_run_dir(spark, "folder"))
    assert pipeline.load_folder(wh, str(tmp_path)).count() == 0
