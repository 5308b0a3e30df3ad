"""Reading published CSV files.  All addresses are made up for the test."""

import csv

from tractlens.sources.tables import SCHEMAS, import_locations


def test_text_comes_back_unchanged(spark, tmp_path):
    texts = ['say "hi", now', "back\\slash\\", "two\nlines", "old\r\nbreak\rs", " spaces ", "Peñón\t", '"', '\\"', "na",
             "x" * 200_000, ",", "NULL", "'"]
    names = SCHEMAS["reference_locs"].names
    rows = [(7_000_000_000_000 + i, text, text, "NA", "", "00501", "PR", 18.4655394 + i, -1e-9)
            for i, text in enumerate(texts)] + [(1, *[None] * 8)]
    # two files in one folder
    for quoting, end, part in ((csv.QUOTE_MINIMAL, "\r\n", rows[::2]), (csv.QUOTE_ALL, "\n", rows[1::2])):
        with open(tmp_path / f"{quoting}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, quoting=quoting, lineterminator=end)
            writer.writerow(names)
            writer.writerows(part)
    found = sorted(tuple(r) for r in import_locations(spark, str(tmp_path)).collect())
    assert found == sorted((*r[:3], None, None, *r[5:]) for r in rows)
