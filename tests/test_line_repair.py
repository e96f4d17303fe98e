"""Lines that lost or gained a field get their fields back; unclear and valid ones stay. All lines are made up for the test."""

from __future__ import annotations

from starloom.sources import landing, line_repair

FILE = "source_crm/sales_details_1.csv"


def sales_line(i):
    day = f"201912{10 + i % 20}"
    return [f"SO{90000000 + i}", f"AB{i % 90 + 10}-K{i % 9}", str(11000 + i), day, day, day, str((i % 4 + 1) * (200 + i)), str(i % 4 + 1), str(200 + i)]


def test_shifted_lines(spark):
    rows = [["header"]] + [sales_line(i) for i in range(200)]
    planted = {}
    for column in (0, 1, 2, 4, 8):
        whole = sales_line(column)
        planted[len(rows) + 1] = None if column == 4 else whole[:column] + [""] + whole[column + 1:]
        rows.append(whole[:column] + whole[column + 1:])
    for place in range(10):
        whole = sales_line(place)
        planted[len(rows) + 1] = whole
        rows.append(whole[:place] + ["extra"] + whole[place:])
    rows += [[""], ["SO1", "AB10-K1"], sales_line(1)[:8] + ["12x"]]
    lines = spark.createDataFrame([(FILE, i, ",".join(r)) for i, r in enumerate(rows, 1)] + [("unknown_1.csv", 2, "a,b")],
                                  "file_name string, line_no bigint, line string")
    parsed = landing.parse_landing_lines(lines)
    repaired = line_repair.repair_shifted_lines(parsed)
    got = {r.line_no: r for r in repaired.collect()}
    assert got.keys() == planted.keys()
    for line_no, fields in planted.items():
        assert got[line_no].valid == (fields is not None), got[line_no]
        assert got[line_no].fields == (fields or rows[line_no - 1])
        assert (got[line_no].reason is None) == got[line_no].valid
    assert {r.change for r in got.values()} >= {"no sls_price", "no sls_ord_num", "without field 1", "without field 10", None}
    assert landing.typed_rows(repaired, "crm_sales_details").count() == len(planted) - 1
    assert line_repair.repair_shifted_lines(parsed.limit(0)).collect() == []
