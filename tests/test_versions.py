"""Panel versions: what an update lists and stores. All rows are made up for the test."""

from collections import Counter

from conftest import TEST_KEY
from panelkit.plans import panel, versions
from test_golden_panel import golden_tables, h, table


def rows_of(df):
    return Counter(str(tuple(r)) for r in df.collect())


def test_update_lists_and_stores_what_changed(spark, scratch):
    older = golden_tables(spark)
    records = [r.asDict() for r in older["inspections"].collect()]
    # Farm 1003 goes, 1004 comes, the second record of 1001 is delivered twice, and 1002 has other farmland.
    newer = older | {
        "inspections": table(spark, "inspections", [r for r in records if r["agis_nummer"] != 1003] + [records[1], records[0] | {"agis_nummer": 1004}]),
        "farm_structure": table(spark, "farm_structure", [r.asDict() | ({"ha_ln": "3"} if r.bbs_id == 1002 else {}) for r in older["farm_structure"].collect()]),
    }
    before, after = (panel.assemble_panel(t, TEST_KEY) for t in (older, newer))
    versions.save_first_version(f"{scratch}/store", before)
    log = {r.ID: tuple(r)[1:] for r in versions.update_panel(f"{scratch}/store", 1, after).collect()}
    assert log == {
        h("1003_2021"): (2021, "removed", 1, 0), h("1004_2020"): (2020, "added", 0, 1),
        h("1001_2020"): (2020, "changed", 4, 6), h("1002_2020"): (2020, "changed", 1, 1)}
    assert rows_of(versions.read_version(spark, f"{scratch}/store", 2)) == rows_of(after)
    assert rows_of(versions.read_version(spark, f"{scratch}/store", 1)) == rows_of(before)
    assert versions.update_panel(f"{scratch}/store", 2, after).count() == 0
    assert versions.update_panel(f"{scratch}/store", 3, before).count() == 4
    assert rows_of(versions.read_version(spark, f"{scratch}/store", 4)) == rows_of(before)


def test_only_differences_beyond_the_order_of_a_sum_count(spark):
    nan, inf = float("nan"), float("inf")
    before = [("a", 1, 0.1 + 0.2, None), ("b", 1, nan, 1.0), ("c", 1, 5.0, None), ("d", 1, inf, 1.0), ("e", 1, 1.0, 2.0), ("e", 1, 3.0, 4.0)]
    after = [("a", 1, 0.3, None), ("b", 1, nan, 1.0), ("c", 1, None, 5.0), ("d", 1, -inf, 1.0), ("e", 1, 3.0, 4.0), ("e", 1, 1.0, 2.000001)]
    a, b = (spark.createDataFrame(rows, "ID string, year int, x double, y double") for rows in (before, after))
    assert {r.ID for r in versions.changes(a, b).collect()} == {"c", "d", "e"}


def test_rows_are_compared_only_where_sums_cannot_tell(spark, monkeypatch):
    """Changed texts, missing values and clearly other numbers need no comparison; it moves whole rows."""
    before = [("a", 1, "x", 0.1 + 0.2), ("b", 1, "x", 1.0), ("c", 1, "x", 1.0), ("d", 1, "x", 1.0), ("e", 1, "x", 1e300), ("f", 1, "x", 1.0)]
    after = [("a", 1, "x", 0.3), ("b", 1, "y", 1.0), ("c", 1, "x", None), ("d", 1, "x", 1.001), ("e", 1, "x", float("inf")), ("f", 1, "x", 1.0 + 5e-9)]
    a, b = (spark.createDataFrame(rows, "ID string, year int, t string, x double") for rows in (before, after))
    compared, differing = set(), versions.differing

    def watched(left, right):
        compared.update(r.ID for r in left.collect())
        return differing(left, right)

    monkeypatch.setattr(versions, "differing", watched)
    assert {r.ID for r in versions.changes(a, b).collect()} == {"b", "c", "d", "e", "f"}
    assert compared == {"a", "f"}
