"""Cleaning rules on small invented values, including the awkward ones."""

import hashlib
import hmac
import io
import math
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from conftest import TEST_KEY
from panelkit.functions import clean
from panelkit.functions.keys import composite_key, pseudonym, resolve_secret


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_numeric(spark):
    raw = ["1'234.50", "0", " 12 ", "k.A.", "n/a", "-", "", "NA", None, "1e3", "-2.5", "1'000'000", "ca. 5", "NaN"]
    got = values(spark, [(r,) for r in raw], "x string", clean.parse_numeric("x"))
    assert got == [1234.5, 0.0, 12.0, None, None, None, None, None, None, 1000.0, -2.5, 1e6, None, None]


def test_white_space_around_a_number_is_no_part_of_it(spark):
    raw = ["12\n", "\t12", "\r\n 1'2 \x0b\f", "1\n2", "12\u2028", "\n", "12\u00a0"]
    got = values(spark, [(r,) for r in raw], "x string", clean.parse_numeric("x"))
    assert got == [12.0, 12.0, 12.0, None, None, None, None]


def test_parse_integer_truncates_and_guards_range(spark):
    raw = ["1'975", "1987.0", "0", "-3.9", "99999999999", "abc", None]
    got = values(spark, [(r,) for r in raw], "x string", clean.parse_integer("x"))
    assert got == [1975, 1987, 0, -3, None, None, None]


def test_sentinel(spark):
    got = values(spark, [("0",), ("1960",), (None,)], "x string", clean.sentinel_to_null(clean.parse_integer("x")))
    assert got == [None, 1960, None]


def test_parse_date(spark):
    raw = ["2021-03-04", "2021/3/4", "2021-03-04 10:15", "2021-03-04 ", "04.03.2021", "", "2021-02-30",
           "2021-03/04", None, "2020-02-29", "2021-3-045", "2021-13-01", "2021-03-04T", "0000-01-01", "21-03-04"]
    got = values(spark, [(r,) for r in raw], "x string", clean.parse_date("x").cast("string"))
    assert got == ["2021-03-04", "2021-03-04", "2021-03-04", "2021-03-04", None, None, None, None, None, "2020-02-29",
                   "2021-03-04", None, "2021-03-04", "0000-01-01", None]


def test_outcome_and_labels(spark):
    raw = [0.0, 0.25, 1.0, 1.5, 25.0, -0.5, float("nan"), None, -1.0, float("inf")]
    rows = [(r,) for r in raw]
    assert values(spark, rows, "x double", clean.binarize_outcome("x")) == [0, 1, 1, 2, 25, 0, None, None, -1, None]
    assert values(spark, rows, "x double", clean.label_levels("x")) == [
        "Pass", "Fail", "Fail", None, None, "Pass", None, None, None, None]


def test_combine_flags_three_valued(spark):
    rows = [("TRUE", None), ("F", None), ("False", "false"), ("ja", "T"), ("1", "0"), (None, None), (" true ", "F")]
    got = values(spark, rows, "a string, b string", clean.combine_flags("a", "b"))
    assert got == [True, None, False, True, None, None, True]


def test_recode_exact_match(spark):
    mapping = {"Brotgetreide": "breadCereals", "Ölsaaten": "oilseeds"}
    raw = ["Brotgetreide", "brotgetreide", "Brotgetreide ", "Ölsaaten", "Ölsaaten", None, "Hanf"]
    got = values(spark, [(r,) for r in raw], "x string", clean.recode_values("x", mapping))
    assert got == ["breadCereals", None, None, "oilseeds", None, None, None]


def test_share_of_total_ieee(spark):
    rows = [(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 0.0), (5.0, None), (1.0, 4.0)]
    got = values(spark, rows, "x double, t double", clean.share_of_total("x", "t"))
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2])
    assert got[3] is None and got[4] is None and got[5] == 25.0


def test_clean_text(spark):
    got = values(spark, [(" a ",), ("",), ("NA",), ("  ",), (None,), ("N A",)], "x string", clean.clean_text("x"))
    assert got == ["a", None, None, None, None, "N A"]


def test_composite_key_writes_missing_parts(spark):
    rows = [(1001, 2020), (None, 2020), (10000000, None)]
    got = values(spark, rows, "id bigint, y int", composite_key("id", "y"))
    assert got == ["1001_2020", "NA_2020", "10000000_NA"]


def test_hash_vectors(spark):
    rows = [("1001_2020",), ("1001",), (None,)]
    got = values(spark, rows, "m string", pseudonym("m", TEST_KEY))
    assert got[0] == ("4b8c0e4c865f2d7914d654750fb88a311f72c616b4c584bb2d5065f2135da544"
                      "a3e4ebe61a6f8a1d2a511cbf78196203417149d7ecb6b95ef8a4d02dd7e56e35")
    assert got[1] == ("6c7477664186a07e8fe6b05773a71501f73bf124222fc436db6a46e5c964d344"
                      "5354ab4fafe0bc2598180fd6fdcd9a1e5cb32ce97a6d59f39189c5edbc4c7575")
    assert got[2] is None


def test_hash_matches_python_hmac_on_unicode(spark):
    msgs = ["BE-0001_2020", "Zürich_2021", "x" * 5000]
    got = values(spark, [(m,) for m in msgs], "m string", pseudonym("m", TEST_KEY))
    assert got == [hmac.new(TEST_KEY.encode(), m.encode(), hashlib.blake2b).hexdigest() for m in msgs]


def test_empty_key_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        pseudonym("m", "")
    with pytest.raises(ValueError):
        resolve_secret("")
    key_file = tmp_path / "key.env"
    key_file.write_text("\nsecond line\n")
    with pytest.raises(ValueError):
        resolve_secret(secret_file=str(key_file))
    key_file.write_text("first-line-key\nother\n")
    assert resolve_secret(secret_file=str(key_file)) == "first-line-key"


def test_key_not_in_plan(spark):
    df = spark.createDataFrame([("1001_2020",)], "m string").select(pseudonym("m", TEST_KEY).alias("h"))
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="extended")
    assert TEST_KEY not in out.getvalue()
    assert "ArrowEvalPython" in out.getvalue() and "BatchEvalPython" not in out.getvalue()
