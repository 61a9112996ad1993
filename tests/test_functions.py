import datetime

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from worklens.functions import (
    calendar_fields,
    clean_whitespace,
    days_spent,
    has_lock_phrase,
    lenient_integer,
    normalize_text,
    percent_label,
    round2,
    serial_to_timestamp,
    signed_days,
)


def _eval(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_normalize_text_examples(spark):
    cases = {
        "Delivery 820235055 is incomplete": "delivery is incomplete",
        "Invoice-Error_123": "invoice error",
        "D245 issue": "issue",
        "Status: DB09": "status",
        "AGG3858_Problem": "problem",
        "Facturación": "facturaci n",
        "12345": "",
        "": "",
        "a\u00a0b\u200bc\ufeffd": "a b c d",
        "  Ticket 9 IS currently  being-processed ": "ticket is currently being processed",
        None: None,
    }
    got = _eval(spark, normalize_text, list(cases))
    assert got == list(cases.values())


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_normalize_text_is_idempotent_and_clean(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    once = df.select(normalize_text("x").alias("y"))
    rows = once.select("y", normalize_text("y").alias("z")).collect()
    for y, z in rows:
        assert y == z
        assert all(ch == " " or "a" <= ch <= "z" for ch in y)
        assert "  " not in y and y == y.strip()


def test_clean_whitespace_and_lock_phrase(spark):
    assert _eval(spark, clean_whitespace, ["a\u200bb", " X\u00a0\u00a0Y "]) == ["a b", "x y"]
    texts = ["Object 5 is currently\u00a0being processed by WFLOCK01",
             "Ticket 9 IS currently  being-processed", None, "is currently being processed"]
    assert _eval(spark, lambda c: has_lock_phrase(c), texts) == [True, False, False, True]


def test_lenient_integer(spark):
    values = ["1042", "01042", "1042.0", " 1042 ", "1e3", "+7", "n/a", "12D", "12F", "NaN", "",
              None, "1042.5", "0x1p3", "Infinity", "99999999999999999999"]
    expected = [1042, 1042, 1042, 1042, 1000, 7, None, None, None, None, None, None, None, None,
                None, None]
    assert _eval(spark, lenient_integer, values) == expected


def test_round2_and_label(spark):
    got = _eval(spark, lambda c: round2(c), [3.125, 9.375, 1.015, 0.125, 2.675], "double")
    assert got == [3.12, 9.38, 1.01, 0.12, 2.68]
    labels = _eval(spark, lambda c: percent_label(round2(c)), [50.0, 100 / 3, 0.0, 12.5], "double")
    assert labels == ["50.0%", "33.33%", "0.0%", "12.5%"]


def test_serial_dates(spark):
    df = spark.createDataFrame([(45870.75, 45869.2), (45656.0, None), (0.5, 1.0), (None, 3.0)],
                               "s double, t double")
    fields = calendar_fields(serial_to_timestamp("s"))
    rows = df.select(serial_to_timestamp("s").alias("ts"), *[v.alias(k) for k, v in fields.items()],
                     signed_days("s", "t").alias("lag")).collect()
    assert rows[0]["ts"] == datetime.datetime(2025, 8, 1, 18, 0)
    assert (rows[1]["year"], rows[1]["month"], rows[1]["month_name"], rows[1]["week"]) == (
        2024, 12, "December", 1)
    assert rows[2]["ts"] is None and rows[3]["ts"] is None
    assert rows[0]["lag"] == 1 and rows[1]["lag"] is None and rows[2]["lag"] == -1


def test_days_spent_clamps(spark):
    df = spark.createDataFrame([(1.0, 3.9), (5.0, 2.0), (1.0, None), (None, 4.0)], "s double, e double")
    assert [r[0] for r in df.select(days_spent("s", "e")).collect()] == [2, 0, 0, 0]


def test_normalize_text_takes_any_number_of_numbers(spark):
    # A made-up log dump: numbers only, but for its ends.
    dump = "start " + "12 a3 " * 50_000 + "end"
    assert spark.createDataFrame([(dump,)], "t string").select(normalize_text("t")).first()[0] == "start end"


def test_plant_numbers_keep_all_digits(spark):
    from worklens.functions import lenient_integer
    texts = ["9007199254740993", "1042\t", "\u00a01042\n", "1042.0", "1e3", "1042.5", "12D", "", None, "99999999999999999999"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(lenient_integer("t")).collect()]
    assert got == [9007199254740993, 1042, 1042, 1042, 1000, None, None, None, None, None]


def test_derived_fields_of_text_and_timestamp_dates(spark):
    from worklens.operators.prepare import derived_fields
    df = spark.sql("select '2025-03-10 06:00:00' start_serial, timestamp_ntz '2025-03-12 05:00:00' ticket_serial")
    assert derived_fields(df).first().days_since_ticket == -2
