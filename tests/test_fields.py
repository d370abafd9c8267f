"""Field parsers and record decoders on small hand-made records, odd ones included."""

from pyspark.sql import functions as F

from riverbed.functions.fields import plain_decimal, plain_int, split_fields, utc_date, utc_timestamp
from riverbed.operators import records
from riverbed.operators.records import BOOK_FIELDS, CUSTOMER_FIELDS

# Customer lines made up for the test, dirty on purpose (short, long, quoted, padded, mistyped).
CUSTOMER_LINES = [
    "1,Ana,Ito,34,Pilot",
    "2,Bo,Lee,41,",
    "3,Cy,Ng",
    "4,Di,Oz,29,Nurse,extra",
    "5,Ed,Wu,abc,Pilot",
    '6,"Fa,y",Xu,52,Actor',
    "7,Gi,Yo,23,Nurse,,",
    "8,Hu,Zo, 45,Pilot",
    "",
    None,
    '9,"a""b",c,+45,x',
    " 10 , x , y , 78 , N ",
    "11,Ké,Ωμ,-45,pilot ",
    "12,Big,Int,2147483648,X",
]


def lines_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, value STRING")


def test_decode_csv_by_position(spark):
    out = {r["id"]: r for r in records.decode_csv(lines_df(spark, CUSTOMER_LINES), CUSTOMER_FIELDS, keep=("id",)).collect()}
    assert tuple(out[0])[1:] == (1, "Ana", "Ito", 34, "Pilot")
    assert tuple(out[1])[1:] == (2, "Bo", "Lee", 41, None)
    assert tuple(out[2])[1:] == (3, "Cy", "Ng", None, None)
    assert tuple(out[3])[1:] == (4, "Di", "Oz", 29, "Nurse")
    assert tuple(out[4])[1:] == (5, "Ed", "Wu", None, "Pilot")
    assert tuple(out[5])[1:] == (6, "Fa,y", "Xu", 52, "Actor")
    assert tuple(out[6])[1:] == (7, "Gi", "Yo", 23, "Nurse")
    assert tuple(out[7])[1:] == (8, "Hu", "Zo", None, "Pilot")
    assert tuple(out[8])[1:] == (None,) * 5
    assert tuple(out[9])[1:] == (None,) * 5
    assert tuple(out[10])[1:] == (9, 'a"b', "c", 45, "x")
    assert tuple(out[11])[1:] == (None, " x ", " y ", None, " N ")
    assert tuple(out[12])[1:] == (11, "Ké", "Ωμ", -45, "pilot ")
    assert out[13]["age"] is None


def test_validate_csv_status(spark):
    out = {
        r["id"]: r
        for r in records.validate_csv(lines_df(spark, CUSTOMER_LINES), CUSTOMER_FIELDS, ("custid",), keep=("id",)).collect()
    }
    valid = {i for i, r in out.items() if r["status"] == "valid"}
    assert valid == {0, 1, 5, 10, 12}
    assert out[3]["custid"] is None and out[3]["raw"] == "4,Di,Oz,29,Nurse,extra"
    assert out[9]["raw"] is None and out[9]["status"] == "malformed"


def test_customer_outcome_order(spark):
    vals = ["1,a,b,2,c", None, "", "1,a,b", "x1,a,b,2,c", "1,a,b,2.0,c", "1,a,b,,c", ",a,b,2,c"]
    got = [r["outcome"] for r in records.customer_outcome(lines_df(spark, vals)).collect()]
    assert got == ["valid", "null_value", "empty_value", "wrong_field_count", "bad_custid", "bad_age", "valid", "bad_custid"]


def test_line_fields_drop_trailing_empty(spark):
    out = records.line_fields(lines_df(spark, CUSTOMER_LINES), keep=("id",)).collect()
    got = {r["id"]: (r["custid"], r["age"], r["profession"]) for r in out}
    assert got == {
        0: ("1", "34", "Pilot"),
        4: ("5", "abc", "Pilot"),
        6: ("7", "23", "Nurse"),
        7: ("8", " 45", "Pilot"),
        10: ("9", "+45", "x"),
        11: (" 10 ", " 78 ", " N "),
        12: ("11", "-45", "pilot "),
        13: ("12", "2147483648", "X"),
    }


def test_positional_fields(spark):
    out = {r["id"]: tuple(r)[1:] for r in records.positional_fields(lines_df(spark, CUSTOMER_LINES), keep=("id",)).collect()}
    assert out[1] == ("2", "Bo", "41")
    assert out[2] == ("3", "Cy", None)
    assert out[5] == ("6", '"Fa', "Xu")
    assert out[8] == ("", None, None)
    assert out[9] == (None, None, None)


def test_json_array_and_object_messages(spark):
    df = spark.createDataFrame([("k", "2,Bo,Lee,41,"), (None, ""), ("n", None), ("q", '6,"Fa,y",Xu,52,Actor')], "key STRING, value STRING")
    arrays = [tuple(r) for r in records.json_array_messages(df).collect()]
    assert arrays == [("k", '["2","Bo","Lee","41",""]'), (None, '[""]'), ("n", None), ("q", '["6","\\"Fa","y\\"","Xu","52","Actor"]')]
    objects = [tuple(r) for r in records.json_object_messages(df).collect()]
    assert objects[0] == ("k", '{"custid":2,"firstname":"Bo","lastname":"Lee","age":41}')
    assert objects[1] == (None, "{}") and objects[2] == ("n", "{}")
    assert objects[3][1] == '{"custid":6,"firstname":"Fa,y","lastname":"Xu","age":52,"profession":"Actor"}'


# Book messages made up for the test, including broken and mistyped JSON.
BOOK_LINES = [
    '{"title":"A","author":"P","year_written":1865,"edition":"E1","price":12.7}',
    '{"title":"B","author":"Q","year_written":1900,"edition":"E1","price":5}',
    '{"price": 25.0, "edition":"E2", "year_written":1901, "author":"R", "title":"C"}',
    '{"title":"D, vol 2","year_written":1999,"isbn":"x"}',
    '{"title":"E","year_written":"old","price":3.5}',
    "not json",
    '{"title":"T","author":"x","year_wr',
    '{"title":5,"author":true,"year_written":"1999","price":null}',
    '{"title":"Es \\"q\\" ü","edition":" pocket "}',
    "",
    None,
    "[1,2]",
]


def test_decode_json_types(spark):
    out = {r["id"]: tuple(r)[1:] for r in records.decode_json(lines_df(spark, BOOK_LINES), BOOK_FIELDS, keep=("id",)).collect()}
    assert out[0] == ("A", "P", 1865, "E1", 12.7)
    assert out[1] == ("B", "Q", 1900, "E1", 5.0)
    assert out[2] == ("C", "R", 1901, "E2", 25.0)
    assert out[3] == ("D, vol 2", None, 1999, None, None)
    assert out[4] == ("E", None, None, None, 3.5)
    for i in (5, 6, 9, 10, 11):
        assert out[i] == (None,) * 5
    assert out[7] == (None, None, None, None, None)
    assert out[8] == ('Es "q" ü', None, None, " pocket ", None)


def test_validate_json(spark):
    out = {r["id"]: r for r in records.validate_json(lines_df(spark, BOOK_LINES), BOOK_FIELDS, keep=("id",)).collect()}
    valid = {i for i, r in out.items() if r["status"] == "valid"}
    assert valid == {0, 1, 2, 3, 8}
    assert out[4]["title"] is None and out[4]["raw"].startswith('{"title":"E"')


def test_strict_numbers_and_times(spark):
    df = spark.createDataFrame(
        [("+45", "12.345", "2026-03-04 14:18:55"), (" 45", "1,234.50", "2026-03-04T14:18:55Z"),
         ("045", "-0.005", "2026/03/04 14:18:55"), ("99999999999", "N/A", "2026-13-04 14:18:55"),
         ("4.5", "", ""), (None, ".5", "2026-03-04T14:18:55.1Z")],
        "i STRING, d STRING, t STRING",
    )
    got = df.select(
        plain_int(F.col("i")).alias("i"), plain_decimal(F.col("d")).alias("d"), utc_timestamp(F.col("t")).alias("t")
    ).collect()
    assert [r["i"] for r in got] == [45, None, 45, None, None, None]
    assert [str(r["d"]) if r["d"] is not None else None for r in got] == ["12.35", None, "-0.01", None, None, "0.50"]
    assert [r["t"].isoformat() if r["t"] else None for r in got] == [
        "2026-03-04T14:18:55", "2026-03-04T14:18:55", None, None, None, None,
    ]


def test_utc_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2026-03-05 02:00:00",)], "t STRING").select(utc_timestamp(F.col("t")).alias("ts"))
        assert str(df.select(utc_date(F.col("ts"))).first()[0]) == "2026-03-05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_split_fields_keeps_empty(spark):
    df = spark.createDataFrame([("a,,b,",)], "v STRING")
    assert df.select(split_fields("v")).first()[0] == ["a", "", "b", ""]
    assert df.select(split_fields("v", drop_trailing_empty=True)).first()[0] == ["a", "", "b"]
