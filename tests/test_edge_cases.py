"""Edge cases of applying changes, classifying bad records and deriving times."""

import datetime as dt
import json
import uuid

import pytest

from tests.records import ORDERS, ORDERS_DDL, ORDERS_TOPIC, envelope, records, row
from tidemark.functions import date_parts, decode_utf8, op_label, utc_date
from tidemark.operators import state as st
from tidemark.operators.parse import classify, parse_changes, parse_mixed
from tidemark.operators.records import route_by_table
from tidemark.operators.rewrite import include_tables
from tidemark.operators.state import batch_counts
from tidemark.spec import TableSpec


def reasons(spark, values, spec=ORDERS):
    recs = records(spark, values)
    got = classify(parse_changes(recs, spec), spec).orderBy("offset").select("failure_reason").collect()
    return [r[0] for r in got]


def test_quarantine_reasons_in_test_order(spark):
    bad_type = envelope("u", 1, 5).replace('"quantity": 1', '"quantity": "x"')
    no_id = json.dumps({"payload": {"op": "u", "after": {"status": "PAID"}, "source": {"lsn": 1}}})
    values = [
        None,  # tombstone
        "{oops",
        "",
        "null",
        "[1]",
        bad_type,
        json.dumps({"payload": None}),
        envelope("t", 1, 5),
        json.dumps({"payload": {"op": "u", "after": None}}),
        json.dumps({"payload": {"op": "d", "before": None}}),
        no_id,
        envelope("c", 1, 5),
        b"\xff\xfe not utf-8",
    ]
    assert reasons(spark, values) == [
        "tombstone",
        "malformed",
        "malformed",
        "malformed",
        "malformed",
        "malformed",
        "unknown_op",
        "unknown_op",
        "missing_image",
        "missing_image",
        "null_key",
        None,
        "malformed",
    ]


def test_wrong_type_nulls_one_field_and_keeps_the_rest(spark):
    bad_type = envelope("u", 1, 5, status="KEPT").replace('"quantity": 1', '"quantity": "x"')
    ev = parse_changes(records(spark, [bad_type]), ORDERS).first()
    assert ev["after"]["quantity"] is None and ev["after"]["status"] == "KEPT" and ev["cdc_op"] == "u"


def test_undeclared_field_is_dropped_until_declared_then_added(spark):
    wide = TableSpec.from_ddl("orders", ORDERS_DDL + ", coupon_code STRING")
    value = envelope("u", 1, 20, image=row(1, coupon_code="SAVE5"))
    narrow_ev = parse_changes(records(spark, [value]), ORDERS).first()
    assert "coupon_code" not in narrow_ev["after"].asDict()
    stored = spark.createDataFrame([(2, "OLD", 5)], "id BIGINT, status STRING, _cdc_lsn BIGINT")
    out = st.apply_changes(stored, parse_changes(records(spark, [value]), wide), wide)
    got = {r["id"]: r for r in out.collect()}
    assert got[1]["coupon_code"] == "SAVE5" and got[2]["coupon_code"] is None
    assert out.columns[: len(wide.row_fields)] == wide.row_fields


def test_routing_matches_topics_exactly(spark):
    recs = records(spark, ["{}"], topic="dbserver1.public.orders_archive").unionByName(
        records(spark, ["{}"], topic="dbserver1.inventory.orders")
    )
    assert route_by_table(recs, {ORDERS_TOPIC: ORDERS}).count() == 0
    assert route_by_table(records(spark, ["{}"]), {ORDERS_TOPIC: ORDERS}).first()["table_name"] == "orders"


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_utc_dates_do_not_depend_on_the_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1704067199999,), (1704067200000,), (None,)], "ms BIGINT")
        got = df.select(utc_date("ms").alias("d"), *date_parts("ms")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got[0]["d"] == dt.date(2023, 12, 31) and (got[0]["year"], got[0]["month"], got[0]["day"]) == (2023, 12, 31)
    assert got[1]["d"] == dt.date(2024, 1, 1)
    assert got[2]["d"] is None and got[2]["year"] is None


def test_op_labels_are_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([(c,) for c in ["c", "u", "d", "r", "C", " c", "t", None]], "op STRING")
    got = [r[0] for r in df.select(op_label("op")).collect()]
    assert got == ["INSERT", "UPDATE", "DELETE", "SNAPSHOT", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_decoding_replaces_invalid_utf8_like_python(spark):
    samples = [b"ab\xffcd\xe2\x82", b"\xf0\x9f\x98", "ok é ✓".encode(), b"", None]
    df = spark.createDataFrame([(s,) for s in samples], "v BINARY")
    got = [r[0] for r in df.select(decode_utf8("v")).collect()]
    assert got == [None if s is None else s.decode("utf-8", "replace") for s in samples]


def test_decimal_text_round_trips(spark):
    from tidemark.functions import decimal_text, parse_decimal

    df = spark.createDataFrame([("12.5",), ("12.50",), ("111",), ("-3.25",), ("1e3",), ("abc",), (None,)], "p STRING")
    out = df.select(parse_decimal("p").alias("d")).select("d", decimal_text("d").alias("t"))
    got = [(r.d, r.t) for r in out.collect()]
    assert [t for _, t in got] == ["12.50", "12.50", "111.00", "-3.25", None, None, None]
    back = out.select(parse_decimal("t").alias("d2"), "d").collect()
    assert all(r.d2 == r.d for r in back)


def test_epoch_millis_round_trip(spark):
    from tidemark.functions import epoch_millis, event_time

    df = spark.createDataFrame([(1772409863102,), (0,), (-1,), (None,)], "ms BIGINT")
    got = df.select("ms", epoch_millis(event_time("ms")).alias("back")).collect()
    assert all(r.ms == r.back for r in got)


def test_encoding_a_change_log_decodes_back_to_it(spark):
    from tidemark.operators.rewrite import encode_changes

    # A made-up change log with nulls, padding and non-ASCII text.
    log = spark.createDataFrame(
        [
            (1, 7, 3, 2, "19.90", " Paid", 1704067200300, 1704153600300, "u", 10, 1704153600300),
            (2, None, None, None, None, "ÉTÉ ✓", None, None, "c", None, None),
            (13, 1, 1, 1, "0.01", "", 1, 2, "r", 0, 5),
        ],
        "id BIGINT, customer_id BIGINT, product_id BIGINT, quantity INT, total_price STRING, status STRING, "
        "created_at BIGINT, updated_at BIGINT, op STRING, lsn BIGINT, ts_ms BIGINT",
    )
    encoded = encode_changes(log, ORDERS)
    assert sorted(r.partition for r in encoded.collect()) == [1, 1, 2]
    recs = encoded.selectExpr(
        "topic", "partition", "id AS offset", "CAST(NULL AS TIMESTAMP) AS timestamp", "key_json AS key", "value"
    )
    back = parse_changes(recs, ORDERS).selectExpr("after.*", "cdc_op AS op", "src_lsn AS lsn", "cdc_ts_ms AS ts_ms")
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0
    keys = {r.id: bytes(r.key_json).decode() for r in encoded.collect()}
    assert keys[13] == '{"id":13}'


def test_text_fields_hold_only_json_strings_and_records_end_after_the_object(spark):
    # Records damaged on purpose: a number, an object and a boolean as text, then text after the record.
    text = envelope("c", 1, 10)
    wrong = [envelope("c", 2, 11, status=5), envelope("c", 3, 12, status={"a": 1}), envelope("c", 4, 13, status=True)]
    values = [text + " \n", *wrong, text + " {}", text + "x", text + text, text + "}"]
    events = classify(parse_changes(records(spark, values), ORDERS), ORDERS).orderBy("offset").collect()
    assert [e.failure_reason for e in events] == [None] + ["malformed"] * 7
    after = [e.after and (e.after.id, e.after.status) for e in events]
    assert after == [(1, "PAID"), (2, None), (3, None), (4, None), None, None, None, None]


def test_a_value_must_be_one_json_object_and_nothing_else(spark):
    good = envelope("c", 1, 5)
    flat = json.dumps({"payload": {"id": 1, "name": "Lamp", "__op": "c", "__lsn": 5}})  # made up for the test
    products = TableSpec.from_ddl("products", "id BIGINT, name STRING", wire_format="flat")
    around = [" \n{}\t ", '{},"x":1', "{0}{0}", "{0},{0}", "{}}}", "{}]", "{} x", '{0}],"list":[{0}', '{0}],"r":[{0}', '{},{{"_mark":1}}]}}', "[{}]"]
    for value, spec in ((good, ORDERS), (flat, products)):
        recs = records(spark, [a.format(value) for a in around], topic=spec.topic())
        got = [r[0] for r in classify(parse_changes(recs, spec), spec).orderBy("offset").select("failure_reason").collect()]
        assert got == [None] + ["malformed"] * (len(around) - 1)
        mixed = parse_mixed(recs, {spec.topic(): spec, "other": ORDERS}).orderBy("offset")
        assert [r.failure_reason for r in mixed.collect()] == got
    assert include_tables(records(spark, [a.format(good) for a in around]), ["public.orders"]).count() == 1


def test_counts_use_the_whole_key(spark):
    spec = TableSpec.from_ddl("lines", "order_id BIGINT, line BIGINT", keys=("order_id", "line"))
    values = [envelope("c", 0, 5, image={"order_id": 1, "line": n}) for n in (1, 2, 3, 3)]
    values.append(envelope("d", 0, 6, image={"order_id": 1, "line": 2}))
    counts = batch_counts(parse_changes(records(spark, values, topic=spec.topic()), spec), spec).first()
    assert tuple(counts) == (5, 3, 1)
