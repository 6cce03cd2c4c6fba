"""Order messages: decoding, event times, encoding and enrichment."""

import os
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from custseg.operators import orders as ops
from custseg.operators.serving import lookup_customers
from custseg.plans import orders

SEGMENTS_DDL = "CustomerID INT, SegmentID INT"

# Invented order messages, including broken ones.
MESSAGES = [
    '{"CustomerID":1,"InvoiceNo":"INV-1","Quantity":2,"UnitPrice":10.5,"Country":"USA","InvoiceDate":"2025-12-01T10:15:30.123"}',
    '{"CustomerID":2,"InvoiceNo":"INV-2","Quantity":-3,"UnitPrice":4.0,"Country":"USA","InvoiceDate":"2025-12-01T10:16"}',
    '{"CustomerID":99,"InvoiceNo":"INV-3","Quantity":1,"UnitPrice":1.0,"Country":"USA","InvoiceDate":"2025-12-01T10:17:00"}',
    '{"InvoiceNo":"INV-4","Quantity":1,"UnitPrice":1.0}',
    "not json",
    '{"CustomerID":"1","InvoiceNo":"INV-6","Quantity":1,"UnitPrice":1.0}',
    '{"CustomerID":4,"InvoiceNo":"INV-7","UnitPrice":3.0,"Extra":true}',
    '{"CustomerID":5,"InvoiceNo":"INV-8","Quantity":"x","UnitPrice":3.0}',
    '{"CustomerID":1,"InvoiceNo":"INV-1","Quantity":2,"UnitPrice":10.5,"Country":"USA","InvoiceDate":"2025-12-01T10:15:30.123"}',
    '{"CustomerID":5,"InvoiceNo":"INV',
    None,
]


def _messages(spark):
    rows = [
        (None if m is None else bytearray(m.encode()), "orders", 0, i)
        for i, m in enumerate(MESSAGES)
    ]
    return spark.createDataFrame(rows, "value BINARY, topic STRING, partition INT, offset BIGINT")


def _segments(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (4, 0), (5, 2)], SEGMENTS_DDL)


def test_enrichment_keeps_identified_segmented_orders(spark):
    enriched = ops.enrich_orders(ops.identified_orders(ops.decode_orders(_messages(spark))), _segments(spark))
    got = sorted((r["CustomerID"], r["InvoiceNo"], r["TotalPrice"], r["SegmentID"]) for r in enriched.collect())
    assert got == [(1, "INV-1", 21.0, 1), (1, "INV-1", 21.0, 1), (2, "INV-2", -12.0, 0), (4, "INV-7", None, 0), (5, "INV-8", None, 2)]


def test_messages_are_decoded_once(spark):
    plan = ops.identified_orders(ops.decode_orders(_messages(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_only_complete_objects_are_decoded(spark):
    # Made up for the test: values that are one JSON object, and values that are not.
    objects = ["{}", ' \n{"CustomerID":1}\t', '{"CustomerID":1,"More":[{},null]}', '{"CustomerID":null}']
    others = [
        None, "", " ", "null", "1", '"{}"', "[]", "[{}]", "{", "{}{}", "{},{}", "{},null", "{},", "{} x", '{"CustomerID":1',
        '{"CustomerID":1,"CustomerID":2}', "{'CustomerID':1}", '{"CustomerID":NaN}', '{"CustomerID":1,}', "\ufeff{}", "\x0b{}",
    ]
    rows = [(k, None if value is None else bytearray(value.encode())) for k, value in enumerate(objects + others)]
    messages = spark.createDataFrame(rows, "offset BIGINT, value BINARY")
    decoded = messages.select("offset", ops.decoded_value().alias("order")).where("order is not null")
    assert sorted(row["offset"] for row in decoded.collect()) == list(range(len(objects)))
    orders = ops.decode_orders(messages, ["offset"]).collect()
    assert sorted((row["offset"], row["CustomerID"]) for row in orders) == [(k, 1 if k in (1, 2) else None) for k in range(len(rows))]


def test_left_enrichment_marks_unsegmented(spark):
    left = ops.enrich_orders(ops.identified_orders(ops.decode_orders(_messages(spark))), _segments(spark), "left")
    assert {r["InvoiceNo"]: r["SegmentID"] for r in left.collect()}["INV-3"] == -1


def test_rejects_partition_the_messages(spark):
    msgs = _messages(spark)
    rejects = {r["offset"]: r["Reason"] for r in ops.rejected_messages(msgs, _segments(spark)).collect()}
    assert rejects == {2: "unsegmented", 3: "no_customer", 4: "undecodable", 5: "no_customer", 9: "undecodable", 10: "undecodable"}


ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})?")


def _event_time(text):
    """Brute-force reading of the ISO order time (naive UTC datetime)."""
    m = ISO.fullmatch(text) if text is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), int((frac or "0").ljust(9, "0")[:6]))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def test_event_times_follow_the_rules(spark):
    texts = [
        "2011-12-10T10:15", "2011-12-10T10:15:30", "2011-12-10T10:15:30.1", "2011-12-10T10:15:30.123456789",
        "2011-12-10T10:15:30Z", "2011-12-10T10:15:30+01:00", "2011-12-10T00:15:30-02:30", "yesterday",
        "2011-12-10 10:15", "2011-12-10", "2011-02-30T10:15", " 2011-12-10T10:15", None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "InvoiceDate STRING")
    got = {r["InvoiceDate"]: r["EventTime"] for r in ops.with_event_time(df).collect()}
    for t in texts:
        assert got[t] == _event_time(t), t


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_event_times_of_test_messages(spark, data_root, folder):
    got = orders.order_event_times(spark, os.path.join(data_root, folder)).collect()
    assert got
    for r in got:
        assert r["EventTime"] == _event_time(r["InvoiceDate"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_encode_decode_round_trip(spark, data_root, folder, scratch):
    data_dir = os.path.join(data_root, folder)
    identified = orders.identified_orders(spark, data_dir)
    encoded = orders.encode_order_messages(spark, data_dir, path=f"{scratch}/messages")
    assert encoded.count() == identified.count()
    decoded = ops.decode_orders(encoded.select(F.col("value").cast("binary").alias("value")))
    assert decoded.exceptAll(identified).count() == 0
    assert identified.exceptAll(decoded).count() == 0
    keys = encoded.select(F.col("key"), ops.decoded_value().getField("CustomerID").cast("string").alias("id"))
    assert keys.where(F.col("key") != F.col("id")).count() == 0


def test_lookup_defaults(spark):
    requests = spark.createDataFrame(
        [(1, 1, 20.5), (2, 2, 0.0), (3, 99, -5.0), (4, None, None), (5, 1, float("nan")), (6, 2, 1.005)],
        "request_id BIGINT, customer_id INT, order_value DOUBLE",
    )
    got = {r["request_id"]: tuple(r)[1:] for r in lookup_customers(requests, _segments(spark)).collect()}
    assert got[1] == (1, 20.5, 1, "Loyal / Frequent")
    assert got[2] == (2, 150.0, 0, "Churn Risk")
    assert got[3] == (99, -5.0, -1, "Unclassified")
    assert got[4] == (12345, 150.0, -1, "Unclassified")
    assert got[5][1] == 150.0
    assert got[6][1] == 1.01
