"""Values that look nearly right are not read, and exact ties round up. All values are made up."""

import pytest
from pyspark.sql import functions as F

from custseg.functions.times import event_time, invoice_time
from custseg.operators.orders import decode_orders
from custseg.operators.serving import platform_kpis


def test_times_match_as_a_whole(spark):
    invoices = ["1/12/2010 8:26", "001/12/2010 8:26", "1/12/2010 008:26", "1/12/+12010 8:26"]
    rows = spark.createDataFrame([(text,) for text in invoices], "t string").select(invoice_time("t").isNotNull()).collect()
    assert [row[0] for row in rows] == [True, False, False, False]
    rows = spark.createDataFrame([("2011-12-10T08:00",), ("2011-12-10T08:00\n",)], "t string").select(event_time("t").isNotNull()).collect()
    assert [row[0] for row in rows] == [True, False]


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ('{"CustomerID":1,"InvoiceNo":"5","UnitPrice":2.5}', (1, "5", 2.5)),
        ('{"CustomerID":1,"InvoiceNo":5,"UnitPrice":"NaN"}', (1, None, None)),
        ('{"CustomerID":1} and more', (None, None, None)),
        ('{"CustomerID":1}{"CustomerID":2}', (None, None, None)),
        ("{'CustomerID':1}", (None, None, None)),
        ('{"CustomerID":1,"UnitPrice":NaN}', (None, None, None)),
    ],
)
def test_orders_are_read_strictly(spark, value, expected):
    message = spark.range(1).select(F.lit(value).cast("binary").alias("value"))
    row = decode_orders(message).first()
    assert (row["CustomerID"], row["InvoiceNo"], row["UnitPrice"]) == expected


def test_lifetime_value_rounds_ties_up(spark):
    summary = spark.createDataFrame([(7, 82.72), (7, 334.33)], "TotalCustomers long, AvgMonetary double")
    assert platform_kpis(summary).first()["AvgCLV"] == 208.53
