"""Fixed schemas and constants shared by the batch and stream jobs."""

from pyspark.sql import types as T

# Invoice export columns, in file order. Fields bind by position.
INVOICE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.IntegerType()),
        T.StructField("Country", T.StringType()),
    ]
)

# The same columns as text; used to read exports before strict typing.
INVOICE_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in INVOICE_COLUMNS]
)

# Day-first wall-clock layout of InvoiceDate in the exports.
INVOICE_TIME_FORMAT = "d/M/yyyy H:mm"

# Default reference date for recency.
REFERENCE_DATE = "2011-12-10"

PROFILE_COLUMNS = ["CustomerID", "Recency", "Frequency", "Monetary"]

# Order message value: one JSON object with these members.
ORDER_COLUMNS = ["CustomerID", "InvoiceNo", "Quantity", "UnitPrice", "Country", "InvoiceDate"]

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.IntegerType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("Country", T.StringType()),
        T.StructField("InvoiceDate", T.StringType()),
    ]
)

# Columns of a message as delivered by the broker (Kafka source layout).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


# Segment labels shown on the dashboard, by segment id.
SEGMENT_NAMES = {
    0: "Churn Risk",
    1: "Loyal / Frequent",
    2: "New / Promising",
    3: "High Value VIP",
    -1: "Unclassified",
}
# Label of any other segment id.
UNKNOWN_SEGMENT = "Unknown"
# Segment id given to a customer without a segment.
NO_SEGMENT = -1

# Lookup form defaults: the customer asked about when the box is empty, and
# the order value used when it is empty, not a number or zero.
DEFAULT_LOOKUP_CUSTOMER = 12345
DEFAULT_ORDER_VALUE = 150.0

# Clustering defaults.
K_SEGMENTS = 4
KMEANS_SEED = 1
