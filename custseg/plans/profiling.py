"""RFM profile reports over the clean invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from custseg.operators import rfm
from custseg.plans.cleaning import CLEAN_LINES_SQL, clean_invoice_lines
from custseg.schemas import REFERENCE_DATE


def rfm_profile(
    spark: SparkSession, data_dir: str, reference_date: str = REFERENCE_DATE
) -> DataFrame:
    return rfm.rfm_profile(clean_invoice_lines(spark, data_dir), reference_date)


def customer_recency(
    spark: SparkSession, data_dir: str, reference_date: str = REFERENCE_DATE
) -> DataFrame:
    return rfm.customer_recency(clean_invoice_lines(spark, data_dir), reference_date)


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.customer_frequency(clean_invoice_lines(spark, data_dir))


def customer_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.customer_monetary(clean_invoice_lines(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return rfm.top_customers(rfm_profile(spark, data_dir), n)


# DuckDB statements of the profile reports (test oracles).

RFM_PROFILE_SQL = f"""
SELECT CustomerID,
       CAST(DATE '2011-12-10' - CAST(max(InvoiceDateTimestamp) AS DATE) AS INTEGER) AS Recency,
       count(DISTINCT InvoiceNo) AS Frequency,
       sum(TotalPrice) AS Monetary
FROM ({CLEAN_LINES_SQL}) GROUP BY CustomerID
"""

CUSTOMER_RECENCY_SQL = f"SELECT CustomerID, Recency FROM ({RFM_PROFILE_SQL})"
CUSTOMER_FREQUENCY_SQL = f"SELECT CustomerID, Frequency FROM ({RFM_PROFILE_SQL})"
CUSTOMER_MONETARY_SQL = f"SELECT CustomerID, Monetary FROM ({RFM_PROFILE_SQL})"
TOP_CUSTOMERS_SQL = f"SELECT * FROM ({RFM_PROFILE_SQL}) ORDER BY Monetary DESC, CustomerID LIMIT 5"
