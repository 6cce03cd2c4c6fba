"""The dashboard's questions, answered from the profile and segment tables."""

from pyspark.sql import DataFrame, SparkSession

from custseg.operators import serving
from custseg.plans.profiling import RFM_PROFILE_SQL, rfm_profile
from custseg.plans.segmentation import CURRENT_SEGMENTS_SQL, SEGMENT_NAME_SQL, current_segments
from custseg.sources.catalog import read_table


def segmented_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.segmented_profiles(rfm_profile(spark, data_dir), current_segments(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.segment_summary(segmented_profiles(spark, data_dir))


def platform_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.platform_kpis(segment_summary(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.segment_distribution(segment_summary(spark, data_dir))


def lookup_customer(
    spark: SparkSession,
    data_dir: str,
    customer_id: int | None = None,
    order_value: float | None = None,
) -> DataFrame:
    """One lookup, with the form's defaults (customer 12345, value 150)."""
    return serving.lookup_customer(spark, current_segments(spark, data_dir), customer_id, order_value)


def lookup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request in ``lookup_requests`` answered in one batch."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return serving.lookup_customers(requests, current_segments(spark, data_dir))


# DuckDB statements of the dashboard reports (test oracles). Means of
# integers are rounded exactly: sign(s) * ((200 |s| + n) // (2 n)) / 100.

SEGMENTED_PROFILES_SQL = f"""
SELECT p.CustomerID, p.Recency, p.Frequency, p.Monetary, s.SegmentID
FROM ({RFM_PROFILE_SQL}) p JOIN ({CURRENT_SEGMENTS_SQL}) s USING (CustomerID)
"""

SEGMENT_SUMMARY_SQL = f"""
SELECT SegmentID, count(*) AS TotalCustomers,
  sign(sum(Recency)) * ((200 * abs(sum(Recency)) + count(*)) // (2 * count(*))) / 100.0 AS AvgRecency,
  sign(sum(Frequency)) * ((200 * abs(sum(Frequency)) + count(*)) // (2 * count(*))) / 100.0 AS AvgFrequency,
  round(avg(Monetary), 2) AS AvgMonetary,
  {SEGMENT_NAME_SQL} AS Description
FROM ({SEGMENTED_PROFILES_SQL}) GROUP BY SegmentID ORDER BY SegmentID
"""

PLATFORM_KPIS_SQL = f"""
SELECT coalesce(sum(TotalCustomers), 0) AS TotalCustomers,
       round(sum(AvgMonetary * TotalCustomers) / sum(TotalCustomers), 2) AS AvgCLV
FROM ({SEGMENT_SUMMARY_SQL})
"""

SEGMENT_DISTRIBUTION_SQL = f"""
SELECT SegmentID, 'Cluster ' || SegmentID AS Label, TotalCustomers AS Customers,
       TotalCustomers / sum(TotalCustomers) OVER () AS Share, AvgMonetary
FROM ({SEGMENT_SUMMARY_SQL})
"""

ORDER_VALUE_SQL = """
CASE WHEN order_value IS NULL OR isnan(order_value) OR order_value = 0 THEN CAST(150.0 AS DOUBLE)
     ELSE round(order_value, 2) END
"""

LOOKUP_CUSTOMERS_SQL = f"""
SELECT request_id, CustomerID, NewOrderValue, SegmentID, {SEGMENT_NAME_SQL} AS SegmentDescription
FROM (
  SELECT r.request_id, r.CustomerID, r.NewOrderValue, coalesce(s.SegmentID, -1) AS SegmentID
  FROM (SELECT request_id, coalesce(customer_id, 12345) AS CustomerID,
               {ORDER_VALUE_SQL} AS NewOrderValue FROM lookup_requests) r
  LEFT JOIN ({CURRENT_SEGMENTS_SQL}) s USING (CustomerID))
"""

LOOKUP_DEFAULT_CUSTOMER_SQL = f"""
SELECT 12345 AS CustomerID, CAST(150.0 AS DOUBLE) AS NewOrderValue, SegmentID, {SEGMENT_NAME_SQL} AS SegmentDescription
FROM (SELECT coalesce((SELECT SegmentID FROM ({CURRENT_SEGMENTS_SQL}) WHERE CustomerID = 12345), -1)
      AS SegmentID)
"""
