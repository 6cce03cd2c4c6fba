"""Recency, frequency and monetary (RFM) profile per customer.

One grouped aggregation over the clean lines. Aggregation is partial on
the map side, so a customer holding a large share of all lines still
reaches the shuffle as one partial row per task. The distinct invoice
count is planned by Spark as a two-step aggregation keyed first by
(customer, invoice), which spreads a heavy customer over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custseg.functions.times import utc_day
from custseg.schemas import PROFILE_COLUMNS, REFERENCE_DATE

# An amount as a decimal: 18 digits before the point and 10 after it.
SPEND_TYPE = "decimal(28,10)"


def recency(reference_date: str = REFERENCE_DATE, time: str = "InvoiceDateTimestamp") -> Column:
    """Days from the latest purchase date to ``reference_date``.

    Time of day is ignored; a purchase after the reference date gives a
    negative value.
    """
    last_day = utc_day(F.max(time))
    return F.datediff(F.lit(reference_date).cast("date"), last_day).cast("int")


def frequency() -> Column:
    """Number of distinct non-NULL invoice numbers (exact text)."""
    return F.count_distinct("InvoiceNo").cast("long")


def spend_sums(amount: str = "TotalPrice") -> list[Column]:
    """Two sums of an amount that can be added up further: Spend, exact, and Excess.

    Sums of doubles depend on the order of the rows. Decimals don't, so that a
    customer's spend is the same however the lines are partitioned. Only an
    amount of 10^18 or more, which no decimal holds, is left to Excess.
    """
    exact = F.col(amount).try_cast(SPEND_TYPE)
    excess = F.when(exact.isNull(), F.col(amount))
    return [F.sum(exact).alias("Spend"), F.sum(excess).alias("Excess")]


def monetary(sums: list[Column] | None = None) -> Column:
    """Sum of line totals; repeated lines count each time."""
    spend, excess = sums or spend_sums()
    return F.coalesce(spend.cast("double") + excess, spend.cast("double"), excess)


def rfm_profile(clean: DataFrame, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """One row per customer with at least one clean line."""
    return clean.groupBy("CustomerID").agg(
        recency(reference_date).alias("Recency"),
        frequency().alias("Frequency"),
        monetary().alias("Monetary"),
    )


def customer_recency(clean: DataFrame, reference_date: str = REFERENCE_DATE) -> DataFrame:
    return clean.groupBy("CustomerID").agg(recency(reference_date).alias("Recency"))


def customer_frequency(clean: DataFrame) -> DataFrame:
    return clean.groupBy("CustomerID").agg(frequency().alias("Frequency"))


def customer_monetary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("CustomerID").agg(monetary().alias("Monetary"))


def top_customers(profile: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest spenders; ties go to the smaller CustomerID."""
    return (
        profile.select(*PROFILE_COLUMNS)
        .orderBy(F.col("Monetary").desc(), F.col("CustomerID").asc())
        .limit(n)
    )


def invoice_totals(clean: DataFrame, time: str = "InvoiceDateTimestamp") -> DataFrame:
    """Partial profiles: one row per customer and invoice number (NULL is one of them).

    They can be merged with those of other lines (:func:`merge_totals`), and
    give the same profile as the lines themselves (:func:`profile_of_totals`).
    """
    return clean.groupBy("CustomerID", "InvoiceNo").agg(F.max(time).alias("LastPurchase"), *spend_sums())


def merge_totals(totals: DataFrame, more: DataFrame) -> DataFrame:
    """Partial profiles of the lines of both; the same invoice in both becomes one row."""
    sums = [F.sum("Spend").cast("decimal(38,10)").alias("Spend"), F.sum("Excess").alias("Excess")]
    return totals.unionByName(more).groupBy("CustomerID", "InvoiceNo").agg(F.max("LastPurchase").alias("LastPurchase"), *sums)


def profile_of_totals(totals: DataFrame, reference_date: str = REFERENCE_DATE) -> DataFrame:
    """The profile of the lines behind partial profiles (one row per customer and invoice)."""
    return totals.groupBy("CustomerID").agg(
        recency(reference_date, "LastPurchase").alias("Recency"),
        F.count("InvoiceNo").alias("Frequency"),
        monetary([F.sum("Spend"), F.sum("Excess")]).alias("Monetary"),
    )
