"""RFM feature vectors and the scaler fitted on them.

The scaler divides each feature by its sample standard deviation without
subtracting the mean. Fitting collects three numbers to the driver; the
scaling itself is a column expression.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["Recency", "Frequency", "Monetary"]
STD_COLUMNS = ["StdRecency", "StdFrequency", "StdMonetary"]
SCALED_COLUMNS = ["ScaledRecency", "ScaledFrequency", "ScaledMonetary"]


def feature_vectors(profile: DataFrame) -> DataFrame:
    """CustomerID and features = [Recency, Frequency, Monetary] as doubles."""
    return profile.select(
        "CustomerID",
        F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"),
    )


def scaler_stats(profile: DataFrame) -> DataFrame:
    """One row: the sample standard deviation of each feature.

    A constant feature gives 0; fewer than two customers give NULL.
    """
    return profile.agg(
        *[F.stddev_samp(F.col(f).cast("double")).alias(s) for f, s in zip(FEATURES, STD_COLUMNS)]
    )


def fit_scaler(profile: DataFrame) -> tuple:
    """The three deviations, in feature order (None where undefined)."""
    row = scaler_stats(profile).first()
    return tuple(row[s] for s in STD_COLUMNS)


def scale_features(profile: DataFrame, stds: tuple) -> DataFrame:
    """Divide each feature by its deviation; a 0 or missing deviation gives 0."""
    scaled = []
    for f, s, std in zip(FEATURES, SCALED_COLUMNS, stds):
        if std is None or not std > 0:
            scaled.append(F.lit(0.0).alias(s))
        else:
            scaled.append((F.col(f).cast("double") / F.lit(float(std))).alias(s))
    return profile.select("CustomerID", *scaled)
