"""Feature stages of the pollution classifier.

The eleven features are the ten numeric telemetry values and the grid cell,
indexed by descending frequency. Both stages keep invalid input instead of
failing: a NULL measure becomes NaN, and a NULL or unseen cell gets one extra
index (the number of known cells), so every row can be scored.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Features, in model order: ten telemetry values, then the cell index.
NUMERIC_FEATURES = [
    "timestep_time",
    "vehicle_speed",
    "vehicle_x",
    "vehicle_y",
    "vehicle_CO",
    "vehicle_CO2",
    "vehicle_HC",
    "vehicle_PMx",
    "vehicle_noise",
    "vehicle_waiting",
]
CELL_INDEX = "cell_index"
FEATURES = NUMERIC_FEATURES + [CELL_INDEX]


def cell_indexer(input_col: str = "location_id", output_col: str = CELL_INDEX) -> StringIndexer:
    """Index cells by descending frequency, ties by ascending text; unseen or NULL cells keep one extra index."""
    return StringIndexer(
        inputCol=input_col,
        outputCol=output_col,
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    )


def assembler(features: list[str] | None = None, output_col: str = "features") -> VectorAssembler:
    """Assemble the features into one vector; NULL values become NaN."""
    return VectorAssembler(inputCols=features or FEATURES, outputCol=output_col, handleInvalid="keep")


def cell_frequencies(df: DataFrame, indexer: StringIndexerModel, input_col: str = "location_id") -> DataFrame:
    """Every known cell with its row count and its index in ``indexer``."""
    counts = df.filter(F.col(input_col).isNotNull()).groupBy(input_col).agg(F.count(F.lit(1)).alias("frequency"))
    return indexer.transform(counts).select(
        input_col, "frequency", F.col(indexer.getOutputCol()).cast("int").alias(CELL_INDEX)
    )


def feature_vectors(df: DataFrame, indexer: StringIndexerModel) -> DataFrame:
    """Add ``features`` (a vector) to labelled telemetry."""
    return assembler().transform(indexer.transform(df))


def features_as_array(vectors: DataFrame, col: str = "features") -> DataFrame:
    """Replace the feature vector with an array of doubles (for storage and SQL)."""
    return vectors.withColumn(col, vector_to_array(F.col(col)))


def complete_rows(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Rows without a NULL among the numeric features (training drops incomplete rows)."""
    return df.dropna(how="any", subset=features or NUMERIC_FEATURES)


def row_draw(df: DataFrame, seed: int) -> Column:
    """A number in [0, 1) for each row, from a seeded hash of all its columns.

    Unlike ``rand``, it doesn't depend on how files are split into tasks; equal rows draw alike.
    """
    buckets = 1_000_000
    return F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(buckets)) / F.lit(float(buckets))


def keyed_split(
    df: DataFrame,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 1712,
    key: str = "vehicle_id",
    out: str = "split",
) -> DataFrame:
    """Tag each row ``train`` or ``test`` by a seeded hash of ``key``.

    All rows of a key fall on one side, and the assignment does not depend
    on partitioning or row order (unlike a row-level random split), so a
    vehicle never leaks from training into testing.
    """
    share = float(weights[0]) / float(sum(weights))
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)) / F.lit(float(buckets))
    return df.withColumn(out, F.when(u < F.lit(share), F.lit("train")).otherwise(F.lit("test")))


def split(
    df: DataFrame,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 1712,
    keys: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Training and test parts: by a seeded hash of the whole row, or of ``keys``.

    With ``keys`` every key value falls on one side and the assignment does
    not depend on partitioning; without, different rows are drawn independently.
    """
    share = float(weights[0]) / float(sum(weights))
    if keys:
        keyed = df if len(keys) == 1 else df.withColumn("_split_key", F.to_json(F.struct(*keys)))
        tagged = keyed_split(keyed, weights, seed, keys[0] if len(keys) == 1 else "_split_key", "_side")
        train = tagged.filter(F.col("_side") == "train").drop("_side", "_split_key")
        test = tagged.filter(F.col("_side") == "test").drop("_side", "_split_key")
        return train, test
    drawn = df.withColumn("_u", row_draw(df, seed))
    return drawn.filter(F.col("_u") < F.lit(share)).drop("_u"), drawn.filter(F.col("_u") >= F.lit(share)).drop("_u")
