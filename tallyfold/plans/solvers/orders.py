"""Generates the order in which each sampling scheme visits the rows of a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.draws import SEED, random_index
from tallyfold.operators.sampling import with_random_positions
from tallyfold.operators.sizing import spread
from tallyfold.sources.inputs import read_input

__all__ = ["epoch_visit_order"]


def generate_sampling_orders(
    df: DataFrame, id_column: str, epochs: int, seed: int
) -> DataFrame:
    """Return the id sampled at each `position` of each `epoch` under the 'sg', 'rr' and 'flipflop' schemes."""
    num_rows = df.count()
    ids = spread(df.select(id_column))
    epoch = F.col("epoch")
    position = F.col("position")
    is_flipflop = F.col("scheme") == "flipflop"
    exploded_epochs = F.explode(F.sequence(F.lit(1), F.lit(epochs)))

    ids_to_permute = ids.withColumn(
        "scheme", F.explode(F.lit(["rr", "flipflop"]))
    ).withColumn("epoch", exploded_epochs)
    ids_to_permute = ids_to_permute.filter(~is_flipflop | (epoch % 2 == 1))
    forward = F.struct(epoch, position)
    reverse = F.struct(
        (epoch + 1).alias("epoch"), (num_rows + 1 - position).alias("position")
    )
    visits = F.when(
        is_flipflop & (epoch < epochs), F.array(forward, reverse)
    ).otherwise(F.array(forward))
    permuted = with_random_positions(
        ids_to_permute, ["scheme", "epoch"], id_column, num_rows, seed
    )

    # Sampling with replacement needs a row index; any permutation provides one, so reuse the first 'rr' epoch.
    indexed_ids = permuted.filter(~is_flipflop & (epoch == 1)).select(
        position.alias("slot"), id_column
    )
    sampled_indices = (
        df.sparkSession.range(1, num_rows + 1)
        .select(
            F.lit("sg").alias("scheme"),
            exploded_epochs.alias("epoch"),
            F.col("id").alias("position"),
        )
        .withColumn(
            "slot", random_index(max(num_rows, 1), seed, "sg", epoch, position) + 1
        )
    )
    sampled_ids = sampled_indices.join(indexed_ids, "slot").drop("slot")
    return sampled_ids.unionByName(
        permuted.select("scheme", F.inline(visits), id_column)
    )


def epoch_visit_order(
    spark: SparkSession, data_dir: str, seed: int = SEED, epochs: int = 4
) -> DataFrame:
    """Return one global sampling order over all examples for each scheme and epoch."""
    return generate_sampling_orders(
        read_input(spark, data_dir, "radar_returns"), "example_id", epochs, seed
    )
