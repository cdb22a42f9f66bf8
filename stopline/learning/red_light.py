"""A red-light classifier trained on human labels.

The fixed thresholds misclassify amber as red, and miss dim lights and all lights in grayscale
images. A shallow decision tree over the RGB channels and their ratios can separate these cases.
"""

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stopline.sources.workspace import materialize

RGB_COLUMNS = ("red", "green", "blue")
TREE_DEPTH = 5
# A minimum leaf size makes the tree robust to occasional label noise.
MIN_LEAF_COLORS = 5
# The tree samples candidate splits per partition, so partition the examples deterministically.
EXAMPLE_PARTITIONS = 8


def predict_red(lights: DataFrame, labels: DataFrame, train_before: date) -> DataFrame:
    """Return the rule-based result and the model prediction for each sampled light.

    Training uses only labels for images captured before `train_before`; lights in later images
    are marked `held_out`. Falls back to the rule-based result if there are no training labels.
    """
    lights = materialize(
        lights.withColumn("held_out", col("captured_at") >= train_before)
    )
    train_df = _build_training_examples(lights.filter(~col("held_out")), labels)
    if train_df.isEmpty():
        predictions = lights.withColumn("prediction", col("is_red"))
    else:
        model = DecisionTreeClassifier(
            weightCol="votes",
            maxDepth=TREE_DEPTH,
            minInstancesPerNode=MIN_LEAF_COLORS,
            seed=0,
        ).fit(_assemble_features(train_df))
        predictions = model.transform(_assemble_features(lights))
    return predictions.select(
        "image_id",
        "det_index",
        col("is_red").alias("rule_red"),
        "held_out",
        col("prediction").cast("boolean").alias("predicted_red"),
    )


def _build_training_examples(lights: DataFrame, labels: DataFrame) -> DataFrame:
    """Count votes per color and label, giving at most two rows for each of the 2^24 colors."""
    label_col = col("shows_red").cast("double").alias("label")
    votes = (
        labels.dropna(subset="shows_red")
        .groupBy("image_id", "det_index", label_col)
        .count()
    )
    return materialize(
        lights.join(votes, ["image_id", "det_index"])
        .groupBy(*RGB_COLUMNS, "label")
        .agg(F.sum("count").alias("votes"))
        .repartition(EXAMPLE_PARTITIONS, *RGB_COLUMNS)
        .sortWithinPartitions(*RGB_COLUMNS, "label")
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    ratios = {
        f"{name}_to_red": (col(name) + 1) / (col("red") + 1) for name in RGB_COLUMNS[1:]
    }
    assembler = VectorAssembler(inputCols=[*RGB_COLUMNS, *ratios], outputCol="features")
    return assembler.transform(df.withColumns(ratios))
