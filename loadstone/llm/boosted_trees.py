"""Gradient-boosted trees trained with Spark ML and evaluated as SQL expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, exp, lit, when

from loadstone.session import materialize_with_metrics, create_scratch_dir

NUM_TREES = 12
MAX_DEPTH = 3
STEP_SIZE = 0.3
MIN_EXAMPLES_PER_LEAF = 5


def fit_probability(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a classifier and return an expression for the probability that ``label_col`` is true.

    The training sample must be bounded in size and contain no nulls. The probability is a constant
    0 or 1 if the sample has only one class, and 0 if it is empty.
    """
    train_df, metrics = materialize_with_metrics(train_df, positive=count_if(label_col))
    if metrics["positive"] in (0, metrics["rows"]):
        return lit(float(metrics["positive"] > 0))
    df = VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
        train_df
    )
    model = GBTClassifier(
        maxIter=NUM_TREES,
        maxDepth=MAX_DEPTH,
        stepSize=STEP_SIZE,
        minInstancesPerNode=MIN_EXAMPLES_PER_LEAF,
        seed=0,
    ).fit(df.select("features", col(label_col).cast("double").alias("label")))
    return 1 / (1 + exp(-2 * margin(train_df.sparkSession, model, feature_cols)))


def margin(
    spark: SparkSession, model: GBTClassificationModel, feature_cols: Sequence[str]
) -> Column:
    """Return the weighted sum of the model's trees, each compiled to a nested ``CASE WHEN``.

    Scoring then needs no feature vectors or model object and runs entirely in generated code.
    The tree nodes are read from the saved model.
    """
    path = f"{create_scratch_dir(spark)}/model"
    model.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}

    def compile_node(tree_id: int, node_id: int = 0) -> Column:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return lit(node.prediction)
        (threshold,) = node.split.leftCategoriesOrThreshold
        goes_left = col(feature_cols[node.split.featureIndex]) <= threshold
        left = compile_node(tree_id, node.leftChild)
        right = compile_node(tree_id, node.rightChild)
        return when(goes_left, left).otherwise(right)

    return sum(
        compile_node(tree_id) * weight
        for tree_id, weight in enumerate(model.treeWeights)
    )
