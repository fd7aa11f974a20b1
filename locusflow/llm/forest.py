"""Random forest training with MLlib, exported as plain SQL expressions for inference."""

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from locusflow.storage.scratch import scratch_path


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int,
    depth: int,
    seed: int = 1,
) -> list[str]:
    """Fit a random forest and return one SQL expression per tree.

    Each expression evaluates to the fraction of positive examples in the row's leaf. ``features``
    must be non-null numeric columns, and ``label`` must be 0.0 or 1.0, with both classes present.
    """
    spark = train_df.sparkSession
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    classifier = RandomForestClassifier(
        labelCol=label, numTrees=trees, maxDepth=depth, seed=seed
    )
    # Saving the model is the public way to access its nodes. The depth bounds how many we collect.
    path = scratch_path(spark, "forest")
    classifier.fit(assembled_df).save(path)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{path}/data").collect()
    }

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.impurityStats[1] / max(sum(node.impurityStats), 1)!r}D"
        [threshold] = node.split.leftCategoriesOrThreshold
        branches = f"{node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)}"
        return f"if({features[node.split.featureIndex]} <= {threshold!r}D, {branches})"

    return [node_to_sql(tree_id, 0) for tree_id in range(trees)]
