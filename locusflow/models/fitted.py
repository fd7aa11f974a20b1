"""Save, load and apply the three fitted classifiers for encoded samples as a single unit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from locusflow.functions.literals import create_local_dataframe
from locusflow.models.knn import NeighbourClassifier
from locusflow.models.logistic import LogisticModel
from locusflow.models.tree import Tree
from locusflow.operators.encoding import Vocabulary
from locusflow.schema import class_column
from locusflow.sources.saved import Outputs


@dataclass(frozen=True)
class FittedClassifiers:
    """A decision tree, a logistic regression, and the training ``patterns`` and ``k`` for k-NN."""

    vocabulary: Vocabulary
    classes: tuple[str, str]
    tree: Tree
    logistic: LogisticModel
    patterns: DataFrame
    k: int

    def save(self, outputs: Outputs) -> None:
        """Write ``tree_nodes``, ``logistic_coefficients`` and ``knn_patterns``.

        Also write ``classifier_setup``: one row with the rank-ordered vocabulary, classes and k.
        """
        spark = outputs.spark
        outputs.save("tree_nodes", self.tree.node_table(spark))
        outputs.save("logistic_coefficients", self.logistic.coefficient_table(spark))
        outputs.save("knn_patterns", self.patterns)
        setup = [(self.vocabulary.alleles, self.classes, self.k)]
        ddl = "vocabulary array<string>, classes array<string>, k int"
        outputs.save("classifier_setup", create_local_dataframe(spark, setup, ddl))

    @classmethod
    def load(cls, outputs: Outputs) -> "FittedClassifiers":
        """Load the classifiers written by ``save``, without refitting or reading the raw table."""
        setup = outputs.read("classifier_setup").first()
        common_args = Vocabulary(tuple(setup.vocabulary)), tuple(setup.classes)
        tree = Tree.from_node_table(outputs.read("tree_nodes"), *common_args)
        logistic = LogisticModel.from_coefficient_table(
            outputs.read("logistic_coefficients"), *common_args
        )
        return cls(*common_args, tree, logistic, outputs.read("knn_patterns"), setup.k)

    def predict(self, encoded: DataFrame) -> DataFrame:
        """Add each method's score columns and ``<method>_descent`` to the encoded samples."""
        probability_column = class_column("p", self.classes[1])
        vote_columns = {
            f"votes{y}": class_column("votes", name)
            for y, name in enumerate(self.classes)
        }
        knn = NeighbourClassifier(self.classes, [self.k], len(self.vocabulary))
        methods = {
            "tree": (self.tree.predict, {probability_column: probability_column}),
            "knn": (lambda df: knn.predict(df, self.patterns), vote_columns),
            "logistic": (
                self.logistic.predict,
                {probability_column: probability_column},
            ),
        }
        for method, (predict, score_columns) in methods.items():
            output_columns = {**score_columns, "predicted_descent": "descent"}
            alias_exprs = (
                f"{column} AS {method}_{name}"
                for column, name in output_columns.items()
            )
            encoded = predict(encoded).selectExpr(*encoded.columns, *alias_exprs)
        return encoded
