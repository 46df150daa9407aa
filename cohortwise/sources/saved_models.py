"""Load saved models that use a linear model's term values as features, such as those shipped with the data."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.models.linear import LinearScoringModel
from cohortwise.models.network import Network
from cohortwise.models.outcome_model import CalibratedModel, ModelStore, OutcomeModel
from cohortwise.models.trees import TreeEnsemble
from cohortwise.sources.storage import exists, read_json, recover_table
from cohortwise.sources.tables import read_table, table_path

NETWORK_FILE = "network.json"


def load_linear_model(spark: SparkSession, data_dir: str) -> LinearScoringModel:
    return LinearScoringModel.from_table(
        _read_model_table(spark, data_dir, "linear_terms")
    )


def load_tree_model(
    spark: SparkSession, data_dir: str, linear_model: LinearScoringModel
) -> TreeEnsemble:
    """Load the tree ensemble, which splits on the term values of ``linear_model``."""
    return TreeEnsemble.from_table(
        _read_model_table(spark, data_dir, "tree_nodes"), linear_model.names
    )


def load_network(spark: SparkSession, folder: str) -> Network:
    """Load the neural network, whose inputs are the term values of the linear model in the same folder."""
    return Network(**read_json(spark, f"{folder}/{NETWORK_FILE}"))


def _read_model_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if not exists(spark, recover_table(spark, table_path(data_dir, name))):
        raise FileNotFoundError(
            f"There is no saved model at {table_path(data_dir, name)}. Fit and save one first."
        )
    return read_table(spark, data_dir, name)


def load_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> LinearScoringModel | OutcomeModel | CalibratedModel:
    """Load the best trained model from ``model_dir``, or the saved linear model if ``model_dir`` is not given."""
    return (
        ModelStore(spark, model_dir).load()
        if model_dir
        else load_linear_model(spark, data_dir)
    )
