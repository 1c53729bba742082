"""MLlib linear models over categorical features, such as ``carrier=ACME``.

Features are hashed into a fixed-size vector, so model size doesn't grow with the data and unseen
values need no special handling.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName, as_column
from claimflow.functions.text import strip
from claimflow.sources.warehouse import Warehouse

NUM_FEATURES = 1 << 15


def categorical_feature(name: str, value: ColumnOrName) -> Column:
    """Build a ``name=VALUE`` token from the trimmed, uppercased value, or null if the value is null."""
    return F.concat(F.lit(f"{name}="), F.upper(strip(as_column(value).cast("string"))))


def with_features(examples: DataFrame) -> DataFrame:
    """Hash each row's ``facts`` tokens into a ``features`` vector column."""
    return HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="facts", outputCol="features"
    ).transform(examples)


def train_and_reload(
    warehouse: Warehouse, name: str, estimator: Estimator, examples: DataFrame
) -> Model:
    """Fit a model, save it as the next version of ``models/<name>``, and return the reloaded model."""
    model = estimator.fit(with_features(examples))
    version = warehouse.export(f"models/{name}", model.save)
    return type(model).load(version.path)
