"""Save and load models. A saved model is a folder containing a ``model.json`` model card."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.models.forest import Forest
from tallycast.models.linear import LinearModel
from tallycast.models.trees import BoostedTrees
from tallycast.storage import filesystem

Model = BoostedTrees | Forest | LinearModel

_MODEL_CLASSES = {
    model_cls.kind: model_cls for model_cls in (BoostedTrees, Forest, LinearModel)
}


def model_card_path(folder: str) -> str:
    """Return the path of the model card, which stores the kind, features, settings and metrics."""
    return f"{folder}/model.json"


def save_model(spark: SparkSession, model: Model, folder: str, **metadata) -> None:
    """Save or overwrite a model, adding ``metadata`` such as metrics to its model card."""
    # Clear the card first so that an interrupted overwrite cannot be loaded as a valid model.
    filesystem.write_json(spark, model_card_path(folder), {})
    card = {"kind": model.kind, "features": model.features, "settings": model.settings}
    filesystem.write_json(
        spark, model_card_path(folder), card | model.write(spark, folder) | metadata
    )


def load_model(
    spark: SparkSession, folder: str, known_features: Sequence[str] | None
) -> Model:
    """Load a saved model, checking that it uses only ``known_features`` if they are given."""
    path = model_card_path(folder)
    card = filesystem.read_json(spark, path) if filesystem.exists(spark, path) else {}
    if not card:
        raise FileNotFoundError(
            f"There is no saved model at {folder}; train one first."
        )
    unknown = [
        name
        for name in card["features"]
        if known_features and name not in known_features
    ]
    if unknown:
        raise ValueError(f"The model at {folder} uses the unknown features {unknown}.")
    return _MODEL_CLASSES[card["kind"]].read(spark, folder, card)


def save_and_verify(model: Model, folder: str, df: DataFrame) -> None:
    """Save and reload a model, then verify that its predictions on ``df`` are identical."""
    save_model(df.sparkSession, model, folder)
    loaded_model = load_model(df.sparkSession, folder, df.columns)
    predictions_df = loaded_model.predict(model.predict(df, "_before"), "_after")
    if n_changed := predictions_df.filter(
        ~F.col("_before").eqNullSafe(F.col("_after"))
    ).count():
        raise RuntimeError(
            f"The model saved at {folder} changes {n_changed} forecasts."
        )
