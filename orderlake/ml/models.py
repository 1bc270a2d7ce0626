"""Scoring and persistence for fitted classifiers, each bundled with its preprocessor and alert threshold."""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit, struct

from orderlake.errors import SourceError
from orderlake.ml.forest import Forest
from orderlake.ml.gini import NODE
from orderlake.ml.preparation import Preparation
from orderlake.ml.trees import Tree, add_tree_predictions, sigmoid
from orderlake.operators.reshape import melt
from orderlake.sources.files import glob_paths, read_text, write_text
from orderlake.sources.warehouse import Warehouse

DEFAULT_THRESHOLD = 0.5
MODEL_FILE = "model.json"
MLLIB_MODELS = {
    model_cls.__name__: model_cls
    for model_cls in (LogisticRegressionModel, RandomForestClassificationModel)
}


@dataclass(frozen=True, kw_only=True)
class Model(ABC):
    """Base class for a fitted classifier with its training ``parameters`` and alert probability threshold.

    ``validation`` holds the metrics used to select them, if they were tuned.
    """

    preparation: Preparation
    parameters: dict[str, object]
    threshold: float = DEFAULT_THRESHOLD
    validation: dict[str, float] = field(default_factory=dict)

    @abstractmethod
    def score(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and the predicted ``probability`` of a bad review for each row."""

    @abstractmethod
    def _export(self, model_dir: Warehouse) -> dict:
        """Write any model-specific artifacts and return the fields to add to the model file."""

    def save(self, model_dir: Warehouse) -> None:
        """Save the model to ``model_dir`` so that :func:`load_model` can restore it."""
        payload = {
            "parameters": self.parameters,
            "threshold": self.threshold,
            "validation": self.validation,
            "preparation": self.preparation.export(model_dir),
            **self._export(model_dir),
        }
        write_text(model_dir.spark, model_dir.path(MODEL_FILE), json.dumps(payload))


def load_model(model_dir: Warehouse) -> Model:
    """Load the model in ``model_dir`` with its preprocessor and threshold. Raises ``SourceError`` if none exists."""
    if not glob_paths(model_dir.spark, model_dir.path(MODEL_FILE)):
        raise SourceError(f"No saved model in {model_dir.root}")
    payload = json.loads(read_text(model_dir.spark, model_dir.path(MODEL_FILE)))
    payload["preparation"] = Preparation.restore(payload["preparation"], model_dir)
    if "trees" in payload:
        payload["trees"] = [Tree(**tree) for tree in payload["trees"]]
        return BoostedModel(**payload)
    artifact_name = payload["classifier"]
    if "trunks" in payload:
        trunks = [
            np.array(list(map(tuple, trunk)), NODE) for trunk in payload.pop("trunks")
        ]
        payload["classifier"] = Forest(trunks, model_dir.read(artifact_name))
        return ForestModel(**payload)
    payload["classifier"] = MLLIB_MODELS[artifact_name.partition("-")[0]].load(
        model_dir.path(artifact_name)
    )
    return MLlibModel(**payload)


@dataclass(frozen=True, kw_only=True)
class MLlibModel(Model):
    """An MLlib classifier that uses the features built by :func:`with_feature_vector`."""

    classifier: Transformer

    def score(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        scored_df = self.classifier.transform(with_feature_vector(self.preparation, df))
        return scored_df.select(
            *keep_cols, vector_to_array("probability")[1].alias("probability")
        )

    def _export(self, model_dir: Warehouse) -> dict:
        artifact_name = f"{type(self.classifier).__name__}-{uuid.uuid4().hex}"
        self.classifier.save(model_dir.path(artifact_name))
        return {"classifier": artifact_name}


def with_feature_vector(preprocessor: Preparation, df: DataFrame) -> DataFrame:
    """Add a ``features`` vector of standardized numeric features followed by one-hot encoded categorical features."""
    numeric_cols = [name for name, scale in preprocessor.scales.items() if scale]
    category_sizes = {
        f"{name}_slot": encoding.width
        for name, encoding in preprocessor.encodings.items()
        if encoding.width
    }
    prepared_df = preprocessor.standardized(
        preprocessor.with_slots(df.withColumn("_row", struct("*")))
    )
    prepared_df = prepared_df.select(
        "_row",
        *numeric_cols,
        *(
            _with_category_size_metadata(index_col, size)
            for index_col, size in category_sizes.items()
        ),
    )
    one_hot_cols = [f"{index_col}_indicators" for index_col in category_sizes]
    if one_hot_cols:
        prepared_df = (
            OneHotEncoder(inputCols=list(category_sizes), outputCols=one_hot_cols)
            .fit(prepared_df)
            .transform(prepared_df)
        )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
    )
    return assembler.transform(prepared_df).select("_row.*", "features")


def _with_category_size_metadata(index_col: str, num_categories: int) -> Column:
    """Declare the category count in column metadata so the encoder can be fitted without scanning the data.

    Unseen values map to one extra index, which the encoder drops.
    """
    return coalesce(index_col, lit(num_categories)).alias(
        index_col,
        metadata={"ml_attr": {"type": "nominal", "num_vals": num_categories + 1}},
    )


@dataclass(frozen=True, kw_only=True)
class BoostedModel(Model):
    """Gradient-boosted trees over binned features.

    Trees depend only on the ordering of a numeric feature, so binning its imputed value is equivalent to binning
    its standardized value. Splitting on a single category index is equivalent to splitting on its one-hot indicator.
    """

    features: Sequence[str]
    trees: Sequence[Tree]

    def score(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        return self.preparation.with_slots(df).select(
            *keep_cols, self.probability().alias("probability")
        )

    def probability(self) -> Column:
        """Return the predicted probability of a bad review. Requires the category index (``*_slot``) columns."""
        binner = make_binner(self.preparation, self.features)
        trees = self.trees

        def predict(inputs: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    add_tree_predictions(np.zeros(len(inputs)), trees, binner(inputs))
                )
            )

        return arrow_udf(predict, "double")(
            build_tree_inputs(self.preparation, self.features)
        )

    def _export(self, model_dir: Warehouse) -> dict:
        return {
            "features": self.features,
            "trees": [asdict(tree) for tree in self.trees],
        }


@dataclass(frozen=True, kw_only=True)
class ForestModel(Model):
    """A random forest that uses the same bins and category indices as :class:`BoostedModel`."""

    features: Sequence[str]
    classifier: Forest

    def score(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        preprocessor = self.preparation
        inputs_df = preprocessor.with_slots(df).select(
            *keep_cols, build_tree_inputs(preprocessor, self.features).alias("_inputs")
        )
        return self.classifier.score(
            inputs_df,
            make_binner(preprocessor, self.features),
            preprocessor.class_weights(),
        )

    def _export(self, model_dir: Warehouse) -> dict:
        artifact_name = f"branches-{uuid.uuid4().hex}"
        model_dir.replace(artifact_name, self.classifier.branches)
        trunks = [trunk.tolist() for trunk in self.classifier.trunks]
        return {
            "features": self.features,
            "classifier": artifact_name,
            "trunks": trunks,
        }


def score_models(
    models: Mapping[str, BoostedModel], df: DataFrame, model_col: str, *keep_cols: str
) -> DataFrame:
    """Score rows in one pass with models that share a preprocessor, identifying each model in ``model_col``."""
    preprocessor, *others = (model.preparation for model in models.values())
    if any(other is not preprocessor for other in others):
        raise ValueError(
            "Models can be scored together only if they share their preparation."
        )
    probabilities = [model.probability().alias(name) for name, model in models.items()]
    return melt(
        preprocessor.with_slots(df).select(*keep_cols, *probabilities),
        keep_cols,
        list(models),
        model_col,
        "probability",
    )


def build_tree_inputs(preprocessor: Preparation, features: Sequence[str]) -> Column:
    """Build an array of each feature's imputed value or category index. Unseen categories get an extra last index."""
    encodings = preprocessor.encodings
    value_exprs = (
        (
            f"double(coalesce({name}_slot, {encodings[name].width}))"
            if name in encodings
            else preprocessor.filled(name)
        )
        for name in features
    )
    return expr(f"array({', '.join(value_exprs)})")


def get_bin_edges(preprocessor: Preparation, feature: str) -> Sequence[float]:
    """Return the upper edges of a feature's bins, excluding the last bin."""
    if feature in preprocessor.encodings:
        return range(preprocessor.encodings[feature].width)
    scale = preprocessor.scales[feature]
    return scale.edges if scale else []


def make_binner(
    preprocessor: Preparation, features: Sequence[str]
) -> Callable[[pa.Array], np.ndarray]:
    """Return an executor-side function that bins a :func:`build_tree_inputs` batch into a features-by-rows matrix."""
    edges = [np.array(get_bin_edges(preprocessor, name), float) for name in features]
    bin_dtype = np.min_scalar_type(max(map(len, edges)))

    def bin_inputs(inputs: pa.Array) -> np.ndarray:
        values = inputs.flatten().to_numpy().reshape(-1, len(edges)).T
        return np.array(
            [np.searchsorted(*pair) for pair in zip(edges, values)], bin_dtype
        )

    return bin_inputs
