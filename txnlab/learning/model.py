"""The classifier model, with persistence and inference helpers."""

import base64
import dataclasses
from collections.abc import Mapping, Sequence
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.labels import LABELS
from txnlab.functions.prompts import CHATML, ChatTemplate
from txnlab.functions.values import constant_array
from txnlab.learning.encodings import CARD_FIELDS, FeatureEncoding
from txnlab.learning.softmax import predict_classes, weights_of
from txnlab.operators.examples import with_prompt
from txnlab.sources import filesystem

# Cap the number of weights because they are broadcast. This limit corresponds to 128 MB.
MAX_WEIGHTS = 2**24

# Weights are serialised as little-endian doubles, in bucket order.
_WEIGHT_DTYPE = "<f8"


@dataclasses.dataclass(frozen=True, eq=False)
class Classifier:
    """Softmax regression over hashed features, with everything needed for inference.

    ``weights`` has a row for each of the sorted ``buckets`` seen so far and a column per label.
    ``template`` is the chat template of the training texts, for models that read prompts.
    """

    encoding: FeatureEncoding
    labels: Sequence
    buckets: np.ndarray
    weights: np.ndarray
    template: ChatTemplate = CHATML

    def __post_init__(self):
        if self.encoding.n_buckets * len(self.labels) > MAX_WEIGHTS:
            raise ValueError(f"buckets times labels must not exceed {MAX_WEIGHTS}")

    @classmethod
    def untrained(
        cls,
        encoding: FeatureEncoding = CARD_FIELDS,
        labels: Sequence = LABELS,
        template: ChatTemplate = CHATML,
    ) -> Self:
        """Create an untrained model, which predicts the first label for every row."""
        empty_params = np.zeros(0, np.int64), np.zeros((0, len(labels)))
        return cls(encoding, list(labels), *empty_params, template)

    @property
    def reads_prompts(self) -> bool:
        """Whether the model takes chat prompts as input rather than raw columns."""
        return "prompt" in self.encoding.inputs

    def weights_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return the weights for ``buckets``, with zeros for unseen buckets."""
        return weights_of(buckets, self.buckets, self.weights)

    def with_weights(self, buckets: np.ndarray, weights: np.ndarray) -> Self:
        """Return a copy with ``weights`` upserted for ``buckets``, which must be distinct."""
        merged_buckets = np.union1d(self.buckets, buckets)
        merged_weights = self.weights_of(merged_buckets)
        merged_weights[np.searchsorted(merged_buckets, buckets)] = weights
        return dataclasses.replace(self, buckets=merged_buckets, weights=merged_weights)

    def changed_since(self, base: Self) -> Self:
        """Return a copy with only the buckets added or changed since ``base``.

        Use :meth:`with_weights` to merge them back.
        """
        is_changed = (self.weights != base.weights_of(self.buckets)).any(axis=1)
        is_changed |= ~np.isin(self.buckets, base.buckets)
        buckets = self.buckets[is_changed]
        weights = self.weights[is_changed]
        return dataclasses.replace(self, buckets=buckets, weights=weights)

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add each row's most likely label. Needs no shuffle and supports streaming DataFrames."""
        return predict_with_models(df, {output_col: self})

    def best_label(self, spark: SparkSession, features: Column) -> Column:
        """Return the most likely label for ``features`` produced by this model's encoding."""
        broadcast_model = spark.sparkContext.broadcast((self.buckets, self.weights))

        @F.arrow_udf("int")
        def predict_batch(batch: pa.Array) -> pa.Array:
            return predict_classes(batch, *broadcast_model.value)

        return F.get(constant_array(*self.labels), predict_batch(features))

    def to_json(self) -> dict[str, Any]:
        """Serialise the model losslessly to a JSON-compatible dict."""
        return {
            "encoding": dataclasses.asdict(self.encoding),
            "template": dataclasses.asdict(self.template),
            "labels": list(self.labels),
            "buckets": self.buckets.tolist(),
            "weights": base64.b64encode(
                self.weights.astype(_WEIGHT_DTYPE).tobytes()
            ).decode(),
        }

    @classmethod
    def from_json(cls, payload: Mapping[str, Any]) -> Self:
        """Deserialise a model from the output of :meth:`to_json`."""
        labels = payload["labels"]
        buckets = np.array(payload["buckets"], np.int64)
        weights = np.frombuffer(base64.b64decode(payload["weights"]), _WEIGHT_DTYPE)
        encoding = FeatureEncoding(**payload["encoding"])
        template = (
            ChatTemplate(**payload["template"]) if "template" in payload else CHATML
        )
        return cls(
            encoding,
            labels,
            buckets,
            weights.reshape(len(buckets), len(labels)),
            template,
        )


def predict_with_models(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Add one prediction column per named model, encoding the features only once.

    If the models read prompts and ``df`` has no ``prompt`` column, prompts are rendered with the
    models' template.
    """
    first, *rest = models.values()
    if any(
        model.encoding != first.encoding or model.template != first.template
        for model in rest
    ):
        raise ValueError("the models must share one encoding and one template")
    if first.reads_prompts and "prompt" not in df.columns:
        return predict_with_models(with_prompt(df, first.template), models).drop(
            "prompt"
        )
    spark = df.sparkSession
    features = F.col("features")
    predictions = {
        name: model.best_label(spark, features) for name, model in models.items()
    }
    return first.encoding.with_features(df).withColumns(predictions).drop("features")


def save_model(spark: SparkSession, model: Classifier, folder: str) -> None:
    """Save a model together with its feature encoding, chat template and label order."""
    filesystem.write_json(spark, _get_model_path(folder), model.to_json())


def find_model(spark: SparkSession, folder: str) -> Classifier | None:
    """Load the model in ``folder``, or return ``None`` if it is missing or partially written."""
    payload = filesystem.read_json(spark, _get_model_path(folder))
    return Classifier.from_json(payload) if payload else None


def load_model(spark: SparkSession, folder: str) -> Classifier:
    """Load the model in ``folder``. Its encoding is executed as SQL, so load only trusted models."""
    model = find_model(spark, folder)
    if model is None:
        raise FileNotFoundError(f"there is no model at {folder}; train one first")
    return model


def _get_model_path(folder: str) -> str:
    return f"{folder}/model.json"
