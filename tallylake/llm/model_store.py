"""Persistence for fitted models, so that a model is trained once and scores every crawl consistently.

Models are written as JSON through Spark, to any file system the session can access. Loading a model never
executes code from the file.
"""

import json
from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from tallylake.llm.additive_model import AdditiveModel, Term
from tallylake.llm.toxicity import ChanceLaw, Lexicon, ToxicityModel
from tallylake.llm.tree_model import TreeModel
from tallylake.sources.inputs import from_records

Model = AdditiveModel | ToxicityModel | TreeModel

_SERIALIZABLE_CLASSES = {
    cls.__name__: cls
    for cls in (AdditiveModel, Term, ToxicityModel, Lexicon, ChanceLaw, TreeModel)
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a quality, toxicity or main-text model to a new directory. Fails if the path already exists."""
    from_records(
        spark, [{"value": json.dumps(model, default=_as_record)}], "value string"
    ).write.text(path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`. It reproduces the original model's scores exactly."""
    lines = spark.read.text(path).take(2)
    model = (
        json.loads(lines[0].value, object_hook=_from_record)
        if len(lines) == 1
        else None
    )
    if not isinstance(model, Model):
        raise ValueError(f"{path} does not hold one model")
    return model


def _as_record(obj) -> dict:
    if isinstance(obj, np.ndarray):
        return {
            "kind": "array",
            "dtype": obj.dtype.name,
            "shape": obj.shape,
            "values": obj.ravel().tolist(),
        }
    return {"kind": type(obj).__name__} | {
        field.name: getattr(obj, field.name) for field in fields(obj)
    }


def _from_record(record: dict):
    kind = record.pop("kind", None)
    if kind == "array":
        return np.array(record["values"], record["dtype"]).reshape(record["shape"])
    if kind not in _SERIALIZABLE_CLASSES:
        raise ValueError(f"No model has a part of the kind {kind!r}")
    return _SERIALIZABLE_CLASSES[kind](
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in record.items()
        }
    )
