"""Base classes for pipeline stages whose parameters and fitted state are dataclass fields.

Subclasses are standard ``pyspark.ml`` estimators and transformers: they can be used in a ``Pipeline``
alongside MLlib stages, and fitted stages are saved and loaded with it. State that grows with
the data, such as a vocabulary, is held in a DataFrame field and saved as Parquet.
"""

import dataclasses
import importlib
import json
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.util import JavaMLWritable, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame

from tabforge.runtime import map_concurrently, materialize
from tabforge.sources.files import exists, read_json, write_text

# MLlib reads a stage's class from this single-line JSON file when loading a pipeline.
_METADATA_PATH = "metadata/part-00000"


class Learner(Estimator):
    """An estimator declared as a dataclass."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class Stage(Transformer, MLReadable, MLWritable):
    """A transformer declared as a dataclass.

    Fields may hold JSON values, DataFrames, other stages and MLlib models, or lists of those.
    """

    def __post_init__(self) -> None:
        Transformer.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader()


@dataclasses.dataclass(eq=False)
class Chain(Stage):
    """Fitted stages applied in order and saved together with the settings used to fit them."""

    stages: list[Transformer]
    settings: dict[str, Any] = dataclasses.field(default_factory=dict)

    def find[S: Transformer](self, stage_class: type[S]) -> S:
        """Return the first stage of the given class, searching nested pipelines recursively."""
        return next(
            stage for stage in self._flattened() if isinstance(stage, stage_class)
        )

    def _flattened(self) -> Iterator[Transformer]:
        for stage in self.stages:
            yield from stage._flattened() if isinstance(stage, Chain) else [stage]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for stage in self.stages:
            dataset = stage.transform(dataset)
        return dataset


@dataclasses.dataclass(eq=False)
class ParallelEstimator(Learner):
    """Fits estimators concurrently into a :class:`Chain`. They must not depend on each other's output."""

    estimators: list[Estimator]

    def _fit(self, dataset: DataFrame) -> Chain:
        return Chain(
            map_concurrently(
                dataset.sparkSession, lambda stage: stage.fit(dataset), self.estimators
            )
        )


def fit_transform(
    df: DataFrame, is_train: Column, *phases: Sequence[Estimator | Transformer]
) -> tuple[Chain, DataFrame]:
    """Fit each stage on the training rows of the previous stage's output, and apply it to all rows.

    Unlike ``Pipeline.fit`` followed by ``transform``, this runs an expensive stage such as a nearest-neighbour
    search only once. The data is materialized between phases so that later fits do not recompute earlier joins.
    """
    fitted_stages = []
    for phase_index, phase in enumerate(phases):
        if phase_index > 0:
            df = materialize(df)
        for stage in phase:
            fitted_stages.append(
                stage.fit(df.filter(is_train))
                if isinstance(stage, Estimator)
                else stage
            )
            df = fitted_stages[-1].transform(df)
    return Chain(fitted_stages), df


def _qualified_class_name(value: object, within: str = "") -> str:
    """Return the fully qualified name of the value's class, or of its nearest base class in package ``within``."""
    names = (f"{cls.__module__}.{cls.__name__}" for cls in type(value).__mro__)
    return next(name for name in names if name.startswith(within))


def _resolve_stage_class(name: str) -> type:
    module_name, _, class_name = name.rpartition(".")
    stage_class = getattr(importlib.import_module(module_name), class_name)
    if not (isinstance(stage_class, type) and issubclass(stage_class, Transformer)):
        raise ValueError(f"{name} is not a pipeline stage")
    return stage_class


class _StageWriter(MLWriter):
    def __init__(self, stage: Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        metadata = {
            "class": _qualified_class_name(self._stage),
            "uid": self._stage.uid,
            "state": self._store(self._stage, path),
        }
        write_text(self.sparkSession, f"{path}/{_METADATA_PATH}", json.dumps(metadata))

    def _store(self, value: Any, path: str) -> dict:
        """Serialize ``value`` to a JSON-compatible dict, saving DataFrames and MLlib models under ``path``."""
        if isinstance(value, Stage):
            names = [field.name for field in dataclasses.fields(value)]
            fields = {
                name: self._store(getattr(value, name), f"{path}/{name}")
                for name in names
            }
            return {"stage": _qualified_class_name(value), "fields": fields}
        if isinstance(value, PipelineModel):
            return {"pipeline": self._store(value.stages, path)}
        if isinstance(value, MLWritable):
            value.save(path)
            return {
                "model": _qualified_class_name(
                    value, within="pyspark" if isinstance(value, JavaMLWritable) else ""
                )
            }
        if isinstance(value, DataFrame):
            value.write.parquet(path)
            return {"table": True}
        if isinstance(value, list) and any(
            isinstance(item, MLWritable) for item in value
        ):
            return {
                "items": [
                    self._store(item, f"{path}/{i}") for i, item in enumerate(value)
                ]
            }
        return {"value": value}


class _StageReader(MLReader):
    def load(self, path: str) -> Stage:
        if not exists(self.sparkSession, f"{path}/{_METADATA_PATH}"):
            raise FileNotFoundError(f"no saved model at {path}")
        metadata = read_json(self.sparkSession, f"{path}/{_METADATA_PATH}")
        return self._restore(metadata["state"], path)._resetUid(metadata["uid"])

    def _restore(self, state: dict, path: str) -> Any:
        match state:
            case {"stage": name, "fields": fields}:
                values = {
                    key: self._restore(item, f"{path}/{key}")
                    for key, item in fields.items()
                }
                return _resolve_stage_class(name)(**values)
            case {"pipeline": stages}:
                return PipelineModel(self._restore(stages, path))
            case {"model": name}:
                return _resolve_stage_class(name).load(path)
            case {"table": True}:
                return self.sparkSession.read.parquet(path)
            case {"items": items}:
                return [
                    self._restore(item, f"{path}/{i}") for i, item in enumerate(items)
                ]
        return state["value"]
