"""Train the quality model on labelled documents and use it to score a corpus."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from cabinwise.llm.quality.model import QualityModel, Settings
from cabinwise.llm.sampling import bounded_sample
from cabinwise.llm.text import slice_batches, make_text_udf
from cabinwise.operators.arrays import to_record_batch, to_numpy
from cabinwise.session import SHUFFLE_CLEANUP_SETTINGS, defaulting
from cabinwise.workspace import checkpoint, distribute_package


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: Settings
) -> DataFrame:
    """Return a checkpointed sample of `text` and `label`, with one partition per worker."""
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(settings.max_fit_rows)
    )
    sample_key = struct("doc_id", "text")
    size = octet_length("text")
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    eligible = labelled.filter(size <= settings.max_example_bytes)
    sample = bounded_sample(eligible, sample_key, size, settings.max_fit_bytes)
    partition_id = pmod(F.hash("doc_id"), lit(settings.workers))
    return checkpoint(
        sample.repartitionById(settings.workers, partition_id).select("text", "label")
    )


def _train_partition(
    shared: Broadcast, epoch: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one epoch of SGD on a partition and yield the `change` to each updated weight `row`."""
    if not (local_batches := list(batches)):
        return
    initial_model = shared.value
    settings = initial_model.settings
    model = QualityModel(initial_model.settings, initial_model.weights.copy())
    examples = pa.Table.from_batches(local_batches).sort_by(
        [("text", "ascending"), ("label", "ascending")]
    )
    bags = [
        bag
        for batch in slice_batches(examples.to_batches())
        for bag in model.bags(batch["text"])
    ]
    labels = examples["label"].to_pylist()
    rng = np.random.default_rng([settings.seed, epoch])
    passes = math.ceil(settings.min_steps / len(bags))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(passes)])
    for step, idx in enumerate(order):
        progress = (epoch + step / len(order)) / settings.epochs
        model.descend(bags[idx], labels[idx], settings.learning_rate * (1 - progress))
    deltas = model.weights - initial_model.weights
    updated_rows = np.flatnonzero(deltas.any(axis=1))
    yield to_record_batch(row=updated_rows, change=deltas[updated_rows])


def _train_epoch(examples: DataFrame, model: QualityModel, epoch: int) -> QualityModel:
    settings = model.settings
    model_bc = examples.sparkSession.sparkContext.broadcast(model)
    total_delta = array(
        *(F.sum(col("change")[dim]) for dim in range(settings.dimensions))
    )
    with defaulting(examples.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        deltas = (
            examples.mapInArrow(
                partial(_train_partition, model_bc, epoch),
                "row bigint, change array<float>",
            )
            .groupBy("row")
            .agg(total_delta.cast("array<float>").alias("change"))
            .toArrow()
        )
    model_bc.destroy()
    weights = model.weights.copy()
    if deltas.num_rows:
        weights[to_numpy(deltas["row"])] += (
            to_numpy(deltas["change"]) / settings.workers
        )
    return QualityModel(settings, weights)


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> QualityModel:
    """Train a model to predict each `doc_id`'s binary `label` from its full `text` in `docs`.

    Training rows are sampled by hash within the limits in `settings`, which also determines the
    model size. Multiple labels for one document are averaged. Labels other than 0 or 1, null ids
    and null texts are ignored. With no training data, every score is 0.5.
    """
    distribute_package(docs.sparkSession)
    examples = _sample_training_examples(docs, labels, settings)
    model = QualityModel.untrained(settings)
    for epoch in range(settings.epochs):
        model = _train_epoch(examples, model, epoch)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability of label 1 given its full `text`.

    The score depends only on the text, so null and duplicate ids have no effect. Null texts and
    texts without words score 0.5. Very long texts are processed in chunks with the same result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession, lambda texts: model_bc.value.score(texts), "double"
    )
    return docs.select("doc_id", score_udf("text").alias("score"))
