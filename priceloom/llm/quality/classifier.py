"""Fit the quality classifier on a bounded sample of labelled documents, and score a corpus with it."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from priceloom.llm.batches import (
    make_batch_udf,
    to_binary_array,
    to_list_array,
    record,
    flatten_text_bytes,
)
from priceloom.llm.quality.attention import GatedAttention, train_attention_model
from priceloom.llm.quality.passages import NUM_FEATURES, extract_passage_features
from priceloom.llm.tables import with_struct_fields
from priceloom.sources.scratch import stage

PASSAGE_FEATURE_BYTES = NUM_FEATURES * np.dtype(np.float16).itemsize


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the holdout set, a deterministic third of the ids reserved for evaluation."""
    return coalesce(crc32(doc_id.cast("string")) % 3 == 1, lit(False))


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 10_000,
    max_passages: int = 80_000,
    steps: int = 1000,
    seed: int = 0,
) -> GatedAttention:
    """Train a model to predict the 0/1 ``label_col`` of ``labels`` from document ``text``, joined on ``doc_id``.

    Labelled documents are sampled in seeded random order up to ``max_documents`` or ``max_passages``. Executors extract
    features from the full texts, and only the features are collected to the driver: at most 40 MB with the defaults.

    Null labels and labels with no matching document are ignored, and duplicate labels are averaged. With only one
    class, every text is assigned that class; with no labels, every score is 0.5.
    """
    targets = labels.groupBy("doc_id").agg(avg(label_col).alias("target")).dropna()
    sample_key = xxhash64(lit(seed), "doc_id")
    sampled_targets = (
        targets.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_key)
        .limit(max_documents)
    )
    bags = documents.select("doc_id", "text").join(broadcast(sampled_targets), "doc_id")
    packed_features = make_batch_udf(_extract_packed_features, "binary")("text")
    bags = stage(
        bags.select(sample_key.alias("lot"), "target", packed_features.alias("bag"))
    )

    passage_count = F.sum(octet_length("bag") / PASSAGE_FEATURE_BYTES).alias("passages")
    bag_sizes = (
        bags.groupBy("lot").agg(passage_count).where(col("passages") <= max_passages)
    )
    within_budget = bag_sizes.withColumn(
        "fits", F.sum("passages").over(Window.orderBy("lot")) <= max_passages
    ).where("fits")
    sample = bags.join(broadcast(within_budget), "lot", "left_semi").toArrow()
    sample = sample.sort_by([("lot", "ascending"), ("bag", "ascending")])
    data, byte_offsets = flatten_text_bytes(sample["bag"].combine_chunks())
    features = data.view(np.float16).reshape(-1, NUM_FEATURES)
    return train_attention_model(
        features,
        byte_offsets // PASSAGE_FEATURE_BYTES,
        sample["target"].to_numpy(),
        steps,
        seed,
    )


def score_documents(documents: DataFrame, model: GatedAttention) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``, the ``predicted`` label and per-passage ``attention``.

    Scores depend only on the text, and 0.5 or higher predicts 1. Null text is scored as empty. Rows are scored
    independently, existing columns with the same names are replaced, and empty input gives an empty result.
    """
    score_udf = make_batch_udf(
        partial(_score_batch, model),
        "score double, predicted int, attention array<float>",
    )
    return with_struct_fields(documents, score_udf("text"))


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    features, offsets = extract_passage_features(texts)
    return to_binary_array(features, offsets * PASSAGE_FEATURE_BYTES)


def _score_batch(model: GatedAttention, texts: pa.Array) -> pa.Array:
    features, offsets = extract_passage_features(texts)
    activations = model.forward(features, offsets)
    # Round because the floating-point error of matrix products varies with the batch shape.
    scores = activations.scores.round(9)
    attention = to_list_array(activations.attention.astype(np.float32), offsets)
    return record(
        score=scores, predicted=(scores >= 0.5).astype(np.int32), attention=attention
    )
