import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import avg, col

from priceloom.llm.quality.attention import train_attention_model
from priceloom.llm.quality.classifier import (
    fit_classifier,
    is_held_out,
    score_documents,
)
from priceloom.llm.quality.passages import PASSAGE_WORDS, extract_passage_features
from priceloom.llm.queries import quality_scores
from priceloom.llm.tables import read_corpus
from tests.comparison import assert_rows
from tests.llm.corpus import generate_text

SCHEMA = "doc_id bigint, text string"
LABEL_SCHEMA = "doc_id bigint, quality int"


def test_held_out_recall_per_class(spark, data_dir):
    scored_df = (
        quality_scores(spark, data_dir)
        .where("held_out")
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
    )
    recall_df = scored_df.groupBy("quality").agg(
        avg((col("predicted") == col("quality")).cast("int"))
    )
    recalls = dict(recall_df.collect())
    assert recalls[1] >= 0.97 and recalls[0] >= 0.7


def test_attention_identifies_spam_passage_in_unseen_documents(frame):
    def make_document(seed):
        passages = [generate_text(seed * 10 + n, PASSAGE_WORDS) for n in range(6)]
        if seed % 2:
            # Replace one passage with synthetic spam.
            passages[seed // 2 % 6] = " ".join(["BUY!!"] * PASSAGE_WORDS)
        return " ".join(passages)

    documents_df = frame([(seed, make_document(seed)) for seed in range(160)], SCHEMA)
    model = fit_classifier(
        documents_df,
        frame([(seed, 1 - seed % 2) for seed in range(120)], LABEL_SCHEMA),
        steps=300,
    )
    for row in score_documents(documents_df.where("doc_id >= 120"), model).collect():
        assert row.predicted == 1 - row.doc_id % 2
        assert row.predicted or np.argmax(row.attention) == row.doc_id // 2 % 6


def test_gradients_match_finite_differences():
    features = np.random.default_rng(0).normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])
    model = train_attention_model(features, offsets, labels, steps=5, seed=0)

    def compute_loss():
        scores = model.forward(features, offsets).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(features, offsets, labels).items():
        perturbation = np.random.default_rng(1).normal(0, 1e-7, gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += perturbation
        assert np.isclose(
            compute_loss() - loss_before,
            (gradient * perturbation).sum(),
            rtol=1e-3,
            atol=0,
        )


def test_features_cover_full_text_and_are_independent_of_batching():
    texts = [
        None,
        " a ",
        "",
        generate_text(1, 200),
        "\n",
        "b",
        generate_text(2, 64 * 500),
    ]
    batch_features, offsets = extract_passage_features(pa.array(texts))
    assert np.diff(offsets).tolist() == [1, 1, 1, 4, 1, 1, 500]
    assert np.array_equal(
        batch_features,
        np.vstack(
            [
                extract_passage_features(pa.array([text], pa.string()))[0]
                for text in texts
            ]
        ),
    )


def test_handles_edge_case_rows_degenerate_labels_and_empty_input(frame):
    rows = [(1, None, 0), (2, "", 0), (2, "", 0), (None, "a", 0), (3, "x" * 10**6, 0)]
    documents_df = frame(rows, f"{SCHEMA}, score int")
    untrained_model = fit_classifier(
        documents_df, frame([(9, 1), (1, None), (None, 0)], LABEL_SCHEMA)
    )
    assert_rows(
        score_documents(documents_df, untrained_model).select(
            "score", "predicted", "attention"
        ),
        [(0.5, 1, [1.0])] * 5,
    )
    single_class_model = fit_classifier(
        documents_df, frame([(2, 0), (2, 0), (3, 0)], LABEL_SCHEMA), steps=50
    )
    assert_rows(
        score_documents(documents_df, single_class_model).select("predicted"),
        [(0,)] * 5,
    )
    empty_df = frame([], SCHEMA)
    assert (
        score_documents(
            empty_df, fit_classifier(empty_df, frame([], LABEL_SCHEMA))
        ).collect()
        == []
    )


def test_held_out_split_selects_one_third_by_crc32(spark):
    expected = [(n, zlib.crc32(str(n).encode()) % 3 == 1) for n in range(-5, 50)]
    assert_rows(spark.range(-5, 50).select("id", is_held_out(col("id"))), expected)
