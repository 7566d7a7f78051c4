"""Convert raw documents to token ids: filter by quality, deduplicate, redact credentials, mix sources, tokenize.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage except the last
returns exactly the columns of the documents table. ``run`` materializes each result as Parquet, so upstream stages
are never recomputed. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from priceloom.llm.chosen_path.dedup import drop_near_duplicates
from priceloom.llm.credentials.scan import scan_secrets
from priceloom.llm.mixing import assign_cyclic_weights, resample_documents
from priceloom.llm.pieces import BpeModel, tokenize
from priceloom.llm.quality.classifier import (
    fit_classifier,
    is_held_out,
    score_documents,
)
from priceloom.llm.queries import MIX_BUDGET, MIX_EPOCHS, MIX_WEIGHTS
from priceloom.llm.tables import read_corpus, stage_and_release
from priceloom.session import build_session, configure

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table, excluding the held-out third.

    Null text is scored as empty, and duplicate rows get the same prediction. If there are no labels, all rows are kept.
    """
    docs = _select_document_columns(spark, docs)
    model = fit_classifier(
        docs, read_corpus(spark, sf_dir, "labels").where(~is_held_out(col("doc_id")))
    )
    return score_documents(docs, model).where("predicted = 1").select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the first document in each cluster.

    Rows with no words or a null id are kept. For duplicate ids, the row whose text sorts last is kept.
    """
    return drop_near_duplicates(
        _select_document_columns(spark, docs), width=5, similarity=0.8
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and update ``n_chars``. No rows are dropped, and nulls are preserved."""
    scanned = scan_secrets(_select_document_columns(spark, docs))
    n_chars = when(size("spans") > 0, length("redacted")).otherwise(col("n_chars"))
    return scanned.withColumns({"text": col("redacted"), "n_chars": n_chars}).select(
        DOCUMENT_COLUMNS
    )


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the default source weights. Each row appears up to twice and is never truncated.

    A null source is treated as a separate source. Documents with no words contribute nothing and are dropped.
    """
    docs = _select_document_columns(spark, docs)
    return resample_documents(
        docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX_BUDGET, MIX_EPOCHS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and whether they decode to the original text. Null text is treated as empty."""
    encoded = tokenize(_select_document_columns(spark, docs), BpeModel())
    is_lossless = col("decoded") == coalesce("text", lit(""))
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "ids", is_lossless.alias("is_lossless")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_credentials),
    ("source_mixing", mix_by_source),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_and_release(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure(spark)
    return docs.select(DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
