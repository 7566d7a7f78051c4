"""Run the corpus operators on full tables with standard parameters. Large outputs are reduced to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    octet_length,
    sha2,
    size,
    transform,
)

from priceloom.llm.chosen_path.dedup import find_near_duplicates
from priceloom.llm.credentials.patterns import PATTERNS
from priceloom.llm.mixing import assign_cyclic_weights, plan_source_mix, word_count
from priceloom.llm.multi_index.dedup import find_embedding_duplicates
from priceloom.llm.pieces import BpeModel, tokenize
from priceloom.llm.quality.classifier import (
    fit_classifier,
    is_held_out,
    score_documents,
)
from priceloom.llm.suffixes.dedup import remove_duplicate_substrings
from priceloom.llm.tables import read_corpus
from priceloom.llm.url_filter import apply_url_rules
from priceloom.llm.warc.archive import read_warc, write_warc
from priceloom.sources.scratch import new_output_dir, stage
from priceloom.sources.tables import literal_rows

# Source mix settings: weights assigned round-robin to sources, word budget relative to the corpus, and maximum epochs.
MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
# Each rule is (verdict, host, path).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document and return per-document statistics."""
    return remove_duplicate_substrings(
        read_corpus(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and duplicate group within its label, at cosine similarity 0.93 or higher."""
    return find_embedding_duplicates(
        read_corpus(spark, data_dir, "embeddings"), cosine=0.93
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a word-bigram similarity threshold of 0.8."""
    return find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), width=2, similarity=0.8
    )


def tokenizer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return tokenize(
        read_corpus(spark, data_dir, "documents"), BpeModel(), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document, with its source's size and target."""
    documents = read_corpus(spark, data_dir, "documents")
    doc_sizes = stage(
        documents.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    mix_plan = plan_source_mix(
        doc_sizes, assign_cyclic_weights(doc_sizes, MIX_WEIGHTS), MIX_BUDGET, MIX_EPOCHS
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out third of the labels."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = is_held_out(col("doc_id"))
    model = fit_classifier(
        documents, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    return score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rules = literal_rows(spark, URL_RULES, "verdict string, host string, path string")
    return apply_url_rules(read_corpus(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, read them back and return each record's metadata."""
    output_dir = new_output_dir(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")
