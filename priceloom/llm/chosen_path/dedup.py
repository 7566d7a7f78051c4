"""Near-duplicate document detection based on the Jaccard similarity of word shingles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    octet_length,
    sha2,
    unhex,
)

from priceloom.llm.chosen_path.confirmation import verify_candidate_edges
from priceloom.llm.chosen_path.signatures import minhash_sketch
from priceloom.llm.chosen_path.trees import find_candidate_clusters
from priceloom.llm.components import components
from priceloom.llm.tables import deduplicate_by_key, stage_and_release


def find_near_duplicates(
    documents: DataFrame, width: int = 5, similarity: float = 0.8, recall: float = 0.99
) -> DataFrame:
    """Cluster documents whose sets of ``width``-word shingles meet the Jaccard ``similarity`` threshold.

    Reads only ``doc_id`` and ``text``. Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id``
    (the minimum id in its connected component) and ``kept`` (true for the document with that id). Exact duplicates
    are merged first. Every match is verified on the full shingle sets and found with probability at least ``recall``.
    That bound applies to a pair right at the threshold among many similar documents; typical pairs are almost never
    missed.

    A text with fewer than ``width`` words is a single shingle. A null text or one without words has no shingles and
    matches nothing. Rows with the same id count as one document, using the maximum text. Rows with a null id match
    nothing and are kept. Empty input returns an empty result.
    """
    if width < 1 or not 0 < similarity <= 1 or not 0 < recall < 1:
        raise ValueError(
            "width must be positive, similarity in (0, 1] and recall in (0, 1)"
        )
    documents = deduplicate_by_key(
        documents.select(col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    fingerprints = documents.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        unhex(sha2("text", 256)).alias("digest"),
        minhash_sketch(col("text"), width).alias("sketch"),
    )
    sketches = stage_and_release(
        fingerprints.select("doc_id", "n_bytes", "digest", "sketch.*")
    )
    eligible = sketches.where("n_shingles > 0 and doc_id is not null")
    exact_duplicates = eligible.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    exact_duplicates = stage_and_release(exact_duplicates.where("copies > 1"))
    exact_duplicates = (
        eligible.join(exact_duplicates, "digest")
        .select("doc_id", "original")
        .where("doc_id != original")
    )
    exact_duplicates = stage_and_release(exact_duplicates)
    distinct = stage_and_release(
        eligible.join(exact_duplicates, "doc_id", "left_anti").select(
            "doc_id", "n_bytes", "signature"
        )
    )

    members, leaves = find_candidate_clusters(distinct, similarity, recall)
    members = stage_and_release(members.join(distinct.drop("signature"), "doc_id"))
    edges = verify_candidate_edges(
        members, leaves, documents, width, Fraction(similarity).limit_denominator(10**6)
    )
    roots = components(edges).toDF("original", "root")
    merged = sketches.join(exact_duplicates, "doc_id", "left").withColumn(
        "original", coalesce("original", "doc_id")
    )
    labelled = merged.join(roots, "original", "left").withColumn(
        "component_id", coalesce("root", "original")
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        "component_id",
        equal_null("doc_id", "component_id").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with all their columns and one row per id."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    duplicate_ids = (
        find_near_duplicates(documents, width, similarity)
        .where("not kept")
        .select("doc_id")
    )
    return documents.join(stage_and_release(duplicate_ids), "doc_id", "left_anti")
