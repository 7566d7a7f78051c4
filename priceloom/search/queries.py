"""Entry points that run the search jobs with default parameters on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from priceloom.search.duplicates import cluster_duplicates, score_title_matching
from priceloom.search.questions import CatalogIndex
from priceloom.search.retrieval import PassageIndex, chunk_documents
from priceloom.sources.scratch import new_output_dir
from priceloom.sources.stored import StoredTable
from priceloom.sources.tables import read_table


def embedding_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to a cluster of near-duplicate titles."""
    return cluster_duplicates(read_table(spark, data_dir, "products"))


def cluster_pair_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise precision, recall and F1 for matching products by title tokens."""
    return score_title_matching(read_table(spark, data_dir, "products"))


def document_chunk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into 200-word chunks with a 40-word overlap, then store and return the chunks."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), size=200, overlap=40
    )
    return StoredTable(spark, new_output_dir(spark, "chunks")).replace(chunks)


def document_passage_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three chunks most similar to each benchmark text, with their source document ids."""
    index = PassageIndex(spark, new_output_dir(spark, "passages"))
    index.rebuild(chunk_documents(read_table(spark, data_dir, "documents")))
    queries = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    return index.search(queries, k=3).withColumnRenamed("query_id", "item_id")


def catalog_question_answering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each shopper question from the catalog, citing up to three products."""
    index = CatalogIndex(spark, new_output_dir(spark, "catalog-index"))
    index.rebuild(read_table(spark, data_dir, "products"))
    return index.answer(read_table(spark, data_dir, "product_questions"))
