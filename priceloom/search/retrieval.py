"""Document chunking, TF-IDF passage retrieval and vector search evaluation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    col,
    count,
    greatest,
    lit,
    posexplode,
    sequence,
)

from priceloom.functions.rules import is_true
from priceloom.functions.text import tokenize_unicode, words
from priceloom.operators.nearest import find_nearest_neighbors
from priceloom.operators.parsing import evaluate_once
from priceloom.search.terms import TermIndex
from priceloom.sources.scratch import stage
from priceloom.sources.stored import StoredTable


def chunk_documents(
    documents: DataFrame, size: int = 200, overlap: int = 40
) -> DataFrame:
    """Split ``text`` into chunks of up to ``size`` words that overlap by ``overlap`` words and cover the full text."""
    if not 0 <= overlap < size:
        raise ValueError("the overlap must be smaller than the chunk size")
    tokenized = evaluate_once(
        documents.select("doc_id", "text"), words=words(col("text"))
    ).where(F.size("words") > 0)
    offsets = sequence(
        lit(0), greatest(F.size("words") - overlap - 1, lit(0)), lit(size - overlap)
    )
    chunk = F.slice("words", col("first_word") + 1, size)
    return (
        tokenized.select(
            "doc_id", "words", posexplode(offsets).alias("chunk_no", "first_word")
        )
        .withColumns(
            {"word_count": F.size(chunk), "chunk_text": array_join(chunk, " ")}
        )
        .drop("words")
    )


class PassageIndex:
    """Stored document chunks with a TF-IDF index that can be reused across query batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.chunks = StoredTable(spark, f"{root}/chunks")
        self._terms = TermIndex(spark, root, ["doc_id", "chunk_no"], cosine=True)

    def rebuild(self, chunks: DataFrame) -> None:
        """Index the result of ``chunk_documents``."""
        self._terms.rebuild(
            self.chunks.replace(chunks).withColumn(
                "terms", tokenize_unicode(col("chunk_text"))
            )
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` chunks for each ``query_id`` and ``text``, ranked by cosine ``similarity``."""
        hits = self._terms.search(
            queries.select("query_id", tokenize_unicode(col("text")).alias("terms")), k
        )
        # Staging gives Spark the result size, so it can broadcast a small result and avoid shuffling the chunk text.
        passages = stage(hits).join(self.chunks.read(), self._terms.keys)
        return passages.select(
            "query_id",
            "rank",
            *self._terms.keys,
            col("score").alias("similarity"),
            "chunk_text",
        )


def retrieve_with_relevance(
    queries: DataFrame, corpus: DataFrame, length: int, k: int
) -> DataFrame:
    """Return the ``k`` nearest neighbors of each query with relevance flags.

    ``is_relevant`` is true if the neighbor's ``label`` equals the query id. ``hit`` is true if any of the query's
    neighbors is relevant.
    """
    is_relevant = is_true(col("label") == col("query_id"))
    return (
        find_nearest_neighbors(queries, corpus, length, k)
        .join(corpus.select("id", "label"), "id")
        .select(
            "query_id", "rank", "id", "similarity", is_relevant.alias("is_relevant")
        )
        .withColumn("hit", bool_or("is_relevant").over(Window.partitionBy("query_id")))
    )


def hit_rate(results: DataFrame) -> DataFrame:
    """Return a single row with the query count and the fraction of queries with a hit."""
    return results.where(col("rank") == 1).agg(
        count("*").alias("queries"), avg(col("hit").cast("int")).alias("hit_rate")
    )
