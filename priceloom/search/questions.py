"""Extractive question answering over the product catalog, with citations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    flatten,
    format_string,
    get,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_values,
    nullif,
    sort_array,
    struct,
    transform,
    when,
)

from priceloom.functions.binding import let
from priceloom.functions.text import normalize_whitespace, tokenize, tokenize_unicode
from priceloom.operators.parsing import evaluate_once, with_parsed_json
from priceloom.search.terms import TermIndex
from priceloom.sources.stored import StoredTable

MAX_CITATIONS = 3

# Keywords used to detect which product fact a question asks for.
FACT_KEYWORDS = {
    "brand": ("brand", "makes", "manufacturer"),
    "category": ("category", "department"),
    "price": ("price", "cost", "costs"),
    "stock": ("stock", "available"),
    "seller": ("seller", "sells"),
    "color": ("color", "colour"),
    "material": ("material", "made"),
    "weight_g": ("weight", "weigh", "heavy"),
    "warranty_months": ("warranty", "guarantee"),
    "model": ("model",),
}
STOP_WORDS = (
    "what",
    "which",
    "who",
    "how",
    "much",
    "long",
    "is",
    "are",
    "does",
    "the",
    "a",
    "an",
    "of",
    "in",
    "on",
)


class CatalogIndex:
    """Product documents with a BM25 index over the unigrams and bigrams of each product's facts and id."""

    def __init__(self, spark: SparkSession, root: str):
        self.documents = StoredTable(spark, f"{root}/documents")
        self._terms = TermIndex(spark, root, ["product_id"])

    def rebuild(self, products: DataFrame) -> None:
        documents = self.documents.replace(render_product_documents(products))
        texts = array_append(
            map_values("facts"), format_string("product %d", "product_id")
        )
        self._terms.rebuild(
            documents.withColumn("terms", flatten(transform(texts, _terms)))
        )

    def answer(self, questions: DataFrame) -> DataFrame:
        """Return the ``answer`` and ``citations`` (best match first) for each ``question_id`` and ``question``.

        The answer is the requested fact from the top-ranked product, or its full document if no fact is requested.
        It is null if the catalog lacks the information; answers are never generated.
        """
        requested_fact = coalesce(
            *(
                when(arrays_overlap("words", lit(list(keywords))), fact)
                for fact, keywords in FACT_KEYWORDS.items()
            )
        )
        answer = when(col("fact").isNull(), col("document")).otherwise(
            col("facts")[col("fact")]
        )
        return (
            evaluate_once(questions, words=tokenize(col("question")))
            .withColumn("fact", requested_fact)
            .join(self._citations(questions), "question_id", "left")
            .withColumns(
                {
                    "citations": coalesce("citations", array()),
                    "product_id": get("citations", 0),
                }
            )
            .join(self.documents.read(), "product_id", "left")
            .select(*questions.columns, "fact", answer.alias("answer"), "citations")
        )

    def _citations(self, questions: DataFrame) -> DataFrame:
        queries = questions.select(
            col("question_id").alias("query_id"), _terms(col("question")).alias("terms")
        )
        grouped_hits = self._terms.search(queries, MAX_CITATIONS).groupBy(
            col("query_id").alias("question_id")
        )
        return grouped_hits.agg(
            sort_array(collect_list(struct("rank", "product_id")))["product_id"].alias(
                "citations"
            )
        )


def score_answers(answers: DataFrame, expected: DataFrame) -> DataFrame:
    """Compute the citation hit rate, top-1 citation rate and answer accuracy per fact type.

    ``expected`` holds the ``product_id`` and ``truth`` for each ``question_id``. ``truth`` is null if the catalog
    lacks the fact.
    """
    metrics = {
        "citation_hit_rate": array_contains("citations", col("product_id")),
        "first_citation_rate": get("citations", 0).eqNullSafe(col("product_id")),
        "answer_accuracy": col("answer").eqNullSafe(col("truth")),
    }
    return (
        answers.join(expected, "question_id")
        .groupBy("fact")
        .agg(
            count("*").alias("questions"),
            *(avg(hit.cast("int")).alias(name) for name, hit in metrics.items()),
        )
    )


def render_product_documents(products: DataFrame) -> DataFrame:
    """Render each product's non-null facts as a ``facts`` string map and a ``document`` with one line per fact."""
    base_columns = {
        "title": normalize_whitespace(col("title")),
        "brand": col("brand"),
        "category": col("category"),
        "price": concat(col("price").cast("string"), lit(" USD")),
        "stock": when(col("in_stock"), "in stock").when(
            ~col("in_stock"), "out of stock"
        ),
        "seller": col("seller.name"),
        "tags": nullif(array_join(array_distinct("tags"), ", "), lit("")),
    }
    attributes = map_filter(
        col("record").cast("map<string,string>"),
        lambda key, _: ~key.isin(*base_columns),
    )
    base_facts = create_map(
        *(part for name, value in base_columns.items() for part in (lit(name), value))
    )
    facts = map_filter(
        map_concat(base_facts, coalesce(attributes, create_map())),
        lambda _, v: v.isNotNull(),
    )
    lines = transform(
        map_entries("facts"), lambda fact: concat_ws(": ", fact["key"], fact["value"])
    )
    documents = with_parsed_json(products, "attrs").select(
        "product_id", facts.alias("facts")
    )
    return documents.withColumn("document", array_join(lines, "\n"))


def _terms(text: Column) -> Column:
    """Tokenize ``text`` into unigrams (excluding stop words) and all bigrams."""

    def build_ngrams(tokens: Column) -> Column:
        bigrams = transform(
            tokens, lambda token, i: concat(token, lit(" "), get(tokens, i + 1))
        )
        return concat(
            F.filter(tokens, lambda token: ~token.isin(*STOP_WORDS)),
            array_compact(bigrams),
        )

    return let(tokenize_unicode(text), build_ngrams)
