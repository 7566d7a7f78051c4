"""DuckDB reference SQL for the search queries that have exact results."""

from priceloom.functions.sql import json_object, json_string

CLUSTER_PAIR_F1_SQL = f"""
WITH items AS (
    SELECT product_id, brand, {json_string(json_object("attrs"), "model")} AS model,
           list_sort(list_distinct([lower(t) FOR t IN regexp_extract_all(title, '[A-Za-z0-9]+')])) AS wording
    FROM products WHERE brand IS NOT NULL AND model IS NOT NULL
),
counts AS (
    SELECT (SELECT count(*) FROM items) AS product_count,
           (SELECT count(*) FROM items a JOIN items b USING (brand, model) WHERE a.product_id < b.product_id)
               AS true_pairs,
           (SELECT count(*) FROM items a JOIN items b USING (wording) WHERE a.product_id < b.product_id)
               AS predicted_pairs,
           (SELECT count(*) FROM items a JOIN items b USING (brand, model, wording) WHERE a.product_id < b.product_id)
               AS common_pairs
)
SELECT *, common_pairs / nullif(predicted_pairs, 0) AS pair_precision,
       common_pairs / nullif(true_pairs, 0) AS pair_recall,
       2 * common_pairs / nullif(true_pairs + predicted_pairs, 0) AS pair_f1
FROM counts
"""

DOCUMENT_CHUNK_INDEX_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^ \t\n\v\f\r]+') AS words FROM documents),
chunks AS (
    SELECT doc_id, unnest([
        struct_pack(first_word := CAST(n AS INT), chunk := words[n + 1:n + 200])
        FOR n IN range(0, len(words), 160) IF n = 0 OR n + 40 < len(words)], max_depth := 2)
    FROM split
)
SELECT doc_id, first_word // 160 AS chunk_no, first_word, CAST(len(chunk) AS INT) AS word_count,
       array_to_string(chunk, ' ') AS chunk_text
FROM chunks
"""

_TERMS = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\p{L}\p{Nd}]+')) AS term"""

DOCUMENT_PASSAGE_RETRIEVAL_SQL = f"""
WITH passages AS (SELECT doc_id, chunk_no, chunk_text AS text FROM ({DOCUMENT_CHUNK_INDEX_SQL})),
held AS (SELECT *, count(*) AS n FROM (SELECT doc_id, chunk_no, {_TERMS} FROM passages) GROUP BY ALL),
asked AS (SELECT *, count(*) AS n FROM (SELECT item_id, {_TERMS} FROM benchmark) GROUP BY ALL),
rarities AS (SELECT term, ln(1 + (SELECT count(*) FROM passages) / count(*)) AS idf FROM held GROUP BY term),
a AS (SELECT *, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY doc_id, chunk_no)) AS weight
      FROM held JOIN rarities USING (term)),
b AS (SELECT *, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY item_id)) AS weight
      FROM asked JOIN rarities USING (term)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, doc_id, chunk_no) AS rank
    FROM (SELECT item_id, doc_id, chunk_no, sum(a.weight * b.weight) AS similarity
          FROM a JOIN b USING (term) GROUP BY ALL)
    QUALIFY rank <= 3
)
SELECT item_id, CAST(rank AS INT) AS rank, doc_id, chunk_no, similarity, text AS chunk_text
FROM ranked JOIN passages USING (doc_id, chunk_no)
"""
