from collections import Counter

import corpus_pipeline
from priceloom.llm.tables import CORPUS_SCHEMAS, read_corpus
from priceloom.sources.scratch import stage
from tests.llm.corpus import edited


def test_each_stage_processes_previous_stage_output(spark, frame, data_dir):
    documents_df = read_corpus(spark, data_dir, "documents")
    labelled_df = (
        documents_df.where("n_chars > 3000")
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
        .sort("doc_id")
    )
    good_text, other_text = (
        row.text for row in labelled_df.where("quality = 1").take(2)
    )
    # The spam and the credential are synthetic test data.
    injected_rows = [
        (-1, "BUY!! NOW!! " * 99),
        (-3, good_text),
        (-2, edited(good_text, 1, 1)),
        (-4, f"{other_text} token=0123456789abcdef"),
    ]
    injected_rows += [(None, None), (-5, ""), (-3, good_text)]
    current_df = documents_df.union(
        frame(
            [(*row, None, "a", None) for row in injected_rows],
            CORPUS_SCHEMAS["documents"],
        )
    )

    stage_outputs = []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == documents_df.dtypes
        current_df = stage(
            apply_stage(
                spark, current_df.selectExpr("*", "1 as score", "2 as spans"), data_dir
            )
        )
        stage_outputs.append(current_df.collect())
    filtered, deduplicated, redacted, mixed, tokenized = (
        Counter(row.doc_id for row in rows) for rows in stage_outputs
    )
    assert (
        -1 not in filtered
        and {-2, -3, -4} <= filtered.keys()
        and len(filtered) > 0.75 * documents_df.count()
    )
    assert deduplicated < filtered and (deduplicated[-2], deduplicated[-3]) == (0, 1)
    assert redacted == deduplicated
    redacted_row = next(row for row in stage_outputs[2] if row.doc_id == -4)
    assert (redacted_row.text, redacted_row.n_chars) == (
        f"{other_text} token=[SECRET]",
        len(redacted_row.text),
    )
    assert mixed.keys() <= redacted.keys() and mixed[-3] == max(mixed.values()) == 2
    assert tokenized == mixed and all(
        row.is_lossless and row.n_tokens == len(row.ids) for row in stage_outputs[4]
    )


def test_empty_corpus_produces_empty_output(spark, frame, root):
    for name in ("documents", "labels"):
        frame([], CORPUS_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    assert corpus_pipeline.run(spark, root).collect() == []
