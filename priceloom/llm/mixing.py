"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame operations.

The mix consists of blocks with a fixed word count. Blocks are allocated one at a time to the source with the highest
quotient ``target / (2 * allocated blocks + 1)``, and shards are contiguous ranges of that sequence. Every shard
therefore has an integer quota of blocks per source, and any prefix of the shards matches the weights as closely as
its size allows. Each source's blocks are filled from its documents in seeded random order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from priceloom.llm.tables import content_hash, quoted
from priceloom.operators.joins import join_aggregate
from priceloom.operators.parsing import evaluate_once
from priceloom.session import get_shuffle_partitions
from priceloom.sources.scratch import stage

MAX_BLOCK_WORDS = 2048
# The default block size is small enough for every source's target to span at least this many blocks.
MIN_BLOCKS_PER_SOURCE = 200
SLICES_PER_PARTITION = 4


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", get(lit(list(cycle)), rank % len(cycle)))
    )


def compute_capped_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its share, by ``weight``, of ``budget`` times the total ``source_size``.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight
    (water-filling). Sources reach their cap in order of size per unit weight. Assuming the first k are capped gives a
    level in words per unit weight for the rest. The true level is the maximum over k, so no iteration is needed.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    global_window = Window.partitionBy()
    capped_words = coalesce(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(cap_window) + weight
    )
    level = when(
        weight > 0,
        try_divide(
            F.sum("source_size").over(global_window) * float(budget) - capped_words,
            remaining_weight,
        ),
    )
    target = least(cap, weight * coalesce(F.max("level").over(global_window), lit(0.0)))
    return sources.withColumn("level", level).withColumn("target", target).drop("level")


def allocate_shard_quotas(
    targets: DataFrame, shards: int, block_words: int
) -> DataFrame:
    """Return each nonzero block ``quota`` and its starting offset ``first_block``, per ``source`` and ``shard``.

    When H blocks are allocated among S sources, each gets between its rounded shares of H - S/2 and H + S/2. Only the
    quotients within those bounds are ranked, so the cost is independent of the number of blocks. Ties are broken by
    source in code point order.
    """
    global_window = Window.partitionBy()
    total = F.sum("target").over(global_window)
    source_shares = targets.where("target > 0").select(
        "source",
        "target",
        (col("target") / total).alias("share"),
        (count("*").over(global_window) / 2 + 1).alias("slack"),
        F.round(total / block_words).cast("long").alias("blocks"),
    )
    source_shards = source_shares.withColumn(
        "shard", explode(sequence(lit(0), lit(shards - 1)))
    )
    source_shards = source_shards.repartition("shard").withColumn(
        "house", expr(f"blocks * (shard + 1) div {shards}")
    )
    min_blocks = greatest(
        floor(col("share") * (col("house") - col("slack")) + 0.5), lit(0)
    )
    max_blocks = floor(col("share") * (col("house") + col("slack")) + 0.5)
    source_shards = source_shards.withColumn("sure", min_blocks)
    source_shards = source_shards.withColumn(
        "open", col("house") - F.sum("sure").over(Window.partitionBy("shard"))
    )
    candidates = source_shards.withColumn("held", explode(sequence("sure", max_blocks)))
    quotient = col("target") / (2 * col("held") + 1)
    rank = row_number().over(
        Window.partitionBy("shard").orderBy(quotient.desc(), asc_nulls_last("source"))
    )
    ranked = candidates.withColumn("wins", rank <= col("open"))
    cumulative = ranked.groupBy("shard", "source").agg(
        (F.max("sure") + count_if("wins")).alias("so_far")
    )
    quotas = cumulative.withColumn(
        "first_block",
        lag("so_far", 1, 0).over(Window.partitionBy("source").orderBy("shard")),
    )
    quota = col("so_far") - col("first_block")
    return quotas.select("source", "shard", "first_block", quota.alias("quota")).where(
        "quota > 0"
    )


def plan_source_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    shards: int = 16,
    block_words: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Plan a mix of ``budget`` times the corpus word count, using each word at most ``max_epochs`` times.

    ``documents`` has ``doc_id``, ``source`` and ``size`` in words; ``weights`` has ``source`` and ``weight``. Returns
    every input row with its source's ``source_size`` and ``target``, plus ``pieces`` (the ``shard``, ``epoch``,
    ``first_word`` and ``words`` of each sampled span) and ``taken`` (the total words sampled). Existing columns with
    these names are replaced. A source is exhausted before it repeats, and at most one of its documents is partially
    sampled. Each target is met to within about one block, which by default is half a percent or one word.

    A null source is treated like any other. A null size counts as 0, so the row is not sampled. Sources without a
    positive weight are not sampled, and multiple weights for a source are summed. Each row is a separate document,
    even with a duplicate or null id. The result is deterministic for the same rows and ``seed``, regardless of
    partitioning. Empty input returns an empty result.
    """
    # Split each source's random order into slices so that no single task computes offsets for an entire source.
    slice_bits = (
        SLICES_PER_PARTITION * get_shuffle_partitions(documents.sparkSession)
    ).bit_length()
    row_hash = content_hash(documents)
    rows = documents.select(
        struct(*map(quoted, documents.columns)).alias("row"),
        "source",
        coalesce("size", lit(0)).cast("long").alias("size"),
        xxhash64(lit(seed), "doc_id", "size", when(isnull("doc_id"), row_hash)).alias(
            "lot"
        ),
        row_hash.alias("content"),
    ).withColumn("slice", shiftright("lot", 64 - slice_bits))
    slices = stage(
        rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    )

    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = join_aggregate(
        slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
        weights,
        ["source"],
    )
    targets = stage(
        compute_capped_targets(sources.fillna({"weight": 0.0}), budget, max_epochs)
    )
    if block_words is None:
        min_target = targets.where("target > 0").agg(F.min("target")).first()[0] or 0
        block_words = max(
            1, min(MAX_BLOCK_WORDS, int(min_target) // MIN_BLOCKS_PER_SOURCE)
        )
    span_start = col("first_block") * block_words
    shard_span = struct(
        "shard",
        span_start.alias("begin"),
        (span_start + col("quota") * block_words).alias("end"),
    )
    quotas = allocate_shard_quotas(targets, shards, block_words).groupBy("source")
    plans = join_aggregate(
        targets,
        quotas.agg(sort_array(collect_list(shard_span)).alias("stretches")),
        ["source"],
    )

    # Struct equality is null-safe for its fields, so the join and the window share one shuffle on this key.
    join_key = struct("source", "slice").alias("key")
    slice_start = F.sum("slice_size").over(
        Window.partitionBy("source").orderBy("slice")
    ) - col("slice_size")
    slices = join_aggregate(slices, plans, ["source"]).withColumns(
        {"start": slice_start, "size": col("slice_size")}
    )
    overlapping_spans = F.filter(
        "stretches", lambda span: array_contains("shards", span["shard"])
    ).alias("stretches")
    slices = evaluate_once(slices, shards=_epoch_overlaps(max_epochs)["shard"])
    slices = slices.select(
        join_key, "start", "source_size", "target", overlapping_spans
    )
    rows = rows.select("row", "size", "lot", "content", join_key).join(
        stage(slices), "key"
    )
    running_window = (
        Window.partitionBy("key")
        .orderBy("lot", "content")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = rows.withColumn(
        "start", col("start") + F.sum("size").over(running_window) - col("size")
    )
    rows = rows.withColumn("pieces", _epoch_overlaps(max_epochs))
    sampled_words = aggregate(
        "pieces.words", lit(0).cast("long"), lambda acc, words: acc + words
    )
    added_cols = {
        "source_size": col("source_size"),
        "target": col("target"),
        "taken": sampled_words,
        "pieces": col("pieces"),
    }
    passthrough_cols = {
        name: col("row").getField(name)
        for name in documents.columns
        if name.lower() not in added_cols
    }
    return rows.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | added_cols).items()
        )
    )


def resample_documents(
    documents: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Repeat each row of ``documents`` as many times as ``plan_source_mix`` samples its ``text``.

    Texts are never split: a partial sample counts if it covers at least half the text. Texts without words are dropped.
    """
    row_struct = struct(*map(quoted, documents.columns)).alias("document")
    with_sizes = documents.select(
        "doc_id", "source", word_count(col("text")).alias("size"), row_struct
    )
    n_copies = F.round(try_divide("taken", "size")).cast("int")
    plan = plan_source_mix(with_sizes, weights, budget, max_epochs)
    return plan.select("document", explode(array_repeat(lit(0), n_copies))).select(
        "document.*"
    )


def _epoch_overlaps(max_epochs: int) -> Column:
    """Intersect the word range ``[start, start + size)`` with the shard spans in ``stretches`` for every epoch."""

    def get_epoch_pieces(epoch: Column) -> Column:
        start = col("start") + epoch * col("source_size")

        def intersect_span(span: Column) -> Column:
            first = greatest(span["begin"] - start, lit(0))
            end = least(span["end"] - start, "size")
            fields = {
                "shard": span["shard"],
                "epoch": epoch,
                "first_word": first,
                "words": end - first,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return F.filter(
            transform(coalesce("stretches", array()), intersect_span),
            lambda piece: piece["words"] > 0,
        )

    return flatten(transform(sequence(lit(0), lit(max_epochs - 1)), get_epoch_pieces))
