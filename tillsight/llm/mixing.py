"""Mix data sources to target weights using Pareto order sampling (Rosén, 1997)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    nanvl,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.functions.draws import uniform_hash
from tillsight.llm.frames import (
    assign_bucket,
    pack_columns,
    unpack_columns,
    with_duplicate_index,
    with_prefix_sum,
)
from tillsight.runtime import broadcast_if_small, materialize, scratch_tables

WORD = r"[^\x20\x09-\x0D]+"

# Adds a ``weight`` column to a DataFrame that has one row per source and a ``name`` column.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name. The ``None`` key applies to rows with a null source."""
    _validate_weights([*weights.values(), default])
    pairs = [
        lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    lookup = try_element_at(create_map(*pairs).cast("map<string, double>"), col("name"))
    weight = when(col("name").isNull(), weights.get(None, default)).otherwise(
        coalesce(lookup, lit(default))
    )
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources sorted by name (code point order, nulls last)."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = asc_nulls_last("name")
        bucketed = materialize(
            sources.orderBy(order).withColumns(
                {"all": lit(0), "bucket": spark_partition_id()}
            )
        )
        ranked = with_prefix_sum(bucketed, "rank", lit(1), "all", [order])
        weight = lit([float(weight) for weight in weights])[col("rank") % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("weights must be finite and not negative")


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    priority: Callable[[Column, Column], Column] = lambda size, row: log1p(size),
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    The budget, ``budget_share`` of the total word count, is allocated to sources by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed. Every document first gets one copy per
    full epoch in its source's target. The remainder is filled by a sample with a fixed word count.

    A document's inclusion probability is proportional to ``priority``, a function of its size and a struct of its
    columns. The default favors full texts over fragments. Documents are ranked by the ratio of random odds to
    inclusion odds, and the sample is the prefix of that ranking closest to the required word count. Each source is
    therefore within half a document of its target.

    A null source is treated as its own group. Texts that are null or have no words get zero copies, and null or
    non-positive priorities rank last. Duplicate rows are sampled independently, and results are deterministic.
    Existing columns with the same names as the added ones are overwritten. Empty input returns an empty result.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget must not be negative, and the most epochs must be positive"
        )
    packed = pack_columns(
        docs,
        source=struct(col(source_column).alias("name")),
        identity=xxhash64(id_column, source_column, text_column),
        size=zeroifnull(regexp_count(text_column, lit(WORD))).cast("long"),
    )
    raw_priority = nanvl(priority(col("size"), col("row")).cast("double"), lit(0.0))
    rows = with_duplicate_index(packed).withColumns(
        {
            "priority": greatest(raw_priority, lit(1e-30)),
            "draw": uniform_hash(["identity", "copy"], seed, "mix"),
        }
    )
    with scratch_tables(docs.sparkSession) as store:
        doc_stats = store(rows.select("source", "size", "priority", "draw"))
        source_totals = doc_stats.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.sum(col("size") * col("priority")).alias("priority_words"),
            count("*").alias("n_rows"),
        )
        sources = store(
            weight_fn(store(source_totals.withColumn("name", col("source.name"))))
        )
        quotas = store(_with_quotas(sources, budget_share, max_epochs))
        plan = materialize(
            quotas.join(_compute_cutoff_ranks(doc_stats, quotas), "source", "left")
        )

    sampled_copies = coalesce(_pareto_rank() <= col("last_rank"), lit(False)).cast(
        "long"
    )
    copies = when(col("size") > 0, col("whole_copies") + sampled_copies).otherwise(0)
    planned = rows.join(broadcast_if_small(plan), "source").withColumn("copies", copies)
    return unpack_columns(planned, "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, weight_fn: WeightFunction, **kwargs) -> DataFrame:
    """Replicate each row by the ``copies`` count from :func:`plan_mix`, keeping only the input columns."""
    struct_column = "original"
    while struct_column in map(str.lower, docs.columns):
        struct_column += "_"
    planned = plan_mix(docs.withColumn(struct_column, struct("*")), weight_fn, **kwargs)
    return planned.select(
        inline(array_repeat(struct_column, col("copies").cast("int")))
    )


def _with_quotas(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, ``whole_copies`` (full epochs) and ``sample_words`` (words left to sample)."""
    weight = col("weight")
    size = col("source_size")
    cap = size * float(max_epochs)
    words_per_weight = 0.0
    n_capped = None
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                F.sum(size) * float(budget_share)
                - zeroifnull(F.sum(when(is_capped, cap)))
            ).alias("open_words"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            break
        n_capped = totals.n_full
        words_per_weight = max(words_per_weight, totals.open_words / totals.open_weight)

    target = least(weight * words_per_weight, cap)
    n_epochs = zeroifnull(floor(try_divide(target, size)))
    return sources.withColumns(
        {
            "target": target,
            "whole_copies": n_epochs,
            "sample_words": target - n_epochs * size,
        }
    )


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)


def _pareto_rank() -> Column:
    """Return the ratio of random odds to inclusion odds. Documents with inclusion probability >= 1 sort first."""
    probability = try_divide(
        col("sample_words") * col("priority"), col("priority_words")
    )
    return when(probability >= 1, col("draw") - 1).otherwise(
        try_divide(_odds(col("draw")), _odds(probability))
    )


def _compute_cutoff_ranks(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the rank of the last sampled document for each source that needs a sample."""
    sample_quotas = broadcast_if_small(quotas.filter(col("sample_words") > 0))
    ranked = (
        doc_stats.filter(col("size") > 0)
        .join(sample_quotas, "source")
        .withColumn("rank", _pareto_rank())
    )
    # Rescale by the source's average inclusion odds to make ranks nearly uniform and avoid skewed buckets.
    rank = col("rank")
    sample_fraction = least(col("sample_words") / col("source_size"), lit(0.99))
    uniform_rank = when(rank < 0, rank).otherwise(
        1 - 1 / (1 + rank * _odds(sample_fraction))
    )
    bucketed = ranked.withColumn("bucket", assign_bucket(uniform_rank, col("n_rows")))
    cumulative = with_prefix_sum(
        bucketed, "words_before", col("size"), "source", ["rank"]
    )
    sampled = cumulative.filter(
        col("words_before") + col("size") / 2 <= col("sample_words")
    )
    return sampled.groupBy("source").agg(F.max("rank").alias("last_rank"))
