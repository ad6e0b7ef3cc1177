"""Detect benchmark contamination in a training corpus using a positional inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillsight.llm.frames import pack_columns, unpack_columns
from tillsight.llm.phrase_index import (
    DOCUMENT_KEY,
    PhraseIndex,
    document_key,
    term_of,
    extract_words,
)
from tillsight.runtime import (
    broadcast_if_small,
    materialize,
    scratch_folder,
    scratch_tables,
)

NGRAM_SIZE = 10


def extract_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Explode ``item_id, text`` rows into word n-grams, returned as ``item_id, phrase, terms``.

    An item shorter than ``ngram_size`` yields a single n-gram, and an item with no words yields none. Identical
    n-grams share the same ``phrase`` hash.
    """
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        "item_id", transform(extract_words(col("text")), term_of).alias("terms")
    )
    starts = sequence(lit(1), greatest(size("terms") - ngram_size + 1, lit(1)))
    ngram_array = transform(starts, lambda start: F.slice("terms", start, ngram_size))
    ngrams = items.select("item_id", explode(ngram_array).alias("terms")).filter(
        size("terms") > 0
    )
    return ngrams.withColumn("phrase", xxhash64("terms"))


def compute_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    slop: int = 0,
) -> DataFrame:
    """Annotate every row of ``index.documents`` with its n-gram overlap with the benchmark.

    ``n_hit`` is the number of words covered by any match, ``spans`` lists the first and last word position of each
    match, and ``item_ids`` lists the matched benchmark items as sorted strings. ``slop`` is the maximum number of
    intervening words allowed within a match.

    Null texts and texts with no words have no hits. Duplicate rows each get a result, and rows with a shared or
    null id are evaluated on their own text. Benchmark rows with the same id count as one item; those with a null id
    produce hits but are omitted from ``item_ids``. An empty benchmark produces no hits, and an empty corpus no rows.
    """
    with scratch_tables(benchmark.sparkSession) as checkpoint:
        ngrams = checkpoint(extract_benchmark_ngrams(benchmark, ngram_size))
        matches = index.search(ngrams.select("phrase", "terms").distinct(), slop)
        phrase_items = checkpoint(
            ngrams.select("phrase", col("item_id").cast("string")).distinct()
        )
        per_document = (
            matches.join(broadcast_if_small(phrase_items), "phrase")
            .groupBy(*DOCUMENT_KEY)
            .agg(
                sort_array(collect_set(struct("first", "last"))).alias("spans"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )
        hit_positions = flatten(
            transform("spans", lambda span: sequence(span["first"], span["last"]))
        )
        hits = checkpoint(
            per_document.withColumn(
                "n_hit", size(array_distinct(hit_positions)).cast("long")
            )
        )
        report = index.documents.join(broadcast_if_small(hits), DOCUMENT_KEY, "left")
        defaults = {"n_hit": lit(0), "spans": array(), "item_ids": array()}
        return materialize(
            report.withColumns(
                {name: coalesce(name, default) for name, default in defaults.items()}
            )
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    slop: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Run :func:`compute_contamination` against a temporary index of ``docs``. Extra columns are ignored."""
    with scratch_folder(docs.sparkSession) as index_dir:
        return compute_contamination(
            PhraseIndex.build(docs, index_dir, id_column, text_column),
            benchmark,
            ngram_size,
            slop,
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    slop: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, preserving all input columns."""
    report = find_contamination(
        docs, benchmark, ngram_size, slop, id_column, text_column
    )
    contaminated_keys = broadcast_if_small(
        report.filter(col("n_hit") > 0).select(*DOCUMENT_KEY)
    )
    packed = pack_columns(docs, **document_key(col(id_column), col(text_column)))
    return unpack_columns(packed.join(contaminated_keys, DOCUMENT_KEY, "left_anti"))
