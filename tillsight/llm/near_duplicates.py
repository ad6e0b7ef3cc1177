"""Near-duplicate document detection with b-bit MinHash and locality-sensitive hashing (LSH).

Identical shingle sets are deduplicated to one representative. Representatives that match on an LSH band share a
bucket and become candidates. Bit counts on the packed signatures filter out most false positives, and the remaining
pairs are verified against the full shingle sets.

A bucket may hold a third of the corpus, so its pairs are never all expanded into rows. Each member is first compared
with one pivot, which resolves a true duplicate cluster in linear time. Members still in different connected
components are then compared in tiles of bounded size, and each tile emits only the few edges that merge components.
No candidate pair is missed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillsight.llm.components import connected_components, with_root
from tillsight.llm.frames import pack_columns, unpack_columns, with_duplicate_index
from tillsight.llm.kernels.minhash import MinHash
from tillsight.runtime import (
    Materializer,
    broadcast_if_small,
    materialize,
    scratch_tables,
)

# A tile compares two blocks of a bucket. Block size grows with the square root of the bucket size, up to roughly
# these limits.
BLOCK_MEMBERS = 1024
BLOCK_SHINGLES = 2**19

_SKETCH_SCHEMA = (
    "id long, n_shingles long, digest binary, signature array<long>, bands array<long>"
)
_LINK_SCHEMA = "a long, b long"
_TILE = ("bucket", "first_block", "second_block")


def find_near_duplicates(
    docs_df: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Text that is null or has no words yields no shingles and no edges. A row with a null id has no edges and a null
    component, and is kept. Rows that share an id are treated as one document with the edges of all its texts. Other
    columns are ignored, and empty input returns an empty result.
    """
    texts_df = docs_df.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    with scratch_tables(docs_df.sparkSession) as store:
        sketches_df = store(texts_df.mapInArrow(minhash.sketch_texts, _SKETCH_SCHEMA))
        valid_df = sketches_df.filter(col("id").isNotNull() & (col("n_shingles") > 0))
        distinct_df, duplicate_edges_df = _deduplicate_shingle_sets(valid_df, store)
        members_df = store(_find_bucket_members(distinct_df, store))

        candidate_ids_df = broadcast_if_small(store(members_df.select("id").distinct()))
        candidates_df = store(distinct_df.join(candidate_ids_df, "id", "left_semi"))
        candidate_texts_df = texts_df.join(candidate_ids_df, "id", "left_semi")
        shingles_df = store(
            candidate_texts_df.mapInArrow(
                minhash.shingle_texts, "id long, digest binary, shingles binary"
            )
        )

        pivot_components_df = connected_components(
            _find_pivot_edges(members_df, candidates_df, shingles_df, minhash).union(
                duplicate_edges_df
            ),
            store,
        )
        tiles_df = _assign_tiles(
            with_root(members_df, pivot_components_df, "id", "label"),
            candidates_df,
            store,
        )
        tile_components_df = connected_components(
            _find_tile_edges(tiles_df, shingles_df, minhash), store
        )

        labelled_df = with_root(
            with_root(
                sketches_df.select("id", "n_shingles"),
                pivot_components_df,
                "id",
                "label",
            ),
            tile_components_df,
            "label",
            "label",
        )
        is_kept = col("id").eqNullSafe(col("label"))
        result_df = labelled_df.select("id", "n_shingles", "label", is_kept)
        return materialize(
            result_df.toDF(id_column, "n_shingles", "component_id", "kept")
        )


def drop_near_duplicates(
    docs_df: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns, deduplicated on id and text."""
    components_df = find_near_duplicates(docs_df, minhash, id_column, text_column)
    dropped_ids_df = broadcast_if_small(
        components_df.filter(~col("kept")).select(col(id_column).alias("id"))
    )
    dedup_key = struct(col(id_column).alias("id"), xxhash64(text_column).alias("text"))
    packed_df = pack_columns(docs_df, id=col(id_column), identity=dedup_key).join(
        dropped_ids_df, "id", "left_anti"
    )
    return unpack_columns(with_duplicate_index(packed_df).filter(col("copy") == 0))


def estimate_similarity(
    signature_a: Column, signature_b: Column, minhash: MinHash
) -> Column:
    """Estimate the Jaccard similarity from two packed signatures, corrected for hash collisions."""
    n_words = minhash.n_hashes // 64

    def count_mismatches(word_index: int) -> Column:
        xor_planes = [
            signature_a[i].bitwiseXOR(signature_b[i])
            for i in range(word_index, n_words * minhash.bits, n_words)
        ]
        return bit_count(reduce(lambda acc, plane: acc.bitwiseOR(plane), xor_planes))

    return minhash.estimate(
        sum(count_mismatches(word_index) for word_index in range(n_words))
    )


def _deduplicate_shingle_sets(
    sketches_df: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set with its ``copies`` count, and the edges from its duplicates to it."""
    groups_df = sketches_df.groupBy("digest").agg(
        F.min("id").alias("first"), count("*").alias("copies")
    )
    duplicate_groups_df = broadcast_if_small(store(groups_df.filter(col("copies") > 1)))
    unique_df = sketches_df.join(duplicate_groups_df, "digest", "left_anti").withColumn(
        "copies", lit(1)
    )
    duplicates_df = sketches_df.join(duplicate_groups_df, "digest")
    representatives_df = store(
        duplicates_df.filter(col("id") == col("first"))
        .drop("first")
        .dropDuplicates(["digest"])
    )
    return unique_df.unionByName(representatives_df), duplicates_df.select(
        "id", "first"
    )


def _find_bucket_members(distinct_df: DataFrame, store: Materializer) -> DataFrame:
    """Return the members of every LSH bucket with more than one, along with its ``pivot`` and ``n_members``.

    The most duplicated text is likely the original, so it is chosen as the pivot. Ties are broken by a per-bucket
    hash, so that an outlier chosen as the pivot of one bucket does not affect the cluster's other buckets.
    """
    entries_df = distinct_df.select(
        "id", "n_shingles", "copies", posexplode("bands").alias("band", "bucket")
    )
    pivot_score = col("copies") + xxhash64("bucket", "id") / 2.0**64
    buckets_df = entries_df.groupBy("bucket").agg(
        max_by("id", pivot_score).alias("pivot"), count("*").alias("n_members")
    )
    shared_buckets_df = broadcast_if_small(
        store(buckets_df.filter(col("n_members") > 1))
    )
    return entries_df.drop("copies").join(shared_buckets_df, "bucket")


def _find_pivot_edges(
    members_df: DataFrame,
    candidates_df: DataFrame,
    shingles_df: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Return the verified edges between bucket members and their pivots."""

    def join_both_sides(
        pairs_df: DataFrame, lookup_df: DataFrame, column: str
    ) -> DataFrame:
        for side in ("a", "b"):
            pairs_df = pairs_df.join(
                lookup_df.select(
                    col("id").alias(side), col(column).alias(f"{column}_{side}")
                ),
                side,
            )
        return pairs_df

    non_pivots_df = members_df.filter(col("id") != col("pivot"))
    pairs_df = non_pivots_df.select(
        greatest("id", "pivot").alias("a"), least("id", "pivot").alias("b")
    ).distinct()
    similarity = estimate_similarity(col("signature_a"), col("signature_b"), minhash)
    likely_pairs_df = (
        join_both_sides(pairs_df, candidates_df, "signature")
        .filter(similarity >= minhash.least_estimate)
        .select("a", "b")
    )
    non_empty_df = shingles_df.filter(length("shingles") > 0)
    return join_both_sides(likely_pairs_df, non_empty_df, "shingles").mapInArrow(
        minhash.confirm_pairs, _LINK_SCHEMA
    )


def _assign_tiles(
    members_df: DataFrame, candidates_df: DataFrame, store: Materializer
) -> DataFrame:
    """Replicate each member of a bucket that still spans several components to every tile that includes its block.

    Blocks of the bucket's smaller components are numbered first, followed by those of its largest component, which
    do not need to be compared with each other.
    """
    members_per_block = least(4 * sqrt("n_members"), lit(BLOCK_MEMBERS))
    block_fraction = least(
        greatest(col("n_shingles") / BLOCK_SHINGLES, 1 / members_per_block), lit(1.0)
    )
    pending_df = members_df.filter((col("n_members") > 2) & (col("id") != col("pivot")))
    components_df = pending_df.groupBy("bucket", "label").agg(
        F.sum(block_fraction).alias("blocks")
    )
    layouts_df = components_df.groupBy("bucket").agg(
        max_by("label", "blocks").alias("main"),
        ceil(F.max("blocks")).alias("n_main"),
        ceil(F.sum("blocks") - F.max("blocks")).alias("n_lesser"),
    )
    unresolved_df = pending_df.join(
        broadcast_if_small(store(layouts_df.filter(col("n_lesser") > 0))), "bucket"
    )

    in_main = col("label") == col("main")
    n_lesser = col("n_lesser")
    id_hash = xxhash64("id")
    block = when(in_main, n_lesser + pmod(id_hash, "n_main")).otherwise(
        pmod(id_hash, n_lesser)
    )
    n_partners = when(in_main, n_lesser).otherwise(n_lesser + col("n_main"))
    assigned_df = unresolved_df.select(
        "bucket",
        "band",
        "id",
        "label",
        block.alias("block"),
        n_partners.alias("n_partners"),
    )
    replicated_df = assigned_df.join(
        candidates_df.select("id", "digest", "signature", "bands"), "id"
    ).withColumn("partner", explode(sequence(lit(0), col("n_partners") - 1)))
    tile_columns = {
        "first_block": least("block", "partner"),
        "second_block": greatest("block", "partner"),
    }
    return replicated_df.withColumns(tile_columns).drop("n_partners", "partner")


def _find_tile_edges(
    tiles_df: DataFrame, shingles_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between components. Full shingle sets are joined only to tiles with pairs left to verify."""
    shortlist_df = tiles_df.groupBy(*_TILE).applyInArrow(
        lambda tile: minhash.shortlist_tile(tile), tiles_df.schema
    )
    with_shingles_df = shortlist_df.join(
        shingles_df.dropDuplicates(["id", "digest"]), ["id", "digest"]
    )
    return with_shingles_df.groupBy(*_TILE).applyInArrow(
        lambda tile: minhash.link_tile(tile), _LINK_SCHEMA
    )
