"""A positional inverted index for phrase and proximity search over a corpus."""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    row_number,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.runtime import (
    Materializer,
    broadcast_if_small,
    materialize,
    scratch_tables,
)

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

# Documents are keyed by id and text hash, so that rows with null or duplicate ids never mix their positions.
DOCUMENT_KEY = ["doc", "version"]

# Postings take ten times the memory of their text, so each input split is indexed in this many separate segments.
N_SEGMENTS = 4

_DOCUMENTS_SCHEMA = "id long, doc long, version long, n_words long"
_POSTINGS_SCHEMA = "term long, doc long, version long, position int"
_POSTING_KEY = [*DOCUMENT_KEY, "position", "term"]


def extract_words(text: Column) -> Column:
    """Split text into words, preserving case. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def term_of(word: Column) -> Column:
    """Return the 64-bit hash of a word after lowercasing its ASCII letters only."""
    is_ascii = octet_length(word) == F.length(word)
    ascii_lowercased = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return xxhash64(when(is_ascii, lower(word)).otherwise(ascii_lowercased))


def document_key(doc_id: Column, text: Column) -> dict[str, Column]:
    return {"doc": zeroifnull(doc_id.cast("long")), "version": xxhash64(text)}


@dataclass(frozen=True)
class PhraseIndex:
    """An inverted index with one ``documents`` row per input row and one ``postings`` row per word occurrence.

    Each postings file covers one segment of the documents and is sorted by term. Building the index therefore
    needs no shuffle, and the posting list of a frequent term is spread across all files.
    """

    documents: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs_df: DataFrame,
        path: str,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "PhraseIndex":
        """Index the full text of each document into a new directory. The index can be reused across searches."""
        key_columns = [
            column.alias(name)
            for name, column in document_key(col(id_column), col(text_column)).items()
        ]
        n_words = size(extract_words(col(text_column))).cast("long").alias("n_words")
        word_counts_df = docs_df.select(
            col(id_column).cast("long").alias("id"), *key_columns, n_words
        )
        word_counts_df.write.parquet(f"{path}/documents")
        keyed_df = docs_df.select(*key_columns, col(text_column).alias("text"))
        segment_dfs = [
            _build_sorted_postings(
                keyed_df.filter(pmod("version", N_SEGMENTS) == segment)
            )
            for segment in range(N_SEGMENTS)
        ]
        reduce(DataFrame.union, segment_dfs).write.parquet(f"{path}/postings")
        return cls.load(docs_df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        documents_df = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")
        return cls(
            documents_df,
            spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{path}/postings"),
        )

    def search(self, phrases_df: DataFrame, slop: int = 0) -> DataFrame:
        """Return the phrase, document key, and ``first`` and ``last`` positions of every match.

        ``phrases_df`` must hold distinct ``phrase, terms`` rows. Terms must occur in order, with at most ``slop``
        other words among them; 0 matches exact phrases. Candidate positions come from the posting list of the
        phrase's rarest term and are filtered by that of the second rarest. Only the remaining candidates are looked
        up in the other posting lists, each shifted by its term's offset. Each occurrence of the rarest term yields
        at most one match, the one with the shortest span.
        """
        if slop < 0:
            raise ValueError("the slop must not be negative")
        with scratch_tables(phrases_df.sparkSession) as store:
            terms_df = store(self._slots_by_rarity(phrases_df, store))
            rarest_df = terms_df.filter(col("rarity") == 1)
            second_rarest_df = terms_df.filter(col("rarity") == least("length", lit(2)))
            anchor_postings_df = self.postings.join(
                broadcast_if_small(rarest_df.select("term", "phrase")), "term"
            )
            anchors_df = anchor_postings_df.select(
                "phrase", *DOCUMENT_KEY, col("position").alias("anchor")
            )
            filtered_df = self._probe(
                anchors_df, second_rarest_df, self.postings, slop, store
            ).select(*anchors_df.columns)
            candidates_df = store(filtered_df.distinct())

            candidate_docs_df = broadcast_if_small(
                store(candidates_df.select(*DOCUMENT_KEY).distinct())
            )
            hits_df = self._probe(
                candidates_df,
                terms_df,
                self.postings.join(candidate_docs_df, DOCUMENT_KEY, "left_semi"),
                slop,
                store,
            )
            return materialize(_find_phrase_matches(hits_df, slop))

    def _slots_by_rarity(self, phrases_df: DataFrame, store: Materializer) -> DataFrame:
        """Return each term of each phrase with its ``rarity`` rank and its ``offset`` from the rarest term.

        Phrases containing a term that is not in the corpus cannot match and are dropped.
        """
        length = size("terms").alias("length")
        terms_df = store(
            phrases_df.select(
                "phrase", length, posexplode("terms").alias("slot", "term")
            )
        )
        term_counts_df = store(
            _lookup_postings(self.postings, terms_df, store).groupBy("term").count()
        )
        phrase_window = Window.partitionBy("phrase")
        rarity_window = phrase_window.orderBy("count", "slot")
        ranked_df = terms_df.join(
            broadcast_if_small(term_counts_df), "term"
        ).withColumns(
            {
                "rarity": row_number().over(rarity_window),
                "offset": col("slot") - first("slot").over(rarity_window),
                "n_known": count("*").over(phrase_window),
            }
        )
        return ranked_df.filter(col("n_known") == col("length")).select(
            "phrase", "length", "term", "offset", "rarity"
        )

    @staticmethod
    def _probe(
        candidates_df: DataFrame,
        terms_df: DataFrame,
        postings_df: DataFrame,
        slop: int,
        store: Materializer,
    ) -> DataFrame:
        """Intersect candidate positions with the posting lists of the given terms.

        ``stretch`` is how much farther a term is from the anchor than it would be in an exact match.
        """
        expected_df = candidates_df.join(
            broadcast_if_small(terms_df.drop("rarity")), "phrase"
        )
        stretch_values = sequence(lit(0), when(col("offset") == 0, 0).otherwise(slop))
        adjusted_offset = col("offset") + signum("offset").cast("int") * col("stretch")
        probes_df = expected_df.withColumn(
            "stretch", explode(stretch_values)
        ).withColumn("position", col("anchor") + adjusted_offset)
        return probes_df.join(
            _lookup_postings(postings_df, terms_df, store), _POSTING_KEY, "left_semi"
        )


def _build_sorted_postings(keyed_df: DataFrame) -> DataFrame:
    tokens_df = keyed_df.select(
        *DOCUMENT_KEY, posexplode(extract_words(col("text"))).alias("position", "word")
    )
    return tokens_df.select(
        term_of(col("word")).alias("term"), *DOCUMENT_KEY, "position"
    ).sortWithinPartitions("term")


def _lookup_postings(
    postings_df: DataFrame, terms_df: DataFrame, store: Materializer
) -> DataFrame:
    return postings_df.join(
        broadcast_if_small(store(terms_df.select("term").distinct())),
        "term",
        "left_semi",
    )


def _find_phrase_matches(hits_df: DataFrame, slop: int) -> DataFrame:
    """Return the spans in which every term of a phrase occurs in order and within the slop."""
    candidates_df = hits_df.groupBy("phrase", *DOCUMENT_KEY, "anchor", "length").agg(
        collect_list(struct("offset", "stretch")).alias("hits"),
        sort_array(collect_set("offset")).alias("offsets"),
    )

    def compute_min_stretch(offsets: Column) -> Column:
        """Scan outward from the anchor, greedily matching each term at its nearest position past the previous one."""

        def match_next_term(acc: Column, offset: Column) -> Column:
            valid_hits = F.filter(
                "hits", lambda hit: (hit.offset == offset) & (hit.stretch >= acc)
            )
            return array_min(valid_hits["stretch"])

        return aggregate(offsets, lit(0), match_next_term)

    left_stretch = compute_min_stretch(
        reverse(F.filter("offsets", lambda offset: offset < 0))
    )
    right_stretch = compute_min_stretch(F.filter("offsets", lambda offset: offset > 0))
    spans_df = candidates_df.filter(size("offsets") == col("length")).withColumns(
        {
            "first": col("anchor") + array_min("offsets") - left_stretch,
            "last": col("anchor") + array_max("offsets") + right_stretch,
        }
    )
    matches_df = spans_df.filter(col("last") - col("first") < col("length") + slop)
    return matches_df.select("phrase", *DOCUMENT_KEY, "first", "last")
