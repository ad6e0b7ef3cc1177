"""Extract the main text of web pages by removing each site's template boilerplate.

Sites repeat their menus, notices and footers across pages, so every DOM subtree is hashed, the hashes are counted per
host, and recurring subtrees are removed. This cannot detect boilerplate that differs on every page, such as comments,
or the template of a host with few pages, so markup heuristics then select the main text from what remains.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillsight.llm.frames import ROW, pack_columns, unpack_columns
from tillsight.llm.kernels.page_tree import list_subtrees, strip_templates
from tillsight.llm.urls import extract_host
from tillsight.runtime import broadcast_if_small, materialize, scratch_tables

# A slot and digest value that no real subtree has. It is added to every page, so its count is the page count.
_ALL_PAGES_SENTINEL = -1


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree found on at least ``min_pages`` of its host's pages as template.

    A subtree is template if it appears on ``min_share`` of the host's pages. Ads and teasers rotate through one page
    slot, so ``turn_share`` is enough there, provided that recurring subtrees make up ``slot_share`` of the slot's
    contents and together reach ``min_share``. Articles quote each other, so a subtree inside article markup must
    reach ``article_share`` on its own. Pages with the same main text are counted once, so duplicate pages do not
    cause their text to be classified as template.
    """

    min_pages: int = 5
    min_share: float = 0.4
    turn_share: float = 0.002
    slot_share: float = 0.7
    article_share: float = 0.9

    def __post_init__(self) -> None:
        if (
            self.min_pages < 2
            or not 0 < self.turn_share <= self.min_share <= self.article_share
        ):
            raise ValueError(
                "a template needs two pages, and 0 < turn_share <= min_share <= article_share"
            )


def find_templates(
    pages_df: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the ``recurring`` subtree digests and their ``constant`` subset for each ``host`` with a template.

    The length of a host's list is bounded by its average number of subtrees per page divided by ``turn_share``,
    regardless of its page count. Pages without a host are ignored.
    """

    def meets_share(share: float, count_column: str = "count") -> Column:
        return col(count_column) >= share * col("n_pages")

    host_pages_df = pages_df.select(
        extract_host(col(url_column)).alias("host"), col(html_column).alias("html")
    )
    with scratch_tables(pages_df.sparkSession) as store:
        subtree_counts_df = store(
            _count_subtrees(host_pages_df.filter(col("host") != ""))
        )
        is_recurring = col("count") >= thresholds.min_pages
        is_total = col("slot") == _ALL_PAGES_SENTINEL
        page_counts_df = subtree_counts_df.filter(is_recurring & is_total).select(
            "host", col("count").alias("n_pages")
        )
        slot_counts_df = subtree_counts_df.groupBy("host", "slot").agg(
            F.sum(when(is_recurring, col("count"))).alias("recurring_in_slot"),
            F.sum("count").alias("all_in_slot"),
        )
        slot_counts_df = store(slot_counts_df.filter(col("recurring_in_slot") > 0))
        candidates_df = (
            subtree_counts_df.filter(is_recurring & ~is_total)
            .join(broadcast_if_small(page_counts_df), "host")
            .join(broadcast_if_small(slot_counts_df), ["host", "slot"])
        )
        is_rotating = (
            meets_share(thresholds.turn_share)
            & meets_share(thresholds.min_share, "recurring_in_slot")
            & (col("recurring_in_slot") >= thresholds.slot_share * col("all_in_slot"))
        )
        constant_digest = when(meets_share(thresholds.article_share), col("digest"))
        digest_lists = collect_list("digest").alias("recurring"), collect_list(
            constant_digest
        ).alias("constant")
        return materialize(
            candidates_df.filter(meets_share(thresholds.min_share) | is_rotating)
            .groupBy("host")
            .agg(*digest_lists)
        )


def _count_subtrees(host_pages_df: DataFrame) -> DataFrame:
    """Count the distinct pages per host that contain each subtree. Never groups by host alone, to avoid hot keys."""
    page_subtrees_df = host_pages_df.mapInArrow(
        list_subtrees,
        "host string, story long, subtrees array<struct<slot long, digest long>>",
    )
    distinct_pages_df = page_subtrees_df.groupBy("host", "story").agg(
        F.min("subtrees").alias("subtrees")
    )
    sentinel = struct(
        *[
            lit(_ALL_PAGES_SENTINEL).cast("long").alias(name)
            for name in ("slot", "digest")
        ]
    )
    subtrees_df = distinct_pages_df.select(
        "host", inline(array_append("subtrees", sentinel))
    )
    return subtrees_df.groupBy("host", "slot", "digest").count()


def extract_main_text(
    pages_df: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Replace each row's HTML with its main ``text`` and the number of ``template_blocks`` removed.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in page order. HTML that is null or has no text yields an empty string, and pages without a host rely on
    markup heuristics only. Duplicate rows are preserved. Existing ``text`` and ``template_blocks`` columns are
    overwritten, and empty input returns an empty result.
    """
    templates_df = broadcast_if_small(
        find_templates(pages_df, thresholds, url_column, html_column)
    )
    packed_df = pack_columns(
        pages_df, host=extract_host(col(url_column)), html=col(html_column)
    )
    joined_df = packed_df.withColumn(ROW, col(ROW).dropFields(html_column)).join(
        templates_df, "host", "left"
    )
    schema = (
        StructType([joined_df.schema[ROW]])
        .add("text", "string")
        .add("template_blocks", "long")
    )
    return unpack_columns(
        joined_df.mapInArrow(strip_templates, schema), "text", "template_blocks"
    )
