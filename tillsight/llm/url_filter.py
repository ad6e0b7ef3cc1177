"""Rule-based URL filtering, with an inverted index so that each URL is checked against only a few rules.

A token is a run of ASCII letters and digits. Each rule is indexed by the rarest token that a matching URL must
contain. URLs are joined to candidate rules on their tokens, and only those rules' regular expressions are evaluated.

A rule has a ``host`` pattern, which matches that host and its subdomains, and a ``path`` pattern, which matches a
prefix of the path and query. In both, ``*`` matches any text and ``^`` a token boundary; a trailing ``|`` anchors the
end of the path. Host matching is ASCII case-insensitive and path matching is case-sensitive.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    raise_error,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    when,
    zeroifnull,
)

from tillsight.llm.frames import pack_columns, unpack_columns
from tillsight.llm.urls import (
    ascii_lower,
    extract_host,
    extract_path_and_query,
    extract_path,
)
from tillsight.runtime import (
    Materializer,
    broadcast_if_small,
    create_local_df,
    materialize,
    scratch_tables,
)

ALLOW, BLOCK = "allow", "block"

# Added to every URL's tokens as the join key for rules that contain no complete token.
_WILDCARD_TOKEN = ""


class Rule(NamedTuple):
    """An allow or block rule. Among matches, the highest ``priority`` wins, then the longest, then a block rule."""

    action: str
    host: str
    path: str = ""
    priority: int = 0


# Keywords for gambling, adult, pharmacy spam, advertising and tracking hosts, and paths that serve no prose.
BLOCKED_HOST_WORDS = """ads adserver adult bets betting casino casinos escort gambling jackpot malware phishing pills
    poker porn spam tracker viagra warez xxx""".split()
BLOCKED_PATHS = (
    "/wp-admin/",
    "/wp-login.php",
    "/cgi-bin/",
    "*/ads/",
    "*/adclick^",
    "*.exe|",
    "*.apk|",
)

BLOCKLIST_RULES = (
    *[Rule(BLOCK, f"*^{word}^*") for word in BLOCKED_HOST_WORDS],
    *[Rule(BLOCK, "*", path) for path in BLOCKED_PATHS],
)


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a short list of rules. Large rule sets can be read from any source with this schema."""
    return create_local_df(
        spark,
        map(Rule._asdict, rules),
        "action string, host string, path string, priority int",
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule``, its ``priority`` and the ``verdict`` to every row.

    If no rule matches, the rule is null and the verdict is ``default``. A null URL or one without ``://`` has an
    empty host and path. A null pattern matches anything, a null priority is 0, and an unknown action raises an error.
    Each distinct URL is evaluated once and the result is joined back to its rows. Existing columns with the output
    names are replaced. Empty input produces empty output.
    """
    url = col(url_column)
    packed_df = pack_columns(
        pages,
        host=extract_host(url),
        path=extract_path(url),
        address=concat(extract_host(url), extract_path_and_query(url)),
    )
    with scratch_tables(pages.sparkSession) as materializer:
        token_array = regexp_extract_all(
            ascii_lower(col("address")), lit("[a-z0-9]+"), 0
        )
        addresses = materializer(
            packed_df.select("address")
            .distinct()
            .withColumn("tokens", array_distinct(token_array))
        )
        url_tokens = addresses.select(
            "address", explode(array_append("tokens", _WILDCARD_TOKEN)).alias("token")
        )
        rule_index = broadcast_if_small(
            materializer(index_rules(rules, url_tokens, materializer))
        )
        matches = url_tokens.join(rule_index, "token").filter(
            regexp_like("address", "regex")
        )
        precedence = struct(col("priority"), length("rule"), col("action"), col("rule"))
        best_matches = materialize(
            matches.groupBy("address").agg(F.max(precedence).alias("winner"))
        )
    classified_df = packed_df.join(
        broadcast_if_small(best_matches), "address", "left"
    ).withColumns(
        {
            "rule": col("winner.rule"),
            "priority": col("winner.priority"),
            "verdict": coalesce("winner.action", lit(default)),
        }
    )
    return unpack_columns(classified_df, "host", "path", "rule", "priority", "verdict")


def index_rules(
    rules: DataFrame, url_tokens: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return each distinct rule with its ``regex``, keyed by its ``token`` that occurs in the fewest URLs."""
    host = ascii_lower(coalesce("host", lit("*")))
    path = coalesce("path", lit(""))
    action_error = raise_error(concat(lit("a rule must allow or block: "), host, path))
    # Both ends of a host are token boundaries. The end of a path is not, and neither is either side of a wildcard.
    delimited = ascii_lower(concat(lit("^"), host, lit("^"), path))
    literals = regexp_extract_all(
        delimited, lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0
    )
    compiled_rules = rules.select(
        concat(host, path).alias("rule"),
        when(col("action").isin(ALLOW, BLOCK), col("action"))
        .otherwise(action_error)
        .alias("action"),
        zeroifnull("priority").alias("priority"),
        _build_rule_regex(host, path).alias("regex"),
        explode(
            when(size(literals) > 0, literals).otherwise(array(lit(_WILDCARD_TOKEN)))
        ).alias("token"),
    )
    rule_tokens = broadcast_if_small(
        materializer(compiled_rules.select("token").distinct())
    )
    token_counts = materializer(
        url_tokens.join(rule_tokens, "token", "left_semi").groupBy("token").count()
    )
    rarest_token = min_by(
        "token", struct(zeroifnull("count"), -length("token"), "token")
    )
    rules_with_counts = compiled_rules.join(
        broadcast_if_small(token_counts), "token", "left"
    )
    return rules_with_counts.groupBy("rule", "action", "priority", "regex").agg(
        rarest_token.alias("token")
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    def to_regex(pattern: Column, wildcard_regex: str) -> Column:
        escaped = regexp_replace(
            regexp_replace(pattern, r"\*+", "*"), r"[\\.\[\]{}()+?$|]", r"\\$0"
        )
        with_boundaries = replace(
            escaped, lit("^"), lit("(?:(?<![a-zA-Z0-9])|(?![a-zA-Z0-9]))")
        )
        return replace(with_boundaries, lit("*"), lit(wildcard_regex))

    end_anchor = when(path.endswith("|"), r"(?=\?|\z)").otherwise("")
    path_regex = concat(to_regex(regexp_replace(path, r"\|\z", ""), ".*"), end_anchor)
    return concat(
        lit(r"(?s)\A(?:[^/?]*\.)?"),
        to_regex(host, "[^/?]*"),
        lit(r"(?=[/?]|\z)"),
        path_regex,
    )
