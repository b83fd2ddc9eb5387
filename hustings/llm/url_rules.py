"""Allow or block pages by URL, using rule lists of any size.

Each rule is indexed by its literal token that occurs in the fewest URLs. A URL is joined only to the rules indexed
under its own tokens, and only those rules' regular expressions are evaluated.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.evaluation import evaluate_once
from hustings.functions.text import null_to_empty
from hustings.llm.corpus import InputTable, ascii_lower, stored
from hustings.scale.joins import Lookup

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A pattern token matches a whole URL token unless it is adjacent to a wildcard or an unanchored end.
_WHOLE_TOKEN_PATTERN = "(?<=[^A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL's tokens, so rules without a whole token are evaluated against all URLs.
_MATCH_ALL_TOKEN = ""


class UrlRule(NamedTuple):
    """An Adblock-style pattern, matched against a URL's host (lowercased), path and query.

    ``*`` matches any text, and ``^`` matches either end or any character except an ASCII letter or digit. A leading
    ``||`` anchors the pattern to the start of the host or one of its labels; a leading or trailing ``|`` anchors it to
    the start or end. Among matching rules, the highest ``priority`` wins, then the longest pattern, then ``block``.
    """

    pattern: str
    verdict: str = "block"
    priority: int = 0
    match_case: bool = False


SITE_PRIORITY = 1


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Build a rule for a ``path`` prefix on a host and its subdomains. It takes precedence over plain patterns."""
    return UrlRule(f"||{host}{path}", verdict, SITE_PRIORITY, match_case=True)


SITE_RULES = (
    site_rule("block", "net"),
    site_rule("allow", "example.net", "/en/"),
    site_rule("block", "example.com", "/de/"),
    site_rule("allow", "org", "/fr/"),
)

# Patterns for gambling, adult, pill-selling, spam and advertising sites, and for pages without prose.
UNWANTED_PATTERNS = (
    "^casino^ ^poker^ ^bets^ ^betting^ ^jackpot^ "
    "||adult^ ^porn^ ^xxx^ ^escorts^ "
    "^viagra^ ^cheap^pills^ ^buy^*^pills^ "
    "||spam^ ^link^farm^ ||ads^ ^adserver^ /banners/ "
    "/wp-login.php /wp-admin/ /cart/ /checkout/ ^sessionid= .exe| .zip| .jpg| .png| .gif| .css|"
).split()
DEFAULT_RULES = (*SITE_RULES, *map(UrlRule, UNWANTED_PATTERNS))


def create_rules_df(
    spark: SparkSession, rules: Sequence[UrlRule] = DEFAULT_RULES
) -> DataFrame:
    """Create a DataFrame from a small rule list. For large lists, prefer reading files into the same schema."""
    schema = "array<struct<pattern string, verdict string, priority int, match_case boolean>>"
    rules_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules]).cast(schema)
    return spark.range(1, numPartitions=1).select(F.inline(rules_array))


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``verdict`` and the winning ``pattern`` and ``priority`` to every row of ``pages_df``.

    ``rules_df`` has the columns of ``UrlRule``; rules with a null or empty pattern or a null verdict are ignored. The
    host runs from the first ``://`` in ``url`` to ``/``, ``?`` or ``#``, and the path from there to ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. If no rule matches, the verdict is ``default``.

    URLs are never truncated, and duplicates are evaluated once. Empty input returns no rows. Other columns pass
    through unchanged, including nulls, unless their names collide with an added column.
    """
    input_table = InputTable(pages_df, "url")
    host, path, query = (
        F.regexp_extract(null_to_empty("url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    parsed_df = input_table.rows.withColumns(
        {"host": evaluate_once(host, ascii_lower), "path": path}
    )
    parsed_df = parsed_df.withColumn("address", F.concat("host", "path", query))

    urls_df = stored(parsed_df.select("address").distinct())
    url_tokens_df = urls_df.withColumn(
        "token", F.explode(_extract_tokens("address", _TOKEN_PATTERN))
    )
    candidates_df = (
        _index(rules_df, url_tokens_df)
        .attach(url_tokens_df)
        .select("address", F.inline("rules"))
    )
    precedence = F.struct(
        "priority", F.length("pattern").alias("length"), "verdict", "pattern"
    )
    best_matches_df = (
        candidates_df.filter(F.regexp_like("address", "expression"))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
        .select("address", "winner.verdict", "winner.pattern", "winner.priority")
    )
    result_df = (
        Lookup(best_matches_df, ["address"])
        .attach(parsed_df, "left")
        .fillna(default, ["verdict"])
    )
    return input_table.restore(
        result_df, "host", "path", "verdict", "pattern", "priority"
    )


def _extract_tokens(col_name: str, pattern: str) -> Column:
    tokens = F.transform(
        F.regexp_extract_all(col_name, F.lit(pattern), 0), lambda token: F.lower(token)
    )
    return F.array_union(tokens, F.array(F.lit(_MATCH_ALL_TOKEN)))


def _index(rules_df: DataFrame, url_tokens_df: DataFrame) -> Lookup:
    """Build an inverted index from ``token`` to ``rules``, keying each rule by its rarest token across all URLs."""
    valid_df = rules_df.select(*UrlRule._fields).filter(
        (F.col("pattern") != "") & F.col("verdict").isNotNull()
    )
    valid_df = valid_df.fillna({"priority": 0, "match_case": False})
    rule_tokens_df = valid_df.withColumn(
        "token", F.explode(_extract_tokens("pattern", _WHOLE_TOKEN_PATTERN))
    )
    counts_df = (
        Lookup(rule_tokens_df.select("token").distinct(), ["token"])
        .attach(url_tokens_df)
        .groupBy("token")
        .count()
    )
    token_rank = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    indexed_df = (
        Lookup(counts_df, ["token"])
        .attach(rule_tokens_df, "left")
        .groupBy(*UrlRule._fields)
        .agg(F.min_by("token", token_rank).alias("token"))
    )
    rule = F.struct(
        "pattern", "verdict", "priority", _build_rule_regex().alias("expression")
    )
    return Lookup(
        indexed_df.groupBy("token").agg(F.collect_list(rule).alias("rules")), ["token"]
    )


def _build_rule_regex() -> Column:
    """Translate a rule's pattern into a regular expression.

    Each wildcard uses an atomic group that commits to the first match of the next segment, preventing backtracking.
    """
    pattern = F.col("pattern")
    escaped = F.regexp_replace(
        F.regexp_replace(pattern, r"\A\|\|?|\|\z", ""), r"[\\.+?()\[\]{}$|]", r"\\$0"
    )
    body = F.replace(escaped, F.lit("^"), F.lit(r"(?:\A|[^A-Za-z0-9]|\z)"))
    anchored_body = F.concat(body, F.when(pattern.endswith("|"), r"\z").otherwise(""))
    start_anchor = F.when(pattern.startswith("||"), r"\A(?:[^/?]*?\.)??").when(
        pattern.startswith("|"), r"\A"
    )
    flags = F.when(F.col("match_case"), "(?s)").otherwise("(?si)")
    segments = F.replace(anchored_body, F.lit("*"), F.lit(")(?>.*?"))
    return F.concat(
        flags, F.lit("(?>"), start_anchor.otherwise(r"\A.*?"), segments, F.lit(")")
    )
