"""URL allowlist and blocklist matching by host and path, using only Spark SQL functions.

A rule is an expression such as `example.com/en/`. Each URL is expanded into a few candidate
expressions, each combining a host suffix with a path prefix. This turns matching into an
equi-join, so it scales to any number of rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    inline,
    left,
    lit,
    posexplode_outer,
    regexp_count,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tillhouse.llm.columns import (
    with_columns_evaluated_once,
    input_partition_id,
    url_host,
    url_path,
)
from tillhouse.operators.lookup import lookup

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `classify_urls` from a short list of `(verdict, host, path)` tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.sql("SELECT 1").select(
        inline(rule_array.cast("array<struct<verdict:string,host:string,path:string>>"))
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return each page's `page_id`, `url`, `host` and `path`, with the best matching `rule` and its `verdict`.

    A rule matches its host and all subdomains when the URL's path starts with the rule's path. The
    longest rule takes precedence; ties go to a block rule, then to the longer host. If no rule matches,
    `rule` is null and the verdict is `default`. This includes null URLs and URLs without `://`, whose
    host and path are empty. Duplicate pages are preserved, IDs may be null, other columns are ignored,
    and empty `pages` input returns no rows.

    Args:
        rules: `verdict`, `host` and `path`. A null or empty path covers the whole host. Rules are
            ignored if they lack a host, or if their verdict is neither `allow` nor `block`.
        prefix_bytes: length of the SHA-256 prefix used as the join key; the full digest verifies a match.
    """
    rules = _prepare_rules(rules)
    digest = unhex(sha2("expression", 256))
    hash_prefix = substring("digest", 1, prefix_bytes).alias("prefix")

    precedence = F.length("expression"), col("verdict") == BLOCK, F.length("host")
    decision = struct(struct(*precedence).alias("precedence"), "expression", "verdict")
    rules_by_prefix = (
        rules.groupBy(digest.alias("digest"))
        .agg(F.max(decision).alias("decision"))
        .groupBy(hash_prefix)
        .agg(collect_list(struct("digest", "decision")).alias("listed"))
    )

    page_cols = ["page_id", "url", "host", "path"]
    candidates = (
        with_columns_evaluated_once(
            pages.select("page_id", "url", input_partition_id()),
            host=url_host("url"),
            path=url_path("url"),
        )
        .select(
            *page_cols,
            "split",
            posexplode_outer(_url_expressions(rules)).alias("place", "expression"),
        )
        .select(*page_cols, "split", "place", digest.alias("digest"))
        .select("*", hash_prefix)
    )
    matched_decision = get(
        F.filter("listed", lambda entry: entry["digest"] == col("digest")), 0
    )["decision"]
    classified = (
        lookup(candidates, rules_by_prefix, ["prefix"])
        .groupBy(*page_cols, "split")
        .agg(
            F.max(matched_decision).alias("decision"),
            count_if(coalesce("place", lit(0)) == 0).alias("copies"),
        )
    )
    return classified.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *page_cols,
        col("decision.expression").alias("rule"),
        coalesce("decision.verdict", lit(default)).alias("verdict"),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules, normalize the host and path, and add the `expression` column."""
    host = url_host(concat(lit("://"), "host"))
    path = coalesce("path", lit(""))
    is_well_formed = col("host").rlike(r"\A[^/?#]+\z") & (
        (path == "") | path.startswith("/")
    )
    return rules.filter(is_well_formed & col("verdict").isin(ALLOW, BLOCK)).select(
        "verdict",
        host.alias("host"),
        path.alias("path"),
        concat(host, path).alias("expression"),
    )


def _url_expressions(rules: DataFrame) -> Column:
    """Combine every `host` suffix with every `path` prefix, up to the maximum depths found in `rules`.

    Paths are truncated after each slash, and at the length of each rule path that has no trailing slash.
    """
    host, path = col("host"), col("path")
    label_count = regexp_count(host, lit(r"\.")) + 1
    slash_count = regexp_count(path, lit("/"))
    partial_path_length = when(~path.endswith("/"), F.length(path))
    rule_stats = rules.agg(
        F.max(label_count), F.max(slash_count), collect_set(partial_path_length)
    )
    max_labels, max_slashes, partial_path_lengths = rule_stats.first()

    def capped_range(count: Column, limit: int | None) -> Column:
        return F.slice(
            lit(list(range(1, (limit or 0) + 1))).cast("array<int>"), 1, count
        )

    def substring_index(text: Column, separator: str, count: Column) -> Column:
        return call_function("substring_index", text, lit(separator), count)

    host_suffixes = transform(
        capped_range(label_count, max_labels), lambda n: substring_index(host, ".", -n)
    )
    dir_prefixes = transform(
        capped_range(slash_count, max_slashes),
        lambda n: concat(substring_index(path, "/", n), lit("/")),
    )
    partial_prefixes = transform(
        lit(sorted(partial_path_lengths)).cast("array<int>"),
        lambda length: left(path, length),
    )
    path_prefixes = array_union(dir_prefixes, partial_prefixes)
    return flatten(
        transform(
            path_prefixes,
            lambda prefix: transform(
                host_suffixes, lambda suffix: concat(suffix, prefix)
            ),
        )
    )
