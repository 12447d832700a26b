"""Allow and block rules for URLs, matched through hashes, in Spark's own functions.

A rule names a host and the start of a path. It fits the host and all its subdomains. Each URL is expanded into
expressions, a suffix of its host followed by a prefix of its path, of the shapes that the rules have. They meet
the rules in an equi-join on short hash prefixes; full digests then confirm a rule.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that rules and expressions are joined on.
_PREFIX_DIGITS = 8
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to the path, with A-Z in lower case; empty for other texts and for null.

    User names and ports stay part of the host.
    """
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty for texts without `://` and for null."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def prepare_rules(rules: DataFrame) -> DataFrame:
    """(prefix, rules) from (host, path, verdict): all rules whose digests start alike, with their shape.

    Hosts are compared in lower case. A null path counts as `/`. Rules without a host, without a verdict, or
    with a path that doesn't start with `/` can't fit and are left out.
    """
    rules = rules.select(F.translate("host", ascii_uppercase, ascii_lowercase).alias("host"), F.coalesce("path", F.lit("/")).alias("path"), "verdict")
    rules = rules.where("host <> '' AND verdict IS NOT NULL AND (path = '' OR path LIKE '/%')")
    rule = F.concat("host", "path")
    digest = F.sha2(rule.cast("binary"), 256)
    one = F.struct(
        digest.alias("digest"), F.length(rule).alias("length"), F.length("host").alias("host_length"), "verdict", rule.alias("rule"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("path_length"),
    )
    return rules.groupBy(F.left(digest, F.lit(_PREFIX_DIGITS)).alias("prefix")).agg(F.collect_set(one).alias("rules"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add to every row the columns host, path, rule and verdict; existing columns of these names are replaced.

    Of the rules that fit, the longest wins, counted in characters of host and path; then the one with the longer
    host, then `block` before `allow`. Where none fits, rule is null and the verdict is the default. Rows may
    repeat; a null URL has an empty host and path and no rule. `rules` has the columns host, path and verdict.

    The shapes of the rules (labels of the host, length of the path) are read into the driver; they are bounded by
    the longest rule, not by the number of rules.
    """
    rules = prepare_rules(rules)
    shapes = rules.select(F.explode("rules").alias("r")).select("r.labels", "r.path_length").distinct().collect()
    pages = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    shape = F.explode(F.array([F.struct(F.lit(s.labels).alias("labels"), F.lit(s.path_length).alias("path_length")) for s in sorted(shapes)]))
    fits = "labels <= size(split(host, '[.]')) AND path_length <= length(path)"
    expression = F.expr("concat(substring_index(host, '.', -labels), left(path, path_length))")
    expanded = (
        pages.select("host", "path", shape.alias("shape")).where("host <> ''")
        .select("host", "path", "shape.*").where(fits).withColumn("digest", F.sha2(expression.cast("binary"), 256))
    )
    met = expanded.withColumn("prefix", F.left("digest", F.lit(_PREFIX_DIGITS))).join(rules, "prefix")
    confirmed = met.select("host", "path", F.inline(F.filter("rules", lambda r: r["digest"] == F.col("digest"))))
    order = F.struct("length", "host_length", F.col("verdict") == "block", "verdict")
    judged = confirmed.groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), order).alias("found"))
    columns = [c for c in pages.columns if c not in ("rule", "verdict")]
    return pages.select(columns).join(judged, ["host", "path"], "left").select(
        *columns, F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(default)).alias("verdict")
    )
