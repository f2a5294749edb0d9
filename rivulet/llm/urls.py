"""URL filter: explicit host and path rules, and path templates judged by the rules' own verdicts.

The urls of each host form a tree of path templates.  Segments that vary become wildcards: those with
digits at once, and rare ones where a branch has many different ones; frequent segments keep their own
templates, so that a rule for one of them does not judge the others.  Urls that a rule decides label the
templates they fall in.  Branches of one parent with about the same share of blocked urls are merged, and
a template is rejected when its smoothed share of blocked urls is high.  Everything is counted on distinct
paths, so a hot host or a repeated url costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import read_table

# (host, start of the path, verdict); a rule holds for the host and its subdomains.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Segments of a path that the tree tells apart; what follows counts as one more segment.
DEPTH = 3
# A branch with more different segments than this varies there, if most segments are rare.
MOST_BRANCHES = 50
# A segment with fewer urls than this is rare.
FREQUENT_FROM = 5
# Strength of the prior share, in urls, and the share from which a template is rejected.
PRIOR, STRENGTH, REJECT_FROM = 0.1, 5.0, 0.8
_KEYS = ("host", *(f"s{i}" for i in range(DEPTH + 1)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty for a null url or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, or null.  Meant for a short list of rules."""
    longest_first = sorted(rules, key=lambda r: len(r[0] + r[1]), reverse=True)
    fits = [
        F.when(
            ((host == h) | host.endswith("." + h)) & path.startswith(p),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for h, p, verdict in longest_first
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _segments(path: Column) -> list[Column]:
    """The first segments, those with digits as wildcards, and the rest of the path as one segment."""
    parts = F.split(path, "/")
    first = [F.get(parts, i + 1) for i in range(DEPTH)]
    rest = F.when(F.size(parts) > DEPTH + 1, F.lit("**"))
    return [*(F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s) for s in first), rest]


def _generalised(paths: DataFrame, level: int) -> DataFrame:
    """Turn the rare ones of segment ``level`` into wildcards below every branch where it varies."""
    parent, segment = list(_KEYS[: level + 1]), _KEYS[level + 1]

    def side(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, Column]:
        same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys))
        return rows.select(*(F.col(k).alias(f"__{k}") for k in keys), F.lit(True).alias("__found")), same

    children = paths.groupBy(*parent, segment).agg(F.sum("n").alias("n"))
    varied = children.groupBy(*parent).agg(F.count(segment).alias("different"), F.sum("n").alias("all"))
    varied = varied.where((F.col("different") > MOST_BRANCHES) & (F.col("all") < FREQUENT_FROM * F.col("different")))
    rare = children.where(F.col(segment).isNotNull() & (F.col("n") < FREQUENT_FROM)).join(*side(varied, parent), "left_semi")
    joined = paths.join(*side(rare, [*parent, segment]), "left")
    return joined.withColumn(segment, F.when(F.col("__found"), F.lit("*")).otherwise(F.col(segment))).select(*paths.columns)


def template_verdicts(pages: DataFrame) -> DataFrame:
    """(host, path, rejected) for every distinct host and path.

    ``pages`` has ``host``, ``path`` and ``ruled``: ``allow``, ``block`` or null where no rule decides.
    """
    paths = pages.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked")
    )
    tree = paths.select("*", *(s.alias(k) for s, k in zip(_segments(F.col("path")), _KEYS[1:])))
    for level in range(DEPTH):
        tree = _generalised(tree, level)
    templates = tree.groupBy(*_KEYS).agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))

    def share() -> Column:
        return (F.col("blocked") + PRIOR * STRENGTH) / (F.col("labelled") + STRENGTH)

    # Siblings whose shares lie in the same fifth are one branch; its share counts for all of them.
    branches = templates.withColumn("band", F.floor(share() * 5))
    merged = branches.groupBy("host", "s0", "band").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    merged = merged.select(F.col("host").alias("__host"), F.col("s0").alias("__s0"), F.col("band").alias("__band"), (share() >= REJECT_FROM).alias("rejected"))
    judged = branches.join(
        merged, (F.col("host") == F.col("__host")) & F.col("s0").eqNullSafe(F.col("__s0")) & (F.col("band") == F.col("__band"))
    ).where("rejected").select(*(F.col(k).alias(f"__{k}") for k in _KEYS), "rejected")
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"__{k}")) for k in _KEYS))
    return tree.join(judged, same, "left").select("host", "path", F.coalesce("rejected", F.lit(False)).alias("rejected"))


def filtered_urls(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    The longest fitting rule decides; where none fits, ``rule`` is null and the path template decides.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("r", rule_for(F.col("host"), F.col("path")))
    verdicts = template_verdicts(parsed.select("host", "path", F.col("r.verdict").alias("ruled")))
    rejected = verdicts.where("rejected").select(F.col("host").alias("__host"), F.col("path").alias("__path"), "rejected")
    joined = parsed.join(rejected, (F.col("host") == F.col("__host")) & (F.col("path") == F.col("__path")), "left")
    own = F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))
    return joined.select("page_id", "host", "path", F.col("r.rule").alias("rule"), F.coalesce("r.verdict", own).alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the urls of all pages."""
    return filtered_urls(read_table(spark, tables_dir, "pages"))
