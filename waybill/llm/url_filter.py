"""Classify URLs using explicit rules and a tree of path templates learned per host.

Numbers and long hexadecimal ids in a path are replaced with wildcards up front, so the tree is
built from a table of path shapes that is far smaller than the pages table. It is built one level
at a time. Under each node, rare segments collapse into one wildcard, branches whose labels do not
differ significantly from their siblings' are merged, and so are those that deviate similarly. A
template's purity is its fraction of bad labels, smoothed towards its parent's. A URL is classified
by traversing the tree, so a tree can be reused for later crawls. Only built-in functions run on
the executors.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    get,
    isnull,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from waybill.llm.distributed.joins import salted_left_join
from waybill.runtime.scratch import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_VARIABLE_PART = r"[0-9a-fA-F][0-9a-fA-F-]{15,}|[0-9]+"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting the template tree.

    A segment with fewer than ``min_support`` URLs becomes a wildcard. A branch more than
    ``z_limit`` standard errors from its siblings is split off, and merged with those in the same
    one of ``bands`` buckets of the bad-label rate. The parent's purity is a prior with the weight
    of ``smoothing`` labels. The last of the ``levels`` treats the rest of a path as one segment.
    """

    min_support: int = 5
    z_limit: float = 2.0
    bands: int = 4
    smoothing: float = 10.0
    levels: int = 5


@dataclass(frozen=True)
class TemplateTree:
    """A fitted tree of path templates.

    ``branches`` maps each ``branch``, a hash of a node and a segment, to a ``child`` struct with
    its ``node``, ``template``, ``purity`` and the number of ``labelled`` URLs supporting it. Paths
    are split into at most ``levels`` segments; the longest training path has ``depth`` segments.
    """

    branches: DataFrame
    levels: int
    depth: int


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A to Z."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def fit_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> TemplateTree:
    """Fit a template tree on ``url`` and the ``bad`` label, which is null for unlabelled rows.

    A merged branch is named after its first and last segment, like ``{de..fr}``. Duplicate rows
    are each counted. Purity is 0 if there are no labels.
    """
    url = col("url")
    shapes = urls.groupBy(
        extract_host(url).alias("host"), _extract_path_shape(url).alias("shape")
    ).agg(
        count("*").alias("urls"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    shapes = materialize(shapes.withColumn("segments", _segments(settings.levels)))
    totals = shapes.agg(
        F.sum("labelled"), F.sum("bad"), F.max(size("segments"))
    ).first()
    labelled_count, bad_count, depth = (total or 0 for total in totals)

    root_nodes = shapes.withColumns(
        {
            "branch": xxhash64("host"),
            "node": xxhash64("host"),
            "segment": lit(None).cast("string"),
            "template": lit(""),
            "purity": lit(bad_count / (labelled_count + settings.smoothing)),
            "node_labelled": lit(None).cast("long"),
        }
    )
    nodes_by_level = [_update_node_stats(root_nodes, settings)]
    for level in range(depth):
        nodes_by_level.append(
            _update_node_stats(
                _split_nodes(nodes_by_level[-1], level, settings), settings
            )
        )
    child_expr = "struct(node, template, purity, node_labelled AS labelled) AS child"
    branches = reduce(
        DataFrame.union,
        (nodes.selectExpr("branch", child_expr) for nodes in nodes_by_level),
    )
    return TemplateTree(materialize(branches.distinct()), settings.levels, depth)


def match_templates(urls: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``template``, ``purity`` and ``labelled`` per ``host`` and path ``shape`` of ``url``.

    Each segment follows its literal branch, falling back to the node's wildcard. A path that
    matches neither gets the template of the last matched node. All three columns are null for an
    unknown host.
    """
    url = col("url")
    shapes = urls.select(
        extract_host(url).alias("host"), _extract_path_shape(url).alias("shape")
    ).distinct()
    initial_columns = {
        "segments": _segments(tree.levels),
        "spread": xxhash64("host", "shape"),
    }

    def join_child(df: DataFrame, branch: Column, output_column: str) -> DataFrame:
        children = tree.branches.toDF("branch", output_column)
        return salted_left_join(
            df.withColumn("branch", branch), children, ["branch"], "spread"
        )

    host_matches = join_child(
        materialize(shapes).withColumns(initial_columns), xxhash64("host"), "reached"
    )
    matches = host_matches.withColumn("node", col("reached.node"))
    for level in range(tree.depth):
        segment = get("segments", level)
        matches = join_child(materialize(matches), _literal_branch(segment), "own")
        matches = join_child(
            matches, when(segment.isNotNull(), _wildcard_branch()), "wildcard"
        )
        child = coalesce("own", "wildcard")
        updates = {"node": child["node"], "reached": coalesce(child, "reached")}
        matches = matches.withColumns(updates).drop("own", "wildcard")
    return materialize(matches.select("host", "shape", "reached.*").drop("node"))


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    block_threshold: float = 0.6,
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of ``url``.

    The longest matching rule applies, with ties going to the first. If no rule matches, a URL is
    blocked if its template's purity is at least ``block_threshold``. A URL whose host is not in
    the tree has no template and is allowed.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are preserved,
    and empty input gives empty output. Other columns are kept, unless their name collides with an
    added column.
    """
    url = col("url")
    # Salt with any integer columns that distinguish pages, to avoid skew from a very common URL.
    salt_columns = (
        col(f"`{name}`") for name, dtype in pages.dtypes if dtype in ("int", "bigint")
    )
    parsed = pages.select(
        struct("*").alias("page"),
        xxhash64(url, *salt_columns).alias("spread"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        _extract_path_shape(url).alias("shape"),
    )
    templates = match_templates(pages, tree).drop("labelled")
    joined = salted_left_join(parsed, templates, ["host", "shape"], "spread")
    rule = _longest_matching_rule(rules)
    template_verdict = when(col("purity") >= block_threshold, "block").otherwise(
        "allow"
    )
    added_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": rule["name"],
        "verdict": coalesce(rule["verdict"], template_verdict),
        "template": col("template"),
        "purity": col("purity"),
    }
    passthrough_columns = {
        name: col("page")[name]
        for name in pages.columns
        if name.lower() not in added_columns
    }
    return joined.select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | added_columns).items()
        )
    )


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)


def _extract_path_shape(url: Column) -> Column:
    return regexp_replace(extract_path(url), _VARIABLE_PART, "*")


def _segments(levels: int) -> Column:
    return F.slice(split("shape", "/", levels + 1), 2, levels)


def _literal_branch(segment: Column) -> Column:
    """Return the branch key for ``node`` and a segment. A null segment marks the end of a path."""
    return xxhash64("node", isnull(segment), segment)


def _wildcard_branch() -> Column:
    return xxhash64("node")


def _split_nodes(nodes: DataFrame, level: int, settings: TreeSettings) -> DataFrame:
    """Assign each shape to a child of its ``node``, based on its ``segment`` at this level."""
    shapes = nodes.withColumn("segment", get("segments", level))
    shapes = shapes.withColumn("branch", _literal_branch(col("segment")))
    branches = shapes.groupBy("branch", "node_labelled", "node_bad").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )

    labelled_count = col("labelled")
    bad_count = col("bad")
    pooled_rate = try_divide("node_bad", "node_labelled")
    finite_population_correction = 1 - try_divide(labelled_count, "node_labelled")
    stddev = sqrt(
        labelled_count * pooled_rate * (1 - pooled_rate) * finite_population_correction
    )
    z_score = try_divide(bad_count - labelled_count * pooled_rate, stddev)
    band = least(
        floor(settings.bands * try_divide(bad_count, labelled_count)),
        lit(settings.bands - 1),
    )
    group = (
        when(F.abs(z_score) > settings.z_limit, signum(z_score) * (band + 1))
        .otherwise(0)
        .cast("int")
    )
    frequent_branches = branches.filter(col("urls") >= settings.min_support)
    groups = materialize(frequent_branches.select("branch", group.alias("group")))

    joined = salted_left_join(shapes, groups, ["branch"], "shape")
    is_path_end = isnull("segment")
    is_rare = isnull("group")
    updates = {
        "branch": when(is_rare & ~is_path_end, _wildcard_branch()).otherwise(
            col("branch")
        ),
        "node": xxhash64("node", is_path_end, is_rare, "group"),
        "segment": when(~is_path_end, when(is_rare, "*").otherwise(col("segment"))),
    }
    return materialize(joined.withColumns(updates).drop("group"))


def _update_node_stats(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Replace each shape's parent node statistics with those of its current node."""
    totals = shapes.groupBy("node").agg(
        F.sum("labelled").alias("now_labelled"),
        F.sum("bad").alias("now_bad"),
        F.min("segment").alias("first"),
        F.max("segment").alias("last"),
    )
    segment_name = expr("if(first = last, first, concat('{', first, '..', last, '}'))")
    smoothed_purity = (col("now_bad") + settings.smoothing * col("purity")) / (
        col("now_labelled") + settings.smoothing
    )
    # A child with all of its parent's labels adds no evidence, so it inherits the parent's purity.
    inherits_purity = col("now_labelled") == col("node_labelled")
    node_stats = {
        "template": concat_ws("/", "template", segment_name),
        "purity": when(inherits_purity, col("purity")).otherwise(smoothed_purity),
        "node_labelled": col("now_labelled"),
        "node_bad": col("now_bad"),
    }
    joined = salted_left_join(shapes, materialize(totals), ["node"], "shape")
    return materialize(joined.withColumns(node_stats).drop(*totals.columns[1:]))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``name`` and ``verdict`` of the longest rule matching host and path, or null."""
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{host.lower()}") & col("path").startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
