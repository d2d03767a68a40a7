"""Extract the main text of web pages using per-host consensus on the content path.

Scoring a page in isolation is unreliable: its user comments may be longer than its article.
However, a host generates its pages from a few templates. Each page therefore scores its containers
and votes for the tag and class path of the top one. Spark aggregates the votes by host, and a
second pass extracts each page's text at the consensus path.
"""

import hashlib
from collections.abc import Sequence
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import sanitize_text
from tillhouse.llm.html_outline import Element, Outline
from tillhouse.llm.tasks import Columns, per_text
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

# A path ending in one of these bare tags is too generic to override a page's own scores.
_GENERIC_TAGS = ("body", "div", "td", "center", "form")
_SCORE_KEY = attrgetter("score")
_MIN_VOTES = 2


def find_consensus_paths(
    pages: DataFrame,
    *,
    min_votes: int = _MIN_VOTES,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per ``host`` and consensus ``path``, with its ``votes``.

    A path qualifies if it has at least ``min_votes`` and ranks first on most pages where it scores.
    Numbers in classes and ids are normalised, so ``div.post-17`` and ``div.post-18`` are one path.
    Votes are pre-aggregated before the shuffle, so skewed hosts are safe.
    """
    return _select_consensus_paths(
        _aggregate_path_votes(pages, url_col, html_col), min_votes
    )


def extract_main_text(
    pages: DataFrame,
    consensus_paths: DataFrame | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, its ``path`` and ``by_consensus`` for each page.

    The text has one article block per line, with character references decoded and whitespace
    collapsed. Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are
    excluded. Pass ``consensus_paths`` to reuse :func:`find_consensus_paths` from an earlier crawl.

    A page with no host, or with none of its host's paths, falls back to its own scores, with ties
    broken by document order. Null HTML, or a page without an article, yields empty text. Duplicate
    rows each vote and are all returned. Empty input yields empty output. Other columns are ignored.
    """
    path_votes = materialize(_aggregate_path_votes(pages, url_col, html_col), "ballots")
    if consensus_paths is None:
        consensus_paths = materialize(
            _select_consensus_paths(path_votes, _MIN_VOTES), "paths"
        )
    paths_by_layout = materialize(
        _group_consensus_paths_by_layout(path_votes, consensus_paths), "layouts"
    )
    layout_udf = per_text(pages.sparkSession, _compute_layout_hashes, "layout binary")
    keyed_pages = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        _extract_host(url_col).alias("host"),
        sanitize_text(html_col).alias("html"),
    ).withColumn("layout", layout_udf("html")["layout"])
    schema = "text string, path string, by_consensus boolean"
    extract_udf = per_text(pages.sparkSession, _extract_text_batch, schema)
    joined = lookup(
        keyed_pages,
        paths_by_layout,
        ["host", "layout"],
        "left",
        keyed_like=path_votes,
        times="pages",
    )
    extracted = joined.select(
        "page_id", "url", extract_udf("html", "paths").alias("found")
    )
    return extracted.select("page_id", "url", "found.*")


def _extract_host(url_col: str) -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    return F.lower(F.regexp_extract(sanitize_text(url_col), host_pattern, 1))


def _aggregate_path_votes(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Count the ``pages`` for each distinct vote record of each ``host``.

    A record holds a page's ``best`` path, ``scored`` and ``unscored`` paths, and ``layout`` hash.
    """
    schema = "layout binary, best string, scored array<string>, unscored array<string>"
    vote_udf = per_text(pages.sparkSession, _compute_path_votes, schema)
    pages_with_host = pages.filter(_extract_host(url_col) != "")
    votes = pages_with_host.select(
        _extract_host(url_col).alias("host"),
        vote_udf(sanitize_text(html_col)).alias("ballot"),
    )
    flattened = votes.select("host", "ballot.*")
    return flattened.groupBy(*flattened.columns).agg(F.count("*").alias("pages"))


def _select_consensus_paths(path_votes: DataFrame, min_votes: int) -> DataFrame:
    vote_count = F.sum(F.when(F.col("best") == F.col("path"), F.col("pages")))
    return (
        path_votes.select("host", "best", "pages", F.explode("scored").alias("path"))
        .groupBy("host", "path")
        .agg(vote_count.alias("votes"), F.sum("pages").alias("pages"))
        .filter(F.col("votes") >= max(min_votes, 1))
        .filter("2 * votes > pages")
        .drop("pages")
    )


def _group_consensus_paths_by_layout(
    path_votes: DataFrame, consensus_paths: DataFrame
) -> DataFrame:
    """Collect the consensus ``paths`` for each ``host`` and ``layout``, by descending vote count.

    Each array is bounded by the paths of one page, however many consensus paths the host has.
    """
    path = F.explode(F.concat("scored", "unscored")).alias("path")
    layout_paths = path_votes.select("host", "layout", path)
    matched = lookup(
        layout_paths, consensus_paths.select("host", "path", "votes"), ["host", "path"]
    )
    sorted_paths = F.sort_array(F.collect_set(F.struct(-F.col("votes"), "path")))[
        "path"
    ]
    return matched.groupBy("host", "layout").agg(sorted_paths.alias("paths"))


def _compute_path_votes(pages: pa.Array) -> Columns:
    votes = {"layout": [], "best": [], "scored": [], "unscored": []}
    for html in pages.to_pylist():
        containers = Outline(html).containers
        best = max(containers, key=_SCORE_KEY)
        scored_paths = {c.path for c in containers if c.score}
        votes["layout"].append(_hash_layout(containers))
        votes["best"].append(best.path if best.score else None)
        votes["scored"].append(sorted(scored_paths))
        votes["unscored"].append(sorted({c.path for c in containers} - scored_paths))
    return votes


def _compute_layout_hashes(pages: pa.Array) -> Columns:
    return {
        "layout": [_hash_layout(Outline(html).containers) for html in pages.to_pylist()]
    }


def _hash_layout(containers: Sequence[Element]) -> bytes:
    """Hash a page's set of paths. Pages share layouts, so the layout table is often small."""
    paths = "\n".join(sorted({c.path for c in containers}))
    return hashlib.blake2b(paths.encode(), digest_size=16).digest()


def _extract_text_batch(pages: pa.Array, host_paths: pa.Array) -> Columns:
    results = {"text": [], "path": [], "by_consensus": []}
    for html, paths in zip(pages.to_pylist(), host_paths.to_pylist()):
        outline = Outline(html)
        page_best = max(outline.containers, key=_SCORE_KEY)
        consensus = _find_consensus_container(
            outline.containers, paths or (), page_best
        )
        selected = consensus or page_best
        path_matches = [c for c in outline.containers if c.path == selected.path]
        results["text"].append(
            outline.text_of(
                [selected] if _is_generic_container(selected) else path_matches
            )
        )
        results["path"].append(selected.path)
        results["by_consensus"].append(consensus is not None)
    return results


def _find_consensus_container(
    containers: Sequence[Element], paths: Sequence[str], page_best: Element
) -> Element | None:
    """Return the container at the top-voted eligible path, or None if there is none.

    A higher-scoring match takes over if it is nested in the current choice or that choice scores 0.
    """
    best_by_path: dict[str, Element] = {}
    for container in containers:
        best_by_path[container.path] = max(
            best_by_path.get(container.path, container), container, key=_SCORE_KEY
        )
    selected = None
    for path in paths:
        candidate = best_by_path.get(path)
        if candidate is None or (
            _is_generic_container(candidate) and candidate.score < page_best.score
        ):
            continue
        selected = selected or candidate
        if candidate.score > selected.score and (
            candidate.lies_in(selected) or not selected.score
        ):
            selected = candidate
    return selected


def _is_generic_container(container: Element) -> bool:
    return container.look.step in _GENERIC_TAGS
