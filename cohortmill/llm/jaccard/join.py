"""Cluster and deduplicate documents by the Jaccard similarity of their shingle sets."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmill.llm import links
from cohortmill.llm.documents import (
    DOCUMENT_KEY,
    filter_documents,
    select_keyed_texts,
    exclude_documents,
)
from cohortmill.llm.jaccard.neighbourhoods import describe_sets, with_anchors
from cohortmill.llm.jaccard.tiles import compare, with_tiles
from cohortmill.llm.tasks import map_groups
from cohortmill.operators.joins import Lookup, join_lookup
from cohortmill.runtime import materialize


def link_similar(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Link similar documents and return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `min_percent`.
    `n_links` counts the other directly linked rows, and `component_id` is the smallest id in the connected
    component. There are no false negatives; shingles are compared by their 64-bit hashes.

    Identical sets are deduplicated first, so exact duplicates add no comparisons. Counting the links among
    n distinct near duplicates takes O(n^2) comparisons, which tiling distributes across tasks.

    Null texts and texts with no words have no links. Rows with a null id have no links and a null
    component. Duplicate rows are treated like any other exact duplicates, and rows that share only an id
    are separate documents. Other columns are ignored, and empty input produces an empty result.
    """
    clustered = _cluster_documents(docs, shingle_words, min_percent, _find_all_links)
    return clustered.select(
        "document.doc_id",
        "n_shingles",
        F.col("component.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each `link_similar` component, preserving all columns.

    If that document has duplicate rows, only one is kept. All rows without links are kept.
    Link counts are not needed here, so the cost of a large near-duplicate cluster is linear in its size.
    """
    clustered = _cluster_documents(
        docs, shingle_words, min_percent, _find_connecting_links
    ).filter(F.col("n_links") > 0)
    clustered = materialize(clustered.groupBy("document", "component").count())
    is_canonical = F.col("document") == F.col("component")
    has_duplicates = F.col("count") > 1
    deduped_canonical = filter_documents(
        docs, clustered.filter(is_canonical & has_duplicates)
    ).dropDuplicates(["doc_id", "text"])
    return exclude_documents(
        docs, clustered.filter(~is_canonical | has_duplicates)
    ).union(deduped_canonical)


def _cluster_documents(
    docs: DataFrame, width: int, percent: int, find_links: Callable[..., DataFrame]
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity has to be from 1 to 100 percent"
        )
    texts = select_keyed_texts(docs)
    set_stats = describe_sets(texts, width)
    can_link = F.col("document.doc_id").isNotNull() & (F.col("n_shingles") > 0)
    doc_digests = set_stats.select(
        "document", "n_shingles", F.when(can_link, F.col("digest")).alias("digest")
    )
    nodes = doc_digests.filter(F.col("digest").isNotNull()).groupBy(
        "digest", "n_shingles"
    )
    nodes = materialize(
        nodes.agg(F.min("document").alias("node"), F.count("*").alias("copies"))
    )

    members = materialize(with_anchors(nodes, texts, set_stats, width, percent))
    members = members.select(
        "*", F.explode("anchors").alias("anchor"), F.lit(False).alias("settled")
    )
    summaries = find_links(docs, members, width, percent)

    components = links.merge_link_summaries(nodes, summaries).select(
        "digest", "n_links", "component"
    )
    return join_lookup(doc_digests, components, ["digest"], "left").select(
        "document",
        "n_shingles",
        F.coalesce("component", "document").alias("component"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _find_all_links(
    docs: DataFrame, members: DataFrame, width: int, percent: int
) -> DataFrame:
    return _compare_tiles(docs, with_tiles(members, percent), width, percent)


def _find_connecting_links(
    docs: DataFrame, members: DataFrame, width: int, percent: int
) -> DataFrame:
    """Find enough links to recover the exact connected components. The link counts are not meaningful.

    The first pass compares each chunk only with itself and adjacent chunks, which fully covers a small
    neighbourhood and connects most of a large one. The second pass covers the remaining pairs, skipping
    those within the neighbourhood's largest component because they are already connected.
    """
    adjacent_tiles = with_tiles(members, percent, reach=1)
    initial_links = _compare_tiles(docs, adjacent_tiles, width, percent)
    large_neighbourhoods = Lookup(
        adjacent_tiles.filter(F.col("place") > 1).select("anchor").distinct()
    )
    if not large_neighbourhoods.rows:
        return initial_links

    initial_links = materialize(initial_links)
    component = F.coalesce("component", "node")
    members = materialize(
        large_neighbourhoods.join(members, ["anchor"]).join(
            links.find_connected_components(initial_links), "node", "left"
        )
    )
    component_sizes = members.groupBy("anchor", component.alias("largest")).count()
    largest_components = component_sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "largest")).largest.alias("largest")
    )
    members = join_lookup(members, largest_components, ["anchor"]).withColumn(
        "settled", component == F.col("largest")
    )
    return initial_links.union(_find_all_links(docs, members, width, percent))


def _compare_tiles(
    docs: DataFrame, assignments: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the link summaries for all tiles. Shuffles texts because they are smaller than their shingle sets."""
    texts = select_keyed_texts(
        filter_documents(docs, assignments.select(F.col("node").alias("document")))
    ).distinct()
    tile_rows = assignments.join(
        texts.withColumnRenamed("document", "node"), "node"
    ).select("*", F.inline("tiles"))
    return map_groups(
        tile_rows.drop("tiles", "place"),
        ["anchor", "low", "high"],
        partial(compare, width=width, percent=percent),
        f"node {DOCUMENT_KEY}, n_links bigint, root {DOCUMENT_KEY}",
    )
