"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Follows Rong et al., "Fast and scalable distributed set similarity joins for big data analytics"
(ICDE 2017). Shingles are ordered globally, rarest first, and that ordering is partitioned into
fragments of equal load, which splits every set into segments. The overlap of a pair is computed
per fragment and then summed.

Only pairs that share one of their rarest shingles can reach the threshold (the prefix filter), so
boilerplate shared by many documents does not generate candidate pairs.
"""

from __future__ import annotations

from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    size,
    struct,
)

from starmart.llm.frames import ROW_KEY, wrap_with_row_key, staged
from starmart.llm.shingles import (
    SimilarityConfig,
    summarize_shingle_sets,
    find_candidate_sets,
)
from starmart.operators.components import connected_components

# Sets that share a prefix shingle are spread across tasks in blocks of this size to limit skew.
BLOCK_SETS = 1024
# Each shingle flips one signature bit, so Hamming distance is a lower bound on the size of the symmetric difference.
_SIGNATURE_COLUMNS = [f"bits{i}" for i in range(8)]


class JaccardJoin:
    """Similarity self-join that links documents whose Jaccard similarity is at or above the threshold.

    Text is split on ASCII whitespace, A-Z are lowercased, and shingles are compared by 64-bit hash.
    A text shorter than the shingle size forms a single shingle. A null or empty text has no shingles
    and matches nothing. Long texts are not truncated.

    Rows with identical shingle sets, such as duplicate rows, form an equivalence *class* that is
    joined once. Each row is matched on its own text, and a null id is never used as the class or
    component id if a non-null id is available. Other columns are ignored, and empty input produces
    empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        fragments: int = 8,
    ) -> None:
        self._percent = similarity.percent
        self._rows = summarize_shingle_sets(docs, similarity)
        self._sets = find_candidate_sets(docs, self._rows, similarity)
        self._segments = staged(_segments(self._sets, fragments))
        self._profiles = staged(self._profile())
        class_ids = (
            self._rows.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("class_id"))
        )
        self._classes = staged(
            class_ids.join(self._sets.select("digest", "node"), "digest", "left")
        )

    def pairs(self) -> DataFrame:
        """Return all similar class pairs, with ``class_a`` < ``class_b``, ``n_common`` and ``jaccard``."""
        class_ids = self._classes.select("node", "class_id")
        return (
            self._all_links.join(class_ids.toDF("a", "id_a"), "a")
            .join(class_ids.toDF("b", "id_b"), "b")
            .selectExpr(
                "least(id_a, id_b) AS class_a",
                "greatest(id_a, id_b) AS class_b",
                "n_common",
                "jaccard",
            )
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` and ``n_links``, the number of other rows it matches.

        Rows within a class are counted without being paired. Unlike ``components``, this requires
        every link between classes.
        """
        class_sizes = staged(
            self._rows.groupBy("digest").count().join(self._classes, "digest")
        )
        edges = self._all_links.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        neighbors = edges.join(
            class_sizes.selectExpr("node AS other", "count"), "other"
        )
        neighbor_counts = (
            neighbors.groupBy("node")
            .agg(F.sum("count").alias("n_around"))
            .join(class_sizes, "node")
        )
        class_stats = staged(
            class_sizes.join(
                neighbor_counts.select("digest", "n_around"), "digest", "left"
            )
        )
        return self._rows.join(class_stats, "digest", "left").selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) AS class_id",
            "nvl(count - 1, 0) + nvl(n_around, 0) AS n_links",
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id``, ``class_id`` and ``ROW_KEY``.

        Components and classes are identified by their minimum document id. Links that cannot affect
        connectivity are skipped, so a large near-duplicate cluster costs about one comparison per member.
        """
        labels = connected_components(self._spanning_links())
        linked = staged(self._classes.join(labels, "node"))
        min_ids = staged(
            linked.groupBy("component").agg(F.min("class_id").alias("least_id"))
        )
        assignments = self._classes.join(
            linked.join(min_ids, "component").select("digest", "least_id"),
            "digest",
            "left",
        )
        return self._rows.join(staged(assignments), "digest", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(least_id, class_id, doc_id) AS component_id",
            "coalesce(class_id, doc_id) AS class_id",
            *ROW_KEY,
        )

    @cached_property
    def _all_links(self) -> DataFrame:
        return self._verify(
            self._rivals(
                self._postings(self._profiles).withColumn("label", col("node"))
            )
        )

    def _spanning_links(self) -> DataFrame:
        """Return enough links to determine the connected components.

        Each set is first compared with the hub (the set with the highest typicality) of each of its
        prefix shingles. A second pass compares the candidates that still have different labels.
        """
        postings = self._postings(self._profiles)
        hubs = staged(
            postings.groupBy("shingle").agg(
                expr("max(struct(typicality, node, size, rest)) AS hub")
            )
        )
        hub_candidates = postings.join(hubs, "shingle").filter(
            f"node != hub.node AND {self._suffices('least(rest, hub.rest)', 'size + hub.size')}"
        )
        hub_links = self._verify(
            hub_candidates.selectExpr("node AS a", "hub.node AS b", "hub.typicality")
        )
        labels = hub_links.groupBy(col("a").alias("node")).agg(
            F.max(struct("typicality", "b"))["b"].alias("label")
        )
        labelled = self._profiles.join(labels, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
        remaining_links = self._verify(self._rivals(self._postings(labelled)))
        return hub_links.select("a", "b").union(remaining_links.select("a", "b"))

    def _profile(self) -> DataFrame:
        """Compute each set's shared prefix shingles, signature and typicality (how common its shingles are)."""
        sets = self._segments.groupBy("node", "size").agg(
            expr(
                "flatten(sort_array(collect_list(struct(fragment, shingles))).shingles) AS shared"
            ),
            expr("sum(commonness) / size AS typicality"),
            *(bit_xor(name).alias(name) for name in _SIGNATURE_COLUMNS),
        )
        prefix_length = f"size(shared) - ({self._percent} * size + 99) DIV 100 + 1"
        prefix = f"slice(shared, 1, {prefix_length}) AS prefix"
        return sets.filter(f"{prefix_length} > 0").selectExpr(
            "node",
            "size",
            "typicality",
            "size(shared) AS n_shared",
            prefix,
            *_SIGNATURE_COLUMNS,
        )

    def _postings(self, profiles: DataFrame) -> DataFrame:
        """Explode profiles into one row per prefix shingle.

        ``rest`` is an upper bound on the overlap of a pair whose first common shingle is this one.
        """
        exploded = profiles.select(
            "*", posexplode("prefix").alias("position", "shingle")
        )
        return exploded.withColumn("rest", expr("n_shared - position")).drop(
            "prefix", "position", *_SIGNATURE_COLUMNS
        )

    def _rivals(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs that share a prefix shingle, differ in label and pass the overlap bounds.

        Sets with the shingle's most frequent label are never compared with each other.
        """
        multi_label_shingles = (
            postings.groupBy("shingle", "label")
            .count()
            .groupBy("shingle")
            .agg(
                expr("max(struct(count, label)).label AS main_label"),
                expr(f"CAST(ceil(sum(count) / {BLOCK_SETS}) AS int) AS blocks"),
                F.count("*").alias("n_labels"),
            )
            .filter("n_labels > 1")
        )
        signatures = self._profiles.select("node", *_SIGNATURE_COLUMNS)
        entries = staged(
            postings.join(staged(multi_label_shingles), "shingle").join(
                signatures, "node"
            )
        )
        salted = entries.withColumn("block", expr("pmod(hash(node), blocks)"))
        replicated = entries.filter("label != main_label").withColumn(
            "block", expr("explode(sequence(0, blocks - 1))")
        )
        hamming_distance = " + ".join(
            f"bit_count(a.{name} ^ b.{name})" for name in _SIGNATURE_COLUMNS
        )
        max_overlap = f"least(a.rest, b.rest, (a.n_shared + b.n_shared - ({hamming_distance})) DIV 2)"
        join_condition = f"""
            a.shingle = b.shingle AND a.block = b.block AND (b.label = b.main_label OR a.label < b.label)
            AND {self._suffices(max_overlap, "a.size + b.size")}"""
        pairs = replicated.alias("a").join(salted.alias("b"), expr(join_condition))
        return pairs.select(
            least("a.node", "b.node"), greatest("a.node", "b.node")
        ).toDF("a", "b")

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs (``a``, ``b``) whose overlap, summed over fragments, meets the threshold."""
        segments = self._segments.select("node", "fragment", "size", "shingles")
        partial_overlaps = (
            candidates.distinct()
            .join(segments.toDF("a", "fragment", "size_a", "of_a"), "a")
            .join(segments.toDF("b", "fragment", "size_b", "of_b"), ["b", "fragment"])
            .selectExpr(
                *candidates.columns,
                "size_a + size_b AS sizes",
                "size(array_intersect(of_a, of_b)) AS overlap",
            )
        )
        total_overlaps = partial_overlaps.groupBy(*candidates.columns, "sizes").agg(
            F.sum("overlap").alias("n_common")
        )
        links = total_overlaps.filter(self._suffices("n_common", "sizes"))
        return staged(
            links.withColumn("jaccard", expr("n_common / (sizes - n_common)"))
        )

    def _suffices(self, overlap: str, size_sum: str) -> str:
        """Build a SQL predicate for the Jaccard threshold from two sets' overlap and the sum of their sizes."""
        return (
            f"{100 + self._percent}L * ({overlap}) >= {self._percent}L * ({size_sum})"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each ``JaccardJoin`` component, preserving all columns.

    If different texts in a component share that id, or all ids are null, one row per text is kept.
    """
    representatives = (
        JaccardJoin(docs, similarity).components().filter("doc_id <=> component_id")
    )
    retained_docs = wrap_with_row_key(docs).join(
        staged(representatives.select(*ROW_KEY)), ROW_KEY, "left_semi"
    )
    return retained_docs.dropDuplicates(ROW_KEY).select("row.*")


def _segments(sets: DataFrame, fragments: int) -> DataFrame:
    """Split each set's ``shingles`` by ``fragment``, in global order, dropping shingles unique to one set."""
    exploded = sets.select(
        "node",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    # Order by power-of-two frequency bucket, then by hash. Each rank covers a small range of that ordering.
    rank = expr("CAST(256 * floor(log2(count)) + shiftright(shingle, 56) AS int)")
    shingle_ranks = staged(
        exploded.groupBy("shingle").count().filter("count > 1").withColumn("rank", rank)
    )
    fragment = sum(
        (
            (col("rank") > pivot).cast("int")
            for pivot in _choose_pivots(shingle_ranks, fragments)
        ),
        lit(0),
    )
    signature_exprs = [
        f"bit_xor(IF((shiftright(shingle, 6) & 7) = {i}, shiftleft(1L, CAST(shingle & 63 AS int)), 0)) AS {name}"
        for i, name in enumerate(_SIGNATURE_COLUMNS)
    ]
    return (
        exploded.join(shingle_ranks.drop("count"), "shingle")
        .repartition("node")
        .groupBy("node", "size", fragment.alias("fragment"))
        .agg(
            expr("sort_array(collect_list(struct(rank, shingle))).shingle AS shingles"),
            expr("sum(shiftright(rank + 128, 8)) AS commonness"),
            *map(expr, signature_exprs),
        )
    )


def _choose_pivots(shingle_ranks: DataFrame, fragments: int) -> set[int]:
    """Return the boundary ranks that balance shingle occurrences across fragments.

    There are fewer than 2**14 ranks, so collecting them to the driver is safe.
    """
    rank_counts = sorted(shingle_ranks.groupBy("rank").sum("count").collect())
    cumulative = list(accumulate(count for _, count in rank_counts))
    last_ranks = {
        (subtotal - 1) * fragments // cumulative[-1]: rank
        for (rank, _), subtotal in zip(rank_counts, cumulative)
    }
    return set(last_ranks.values())
