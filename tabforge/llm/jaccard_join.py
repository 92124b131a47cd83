"""Exact Jaccard similarity self-join on word shingles, using a forest of signature trees.

Identical sets are deduplicated first. The rest are grouped by anchor shingle into buckets (the ``grove``
column), and each bucket is split into *trees* of bounded size. The traversal uses joins to descend from
bucket pairs to tree pairs, then compares set pairs inside tasks (see ``signature_trees``). At every
level, a pair is pruned if the upper bound on its overlap is too low for the sizes of its sets.

Above the tree level a bitmap over all shingles would be very sparse, so it is stored as one row per set
bit, and only for each set's *prefix*: enough of its rarest shingles that the prefixes of similar sets
share several (Wang, Li and Feng 2012). Nodes with no bit in common are therefore never compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tabforge.limits import SHUFFLE_PARTITIONS
from tabforge.llm.arrays import slice_by_size
from tabforge.llm.columns import (
    TextKernel,
    document_key,
    map_texts,
    materialize_and_coalesce,
    sanitize_text,
)
from tabforge.llm.components import connected_components
from tabforge.llm.shingle_sets import (
    ShingleOrder,
    order_shingles,
    select_rarest_prefix,
    set_name,
    shingle_sets,
)
from tabforge.llm.signature_trees import SimilarityTraversal, build_tree, build_leaves
from tabforge.llm.verdicts import keep_group_representatives, join_verdicts
from tabforge.operators.joins import lookup_join
from tabforge.runtime import materialize

# Extend prefixes by the minimum overlap divided by this, so a coincidentally shared phrase does not create a candidate.
_PREFIX_EXTENSION_DIVISOR = 24

# Fixed weight of a set in a tree, added to its shingle count. This bounds the leaf count when sets are tiny.
_LEAF_WEIGHT = 128

_ROWS_PER_BATCH = 10_000
_SET_SUMMARY_SCHEMA = (
    "struct<set: bigint, size: bigint, anchor: bigint, prefix: array<bigint>>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Text is split on ASCII whitespace and A to Z are lowercased; shingles and sets are identified by
    64-bit hashes. A text shorter than a shingle counts as one shingle. A null text, or one with no words,
    has no shingles and no links. Texts are never truncated. Rows with null or duplicate ids are grouped
    by their own text, other columns are ignored, and empty input produces empty output.

    Each tree holds about ``tree_shingles`` shingles, and the ``common_shingles`` most frequent shingles
    are sent to every task. Neither setting affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    tree_shingles: int = 1 << 19
    common_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and a shingle needs a word"
            )

    def report(
        self,
        documents: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        count_links: bool = False,
    ) -> DataFrame:
        """Return each row's key, ``n_shingles`` and ``component_id``, the smallest key in its connected component.

        With ``count_links``, also return ``n_links``, the number of other rows linked to the row. This
        requires comparing every pair of distinct near-duplicates, which finding components alone does not.
        """
        summaries, members, links = self._grouped(documents, key, text, count_links)
        representatives = members.groupBy("component").agg(
            F.min("holder.id").alias("leader")
        )
        labelled = lookup_join(members, representatives, ["component"])
        columns = [
            col("id").alias(key),
            col("size").alias("n_shingles"),
            expr("nvl(leader, id) component_id"),
        ]
        if not count_links:
            return lookup_join(
                summaries.drop("prefix"), labelled.select("set", "leader"), ["set"]
            ).select(*columns)
        with_link_counts = labelled.join(
            links.groupBy("set").agg(F.sum("links").alias("links")), "set", "left"
        )
        set_results = with_link_counts.selectExpr(
            "set", "leader", "copies - 1 + nvl(links, 0) AS links"
        )
        return lookup_join(summaries.drop("prefix"), set_results, ["set"]).select(
            *columns, expr("nvl(links, 0) n_links")
        )

    def deduplicate(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep only the row with the smallest key (nulls last) in each component, with all its columns.

        Ties on key and text are broken arbitrarily. Texts with no words have no links, so all are kept.
        """
        summaries, members, _ = self._grouped(documents, key, text, count_links=False)
        labelled = lookup_join(
            members,
            members.groupBy("component").agg(F.min("holder").alias("leader")),
            ["component"],
        )
        return keep_group_representatives(
            documents,
            lookup_join(
                summaries.drop("prefix"), labelled.select("set", "leader"), ["set"]
            ),
            key,
            text,
        )

    def _grouped(
        self, documents: DataFrame, key: str, text: str, count_links: bool
    ) -> tuple[DataFrame, ...]:
        """Return each row's set summary, the ``component`` of each set with duplicates or links, and the links."""
        order = order_shingles(
            documents, text, self.shingle_words, self.common_shingles
        )
        summary_col = map_texts(
            text,
            partial(_make_set_summary_kernel, order, self.shingle_words, self.percent),
            _SET_SUMMARY_SCHEMA,
        )
        with_summary = documents.select(
            *document_key(key, text), summary_col.alias("outline")
        )
        summaries = materialize(with_summary.select("id", "version", "outline.*"))
        sets, _ = materialize_and_coalesce(self._distinct_sets(summaries))
        texts = documents.select(
            *document_key(key, text), sanitize_text(text).alias("text")
        )
        links = self._links(
            sets.filter("may_link"),
            summaries.select("id", "version", "prefix"),
            texts,
            count_links,
        )

        labels = connected_components(
            links.filter("set != root").select("set", "root")
        ).toDF("set", "component")
        duplicate_sets = sets.join(labels, "set", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        members, _ = materialize_and_coalesce(
            duplicate_sets.selectExpr(
                "set", "holder", "copies", "nvl(component, set) component"
            )
        )
        return summaries, members, links

    def _least_in_common(self, smaller_size: str) -> str:
        """Return a SQL expression for the minimum prefix overlap of two linked sets."""
        return f"(1 + ({smaller_size}) * {self.percent} DIV {100 * _PREFIX_EXTENSION_DIVISOR})"

    def _distinct_sets(self, summaries: DataFrame) -> DataFrame:
        """Return each distinct ``set`` with its row count (``copies``), first row (``holder``) and ``may_link`` flag.

        ``may_link`` is false if the set shares too few prefix tokens to link with any other set.
        """
        by_token = summaries.select("set", explode("prefix").alias("token")).groupBy(
            "token"
        )
        unshared_tokens = by_token.agg(
            expr("IF(min(set) = max(set), min(set), NULL) AS set")
        ).filter("set IS NOT NULL")
        unshared_counts = unshared_tokens.groupBy("set").agg(
            count("*").alias("unshared")
        )
        sets = (
            summaries.filter("size > 0")
            .groupBy("set", "size", "anchor", F.size("prefix").alias("listed"))
            .agg(
                count("*").alias("copies"),
                expr("min(struct(id IS NULL AS nameless, id, version)) AS holder"),
            )
        )
        min_overlap = self._least_in_common(f"size * {self.percent} DIV 100")
        may_link = f"listed - nvl(unshared, 0) >= {min_overlap} AS may_link"
        return sets.join(unshared_counts, "set", "left").selectExpr(
            "set", "size", "anchor", "copies", "holder", may_link
        )

    def _links(
        self, sets: DataFrame, prefixes: DataFrame, texts: DataFrame, count_links: bool
    ) -> DataFrame:
        """Return edges from each ``set`` to a connected ``root``, with partial ``links`` counts.

        A set can have several rows, which together give its full connectivity and link count.
        """
        assignments = self._in_trees(
            sets.selectExpr("*", "anchor AS grove", "false AS is_united")
        )
        initial_links = None
        oversized = assignments.filter("trees > 1")
        if not count_links and not oversized.isEmpty():
            # Splitting an oversized bucket in two different ways connects most of its near-duplicates in linear time.
            splits = oversized.withColumn(
                "tree", explode(array(_tree(cut=0), _tree(cut=1)))
            )
            initial_links = self._traverse(
                splits.withColumn("meeting", col("tree")), texts, count_links
            )
            assignments = self._in_trees(
                self._with_united_groves(assignments, initial_links)
            )

        multi_set_trees = (
            assignments.filter("NOT is_united")
            .groupBy("tree")
            .count()
            .filter("count > 1")
        )
        pairs = self._tree_pairs(assignments, prefixes).union(
            multi_set_trees.select("tree", "tree")
        )
        comparisons = pairs.select(
            xxhash64("node", "partner").alias("meeting"),
            explode(array_distinct(array("node", "partner"))).alias("tree"),
        )
        links = self._traverse(
            comparisons.join(assignments, "tree"), texts, count_links
        )
        return links if initial_links is None else links.unionByName(initial_links)

    def _in_trees(self, members: DataFrame) -> DataFrame:
        """Hash-partition each bucket's sets into as many ``trees`` as their weight requires, and materialize them."""
        members = members.select(
            "set", "size", "copies", "holder", "grove", "is_united"
        )
        num_trees = ceil(F.sum(col("size") + _LEAF_WEIGHT) / self.tree_shingles).alias(
            "trees"
        )
        with_tree_counts = lookup_join(
            members,
            members.groupBy("grove").agg(num_trees).filter("trees > 1"),
            ["grove"],
        )
        return materialize_and_coalesce(
            with_tree_counts.na.fill(1, ["trees"]).withColumn("tree", _tree(cut=0))
        )[0]

    def _with_united_groves(
        self, assignments: DataFrame, links: DataFrame
    ) -> DataFrame:
        """Move each large component into its own bucket, whose trees need not be compared with each other."""
        labels = connected_components(links.select("set", "root")).toDF(
            "set", "component"
        )
        labelled, _ = materialize_and_coalesce(assignments.join(labels, "set", "left"))
        weights = labelled.groupBy("component").agg(
            F.sum(col("size") + _LEAF_WEIGHT).alias("weight")
        )
        large_components = weights.filter(
            f"component IS NOT NULL AND 4 * weight > {self.tree_shingles}"
        )
        is_large = col("weight").isNotNull()
        bucket = when(is_large, col("component")).otherwise(col("grove"))
        return lookup_join(labelled, large_components, ["component"]).withColumns(
            {"grove": bucket, "is_united": is_large}
        )

    def _tree_pairs(self, assignments: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Return the candidate pairs (``node``, ``partner``) of distinct trees that pass signature pruning."""
        set_metadata = assignments.select(
            "holder.id", "holder.version", "size", "grove", "tree", "is_united"
        )
        tokens = (
            join_verdicts(prefixes, set_metadata, ["id", "version"])
            .filter("size > 0")
            .select("*", posexplode("prefix"))
        )
        leaves = tokens.selectExpr(
            "col AS token",
            "grove",
            "tree",
            "is_united",
            "size AS smallest",
            "size AS largest",
            "size - pos AS reach",
        )
        # Most tokens occur in a single tree or an already connected bucket, so they cannot produce a candidate pair.
        group_expr = "IF(is_united, grove, tree)"
        shared_tokens = (
            leaves.groupBy("token")
            .agg(expr(f"min({group_expr}) != max({group_expr}) AS spans"))
            .filter("spans")
        )
        shared_leaves = (
            join_verdicts(leaves, shared_tokens, ["token"])
            .filter("spans")
            .withColumn("forest", lit(0))
        )
        levels, pairs = ["forest", "grove", "tree"], None
        tree_signatures, _ = materialize_and_coalesce(
            _merge_signatures(shared_leaves, *levels)
        )
        for parent_col, node_col in pairwise(levels):
            nodes = _merge_signatures(
                tree_signatures,
                col(parent_col).alias("parent"),
                col(node_col).alias("node"),
            )
            if pairs is None:
                probes = nodes.withColumn("host", col("parent"))
            else:
                probes = nodes.join(pairs.toDF("parent", "host"), "parent")
            token_matches = probes.alias("a").join(
                nodes.alias("b"), expr("a.token = b.token AND a.host = b.parent")
            )
            pairs, _ = materialize_and_coalesce(self._unpruned(token_matches))
        return pairs

    def _unpruned(self, token_matches: DataFrame) -> DataFrame:
        """Return the pairs of nodes ``a`` and ``b`` that pass the size, prefix and positional filters.

        The first shingle shared by two linked sets is in both prefixes. Their overlap is at most its
        ``reach``, the number of shingles in a set from that position onwards.
        """
        should_compare = "a.parent != b.parent OR a.node < b.node OR a.node = b.node AND a.parts > 1 AND NOT a.is_united"
        size_filter = f"100 * least(a.largest, b.largest) >= {self.percent} * greatest(a.smallest, b.smallest)"
        positional_filter = f"{100 + self.percent} * least(a.reach, b.reach) >= {self.percent} * (a.smallest + b.smallest)"
        min_overlap = self._least_in_common("min(least(a.smallest, b.smallest))")
        pairs = (
            token_matches.filter(should_compare)
            .filter(size_filter)
            .groupBy(expr("a.node AS node"), expr("b.node AS partner"))
        )
        flagged = pairs.agg(
            expr(f"count(*) >= {min_overlap} AND any({positional_filter}) AS may_link")
        )
        return flagged.filter("may_link").drop("may_link")

    def _traverse(
        self, candidates: DataFrame, texts: DataFrame, count_links: bool
    ) -> DataFrame:
        """Shuffle one text per ``set`` to each of its comparison groups, and materialize the links found.

        A group (``meeting``) covers one or two trees. Texts of sets that are not candidates are not shuffled.
        """
        candidates, _ = materialize_and_coalesce(
            candidates.select(
                "meeting", "tree", "set", "copies", "holder.id", "holder.version"
            )
        )
        tagged_texts = join_verdicts(
            texts,
            candidates.select("id", "version", "set").distinct(),
            ["id", "version"],
        )
        with_text = (
            tagged_texts.filter("set IS NOT NULL")
            .select("set", "text")
            .dropDuplicates(["set"])
            .join(candidates, "set")
        )
        partitioned = with_text.repartition(
            SHUFFLE_PARTITIONS.of(texts), "meeting"
        ).sortWithinPartitions("meeting", "set")
        members = partitioned.select("meeting", "tree", "set", "copies", "text")
        find_links = partial(
            _link_similar_sets,
            shingle_words=self.shingle_words,
            percent=self.percent,
            count_links=count_links,
        )
        return materialize_and_coalesce(
            members.mapInArrow(find_links, "set bigint, root bigint, links bigint")
        )[0]


def _make_set_summary_kernel(
    order: ShingleOrder, shingle_words: int, percent: int
) -> TextKernel:
    """Build a kernel that returns each text's ``set`` hash and that set's ``size``, ``anchor`` and ``prefix``."""
    order_table = order.table()

    def prefix_length(size: int) -> int:
        return (
            size * (100 - percent) // 100
            + 1
            + size * percent // (100 * _PREFIX_EXTENSION_DIVISOR)
        )

    def summarize(texts: pa.StringArray) -> pa.StructArray:
        sets = list(shingle_sets(texts, shingle_words))
        prefixes, anchors = zip(
            *(
                select_rarest_prefix(
                    shingles, order_table, prefix_length(len(shingles))
                )
                for shingles in sets
            )
        )
        int_arrays = (
            pa.array(values, pa.int64())
            for values in (map(set_name, sets), map(len, sets), anchors)
        )
        fields = [*int_arrays, pa.array(prefixes, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(fields, ["set", "size", "anchor", "prefix"])

    return summarize


def _link_similar_sets(
    batches: Iterator[pa.RecordBatch],
    shingle_words: int,
    percent: int,
    count_links: bool,
) -> Iterator[pa.RecordBatch]:
    groups = groupby(_members(batches, shingle_words), itemgetter(0))
    links = (
        row for _, members in groups for row in _link(members, percent, count_links)
    )
    for rows in batched(links, _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*rows))), ["set", "root", "links"])


def _members(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[tuple]:
    """Yield each row as a tuple, with the text replaced by its shingle set."""
    for *int_columns, texts in (batch.columns for batch in batches):
        sets = (
            shingles
            for chunk in slice_by_size(texts)
            for shingles in shingle_sets(chunk, shingle_words)
        )
        yield from zip(*(column.to_pylist() for column in int_columns), sets)


def _link(
    members: Iterator[tuple], percent: int, count_links: bool
) -> Iterator[tuple[int, int, int]]:
    """Build and traverse the one or two trees of a comparison group."""
    _, tree_ids, set_ids, copies, sets = zip(*members)
    leaves = build_leaves(sets)
    traversal = SimilarityTraversal(len(sets), percent, copies if count_links else None)
    roots = [
        build_tree([leaf for leaf in leaves if tree_ids[leaf.member] == tree_id])
        for tree_id in sorted({*tree_ids})
    ]
    (traversal.within if len(roots) == 1 else traversal.between)(*roots)
    for member, link_count in enumerate(traversal.links):
        if link_count or traversal.root_of(member) != member:
            yield set_ids[member], set_ids[traversal.root_of(member)], link_count


def _tree(cut: int) -> Column:
    """Return a set's tree id, using ``cut`` as the salt for hash-partitioning its bucket."""
    return xxhash64("grove", lit(cut), pmod(xxhash64("set", lit(cut)), col("trees")))


def _merge_signatures(signatures: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Roll signatures up to coarser nodes: one row per token, with the count and size range of children that have it."""
    return signatures.groupBy("token", "is_united", *group_cols).agg(
        expr("min(smallest) AS smallest"),
        expr("max(largest) AS largest"),
        expr("max(reach) AS reach"),
        expr("count(*) AS parts"),
    )
