"""Group near-duplicate documents with a multi-index Hamming join on their b-bit MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives are bucketed by multi-index key. Buckets with the same minimum id form a candidate group, so a
   similar pair is compared roughly once rather than once per shared key.
3. Each candidate group is split into blocks of bounded size. Within a block, pairs inside the Hamming radius are
   verified on their full shingle sets unless already connected, so 1,000 near-duplicates produce 999 edges.
4. Across blocks, only the members still outside their group's largest component are compared with the rest.

Every pair within the radius is covered without materializing the candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from blocktime.llm.components import connected_components
from blocktime.llm.corpus import (
    ROW_KEY,
    annotate_documents,
    broadcast_if_small,
    with_shuffle_hash_hint,
    join_annotations,
    index_array,
    row_key_columns,
    repartition_and_group,
    utf8_text,
)
from blocktime.llm.minhash import NearDuplicateMatcher, MultiIndex
from blocktime.storage.scratch import materialize

# Minimum weight of a document, in shingles, when sizing blocks.
_MIN_DOC_WEIGHT = 500
_SIGNATURE_DDL = "n_shingles long, set_hash binary, signature binary"
_MEMBER_COLUMNS = (*ROW_KEY, "n_shingles")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the minimum id in the connected component) and a ``kept`` flag.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard similarity of their
    shingles, each ``shingle_words`` consecutive words, is at least ``similarity``. A shorter text is a single
    shingle. There are no false positives, and the false negative rate at the threshold is 1 in 100,000. A task holds
    at most about twice ``block_shingles`` shingles; this setting does not affect the result.

    Null or empty texts have no shingles and no matches, and long texts are used in full. Rows with the same id are
    treated as one document and share their matches. Rows with a null id are kept, with a null component.
    """
    if not 0.3 <= similarity <= 1:
        raise ValueError("The similarity must lie between 0.3 and 1.")
    matcher = NearDuplicateMatcher(
        MultiIndex.for_similarity(similarity), shingle_words, Fraction(str(similarity))
    )
    keyed_docs = docs.select(
        *row_key_columns(), col("doc_id").isNotNull().alias("named"), "text"
    )
    signatures = materialize(
        annotate_documents(keyed_docs, matcher.sign, _SIGNATURE_DDL).drop("text")
    )

    eligible = signatures.where("named AND n_shingles > 0")
    representatives = materialize(
        eligible.groupBy("set_hash").agg(
            F.min(struct(*_MEMBER_COLUMNS, "signature")).alias("first")
        )
    )
    duplicate_edges = (
        eligible.join(representatives, "set_hash")
        .select("first.id_key", "id_key")
        .toDF("left", "right")
    )
    members = materialize(
        _build_candidate_groups(representatives.select("first.*"), matcher)
    )
    verifier = _BlockVerifier(
        matcher,
        _contents(keyed_docs, representatives.select("first.*"), members),
        block_shingles,
    )
    components = verifier.components(members, duplicate_edges.where("left != right"))

    annotations = (
        signatures.select(*_MEMBER_COLUMNS, "named")
        .distinct()
        .join(components, expr("named AND id_key = node"), "left")
    )
    component_id = coalesce("component_id", "doc.doc_id")
    is_kept = component_id.eqNullSafe(col("doc.doc_id"))
    columns = {
        "n_shingles": col("n_shingles"),
        "component_id": component_id,
        "kept": is_kept,
    }
    return join_annotations(
        docs,
        row_key_columns(),
        with_shuffle_hash_hint(annotations.select(*_MEMBER_COLUMNS, "component_id")),
        columns,
    )


def _build_candidate_groups(
    representatives: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    """Assign representatives to candidate groups keyed by ``home``, the minimum id of each non-singleton bucket."""
    keys = representatives.select("id_key", "signature").mapInArrow(
        matcher.list_keys, "key long, id_key long"
    )
    buckets = keys.groupBy("key").agg(
        F.min("id_key").alias("home"), count("*").alias("size")
    )
    memberships = (
        keys.join(with_shuffle_hash_hint(buckets.where("size > 1").drop("size")), "key")
        .select("home", "id_key")
        .distinct()
    )
    return memberships.join(representatives.select(*_MEMBER_COLUMNS), "id_key")


def _contents(
    keyed_docs: DataFrame, representatives: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the text and signature of each document that belongs to a candidate group."""
    member_keys = broadcast_if_small(members.select(*ROW_KEY).distinct())
    texts = (
        keyed_docs.join(member_keys, list(ROW_KEY), "left_semi")
        .select(*ROW_KEY, utf8_text().alias("text"))
        .distinct()
    )
    return materialize(
        texts.join(
            representatives.select(*ROW_KEY, "signature").hint("shuffle_hash"),
            list(ROW_KEY),
        )
    )


class _BlockVerifier:
    """Verifies matches within candidate groups, in tiles of about ``block_shingles`` by ``block_shingles``."""

    def __init__(
        self, matcher: NearDuplicateMatcher, contents: DataFrame, block_shingles: int
    ):
        self._matcher = matcher
        self._contents = contents
        self._block_shingles = block_shingles

    def components(self, members: DataFrame, duplicate_edges: DataFrame) -> DataFrame:
        """Compute connected components from the verified matches between members and ``duplicate_edges``."""
        blocked = self._in_blocks(members.withColumn("component", col("id_key")))
        # Replicate the minimum-id member to every block to connect near-duplicates that are split across blocks.
        tile_ids = when(expr("id_key = home"), index_array("blocks")).otherwise(
            array("block")
        )
        tiles = blocked.withColumn("tile", explode(tile_ids)).withColumns(
            {"probe": lit(True), "target": lit(True)}
        )
        components = connected_components(
            duplicate_edges.union(self._confirm(tiles, "tile"))
        )

        multi_block_members = blocked.where("blocks > 1").select(
            "home", *_MEMBER_COLUMNS
        )
        if multi_block_members.isEmpty():
            return components
        components = materialize(components)
        cross_block_tiles = self._across_blocks(
            self._without_loners(multi_block_members), components
        )
        edges = self._confirm(cross_block_tiles, "probe_block", "target_block")
        return connected_components(edges.union(components))

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Add the number of ``blocks`` in each member's candidate group and its hash-assigned ``block``."""
        weight = F.sum(greatest("n_shingles", lit(_MIN_DOC_WEIGHT)))
        n_blocks = least(ceil(weight / self._block_shingles), count("*"))
        block_counts = materialize(
            members.groupBy("home").agg(n_blocks.alias("blocks"))
        )
        return materialize(
            members.join(block_counts, "home").withColumn(
                "block", pmod(xxhash64("text_key"), "blocks")
            )
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Filter out members that share too few shingles with the others to meet the similarity threshold.

        This prunes documents that only share boilerplate before the cross-block comparison.
        """
        texts = self._contents.join(members, list(ROW_KEY), "left_semi")
        shingles = annotate_documents(
            texts, self._matcher.list_shingles, "set array<long>"
        ).withColumn("shingle", explode("set"))
        doc_freqs = shingles.groupBy("shingle").agg(
            count("*").alias("n"), *(F.min(key).alias(key) for key in ROW_KEY)
        )
        unshared_counts = (
            doc_freqs.where("n = 1").groupBy(*ROW_KEY).agg(count("*").alias("private"))
        )
        can_match = self._matcher.reaches(
            expr("n_shingles - coalesce(private, 0)"), col("n_shingles")
        )
        return (
            members.join(unshared_counts, list(ROW_KEY), "left")
            .where(can_match)
            .drop("private")
        )

    def _across_blocks(self, candidates: DataFrame, components: DataFrame) -> DataFrame:
        """Pair every probe block with every target block within each candidate group.

        Probes are the members outside the group's largest component, and targets are all of its members.
        """

        def with_component(df: DataFrame, node_col: str, output_col: str) -> DataFrame:
            joined = df.join(components.toDF(node_col, "found"), node_col, "left")
            return joined.withColumn(output_col, coalesce("found", node_col)).drop(
                "found"
            )

        def replicate(
            df: DataFrame, role: str, other_df: DataFrame, other_role: str
        ) -> DataFrame:
            block_counts = materialize(
                other_df.select("home", col("blocks").alias("copies")).distinct()
            )
            replicated = df.join(block_counts, "home").withColumn(
                f"{other_role}_block", explode(index_array("copies"))
            )
            return replicated.withColumns(
                {f"{role}_block": col("block"), role: lit(True), other_role: lit(False)}
            )

        members = materialize(
            with_component(
                with_component(candidates, "home", "home"), "id_key", "component"
            ).distinct()
        )
        sizes = members.groupBy("home", "component").count()
        largest_components = sizes.groupBy("home").agg(
            max_by("component", struct("count", "component")).alias("component")
        )
        remaining_members = members.join(
            materialize(largest_components), ["home", "component"], "left_anti"
        )
        probes = self._in_blocks(remaining_members)
        targets = self._in_blocks(members)
        return replicate(probes, "probe", targets, "target").unionByName(
            replicate(targets, "target", probes, "probe")
        )

    def _confirm(self, tiles: DataFrame, *tile_cols: str) -> DataFrame:
        """Verify the candidates in each tile and return the edges of its spanning forest."""
        rows = tiles.select(
            *ROW_KEY, "home", *tile_cols, "component", "probe", "target"
        ).join(self._contents, list(ROW_KEY))
        find_edges = self._matcher.spanning_links
        return repartition_and_group(rows, "home", *tile_cols).applyInArrow(
            lambda tile: find_edges(tile), "left long, right long"
        )
