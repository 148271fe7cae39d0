"""Group near-duplicate documents with bottom-k MinHash sketches.

1. Sketch each text with its k smallest shingle hashes. Identical texts are deduplicated into a single *node*.
2. Build an inverted index over the sketch values, with prefix filtering: any pair that can pass the sketch estimate
   must share one of its rarer values, so a node is omitted from the posting lists of its most frequent values.
3. Bucket the nodes by ``home``, the minimum node in any of their posting lists, and split large buckets into blocks.
   Within each block, generate candidate pairs from the posting lists, filter them with the union sketch, and verify
   them with exact Jaccard similarity. This resolves most groups.
4. A posting list is resolved once all its nodes are connected. In an unresolved list, the minority nodes (those outside
   its largest group) are compared with the whole list, one pair of blocks at a time. Lists are never truncated, and
   tasks emit only edges that merge two groups. A list larger than a block is first pruned of nodes with too many
   unique shingles to match any other node in it, which covers most texts generated from the same template.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.llm.arrays import make_text_udf
from wakeline.llm.bottom_k import SimilarityConfig, find_tile_components
from wakeline.llm.rows import (
    digest,
    document_key,
    pack_rows,
    text_bytes,
    uniform,
    unpack_rows,
)
from wakeline.llm.spread import salted_join, with_group_aggregates
from wakeline.llm.staging import Stage, persist_result, staging
from wakeline.operators.components import reduce_to_stars

# Target size in bytes of a block's texts and sketches. A task holds at most two blocks.
BLOCK_BYTES = 2**21

# Approximate number of hub nodes replicated to every block of a bucket, so that blocks label a shared group consistently.
_HUB_COUNT = 8

# Approximate page size used when shuffling a posting list's block ids.
_BLOCKS_PER_PAGE = 256

_TILE_COLUMNS = ["node", "n_shingles", "sketch", "listed", "text"]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all its ids are null.
    Null texts and texts without words have no shingles and match nothing. Rows that share an id are separate documents,
    and each is ``kept`` if that id is its ``component_id``. The similarity threshold is inclusive.
    """
    doc_id = col("key.doc_id")
    component_id = col("keeper.doc_id")
    return _with_representatives(docs, similarity, block_bytes).select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one unchanged row per :func:`near_duplicate_groups` group, even if several rows share its smallest id."""
    representatives = (
        _with_representatives(docs, similarity, block_bytes)
        .filter("key = keeper")
        .select("key")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = (
        pack_rows(docs, key=document_key())
        .withColumn("twin", row_number)
        .filter("twin = 1")
    )
    return unpack_rows(deduplicated.join(representatives, "key", "left_semi"))


def _with_representatives(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the key of its group's representative as ``keeper``."""
    sketch = make_text_udf(similarity.sketch, "n_shingles long, sketch array<long>")(
        text_bytes()
    )
    sketched = docs.select(
        document_key().alias("key"),
        digest(text_bytes()).alias("node"),
        sketch.alias("sketched"),
    )
    with staging(docs.sparkSession, "near-duplicates") as stage:
        sketched = stage(sketched.select("key", "node", "sketched.*"))
        non_empty = sketched.filter("n_shingles > 0")
        nodes = non_empty.groupBy("node", "n_shingles", "sketch").agg(
            F.min("key").alias("key")
        )
        candidates = _find_candidates(stage(nodes), similarity, block_bytes, stage)
        members = docs.select(
            document_key().alias("key"), text_bytes().alias("text")
        ).join(candidates, "key")
        members = stage(
            members.dropDuplicates(["key"]).withColumn(
                "number", monotonically_increasing_id()
            )
        )
        labels = stage(_connect_blocks(members, similarity))
        edges = stage(
            _link_across_blocks(members, labels, similarity, block_bytes, stage)
        )
        roots = reduce_to_stars(edges).withColumnRenamed("piece", "label")
        groups = salted_join(labels, roots, "label", spread_by="node", how="left")
        grouped = salted_join(
            non_empty.drop("sketch"), groups, "node", spread_by="key", how="left"
        )
        grouped = stage(
            grouped.select(
                "key", "n_shingles", coalesce("parent", "label", "node").alias("group")
            )
        )
        sort_key = struct(col("key.doc_id").isNull(), "key")
        with_first = with_group_aggregates(
            grouped, "group", spread_by="key", first=(F.min, sort_key)
        )
        empty = sketched.filter("n_shingles = 0").select(
            "key", "n_shingles", col("key").alias("keeper")
        )
        return persist_result(
            empty.union(with_first.select("key", "n_shingles", "first.key")),
            "near-duplicate-groups",
        )


def _find_candidates(
    nodes: DataFrame, similarity: SimilarityConfig, block_bytes: int, stage: Stage
) -> DataFrame:
    """Return the nodes that share a posting list with another, each with its indexed values (``listed``) and block."""
    min_overlap = ceil(
        size("sketch") * similarity.least_shared / similarity.sketch_size
    ).cast("int")
    postings = nodes.select(
        "node", min_overlap.alias("must_share"), explode("sketch").alias("value")
    )
    shared = with_group_aggregates(
        postings, "value", spread_by="node", uses=(F.sum, lit(1))
    ).filter("uses > 1")
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("uses"), "value")
    )
    rare = stage(
        shared.withColumn("place", frequency_rank)
        .filter("place >= must_share")
        .select("value", "node")
    )
    with_stats = with_group_aggregates(
        rare, "value", spread_by="node", lowest=(F.min, "node"), uses=(F.sum, lit(1))
    )
    bucketed = with_stats.filter("uses > 1").groupBy("node")
    bucketed = bucketed.agg(
        F.min("lowest").alias("home"), collect_list("value").alias("listed")
    ).join(nodes, "node")
    estimated_bytes = 8 * (col("n_shingles") + size("sketch") + size("listed"))
    return stage(
        _with_blocks(stage(bucketed.withColumn("weight", estimated_bytes)), block_bytes)
    )


def _with_blocks(nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each ``home`` bucket into ``parts`` blocks of about ``block_bytes`` each."""
    sized = with_group_aggregates(
        nodes, "home", spread_by="node", parts=(F.sum, "weight"), peers=(F.sum, lit(1))
    )
    sized = sized.withColumn("parts", ceil(col("parts") / block_bytes))
    return sized.withColumn("block", _block_id(pmod(xxhash64("node"), "parts")))


def _block_id(part: Column) -> Column:
    return xxhash64("home", part)


def _connect_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each ``node`` a ``label``: a node from its connected component within the block, preferably a hub."""

    def label_block(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_hub", "descending"), ("node", "ascending")])
        labelled = pa.table(
            {
                "node": tile["node"],
                "label": tile["node"].take(find_tile_components(tile, similarity)),
            }
        )
        return labelled.filter(tile["is_resident"])

    is_hub = uniform("node", "home") * col("peers") < _HUB_COUNT
    all_blocks = transform(sequence(lit(0).cast("long"), col("parts") - 1), _block_id)
    replicated = members.withColumn(
        "visited", explode(when(is_hub, all_blocks).otherwise(array("block")))
    )
    role_columns = dict(
        label=col("node"), is_probe=lit(True), is_target=lit(True), is_hub=is_hub
    )
    role_columns["is_resident"] = col("visited") == col("block")
    tiles = replicated.withColumns(role_columns).select(
        "visited", *_TILE_COLUMNS, *role_columns
    )
    return tiles.groupBy("visited").applyInArrow(
        label_block, "node binary, label binary"
    )


def _link_across_blocks(
    members: DataFrame,
    labels: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
    stage: Stage,
) -> DataFrame:
    """Find edges from a label (``piece``) to a smaller one (``parent``) in posting lists that span multiple labels."""

    def find_label_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("label")
        edges = pa.table(
            {
                "piece": tile["label"],
                "parent": tile["label"].take(find_tile_components(tile, similarity)),
            }
        )
        return (
            edges.filter(pc.field("piece") != pc.field("parent"))
            .group_by(["piece", "parent"])
            .aggregate([])
        )

    labelled = members.join(labels, "node")
    postings = labelled.select(
        "node", "label", "home", "block", "weight", explode("listed").alias("value")
    )
    label_stats = postings.groupBy("value", "label").agg(
        count("*").alias("count"), F.sum("weight").alias("weight")
    )
    list_stats = label_stats.groupBy("value").agg(
        F.max(struct("count", "label"))["label"].alias("main"),
        count("*").alias("labels"),
        (F.sum("weight") > block_bytes).alias("is_crowded"),
    )
    unresolved = stage(
        salted_join(
            postings, list_stats.filter("labels > 1"), "value", spread_by="node"
        )
    )
    if not (oversized := unresolved.filter("is_crowded")).isEmpty():
        unresolved = stage(
            unresolved.filter("NOT is_crowded").union(
                _linkable(oversized, members, similarity, stage)
            )
        )
    minority = unresolved.filter("label != main").groupBy("node", "home", "weight")
    minority = _with_blocks(
        stage(minority.agg(collect_list("value").alias("listed"))), block_bytes
    )
    minority = stage(
        minority.select(
            "node", col("block").alias("stray_block"), explode("listed").alias("value")
        )
    )

    probes = _find_candidate_blocks(
        minority, unresolved, "stray_block", "block"
    ).withColumn("is_probe", lit(True))
    targets = _find_candidate_blocks(
        unresolved, minority, "block", "stray_block"
    ).withColumn("is_probe", lit(False))
    roles = probes.unionByName(targets).groupBy("node", "stray_block", "block")
    roles = roles.agg(
        bool_or("is_probe").alias("is_probe"),
        bool_or(~col("is_probe")).alias("is_target"),
    )
    tiles = (
        labelled.select("label", *_TILE_COLUMNS)
        .join(roles, "node")
        .groupBy("stray_block", "block")
    )
    return tiles.applyInArrow(
        find_label_edges, "piece binary, parent binary"
    ).distinct()


def _linkable(
    postings: DataFrame, members: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Keep the postings whose node has enough shared shingles to match, given the node sizes in its posting list.

    A shingle that is unique to one node adds to every union and to no intersection. This gives each node an upper bound,
    ``largest_partner``, on the size of any set that can meet the similarity threshold. The smaller node of a matching
    pair is within both nodes' bounds, so the filter has no false negatives.
    """
    nodes = members.join(postings.select("node").distinct(), "node", "left_semi")
    percent = similarity.percent
    hashed = nodes.select(
        "number",
        make_text_udf(similarity.hash_lists, "array<long>")("text").alias("hashes"),
    )
    shingles = hashed.select("number", explode("hashes").alias("shingle")).groupBy(
        "shingle"
    )
    unique = shingles.agg(
        F.max("number").alias("number"), count("*").alias("uses")
    ).filter("uses = 1")
    node_counts = nodes.select("node", "number", "n_shingles").join(
        unique.groupBy("number").count(), "number", "left"
    )
    bound_expr = f"{100 + percent} * (n_shingles - coalesce(count, 0)) DIV {percent} - n_shingles AS largest_partner"
    with_bounds = postings.join(
        stage(node_counts.selectExpr("node", "n_shingles", bound_expr)), "node"
    )
    eligible_size = when(col("n_shingles") <= col("largest_partner"), col("n_shingles"))
    aggregates = dict(
        smallest=(F.min, eligible_size), largest=(F.max, "largest_partner")
    )
    with_stats = with_group_aggregates(
        with_bounds, "value", spread_by="node", **aggregates
    )
    return with_stats.filter(
        "largest_partner >= smallest AND n_shingles <= largest"
    ).select(postings.columns)


def _find_candidate_blocks(
    postings: DataFrame, other_postings: DataFrame, block_col: str, other_col: str
) -> DataFrame:
    """Return one row per node and block of ``other_postings`` that shares a posting list with that node."""
    blocks = other_postings.select("value", other_col).distinct()
    page_count = (
        1
        + (blocks.groupBy("value").count().agg(F.max("count")).first()[0] or 0)
        // _BLOCKS_PER_PAGE
    )
    pages = blocks.groupBy("value", pmod(other_col, lit(page_count)).alias("page")).agg(
        collect_set(other_col).alias("reach")
    )
    joined = salted_join(
        postings.select("value", "node", block_col), pages, "value", spread_by="node"
    )
    candidate_block = explode(array_distinct(flatten(collect_set("reach")))).alias(
        other_col
    )
    return joined.groupBy("node", block_col, "page").agg(candidate_block).drop("page")
