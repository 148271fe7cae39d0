"""A Merkle manifest of a dataset: one digest for all rows, one for each source, and an inclusion proof for every row.

Each row is a leaf in the tree of its source, and the roots of these trees, the *subroots*, are the leaves of a top
tree. Trees are built level by level. Every node is joined to its siblings, whose positions are derived from its own,
and the first node of each sibling group emits the parent. The join key always includes the node's position
(``place``), so large sources do not cause skew.

Digests are SHA-256, and are encoded as lower-case hex before being hashed into other digests.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from wakeline.columns import quoted
from wakeline.llm.rows import pack_rows, unpack_rows
from wakeline.llm.spread import salted_join, with_exclusive_prefix_sum
from wakeline.llm.staging import persist_result, staging
from wakeline.operators.lookup import Lookup
from wakeline.sources.tables import create_small_dataframe, write_table
from wakeline.sources.workspace import new_scratch_path, scratch_folder

_SUMMARY_SCHEMA = "root string, layout string, source_levels int, top_levels int"

# A proof has one step per level: the concatenated 32-byte digests of the siblings ``before`` and ``after`` the node.
_PROOF_TYPE = "array<struct<before: binary, after: binary>>"
_IS_ROOT = "place = 0 AND length(after) = 0"


@dataclass(frozen=True)
class ManifestLayout:
    """Manifest structure: a leaf hashes its row's ``fields``, and each ``source`` has a tree sorted by ``key``."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    source: str = "source"
    arity: int = 2

    def __post_init__(self) -> None:
        if self.arity < 2 or not {self.key, self.source} <= set(self.fields):
            raise ValueError(
                "A manifest needs an arity of at least 2, and its key and source among its fields"
            )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def tree(self) -> Column:
        """Return a binary tree id that preserves the sort order of the sources and is empty for a null source."""
        source = _quoted_col(self.source).cast("string").cast("binary")
        return coalesce(concat(lit(b"+"), source), lit(b"")).alias("tree")

    def row_key(self) -> Column:
        """Wrap the key in a struct so that joins on it are null-safe."""
        return struct(_quoted_col(self.key).alias("id")).alias("key")

    def leaf(self) -> Column:
        """Hash the fields, encoding each as ``<byte length>:<text>``, or as ``-`` if null."""
        texts = (_quoted_col(field).cast("string") for field in self.fields)
        length_prefixed = (
            concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
        )
        return unhex(
            sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)
        )


@dataclass(frozen=True)
class MerkleManifest:
    """The ``root`` digest and the stored levels of the source trees and the top tree, ordered from the leaves up.

    Each level holds the ``tree``, ``place`` and digest of every ``node``, and its siblings ``before`` and ``after`` it.
    Proofs are not stored because they would take many times the space of the leaves.
    """

    root: str | None
    layout: ManifestLayout
    source_levels: Sequence[DataFrame]
    top_levels: Sequence[DataFrame]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        layout: ManifestLayout = ManifestLayout(),
        path: str | None = None,
    ) -> "MerkleManifest":
        """Scan ``df`` once and write its manifest to the new folder ``path``, which defaults to a scratch folder.

        The last sibling group of a level may be incomplete, even a single node; only a root is not hashed again.
        Sources are ordered by their UTF-8 bytes. Null sources and keys sort first, ties on the key are broken by leaf
        digest, and duplicate rows each get a leaf. Strings are hashed in full, and null differs from the empty string.
        Columns outside ``fields`` are ignored. An empty table has no leaves and a null root.
        """
        path = path or new_scratch_path(df.sparkSession, "manifest")
        with staging(df.sparkSession, "leaves") as stage:
            leaves = df.select(
                layout.tree(), layout.row_key(), layout.leaf().alias("node")
            )
            leaves = stage(leaves.withColumn("copy", monotonically_increasing_id()))
            tree_sizes = leaves.groupBy("tree").count()
            num_sources, max_leaves = tree_sizes.agg(
                F.count("*"), coalesce(F.max("count"), lit(0))
            ).first()
            numbered = with_exclusive_prefix_sum(
                leaves, "place", lit(1), ["key", "node", "copy"], ["tree"]
            ).drop("copy")
            source_levels = _build_tree_levels(
                numbered, max_leaves, layout.arity, f"{path}/sources"
            )
        return cls._over_sources(source_levels, num_sources, layout, path)

    @classmethod
    def _over_sources(
        cls,
        source_levels: Sequence[DataFrame],
        num_sources: int,
        layout: ManifestLayout,
        path: str,
    ) -> "MerkleManifest":
        """Complete a manifest from its stored source trees by writing the top tree and then the summary."""
        spark = source_levels[0].sparkSession
        with staging(spark, "subroots") as stage:
            subroots = stage(
                reduce(
                    DataFrame.union,
                    (_select_roots(*level) for level in enumerate(source_levels)),
                )
            )
            numbered = with_exclusive_prefix_sum(
                subroots, "place", lit(1), ["below"]
            ).withColumn("tree", lit(b""))
            top_levels = _build_tree_levels(
                numbered, num_sources, layout.arity, f"{path}/top"
            )
        root = top_levels[-1].agg(_to_hex(F.max("node"))).first()[0]
        summary = (root, layout.to_json(), len(source_levels), len(top_levels))
        write_table(
            create_small_dataframe(spark, [summary], _SUMMARY_SCHEMA), f"{path}/summary"
        )
        return cls(root, layout, source_levels, top_levels)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MerkleManifest":
        """Load a manifest that :meth:`build` has finished writing."""
        root, layout_json, *level_counts = spark.read.parquet(f"{path}/summary").first()
        levels = (
            [
                spark.read.parquet(f"{path}/{subfolder}/level-{height}")
                for height in range(count)
            ]
            for subfolder, count in zip(("sources", "top"), level_counts)
        )
        return cls(root, ManifestLayout(**json.loads(layout_json)), *levels)

    def with_sources(
        self,
        df: DataFrame,
        removed_sources: Sequence[str | None] = (),
        path: str | None = None,
    ) -> "MerkleManifest":
        """Return a new manifest with ``removed_sources`` dropped and each source in ``df`` added or fully replaced.

        The result equals a :meth:`build` of the whole updated dataset and is stored the same way. Other sources' trees
        are copied, so their rows are not needed. Removing an unknown source or passing no rows changes nothing.
        """
        spark, layout = df.sparkSession, self.layout
        path = path or new_scratch_path(spark, "manifest")
        removed = create_small_dataframe(
            spark, [(name,) for name in removed_sources], "name string"
        ).toDF(layout.source)
        with scratch_folder(spark, "renewed") as folder:
            rebuilt = self.build(df, layout, folder)
            stale_trees = removed.select(layout.tree()).union(
                rebuilt.top_levels[0].select("below")
            )
            stale_trees = Lookup.of(stale_trees.distinct(), ["tree"])
            retained_levels = (
                stale_trees.join_onto(level, "left_anti")
                for level in self.source_levels
            )
            levels = [
                write_table(
                    reduce(DataFrame.unionByName, filter(None, parts)),
                    f"{path}/sources/level-{height}",
                )
                for height, parts in enumerate(
                    zip_longest(retained_levels, rebuilt.source_levels)
                )
            ]
        return self._over_sources(
            levels, levels[0].filter("place = 0").count(), layout, path
        )

    def proofs(self) -> DataFrame:
        """Return one row per leaf with its key, ``leaf``, ``subroot``, ``root`` and inclusion ``proof``."""
        return self._with_proofs(self.source_levels[0]).select(*self._entry())

    def proofs_of(self, requested_keys: DataFrame) -> DataFrame:
        """Return the :meth:`proofs` of the leaves whose key is in ``requested_keys``, one row per leaf.

        A null key matches leaves with a null key. In the source trees, only the matched leaves' ancestors are joined.
        """
        keys = Lookup.of(
            requested_keys.select(self.layout.row_key()).distinct(), ["key"]
        )
        leaves = Lookup.of(
            keys.join_onto(self.source_levels[0], "left_semi"), ["tree", "place"]
        )

        def select_ancestors(height: int) -> DataFrame:
            ancestors = leaves.table.selectExpr(
                "tree", f"place DIV {self.layout.arity**height} AS place"
            ).distinct()
            return replace(leaves, table=ancestors).join_onto(
                self.source_levels[height], "left_semi"
            )

        return replace(
            self,
            source_levels=[
                leaves.table,
                *map(select_ancestors, range(1, len(self.source_levels))),
            ],
        ).proofs()

    def verify(self, df: DataFrame) -> DataFrame:
        """Return the :meth:`proofs` with a ``folded_root`` recomputed from each current row, and a ``verified`` flag.

        If several rows share a leaf's key, one that matches the leaf is used, or else the one with the lowest digest. A
        leaf whose key is missing from ``df`` gets a null ``folded_root``. See :meth:`unlisted` for added rows.
        """
        current = persist_result(
            df.select(
                self.layout.row_key(), self.layout.leaf().alias("node")
            ).distinct(),
            "shown-leaves",
        )
        digests = current.select("node", col("node").alias("matching")).hint("merge")
        min_digests = (
            current.groupBy("key").agg(F.min("node").alias("lowest")).hint("merge")
        )
        joined = persist_result(
            salted_join(self.source_levels[0], digests, "node", "place", "left"),
            "matched-leaves",
        )
        changed = salted_join(
            joined.filter("matching IS NULL"), min_digests, "key", "place", "left"
        )
        leaves = joined.filter("matching IS NOT NULL").unionByName(
            changed, allowMissingColumns=True
        )
        computed_root = _to_hex(
            compute_root_from_proof(coalesce("matching", "lowest"), col("proof"))
        ).alias("folded_root")
        proofs = self._with_proofs(leaves).select(*self._entry(), computed_root)
        return proofs.withColumn("verified", col("folded_root").eqNullSafe(col("root")))

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the added or changed rows, which match no leaf in the manifest, with all their columns."""
        known_digests = (
            self.source_levels[0].select("node", lit(True).alias("listed")).distinct()
        )
        current = persist_result(
            pack_rows(df, node=self.layout.leaf(), copy=monotonically_increasing_id()),
            "shown-rows",
        )
        return unpack_rows(
            salted_join(current, known_digests, "node", "copy", "left").filter(
                "listed IS NULL"
            )
        )

    def changes_since(self, previous: "MerkleManifest") -> DataFrame:
        """Return the key and ``leaf`` of each added or removed row, and the ``change`` in its number of copies.

        An updated row appears as its old leaf removed and its new one added. No data rows are read, and only leaves of
        sources whose subroots differ are compared. Either manifest may be empty; both must have the same layout.
        """
        if self.layout.to_json() != previous.layout.to_json():
            raise ValueError("Only manifests with the same layout can be compared")
        subroots = (
            self.top_levels[0]
            .unionByName(previous.top_levels[0])
            .groupBy("below", "node")
            .count()
        )
        changed_sources = Lookup.of(
            subroots.filter("count = 1").selectExpr("below AS tree").distinct(),
            ["tree"],
        )
        new_leaves = self.source_levels[0].withColumn("sign", lit(1))
        old_leaves = previous.source_levels[0].withColumn("sign", lit(-1))
        leaves = changed_sources.join_onto(
            new_leaves.unionByName(old_leaves), "left_semi"
        ).groupBy("key", "node")
        changed = leaves.agg(F.sum("sign").alias("change")).filter("change != 0")
        return changed.select(
            col("key.id").alias(self.layout.key),
            _to_hex(col("node")).alias("leaf"),
            "change",
        )

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        arity = self.layout.arity
        root_height = len(self.top_levels) - 1
        root = _select_roots(root_height, self.top_levels[-1]).select(
            "below", "height", array().cast(_PROOF_TYPE).alias("proof")
        )
        subroots = _propagate_proofs(self.top_levels, root, arity).selectExpr(
            "below", "height", "node AS subroot", "proof"
        )
        return _propagate_proofs(
            [leaves, *self.source_levels[1:]],
            persist_result(subroots, "subroot-proofs"),
            arity,
        )

    def _entry(self) -> list[Column]:
        digests = _to_hex(col("node")).alias("leaf"), _to_hex(col("subroot")).alias(
            "subroot"
        )
        root = lit(self.root).cast("string").alias("root")
        return [col("key.id").alias(self.layout.key), *digests, root, col("proof")]


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the 32-byte root digest from a 32-byte leaf digest and its proof, without needing the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: _hash_digests(concat(step["before"], node, step["after"])),
    )


def proof_to_hex(proof: Column) -> Column:
    """Concatenate a proof's sibling digests into a hex string, level by level and from left to right."""
    return array_join(
        transform(proof, lambda step: _to_hex(concat(step["before"], step["after"]))),
        "",
    )


def _build_tree_levels(
    nodes: DataFrame, max_leaves: int, arity: int, folder: str
) -> list[DataFrame]:
    """Build and write all levels of trees with up to ``max_leaves`` leaves. Smaller trees end at lower levels."""
    levels = [write_table(_with_siblings(nodes, arity), f"{folder}/level-0")]
    while arity ** (len(levels) - 1) < max_leaves:
        first_children = levels[-1].filter(f"place % {arity} = 0 AND NOT ({_IS_ROOT})")
        parent_digest = _hash_digests(concat("node", "after")).alias("node")
        parents = first_children.select(
            "tree", expr(f"place DIV {arity} AS place"), parent_digest
        )
        levels.append(
            write_table(_with_siblings(parents, arity), f"{folder}/level-{len(levels)}")
        )
    return levels


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the sibling digests ``before`` and ``after`` each node, with one self-join per cyclic offset in its group."""
    position = col("place")
    slot = col("place") % arity
    joined, before, after = nodes, [], []
    for shift in range(1, arity):
        target_position = (
            position.bitwiseXOR(1)
            if arity == 2
            else position - slot + pmod(slot - shift, lit(arity))
        )
        shifted = nodes.select(
            "tree",
            target_position.alias("place"),
            col("node").alias(f"sibling_{shift}"),
        )
        joined = joined.join(shifted.hint("merge"), ["tree", "place"], "left")
        for side, is_on_side in (
            (before, slot + shift >= arity),
            (after, slot + shift < arity),
        ):
            side.append(coalesce(when(is_on_side, col(f"sibling_{shift}")), lit(b"")))
    return joined.select(
        *nodes.columns, concat(*before).alias("before"), concat(*after).alias("after")
    )


def _select_roots(height: int, level: DataFrame) -> DataFrame:
    """Select the tree id (as ``below``), ``height`` and root ``node`` of each tree whose root is at this level."""
    return level.filter(_IS_ROOT).selectExpr(
        "tree AS below", f"{height} AS height", "node"
    )


def _propagate_proofs(
    levels: Sequence[DataFrame], roots: DataFrame, arity: int
) -> DataFrame:
    """Propagate each root's ``proof`` and extra columns down to its leaves, prepending one proof step per level."""
    inherited_cols = [name for name in roots.columns if name not in ("below", "height")]
    extended_proof = when(expr(_IS_ROOT), col("proof")).otherwise(
        concat(array(struct("before", "after")), "proof")
    )
    parents = []
    for height, level in reversed(list(enumerate(levels))):
        level_roots = roots.filter(col("height") == height).selectExpr(
            "below AS tree", "0L AS parent", *inherited_cols
        )
        parent_proofs = reduce(DataFrame.union, parents, level_roots).hint("merge")
        node_proofs = level.withColumn("parent", expr(f"place DIV {arity}")).join(
            parent_proofs, ["tree", "parent"]
        )
        node_proofs = node_proofs.withColumn("proof", extended_proof)
        parents = [node_proofs.select("tree", "place", *inherited_cols)]
    return node_proofs


def _hash_digests(digests: Column) -> Column:
    return unhex(sha2(_to_hex(digests), 256))


def _to_hex(digests: Column) -> Column:
    return lower(F.hex(digests))


def _quoted_col(name: str) -> Column:
    return col(quoted(name))
