"""Merkle tree manifest for a corpus, with a single root digest and an inclusion proof for each document.

Each document is a leaf. Within a group, leaves are sorted by id and hashed in chunks of ``fan_out`` until a single
*subroot* remains. The subroots are combined into the *root* in the same way. Digests are lowercase hex SHA-256, and
a parent's digest is the hash of its children's concatenated hex digests.

The tree is content-addressed: each record maps a digest to its children. A leaf's *address* is its group's rank
followed by its rank within the group, both encoded in base ``fan_out``, so each digit selects a child at one level.
Requests with a common address prefix share a traversal, so a record is fetched at most once per tree position.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.expressions import literal_rows
from clickloom.operators.joins import join_summary
from clickloom.operators.ordering import POSITION, number_rows
from clickloom.scratch import materialize
from clickloom.sources import files

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_ENTRIES = "doc_id long, leaf string, address string"
_NODES = "digest string, children array<string>, depth int"
_PATH = "array<struct<left: array<string>, right: array<string>>>"


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Hash a row's values, encoding each as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
    string_cols = [F.col(name).cast("string") for name in columns]
    fields = [
        F.coalesce(F.concat(F.octet_length(col), F.lit(":"), col), F.lit("-"))
        for col in string_cols
    ]
    return F.sha2(F.concat(*fields), 256)


def combine_digests(digests: Column | str) -> Column:
    """Hash the concatenation of an array of digests."""
    return F.sha2(F.array_join(digests, ""), 256)


def flatten_proof(proof: Column | str) -> Column:
    """Flatten a proof into an array of digests, ordered from leaf to root and left to right within each level."""
    return F.flatten(
        F.transform(proof, lambda level: F.concat(level["left"], level["right"]))
    )


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf digest and its proof, without reading the manifest."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, level: combine_digests(
            F.concat(level["left"], F.array(acc), level["right"])
        ),
    )


@dataclass(frozen=True)
class Manifest:
    """A manifest written by :func:`build_manifest`. ``root`` is None for an empty corpus."""

    spark: SparkSession
    folder: str
    root: str | None
    columns: Sequence[str]
    fan_out: int
    group_digits: int
    height: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a fully written manifest from ``folder``."""
        return cls(
            spark,
            folder,
            **json.loads(files.read_text(spark, f"{folder}/manifest.json")),
        )

    def entries(self) -> DataFrame:
        """Return the ``doc_id``, ``leaf`` and ``address`` of every document."""
        return self.spark.read.schema(_ENTRIES).parquet(f"{self.folder}/entries")

    def nodes(self) -> DataFrame:
        """Return the internal nodes and their ``children``, one row per ``digest`` and ``depth`` below the root."""
        return self.spark.read.schema(_NODES).parquet(f"{self.folder}/nodes")

    def proofs(self, requests: DataFrame) -> DataFrame:
        """Add ``subroot`` and ``proof`` to materialized rows by leaf ``address``; both are null if a row has none.

        A proof has one entry per level, from leaf to root, with the sibling digests ``left`` and ``right`` of the path.
        """
        wrapped = requests.select("address", F.struct("*").alias("request"))
        root_rows = [("", self.root, None if self.group_digits else self.root, [])]
        frontier = literal_rows(
            self.spark,
            root_rows,
            f"address string, digest string, subroot string, path {_PATH}",
        )
        nodes, expanded_levels = self.nodes(), []
        for depth in range(self.height):
            if depth:
                prefixes = wrapped.filter(F.length("address") > depth).select(
                    F.left("address", F.lit(depth))
                )
                frontier = self._step_down(
                    prefixes.toDF("address").distinct(), expanded_levels[-1]
                )
            level_nodes = nodes.filter(F.col("depth") == depth).drop("depth")
            expanded_levels.append(
                materialize(
                    frontier.join(level_nodes, "digest").drop("digest"), "opened-nodes"
                )
            )
        if expanded_levels:
            resolved = self._step_down(
                wrapped, reduce(DataFrame.unionByName, expanded_levels)
            )
        else:
            resolved = wrapped.join(frontier, "address", "left")
        request_cols = [
            F.col("request")[name].alias(name)
            for name in requests.drop("subroot", "proof").columns
        ]
        return resolved.select(
            *request_cols, "subroot", F.reverse("path").alias("proof")
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify each row of a full or partial copy of the corpus against the root.

        Returns ``doc_id``, the recorded ``leaf``, its ``subroot`` and ``proof``, the ``root``, the ``folded_root``
        recomputed from the row's current values, and ``verified``, which is true if the two roots match. If several
        entries share an id, the row is checked against one with identical content, falling back to the first. A row
        with an unknown id has a null leaf and proof and fails verification.
        """
        hashed = documents.select(
            F.col("doc_id").cast("long"), leaf_digest(self.columns).alias("shown")
        )
        entries = self.entries()
        first_entry = F.min(F.struct("address", "leaf"))
        id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key")
        by_content = entries.groupBy(F.col("leaf").alias("shown")).agg(
            first_entry.alias("equal")
        )
        matched = join_summary(
            hashed.select("*", id_key), by_content, ["shown"], "left"
        )
        matched = join_summary(
            matched,
            entries.groupBy(id_key).agg(first_entry.alias("namesake")),
            ["id_key"],
            "left",
        )
        requests = matched.select(
            "doc_id", "shown", F.coalesce("equal", "namesake").alias("entry")
        )
        with_proofs = self.proofs(
            materialize(requests.select("doc_id", "shown", "entry.*"), "leaf-requests")
        )
        root = F.lit(self.root).cast("string").alias("root")
        folded_root = fold("shown", "proof").alias("folded_root")
        result = with_proofs.select(
            "doc_id", "leaf", "subroot", "proof", root, folded_root
        )
        return result.withColumn("verified", F.expr("(folded_root = root) IS TRUE"))

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Diff this manifest against a previous one, returning ``doc_id``, ``leaf`` and ``gained`` for changed rows.

        ``gained`` is the net change in a row's count: positive for inserts and negative for deletes. An update appears
        as one of each. Unlike :meth:`verify`, this detects missing rows and reads no text. Both trees are traversed in
        lockstep and subtrees with equal digests are pruned, so an update visits a single path. An insert or delete
        shifts the subsequent rows in its group, which are also visited but cancel out.
        """
        if list(self.columns) != list(previous.columns):
            raise ValueError(
                f"The manifests cover different columns: {previous.columns} and {self.columns}."
            )
        pairs = literal_rows(
            self.spark, [(previous.root, self.root)], "old string, new string"
        )
        visited = []
        for depth in range(max(self.height, previous.height) + 1):
            mismatched = pairs.filter("NOT old <=> new")
            for side, manifest in {"old": previous, "new": self}.items():
                level_nodes = (
                    manifest.nodes().filter(F.col("depth") == depth).drop("depth")
                )
                mismatched = mismatched.join(
                    level_nodes.toDF(side, f"below_{side}"), side, "left"
                )
            visited.append(materialize(mismatched, "changed-nodes"))
            children = [
                F.coalesce(f"below_{side}", F.array()).alias(side)
                for side in ("old", "new")
            ]
            pairs = (
                visited[-1]
                .select(*children)
                .select(F.inline(F.arrays_zip("old", "new")))
            )
        unpivot = (
            "stack(2, old, below_old, -1, new, below_new, 1) AS (leaf, below, gained)"
        )
        leaves = (
            reduce(DataFrame.unionByName, visited)
            .selectExpr(unpivot)
            .filter("leaf IS NOT NULL AND below IS NULL")
        )
        changed = (
            leaves.groupBy("leaf")
            .agg(F.sum("gained").alias("gained"))
            .filter("gained != 0")
        )
        with_doc_ids = (
            self.entries()
            .union(previous.entries())
            .join(materialize(changed, "changed-leaves"), "leaf")
        )
        return with_doc_ids.select("doc_id", "leaf", "gained").distinct()

    def _step_down(self, targets: DataFrame, parents: DataFrame) -> DataFrame:
        """Select the child indexed by the last digit of each address and append its siblings to the path."""
        address = F.col("address")
        children = F.col("children")
        index = F.conv(F.right(address, F.lit(1)), self.fan_out, 10).cast("int")
        left = F.slice(children, 1, index)
        right = F.slice(children, index + 2, self.fan_out)
        child_cols = {
            "digest": F.get(children, index),
            "subroot": F.coalesce(
                "subroot",
                F.when(F.length(address) == self.group_digits, F.get(children, index)),
            ),
            "path": F.array_append(
                "path", F.struct(left.alias("left"), right.alias("right"))
            ),
        }
        targets = targets.withColumn("parent", F.left(address, F.length(address) - 1))
        # Force a sort-merge join: paths are so repetitive that their on-disk size understates broadcast memory use.
        joined = targets.join(
            parents.withColumnRenamed("address", "parent").hint("merge"),
            "parent",
            "left",
        )
        return joined.withColumns(child_cols).drop("parent", "children")


def build_manifest(
    documents: DataFrame,
    folder: str,
    group: str = "lang",
    columns: Sequence[str] = LEAF_COLUMNS,
    fan_out: int = 8,
) -> Manifest:
    """Build a manifest over the given ``columns`` and write it to a new folder. Each text is read once, in full.

    Groups are sorted by value, with nulls first and strings in UTF-8 byte order. Within a group, null ids sort last
    and the leaf digest breaks ties between equal ids. Duplicate rows each get their own leaf. Null and empty values
    hash differently, and all other columns are ignored.
    """
    if not 2 <= fan_out <= 36:
        raise ValueError(
            "An address has one digit or letter per level, so the fan-out must be from 2 to 36."
        )
    spark = documents.sparkSession
    leaves = documents.select(
        F.col("doc_id").cast("long"), F.col(group), leaf_digest(columns)
    )
    entries, group_digits, height = _assign_leaf_addresses(
        materialize(leaves.toDF("doc_id", "group", "leaf"), "leaves"), fan_out
    )
    entries.write.parquet(f"{folder}/entries")
    entries = (
        spark.read.schema(_ENTRIES)
        .parquet(f"{folder}/entries")
        .selectExpr("address", "leaf AS digest")
    )

    address, levels = F.col("address"), []
    frontier = entries.filter(F.length(address) == height)
    for depth in reversed(range(height)):
        children = F.sort_array(F.collect_list(F.struct("address", "digest")))["digest"]
        parents = frontier.groupBy(F.left(address, F.lit(depth)).alias("address")).agg(
            children.alias("children")
        )
        level = materialize(
            parents.withColumn("digest", combine_digests("children")), "tree-level"
        )
        levels.append(level.select("digest", "children", F.lit(depth).alias("depth")))
        frontier = entries.filter(F.length(address) == depth).union(
            level.select("address", "digest")
        )
    empty_nodes = literal_rows(spark, [(None, None, None)], _NODES).limit(0)
    reduce(DataFrame.union, levels, empty_nodes).distinct().write.parquet(
        f"{folder}/nodes", partitionBy="depth"
    )

    root_row = frontier.first()
    metadata = {
        "columns": list(columns),
        "fan_out": fan_out,
        "group_digits": group_digits,
        "height": height,
    }
    files.create_text(
        spark,
        f"{folder}/manifest.json",
        json.dumps({"root": root_row and root_row.digest} | metadata),
    )
    return Manifest.open(spark, folder)


def _assign_leaf_addresses(
    leaves: DataFrame, fan_out: int
) -> tuple[DataFrame, int, int]:
    """Return the leaves with an ``address`` column, the group prefix length and the maximum address length."""

    def count_digits(count: Column) -> Column:
        return F.when(
            count > 1, F.length(F.conv((count - 1).cast("string"), 10, fan_out))
        ).otherwise(0)

    def encode(rank: Column, digits: Column) -> Column:
        return F.lpad(F.conv(rank.cast("string"), 10, fan_out), digits, "0")

    # Rank all leaves in a single range-partitioned sort so that a large group is spread across many tasks.
    ranked = number_rows(leaves, ["group", F.asc_nulls_last("doc_id"), "leaf"]).rows
    group_stats = ranked.groupBy(F.col("group").alias("name")).agg(
        F.min(POSITION).alias("start"), count_digits(F.count("*")).alias("digits")
    )
    groups = number_rows(group_stats, ["name"])
    group_digits = count_digits(F.lit(groups.count))
    prefixes = groups.rows.select(
        "name",
        "start",
        "digits",
        encode(F.col(POSITION) - 1, group_digits).alias("prefix"),
    )
    address = F.concat(
        "prefix", encode(F.col(POSITION) - F.col("start"), F.col("digits"))
    ).alias("address")
    entries = ranked.join(prefixes, F.expr("group <=> name")).select(
        "doc_id", "leaf", address
    )
    return (
        entries,
        *groups.rows.agg(
            group_digits, group_digits + F.zeroifnull(F.max("digits"))
        ).first(),
    )
