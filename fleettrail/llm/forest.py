"""An LSH forest over MinHash signatures, based on Bawa, Condie and Ganesan (2005).

Each tree uses a different rotation of the signature as its sort key. Sorting flattens the tree into a list in which
documents with the longest common prefixes are adjacent. A *branch* is an LSH bucket: a node at the minimum depth required
for a match. A *region* is the shallowest node, at that depth or deeper, with few enough documents to compare each with
its neighbours. Regions are therefore shallow in sparse parts of a tree and deep in dense parts.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleettrail.operators.spreading import lookup
from fleettrail.session import checkpoint

_BYTES_PER_LEVEL = 2
_SHINGLE_BATCH_SIZE = 512


def minhash(shingles: np.ndarray, permutations: np.ndarray) -> bytes:
    """Compute the MinHash signature of a set of 64-bit shingle hashes, keeping 16 bits per permutation."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.full(len(permutations), 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = np.multiply.outer(
            permutations, values[start : start + _SHINGLE_BATCH_SIZE]
        )
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype("<u2").tobytes()


@dataclass(frozen=True)
class LSHForest:
    """Parameters of an LSH forest.

    Two sets with Jaccard similarity s share no branch with probability ``(1 - s ** min_depth) ** trees``. With the
    defaults, that is 3 in a million at 0.8, and below 1 in 100 million at 0.85 or higher.
    """

    trees: int = 32
    min_depth: int = 5
    max_depth: int = 12
    region_size: int = 8
    slice_size: int = 256
    """Larger branches are salted into slices of about this size, which are sorted independently."""
    seed: int = 0

    def permutations(self) -> np.ndarray:
        """Generate one odd multiplier per signature value. Each defines a permutation of the 32-bit integers."""
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.trees * self.min_depth, dtype=np.uint32
            )
            | 1
        )

    def leaves(self, signatures: DataFrame) -> DataFrame:
        """Given ``(doc_id, signature)`` rows, return one row per document and tree where its ``branch`` is shared.

        ``depth`` is the depth of the document's region. ``neighbours`` lists ``(doc_id, prefix)`` for the documents after
        it in that region, where ``prefix`` is the common prefix length; the immediate successor is always included.
        A branch that is not ``crowded`` is a single region, and its neighbour lists cover every pair in it.
        """
        entries = self._entries(signatures)
        branch_sizes = checkpoint(
            entries.groupBy("branch")
            .agg(F.count("*").alias("branch_size"))
            .filter("branch_size > 1")
        )
        salt = F.pmod(
            F.xxhash64("doc_id", "branch"),
            F.ceil(F.col("branch_size") / self.slice_size),
        )
        window = Window.partitionBy("branch", salt).orderBy("path", "doc_id")

        def with_prefix_length(other: Column) -> Column:
            prefix_length = self._common_prefix(F.col("path"), other.path)
            return F.struct(other.doc_id.alias("doc_id"), prefix_length.alias("prefix"))

        successors = F.collect_list(F.struct("doc_id", "path")).over(
            window.rowsBetween(1, self.region_size)
        )
        # A node is too large to be a region if it contains two documents that are region_size rows apart.
        oversized_depth = F.max(F.get("ahead", self.region_size - 1).prefix).over(
            window.rowsBetween(-self.region_size, 0)
        )
        neighbours = F.filter(
            "ahead", lambda other, i: (i == 0) | (other.prefix >= F.col("depth"))
        )
        return (
            lookup(entries, branch_sizes, ["branch"], "inner")
            .withColumn("ahead", F.transform(successors, with_prefix_length))
            .withColumn("depth", F.coalesce(oversized_depth + 1, F.lit(self.min_depth)))
            .withColumns(
                {
                    "neighbours": neighbours,
                    "crowded": F.col("branch_size") > self.region_size,
                }
            )
            .select("doc_id", "branch", "branch_size", "crowded", "depth", "neighbours")
        )

    def _entries(self, signatures: DataFrame) -> DataFrame:
        """Emit one row per document and tree. Trees use disjoint values up to ``min_depth``; ``path`` values overlap."""
        branch_bytes = _BYTES_PER_LEVEL * self.min_depth
        path_bytes = _BYTES_PER_LEVEL * (self.max_depth - self.min_depth)
        tree_expr = f"explode(sequence(0, {self.trees - 1})) AS tree"
        return signatures.selectExpr(
            "doc_id", "concat(signature, signature) AS ring", tree_expr
        ).selectExpr(
            "doc_id",
            f"xxhash64(tree, substring(ring, tree * {branch_bytes} + 1, {branch_bytes})) AS branch",
            f"substring(ring, (tree + 1) * {branch_bytes} + 1, {path_bytes}) AS path",
        )

    def _common_prefix(self, path: Column, other_path: Column) -> Column:
        """Return the common prefix length, in levels, of two documents in the same branch."""
        sizes = (
            _BYTES_PER_LEVEL * levels
            for levels in range(1, self.max_depth - self.min_depth + 1)
        )
        matches = (
            (path.substr(1, size) == other_path.substr(1, size)).cast("int")
            for size in sizes
        )
        return sum(matches, F.lit(self.min_depth))
