"""A Merkle tree over the rows of a dataset, and proofs that rows belong to it.

Every row has a digest. The rows of each group (such as a language) are ordered,
and every eight digests in a row are hashed into one until a single digest is
left, the group's root; the groups' roots are hashed together the same way into
the root of the dataset. Whoever knows that root can check a single row with the
digests beside its way up: change one letter, and another root comes out.

Rows that are near each other share most of their way. So proofs are made block
by block: a block works out which digests it lacks to climb to the root with all
its rows at once, fetches just those from the tree, hashes the shared digests
itself, and then lists the proof of each of its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shelfline.llm.staging import look_up, saved
from shelfline.operators.ordered import global_running_sum

#: Digests that are hashed into one.
WIDTH = 8
#: Neighbouring rows whose proofs are made together.
BLOCK = WIDTH**3
#: The number of the tree over the roots of all groups.
TOP = -1
PROOF = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of a row as lowercase hex text. A value counts as its length in
    bytes, a colon and its text, and null as a hyphen, so that no two different
    rows are hashed from the same bytes."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


@dataclass(frozen=True)
class Manifest:
    """``rows``: the rows with their ``tree`` and ``place``; ``trees``: each
    group's ``tree`` and ``subroot``; ``nodes``: all digests of all trees;
    ``root``: the root of the dataset, or None if it is empty."""

    rows: DataFrame
    trees: DataFrame
    nodes: DataFrame
    root: str | None


def build_manifest(rows: DataFrame, group_col: str, order_col: str, digest_col: str = "leaf") -> Manifest:
    """The tree over ``rows``, which have a digest each.

    Groups are ordered by ``group_col`` and rows by ``order_col``, nulls first.
    Rows of equal order are ordered by their digest, so that the root does not
    depend on how the rows are stored. Repeated rows are leaves of their own.
    """
    rows = rows.drop("tree", "width", "place", "proof")
    rows = saved(rows.withColumn("_row", F.monotonically_increasing_id()), "manifest_rows")
    order = [F.asc_nulls_first(group_col), F.asc_nulls_first(order_col), F.asc(digest_col), F.asc("_row")]
    numbered = global_running_sum(rows.withColumn("_one", F.lit(1)), order, "_one", "_upto", "_place")
    numbered = saved(numbered.drop("_one", "_row", "_upto"), "manifest_order")
    groups = numbered.groupBy(group_col).agg(F.min("_place").alias("_begin"), F.count(F.lit(1)).alias("width"))
    # One row for each group.
    groups = saved(groups.withColumn("tree", F.row_number().over(Window.orderBy("_begin")).cast("long") - 1), "manifest_groups")
    placed = numbered.join(groups, numbered[group_col].eqNullSafe(groups[group_col])).drop(groups[group_col])
    placed = saved(placed.withColumn("place", F.col("_place") - F.col("_begin")).drop("_place", "_begin"), "manifest_leaves")

    nodes = _climb(placed.select("tree", "place", "width", F.col(digest_col).alias("digest")))
    roots = saved(nodes.where("width = 1").select("tree", F.col("digest").alias("subroot")), "manifest_trees")
    top = roots.select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(roots.count()).alias("width"), F.col("subroot").alias("digest")
    )
    top = _climb(top)
    root = top.where("width = 1").first()
    return Manifest(placed, roots, nodes.unionByName(top), root["digest"] if root else None)


def _climb(leaves: DataFrame) -> DataFrame:
    """All digests of the trees over ``leaves``, with their ``level`` from 0. Each
    has the ``width`` of its level in its tree; the root's is 1."""
    levels = [leaves.withColumn("level", F.lit(0))]
    widest = leaves.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        children = F.array_sort(F.collect_list(F.struct("place", "digest")))
        above = (
            levels[-1].where("width > 1").groupBy("tree", F.floor(F.col("place") / WIDTH).alias("place"))
            .agg(F.ceil(F.first("width") / WIDTH).alias("width"), F.array_join(children.digest, "").alias("digest"))
            .select("tree", "place", "width", F.sha2(F.col("digest").cast("binary"), 256).alias("digest"), F.lit(len(levels)).alias("level"))
        )
        levels.append(saved(above, "manifest_level"))
        widest = -(-widest // WIDTH)
    return reduce(DataFrame.unionByName, levels)


def _way_up(tree: int, places: list[int], width: int, trees: int) -> Iterator[tuple[int, int, int, list[int]]]:
    """(tree, level, width, places) of what is above ``places`` up to the root of
    the dataset, from their own level to that below the root."""
    for number, own, across in ((tree, places, width), (TOP, [tree], trees)):
        level = 0
        while across > 1:
            yield number, level, across, own
            own, level, across = sorted({place // WIDTH for place in own}), level + 1, -(-across // WIDTH)


def _family(place: int, width: int) -> range:
    """The places that are hashed together with ``place``."""
    first = place - place % WIDTH
    return range(first, min(first + WIDTH, width))


def prove(manifest: Manifest, rows: DataFrame | None = None, digest_col: str = "leaf") -> DataFrame:
    """``rows`` of the manifest (all, if not given) with a ``proof`` each: for each
    step up to the root, the digests ``before`` and ``after`` the row's own among
    those that are hashed together, as joined text."""
    rows = manifest.rows if rows is None else rows
    trees = manifest.trees.count()
    block = F.floor(F.col("place") / BLOCK).alias("_block")
    rows = rows.select("*", block)

    def missing(batch: pd.DataFrame) -> pd.DataFrame:
        tree, width, number = (int(batch[c].iloc[0]) for c in ("tree", "width", "_block"))
        lacks = []
        for at, level, across, own in _way_up(tree, sorted(set(batch["place"].tolist())), width, trees):
            held = set(own)
            families = {place // WIDTH: place for place in own}
            lacks += [(at, level, p) for place in families.values() for p in _family(place, across) if p not in held]
        found = pd.DataFrame(lacks, columns=["at", "level", "place"], dtype="int64")
        return found.assign(tree=tree, _block=number)

    wanted = rows.select("tree", "width", "place", "_block").groupBy("tree", "_block").applyInPandas(
        missing, "at long, level int, place long, tree long, _block long"
    )
    node = F.struct(F.col("at"), F.col("level"), F.col("place")).alias("node")
    digests = manifest.nodes.withColumnRenamed("tree", "at").select(node, "digest")
    fetched = look_up(wanted.select("tree", "_block", node), digests, "node", "inner").select("tree", "_block", "node.*", "digest")

    def expand(leaves: pa.Table, others: pa.Table) -> pa.Table:
        tree, width = leaves["tree"][0].as_py(), leaves["width"][0].as_py()
        places = leaves["place"].to_pylist()
        held = dict(zip(places, leaves[digest_col].to_pylist()))
        given: dict[tuple[int, int], dict[int, str]] = {}
        for at, level, place, digest in zip(*(others[c].to_pylist() for c in ("at", "level", "place", "digest"))):
            given.setdefault((at, level), {})[place] = digest
        steps = []
        for at, level, across, own in _way_up(tree, sorted(set(places)), width, trees):
            if (at, level) == (TOP, 0):
                held = {tree: next(iter(held.values()))}
            held |= given.get((at, level), {})
            beside, above = {}, {}
            for place in own:
                family, mine = [held[p] for p in _family(place, across)], place % WIDTH
                beside[place] = ("".join(family[:mine]), "".join(family[mine + 1 :]))
                if place // WIDTH not in above:
                    above[place // WIDTH] = hashlib.sha256("".join(family).encode()).hexdigest()
            steps.append((at, WIDTH**level, beside))
            held = above
        proofs = [beside[(tree if at == TOP else place) // span] for place in places for at, span, beside in steps]
        sides = [pa.array([proof[side] for proof in proofs], pa.string()) for side in (0, 1)]
        offsets = pa.array(range(0, len(proofs) + 1, len(steps)) if steps else [0] * (len(places) + 1), pa.int32())
        listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, ["before", "after"]))
        return leaves.drop_columns(["_block"]).append_column("proof", listed)

    schema = StructType([*rows.drop("_block").schema.fields, StructField("proof", PROOF)])
    return rows.groupBy("tree", "_block").cogroup(fetched.groupBy("tree", "_block")).applyInArrow(expand, schema)


def folded_root(digest: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a row's digest leads to by its proof. It is the root of the
    dataset only if the row is unchanged."""
    own = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, own, lambda d, step: F.sha2(F.concat(step.before, d, step.after).cast("binary"), 256))


def proof_digest(proof: str | Column = "proof") -> Column:
    """SHA-256 of all digests of a proof, level by level, from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "").cast("binary"), 256)
