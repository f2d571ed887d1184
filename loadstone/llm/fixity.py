"""Integrity checks for web archive replicas using Merkle trees.

The leaves of a replica's tree are hashes of the byte ranges listed in the archive index: one per
record, plus one per file for any trailing bytes. Records are read by offset, so a corrupt record
does not affect later ones. Each internal node hashes up to 16 adjacent ranges in order, up to the
file's root. File roots are combined in the same way, grouped by a hash of the file name.

A node's ``address`` is a hex string, and its ancestors' addresses are prefixes of it.
"""

import hashlib
import io
import itertools
import math
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    lpad,
    md5,
    sha2,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loadstone.llm.tasks import prepare_workers
from loadstone.llm.warc import Archive
from loadstone.operators.joins import with_join_hint
from loadstone.session import materialize_as_table, get_shuffle_partitions
from loadstone.sources.folders import Folder

BYTES_PER_READER = 64 * 2**20
READ_BYTES = 4 * 2**20
INDEX_REPLICA = "index"

_FILE_DIGITS = 32
_EMPTY_SHA256 = hashlib.sha256().digest()
_HASH_SCHEMA = pa.schema(
    {
        "replica": "string",
        "address": "string",
        "sha256": "binary",
        "found_length": "int64",
    }
)


class MerkleForest(NamedTuple):
    """Merkle trees of several replicas, with one materialized table per level from root to leaf.

    Each table has ``replica``, ``address`` and ``sha256``. ``digits`` holds the address length at
    each level.
    """

    digits: list[int]
    levels: list[DataFrame]


def audit_replicas(index: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Validate ``replicas``, a mapping of name to folder, against the archive index.

    Returns one row per replica and corrupt range: ``replica``, ``file``, ``ordinal``, ``offset``,
    ``length``, ``fault`` and ``intact``, the replicas the range can be repaired from. A fault is
    ``missing`` (the whole file), ``truncated``, ``altered`` or ``trailing`` (bytes after the last
    record). Healthy replicas and an empty index produce no rows. Index rows are deduplicated.
    Rows with nulls in the required index columns, any extra columns, and files not listed in the
    index are ignored.
    """
    ranges = indexed_ranges(index)
    suspect_leaves = diff_merkle_trees(build_merkle_forest(ranges, replicas))
    expected = ranges.withColumnRenamed("sha256", "expected")
    leaves = suspect_leaves.where(col("replica") != INDEX_REPLICA).join(
        expected, "address"
    )
    fault = (
        when(col("sha256") == col("expected"), None)
        .when(isnull("found_length"), "missing")
        .when(col("is_tail"), "trailing")
        .when(col("found_length") < col("length"), "truncated")
        .otherwise("altered")
    )
    classified = leaves.withColumn("fault", fault)
    intact_replicas = array_sort(collect_list(when(isnull("fault"), col("replica"))))
    length = when(col("is_tail"), col("found_length")).otherwise(col("length"))
    return (
        classified.where(isnotnull("fault"))
        .join(
            classified.groupBy("address").agg(intact_replicas.alias("intact")),
            "address",
        )
        .select(
            "replica",
            "file",
            "ordinal",
            "offset",
            length.alias("length"),
            "fault",
            "intact",
        )
    )


def indexed_ranges(index: DataFrame) -> DataFrame:
    """Materialize the record byte ranges and an empty tail range per file, with their addresses."""
    records = (
        index.select("file", "ordinal", "offset", "length", "sha256")
        .dropna()
        .distinct()
    )
    tails = records.groupBy("file").agg(
        F.max("ordinal") + 1,
        F.max(col("offset") + col("length")),
        lit(0),
        lit(_EMPTY_SHA256),
    )
    digits = len(f"{(index.agg(F.max('ordinal')).first()[0] or 0) + 1:x}")
    address = concat(md5("file"), lpad(F.hex("ordinal"), digits, "0"))
    ranges = records.withColumn("is_tail", lit(False)).union(
        tails.select("*", lit(True))
    )
    return materialize_as_table(ranges.withColumn("address", address))[0]


def build_merkle_forest(ranges: DataFrame, replicas: Mapping[str, str]) -> MerkleForest:
    """Read and hash every replica. The index hashes form an additional tree, ``INDEX_REPLICA``."""
    if INDEX_REPLICA in replicas:
        raise ValueError(f"a replica cannot be named {INDEX_REPLICA!r}")
    spark = ranges.sparkSession
    prepare_workers(spark)
    uris = {name: Folder(spark, folder).uri for name, folder in replicas.items()}
    splits = ranges.withColumn("reader", floor(col("offset") / BYTES_PER_READER))
    replica_hashes = (
        splits.repartition(get_shuffle_partitions(spark), "file", "reader")
        .groupBy("file", "reader")
        .applyInArrow(
            lambda split: _hash_adjacent_ranges(split, uris),
            from_arrow_schema(_HASH_SCHEMA),
        )
    )
    index_hashes = ranges.select(lit(INDEX_REPLICA), "address", "sha256", "length")

    num_files, leaf_digits = ranges.agg(
        count_if("is_tail"), F.max(F.length("address"))
    ).first()
    upper_level_digits = range(math.ceil(math.log(max(num_files, 2), 16)))
    digits = [
        *upper_level_digits,
        *range(_FILE_DIGITS, (leaf_digits or _FILE_DIGITS) + 1),
    ]
    leaves, _ = materialize_as_table(replica_hashes.union(index_hashes))
    levels = itertools.accumulate(
        reversed(digits[:-1]), _build_parent_level, initial=leaves
    )
    return MerkleForest(digits, list(levels)[::-1])


def diff_merkle_trees(forest: MerkleForest) -> DataFrame:
    """Return every tree's leaves under the lowest internal nodes where any two trees differ.

    Only children of mismatched nodes are compared, and the traversal stops at the first level with
    no mismatches. If all replicas are healthy, only the roots are read.
    """
    roots, *lower_levels = forest.levels
    frontier = roots
    for digits, level in zip(forest.digits, lower_levels):
        has_mismatch = (F.min("sha256") != F.max("sha256")).alias("disagree")
        mismatched, count = materialize_as_table(
            frontier.groupBy(col("address").alias("parent"))
            .agg(has_mismatch)
            .where("disagree")
        )
        if not count:
            return forest.levels[-1].limit(0)
        is_child = substring("address", 1, digits) == col("parent")
        frontier = level.join(with_join_hint(mismatched), is_child, "left_semi")
    return frontier


def _build_parent_level(children: DataFrame, digits: int) -> DataFrame:
    sorted_children = array_sort(collect_list(concat("address", F.hex("sha256"))))
    parents = children.groupBy(
        "replica", substring("address", 1, digits).alias("address")
    ).agg(unhex(sha2(array_join(sorted_children, ""), 256)).alias("sha256"))
    return materialize_as_table(parents)[0]


def _hash_adjacent_ranges(ranges: pa.Table, uris: Mapping[str, str]) -> pa.Table:
    """Hash adjacent byte ranges of one file in each replica, clamped to the file size."""
    sorted_ranges = ranges.sort_by("offset").to_pylist()
    results = []
    for replica, uri in uris.items():
        archive = Archive(uri)
        info = archive.store.get_file_info(archive.path(sorted_ranges[0]["file"]))
        if not info.is_file:
            results += [
                (replica, row["address"], _EMPTY_SHA256, None) for row in sorted_ranges
            ]
            continue
        with io.BufferedReader(
            archive.store.open_input_file(info.path), READ_BYTES
        ) as stream:
            for row in sorted_ranges:
                start = min(row["offset"], info.size)
                end = (
                    info.size
                    if row["is_tail"]
                    else min(start + row["length"], info.size)
                )
                sha256 = _hash_range(stream, start, end)
                results.append((replica, row["address"], sha256, end - start))
    return pa.Table.from_struct_array(pa.array(results, pa.struct(_HASH_SCHEMA)))


def _hash_range(stream: io.BufferedReader, start: int, end: int) -> bytes:
    hasher = hashlib.sha256()
    stream.seek(start)
    for offset in range(start, end, READ_BYTES):
        hasher.update(stream.read(min(READ_BYTES, end - offset)))
    return hasher.digest()
