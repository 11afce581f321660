"""Which texts of large groups still have to be compared once most of them have a class.

Comparing all texts of a group takes the square of its size. Here every text is described by how it
departs from the group's centre, the shingles that most of its texts have. For two sets x and y with
departures X and Y, a Jaccard similarity of 0.8 or more means 9 |x ^ y| <= |x| + |y|, and
|x ^ y| = |X| + |Y| - 2 |X & Y|. With excess(x) = 9 |X| - |x| that is

    excess(x) + excess(y) <= 18 |X & Y|

so two similar texts either have excesses that add up to 0 or less, and then both are similar to the
text with the least excess of all; or they share a departure. Texts that share a departure make a
smaller group, which is treated in the same way. No pair of similar texts is left unconnected,
whatever the centre is; a good one only saves work. Groups that fit in a task's memory are compared
there at once, by a product of matrices.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facstar.session import checkpoint

# Groups of so many texts are returned as pairs, and so are so many texts outside a group's largest
# class with the whole group.
FEW = 32

# Texts and shingles of a group that one task compares.
TASK_TEXTS = 4096
TASK_SHINGLES = 1 << 21

# About as many texts of a group decide on its centre.
SAMPLE = 64


def _pair(a: str, b: str) -> list:
    return [F.least(a, b).alias("left"), F.greatest(a, b).alias("right")]


def _mixed(groups: DataFrame) -> DataFrame:
    """The rows of groups with several classes, with the group's size, largest class and way of comparison.

    Of groups with the same texts only one is kept.
    """
    marks = [F.bit_xor(F.xxhash64(F.lit(i), "doc_id", "n_shingles")).alias(f"mark{i}") for i in range(2)]
    classes = groups.groupBy("group", "class_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"), *marks
    )
    sizes = classes.groupBy("group").agg(
        F.sum("n").alias("size"), F.sum("shingles").alias("total"), F.max(F.struct("n", "class_id")).alias("most"),
        F.bit_xor("mark0").alias("mark0"), F.bit_xor("mark1").alias("mark1"),
    ).where("size > most.n")
    single = sizes.groupBy("size", "total", "mark0", "mark1").agg(F.min(F.struct("group", "most")).alias("one"))
    outside = F.col("size") - F.col("one.most.n")
    fits = (F.col("size") <= TASK_TEXTS) & (F.col("total") <= TASK_SHINGLES)
    way = F.when(F.col("size") <= FEW, "pairs").when(fits, "task").when(outside <= FEW, "pairs").otherwise("split")
    return groups.join(single.select(
        "one.group", "size", F.col("one.most.class_id").alias("largest"), way.alias("way")
    ), "group")


def _similar_in_group(table: pa.Table) -> pa.Table:
    """Pairs of similar texts of different classes, from a group's (doc_id, class_id, largest, shingles)."""
    ids, classes, largest = (table.column(c).to_numpy() for c in ("doc_id", "class_id", "largest"))
    sets = table.column("shingles").combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    owners = np.repeat(np.arange(len(ids)), sizes)
    _, places, counts = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = counts[places] > 1
    owners, places = owners[shared], (np.cumsum(counts > 1) - 1)[places[shared]]
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    outside = np.flatnonzero(classes != largest)
    found = [np.zeros((2, 0), dtype=np.int64)]
    for start in range(0, len(outside), 1024):
        rows = outside[start:start + 1024]
        common = np.zeros((len(rows), len(ids)), dtype=np.float32)
        for first in range(0, int(counts[counts > 1].size), 1024):
            a, b = np.searchsorted(places, [first, first + 1024])
            has = np.zeros((len(ids), 1024), dtype=np.float32)
            has[owners[a:b], places[a:b] - first] = 1
            common += has[rows] @ has.T
        similar = (9 * common >= 4 * (sizes[rows][:, None] + sizes)) & (classes[rows][:, None] != classes)
        x, y = np.nonzero(similar)
        found.append(np.sort([ids[rows[x]], ids[y]], axis=0))
    left, right = np.concatenate(found, axis=1)
    return pa.table({"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())})


def _departures(crowds: DataFrame, sets: DataFrame) -> DataFrame:
    """(group, doc_id, class_id, n_shingles, departures, excess) of every text of `crowds`."""
    asked = crowds.where(F.pmod(F.xxhash64("group", "doc_id"), F.ceil(F.col("size") / SAMPLE)) == 0)
    n_asked = asked.groupBy("group").agg(F.count(F.lit(1)).alias("n_asked"))
    centres = asked.join(sets, "doc_id").select("group", F.explode("shingles").alias("shingle")).groupBy(
        "group", "shingle"
    ).agg(F.count(F.lit(1)).alias("n")).join(n_asked, "group").where("2 * n > n_asked").groupBy("group").agg(
        F.collect_list("shingle").alias("centre")
    )
    centre = F.coalesce("centre", F.array().cast("array<long>"))
    return crowds.join(sets, "doc_id").join(centres, "group", "left").select(
        "group", "doc_id", "class_id", "n_shingles",
        F.concat(F.array_except("shingles", centre), F.array_except(centre, "shingles")).alias("departures"),
    ).withColumn("excess", 9 * F.size("departures") - F.col("n_shingles"))


def _smaller_groups(texts: DataFrame) -> DataFrame:
    """Groups of the texts that share a departure, from their `_departures` and `needed`.

    Similar texts share at least `needed` departures, so they also share one of those that remain
    when each leaves out its `needed` - 1 most frequent ones.
    """
    text = ["doc_id", "class_id", "n_shingles"]
    single = texts.select("group", *text, "needed", F.explode("departures").alias("departure"))
    shared = single.groupBy("group", "departure").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ordered = single.join(shared, ["group", "departure"]).groupBy("group", *text, "needed").agg(
        F.sort_array(F.collect_list(F.struct("n", "departure"))).alias("shared")
    )
    rarest = F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.size("shared") - F.col("needed") + 1))
    return ordered.select("group", *text, F.explode(rarest).alias("key")).select(
        F.xxhash64("group", "key.departure").alias("group"), *text
    ).distinct()


def pairs_between_classes(groups: DataFrame, shingle_sets: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Pairs (left, right) to compare so that no two similar texts of a group stay in different classes.

    `groups` has distinct rows (group, doc_id, class_id, n_shingles); `shingle_sets` gives (doc_id, shingles) for
    a table of doc_ids.
    """
    found, sets = [], None
    while True:  # each group is smaller than the one it comes from, so this ends
        mixed = checkpoint(_mixed(groups))
        near = mixed.where("way = 'pairs'")
        outside = near.where("class_id != largest").select(
            "group", F.col("doc_id").alias("a"), F.col("class_id").alias("a_class"), F.col("n_shingles").alias("a_shingles")
        )
        # Sets whose sizes differ by more than the limit can't be similar.
        alike = 5 * F.least("a_shingles", "n_shingles") >= 4 * F.greatest("a_shingles", "n_shingles")
        found.append(outside.join(near, "group").where((F.col("a_class") != F.col("class_id")) & alike).select(_pair("a", "doc_id")))
        larger = mixed.where("way != 'pairs'")
        if larger.isEmpty():
            return reduce(DataFrame.union, found).distinct()
        if sets is None:
            sets = checkpoint(shingle_sets(larger.select("doc_id").distinct()))
        found.append(checkpoint(
            larger.where("way = 'task'").join(sets, "doc_id").select("group", "doc_id", "class_id", "largest", "shingles")
            .groupBy("group").applyInArrow(_similar_in_group, "left long, right long")
        ))
        crowds = larger.where("way = 'split'").select("group", "doc_id", "class_id", "n_shingles", "size")
        if crowds.isEmpty():
            return reduce(DataFrame.union, found).distinct()
        texts = checkpoint(_departures(crowds, sets))
        least = texts.groupBy("group").agg(F.min(F.struct("excess", "doc_id", "class_id")).alias("least"))
        texts = texts.join(least, "group").withColumn("sum", F.col("excess") + F.col("least.excess"))
        found.append(texts.where("sum <= 0 and class_id != least.class_id").select(_pair("doc_id", "least.doc_id")))
        groups = checkpoint(_smaller_groups(
            texts.withColumn("needed", F.greatest(F.lit(1), F.ceil(F.col("sum") / 18)).cast("int"))
        ))
