"""Business partners that are probably one firm, found by names that differ in a few characters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replika.operators.store import SnapshotStore
from replika.plans.reports import _src

# One edit is allowed for so many characters of the shorter name, and so many edits at most.
CHARACTERS_PER_EDIT = 5
MOST_EDITS = 2
# Names up to this length are compared by what is left of them after deletions, longer ones by their parts.
SHORT_NAME = 40


def compared_name(name: Column) -> Column:
    """Lower case, without outer white space, each inner run of it as one blank."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def _shortened(names: Column) -> Column:
    """The names and everything that is left of them when one character is deleted."""
    def without_one(name: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(name)),
            lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))),
        )

    return F.array_distinct(F.concat(names, F.flatten(F.transform(names, without_one))))


def _candidates(names: DataFrame) -> DataFrame:
    """Pairs of different names that may lie within the allowed distance: (a, b), each in both directions.

    Two short names that are at most two edits apart become equal when up to two characters are deleted from each. A long name is cut
    into three parts, of which two edits leave one whole: it stands in the other name at most two places further on or
    back. Hardly any other names share such keys, so common words make no candidates.
    """
    size = F.length("name")
    remains = F.when(size < CHARACTERS_PER_EDIT, F.array("name"))
    remains = remains.when(size < CHARACTERS_PER_EDIT * MOST_EDITS, _shortened(F.array("name")))
    short = names.where(size <= SHORT_NAME + MOST_EDITS).select(
        "name", F.explode(remains.otherwise(_shortened(_shortened(F.array("name"))))).alias("key"))
    short = short.select("name", F.xxhash64("key").alias("key"))
    pairs = short.join(short.withColumnRenamed("name", "other"), "key").where("name <> other")
    return pairs.select(F.col("name").alias("a"), F.col("other").alias("b")).unionByName(_long_candidates(names))


def _long_candidates(names: DataFrame) -> DataFrame:
    parts = MOST_EDITS + 1
    long = names.where(F.length("name") > SHORT_NAME).withColumn("size", F.length("name"))
    third = F.floor(F.col("size") / parts).cast("int")
    cut = long.select("name", "size", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    cut = cut.select("name", "size", "part", F.substring("name", F.col("part") * third + 1, third).alias("text"))
    sizes = F.sequence(F.col("size") - MOST_EDITS, F.col("size") + MOST_EDITS)
    other = long.select(F.col("name").alias("other"), F.explode(sizes).alias("size"))
    other = other.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    shifts = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    other = other.select("*", F.explode(shifts).alias("shift")).where(F.col("part") * third + F.col("shift") >= 0)
    other = other.select("other", "size", "part",
                         F.substring("other", F.col("part") * third + F.col("shift") + 1, third).alias("text"))
    pairs = cut.join(other.distinct(), ["size", "part", "text"]).where("name <> other")
    return pairs.select(F.col("name").alias("a"), F.col("other").alias("b"))


def matching_names(names: DataFrame) -> DataFrame:
    """Pairs (a, b), a before b, of different ``name`` values within the allowed number of edits.

    The number is a fifth of the shorter name's length, two at most.
    """
    pairs = _candidates(names).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    shorter = F.least(F.length("a"), F.length("b"))
    allowed = F.least(F.floor(shorter / CHARACTERS_PER_EDIT), F.lit(MOST_EDITS))
    return pairs.where(F.levenshtein("a", "b") <= allowed)


def connected(store: SnapshotStore, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, least): every node with the least node that links lead to, itself included.

    Each round gives all nodes the least one known among their neighbours and then what that one itself
    knows, so that the number of rounds grows with the logarithm of a chain's length.
    """
    links = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = store.stage("links", links.distinct()).frame
    known = store.stage("groups", nodes.select("node", F.col("node").alias("least"))).frame
    while True:
        seen = links.join(known, F.col("b") == F.col("node")).groupBy("a").agg(F.min("least").alias("seen"))
        now = known.join(seen, F.col("node") == F.col("a"), "left").select(
            "node", F.col("least").alias("before"), F.least("least", "seen").alias("least"))
        ahead = known.select(F.col("node").alias("via"), F.col("least").alias("further"))
        now = now.join(ahead, F.col("least") == F.col("via"), "left").select(
            "node", "before", F.least("least", "further").alias("least"))
        staged = store.stage("groups", now).frame
        known = staged.select("node", "least")
        if not staged.where("before <> least").head(1):
            return known


def partner_groups(sources: Mapping, store: SnapshotStore) -> DataFrame:
    """Partners with equal or nearly equal names, directly or through others, as one group each.

    Tax accounts and partners without a name are left out. Partners are first reduced to their different names, so a name
    that many share is compared once.
    """
    name = F.col("nama_bg_BG")
    partners = _src(sources, "tccom100").where(~name.contains("TAX")).select("bpid", compared_name(name).alias("name"))
    partners = partners.where(F.col("name") != "")
    names = store.stage("names", partners.select("name").distinct()).frame
    found = connected(store, names.select(F.col("name").alias("node")), matching_names(names))
    grouped = partners.join(found, F.col("name") == F.col("node")).select("bpid", "name", "least")
    groups = grouped.groupBy("least").agg(
        F.min("bpid").alias("group_id"), F.count(F.lit(1)).alias("partners"), F.countDistinct("name").alias("names"))
    return grouped.join(groups, "least").select("bpid", "group_id", "partners", "names")
