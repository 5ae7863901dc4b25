"""Documents whose word-shingle sets overlap, found by T-occurrence search over inverted lists.

Two sets that overlap enough leave few shingles of either outside the other.  So if the
shingles of every text are put in one order, rarest first, two linked texts share
one among their first few.  That holds within a fixed quarter of all hash values
as well, which keeps the counting small; texts with too few shingles there are
also ordered by all of theirs.  Texts that share such a rare shingle, directly or in a chain,
form a zone, and links exist only within zones.

Zones are searched in blocks of bounded size.  A block keeps an inverted list for each shingle.
A text that must share T shingles with another occurs in T lists with it: its
short lists are merged through a heap, which yields the texts that occur often
enough without the longest lists, and these are then looked up in the long lists
(DivideSkip).

Large groups of copies need no comparison of all pairs.  The text that shares most is searched
first, and texts already joined to it need no search of their own; nor do texts whose
shingles occur too seldom in the block for any link.  In a zone of
several blocks that text is copied to every block.  Texts still apart from it are searched
again in closer zones, which hold only the texts with one rare shingle in common; a long chain
of texts thus costs what its neighbours cost, not the square of its length.  Only where a closer zone
has several blocks, too, do texts apart from its hub meet all of them.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlens.config import shuffle_partitions
from seqlens.llm.batches import map_rows
from seqlens.llm.components import connected_components
from seqlens.llm.words import mix, shingle_set
from seqlens.operators.ranking import pin

QUARTER = np.uint64(1 << 62)  # hashes below this are a quarter of all
REPEATS = 8  # blocks' worth of texts in one block of closer zones, where a text counts once for each of its zones
SECOND_ORDER = np.uint64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class OverlapSettings:
    words: int = 4  # in a shingle
    percent: int = 85  # of the union that both sets must share
    block_shingles: int = 500_000  # that one task holds at a time
    long_lists: float = 0.001  # looked up instead of merged; fewer where this is greater


def digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def allowance(n: int, percent: int) -> int:
    """How many shingles of a set of ``n`` a linked set may lack, plus one."""
    return n - -(-percent * n // 100) + 1


class Lists:
    """Inverted lists of a block of sets."""

    def __init__(self, sets: list[np.ndarray], settings: OverlapSettings):
        self.settings = settings
        self.sizes = np.array([len(s) for s in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")  # within a list, texts stay in order
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        ordered = values[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        number = np.cumsum(new) - 1
        self.starts = np.append(np.flatnonzero(new), len(values))
        numbers = np.empty(len(values), np.int64)
        numbers[order] = number
        self.lists_of = np.split(numbers, np.cumsum(self.sizes)[:-1])
        lengths = np.diff(self.starts)
        self.is_long = np.zeros(len(lengths), bool)  # the lists that a search looks up
        self.shared = np.array([int((lengths[own] > 1).sum()) for own in self.lists_of])

    def enough(self, both: np.ndarray, n: int, sizes: np.ndarray) -> np.ndarray:
        return 100 * both >= self.settings.percent * (n + sizes - both)

    def possible(self, text: int) -> np.ndarray:
        """Texts that could be linked with ``text``, if all they share with anyone were shared with it."""
        return self.enough(np.minimum(self.shared, self.shared[text]), self.sizes[text], self.sizes)

    def linked(self, text: int, wanted: np.ndarray) -> np.ndarray:
        """The ``wanted`` texts whose sets share enough of their union with that of ``text``."""
        least = -(-self.settings.percent * self.sizes[text] // 100)
        lists = self.lists_of[text]
        lengths = self.starts[lists + 1] - self.starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")][np.count_nonzero(lengths == 1) :]  # other lists hold this text alone
        n_long = int(min(least - 1, least / (self.settings.long_lists * log2(lengths.max()) + 1)))
        short, long = np.split(lists, [len(lists) - n_long])
        held = (self.owners[self.starts[k] : self.starts[k + 1]] for k in short)
        merged = heapq.merge(*(texts[wanted[texts]].tolist() for texts in held))
        often = [(other, times) for other, group in groupby(merged) if (times := sum(1 for _ in group)) >= least - n_long]
        found, both = np.array(often, np.int64).reshape(-1, 2).T
        self.is_long[long] = True
        both = both + np.array([np.count_nonzero(self.is_long[self.lists_of[other]]) for other in found], np.int64)
        self.is_long[long] = False
        return found[self.enough(both, self.sizes[text], self.sizes[found])]


def signatures(texts: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Per row with ``id`` and ``text``: size and digest of its shingle set, and its orders.

    Each order holds ``allowed`` (see :func:`allowance`) and the shingles that are to be put in order: those
    of the fixed quarter, and for a text with too few of them all its shingles, under other hashes.
    """

    def start():
        def orders(shingles: np.ndarray) -> list[dict]:
            allowed = allowance(len(shingles), settings.percent)
            few = shingles[: np.searchsorted(shingles, QUARTER)]
            found = [few] if len(few) >= allowed else [few, mix(shingles ^ SECOND_ORDER)]
            return [{"allowed": allowed, "shingles": s.view(np.int64)} for s in found]

        def compute(part: pa.RecordBatch):
            sets = [shingle_set(t.as_py(), settings.words) for t in part.column(1)]
            kind = pa.list_(pa.struct([("allowed", pa.int64()), ("shingles", pa.list_(pa.int64()))]))
            columns = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([orders(s) if len(s) else None for s in sets], kind),
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["id", "n", "digest", "orders"])

        return compute

    schema = "id long, n long, digest binary, orders array<struct<allowed: long, shingles: array<long>>>"
    return map_rows(texts.select("id", "text"), schema, start)


def rare_shared(sets: DataFrame) -> DataFrame:
    """``node`` and ``shingle`` for the shingles by which linked sets must meet, with ``common``, how often they occur on average."""
    orders = sets.select("node", F.posexplode("orders").alias("place", "o")).select(
        "node", "place", "o.allowed", F.size("o.shingles").alias("size"), F.col("o.shingles").alias("shingles")
    )
    spread = orders.select("node", "place", "allowed", "size", F.explode("shingles").alias("shingle"))
    counts = spread.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    # Shingles of one set only come first in the order and lead nowhere: they only use up the allowance.
    known = spread.join(counts.hint("shuffle_hash"), "shingle").groupBy("node", "place", "allowed", "size").agg(
        F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("shared")
    )
    left = F.col("allowed") - F.col("size") + F.size("shared")
    first = known.where(left > 0).select("node", F.slice("shared", 1, left.cast("int")).alias("first"), F.element_at("shared", -1)["times"].alias("common"))
    return first.select("node", "common", F.explode("first.shingle").alias("shingle"))


def zones(rare: DataFrame) -> DataFrame:
    """``node``, ``zone`` and ``common`` of the sets that may be linked with another."""
    least = rare.groupBy("shingle").agg(F.min("node").alias("low"))
    edges = rare.join(least, "shingle").where("node > low").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct()
    parts = pin(connected_components(edges))
    members = parts.unionByName(parts.select(F.col("component").alias("node"), "component").distinct())
    return members.join(rare.groupBy("node").agg(F.max("common").alias("common")), "node").withColumnRenamed("component", "zone")


def closer_zones(rare: DataFrame, placed: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Zones of texts with one rare shingle in common that are not joined yet, with the ``home`` that keeps zones together.

    Linked texts have such a shingle in common.  Of shingles with the same texts one is kept.  Zones of similar texts
    share a home, so that a text meets its neighbours in few blocks.
    """
    near = rare.join(placed.select("node", "n", "part", "least"), "node")
    held = near.groupBy("shingle").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("size"), F.min("least").alias("home"), F.sum("n").alias("all"),
        *[F.sum(F.xxhash64("node", F.lit(k)).cast("decimal(38,0)")).alias(f"sum_{k}") for k in (0, 1)],
    )
    kept = held.where("low < high").groupBy("size", "sum_0", "sum_1").agg(F.min(F.struct("shingle", "home", "all")).alias("z")).select("z.*")
    crowded = kept.groupBy("home").agg(F.sum("all").alias("weight")).where(F.col("weight") > REPEATS * settings.block_shingles)
    home = F.when(F.col("weight").isNull(), F.col("home")).otherwise(F.col("shingle"))
    kept = kept.join(crowded, "home", "left").select("shingle", home.alias("home"))
    return near.join(kept, "shingle").withColumnRenamed("shingle", "zone").dropDuplicates(["zone", "node"])


def searcher(settings: OverlapSettings, strays: bool):
    """Links within the zones of a group of rows ``node``, ``part``, ``zones``, ``hubs``, ``asks``, ``digest`` and ``text``.

    Texts of one ``part`` are joined already; ``hubs`` are the texts of each zone that are searched first.
    With ``strays``, rows marked ``asks`` are compared with all others, and no others among themselves.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(t, settings.words) for t in rows["text"]]
        same = [len(s) > 0 and digest(s) == d for s, d in zip(sets, rows["digest"], strict=True)]
        sets = [s for s, keep in zip(sets, same, strict=True) if keep]
        rows = rows[same].reset_index(drop=True)
        links = []
        if sets:
            lists, nodes = Lists(sets, settings), rows["node"].to_numpy()
            group = np.unique(rows["part"], return_inverse=True)[1]  # texts joined so far have one number
            place = dict(zip(nodes, rows.index, strict=True))
            held, hub = defaultdict(list), {}
            for text, zones, hubs in zip(rows.index, rows["zones"], rows["hubs"], strict=True):
                for zone, first in zip(zones, hubs, strict=True):
                    held[zone].append(text)
                    hub[zone] = place.get(first, text)
            first = set(hub.values())
            for text in sorted(rows.index[rows["asks"]], key=lambda t: (t not in first, t)):
                apart = [z for z in rows["zones"][text] if strays or text == hub[z] or group[text] != group[hub[z]]]
                wanted = np.zeros(len(nodes), bool)
                for zone in apart:
                    wanted[held[zone]] = True
                wanted &= group != group[text]
                if wanted.any():
                    wanted &= lists.possible(text)
                for other in lists.linked(text, wanted) if wanted.any() else ():
                    if group[text] != group[other]:
                        links.append((nodes[text], nodes[other]))
                        group[group == group[other]] = group[text]
        return pd.DataFrame(links, columns=["a", "b"])

    return search


def with_parts(members: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Add ``parts``, the number of blocks that a zone needs, and ``hub``, its text that shares most."""
    top = F.max(F.struct("common", (-F.col("node")).alias("node")))
    parts = (F.sum("n") / settings.block_shingles).cast("int") + 1
    sizes = members.groupBy("zone").agg(top.alias("top"), parts.alias("parts")).select("zone", "parts", (-F.col("top.node")).alias("hub"))
    return members.join(sizes, "zone")


def search_groups(rows: DataFrame, texts: DataFrame, by: list[str], settings: OverlapSettings, strays: bool) -> DataFrame:
    """Links found in each group ``by`` of zone members; the text of each member is sent once."""
    zones = F.collect_list(F.struct("zone", "hub")).alias("z")
    once = rows.groupBy(*by, "node").agg(F.first("part").alias("part"), F.max("asks").alias("asks"), zones)
    full = once.select(*by, "node", "part", "asks", F.col("z.zone").alias("zones"), F.col("z.hub").alias("hubs")).join(texts, "node")
    # As many tasks as the session has partitions: a search takes long for its few bytes.
    full = full.repartition(shuffle_partitions(rows.sparkSession), *by)
    return pin(full.groupBy(*by).applyInPandas(searcher(settings, strays), "a long, b long"))


def search_blocks(members: DataFrame, texts: DataFrame, settings: OverlapSettings, repeats: int = 1) -> DataFrame:
    """Links ``a``, ``b`` that join all linked sets of each zone, but for those of different blocks of a large one."""
    bins = 1 + (members.agg(F.sum("n")).first()[0] or 0) // (repeats * settings.block_shingles)
    # A small zone shares a block with others; a large one has several blocks, with its hub in each.
    block = F.when(F.col("parts") == 1, F.array(F.pmod(F.xxhash64("home"), F.lit(bins)).cast("int"))).when(
        F.col("node") == F.col("hub"), F.sequence(F.lit(0), F.col("parts") - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("node"), "parts").cast("int")))
    own = F.when(F.col("parts") > 1, F.col("zone"))
    rows = members.withColumn("own", own).withColumn("block", F.explode(block)).withColumn("asks", F.lit(True))
    return search_groups(rows, texts, ["own", "block"], settings, strays=False)


def apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the ``part`` that ``links`` join them to; those in another than their zone's hub are marked ``asks``."""
    joined = connected_components(links).select("node", F.col("component").alias("joined"))
    placed = members.join(joined, "node", "left").withColumn("part", F.coalesce("joined", "node")).drop("joined")
    hubs = placed.where("node = hub").select("zone", F.col("part").alias("hub_part"))
    return pin(placed.join(hubs, "zone").withColumn("asks", F.col("part") != F.col("hub_part")))


def search_zones(members: DataFrame, rare: DataFrame, texts: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Links ``a``, ``b`` that join all linked sets of each zone; ``texts`` holds ``node``, ``digest`` and ``text``."""
    members = pin(with_parts(members.withColumn("part", F.col("node")).withColumn("home", F.col("zone")), settings))
    links = search_blocks(members, texts, settings)
    large = members.where("parts > 1")
    if large.isEmpty():
        return links
    closer = pin(with_parts(closer_zones(rare, apart(large, links), settings), settings))
    links = links.unionByName(search_blocks(closer, texts, settings, REPEATS))
    large = closer.where("parts > 1")
    if large.isEmpty():
        return links
    placed = apart(large, links)
    strays = placed.where("asks").groupBy("zone").agg((F.sum("n") / settings.block_shingles).cast("int").alias("more"))
    if strays.isEmpty():
        return links
    grid = placed.join(strays, "zone")
    every_asking = F.explode(F.sequence(F.lit(0), F.col("more")))
    every_block = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    asking = F.pmod(F.xxhash64("node", F.lit(1)), F.col("more") + 1).cast("int")
    held = grid.withColumn("block", F.pmod(F.xxhash64("node"), "parts").cast("int")).withColumn("asking", every_asking).withColumn("asks", F.lit(False))
    asked = grid.where("asks").withColumn("asking", asking).withColumn("block", every_block)
    rows = held.unionByName(asked).withColumn("own", F.col("zone"))
    return links.unionByName(search_groups(rows, texts, ["own", "asking", "block"], settings, strays=True))


def link_overlapping(docs: DataFrame, settings: OverlapSettings = OverlapSettings(), doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union, directly or in a chain.

    Returns one row per row of ``docs``: ``doc_id`` (under its own name), ``n_shingles`` and
    ``component_id``, the smallest id of its group.  No link is missed.  Null, empty and blank texts have no shingles and stay alone;
    texts with equal sets, repeated rows among them, are one in the search;
    different texts under one id are told apart.  Other columns are not read.
    """
    texts = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text"))
    found = pin(signatures(texts, settings))
    sets = pin(found.where("digest is not null and id is not null").dropDuplicates(["digest"]).withColumn("node", F.monotonically_increasing_id()))

    rare = pin(rare_shared(sets))
    least = F.coalesce(F.get(F.get("orders", F.lit(0))["shingles"], F.lit(0)), "node").alias("least")
    members = pin(zones(rare).join(sets.select("node", "n", least), "node"))
    named = sets.join(members.select("node"), "node", "left_semi").select("node", "id", "digest")
    links = search_zones(members, rare, pin(texts.join(named, "id").drop("id")), settings)

    node = F.coalesce("component", "node")
    named = sets.select("node", "digest").join(connected_components(links).select(F.col("node").alias("of"), "component"), F.col("node") == F.col("of"), "left").select("digest", node.alias("node"))
    least = found.where("digest is not null").join(named, "digest").groupBy("node").agg(F.min("id").alias("component_id"))
    components = named.join(least, "node").select("digest", "component_id")
    return found.join(components, "digest", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
