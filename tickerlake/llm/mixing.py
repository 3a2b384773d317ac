"""Mix sources of documents to target weights by a flow of least cost.

Documents may belong to several sources. Those with the same sources form one
pattern, and only the sizes of patterns reach the driver. A flow routes each
pattern's words to its sources' targets, where a second and third use of the
same words costs ever more. Documents are then taken in a seeded order up to
what the flow takes from each pattern. A few documents of every size are kept
back; of these, a set is chosen whose sizes add up to what is still missing.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import new_workspace
from tickerlake.sources.tables import publish

MAX_USES = 3
ORDER_BITS = 14
# Documents kept back of each pattern and size (up to the next power of two).
KEPT_BACK = 8
WORD = r"[^\x20\x09-\x0D]+"


def balanced_targets(sizes: dict, weights: dict, most: int = MAX_USES) -> dict:
    """Share the total size by weight; no target exceeds ``most`` times its source, and others take the excess."""
    targets, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def least_cost_flow(sizes: dict[tuple, int], targets: dict, uses: int = MAX_USES) -> dict[tuple, int]:
    """Words to take from each pattern of sources so that the targets are met.

    Sources that share no documents, not even through others, are solved apart.
    """
    group = {s: s for pattern in sizes for s in pattern}

    def first(source):
        while group[source] != source:
            group[source] = source = group[group[source]]
        return source

    for pattern in sizes:
        for source in pattern[1:]:
            group[first(source)] = first(pattern[0])
    parts: dict = {}
    for pattern, size in sizes.items():
        parts.setdefault(first(pattern[0]), {})[pattern] = size
    taken = {}
    for part in parts.values():
        taken |= _linked_flow(part, {s: targets[s] for pattern in part for s in pattern}, uses)
    return taken


def _linked_flow(sizes: dict[tuple, int], targets: dict, uses: int) -> dict[tuple, int]:
    """The flow for sources that are linked by their documents.

    The n-th use of a pattern's words costs n squared a word. Flow is sent
    along the cheapest path that is left until every target is met or no path
    is left, so the total cost is the least for what is sent.
    """
    arcs: list[list] = []  # to, capacity left, cost; an arc's reverse is its neighbour
    out: dict[object, list[int]] = {}

    def link(a, b, capacity, cost):
        for x, y, c, k in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(arcs))
            out.setdefault(y, [])
            arcs.append([y, c, k])

    for pattern, size in sizes.items():
        for n in range(1, uses + 1):
            link("from", ("pattern", pattern), size, n * n)
        for source in pattern:
            link(("pattern", pattern), ("source", source), uses * size, 0)
    for source, target in targets.items():
        link(("source", source), "to", round(target), 0)
    while True:
        cost, by, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            node = queue.popleft()
            for i in out.get(node, []):
                to, free, extra = arcs[i]
                if free and cost[node] + extra < cost.get(to, float("inf")):
                    cost[to], by[to] = cost[node] + extra, i
                    queue.append(to)
        if "to" not in by:
            break
        path, node = [], "to"
        while node != "from":
            path.append(by[node])
            node = arcs[by[node] ^ 1][0]
        sent = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= sent
            arcs[i ^ 1][1] += sent
    taken = dict.fromkeys(sizes, 0)
    for i in out.get("from", []):
        taken[arcs[i][0][1]] += arcs[i ^ 1][1]
    return taken


def measured(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with the pattern of their sources, their size in words, and their place and slot in a seeded order.

    Rows that repeat id and text share a place.
    """
    sources = F.when(F.size("sources") > 0, F.col("sources")).otherwise(F.array(F.lit(None).cast("string")))
    place = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))
    return docs.select(
        "*", F.to_json(F.array_sort(F.array_distinct(sources))).alias("pattern"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        place.alias("place"), F.shiftrightunsigned(place, 64 - ORDER_BITS).alias("slot"))


def plan_mix(rows: DataFrame, weights: Callable[[list], dict], uses: int = MAX_USES) -> DataFrame:
    """One row per pattern: its use of every document, and which documents are used once more.

    These are all up to an end in the seeded order, except the ones kept back, and the chosen ones of those.
    """
    spark = rows.sparkSession
    summed = {tuple(json.loads(r[0])): r for r in rows.groupBy("pattern").agg(F.sum("size")).collect()}
    sizes = {p: r[1] for p, r in summed.items()}
    sources = sorted({s for pattern in sizes for s in pattern}, key=lambda s: (s is None, s or ""))
    held = {s: sum(n for pattern, n in sizes.items() if s in pattern) for s in sources}
    own = {s: sum(n / len(pattern) for pattern, n in sizes.items() if s in pattern) for s in sources}
    targets = balanced_targets(own, weights(sources), uses)
    taken = least_cost_flow(sizes, targets, uses)
    plan = {summed[p][0]: (held[p[0]], float(targets[p[0]]), *divmod(taken[p], n or 1)) for p, n in sizes.items()}
    # Everything from here on has a few rows per pattern, and patterns were collected above.
    spare = _kept_back(rows)
    kept = {r.pattern: dict(map(tuple, r.places)) for r in spare.groupBy("pattern").agg(
        F.collect_list(F.struct("place", "words")).alias("places")).collect()}
    spare_words = {p: sum(places.values()) for p, places in kept.items()}
    wanted = spark.createDataFrame(
        [(p, [*kept.get(p, {})], max(0, w - spare_words.get(p, 0) // 2)) for p, (_, _, _, w) in plan.items()],
        "pattern string, spare array<bigint>, wanted bigint")
    slots = _last_slots(_others(rows, wanted))
    # Stored, because the step that builds on it reads its few rows again.
    slots = publish(slots, f"{new_workspace(spark, 'mixing')}/last-slots")
    ends = {r.pattern: r for r in slots.join(_last_places(_others(rows, wanted.join(slots, "pattern"))), "pattern", "left").collect()}
    found = []
    for pattern, (source_size, target, copies, words) in plan.items():
        end, places = ends.get(pattern), kept.get(pattern, {})
        # Without an end, all documents that are not kept back are taken.
        got = sizes[tuple(json.loads(pattern))] - spare_words.get(pattern, 0) if end is None else end.upto or end.before
        found.append((pattern, source_size, target, copies, [*places], _filling(places, words - got),
                      end and end.last_slot, end and end.last_place))
    return spark.createDataFrame(
        found, "pattern string, source_size bigint, target double, copies bigint, spare array<bigint>, chosen array<bigint>, "
        "last_slot bigint, last_place bigint")


def _kept_back(rows: DataFrame) -> DataFrame:
    """Places of a few documents of every size and pattern, with their words; rows that share a place count together."""
    sized = rows.where("size > 0").withColumn("bits", F.floor(F.log2("size")))
    number = F.row_number().over(Window.partitionBy("pattern", "bits").orderBy(F.xxhash64("place"), "place"))
    few = sized.withColumn("number", number).where(F.col("number") <= KEPT_BACK).select("pattern", "place").distinct()
    return rows.join(F.broadcast(few), ["pattern", "place"]).groupBy("pattern", "place").agg(F.sum("size").alias("words"))


def _others(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(plan), "pattern").where(~F.array_contains("spare", F.col("place")))


def _filling(places: dict[int, int], missing: int) -> list[int]:
    """Places whose words add up to ``missing`` as nearly as possible."""
    # Bit n of a number tells whether the places up to there can add up to n.
    order, reached = [(p, n) for p, n in sorted(places.items()) if n < 2 * missing], [1]
    for _, words in order:
        reached.append((reached[-1] | reached[-1] << words) & ((2 << 2 * max(missing, 0)) - 1))
    below = (reached[-1] & ((2 << max(missing, 0)) - 1)).bit_length() - 1
    above = reached[-1] >> max(missing, 0)
    above = missing + (above & -above).bit_length() - 1 if above else None
    total, chosen = below if above is None or missing - below <= above - missing else above, []
    for (place, words), before in zip(reversed(order), reversed(reached[:-1])):
        if not before >> total & 1:
            chosen.append(place)
            total -= words
    return chosen


def _last_slots(planned: DataFrame) -> DataFrame:
    """Per pattern, the slot of the order in which its summed sizes pass the wanted words."""
    by_slot = Window.partitionBy("pattern").orderBy("slot")
    return (
        planned.groupBy("pattern", "slot", "wanted").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(by_slot) - F.col("words"))
        .where("before <= wanted and before + words > wanted")
        .select("pattern", F.col("slot").alias("last_slot"), "before")
    )


def _last_places(planned: DataFrame) -> DataFrame:
    """Per pattern, the last place in the last slot that still fits, and the words taken up to there.

    Only the last slot, a small part of a pattern, has to be put in order.
    """
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("pattern").orderBy("place"))
    edge = planned.where("slot = last_slot and size > 0").withColumn("upto", upto).where("upto <= wanted")
    return edge.groupBy("pattern").agg(F.max("place").alias("last_place"), F.max("upto").alias("upto"))


def _with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    in_order = F.expr("last_slot is null or slot < last_slot or slot = last_slot and place <= coalesce(last_place, place - 1)")
    once_more = F.when(F.array_contains("spare", F.col("place")), F.array_contains("chosen", F.col("place"))).otherwise(in_order)
    copies = F.when(F.col("size") > 0, F.col("copies") + once_more.cast("bigint")).otherwise(0)
    return rows.join(F.broadcast(plan), "pattern").withColumn("copies", copies)


def mix_documents(
    docs: DataFrame, weights: Callable[[list], dict], seed: int = 17, uses: int = MAX_USES
) -> DataFrame:
    """How many times the mix takes each document, returned as ``copies`` from 0 to ``uses``.

    ``docs`` needs ``doc_id``, ``text`` and ``sources``, an array of text; null
    is a source of its own, and that of documents without any. ``weights``
    gives each source its weight, from the list of sources by code point with
    null last; there must be few enough sources and patterns for the driver.
    Also returns ``size`` in words (0 for a null text), and ``source_size`` and
    ``target`` of the first source. Equal seeds give equal results. Documents
    without words are never taken.
    """
    rows = _stored_measures(docs, seed)
    return _with_copies(rows, plan_mix(rows, weights, uses)).select("doc_id", "size", "source_size", "target", "copies")


def take_documents(
    docs: DataFrame, sources: Column, weights: Callable[[list], dict], seed: int = 17, uses: int = MAX_USES
) -> DataFrame:
    """Rows of ``docs`` as often as the mix takes them.

    The plan is small and goes to every task, so the texts are read a second
    time but never shuffled.
    """
    rows = docs.select("doc_id", "text", sources.alias("sources"), F.struct(*docs.columns).alias("row"))
    plan = plan_mix(_stored_measures(rows, seed), weights, uses)
    return _with_copies(measured(rows, seed), plan).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def _stored_measures(docs: DataFrame, seed: int) -> DataFrame:
    rows = measured(docs.select("doc_id", "text", "sources"), seed).drop("text", "sources")
    return publish(rows, f"{new_workspace(docs.sparkSession, 'mixing')}/documents")
