"""Documents divided into shards of equal size that keep linked documents together.

Balanced label propagation: documents start in any shard, as many in each. Round by round,
each one wants to go where most of the documents are that it is linked to. They move into
free places, and where there are none they change places with others that want to leave.
Documents without links make room and fill up.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinloom.llm.work import cut

SHARDS = 16
#: Propagation ends after so many rounds in a row without a move.
IDLE_ROUNDS = 3
#: Rows are numbered in so many parts, so that no task numbers a whole group.
PARTS = 1024


def numbered(rows: DataFrame, by: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in some fixed order of the columns
    `order`. `rows` must come out the same when computed again; rows alike in `order` are
    taken in any order."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    before = rows.groupBy(*by, "_part").count().withColumn(
        "_before", F.sum("count").over(Window.partitionBy(*by).orderBy("_part")) - F.col("count")).drop("count")
    inside = F.row_number().over(Window.partitionBy(*by, "_part").orderBy(*order))
    return (rows.withColumn("_inside", inside).join(F.broadcast(before), [*by, "_part"])  # PARTS rows for each
            .withColumn(name, F.col("_before") + F.col("_inside") - 1).drop("_part", "_inside", "_before"))


def equal_text_links(rows: DataFrame, shards: int) -> DataFrame:
    """Links (node, to) from rows with equal texts to the first of them. A group too large
    for half a shard is cut into parts, whose first rows start in different shards."""
    total = F.lit(rows.count())
    same = ["text_hash", "text_crc32", "size"]
    parts = F.greatest(F.ceil(F.col("n") * 2 * shards / total), F.lit(1))
    groups = rows.groupBy(*same).count().where("count > 1").withColumnRenamed("count", "n")
    part = F.pmod(F.xxhash64("node"), parts)
    rows = rows.join(groups, same).select("node", *same, part.alias("part"))
    here = F.pmod(F.col("node"), F.lit(shards)) == F.pmod(F.col("text_hash") + F.col("part"), F.lit(shards))
    first = rows.groupBy(*same, "part").agg(F.coalesce(F.min(F.when(here, F.col("node"))), F.min("node")).alias("to"))
    return rows.join(first, [*same, "part"]).select("node", "to")


def exchange(wanted: dict[tuple[int, int], int], free: list[int]) -> Counter:
    """How many may move from one shard to another, of those who want to (`wanted`), if shard
    i has free[i] places: into free places first, then in circles of shards that pass on as
    many as they get. No further move is possible after these."""
    left, free, moves = Counter(wanted), list(free), Counter()
    while True:
        left = +left
        path = [edge for edge in sorted(left) if free[edge[1]] > 0][:1]
        if path:
            i, j = path[0]
            n = min(left[i, j], free[j])
            free[i], free[j] = free[i] + n, free[j] - n
        else:
            onward = set(left)  # without the ways that end somewhere
            while onward != (going := {(i, j) for i, j in onward if any(j == k for k, _ in onward)}):
                onward = going
            if not onward:
                return moves
            after = dict(sorted(onward))
            walk = [min(after)]
            while walk[-1] not in walk[:-1]:
                walk.append(after[walk[-1]])
            walk = walk[walk.index(walk[-1]):]
            path = list(zip(walk, walk[1:]))
            n = min(left[edge] for edge in path)
        for edge in path:
            moves[edge] += n
            left[edge] -= n


def propagate(links: DataFrame, room: list[int]) -> DataFrame:
    """The shard of every linked node (node, shard), of which shard i takes room[i] at most.
    `links` (node, to) are stars: what others link to has no link itself. Node k starts in
    shard k modulo their number.

    First all want to follow the centre of their star. Later, in half of the stars, chosen
    anew each round, the centre wants to go where most of the others are. So each move
    brings more linked nodes together, and it ends when no more move."""
    shards = len(room)
    links = cut(links.where("node != to").distinct())
    nodes = links.select("node").union(links.select("to")).distinct()
    nodes = cut(nodes.withColumn("shard", F.pmod("node", F.lit(shards)).cast("int")))
    turn = idle = 0
    while idle < IDLE_ROUNDS:
        turned = (F.pmod(F.xxhash64("to", F.lit(turn)), F.lit(2)) == 1) & F.lit(turn > 0)
        wishing = links.select(F.when(turned, F.col("to")).otherwise(F.col("node")).alias("node"),
                               F.when(turned, F.col("node")).otherwise(F.col("to")).alias("to"))
        votes = (wishing.join(nodes.withColumnsRenamed({"node": "to", "shard": "wish"}), "to")
                 .groupBy("node", "wish").agg(F.count(F.lit(1)).alias("votes")).join(nodes, "node"))
        best = votes.groupBy("node", "shard").agg(  # who has as many votes for staying stays
            F.max(F.struct("votes", (F.col("wish") == F.col("shard")).alias("stay"), "wish")).alias("best"))
        wishes = cut(best.where("not best.stay").select("node", "shard", F.col("best.wish").alias("wish")))
        wanted = {(r["shard"], r["wish"]): r["count"] for r in wishes.groupBy("shard", "wish").count().collect()}
        full = {r["shard"]: r["count"] for r in nodes.groupBy("shard").count().collect()}  # a row a shard
        moves = exchange(wanted, [n - full.get(i, 0) for i, n in enumerate(room)])
        if moves:
            most = F.array(*(F.lit(moves[i, j]) for i in range(shards) for j in range(shards)))
            moved = numbered(wishes, ["shard", "wish"], ["node"], "turn")
            moved = moved.where(F.col("turn") < F.get(most, F.col("shard") * shards + F.col("wish"))).select("node", "wish")
            nodes = cut(nodes.join(moved, "node", "left").select("node", F.coalesce("wish", "shard").alias("shard")))
        if turn == 0 and moves == wanted:
            break  # no star is apart
        turn, idle = turn + 1, 0 if moves else idle + 1
    return nodes


def _place(turn: Column, room: list[int]) -> Column:
    """The shard whose part of the numbers from 0 on holds `turn`."""
    ends = [sum(room[:i + 1]) for i in range(len(room))]
    return F.size(F.filter(F.array(*(F.lit(end) for end in ends)), lambda end: end <= turn))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put each row of `docs` (doc_id, text) into a shard from 0 on, with counts that
    differ by one at most and equal texts together as far as they fit.

    Returns doc_id, size (bytes of the text and one more), text_crc32, shard and slot (a
    number in the shard, from 0, without gaps). A null text has size 1 and the checksum of
    an empty one. Repeated rows and ids are rows like others."""
    text = F.col("text").cast("binary")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                       F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    rows = cut(numbered(cut(rows), [], ["doc_id", "text_hash"], "node"))
    total = rows.count()
    room = [total // shards + (i < total % shards) for i in range(shards)]
    linked = propagate(equal_text_links(rows, shards), room)

    # The others stay while there is room, and else fill the shards that have some left.
    taken = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
    room = [n - taken.get(i, 0) for i, n in enumerate(room)]
    others = rows.join(linked, "node", "left_anti").withColumn("shard", F.pmod("node", F.lit(shards)).cast("int"))
    held = {r["shard"]: r["count"] for r in others.groupBy("shard").count().collect()}
    over = [max(0, held.get(i, 0) - n) for i, n in enumerate(room)]
    left = [max(0, n - held.get(i, 0)) for i, n in enumerate(room)]
    lists = {name: F.array(*(F.lit(n) for n in values)) for name, values in
             (("room", room), ("before", [sum(over[:i]) for i in range(shards)]))}
    others = numbered(others, ["shard"], ["node"], "turn")
    extra = F.col("turn") - F.get(lists["room"], F.col("shard"))
    others = others.withColumn("shard", F.when(extra < 0, F.col("shard")).otherwise(
        _place(extra + F.get(lists["before"], F.col("shard")), left)))
    placed = cut(rows.join(linked, "node").select("doc_id", "size", "text_crc32", "node", "shard").unionByName(
        others.select("doc_id", "size", "text_crc32", "node", "shard")))
    return numbered(placed, ["shard"], ["node"], "slot").drop("node")
