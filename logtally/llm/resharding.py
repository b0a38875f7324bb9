"""Moving a table's rows to new shards of equal size with the fewest bytes moved.

A minimum-cost flow from the old shards to the new capacities says how many bytes go where. Each old shard is then cut
into as many stretches of rows, and only files with rows that leave their shard are rewritten.
"""

from __future__ import annotations

import uuid
from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.session import shared_dir

#: Rows of a file whose sizes are added up before any are looked at one by one.
BLOCK = 1024
#: Files whose places are broadcast, about 10 MB; those of more files are joined block by block.
FILES = 50_000
SEGMENTS = "old int, first long, last long, shard int, slot long"


def minimum_cost_flow(edges: list[tuple], source, sink) -> list[int]:
    """The flow on each edge (from, to, capacity, cost) of the cheapest largest flow, by successive cheapest paths."""
    ends, rooms, costs, leaving = [], [], [], defaultdict(list)
    for a, b, capacity, cost in edges:
        for start, end, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            leaving[start].append(len(ends))
            ends.append(end)
            rooms.append(room)
            costs.append(price)
    while True:
        distance, via, queue = {source: 0}, {}, deque([source])
        while queue:
            node = queue.popleft()
            for e in leaving[node]:
                if rooms[e] and distance[node] + costs[e] < distance.get(ends[e], float("inf")):
                    distance[ends[e]], via[ends[e]] = distance[node] + costs[e], e
                    queue.append(ends[e])
        if sink not in via:
            return rooms[1::2]
        path, node = [], sink
        while node != source:
            path.append(via[node])
            node = ends[via[node] ^ 1]
        amount = min(rooms[e] for e in path)
        for e in path:
            rooms[e] -= amount
            rooms[e ^ 1] += amount


def cheapest_moves(old: dict[int, int], new: dict[int, int]) -> dict[int, list[tuple[int, int]]]:
    """For each old shard, (new shard, bytes) in the order in which its rows are dealt out; what stays comes first.

    Bytes that stay in their shard cost nothing, and all others pass one common node at a cost of one, so the flow has
    few edges however many shards there are.
    """
    total = sum(old.values())
    edges = [("from", ("old", i), size, 0) for i, size in old.items()] + [(("new", j), "to", size, 0) for j, size in new.items()]
    fixed = len(edges)
    edges += [(("old", i), ("new", i), total, 0) for i in old if i in new]
    edges += [(("old", i), "any", total, 1) for i in old] + [("any", ("new", j), total, 0) for j in new]
    found, leaving, arriving = {i: [] for i in old}, deque(), deque()
    for (a, b, _, _), amount in zip(edges[fixed:], minimum_cost_flow(edges, "from", "to")[fixed:]):
        if amount and b == "any":
            leaving.append([a[1], amount])
        elif amount and a == "any":
            arriving.append([b[1], amount])
        elif amount:
            found[a[1]].append((b[1], amount))
    while leaving:
        amount = min(leaving[0][1], arriving[0][1])
        found[leaving[0][0]].append((arriving[0][0], amount))
        for side in (leaving, arriving):
            side[0][1] -= amount
            if not side[0][1]:
                side.popleft()
    return found


def _segments(rows: DataFrame, blocks: DataFrame, files: DataFrame, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Rows of SEGMENTS: positions [first, last) of an old shard go to `shard`, from `slot` on. At most old plus new shards of them."""
    spark = rows.sparkSession
    old = {r.old: (r.bytes, r.n) for r in files.groupBy("old").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n")).collect()}
    total = sum(size for size, _ in old.values())
    capacities = {j: total // shards + (j < total % shards) for j in range(shards)}
    moves = cheapest_moves({i: size for i, (size, _) in sorted(old.items())}, capacities)
    cuts = []
    for i, parts in moves.items():
        at = 0
        for _, amount in parts[:-1]:
            at += amount
            cuts.append((i, at))
    places: dict[int, list[int]] = {i: [0] for i in old}
    if cuts:
        # Find the file, the block in it and then the row where each cut falls. A row goes where its middle lies.
        wanted = F.broadcast(spark.createDataFrame(cuts, "old int, cut long"))
        within = (F.col("start") <= F.col("cut")) & (F.col("cut") < F.col("start") + F.col("bytes"))
        file = files.join(wanted, "old").where(within).select("file", "cut", F.col("start").alias("file_start"), "row_start")
        before = F.coalesce(F.sum("bytes").over(Window.partitionBy("file", "cut").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        block = blocks.join(F.broadcast(file), "file").withColumn("start", F.col("file_start") + before).where(within).select("old", "file", "block", "cut", "start", "row_start")
        near = rows.withColumn("block", F.floor(F.col("index") / BLOCK)).drop("old").join(F.broadcast(block), ["file", "block"])
        upto = F.sum("size").over(Window.partitionBy("old", "cut").orderBy("index"))
        staying = F.count_if(F.col("start") + F.col("upto") - F.col("size") / 2 < F.col("cut")).alias("staying")
        found = near.withColumn("upto", upto).groupBy("old", "cut", "block", "row_start").agg(staying)
        for r in found.orderBy("old", "cut").collect():
            places[r.old].append(r.row_start + r.block * BLOCK + r.staying)
    segments, filled = [], dict.fromkeys(capacities, 0)
    for i, parts in moves.items():
        stops = [*places[i][1:], old[i][1]]
        for (shard, _), first, last in zip(parts, places[i], stops):
            segments.append((i, first, last, shard, filled[shard]))
            filled[shard] += last - first
    return segments


def reshard(table: DataFrame, shards: int, size: Column, present: Column | None = None) -> DataFrame:
    """One row per row of `table`: the struct `row` with its columns, its `shard` (from 0) and its `slot` there, gapless from 0.

    The new shards' sums of `size`, a positive whole number, are equal up to half a row for each stretch that a shard is
    made of. `table` must be read from Parquet files. `present` gives the shard of a file, from `_metadata.file_path`;
    by default, files are taken as dealt to the shards by a hash of their names. Rows of rewritten files are stored
    under the shared folder, and those of all others are read from where they are. An empty table gives no rows.
    """
    spark = table.sparkSession
    path = F.col("_metadata.file_path")
    old = F.pmod(F.xxhash64(F.substring_index(path, "/", -1)), F.lit(shards)) if present is None else present
    rows = table.select(old.cast("int").alias("old"), path.alias("file"), F.col("_metadata.row_index").alias("index"), size.cast("long").alias("size"))
    blocks = rows.groupBy("old", "file", F.floor(F.col("index") / BLOCK).alias("block")).agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).checkpoint()
    sums = blocks.groupBy("old", "file").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
    before = Window.partitionBy("old").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = sums.select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(name) for c, name in (("bytes", "start"), ("n", "row_start"))]).checkpoint()
    segments = F.broadcast(spark.createDataFrame(_segments(rows, blocks, files, shards), SEGMENTS))
    overlaps = (F.col("first") < F.col("row_start") + F.col("n")) & (F.col("row_start") < F.col("last"))
    moved = files.join(segments, "old").where(overlaps).groupBy("file").agg(F.max(F.col("shard") != F.col("old")).alias("moved"))
    placed = files.join(moved, "file").select("file", "old", "row_start", "moved")
    whole = table.select(F.struct("*").alias("row"), path.alias("file"), F.col("_metadata.row_index").alias("index"), F.floor(F.col("_metadata.row_index") / BLOCK).alias("block"))
    if files.count() <= FILES:
        whole = whole.join(F.broadcast(placed), "file")
    else:
        whole = whole.join(blocks.select("file", "block").join(placed, "file"), ["file", "block"])
    place = F.col("row_start") + F.col("index")
    dealt = whole.join(segments, "old").where((F.col("first") <= place) & (place < F.col("last"))).withColumn("slot", F.col("slot") + place - F.col("first"))
    folder = f"{shared_dir(spark)}/shards-{uuid.uuid4().hex}"
    rewritten = dealt.where("moved").select("row", "slot", "shard")
    rewritten.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(rewritten.schema).parquet(folder).union(dealt.where("NOT moved").select("row", "slot", "shard"))
