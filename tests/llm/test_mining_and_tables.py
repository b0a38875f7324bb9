"""Hard negatives, Merkle manifests and resharding against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm import hard_negatives, merkle, resharding


def test_residues_give_exact_signed_products():
    draw = np.random.default_rng(1)
    for largest, width in ((300, 64), (1 << 20, 3000), (1 << 29, 5)):
        a, b = (draw.integers(-largest, largest, (40, width)) for _ in range(2))
        primes = hard_negatives.primes_for(hard_negatives.longest(a) * hard_negatives.longest(b))
        parts = [hard_negatives.product_modulo(hard_negatives.residues(a, p), hard_negatives.residues(b, p), p) for p in primes]
        assert (hard_negatives.recombined(parts, primes) == a @ b.T).all()


VECTORS = "vec_id long, embedding array<float>, label int, rank string"


def plain_negatives(rows, positives=5, negatives=10):
    """Every query against every row, one by one."""
    def usable(v):
        return v is not None and all(x is not None and np.isfinite(x) for x in v)

    known = [(i, np.floor(256 * np.array((*v, 0, 0, 0, 0)[:4], float)).astype(int), label) for i, v, label, _ in rows if i is not None and label is not None and usable(v)]
    found = []
    for i, v, label in known:
        if i % 10:
            continue
        scores = sorted((-int(v @ w), j, other) for j, w, other in known if j != i)
        for p, j, _ in [s for s in scores if s[2] == label][:positives]:
            near = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            found += [(i, j, -p, k, -n, rank) for rank, (n, k, _) in enumerate(near, 1)]
    return sorted(found)


def test_hard_negatives_match_all_pairs(spark):
    draw = random.Random(3)
    rows = [(k, [draw.uniform(-1, 1) for _ in range(4)], draw.randrange(3), "x") for k in range(150)]
    # One vector that many rows share, and rows that take no part.
    rows += [(k, [0.5, 0.25, -0.5, 0.5], k % 3, "x") for k in range(150, 220)] + [(230, [1.0], 1, "x"), (231, [], 1, "x"), (0, rows[0][1], 2, "x")]
    rows += [(None, [1.0] * 4, 1, "x"), (240, None, 1, "x"), (250, [1.0] * 4, None, "x"), (260, [None] * 4, 1, "x"), (270, [float("nan")] * 4, 1, "x"), (280, [float("inf")] * 4, 1, "x")]
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    for block in (hard_negatives.BLOCK, 7):
        found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block=block)
        assert sorted(map(tuple, found.collect())) == plain_negatives(rows)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def joined_hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [joined_hash(*nodes[at : at + 16]) for at in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.fixture(scope="module")
def leaves():
    """Groups of one to over 256 rows, rows without a group or an id, and repeated rows."""
    sizes = {None: 3, "": 1, "é": 16, "a": 17, "b": 256, "c": 300, "d": 2}
    rows = [(k, name, f"text {k}") for name, n in sizes.items() for k in range(n)]
    return rows + [(None, "a", None), (None, "a", "x"), (1, "d", "text 1")]


def test_proofs_lead_to_the_root_of_a_plain_tree(spark, leaves, tmp_path):
    table = spark.createDataFrame(leaves, "id long, tree string, node string").repartition(4)
    rows = table.withColumn("leaf", merkle.row_hash("id", "node"))
    manifest = merkle.store_manifest(rows, f"{tmp_path}/manifest", "id", "tree", F.col("leaf"))
    got = merkle.proofs(spark, manifest).select("*", merkle.folded(F.col("leaf"), F.col("steps")).alias("again"), merkle.folded(merkle.row_hash(F.lit("other")), F.col("steps")).alias("forged")).collect()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = defaultdict(list)
    for key, name, node in leaves:
        groups[name].append((key is not None, key or 0, joined_hash(field(key), field(node))))
    roots = {name: plain_root([leaf for *_, leaf in sorted(members)]) for name, members in groups.items()}
    root = plain_root([roots[name] for name in sorted(roots, key=lambda name: (name is not None, (name or "").encode()))])
    assert len(got) == len(leaves)
    for r in got:
        assert r.leaf == joined_hash(field(r.row.id), field(r.row.node)) and r.subroot == roots[r.row.tree]
        assert r.again == r.root == root != r.forged


def test_an_empty_manifest_has_no_proofs(spark, tmp_path):
    none = spark.createDataFrame([], "id long, tree string, leaf string")
    assert merkle.proofs(spark, merkle.store_manifest(none, f"{tmp_path}/none", "id", "tree", F.col("leaf"))).count() == 0


def test_flow_moves_no_more_bytes_than_needed():
    draw = random.Random(4)
    for _ in range(50):
        old = {i: draw.choice([0, draw.randrange(1000)]) for i in range(draw.randrange(1, 9))}
        n = draw.randrange(1, 9)
        new = {j: sum(old.values()) // n + (j < sum(old.values()) % n) for j in range(n)}
        moves = resharding.cheapest_moves(old, new)
        assert {i: sum(amount for _, amount in parts) for i, parts in moves.items()} == old
        assert all(sum(amount for parts in moves.values() for j, amount in parts if j == shard) == size for shard, size in new.items())
        moved = sum(amount for i, parts in moves.items() for j, amount in parts if i != j)
        assert moved == sum(max(size - new.get(i, 0), 0) for i, size in old.items())


@pytest.mark.parametrize("files", [resharding.FILES, 0])
def test_shards_are_level_and_hold_every_row_once(spark, tmp_path, monkeypatch, files):
    monkeypatch.setattr(resharding, "FILES", files)
    draw = random.Random(6)
    rows = [(k if k % 9 else None, "w" * draw.choice([0, 5, 40, 900]) if k % 7 else None, k, "f") for k in range(5000)]
    spark.createDataFrame(rows, "id long, text string, slot int, file string").repartition(3).write.parquet(f"{tmp_path}/docs")
    table = spark.read.parquet(f"{tmp_path}/docs")
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    for shards, present in ((4, None), (3, F.lit(1)), (2, F.lit(7))):
        got = resharding.reshard(table, shards, size, present).collect()
        assert sorted(r.row.slot for r in got) == list(range(5000)) and all(tuple(r.row) == rows[r.row.slot] for r in got)
        slots, sums = defaultdict(list), defaultdict(int)
        for r in got:
            slots[r.shard].append(r.slot)
            sums[r.shard] += len(r.row.text or "") + 1
        assert all(sorted(own) == list(range(len(own))) for own in slots.values())
        assert len(sums) == shards and max(sums.values()) - min(sums.values()) <= 901 * 4
    spark.createDataFrame([], "id long, text string").write.parquet(f"{tmp_path}/none")
    assert resharding.reshard(spark.read.parquet(f"{tmp_path}/none"), 4, size).count() == 0
