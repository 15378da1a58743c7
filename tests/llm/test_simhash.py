"""Near-duplicate groups agree with comparing all pairs of fingerprints."""

import random

import xxhash

from benchlab.llm import simhash


def plain_fingerprint(text: str | None, width: int) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(fps: dict, most: int) -> dict:
    group = {k: k for k in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if group[b] < group[a] and (fps[a] ^ fps[b]).bit_count() <= most:
                    group[a], changed = group[b], True
    return group


def made_up_texts() -> dict:
    """Invented texts: groups of slightly edited copies, exact copies and odd rows."""
    rng = random.Random(3)
    texts = {}
    for g in range(8):
        base = [f"w{rng.randint(0, 400)}" for _ in range(120)]
        for _ in range(10):
            words = list(base)
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = "Edited"
            texts[len(texts) * 3 + 5] = "  ".join(words)
    return texts | {1: None, 2: "", 4: " \t\n", 1000: "one two", 1001: "ONE\x0btwo", 1002: "É e"}


def test_same_as_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, 0) for k, t in texts.items()], "doc_id long, text string, fp int")
    fps = {k: plain_fingerprint(t, 4) for k, t in texts.items()}
    for rows in (simhash.SHARD_ROWS, 3):
        # Small shards are compared block against block.
        monkeypatch.setattr(simhash, "SHARD_ROWS", rows)
        got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in simhash.near_duplicate_groups(spark, docs, 4, 4).collect()}
        want = plain_groups(fps, 4)
        assert got == {k: (fps[k], want[k]) for k in texts}


def test_tree_finds_every_link():
    import numpy as np
    rng = np.random.default_rng(5)
    fps = np.repeat(rng.integers(0, 2**64, 40, dtype=np.uint64), 40)
    for _ in range(4):
        fps = fps ^ (np.uint64(1) << rng.integers(0, 64, len(fps), dtype=np.uint64))
    fps = np.unique(fps)
    tree, plain = simhash._Forest(len(fps)), simhash._Forest(len(fps))
    simhash.tree_links(fps, 4, tree)
    for a, b in zip(*np.nonzero(np.triu(np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 4, 1))):
        plain.link(int(a), int(b))
    assert [tree.root(i) for i in range(len(fps))] == [plain.root(i) for i in range(len(fps))]


def test_longer_keys_find_the_same_links(spark):
    rng = random.Random(8)
    fps = {rng.getrandbits(64) for _ in range(60)}
    for fp in list(fps):
        for _ in range(5):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                fp ^= 1 << bit
            fps.add(fp)
    table = spark.createDataFrame([(fp - (fp >> 63 << 64),) for fp in fps], "fp long")
    want = plain_groups({fp: fp for fp in fps}, 4)
    for rows, masks in ((1000, 5), (10**9, 15), (10**11, 35)):
        assert len(simhash.shard_masks(4, rows)) == masks
        forest = {fp: fp for fp in fps}
        for a, b in simhash.fingerprint_links(spark, table, 4, rows).collect():
            low, high = sorted((forest[a % 2**64], forest[b % 2**64]))
            forest = {k: low if v == high else v for k, v in forest.items()}
        assert forest == want


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(7, "one two"), (7, "one two"), (None, "one two"), (None, "three"), (8, "ONE two")],
                                 "doc_id long, text string")
    got = [(r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicate_groups(spark, docs).collect()]
    assert sorted(got) == [(0, 0), (0, 7), (7, 7), (7, 7), (8, 7)]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
