"""Grouping of near copies against comparisons of all pairs."""

import random
import re

import numpy as np
import xxhash

from market_lake.llm import simhash_dedup, vector_dedup
from market_lake.llm.components import component_roots


def reachable(nodes, linked):
    """Smallest node that each node reaches."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if (root[a], root[b]) != (low, low):
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chains_and_stars(spark):
    rng, nodes = random.Random(2), list(range(200))
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(rng.choice(nodes[130:]), rng.choice(nodes[130:])) for _ in range(40)]
    got = dict(map(tuple, component_roots(spark.createDataFrame(edges + [(5, 5), (7, None)], "x long, y long")).collect()))
    assert got == {n: r for n, r in reachable(nodes, edges).items() if n != r}


def test_no_links_no_components(spark):
    assert component_roots(spark.createDataFrame([], "x long, y long")).count() == 0


def slow_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(120)) for _ in range(12)]
    texts = [None, "", " ", "one", "ONE", "two words", "É a\xa0b c d", "x " * 5000]
    for text in base:  # made-up near copies: a word or two changed
        words = text.split()
        for _ in range(12):
            words[rng.randrange(len(words))] = rng.choice("klm")
            texts.append(" ".join(words))
        texts += [text, text]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = simhash_dedup.group_documents(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in got}
    assert prints == {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r.doc_id: r.component_id for r in got} == reachable(prints, linked)
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, copy_id string"))
    assert {r.doc_id for r in kept.collect()} == set(reachable(prints, linked).values())


def test_one_copy_stays_whatever_its_number(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "other words than these"), (None, "e f g h"), (None, "e f g h"), (None, "i j k l"), (7, "i j k l")]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[3], rows[6]], key=str)


def test_thresholds_cover_the_distance():
    cost, chosen = simhash_dedup.allocate([[5.0, 9.0], [1.0, 2.0], [4.0, 30.0]], 3)
    assert (cost, chosen) == (11.0, [0, 1, 0])


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(300, 32))
    near = np.repeat(centres[:60], 5, axis=0) + rng.normal(size=(300, 32)) * rng.uniform(0.05, 0.5, (300, 1))
    vectors = [v.tolist() for v in np.vstack([centres, near, centres[:20], centres[:10] * 3])]
    odd = [None, [], [0.0] * 32, [1.0, None] + [0.0] * 30, [float("nan")] * 32, [float("inf")] + [1.0] * 31, centres[0, :5].tolist()]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: r for r in vector_dedup.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")).collect()}
    x = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    close = x @ x.T >= 0.9
    np.fill_diagonal(close, False)
    root = reachable(range(len(rows)), np.argwhere(close).tolist())
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.99 * close.sum() <= found <= close.sum()
    assert np.mean([got[i].component_id == root[i] for i in got]) >= 0.99
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(len(vectors), len(rows)))


def test_no_link_is_lost_in_few_directions_or_beside_a_long_vector(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 5)) @ rng.normal(size=(5, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1500, rng.normal(size=4096).tolist())]
    rows += [(1501 + i, [1.0, i / 10]) for i in range(3)]
    got = {r.vec_id: r.n_links for r in vector_dedup.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    x /= np.linalg.norm(x, axis=1)[:, None]
    assert got == dict(enumerate(((x @ x.T >= 0.9).sum(1) - 1).tolist() + [0, 2, 2, 2]))


def test_no_vectors(spark):
    assert vector_dedup.group_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
