"""Similar documents against brute force, and how few comparisons templates cause.

All texts are made up for the tests.
"""

import random
import re

import numpy as np
import pytest

from hourglass.llm import buckets, exact_links, near_duplicates, shingle_join
from hourglass.llm.components import connected_components
from hourglass.llm.shingles import word_hashes

import pyarrow as pa

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key long, node string, point int, size long"
ODD = [None, "", " \n\t ", "one", "ONE", "one two three four", "é" * 3000, "word " * 30_000, "\x00 　 \U0001F600"]


def fresh(rng, n):
    return [f"w{rng.randrange(10**9)}" for _ in range(n)]


def documents(spark, texts, repeat=0):
    rows = [(i, t, i, "x", 3, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:repeat], SCHEMA)


def edited_copies(seed, n):
    """Copies with few and with many edits, so that similarities lie on both sides of the limit."""
    rng = random.Random(seed)
    base = fresh(rng, 150)
    out = []
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randrange(8)):
            copy[rng.randrange(len(copy))] = fresh(rng, 1)[0]
        out.append(" ".join(copy[rng.randrange(12) :]))
    return out


def components(texts, least):
    sets = []
    for t in texts:
        w = [x.lower() for x in WORD.findall(t or "")]
        sets.append(frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= least * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("tile, common", [(5000, 30), (7, 2)])
def test_joined_documents_match_brute_force(spark, monkeypatch, tile, common):
    monkeypatch.setattr(buckets, "TILE_ROWS", tile)
    monkeypatch.setattr(shingle_join, "COMMON", common)
    monkeypatch.setattr(exact_links, "PART_ROWS", 10 * tile)
    passage = fresh(random.Random(5), 60)
    texts = ODD + edited_copies(1, 70) + [" ".join(passage + fresh(random.Random(k), 30)) for k in range(30)]
    got = shingle_join.similar_documents(documents(spark, texts, repeat=3)).collect()
    assert len(got) == len(texts) + 3
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(texts, 80)


def test_a_common_template_ties_no_documents(spark):
    """Texts that share half of their words share keys now and then, but no group."""
    rng = random.Random(7)
    template = fresh(rng, 100)
    texts = [" ".join(template + fresh(rng, 100)) for _ in range(3000)]
    docs = documents(spark, texts)
    compared = []
    plain = exact_links.exact_links

    def counted(docs, groups, classes, similarity):
        compared.append(groups.count())
        return plain(docs, groups, classes, similarity)

    for module, find in ((near_duplicates, near_duplicates.near_duplicates), (shingle_join, shingle_join.similar_documents)):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(module, "exact_links", counted)
            assert find(docs).where("component_id != doc_id").isEmpty()
    assert max(compared) < 30


def test_groups_of_several_parts_look_up_their_texts_once(spark, monkeypatch):
    monkeypatch.setattr(exact_links, "PART_ROWS", 10)
    texts = edited_copies(2, 60)
    expected = components(texts, 85)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = documents(spark, texts).mapInArrow(counted, SCHEMA)
    groups = spark.createDataFrame([(i, 0) for i in expected], "node long, component long")
    classes = spark.createDataFrame([(i, n) for i, (n, _) in expected.items()], "node long, n_shingles long")
    links = exact_links.exact_links(docs, groups, classes, (85, 100))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in expected} == {i: g for i, (_, g) in expected.items()}
    assert read.value == len(texts)


def test_a_tree_search_finds_what_the_bound_allows():
    rng = np.random.default_rng(1)
    points = rng.poisson(3, (700, 64))
    points[300:] = points[:400] + (rng.random((400, 64)) < 0.2)
    sizes = points.sum(axis=1)
    for i in (0, 5, 350):
        shared = np.minimum(points, points[i]).sum(axis=1)
        expected = np.flatnonzero(180 * shared >= 80 * (sizes + sizes[i]))
        tree = shingle_join.PointTree(sizes, points)
        assert sorted(tree.take_similar(int(sizes[i]), points[i], (80, 100))) == expected.tolist()
        assert not len(tree.take_similar(int(sizes[i]), points[i], (80, 100)))


def test_contrived_long_words_have_hashes_of_their_own():
    """Thue-Morse words, which defeat any polynomial hash modulo a power of two."""
    a, b = "a", "b"
    for _ in range(11):
        a, b = a + b, b + a
    hashes, _ = word_hashes(pa.array([f"{a} {b} {a.upper()}"]))
    assert hashes[0] == hashes[2] != hashes[1]


def test_one_row_of_each_group_stays(spark):
    text = " ".join(fresh(random.Random(3), 40))
    rows = [(1, text), (1, text), (2, text), (3, None), (3, None), (4, "other words here"), (None, "x"), (None, "x")]
    docs = spark.createDataFrame([(*r, 1, "x", 3, None) for r in rows], SCHEMA)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 3, 4]


@pytest.mark.parametrize("find", [near_duplicates.near_duplicates, shingle_join.similar_documents])
def test_no_documents_have_no_groups(spark, find):
    assert find(documents(spark, [])).count() == 0
