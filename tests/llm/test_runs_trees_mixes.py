"""Periodic runs, prefix trees and source mixes against plain versions, on small tables made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from fleetpulse.llm import periodic_runs, prefix_trie, source_mix
from fleetpulse.llm.queries import mix_sources, report_runs, report_tree


def plain_runs(words):
    """All runs by comparing the words with themselves at every distance."""
    ids = np.unique(np.array(words, dtype=object).astype(str), return_inverse=True)[1] if words else np.zeros(0, int)
    found = {}
    for p in range(1, len(ids) // 2 + 1):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], (ids[:-p] == ids[p:]).astype(int), [0]])))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start + p >= max(12, 2 * p):
                found.setdefault((start, end - start + p), p)
    return sorted((s, n, p) for (s, n), p in found.items())


def without_repeats(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def periodic_texts():
    """Short alphabets, runs within runs, runs across tiles, odd spaces, nulls and blanks."""
    rng = random.Random(5)
    free = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = [[rng.choice("ab") for _ in range(n)] for n in (11, 12, 40, 300)] + [["x"] * n for n in (11, 12, 13, 500)]
    texts += [[rng.choice("abc") for _ in range(200)] * 3, free(90) + (free(7) * 2 + free(1)) * 9 + free(50), free(30)]
    unit, long = free(1500), free(3)
    texts.append(free(4000) + long * 70 + free(20) + unit * 3 + unit[:400] + free(5000) + ["y"] * 40)
    return [None, "", " \n\t", "É\x1cq é " * 9] + [" ".join(t) for t in texts] + ["\n".join(texts[6]) + "\x0b"]


def test_runs_match_a_plain_search(spark, periodic_texts):
    docs = spark.createDataFrame([(i, t, "kept", "x") for i, t in enumerate(periodic_texts)] + [(5, periodic_texts[5], "kept", "x")],
                                 "doc_id long, text string, name string, runs string")
    found = periodic_runs.collapse_runs(docs.repartition(3))
    assert found.columns == ["doc_id", "text", "name", "runs", "collapsed"]
    got = found.collect()
    assert len(got) == len(periodic_texts) + 1
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", periodic_texts[r["doc_id"]] or "")
        runs = plain_runs(words)
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["collapsed"] == without_repeats(words, runs)


def test_report_of_runs(spark):
    text = "a b " * 8 + "c " + "d " * 16
    rows = spark.createDataFrame([(1, text), (None, None)], "doc_id long, text string")
    one, none = sorted(map(tuple, report_runs(rows).collect()), key=str, reverse=True)
    if one[0] is None:
        one, none = none, one
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert one == (1, 2, 0, 16, 2, 8000, digest("0,16,2\n17,16,1\n"), digest("a b c d"))
    assert none == (None, 0, None, None, None, None, digest(""), digest(""))
    assert report_runs(rows.where("doc_id < 0")).isEmpty()


def plain_tree(conversations):
    """Every prefix with its totals, by walking from the longest to the empty one."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
        ends[turns].append(c)
    leaves, saved = defaultdict(int), defaultdict(int)
    for n in sorted(members, key=len, reverse=True):
        leaves[n] += not children[n]
        saved[n] += (len(members[n]) - 1) * len(n[-1][1].encode()) if n else 0
        if n:
            leaves[n[:-1]] += leaves[n]
            saved[n[:-1]] += saved[n]
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns: a deep chain, a beginning many share, copies, no turns, empty and null contents."""
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "bot", ""]), rng.choice(["", "é", "hi", "why " * 9]))
    deep, shared = tuple(turn() for _ in range(60)), tuple(turn() for _ in range(3))
    out = {1: deep, 2: deep, 3: deep[:31], 4: deep[:30] + (("user", "other"),), 5: (), 6: (), 70000: deep[:31]}
    return out | {c: shared + tuple(turn() for _ in range(rng.randrange(5))) for c in range(10, 60)}


@pytest.mark.parametrize("small", [1, 40, 4096])
def test_tree_matches_a_plain_walk(spark, conversations, small):
    rows = [(c, None if d == 0 else d, role or None, text or None, "x") for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    tree, ends = prefix_trie.build(turns, ids, small=small)
    expected = plain_tree(conversations)
    got = sorted((r["conv"], r["depth"], -1 if r["parent_conv"] is None else r["parent_conv"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved"])
                 for r in tree.collect())
    assert got == [x[:7] for x in expected] and ends.count() == len(conversations)
    if small == 4096:
        report = report_tree(turns, ids).collect()
        assert sorted(tuple(-1 if x is None else x for x in r) for r in report) == expected


def test_tree_of_no_conversations(spark):
    none = spark.createDataFrame([(None, 1, "user", "hi")], "conv_id long, turn long, role string, text string")
    assert report_tree(none, none.select("conv_id")).isEmpty()


def test_targets_stop_at_three_sizes(spark):
    groups = spark.createDataFrame([("a", 10, 1), ("b", 1000, 1), ("c", 30, 8), (None, 0, 3)], "source string, size long, weight long")
    got = {r["source"]: r["target"] for r in source_mix.shared_targets(groups, 1040.0).collect()}
    assert got == {"a": 30.0, "b": 920.0, "c": 90.0, None: 0.0}


def test_rates_meet_words_and_documents(spark):
    rng = random.Random(1)
    rows = [(g, s, 1 + s % 3) for g in (1, 2) for s in {int(rng.lognormvariate(5, 1)) + 1 for _ in range(80)}] + [(3, 50, 20)]
    words = {g: sum(s * n for h, s, n in rows if h == g) for g in (1, 2, 3)}
    count = {g: sum(n for h, _, n in rows if h == g) for g in (1, 2, 3)}
    wanted = {1: (0.4 * words[1], 0.4 * count[1]), 2: (1.5 * words[2], 1.2 * count[2]), 3: (2.5 * words[3], 2.5 * count[3])}
    targets = spark.createDataFrame([(g, *t) for g, t in wanted.items()], "group int, target double, documents double")
    fitted = {r["group"]: r for r in source_mix.fit_rates(spark.createDataFrame(rows, "group int, size long, n long"), targets).collect()}
    for g, (target, documents) in wanted.items():
        f = fitted[g]
        rate = {s: n * np.exp(f["a"] + f["b"] * s / f["mean"]) for h, s, n in rows if h == g}
        assert sum(s * r for s, r in rate.items()) == pytest.approx(target, rel=1e-6)
        assert sum(rate.values()) == pytest.approx(documents, rel=1e-6)
    assert abs(fitted[1]["b"]) < 1e-6 < fitted[2]["b"]  # the usual length needs no tilt by size, longer documents do


def test_mix_takes_whole_copies_near_the_targets(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", "c", "c", "c", None]), "w " * rng.choice([0, 1, 3, 9, 30, 30, 400]), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(3000, "d", None, "x"), (7, *rows[7][1:])], "doc_id long, source string, text string, target string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = [r.asDict() for r in mix_sources(spark, str(tmp_path)).collect()]
    assert len(got) == 3002 and sorted(map(str, got)) == sorted(str(r.asDict()) for r in mix_sources(spark, str(tmp_path)).collect())
    source, totals = {r[0]: r[1] for r in rows} | {3000: "d"}, defaultdict(lambda: [0, 0, 0])
    for r in got:
        assert r["taken"] % max(r["size"], 1) == 0 and r["taken"] <= 3 * r["size"]
        t = totals[source[r["doc_id"]]]
        t[0], t[1], t[2] = t[0] + r["size"], r["target"], t[2] + r["taken"]
        assert r["source_size"] > 0 or source[r["doc_id"]] == "d"
    assert sum(t[1] for t in totals.values()) == pytest.approx(sum(t[0] for t in totals.values()))
    assert all(abs(t[2] - t[1]) <= 0.001 * t[1] + 2 for t in totals.values())


def test_mix_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert mix_sources(spark, str(tmp_path)).isEmpty()
