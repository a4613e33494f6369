"""Operators on documents, on small tables made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import line_dedup, near_duplicates, packing, quality_classifier, quality_ratio
from fleetpulse.llm.queries import classify_quality
from fleetpulse.llm.set_join import tiles
from fleetpulse.llm.text_hash import ShingleSets, word_hashes
from fleetpulse.session import ensure_checkpoint_dir

SCHEMA = "doc_id long, text string, label string, score string, node long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shingles(text):
    lower = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, ties, nulls, blanks, odd spaces and a long text."""
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    base, passage = words(120), " ".join(words(60))
    out = [None, "", " \n\t ", "one", "One", "one two three", "é x y\x1cz", " ".join(base), " ".join(base)]
    for cut in (1, 3, 9, 14, 15, 16, 17, 40):
        out.append(" ".join(base[:-cut] + words(cut)))
    out += [passage + " " + " ".join(words(n)) for n in (5, 15, 20, 25, 200)]
    out.append("\n".join(" ".join(words(30)) for _ in range(900)))
    out.append(out[-1] + "\n" + passage)
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:5], SCHEMA).repartition(3)


def test_words_hash_alike_wherever_they_stand():
    data = ("ab CD\x0bab cd e " * 90_000).encode()
    hashes, starts = word_hashes(data)
    assert len(hashes) == len(data.split()) and len(set(hashes.tolist())) == 3
    assert hashes[0] == hashes[2] and hashes[1] != hashes[0] and starts[1] == 3


def test_sets_match_a_plain_count(texts):
    for t in texts:
        data = (t or "").encode() + b"\n"
        assert ShingleSets(data, np.array([len(data)])).sizes[0] == len(shingles(t))


def test_ratios_count_every_trusted_text(spark):
    docs = spark.range(60_000).selectExpr("id doc_id", "'Some words' text")
    assert not any(quality_ratio.fit_ratios(docs, docs))  # trusted texts are the whole corpus
    ratios = quality_ratio.fit_ratios(docs.selectExpr("doc_id", "if(doc_id < 30000, 'Some', '7') text"), docs.where("doc_id < 30000"))
    assert min(ratios) == -4 and max(ratios) > 0


def test_tiles_of_different_sets_stay_when_copies_stand_in_two_partitions(spark):
    ensure_checkpoint_dir(spark)
    held = {1: [10, 20, 90], 2: [10, 30, 90], 3: [10, 30, 90], 4: [50], 5: [10, 90]}
    once = [(token, node) for token, nodes in held.items() for node in nodes]
    copied = [(token, node) for token, node in once if node in (20, 30, 50)]
    rows = spark.createDataFrame(once, "token long, node long").coalesce(1).union(
        spark.createDataFrame(copied, "token long, node long").coalesce(1))
    assert sorted(r["token"] for r in tiles(rows).collect()) == [1, 2, 5]


def test_near_duplicates_match_brute_force(docs, texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            group[i] = min([group[i], *(group[j] for j, b in enumerate(sets) if similar(a, b))])
    expected = sorted([(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))] + [(3, 1, 3), (4, 1, 3)])
    assert sorted(map(tuple, near_duplicates.group(docs).collect())) == expected


def test_repeated_lines_match_brute_force(docs, texts):
    seen, expected = [], {}
    for i, t in enumerate(texts):
        kept = []
        for line in (t or "").split("\n"):
            s = shingles(line)
            if not any(similar(s, x) for x in seen[-2000:]):
                kept.append(line)
            seen += [s] if s else []
        expected[i] = None if t is None else "\n".join(kept)
    out = line_dedup.drop_repeats(docs)
    assert out.columns == docs.columns + ["n_removed"]
    assert {r["doc_id"]: r["text"] for r in out.collect()} == expected


def test_lines_of_rows_without_a_key_hide_no_repeats(spark):
    line = " ".join(f"w{i}" for i in range(30))
    near = line + " end"
    rows = [(None, line), (1, near), (None, near), (2, line), (3, line + "\nother words stay here too")]
    out = line_dedup.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    assert sorted((r["doc_id"], r["text"]) for r in out.where("doc_id is not null").collect()) == [
        (1, near), (2, ""), (3, "other words stay here too")]
    assert sorted(r["text"] for r in out.where("doc_id is null").collect()) == [line, near]


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    assert near_duplicates.group(none).isEmpty() and line_dedup.drop_repeats(none).isEmpty()
    assert packing.pack(none, TOKENIZER).isEmpty()
    model = quality_classifier.fit(none.selectExpr("text", "1 label"))
    assert {r["score"] for r in quality_classifier.score(docs, model).collect()} == {0.5}
    assert quality_ratio.judge(none, quality_ratio.fit_ratios(none, none)).isEmpty()


def test_packing_keeps_every_id_once(docs, texts):
    rows = packing.pack(docs, TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces, bins = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], set()).add((r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]))
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        ids, at = tokenizer.encode(t or "", add_special_tokens=False).ids + [2], 0
        for start, length, crc, total in sorted(pieces[i]):
            assert start == at and total == len(ids)
            assert crc == zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes())
            at += length
        assert at == len(ids)
    for parts in bins.values():
        ends = [0] + [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096


@pytest.mark.parametrize("length", [1, 63, 2048, 2049, 3000, 4095, 4096, 4097, 50_001])
def test_cuts_add_up_and_waste_little(length):
    pieces = list(packing.cuts(length, 4096, 0.02))
    assert sum(pieces) == length and all(4096 - 4096 // p * p <= 0.02 * 4096 or p * (4096 // p) > 4000 for p in pieces)


def test_base_counts(spark):
    rows = [("a b c a b c a b d\n\nx *#y\nx *#y", 13, 17, 4, 1, 8), (None, 0, 0, 0, 0, 0), ("  ", 0, 0, 0, 0, 0),
            ("q q q q", 4, 4, 0, 0, 4), ("é|é", 1, 3, 1, 0, 0)]
    df = spark.createDataFrame([(r[0], "extra") for r in rows], "text string, n_words string")
    got = quality_ratio.base_counts(df).select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    by_text = {r[0]: tuple(r) for r in got.collect()}
    assert by_text == {r[0]: r for r in rows}


def test_quality_of_held_out_documents(spark, sf001):
    scores = classify_quality(spark, sf001, max_per_class=200).where("held_out")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = scores.join(labels, "doc_id").select("predicted", "quality").collect()
    assert np.mean([a == b for a, b in rows]) >= 0.95


def test_likelihood_ratio_separates_held_out_documents(spark, sf001):
    from fleetpulse.llm.queries import apply_quality_rules, held_out
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = (apply_quality_rules(spark, sf001).join(labels, "doc_id").where("not base_failed")
            .where(held_out(labels["doc_id"])).select("kept", "quality").collect())
    assert rows and np.mean([a == bool(b) for a, b in rows]) >= 0.95
