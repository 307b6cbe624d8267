"""Line, exact and near-duplicate removal against brute force."""

import hashlib
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from corpora import corpus, fold, odd_rows, texts
from zonepulse.llm import exact_dedup, line_dedup, simhash
from zonepulse.llm.components import connected_components

SPACE = " \t\n\x0b\x0c\r"


def test_repeated_lines_stay_in_the_smallest_document(spark):
    values = texts()
    holders = defaultdict(set)
    for i, t in enumerate(values):
        for line in fold(t).split("\n"):
            holders[line.strip(SPACE)].add(i)
    want = {}
    for i, t in enumerate(values):
        lines = (t or "").split("\n")
        kept = []
        for line in lines:
            key = fold(line).strip(SPACE)
            if len(key) < 10 or len(holders[key]) < 2 or min(holders[key]) == i:
                kept.append(line)
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in line_dedup.drop_repeated_lines(corpus(spark)).collect()}
    assert got == want


def test_a_higher_threshold_spares_rare_lines(spark):
    docs = corpus(spark, ["shared by two docs\nshared by all three", "shared by two docs\nshared by all three", "shared by all three"])
    got = {r.doc_id: r.kept_text for r in line_dedup.drop_repeated_lines(docs, min_docs=3).collect()}
    assert got == {0: "shared by two docs\nshared by all three", 1: "shared by two docs", 2: ""}


def test_many_shared_lines_in_two_texts(spark):
    lines = [f"shared line {i}" for i in range(100_000)]
    docs = corpus(spark, ["\n".join(lines), "\n".join(lines[::-1] + ["a line of its own"] + lines)])
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {0: (100_000, 0, "\n".join(lines)), 1: (200_001, 200_000, "a line of its own")}


def test_rows_that_repeat_an_id_lose_their_own_lines(spark):
    rows = [(1, "held by one and two"), (2, "its own first line\nheld by one and two"), (2, "held by one and two\nits own last line")]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.kept_text for r in kept) == ["held by one and two", "its own first line", "its own last line"]


def groups_by_text(values):
    groups = defaultdict(list)
    for i, t in enumerate(values):
        groups[fold(t)].append(i)
    return groups


@pytest.mark.parametrize("few_buckets", [False, True])
def test_exact_groups_even_when_hashes_collide(spark, few_buckets):
    values = texts() + ["ab" * 50, "ab" * 49 + "ba", "ab" * 51]
    groups = groups_by_text(values)
    want = {
        i: (max(groups[fold(t)]), len(groups[fold(t)]), max(groups[fold(t)]) == i, hashlib.sha256(fold(t).encode()).hexdigest())
        for i, t in enumerate(values)
    }
    bucket = (lambda key: F.pmod(F.xxhash64(key), F.lit(3))) if few_buckets else exact_dedup._hash_bits
    found = exact_dedup.document_groups(corpus(spark, values), block_bytes=16 if few_buckets else 64, bucket=bucket)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found.collect()} == want


def test_one_document_of_each_exact_group_stays_whole(spark):
    values = texts()
    kept = exact_dedup.drop_duplicates(corpus(spark))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id: r.text for r in kept.collect()} == {max(g): values[max(g)] for g in groups_by_text(values).values()}


def fingerprint(text, shingle=4):
    words = fold(text).encode().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    seen = {n: n for n in nodes}

    def top(n):
        while seen[n] != n:
            n = seen[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and top(a) != top(b):
                seen[max(top(a), top(b))] = min(top(a), top(b))
    return {n: top(n) for n in nodes}


def test_near_duplicates_match_all_pairs(spark):
    values = texts()
    prints = [fingerprint(t) for t in values]
    want = components(range(len(values)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(corpus(spark)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], want[i]) for i in want}
    kept = simhash.drop_near_duplicates(corpus(spark))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_fingerprints_a_few_bits_apart_are_linked_in_chains(spark):
    base = 0x0123456789ABCDEF
    steps = [0, 0b1111, 0b1111 << 20 | 0b1111, 1 << 63 | 1 << 40 | 1 << 21 | 1, 0b11111 << 50, 0xFFFF << 30]
    values = sorted({(base ^ s) for s in steps} | {base ^ 1 << i ^ 1 << (i + 1) for i in range(0, 60, 7)})
    signed = lambda x: x - 2**64 if x >> 63 else x
    for distance in (1, 2, 4, 5):
        want = components(range(len(values)), lambda a, b: (values[a] ^ values[b]).bit_count() <= distance)
        frame = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
        got = {r.node: r.component for r in simhash.fingerprint_components(frame, distance).collect()}
        same = lambda a, b: got.get(signed(values[a]), signed(values[a])) == got.get(signed(values[b]), signed(values[b]))
        assert all(same(a, b) == (want[a] == want[b]) for a in want for b in want)


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1000), (5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == 303 and len({r.component for r in found if r.node <= 300}) == 1
    assert len({r.component for r in found}) == 2


def test_odd_rows(spark):
    odd = odd_rows(spark)
    assert line_dedup.drop_repeated_lines(odd).count() == 7
    groups = exact_dedup.document_groups(odd).collect()
    assert len(groups) == 7 and sorted(r.group_size for r in groups) == [1, 3, 3, 3, 3, 3, 3]
    kept = exact_dedup.drop_duplicates(odd)
    assert kept.columns == odd.columns and sorted((r.doc_id, r.text or "") for r in kept.collect()) == [
        (7, "another text"), (7, "one two three four five"), (9, "")
    ]
    near = simhash.near_duplicates(odd).collect()
    assert len(near) == 7 and {r.component_id for r in near} == {7, 8}
    assert simhash.drop_near_duplicates(odd).columns == odd.columns


def test_empty_tables(spark):
    none = odd_rows(spark).limit(0)
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert exact_dedup.drop_duplicates(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0
