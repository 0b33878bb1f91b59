"""Line dedup and near-duplicates against brute force."""

import random
from collections import Counter

import pytest
from tidewater.llm.line_dedup import FILTER_BITS, drop_repeated_lines, filter_bits, repeated_filter
from tidewater.llm.near_duplicates import near_duplicates


def lines_key(line):
    return line.encode().strip(b" \t\n\r\x0b\x0c").lower()


@pytest.mark.parametrize("bits", [1 << 6, 1 << 20])  # a filter far too small only costs time
def test_repeated_lines(documents, odd_texts, bits):
    pick = random.Random(1)
    texts = odd_texts + ["\n".join(pick.choices([f"Line {i}" for i in range(30)] + [" line 3 ", ""], k=6)) for _ in range(60)]
    seen = Counter(k for t in texts for k in {lines_key(x) for x in (t or "").split("\n")} if k)
    want = {i: [x for x in (t or "").split("\n") if seen[lines_key(x)] < 10] for i, t in enumerate(texts, 1)}
    got = {r.doc_id: r for r in drop_repeated_lines(documents(texts), bits=bits).collect()}
    assert {i: r.text for i, r in got.items()} == {i: "\n".join(x) for i, x in want.items()}
    assert all(r.n_lines - r.n_dropped == len(want[i]) for i, r in got.items())


def test_the_driver_holds_a_small_filter(spark, documents):
    docs, group = documents(["shared\na", "shared\nb", "c"]), "line filter"
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.sparkContext.setJobGroup(group, group)
    try:
        segments = repeated_filter(docs)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(map(len, segments.values())) < 10_000  # the whole filter has 32 MB
    assert 1 <= int((filter_bits(segments, FILTER_BITS) != 0).sum()) <= 2  # both probes of the one shared line
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) < 20  # not one for each shuffle partition


def test_first_document_keeps_a_shared_line(documents):
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(["x\nshared\nshared", "shared\ny", "shared"]), min_docs=3, keep_first=True).collect()}
    assert got == {1: "x\nshared", 2: "y", 3: ""}


def components(texts, size):
    sets = {}
    for i, t in enumerate(texts, 1):
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    up = {i: i for i in sets}
    for _ in sets:  # relax until nothing changes
        before = dict(up)
        for i in sets:
            for j in sets:
                if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    up[i] = up[j] = min(up[i], up[j])
        if up == before:
            return up


def test_near_duplicate_groups(documents, odd_texts):
    pick = random.Random(2)
    texts = list(odd_texts)
    for _ in range(6):
        base = [f"w{pick.randrange(5000)}" for _ in range(200)]
        for _ in range(5):  # copies with more and more changed words, near the threshold
            texts.append(" ".join(base))
            base[pick.randrange(200)] = "changed"
            base[pick.randrange(200)] = "again"
    want = components(texts, 5)
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(documents(texts)).collect()}
    assert got == {i: (c, c == i) for i, c in want.items()}


def test_pairs_at_the_threshold_are_linked(documents):
    pick, texts = random.Random(4), []
    for _ in range(1000):  # 80 of 100 shingles are shared
        words = [f"w{pick.randrange(10**6)}" for _ in range(104)]
        texts += [" ".join(words[:94]), " ".join(words[:84] + words[94:])]
    assert near_duplicates(documents(texts)).where("kept").count() == 1000


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0
    assert drop_repeated_lines(documents([])).count() == 0
