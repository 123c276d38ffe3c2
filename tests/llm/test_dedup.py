"""Deduplication operators against brute force on small rows."""

import random

import numpy as np
import pytest

from tradeflow.llm import chunk_dedup, embedding_dedup, line_dedup, simhash, suffix_dedup
from tradeflow.llm.common import cut_documents, cut_text
from tradeflow.llm.graph import connected_components

DOC = "doc_id bigint, text string, cuts int, held string"


def prose(seed, n):
    """Made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdeéßñ", k=r.randint(2, 8))) for _ in range(n))


def docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOC)


def roots(links, nodes):
    up = {n: n for n in nodes}
    for a, b in links:
        while up[a] != a:
            a = up[a]
        while up[b] != b:
            b = up[b]
        up[max(a, b)] = min(a, b)

    def find(n):
        return n if up[n] == n else find(up[n])
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    r = random.Random(1)
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (140, 100), (139, 60)]
    r.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint").repartition(7)).collect()
    want = roots(links, {n for link in links for n in link})
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("block", [simhash.BLOCK, 2])
def test_simhash_groups_equal_brute_force(spark, block):
    base = prose(1, 300).split()
    texts = [None, "", "one two", prose(2, 50)] + [
        " ".join(base[:k] + ["changed"] * (k % 3) + base[k:]) for k in range(0, 300, 12)]
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in simhash.near_duplicates(docs(spark, texts), block=block).collect()}
    fp = [simhash.fingerprint(t or "") for t in texts]
    links = [(i, j) for i in range(len(fp)) for j in range(i) if (fp[i] ^ fp[j]).bit_count() <= 4]
    want = roots(links, range(len(fp)))
    assert got == {i: (f"{fp[i]:016x}", want[i]) for i in range(len(fp))} and len(set(want.values())) < len(fp)


def test_pigeonring_never_prunes_a_near_pair():
    r = np.random.default_rng(0)
    near = [sum(1 << int(b) for b in r.choice(64, k, replace=False)) for k in (0, 1, 2, 3, 4) for _ in range(500)]
    assert simhash.pigeonring(np.array(near, np.uint64), 4, 6).all()
    assert not simhash.pigeonring(np.array([2 ** 64 - 1], np.uint64), 4, 6).any()


def removed_by_brute_force(texts, length):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for a in range(len(raw) - length + 1):
            if raw[a:a + length] in seen:
                gone[a:a + length] = True
            seen.add(raw[a:a + length])
        out[i] = bytes(np.frombuffer(raw, np.uint8)[~gone])
    return out


@pytest.mark.parametrize("often", [suffix_dedup.OFTEN, 1])
def test_string_removal_equals_brute_force(spark, often):
    a, b = prose(3, 80), prose(4, 80)
    texts = [a, b, a, None, "", "a" * 400, "abc" * 80, b[:150] + "!" + a[40:300], "xyz" + "a" * 120, a[:99], "\0" * 130,
             b[5:] + b[5:200], "é" * 90]
    frame = docs(spark, texts)
    got = {r.doc_id: bytes(r.kept) for r in cut_text(frame, suffix_dedup.repeated_strings(frame, often=often)).collect()}
    assert got == removed_by_brute_force(texts, 100)


def test_repeated_rows_keep_their_text(spark):
    """A row that comes twice is one document, not a copy of itself."""
    texts = [prose(30, 90), prose(31, 90), None, "\n".join(prose(s, 30) for s in (32, 33, 34))]
    frame = docs(spark, texts)
    twice = frame.unionAll(frame)
    for find in (suffix_dedup.repeated_strings, chunk_dedup.repeated_chunks, line_dedup.repeated_runs):
        assert [r.n_removed for r in cut_text(twice, find(twice)).collect()] == [0] * 8
    groups = simhash.near_duplicates(twice).collect()
    assert len(groups) == 8 and all(r.component_id == r.doc_id for r in groups)


def test_no_rows_give_no_rows(spark):
    none = docs(spark, [])
    for find in (suffix_dedup.repeated_strings, chunk_dedup.repeated_chunks, line_dedup.repeated_runs):
        assert cut_text(none, find(none)).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")
    assert embedding_dedup.near_vectors(vectors).count() == 0


def test_chunks_are_found_again_after_an_insertion(spark):
    passage = prose(5, 120)
    texts = [passage, prose(6, 40) + "\n" + passage + prose(7, 3), prose(8, 200), None, "", "a" * 5000]
    frame = docs(spark, texts)
    got = {r.doc_id: r for r in cut_text(frame, chunk_dedup.repeated_chunks(frame)).collect()}
    assert got[0].n_removed == got[2].n_removed == got[3].n_removed == got[4].n_removed == 0
    assert got[1].n_removed > 0.6 * len(passage.encode()) and got[5].n_removed > 3000
    raw = np.frombuffer(texts[1].encode(), np.uint8)
    ends = chunk_dedup.chunk_ends(raw)
    assert ends[-1] == len(raw) and ends == sorted(set(ends))
    assert all((raw[e] & 0xC0) != 0x80 for e in ends[:-1])


def test_repeated_chunks_equal_a_plain_search(spark):
    common, heading = prose(30, 60), prose(31, 9)
    texts = [f"{heading}\n{prose(40 + k, 30)} {common if k % 3 else ''} {prose(80 + k // 2, 25)}" for k in range(40)] + [None, "", common]
    seen, want = set(), {}
    for doc_id, text in enumerate(texts):
        raw, start, runs = (text or "").encode(), 0, []
        for end in chunk_dedup.chunk_ends(np.frombuffer(raw, np.uint8)):
            if raw[start:end] in seen:
                runs = runs[:-1] + [(runs[-1][0], end)] if runs and runs[-1][1] == start else runs + [(start, end)]
            seen.add(raw[start:end])
            start = end
        want[doc_id] = [r for r in runs if r[1] - r[0] >= 128]
    got = {r.doc_id: [tuple(c) for c in r.cuts] for r in chunk_dedup.repeated_chunks(docs(spark, texts)).collect()}
    assert {d: got.get(d, []) for d in want} == want and sum(map(bool, want.values())) > 20


def test_segments_follow_the_number_of_fingerprints(spark):
    assert [simhash.enough_segments(n, 4) for n in (0, 10 ** 6, 10 ** 9, 10 ** 11)] == [6, 6, 7, 8]
    texts = [prose(k % 12, 40) + (" once more" if k % 5 else "") for k in range(60)]
    few, many = (sorted(map(tuple, simhash.near_duplicates(docs(spark, texts), segments=n).collect())) for n in (None, 8))
    assert few == many and len({r[2] for r in few}) < 60


def test_gear_hash_forgets_after_64_bytes():
    a, b = (np.frombuffer(x, np.uint8) for x in (b"x" * 80 + bytes(range(70)), b"y" * 5 + bytes(range(70))))
    assert chunk_dedup.gear_hashes(a)[-1] == chunk_dedup.gear_hashes(b)[-1]


def test_line_runs_keep_the_first_copy(spark):
    long, short = prose(9, 60), "a few words"
    several = "\n".join(prose(s, 15) for s in range(10, 15))
    texts = [f"{short}\n{long}\n{prose(20, 30)}", f"{prose(21, 30)}\n\n {long}\n{short}", f"{several}\nend",
             f"start\n{several}\n{several}", long, None, "", f"{prose(22, 30)}\n{short}"]
    frame = docs(spark, texts)
    got = {r.doc_id: r.text for r in cut_documents(frame, line_dedup.repeated_runs(frame)).collect()}
    assert got[0] == texts[0] and got[2] == texts[2] and got[7] == texts[7]
    assert got[1] == f"{prose(21, 30)}\n\n{short}" and 4 not in got  # a mere copy goes whole
    assert got[3] == "start\n" and got[5] == got[6] == ""


def lines_left_by_brute_force(texts, least):
    """Lines outside every run of at least ``least`` words that starts at an earlier place too."""
    seen, out = set(), []
    for text in texts:
        lines = [line for line in text.split("\n") if line.strip()]
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if sum(len(line.split()) for line in run) >= least:
                    if run in seen:
                        gone.update(range(a, b))
                    seen.add(run)
        out.append([line for i, line in enumerate(lines) if i not in gone])
    return out


def test_line_runs_equal_brute_force(spark):
    """Runs whose parts occur alone in still earlier documents are found whole."""
    r = random.Random(5)
    pool = [prose(100 + k, r.choice((2, 5, 9, 14, 30, 60))) for k in range(14)]
    texts = ["\n".join(pool[(start + i) % 14] for i in range(r.randint(1, 9)))
             for start in r.choices(range(14), k=60)] + ["\n".join([pool[0]] * 90)]
    frame = docs(spark, texts)
    got = {x.doc_id: x.kept.decode() for x in cut_text(frame, line_dedup.repeated_runs(frame)).collect()}
    assert [[x for x in got[i].split("\n") if x] for i in range(len(texts))] == lines_left_by_brute_force(texts, 50)


@pytest.mark.parametrize("block", [embedding_dedup.BLOCK, 3])
def test_vector_links_equal_brute_force(spark, block):
    r = np.random.default_rng(3)
    centres = r.standard_normal((4, 16))
    rows = [(i, (centres[i % 4] + 0.12 * r.standard_normal(16)).tolist(), i % 2) for i in range(40)]
    rows += [(40, rows[0][1], 0), (41, rows[0][1], 1), (42, rows[0][1], None), (43, None, 0), (44, [0.0] * 16, 0),
             (1, rows[1][1], 1), (45, [float("nan")] + [1.0] * 15, 0), (46, [], 0), (47, [1.0, 2.0], 0), (48, [None, 1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in embedding_dedup.near_vectors(frame, recall=0.999999, block=block).collect()}
    good = [(i, np.array(e), k) for i, e, k in rows[:42]]
    links = [(i, j) for i, a, k in good for j, b, m in good
             if j < i and k == m and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93]
    want, count = roots(links, range(49)), {i: sum(i in link for link in links) for i in range(49)}
    assert got == {i: (count[i], want[i], want[i] == i) for i in range(49)}
