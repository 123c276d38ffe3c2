"""Whole-document operators against brute force: exact copies, rearranged texts and resampling."""

import hashlib
import math
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradeflow.llm import exact_dedup, fill_in_middle, resampling
from tradeflow.session import run_folder

#: Extra columns whose names the operators use themselves.
DOC = "doc_id bigint, text string, digest int, own string, form string, place int"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", None, 1) for i, t in rows], DOC)


def copies_by_brute_force(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return sorted((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)


COPIES = [(5, "a b"), (1, "ab"), (9, "a\tb"), (2, None), (3, ""), (4, " \r\n"), (7, "a b"), (8, "ba"), (6, "é " * 9),
          (10, "é" * 9), (11, "x" * 300_000), (12, "x" * 300_000 + "\x0b"), (13, "a\x1fb"), (1, "ab"), (14, "abc")]


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda body: F.encode(F.substring(body, 1, 1), "utf-8")])
def test_copies_equal_brute_force_even_if_digests_clash(spark, digest):
    folder = run_folder(spark, "test-exact")
    docs(spark, COPIES).repartition(3).write.parquet(f"{folder}/docs")
    got = exact_dedup.exact_duplicates(spark, f"{folder}/docs", f"{folder}/index", digest).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == copies_by_brute_force(COPIES)
    assert sum(r.kept for r in got) == len({re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in COPIES})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_index_remembers_texts_between_runs(spark):
    folder = run_folder(spark, "test-exact")
    docs(spark, COPIES[:6]).write.parquet(f"{folder}/docs")
    exact_dedup.take_in(spark, f"{folder}/docs", f"{folder}/index")
    docs(spark, COPIES[6:]).write.mode("append").parquet(f"{folder}/docs")
    got = exact_dedup.exact_duplicates(spark, f"{folder}/docs", f"{folder}/index").collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == copies_by_brute_force(COPIES)


def test_no_documents_have_no_copies(spark):
    folder = run_folder(spark, "test-exact")
    docs(spark, []).write.parquet(f"{folder}/docs")
    assert exact_dedup.exact_duplicates(spark, f"{folder}/docs", f"{folder}/index").count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab<>PSMé漢\U0001f600\n", max_size=20), st.integers(0, 20), st.integers(0, 20),
       st.sampled_from(["psm", "spm"]))
def test_rearranged_text_is_restored(text, a, b, form):
    if any(s.decode() in text for s in fill_in_middle.SENTINELS):
        return
    first, second = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    output = fill_in_middle.rearrange(text, first, second, form)
    want = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    assert output.decode() == want and fill_in_middle.restore(output, form).decode() == text


def test_rearranging_documents(spark):
    rows = [(i, "é漢 word\n" * (i % 40)) for i in range(400)] + [(400, None), (401, "has <S> inside"), (402, "z" * 500_000),
                                                             (402, "z" * 500_000)]
    done = fill_in_middle.rearranged(docs(spark, rows))
    got = {r.doc_id: r for r in done.collect()}
    back = {r.doc_id: r.text for r in fill_in_middle.restored(done).collect()}
    assert back == {i: t or "" for i, t in rows} and done.count() == len(rows)
    for i, text in rows:
        h = hashlib.sha256(f"1:{i}".encode()).hexdigest()
        a, b, c, d = (int(h[k:k + 8], 16) for k in (0, 8, 16, 24))
        n = len(text or "")
        low, high = sorted((a % (n + 1), b % (n + 1)))
        form = "plain" if not n or "<S>" in text or c % 100 >= 90 else "spm" if d % 100 < 20 else "psm"
        cuts = (None, None) if form == "plain" else (low, high - low)
        assert (got[i].n, got[i].form, got[i].prefix_chars, got[i].middle_chars) == (n, form, *cuts)
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle.restored(fill_in_middle.rearranged(docs(spark, []))).count() == 0


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_brute_force(spark, longest):
    rows = [(i, " ".join(f"w{(i * k) % 37}É_x" for k in range(i % 60))) for i in range(300)]
    rows += [(300, None), (301, "?!"), (302, "Same WORD " * 3000), (7, rows[7][1]), (303, "ß2-3\x1c漢")]
    target = [(0, "w3É w5É same same"), (1, None), (2, "word w8É x")]

    def found(text):
        words = words_of(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    corpus, wanted = [b for _, t in rows for b in found(t)], [b for _, t in target for b in found(t)]

    def gain(b):
        return math.floor(1000 * math.log((wanted.count(b) + 1) * (len(corpus) + 10_000)
                                          / ((corpus.count(b) + 1) * (len(wanted) + 10_000))))

    known = {b: gain(b) for b in {*corpus}}
    want = []
    for i, text in rows:
        weight = sum(known[b] for b in found(text))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(found(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    ranked = sorted((r for r, (_, t) in zip(want, rows) if len(words_of(t)) >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(ranked[:10 * len(ranked) // 100], 1):
        r[4] = rank
    bench = spark.createDataFrame(target, "item_id bigint, text string")
    got = resampling.resampled(docs(spark, rows), bench, longest=longest).collect()
    assert sorted(map(repr, map(list, got))) == sorted(map(repr, want))


def test_resampling_nothing(spark):
    bench = spark.createDataFrame([], "item_id bigint, text string")
    assert resampling.resampled(docs(spark, []), bench).count() == 0


def test_copies_in_a_single_file(spark):
    base = data_dir("sf0.01")
    got = exact_dedup.exact_groups(spark, base)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got.collect()) == copies_by_brute_force(rows)
