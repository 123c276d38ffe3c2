"""Scans, filters, archives and packing: round trips, held-out accuracy and cases worked out by hand."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import SCALES, data_dir
from tradeflow.llm import decontamination, licenses, packing, toxicity, warc
from tradeflow.llm.tokens import encoder
from tradeflow.session import run_folder


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from("abZÉéΣσİß'.,!_19 \t\n\x1c\x85 ́-漢"), max_size=40))
def test_word_by_word_encoding_equals_the_whole(text):
    path = packing.default_tokenizer()
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids if text else []
    assert np.frombuffer(encoder(path).encode([text])[0], "<u4").tolist() == want


def test_packing_places_every_token_once(spark):
    texts = [None, "", "a", "one two three. " * 900] + ["word " * n for n in range(1, 400, 7)]
    packed = packing.pack(docs(spark, texts), packing.default_tokenizer(), window=256, keep_ids=True)
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    parts: dict[int, list] = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.start)):
        parts.setdefault(r.doc_id, []).extend(whole[r.sequence_id][r.offset:r.offset + r.length].tolist())
    path = packing.default_tokenizer()
    assert parts == {i: [*np.frombuffer(encoder(path).encode([t or ""])[0], "<u4").tolist(), 2]
                     for i, t in enumerate(texts)}
    assert max(map(len, whole.values())) <= 256
    assert packing.pack(docs(spark, []), path).count() == 0


def test_least_squares_is_non_negative_and_exact_where_possible():
    r = np.random.default_rng(0)
    a, x = r.random((12, 30)), np.zeros(30)
    x[[3, 8, 21]] = 4, 1, 7
    got = packing.non_negative_least_squares(a, a @ x)
    assert (got >= 0).all() and np.allclose(a @ got, a @ x, atol=1e-3)


def test_licences_in_odd_layouts(spark):
    mit = dict(licenses.TEMPLATES[:1])["MIT"]
    texts = ["Some prose.\n" + mit.upper() + "\nMore prose here.", "released under  the MIT license!", None, "",
             "The licence of this work is unknown.", "All rights reserved.\nAll rights reserved."]
    got = sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs(spark, texts)).collect())
    assert got == [(0, "MIT"), (1, "MIT"), (5, "proprietary"), (5, "proprietary")]


def test_each_gnu_header_gets_its_own_licence():
    header = """ * This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {} Public
 * License as published by the Free Software Foundation; either
 * version {} of the License, or (at your option) any later version."""
    scan = licenses.Scanner()
    for name, *words in [("GPL-2.0", "program", "General", "2"), ("GPL-3.0", "program", "General", "3"),
                         ("LGPL-2.1", "library", "Lesser General", "2.1"), ("AGPL-3.0", "program", "Affero General", "3")]:
        assert [m["license"] for m in scan(header.format(*words))] == [name]
    assert [m["license"] for m in scan("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007")] == ["LGPL-3.0"]


def test_notices_inside_longer_sentences():
    scan = licenses.Scanner()
    for text in ("This project is released under the MIT License.", "The tool was released under\nthe MIT License in May."):
        assert [(m["license"], text[m["start"]:][:m["length"]].split()) for m in scan(text)] == [
            ("MIT", "released under the MIT License".split())]
    assert scan("Licensed under CC BY-SA 3.0.") == []


def test_short_tags_are_licences():
    scan = licenses.Scanner()
    tags = {"// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
            "/* SPDX-License-Identifier: BSD-3-Clause */": "BSD", "SPDX-License-Identifier: Other-1.0": None}
    assert {t: next((m["license"] for m in scan(t)), None) for t in tags} == tags


def closest_by_brute_force(text, templates, threshold=0.8):
    """Dice with every template of every block of lines, and of every run of words that begins and ends with a shared bigram."""
    spans = [m.span() for m in licenses.WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    lines = [(m.start(), m.end()) for m in re.finditer(r"[^\n]+", text)]
    found = []
    for name, template in templates:
        wanted = licenses.words_of(template)
        wanted = Counter(zip(wanted, wanted[1:]))

        def dice(a, b):
            run = Counter(zip(words[a:b], words[a + 1:b]))
            return 2 * (run & wanted).total() / (run.total() + wanted.total())

        shared = [i for i, b in enumerate(zip(words, words[1:])) if b in wanted]
        for a in shared:
            best, stop = max((dice(a, b + 2), b + 2) for b in shared if b >= a)
            if best >= threshold:
                found.append((-best, 1, spans[a][0], spans[stop - 1][1], name))
        for i, (start, _) in enumerate(lines):
            for _, stop in lines[i:]:
                inside = [k for k, (a, b) in enumerate(spans) if start <= a and b <= stop]
                if inside and (d := dice(inside[0], inside[-1] + 1)) >= threshold:
                    found.append((-d, 0, start, stop, name))
    kept = []
    for d, _, start, stop, name in sorted(found):
        if all(stop <= a or b <= start for a, b, _, _ in kept):
            kept.append((start, stop, name, -d))
    return sorted(kept)


def test_scan_equals_brute_force():
    r = random.Random(4)
    templates = [("A", "use copy and modify the work for any purpose"), ("B", "copy the work freely"), ("C", "use copy and sell")]
    pool = "use copy and modify the work for any purpose freely sell it".split()
    scan = licenses.Scanner(templates)
    for _ in range(300):
        text = "\n".join(" ".join(r.choices(pool, k=r.randint(1, 6)) if r.random() < 0.5 else
                                  r.choice(templates)[1].split()[:r.randint(3, 9)]) for _ in range(r.randint(1, 6)))
        assert [(m["start"], m["start"] + m["length"], m["license"], m["dice"]) for m in scan(text)] == closest_by_brute_force(
            text, templates)


def test_scan_time_follows_the_length():
    scan = licenses.Scanner()
    start = time.process_time()
    assert scan("of the software\n" * 60_000) == []
    assert len(scan("All rights reserved.\n" * 40_000)) == 40_000
    assert time.process_time() - start < 60


def test_questions_with_other_numbers_are_found_if_slots_agree(spark):
    # made-up questions
    item = "A farmer has 12 sheep and buys 5 more sheep, then sells 12 of them at the market in Leeds for 30 pounds each."
    other = item.replace("12", "40").replace("Leeds", "York")
    broken = item.replace("has 12", "has 40")
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "short one here now")], "item_id bigint, text string")
    texts = ["Intro. " + item, "Intro. " + other, "Intro. " + broken, None, "", "A farmer has nothing at all to sell today.",
             "x\nshort one here now"]
    got = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.contaminated(docs(spark, texts), bench).collect()}
    assert got == {(0, 1): True, (1, 1): False, (6, 4): True}


def leaks(spark, items, texts):
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    return {(r.doc_id, r.item_id): r.verbatim for r in decontamination.contaminated(docs(spark, texts), bench).collect()}


def test_case_alone_hides_no_question(spark):
    # made-up questions
    item = "Every week the farmer from Leeds drives 12 sheep to Harrogate and sells them there for 30 pounds each."
    other = item.replace("12", "40").replace("Leeds", "York")
    texts = [item.upper(), item.lower(), "Note: " + item.lower(), other.upper(), other.lower(), item.upper()[:30]]
    assert leaks(spark, [item], texts) == {(0, 0): True, (1, 0): True, (2, 0): True, (3, 0): False, (4, 0): False}
    assert leaks(spark, [item.upper()], [item, item.replace("12", "40")]) == {(0, 0): True, (1, 0): False}


def test_items_of_few_words_are_found_with_their_own_values(spark):
    # made-up questions
    items = ["What is 345 + 27?", "Ada Lovelace, Alan Turing, Grace Hopper"]
    texts = ["Now: what is 345+27? Think.", "What is 345 - 27?", "What is 345 + 28?", "We met Ada Lovelace, Alan Turing, Grace Hopper.",
             "We met Ada Lovelace, Alan Kay, Grace Hopper."]
    assert leaks(spark, items, texts) == {(0, 0): True, (3, 1): True}


def test_values_may_become_equal_and_one_edit_costs_its_windows_only(spark):
    # made-up questions
    item = "A baker sells 12 loaves in the morning and 5 loaves in the evening, how many loaves are sold on that day?"
    long = ("The tower has 90 steps and a bell that rings at noon. " + "Visitors walk up slowly because the stairs are narrow and "
            "dark, and the guide tells them about the storm that once took the roof. It has 90 seats below.")
    texts = [item.replace("12", "7").replace("5", "7"), long.replace("has 90 seats", "has 80 seats")]
    assert leaks(spark, [item, long], texts) == {(0, 0): False, (1, 1): False}


def test_short_questions_are_found_behind_a_label(spark):
    # made-up questions
    texts = ["Question: What is the capital city of France?", "He asked (What is the capital city of Spain?)",
             "Paris is the capital city of France."]
    assert leaks(spark, ["What is the capital city of France?"], texts) == {(0, 0): True, (1, 0): False}


def test_a_shared_instruction_alone_finds_no_question(spark):
    # made-up questions behind one instruction
    opening = "Read the following problem with care and write down the final answer as one whole number without any units at the end."
    things = ["anchor", "barrel", "candle", "drawer", "engine", "fiddle", "garden", "hammer", "island", "jacket", "kettle", "ladder"]
    items = [f"{opening} Which {a} did the old {b} keeper hide under the {a} shelf?" for a in things for b in things if a != b]
    texts = [f"{opening} Why do rivers bend on their way through flat country?", "Task. " + items[5], items[40].upper()]
    assert leaks(spark, items, texts).keys() >= {(1, 5), (2, 40)}
    assert all(doc for doc, _ in leaks(spark, items, texts))
    assert set(leaks(spark, [items[0]] * 15, [items[0]])) == {(0, i) for i in range(15)}


def test_toxicity_on_held_out_documents(spark):
    # made-up insults: stems with changing endings, among neutral filler
    r = np.random.default_rng(5)
    words = ["".join(r.choice(list("aeiounrst"), 6)) for _ in range(300)]

    def text(toxic):
        out = [" ".join(r.choice(words, 8)) for _ in range(12)]
        if toxic:
            out[3] += f" grumbl{r.choice(['er', 'ing', 'ish'])}"
        return ". ".join(out)

    rows = [(i, text(i % 4 == 0)) for i in range(900)] + [(900, None), (901, "")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(5, None)], "doc_id bigint, toxic int")
    model = toxicity.fit(frame, labels)
    got = {r.doc_id: r for r in toxicity.score(frame, model).collect()}
    assert all((got[i].score >= 0.7) == (i % 4 == 0) for i in range(600, 902) if i < 900) and got[900].score == 0
    assert all("grumbl" in rows[i][1][s.start:s.start + s.length] for i in range(600, 900) for s in got[i].sentences)
    assert toxicity.without_toxic(frame, model).count() == 902 - 225
    assert toxicity.fit(frame, labels.limit(0)).weights == {}


def test_archive_round_trip_and_selection(spark):
    pages = spark.createDataFrame([(3, "http://a/ b", "same"), (1, None, "same"), (2, "u\r\nx: y", None), (5, "u", ""),
                                   (4, "http://c", "é\r\n\r\nWARC/1.1" * 50)], "page_id bigint, url string, html string")
    folder = run_folder(spark, "test-warc")
    index = warc.write_archive(pages, folder, file_bytes=400)
    got = {r.page_id: r for r in warc.read_archive(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 5: ("revisit", 2), 4: ("response", None)}
    assert got[4].payload.decode() == "é\r\n\r\nWARC/1.1" * 50 and got[3].payload_bytes == 4
    assert got[3].payload_digest == got[1].payload_digest == warc.digest(b"same")
    assert [r.page_id for r in warc.read_archive(index.where("page_id = 4"), folder).collect()] == [4]


@pytest.mark.parametrize("scale", SCALES)
def test_pipeline_keeps_columns_and_shrinks(spark, scale):
    base = data_dir(scale)
    kept = frame = spark.read.parquet(os.path.join(base, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, base)
        assert after.columns == frame.columns
        kept = after
    assert 0 < kept.count() < frame.count()
