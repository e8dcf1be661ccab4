"""Operators on small odd documents against plain-Python statements of their rules."""

import hashlib
import random
import re
from collections import Counter

import pytest

from skyledger.llm import decontamination, license_scan, line_quality, ngram_join, personal_data
from tests.llm.rows import SCHEMA, documents, odd_texts, prose


def template_texts():
    """Texts of one template with their own words in between, and cuts of one text at many lengths."""
    template, long = prose(100, 5).split(), prose(200, 6).split()
    filled = [" ".join(template[:50] + prose(n, 50 + i).split() + template[50:]) for i, n in enumerate([2, 4, 6, 8, 10, 14, 18, 22, 26, 30] * 2)]
    return filled + [" ".join(long[i % 3 : n]) for i, n in enumerate(range(60, 200, 9))]


@pytest.mark.parametrize("texts", [odd_texts(), template_texts()], ids=["odd", "template"])
def test_similar_groups_equal_all_pairs(spark, texts):
    docs = documents(spark, texts)
    sets = {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert got[2][1] == 0 and 1 < len(set(group.values())) < len(group)


def test_contamination_equals_all_windows(spark):
    passage = prose(30, 9)
    items = [("a", passage), ("b", "just four words here"), ("c", None), ("d", passage), ("e", "?!")]
    texts = [f"before {re.sub('[a-z]', lambda m: m[0].upper(), passage)} after", "So: just FOUR words, here!", passage[:20], *odd_texts(), " ".join(passage.split()[3:13])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + min(10, len(w))]), set()).add(item)
    found = decontamination.find_contamination(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()
    for r in found:
        w, hit, names = words(texts[r.doc_id]), set(), set()
        for window, own in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= own
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(w), len(hit), sorted(names), bool(hit))
    assert len(found) == len(texts) and sum(r.contaminated for r in found) == 3


def test_quality_measures(spark):
    texts = odd_texts()
    for r in line_quality.measure_quality(documents(spark, texts)).collect():
        t = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = list(zip(w, w[1:], w[2:]))
        count = Counter(runs)
        repeated = {j for i, x in enumerate(runs) if count[x] > 1 for j in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))


def test_documents_of_common_lines_are_rejected(spark):
    menu = prose(60, 4)
    texts = [f"{menu}\n{prose(5, i)}" for i in range(30)] + [f"{menu}\n{prose(200, 100 + i)}" for i in range(30)]
    rows = [(i, t, "en", "one host", None, None) for i, t in enumerate(texts)]
    kept = {r.doc_id for r in line_quality.measure_quality(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == set(range(30, 60))


def test_common_lines_are_removed(spark):
    menu, news = prose(12, 4), "Read more: 10 news"
    texts = [f"{menu}\n\n{prose(48 if i < 10 else 70, i)}\n{news}\n{menu}\n" for i in range(20)] + [f"{news}\n{'again and again ' * 20}\n{prose(45, 99)}", prose(60, 98), None]
    found = line_quality.measure_quality(spark.createDataFrame([(i, t, "en", "one host", None, None) for i, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    clean = [f"\n{prose(48 if i < 10 else 70, i)}\n" for i in range(20)] + [texts[20][len(news) + 1 :], *texts[21:]]
    assert [r.clean_text for r in found] == clean
    # What is left of the first ten has fewer than 50 words, though most of each is left.
    assert [r.doc_id for r in found if r.kept] == [*range(10, 20), 21]
    assert not any(r.base_failed for r in found[:20])


def test_a_passage_counts_alike_on_hosts_of_any_size(spark):
    passage = prose(60, 4)
    rows = [(i, f"{passage}\n{prose(5, i)}" if i % 1000 < 7 else prose(60, i), "en", f"host{i // 1000}", None, None) for i in [*range(400), *range(1000, 1008)]]
    rows += [(i, f"{passage}\n{prose(5, i)}", "en", "host2", None, None) for i in range(2000, 2006)]  # too few documents
    dropped = {r.doc_id for r in line_quality.measure_quality(spark.createDataFrame(rows, SCHEMA)).where("NOT kept").collect()}
    assert dropped == {*range(7), *range(1000, 1007)}


def _personal_data(text):
    rules = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for order, (kind, rule) in enumerate(rules.items()):
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else 0, "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [x for *_, x in sorted(out)]


def test_personal_data_keeps_the_certain_spans(spark):
    # Addresses and numbers made up for this test; none belongs to anyone.
    texts = ["é a.b@mail.example.com, a@b@c.de @x.y a@b", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "card 4111 1111-1111 1111 or 4111111111111112", "+1 (555) 010-9999 and +12 3", 'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"', "1" * 3000 + "@", *odd_texts()]
    docs = documents(spark, texts)
    model = personal_data.fit_span_model(docs)
    for r in personal_data.find_personal_data(docs, model).collect():
        base = _personal_data(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(",")) or not base
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x.startswith(k) for x in base) for k in ("email", "ip", "card", "phone")]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, model).collect()}
    assert masked[3].startswith("[PHONE] and") and masked[11] is None and masked[6] == texts[6]


def test_long_secrets_are_masked_whole(spark):
    # Tokens made up for this test, as long as signatures and keys on one line.
    rng = random.Random(3)
    tokens = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/") for _ in range(n)) for n in [40, 256, 257, 342, 1600] * 8]
    docs = documents(spark, [f'{prose(9, i)} token = "{t}" {prose(9, i + 1)}' for i, t in enumerate(tokens)] + [f"{prose(9, i)} commit {i:040x} {prose(9, i)}" for i in range(40)])
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, personal_data.fit_span_model(docs)).collect()}
    assert all('token = "[SECRET]"' in masked[i] for i in range(len(tokens)))


def test_changed_license_notices_are_found_once(spark):
    notice = "Released under the terms of the MIT License"
    texts = [f"é {prose(20, 1)}\nLicensed under the Apache License, Version 2.0. {prose(9, 2)}", notice, *odd_texts(), "Licensed under the GNU Public License version 3"]
    docs = documents(spark, texts)
    found = {r.doc_id: (r.license, texts[r.doc_id][r.start : r.end]) for r in license_scan.scan_licenses(docs).collect()}
    assert found == {0: ("Apache-2.0", "Licensed under the Apache License, Version 2.0"), 1: ("MIT", notice), len(texts) - 1: ("GPL-3.0", texts[-1])}


def test_the_closest_license_notice_wins(spark):
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        header.format("program", "Affero ", "3"): "AGPL-3.0", header.format("library", "Lesser ", "2.1"): "LGPL-2.1", header.format("library", "Lesser ", "3"): "LGPL-3.0",
        header.format("program", "", "2"): "GPL-2.0", header.format("program", "", "3"): "GPL-3.0",
        **{f"Licensed under CC {x} {v}": f"CC-{x}-{v}" for x in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-ND", "BY-NC-SA") for v in ("4.0", "3.0")}}
    found = license_scan.scan_licenses(documents(spark, [f"{prose(9, 1)}\n{t}\n{prose(9, 2)}" for t in texts])).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in found] == list(enumerate(texts.values()))


@pytest.mark.parametrize("run", [
    ngram_join.similar_groups, line_quality.measure_quality, license_scan.scan_licenses,
    lambda d: personal_data.find_personal_data(d, personal_data.fit_span_model(d)),
    lambda d: decontamination.find_contamination(d, d.selectExpr("doc_id AS item_id", "text"))])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
