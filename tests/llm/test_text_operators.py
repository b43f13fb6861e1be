"""Each text operator on small rows made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from pyspark.sql import functions as F

from keeltrail.llm import byte_bpe, decontaminate, fingerprints, license_scan, main_text, markov_lm, near_duplicates, token_ledger, toxicity, url_rules
from keeltrail.session import fresh_dir

DOCS = "doc_id long, text string, lang string, source string, key string, words string"


def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", "x", None) for i, t in enumerate(texts)], DOCS)


def prose(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeinorstu", k=draw.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_longest_url_rule_wins(spark):
    rows = [(1, "https://a.Example.org/es/x"), (2, "http://example.org?q"), (3, None), (4, "no scheme"), (5, "http://x.com/de/1#t"), (5, "http://x.com/de/1#t"), (6, "http://notexample.org/es/")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rules = spark.createDataFrame(url_rules.SITE_RULES, "host string, path string, verdict string")
    got = sorted((r.page_id, r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect())
    assert got == [(1, "a.example.org", "example.org/es/", "block"), (2, "example.org", None, "allow"), (3, "", None, "allow"), (4, "", None, "allow"),
                   (5, "x.com", "com/de/", "block"), (5, "x.com", "com/de/", "block"), (6, "notexample.org", "org/", "allow")]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_tokens_equal_the_tokenizer_library(spark, ranks):
    draw = random.Random(3)
    texts = [None, "", "Hello  world \n\n it's 1234 ñandú", "=" * 3000, "a" * 301, "".join(draw.choices("etaoin", k=4000)), "".join(map(chr, draw.choices(range(32, 9000), k=500)))]
    coder = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs(spark, texts), ranks), ranks).collect()
    for r in rows:
        assert r.token_ids == coder.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()
    assert byte_bpe.encode(docs(spark, texts).limit(0), ranks).count() == 0


def test_pieces_found_again_are_not_contracted_again(ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_PIECES", 0)
    coder, text = byte_bpe._Encoder(ranks), "xqzvw kjhgf " + "qj" * 80
    first = coder.encode([text, ""])
    monkeypatch.setattr(coder, "_contract", None)  # would fail if called
    assert coder.encode([text, ""]) == first


def test_benchmark_words_match_a_plain_search(spark):
    item, short = prose(1, 30), ["zz", "qq", "xx"]
    texts = [" ".join(prose(2, 40) + item[5:15] + prose(3, 20)), " ".join(item[:9]), " ".join(["a", *short, "B"]), None, "", "?!", " ".join(item * 2), "a " * 500]
    items = spark.createDataFrame([(1, " ".join(item).upper()), (2, " ".join(short)), (3, None), (4, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.benchmark_overlap(docs(spark, texts), items).collect()}
    assert got == {0: (70, 10, ["1", "4"]), 1: (9, 0, []), 2: (5, 3, ["2"]), 3: (0, 0, []), 4: (0, 0, []), 5: (0, 0, []), 6: (60, 60, ["1", "4"]), 7: (500, 0, [])}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs(spark, texts), items).collect()) == [1, 3, 4, 5, 7]


def test_fingerprints_ignore_order_and_take_edits():
    a, b, c = (" ".join(prose(i, 60)) for i in range(3))
    whole = fingerprints.fingerprint(f"{a}\n{b}\n{c}")
    assert np.array_equal(whole, fingerprints.fingerprint(f"{c}\n{a}\n{b}"))
    assert np.array_equal(whole - fingerprints.fingerprint(b), fingerprints.fingerprint(f"{a}\n{c}"))
    assert fingerprints.likeness(whole, fingerprints.fingerprint(f"{a}\n{b}")) > 0.6 > 0.3 > fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    assert np.array_equal(fingerprints.fingerprint(None), fingerprints.fingerprint(""))


def test_each_document_is_compared_with_its_next_one(spark):
    texts = [" ".join(prose(i, 40)) for i in range(200)] + [None, "ñandú 𝔘 x y", ""]
    full = [t or "" for t in texts]
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs(spark, texts)).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(full):
        following, cut = full[(i + 1) % len(full)], len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for got, want in ((rows[i].fingerprint, text), (rows[i].edited_fingerprint, edited)):
            assert got == fingerprints.fingerprint(want).tobytes().hex()
        assert rows[i].near_next == fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(following))
    assert fingerprints.compare_with_next(docs(spark, texts).limit(0)).count() == 0


def test_components_match_all_pairs(spark):
    draw, texts = random.Random(4), [None, "", "one", "one", "ONE  ", "a b c d e f", "a b c d e f g"]
    for family in range(4):
        base = prose(family + 10, 80)
        for _ in range(12):
            copy = list(base)
            for at in draw.sample(range(80), draw.randint(0, 3)):
                copy[at] = "changed%d" % draw.randint(0, 9)
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_components(docs(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    assert near_duplicates.drop_near_duplicates(docs(spark, texts)).count() == len(set(root))


def test_repeated_ids_keep_their_different_texts(spark):
    a, b = " ".join(prose(1, 30)), " ".join(prose(2, 30))
    table = spark.createDataFrame([(1, a), (1, b), (1, b), (2, a), (3, b)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.drop_near_duplicates(table).collect())) == sorted([(1, a), (1, b)])


def test_ledger_applies_each_batch_once(spark, ranks):
    old = token_ledger.count_tokens(docs(spark, ["hello world", None]), ranks, "v1")
    new = token_ledger.count_tokens(docs(spark, ["hello"]), ranks, "v1")
    ledger = token_ledger.TokenLedger(spark, fresh_dir(spark, "ledger-test"))
    assert ledger.totals().count() == 0
    assert ledger.commit("a", token_ledger.signed_changes(None, old)) and not ledger.commit("a", token_ledger.signed_changes(None, old))
    assert [(r.documents, r.tokens) for r in ledger.totals().collect()] == [(2, 2)]
    ledger.commit("b", token_ledger.signed_changes(old, new))
    assert [(r.documents, r.tokens) for r in ledger.totals().collect()] == [(1, 1)]


def test_disguised_words_are_restored_and_scored(spark):
    # Insults and disguises are made up for the test.
    texts = [" ".join(prose(i, 30) + (["moron", "idiot"] if i % 3 == 0 else [])) for i in range(150)]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(table, labels)
    odd = docs(spark, ["you m0r0n", "such a moooooron!", "you m o r o n", "a kind word", None, ""])
    got = [r.toxicity for r in toxicity.score_toxicity(odd, model).orderBy("doc_id").collect()]
    assert min(got[:3]) > 0.5 > max(got[3:])


def test_insults_across_spaces_edges_and_long_runs_are_found(spark):
    # Insults and disguises are made up for the test.
    texts = [" ".join(prose(i, 30) + [[], ["moron"], ["stupid"]][i % 3]) for i in range(150)]
    model = toxicity.train_toxicity(docs(spark, texts), spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, toxic int"))
    hidden = ["you mor on", "y o u m o r o n", "$tupid", "m 0 r 0 n", ",".join([*prose(500, 40), "moron", *prose(501, 40)]), "x" + "-m-0-r-0-n" * 30]
    clean = ["a kind, word! or on", "mo tor on it", "=" * 3000]
    got = [r.toxicity for r in toxicity.score_toxicity(docs(spark, hidden + clean), model).orderBy("doc_id").collect()]
    assert min(got[:len(hidden)]) > 0.5 > max(got[len(hidden):]), got


def test_texts_without_label_are_dropped_before_the_join(spark):
    ids = [-7, 0, 2**40, *range(10, 4000, 40)]
    table = spark.createDataFrame([(i, "a") for i in [None, *ids, *ids, *range(5000, 9000)]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in ids], "doc_id long, toxic int")
    left = [r.doc_id for r in toxicity.maybe_labelled(table, labels).collect()]
    assert sorted(i for i in left if i in ids) == sorted(ids * 2) and len(left) < 2 * len(ids) + 10


def test_every_labelled_text_counts(spark):
    """Few made-up insults among many texts, wherever their ids fall."""
    ids = [r.id for r in spark.range(9000).orderBy(F.xxhash64("id"), "id").collect()]
    toxic = set(ids[-20:])
    table = spark.createDataFrame([(i, "you moron" if i in toxic else "good day") for i in ids], "doc_id long, text string")
    model = toxicity.train_toxicity(table, spark.createDataFrame([(i, int(i in toxic)) for i in ids], "doc_id long, toxic int"))
    scores = [r.toxicity for r in toxicity.score_toxicity(docs(spark, ["what a moron", "good day"]), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1]


def test_license_notice_is_found_inside_text():
    notice = license_scan.words(license_scan.TEMPLATES["BSD"])
    text = prose(1, 50) + notice[:8] + ["oddly"] + notice[8:] + prose(2, 50)
    (first, end, share), = license_scan.notices(text, notice)
    assert (first, end, share) == (50, 51 + len(notice), 1.0)
    assert len(list(license_scan.notices(text * 2, notice))) == 2 and not list(license_scan.notices([], notice))


def found_licenses(spark, texts):
    got = [[] for _ in texts]
    for r in license_scan.scan_licenses(docs(spark, texts)).orderBy("doc_id", "first_word").collect():
        got[r.doc_id].append(r.license)
    return got


def test_each_license_line_and_whole_text_is_named(spark):
    lines = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0", "All rights reserved.": "reserved", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT notice", "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Released under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "Distributed under the AGPLv3": "AGPL-3.0", "SPDX-License-Identifier: MPL-2.0": "MPL-2.0", "Released under the ISC License": "ISC",
    }
    texts = [" ".join([*prose(1, 30), line, *prose(2, 30)]) for line in lines]
    assert found_licenses(spark, texts) == [[name] for name in lines.values()]
    whole = {f.name.removesuffix(".txt"): f.read_text() for f in (license_scan.files("keeltrail.llm") / "licenses").iterdir()}
    assert len(whole) >= 15 and found_licenses(spark, [" ".join([*prose(1, 30), text, *prose(2, 30)]) for text in whole.values()]) == [[name] for name in whole]


def test_license_name_and_version_must_match(spark):
    lines = {
        "Released under the BSD License.": ["BSD"], "Licensed under CC BY 3.0.": ["CC-BY-3.0"], "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"], "Released under the Foo License.": [], "Licensed under CC BY 4.0. Licensed under CC BY 3.0.": ["CC-BY-4.0", "CC-BY-3.0"],
    }
    assert found_licenses(spark, list(lines)) == list(lines.values())


def test_forward_recursion_sums_all_paths():
    draw = np.random.default_rng(1)
    start, move, emit = markov_lm._normal(draw.random(markov_lm.STATES * (1 + markov_lm.STATES + markov_lm.CLASSES)))
    seen = [np.array([3, 9, 4]), np.array([7])]
    brute = [np.log(((((start * emit[3]) @ move) * emit[9]) @ move * emit[4]).sum()), np.log((start * emit[7]).sum())]
    assert np.allclose(markov_lm.log_likelihoods(seen, start, move, emit), brute)
    assert markov_lm.expected_counts(seen, start, move, emit).sum() == pytest.approx(2 + 2 + 4)


def test_article_blocks_are_kept(spark):
    page = "<html><body><nav><ul><li>Home {0}</li></ul></nav><article><h1>T {0}</h1><p>Some &amp; <b>text</b>\n {0}<p>more {0}</article><div class='comments'><p>first! {0}</p></div><footer>end</footer>"
    rows = [(i, page.format(" ".join(prose(i, 9)))) for i in range(60)] + [(60, None), (61, ""), (62, "<nav>x</nav>")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    for i in range(60):
        w = " ".join(prose(i, 9))
        assert got[i] == f"T {w}\nSome & text {w}\nmore {w}"
    assert got[60] == got[61] == got[62] == ""


def test_images_do_not_break_a_paragraph():
    page = "<p>one <img src=x> two <picture><source srcset=y><img src=y></picture>three</p><p>four</p>"
    assert [t for _, t in main_text.blocks(page)] == ["one two three", "four"]
