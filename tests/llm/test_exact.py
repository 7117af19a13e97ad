"""Operators with an exact result against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arflow.llm import contamination, licenses, mixing, quality, repeats, simhash, tokens
from arflow.llm.eliasfano import EliasFano
from arflow.session import checkpoint_root

SCHEMA = "doc_id long, text string, source string, n_words string, score string"


@pytest.fixture(scope="module")
def rows():
    """Random texts, copies with few changes, exact copies, and nulls; extra columns share names with results."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices("The the a of Über x1 <b> end. $$".split(), k=rng.randint(1, 90))) for _ in range(60)]
    long = [str(rng.random())[:6] for _ in range(400)]
    texts += [" ".join(long), " ".join(long), " ".join([*long[:200], "new", *long[200:]]), " ".join(long[120:180]) + "\nx\n\nx\n"]
    texts += [None, "", " \t\n", "one", "one"]
    return [(i, t, f"s{i % 3}" if i % 7 else None, "n", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, rows):
    got = {r.doc_id: r for r in quality.judge(docs).select("doc.doc_id", "*").collect()}
    for i, text, *_ in rows:
        w = split(text)
        windows = Counter(zip(w, w[1:], w[2:], strict=False))
        hit = {k for j in range(len(w) - 2) if windows[tuple(w[j: j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in (text or "").split("\n") if split(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(hit))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert not (r.kept and r.base_failed)
    counts = [{r.doc_id: r.n_repeat_words for r in quality.measure(docs, packed_words=n).select("doc.doc_id", "n_repeat_words").collect()}
              for n in (0, 10**6)]
    assert counts[0] == counts[1]
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_near_duplicates(docs, rows):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    bits = {i: simhash.simhash(t) & (1 << 64) - 1 for i, t, *_ in rows}
    group = {i: i for i in bits}
    for _ in bits:
        group = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 2) for i in bits}
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{bits[i]:016x}", group[i]) for i in bits}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(group.values())


def test_large_shards_lose_no_link(spark):
    rng = random.Random(4)
    bits = sorted({1 << rng.randrange(40) | 1 << rng.randrange(40) | 1 << rng.randrange(40) for _ in range(150)})
    pairs = simhash.near_pairs(spark.createDataFrame([(b,) for b in bits], "bits long"), 2, most=20).collect()
    root = {b: b for b in bits}
    for _ in bits:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    near, want = {a: [b for b in bits if (a ^ b).bit_count() <= 2] for a in bits}, {b: b for b in bits}
    for _ in bits:
        want = {a: min(want[b] for b in near[a]) for a in bits}
    assert root == want and len(set(root.values())) > 1


@pytest.mark.parametrize("block", [32_000_000, 40])
def test_benchmark_quotes(spark, docs, rows, block):
    items = [("i1", " ".join(split(rows[60][1])[5:30])), ("i2", "ONE"), ("i3", None), (None, "über x1"), ("i2", "ONE")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in contamination.find_quotes(docs, bench, max_block=block).collect()}
    for i, text, *_ in rows:
        w, hit, found = contamination.words_of(text), set(), set()
        for name, item in items:
            x = contamination.words_of(item)
            n = min(13, len(x))
            windows = {tuple(x[k: k + n]) for k in range(len(x) - n + 1)} if x else set()
            at = [k for k in range(len(w) - n + 1) if tuple(w[k: k + n]) in windows]
            hit |= {k + j for k in at for j in range(n)}
            found |= {name} if at and name else set()
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(found)), i
    left = {r.doc_id for r in contamination.drop_contaminated(docs, bench).collect()}
    assert left == {i for i, r in got.items() if not (r.n_hit and 20 * r.n_hit >= r.n_words)}


def test_equal_items_are_found_as_one(spark):
    """Thousands of made-up one-word answers and a text that is full of the word."""
    items = spark.createDataFrame([(f"{i:05}", "Yes.") for i in range(10_000)] + [(None, "yes"), ("x", "no")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "yes " * 9000), (2, "maybe")], "doc_id long, text string")
    one, other = contamination.find_quotes(docs, items).orderBy("doc_id").collect()
    assert one["items"] == [f"{i:05}" for i in range(10_000)] and one.n_hit == 9000 and len(one.matches) <= 2 * 9000
    assert other["items"] == [] and other.n_hit == 0


def test_repeated_passages(docs, rows):
    width, first = 10, {}
    for i, text, *_ in rows:
        w = split(text)
        for k in range(len(w) - width + 1):
            first.setdefault(tuple(w[k: k + width]), i)
    for r in repeats.remove_repeats(docs, width).collect():
        w = split(rows[r.doc_id][1])
        gone = {k + j for k in range(len(w) - width + 1) if first[tuple(w[k: k + width])] < r.doc_id for j in range(width)}
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_token_file_round_trip(spark, docs, rows):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    for by_word in (True, False):
        path = f"{checkpoint_root(spark)}/round-trip-{by_word}"
        tokens.write_tokens(docs, path, vocabulary, by_word=by_word, block_tokens=300)
        got, start = {r.doc_id: r for r in tokens.read_documents(spark, path).collect()}, 0
        for i, text, *_ in rows:
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            start += len(ids)


def test_words_are_coded_as_in_their_text():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up words: letters that fall into letter and mark, capitals that join no mark, special tokens in both cases.
    odd = ["ÜNİVERSİTESİ.", "\u09df.", "\u0958,", "H\u0331", "J\u030c.", "<|ENDOFTEXT|>", "<|endoftext|>.", "x<|EndOfText|>y,", "The.", "x1,", "É."]
    known = tokens.WordIds(tokenizer, "<u2")
    known.learn([[x.encode() for x in odd]])
    few = tokens.WordIds(tokenizer, "<u2", limit=4)  # forgets nearly all words before each text
    for word in odd * 2:
        few.learn([[word.encode()]])
        assert few[word.encode()] == known[word.encode()] and len(few) < 9
        want = tokenizer.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(known[word.encode()], "<u2").tolist() == want, word


def test_elias_fano():
    rng = np.random.default_rng(5)
    for n, top in ((0, 0), (1, 0), (1, 10**9), (2000, 2000), (3000, 10**7)):
        values = np.sort(rng.integers(0, top + 1, n))
        coded = EliasFano.encode(values, top)
        assert (coded.values() == values).all() and all(coded.select(i) == values[i] for i in range(0, n, 37))


def test_small_shares_of_huge_corpora_can_be_drawn(spark):
    """Draws lie closer together than the share that a fixed sample is of a corpus of billions of texts."""
    draws = sorted(r[0] for r in spark.range(200_000).select(mixing.uniform(F.col("id"))).collect())
    assert min(np.diff(draws)) < 12_000 / 12e9 and 0 < draws[0] < 1e-4 and 1 - 1e-4 < draws[-1] < 1


def test_mixing_rates(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "'some text' text", "if(id % 10 = 0, null, 'big') source", "1 copy")
    out = mixing.mix(docs, size=1.5, temperature=0.0)
    n = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert out.columns == docs.columns and all(abs(n[s] - 15_000) < 600 for s in (None, "big"))
    given = mixing.mix(docs, weights={"big": 1.0}, size=2.0)
    assert given.where("source is null").count() == 0 and abs(given.count() - 40_000) < 900
    assert mixing.mix(docs.limit(0)).count() == 0


def test_token_file_keeps_the_mixed_order(spark):
    docs = spark.range(200).selectExpr("id doc_id", "'some text' text", "'s' source")
    mixed = mixing.mix(docs, size=3.0, place="place")
    path = f"{checkpoint_root(spark)}/mixed-order"
    tokens.write_tokens(mixed, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), order="place")
    got = [r.doc_id for r in tokens.read_documents(spark, path).orderBy("start").collect()]
    assert got == [r.doc_id for r in mixed.orderBy("place", "doc_id").collect()]
    assert sum(a == b for a, b in zip(got, got[1:], strict=False)) < 30 < len(got) - len(set(got))


def test_licences_are_inherited(spark):
    # Made-up files with real licence names.
    files = [("a/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/b/x.txt", "text"), ("a/b/c/LICENSE.md", "Released under the MIT License."),
             ("a/b/c/d/y.txt", None), ("z/y.txt", "text"), ("a/own.txt", "first\nLicensed under CC BY-NC 4.0."), (None, "text")]
    got = {r.path: (r.license, r.found_in) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("Apache-2.0", "a/LICENSE"), "a/b/x.txt": ("Apache-2.0", "a/LICENSE"), "a/b/c/LICENSE.md": ("MIT", "a/b/c/LICENSE.md"),
                   "a/b/c/d/y.txt": ("MIT", "a/b/c/LICENSE.md"), "z/y.txt": (None, None), "a/own.txt": ("CC-BY-NC-4.0", "a/own.txt"), None: (None, None)}


def test_whole_licence_texts(spark):
    texts = dict(licenses.license_texts())
    bsd = texts["BSD-3-Clause"]
    header = "\n".join(f"# {x}" for x in textwrap.wrap(dict(licenses.HEADERS)["GPL-2.0-or-later"], 60))
    # Made-up files with real licence texts; the terms of "own" match no licence.
    files = [("LICENSE", "Released under the MIT License."), ("bsd/LICENSE", "Copyright (c) 2020 A. Nobody\n" + bsd[bsd.index("Redistribution"):]),
             ("bsd/x.py", "x = 1"), ("gpl/COPYING", texts["GPL-2.0-only"]), ("agpl/COPYING", texts["AGPL-3.0-only"]), ("gpl/x.py", header + "\nx = 1"),
             ("own/LICENSE", "Copyright: ask the owner before any use."), ("own/x.py", "x = 1"), ("x.py", "x = 1")]
    got = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"LICENSE": "MIT", "bsd/LICENSE": "BSD-3-Clause", "bsd/x.py": "BSD-3-Clause", "gpl/COPYING": "GPL-2.0-only",
                   "agpl/COPYING": "AGPL-3.0-only", "gpl/x.py": "GPL-2.0-or-later", "own/LICENSE": None, "own/x.py": None, "x.py": "MIT"}


def test_comments_that_never_end(spark):
    header = dict(licenses.HEADERS)["Apache-2.0"]
    # Made-up files: a million characters of opened comments, and the same after and before a real header.
    files = [("a/1", "copyright " + "src/* <!-- " * 100_000), ("b/2", f"/* {header} */\n" + "src/* " * 100_000),
             ("c/3", "src/* " * 100_000 + f"\n// {header}\n")]
    got = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/1": None, "b/2": "Apache-2.0", "c/3": "Apache-2.0"}
