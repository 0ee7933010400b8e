"""The operators for training text against plain versions of the same rules, on small rows built here.

All texts, pages, labels and credentials are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from reelstats.llm import byte_bpe, divergence, dom_trees, guess_cost, license_templates, pairwise_quality, token_groups, url_templates, wavelet, winnowing
from reelstats.llm.blocks import blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n", "a", "it's 'S ''s 're", "  two  \n words\t ", "É ß 日本語 ½ 🙂", "x" * 5000, "The " * 400]


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("etaoinshr", k=pick.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, a NULL id, copies, near copies, and columns whose names operators also use."""
    base = prose(1, 120).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (3, 60, 119)]
    half = " ".join(base[:60]) + " " + prose(2, 60)
    texts = [*ODD, " ".join(base), " ".join(base).upper(), *near, half, *(prose(k, 80) for k in range(10, 30))]
    rows = [(k, t) for k, t in enumerate(texts)] + [(5, ODD[5]), (None, prose(99, 70)), (None, None)]
    return spark.createDataFrame([(i, t, "en", "made-up", len(t or ""), "clash", 7) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint, hash string, size int")


def test_tokens_equal_tiktoken_and_decode_to_the_text(docs):
    ranks = byte_bpe.vocabulary(byte_bpe.default_ranks()).ranks
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id is not null").collect()}
    for row in byte_bpe.round_trip(docs, byte_bpe.default_ranks()).where("doc_id is not null").collect():
        assert row.ids == plain.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded) == texts[row.doc_id].encode()
        assert len(row.offsets) == len(row.ids) and row.offsets == sorted(row.offsets)


def test_pieces_of_random_texts():
    pick = random.Random(3)
    texts = ["".join(pick.choice("a'strevlmd 1\n\t!é　") for _ in range(pick.randrange(50))) for _ in range(3000)]
    words = byte_bpe.vocabulary(byte_bpe.default_ranks())
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    found = [ids for block in blocks(pa.array(texts), 500) for ids in byte_bpe.encode_block(block, words).field("ids").to_pylist()]
    assert found == [plain.encode_ordinary(t) for t in texts]


def test_wavelet_matrix_lookups():
    ids = np.random.default_rng(1).integers(0, 60, 3000)
    matrix = wavelet.WaveletMatrix.build(ids)
    assert (matrix.ids() == ids).all()
    assert [matrix.access(k) for k in range(0, 3000, 97)] == ids[::97].tolist()
    assert list(matrix.places(17)) == np.flatnonzero(ids == 17).tolist()
    assert matrix.count(17, 1234) == (ids[:1234] == 17).sum() and matrix.count(999) == 0


def test_token_files_hold_every_document_in_order(spark, docs, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    wavelet.write_corpus(docs, f"{scratch_dir}/shards", path)
    rows = sorted(wavelet.read_corpus(spark, f"{scratch_dir}/shards").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda i: (i is not None, i))
    texts, start = {r.doc_id: r.text or "" for r in docs.where("doc_id is not null").collect()}, 0
    for row in rows:
        assert row.start == start
        start += row.n_tokens
        if row.doc_id is not None:
            assert np.frombuffer(row.ids, "<u4").tolist() == [*plain.encode(texts[row.doc_id], add_special_tokens=False).ids, wavelet.END_ID]


def test_random_texts_encode_as_with_the_library():
    from tokenizers import Tokenizer

    pick, path = random.Random(8), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["".join(pick.choice("aAbeéÉİıßñ.,'-1 \t\u0301日") for _ in range(pick.randrange(30))) for _ in range(3000)] + ["İ. İ, É."]
    found = []
    for block in blocks(pa.array(texts), 5000):
        ids, begins = wavelet.encode_block(block, path)
        found += [ids[a:b].tolist() for a, b in zip(begins[:-1], begins[1:])]
    assert found == [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for row in rows:
        words = re.findall("[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                label = [label[b] if x == label[a] else x for x in label]
    least = {x: min((r.doc_id for r, y in zip(rows, label) if y == x and r.doc_id is not None), default=None) for x in label}
    wanted = sorted((str(r.doc_id), len(s), str(least[x])) for r, s, x in zip(rows, sets, label))
    assert sorted((str(r.doc_id), r.size, str(r.component_id)) for r in token_groups.near_duplicates(docs).collect()) == wanted


def test_benchmark_windows_equal_a_plain_search(spark, docs):
    base = prose(1, 120).split()
    items = [(1, " ".join(base[20:50])), (1, " ".join(base[20:50])), (2, prose(12, 80)), (3, "it s"), (4, None), (5, " ".join(base[:12]) + " otherwise"), (None, base[0])]
    found = winnowing.overlap(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    cut = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    wanted = []
    for row in docs.collect():
        words, hit, those = cut(row.text), set(), set()
        for item, text in items:
            own = cut(text)
            size = min(13, len(own))
            for k in range(len(own) - size + 1) if item and size else ():
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[k : k + size]:
                        hit.update(range(at, at + size))
                        those.add(item)
        wanted.append((str(row.doc_id), len(words), len(hit), sorted(those)))
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, sorted(r["items"])) for r in found) == sorted(wanted)


def test_repeated_windows_and_distance(spark, docs):
    for row in divergence.judge(docs).where("doc_id is not null").join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = re.findall("[^\x20\x09-\x0D]+", row.text or "")
        threes = list(zip(words, words[1:], words[2:]))
        hit = {k + j for k, three in enumerate(threes) if threes.count(three) > 1 for j in range(3)}
        assert (row.n_words, row.n_repeat_words, row.word_chars) == (len(words), len(hit), sum(map(len, words)))
        assert row.kept is not None and not (row.kept and row.base_failed)
    p, q = F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(1.0))
    assert spark.range(1).select(divergence.jensen_shannon(p, q), divergence.jensen_shannon(p, p)).first()[:] == (1.0, 0.0)


def test_equal_windows_count_whatever_stands_between_their_hashes(spark):
    hashes = [5 << 40, (5 << 40) + 1, 5 << 40, 7 << 40]  # made up: the first three agree in all but the last bits
    assert spark.createDataFrame([(hashes,)], "h array<bigint>").select(divergence.covered_words(F.col("h"))).first()[0] == 5


def test_long_texts_without_common_words_are_dropped(spark):
    pick = random.Random(4)
    usual = lambda k: " ".join(pick.choice(divergence.COMMON_WORDS["en"]) if pick.random() < 0.3 else word for word in prose(k, 600).split())
    rows = [(k, usual(k), "en") for k in range(40)] + [(99, prose(99, 600), "en"), (100, prose(100, 600), None)]
    found = {r.doc_id: r for r in divergence.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert not found[99].base_failed and not found[99].kept and found[99].word_distance > divergence.MAX_WORD_DISTANCE
    assert all(r.kept for k, r in found.items() if k != 99) and found[100].word_distance is None


def test_secrets_and_their_guess_cost(spark):
    words = guess_cost.dictionary(byte_bpe.default_ranks())
    cheap = ["password", "Password1990", "qwertyuiop", "aaaaaaaaaaaaaaaa", "12345678", "19901224"]
    assert all(guess_cost.guess_cost(v, words) < guess_cost.HARD_TO_GUESS for v in cheap)
    assert guess_cost.guess_cost("x9$Kq2!vZr7#Lw", words) > guess_cost.HARD_TO_GUESS
    text = 'é passphrase: "x9$Kq2!vZr7#Lw" and token = changeme'  # made-up credentials
    found = guess_cost.secrets(text, words)
    assert [text[a:b] for _, a, b in found] == ["x9$Kq2!vZr7#Lw", "token = changeme"]
    masked = spark.createDataFrame([(text,), (None,), ("",)], "t string").select(guess_cost.mask_secrets(F.col("t"), byte_bpe.default_ranks())).collect()
    assert [r[0] for r in masked] == ["é passphrase: \"[secret]\" and [secret]", None, ""]


def test_credential_names_with_a_prefix():
    words, value = guess_cost.dictionary(byte_bpe.default_ranks()), "Kq2vZr7x9$Lw!8pQ"  # a made-up credential
    for name in ("dbPassword", "userPassword", "smtpPass", "PGPASSWORD", "DBPass", "dbpass", "userPin", "authToken", "MYSQLPWD", "db_password"):
        text = f'{name} = "{value}"'
        assert ("value", text.index(value), len(text) - 1) in guess_cost.secrets(text, words), name
        assert not [s for s in guess_cost.secrets(f'{name} = "hello"', words) if s[0] == "value"]
    assert not any(guess_cost.secrets(f'{name}: "{value}"', words) for name in ("spin", "compass", "bypass", "Hairpin"))


def test_sentences_paths_and_references_are_no_secrets():
    words = guess_cost.dictionary(byte_bpe.default_ranks())
    plain = ["Your session has expired, please sign in again", "process.env.DB_PASSWORD", "/home/user/projects/thing", "abcabcabcabcabcabc", "config.get('x')", "${DB_PASSWORD}", "os.environ['DB_PASS']"]
    made_up = ["x9$Kq2!vZr7#Lw", "aB3.xY9.kL2.pQ7", "my key is x9$Kq2!vZr7#Lw", "Zk3/Qw8x+Lm2Rt7"]  # credentials invented for this test
    assert not [v for v in plain if guess_cost.is_secret(v, words)] and all(guess_cost.is_secret(v, words) for v in made_up)
    long = "".join(random.Random(1).choices("abcdefghijkXYZ0123456789", k=300_000))
    assert guess_cost.is_secret(long, words)


def test_license_markup(spark):
    texts = ["Released under the MIT License.", "Copyright (c) 2020 Some One.\nAll rights reserved.", "licensed under the best apache license", "GNU General Public License, version 3", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select("k", license_templates.license_matches(F.col("t")).alias("m")).orderBy("k").collect()
    assert [sorted({x.label for x in r.m.matches}) for r in rows] == [["mit"], ["copyright", "reserved"], [], ["gpl", "gpl-3.0"], [], []]
    with pytest.raises(ValueError):
        license_templates.compile_template("open", "a [b")


def test_whole_license_texts_and_lone_openings(spark):
    notice = "provided that the above copyright notice and this permission notice appear in all copies"
    isc = f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, {notice}.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
        WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR
        IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal
        in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
        FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
        THE SOFTWARE."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution.
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
        LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
        GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
        LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    texts = {"isc-text": isc, "0bsd-text": isc.replace(f", {notice}", ""), "mit-text": mit, "json-text": mit.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil. THE SOFTWARE IS"),
             "bsd-text": bsd, "mit-like": mit.replace("to deal\n        in", "to deal with"), "isc-like": isc[:140], "bsd-like": bsd[:160]}
    rows = spark.createDataFrame(list(texts.items()), "label string, t string").select("label", license_templates.license_matches(F.col("t")).alias("m")).collect()
    assert {r.label: [x.label for x in r.m.matches] for r in rows} == {label: [label] for label in texts}
    assert all((r.m.matches[0].certainty == 0.5) == r.label.endswith("-like") for r in rows)


def test_url_rules_and_templates(spark):
    urls = ["HTTP://www.Example.ORG/es/1?x", "https://a.example.org/en/12", "https://a.example.org/en/2", "https://x.com/de/3#t", "https://notcom/de/3", None, "no scheme", "https://only.host", "https://y.net/de/4"]
    rows = url_templates.judge(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("www.example.org", "/es/1", "example.org/es/"), ("a.example.org", "/en/12", "example.org/en/1"), ("a.example.org", "/en/2", "org/"), ("x.com", "/de/3", "com/de/"),
        ("notcom", "/de/3", None), ("", "", None), ("", "", None), ("only.host", "", None), ("y.net", "/de/4", None)]
    assert {r.verdict for r in rows} <= {"allow", "block"} and rows[-1].verdict == "block"


@pytest.mark.parametrize("sections", [40, 60])
def test_blocked_pages_do_not_speak_for_other_sections(spark, sections):
    names = [f"section{a}{b}" for a in "abcdefgh" for b in "abcdefgh"][:sections]
    urls = [f"https://x.com/de/{k}" for k in range(60)] + [f"https://y.com/fr/{k}" for k in range(200)] + [f"https://x.com/{name}/7" for name in names]
    rows = url_templates.judge(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).where("host = 'x.com'").collect()
    assert {(r.path.startswith("/de/"), r.verdict) for r in rows} == {(True, "block"), (False, "allow")}
    assert len({r.template for r in rows}) == 2


def test_many_alike_siblings_speak_for_the_rest(spark):
    names = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    rules = [("block", "x.com", f"/user/{name}") for name in names[:40]] + [("allow", "y.com", "/")]
    urls = [f"https://x.com/user/{name}" for name in names] + [f"https://y.com/fr/{k}" for k in range(200)]
    rows = url_templates.judge(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).where("host = 'x.com'").collect()
    assert {(r.template, r.verdict) for r in rows} == {("user/*", "block")}


def test_one_more_section_changes_no_verdict(spark):
    names = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    rules = [("block", "x.com", f"/{name}") for name in names[:35]] + [("allow", "y.com", "/")]
    found = []
    for sections in (48, 49, 50, 51):
        urls = [f"https://x.com/{name}/1" for name in names[:sections]] + [f"https://y.com/fr/{k}" for k in range(200)]
        rows = url_templates.judge(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).where("host = 'x.com'").collect()
        found.append({r.path: r.verdict for r in rows})
    assert all(more[path] == verdict for less, more in zip(found, found[1:]) for path, verdict in less.items())


def test_many_rules_equal_a_plain_search(spark):
    pick = random.Random(6)
    host, path = lambda: ".".join(pick.choices(["a", "b", "com", "org"], k=pick.randrange(1, 4))), lambda: "/" + "/".join(pick.choices(["x", "y", "xy", "1"], k=pick.randrange(4)))
    rules = list({(h, p): (pick.choice(["allow", "block"]), h, p) for h, p in ((host(), path()) for _ in range(400))}.values()) + [("block", f"h{k}.net", "/") for k in range(10_000)]
    urls = [f"https://{host()}{path()}" for _ in range(500)]
    rows = url_templates.judge(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()
    for r in rows:
        fits = [(len(h + p), h + p) for _, h, p in rules[:-10_000] if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert r.rule == (max(fits)[1] if fits else None)


def test_rules_on_deep_paths_leave_their_neighbours_alone(spark):
    rules = [("block", "x.com", "/a/b/c/d/e/f/x/"), ("allow", "y.com", "/")]
    urls = [f"https://x.com/a/b/c/d/e/f/{s}/{k}" for s in "xz" for k in range(20)] + [f"https://y.com/fr/{k}" for k in range(60)]
    rows = url_templates.judge(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).where("host = 'x.com'").collect()
    assert {(r.template, r.verdict) for r in rows} == {("a/b/c/d/e/f/x/0", "block"), ("a/b/c/d/e/f/z/0", "allow")}


def test_quality_ranking_on_held_out_texts(spark):
    good, bad = [prose(k, 90) for k in range(120)], [" ".join(w + "###" for w in prose(k, 90).split()) for k in range(120, 200)]
    rows = [(k, t, int(k < 120)) for k, t in enumerate(good + bad)] + [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    ranking = pairwise_quality.learn(docs, docs.where("doc_id % 2 = 0").select("doc_id", "quality"))
    told = docs.select("doc_id", "quality", pairwise_quality.score(F.col("text"), ranking).alias("score")).collect()
    right = [(r.score >= 0.5) == bool(r.quality) for r in told if r.quality is not None and r.doc_id % 2]
    assert sum(right) >= 0.95 * len(right) and all(0 <= r.score <= 1 for r in told)


def test_page_text_leaves_the_frame_out(spark):
    text = prose(5, 40)
    page = f"""<html><body><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice"><p>{prose(6, 20)}</p></div>
        <article><h1>A &amp; B</h1><p>{text}<p>Short.</p></article><div id="comments"><div class="comment"><p>{prose(7, 30)}</p></div></div><footer>{prose(8, 9)}</footer>"""
    rows = spark.createDataFrame([(0, page), (1, None), (2, ""), (3, "<p>")], "k int, html string").select("k", dom_trees.extract_text(F.col("html"))).orderBy("k").collect()
    assert [r[1] for r in rows] == [f"A & B\n{text}\nShort.", "", "", ""]


def test_page_text_straight_in_the_body_and_hidden_elements():
    trees = dom_trees.trained()
    assert dom_trees.extract(["<body>Text<br>more text</body>", "No tags at all.", f"<html><body>{prose(5, 90)}<p>{prose(6, 40)}</p></body></html>"], trees) == [
        "Text more text", "No tags at all.", f"{prose(5, 90)}\n{prose(6, 40)}"]
    text = prose(7, 40)
    page = f"""<body><article aria-label="The hidden city"><p>{text}</p><p hidden>No</p><p style="display: none">No</p><p aria-hidden=true>No</p></article></body>"""
    assert dom_trees.extract([page], trees) == [text]


def test_apostrophes_in_attributes_and_unclosed_tags():
    trees, text = dom_trees.trained(), prose(9, 40)
    assert dom_trees.extract([f"<body><article><p class=don't>{text}</p><p title=\"a > b\">It isn't lost.</p></article>"], trees) == [f"{text}\nIt isn't lost."]
    assert [len(t) > 0 for t in dom_trees.extract(["<p>x " * 50_000, "<a href='" * 50_000 + "x"], trees)][0]


def test_a_long_benchmark_item_is_sent_in_small_pieces(spark):
    item = prose(1, 20_000)
    docs = spark.createDataFrame([(1, " ".join(item.split()[15_000:15_030])), (2, prose(2, 50))], "doc_id int, text string")
    found = winnowing.overlap(docs, spark.createDataFrame([(7, item)], "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.n_hit) for r in found) == [(1, 30), (2, 0)]


def test_empty_tables(spark, docs, scratch_dir):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id bigint, text string")
    assert token_groups.near_duplicates(none).count() == 0
    assert winnowing.overlap(none, items).count() == 0 and winnowing.overlap(docs, items).count() == docs.count()
    assert divergence.judge(none).count() == 0
    assert url_templates.judge(spark.createDataFrame([], "page_id int, url string")).count() == 0
    assert pairwise_quality.learn(none, spark.createDataFrame([], "doc_id bigint, quality int")).scores(np.zeros((1, pairwise_quality.N_FEATURES))) == 0.5
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    wavelet.write_corpus(none, f"{scratch_dir}/no-shards", path)
    assert wavelet.read_corpus(spark, f"{scratch_dir}/no-shards").count() == 0
    assert byte_bpe.round_trip(none, byte_bpe.default_ranks()).count() == 0
