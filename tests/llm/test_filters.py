"""Language, URL and secret filters, chats and search.  All texts, URLs, turns and credentials are made up."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from adtrail.llm import chat, language, secret_scan, topk, url_filter

WORDS = {
    "en": "the of and to in was that with for is on as his they at be this have from or had".split(),
    "de": "der die und zu den das nicht von sie ist des sich mit dem dass er es ein ich auf".split(),
}


def test_languages_are_told_apart_on_rows_held_out(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=30)), lang) for i in range(300) for lang in [rng.choice(["en", "de"])]]
    odd = [(900, None, "en"), (901, "", None), (902, "12 %", "de"), (903, "the " * 20000, None), (None, "und die", "de"), (3, "und die", None)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    got = language.with_language(documents).collect()
    unseen = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 900 and r.lang]
    assert len(got) == 306 and len(unseen) > 30
    assert np.mean([r.lang == r.lang_pred for r in unseen]) > 0.95
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {900, 901, 902}
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in language.with_language(documents.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_texts_that_begin_with_a_long_table_teach_their_language(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS["en"], k=30)), "en") for i in range(40)]
    rows += [(i, "12 % " * 1000 + " ".join(rng.choices(WORDS["de"], k=60)), "de") for i in range(40, 60)]
    rows += [(100, " ".join(WORDS["de"]), None), (101, " ".join(WORDS["en"]), None)]
    got = {r.doc_id: r.lang_pred for r in language.with_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert got[100] == "de" and got[101] == "en"
    assert language.build_model({"en": b"the", "de": b""}).languages == ["en"]


def test_documents_stay_without_any_language_label(spark):
    rows = [(1, "the red fox", None), (2, None, None), (3, "12 %", None), (4, "der Fuchs", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.known_languages(spark, documents, "").collect()
    assert sorted((r.doc_id, r.lang) for r in got) == [(1, None), (4, None)]


def test_url_parts_rules_and_verdicts(spark):
    urls = {
        "HTTP://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://notexample.net/de/1": ("notexample.net", "/de/1", "net/", "block"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "x://b.org/fr/a://c": ("b.org", "/fr/a://c", "org/fr/", "allow"),
        "http://a.net?x=/": ("a.net", "", None, None),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "h") for u in urls] * 2, "url string, host string")
    got = url_filter.judge_urls(rows).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        host, path, rule, verdict = urls[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None
    assert url_filter.judge_urls(rows.limit(0)).count() == 0


def test_url_model_follows_the_rejected(spark):
    rng = random.Random(6)
    name = lambda letters: "".join(rng.choices(letters, k=8))
    rows = [(f"http://{name('abcde')}.net/{name('abcde')}",) for _ in range(200)]
    rows += [(f"http://{name('vwxyz')}.org/fr/{name('vwxyz')}",) for _ in range(200)]
    rows += [("http://abcdeabc.info/edcba",), ("http://zyxwvzyx.info/vwxyz",)]
    got = {r.url: r.verdict for r in url_filter.judge_urls(spark.createDataFrame(rows, "url string")).collect()}
    assert got["http://abcdeabc.info/edcba"] == "block" and got["http://zyxwvzyx.info/vwxyz"] == "allow"


def test_url_examples_tell_pages_of_one_host_apart(spark):
    rng = random.Random(7)
    name = lambda letters: "".join(rng.choices(letters, k=12))
    examples = [(f"http://site.info/{name(letters)}", bad) for letters, bad in (("abcde", False), ("vwxyz", True)) for _ in range(200)]
    examples = spark.createDataFrame([*examples, (None, True), ("http://site.info/a", None)], "url string, rejected boolean")
    pages = spark.createDataFrame([("http://site.info/edcbaabc",), ("http://site.info/zyxwvvwx",), ("http://example.net/en/zyxwv",)], "url string")
    assert [r.verdict for r in url_filter.judge_urls(pages, examples=examples).collect()] == ["allow", "block", "allow"]


def test_secrets_and_linked_parts(spark):
    texts = [
        'é😀 user = "bob" password: abc url https://x.y/z token=secret=abcdefghij TOKEN:token:abcdefgh1',
        None, "", "user = bob visits https://a.b/c", "AKIA" + "B" * 12 + " " + "a" * 40, "api_Key='12345678'", "pasſword=abcdefgh9", "z" * 30000,
    ]
    found = secret_scan.with_secrets(spark.createDataFrame([(t, 1) for t in texts], "text string, base int"))
    got = {r[0]: r[1:] for r in found.select("text", secret_scan.as_text(F.col("base")), secret_scan.as_text(F.col("secrets")), secret_scan.redacted(F.col("text"), F.col("secrets"))).collect()}
    pattern = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for text in texts[:1] + texts[5:]:
        assert got[text][0] == ",".join(f"assign:{m.start()}:{m.end()}" for m in pattern.finditer(text) if len(m[2]) >= 8)
    assert got[texts[0]][1].startswith("login:3:14,short:16:29,endpoint:34:47,assign:48:71")
    assert got[texts[3]] == ("", "", texts[3]) and got[None] == ("", "", None)
    assert got[texts[4]] == ("access:0:16,hex:17:57", "access:0:16,hex:17:57", "[SECRET] [SECRET]")


def test_parts_are_linked_as_by_comparing_all(spark):
    rng = random.Random(11)
    bits = ["user=ann ", "pin ", "token=abc ", "secret=abcdefgh1 ", "ftp://host/x ", "w" * 60 + " ", "w" * 190 + " "]
    texts = ["".join(rng.choices(bits, [1, 1, 1, 1, 1, 3, 3], k=rng.randrange(1, 40))) for _ in range(300)]
    kinds = [("login", r"user=\w+"), ("short", r"token=\w+"), ("assign", r"secret=\w+"), ("endpoint", r"ftp://\S+")]
    found = secret_scan.with_secrets(spark.createDataFrame([(t,) for t in texts], "text string"))
    for r in found.select("text", secret_scan.as_text(F.col("secrets")).alias("spans")).collect():
        spans = sorted((m.start(), m.end(), kind) for kind, pattern in kinds for m in re.finditer(pattern, r.text))
        partners = {"assign": None, "login": ("assign", "short"), "endpoint": ("assign", "short"), "short": ("login", "endpoint")}
        near = lambda a, b: b[0] - a[1] <= secret_scan.SCOPE_CHARS and a[0] - b[1] <= secret_scan.SCOPE_CHARS
        want = [s for s in spans if s[2] == "assign" or any(o[2] in partners[s[2]] and near(s, o) for o in spans)]
        assert r.spans == ",".join(f"{kind}:{start}:{end}" for start, end, kind in want)


def test_chat_texts_come_back_whatever_they_hold():
    template, rng = chat.Template(), random.Random(8)
    bits = ["<|im_start|>", "<|im_end|>", "\n", "\\", "<", "<\\|im_end|>", "</s>", "[INST]", "[", "a", "<\\\\s>", "<\\s>"]
    for _ in range(5000):
        role, text = "".join(rng.choices(bits, k=rng.randrange(4))), "".join(rng.choices(bits, k=rng.randrange(9)))
        formatted = "".join(part for part, _ in template.segments(role, text))
        assert template.read_turn(formatted) == (role, text) and formatted.count("<|im_end|>") == 1


def test_conversations(spark):
    turns = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, "assistant", None), (2, 0, "assistant", None), (3, 5, None, "x"), (None, 0, "user", "q")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("position", F.lit("x"))
    got = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
    assert {k: (r.n_turns, r.loss_chars, r.in_order) for k, r in got.items()} == {
        1: (2, 1, True), 2: (2, 0, False), 3: (1, 0, False), None: (1, 0, True),
    }
    assert chat.conversation_digests(rows.limit(0)).count() == 0


def test_top_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_VECTORS", 100)
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 6)).round(2)
    vectors[100:220] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (500, None), (550, [1.0, None] * 3), (600, [float("nan")] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_matches(frame.select("vec_id", topk.quantised(F.col("embedding")).alias("vector")), F.col("vec_id") % 50 == 0)
    whole = np.floor(256 * vectors).astype(int)
    want = set()
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert set(map(tuple, found.collect())) == want
    assert topk.top_matches(frame.limit(0).select("vec_id", topk.quantised(F.col("embedding")).alias("vector")), F.col("vec_id") % 50 == 0).count() == 0
