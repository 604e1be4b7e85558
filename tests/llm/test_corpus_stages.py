"""Texts without repeated passages keep their layout, and packed pieces hold the ids of their documents."""

from __future__ import annotations

from tokenizers import Tokenizer

from adtrail.llm import bpe, packing, substrings


def test_cut_repeats_keeps_white_space(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    code = "def f(x):\n    return x\n\n"
    rows = [(1, passage), (2, f"{code}{passage}\n\tend  of it\n"), (3, None), (4, code), (None, passage), (5, f"é {passage}")]
    got = substrings.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: passage, 2: f"{code}end  of it\n", 3: None, 4: code, None: passage, 5: "é "}


def test_sequences_hold_the_ids_of_their_documents(spark):
    library = Tokenizer.from_file(bpe.default_vocabulary())
    texts = ["one two", None, "", "word. " * 3000, "same", "same"]
    rows = [*enumerate(texts), (5, "same"), (None, "no id")]
    got = packing.training_sequences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    whole = {}
    for r in sorted(got, key=lambda r: (r.doc_id or 0, r.start)):
        assert r.length == len(r.ids) <= packing.SEQUENCE_TOKENS
        if r.doc_id not in (None, 5):
            whole.setdefault(r.doc_id, []).extend(r.ids)
    for doc_id, text in enumerate(texts[:5]):
        assert whole[doc_id] == library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    assert sum(r.doc_id == 5 for r in got) == 2 and sum(r.doc_id is None for r in got) == 1
