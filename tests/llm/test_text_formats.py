"""Pieces, chat windows and test-set passages: exact round trips and brute force."""

from __future__ import annotations

import os
import random
import re

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from league_olap.llm import chat_windows, decontamination, sentencepiece_codec

TEXTS = ["", " ", "  a  b ", "▁x ▁", "\U0001f9ff\U0001f9ff é\0z\n\t x", "a" * 3000, "日本語 テキスト", None, "The same text.", "The same text."]


@pytest.fixture(scope="module")
def model() -> bytes:
    return sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_equal_the_library_and_cover_the_text(texts, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = sentencepiece_codec.encode(texts(list(enumerate(TEXTS))), model)
    for row in encoded.collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode(text)
        pieces = library.encode(text, return_type="proto").pieces
        mine = list(zip(row.offsets, row.offsets[1:], strict=False))
        assert [s for s in mine if s[0] < s[1]] == [(p.begin, p.end) for p in pieces if p.begin < p.end]
    for row in sentencepiece_codec.decode(encoded, model).collect():
        assert row.decoded == library.decode(library.encode(TEXTS[row.doc_id] or ""))


def test_texts_without_spaces_are_soon_forgotten(model, monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "REMEMBERED_PIECES", 1000)
    codec = sentencepiece_codec.Codec(model)
    for i in range(20):
        codec.encode(["".join(chr(0x4E00 + (i * 997 + j * 31) % 20000) for j in range(400))])
        assert len(codec.ids) < 4000


def test_character_map_equals_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    normalize = sentencepiece_codec.Normalizer(spec)
    for text in ["ｈéllo ㍿  Ⅷ  a ", "ﾊﾟ é x\t\ty", "  lead", "ｶﾞ①", " ", ""]:
        normal, source = normalize(text)
        assert normal == library.normalize(text) and len(source) == len(normal) + 1
    assert normalize("㍿ b")[1].tolist() == [0, 0, 0, 0, 0, 3, 4, 5]


def turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_windows_hold_every_turn_once_and_fit_the_budget(spark):
    r = random.Random(1)
    rows = []
    for conv in range(20):  # made-up turns, some of them control strings
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * r.randint(0, 6)
        rows += [(conv, i, role, " ".join(r.choices(["a", "<s>", "<|eot_id|>", r"<\|eot_id|>", "[/INST]", "\n", r"\\"], k=r.randint(0, 30)))) for i, role in enumerate(roles)]
    rows += [(50, 0, "system", "only"), (51, None, None, None), (51, None, None, None), (52, 1, "assistant", "long " * 200), (None, 0, "user", "x")]
    windows = chat_windows.windows(turns(spark, rows), budget=100, history=30)
    read = windows.select("*", chat_windows.read_turns(F.col("formatted")).alias("turns")).orderBy("conv_id", "window").collect()
    for conv in {row[0] for row in rows}:
        mine = [w for w in read if w.conv_id == conv]
        own = sorted(((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in rows if t[0] == conv))
        assert [tuple(t) for w in mine for t in w.turns[w.n_repeated :]] == [t[1:] for t in own]
        if own[0][1] == "system":
            assert all(w.turns[0].role == "system" for w in mine)
        assert all(w.n_tokens <= 100 or len([t for t in w.turns[w.n_repeated :] if t.role != "system"]) == 1 for w in mine)
        loss = "".join(w.formatted[s.start - 1 : s.start - 1 + s.length] for w in mine for s in w.loss_spans)
        plain = spark.range(1).select(chat_windows.unescape(F.lit(loss))).first()[0]
        assert plain == "".join(t[2] for t in own if t[1] == "assistant")
    assert max(w.n_repeated for w in read) > 1


def test_control_strings_are_escaped_reversibly(spark):
    said = [r"<s>", r"<\s>", r"<\\s>", "</s>[INST] ok [/INST]", "<|eot_id|><|eot_id|>", "<<s>", "plain"]  # made-up control strings
    rows = spark.createDataFrame([(s,) for s in said], "text string").select("text", chat_windows.escape(F.col("text")).alias("safe"))
    for row in rows.select("*", chat_windows.unescape(F.col("safe")).alias("back")).collect():
        assert row.back == row.text and not any(c in row.safe for c in chat_windows.CONTROL)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_passages_against_brute_force(spark, texts):
    r = random.Random(8)
    items = [(i, " ".join(r.choices("abcdefghijklmnop", k=n))) for i, n in enumerate([30, 12, 10, 4, 1, 0])] + [(6, None), (7, "zz yy xx"), (8, "zz yy xx")]
    item = dict(items)
    docs = [
        (1, "start " + item[0][10:50].upper() + " end"), (2, item[1] + "! " + item[1]), (3, "zz yy-xx, zz yy"), (4, " ".join(r.choices("qrstuv", k=500))),
        (5, item[0][:8]), (6, None), (7, ""), (8, item[2][:9] + "new " + item[2][10:]), (9, item[3]), (9, item[3]), (10, item[4]),
    ]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.summary(decontamination.find_passages(texts(docs), table)).collect()
    assert len(got) == len(docs)
    by_key = {row.doc_id: row for row in got}
    for key, text in docs:
        found, hit, ids = words(text), set(), set()
        for i, passage in items:
            sought = words(passage)
            size = min(10, len(sought))
            for s in range(len(sought) - size + 1 if sought else 0):
                for at in range(len(found) - size + 1):
                    if found[at : at + size] == sought[s : s + size]:
                        hit |= set(range(at, at + size))
                        ids.add(i)
        row = by_key[key]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(found), len(hit), len(ids), bool(hit))
