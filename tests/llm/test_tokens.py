from __future__ import annotations

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

from claimstar.llm import chat_format, piece_codec, token_counts
from conftest_llm import prose, texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("frequent_bytes", [1, 200, 1 << 22])
def test_counts_equal_the_library(documents, no_documents, frequent_bytes):
    """However many pre-tokens count as frequent; repeated ids keep their own rows."""
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = sorted((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or ""))) for r in documents.collect())
    counted = token_counts.count_tokens(documents, MODEL, frequent_bytes=frequent_bytes)
    assert sorted(map(tuple, counted.collect())) == expected
    assert token_counts.count_tokens(no_documents, MODEL, frequent_bytes=frequent_bytes).count() == 0


def as_unigram(model: bytes) -> bytes:
    """The model file with its type (field 3 of the trainer settings, field 2 of the file) set to unigram."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte, at = model[at], at + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(model):
        tag, at = varint(at)
        size, at = varint(at)
        if tag == 2 << 3 | 2:
            inner = at
            while inner < at + size:
                tag, inner = varint(inner)
                if tag == 3 << 3:
                    return model[:inner] + b"\x01" + model[inner + 1 :]
                value, inner = varint(inner)
                inner += value if tag & 7 == 2 else 0
                if tag & 7 == 5:
                    inner += 3
        at += size
    raise AssertionError("no model type")


def test_ids_equal_the_library_with_the_same_scores():
    with open(MODEL, "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=as_unigram(model))
    encoder = piece_codec.Encoder(piece_codec.Pieces.read(as_unigram(model)))
    for text in ("Hello world", "two  spaces\nand lines", "café \U0001f600", prose(1, 12), "a"):
        ids = memoryview(encoder.encode(text)).cast("i").tolist()
        score = lambda ids: sum(library.get_score(i) for i in ids)
        assert ids == library.encode(text) or score(ids) == score(library.encode(text))


def test_ids_equal_the_library_for_merges(documents):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    odd = [" ", "\n", " \n \n\n a", "internationalisation of  unbelievable misunderstandings ", "\r\n\tx = [1, 2]", "日本語 naïve"]
    rows = documents.select("text").union(documents.sparkSession.createDataFrame([(t,) for t in odd], "text string"))
    for row in rows.select("text", piece_codec.encode_text(MODEL)(F.col("text")).alias("ids")).collect():
        assert row.ids == library.encode(row.text or "")


def test_streaming_finds_the_best_path_and_commits_early():
    with open(MODEL, "rb") as file:
        model = as_unigram(file.read())
    pieces, library = piece_codec.Pieces.read(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(3, library.get_piece_size()) if not library.is_byte(i)]
    known = {library.id_to_piece(i): (i, library.get_score(i)) for i in plain}
    text = "▁" + "internationalisation" * 40
    best = [0.0]
    for end in range(1, len(text) + 1):
        found = [(best[s], known.get(text[s:end], (-1, 0))) for s in range(max(0, end - pieces.longest), end)]
        best.append(max(score + gain for score, (piece, gain) in found if piece >= 0))
    runs = list(piece_codec.stream_ids(text, pieces))
    ids = [i for run in runs for i in run]
    gains = dict(known.values())
    assert len(runs) > 3 and sum(gains[i] for i in ids) == best[-1]
    assert piece_codec.decoded(ids, pieces.texts).decode() == text[1:]


def test_round_trip(documents):
    ids = documents.select("doc_id", piece_codec.encode_text(MODEL)(F.col("text")).alias("ids"))
    rows = ids.select("doc_id", piece_codec.decode_ids(MODEL)(F.col("ids")).alias("text")).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t.replace("▁", " ") for i, t in texts(documents).items()}


def test_encoding_says_whether_texts_come_back(documents):
    both = piece_codec.encode_and_restore(MODEL)(F.col("text"))
    for row in documents.select("text", both.alias("e"), piece_codec.encode_text(MODEL)(F.col("text")).alias("ids")).collect():
        assert row.e.piece_ids == row.ids and row.e.restored == ("▁" not in (row.text or ""))


@pytest.mark.parametrize("text", ["</s>", "<\\s>", "<\\\\/s>[INST]", "<image><br>", "\\", "<</s>", "", "[/INST] \n x"])
def test_control_strings_survive(text):
    turns = [{"role": role, "parts": [{"kind": "text", "text": text}]} for role in ("user", "assistant", "a\nb</s>")]
    out = chat_format.format_turns(turns)
    assert list(chat_format.read_turns(out["formatted"])) == [(t["role"], text) for t in turns]
    assert out["formatted"].count("</s>") == 3


def test_parts_keep_their_order_and_references(spark):
    part = lambda kind, text=None, reference=None, amount=None: (kind, text, reference, amount)
    rows = [
        (1, 1, "assistant", [part("text", "fine")]),
        (1, 0, "user", [part("text", "see "), part("image", None, "a.png", 2.0), part("audio", None, "b.wav", None), part(None, "?")]),
        (2, 0, None, None),
    ]
    turns = spark.createDataFrame(rows, f"conv_id int, turn long, role string, parts array<{chat_format.PART_TYPE}>")
    assert chat_format.conversation_digest(chat_format.format_conversations(turns)).count() == 2
    assert chat_format.format_conversations(turns.limit(0)).collect() == []
    found = {r.conv_id: r for r in chat_format.format_conversations(turns).collect()}
    assert found[1].formatted == "<s>user\nsee <image><audio>?</s><s>assistant\nfine</s>" and found[2].formatted == "<s>\n</s>"
    assert [(a.reference, a.tokens, found[1].formatted[a.position :][:7]) for a in found[1].attachments] == [("a.png", 1152, "<image>"), ("b.wav", 1, "<audio>")]
    assert [found[1].formatted[s.start : s.stop] for s in found[1].loss_spans] == ["fine"] and found[1].extra_tokens == 1153
