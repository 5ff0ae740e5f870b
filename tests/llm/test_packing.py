"""Packed sequences hold every id once, gapless, and the mix of sources that was asked for."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimstar.llm import packing
from conftest_llm import texts

FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def sequences(rows, window):
    """Ids by sequence, after checking that each starts at 0, has no gap and is full or a power of two long."""
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        held = found[r.sequence_id]
        assert r.offset == len(held) and r.length == len(r.token_ids) // 4 > 0
        held += np.frombuffer(r.token_ids, "<u4").tolist()
    assert all(len(s) == window or len(s) < window and len(s).bit_count() == 1 for s in found.values())
    return found


def test_every_id_is_in_one_piece(documents, no_documents, tokenizer):
    rows = packing.pack_documents(documents, tokenizer, window=64, lane_windows=5).collect()
    found = sequences(rows, 64)
    whole = Tokenizer.from_file(tokenizer)
    read = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        if r.doc_id != 5:  # two rows share this id
            assert r.start == len(read[r.doc_id])
        read[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
    for i, text in texts(documents).items():
        ids = [*whole.encode(text, add_special_tokens=False).ids, 1]
        assert read[i] == ids or i == 5 and Counter(read[i]) == Counter(ids * 2)
    assert sum(map(len, found.values())) == sum(map(len, read.values()))
    assert packing.pack_documents(no_documents, tokenizer).collect() == []


@pytest.mark.parametrize("text", ["a  b\n\n c   \n d\t\te \n", "\n", " x", "x ", "a\n\n\nb", "it's  <|endoftext|> we'll", "é\x85 \x1c\x1c　z", "a <|endoftext|>", "   "])
def test_parts_of_a_text_have_the_ids_of_the_whole(text, tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        encoder = packing.TextEncoder(file.read())
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids


def test_every_window_keeps_the_shares():
    tokens = np.array([70_001, 20_500, 9_000, 499, 1, 0])
    taken = packing.fill_windows(tokens, 100)
    assert (taken >= 0).all() and (taken.sum(0) == tokens).all() and (taken.sum(1)[:1000] == 100).all()
    owed = np.cumsum(taken, 0) - np.cumsum(taken.sum(1))[:, None] * tokens / tokens.sum()
    assert np.abs(owed).max() < 2


def test_weights_hold_until_a_source_runs_out():
    layout = packing.Layout([6000, 1000, 500], [3.0, 1.0, 0.0], 100, 7)
    by_sequence = defaultdict(Counter)
    for queue, total in enumerate([6000, 1000, 500]):
        for lengths, ids, _ in layout.place(queue, 0, total):
            for i, n in zip(ids.tolist(), lengths.tolist()):
                by_sequence[i][queue] += n
    assert sum(sum(c.values()) for c in by_sequence.values()) == 7500
    mixed = [c for c in by_sequence.values() if c[1]]
    assert all(abs(c[0] - 3 * c[1]) <= 4 for c in mixed) and not any(c[2] for c in mixed)
    assert all(c[0] == 0 for c in by_sequence.values() if c[2])  # without a weight: last
