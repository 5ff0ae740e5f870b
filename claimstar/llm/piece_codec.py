"""SentencePiece encoding and decoding, with the ids of the model's own tokenizer.

The scores of a BPE model are the ranks of its merges. They say which neighbours
merge next and don't add up, so the library's merges are applied to each distinct
pre-token.

Under a unigram model, the encoding is the way to write a text with the largest
sum of piece scores, found by streaming Viterbi. The search reads the text once and
keeps only positions that a piece can still reach back to, plus the back-pointers
that are not yet decided: as soon as the paths of all open positions pass through
one boundary, the ids before it are final and are put out.

Characters without a piece become their UTF-8 bytes' pieces.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimstar.llm.text import text_function
from claimstar.llm.token_counts import SPACE, check_boundaries, pre_tokens

UNKNOWN_PENALTY = 10.0  # below the lowest piece score, as in the library
UNREACHED = float("-inf")


@dataclass(frozen=True)
class Pieces:
    """A model's pieces in the form that the search needs."""

    trie: dict  # by character: the next node, and the id and score of the piece that ends there (no piece: -1, minus infinity)
    singles: frozenset[str]  # characters that are pieces
    byte_ids: tuple[int, ...]
    texts: tuple[bytes, ...]  # what each id decodes to
    longest: int
    unknown_score: float
    merges: bytes | None  # the model file if its scores are merge ranks

    @classmethod
    def read(cls, model: bytes) -> "Pieces":
        # Imported here because its message classes can't be sent to tasks with this module.
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_ids, texts, plain = [0] * 256, [], []
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                value = int(piece[3:-1], 16)
                byte_ids[value] = i
                texts.append(bytes([value]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                texts.append(b"")
            else:
                texts.append(piece.replace(SPACE, " ").encode())
                plain.append((piece, i, processor.get_score(i)))
        merges = model if ModelProto.FromString(model).trainer_spec.model_type == TrainerSpec.BPE else None
        trie: dict = {}
        for piece, i, score in plain if merges is None else ():  # only the search reads it
            node = trie
            for character in piece[:-1]:
                node = node.setdefault(character, ({}, -1, UNREACHED))[0]
            node[piece[-1]] = (node.get(piece[-1], ({},))[0], i, score)
        check_boundaries([piece for piece, _, _ in plain])
        lowest = min((score for _, _, score in plain), default=0.0)
        longest = max((len(piece) for piece, _, _ in plain), default=1)
        singles = frozenset(piece for piece, _, _ in plain if len(piece) == 1)
        return cls(trie, singles, tuple(byte_ids), tuple(texts), longest, lowest - UNKNOWN_PENALTY, merges)


def stream_ids(text: str, pieces: Pieces) -> Iterator[list[int]]:
    """Ids of ``text`` (spaces written as the model writes them), in runs as they become final."""
    trie, longest, singles = pieces.trie, pieces.longest, pieces.singles
    check_every = 4 * longest
    size = len(text)
    first = 0  # text position of the first entry of the lists below
    room = min(size, check_every + longest)
    score = [0.0] + [UNREACHED] * room
    back, made = [0] * (room + 1), [-1] * (room + 1)
    for start in range(size):
        at = start - first
        here = score[at]
        if here == UNREACHED:
            continue
        node = trie
        for character in text[start : start + longest]:
            if character not in node:
                break
            node, piece, gain = node[character]
            at += 1
            if here + gain > score[at]:
                score[at], back[at], made[at] = here + gain, start, piece
        if text[start] not in singles:  # a character that is no piece becomes its bytes
            at, total = start + 1 - first, here + pieces.unknown_score
            if total > score[at]:
                score[at], back[at], made[at] = total, start, -1
        if start - first >= check_every:
            open_ends = {at + first for at in range(start + 1 - first, len(score)) if score[at] != UNREACHED}
            while len(open_ends) > 1:
                last = max(open_ends)
                open_ends.remove(last)
                open_ends.add(back[last - first])
            agreed = open_ends.pop()
            if agreed > first:
                yield _path(text, first, agreed, back, made, pieces)
                del score[: agreed - first], back[: agreed - first], made[: agreed - first]
                first = agreed
            room = min(size - first, max(check_every, start + 1 - first) + longest) + 1 - len(score)
            score += [UNREACHED] * room
            back += [0] * room
            made += [-1] * room
    yield _path(text, first, size, back, made, pieces)


def _path(text: str, first: int, end: int, back: list[int], made: list[int], pieces: Pieces) -> list[int]:
    ids: list[int] = []
    while end > first:
        start, piece = back[end - first], made[end - first]
        ids += [piece] if piece >= 0 else [pieces.byte_ids[b] for b in reversed(text[start:end].encode())]
        end = start
    return ids[::-1]


def merged_ids(processor: sentencepiece.SentencePieceProcessor, parts: list[str]) -> list[list[int]]:
    """Ids of each pre-token by the library.

    It puts a space in front itself: that replaces the first space of a pre-token,
    and is dropped before a line feed.
    """
    found = processor.encode([part.removeprefix(" ") for part in parts], num_threads=1)
    return [[processor.piece_to_id(SPACE)] if part == " " else ids[part[0] == "\n" :] for part, ids in zip(parts, found)]


class Encoder:
    """Encodes texts pre-token by pre-token and remembers the ids of recent ones.

    No piece spans a pre-token boundary, so the parts are independent.
    """

    def __init__(self, pieces: Pieces, most: int = 3 << 17):
        self.pieces = pieces
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=pieces.merges) if pieces.merges else None
        self.most = most
        self.ids: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids as packed 32-bit integers."""
        parts = pre_tokens(text)
        known = self.ids
        new = list(set(parts).difference(known))
        if self.processor:
            found = merged_ids(self.processor, new)
        else:
            found = ([i for run in stream_ids(part.replace(" ", SPACE), self.pieces) for i in run] for part in new)
        known.update((part, array("i", ids).tobytes()) for part, ids in zip(new, found))
        encoded = b"".join(map(known.__getitem__, parts))
        if len(known) > self.most:
            known.clear()
        return encoded


def decoded(ids: list[int], texts: tuple[bytes, ...]) -> bytes:
    """The text of ``ids``, without the space that encoding puts in front."""
    return b"".join(map(texts.__getitem__, ids))[1:]


def _pieces(model_path: str) -> Pieces:
    with open(model_path, "rb") as file:
        return Pieces.read(file.read())


def encode_text(model_path: str) -> Column:
    """Column function: the ids of a text. Null and empty texts have none."""
    pieces = _pieces(model_path)

    def make():
        encoder = Encoder(pieces)

        def block(texts: list[bytes]) -> pa.Array:
            packed = [encoder.encode(t.decode("utf-8", "replace")) for t in texts]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))

        return block

    return text_function("array<int>", make)


def encode_and_restore(model_path: str) -> Column:
    """Column function: the ids of a text, and whether decoding them gives the text back.

    One function for both, so that a task needs one Python worker and gets each text once.
    """
    pieces = _pieces(model_path)

    def make():
        encoder = Encoder(pieces)

        def block(texts: list[bytes]) -> pa.Array:
            packed = [np.frombuffer(encoder.encode(t.decode("utf-8", "replace")), np.int32) for t in texts]
            restored = [decoded(ids.tolist(), pieces.texts) == t for ids, t in zip(packed, texts)]
            ends = np.cumsum([0, *map(len, packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *packed])))
            return pa.StructArray.from_arrays([ids, pa.array(restored, pa.bool_())], names=["piece_ids", "restored"])

        return block

    return text_function("struct<piece_ids: array<int>, restored: boolean>", make)


def decode_ids(model_path: str) -> Column:
    """Column function: the text of an array of ids; null gives null."""
    texts = _pieces(model_path).texts

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            ids, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
            parts = zip(ends, ends[1:], column.is_valid().to_pylist())
            found = (decoded(ids[a:b].tolist(), texts).decode("utf-8", "replace") if known else None for a, b, known in parts)
            yield pa.array(found, pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")
