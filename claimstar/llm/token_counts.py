"""Token counts of texts under a SentencePiece model, without encoding every text.

A text falls apart at places that no piece of the model spans: before a run of
spaces and before a line feed. The parts between them, the pre-tokens, repeat
all the time. So each text is reduced to its pre-token frequencies. These meet the
number of pieces of each distinct pre-token, found once, and are summed; no ids are
kept anywhere.

Frequent pre-tokens are sent to the tasks, which add them up on the spot. Each
occurs, on average, at least once in ``frequent_bytes`` bytes of the corpus, so
together they are never longer than that, however large the corpus. The others
meet their numbers in a shuffle, where none of them can be a hot key.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimstar.llm.components import stored
from claimstar.llm.text import text_blocks, text_function

SPACE = "▁"  # how pieces write a space
HELD_CHARACTERS = 1 << 23  # of pre-tokens that a task counts at once
PRE_TOKEN = re.compile(r" +[^ \n]*|\n[^ \n]*")


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text as the model sees it: with one space put in front. An empty text has none."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


def check_boundaries(pieces: list[str]) -> None:
    """Raise if a piece of the model spans a pre-token boundary, because counts would not add up then."""
    for piece in pieces:
        if SPACE in piece.lstrip(SPACE) or "\n" in piece:
            raise ValueError(f"piece {piece!r} spans a pre-token boundary")


def frequencies(text: bytes) -> Counter[str]:
    """How often each pre-token occurs in a UTF-8 text."""
    return Counter(pre_tokens(text.decode("utf-8", "replace")))


def _frequent_in(frequent_bytes: int):
    """(pre_token, n) of texts, a few million characters of pre-tokens at a time, and (null, bytes read).

    Leaves out what occurs less than once in ``frequent_bytes`` bytes. Over all
    tasks a pre-token loses no more than that, so one twice as frequent is always found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, read = Counter(), 0, 0

        def counted() -> pa.RecordBatch:
            found = [(t, n) for t, n in held.items() if n * frequent_bytes >= read]
            columns = [pa.array([None, *(t for t, _ in found)], pa.string()), pa.array([read, *(n for _, n in found)], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["pre_token", "n"])

        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                for text in texts:
                    found = frequencies(text)
                    held.update(found)
                    size, read = size + sum(map(len, found)), read + len(text) + 1
                    if size > HELD_CHARACTERS:
                        yield counted()
                        held, size, read = Counter(), 0, 0
        yield counted()

    return run


def count_pieces(encode, tokens: list[str]) -> list[int]:
    """Number of pieces of each pre-token.

    The library puts a space in front itself: it replaces the first space of a
    pre-token, and counts as a piece of its own before a line feed.
    """
    ids = encode([t.removeprefix(" ") for t in tokens], num_threads=1)
    return [1 if t == " " else len(i) - (t[0] == "\n") for t, i in zip(tokens, ids)]


def piece_counts(model: bytes) -> Column:
    """Column function: number of pieces of a pre-token, found once for equal neighbours; 1 for null."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        for column in batches:
            coded = column.dictionary_encode()
            counts = pa.array(count_pieces(encode, coded.dictionary.to_pylist()), pa.int64())
            yield counts.take(coded.indices).fill_null(1)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "bigint").asNondeterministic()


def partial_counts(pieces: dict[str, int]) -> Column:
    """Column function: (null, tokens) for a text's pre-tokens in ``pieces``, then (pre_token, n) for each other one."""

    def block(texts: list[bytes]) -> pa.Array:
        tokens, times, ends = [], [], [0]
        for text in texts:
            first, total = len(tokens), 0
            tokens.append(None)
            times.append(0)
            for token, n in frequencies(text).items():
                known = pieces.get(token)
                if known is None:
                    tokens.append(token)
                    times.append(n)
                else:
                    total += known * n
            times[first] = total
            ends.append(len(tokens))
        items = pa.StructArray.from_arrays([pa.array(tokens, pa.string()), pa.array(times, pa.int64())], names=["pre_token", "n"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)

    return text_function("array<struct<pre_token: string, n: bigint>>", lambda: block)


def count_tokens(
    docs: DataFrame,
    model_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    frequent_bytes: int = 1 << 22,
) -> DataFrame:
    """(id, n_bytes, n_tokens) per row of ``docs`` under the ``.model`` file, without added special tokens.

    Null and empty texts have no bytes and no tokens. Rows that repeat an id are
    counted each for itself. ``frequent_bytes`` changes the speed, not the result.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    check_boundaries([processor.id_to_piece(i) for i in range(size) if not processor.is_byte(i)])

    text = F.col(text_column)
    found = docs.select(text).mapInArrow(_frequent_in(frequent_bytes), "pre_token string, n bigint")
    found = stored(found.groupBy("pre_token").agg(F.sum("n").alias("n")))
    n_bytes = found.where("pre_token IS NULL").agg(F.sum("n")).first()[0] or 0
    frequent = found.where(F.col("pre_token").isNotNull() & (F.col("n") * frequent_bytes >= n_bytes)).select("pre_token").toArrow()
    tokens = frequent.column(0).to_pylist()
    known = dict(zip(tokens, count_pieces(processor.encode, tokens)))

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
        partial_counts(known)(text).alias("parts"),
    ).select("row", "id", "n_bytes", F.inline("parts"))
    own = F.col("pre_token").isNull()  # one such part per text; it alone carries the text's columns
    parts = rows.select("row", F.when(own, F.col("id")).alias("id"), F.when(own, F.col("n_bytes")).alias("n_bytes"), "pre_token", "n")
    grouped = parts.repartition(F.when(own, F.col("row")).otherwise(F.xxhash64("pre_token"))).sortWithinPartitions("pre_token")
    counted = grouped.select("row", "id", "n_bytes", (F.col("n") * piece_counts(model)(F.col("pre_token"))).alias("tokens"))
    return (
        counted.groupBy("row")
        .agg(F.max("id").alias(id_column), F.max("n_bytes").alias("n_bytes"), F.sum("tokens").alias("n_tokens"))
        .drop("row")
    )
