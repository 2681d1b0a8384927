"""Packing documents into token sequences of a fixed length with little left over."""

from __future__ import annotations

import os
import zlib
from collections.abc import Mapping
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from clinicflow.llm.tables import keyed, read_table, with_running_totals
from clinicflow.sources.checkpoints import saved

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED_BYTES = 200_000_000  # of words and their ids, in each Python worker
ENTRY_BYTES = 150  # that each remembered word takes beside them
LONGEST_REMEMBERED = 64  # bytes of a word; longer ones hardly ever come again
TRAILING = b".,;:!?#$%&*"  # the tokenizer never joins these with a letter or digit before them


class WordEncoder:
    """Token ids of texts, for tokenizers that lower-case, drop white space and never join letters with what surrounds them.

    Such a tokenizer gives a word the same ids wherever it stands, so each
    word is encoded once and remembered. Punctuation after a word is a word of
    its own, and plain ASCII letters need none of the tokenizer's preparation.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def _ids(self, word: bytes) -> bytes:
        if word.isalpha():  # of bytes: a-z and A-Z only
            ids = [token.id for token in self.model.tokenize(word.lower().decode())]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _remember(self, word: bytes, ids: bytes) -> bytes:
        if len(word) <= LONGEST_REMEMBERED and word not in self.known:
            self.known[word] = ids
            self.size += len(word) + len(ids) + ENTRY_BYTES
        return ids

    def _part(self, part: bytes) -> bytes:
        ids = self.known.get(part)
        return self._remember(part, self._ids(part)) if ids is None else ids

    def _word(self, word: bytes) -> bytes:
        """The ids of a word, which is remembered unless it is long."""
        if (ids := self.known.get(word)) is not None:
            return ids
        core = word.rstrip(TRAILING)
        last = core.decode()[-1:]
        # the letters that become two in lower case, such as a capital I with a dot, are joined with what follows
        parts = (core, word[len(core) :]) if last.isalnum() and len(last.lower()) == 1 else (word,)
        return self._remember(word, b"".join(self._part(part) for part in parts if part))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = text.encode().split()  # at ASCII white space only
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            if self.size > REMEMBERED_BYTES:
                self.known.clear()
                self.size = 0
            return b"".join(map(self._word, words))


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
    return WordEncoder(path)


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document as pieces of at most ``length`` tokens: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``key``.

    A document is its token ids and a closing id 0; a null text counts as
    empty. Only longer documents are cut, every piece but the last being full.
    """

    @pandas_udf("array<array<long>>")
    def cut(texts: pd.Series) -> pd.Series:
        encoder, end = word_encoder(tokenizer_path), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        found = []
        for text in texts:
            ids = encoder.encode(text or "") + end
            pieces = [ids[at : at + 4 * length] for at in range(0, len(ids), 4 * length)]
            found.append([[len(p) // 4, zlib.crc32(p)] for p in pieces])
        return pd.Series(found, dtype="object")

    pieces = documents.select("key", "row.doc_id", F.posexplode(cut("row.text")).alias("piece", "found"))
    start = (F.col("piece").cast("long") * length).alias("start")
    return pieces.select("key", "doc_id", "piece", start, F.col("found")[0].alias("length"), F.col("found")[1].alias("ids_crc32"))


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fill sequences from ``counts`` documents of each length; returns contents and how many sequences have them.

    A sequence is filled greedily, each time with the longest document that
    fits. Then its shortest document gives way to two others if they fill the
    gap better. As the outcome only depends on which lengths are left, equal
    sequences are planned together, and the work depends on the number of
    different lengths, not of documents.
    """
    left = np.zeros(capacity + 1, np.int64)
    for size, number in counts.items():
        left[size] = number
    lengths = np.arange(capacity + 1)
    plan = []
    while left.any():
        taken, gap = np.zeros_like(left), capacity
        while (fits := np.flatnonzero(left[: gap + 1] > taken[: gap + 1])).size:
            size = int(fits[-1])
            number = min(gap // size, int(left[size] - taken[size]))
            taken[size] += number
            gap -= number * size
        final = _with_two_for_one(left, taken, gap, lengths) if gap else taken
        used, needed = np.flatnonzero(final), np.maximum(taken, final)  # both must be there for the same outcome
        times = int(((left - needed)[used] // final[used]).min()) + 1
        left -= times * final
        plan.append(({int(s): int(final[s]) for s in used[::-1]}, times))
    return plan


def _with_two_for_one(left: np.ndarray, taken: np.ndarray, gap: int, lengths: np.ndarray) -> np.ndarray:
    """``taken`` with its shortest document replaced by the two others that fill the gap best, if any do better."""
    shortest = int(np.flatnonzero(taken)[0])
    room, free = gap + shortest, left - taken
    longest = np.maximum.accumulate(np.where(free > 0, lengths, 0))  # the longest free document up to each length
    first = np.flatnonzero(free[: room + 1] > 0)
    second = longest[room - first]
    alone = (second == first) & (free[first] < 2)
    second = np.where(alone, longest[np.maximum(first - 1, 0)], second)
    both = np.where(second > 0, first + second, 0)
    if not both.size or both.max() <= shortest:
        return taken
    best, final = int(both.argmax()), taken.copy()
    final[shortest] -= 1
    final[first[best]] += 1
    final[second[best]] += 1
    return final


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add to each piece its ``sequence_id`` and its ``offset`` in that sequence; sequences have no gaps.

    Only the number of pieces of each length, at most ``capacity`` numbers,
    goes to the driver, and the plan made from it comes back. Each piece finds
    its place from its rank among the pieces of its length.
    """
    pieces = saved(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for contents, times in plan_sequences(counts, capacity):
        offset = 0
        for size, number in contents.items():
            places.append((size, used[size], sequence, number, offset))
            used[size] += number * times
            offset += number * size
        sequence += times
    table = np.array(sorted(places), np.int64).reshape(-1, 5)

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, at = length.to_numpy(), rank.to_numpy()
        row = np.empty(len(size), np.int64)
        for one in np.unique(size):
            low, high = np.searchsorted(table[:, 0], [one, one + 1])
            mine = size == one
            row[mine] = low + np.searchsorted(table[low:high, 1], at[mine], "right") - 1
        _, start, first, number, offset = table[row].T
        return pd.DataFrame({"sequence_id": first + (at - start) // number, "offset": offset + (at - start) % number * size})

    ranked = with_running_totals(pieces, ["length"], ["key", "piece"], "length").drop("ahead", "group_rows", "group_size")
    return ranked.withColumn("place", place("length", "rank")).select("*", "place.*").drop("place", "rank")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    documents = keyed(read_table(spark, source_dir, "documents"))
    return pack(tokenized_pieces(documents, tokenizer_path())).drop("key")
