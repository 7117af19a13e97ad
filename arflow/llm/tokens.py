"""Token-id files: a corpus as blocks of concatenated ids with Elias-Fano coded document ends.

A token file is a Parquet folder with one row per block: the ids of whole documents as one little-endian
array (two bytes each where the vocabulary allows, else four), the documents' ids, and their ends in the
array. ``shard`` and ``block`` give the order of the blocks; over the folder, documents stand in ascending order
of their ids or of a column given when it was written.
"""

from __future__ import annotations

import sys
import zlib
from array import array
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arflow.llm.eliasfano import EliasFano

BLOCK_SCHEMA = ("shard int, block int, n_tokens long, id_bytes int, ids binary, doc_ids array<bigint>, "
                "low_bits int, ends_low binary, ends_high binary, ends_marks binary")
DOCUMENT_SCHEMA = "shard int, block int, doc_id long, start_in_block long, n_tokens long, ids_crc32 long"


def worker_memory() -> dict:
    """What the tasks of one Python worker share; functions sent with a job bring new globals for each task."""
    return vars(sys.modules.setdefault("_arflow_worker_memory", ModuleType("_arflow_worker_memory")))


class WordIds(dict):
    """The ids of each word as bytes; of more than ``limit`` words, those not met for longest are forgotten."""

    def __init__(self, tokenizer: Tokenizer, dtype: str, limit: int = 1_200_000) -> None:
        super().__init__()
        self.tokenizer, self.dtype, self.form, self.limit = tokenizer, dtype, "H" if dtype == "<u2" else "I", limit
        self.earlier: dict[bytes, bytes] = {}

    @classmethod
    def of_worker(cls, vocabulary: str, dtype: str) -> WordIds:
        """The words that this worker has met with the tokenizer, in this and earlier tasks."""
        memory, key = worker_memory(), (vocabulary, dtype)
        if memory.get("key") != key:
            memory.update(key=key, words=cls(Tokenizer.from_str(vocabulary), dtype))
        return memory["words"]

    def learn(self, texts: list[list[bytes]]) -> None:
        """Add the words of these texts; most words' case and final stop or comma cost no call of their own.

        Case goes early only in ASCII words, as small letters can join marks that capitals can't, and not beside
        ``<|``, which may begin a special token. A stop or comma is cut off only after an ASCII letter or digit:
        other letters may end in a mark once normalized, which forms one piece with the stop. Small ASCII letters
        alone are one piece as they stand and go straight to the model.
        """
        if len(self) > self.limit // 2:
            self.earlier = dict(self)
            self.clear()
        new = set().union(*texts).difference(self)
        again = self.earlier.keys() & new
        self.update((word, self.earlier[word]) for word in again)
        new -= again
        parts = {}
        for word in new:
            plain = word.lower() if word.isascii() and b"<|" not in word else word
            core = plain[:-1] if plain[-1:] in (b".", b",") and plain[-2:-1].isalnum() else plain
            if core != word:
                parts[word] = core, plain[len(core):]
        cores = new.difference(parts).union(part for pair in parts.values() for part in pair if part and part not in self)
        tokenize = self.tokenizer.model.tokenize
        rest = []
        for core in cores:
            if core.isalpha():  # small ASCII letters
                self[core] = array(self.form, [token.id for token in tokenize(core.decode())]).tobytes()
            else:
                rest.append(core)
        if rest:
            coded = self.tokenizer.encode([c.decode() for c in rest], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(coded.ids, dtype=self.dtype)
            cuts = np.searchsorted(np.array(coded.word_ids), np.arange(len(rest) + 1))
            self.update((c, ids[i:j].tobytes()) for c, i, j in zip(rest, cuts[:-1], cuts[1:], strict=True))
        for word, (core, tail) in parts.items():
            self[word] = self[core] + self[tail] if tail else self[core]


def chunks(batches: Iterator[pd.DataFrame], characters: int) -> Iterator[tuple[list, list[str]]]:
    """The ids and texts of the batches, cut after about so many characters."""
    names, texts, size = [], [], 0
    for batch in batches:
        for name, body in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
            names.append(None if pd.isna(name) else int(name))
            texts.append(body)
            size += len(body)
            if size >= characters:
                yield names, texts
                names, texts, size = [], [], 0
    if names:
        yield names, texts


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, by_word: bool = True,
                 block_tokens: int = 2_000_000, doc_id: str = "doc_id", text: str = "text",
                 order: str | None = None) -> None:
    """Encode whole texts, append ``end_id`` to each and write the token file ``path``.

    ``by_word`` encodes each distinct word once, which is right for tokenizers that lower-case, drop white space
    and part letters from stops and commas. Null and empty texts are just the end id. Repeated ids are all written, side by side;
    null ids come first. ``order`` names a column to sort by before the ids, such as the place in a shuffled
    corpus. An empty table gives an empty token file.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()
    shared = spark.sparkContext.broadcast(vocabulary)
    size = max(Tokenizer.from_str(vocabulary).get_vocab_size(), end_id + 1)
    dtype = "<u2" if size <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width, shard = int(dtype[-1]), TaskContext.get().partitionId()
        words, end = WordIds.of_worker(shared.value, dtype), np.array([end_id], dtype=dtype).tobytes()
        parts: list[bytes] = []
        names: list[int | None] = []
        ends: list[int] = []
        block = size = 0

        def row() -> pd.DataFrame:
            coded = EliasFano.encode(np.array(ends), size)
            return pd.DataFrame({"shard": [shard], "block": [block], "n_tokens": [size], "id_bytes": [width],
                                 "ids": [b"".join(parts)], "doc_ids": [names], "low_bits": [coded.low_bits],
                                 "ends_low": [coded.low], "ends_high": [coded.high], "ends_marks": [coded.marks]})

        for found, texts in chunks(batches, 4_000_000):
            if by_word:
                split = [body.encode().split() for body in texts]
                words.learn(split)
                coded = [b"".join(map(words.__getitem__, x)) for x in split]
            else:
                coded = [np.array(words.tokenizer.encode(body, add_special_tokens=False).ids, dtype=dtype).tobytes()
                         for body in texts]
            for name, ids in zip(found, coded, strict=True):
                parts += ids, end
                size += len(ids) // width + 1
                names.append(name)
                ends.append(size)
                if size >= block_tokens:
                    yield row()
                    parts, names, ends, size, block = [], [], [], 0, block + 1
        if ends:
            yield row()

    # The hash splits an id that many rows share; it also puts equal rows in a fixed order.
    place = [docs[order].alias("place")] if order else []
    keys = ["place", "doc_id", "tie"] if order else ["doc_id", "tie"]
    rows = docs.select(*place, docs[doc_id].cast("long").alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"),
                       F.xxhash64(docs[text]).alias("tie"))
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.select("doc_id", "text").mapInPandas(encode, BLOCK_SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: doc_id, start (ids before it in the corpus), n_tokens, ids_crc32."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                ids = np.frombuffer(b.ids, f"<u{b.id_bytes}")
                ends = EliasFano(len(b.doc_ids), b.low_bits, b.ends_low, b.ends_high, b.ends_marks).values()
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "shard": b.shard, "block": b.block, "doc_id": pd.array(b.doc_ids, dtype="Int64"),
                    "start_in_block": starts, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[i:j].astype("<u4").tobytes()) for i, j in zip(starts, ends, strict=True)]})

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))
    before = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("shard", "block", F.coalesce(before, F.lit(0)).alias("block_start")).join(shards, "shard")
    return blocks.mapInPandas(decode, DOCUMENT_SCHEMA).join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("shard_start") + F.col("block_start") + F.col("start_in_block")).alias("start"),
        "n_tokens", "ids_crc32")
