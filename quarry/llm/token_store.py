"""Write documents as token ids in grammar-compressed blocks, and read them back.

The store is a folder of Parquet files written by Spark, so it works on any file
system Spark can write to, and a lost executor's part is written again:

* ``blocks``: one row per block of about ``BLOCK_TOKENS`` ids: the ids and where
  each document ends in the block, its grammar (rules, their expansion lengths,
  the sequence), all as little-endian numbers.
* ``starts``: for each block the number of ids in all blocks before it.

Documents stand in ascending order of their id (null first), also across
blocks.  A document is never split, so a very long one makes a block of its own.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from quarry.llm import grammar
from quarry.llm.grammar import Grammar
from quarry.session import ship_package

BLOCK_TOKENS = 1 << 19
END_ID = 1
CACHED_PIECES = 300_000
_KIND = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("block", T.IntegerType()), T.StructField("n_tokens", T.LongType()),
    T.StructField("doc_ids", T.ArrayType(T.LongType())), T.StructField("doc_tokens", T.ArrayType(T.LongType())),
    T.StructField("first_symbol", T.IntegerType()), T.StructField("rules", T.BinaryType()),
    T.StructField("rule_lengths", T.BinaryType()), T.StructField("sequence", T.BinaryType())])


LETTERS = "[a-zß-öø-ÿ]+"  # lower-case words of these need no preparation before the model


def _stretches_of(flat: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``flat`` holds one stretch of ``sizes[i]`` numbers for each code i.  Returns the
    stretches of ``codes`` one after the other, and their sizes."""
    counts = sizes[codes]
    ends = np.cumsum(counts)
    return flat[np.repeat((np.cumsum(sizes) - sizes)[codes] - ends + counts, counts) + np.arange(counts.sum())], counts


class Encoder:
    """Encodes texts with a tokenizer that drops white space and case, and splits
    words from punctuation before it looks for pairs.

    Such a tokenizer treats each piece between white space by itself, so a
    piece's ids are kept and used again; the result equals encoding the whole
    text.  At most about ``CACHED_PIECES`` pieces are kept at a time."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        # the same vocabulary for lower-case words of Latin letters, which need no other preparation
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.vocabulary, dtype=bool)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word[[i for token, i in self.words.get_vocab().items() if token.endswith(suffix)]] = True
        self.pieces: dict[str, bytes] = {}

    def _learn_words(self, words: list[str]) -> None:
        """Keep the ids of new words, encoded as a few texts: a word's last id tells its end."""
        texts = [" ".join(words[i:i + 64]) for i in range(0, len(words), 64)]
        ids = np.fromiter(chain.from_iterable(e.ids for e in self.words.encode_batch_fast(texts, add_special_tokens=False)), dtype="<i4")
        raw, ends = ids.tobytes(), (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        self.pieces.update(zip(words, map(raw.__getitem__, map(slice, [0, *ends], ends))))

    def _ids_of(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different pieces one after the other, and how many each has."""
        if len(self.pieces) > CACHED_PIECES:
            self.pieces = {}
        plain = pc.match_substring_regex(pieces, f"^{LETTERS}$")
        self._learn_words([w for w in pieces.filter(plain).to_numpy(zero_copy_only=False).tolist() if w not in self.pieces])
        others = [x for x in pieces.filter(pc.invert(plain)).to_pylist() if x not in self.pieces]
        for x, got in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.pieces[x] = np.array(got.ids, dtype="<i4").tobytes()
        own = list(map(self.pieces.__getitem__, pieces.to_numpy(zero_copy_only=False).tolist()))
        return np.frombuffer(b"".join(own), dtype="<i4"), np.fromiter(map(len, own), dtype=np.int64, count=len(own)) // 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has.
        A null text has none."""
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = lists.flatten().dictionary_encode()
        # marks at the end of a word stand alone, so that the word is encoded once for all marks
        cut = pc.extract_regex(pc.ascii_lower(coded.dictionary), f"^(?P<word>{LETTERS})(?P<marks>[[:punct:]]*)$")
        words, marks = pc.coalesce(pc.struct_field(cut, "word"), coded.dictionary), pc.struct_field(cut, "marks").fill_null("")
        parts = pa.concat_arrays([words, marks]).dictionary_encode()
        ids, sizes = _stretches_of(*self._ids_of(parts.dictionary), parts.indices.to_numpy().reshape(2, -1).T.ravel())
        ids, sizes = _stretches_of(ids, sizes.reshape(-1, 2).sum(axis=1), coded.indices.to_numpy())
        ends = np.concatenate([[0], np.cumsum(sizes)])
        edges = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        return ids, np.diff(ends[edges])


@functools.cache
def encoder(definition: str) -> Encoder:
    """One encoder per process and tokenizer, with the ids it has kept."""
    return Encoder(definition)


def _number_kind(symbols: int) -> str:
    """How a sequence over so many symbols is stored."""
    return "<u2" if symbols <= 1 << 16 else "<u4"


def _block(part: int, block: int, docs: list, ids: np.ndarray, sizes: np.ndarray, vocabulary: int) -> dict:
    g = grammar.compress(ids, vocabulary)
    return {"part": part, "block": block, "n_tokens": len(ids), "doc_ids": docs, "doc_tokens": sizes.tolist(),
            "first_symbol": g.first, "rules": g.rules.astype("<i4").tobytes(), "rule_lengths": g.lengths.astype("<i8").tobytes(),
            "sequence": g.sequence.astype(_number_kind(g.first + len(g.rules))).tobytes()}


def _stretches(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """(start, length) of neighbouring rows with about ``most`` bytes of text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most)))
        yield start, stop - start
        start = stop


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
                 block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the store to ``path``.

    ``end_id`` follows every document; a null or empty text is that id alone.
    Rows that share an id stand next to each other, in open order.  An empty
    table makes an empty store."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # executors need not have the file

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, block = encoder(definition.value), TaskContext.get().partitionId(), 0
        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("doc_tokens", pa.list_(pa.int64())), ("first_symbol", pa.int32()), ("rules", pa.binary()),
                            ("rule_lengths", pa.binary()), ("sequence", pa.binary())])
        for batch in batches:
            for start, n in _stretches(batch.column(1), 3 * block_tokens):
                rows = batch.slice(start, n)
                ids, sizes = own.encode(rows.column(1))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                yield pa.RecordBatch.from_pylist([_block(part, block, rows.column(0).to_pylist(), ids, sizes + 1, own.vocabulary)], schema=schema)
                block += 1
                for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                    pool.release_unused()  # workers stay alive between tasks

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _KIND).write.parquet(os.path.join(path, "blocks"))
    sizes = docs.sparkSession.read.parquet(os.path.join(path, "blocks")).select("part", "block", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(starts, "part")
     .select("part", "block", "n_tokens", (F.col("part_start") + F.col("inside")).alias("start"))
     .write.parquet(os.path.join(path, "starts")))


def grammar_of(row: dict) -> Grammar:
    """The grammar stored in a row of ``blocks``."""
    rules = np.frombuffer(row["rules"], dtype="<i4").reshape(-1, 2)
    sequence = np.frombuffer(row["sequence"], dtype=_number_kind(row["first_symbol"] + len(rules))).astype(np.int32)
    return Grammar(row["first_symbol"], rules, np.frombuffer(row["rule_lengths"], dtype="<i8"), sequence)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the store: the ids
    before it, its own number of ids, and the ids as little-endian unsigned
    32-bit numbers."""
    ship_package(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                raw, sizes = memoryview(grammar_of(row).ids().astype("<u4").tobytes()), np.array(row["doc_tokens"], dtype=np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes),
                    pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary())], schema=schema)

    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    starts = spark.read.parquet(os.path.join(path, "starts")).select("part", "block", "start")
    return blocks.join(starts, ["part", "block"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of the whole store.  Only blocks that hold some
    of them are read, and only the symbols that cover them expanded."""
    near = spark.read.parquet(os.path.join(path, "starts")).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))
    blocks = spark.read.parquet(os.path.join(path, "blocks")).drop("n_tokens", "doc_ids", "doc_tokens")
    rows = sorted((r.asDict() for r in blocks.join(near, ["part", "block"]).toLocalIterator()), key=lambda r: r["start"])
    return np.concatenate([np.empty(0, dtype=np.int32), *(
        grammar_of(r).read(max(0, start - r["start"]), min(r["n_tokens"], stop - r["start"])) for r in rows)])
