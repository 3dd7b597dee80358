"""Token ids of a corpus in binary files that give fast access to single documents.

Every document's ids are one zstandard frame.  All frames share a dictionary, trained on the
ids of some documents, without which short ones would hardly shrink.  Frames lie one after
another in data files, in ascending order of documents.  The index is a Parquet table with
one row per document: the data file, the frame's place, the number of ids, and the hash of
the dictionary, which lies beside it in a table of its own.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from odoframe.llm.scratch import Scratch

#: Ids are written as unsigned 32-bit numbers, least byte first.
ID_TYPE = np.dtype("<u4")
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on this many pieces of ids, each of at most PIECE_IDS: 8 MB that reach the driver.
TRAINING_PIECES = 2000
PIECE_IDS = 1024
#: Compressed bytes per data file.
FILE_BYTES = 128 << 20
#: Bytes read from a data file at once.
READ_BYTES = 16 << 20
#: Distinct words whose ids a task remembers (at most twice as many at once), and the longest of them in characters.
KNOWN_WORDS = 250_000
LONGEST_KNOWN = 64

class _WordIds(dict):
    """Packed ids of words after a space; those not used for long are forgotten."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.older = tokenizer, {}

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise KeyError(word)
        if len(self) >= KNOWN_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word) or np.array(self.tokenizer.encode(" " + word, add_special_tokens=False).ids, ID_TYPE).tobytes()
        if len(word) <= LONGEST_KNOWN:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts as a tokenizer's file says, remembering words met before.

    With a byte-level tokenizer and its usual split pattern, tokens never reach over the start
    of a space that a non-space follows, so texts are cut there.  Encoded whole are texts with
    a space before another one or with the string of an added token, and all texts of other
    tokenizers.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        split = self.tokenizer.pre_tokenizer
        self.by_words = self.tokenizer.normalizer is None and isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = _WordIds(self.tokenizer)

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def __call__(self, text: str | None) -> bytes:
        """The text's ids, packed; null is an empty text."""
        text = text or ""
        if self.by_words and not any(token in text for token in self.added):
            first, *words = text.split(" ")
            with suppress(KeyError):
                return self._encode(first) + b"".join(map(self.known.__getitem__, words))
        return self._encode(text)


@cache
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


@cache
def _codec(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=3, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def train_dictionary(pieces: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary of at most ``size`` bytes; the pieces themselves where they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-size:]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None, *, id_col: str = "doc_id",
                      text_col: str = "text", file_bytes: int = FILE_BYTES) -> None:
    """Encodes every whole text with the tokenizer (the text of its JSON file) and writes the ids below ``folder``.

    ``end_id`` is added to each document.  Documents lie in ascending order of ids, null
    first; rows that repeat an id are written each.  A null text is an empty one.  ``folder``
    must be new.  The index names only files of tasks that succeeded, so a task that is run
    again after a failure does no harm.
    """
    scratch = Scratch(docs.sparkSession, "token-files")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    end = b"" if end_id is None else np.array([end_id], ID_TYPE).tobytes()

    def pick_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = []
            for text, draw in zip(batch.text, batch.draw, strict=True):
                ids, most = _encoder(tokenizer)(text) + end, PIECE_IDS * ID_TYPE.itemsize
                start = draw % (len(ids) // most + 1) * most
                pieces.append(ids[start:start + most])
            yield pd.DataFrame({"draw": batch.draw, "piece": pieces})

    every = max(1, texts.count() // (2 * TRAINING_PIECES))
    drawn = texts.withColumn("draw", F.pmod(F.xxhash64("id"), F.lit(1 << 40))).where(F.col("draw") % every == 0)
    pieces = drawn.select("text", "draw").mapInPandas(pick_pieces, "draw long, piece binary").orderBy("draw", "piece").limit(TRAINING_PIECES)
    dictionary = train_dictionary([bytes(row.piece) for row in pieces.collect()])
    digest = sha256(dictionary).hexdigest()
    docs.sparkSession.createDataFrame([(digest, dictionary)], "dictionary string, content binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress = _codec(dictionary)[0].compress
        for batch in batches:
            ids = [_encoder(tokenizer)(text) + end for text in batch.text]
            yield pd.DataFrame({"id": batch.id, "n_tokens": [len(i) // ID_TYPE.itemsize for i in ids], "frame": [compress(i) for i in ids]})

    frames = scratch.write(texts.mapInPandas(encode, f"id {id_type}, n_tokens long, frame binary"), "frames")
    size = frames.agg(F.sum(F.octet_length("frame"))).first()[0] or 0

    def write_file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids"
        storage, path = _storage(f"{folder}/data")
        storage.create_dir(path, recursive=True)
        offset = start = 0
        with storage.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                lengths, tokens = batch.frame.map(len).to_numpy(np.int64), batch.n_tokens.to_numpy(np.int64)
                out.write(b"".join(batch.frame))
                yield pd.DataFrame({"id": batch.id, "part": part, "start": start + tokens.cumsum() - tokens, "n_tokens": tokens, "file": name,
                                    "offset": offset + lengths.cumsum() - lengths, "length": lengths, "dictionary": digest})
                offset, start = offset + int(lengths.sum()), start + int(tokens.sum())

    ordered = frames.repartitionByRange(size // file_bytes + 1, "id").sortWithinPartitions("id", "frame")
    index = f"id {id_type}, part int, start long, n_tokens long, file string, offset long, length long, dictionary string"
    ordered.mapInPandas(write_file, index).write.parquet(f"{folder}/index")
    scratch.drop("frames")


def _dictionary(spark: SparkSession, folder: str) -> bytes:
    row = spark.read.parquet(f"{folder}/dictionary").first()
    if sha256(row.content).hexdigest() != row.dictionary:
        raise ValueError(f"the dictionary in {folder} is damaged")
    return bytes(row.content)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents below ``folder``: ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (packed)."""
    dictionary, index = _dictionary(spark, folder), spark.read.parquet(f"{folder}/index")
    digest = sha256(dictionary).hexdigest()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        storage, path = _storage(f"{folder}/data")
        decompress = _codec(dictionary)[1].decompress
        for batch in batches:
            if (batch.dictionary != digest).any():
                raise ValueError(f"documents in {folder} need another dictionary")
            after = batch.offset + batch.length
            apart = (batch.file != batch.file.shift()) | (batch.offset != after.shift()) | (batch.offset // READ_BYTES != batch.offset.shift() // READ_BYTES)
            for _, run in batch.groupby(apart.cumsum()):
                first = run.offset.iloc[0]
                with storage.open_input_file(f"{path}/{run.file.iloc[0]}") as data:
                    held = data.read_at(int(run.length.sum()), int(first))
                ids = [decompress(held[at:at + n]) for at, n in zip(run.offset - first, run.length, strict=True)]
                yield pd.DataFrame({"id": run.id, "part": run.part, "start": run.start, "n_tokens": run.n_tokens, "ids": ids})

    id_type = index.schema["id"].dataType.simpleString()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("earlier"))
    rows = index.mapInPandas(read, f"id {id_type}, part int, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(parts), "part").select("id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids")


def read_document(spark: SparkSession, folder: str, doc: object) -> np.ndarray | None:
    """The ids of one document, read by its place alone; None if there is none."""
    row = spark.read.parquet(f"{folder}/index").where(F.col("id") == F.lit(doc)).first()
    if row is None:
        return None
    storage, path = _storage(f"{folder}/data")
    with storage.open_input_file(f"{path}/{row.file}") as data:
        return np.frombuffer(_codec(_dictionary(spark, folder))[1].decompress(data.read_at(row.length, row.offset)), ID_TYPE)
