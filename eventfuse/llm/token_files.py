"""Encode documents into flat token files, and read the files back.

A set of token files is a folder of parts in ascending order of doc_id. Each part is two files:

* `<name>.ids`: the token ids of its documents in a row, as little-endian unsigned integers of 16
  bits if the vocabulary fits them, else of 32. Every document ends with the end id.
* `<name>.index`: 64-bit integers, two for each document: where it ends, counted in ids from the
  start of the part, and its doc_id (the smallest such integer stands for NULL).

A Parquet table beside them lists the parts with their `base`, the number of ids in all parts before:
a prefix sum over one small row for each part. Readers map the files into memory.

A task writes under a name of its own and reports it only when its files are complete. After a lost
executor, the table names the files of the successful attempt; no reader looks at others.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bpe import PATTERN, encode_by_word
from .hashing import small_slices
from .tables import share

#: Bytes of text encoded at once, and ids read at once.
SLICE = 4 << 20
#: Pre-tokens whose ids a worker process remembers before it starts afresh.
REMEMBERED = 400_000
NO_ID = np.iinfo(np.int64).min


def byte_alphabet() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary: itself if it is
    visible in Latin-1, else the next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Token ids of short texts by a byte-level tokenizer of the tokenizers library.

    Texts are split into pre-tokens, and the tokenizer's model merges each different one once. Texts with
    characters that Unicode versions may class differently, or with an added token, go to the tokenizer whole.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        self.alphabet = byte_alphabet()
        self.split = regex.compile(PATTERN).findall
        added = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.odd = "|".join([r"[^\pL!-~ \n]", *added])
        #: Pre-tokens merged before. Each worker process fills its own from task to task.
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return WordEncoder, (self.tokenizer,)

    def _merged(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            coded = piece.replace(" ", self.alphabet[0x20])
        else:
            coded = piece.encode().decode("latin-1").translate(self.alphabet)
        ids = self.known[piece] = array("i", [t.id for t in self.merge(coded)]).tobytes()
        return ids

    def __call__(self, texts: pa.Array) -> pa.Array:
        known, merged, split = self.known.get, self._merged, self.split
        if len(self.known) > REMEMBERED:
            self.known.clear()
        texts = texts.fill_null("")
        odd = pc.match_substring_regex(texts, self.odd).to_numpy(zero_copy_only=False)
        texts = texts.to_numpy(zero_copy_only=False)
        whole = self.tokenizer.encode_batch_fast(texts[odd].tolist(), add_special_tokens=False)
        whole = iter([array("i", found.ids).tobytes() for found in whole])
        coded, ends = [], [0]
        for text, is_odd in zip(texts.tolist(), odd.tolist(), strict=True):
            if is_odd:
                coded.append(next(whole))
            elif ids := known(text):
                coded.append(ids)
            elif text.removeprefix(" ").isalpha():
                coded.append(merged(text))
            else:
                coded += [known(piece) or merged(piece) for piece in split(text)]
            ends.append(len(coded))
        stops = np.cumsum([0, *map(len, coded)])[ends] // 4
        return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)))


def write_token_files(documents: DataFrame, tokenizer: Tokenizer, end_id: int, folder: str) -> DataFrame:
    """Encode `doc_id` and `text` of all documents into token files in `folder`; returns their table.

    The folder must be new and reachable from every executor under this path. NULL texts count as
    empty. Columns of the table: part, name, width (bytes an id takes), documents, tokens and base.
    """
    spark = documents.sparkSession
    coder = share(spark, WordEncoder(tokenizer))
    width = 2 if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)

    def write(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = coder()
        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        tokens = documents = 0
        with store.open_output_stream(f"{root}/{name}.ids") as ids, store.open_output_stream(f"{root}/{name}.index") as index:
            for batch in batches:
                at = 0
                for texts in small_slices(batch.column("text"), SLICE):
                    coded = encode_by_word(texts, encode)
                    ends = coded.offsets.to_numpy()[1:] - coded.offsets[0].as_py()
                    ids.write(np.insert(coded.flatten().to_numpy(), ends, end_id).astype(f"<u{width}").tobytes())
                    rows = np.empty((len(texts), 2), "<i8")
                    rows[:, 0] = tokens + ends + np.arange(1, len(texts) + 1)
                    rows[:, 1] = batch.column("doc_id").slice(at, len(texts)).fill_null(NO_ID).to_numpy()
                    index.write(rows.tobytes())
                    at += len(texts)
                    documents += len(texts)
                    tokens = int(rows[-1, 0])
        if documents:
            yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "width": [width], "documents": [documents], "tokens": [tokens]})

    by_id = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = by_id.mapInArrow(write, "part long, name string, width long, documents long, tokens long")
    written = f"{folder}/written"
    parts.write.parquet(written)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part, so this window is small however many documents there are.
    bases = spark.read.parquet(written).withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    bases.write.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a set of token files: doc_id, start (ids of all documents before it), n_tokens
    (the end id included) and ids (little-endian unsigned 32-bit integers)."""

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        opened = pa.memory_map if isinstance(store, fs.LocalFileSystem) else store.open_input_file
        for batch in batches:
            for part in batch.to_pylist():
                with opened(f"{root}/{part['name']}.ids") as ids, opened(f"{root}/{part['name']}.index") as index:
                    rows = np.frombuffer(index.read_buffer(), "<i8").reshape(-1, 2)
                    ends = rows[:, 0]
                    starts = np.concatenate([[0], ends[:-1]])
                    first = 0
                    while first < len(rows):
                        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE, side="right")))
                        size = int(ends[last - 1] - starts[first]) * part["width"]
                        ids.seek(int(starts[first]) * part["width"])
                        found = np.frombuffer(ids.read_buffer(size), f"<u{part['width']}").astype("<u4")
                        bounds = np.append(starts[first:last], ends[last - 1]) - starts[first]
                        data = pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(bounds * 4), pa.py_buffer(found)])
                        doc_ids = rows[first:last, 1]
                        columns = [pa.array(doc_ids, mask=doc_ids == NO_ID), starts[first:last] + part["base"], np.diff(bounds), data.cast(pa.binary())]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids"])
                        first = last

    parts = spark.read.parquet(f"{folder}/parts")
    spread = parts.repartition(max(parts.count(), 1))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
