"""Token ids in ORC files ordered by document, with indexes on the document id."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldlens.llm.batches import slices_by_bytes
from fieldlens.llm.running_totals import add_start
from fieldlens.llm.storage import in_order, new_folder, store
from fieldlens.llm.worker_memory import released

#: Where a space is followed by more white space, or a special token may stand, words can't be encoded one by one.
NOT_BY_WORD = r" [\s\pZ\x0b\x1c-\x1f\x{85}]|<\|"
#: Words that a Python worker remembers with their ids.
REMEMBERED_WORDS = 1 << 19
WORDS_AT_ONCE = 2000


def read_tokenizer(path: str) -> str:
    """Text of a tokenizer file on the machine that plans the job; tasks receive it with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Bytes that each id stands for; a byte-level vocabulary has one character for each byte."""
    lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, k in tokenizer.get_vocab().items():
        lengths[k] = len(token)
    return lengths


def _strings(column: pa.Array) -> list[str]:
    """The strings of a column without nulls; numpy makes them faster than one by one."""
    return column.to_numpy(zero_copy_only=False).tolist()


class TextEncoder:
    """Encode batches of texts, each distinct word only once.

    A byte-level tokenizer splits texts before every single space, so the ids of
    a text are those of its words with their leading space, one after another.
    Texts for which that does not hold are encoded whole.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.token_bytes = _token_bytes(self.tokenizer)
        self.known: dict[str, int] = {}
        self.known_ids = np.zeros(0, np.int32)
        self.known_sizes = np.zeros(0, np.int32)
        self.met_again = np.zeros(0, bool)

    def _forget_rare(self) -> None:
        """Keep the words that were met again since the last time, unless they are too many as well."""
        keep = self.met_again if self.met_again.sum() <= REMEMBERED_WORDS // 2 else np.zeros_like(self.met_again)
        self.known = {word: k for k, word in enumerate(compress(self.known, keep.tolist()))}
        self.known_ids = self.known_ids[np.repeat(keep, self.known_sizes)]
        self.known_sizes = self.known_sizes[keep]
        self.met_again = np.zeros(len(self.known), bool)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words with a leading space, in one array, and how many each word has."""
        if not len(words):
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        listed = _strings(words)
        lines = [" " + " ".join(listed[k : k + WORDS_AT_ONCE]) for k in range(0, len(listed), WORDS_AT_ONCE)]
        ids = np.concatenate(self._encode(lines))
        ends = np.cumsum(pc.binary_length(words).to_numpy(), dtype=np.int64) + np.arange(1, len(words) + 1)
        last = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends)
        return ids, np.diff(last + 1, prepend=0).astype(np.int32)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pool of ids, and where in it the ids of each word begin and how many they are."""
        at = np.fromiter(map(self.known.get, _strings(words), repeat(-1)), np.int32, len(words))
        new = np.flatnonzero(at < 0)
        self.met_again[at[at >= 0]] = True
        fresh = words.take(pa.array(new))
        new_ids, new_sizes = self._encode_words(fresh)
        first = len(self.known_sizes)
        at[new] = np.arange(first, first + len(new), dtype=np.int32)
        self.known.update(zip(_strings(fresh), range(first, first + len(new)), strict=True))
        self.known_sizes = np.concatenate([self.known_sizes, new_sizes])
        self.known_ids = np.concatenate([self.known_ids, new_ids])
        self.met_again = np.concatenate([self.met_again, np.zeros(len(new), bool)])
        ids, sizes = self.known_ids, self.known_sizes
        begins = np.cumsum(sizes, dtype=np.int32) - sizes
        if len(self.known) > REMEMBERED_WORDS:
            self._forget_rare()
        return ids, begins[at], sizes[at]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``end_id``, and the offsets between texts."""
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring_regex(texts, NOT_BY_WORD).to_numpy(zero_copy_only=False)
        # one more piece for each text stands for its end
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        split = pc.split_pattern(pc.binary_join_element_wise(pc.if_else(pa.array(whole), nothing, texts), nothing, space), " ")
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)
        first, last = np.concatenate([[0], ends[:-1]]), ends - 1
        coded = split.flatten().dictionary_encode()
        word = coded.indices.to_numpy(zero_copy_only=False)
        pool, begins, sizes = self._words(coded.dictionary)
        # the first word has no space before it; texts that can't be split stand in its place
        opening = _strings(coded.dictionary.take(pa.array(word[first])))
        for k, text in zip(np.flatnonzero(whole).tolist(), texts.filter(pa.array(whole)).to_pylist(), strict=True):
            opening[k] = text
        heads = self._encode(opening)
        head_sizes = np.fromiter(map(len, heads), np.int32, len(heads))
        begin, size = begins[word], sizes[word]
        begin[first] = len(pool) + np.cumsum(head_sizes) - head_sizes
        size[first] = head_sizes
        pool = np.concatenate([pool, *heads, np.array([end_id], np.int32)])
        begin[last], size[last] = len(pool) - 1, 1
        stops = np.cumsum(size, dtype=np.int32)
        at = np.repeat(begin - (stops - size), size)
        at += np.arange(len(at), dtype=np.int32)
        return pool[at], np.concatenate([[0], stops[last]])


def _shared_encoder(tokenizer: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    encoders = vars(tokenizers).setdefault("word_encoders", {})
    if tokenizer not in encoders:
        encoders.clear()
        encoders[tokenizer] = TextEncoder(tokenizer)
    return encoders[tokenizer]


def _encoder(tokenizer: str, end_id: int, slice_bytes: int) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _shared_encoder(tokenizer)
        for batch in released(batches):
            for part in slices_by_bytes(batch, 1, slice_bytes):
                ids, offsets = encoder.encode(part.column(1), end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                    ],
                    ["doc_id", "n_tokens", "ids"],
                )

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, slice_bytes: int = 2 << 20) -> None:
    """Encode every ``text`` and write ids to ORC files below ``path``, ascending by ``doc_id``.

    ``tokenizer`` is the text of a byte-level tokenizer file, ``end_id`` ends each
    document. Ids are stored as run-length encoded integers in stripes that can
    be read in parallel; row indexes and Bloom filters on ``doc_id`` let a reader
    skip stripes and row groups without the documents it asks for. A null text
    gives only the end id; null doc_ids come first; rows with equal doc_id are
    all kept, side by side. Other columns are ignored.
    """
    ordered = in_order(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id")
    (
        ordered.select("doc_id", "text")
        .mapInArrow(_encoder(tokenizer, end_id, slice_bytes), "doc_id long, n_tokens long, ids array<int>")
        .withColumn("position", F.monotonically_increasing_id())
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .option("orc.stripe.size", str(32 << 20))
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, n_tokens, ids, position (ascending in file order)."""
    return spark.read.schema("doc_id long, n_tokens long, ids array<int>, position long").orc(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        values = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        bounds = lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
            ["doc_id", "position", "n_tokens", "ids_crc32"],
        )


def token_file_contents(spark: SparkSession, path: str) -> DataFrame:
    """Where each document stands in the token stream of ``path``, with a checksum of its ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32``, all taken from the stored ids.
    """
    rows = read_token_files(spark, path).select("doc_id", "position", "ids")
    read = rows.mapInArrow(_checksums, "doc_id long, position long, n_tokens long, ids_crc32 long")
    # kept, since a running total reads its rows twice
    sizes = store(read, f"{new_folder(spark, 'token-sizes')}/sizes")
    return add_start(sizes, "n_tokens").select("doc_id", "start", "n_tokens", "ids_crc32")
