"""Token ids of a corpus in ascending document order, as packed binary blocks.

Each stored row is a block of whole documents: their ids and lengths, and their token ids
packed into 64-bit words (see ``word_packing``). Blocks are numbered by the range of
doc_ids they come from and the place in it, so a file can be read and decoded alone.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.llm.storage import prepare
from ledgerhawk.llm.word_packing import pack, unpack
from ledgerhawk.llm.words import Words, slices, string_column, text_bytes

END_ID = 2
#: Word pieces, and ids of them, that a Python worker remembers; it starts anew when there are more.
REMEMBERED, REMEMBERED_IDS = 2_000_000, 8_000_000
#: Bytes of text encoded at once; arrays of several times this size are held meanwhile.
ENCODED_BYTES = 1 << 18
_BLOCKS = ("part int, block int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, "
           "words binary, offsets binary, escapes binary")


#: Letters and signs of single bytes; letters of two bytes begin with 0xC3. An apostrophe can begin a piece with letters, so it isn't a sign here.
_LETTER, _SIGN = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_SIGN[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_LETTERS_ONLY = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")


def _byte_symbols() -> str:
    """The character that a byte-level vocabulary shows for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b) if b in plain else chr(next(others)) for b in range(256))


class PieceEncoder:
    """Encodes many texts at once by encoding each distinct word piece once.

    A byte-level tokenizer first cuts texts into runs of letters, digits or signs, each with the space before it. Texts
    are cut at some of these places here too, and the ids of pieces seen before are reused. Pieces of letters only go
    straight to the tokenizer's model, all others through the whole tokenizer. A text that contains one of the tokenizer's
    added tokens, such as an end marker, is one piece, as these are found before anything is cut.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.symbols = _byte_symbols()
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.prints, self.entries = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
        self.starts, self.sizes, self.ids = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.uint32)

    def _encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        added = [token.encode() for token in self.added]
        simple = [k for k, piece in enumerate(pieces) if _LETTERS_ONLY.fullmatch(piece) and not any(token in piece for token in added)]
        found: list[list[int]] = [[]] * len(pieces)
        shown = b"\n".join([pieces[k] for k in simple]).decode("latin-1").translate(self.symbols).split(self.symbols[10])
        for k, text in zip(simple, shown, strict=False):
            found[k] = [token.id for token in self.model.tokenize(text)]
        others = sorted(set(range(len(pieces))) - set(simple))
        for k, own in zip(others, self.tokenizer.encode_batch([pieces[k].decode() for k in others], add_special_tokens=False), strict=True):
            found[k] = own.ids
        return found

    def _known(self, prints: np.ndarray, pieces: Words, example: np.ndarray) -> np.ndarray:
        """The entry of each distinct piece; new ones are encoded first. ``prints`` are sorted."""
        if len(self.prints) + len(prints) > REMEMBERED or len(self.ids) > REMEMBERED_IDS:
            self.clear()
        at = np.searchsorted(self.prints, prints)
        seen = np.zeros(len(prints), dtype=bool)
        inside = at < len(self.prints)
        seen[inside] = self.prints[at[inside]] == prints[inside]
        new = np.flatnonzero(~seen)
        if len(new):
            found = self._encode_pieces([pieces.word(k) for k in example[new].tolist()])
            sizes = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
            self.entries = np.insert(self.entries, at[new], np.arange(len(self.starts), len(self.starts) + len(new), dtype=np.int32))
            self.prints = np.insert(self.prints, at[new], prints[new])
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes, dtype=np.int32) - sizes)
            self.sizes = np.append(self.sizes, sizes)
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes.sum())))
            at = np.searchsorted(self.prints, prints)
        return self.entries[at]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, each followed by the end id, and their lengths."""
        data, offsets = text_bytes(texts)
        letter = _LETTER[data]
        letter[1:] |= (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7) & (data[:-1] == 0xC3)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = ((data[1:] == 0x20) & (letter | _SIGN[data])[:-1]) | (letter[:-1] & _SIGN[data[1:]])
        raw = data.tobytes()
        for token in [t for t in self.added if t.encode() in raw]:
            for text in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)).tolist():
                cut[offsets[text]:offsets[text + 1]] = False
        cut[offsets[:-1]] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        pieces = Words(data, offsets, starts, np.append(starts[1:], len(data))[:len(starts)], np.searchsorted(starts, offsets))
        prints, example, inverse = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
        entry = self._known(prints, pieces, example)
        sizes = self.sizes[entry][inverse]
        total = np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32))
        ids = self.ids[np.repeat(self.starts[entry][inverse] - total[:-1], sizes) + np.arange(total[-1], dtype=np.int32)]
        ends = total[pieces.first[1:]].astype(np.int64)
        return np.insert(ids, ends, END_ID), np.diff(ends, prepend=0) + 1


_encoders: dict[int, PieceEncoder] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending doc_id order.

    ``docs`` needs ``doc_id`` (integer) and ``text``; NULL counts as the empty text, whose only
    token is the end id. Rows without doc_id come first, and repeated rows are written as often as
    they occur. ``tokenizer_path`` names a byte-level tokenizer file; the driver reads it.
    """
    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        source = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if source.value and hash(source.value) not in _encoders:
            _encoders[hash(source.value)] = PieceEncoder(source.value)
        encoder = _encoders[hash(source.value)]
        part, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            texts = string_column(batch.column(1))
            for rows in slices(texts, ENCODED_BYTES):
                ids, lengths = encoder.encode(texts[rows])
                words, offsets, escapes = pack(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([before]), pa.array([len(ids)]),
                     pa.array([batch.column(0)[rows].to_pylist()], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (words, offsets, escapes))],
                    names=["part", "block", "ids_before", "n_ids", "doc_ids", "lengths", "words", "offsets", "escapes"])
                block, before = block + 1, before + len(ids)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, _BLOCKS).write.parquet(path)


def _decoded(row: dict) -> np.ndarray:
    words, offsets, escapes = (np.frombuffer(row[k], dtype=t) for k, t in
                               (("words", np.uint64), ("offsets", np.uint32), ("escapes", np.uint64)))
    return unpack(words, offsets, escapes, row["n_ids"]).astype("<u4")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks with ``start``, the number of ids in all blocks before each one.

    The table of totals has one row per written partition, so it is small enough for every task.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    totals = [(r["part"], r["n"]) for r in blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()]
    before = np.cumsum([0] + [n for _, n in totals]).tolist()
    starts = spark.createDataFrame([(part, at) for (part, _), at in zip(totals, before, strict=False)], "part int, part_start long")
    return blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("ids_before"))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read written ids back: ``doc_id``, ``start`` (ids of all documents before it), ``ids``."""
    return _read(spark, path, "ids array<long>", lambda own: own.astype(np.int64), pa.list_(pa.int64()))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read written ids back as ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    return _read(spark, path, "ids_crc32 long", lambda own: zlib.crc32(own.tobytes()), pa.int64())


def _read(spark: SparkSession, path: str, column: str, make, kind: pa.DataType) -> DataFrame:
    prepare(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, lengths = _decoded(row), np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths),
                     pa.array([make(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)], kind)],
                    names=["doc_id", "start", "n_tokens", column.split()[0]])

    blocks = _blocks(spark, path).select("start", "n_ids", "doc_ids", "lengths", "words", "offsets", "escapes")
    return blocks.mapInArrow(decode, f"doc_id long, start long, n_tokens long, {column}")


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
