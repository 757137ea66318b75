"""Best-fit packing of documents into fixed-length training sequences.

Every document becomes its token ids plus one end mark.  Documents longer
than a sequence are cut into full-length pieces; nothing else is cut.  Pieces
are placed by the sum-of-squares rule: with N(g) open sequences that have g
tokens of room left, a piece goes where the sum of N(g) squared becomes
smallest, which keeps gaps of every size available for what comes later.

Texts are tokenized once, where they lie.  Only piece lengths travel: they are
dealt at random to packing groups of a bounded number of pieces, and each
group packs on its own.  A group leaves a few sequences partly filled, so with
the default group size the whole corpus needs well under 1% more sequences
than its tokens fill.  Token ids, where wanted, stay with the written pieces
and are joined to the places by a key of their own, so no group holds them.
They are written and moved in two bytes each where the vocabulary allows.

Cases: a null or empty text is one end mark; rows without a doc_id are packed
like any other; repeated rows are packed once each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicrank.llm.tables import saved
from civicrank.llm.words import chunks, coded_words
from civicrank.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 50_000

# Words kept with their ids in each Python worker; about 200 bytes each.
CACHED_WORDS = 500_000

# A word of Latin letters that may end in punctuation.  The tokenizer splits
# it between the two, and its normalizer changes nothing but the case.
PLAIN_WORD = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)")


class WordEncoder:
    """Token ids, as little-endian 32-bit integers, of single words.

    Valid for tokenizers that never join text across white space: a text's
    ids are then its words' ids in order.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        letters = [chr(c) for c in (*range(0x61, 0x7B), *range(0xDF, 0x100)) if PLAIN_WORD.fullmatch(chr(c))]
        self.letters = {ord(c): split(c)[0][0] for c in letters}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def stem(self, stem: str) -> bytes:
        if (ids := self.known.get(stem)) is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            tokens = self.tokenizer.model.tokenize(stem.translate(self.letters))
            ids = self.known[stem] = np.array([t.id for t in tokens], "<u4").tobytes()
        return ids

    def words(self, words: list[str]) -> list[bytes]:
        out, marks = [], {"": b""}
        for word in words:
            if plain := PLAIN_WORD.fullmatch(word.lower()):
                stem, end = plain.groups()
                if end not in marks:
                    marks[end] = self.encode(end)
                out.append(self.stem(stem) + marks[end])
            else:
                out.append(self.encode(word))
        return out


def _encoders(tokenizer_file: str):
    """One encoder per Python worker, kept between tasks."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


_ENCODERS: dict[str, WordEncoder] = {}


def document_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS,
                    end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut documents longer than a
    sequence: one row per piece with doc_id, piece, start, length, ids_crc32
    and, on request, the ids themselves, ``packed_ids`` (see ``unpacked``)."""
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders(tokenizer_file)
        # Two bytes hold the ids of a small vocabulary.
        narrow = max(end_id, encoder.tokenizer.get_vocab_size() - 1) < 1 << 16
        for batch in (c for b in batches for c in chunks(b, "text")):
            codes, bounds, distinct = coded_words(batch.column("text"))
            table = encoder.words(distinct.to_pylist())
            rows = []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                ids = b"".join([table[c] for c in codes[bounds[i] : bounds[i + 1]].tolist()]) + end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                    part = ids[at : at + 4 * sequence_tokens]
                    packed = np.frombuffer(part, "<u4").astype("<u2").tobytes() if narrow and with_ids else part
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), packed))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["packed_ids"] * with_ids
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[: len(names)], types[: len(names)], strict=True)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", packed_ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def unpacked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``token_ids``, a list of integers, for ``packed_ids``."""
    kept = [c for c in pieces.columns if c != "packed_ids"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            parts = [np.frombuffer(p, "<u2" if len(p) == 2 * n else "<u4") for p, n in zip(batch.column("packed_ids").to_pylist(), lengths, strict=True)]
            ids = np.concatenate([np.empty(0, "i4"), *parts]).astype("i4")
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype("i4")), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], lists], [*kept, "token_ids"])

    return pieces.mapInArrow(unpack, T.StructType([*[pieces.schema[c] for c in kept], T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum-of-squares packing of ``lengths`` (each at most ``capacity``), in
    the given order: the sequence number and the offset of every piece."""
    open_by_gap = np.zeros(capacity + 1, np.int64)  # gap 0: full, never counted
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    made = 0
    for i, n in enumerate(lengths.tolist()):
        # Moving a sequence from gap g to g - n changes the sum of squares by
        # 2 * (N(g - n) - N(g) + 1), and by 1 - 2 * N(g) when it becomes full.
        change = 2 * (open_by_gap[: capacity + 1 - n] - open_by_gap[n:] + 1)
        change[0] = 1 - 2 * open_by_gap[n]
        change[open_by_gap[n:] == 0] = np.iinfo(np.int64).max
        rest = int(change.argmin())
        fresh = 2 * int(open_by_gap[capacity - n]) + 1 if n < capacity else 0
        if open_by_gap[rest + n] == 0 or fresh < change[rest]:
            rest, at, made = capacity - n, made, made + 1
        else:
            at = waiting[rest + n].pop()
            open_by_gap[rest + n] -= 1
        sequence[i], offset[i] = at, capacity - n - rest
        if rest:
            waiting[rest].append(at)
            open_by_gap[rest] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (as made by
    ``document_pieces`` without ids, and written before, as they are read
    twice)."""
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def pack(group: pa.Table) -> pa.Table:
        # The rule works best on pieces in random order; the shortest fifth is
        # held back to fill, longest first, the gaps that the others leave.
        length = group.column("length").to_numpy()
        held_back = length <= np.quantile(length, 0.2)
        doc_id = pc.fill_null(group.column("doc_id"), -1).to_numpy()
        keys = (group.column("start").to_numpy(), doc_id, group.column("ids_crc32").to_numpy(), np.where(held_back, -length, -sequence_tokens - 1))
        order = np.lexsort(keys)
        group, length = group.take(pa.array(order)), length[order]
        sequence, offset = place_pieces(length, sequence_tokens)
        numbers = sequence * groups + group.column("packing_group").to_numpy()
        return group.drop_columns("packing_group").append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return dealt.groupBy("packing_group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text): one row per piece with its place and, on
    request, its ``token_ids``."""
    pieces = document_pieces(docs, tokenizer_file, sequence_tokens, end_id, with_ids)
    if not with_ids:
        return pack_pieces(saved(pieces, "packing-pieces"), sequence_tokens)
    # Repeated documents share doc_id, start and checksum: only a key given
    # to each written row tells their pieces apart.
    pieces = saved(pieces.withColumn("piece_key", F.monotonically_increasing_id()), "packing-pieces")
    places = pack_pieces(pieces.drop("packed_ids"), sequence_tokens)
    return unpacked(places.join(pieces.select("piece_key", "packed_ids"), "piece_key").drop("piece_key"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The stored documents packed into sequences of 4,096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json")
