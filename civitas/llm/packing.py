"""Documents packed into token sequences of one length, with next to no padding.

Whole windows are cut off long documents first. What remains of each document waits in a pool, and every
window is filled by minimum bin slack: a subset-sum table over the waiting lengths, kept as a bitset, shows the
sum closest to the window's capacity, and walking back through it tells which lengths make it up.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from civitas.llm.common import documents

CAPACITY = 4096
END_ID = 2
VOCABULARY = "word_bpe_49k.json"


#: Texts with these go to the tokenizer whole: rare kinds of characters, special tokens, letters that lower-casing lengthens.
UNUSUAL = r"[^\t\n\r\x20-\x7E\p{L}\p{N}\p{P}\p{S}]|<\||İ"


def gathered(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``data[start:stop]`` one after another, and where each of them lies in the result."""
    ends = np.concatenate([[0], np.cumsum(stops - starts)])
    return data[np.repeat(starts - ends[:-1], stops - starts) + np.arange(ends[-1])], ends


class BatchEncoder:
    """Token ids of many texts for a lower-casing BPE vocabulary with word ends, whose tokens never span white space.

    The tokenizer sees each distinct word part (a run of letters or of signs, a digit) once while it is remembered;
    ids of words and texts are put together from those. This costs about a third of encoding text by text.
    ``most_parts`` bounds what is remembered, beside the parts of one batch.
    """

    def __init__(self, vocabulary: str, most_parts: int = 500_000) -> None:
        self.known, self.most_parts = {"": b""}, most_parts
        self.tokenizer, self.bare = Tokenizer.from_str(vocabulary), Tokenizer.from_str(vocabulary)
        self.bare.normalizer = None
        self.bare.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        # The vocabulary's own pattern of word parts; runs of letters are what is left between the other parts.
        pattern = json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.signs = "(" + pattern.replace(r"|[\p{L}]+", "") + ")"
        tokens = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self.ends[[i for token, i in tokens.items() if token.endswith("</w>")]] = True

    def parts(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the distinct parts, and where each part's ids end. Parts of earlier batches are remembered."""
        new = [part for part in distinct if part not in self.known]
        if len(self.known) + len(new) > self.most_parts:
            self.known, new = {"": b""}, [part for part in distinct if part]
        for start in range(0, len(new), 8192):
            some = new[start : start + 8192]
            lines = [" ".join(some[i : i + 512]) for i in range(0, len(some), 512)]
            found = self.bare.encode_batch_fast(lines, add_special_tokens=False)
            ids = np.concatenate([np.array(line.ids, dtype="<u4") for line in found])
            stops, data = [0, *(4 * np.flatnonzero(self.ends[ids]) + 4).tolist()], ids.tobytes()
            self.known.update(zip(some, (data[a:b] for a, b in pairwise(stops)), strict=True))
        runs = [self.known[part] for part in distinct]
        return np.frombuffer(b"".join(runs), dtype="<u4"), np.concatenate([[0], np.cumsum([len(run) // 4 for run in runs])]).astype(np.int64)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; nothing for a null text."""
        texts = pc.fill_null(texts, "")
        unusual = pc.match_substring_regex(texts, UNUSUAL).to_numpy(zero_copy_only=False)
        unusual |= np.array([not is_normalized("NFC", text.as_py()) for text in texts], dtype=bool)
        words = pc.utf8_split_whitespace(pc.utf8_lower(pc.if_else(pa.array(unusual), "", texts)))
        word_codes = words.flatten().dictionary_encode()
        parts = pc.utf8_split_whitespace(pc.replace_substring_regex(word_codes.dictionary, self.signs, r" \1 "))
        part_codes = parts.flatten().dictionary_encode()
        ids, stops = self.parts(part_codes.dictionary.to_pylist())
        codes = part_codes.indices.to_numpy()
        ids, ends = gathered(ids, stops[codes], stops[codes + 1])
        stops, codes, bounds = ends[parts.offsets.to_numpy()], word_codes.indices.to_numpy(), words.offsets.to_numpy()
        for i in range(len(texts)):
            if unusual[i]:
                yield np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, dtype="<u4").tobytes()
            else:
                own = codes[bounds[i] : bounds[i + 1]]
                yield gathered(ids, stops[own], stops[own + 1])[0].tobytes()


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> BatchEncoder:
    """The encoder of this worker process, which its tasks share."""
    return BatchEncoder(vocabulary)


def best_fill(lengths: dict[int, int], capacity: int) -> list[int]:
    """Lengths (with repeats, as ``lengths`` counts them) whose sum comes closest to ``capacity`` from below."""
    within, reached, steps = (1 << (capacity + 1)) - 1, 1, []
    for length in sorted((n for n in lengths if n <= capacity), reverse=True):
        for _ in range(min(lengths[length], capacity // length)):
            steps.append((length, reached))
            reached |= (reached << length) & within
        if reached >> capacity:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


class Packer:
    """Collects documents and gives out the pieces of filled windows: (id, start, ids, doc_tokens, sequence, offset)."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.lengths: dict[int, int] = {}
        self.count = self.tokens = 0

    def put(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        self.waiting[length].append(piece)
        self.lengths[length] = self.lengths.get(length, 0) + 1
        self.count += 1
        self.tokens += length

    def take(self, length: int) -> tuple:
        self.count -= 1
        self.tokens -= length
        self.lengths[length] -= 1
        if not self.lengths[length]:
            del self.lengths[length]
        return self.waiting[length].pop()

    def window(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece, self.sequence, offset
            offset += len(piece[2]) // 4
        self.sequence += 1

    def add(self, name: int, ids: bytes) -> Iterator[tuple]:
        """Windows that the document fills alone; the rest of it waits."""
        tokens = len(ids) // 4
        whole = tokens // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            yield from self.window([(name, start, ids[4 * start : 4 * (start + self.capacity)], tokens)])
        if tokens > whole:
            self.put((name, whole, ids[4 * whole :], tokens))

    def fill(self, left: int = 0) -> Iterator[tuple]:
        """Full windows until at most ``left`` pieces, or less than a window, wait."""
        while self.count > left and self.tokens >= self.capacity:
            pieces = [self.take(max(self.lengths))]
            room = self.capacity - len(pieces[0][2]) // 4
            for length in best_fill(self.lengths, room) if room else []:
                pieces.append(self.take(length))
                room -= length
            if room:
                pieces.append(self.cut(room))
            yield from self.window(pieces)

    def cut(self, room: int) -> tuple:
        """The first ``room`` ids of the longest piece; its rest goes on waiting. Every waiting piece is longer than ``room``."""
        name, start, ids, tokens = self.take(max(self.lengths))
        if len(ids) > 4 * room:
            self.put((name, start + room, ids[4 * room :], tokens))
        return name, start, ids[: 4 * room], tokens

    def finish(self) -> Iterator[tuple]:
        """All that waits: full windows, then the tail in windows of falling powers of two, which need no padding."""
        yield from self.fill()
        while self.tokens:
            room = 1 << (self.tokens.bit_length() - 1)
            pieces = []
            while room:
                pieces.append(self.cut(min(room, max(self.lengths))))
                room -= len(pieces[-1][2]) // 4
            yield from self.window(pieces)


def slices(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``most_bytes`` of its second column, the texts; a longer text is a part of its own."""
    filled = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)) // most_bytes
    bounds = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in pairwise(bounds))


def pack_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end_id: int = END_ID, pool: int = 4096) -> DataFrame:
    """The pieces of all documents in their sequences; a row per piece.

    ``vocabulary``: the JSON text of a tokenizer whose tokens never span white space. A document is its ids and
    ``end_id``; a null or empty text is ``end_id`` alone. ``ids`` holds a piece's ids as little-endian unsigned
    32-bit numbers, ``start`` its place in the document, ``offset`` its place in the sequence. Sequences hold
    ``capacity`` ids; each partition ends in at most a dozen shorter ones, whose lengths are powers of two.
    Every partition is packed where it is read, with at most ``pool`` waiting pieces, so nothing is shuffled.
    Repeated rows are packed each; an empty table gives no pieces; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [id_column, "start", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    end = np.array([end_id], dtype="<u4").tobytes()
    places = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        packer = Packer(capacity, TaskContext.get().partitionId() << 32)
        rows: list[tuple] = []

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(zip(*rows, strict=True), [batch.schema.types[0], *places], strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names)

        for batch in (part for whole in batches for part in slices(whole)):
            for name, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1)), strict=True):
                rows += packer.add(name, ids + end)
                if packer.count > pool:
                    rows += packer.fill(pool // 2)
                if len(rows) > pool:
                    yield table(rows)
                    rows = []
        if rows := rows + [*packer.finish()]:
            yield table(rows)

    return docs.select(id_column, text).mapInArrow(pack, schema)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_digests(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the length and CRC-32 of the ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences of 4096 tokens."""
    return piece_digests(pack_texts(documents(spark, data_dir), read_vocabulary()))
