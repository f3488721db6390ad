"""Token files: each holds the token ids of a run of documents as one compressed wavelet matrix.

Plane 0 holds the ids' highest bits in token order.  The ids are then dealt
stably, those with a 0 first, and the next plane holds the next bits in that new
order, and so on.  The number of ones before a place (rank) and the place of the
n-th one (select) lead from plane to plane, which gives the token at a place, the
occurrences of a token in a range and the place of its n-th occurrence without decoding the rest.

A file holds, after its header, blocks of BLOCK_BITS bits, each compressed on its own, so a
question decompresses only the blocks it touches.  The header tells where each
block lies and how many ones come before it.

Files are written by Spark's tasks into a new folder and named for the attempt that wrote
them.  Only the files in the manifest count: leftovers of lost executors are never read.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forklens.llm.words import slices, text_bytes
from forklens.operators.ordering import running_totals
from forklens.session import cut_lineage
from forklens.sources.reports import new_run

MAGIC = b"WMTOKENS"
BLOCK_BITS = 1 << 16
# A file takes documents until it holds this many tokens, about 2 bytes each.
FILE_TOKENS = 1 << 24
# Texts are encoded together up to this many bytes; a longer text comes alone.
SLICE_BYTES = 1 << 23
# Pieces of text whose tokens a Python worker remembers, about 200 bytes each.
KNOWN_PIECES = 3 << 18


def _pack(array: np.ndarray) -> bytes:
    return pa.compress(array.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, dtype: str, n: int) -> np.ndarray:
    size = n * np.dtype(dtype).itemsize
    return np.frombuffer(pa.decompress(data, decompressed_size=size, codec="zstd", asbytes=True) if n else b"", dtype)


def encode(ids: np.ndarray, doc_ids: list[int | None], lengths: np.ndarray) -> bytes:
    """The file of ``ids``: the tokens of documents ``doc_ids``, which have ``lengths`` tokens each."""
    planes = max(1, int(ids.max(initial=0)).bit_length())
    current = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    blocks, sizes, ones, zeros = [], [], [], []
    for plane in range(planes):
        bits = current & current.dtype.type(1 << (planes - 1 - plane)) != 0
        for first in range(0, len(bits), BLOCK_BITS):
            part = bits[first : first + BLOCK_BITS]
            blocks.append(_pack(np.packbits(part)))
            sizes.append(len(blocks[-1]))
            ones.append(int(np.count_nonzero(part)))
        low = np.flatnonzero(~bits)
        zeros.append(len(low))
        current = current.take(np.concatenate([low, np.flatnonzero(bits)]))
    known = np.array([d is not None for d in doc_ids], bool)
    values = np.array([d or 0 for d in doc_ids], np.int64)
    parts = [_pack(known), _pack(values), _pack(lengths.astype(np.int64)), _pack(np.array(sizes, np.int64)), _pack(np.array(ones, np.int64))]
    header = {"tokens": len(ids), "documents": len(doc_ids), "zeros": zeros, "parts": [len(p) for p in parts]}
    text = json.dumps(header).encode()
    return b"".join([MAGIC, struct.pack("<I", len(text)), text, *parts, *blocks])


class TokenFile:
    """Questions to one token file, given its bytes (or a memory map of it)."""

    def __init__(self, data):
        self.data = memoryview(data)
        if bytes(self.data[: len(MAGIC)]) != MAGIC:
            raise ValueError("not a token file")
        at = len(MAGIC) + 4
        length = struct.unpack("<I", self.data[at - 4 : at])[0]
        header = json.loads(bytes(self.data[at : at + length]))
        at += length
        parts = []
        for size in header["parts"]:
            parts.append(bytes(self.data[at : at + size]))
            at += size
        self.n, self.zeros, docs = header["tokens"], header["zeros"], header["documents"]
        self.per_plane = -(-self.n // BLOCK_BITS)
        known, values = _unpack(parts[0], "?", docs), _unpack(parts[1], "<i8", docs)
        self.doc_ids = [int(v) if k else None for k, v in zip(known, values, strict=True)]
        self.starts = np.concatenate([[0], np.cumsum(_unpack(parts[2], "<i8", docs))])
        n_blocks = self.per_plane * len(self.zeros)
        self.places = at + np.concatenate([[0], np.cumsum(_unpack(parts[3], "<i8", n_blocks))])
        # Ones before each block of a plane, and in the whole plane.
        ones = _unpack(parts[4], "<i8", n_blocks).reshape(len(self.zeros), self.per_plane)
        self.ones = np.concatenate([np.zeros((len(self.zeros), 1), np.int64), np.cumsum(ones, axis=1)], axis=1)
        self.block = lru_cache(maxsize=256)(self._block)

    def _block(self, plane: int, number: int) -> np.ndarray:
        """The bits of one block."""
        i = plane * self.per_plane + number
        n = min(BLOCK_BITS, self.n - number * BLOCK_BITS)
        packed = _unpack(bytes(self.data[self.places[i] : self.places[i + 1]]), "u1", -(-n // 8))
        return np.unpackbits(packed, count=n)

    def rank(self, plane: int, place: int) -> int:
        """Ones of a plane before ``place``."""
        number, rest = divmod(place, BLOCK_BITS)
        return int(self.ones[plane, number]) + (int(np.count_nonzero(self.block(plane, number)[:rest])) if rest else 0)

    def select(self, plane: int, bit: int, n: int) -> int:
        """Place of the n-th ``bit``, from 0, of a plane."""
        before = self.ones[plane] if bit else np.minimum(np.arange(self.per_plane + 1) * BLOCK_BITS, self.n) - self.ones[plane]
        number = int(np.searchsorted(before, n, "right")) - 1
        return number * BLOCK_BITS + int(np.flatnonzero(self.block(plane, number) == bit)[n - before[number]])

    def token(self, place: int) -> int:
        """The token at a place."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            bit = int(self.block(plane, place // BLOCK_BITS)[place % BLOCK_BITS])
            ones = self.rank(plane, place)
            value, place = value * 2 + bit, zeros + ones if bit else place - ones
        return value

    def _range(self, token: int, first: int, last: int) -> tuple[int, int]:
        """Where the occurrences of a token in [first, last) end up behind the last plane."""
        for plane, zeros in enumerate(self.zeros):
            a, b = self.rank(plane, first), self.rank(plane, last)
            bit = token >> (len(self.zeros) - 1 - plane) & 1
            first, last = (zeros + a, zeros + b) if bit else (first - a, last - b)
        return first, last

    def count(self, token: int, first: int = 0, last: int | None = None) -> int:
        """Occurrences of a token in places [first, last)."""
        if token >> len(self.zeros):
            return 0
        a, b = self._range(token, first, self.n if last is None else last)
        return b - a

    def find(self, token: int, n: int) -> int:
        """Place of the n-th occurrence, from 0, of a token."""
        if not 0 <= n < self.count(token):
            raise IndexError(f"token {token} has no occurrence {n}")
        place = self._range(token, 0, self.n)[0] + n
        for plane in range(len(self.zeros) - 1, -1, -1):
            bit = token >> (len(self.zeros) - 1 - plane) & 1
            place = self.select(plane, bit, place - self.zeros[plane] if bit else place)
        return place

    def tokens(self) -> np.ndarray:
        """All tokens in order, put together from the last plane back to the first."""
        values = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for plane in range(len(self.zeros) - 1, -1, -1):
            bits = np.concatenate([self._block(plane, b) for b in range(self.per_plane)] or [np.zeros(0, np.uint8)]) == 1
            high = values.dtype.type(1 << (len(self.zeros) - 1 - plane))
            before = np.empty_like(values)
            before[np.flatnonzero(~bits)] = values[: self.zeros[plane]]
            before[np.flatnonzero(bits)] = values[self.zeros[plane] :] | high
            values = before
        return values


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path; one without a scheme lies in a folder that all machines share."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def cuts(data: np.ndarray) -> np.ndarray:
    """Marks the places where byte-level tokenizers always part a text, from its UTF-8 bytes.

    That is before a space and what follows it, at the end of a word, and around a single line break.
    Not all such places are found, only those that the neighbouring ASCII characters prove.
    """
    graph = (data > 0x20) & (data < 0x7F)
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    # A character of more bytes may be a space too, unless it begins with one of these.
    visible = graph | ((data >= 0xC3) & (data <= 0xDF))
    found = np.zeros(len(data), bool)
    found[:-1] |= (data[:-1] == 0x20) & visible[1:]
    found[1:] |= letter[:-1] & graph[1:] & ~letter[1:]
    line = data == 0x0A
    found[1:] |= graph[:-1] & line[1:]
    found[2:] |= graph[:-2] & line[1:-1] & graph[2:]
    return found


class Encoder:
    """Encodes texts in bulk: each distinct piece between two cuts goes to the tokenizer once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        self.added = [t["content"].encode() for t in parts["added_tokens"]]
        # Other tokenizers may join what the cuts part; their texts stay whole.
        self.cuttable = (
            split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
            and not parts["normalizer"] and not any(a.strip().isalpha() for a in self.added)
        )
        self.known: dict[bytes, bytes] = {}

    def pieces(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bounds of the pieces of texts that lie between ``bounds``."""
        # A text may hold a token's own name, which is one token only if it stays whole.
        whole = not self.cuttable or any(a in data.tobytes() for a in self.added)
        found = np.append(np.zeros(len(data), bool) if whole else cuts(data), True)
        found[bounds] = True
        return np.flatnonzero(found)

    def piece_ids(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The packed ids of each piece."""
        # The split pattern keeps a word of ASCII letters whole, so it can go straight to the model, where
        # the byte-level alphabet writes its leading space as the letter U+0120.
        words = [self.cuttable and p[p[:1] == b" " :].isalpha() for p in pieces]
        others = [p.decode() for p, word in zip(pieces, words, strict=True) if not word]
        encoded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        tokenize = self.tokenizer.model.tokenize
        for piece, word in zip(pieces, words, strict=True):
            ids = [t.id for t in tokenize(piece.decode().replace(" ", "\u0120"))] if word else next(encoded).ids
            yield array("I", ids).tobytes()

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all tokens of consecutive texts, and the number of tokens before each text and in all."""
        at = self.pieces(data, bounds)
        buffers = [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
        found = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, buffers).dictionary_encode()
        distinct = found.dictionary.to_pylist()
        ids = [*map(self.known.get, distinct)]
        new = [i for i, known in enumerate(ids) if known is None]
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known.clear()
        for i, found_ids in zip(new, self.piece_ids([distinct[i] for i in new]), strict=True):
            ids[i] = self.known[distinct[i]] = found_ids
        lengths = np.array([len(i) // 4 for i in ids], np.int64)
        lists = pa.LargeListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(lengths)])), pa.array(np.frombuffer(b"".join(ids), np.uint32))
        )
        before = np.concatenate([[0], np.cumsum(lengths[found.indices.to_numpy()])])
        return lists.take(found.indices).flatten().to_numpy(), before[np.searchsorted(at, bounds)]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer; it stays between the tasks of a Python worker."""
    return Encoder(definition)


def write(docs: DataFrame, folder: str, tokenizer: str, end: int = 0, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write the tokens of ``docs`` (doc_id, text) into a new folder under ``folder``, in ascending doc_id order.

    ``tokenizer`` is the definition (JSON text) of a tokenizer of the tokenizers library; ``end`` is
    added after each document.  Returns the manifest: file, ``start`` (tokens in all files before it) and tokens.

    Null texts are empty.  Documents without a doc_id come first, equal doc_ids in the order of their texts'
    hashes.  A file takes whole documents, a slice of SLICE_BYTES or one longer text at
    a time, until it holds ``file_tokens``.  Other columns are not read.  An empty table gives no file.
    """
    run = new_run(folder)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write_file(ids: list[np.ndarray], doc_ids: list, order: int) -> pa.RecordBatch:
        system, path = _open(run)
        system.create_dir(path, recursive=True)
        name = f"tokens-{uuid.uuid4().hex}.wm"
        data = encode(np.concatenate(ids), doc_ids, np.array([len(i) for i in ids]))
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            out.write(data)
        columns = [pa.array([f"{run}/{name}"]), pa.array([order], pa.int32()), pa.array([sum(map(len, ids))])]
        return pa.RecordBatch.from_arrays(columns, names=["file", "place", "tokens"])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, doc_ids, held, files = [], [], 0, 0
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in slices(offsets, SLICE_BYTES):
                part = data[offsets[first] : offsets[last]]
                found, before = encoder(definition.value).encode(part, offsets[first : last + 1] - offsets[first])
                ids += [np.append(found[a:b], np.uint32(end)) for a, b in zip(before, before[1:], strict=False)]
                doc_ids += batch.column("doc_id")[first:last].to_pylist()
                held += len(found) + last - first
                if held >= file_tokens:
                    yield write_file(ids, doc_ids, files)
                    ids, doc_ids, held, files = [], [], 0, files + 1
        if ids:
            yield write_file(ids, doc_ids, files)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    written = ranged.mapInArrow(tokenize, "file string, place int, tokens bigint").withColumn("part", F.spark_partition_id())
    manifest = running_totals(cut_lineage(written), [], ["part", "place"], {"start": F.col("tokens")}, inclusive=False)
    return manifest.select("file", "start", "tokens")


def read(manifest: DataFrame) -> DataFrame:
    """One row per document of the token files: doc_id, start (tokens of all documents before it), n_tokens, ids_crc32.

    ``ids_crc32`` is the checksum of the document's ids as little-endian 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                system, path = _open(file)
                with system.open_input_file(path) as source:
                    held = TokenFile(source.read())
                ids = held.tokens().astype("<u4")
                ends = held.starts.tolist()
                sums = [crc32(ids[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held.doc_ids, pa.int64()), pa.array(start + held.starts[:-1]), pa.array(np.diff(held.starts)), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # A row stands for a whole file, so the rows are dealt out evenly and not merged by their own small size.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = manifest.select("file", "start").repartition(tasks)
    return files.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
