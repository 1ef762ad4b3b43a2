"""The TFRecord file format and the ``Example`` message, encoded and decoded in batches.

A record is::

    uint64 length | uint32 masked_crc32c(length) | data | uint32 masked_crc32c(data)

little-endian, where ``masked(c) = ((c >> 15) | (c << 17)) + 0xa282ead8``
modulo 2**32 and CRC32C is the Castagnoli CRC. A file is records back to
back, optionally GZIP-compressed as a whole.

``data`` is an ``Example``: a map from feature name to one of a bytes list,
a packed float32 list or a packed int64 list. Writing encodes the wire
format directly; reading parses it with protobuf message classes built at
run time, so the two directions are independent implementations.

CRCs are computed for many records at once with NumPy: one table lookup per
byte column across all of them. Files are read in pieces, so what is held at a time depends on the longest record, not on the file.
"""

from __future__ import annotations

import functools
import io
import math
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

import numpy as np

CASTAGNOLI = 0x82F63B78
MASK_DELTA = 0xA282EAD8


def _crc_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ CASTAGNOLI if c & 1 else c >> 1
        table[i] = c
    return table


_TABLE = _crc_table()


#: Longer strings are cut into pieces of this size, and as many strings are laid out together as fit into SLAB bytes.
PIECE, SLAB = 4096, 1 << 24
#: A file is read and decompressed in steps of this size.
STEP = 1 << 20


def _registers(columns: np.ndarray, active: np.ndarray, start: int) -> np.ndarray:
    """CRC registers after the strings in the columns of a matrix; ``active[j]`` of them (the first ones) have a byte ``j``."""
    crc = np.full(columns.shape[1], start, np.uint32)
    for row, k in zip(columns, active.tolist()):
        c = crc[:k]
        crc[:k] = _TABLE[(c ^ row[:k]) & 0xFF] ^ (c >> 8)
    return crc


@functools.lru_cache(maxsize=1)
def _past_zeros() -> np.ndarray:
    """Tables, one for each byte of a register, that move it past PIECE zero bytes."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(PIECE):
        bits = _TABLE[bits & 0xFF] ^ (bits >> 8)
    values = np.arange(256)
    return np.array([np.bitwise_xor.reduce(np.where(values[:, None] >> np.arange(8) & 1, bits[8 * k : 8 * k + 8], np.uint32(0)), axis=1) for k in range(4)])


def _long_crc(data: bytes) -> int:
    """The CRC of one long string from those of its pieces. Zeros in front of a string leave a register of zero as it is."""
    padded = np.zeros(-(-len(data) // PIECE) * PIECE, np.uint8)
    padded[len(padded) - len(data) :] = np.frombuffer(data, np.uint8)
    padded[len(padded) - len(data) :][:4] ^= 0xFF  # the register starts with ones
    past, register = _past_zeros().tolist(), 0
    for rows in (padded[k : k + SLAB].reshape(-1, PIECE) for k in range(0, len(padded), SLAB)):
        for piece in _registers(np.ascontiguousarray(rows.T), np.full(PIECE, len(rows)), 0).tolist():
            register = past[0][register & 255] ^ past[1][register >> 8 & 255] ^ past[2][register >> 16 & 255] ^ past[3][register >> 24] ^ piece
    return register


def crc32c_many(chunks: Sequence[bytes]) -> np.ndarray:
    """CRC32C of every byte string in ``chunks``, as uint32.

    Strings of similar length are laid out as columns of a padded matrix, so
    step ``j`` updates all of them that still have a byte ``j``. A long string costs its own size once.
    """
    lens = np.fromiter((len(c) for c in chunks), dtype=np.int64, count=len(chunks))
    order = np.argsort(-lens, kind="stable")
    out = np.empty(len(chunks), dtype=np.uint32)
    first = int((lens > PIECE).sum())
    for i in order[:first]:
        out[i] = _long_crc(chunks[i])
    while first < len(order):
        some = order[first : first + max(1, SLAB // max(1, int(lens[order[first]])))]
        sizes = lens[some]
        columns = np.zeros((len(some), int(sizes[0])), np.uint8)
        columns[np.arange(columns.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(chunks[i] for i in some), np.uint8)
        active = np.searchsorted(-sizes, -np.arange(columns.shape[1]), side="left")
        out[some] = _registers(np.ascontiguousarray(columns.T), active, 0xFFFFFFFF)
        first += len(some)
    return out ^ np.uint32(0xFFFFFFFF)


def crc32c(data: bytes) -> int:
    return int(crc32c_many([data])[0])


def mask(crc: np.ndarray | int) -> np.ndarray | int:
    """The masked form of a CRC stored in record files."""
    c = np.asarray(crc, dtype=np.uint64)
    m = (((c >> np.uint64(15)) | (c << np.uint64(17))) + np.uint64(MASK_DELTA)) & np.uint64(0xFFFFFFFF)
    return m.astype(np.uint32) if isinstance(crc, np.ndarray) else int(m)


def frame(payloads: Sequence[bytes]) -> bytes:
    """Frame encoded records into the bytes of one record file."""
    if not payloads:
        return b""
    lengths = [struct.pack("<Q", len(p)) for p in payloads]
    lcrc = mask(crc32c_many(lengths))
    dcrc = mask(crc32c_many(payloads))
    parts = []
    for ln, lc, p, dc in zip(lengths, lcrc.tolist(), payloads, dcrc.tolist()):
        parts += [ln, struct.pack("<I", lc), p, struct.pack("<I", dc)]
    return b"".join(parts)


OK, TRUNCATED, CHECKSUM = "ok", "truncated", "checksum"


class Damaged(ValueError):
    """A file that is cut short or fails a checksum; ``status`` says which."""

    def __init__(self, status: str):
        super().__init__(status)
        self.status = status


def _decompressed(stream: BinaryIO) -> Iterator[bytes]:
    """The contents of GZIP data (all members), up to the byte where it breaks off or fails."""
    inflate = None
    while data := stream.read(STEP):
        while data:
            inflate = inflate or zlib.decompressobj(16 + zlib.MAX_WBITS)
            before = inflate.copy()
            try:
                while data and not inflate.eof:
                    yield inflate.decompress(data, STEP)
                    before, data = inflate.copy(), inflate.unconsumed_tail
            except zlib.error:
                try:  # what the failed step held before its damage
                    for k in range(len(data)):
                        yield before.decompress(data[k : k + 1])
                except zlib.error:
                    pass
                raise Damaged(TRUNCATED) from None
            if inflate.eof:
                data, inflate = inflate.unused_data, None
    if inflate is not None:
        raise Damaged(TRUNCATED)


def _whole_frames(data: bytes) -> tuple[list[bytes], int, int, str]:
    """The intact records at the start of ``data``, the bytes they take, the bytes that the next one needs, and ``ok`` or ``checksum``."""
    place, spans, headers, stored = 0, [], [], []
    need = 16
    while len(data) - place >= 12:
        length, check = struct.unpack_from("<QI", data, place)
        headers.append(data[place : place + 8])
        stored.append(check)
        need = 16 + length
        if len(data) - place < need:
            break
        spans.append((place + 12, place + 12 + length))
        place, need = place + need, 16
    if bad := np.flatnonzero(mask(crc32c_many(headers)) != np.array(stored, np.uint32)).tolist():
        spans = spans[: bad[0]]
    records = [data[a:b] for a, b in spans]
    wrong = np.flatnonzero(mask(crc32c_many(records)) != np.array([struct.unpack_from("<I", data, b)[0] for _, b in spans], np.uint32)).tolist()
    return records[: wrong[0]] if wrong else records, place, need, CHECKSUM if bad or wrong else OK


def records(stream: BinaryIO, gzip: bool) -> Iterator[list[bytes]]:
    """The records of a file in batches of about STEP bytes, a longer one alone.

    Ends with ``Damaged`` after the last record before the first problem: ``truncated``
    when the file ends inside a record or its GZIP data fails anywhere, ``checksum`` when a length or data checksum fails.
    """
    pieces = _decompressed(stream) if gzip else iter(lambda: stream.read(STEP), b"")
    held, size, need = [], 0, 16
    for piece in _until_damage(pieces):
        if piece is None:
            raise Damaged(TRUNCATED)
        held.append(piece)
        size += len(piece)
        if size < need:
            continue
        data = b"".join(held)
        found, used, need, status = _whole_frames(data)
        if found:
            yield found
        if status != OK:
            if None in _until_damage(pieces):
                status = TRUNCATED
            raise Damaged(status)
        held, size = [data[used:]], len(data) - used
    if size:
        *_, status = _whole_frames(b"".join(held))
        raise Damaged(TRUNCATED if status == OK else status)


def _until_damage(pieces: Iterator[bytes]) -> Iterator[bytes | None]:
    """The pieces, then None if they end with damage."""
    try:
        yield from pieces
    except Damaged:
        yield None


def read_file(data: bytes, gzip: bool) -> tuple[list[bytes], str]:
    """All intact records before the first problem of a file held in memory, and its status."""
    found: list[bytes] = []
    try:
        for batch in records(io.BytesIO(data), gzip):
            found += batch
    except Damaged as damage:
        return found, damage.status
    return found, OK


def split_records(data: bytes) -> tuple[list[bytes], str]:
    """``read_file`` for a file that isn't compressed."""
    return read_file(data, False)


# ---- Example encoding (wire format written directly) ----


def _varint(v: int) -> bytes:
    v &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _ld(field_tag: int, body: bytes) -> bytes:
    return bytes([field_tag]) + _varint(len(body)) + body


def bytes_feature(values: Iterable[bytes]) -> bytes:
    """An encoded ``Feature`` holding a bytes list."""
    return _ld(0x0A, b"".join(_ld(0x0A, v) for v in values))


def float_feature(values: Sequence[float]) -> bytes:
    """An encoded ``Feature`` holding a packed float32 list."""
    packed = struct.pack(f"<{len(values)}f", *values) if values else b""
    return _ld(0x12, _ld(0x0A, packed) if values else b"")


def int64_feature(values: Sequence[int]) -> bytes:
    """An encoded ``Feature`` holding a packed int64 list."""
    packed = b"".join(_varint(int(v)) for v in values)
    return _ld(0x1A, _ld(0x0A, packed) if values else b"")


def example(features: Sequence[tuple[str, bytes]]) -> bytes:
    """An encoded ``Example`` from ``(name, encoded Feature)`` pairs, in the given order."""
    entries = b"".join(
        _ld(0x0A, _ld(0x0A, name.encode("utf-8")) + _ld(0x12, feat)) for name, feat in features
    )
    return _ld(0x0A, entries)


def to_float32(v: float) -> float:
    """Round a double to the nearest float32; beyond the range gives infinity."""
    if math.isnan(v) or math.isinf(v):
        return v
    try:
        return struct.unpack("<f", struct.pack("<f", v))[0]
    except OverflowError:
        return math.copysign(math.inf, v)


def text_form(v) -> str:
    """The plain string form of a value, as Python's ``str`` gives it.

    Timestamps read ``YYYY-MM-DD HH:MM:SS`` with ``.ffffff`` only when the
    microseconds are nonzero; decimals keep their scale; lists and dicts
    use Python's notation.
    """
    return str(v)
