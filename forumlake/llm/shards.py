"""Binary shard format for token ids. Training code needs only NumPy and Arrow to read it.

Shard layout (all little-endian):

    blocks    one per document: its ids at `width` bits each, least significant bit first, padded to a byte boundary
    index     one `INDEX_ENTRY` per block
    trailer   the byte offset of the index, the number of blocks, the bit width, and the magic bytes

Any range of ids can therefore be fetched in one contiguous read, at an offset computed from the index.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

INDEX_ENTRY = np.dtype(
    [("offset", "<i8"), ("n_tokens", "<i8"), ("doc_id", "<i8"), ("has_id", "?")]
)

_MAGIC = b"TOKPAK1"
_TRAILER = "<qqB7s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)


def bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to store any id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Bit-pack ids at `width` bits each. `width` must fit every id and be at most 32."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(
        -1, 32
    )
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(data: bytes, bit_offsets: np.ndarray, width: int) -> np.ndarray:
    """Unpack the ids at the given bit offsets of `data` as unsigned 32-bit integers."""
    word_at_byte = np.ndarray(len(data), "<i8", data + bytes(8), strides=1)
    return (
        (word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << width) - 1)
    ).astype("<u4")


class ShardWriter:
    """Appends documents to a new shard. Only the index is held in memory."""

    def __init__(self, stream: pa.NativeFile, width: int):
        self._stream = stream
        self._width = width
        self._index = bytearray()
        self._block_bytes = 0
        self.n_documents = 0
        self.n_tokens = 0

    @property
    def n_bytes(self) -> int:
        return self._block_bytes + len(self._index) + _TRAILER_BYTES

    def append(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._index += np.array(
            (self._block_bytes, len(ids), doc_id or 0, doc_id is not None), INDEX_ENTRY
        ).tobytes()
        self._block_bytes += self._stream.write(pack(ids, self._width))
        self.n_documents += 1
        self.n_tokens += len(ids)

    def finish(self) -> None:
        """Write the index and the trailer. Readers reject a shard without them."""
        self._stream.write(self._index)
        self._stream.write(
            struct.pack(
                _TRAILER, self._block_bytes, self.n_documents, self._width, _MAGIC
            )
        )


class Shard:
    """Random-access reader for an open shard. `starts` holds each document's token offset, then the total count."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer = file.read_at(_TRAILER_BYTES, max(0, file.size() - _TRAILER_BYTES))
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(_MAGIC):
            raise ValueError("The file is not a complete shard of token ids")
        index_offset, n_documents, self.width, _ = struct.unpack(_TRAILER, trailer)
        self.index = np.frombuffer(
            file.read_at(n_documents * INDEX_ENTRY.itemsize, index_offset), INDEX_ENTRY
        )
        self.starts = np.concatenate([[0], np.cumsum(self.index["n_tokens"])])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions [start, stop). The range may span documents."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(
                f"The shard holds {self.starts[-1]} ids, not those from {start} to {stop}"
            )
        if start == stop:
            return np.empty(0, "<u4")
        start_doc = np.searchsorted(self.starts, start, "right") - 1
        end_doc = np.searchsorted(self.starts, stop)
        ids_per_block = np.diff(
            np.clip(self.starts[start_doc : end_doc + 1], start, stop)
        )
        cumulative_padding = (
            8 * self.index["offset"][start_doc:end_doc]
            - self.width * self.starts[start_doc:end_doc]
        )
        bit_offsets = self.width * np.arange(start, stop) + np.repeat(
            cumulative_padding, ids_per_block
        )
        start_byte = bit_offsets[0] // 8
        end_byte = (bit_offsets[-1] + self.width + 7) // 8
        return unpack(
            self._file.read_at(end_byte - start_byte, start_byte),
            bit_offsets - 8 * start_byte,
            self.width,
        )

    def document(self, doc_index: int) -> np.ndarray:
        """Read the token ids of the document at the given zero-based index."""
        return self.ids(self.starts[doc_index], self.starts[doc_index + 1])

    def runs(self, n_tokens: int) -> Iterator[tuple[int, int]]:
        """Yield half-open ranges of document indices, each covering about `n_tokens` tokens."""
        start_doc = 0
        while start_doc < len(self.index):
            end_doc = min(
                len(self.index),
                int(np.searchsorted(self.starts, self.starts[start_doc] + n_tokens)),
            )
            yield start_doc, end_doc
            start_doc = end_doc
