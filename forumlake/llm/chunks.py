"""Split texts into roughly word-sized chunks that can be tokenised independently without changing the result.

About 90% of the words in a batch are duplicates. Splitting only at token boundaries lets Python process each distinct
chunk once, and leaves the rest to Arrow and NumPy.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Latin, Greek and Cyrillic letters, which are classified the same way in all Unicode versions.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
# Number of chunks a task should cache across batches.
CHUNK_CACHE_SIZE = 1 << 18

_BATCH_BYTES = 4 << 20
_OTHER, _SPACE, _LETTER, _STOP = range(4)

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded chunks for a batch of texts.

    Text `i` is the concatenation of `distinct[j]` for `j` in `indices[bounds[i] : bounds[i + 1]]`.
    """

    distinct: np.ndarray
    indices: np.ndarray
    bounds: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one entry per distinct chunk, over the chunks of each text."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(values[self.indices], dtype=np.int64)]
        )
        return np.diff(prefix_sums[self.bounds])

    def encoded(
        self, encode: Callable[[str], bytes], dtype: type[np.integer]
    ) -> list[np.ndarray]:
        """Encode each distinct chunk once and return the concatenated values for each text."""
        encoded_chunks = pa.array(list(map(encode, self.distinct)), pa.large_binary())
        values = np.frombuffer(
            encoded_chunks.take(self.indices).buffers()[2] or b"", dtype
        )
        counts = self.sum_per_text(
            pc.binary_length(encoded_chunks).to_numpy() // values.itemsize
        )
        return np.split(values, np.cumsum(counts))[:-1]


def split_into_chunks(texts: pa.Array, split_words: bool = True) -> Chunks:
    """Split non-null texts before whitespace and between a letter and a full stop or comma.

    If `split_words` is false, each text is a single chunk.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    if split_words:
        is_start[_find_split_points(data)] = True
    starts = np.flatnonzero(is_start)
    chunks = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    encoded = chunks.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return Chunks(
        distinct, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def iter_bounded_batches(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield non-empty batches of at most 4 MiB, preserving row order. A single-row batch may exceed the limit."""
    for batch in batches:
        if batch.nbytes > _BATCH_BYTES and len(batch) > 1:
            yield from iter_bounded_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def _find_split_points(data: np.ndarray) -> np.ndarray:
    offsets = np.flatnonzero(np.isin(_CHAR_CLASSES[0], (_SPACE, _STOP))[data[2:]]) + 2
    prev_class = _CHAR_CLASSES[data[offsets - 2], data[offsets - 1]]
    return offsets[
        np.where(
            _CHAR_CLASSES[0][data[offsets]] == _SPACE,
            prev_class != _SPACE,
            prev_class == _LETTER,
        )
    ]


def _build_char_class_table() -> np.ndarray:
    """Build a character class lookup table indexed by the last two UTF-8 bytes.

    Any character with the same trailing bytes as whitespace is classed as whitespace. At worst, this skips a split.
    """
    table = np.full((256, 256), _OTHER, np.uint8)
    for char in map(chr, range(0x3001)):
        is_letter = char in LETTERS
        if char_class := (
            _SPACE
            if char.isspace()
            else _LETTER if is_letter else _STOP if char in ".," else _OTHER
        ):
            *leading_bytes, last_byte = char.encode()
            table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = (
                char_class
            )
    # Python treats the four ASCII separator control characters as whitespace, but tokenizers don't.
    table[:, 0x1C:0x20] = _OTHER
    return table


_CHAR_CLASSES = _build_char_class_table()
