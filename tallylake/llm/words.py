"""Vectorised word splitting for batches of texts, using NumPy arrays of byte offsets and 64-bit hashes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return an order-sensitive hash for each sliding window of `size` hashes."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, size):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix64(combined)


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each segment, and return them with the updated offsets."""
    values = values.copy()
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as newline-terminated UTF-8, and return the bytes with each text's offsets."""
    empty, newline = pa.array([b"", b"\n"], pa.large_binary())
    lines = pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, newline)
    offsets = counts_to_offsets(pc.binary_length(lines).to_numpy())
    return lines.buffers()[2][: offsets[-1]].to_pybytes(), offsets


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively from 0 across the batch.

    Attributes:
        source: Concatenated bytes of the texts, each followed by a newline.
        data: Copy of `source` with A-Z lowercased and every separator replaced by a space.
        text_bounds: Text i is `data[text_bounds[i]:text_bounds[i + 1]]`, including a trailing space.
        starts: Start offset of each word in `data`.
        ends: End offset of each word in `data`.
        bounds: Text i contains the words from index `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    source: bytes
    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts into words on the given ASCII separators."""
        return cls._between_spaces(*_replace_separators(texts, separators))

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase words, removing punctuation, including typographic quotes, dashes and spaces."""
        source, data, text_bounds = _replace_separators(
            pc.utf8_lower(texts), NOT_ALPHANUMERIC
        )
        latin1_symbols = np.flatnonzero(data == 0xC2)  # U+0080 to U+00BF
        lead_positions = np.flatnonzero(data == 0xE2)
        general_punctuation = lead_positions[
            data[lead_positions + 1] == 0x80
        ]  # U+2000 to U+203F
        data[latin1_symbols[:, None] + np.arange(2)] = SPACE
        data[general_punctuation[:, None] + np.arange(3)] = SPACE
        return cls._between_spaces(source, data, text_bounds)

    @classmethod
    def _between_spaces(
        cls, source: bytes, data: np.ndarray, text_bounds: np.ndarray
    ) -> "Words":
        word_boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(
            source,
            data,
            text_bounds,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in `data` to code point offsets within their texts."""
        continuations = np.flatnonzero(
            np.frombuffer(self.source, np.uint8) & 0xC0 == 0x80
        )
        starts = self.text_bounds[
            np.searchsorted(self.text_bounds, positions, "right") - 1
        ]
        return (
            positions
            - starts
            - (
                continuations.searchsorted(positions)
                - continuations.searchsorted(starts)
            )
        )

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `stem_bytes` bytes if given."""
        lengths = self.ends - self.starts
        if stem_bytes:
            lengths = np.minimum(lengths, stem_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts]
                & _BYTE_PREFIX_MASKS.take(remaining_bytes, mode="clip")
            )

        hashes = (
            hash_chunks(self.starts, lengths)
            + lengths.view(np.uint64) * _GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tails = (lengths[long_words] - 1) // 8
        offsets = 8 * concat_ranges(1, n_tails)
        tails = hash_chunks(
            np.repeat(self.starts[long_words], n_tails) + offsets,
            np.repeat(lengths[long_words], n_tails) - offsets,
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tails + offsets.view(np.uint64)), counts_to_offsets(n_tails)[:-1]
        )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return `size`-word shingle hashes and per-text offsets. A shorter, non-empty text yields one shingle."""
        padded = np.insert(self.hashes(), np.repeat(self.bounds[1:], size - 1), 0)
        text_starts = self.bounds[:-1] + (size - 1) * np.arange(len(self.counts))
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return ngram_hashes(padded, size)[
            concat_ranges(text_starts, counts)
        ], counts_to_offsets(counts)


def _replace_separators(
    texts: pa.Array, separators: bytes
) -> tuple[bytes, np.ndarray, np.ndarray]:
    content, offsets = concat_utf8(texts)
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    data = bytearray(
        content.translate(
            bytes.maketrans(upper + separators, lower + b" " * len(separators))
        )
    )
    data += b" " * 8  # Pad the buffer because hashing reads eight bytes at a time.
    return content, np.frombuffer(data, np.uint8), offsets
