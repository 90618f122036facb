"""Batch text encoding with a `tokenizers` vocabulary, deduplicating words when that cannot change the result."""

import json
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallylake.llm.words import SPACE, counts_to_offsets

_PARTS_PER_CALL = 256
_DELIMITERS = ".,;:!?\n"
_IS_DELIMITER = np.isin(np.arange(256), list(_DELIMITERS.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class BatchEncoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A byte-level tokenizer never merges across a word's leading space, or a letter with a following delimiter.
    Texts can therefore be split at these boundaries, each distinct part encoded once, and the token IDs
    concatenated. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._works_in_parts = _works_in_parts(settings)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added_token_lead_bytes = [
            token["content"].encode()[0] for token in settings["added_tokens"]
        ]
        self._starts_word = np.arange(256) > SPACE
        self._starts_word[_UNICODE_SPACE_LEAD_BYTES + added_token_lead_bytes] = False

    def encode(self, batches: Sequence[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token IDs of each text, one array per batch. Larger inputs benefit more from deduplication."""
        if not self._works_in_parts:
            yield from map(self._encode_each, batches)
            return
        parts, text_offsets = zip(*map(self._cut, batches))
        dict_array = pa.chunked_array(parts).dictionary_encode().combine_chunks()
        ids_by_part = self._encode_parts(dict_array.dictionary)
        for batch_start, offsets in zip(
            counts_to_offsets(list(map(len, parts))), text_offsets
        ):
            ids = ids_by_part.take(
                dict_array.indices[batch_start : batch_start + offsets[-1]]
            )
            yield pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into zero-copy parts, and return them with each text's offsets into the parts array."""
        texts = texts.cast(pa.string())
        _, offsets, buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]]
        text_starts = offsets - offsets[0]
        spaces = np.flatnonzero(data[:-1] == SPACE)
        delimiters = 1 + np.flatnonzero(_IS_DELIMITER.take(data[1:]))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[spaces] = self._starts_word[data[spaces + 1]]
        is_split[text_starts - 1] = False
        is_split[delimiters] = _IS_LETTER[data[delimiters - 1]]
        is_split[text_starts] = True
        splits = offsets[0] + np.flatnonzero(is_split).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), buffer
        ), splits.searchsorted(offsets)

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode parts, batching those that start a word and, with a dummy prefix, those that start with a delimiter."""
        _, offsets, buffer = parts.buffers()
        data = np.frombuffer(buffer or b" ", np.uint8)
        starts = np.frombuffer(offsets, np.int32)[: len(parts)]
        is_multibyte = pc.binary_length(parts).to_numpy() > 1
        is_word = (
            is_multibyte
            & (data[starts] == SPACE)
            & self._starts_word[data[starts + is_multibyte]]
        )
        is_delimiter = _IS_DELIMITER[data[starts]]
        group_indices = [
            np.flatnonzero(mask)
            for mask in (is_word, is_delimiter, ~is_word & ~is_delimiter)
        ]
        word_parts, delimiter_parts, other_parts = map(parts.take, group_indices)
        prefixed_ids = self._encode_together(
            pc.binary_join_element_wise(" a", delimiter_parts, "")
        )
        delimiter_ids = pc.list_slice(
            prefixed_ids, len(self._encode_each(pa.array([" a"])).values)
        )
        encoded = pa.concat_arrays(
            [
                self._encode_together(word_parts),
                delimiter_ids,
                self._encode_each(other_parts),
            ]
        )
        return encoded.take(np.argsort(np.concatenate(group_indices), kind="stable"))

    def _encode_together(self, parts: pa.Array) -> pa.ListArray:
        """Encode parts in concatenated chunks, then split the IDs back into parts using token byte lengths."""
        chunk_offsets = np.append(np.arange(0, len(parts), _PARTS_PER_CALL), len(parts))
        ids = self._encode_each(
            pc.binary_join(pa.ListArray.from_arrays(chunk_offsets, parts), "")
        ).values
        token_starts = counts_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            token_starts.searchsorted(
                counts_to_offsets(pc.binary_length(parts).to_numpy())
            ),
            ids,
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for (encoding,) in encodings],
            pa.list_(pa.uint32()),
        )


def _works_in_parts(settings: dict) -> bool:
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    model = settings["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = settings.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    alters_tokens = any(
        model.get(name)
        for name in ("continuing_subword_prefix", "end_of_word_suffix", "unk_token")
    )
    has_unsupported_added_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"]) & {" ", *_DELIMITERS}
        or not token["content"].isascii()
        for token in settings["added_tokens"]
    )
    return bool(
        is_byte_level
        and not (alters_text or alters_tokens or has_unsupported_added_tokens)
    )
