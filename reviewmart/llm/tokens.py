"""Batch tokenization with a per-worker cache to avoid re-tokenizing repeated words.

A byte-level BPE tokenizer pre-tokenizes at word boundaries and never merges across them. Texts are
therefore split into chunks at guaranteed pre-tokenizer boundaries, and each chunk's token ids are
cached. Other tokenizer types fall back to encoding whole texts.
"""

import json
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reviewmart.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from reviewmart.llm.words import concat_text_bytes

_MAX_CACHE_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 130
_CHUNKS_PER_CALL = 2**11
_CHUNKS_PER_TEXT = 2**7

# Lookup tables for bytes guaranteed to end or start a non-whitespace character, respectively. The
# UTF-8 lead bytes C2 and E1 to E3 are excluded because they can also start Unicode whitespace.
_IS_VISIBLE_ASCII = np.isin(np.arange(256), range(0x21, 0x7F))
_IS_LETTER_START_BYTE = np.isin(
    np.arange(256),
    [*string.ascii_letters.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)],
)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return this worker's cached encoder for the given tokenizer JSON string."""
    return Encoder(definition)


class Encoder:
    """Produces the same token ids as the underlying tokenizer, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(definition))
        self._known: dict[str, bytes] = {}
        self._room = _MAX_CACHE_BYTES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if self._token_bytes is None:
            return self._encode_whole(texts.to_pylist())
        chunks, offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        packed = self._packed_ids(dict_encoded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        chunk_idx = dict_encoded.indices.to_numpy()
        ids = np.frombuffer(b"".join(packed), "<u4")[
            concat_ranges(sizes_to_offsets(sizes)[chunk_idx], sizes[chunk_idx])
        ]
        return ids, np.diff(sizes_to_offsets(sizes[chunk_idx])[offsets])

    def _packed_ids(self, chunks: list[str]) -> list[bytes]:
        """Return the packed token ids of each chunk, tokenizing only cache misses.

        Frequent chunks tend to appear early, so a full cache stops growing instead of evicting.
        """
        packed = list(map(self._known.get, chunks))
        cache_misses = [idx for idx, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            batch_indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            batch = [chunks[idx] for idx in batch_indices]
            for idx, chunk, ids in zip(
                batch_indices, batch, self._encode_chunks(batch)
            ):
                packed[idx] = ids
                if self._room > 0:
                    self._known[chunk] = ids
                    self._room -= _BYTES_PER_ENTRY + len(chunk) + len(ids)
        return packed

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Tokenize chunks and return the packed token ids of each.

        Per-call overhead exceeds the cost of tokenizing a word, so chunks are concatenated wherever
        BPE cannot merge across their boundary.
        """
        texts = [[chunks[0]]]
        for prev, chunk in zip(chunks, chunks[1:]):
            if (
                prev[-1].isspace()
                or chunk[0] not in " \n"
                or len(texts[-1]) == _CHUNKS_PER_TEXT
            ):
                texts.append([])
            texts[-1].append(chunk)
        ids, _ = self._encode_whole(["".join(parts) for parts in texts])
        chunk_offsets = sizes_to_offsets([len(chunk.encode()) for chunk in chunks])
        packed_offsets = (
            4 * np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), chunk_offsets)
        ).tolist()
        packed = ids.tobytes()
        return [
            packed[start:end] for start, end in zip(packed_offsets, packed_offsets[1:])
        ]

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids_per_text = [encoding.ids for encoding in encodings]
        counts = np.fromiter(map(len, ids_per_text), np.int64)
        return np.fromiter(chain.from_iterable(ids_per_text), "<u4"), counts


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return token byte lengths by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    if not (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(map(_is_chunk_safe_token, definition["added_tokens"]))
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {
        added["id"]: len(added["content"].encode())
        for added in definition["added_tokens"]
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _is_chunk_safe_token(added: dict) -> bool:
    content = added["content"]
    consumes_whitespace = (
        added["lstrip"] or added["rstrip"] or content.split() != [content]
    )
    return not consumes_whitespace and content[0] in string.punctuation


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, and return the chunks and each text's offset into them.

    Splits occur before a space or newline that follows a visible ASCII character, and before a
    space that precedes a letter.
    """
    padded, padded_offsets = concat_text_bytes(texts)
    data = np.delete(padded, padded_offsets[1:] - 1)
    text_offsets = padded_offsets - np.arange(len(padded_offsets))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space | (data == ord("\n")))[1:] & _IS_VISIBLE_ASCII[
        data[:-1]
    ]
    is_boundary[: len(data)][:-1] |= is_space[:-1] & _IS_LETTER_START_BYTE[data[1:]]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(chunk_offsets, data).cast(
        pa.large_string()
    ), np.searchsorted(chunk_offsets, text_offsets)
