"""Encode full texts to token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from feedgate.llm.batches import slices_by_weight

BYTES_PER_CALL = 1 << 18
SHORT_LATIN_CHUNK = r"^[\n\x20-\x7E\x{C0}-\x{24F}]{1,64}$"
# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and, for plain byte-level BPE, a mapping from token bytes to ids."""

    definition: str
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        definition = Path(path).read_text("utf-8")
        return cls(definition, _byte_ranks(json.loads(definition)))


class Encoder:
    """Encodes texts without adding special tokens.

    Special token strings in the input map to their ids unless ``specials_as_text`` is set.

    Byte-level BPE never merges a space with a preceding non-whitespace character. Texts are therefore
    split at those spaces and each distinct chunk is encoded once per batch, using ``tiktoken`` with the
    same merges for short Latin chunks. This produces identical ids at a tenth of the cost. For other
    tokenizers, texts are encoded without splitting.
    """

    def __init__(self, vocabulary: Vocabulary, specials_as_text: bool = False):
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.encode_special_tokens = specials_as_text
        self.specials = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merger = vocabulary.ranks and tiktoken.Encoding(
            "chunks",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=vocabulary.ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, with the total length as the last offset."""
        texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
        text_starts = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
        data = texts.buffers()[2] or pa.py_buffer(b"")
        is_boundary = np.zeros(text_starts[-1] + 1, bool)
        if self.merger:
            is_boundary[2:-1] = _spaces_after_words(
                np.frombuffer(data, np.uint8, text_starts[-1])
            )
        is_boundary[text_starts] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)

        chunks = pa.Array.from_buffers(
            pa.string(),
            len(chunk_offsets) - 1,
            [None, pa.py_buffer(chunk_offsets), data],
        ).dictionary_encode()
        encoded = self._encode_each(chunks.dictionary).take(chunks.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_starts)],
        )

    def _encode_each(self, chunks: pa.Array) -> pa.ListArray:
        id_list_type = pa.list_(pa.uint32())
        encoded_batches = [pa.array([], id_list_type)]
        for batch_slice in slices_by_weight(
            pc.binary_length(chunks).to_numpy(), BYTES_PER_CALL
        ):
            fast_path_mask = pc.match_substring_regex(
                chunks[batch_slice], SHORT_LATIN_CHUNK
            )
            for special_token in self.specials if self.merger else ():
                fast_path_mask = pc.and_not(
                    fast_path_mask,
                    pc.match_substring(chunks[batch_slice], special_token),
                )
            ids = [
                (
                    self.merger.encode_ordinary(chunk)
                    if use_fast_path and self.merger
                    else self._encode(chunk)
                )
                for chunk, use_fast_path in zip(
                    chunks[batch_slice].to_pylist(),
                    fast_path_mask.to_pylist(),
                    strict=True,
                )
            ]
            encoded_batches.append(pa.array(ids, id_list_type))
        return pa.concat_arrays(encoded_batches)

    def _encode(self, chunk: str) -> list[int]:
        return self.tokenizer.encode(chunk, add_special_tokens=False).ids


def _spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` of spaces that follow visible ASCII or a two-byte UTF-8 letter."""
    mask = data[1:-1] - np.uint8(0x21) < 0x7F - 0x21
    mask |= data[:-2] - np.uint8(0xC3) <= 0xDF - 0xC3
    mask &= data[2:] == 0x20
    return mask


def _is_chunk_safe_token(token: dict) -> bool:
    return (
        token["special"]
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
    )


def _byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return ``tiktoken`` ranks if ids increase in merge order and nothing else alters the text, otherwise None."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            _is_chunk_safe_token(token) for token in definition.get("added_tokens", [])
        )
    )
    if not is_plain_byte_level or "merges" not in model:
        return None
    merged_tokens = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    ids = [model["vocab"][token] for token in merged_tokens]

    # A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to code points starting at U+0100.
    visible_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = {
        0x100 + idx: byte
        for idx, byte in enumerate(
            byte for byte in range(0x100) if byte not in visible_bytes
        )
    }
    byte_tokens = [chr(code_point) for code_point in (*visible_bytes, *byte_decoder)]
    if ids != sorted(set(ids)) or not all(
        token in model["vocab"] for token in byte_tokens
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in (*byte_tokens, *merged_tokens)
    }
