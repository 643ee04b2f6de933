"""Encode text as byte-pair encoding (BPE) token ids and decode it again, without a shuffle."""

import json
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from reelmatch.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    strings_from_buffers,
    strings_to_buffers,
)
from reelmatch.llm.chunks import chunked_udf, struct_array
from reelmatch.llm.columns import sanitize_text
from reelmatch.llm.merges import MergeTable
from reelmatch.llm.words import Words
from reelmatch.validation import InputError

# The normalizer and pre-tokenizer config that a tokenizer file must declare.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin, Cyrillic, punctuation, kana, common Han and Hangul behave the same in all Unicode versions in use.
_STABLE_CHARACTERS = (
    r"\x00-\x{017F}\x{0400}-\x{045F}\x{2010}-\x{2027}\x{3041}-\x{3096}\x{30A1}-\x{30FC}"
    r"\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}"
)


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, others to code points from U+0100 up."""
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


class WordBpe:
    """A byte-level, lowercasing BPE tokenizer with an end-of-word suffix, loaded from a `tokenizers` file.

    Produces the same ids as that library, without adding special tokens, truncating or padding. The
    file is read once at construction, so tasks do not need access to it.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        if (
            (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
            or not model.get("end_of_word_suffix")
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
        ):
            raise InputError(
                f"{path} is not a byte-level, lower-casing BPE tokenizer with word ends"
            )

        vocab = model["vocab"]
        self._word_end = model["end_of_word_suffix"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._inner_ids = np.array(
            [vocab[character] for character in _bytes_to_unicode()]
        )
        self._final_ids = np.array(
            [vocab[character + self._word_end] for character in _bytes_to_unicode()]
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Each distinct word is split once and each distinct pre-token merged once."""
        words = Words(texts)
        pre_tokens, pre_token_starts, pre_token_counts = self._pieces(words.distinct)
        pre_tokens = pre_tokens.dictionary_encode()
        ids, lengths = self._piece_ids(pre_tokens.dictionary)

        pre_token_counts = pre_token_counts[words.ids]
        indices = pre_tokens.indices.to_numpy()[
            concat_ranges(pre_token_starts[words.ids], pre_token_counts)
        ]
        text_offsets = lengths_to_offsets(lengths[indices])[
            lengths_to_offsets(pre_token_counts)[words.offsets]
        ]
        return list_array(
            ids[concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])],
            np.diff(text_offsets),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to space-separated tokens."""
        return pc.binary_join(self._token_lists(ids), " ")

    def restore(self, ids: pa.ListArray) -> pa.Array:
        """Detokenize each list of ids to readable text: lowercase pre-tokens joined by spaces."""
        byte_decoder = {
            ord(character): byte for byte, character in enumerate(_bytes_to_unicode())
        }

        def render_token(token: str) -> str:
            ends_word = token.endswith(self._word_end) or token in self._special_ids
            return token.removesuffix(self._word_end) + " " * ends_word

        rendered = (
            "".join(map(render_token, tokens)).rstrip(" ")
            for tokens in self._token_lists(ids).to_pylist()
        )
        texts = (
            text.translate(byte_decoder).encode("latin-1", "replace")
            for text in rendered
        )
        return pa.array((text.decode(errors="replace") for text in texts), pa.string())

    def _token_lists(self, ids: pa.ListArray) -> pa.ListArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        return _replace_items_dropping_nulls(ids, tokens)

    def _pieces(self, words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the normalized pre-tokens, with each word's start offset and pre-token count.

        Ordinary words are processed together as one string. Composition, lowercasing and character
        classes for rarer characters depend on the Unicode version, so words containing them fall
        back to the `tokenizers` library and its Unicode tables.
        """
        needs_fallback = pc.match_substring_regex(words, f"[^{_STABLE_CHARACTERS}]")
        for special_token in self._special_ids:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(words, special_token)
            )
        needs_fallback = needs_fallback.to_numpy(zero_copy_only=False)
        words = words.to_numpy(zero_copy_only=False)

        normalized_text = unicodedata.normalize(
            "NFC", " ".join([*words[~needs_fallback], ""])
        ).lower()
        splits = regex.findall(f" |{_PRE_TOKEN_PATTERN}", normalized_text)
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(
            Regex(_PRE_TOKEN_PATTERN), "removed", invert=True
        )
        for word in words[needs_fallback]:
            for part in self._special.split(word):
                if part in self._special_ids:
                    splits.append(part)
                else:
                    splits += (
                        pre_token
                        for pre_token, _ in splitter.pre_tokenize_str(
                            normalizer.normalize_str(part)
                        )
                    )
            splits.append(" ")

        pre_tokens = pa.array(splits, pa.string())
        ends = np.flatnonzero(pc.equal(pre_tokens, " ").to_numpy(zero_copy_only=False))
        counts = np.diff(ends, prepend=-1) - 1
        inverse_order = np.argsort(np.argsort(needs_fallback, kind="stable"))
        return pre_tokens, (ends - counts)[inverse_order], counts[inverse_order]

    def _piece_ids(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the id count per pre-token. A special token is one symbol."""
        special_indices = pc.index_in(
            pre_tokens, pa.array(list(self._special_ids), pa.string())
        )
        data, offsets = strings_to_buffers(
            pc.if_else(special_indices.is_valid(), " ", pre_tokens)
        )
        symbols = self._inner_ids[data]
        last_indices = offsets[1:] - 1
        special_ids = pa.array(list(self._special_ids.values()), pa.int64()).take(
            special_indices
        )
        symbols[last_indices] = pc.coalesce(
            special_ids, self._final_ids[data[last_indices]]
        ).to_numpy()
        ids, lengths = self._merges.apply(symbols, np.diff(offsets))
        return ids.astype(np.int32), lengths


def encode(text: Column | str, tokenizer: WordBpe) -> Column:
    """Encode `text` as an `array<int>` of token ids. Null or blank text gives an empty array.

    A special token that appears literally in the text maps to its own id. Runtime is `O(n log n)`
    in the word length, so text without any whitespace is still handled efficiently.
    """
    return chunked_udf(tokenizer.encode, "array<int>")(sanitize_text(text))


def decode(ids: Column | str, tokenizer: WordBpe, readable: bool = False) -> Column:
    """Decode `ids` to space-separated tokens, matching the `tokenizers` library.

    With `readable`, tokens are merged back into words; the original case and spacing are lost in
    encoding. Null and unknown ids are skipped, and a null array gives an empty string.
    """
    decode_func = tokenizer.restore if readable else tokenizer.decode
    return chunked_udf(decode_func, "string")(F.coalesce(ids, F.array()))


def pack_token_ids(ids: Column | str) -> Column:
    """Pack `ids` as little-endian uint32, the format trainers memory-map. Nulls are skipped."""
    return chunked_udf(_pack, "binary")(F.coalesce(ids, F.array()))


def round_trip(text: Column | str, tokenizer: WordBpe) -> Column:
    """Encode, pack and decode `text` in one UDF, returning a struct of `ids`, `packed` and `decoded`.

    As separate columns, these steps need two Python workers per task and transfer every id between them.
    """

    def encode_pack_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return struct_array(ids=ids, packed=_pack(ids), decoded=tokenizer.decode(ids))

    return chunked_udf(
        encode_pack_decode, "ids array<int>, packed binary, decoded string"
    )(sanitize_text(text))


def _pack(lists: pa.ListArray) -> pa.Array:
    non_null_ids = _replace_items_dropping_nulls(lists, lists.flatten())
    data = non_null_ids.values.to_numpy().astype("<u4").view(np.uint8)
    return strings_from_buffers(data, 4 * non_null_ids.offsets.to_numpy()).view(
        pa.binary()
    )


def _replace_items_dropping_nulls(lists: pa.ListArray, items: pa.Array) -> pa.ListArray:
    """Replace the flattened values of `lists` with `items`, dropping null items."""
    lengths = pc.list_value_length(lists).to_numpy()
    null_indices = np.flatnonzero(items.is_null().to_numpy(zero_copy_only=False))
    return list_array(
        items.drop_null(),
        lengths - np.diff(np.searchsorted(null_indices, lengths_to_offsets(lengths))),
    )
