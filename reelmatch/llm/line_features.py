"""Extracts line-level surface features that are largely language-independent."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmatch.llm.arrays import runs, strings_to_buffers
from reelmatch.llm.words import Words

# ASCII character classes. The fraction of a line's bytes in each class is a feature.
_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "punctuation": ".,;:'\"()-",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES.values())
                if chr(byte) in chars
            ),
            len(_CHAR_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)

FEATURES = (
    *_CHAR_CLASSES,
    "length",
    "word_length",
    "doubled_words",
    "reused_words",
    "letterless_words",
    "all_capitals",
    "starts_in_lower_case",
    "ends_a_sentence",
    "copies_in_text",
)


@dataclass(frozen=True)
class LineFeatures:
    """Non-blank line `counts` per text, with each line's character count (`chars`) and `features`."""

    counts: np.ndarray
    chars: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split `texts` on newlines and compute the `FEATURES` of every non-blank line."""
    line_lists = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(line_lists.flatten())
    is_nonblank = pc.not_equal(trimmed, "")
    lines = trimmed.filter(is_nonblank)
    text_indices = pc.list_parent_indices(line_lists).filter(is_nonblank).to_numpy()
    char_counts = pc.utf8_length(lines).to_numpy()

    text_line_keys = (text_indices << 32) | lines.dictionary_encode().indices.to_numpy()
    _, line_ids, occurrence_counts = np.unique(
        text_line_keys, return_inverse=True, return_counts=True
    )
    features = {
        **_character_ratios(lines),
        **_word_features(lines, char_counts),
        "length": np.log1p(char_counts),
        "all_capitals": pc.utf8_is_upper(lines),
        "starts_in_lower_case": pc.match_substring_regex(lines, r"^\p{Ll}"),
        "ends_a_sentence": pc.match_substring_regex(lines, r"[.!?。]$"),
        "copies_in_text": np.log(occurrence_counts[line_ids]),
    }
    matrix = np.column_stack(
        [np.asarray(features[name], np.float32) for name in FEATURES]
    )
    return LineFeatures(
        np.bincount(text_indices, minlength=len(texts)), char_counts, matrix
    )


def _character_ratios(lines: pa.Array) -> dict[str, np.ndarray]:
    content, offsets = strings_to_buffers(lines)
    class_ids = _BYTE_TO_CHAR_CLASS[content]
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        / np.diff(offsets)
        for class_id, name in enumerate(_CHAR_CLASSES)
    }


def _word_features(lines: pa.Array, char_counts: np.ndarray) -> dict[str, np.ndarray]:
    words = Words(lines)
    line_word_keys = (words.owners << 32) | words.ids

    def compute_repeat_ratio(keys: np.ndarray) -> np.ndarray:
        return (
            1
            - np.bincount(words.owners[runs(keys)[0]], minlength=len(lines))
            / words.counts
        )

    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    return {
        "word_length": np.log(char_counts / words.counts),
        "doubled_words": compute_repeat_ratio(line_word_keys),
        "reused_words": compute_repeat_ratio(np.sort(line_word_keys)),
        "letterless_words": words.sums(~has_letter[words.ids]) / words.counts,
    }
