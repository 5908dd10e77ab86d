"""Normalization and pre-tokenization for a byte-level tokenizer, vectorized over code points.

Two split patterns are supported. Both match English contractions, then runs of letters, digits
or other symbols:

- the pattern built into the ByteLevel step keeps whitespace and allows a run to start with a
  space;
- `SPLIT_PATTERN` (*bare* mode) drops whitespace and matches digits one at a time.
"""

import sys
import unicodedata

import numpy as np
from tokenizers import Regex, normalizers

from tillworks.llm.batches import lengths_to_offsets

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNSEEN, _LETTER, _DIGIT, _SPACE, _SYMBOL = range(5)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _DIGIT: r"\p{N}", _SPACE: r"\s"}

_NFC_NORMALIZER = {"type": "NFC"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_LOWERCASE_NORMALIZER = {"type": "Lowercase"}
_BYTE_LEVEL_PRE_TOKENIZER = {"type": "ByteLevel", "add_prefix_space": False}
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": SPLIT_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


def _flatten_steps(step: dict | None) -> list[dict]:
    if step and step["type"] == "Sequence":
        return step.get("normalizers") or step.get("pretokenizers") or []
    return [step] if step else []


class WordSplitter:
    """Splits texts into words according to a tokenizer's `normalizer` and `pre_tokenizer` config.

    Unicode versions disagree on rare characters, so each character's class and lowercase form are
    looked up in the `tokenizers` library on first use and cached. Configurations other than those
    described in this module raise `ValueError`.
    """

    def __init__(self, normalizer: dict | None, pre_tokenizer: dict | None):
        *split_steps, last_step = _flatten_steps(pre_tokenizer) or [{}]
        self._bare = not last_step.get("use_regex", True)
        if (
            not _BYTE_LEVEL_PRE_TOKENIZER.items() <= last_step.items()
            or split_steps != ([_SPLIT_PRE_TOKENIZER] if self._bare else [])
        ):
            raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")
        steps = [
            step
            for step in _flatten_steps(normalizer)
            if step != _WHITESPACE_NORMALIZER or not self._bare
        ]
        if steps not in (
            [],
            [_NFC_NORMALIZER],
            [_LOWERCASE_NORMALIZER],
            [_NFC_NORMALIZER, _LOWERCASE_NORMALIZER],
        ):
            raise ValueError(f"unsupported normalizer: {normalizer}")
        self._composes = _NFC_NORMALIZER in steps
        self._lowers = _LOWERCASE_NORMALIZER in steps
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._normal = np.zeros(sys.maxunicode + 1, "<u4")

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the words' UTF-8 bytes, each word's byte offset and each text's word offset."""
        code_points, char_classes, text_offsets = self._characters(texts)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True
        is_start = self._word_beginnings(code_points, char_classes, is_text_boundary)
        if self._bare:
            keep_mask = np.append(char_classes != _SPACE, True)
            text_offsets = text_offsets - np.searchsorted(
                np.flatnonzero(~keep_mask), text_offsets
            )
            code_points = code_points[keep_mask[:-1]]
            is_start = is_start[keep_mask]

        word_starts = np.flatnonzero(is_start)
        data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
        character_offsets = np.flatnonzero(np.append(data >> 6 != 2, True))
        return (
            data,
            character_offsets[word_starts],
            np.searchsorted(word_starts, text_offsets),
        )

    def _characters(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalized code points, their character classes and each text's offset."""
        if self._composes:
            to_nfc = normalizers.NFC().normalize_str
            texts = [
                text if unicodedata.is_normalized("NFC", text) else to_nfc(text)
                for text in texts
            ]
        if self._lowers:
            # U+0130 is the only character that lowercases to two characters.
            texts = [text.replace("İ", "İ".lower()) for text in texts]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        char_classes = self._kinds.take(code_points)
        if (uncached := code_points[char_classes == _UNSEEN]).size:
            self._learn(np.unique(uncached).tolist())
            char_classes = self._kinds.take(code_points)
        return (
            self._normal.take(code_points),
            char_classes,
            lengths_to_offsets([len(text) for text in texts]),
        )

    def _learn(self, code_points: list[int]) -> None:
        replacers = {
            char_class: normalizers.Replace(Regex(pattern), "")
            for char_class, pattern in _CHAR_CLASS_PATTERNS.items()
        }
        to_lower = normalizers.Lowercase().normalize_str
        for code_point in code_points:
            char = to_lower(chr(code_point)) if self._lowers else chr(code_point)
            matches = (
                char_class
                for char_class, replacer in replacers.items()
                if not replacer.normalize_str(char)
            )
            self._kinds[code_point], self._normal[code_point] = next(
                matches, _SYMBOL
            ), ord(char)

    def _word_beginnings(
        self,
        code_points: np.ndarray,
        char_classes: np.ndarray,
        is_text_boundary: np.ndarray,
    ) -> np.ndarray:
        """Return a boolean mask of word starts, with a trailing True marking the end."""
        is_start = is_text_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        if self._bare:
            is_start[:-1] |= char_classes == _DIGIT
        else:
            last_spaces = np.flatnonzero(
                (char_classes == _SPACE) & is_start[1:] & ~is_text_boundary[1:]
            )
            is_start[last_spaces] = True
            is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(contraction)] = (
                False,
                True,
            )
        return is_start
