r"""Vectorized pretokenization: splits texts into the pretokens that byte-level BPE encodes independently.

The output is equivalent to matching this pattern, although no regex is run::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point has a character class, and each class defines a transition function of a small finite automaton.
Function composition is associative, so a parallel prefix scan computes the state after every code point of a batch at
once. Whether a pretoken starts at a code point then depends only on the previous, current and next states.
"""

import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CLASSES = (
    _LETTER,
    _STMD,
    _RV,
    _E,
    _L,
    _NUMERAL,
    _SYMBOL,
    _APOSTROPHE,
    _SPACE,
    _BLANK,
) = range(10)
_STATES = (
    _EDGE,
    _WORD,
    _NUMBER,
    _SYMBOLS,
    _SPACED,
    _BLANKED,
    _OPENED,
    _NEEDS_E,
    _NEEDS_L,
    _CONTRACTED,
) = range(10)

# Unicode White_Space, excluding the ASCII space.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_SURROGATES = range(0xD800, 0xE000)

_CONTRACTION_TRANSITIONS = {
    (_OPENED, _STMD): _CONTRACTED,
    (_OPENED, _RV): _NEEDS_E,
    (_OPENED, _L): _NEEDS_L,
    (_NEEDS_E, _E): _CONTRACTED,
    (_NEEDS_L, _L): _CONTRACTED,
}


def _next_state(state: int, char_class: int) -> int:
    if char_class == _APOSTROPHE:
        # An apostrophe begins a contraction only at a pretoken start; after a space or symbol it joins that pretoken.
        return _SYMBOLS if state in (_SYMBOLS, _OPENED, _SPACED) else _OPENED
    state_by_class = {
        _NUMERAL: _NUMBER,
        _SYMBOL: _SYMBOLS,
        _SPACE: _SPACED,
        _BLANK: _BLANKED,
    }
    return state_by_class.get(
        char_class, _CONTRACTION_TRANSITIONS.get((state, char_class), _WORD)
    )


def _starts_pretoken(prev_state: int, state: int, next_state: int) -> bool:
    if prev_state == _EDGE:
        return True
    if state in (_SPACED, _BLANKED):
        # The last character of a whitespace run is split off when non-whitespace follows.
        return prev_state not in (_SPACED, _BLANKED) or next_state not in (
            _SPACED,
            _BLANKED,
            _EDGE,
        )
    if prev_state == _SPACED or state == _CONTRACTED:
        return False
    if state in (_NEEDS_E, _NEEDS_L):
        return next_state != _CONTRACTED
    continues_from = {
        _WORD: (_WORD, _NEEDS_E, _NEEDS_L),
        _SYMBOLS: (_SYMBOLS, _OPENED),
        _NUMBER: (_NUMBER,),
    }
    return prev_state not in continues_from.get(state, ())


def _build_char_class_table() -> np.ndarray:
    characters = pa.array(
        [
            "\0" if code_point in _SURROGATES else chr(code_point)
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    classes = np.full(len(characters), _SYMBOL, np.uint8)
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = _LETTER
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = _NUMERAL
    classes[_WHITESPACE_CODE_POINTS] = _BLANK
    for chars, char_class in {
        b"stmd": _STMD,
        b"rv": _RV,
        b"e": _E,
        b"l": _L,
        b"'": _APOSTROPHE,
        b" ": _SPACE,
    }.items():
        classes[list(chars)] = char_class
    return classes


class Pretokenizer:
    """Finite-state pretokenizer backed by about 1 MB of lookup tables.

    Every composition of transition functions has an id. Constant functions come first, with their output state as their
    id. A text span whose function id is below the number of states therefore ends in that state from any start state.
    """

    def __init__(self):
        transitions = [
            tuple(_next_state(state, char_class) for state in _STATES)
            for char_class in _CLASSES
        ]
        functions = list(
            dict.fromkeys(
                [*((state,) * len(_STATES) for state in _STATES), *transitions]
            )
        )
        for first in functions:
            extensions = dict.fromkeys(
                tuple(transition[state] for state in first)
                for transition in transitions
            )
            functions.extend(
                function for function in extensions if function not in functions
            )
        composed = (
            tuple(second[state] for state in first)
            for first, second in product(functions, repeat=2)
        )
        self._n_functions = len(functions)
        self._composed = np.fromiter(map(functions.index, composed), np.uint8)
        self._function_of_class = np.array(
            [functions.index(transition) for transition in transitions], np.uint8
        )
        self._starts = np.array(
            [_starts_pretoken(*states) for states in product(_STATES, repeat=3)]
        )
        self._classes = _build_char_class_table()

    def piece_starts(self, content: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which pretokens start in UTF-8 ``content``, whose texts begin at ``text_starts``.

        Invalid UTF-8 bytes are assigned to a pretoken like any other byte, so no data is lost.
        """
        is_lead_byte = (content & 0xC0) != 0x80
        is_lead_byte[text_starts] = True
        offsets = np.flatnonzero(is_lead_byte)
        start_idx = np.searchsorted(offsets, text_starts)
        states = self._scan(
            self._classes.take(_decode_code_points(content, offsets), mode="clip"),
            start_idx,
        )
        prev_states = np.roll(states, 1)
        next_states = np.roll(states, -1)
        prev_states[start_idx] = next_states[start_idx - 1] = _EDGE
        n_states = np.uint16(len(_STATES))
        return offsets[
            self._starts.take(
                (prev_states * n_states + states) * n_states + next_states
            )
        ]

    def _scan(self, classes: np.ndarray, start_idx: np.ndarray) -> np.ndarray:
        n_functions = np.uint16(self._n_functions)
        function_ids = self._function_of_class.take(classes)
        function_ids[start_idx] = self._composed.take(
            _EDGE * n_functions + function_ids[start_idx]
        )
        stride = 1
        while function_ids.max() >= len(_STATES):
            function_ids[stride:] = self._composed.take(
                function_ids[:-stride] * n_functions + function_ids[stride:]
            )
            stride *= 2
        return function_ids


def _decode_code_points(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    code_points = content[offsets].astype(np.intp)
    multibyte_idx = np.flatnonzero(code_points >= 0xC0)
    starts = offsets[multibyte_idx]
    lead_bytes = code_points[multibyte_idx]
    n_bytes = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    decoded = lead_bytes & (0x7F >> n_bytes)
    for i in (1, 2, 3):
        decoded = np.where(
            i < n_bytes,
            decoded << 6 | content.take(starts + i, mode="clip") & 0x3F,
            decoded,
        )
    code_points[multibyte_idx] = decoded
    return code_points


def find_chunk_boundaries(content: np.ndarray, chunk_size: int) -> list[int]:
    """Return the boundaries of chunks of about ``chunk_size`` bytes that can be pretokenized independently.

    A pretoken always ends between a visible ASCII character and a space or line feed, regardless of context.
    """
    boundaries = [0]
    for start in range(chunk_size, len(content), chunk_size):
        previous = content[start - 1 : -1][:chunk_size]
        current = content[start : start + chunk_size]
        is_boundary = (
            (previous > 0x20)
            & (previous < 0x7F)
            & ((current == 0x20) | (current == 0x0A))
        )
        if is_boundary.any():
            boundaries.append(start + int(is_boundary.argmax()))
    return [*boundaries, len(content)] if len(content) else []
