"""Where byte-level BPE pieces begin, found without regular expressions.

The pieces are those of the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every code point gets a class.  A class moves a small automaton from state to
state, so it is a function on states; composing functions is associative, and
the functions reachable from the classes are few, so a composition is one
table lookup.  Texts are laid out as a grid whose rows are composed side by
side; then each row learns the state in which it begins.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np

from thermoflow.llm.words import mix, places

#: States: what the piece so far is.  BLANK is a space that the next word takes
#: along; CONTRACTION is an apostrophe, or one letter more, that wants a letter.
DONE, SPACES, BLANK, LETTERS, NUMBERS, OTHERS, CONTRACTION = range(7)
#: Classes.  MORE_SPACE is followed by white space or the end of the text;
#: LAST_SPACE and LAST_BLANK (a plain space) by something else.  APOSTROPHE has
#: the letters of a contraction after it: perhaps a MIDDLE one, then an ENDING.
LETTER, NUMBER, OTHER, MORE_SPACE, LAST_SPACE, LAST_BLANK, APOSTROPHE, MIDDLE, ENDING = range(9)
#: Unicode's White_Space.
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Added to the class of a text's first code point: it begins in DONE.
FRESH = 9
#: Code points that are composed in a row.
WIDTH = 256


def step(state: int, kind: int) -> int:
    """The state after one more code point."""
    if kind == APOSTROPHE:
        return OTHERS if state in (BLANK, OTHERS) else CONTRACTION
    if kind in (MIDDLE, ENDING):
        return LETTERS if state != CONTRACTION else CONTRACTION if kind == MIDDLE else DONE
    return {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, LAST_BLANK: BLANK}.get(kind, SPACES)


def opens(state: int, kind: int) -> bool:
    """Whether a piece begins at a code point met in this state."""
    goes_on = {LETTER: (LETTERS, BLANK), NUMBER: (NUMBERS, BLANK), MORE_SPACE: (SPACES,), LAST_SPACE: (),
               LAST_BLANK: (), MIDDLE: (LETTERS, BLANK, CONTRACTION), ENDING: (LETTERS, BLANK, CONTRACTION)}
    return state not in goes_on.get(kind, (OTHERS, BLANK))


@cache
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of each code point; composition of two functions; their values; ``opens``."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        group = unicodedata.category(chr(code))[0]
        if group in "LN":
            kinds[code] = LETTER if group == "L" else NUMBER
    kinds[WHITE] = MORE_SPACE
    functions = [tuple(step(q, k) for q in range(7)) for k in range(9)]
    functions += [(f[DONE],) * 7 for f in functions]
    index = {f: i for i, f in reversed([*enumerate(functions)])}
    order = list(functions)
    for f in order:
        for g in functions:
            if (h := tuple(g[q] for q in f)) not in index:
                index[h] = len(order)
                order.append(h)
    compose = np.array([[index[tuple(g[q] for q in f)] for g in order] for f in order], np.uint8)
    return kinds, compose, np.array(order, np.uint8), np.array([[opens(q, k) for k in range(9)] for q in range(7)])


def piece_starts(codes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Where pieces begin in texts that stand one after another.

    ``codes`` are the code points, ``heads`` the places where a text begins.
    """
    if not len(codes):
        return np.empty(0, np.int64)
    kinds, compose, values, opening = tables()
    kind = kinds[codes]
    head = np.zeros(len(codes) + 1, bool)
    head[heads] = True
    head[-1] = True
    white = kind == MORE_SPACE
    last = white.copy()
    last[:-1] &= ~white[1:]
    last &= ~head[1:]
    kind[last] = LAST_SPACE
    kind[last & (codes == 32)] = LAST_BLANK
    for at in np.flatnonzero(codes == 39).tolist():
        after = "".join(map(chr, codes[at + 1:at + 3].tolist()))
        long = after in ("re", "ve", "ll")
        if (long or after[:1] in ("s", "t", "m", "d")) and not head[at + 1:at + 2 + long].any():
            kind[at] = APOSTROPHE
            kind[at + 1:at + 2 + long] = (MIDDLE, ENDING) if long else ENDING
    rows = -(-len(codes) // WIDTH)
    grid = np.zeros(rows * WIDTH, np.uint8)
    grid[:len(codes)] = kind + head[:-1] * np.uint8(FRESH)
    grid = np.ascontiguousarray(grid.reshape(rows, WIDTH).T)
    flat, n = compose.ravel(), np.uint16(len(compose))
    for j in range(1, WIDTH):
        grid[j] = flat[grid[j - 1] * n + grid[j]]
    begin, state = [], DONE
    moves = values.tolist()
    for f in grid[-1].tolist():
        begin.append(state)
        state = moves[f][state]
    before = np.empty((WIDTH, rows), np.uint8)
    before[0] = begin
    before[1:] = values.ravel()[grid[:-1] * np.uint16(7) + before[0]]
    state = before.T.ravel()[:len(codes)]
    return np.flatnonzero(opening.ravel()[state * np.uint16(9) + kind] | head[:-1])


def distinct_pieces(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash (ascending) and a place of each distinct piece, and for every piece which one it is."""
    up, down = places(len(codes))
    value = mix(codes.astype(np.uint64) + np.uint64(1))
    value *= up[:len(codes)]
    hashes = np.add.reduceat(value, starts) * down[starts]
    return np.unique(hashes, return_index=True, return_inverse=True)
