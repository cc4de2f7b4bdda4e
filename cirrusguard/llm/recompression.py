"""Run-length grammars by recompression, and exact comparison of any two places of the sequence through them.

Two steps alternate: block compression replaces every run of one symbol by a single symbol, pair compression splits the
alphabet in two halves and replaces every pair of a left and a right symbol.  Equal stretches are thus replaced in equal
ways, but for a symbol at either end.  How far two places agree is found by climbing while they agree and coming
down where they differ: a constant number of steps per level, for many questions at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd


class Level(NamedTuple):
    """``parent`` is each symbol's place on the next level and ``first`` the first symbol of each of those places."""
    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool


def _is_left(symbols: np.ndarray, turn: int) -> np.ndarray:
    """A repeatable half of the alphabet, another one each turn."""
    mixed = (symbols.astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(63) == 1


def _replaced(symbols: np.ndarray, starts: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The symbol at each start; where ``second`` is not negative, a new symbol for the two numbers together."""
    replaced = symbols[starts]
    joined = np.flatnonzero(second >= 0)
    if len(joined):
        codes = pd.factorize(replaced[joined] * (int(second.max()) + 1) + second[joined])[0]
        replaced[joined] = codes + int(symbols.max()) + 1
    # Small numbers again, so that the products above never overflow.
    return pd.factorize(replaced)[0].astype(np.int64)


def compress(symbols: np.ndarray) -> list[Level]:
    """All levels of the grammar; on the last one no symbol occurs twice."""
    levels, turn = [], 0
    symbols = pd.factorize(symbols)[0].astype(np.int64)
    while symbols.max(initial=0) + 1 < len(symbols):
        changes = np.append(True, symbols[1:] != symbols[:-1])
        blocks = not changes.all()
        if blocks:
            first = np.flatnonzero(changes)
            lengths = np.diff(np.append(first, len(symbols)))
            second = np.where(lengths > 1, lengths, -1)
        else:
            turn += 1
            left = _is_left(symbols, turn)
            paired = np.append(left[:-1] & ~left[1:], False)
            first = np.flatnonzero(~np.append(False, paired[:-1]))
            second = np.where(paired[first], symbols[np.minimum(first + 1, len(symbols) - 1)], -1)
            if not paired.any():
                continue
        parent = np.zeros(len(symbols), np.int64)
        parent[first[1:]] = 1
        levels.append(Level(symbols, np.cumsum(parent), first, blocks))
        symbols = _replaced(symbols, first, second)
    return [*levels, Level(symbols, np.arange(len(symbols)), np.arange(len(symbols)), False)]


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar read from the end."""
    flipped = []
    for symbols, parent, first, blocks in levels:
        last = np.append(first[1:], len(symbols)) - 1
        flipped.append(Level(symbols[::-1], len(first) - 1 - parent[::-1], len(symbols) - 1 - last[::-1], blocks))
    return flipped


def _left_in_block(level: Level, at: np.ndarray) -> np.ndarray:
    """Symbols from ``at`` to the end of its run."""
    after = level.parent[at] + 1
    ends = np.where(after < len(level.first), level.first[np.minimum(after, len(level.first) - 1)], len(level.symbols))
    return ends - at


def common_extension(levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each pair of different places, how many symbols from there on are equal.

    The sequence must end in a symbol that occurs nowhere else."""
    a, b = i.copy(), j.copy()
    stopped = np.full(len(i), len(levels) - 1)       # the level on which the difference was found
    climbing = np.arange(len(i))
    for number, level in enumerate(levels[:-1]):
        x, y = a[climbing], b[climbing]
        inside = (level.first[level.parent[x]] != x) | (level.first[level.parent[y]] != y)
        differ = inside & (level.symbols[x] != level.symbols[y])
        step = (inside & ~differ).astype(np.int64)
        if level.blocks:
            rest_x, rest_y = _left_in_block(level, x), _left_in_block(level, y)
            step *= np.minimum(rest_x, rest_y)
            differ |= inside & (rest_x != rest_y)
        a[climbing], b[climbing] = x + step, y + step
        stopped[climbing[differ]] = number
        climbing = climbing[~differ]
        a[climbing], b[climbing] = level.parent[a[climbing]], level.parent[b[climbing]]
    for number in range(len(levels) - 2, -1, -1):
        level, falling = levels[number], np.flatnonzero(stopped > number)
        x, y = level.first[a[falling]], level.first[b[falling]]
        step = (level.symbols[x] == level.symbols[y]).astype(np.int64)
        if level.blocks:
            step *= np.minimum(_left_in_block(level, x), _left_in_block(level, y))
        a[falling], b[falling] = x + step, y + step
    return a - i
