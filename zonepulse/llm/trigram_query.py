"""The trigrams a text must hold before a regular expression can match it.

A query is a set of alternatives, each a set of trigrams: a text may match if it
holds every trigram of at least one alternative. ``ANYTHING`` has one empty
alternative and lets every text through. Letters A-Z count as a-z throughout.
"""

from __future__ import annotations

from itertools import chain, product
from re import _constants as ops
from re import _parser as parser

ANYTHING = frozenset([frozenset()])
MOST_STRINGS = 64
MOST_CHARACTERS = 8

Query = frozenset[frozenset[str]]


def _fold(character: int) -> str:
    return chr(character + 32 if 65 <= character <= 90 else character)


def _simplest(alternatives) -> Query:
    """Without alternatives that ask for more than another one does."""
    alternatives = frozenset(alternatives)
    return frozenset(a for a in alternatives if not any(b < a for b in alternatives))


def _both(a: Query, b: Query) -> Query:
    """Both queries hold. One of them alone is mandatory too, so it serves where both together grow too large."""
    joined = _simplest(x | y for x, y in product(a, b))
    return joined if len(joined) <= MOST_STRINGS else min(a, b, key=len)


def _holding(strings: frozenset[str]) -> Query:
    """A text holds one of ``strings``."""
    return _simplest(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _characters(members) -> frozenset[str] | None:
    """A character class as its few members, or None."""
    codes = set()
    for op, value in members:
        if op is ops.LITERAL:
            codes.add(value)
        elif op is ops.RANGE and value[1] - value[0] < 2 * MOST_CHARACTERS:
            codes.update(range(value[0], value[1] + 1))
        else:
            return None
    found = frozenset(map(_fold, codes))
    return found if len(found) <= MOST_CHARACTERS else None


def _repeated(least: int, most: int, item) -> list[tuple[frozenset[str] | None, Query]]:
    """A repetition as parts in a row."""
    strings, query = _whole(item)
    if least == 0:
        return [(strings | {""}, ANYTHING)] if most == 1 and strings else [(None, ANYTHING)]
    if least == most == 1:
        return [(strings, query)]
    # Nothing is known between the first and the last time.
    return [(strings, query), (None, ANYTHING), (strings, query)]


def _parts(op, value) -> list[tuple[frozenset[str] | None, Query]]:
    """One element of a pattern: all strings it can match if they are few, and its query otherwise."""
    if op is ops.LITERAL:
        return [(frozenset([_fold(value)]), ANYTHING)]
    if op is ops.IN:
        return [(_characters(value), ANYTHING)]
    if op is ops.SUBPATTERN:
        return [_whole(value[-1])]
    if op is ops.ATOMIC_GROUP:
        return [_whole(value)]
    if op in (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT):
        return _repeated(*value)
    if op is ops.BRANCH:
        branches = [_whole(branch) for branch in value[1]]
        if all(strings for strings, _ in branches):
            return [(frozenset(chain.from_iterable(strings for strings, _ in branches)), ANYTHING)]
        return [(None, _simplest(chain.from_iterable(_holding(s) if s else q for s, q in branches)))]
    if op in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
        return [(frozenset([""]), ANYTHING)]
    return [(None, ANYTHING)]


def _whole(pattern) -> tuple[frozenset[str] | None, Query]:
    """A sequence: all strings it can match if they are few, else None and its query."""
    run, query, exact = frozenset([""]), ANYTHING, True
    for strings, inner in chain.from_iterable(_parts(op, value) for op, value in pattern):
        if strings and len(run) * len(strings) <= MOST_STRINGS:
            run = frozenset(a + b for a, b in product(run, strings))
            continue
        query, exact = _both(_both(query, _holding(run)), inner), False
        run = strings or frozenset([""])
    return (run, ANYTHING) if exact else (None, _both(query, _holding(run)))


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of trigrams, sorted; empty if ``pattern`` has no mandatory trigram."""
    strings, query = _whole(parser.parse(pattern))
    query = _holding(strings) if strings else query
    return [] if query == ANYTHING else sorted(map(sorted, query))
