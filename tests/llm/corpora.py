"""Small corpora for the operator tests. All texts, names and credentials are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone lamp Green walk paper cloud étude über niño sing 42 north; window, GATE token".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def texts(seed: int = 3, n: int = 60) -> list[str | None]:
    """Random texts with copies, copies in other case, shared lines, near copies and odd cases."""
    rng = random.Random(seed)
    footer = "All rights reserved by nobody"
    found: list[str | None] = []
    for _ in range(n):
        lines = [sentence(rng, rng.randint(0, 30)) for _ in range(rng.randint(1, 6))]
        if rng.random() < 0.4:
            lines.insert(rng.randint(0, len(lines)), rng.choice(["", "  ", "\t"]) + rng.choice([footer, footer.upper()]))
        found.append("\n".join(lines))
    found += [t.swapcase() if i % 2 else t for i, t in enumerate(found[:8])] + found[:3] * 4
    found += [found[20] + " more", found[21].replace("river", "stream", 1)]
    found += [None, "", " ", "\n", "\n\n", " ", "É", "é", "a", "x" * 3000, "z " * 4000, "\x1c \x85 　 漢字 😀\r\n", "ÀB", "àb"]
    return found


def corpus(spark, values=None):
    values = texts() if values is None else values
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def odd_rows(spark):
    """Null and repeated ids, repeated rows, and columns named like those that operators make."""
    rows = [(7, "one two three four five", 1, "x"), (7, "one two three four five", 1, "x"), (7, "another text", 2, None)]
    rows += [(None, "one two three four five", 3, "y"), (None, None, 4, "z"), (8, None, None, None), (9, "", 5, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n long, lines string")
    for name in ("bucket", "rank", "keep_id", "kept", "key", "kinds", "doc", "fingerprint", "component", "toxicity", "ids", "_rows"):
        frame = frame.selectExpr("*", f"'own' as {name}")
    return frame


def fold(text: str | None) -> str:
    """A-Z in lower case."""
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
