"""How many random keys are found, alone and among ordinary names, and how many names are taken for keys."""

import ast
import logging
import os
import random
import re
import socket
import string

import pytest

from stormcell.llm import secrets

WORDS = sorted({w.lower() for m in (ast, logging, os, socket) for n in dir(m) for w in re.findall(r"[A-Z]?[a-z]{3,}", n)})
ENCODINGS = {"small letters": (string.ascii_lowercase + string.digits, 0.85), "letters": (string.ascii_letters + string.digits, 0.95),
             "base64": (string.ascii_letters + string.digits + "+/", 0.95), "base32": (string.ascii_uppercase + "234567", 0.6)}


def ordinary(rng):
    """A name of words and a number, such as ``socket_timeout_2021`` or ``GetTimeoutName42``."""
    words = [rng.choice(WORDS) for _ in range(rng.randint(3, 5))]
    words.insert(rng.randint(0, len(words)), str(rng.choice([rng.randint(10, 99), rng.randint(1990, 2030), rng.randint(1000, 999999)])))
    return rng.choice("_-/").join(words) if rng.random() < 0.7 else "".join(w.capitalize() for w in words)


def key(rng, symbols):
    """A made-up key of 32 symbols with a letter and a digit; no real credential."""
    while True:
        found = "".join(rng.choice(symbols) for _ in range(32))
        if re.search("[0-9]", found) and re.search("[A-Za-z]", found):
            return found


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_most_random_keys_are_found(spark, encoding):
    rng, (symbols, among_names) = random.Random(3), ENCODINGS[encoding]
    rows, places, names = [], {}, 0
    for i in range(400):
        around = [ordinary(rng) for _ in range(100 if i % 2 else 0)]
        before = " ".join(around[:50]) + " "
        secret = key(rng, symbols)
        places[i], names = (len(before), len(before) + 32), names + len(around)
        rows.append((i, f"{before}{secret} {' '.join(around[50:])}"))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: {(s.start, s.end) for s in r._secrets.spans} for r in secrets.find_secrets(df).collect()}
    hits = [[places[i] in found[i] for i in found if i % 2 == odd] for odd in (0, 1)]
    alone, among = (sum(h) / len(h) for h in hits)
    false = sum(len(found[i] - {places[i]}) for i in found)
    print(f"{encoding}: alone {alone:.3f}, among 100 names {among:.3f}, {false} of {names} names")
    assert alone >= 0.88 and among >= among_names and false <= names / 1000
