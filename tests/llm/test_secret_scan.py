import hashlib
import math
import random
import re
import time
from collections import Counter

from growthlens.llm.secret_scan import CLASSES, SecretScanner, entropy_runs, find_secrets

from tests.llm.rows import by_id, documents

# All credentials below are made up for the test.
KEY = "AKIA" + "Q7Z2M4N8P1R5T9W3"
HEX = "9f86d081884c7d659a2feaa0c55ad015"
RANDOM = "q8Zr/T4vX1+nB7mK2pLw9YdE"


def spans(row):
    return row["spans"].split(",") if row["spans"] else []


def test_known_forms(spark):
    texts = {
        1: f'É password = "hunter22" then {KEY}, {HEX}.',
        2: "Token: abc and API_KEY=abcdef, toKen:=x",  # "abc" and "=x" are too short
        3: None,
        4: "",
        5: "the quick brown fox " * 5000 + "secret=" + "z" * 9,
        6: "pa\u017f\u017fword=abcdef to\u212aen=abcdef",  # only ASCII letters have another case
    }
    rows = by_id(find_secrets(documents(spark, texts.items())))
    assert spans(rows[1]) == ["assign:2:22", "access:29:49", "hex:51:83"]
    assert (rows[1]["n_assign"], rows[1]["n_access"], rows[1]["n_hex"]) == (1, 1, 1)
    assert rows[1]["base_sha256"] == hashlib.sha256(rows[1]["spans"].encode()).hexdigest()
    assert spans(rows[2]) == ["assign:15:29"]
    for empty in (3, 4, 6):
        assert rows[empty]["spans"] == "" and rows[empty]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert spans(rows[5]) == ["assign:100000:100016"]


def test_entropy_finds_unnamed_secrets_and_keeps_to_the_allow_list(spark):
    texts = {
        1: f"use {RANDOM} now",
        2: "id 123e4567-e89b-42d3-a456-426614174000 at https://a.example/q8Zr/T4vX1nB7mK2pLw9YdE",
        3: "supercalifragilisticexpialidocious " * 3 + "1" * 22,
    }
    rows = by_id(find_secrets(documents(spark, texts.items())))
    assert spans(rows[1]) == [f"entropy:4:{4 + len(RANDOM)}"]
    assert rows[2]["spans"] == "" and rows[3]["spans"] == ""
    # Without the allow-list the address is reported.
    assert by_id(find_secrets(documents(spark, texts.items()), allowed=(), placeholders=()))[2]["n_entropy"] > 0


def test_incremental_entropy_equals_a_recount():
    for c in CLASSES:
        text = (RANDOM + HEX + "aaaaaaaaaaaaaaaa1" + RANDOM[::-1]) * 2
        covered = set()
        for at in range(len(text) - c.window + 1):
            part = text[at : at + c.window]
            bits = -sum(n / c.window * math.log2(n / c.window) for n in Counter(part).values())
            if bits >= c.min_bits - 1e-9 and re.search(r"\d", part) and re.search("[A-Za-z]", part):
                covered.update(range(at, at + c.window))
        assert {p for a, b in entropy_runs(text, c.window, c.min_bits) for p in range(a, b)} == covered


def test_empty_table(spark):
    assert find_secrets(documents(spark, [(1, "x")]).limit(0)).count() == 0


def test_time_grows_with_the_length_of_an_unbroken_string():
    """One made-up string of 400,000 key characters; a scan that looks back from every character would take minutes."""
    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789+/", k=400_000))
    began = time.process_time()
    scanner = SecretScanner()
    assert scanner.unknown(text, []) and not scanner.unknown(text + "EXAMPLE", [])
    assert time.process_time() - began < 10
