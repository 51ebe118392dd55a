"""Find credentials in texts: known forms by pattern, unknown ones by the entropy of their characters.

``assign`` is a value given to a password-like name, ``access`` a cloud access
key id, ``hex`` a long lower-case hexadecimal string.  ``entropy`` adds strings
that no pattern names: a window slides over every long run of key characters,
and its Shannon entropy is kept up to date by adjusting the counts of the two
characters that enter and leave.  Strings that only look random, such as UUIDs,
web addresses and placeholders, are on an allow-list.  All patterns take time in
proportion to a text's length, however long an unbroken string in it is.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from growthlens.llm.arrow import slices, texts
from growthlens.llm.storage import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")
MIN_ASSIGNED = 6

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ALLOWED = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"[A-Za-z][A-Za-z0-9+.-]{0,30}://[^\s\"'<>]+",  # web addresses
)
#: A string that holds one of these is no secret.
PLACEHOLDERS = ("EXAMPLE", "example", "XXXX", "xxxx")


@dataclass(frozen=True)
class CharacterClass:
    """Runs of ``characters`` are secret where a window of ``window`` of them has ``min_bits`` of entropy a character."""

    characters: str
    window: int
    min_bits: float


CLASSES = (
    CharacterClass("0-9a-fA-F", 20, 3.0),
    CharacterClass("A-Za-z0-9+/_=-", 20, 3.7),
)


def entropy_runs(text: str, window: int, min_bits: float) -> list[tuple[int, int]]:
    """Merged spans of all windows of ``text`` that hold letters and digits and reach ``min_bits`` a character."""
    counts: dict[str, int] = {}
    weight = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    total, digits, letters = 0.0, 0, 0
    # bits = log2(window) - sum(n * log2(n)) / window, so windows pass while the sum stays below this.
    most = (math.log2(window) - min_bits) * window + 1e-9
    spans: list[tuple[int, int]] = []
    for end, char in enumerate(text, 1):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += weight[min(n + 1, window)] - weight[n]
        digits += char.isdigit()
        letters += char.isalpha()
        if end >= window:
            if total <= most and digits and letters:
                if spans and spans[-1][1] >= end - window:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((end - window, end))
            old = text[end - window]
            n = counts[old]
            counts[old] = n - 1
            total -= weight[n] - weight[n - 1]
            digits -= old.isdigit()
            letters -= old.isalpha()
    return spans


class SecretScanner:
    """Scans one text at a time; strings that match ``allowed`` or hold a placeholder are not reported for their entropy."""

    def __init__(
        self,
        classes: Sequence[CharacterClass] = CLASSES,
        allowed: Sequence[str] = ALLOWED,
        placeholders: Sequence[str] = PLACEHOLDERS,
    ):
        self._placeholders = placeholders
        self._classes = [(re.compile(f"[{c.characters}]{{{c.window},}}"), c) for c in classes]
        self._allowed = re.compile("|".join(allowed)) if allowed else None

    def known(self, text: str) -> list[tuple[int, int, int]]:
        """(start, kind number, end) of every secret in a known form."""
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        return sorted(found)

    def unknown(self, text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """(start, kind number, end) of high-entropy strings outside the known secrets and the allow-list."""
        runs: set[tuple[int, int]] = set()
        for candidate in CANDIDATE.finditer(text):
            word = candidate[0]
            if word.isalpha() or word.isdigit() or any(p in word for p in self._placeholders):
                continue
            for pattern, c in self._classes:
                for run in pattern.finditer(word):
                    at = candidate.start() + run.start()
                    runs.update((at + a, at + b) for a, b in entropy_runs(run[0], c.window, c.min_bits))
        if not runs:
            return []
        taken = [(a, b) for a, _, b in known]
        if self._allowed:
            taken += [m.span() for m in self._allowed.finditer(text)]
        merged: list[list[int]] = []
        for a, b in sorted(runs):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(b, merged[-1][1])
            else:
                merged.append([a, b])
        return [(a, 3, b) for a, b in merged if not any(x < b and a < y for x, y in taken)]


def _joined(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Secrets of every text: doc_id, a count per kind, ``spans`` and a digest of the spans in known forms.

    Spans are ``kind:start:end`` in code points, ordered by start and joined by
    commas.  One row per input row: a null or empty text has no secrets, and a
    repeated row is scanned again.  Columns besides doc_id and text are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(classes, allowed, placeholders)
        for batch in slices(batches):
            rows = []
            for text in texts(batch.column(1)):
                known = scanner.known(text)
                every = sorted(known + scanner.unknown(text, known))
                counts = [sum(kind == k for _, kind, _ in every) for k in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(_joined(known).encode()).hexdigest(), _joined(every)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", "n_assign", "n_access", "n_hex", "n_entropy", "base_sha256", "spans"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan,
        f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_entropy long, base_sha256 string, spans string",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_entropy"
    )
