import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from growthlens.llm.best_fit import OpenWindows, best_fit_runs, fill_gaps, pack_best_fit
from growthlens.llm.tokens import tokenizer_path

from tests.llm.rows import documents, prose

TOKENIZER = "word_bpe_49k.json"


def one_by_one(lengths, size):
    """Tokens used in each window after best fit, longest first, one piece at a time."""
    windows = []
    for length in sorted(lengths, reverse=True):
        fits = [n for n, used in enumerate(windows) if used + length <= size]
        if fits:
            windows[max(fits, key=lambda n: windows[n])] += length
        else:
            windows.append(length)
    return sorted(windows)


@pytest.mark.parametrize("seed", range(8))
def test_plan_equals_placing_pieces_one_by_one(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 70))
    lengths = rng.integers(1, size + 1, int(rng.integers(0, 400)))
    if seed % 2:
        lengths = np.minimum(lengths, rng.integers(1, 12, len(lengths)))
    runs, windows = best_fit_runs(np.bincount(lengths, minlength=size + 1))
    assert sorted(used for _, number, used in windows for _ in range(number)) == one_by_one(lengths.tolist(), size)
    apart, room = fill_gaps(windows, size)
    assert (apart[:, 1] * apart[:, 2]).sum() == (room[:, 1] * room[:, 3]).sum()


def test_tightest_window():
    windows = OpenWindows(10)
    assert windows.tightest(1) is None
    for capacity in (0, 3, 7, 10):
        windows.add(capacity, capacity, 1)
    assert [windows.tightest(n) for n in range(1, 11)] == [3, 3, 3, 7, 7, 7, 7, 10, 10, 10]
    windows.take(7)
    assert windows.tightest(4) == 10


@pytest.mark.parametrize("size", [64, 50])
def test_every_token_has_one_place(spark, size):
    texts = {n: prose(n, n % 45) for n in range(250)}
    texts |= {300: None, 301: "", 302: prose(1, 3000), 303: "same", 304: "same", 305: "x" * 5000}
    rows = [*texts.items(), (304, "same"), (None, "no id")]
    found = pack_best_fit(documents(spark, rows), tokenizer_path(TOKENIZER), size, with_ids=True).collect()
    plain = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    expected = sorted(tuple([*plain.encode(t or "", add_special_tokens=False).ids, 1]) for _, t in rows)

    documents_found, sequences = {}, {}
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0 and zlib.crc32(r["ids"]) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents_found.setdefault(r["doc_id"], []).append((r["start"], ids, r["doc_tokens"]))
    for key, text in texts.items():
        if key != 304:
            pieces = sorted(documents_found[key])
            ids = [i for _, own, _ in pieces for i in own]
            assert tuple(ids) == (*plain.encode(text or "", add_special_tokens=False).ids, 1)
            assert [p[0] for p in pieces] == np.cumsum([0, *(len(p[1]) for p in pieces[:-1])]).tolist()
            assert {p[2] for p in pieces} == {len(ids)}
    assert sum(r["length"] for r in found) == sum(map(len, expected))

    short = []
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        if end < size:
            short.append(end)
    assert sum(short) < size and all(n & (n - 1) == 0 for n in short)


def test_empty_table(spark):
    docs = documents(spark, [(1, "x")]).limit(0)
    assert pack_best_fit(docs, tokenizer_path(TOKENIZER)).count() == 0
