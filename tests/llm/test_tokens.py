import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from growthlens.llm.packing import nonnegative_least_squares, pack, plan_runs, token_pieces
from growthlens.llm.storage import new_folder
from growthlens.llm.token_shards import KeyIndex, Shard, read_shards, write_shards
from growthlens.llm.tokens import text_encoder, tokenizer_path

from tests.llm.rows import by_id, documents, prose

TEXTS = {
    -5: "Hello, world! It's  fine.\n\n Next\tline ",
    0: None,
    3: "",
    4: "naïve café – ½ Ωmega, don't   stop",
    7: prose(1, 6000),
    9: "same text",
    12: "same text",
}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_tokenizers_ids(name):
    encode, plain = text_encoder(tokenizer_path(name)).encode, Tokenizer.from_file(tokenizer_path(name))
    rng = random.Random(5)
    alphabet = "ab Zé.'  \n\t\x1c\x85\xa0　½²ſ1st,!İΣσ́"
    odd = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(3000)]
    special = [t.content for t in plain.get_added_tokens_decoder().values()]
    odd += [text for s in special for text in (s, f"{s}a b", f"One {s} two", f"one{s}{s}Two!{s}", f"end.{s}", s[:-1], s.upper())]
    for text in [t or "" for t in TEXTS.values()] + odd + odd[:200]:
        ids = np.frombuffer(encode(text), "<u4").tolist()
        assert ids == [*plain.encode(text, add_special_tokens=False).ids, 0]


def expected_ids(name):
    plain = Tokenizer.from_file(tokenizer_path(name))
    return {k: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for k, t in TEXTS.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_shards_round_trip(spark):
    docs = documents(spark, [*TEXTS.items(), (None, "no id"), (9, "same text")])
    manifest = write_shards(docs, tokenizer_path("byte_bpe_50k.json"), new_folder(spark, "shards"), max_docs=2)
    rows = sorted(read_shards(manifest).collect(), key=lambda r: r["start"])
    expected = expected_ids("byte_bpe_50k.json")
    assert [r["doc_id"] for r in rows] == [None, -5, 0, 3, 4, 7, 9, 9, 12]
    start = 0
    for row in rows:
        assert row["start"] == start
        start += row["n_tokens"]
        if row["doc_id"] is not None:
            assert (row["n_tokens"], row["ids_crc32"]) == (len(expected[row["doc_id"]]), crc(expected[row["doc_id"]]))
    shards = [Shard(r["file"]) for r in manifest.collect()]
    for key, ids in expected.items():
        assert [s.get(key).tolist() for s in shards if s.get(key) is not None][0] == ids
    assert all(s.get(555) is None for s in shards)


def test_key_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 50_000))
    index = KeyIndex.build(keys, np.arange(len(keys)))
    assert np.array_equal(np.sort(index.slots(keys)), np.arange(len(keys)))
    assert np.array_equal(index.find(keys), np.arange(len(keys)))
    others = np.setdiff1d(np.arange(100_000), keys)
    assert (index.find(others) >= 0).sum() < 5
    assert KeyIndex.build(keys[:0], keys[:0]).find(keys[:3]).tolist() == [-1] * 3


def test_packing_places_every_piece_without_gaps(spark):
    size = 64
    docs = documents(spark, [*TEXTS.items(), *((100 + n, prose(n, n % 40)) for n in range(300))])
    pieces = token_pieces(docs, tokenizer_path("word_bpe_49k.json"), size)
    rows = pack(pieces, size).collect()
    assert len(rows) == pieces.count()
    expected = expected_ids("word_bpe_49k.json")
    for key, ids in expected.items():
        own = sorted((r for r in rows if r["doc_id"] == key), key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // size)))
        for r in own:
            assert r["start"] == r["piece"] * size
            assert r["ids_crc32"] == crc(ids[r["start"] : r["start"] + r["length"]])
        assert sum(r["length"] for r in own) == len(ids)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) <= 1.02 * sum(r["length"] for r in rows) / size + 2


def test_plan_is_close_to_the_bound():
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.lognormal(6.3, 1.0, 30_000).astype(int) + 1, 2048)
    histogram = np.bincount(lengths, minlength=2049)
    runs = plan_runs(histogram)
    assert np.array_equal(np.bincount(runs[:, 0], weights=runs[:, 2], minlength=2049), histogram)
    assert (runs[:, 2] + runs[:, 3]).max() <= 1.005 * lengths.sum() / 2048 + 1
    assert len(plan_runs(np.zeros(2049, int))) == 0


def test_least_squares_without_negative_weights():
    a, x = np.array([[1.0, 0, 1], [0, 1, 1], [1, 1, 0], [2, 0, 1]]), np.array([3.0, 0, 2])
    assert np.allclose(nonnegative_least_squares(a, a @ x), x)
    assert (nonnegative_least_squares(a, -np.ones(4)) == 0).all()


def test_empty_tables(spark):
    docs = documents(spark, [(1, "x")]).limit(0)
    assert pack(token_pieces(docs, tokenizer_path("word_bpe_49k.json"))).count() == 0
    manifest = write_shards(docs, tokenizer_path("byte_bpe_50k.json"), new_folder(spark, "shards"))
    assert read_shards(manifest).count() == 0
    assert by_id(read_shards(manifest)) == {}
