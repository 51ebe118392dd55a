"""Find word pairs and triples that occur together far more often than their parts would by chance.

The score of a phrase is a * a / (l * r), for the counts of the phrase and of the
two parts of its weakest cut.  Phrases grow from the best prefix on:

1. Words are counted, then pairs of frequent words.
2. No phrase that starts with a pair can score more than the pair's count over
   that of its first word.  This bound also holds for the pair itself.
3. The pairs with the best bounds are extended: triples are counted around them.
   That settles which of them survive, as a pair that mostly occurs inside one
   triple is dropped.
4. The last wanted score among the survivors is a limit.  Pairs whose bound
   reaches it are extended as well; nothing else can enter the result any more.

Which pairs are frequent, and which are to be extended, is sent to the tasks as
bit fields of a fixed size.  Two pairs that share a bit only cost some counting,
since every phrase that is counted is counted in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.llm.arrow import slices, utf8
from growthlens.llm.storage import read_table, stored

TOP = 2000
MIN_COUNT = 10
SCALE = 1_000_000
NO_LANGUAGE = "und"
#: A bit field has 2**27 bits, 16 MB.
FIELD_BITS = 27
#: Numbers of words and phrases that a task combines at a time.
COMBINED = 1 << 22
_CHUNK_BITS = 15  # of the parts in which Spark builds a field
_SALTS = 64

_BREAK = b"\xff"  # no UTF-8 text holds this byte
_NORMAL = bytes(
    0xFF if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 0x09 else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)
)


def words_and_breaks(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, with a break wherever a phrase cannot go on."""
    return text.translate(_NORMAL).replace(_BREAK, b" \xff ").split()


class WordIds(dict):
    """A 64-bit id for each word of a language; breaks are 0."""

    def __init__(self, language: str):
        super().__init__({_BREAK: 0})
        self._language = language.encode() + b"\0"

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(self._language + word) or 1
        if len(self) > 1_000_000:
            self.clear()
            self[_BREAK] = 0
        self[word] = found
        return found


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first ^ (second << np.uint64(21) | second >> np.uint64(43))


def _pair_key(first: str, second: str) -> Column:
    """The same in Spark."""
    return F.col(first).bitwiseXOR(F.shiftleft(second, 21).bitwiseOR(F.shiftrightunsigned(second, 43)))


def _bit_field(keys: DataFrame) -> np.ndarray:
    """A field with the bit of every ``key`` set; it is built in parts, and its size does not depend on the rows."""
    bit = F.shiftrightunsigned("key", 64 - FIELD_BITS)
    parts = keys.select(bit.alias("bit")).groupBy(F.shiftright("bit", _CHUNK_BITS).alias("part"))
    field = np.zeros((1 << FIELD_BITS - _CHUNK_BITS, 1 << _CHUNK_BITS - 3), "u1")
    for row in parts.agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND((1 << _CHUNK_BITS) - 1)).alias("bits")).collect():
        field[row["part"]] = np.frombuffer(row["bits"], "u1")
    return field.ravel()


def _is_set(field: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - FIELD_BITS)
    return (field[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype("u1")) & 1 == 1


def count_words(docs: DataFrame) -> DataFrame:
    """w (its id), lang, word and n for every word of every language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def counted() -> pa.RecordBatch:
            rows = [(lang, word, n) for lang, own in counts.items() for word, n in own.items() if word != _BREAK]
            ids = {lang: WordIds(lang) for lang in counts}
            keys = np.fromiter((ids[lang][word] for lang, word, _ in rows), "u8", len(rows)).view("i8")
            langs, words, numbers = zip(*rows) if rows else ([],) * 3
            columns = [pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(numbers, pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(keys), *columns], ["w", "lang", "word", "n"])

        for batch in slices(batches):
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                counts.setdefault(lang, Counter()).update(words_and_breaks(text))
            if sum(map(len, counts.values())) > COMBINED // 8:
                yield counted()
                counts = {}
        yield counted()

    rows = docs.mapInArrow(count, "w long, lang string, word string, n long")
    return rows.groupBy("w", "lang", "word").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, length: int, frequent: np.ndarray, wanted: np.ndarray | None = None) -> DataFrame:
    """w1, w2 (and w3) and n for the phrases of two or three words whose parts one word shorter are all ``frequent``.

    Of three words, only those are counted whose first or last two are ``wanted``.
    """
    fields = docs.sparkSession.sparkContext.broadcast((frequent, wanted))  # 16 MB each
    names = ["w1", "w2", "w3"][:length]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, wanted = fields.value
        ids: dict[str, WordIds] = {}
        held: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            words = np.concatenate([*held, np.zeros(1, "u8")])
            first, second = words[:-1], words[1:]
            within = (first != 0) & (second != 0)
            if length == 2:
                known = _is_set(frequent, words)
                at = np.flatnonzero(within & known[:-1] & known[1:])
            else:
                keys = _pair_keys(first, second)
                known = within & _is_set(frequent, keys)
                best = _is_set(wanted, keys)
                at = np.flatnonzero(known[:-1] & known[1:] & (best[:-1] | best[1:]))
            columns = {name: words[at + n].view("i8") for n, name in enumerate(names)}
            table = pa.table(columns).group_by(names, use_threads=False).aggregate([([], "count_all")])
            yield from table.select([*names, "count_all"]).rename_columns([*names, "n"]).to_batches()

        size = 0
        for batch in slices(batches):
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                words = words_and_breaks(text)
                words.append(_BREAK)
                own = ids.get(lang) or ids.setdefault(lang, WordIds(lang))
                held.append(np.fromiter(map(own.__getitem__, words), "u8", len(words)))
                size += len(words)
            if size >= COMBINED:
                yield from counted()
                held, size = [], 0
        if held:
            yield from counted()

    rows = docs.mapInArrow(count, ", ".join(f"{name} long" for name in names) + ", n long")
    return rows.groupBy(*names).agg(F.sum("n").alias("n"))


def _score(a: str, l: str, r: str) -> Column:
    """floor(SCALE * a * a / (l * r)) in exact arithmetic, for counts up to 10**15."""
    a, l, r = (f"cast({name} as decimal(15, 0))" for name in (a, l, r))
    return F.expr(f"({a} * {a} * {SCALE}bd) div ({l} * {r})")


def _best(rows: DataFrame, top: int, *order: Column) -> DataFrame:
    """The first ``top`` rows of each language with their ``rank``; no task sorts all rows of a language."""
    salt = F.pmod(F.hash("w1", "w2"), F.lit(_SALTS))
    for keys in (["lang", salt], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    return rows


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, probe: int | None = None) -> DataFrame:
    """The ``top`` phrases of each language by score, then count, then text.

    ``docs`` has text and lang; a null language is called ``und``, a null text is
    empty, repeated rows count each time, and other columns are ignored.  Phrases
    occur at least ``min_count`` times and do not cross ``. , ; : ! ?`` or line
    ends.  A pair is dropped if a triple around it has at least half its count.
    Returns lang, rank, phrase, its count a, the counts l and r of the parts of
    its weakest cut, the language's number of words n, and the score in
    millionths.  ``probe`` is how many pairs of each language are extended first.
    """
    rows = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    every = stored(count_words(rows), "phrase-words")
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    words = every.filter(F.col("n") >= min_count)

    counted = count_phrases(rows, 2, _bit_field(words.select(F.col("w").alias("key"))))
    pairs = (
        counted.filter(F.col("n") >= min_count)
        .withColumnRenamed("n", "a")
        .join(words.select(F.col("w").alias("w1"), "lang", F.col("n").alias("l")), "w1")
        .join(words.select(F.col("w").alias("w2"), F.col("n").alias("r")), "w2")
        .select("lang", "w1", "w2", "a", "l", "r", _score("a", "l", "r").alias("score"))
        .withColumn("limit", F.struct(F.expr(f"cast(a as decimal(15, 0)) * {SCALE} div l").alias("score"), "a"))
    )
    pairs = stored(pairs, "phrase-pairs")
    frequent = _bit_field(pairs.select(_pair_key("w1", "w2").alias("key")))

    def extended(frontier: DataFrame) -> DataFrame:
        """All frequent triples that begin or end with a pair of the frontier."""
        wanted = _bit_field(frontier.select(_pair_key("w1", "w2").alias("key")))
        return stored(count_phrases(rows, 3, frequent, wanted).filter(F.col("n") >= min_count), "phrase-triples")

    def survivors(settled: DataFrame, triples: DataFrame) -> DataFrame:
        """Scored triples, and the settled pairs that no triple replaces."""
        around = triples.select("w1", "w2", "n").union(triples.select("w2", "w3", "n")).groupBy("w1", "w2").agg(F.max("n").alias("most"))
        kept = settled.join(around, ["w1", "w2"], "left").filter("most is null or 2 * most < a")
        first = pairs.select("w1", "w2", "lang", F.col("l").alias("l1"), F.col("a").alias("l2"))
        last = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("r1"), F.col("r").alias("r2"))
        cuts = triples.withColumnRenamed("n", "a").join(first, ["w1", "w2"]).join(last, ["w2", "w3"])
        weakest = F.least(
            *(
                F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
                for k in (1, 2)
            )
        )
        scored = cuts.withColumn("cut", weakest)
        return stored(
            kept.select("lang", "w1", "w2", F.lit(None).cast("long").alias("w3"), "a", "l", "r", "score").union(
                scored.select("lang", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")
            ),
            "phrase-survivors",
        )

    def limits(found: DataFrame, key: Column, most: int) -> DataFrame:
        """Each language's last key among its best ``most``, if it has that many."""
        best = _best(found.withColumn("key", key), most, F.desc("key"))
        return best.filter(F.col("rank") == most).select("lang", F.col("key").alias("least"))

    reached = stored(limits(pairs, F.col("limit"), probe or 3 * top), "phrase-limits")
    ranked = pairs.join(reached, "lang", "left")
    frontier = ranked.filter("least is null or limit >= least").drop("least")
    triples = extended(frontier)
    found = survivors(frontier, triples)

    needed = stored(limits(found, F.struct("score", "a"), top), "phrase-limits").withColumnRenamed("least", "last")
    more = ranked.filter("limit < least").join(needed, "lang", "left").filter("last is null or limit >= last").drop("least", "last")
    if not more.isEmpty():
        triples = triples.union(extended(more)).distinct()
        found = survivors(frontier.union(more), triples)

    best = found.join(needed, "lang", "left").filter("last is null or struct(score, a) >= last")
    for name in ("w1", "w2", "w3"):
        spelled = words.select(F.col("w").alias(name), F.col("word").alias(f"word_{name}"))
        best = best.join(spelled, name, "left")
    best = best.withColumn("phrase", F.concat_ws(" ", "word_w1", "word_w2", "word_w3"))
    return (
        _best(best, top, F.desc("score"), F.desc("a"), F.asc("phrase"))
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language of the corpus."""
    return collocations(read_table(spark, data_dir, "documents"))
