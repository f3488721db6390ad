"""Language-model scores from a hierarchical Pitman-Yor model.

The model predicts a word from the word before it.  Each word has a restaurant whose
customers are the words that followed it, and all of them share one parent, the
restaurant of single words, which draws new words evenly.  Seatings are sampled in
sweeps: in each, every word's customers are seated again, given the table totals of
the sweep before.  Predictions use the mean seating of the sweeps after the first.

Restaurants and words are tables, as large as the corpus makes them; only sums over
all of them reach the Spark driver.  A customer alone of its kind always has one
table, so sweeps touch only the pairs of words that come again.

The probability of a pair never seen is the product of a share of the word before and the
probability of the word alone.  So a document's score is a sum over its words,
plus a gain for each pair that was seen.  Documents meet both in packed form: one row
for each word or pair and batch of documents lists where it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forklens.llm.words import BETWEEN_SPACES, mix, words
from forklens.session import cut_lineage

SWEEPS = 3
STRENGTH = 1.0
START = np.uint64(0x0505050505050505)  # comes before the first word
END = np.uint64(0x0E0E0E0E0E0E0E0E)  # the token after the last word
CHUNK = 128  # documents whose sums travel together
HELD_CHUNKS = 8192  # chunks whose sums a task holds before it sends them on
HELD_PLACES = 1 << 20  # places that are added up at once
ROWS = 50_000  # small batches for the rows that Spark makes of them


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each token and of the one before it, and the number of its document."""
    hashes, before, owner = [], [], []
    for first, last, found in words(batch.column("text"), BETWEEN_SPACES):
        hashes.append(np.insert(found.hashes, found.bounds[1:], END))
        before.append(np.insert(found.hashes, found.bounds[:-1], START))
        owner.append(np.repeat(np.arange(first, last), np.diff(found.bounds) + 1))
    return np.concatenate(hashes), np.concatenate(before), np.concatenate(owner)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for two words in order."""
    return before ^ (word << np.uint64(1) | word >> np.uint64(63))


def _pair_column() -> Column:
    """:func:`_pair` of the columns c and w."""
    return F.col("c").bitwiseXOR(F.shiftleft("w", 1).bitwiseOR(F.shiftrightunsigned("w", 63)))


def pair_counts(docs: DataFrame) -> DataFrame:
    """(c, w, n): how often each word ``w`` follows each word ``c`` in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                hashes, before, _ = _tokens(batch)
                _, first, n = np.unique(_pair(before, hashes), return_index=True, return_counts=True)
                for i in range(0, len(first), ROWS):
                    at = first[i : i + ROWS]
                    columns = [before[at].view(np.int64), hashes[at].view(np.int64), n[i : i + ROWS]]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["c", "w", "n"])

    return docs.select("text").mapInArrow(count, "c bigint, w bigint, n bigint").groupBy("c", "w").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Mean seating of all customers, and what follows from it."""

    pairs: DataFrame  # c, w, n, tables
    contexts: DataFrame  # c, customers, tables
    words: DataFrame  # w, count, alone: its probability without a context
    tokens: int
    size: int  # different words
    discount: float
    unknown: float  # probability of a word never seen


def _seated(customers: np.ndarray, fresh: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Tables that ``customers`` take, when a new one has weight ``fresh``.

    Customers come one by one at first, later in blocks that keep to half of those seated.
    """
    tables = (customers > 0).astype(float)
    seated, turn = tables.copy(), 0
    while (at := np.nonzero(seated < customers))[0].size:
        s, t, f = seated[at], tables[at], fresh[at]
        block = np.minimum(np.where(s < 32, 1, s // 2), customers[at] - s)
        turn += 1
        draw = (mix(seeds[at] + np.uint64(turn)) >> np.uint64(11)) / 2.0**53
        tables[at] = t + np.floor(block * f / (f + s - discount * t) + draw)
        seated[at] = s + block
    return tables


def _seat(rows: DataFrame, discount: float, sweep: int) -> DataFrame:
    """Add ``now``, the tables that the ``n`` customers of each row take, to (key, n, fresh, ...)."""

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, fresh = (batch.column(x).to_numpy().astype(float) for x in ("n", "fresh"))
            seeds = mix(batch.column("key").to_numpy().view(np.uint64) + np.uint64(sweep))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(_seated(n, fresh, discount, seeds))], names=[*batch.schema.names, "now"]
            )

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(seat, f"{columns}, now double")


def sample(pairs: DataFrame) -> Model:
    """Seat the customers of ``pairs`` (c, w, n), which is read many times."""
    n = F.col("n")
    once, twice, tokens = pairs.agg(F.count_if(n == 1), F.count_if(n == 2), F.coalesce(F.sum(n), F.lit(0))).first()
    discount = min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)
    ones = F.count_if(n == 1).alias("ones")
    contexts = cut_lineage(pairs.groupBy("c").agg(F.sum(n).alias("customers"), ones, F.count(n).cast("double").alias("tables")))
    vocabulary = cut_lineage(pairs.groupBy("w").agg(F.sum(n).alias("count"), ones, F.lit(0.0).alias("total")))
    size = vocabulary.count()
    seated = pairs.where(n > 1).withColumn("total", F.lit(0.0))

    def with_sums(rows: DataFrame, key: str, tables: Column, name: str) -> DataFrame:
        """Add the tables of all pairs of each row's word."""
        sums = seated.groupBy(key).agg(F.sum(tables).alias("_several"))
        return rows.drop(name).join(sums, key, "left").withColumn(name, F.col("ones") + F.coalesce("_several", F.lit(0.0))).drop("_several")

    def evenly(parent_tables: float) -> float:
        return (STRENGTH + discount * parent_tables) / (size + 1)

    now, even = contexts, evenly(size)
    alone = vocabulary.select("w", (F.col("count") / max(tokens, 1)).alias("alone"))
    for sweep in range(SWEEPS):
        kept = F.col("total") + (F.col("now") if sweep else 0.0)
        fresh = (STRENGTH + discount * F.col("tables")) * F.col("alone")
        met = seated.join(now.select("c", "tables"), "c").join(alone, "w")
        found = _seat(met.select("c", "w", "n", "total", _pair_column().alias("key"), fresh.alias("fresh")), discount, sweep)
        seated = cut_lineage(found.select("c", "w", "n", kept.alias("total"), "now"))
        now = with_sums(contexts, "c", F.col("now"), "tables")
        parent = with_sums(vocabulary.drop("now"), "w", F.col("now"), "n").select("*", F.col("w").alias("key"), F.lit(even).alias("fresh"))
        vocabulary = cut_lineage(_seat(parent, discount, sweep).select("w", "count", "ones", kept.alias("total"), "n", "now"))
        customers, tables = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.coalesce(F.sum("now"), F.lit(0.0))).first()
        even = evenly(tables)
        alone = vocabulary.select("w", ((F.col("n") - discount * F.col("now") + even) / (STRENGTH + customers)).alias("alone"))

    mean = F.col("total") / (SWEEPS - 1)
    vocabulary = cut_lineage(with_sums(vocabulary.drop("now"), "w", mean, "n").withColumn("now", mean))
    customers, tables = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.coalesce(F.sum("now"), F.lit(0.0))).first()
    even = evenly(tables)
    return Model(
        pairs.where(n == 1).withColumn("tables", F.lit(1.0)).unionByName(seated.select("c", "w", "n", mean.alias("tables"))),
        cut_lineage(with_sums(contexts, "c", mean, "tables").select("c", "customers", "tables")),
        vocabulary.select("w", "count", ((F.col("n") - discount * F.col("now") + even) / (STRENGTH + customers)).alias("alone")),
        tokens, size, discount, even / (STRENGTH + customers),
    )


def _logs(model: Model) -> DataFrame:
    """(key, count, log): what each word and each pair adds to the log10 probability of a text.

    A word counts twice: for itself, and for the share that it leaves to pairs never seen.
    """
    new_table = STRENGTH + model.discount * F.col("tables")
    share = model.contexts.select(F.col("c").alias("key"), F.log10(new_table / (STRENGTH + F.col("customers"))).alias("share"))
    single = model.words.select(F.col("w").alias("key"), "count", F.log10("alone").alias("alone")).join(share, "key", "full")
    gain = F.log10(1 + (F.col("n") - model.discount * F.col("own")) / (new_table * F.col("alone")))
    pairs = model.pairs.withColumnRenamed("tables", "own").join(model.contexts.select("c", "tables"), "c")
    return single.select(
        "key", F.coalesce("count", F.lit(0)).alias("count"), (F.coalesce("alone", F.lit(0.0)) + F.coalesce("share", F.lit(0.0))).cast("float").alias("log")
    ).unionByName(
        pairs.join(model.words.select("w", "alone"), "w").select(
            _pair_column().alias("key"), F.lit(0).cast("bigint").alias("count"), gain.cast("float").alias("log")
        )
    )


def _places(docs: DataFrame) -> DataFrame:
    """(key, token, base, places): for each word or pair and batch, the documents it is in.

    A place is the document's number in the batch; ``base`` is the row of the batch's first
    document.  Pairs and the beginning of a text are no tokens.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, before, owner = _tokens(batch)
            texts = np.arange(batch.num_rows)
            base = batch.column("row")[0].as_py()
            for token, keys, places in (
                (True, hashes, owner), (False, _pair(before, hashes), owner), (False, np.full(len(texts), START), texts)
            ):
                order = np.argsort(keys)
                keys, places = keys[order], places[order].astype(np.int32)
                first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                ends = np.append(first, len(keys))
                for i in range(0, len(first), ROWS):
                    part = ends[i : i + ROWS + 1]
                    lists = pa.ListArray.from_arrays(pa.array((part - part[0]).astype(np.int32)), pa.array(places[part[0] : part[-1]]))
                    n = len(lists)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[part[:-1]].view(np.int64)), pa.array(np.full(n, token)), pa.array(np.full(n, base)), lists],
                        names=["key", "token", "base", "places"],
                    )

    return docs.select("row", "text").mapInArrow(scan, "key bigint, token boolean, base bigint, places array<int>")


def _totals(parts: DataFrame) -> DataFrame:
    """(row, n_tokens, n_known, base_score, score) from the sums that tasks made for each CHUNK of documents."""

    def rows(first: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        chunk, at = np.nonzero(sums[:, 0] > 0)
        columns = [pa.array(first[chunk] + at), *[pa.array(sums[chunk, i, at]) for i in range(4)]]
        return pa.RecordBatch.from_arrays(columns, names=["row", "n_tokens", "n_known", "base_score", "score"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, np.int64), np.zeros((0, 4, CHUNK))
        for batch in batches:
            if batch.num_rows:
                keys = np.append(keys, batch.column("row").to_numpy())
                sums = np.concatenate([sums, batch.column("sums").flatten().to_numpy().reshape(-1, 4, CHUNK)])
                first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                keys, sums = keys[first], np.add.reduceat(sums, first, axis=0)
                yield rows(keys[:-1], sums[:-1])
                keys, sums = keys[-1:], sums[-1:]  # may go on in the next batch
        yield rows(keys, sums)

    ordered = parts.repartition("row").sortWithinPartitions("row")
    return ordered.mapInArrow(total, "row bigint, n_tokens double, n_known double, base_score double, score double")


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text), learning from those not ``held_out``.

    Tokens are lower-case words and one end of text.  Returns doc_id, held_out, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (a unigram model with one added to every
    count) and score, both log10 probabilities of the text.  A null text is
    empty: its only token is the end.  With nothing to learn from, all words are new.
    ``docs`` must be read from files, so that its rows keep their order.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text", held_out.alias("held_out")
    )
    model = sample(cut_lineage(pair_counts(rows.where(~F.col("held_out")))))
    words_and_new = float(model.tokens + model.size + 1)
    unknown = np.log10(model.unknown)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, np.int64), np.zeros((0, 4 * CHUNK))
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def add() -> None:
            nonlocal keys, sums
            row = np.concatenate([r for r, _ in waiting])
            values = np.concatenate([v for _, v in waiting], axis=1)
            waiting.clear()
            chunks, which = np.unique(row // CHUNK, return_inverse=True)
            at = which * CHUNK + row % CHUNK
            new = np.stack([np.bincount(at, v, len(chunks) * CHUNK).reshape(-1, CHUNK) for v in values], axis=1)
            both, place = np.unique(np.concatenate([keys, chunks]), return_inverse=True)
            total = np.zeros((len(both), 4 * CHUNK))
            total[place[: len(keys)]] = sums
            total[place[len(keys) :]] += new.reshape(-1, 4 * CHUNK)
            keys, sums = both, total

        def send() -> Iterator[pa.RecordBatch]:
            nonlocal keys, sums
            for i in range(0, len(keys), 1024):
                part = sums[i : i + 1024]
                offsets = pa.array(np.arange(0, part.size + 1, 4 * CHUNK, dtype=np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(part.ravel()))
                yield pa.RecordBatch.from_arrays([pa.array(keys[i : i + 1024] * CHUNK), lists], names=["row", "sums"])
            keys, sums = keys[:0], sums[:0]

        size = 0
        for batch in batches:
            lengths = batch.column("places").value_lengths().to_numpy()
            token = batch.column("token").to_numpy(zero_copy_only=False)
            count = batch.column("count").fill_null(0).to_numpy()
            log = batch.column("log").fill_null(np.nan).to_numpy().astype(float)
            log = np.where(np.isnan(log), np.where(token, unknown, 0.0), log)
            plain = np.where(token, np.log10((count + 1) / words_and_new), 0.0)
            row = np.repeat(batch.column("base").to_numpy(), lengths) + batch.column("places").flatten().to_numpy()
            waiting.append((row, np.repeat(np.stack([token, token & (count > 0), plain, log]), lengths, axis=1)))
            size += len(row)
            if size >= HELD_PLACES:
                add()
                size = 0
                if len(keys) > HELD_CHUNKS:
                    yield from send()
        if waiting:
            add()
        yield from send()

    met = _places(rows).join(_logs(model), "key", "left").select("token", "base", "places", "count", "log")
    sums = _totals(met.mapInArrow(add_up, "row bigint, sums array<double>"))
    return rows.select("row", "doc_id", "held_out").join(sums, "row").select(
        "doc_id", "held_out", F.col("n_tokens").cast("bigint").alias("n_tokens"), F.col("n_known").cast("bigint").alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
    )
