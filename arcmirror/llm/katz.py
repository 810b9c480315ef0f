"""Scoring texts with a Katz backoff bigram model of the corpus.

Counts are discounted by Good-Turing estimates.  What that frees goes to the
pairs never seen, in proportion to the lower order, with weights that make the
probabilities after every context sum to one.  Counts are stored in tables
partitioned by a hash of the context and looked up with joins: a token whose
pair is known is done, the others go on to the next lower order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcmirror.llm.arrays import mix, slices, words_of
from arcmirror.llm.storage import stored
from arcmirror.operators.common import bounded_broadcast
from arcmirror.sources.tables import read_table

#: Counts above this are taken as they are.
DISCOUNTED = 5
#: Contexts are handled in this many parts, one after another, which bounds the
#: shuffle files that exist at a time.
PARTS = 3
#: The token that ends every text, and the context of its first word.
END = np.uint64(1)


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, context and token of every token; an end token closes each text."""
    words = words_of(texts, lower=True)
    counts = np.diff(words.first)
    ends = words.first[1:] + np.arange(len(counts))
    tokens = np.full(len(words.hashes) + len(counts), END)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner] = words.hashes
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return np.repeat(np.arange(len(counts)), counts + 1), before, tokens


def _grouped(key: np.ndarray, *columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of the columns, with their number, by one sort of ``key``.

    Equal rows have equal keys.  Should others share a key, a row may come in
    several parts, whose numbers add up."""
    order = np.argsort(key)
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    at = np.flatnonzero(new)
    return [c[at] for c in columns], np.diff(np.append(at, len(order)))


def count_tokens(batches) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=8_000_000):
        values, counts = np.unique(token_pairs(batch.column("text"))[2], return_counts=True)
        yield pa.record_batch({"token": values.view(np.int64), "n": counts})


def count_pairs(batches, part: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=8_000_000):
        _, before, tokens = token_pairs(batch.column("text"))
        own = mix(before) % np.uint64(PARTS) == part
        before, tokens = before[own], tokens[own]
        low = np.uint64(32)
        (before, tokens), counts = _grouped(before >> low << low | tokens >> low, before, tokens)
        yield pa.record_batch({"context": before.view(np.int64), "token": tokens.view(np.int64), "n": counts})


def document_pairs(batches, part: int) -> Iterator[pa.RecordBatch]:
    """Each text's distinct pairs.  A text of the training part has only known
    pairs, so it leaves out the context, which unknown ones need."""
    for batch in slices(batches):
        rows, before, tokens = token_pairs(batch.column("text"))
        own = mix(before) % np.uint64(PARTS) == part
        rows, before, tokens = rows[own], before[own], tokens[own]
        key = rows.astype(np.uint64) << np.uint64(40) | pair_hash(before, tokens).view(np.uint64) >> np.uint64(24)
        (rows, before, tokens), counts = _grouped(key, rows, before, tokens)
        known = ~batch.column("held_out").to_numpy(zero_copy_only=False)[rows]
        yield pa.record_batch({
            "row": batch.column("row").take(pa.array(rows)), "pair": pair_hash(before, tokens),
            "context": pa.array(before.view(np.int64), mask=known), "n": counts.astype(np.int32)})


def pair_hash(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One number for a pair, which gives the token back when the context is known."""
    return ((before << np.uint64(1) | before >> np.uint64(63)) ^ tokens).view(np.int64)


def crossed(context: str, other: str) -> Column:
    """``pair_hash`` of a context and a token, or the token of a context and a pair."""
    return F.shiftleft(context, 1).bitwiseOR(F.shiftrightunsigned(context, 63)).bitwiseXOR(F.col(other))


def good_turing(of_counts: dict[int, int]) -> dict[int, float]:
    """The factor for each count up to ``DISCOUNTED``, from the number of
    n-grams of each count.  Where the estimate is not between 0 and 1 (too few
    n-grams), the count stays as it is."""
    n = [of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    factors = {}
    for r in range(1, DISCOUNTED + 1):
        common = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
        if n[r] and common < 1:
            factor = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
            factors[r] = factor if 0 < factor < 1 else 1.0
    return factors


def discounted(count: Column, factors: dict[int, float]) -> Column:
    out = count.cast("double")
    for r, factor in factors.items():
        out = F.when(count == r, F.lit(r * factor)).otherwise(out)
    return out


def counts_of_counts(table: DataFrame) -> dict[int, int]:
    return dict(map(tuple, table.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()))


class KatzModel:
    """Token and pair tables of a training corpus.

    A context whose counts free no probability counts one more occurrence, so
    that no text has probability zero.  All tokens unknown to the corpus share
    one entry of the lowest order."""

    def __init__(self, training: DataFrame):
        self.tokens = stored(training.mapInArrow(count_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "token-counts")
        self.total, self.distinct = (x or 0 for x in self.tokens.agg(F.sum("n"), F.count("*")).first())
        factors = good_turing(counts_of_counts(self.tokens))
        mass = self.tokens.agg(F.sum(discounted(F.col("n"), factors))).first()[0] or 0.0
        whole = self.total if mass < self.total - 1e-9 else self.total + 1
        self.unknown = (whole - mass) / whole
        self.single = lambda n: discounted(n, factors) / F.lit(float(whole))
        known = self.tokens.select("token", F.col("n").alias("token_n"))
        self.pairs = [stored(
            training.mapInArrow(lambda b, part=part: count_pairs(b, part), "context long, token long, n long")
            .groupBy("context", "token").agg(F.sum("n").alias("n")).join(known, "token").select("context", "token", "n", "token_n"),
            f"pair-counts-{part}") for part in range(PARTS)]
        found: dict[int, int] = {}
        for table in self.pairs:
            for n, count in counts_of_counts(table).items():
                found[n] = found.get(n, 0) + count
        self.factors = good_turing(found)

        self.contexts = [stored(self._contexts(table), f"contexts-{part}") for part, table in enumerate(self.pairs)]
        extra = self.contexts[0].where("extra = 1")
        for table in self.contexts[1:]:
            extra = extra.unionByName(table.where("extra = 1"))
        self.extra = bounded_broadcast(extra.select(F.col("context").alias("token"), "extra"))

    def _contexts(self, pairs: DataFrame) -> DataFrame:
        """``total`` and the backoff weight ``alpha`` of each context, and ``extra``:
        1 if it counts one more occurrence, else 0."""
        sums = pairs.groupBy("context").agg(
            F.sum("n").alias("n"), F.sum(discounted(F.col("n"), self.factors)).alias("kept"), F.sum(self.single(F.col("token_n"))).alias("lower"))
        extra = F.when(F.col("kept") < F.col("n") - 1e-9, 0).otherwise(1)
        total = (F.col("n") + extra).cast("double")
        left = F.greatest(1 - F.col("lower"), F.lit(self.unknown))
        return sums.select("context", total.alias("total"), ((total - F.col("kept")) / total / left).alias("alpha"), extra.alias("extra"))

    def with_own_total(self, tokens: DataFrame) -> DataFrame:
        """Adds ``own``: log10 of the total that each ``token`` has as a context.

        Every token of a text, the end token included, is the context of one token.
        So the totals that the probabilities of a text are divided by are those of
        its own tokens, and ``token_n`` gives them without a look at the context."""
        total = F.col("token_n") + F.coalesce("extra", F.lit(0))
        return tokens.join(self.extra, "token", "left").withColumn("own", F.coalesce(F.log10(total), F.lit(0.0))).drop("extra")

    def known_pairs(self, part: int) -> DataFrame:
        """``pair``, its token's count, and ``p``: log10 of its discounted count, less
        the token's own total."""
        return self.with_own_total(self.pairs[part]).select(
            crossed("context", "token").alias("pair"), (F.log10(discounted(F.col("n"), self.factors)) - F.col("own")).alias("p"), "token_n")

    def look_up(self, pairs: DataFrame, part: int) -> DataFrame:
        """``pairs`` of texts with what is known of them.  Each partition of known pairs
        becomes a hash table, so the far more numerous pairs of texts aren't sorted."""
        return pairs.join(self.known_pairs(part).hint("shuffle_hash"), "pair", "left")

    def score(self, documents: DataFrame) -> DataFrame:
        """Sums over the tokens of each ``row`` of ``documents`` (``row``, ``text``
        and ``held_out``, false only for texts of the training corpus)."""
        base = F.log10((F.coalesce("token_n", F.lit(0)) + 0.5) / F.lit(self.total + 0.5 * (self.distinct + 1)))
        sums = []
        for part in range(PARTS):
            pairs = documents.mapInArrow(lambda b, part=part: document_pairs(b, part),
                                         "row long, pair long, context long, n int")
            looked_up = stored(self.look_up(pairs, part)
                               .groupBy("row", F.when(F.col("p").isNull(), F.col("context")).alias("context"),
                                        F.when(F.col("p").isNull(), crossed("context", "pair")).alias("token"))
                               .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("p")).alias("p"),
                                    F.sum(F.col("n") * base).alias("base")), "known-pairs")
            done = looked_up.where("token is null").select("row", "n", F.col("n").alias("known"), "base", "p")
            lower = F.coalesce(self.single(F.col("token_n")), F.lit(self.unknown)) * F.coalesce(F.col("alpha") * F.col("total"), F.lit(1.0))
            backed_off = (looked_up.where("token is not null").select("row", "context", "token", "n")
                          .join(self.with_own_total(self.tokens.withColumnRenamed("n", "token_n")), "token", "left")
                          .join(self.contexts[part], "context", "left")
                          .select("row", "n", F.when(F.col("token_n") > 0, F.col("n")).otherwise(0).alias("known"),
                                  (F.col("n") * base).alias("base"), (F.col("n") * (F.log10(lower) - F.coalesce("own", F.lit(0.0)))).alias("p")))
            sums.append(stored(done.unionByName(backed_off).groupBy("row").agg(
                *[F.sum(c).alias(c) for c in ("n", "known", "base", "p")]), "text-scores"))
        every = sums[0]
        for part in sums[1:]:
            every = every.unionByName(part)
        return every.groupBy("row").agg(F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"),
                                        F.sum("base").alias("base_score"), F.sum("p").alias("score"))


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all rows by a model of those for which ``held_out`` is false.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens known to
    the training texts), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed token frequencies) and ``score`` (by the backoff model).  A null or
    empty text has the end token only.  Rows repeated whole are scored alike.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    model = KatzModel(rows.where("not held_out").select("text"))
    sums = model.score(rows.select("row", "text", "held_out")).join(rows.groupBy("row").agg(F.count("*").alias("copies")), "row")
    one = [(F.col(c) / F.col("copies")).cast(kind).alias(c) for c, kind in (
        ("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))]
    return rows.select("doc_id", "held_out", "row").join(sums, "row").select(
        "doc_id", "held_out", *one[:2], F.lit(model.total).cast("long").alias("train_tokens"), *one[2:])


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of every document; a fifth of them, by id, is held out."""
    return score_texts(read_table(spark, tables_dir, "documents"), F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1)
