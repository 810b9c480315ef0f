"""Finding secrets in documents with few false alarms.

A pattern proposes tokens that could be keys or passwords, and whatever follows
an introduction such as ``password=``.  A random forest,
trained from labelled findings, then sorts out numbers, hashes, paths and other
look-alikes by the token's length, its changes between kinds of characters, how
much of it dictionary words cover, whether it is part of a path, and the words
beside it.  All steps are Spark SQL functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that often introduce a secret, each a feature of its own.
INTRODUCTIONS = ("token", "password", "passwd", "pwd", "secret", "key", "auth", "credential")
_INTRODUCED = rf"(?i:{'|'.join(INTRODUCTIONS)})[\"'`]?[ \t]{{0,2}}(?:[=:]|:=|=>)[ \t]{{0,2}}"
#: The whole value after an introduction: up to the closing quote, or without
#: quotes up to a space, less the punctuation before it.
VALUE = "|".join([*(rf"(?<={q})(?<={_INTRODUCED}{q})[^{q}\n]+(?={q})" for q in "\"'`"),
                  rf"(?<=[=:>\s\"'`])(?![\s\"'`=:>])(?<={_INTRODUCED}[\"'`]?)\S*[^\s.,;)\]}}>\"'`]"])
#: Tokens of 12 signs or more with a digit.
TOKEN = (r"(?<![A-Za-z0-9_+/.-])(?=[A-Za-z_+/.-]*+[0-9])[A-Za-z0-9_+/.-]{12,}"
         r"(?:={1,2}(?!=)|(?![A-Za-z0-9_+/=-]))")
CANDIDATE = f"{VALUE}|{TOKEN}"
#: Signs before and after a candidate that are kept with it.
CONTEXT = 40
#: Dictionary words: letters only, this long, the most frequent of the corpus.
WORD_LENGTH, DICTIONARY = 4, 500
#: Labelled findings used for training at most.
TRAINING_ROWS = 20_000
FEATURES = ("length", "changes", "digits", "upper", "hexadecimal", "covered", "path", "quoted", "assigned", *INTRODUCTIONS)


def propose(text: Column) -> Column:
    """``before``, ``token`` and ``after`` of each candidate of a text."""
    tokens = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    around = F.split(text, CANDIDATE, -1)
    return F.transform(tokens, lambda token, k: F.struct(
        F.right(F.get(around, k), F.lit(CONTEXT)).alias("before"), token.alias("token"),
        F.left(F.get(around, k + 1), F.lit(CONTEXT)).alias("after")))


def frequent_words(documents: DataFrame) -> list[str]:
    """The dictionary: the corpus's most frequent words of some length."""
    words = documents.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"\b[a-z]{{{WORD_LENGTH},}}\b"), F.lit(0))).alias("word"))
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY).collect()]


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Adds ``features``, a vector, to ``before``, ``token`` and ``after``."""
    token, before = F.col("token"), F.lower(F.coalesce("before", F.lit("")))
    size = F.length(token).cast("double")
    share = lambda signs: 1 - F.length(F.regexp_replace(token, signs, "")) / size
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[a-z]+", "a"), "[A-Z]+", "b"), "[0-9]+", "0")
    words = "|".join(sorted(dictionary, key=len, reverse=True)) or "(?!)"
    columns = {
        "length": size, "changes": F.length(kinds) / size, "digits": share("[0-9]"), "upper": share("[A-Z]"),
        "hexadecimal": share("[0-9a-f]"), "covered": 1 - F.length(F.regexp_replace(F.lower(token), words, "")) / size,
        "path": (token.contains("/") | before.rlike(r"[/\\]$")).cast("double"), "quoted": before.rlike("[\"'`]$").cast("double"),
        "assigned": before.rlike("[=:]\\s*[\"'`]?$").cast("double"),
        **{word: before.rlike(rf"{word}\W{{0,6}}$").cast("double") for word in INTRODUCTIONS}}
    return VectorAssembler(inputCols=[f"f_{c}" for c in FEATURES], outputCol="features").transform(
        findings.withColumns({f"f_{c}": columns[c] for c in FEATURES})).drop(*[f"f_{c}" for c in FEATURES])


def train(findings: DataFrame, dictionary: list[str], trees: int = 20, depth: int = 6) -> RandomForestClassificationModel:
    """A forest from findings with a ``label`` (1: a secret, 0: a false alarm)."""
    sample = (findings.where("token is not null and label in (0, 1)").select("before", "token", "after", F.col("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("before", "token"), "token").limit(TRAINING_ROWS))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(with_features(sample, dictionary))


def find_secrets(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """``doc_id``, ``position`` (among the text's candidates), ``token_sha256``,
    ``length`` and ``score`` of each token that the forest takes for a secret.

    The secrets themselves are not repeated.  Null and empty texts have none;
    repeated rows give repeated results; ``findings`` must hold both labels.
    """
    documents = documents.select("doc_id", "text")
    dictionary = frequent_words(documents)
    model = train(findings, dictionary)
    candidates = (documents.where(F.col("text").rlike("[0-9=:]"))
                  .select("doc_id", F.posexplode(propose(F.col("text"))).alias("position", "found")).select("doc_id", "position", "found.*"))
    scored = model.transform(with_features(candidates, dictionary)).withColumn("score", vector_to_array("probability")[1])
    return scored.where("score >= 0.5").select("doc_id", "position", F.sha2("token", 256).alias("token_sha256"),
                                               F.length("token").alias("length"), "score")
