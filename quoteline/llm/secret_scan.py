"""Secrets in texts: candidate strings, judged by a random forest.

A candidate is a long run of letters and digits with both in it, or any value
that follows a word like "password". The forest learns from labelled findings
which candidates are false alarms: identifiers, checksums, encoded images, file
names, placeholders. It looks at length, character transitions, how much of the
string common words cover, its path-like surroundings and the words before it.
All steps are DataFrame functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteline.llm.stored import stored

# Words that are common in identifiers, file names and placeholders.
COMMON_WORDS = ("access", "account", "address", "admin", "build", "cache", "client", "config", "content", "data", "date", "default",
                "document", "email", "example", "file", "format", "image", "index", "item", "letter", "list", "message", "model", "name",
                "number", "page", "path", "phone", "release", "report", "sample", "server", "service", "status", "system", "table",
                "test", "text", "type", "user", "value", "version", "view")
# Words that announce a secret, and words that announce a harmless string of the same looks.
ANNOUNCING = "(?i:pass(?:word|wd|phrase)?|pwd|token|secret|credentials?|auth|bearer|key)"
HARMLESS = "(?i:commit|revision|sha-?[0-9]*|md5|checksum|digest|hash|uuid|guid|base64|image|version|build)"

# A whole run of 12 characters or more with a digit and a letter in it.
RUN = "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{12,}"
# What is assigned to an announcing word in the same word, as in password=abc or "token":"abc".
ASSIGNED = f"(?<={ANNOUNCING}[\"']{{0,1}}[:=][\"']{{0,1}})[^\\s\"'`,;<>&]{{4,}}"
VALUE = f"{ASSIGNED}|{RUN}"
# A word of its own after an announcing one, without quotes and final punctuation.
BARE = "[^\\s\"'`,;<>]{3,}[^\\s\"'`,;<>.:!?)]"
FEATURES = ("length", "digits", "capitals", "symbols", "transitions", "distinct", "covered", "separators", "path_like", "announced", "assigned", "harmless")


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every candidate: ``key``, ``position`` (word number), ``place``, ``word``, ``value`` and ``before`` (the two words before it).

    A word can hold several, as in JSON or URLs: ``place`` counts them from 0,
    and ``word`` reaches only to the neighbouring ones. After an announcing word
    and "=" or ":" any value of four characters counts, without them only one
    with a digit. NULL and empty texts have none; repeated rows repeat theirs.
    """
    words = F.split(F.regexp_replace(docs[text], "[\\t\\n\\x0B\\f\\r]", " "), " ", -1)
    split = docs.where(docs[text].rlike(f"[0-9]|{ANNOUNCING}[\"']? ?[:=]")).select(docs[key].alias("id"), words.alias("words"))

    def word(at: Column) -> Column:
        return F.coalesce(F.get("words", at), F.lit(""))

    def told(x: Column) -> Column:
        last, at = word(x["position"] - 1), x["position"]
        given = last.rlike(f"{ANNOUNCING}[\"']?[:=]$") | (last.rlike("^[:=]$") & word(at - 2).rlike(f"{ANNOUNCING}[\"']?$"))
        return x["word"].rlike(BARE) & (given | (x["word"].rlike("[0-9]") & last.rlike(f"^{ANNOUNCING}$")))

    numbered = F.transform("words", lambda w, at: F.struct(at.alias("position"), w.alias("word")))
    likely = F.filter(F.transform(numbered, lambda x: F.struct(x["position"], x["word"], told(x).alias("told"))), lambda x: x["told"] | x["word"].rlike(VALUE))
    found = split.withColumn("found", F.explode(likely)).select(
        F.col("id").alias(key), "found.position", *[F.when(F.col("found.told"), of(BARE)).otherwise(of(VALUE)).alias(name) for name, of in {
            "value": lambda pattern: F.regexp_extract_all("found.word", F.lit(pattern), F.lit(0)), "left": lambda pattern: F.split("found.word", pattern, -1)}.items()],
        F.concat_ws(" ", F.get("words", F.col("found.position") - 2), F.get("words", F.col("found.position") - 1)).alias("before"))
    parts = found.withColumn("right", F.slice("left", 2, F.size("left"))).select(
        key, "position", "before", F.posexplode(F.arrays_zip("value", "left", "right")).alias("place", "part")).where("part.value is not null")
    return parts.select(key, "position", "place", F.concat("part.left", "part.value", F.coalesce("part.right", F.lit(""))).alias("word"),
                        "before", "part.value")


def with_features(found: DataFrame) -> DataFrame:
    """``found`` (``word``, ``value``, ``before``) with one column for each of FEATURES."""
    value = F.col("value")
    length = F.length(value)
    ahead = F.concat_ws(" ", "before", F.expr("substring(word, 1, locate(value, word) - 1)"))

    def share(pattern: str, of: Column = value) -> Column:
        return F.regexp_count(of, F.lit(pattern)) / length

    return found.withColumns({
        "length": length.cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "transitions": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "covered": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(COMMON_WORDS), "")) / length,
        "separators": share("[+/_-]"), "path_like": F.regexp_count("word", F.lit("[./\\\\\\\\]")).cast("double"),
        "symbols": share("[^A-Za-z0-9]"), "announced": ahead.rlike(ANNOUNCING).cast("double"), "harmless": ahead.rlike(HARMLESS).cast("double"),
        "assigned": ahead.rlike("[=:]\\s*[\"']?$").cast("double")})


def train_forest(labelled: DataFrame, trees: int = 20, depth: int = 6) -> PipelineModel | None:
    """Fit on labelled findings: the columns of ``candidates`` and ``label`` (1: a secret, 0: a false alarm).

    Without findings of both kinds there is nothing to learn, and the result is None.
    """
    known = stored(with_features(labelled.where("label is not null").withColumn("label", F.col("label").cast("double"))))
    if known.select("label").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3, featureSubsetStrategy="sqrt")
    return PipelineModel([rows, forest.fit(rows.transform(known))])


def find_secrets(docs: DataFrame, forest: PipelineModel | None, least: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Candidates that the forest takes for secrets: ``key``, ``position``, ``place``, ``value``, ``before`` and ``chance``.

    A chance of exactly ``least`` counts. An empty table has none, and without a
    forest (None) nothing is reported. Other columns are ignored.
    """
    found = candidates(docs, key, text)
    if forest is None:
        return found.select(key, "position", "place", "value", "before", F.lit(None).cast("double").alias("chance")).where("false")
    chance = vector_to_array("probability")[1]
    return forest.transform(with_features(found)).withColumn("chance", chance).where(F.col("chance") >= least).select(
        key, "position", "place", "value", "before", "chance")
