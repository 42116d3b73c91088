"""Scan texts for leaked credentials, with a random forest that removes false positives.

Everything runs as DataFrame expressions. Candidates are long tokens with a digit, and whatever
is assigned to a credential's name. Those whose format settles what they are (an access key id, a value assigned to a credential's name, a card
or telephone number) are the labelled findings the forest learns from; it never sees the format
itself but length, changes between kinds of characters, dictionary coverage, the path and the
words around, and judges every candidate by these.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm import tables

TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}+"
NAMES = "pass(?:word|wd|phrase)?|secret|token|api_?key|auth|credential|private|access"
# a name, also as the end of a longer one (db_password) or before "key" (secret_key), and the sign after it
ASSIGNMENT = rf"(?<![A-Za-z0-9])(?:{NAMES})(?:[_-]?key)?[\"']?\s*[=:]+\s*"
QUOTED = r""""[^"\\\n]*+(?:\\.[^"\\\n]*+)*+"|'[^'\\\n]*+(?:\\.[^'\\\n]*+)*+'"""
ASSIGNED = rf"(?i)({ASSIGNMENT})({QUOTED}|\S+)"
# common parts of identifiers, file names and placeholders
DICTIONARY = (
    "test example sample dummy value data name user file path index version release build image page item order "
    "number date time code type list text table key host server client local public static main src lib doc"
).split()
EXAMPLES = r"(^|[/_.-])(tests?|examples?|samples?|fixtures?|docs?|mocks?)([/_.-]|$)"
FEATURES = ["length", "changes", "digits", "upper", "kinds", "words", "named", "assigned", "quoted", "example_path", "path_depth"]


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Every long token with a digit and every value assigned to a credential's name.

    Gives `doc_id`, `word` (its place), `token`, the words `before` and `after`, and `path`. Null and empty texts have
    none. A value with other characters is a candidate as a whole, and so are long tokens in it. `path` names a column
    with the file or source a text came from.
    """
    texts = docs.select("doc_id", "text", (F.col(path).cast("string") if path else F.lit(None).cast("string")).alias("path"))
    tokens = _long_tokens(texts.where(F.col("text").rlike(TOKEN)))
    return tokens.unionByName(_assigned_values(texts.where(F.col("text").rlike(ASSIGNED))).select(*tokens.columns))


def _assigned_values(texts: DataFrame) -> DataFrame:
    """Values of any length and characters after a credential's name, but for those that are long tokens."""
    spaces = lambda c: F.size(F.split(c, r"\s+")) - 1
    parts = texts.select("doc_id", "path", F.split("text", ASSIGNED).alias("between"), F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(0)).alias("found"))
    parts = parts.withColumn("spaces", F.zip_with("between", "found", lambda a, b: spaces(a) + F.coalesce(spaces(b), F.lit(0))))
    hits = parts.select("doc_id", "path", "between", "spaces", F.posexplode("found").alias("k", "hit"))
    lead, value = (F.regexp_extract("hit", f"^{ASSIGNED}$", k) for k in (1, 2))
    hits = hits.withColumns({"lead": lead, "value": value}).withColumn("quoted", F.col("value").rlike(f"^({QUOTED})$"))
    whole = F.when(F.col("quoted"), F.expr("substring(value, 2, length(value) - 2)")).otherwise(F.regexp_replace("value", r"^[\"']|[\"',;.)\]}>]++$", ""))
    return hits.select(
        "doc_id", "path", whole.alias("token"),
        (F.aggregate(F.slice("spaces", F.lit(1), F.col("k")), F.lit(0), lambda a, b: a + b) + spaces(F.get("between", F.col("k"))) + spaces(F.col("lead"))).alias("word"),
        F.concat("lead", F.regexp_extract("value", "^[\"']?", 0)).alias("before"),
        F.regexp_extract(F.get("between", F.col("k") + 1), r"^\S*+\s*+(\S*+)", 1).alias("after"),
    ).where((F.col("token") != "") & ~F.col("token").rlike(f"^{TOKEN}$"))


def _long_tokens(texts: DataFrame) -> DataFrame:
    words = texts.select("doc_id", "path", F.split("text", r"[\x20\x09-\x0D]+").alias("words"))
    hits = words.select("doc_id", "path", "words", F.explode(F.expr("filter(transform(words, (w, i) -> struct(w, i)), x -> length(x.w) > 11 AND x.w RLIKE '[0-9]')")).alias("hit"))
    around = hits.select(
        "doc_id", "path", F.col("hit.i").alias("word"), F.col("hit.w").alias("raw"),
        F.concat_ws(" ", F.slice("words", F.greatest(F.col("hit.i") - 1, F.lit(1)), F.least(F.col("hit.i"), F.lit(2)))).alias("before"),
        F.coalesce(F.get("words", F.col("hit.i") + 1), F.lit("")).alias("after"),
    )
    found = around.withColumn("token", F.explode(F.regexp_extract_all("raw", F.lit(TOKEN), F.lit(0))))
    lead = F.expr("left(raw, greatest(instr(raw, token) - 1, 0))")
    return found.withColumn("before", F.concat_ws(" ", "before", lead)).drop("raw")


def with_features(found: DataFrame) -> DataFrame:
    token, before = F.col("token"), F.lower("before")
    share = lambda pattern: F.length(F.regexp_replace(token, pattern, "")) / F.length(token)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[A-Z]", "~"), "[a-z]", "a"), "[0-9]", "0"), "[+/_-]", "-")
    flag = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    return found.withColumns(
        {
            "length": F.length(token).cast("double"),
            "changes": F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / F.length(token),
            "digits": share("[^0-9]"),
            "upper": share("[^A-Z]"),
            "kinds": F.length(F.array_join(F.array_distinct(F.split(kinds, "")), "")).cast("double"),
            "words": 1 - F.length(F.regexp_replace(F.lower(token), "|".join(DICTIONARY), "")) / F.length(token),
            "named": flag(before.rlike(rf"\b({NAMES})\b|{ASSIGNMENT}")),
            "assigned": flag(before.rlike(r"[=:]\s*[\"']?$")),
            "quoted": flag(before.rlike(r"[\"']$")),
            "example_path": flag(F.lower("path").rlike(EXAMPLES)),
            "path_depth": F.coalesce(F.size(F.split("path", "/")), F.lit(0)).cast("double"),
        }
    )


def label_by_format() -> Column:
    """1 or 0 where a candidate's format settles whether it is a credential, else null."""
    token, before = F.col("token"), F.lower("before")
    return (
        F.when(token.rlike("^(AKIA|ASIA)[0-9A-Z]{16}$"), 1)
        .when(token.rlike("^(ghp|gho|ghs|glpat|xox[abp]|sk)[_-][A-Za-z0-9_-]{16,}$"), 1)
        .when(before.rlike(rf"{ASSIGNMENT}[\"']?$") & ((F.col("words") <= 0.4) | token.rlike(f"^{TOKEN}$")), 1)
        .when(token.rlike("^[0-9+/_-]+$"), 0)  # cards, telephones, dates, amounts
        .when(F.col("words") > 0.4, 0)
        .when(token.rlike("^[A-Za-z]+[0-9]{1,4}$"), 0)
    )


def fit_forest(findings: DataFrame, max_findings: int = 100_000, trees: int = 20, seed: int = 1) -> RandomForestClassificationModel | None:
    """Learn from findings with features and a `label`; at most `max_findings`, chosen by a hash. None without both labels."""
    chosen = findings.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id", "word", "token")).limit(max_findings).select(*FEATURES, "label")
    chosen = tables.Workspace(findings.sparkSession, "findings").store(chosen)
    if chosen.select("label").distinct().count() < 2:
        return None
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(chosen)
    return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed, featureSubsetStrategy="onethird").fit(data)


def judge(found: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """`found` with `score`, the chance that a candidate is a credential; without a forest, 1 for a credential's name before it."""
    if forest is None:
        return found.withColumn("score", F.col("named"))
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)
    return forest.transform(data).withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate of all documents with its score; the secret itself only as a digest and its first four characters."""
    docs = tables.documents(spark, data_dir)
    found = tables.Workspace(spark, "candidates").store(with_features(find_candidates(docs, path="source")))
    forest = fit_forest(found.where(~tables.held_out(F.col("doc_id"))).withColumn("label", label_by_format()))
    return judge(found, forest).select(
        "doc_id", "word", F.substring("token", 1, 4).alias("begins"), F.length("token").alias("length"),
        F.sha2("token", 256).alias("token_sha256"), "score", (F.col("score") >= 0.5).alias("is_secret"),
    )
