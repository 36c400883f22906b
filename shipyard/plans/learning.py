"""Learned helpers for release work, trained and applied with Spark MLlib.

* Script type: files outside the known stage folders carry no type.  A model
  trained on the typed files (whose module text was found under their marker)
  predicts procedure, function, view or plain script from the whole text.
* Load failure: a model predicts whether loading a test class script will fail,
  from the script text at that time and from how earlier loads of the script and its
  project went, so loads can be ordered or skipped.

Features are hashed word counts of the whole text (no vocabulary on the driver),
so training and scoring stay distributed; both jobs hold out a deterministic part
of the labelled rows for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.functions import paths as P
from shipyard.operators import files as FO
from shipyard.operators import scripts as SO
from shipyard.operators.ordering import greatest_up_to, previous_within, running_within
from shipyard.plans import deployment as D
from shipyard.sources.tables import read_table
from shipyard.workspace import scratch_path

TEXT_FEATURES = 1 << 16
# Share of labelled rows held out for evaluation, chosen by a hash of the key.
HOLDOUT_SHARE = 0.2


def _holdout(*cols: str) -> F.Column:
    return F.pmod(F.xxhash64(*cols), F.lit(1000)) < F.lit(int(HOLDOUT_SHARE * 1000))


def _text_stages(text_col: str, prefix: str) -> list:
    tok = RegexTokenizer(inputCol=text_col, outputCol=f"{prefix}_tokens", pattern=r"[^a-z0-9_@#]+", toLowercase=True)
    tf = HashingTF(inputCol=tok.getOutputCol(), outputCol=f"{prefix}_tf", numFeatures=TEXT_FEATURES)
    idf = IDF(inputCol=tf.getOutputCol(), outputCol=f"{prefix}_tfidf")
    return [tok, tf, idf]


# ----------------------------------------------------------------------------
# Script type
# ----------------------------------------------------------------------------

def typed_and_untyped_scripts(repo_files: DataFrame, projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled texts (typed by folder, marker found) and unlabelled ``.sql`` texts outside the stage folders."""
    rows = D.default_branch_sql(repo_files, projects)
    sortby, mtype = SO.stage_of(F.col("file_path"))
    current = FO.latest_versions(rows.withColumn("module_type", mtype), with_versions=False).where(F.col("content").isNotNull())
    decoded = FO.with_encoding(current).where(F.col("error").isNull() & (F.length(F.trim("text")) > 0))
    typed = decoded.where(F.col("module_type").isNotNull())
    normalized = SO.normalize_scripts(typed.drop("error")).where(F.col("error").isNull())
    labelled = SO.extract_modules(normalized).where(F.col("error").isNull()).select(
        "project", "file_path", "text", F.col("module_type").alias("label_type")
    )
    untyped = decoded.where(F.col("module_type").isNull()).select("project", "file_path", "text")
    return labelled, untyped


def script_examples(repo_files: DataFrame, projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The labelled and unlabelled scripts with hashed word counts (``doc_tf``) in place of their text.

    Both are written once, so fitting, evaluation and prediction read narrow rows and decode no script again.
    """
    def staged(scripts: DataFrame, name: str) -> DataFrame:
        path = scratch_path(scripts.sparkSession, name)
        counted = Pipeline(stages=_text_stages("text", "doc")[:2]).fit(scripts).transform(scripts)
        counted.drop("text", "doc_tokens").write.parquet(path)
        return scripts.sparkSession.read.parquet(path)

    labelled, untyped = typed_and_untyped_scripts(repo_files, projects)
    return staged(labelled, "typed-scripts"), staged(untyped, "untyped-scripts")


def script_type_pipeline() -> Pipeline:
    """Model over the word counts of :func:`script_examples`."""
    lr = LogisticRegression(featuresCol="doc_tfidf", labelCol="label", family="multinomial", maxIter=60, regParam=0.01)
    return Pipeline(stages=[_text_stages("text", "doc")[2], lr])


def _with_type(model: PipelineModel, labels: list[str], df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    to_type = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    return to_type.transform(scored).withColumn("confidence", F.array_max(vector_to_array("probability")))


def train_script_type(spark: SparkSession, root: str) -> tuple[PipelineModel, list[str], float, DataFrame]:
    """Fit on the training part of the typed files.

    Returns the model, its label names, the held-out accuracy and the untyped files.
    """
    repo_files, projects = (read_table(spark, root, t) for t in ("repo_files", "projects"))
    labelled, untyped = script_examples(repo_files, projects)
    indexer = StringIndexer(inputCol="label_type", outputCol="label").fit(labelled)
    indexed = indexer.transform(labelled)
    held = _holdout("project", "file_path")
    model = script_type_pipeline().fit(indexed.where(~held))
    test = _with_type(model, indexer.labels, indexed.where(held))
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(test) if not test.isEmpty() else float("nan")
    return model, indexer.labels, accuracy, untyped


def script_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted module type of every current ``.sql`` file outside the known stage folders."""
    model, labels, _, untyped = train_script_type(spark, root)
    return _with_type(model, labels, untyped).select("project", "file_path", "predicted_type", "confidence")


# ----------------------------------------------------------------------------
# Load failure
# ----------------------------------------------------------------------------

def with_history(attempts: DataFrame) -> DataFrame:
    """Add what was known before each attempt: how the script's last attempt and the project's earlier ones went."""
    rows = attempts.withColumn("failed", (F.col("ret_code") != 0).cast("double")).withColumn("one", F.lit(1))
    rows = previous_within(rows, ["project", "branch", "script_path"], ["started_at", "attempt_id"], ["failed"])
    rows = running_within(rows, ["project"], ["started_at", "attempt_id"], {"loads": ("sum", "one"), "failures": ("sum", "failed")})
    rate = (F.col("failures") - F.col("failed")) / (F.col("loads") - 1)
    return rows.select(
        *attempts.columns, "failed",
        F.coalesce("previous_failed", F.lit(0.5)).alias("previous_failed"),
        F.when(F.col("loads") > 1, rate).otherwise(0.5).alias("project_failure_rate"),
    )


def with_script_version(attempts: DataFrame, repo_files: DataFrame) -> DataFrame:
    """Add ``file_id``: the version of the script that was committed last before the attempt."""
    key = ["project", "branch", "path_key"]
    marks = attempts.withColumn("path_key", P.folded(F.col("script_path"))).withColumn("at", F.col("started_at"))
    versions = repo_files.where("file_path is not null").select(
        "project", "branch", P.folded(F.col("file_path")).alias("path_key"), F.col("committed_at").alias("at"),
        F.struct("committed_at", "ingested_at", "file_id").alias("found"))
    return greatest_up_to(marks, versions, key).withColumn("file_id", F.col("last.file_id")).drop("path_key", "at", "last")


def attempt_examples(spark: SparkSession, root: str) -> DataFrame:
    """Load attempts with their history and the word features of the script as it was then.

    Features are computed once per script version and written, so fitting and scoring only read them.
    """
    attempts, repo_files = (read_table(spark, root, t) for t in ("load_attempts", "repo_files"))
    examples = with_script_version(with_history(attempts), repo_files).checkpoint()
    used = repo_files.join(examples.select("file_id").distinct(), "file_id", "left_semi").dropDuplicates(["file_id"])
    texts = FO.with_encoding(used).select("file_id", F.coalesce("text", F.lit("")).alias("text"))
    # An attempt whose script was never delivered has no version and counts as an empty text.
    texts = texts.union(spark.createDataFrame([(None, "")], "file_id bigint, text string"))
    words = Pipeline(stages=_text_stages("text", "doc")[:2]).fit(texts).transform(texts).select(F.col("file_id").alias("version"), "doc_tf")
    path = scratch_path(spark, "load-examples")
    examples.join(words, F.col("file_id").eqNullSafe(F.col("version"))).drop("version").write.parquet(path)
    return spark.read.parquet(path)


def train_load_failure(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on the earlier attempts; returns the model and all examples, the latest fifth marked ``held_out``."""
    examples = attempt_examples(spark, root)
    seconds = F.unix_seconds(F.col("started_at").cast("timestamp")).cast("double")
    cut = examples.select(seconds.alias("s")).approxQuantile("s", [1 - HOLDOUT_SHARE], 0.001)
    examples = examples.withColumn("held_out", seconds > F.lit(cut[0] if cut else 0.0))
    assemble = VectorAssembler(
        inputCols=["doc_tf", "previous_failed", "project_failure_rate"], outputCol="features", handleInvalid="error")
    lr = LogisticRegression(featuresCol="features", labelCol="failed", maxIter=60, regParam=0.05)
    return Pipeline(stages=[assemble, lr]).fit(examples.where("not held_out")), examples


def load_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each attempt to load a test class fails, judged on what was known before it."""
    model, examples = train_load_failure(spark, root)
    return model.transform(examples).select(
        "attempt_id", "project", "branch", "script_path", "test_class", "started_at", "held_out",
        F.col("failed").cast("boolean").alias("failed"),
        vector_to_array("probability")[1].alias("fail_probability"),
        "previous_failed", "project_failure_rate",
    )
