import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shipyard.plans import learning as L
from shipyard.sources.tables import read_table


def test_script_type_beats_majority_on_held_out_files(spark, sf001):
    model, labels, accuracy, untyped = L.train_script_type(spark, sf001)
    repo_files, projects = (read_table(spark, sf001, t) for t in ("repo_files", "projects"))
    labelled, _ = L.typed_and_untyped_scripts(repo_files, projects)
    shares = [r["count"] for r in labelled.groupBy("label_type").count().collect()]
    majority = max(shares) / sum(shares)
    assert accuracy > majority
    out = L.script_type_classifier(spark, sf001)
    assert out.where(~F.col("predicted_type").isin(*labels)).count() == 0
    assert out.count() == untyped.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_failures_are_foreseen_better_than_by_past_rates(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = L.load_failure_model(spark, root).withColumn("label", F.col("failed").cast("double")).cache()
    attempts = read_table(spark, root, "load_attempts")
    assert out.count() == attempts.count() == out.select("attempt_id").distinct().count()
    later = out.where("held_out")
    assert later.agg(F.min("started_at")).first()[0] > out.where("not held_out").agg(F.max("started_at")).first()[0]
    auc = {c: BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=c).evaluate(later)
           for c in ("fail_probability", "previous_failed", "project_failure_rate")}
    assert auc["fail_probability"] > max(auc["previous_failed"], auc["project_failure_rate"])
