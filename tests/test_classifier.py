"""The classifier scores every Gold record and separates held-out records."""

from pyspark.sql import functions as F

from strata.plans import classifier, records
from strata.session import run_dir


def test_scores_every_record_and_ranks_held_out_records(spark, sf_small):
    # Observed metrics in the session must not stop the model from scoring.
    spark.range(3).observe("warm", F.count(F.lit(1))).collect()
    gold = records.gold_frame(spark, sf_small)
    _, scored = classifier.fit_and_score(gold, f"{run_dir(spark, 'test-model')}/model")
    rows = scored.collect()
    assert len(rows) == gold.count()
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert {r["held_out"] for r in rows} == {True, False}
    assert classifier.held_out_auc(scored) >= 0.70
