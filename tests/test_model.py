from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from loanlens import schemas
from loanlens.plans import model
from loanlens.sources.tables import read_table


def test_correction_model_held_out_quality(spark, sf001):
    scored = model.correction_risk_model(spark, sf001)
    data = model.labelled_fields(read_table(spark, sf001, "extracted_fields"), read_table(spark, sf001, "case_documents"),
                                 read_table(spark, sf001, "case_reviews"))
    test = data.filter(model.is_test_row()).select("extraction_id", "label")
    j = scored.join(test, "extraction_id")
    assert j.count() == test.count() == scored.count() > 0
    assert j.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(j)
    assert auc >= 0.80, auc
    m = j.agg(F.avg("probability").alias("p"), F.avg("label").alias("y")).first()
    assert abs(m.p - m.y) <= 0.03, (m.p, m.y)


def test_training_passes_do_not_run_one_task_per_shuffle_partition(spark, tmp_path):
    """Rows spread over many partitions are trained on in few, and all held-out rows are scored."""
    n, parts = 600, 48
    # Fields and reviews made up for this test: low confidences were corrected, with some exceptions.
    low = [i % 3 == 0 for i in range(n)]
    tables = {
        "extracted_fields": [{"extraction_id": f"e{i}", "case_id": f"c{i % 50}", "document_id": f"d{i % 100}", "field_name": "name",
                              "confidence": 0.4 if low[i] else 0.9} for i in range(n)],
        "case_documents": [{"document_id": f"d{i}", "case_id": f"c{i % 50}", "document_type": "w2"} for i in range(100)],
        "case_reviews": [{"request_id": f"r{c}", "case_id": f"c{c}", "field_corrections": [
            {"extraction_id": f"e{i}", "field_name": "name", "corrected_value": "x"}
            for i in range(c, n, 50) if low[i] != (i % 7 == 0)]} for c in range(50)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    settings = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    sc = spark.sparkContext
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sc.setJobGroup("training", "training")
        scored = model.correction_risk_model(spark, str(tmp_path))
        sc.setJobGroup("scoring", "scoring")
        assert scored.count() == sum(str(i)[-1] in "012" for i in range(n))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc.setLocalProperty("spark.job.description", None)
    tracker = sc.statusTracker()
    jobs = [[s for i in tracker.getJobInfo(j).stageIds if (s := tracker.getStageInfo(i)) and s.numCompletedTasks]
            for j in tracker.getJobIdsForGroup("training")]
    wide = [j for j in jobs if any(s.numTasks >= parts for s in j)]
    # Only joining and storing the rows takes a task per partition, not the optimiser's passes.
    assert len(wide) <= 3 < len(jobs) - 3, (len(wide), len(jobs))
