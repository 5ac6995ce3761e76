"""Model jobs on small tables made for the test."""

from tessera.plans import models
from tessera.session import work_dir


def test_labels_unseen_in_training_count_as_wrong(spark):
    # Ids divisible by 5 are held out; one of the three has a label of its own.
    rows = [(i, [float(i % 2)] + [0.0] * 63, 9 if i == 10 else i % 2) for i in range(1, 16)]
    folder = work_dir(spark, "few-vectors")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    found = models.decision_tree_runner(spark, folder).first()
    assert (found.train_rows, found.test_rows, found.classes, found.train_accuracy) == (12, 3, 2, 1.0)
    assert abs(found.test_accuracy - 2 / 3) < 1e-9


def test_equally_frequent_terms_enter_the_vocabulary_in_order(spark):
    folder = work_dir(spark, "few-texts")
    rows = [(1, "zinc"), (2, "amber"), (3, "basalt"), (4, None), (5, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = models.topic_model(spark, folder, k=2, vocab=2).collect()
    assert {r.doc_id for r in found} == {2, 3}
    assert all(abs(sum(r.topics) - 1) < 1e-6 for r in found)
