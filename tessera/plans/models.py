"""Model jobs over the tables: classifiers, clustering, topics, factor models and their evaluation."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes, OneVsRest,
)
from pyspark.ml.clustering import LDA, BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel, HashingTF, Tokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import drop_stop_words, english_stop_words, whitespace_tokens
from tessera.operators import evaluation as E
from tessera.operators.models import SEED, held_out, kmeans_lloyd as lloyd, nearest
from tessera.operators.sampling import sample_exact
from tessera.operators.stats import full_vectors
from tessera.operators.topics import fit_topics
from tessera.plans.features import EXTRA_STOP_WORDS, HASH_SLOTS
from tessera.session import bounded_broadcast, read_table, work_dir
from tessera.streaming import online

WIDTH = 64


def _labelled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    emb = full_vectors(read_table(spark, tables_dir, "embeddings"), "embedding", WIDTH)
    return emb.where(F.col("label").isNotNull()).withColumn("features", array_to_vector("v"))


def _label_index(train: DataFrame) -> DataFrame:
    """Training labels with a dense index in ascending order (one row per class)."""
    labels = train.select("label").distinct()
    return labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("double").alias("y"))


def logistic_multinomial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial logistic regression over the embedding labels, scored on held-out rows."""
    train, test = held_out(_labelled_vectors(spark, tables_dir), "vec_id")
    model = LogisticRegression(family="multinomial", labelCol="label", maxIter=100).fit(train.withColumn("label", F.col("label").cast("double")))
    out = model.transform(test.withColumn("label", F.col("label").cast("double")))
    return out.select("vec_id", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"),
                      F.array_max(vector_to_array("probability")).alias("probability"))


def _indexed_classifier(spark: SparkSession, tables_dir: str, estimator) -> tuple[DataFrame, object, DataFrame]:
    train, test = held_out(_labelled_vectors(spark, tables_dir), "vec_id")
    index = bounded_broadcast(_label_index(train))
    model = estimator.fit(train.join(index, "label"))
    scored = model.transform(test).join(index.select(F.col("y").alias("prediction"), F.col("label").alias("_pred_label")),
                                        "prediction", "left")
    return scored.select("vec_id", F.col("label").cast("int").alias("label"),
                         F.col("_pred_label").cast("int").alias("prediction")), model, index


def perceptron(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multilayer perceptron with hidden layers of 5 and 4 over the embedding labels."""
    classes = _labelled_vectors(spark, tables_dir).where(F.pmod("vec_id", F.lit(5)) != 0).select("label").distinct().count()
    mlp = MultilayerPerceptronClassifier(layers=[WIDTH, 5, 4, classes], blockSize=128, maxIter=100, seed=SEED,
                                         labelCol="y")
    out, _, _ = _indexed_classifier(spark, tables_dir, mlp)
    return out


def one_vs_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One logistic model per class; the highest score wins. The confusion matrix is saved beside it."""
    ovr = OneVsRest(classifier=LogisticRegression(maxIter=100), labelCol="y")
    out, _, _ = _indexed_classifier(spark, tables_dir, ovr)
    out = out.persist()
    E.multiclass(out).write.parquet(work_dir(spark, "one-vs-rest-metrics"))
    E.confusion(out).write.parquet(work_dir(spark, "one-vs-rest-confusion"))
    return out


def decision_tree_runner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance, an 80/20 tree fit and train and test accuracy, in one row."""
    from tessera.operators.stats import class_balance

    rows = _labelled_vectors(spark, tables_dir)
    train, test = held_out(rows, "vec_id")
    class_balance(train, "label").write.parquet(work_dir(spark, "tree-runner-balance"))
    index = bounded_broadcast(_label_index(train))
    model = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, labelCol="y", seed=SEED).fit(train.join(index, "label"))
    spark.createDataFrame([(model.toDebugString,)], "text string").coalesce(1).write.text(work_dir(spark, "tree-runner-text"))

    def accuracy(df):
        scored = model.transform(df.join(index, "label", "left"))
        # A label that training never saw has no index and counts as wrong.
        right = F.coalesce(F.col("prediction") == F.col("y"), F.lit(False))
        return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(right.cast("double")).alias("a"))

    tr, te = accuracy(train).first(), accuracy(test).first()
    classes = index.count()
    return spark.createDataFrame(
        [(tr["n"], te["n"], classes, tr["a"], te["a"])],
        "train_rows bigint, test_rows bigint, classes int, train_accuracy double, test_accuracy double")


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_vectors(read_table(spark, tables_dir, "embeddings"), "embedding", WIDTH).withColumn(
        "features", array_to_vector("v"))


def kmeans_fit(spark: SparkSession, tables_dir: str, k: int = 10, runs: int = 3) -> DataFrame:
    """K-means with parallel seeding, best of three seeded runs by cost; centres and cost are saved."""
    pts = _points(spark, tables_dir).persist()
    best = None
    for r in range(runs):
        model = KMeans(k=k, maxIter=10, initMode="k-means||", seed=SEED + r).fit(pts)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    cost, model = best
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    spark.createDataFrame(centres, "cluster int, centre array<double>").withColumn("cost", F.lit(cost)).write.parquet(
        work_dir(spark, "kmeans-centres"))
    return model.transform(pts).select("vec_id", F.col("prediction").cast("int").alias("cluster"))


def kmeans_lloyd(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Lloyd's k-means from the points with the 10 smallest ids until centres move less than 0.001."""
    pts = _points(spark, tables_dir)
    start = [r["v"] for r in pts.orderBy("vec_id").select("v").limit(k).collect()]
    centres, sizes = lloyd(pts, start)
    rows = [(j, sizes[j], [float(x) for x in centres[j]]) for j in range(len(centres))]
    return spark.createDataFrame(rows, "cluster int, size bigint, centre array<double>")


def bisecting_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divisive k-means into at most six clusters; centres and cost are saved."""
    pts = _points(spark, tables_dir)
    model = BisectingKMeans(k=6, seed=SEED).fit(pts)
    centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    spark.createDataFrame(centres, "cluster int, centre array<double>").withColumn(
        "cost", F.lit(model.summary.trainingCost)).write.parquet(work_dir(spark, "bisecting-centres"))
    return model.transform(pts).select("vec_id", F.col("prediction").cast("int").alias("cluster"))


def gaussian_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-component Gaussian mixture on slots 0-7 with soft and hard assignments; parameters are saved."""
    pts = full_vectors(read_table(spark, tables_dir, "embeddings"), "embedding", WIDTH).withColumn(
        "features", array_to_vector(F.slice("v", 1, 8)))
    model = GaussianMixture(k=3, tol=0.01, maxIter=100, seed=SEED).fit(pts)
    parts = [(g.mean.toArray().tolist(), g.cov.toArray().tolist()) for g in model.gaussians]
    spark.createDataFrame(parts, "mean array<double>, covariance array<array<double>>").write.parquet(work_dir(spark, "gmm-gaussians"))
    spark.createDataFrame([(list(map(float, model.weights)),)], "weights array<double>").write.parquet(
        work_dir(spark, "gmm-weights"))
    out = model.transform(pts)
    return out.select("vec_id", F.col("prediction").cast("int").alias("cluster"),
                      F.array_max(vector_to_array("probability")).alias("probability"))


def _document_terms(spark: SparkSession, tables_dir: str, vocab: int) -> tuple[DataFrame, list[str]]:
    """``doc_id`` and ``features``, the counts of the ``vocab`` most frequent terms, for documents that hold any; and those terms."""
    docs = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull())
    tokens = docs.select("doc_id", whitespace_tokens("text").alias("tokens"))
    # Stop words leave the list of frequent terms, not every document: only terms of the vocabulary are counted there.
    spare = len(english_stop_words()) + len(EXTRA_STOP_WORDS) + 1
    order = [F.desc("count"), F.col("term")]
    frequent = tokens.select(F.explode("tokens").alias("term")).groupBy("term").count().orderBy(*order).limit(vocab + spare)
    kept = (F.col("term") != "") & (F.size(drop_stop_words(F.array("term"), EXTRA_STOP_WORDS)) > 0)
    frequent = frequent.where(kept).orderBy(*order).limit(vocab)
    terms = [r.term for r in frequent.collect()]
    counted = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features").transform(tokens)
    return counted.where(F.size(F.unwrap_udt("features")["indices"]) > 0), terms


def topic_term_report(spark: SparkSession, tables_dir: str, k: int = 20, vocab: int = 10000, top: int = 10) -> DataFrame:
    """Each topic's part of all tokens and its heaviest terms, from topics fitted by expectation-maximisation.

    The fit (:func:`fit_topics`) gives the expected count of every term in every topic, ``vocab`` by ``k`` numbers, from which
    the report is read. The average training log-likelihood per document and the sizes of the corpus are saved beside it.
    """
    counted, terms = _document_terms(spark, tables_dir, vocab)
    counted = counted.select("doc_id", "features").persist()
    counts, likelihood = fit_topics(counted, k, len(terms), rounds=10, seed=SEED)
    sizes, documents = counts.sum(axis=0), counted.count()
    tokens = counted.agg(F.sum(F.aggregate(F.unwrap_udt("features")["values"], F.lit(0.0), lambda a, x: a + x))).first()[0]
    spark.createDataFrame([(likelihood / documents, documents, len(terms), int(tokens))],
                          "log_likelihood_per_document double, documents long, vocabulary int, tokens long").write.parquet(work_dir(spark, "topic-terms"))
    counted.unpersist()
    rows = []
    for topic in range(k):
        heaviest = sorted(range(len(terms)), key=lambda i: (-counts[i, topic], terms[i]))[:top]
        rows += [(topic, rank + 1, float(sizes[topic] / sizes.sum()), terms[i], float(counts[i, topic] / sizes[topic])) for rank, i in enumerate(heaviest)]
    return spark.createDataFrame(rows, "topic int, rank int, topic_share double, term string, weight double")


def topic_model(spark: SparkSession, tables_dir: str, k: int = 20, vocab: int = 10000) -> DataFrame:
    """Twenty-topic model over stop-word-filtered tokens; top terms, likelihood and token count are saved."""
    counted, terms = _document_terms(spark, tables_dir, vocab)
    counted = counted.persist()
    model = LDA(k=k, maxIter=10, seed=SEED).fit(counted)
    vocab_df = spark.createDataFrame(list(enumerate(terms)), "term_index int, term string")
    top = model.describeTopics(10).select(
        "topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "t")
    ).select("topic", "rank", F.col("t.termIndices").alias("term_index"), F.col("t.termWeights").alias("weight")).join(
        vocab_df, "term_index")
    base = work_dir(spark, "topics")
    top.write.parquet(f"{base}/top_terms")
    report = counted.agg(F.sum(F.aggregate(vector_to_array("features"), F.lit(0.0), lambda a, x: a + x)).alias("tokens")).first()
    spark.createDataFrame([(float(model.logLikelihood(counted)), float(model.logPerplexity(counted)), float(report["tokens"]),
                            len(terms))], "log_likelihood double, log_perplexity double, corpus_tokens double, vocabulary int"
                          ).write.parquet(f"{base}/report")
    return model.transform(counted).select("doc_id", vector_to_array("topicDistribution").alias("topics"))


def deduped_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rating per (user, movie): the latest, then the larger value."""
    r = read_table(spark, tables_dir, "film_ratings")
    latest = F.max_by(F.col("rating"), F.struct("rated_at", "rating"))
    return r.groupBy("user_id", "movie_id").agg(latest.alias("rating"))


def _rating_split(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    test = F.pmod(F.col("user_id") + F.col("movie_id"), F.lit(5)) == 0
    return ratings.where(~test), ratings.where(test)


def _als(implicit: bool = False) -> ALS:
    return ALS(rank=10, maxIter=10, regParam=0.1, userCol="_u", itemCol="_m", ratingCol="rating",
               implicitPrefs=implicit, seed=SEED, coldStartStrategy="drop")


def dense_ids(df: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct ids of ``col`` numbered 0.. as ints, since factor models index by int."""
    from tessera.operators.relational import with_row_index

    ids = df.select(col).distinct()
    return with_row_index(ids, [F.col(col)], name=name).withColumn(name, F.col(name).cast("int"))


class IdMaps:
    """Two-way maps between user and movie ids and the dense ints the factor model uses."""

    def __init__(self, ratings: DataFrame):
        self.users = dense_ids(ratings, "user_id", "_u").persist()
        self.movies = dense_ids(ratings, "movie_id", "_m").persist()

    def encode(self, df: DataFrame) -> DataFrame:
        return df.join(self.users, "user_id").join(self.movies, "movie_id")

    def decode_recs(self, recs: DataFrame) -> DataFrame:
        """Top lists from ``recommendForAllUsers`` back in original ids, one row per (user, rank)."""
        flat = recs.select("_u", F.posexplode("recommendations").alias("_p", "r")).select(
            "_u", (F.col("_p") + 1).cast("int").alias("rank"), F.col("r._m").alias("_m"),
            F.col("r.rating").cast("double").alias("score"))
        return flat.join(self.users, "_u").join(self.movies, "_m").drop("_u", "_m")


def als_explicit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit-rating factor model; held-out predictions, with factors and the model saved."""
    ratings = deduped_ratings(spark, tables_dir)
    ids = IdMaps(ratings)
    train, test = _rating_split(ids.encode(ratings))
    model = _als().fit(train)
    base = work_dir(spark, "als")
    model.write().save(f"{base}/model")
    model.userFactors.write.parquet(f"{base}/user_factors")
    model.itemFactors.write.parquet(f"{base}/item_factors")
    return model.transform(test).select("user_id", "movie_id", "rating", F.col("prediction").cast("double").alias("prediction"))


def implicit_ratings(ratings: DataFrame) -> DataFrame:
    """Confidence ``rating - 2.5`` as the implicit-feedback strength."""
    return ratings.withColumn("rating", F.col("rating").cast("double") - F.lit(2.5))


def als_implicit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implicit-feedback factor model; held-out scores clamped to [0, 1] against relevance."""
    ratings = deduped_ratings(spark, tables_dir)
    train, test = _rating_split(IdMaps(ratings).encode(ratings))
    model = _als(implicit=True).fit(implicit_ratings(train))
    scored = model.transform(test)
    return scored.select("user_id", "movie_id", (F.col("rating") > 2.5).cast("int").alias("relevant"),
                         F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("prediction").cast("double"))).alias("score"))


def top_n_recommendations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten best movies per user from an explicit factor model trained on all ratings, ties by movie id."""
    ratings = deduped_ratings(spark, tables_dir)
    ids = IdMaps(ratings)
    model = _als().fit(ids.encode(ratings))
    return ids.decode_recs(_ordered_lists(model, n)).select("user_id", "rank", "movie_id", "score")


def _ordered_lists(model, n: int) -> DataFrame:
    """The model's ``n`` best items per user, equal scores in ascending item order.

    The model breaks ties as it likes, also at the end of a list. So longer lists are asked for until no user's place ``n``
    has the score of the last place.
    """
    items, length = model.itemFactors.count(), 2 * n
    while True:
        lists = model.recommendForAllUsers(length).persist()
        score = lambda place: F.try_element_at("recommendations", F.lit(place))["rating"]
        if length >= items or lists.where(score(n) == score(length)).isEmpty():
            break
        lists.unpersist()
        length *= 2
    ordered = F.sort_array(F.transform("recommendations", lambda r: F.struct((-r["rating"]).alias("rating"), r["_m"].alias("_m"))))
    best = F.transform(F.slice(ordered, 1, n), lambda r: F.struct(r["_m"].alias("_m"), (-r["rating"]).alias("rating")))
    return lists.select("_u", best.alias("recommendations"))


def _relevant_sets(ratings: DataFrame, relevant) -> DataFrame:
    return ratings.where(relevant).groupBy("user_id").agg(F.collect_set("movie_id").alias("relevant"))


def ranking_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, NDCG and MAP of the popularity list (10 most-rated movies) against ratings of 4 or more."""
    ratings = read_table(spark, tables_dir, "film_ratings")
    popular = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col("movie_id").asc()).limit(10)
    top = [r["movie_id"] for r in popular.collect()]
    rel = _relevant_sets(ratings, F.col("rating") >= 4)
    lists = rel.withColumn("recs", F.array(*[F.lit(m) for m in top]).cast("array<bigint>"))
    return E.ranking(lists)


def als_ranking_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking metrics of ten implicit-model recommendations per user with a relevant movie."""
    ratings = deduped_ratings(spark, tables_dir)
    ids = IdMaps(ratings)
    model = _als(implicit=True).fit(implicit_ratings(ids.encode(ratings)))
    flat = ids.decode_recs(model.recommendForAllUsers(10))
    recs = flat.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "movie_id"))).alias("_l")).select(
        "user_id", F.transform("_l", lambda e: e["movie_id"]).alias("recs"))
    rel = _relevant_sets(ratings, F.col("rating") > 2.5)
    return E.ranking(rel.join(recs, "user_id"))


def _labelled_docs(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull())
    labels = read_table(spark, tables_dir, "labels").where(F.col(label).isNotNull())
    return docs.join(labels, "doc_id").select("doc_id", "text", F.col(label).cast("double").alias("label"))


def text_pipeline(slots: int = 1000, reg: float = 0.001, iters: int = 10):
    """Tokenise (lower case, split at each whitespace character), hash terms, logistic regression."""
    tok = Tokenizer(inputCol="text", outputCol="tokens")
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=slots)
    lr = LogisticRegression(regParam=reg, maxIter=iters)
    return Pipeline(stages=[tok, tf, lr]), tf, lr


def text_classifier(spark: SparkSession, tables_dir: str, overrides: dict | None = None) -> DataFrame:
    """Toxicity text classifier; ``overrides`` maps stage parameter names to values for this fit only."""
    data = _labelled_docs(spark, tables_dir, "toxic")
    train, test = held_out(data, "doc_id")
    pipe, tf, lr = text_pipeline()
    params = {lr.maxIter: 10}
    for name, value in (overrides or {}).items():
        stage = tf if tf.hasParam(name) else lr
        params[stage.getParam(name)] = value
    model = pipe.fit(train, params)
    prob = vector_to_array("probability")[1]
    return model.transform(test).select("doc_id", F.col("label").cast("int").alias("toxic"), prob.alias("probability"),
                                        (prob > 0.5).cast("int").alias("prediction"))


def cross_validated_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-fold cross-validation of the text classifier over slots x penalty by ROC area; the best is refit and saved."""
    data = _labelled_docs(spark, tables_dir, "toxic").withColumn("fold", F.pmod("doc_id", F.lit(2)).cast("int"))
    pipe, tf, lr = text_pipeline()
    grid = ParamGridBuilder().addGrid(tf.numFeatures, [10, 100, 1000]).addGrid(lr.regParam, [0.1, 0.01]).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=BinaryClassificationEvaluator(),
                        numFolds=2, foldCol="fold", seed=SEED)
    model = cv.fit(data)
    model.bestModel.write().save(work_dir(spark, "cv-best"))
    metrics = list(model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [(int(pm[tf.numFeatures]), float(pm[lr.regParam]), float(m), i == best) for i, (pm, m) in enumerate(zip(grid, metrics))]
    return spark.createDataFrame(rows, "slots int, penalty double, mean_auc double, chosen boolean")


def naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes with add-one smoothing on 20 hashed term counts, predicting quality."""
    data = _labelled_docs(spark, tables_dir, "quality")
    tokens = data.withColumn("tokens", whitespace_tokens("text"))
    feats = HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_SLOTS).transform(tokens)
    train, test = held_out(feats, "doc_id")
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
    return model.transform(test).select("doc_id", F.col("label").cast("int").alias("quality"),
                                        F.col("prediction").cast("int").alias("prediction"))


def stream_kmeans(spark: SparkSession, tables_dir: str, k: int = 10, batch_rows: int = 100) -> DataFrame:
    """Online k-means: trained batch by batch on even ids, then used to label odd ids.

    Training rows are streamed in id order and learned 100 at a time. Each such batch moves centres to the weighted mean of
    old centres and newly assigned points (decay 1); centres are stored after each, so a replay reads the centres it
    started from and is not learned twice. Initial centres are random training points with weight 0.
    """
    pts = full_vectors(read_table(spark, tables_dir, "embeddings"), "embedding", WIDTH).select("vec_id", "v")
    train = pts.where(F.pmod("vec_id", F.lit(2)) == 0).select("vec_id", F.col("v").alias("x"), F.lit(0.0).alias("y"))

    def initial(first: DataFrame) -> list[float]:
        chosen = sample_exact(first.select("vec_id", "x"), k, SEED, ["vec_id"]).orderBy("vec_id").collect()
        return [value for r in chosen for value in [*r["x"], 0.0]]

    final = online.centres_of(online.learn_online(train, "vec_id", initial, online.centre_step(k, WIDTH), "stream-kmeans", batch_rows), WIDTH)
    spark.createDataFrame(list(enumerate(final)), "cluster int, centre array<double>").write.parquet(work_dir(spark, "stream-kmeans-centres"))
    test = pts.where(F.pmod("vec_id", F.lit(2)) == 1)
    return test.select("vec_id", nearest(final).cast("int").alias("cluster"))
