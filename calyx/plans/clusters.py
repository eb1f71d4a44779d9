"""Clustering jobs: scaling, k-means, assignment and evaluation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.functions.distance import array_sq_distance, nearest_centre, sq_distance
from calyx.functions.features import FEATURES
from calyx.functions.labels import label_code_map, with_taxon_code
from calyx.operators.bounded import collect_bounded
from calyx.operators.clustering import (
    all_models, assign, centres_of_model, feature_vectors, lloyd, model_centres, seeded_kmeans)
from calyx.operators.evaluation import (
    adjusted_rand, cluster_stats, contingency, purity, silhouette, silhouette_per_cluster, with_silhouette)
from calyx.operators.many_groups import group_means, silhouette_of_groups, with_nearest_group
from calyx.operators.readings import in_even_tasks, with_specimen_taxon
from calyx.operators.scaling import range_unit_fit
from calyx.plans import common
from calyx.session import write_table
from calyx.sources.tables import read_table

# Saved models used by the jobs below (ids in centre_sets).
START_MODEL = 101
FIVE_CENTRE_MODEL = 102
SEED = 103


def valid_base(spark: SparkSession, data_dir: str, cols=("reading_id", "label")) -> DataFrame:
    """Valid current readings with ``cols`` and the features, written once.

    Clustering reads this several times (fit, iterations, final pass);
    reading a compact written table is cheaper than repeating the dedup
    shuffle, and it cuts the lineage.
    """
    return write_table(common.valid(spark, data_dir).select(*cols, *FEATURES), "valid_readings",
                       sort_by=["reading_id"])


def given_centres_fit(spark: SparkSession, data_dir: str, model_id: int = START_MODEL,
                      cols=("reading_id", "label"), with_scaler: bool = False):
    """Scale valid current readings and run Lloyd steps from a saved model.

    Returns ``(scaled rows, KMeansResult)``, and the scaler in between if asked for; centres are in scaled space.
    """
    base = valid_base(spark, data_dir, cols)
    scaler = range_unit_fit(base, FEATURES)
    scaled = scaler.transform(base)
    start = {k: scaler.scale_point(p)
             for k, p in centres_of_model(common.centre_sets(spark, data_dir), model_id, FEATURES).items()}
    fit = lloyd(scaled, FEATURES, start)
    return (scaled, scaler, fit) if with_scaler else (scaled, fit)


def centres_frame(spark: SparkSession, centres: dict) -> DataFrame:
    rows = [(int(k), *[float(v) for v in p]) for k, p in sorted(centres.items())]
    return spark.createDataFrame(rows, "cluster int, " + ", ".join(f"{c} double" for c in FEATURES))


def cluster_workflow_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale, cluster from saved starting centres, cross-count labels by cluster."""
    scaled, fit = given_centres_fit(spark, data_dir)
    return contingency(assign(scaled, FEATURES, fit.centres), "label", "cluster")


def cluster_workflow_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-distance silhouette of the clustering from saved starting centres."""
    scaled, fit = given_centres_fit(spark, data_dir)
    return silhouette(assign(scaled, FEATURES, fit.centres), FEATURES, "cluster")


def silhouette_per_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silhouette of the clustering from saved starting centres, per cluster."""
    scaled, fit = given_centres_fit(spark, data_dir)
    return silhouette_per_cluster(assign(scaled, FEATURES, fit.centres), FEATURES, "cluster")


def lloyd_centres_given_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final centres in scaled space, with size and mean squared distance."""
    scaled, fit = given_centres_fit(spark, data_dir)
    sizes = assign(scaled, FEATURES, fit.centres, "cluster", "sq_distance").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("sq_distance").alias("mean_sq_distance"))
    return centres_frame(spark, fit.centres).join(sizes, "cluster", "left").select(
        "cluster", *FEATURES, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_sq_distance")


def kmeans_raw_units_given_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-cluster k-means in centimetres from saved model 102."""
    base = valid_base(spark, data_dir, ("reading_id",))
    start = centres_of_model(common.centre_sets(spark, data_dir), FIVE_CENTRE_MODEL, FEATURES)
    fit = lloyd(base, FEATURES, start)
    sizes = assign(base, FEATURES, fit.centres).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return centres_frame(spark, fit.centres).join(sizes, "cluster", "left").select(
        "cluster", *FEATURES, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def cluster_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority cleaned taxon and purity of each cluster (saved starting centres)."""
    scaled, fit = given_centres_fit(spark, data_dir)
    pairs = contingency(assign(scaled, FEATURES, fit.centres), "cluster", "label")
    codes = label_code_map(common.readings(spark, data_dir), common.taxa(spark, data_dir))
    coded = with_taxon_code(pairs, codes).where(F.col("taxon_code").isNotNull()) \
        .groupBy("cluster", "taxon_code").agg(F.sum("n").alias("n"))
    return purity(coded, "cluster", "taxon_code")


def cluster_workflow_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded three-cluster k-means on scaled readings: centres and sizes."""
    base = valid_base(spark, data_dir, ("reading_id",))
    scaled = range_unit_fit(base, FEATURES).transform(base)
    centres = model_centres(seeded_kmeans(scaled, FEATURES, k=3, seed=SEED))
    sizes = assign(scaled, FEATURES, centres).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return centres_frame(spark, centres).join(sizes, "cluster", "left").select(
        "cluster", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *FEATURES)


def seeded_cluster_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original workflow with MLlib's own stages, then labels against clusters.

    Assemble the four features, min-max scale to [0, 1], scale to unit
    variance without centring, fit k-means (k=3, seed 103), predict, and
    count ``(label, cluster)`` pairs.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import MinMaxScaler, StandardScaler, VectorAssembler

    base = valid_base(spark, data_dir, ("reading_id", "label"))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        MinMaxScaler(inputCol="raw", outputCol="unit_range"),
        StandardScaler(inputCol="unit_range", outputCol="features", withStd=True, withMean=False),
    ]
    scaled = Pipeline(stages=stages).fit(base).transform(base)
    kmeans = KMeans(k=3, seed=SEED, featuresCol="features", predictionCol="cluster")
    predicted = kmeans.fit(in_even_tasks(scaled.select("features"))).transform(scaled)
    return contingency(predicted.select("label", F.col("cluster").cast("int").alias("cluster")),
                       "label", "cluster")


def kmeans_k_sweep(spark: SparkSession, data_dir: str, ks=range(2, 9)) -> DataFrame:
    """Seeded k-means for each k: silhouette and spread, to choose k.

    One row per k: n rows, the squared-distance silhouette, the mean
    squared distance to the assigned centre, and the number of non-empty
    clusters. Each model is scored by itself: expressions for all k at once
    are too long to be compiled to machine code, which costs far more than
    the additional passes.
    """
    base = valid_base(spark, data_dir, ("reading_id",))
    scaled = range_unit_fit(base, FEATURES).transform(base).select(*FEATURES)
    vectors = feature_vectors(scaled, FEATURES)
    summaries = []
    for k in sorted(ks):
        centres = model_centres(seeded_kmeans(None, None, k=k, seed=SEED, vectors=vectors))
        rows = assign(scaled, FEATURES, centres, "cluster", "sq_distance")
        stats = cluster_stats(rows, FEATURES, "cluster")
        summaries.append(with_silhouette(rows, FEATURES, "cluster", stats, out="_s").agg(
            F.count(F.lit(1)).alias("n"), F.avg("_s").alias("silhouette"), F.avg("sq_distance").alias("mean_sq_distance"))
            .select(F.lit(k).cast("int").alias("k"), "n", "silhouette", "mean_sq_distance",
                    F.lit(len(stats.get((), {}))).cast("bigint").alias("n_clusters")))
    return reduce(DataFrame.union, summaries)


def nearest_centre_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid current reading's nearest centre of saved model 102, in cm."""
    centres = centres_of_model(common.centre_sets(spark, data_dir), FIVE_CENTRE_MODEL, FEATURES)
    return assign(common.valid(spark, data_dir), FEATURES, centres, "cluster", "sq_distance") \
        .select("reading_id", "cluster", "sq_distance")


def _model_assignments(models: dict) -> Column:
    """Array of ``struct(model_id, near: struct(sq_distance, cluster))``, one element per saved model."""
    return F.array(*[
        F.struct(F.lit(mid).cast("bigint").alias("model_id"),
                 nearest_centre(FEATURES, centres).alias("near"))
        for mid, centres in sorted(models.items())])


def _scored_by_model(rows: DataFrame, models: dict) -> DataFrame:
    """A row ``m`` of :func:`_model_assignments` for every row and saved model.

    The assignments are a column first and only then rows, so that each
    distance is computed once and in short methods, which the JVM compiles.
    A plain ``explode`` would add a filter on the array's size, and with it
    all distances again.
    """
    return rows.select(_model_assignments(models).alias("models")).select(F.explode_outer("models").alias("m"))


def cluster_sizes_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per centre of every saved model; all models scored in one pass."""
    models = all_models(common.centre_sets(spark, data_dir), FEATURES)
    scored = _scored_by_model(common.valid(spark, data_dir), models)
    counts = scored.groupBy(F.col("m.model_id").alias("model_id"),
                            F.col("m.near.cluster").alias("cluster")).agg(F.count(F.lit(1)).alias("n"))
    every = spark.createDataFrame([(m, c) for m, cs in models.items() for c in cs],
                                  "model_id bigint, cluster int")
    return every.join(counts, ["model_id", "cluster"], "left").select(
        "model_id", "cluster", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def model_inertia_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved model: centres, rows scored and mean squared distance."""
    models = all_models(common.centre_sets(spark, data_dir), FEATURES)
    scored = _scored_by_model(common.valid(spark, data_dir), models)
    agg = scored.groupBy(F.col("m.model_id").alias("model_id")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("m.near.sq_distance").alias("mean_sq_distance"))
    ks = spark.createDataFrame([(m, len(cs)) for m, cs in models.items()], "model_id bigint, k int")
    return ks.join(agg, "model_id", "left").select(
        "model_id", "k", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_sq_distance")


def silhouette_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared-distance silhouette of each saved model's assignment, raw units."""
    models = all_models(common.centre_sets(spark, data_dir), FEATURES)
    base = valid_base(spark, data_dir, ("reading_id",))
    rows = base.select(*FEATURES, F.explode(_model_assignments(models)).alias("m")).select(
        *FEATURES, F.col("m.model_id").alias("model_id"), F.col("m.near.cluster").alias("cluster"))
    return silhouette(rows, FEATURES, "cluster", by=["model_id"])


def silhouette_by_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well curated taxa separate in scaled space (squared-distance silhouette)."""
    base = write_table(
        with_specimen_taxon(common.valid(spark, data_dir).select("reading_id", "specimen_id", *FEATURES),
                            common.specimens(spark, data_dir)).drop("specimen_id"),
        "valid_with_taxon")
    scaled = range_unit_fit(base, FEATURES).transform(base)
    return silhouette_of_groups(scaled, FEATURES, "taxon_code")


def taxon_centroid_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest curated-taxon mean point, in scaled space, for every valid reading."""
    base = write_table(
        with_specimen_taxon(common.valid(spark, data_dir).select("reading_id", "specimen_id", *FEATURES),
                            common.specimens(spark, data_dir)).drop("specimen_id"),
        "valid_with_taxon")
    scaled = range_unit_fit(base, FEATURES).transform(base)
    means = group_means(scaled, FEATURES, "taxon_code")
    return with_nearest_group(scaled, lambda point: sq_distance(FEATURES, point), means, "predicted").select(
        "reading_id", "taxon_code", "predicted")


def cluster_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of valid readings per centre of saved model 101 (raw units)."""
    centres = centres_of_model(common.centre_sets(spark, data_dir), START_MODEL, FEATURES)
    ids = sorted(centres)
    rows = assign(common.valid(spark, data_dir), FEATURES, centres) \
        .withColumn("month", F.trunc(F.to_date("measured_at"), "month"))
    per_month = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("_total"),
        F.array(*[F.count(F.when(F.col("cluster") == c, 1)) for c in ids]).alias("_counts"))
    ids_arr = F.array(*[F.lit(c).cast("int") for c in ids])
    exploded = per_month.select("month", "_total", F.posexplode("_counts").alias("_i", "n"))
    return exploded.select("month", F.element_at(ids_arr, F.col("_i") + 1).alias("cluster"),
                           F.col("n").cast("bigint").alias("n"), (F.col("n") / F.col("_total")).alias("share"))


def embedding_label_centroid_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign embeddings to the nearest per-label mean vector; labels against assignments."""
    emb = read_table(spark, data_dir, "embeddings") \
        .select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    dim = collect_bounded(emb.agg(F.max(F.size("v")).alias("d")), 1)[0]["d"]
    if not dim or dim < 1:
        return spark.createDataFrame([], "label int, assigned int, n bigint")
    usable = emb.where(F.col("label").isNotNull() & F.col("v").isNotNull() & (F.size("v") == dim)
                       & F.forall("v", lambda x: x.isNotNull()))
    places = F.array_sort(F.collect_list(F.struct("pos", "m")))  # one entry a dimension
    means = write_table(
        usable.select(F.col("label").alias("key"), F.posexplode("v").alias("pos", "x")).groupBy("key", "pos")
        .agg(F.avg("x").alias("m")).groupBy("key").agg(F.transform(places, lambda x: x["m"]).alias("point")), "label-means")
    near = with_nearest_group(usable, lambda point: array_sq_distance(F.col("v"), point), means, "assigned")
    return contingency(near, "label", "assigned")


def model_taxon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted Rand index of each saved model's assignment against the curated taxa.

    Valid current readings whose specimen has a curated taxon are assigned
    to the nearest centre of every saved model (raw units, one pass for all
    models); the taxon-by-cluster counts of each model give its agreement
    with the curation, 1 for a perfect match and about 0 for chance.
    """
    models = all_models(common.centre_sets(spark, data_dir), FEATURES)
    rows = with_specimen_taxon(common.valid(spark, data_dir).select("specimen_id", *FEATURES),
                               common.specimens(spark, data_dir)).where(F.col("taxon_code").isNotNull())
    scored = rows.select("taxon_code", F.explode(_model_assignments(models)).alias("m")).select(
        F.col("m.model_id").alias("model_id"), F.col("m.near.cluster").alias("cluster"), "taxon_code")
    pairs = scored.groupBy("model_id", "taxon_code", "cluster").agg(F.count(F.lit(1)).alias("n"))
    return adjusted_rand(pairs, "taxon_code", "cluster", by=["model_id"])


def model_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted Rand index between the assignments of every pair of saved models.

    Each valid current reading is assigned by every model in one pass, and
    readings with the same clusters throughout are counted. The pairs of
    models are formed on those counts; they give how far two saved
    clusterings agree, with no labels needed.
    """
    models = all_models(common.centre_sets(spark, data_dir), FEATURES)
    ids = sorted(models)
    if len(ids) < 2:
        return spark.createDataFrame([], "model_a bigint, model_b bigint, n bigint, ari double")
    near = {m: F.col(f"_in_{m}") for m in ids}
    counts = common.valid(spark, data_dir).groupBy(*[
        nearest_centre(FEATURES, models[m]).getField("cluster").alias(f"_in_{m}") for m in ids]).agg(F.count(F.lit(1)).alias("n"))
    pairs_of_models = F.array(*[
        F.struct(F.lit(a).cast("bigint").alias("model_a"), F.lit(b).cast("bigint").alias("model_b"),
                 near[a].alias("cluster_a"), near[b].alias("cluster_b"))
        for i, a in enumerate(ids) for b in ids[i + 1:]])
    cells = counts.select("n", F.explode(pairs_of_models).alias("p")).select("n", "p.*") \
        .groupBy("model_a", "model_b", "cluster_a", "cluster_b").agg(F.sum("n").alias("n"))
    return adjusted_rand(cells, "cluster_a", "cluster_b", by=["model_a", "model_b"])
