"""Jobs that fit a model once and use it: cluster reports, scoring of uploads, taxa told apart, principal axes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calyx.functions.features import FEATURES
from calyx.operators.bounded import collect_bounded
from calyx.operators.clustering import assign, model_centres, seeded_kmeans
from calyx.operators.evaluation import contingency, silhouette
from calyx.operators.readings import in_even_tasks, with_specimen_taxon
from calyx.operators.repeatable_kmeans import exact_range_unit_fit, repeatable_fits, tightest, weighted_points
from calyx.operators.saved_models import ClusterModel
from calyx.operators.scaling import range_unit_fit, standard_fit
from calyx.plans import common
from calyx.plans.clusters import SEED, centres_frame, given_centres_fit, valid_base
from calyx.plans.repairs import repaired_tables
from calyx.session import fresh_path, write_table
from calyx.sources.uploads import usable_rows

#: Share of specimens kept out of all fitting, and the seed that draws them.
TEST_SHARE = 0.2
TEST_SEED = 41


def seeded_cluster_reports(spark: SparkSession, data_dir: str, k: int = 3, seed: int = SEED) -> dict[str, DataFrame]:
    """One seeded fit and everything that is read off it, as tables in one folder.

    ``predictions`` (reading_id, label, scaled features, cluster), ``centres``,
    ``sizes``, ``label_counts`` and ``silhouette``. All but the centres are
    worked out from the written predictions, so they always agree.
    """
    folder = fresh_path(spark, "results", "seeded-clusters")
    base = valid_base(spark, data_dir)
    scaled = range_unit_fit(base, FEATURES).transform(base)
    if scaled.isEmpty():
        centres, rows = {}, scaled.withColumn("cluster", F.lit(None).cast("int"))
    else:
        centres = model_centres(seeded_kmeans(scaled, FEATURES, k=k, seed=seed))
        rows = assign(scaled, FEATURES, centres)
    found = write_table(rows.select("reading_id", "label", *FEATURES, "cluster"), "predictions", folder=folder)
    reports = {"centres": centres_frame(spark, centres), "sizes": found.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")),
               "label_counts": contingency(found, "label", "cluster"), "silhouette": silhouette(found, FEATURES, "cluster")}
    return {"predictions": found} | {name: write_table(df, name, folder=folder) for name, df in reports.items()}


def seeded_cluster_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid current reading with its cluster, from the fit behind all :func:`seeded_cluster_reports`."""
    return seeded_cluster_reports(spark, data_dir)["predictions"]


def repeatable_cluster_tables(spark: SparkSession, data_dir: str, k: int = 3, seeds: range = range(SEED, SEED + 10)) -> dict[str, DataFrame]:
    """The tightest of several seeded fits on repaired readings, the same at every rerun.

    Tables in one folder: ``fits`` (seed and its total squared distance),
    ``centres`` of the kept fit in scaled space, and ``readings`` with their cluster.
    """
    folder = fresh_path(spark, "results", "repeatable-clusters")
    rows = repaired_tables(spark, data_dir)["readings"].select("reading_id", "label", *FEATURES)
    points = write_table(weighted_points(rows, FEATURES), "distinct-points")
    scaler = exact_range_unit_fit(points, FEATURES)
    fits = repeatable_fits(scaler.transform(points), FEATURES, k, seeds)
    centres = tightest(fits).centres if fits else {}
    found = ClusterModel(scaler, centres).score(rows) if fits else rows.withColumn("cluster", F.lit(None).cast("int"))
    tables = {"fits": spark.createDataFrame([(fit.seed, fit.total) for fit in fits], "seed int, total double"),
              "centres": centres_frame(spark, centres), "readings": found.select("reading_id", "label", "cluster")}
    return {name: write_table(df, name, folder=folder) for name, df in tables.items()}


def repeatable_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repaired reading with its cluster in the tightest of ten seeded fits."""
    return repeatable_cluster_tables(spark, data_dir)["readings"]


def save_reading_clusters(spark: SparkSession, data_dir: str) -> str:
    """Fit the clustering from saved starting centres on stored readings, save it, and return its folder."""
    _, scaler, fit = given_centres_fit(spark, data_dir, with_scaler=True)
    folder = fresh_path(spark, "models", "reading-clusters")
    ClusterModel(scaler, fit.centres).save(spark, folder)
    return folder


def upload_cluster_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable upload lines with the nearest centre of a model that was trained on stored readings, saved and loaded."""
    model = ClusterModel.load(spark, save_reading_clusters(spark, data_dir))
    rows = usable_rows(common.upload_lines(spark, data_dir), keep=("line_id", "file_id"))
    return model.score(rows).select("line_id", "file_id", "label", "cluster", "sq_distance")


def taxon_classifier(spark: SparkSession, data_dir: str, trees: int = 30, depth: int = 8) -> DataFrame:
    """The curated taxon that the four features speak for, learned from some specimens and tested on others.

    A seeded hash of the specimen id keeps a fifth of the identified
    specimens out of the fit with all their readings. A random forest splits
    on raw lengths, so there is no scaling to fit. Readings of specimens
    without a taxon get a proposal too.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    draw = F.pmod(F.xxhash64(F.lit(TEST_SEED), F.col("specimen_id")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    role = F.when(F.col("taxon_code").isNull(), "unidentified").when(draw < TEST_SHARE, "test").otherwise("train")
    rows = write_table(with_specimen_taxon(common.valid(spark, data_dir).select("reading_id", "specimen_id", *FEATURES),
                                           common.specimens(spark, data_dir)).withColumn("role", role), "readings-with-role")
    train = rows.where("role = 'train'")
    told = ["reading_id", "specimen_id", "taxon_code", "role"]
    least, most = train.agg(F.min("taxon_code"), F.max("taxon_code")).first()
    if least == most:  # one taxon, or none
        return rows.select(*told, F.lit(least).cast("string").alias("predicted"))
    names = StringIndexer(inputCol="taxon_code", outputCol="_taxon", stringOrderType="alphabetAsc").fit(train)
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_features"),
        RandomForestClassifier(featuresCol="_features", labelCol="_taxon", predictionCol="_found", numTrees=trees, maxDepth=depth, seed=TEST_SEED),
    ]).fit(in_even_tasks(names.transform(train).select(*FEATURES, "_taxon")))
    return IndexToString(inputCol="_found", outputCol="predicted", labels=names.labels).transform(fitted.transform(rows)).select(*told, "predicted")


def principal_axes(correlation: np.ndarray) -> np.ndarray:
    """Unit vectors of most variation, one a row, the largest first; each one's largest coefficient is positive."""
    axes = np.linalg.eigh(correlation)[1].T[::-1]
    size = np.abs(axes)
    largest = np.argmax(size >= size.max(axis=1, keepdims=True) - 1e-9, axis=1)  # of nearly equal ones the first
    return axes * np.sign(axes[np.arange(len(axes)), largest])[:, None]


def reading_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid current reading's place on the two main axes of variation of its standardised features.

    The 4 x 4 correlation matrix decides the axes; a feature that never varies has no part in them.
    """
    rows = common.valid_once(spark, data_dir, "reading_id", *FEATURES)
    scaler = standard_fit(rows, FEATURES, with_mean=True)
    z = scaler.transform(rows)
    products = collect_bounded(z.agg(*[F.avg(F.col(a) * F.col(b)) for a in FEATURES for b in FEATURES]), 1)[0]
    axes = principal_axes(np.array([x or 0.0 for x in products]).reshape(len(FEATURES), -1))
    return z.select("reading_id", *[sum((F.col(c) * float(w) for c, w in zip(FEATURES, axis)), F.lit(0.0)).alias(f"pc{i}")
                                    for i, axis in enumerate(axes[:2], 1)])
