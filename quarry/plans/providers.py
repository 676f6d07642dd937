"""Provider service measures: loading, min-max scaling, summaries and k-means clustering
(tables ``provider_services``, ``kmeans_seeds``).

Rows whose npi is exactly ``npi`` are header lines left where files were joined; they, and rows
with a null npi, are dropped. Every other row is its own data point, repeats included.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.filters import drop_header_rows
from quarry.operators.clustering import assign_clusters, fit_kmeans, kmeans_costs, update_centroids
from quarry.operators.scaling import global_min_max as _global_min_max
from quarry.operators.scaling import minmax_scale
from quarry.session import checkpoint_root, finished_steps, input_fingerprint, mark_finished, new_work_dir
from quarry.sources.sinks import write_tsv
from quarry.sources.tables import read_table, table_path
from quarry.sources.text import scan_centroids, scan_vectors

HEADER_NPI = "npi"
KMEANS_ROUNDS = 5
FIT_LAYOUT = "points+centres/v2"  # names the layout of a saved fit; change it when the layout changes

# The nine measures, in the order used for scaling and as k-means coordinates.
MEASURES = (
    "line_srvc_cnt",
    "bene_unique_cnt",
    "bene_day_srvc_cnt",
    "average_Medicare_allowed_amt",
    "stdev_Medicare_allowed_amt",
    "average_submitted_chrg_amt",
    "stdev_submitted_chrg_amt",
    "average_Medicare_payment_amt",
    "stdev_Medicare_payment_amt",
)

# The 18 descriptive text columns that precede the measures.
TEXT_COLUMNS = (
    "npi", "nppes_provider_last_org_name", "nppes_provider_first_name", "nppes_provider_mi",
    "nppes_credentials", "nppes_provider_gender", "nppes_entity_code", "nppes_provider_street1",
    "nppes_provider_street2", "nppes_provider_city", "nppes_provider_zip", "nppes_provider_state",
    "nppes_provider_country", "provider_type", "medicare_participation_indicator", "place_of_service",
    "hcpcs_code", "hcpcs_description",
)


def data_rows(raw: DataFrame) -> DataFrame:
    """Rows that are not header lines and have an npi, with the declared column types."""
    kept = drop_header_rows(raw, "npi", HEADER_NPI)
    return kept.select(
        *[F.col(c).cast("string") for c in TEXT_COLUMNS], *[F.col(m).cast("double") for m in MEASURES]
    )


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_rows(read_table(spark, tables_dir, "provider_services"))


def load_provider_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 27 columns of the data rows, measures as double."""
    return _rows(spark, tables_dir)


def write_provider_services(spark: SparkSession, tables_dir: str, out_path: str) -> int:
    """Write the typed table and return how many header (or null-npi) rows were dropped."""
    raw = read_table(spark, tables_dir, "provider_services")
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("npi").isNull() | (F.col("npi") == HEADER_NPI)).alias("dropped"),
    ).first()
    data_rows(raw).write.mode("overwrite").parquet(out_path)
    return int(counts["dropped"])


def global_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: minimum and maximum of each measure, nulls ignored."""
    return _global_min_max(_rows(spark, tables_dir), MEASURES)


def normalize(rows: DataFrame, keep=("npi",)) -> DataFrame:
    """``keep`` columns and ``norm_<measure>`` = (x - min) / (max - min) for each measure."""
    return minmax_scale(rows, MEASURES, keep=keep)


def minmax_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure scaled to [0, 1] by its global extremes, one row per data row."""
    return normalize(_rows(spark, tables_dir))


def write_minmax_normalize(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the scaled rows as tab-separated text, null as an empty field."""
    write_tsv(minmax_normalize(spark, tables_dir), out_path, mode="overwrite")


def points_of(rows: DataFrame) -> DataFrame:
    """(npi, provider_type, features, measures): rows whose nine scaled values are all present;
    ``features`` holds the scaled values and ``measures`` the original ones, in measure order."""
    norm = normalize(rows, keep=("npi", "provider_type", *MEASURES))
    cols = [F.col(f"norm_{m}") for m in MEASURES]
    complete = norm
    for c in cols:
        complete = complete.where(c.isNotNull())
    return complete.select(
        "npi", "provider_type", F.array(*cols).alias("features"), F.array(*[F.col(m) for m in MEASURES]).alias("measures")
    )


def seeds_of(seeds: DataFrame) -> DataFrame:
    """(cluster, center) from the seed table: cluster is the seed id."""
    return seeds.select(F.col("seed_id").cast("bigint").alias("cluster"), F.col("center").cast("array<double>"))


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_of(_rows(spark, tables_dir))


def _seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seeds_of(read_table(spark, tables_dir, "kmeans_seeds"))


def assign_to_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(npi, cluster, distance): nearest seed centre of every complete scaled point."""
    assigned = assign_clusters(_points(spark, tables_dir), _seeds(spark, tables_dir))
    return assigned.select("npi", "cluster", "distance")


def one_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cluster, center, points): one k-means round from the seeds."""
    assigned = assign_clusters(_points(spark, tables_dir), _seeds(spark, tables_dir))
    return update_centroids(assigned, len(MEASURES))


class KMeansRun:
    """One resumable k-means fit over the scaled provider points.

    The scaled points are written once under ``state_dir/points`` (and cached only while the
    rounds run) and the centres of every round
    under ``state_dir/centres``; running again with the same ``state_dir`` reuses both and
    continues from the last finished round. Without a ``state_dir`` the folder is named by a
    fingerprint of the input files, the round count and the Spark application, so the jobs of one
    application that read the same fit (costs, cluster sizes, provider types) share it, and changed
    inputs get a fit of their own.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, state_dir: str | None = None, rounds: int = KMEANS_ROUNDS):
        self.spark = spark
        self.tables_dir = tables_dir
        if state_dir is None:
            inputs = [table_path(tables_dir, "provider_services"), table_path(tables_dir, "kmeans_seeds")]
            key = input_fingerprint(spark, inputs, rounds, MEASURES, FIT_LAYOUT, spark.sparkContext.applicationId)
            state_dir = f"{checkpoint_root(spark)}/quarry/kmeans-{key}"
        self.state_dir = state_dir
        self.rounds = rounds
        self._points: DataFrame | None = None
        self._history: DataFrame | None = None

    def points(self) -> DataFrame:
        if self._points is None:
            path = f"{self.state_dir}/points"
            if "points" not in finished_steps(self.spark, self.state_dir):
                _points(self.spark, self.tables_dir).write.mode("overwrite").parquet(path)
                mark_finished(self.spark, self.state_dir, "points")
            self._points = self.spark.read.parquet(path)
        return self._points

    def history(self) -> DataFrame:
        if self._history is None:
            self._history = fit_kmeans(
                self.spark, self.points(), _seeds(self.spark, self.tables_dir), self.state_dir, self.rounds
            )
        return self._history

    def final_assignment(self) -> DataFrame:
        final = self.history().where(F.col("iteration") == self.rounds).select("cluster", "center")
        return assign_clusters(self.points(), final)


def kmeans_fit(spark: SparkSession, tables_dir: str, rounds: int = KMEANS_ROUNDS) -> DataFrame:
    """(iteration, cluster, center) for the seeds and the centres after each round."""
    return KMeansRun(spark, tables_dir, rounds=rounds).history()


def kmeans_cost_by_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(iteration, cost): total squared distance to the nearest centre of each iteration."""
    run = KMeansRun(spark, tables_dir)
    return kmeans_costs(run.points(), run.history(), run.rounds)


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points nearest to each final centre."""
    return KMeansRun(spark, tables_dir).final_assignment().groupBy("cluster").agg(F.count(F.lit(1)).alias("points"))


def cluster_provider_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per final cluster and provider type."""
    assigned = KMeansRun(spark, tables_dir).final_assignment()
    return assigned.groupBy("cluster", "provider_type").agg(F.count(F.lit(1)).alias("points"))


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per final cluster: its points and the mean of each original (unscaled) measure."""
    assigned = KMeansRun(spark, tables_dir).final_assignment()
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("points"), *[F.avg(F.col("measures")[i]).alias(f"mean_{m}") for i, m in enumerate(MEASURES)]
    )


def provider_segments(spark: SparkSession, tables_dir: str, groups: int = 6, starts: int = 3) -> DataFrame:
    """(cluster, center, points): provider services in up to ``groups`` groups, without starting centres.

    Spark's k-means finds the starting centres among the points. Of several such starts, the one that
    leaves the least total squared distance counts. Points of no more than ``groups`` different places
    are a group for each place; no points give no groups.
    """
    points = saved_points(spark, tables_dir)
    centers = _different_points(points, groups + 1)
    if len(centers) > groups:
        vectors = points.select(array_to_vector("features").alias("features")).persist()
        try:
            # Each step of the search adds a new place at least, so ``groups`` steps find enough of them.
            fits = [KMeans(k=groups, seed=seed, initSteps=groups, maxIter=40).fit(vectors) for seed in range(starts)]
        finally:
            vectors.unpersist()
        centers = min(fits, key=lambda fit: fit.summary.trainingCost).clusterCenters()
    # Means of values up to 1 can exceed 1 in their last digit.
    rows = [(i, [min(max(float(x), 0.0), 1.0) for x in center]) for i, center in enumerate(centers)]
    found = spark.createDataFrame(rows, "cluster bigint, center array<double>")
    if not rows:
        return found.withColumn("points", F.lit(0).cast("bigint"))
    sizes = assign_clusters(points, found).groupBy("cluster").agg(F.count(F.lit(1)).alias("points"))
    return sizes.join(F.broadcast(found), "cluster").select("cluster", "center", "points")


def _different_points(points: DataFrame, most: int) -> list[list[float]]:
    """Up to ``most`` different points; each lookup stops at the first one not seen yet."""
    found: list[list[float]] = []
    while len(found) < most and (row := points.first()) is not None:
        found.append(row.features)
        points = points.where(F.col("features") != F.array(*(F.lit(x) for x in row.features)))
    return found


def saved_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scaled points, written once to a work folder of this run."""
    path = f"{new_work_dir(spark, 'provider-points')}/points"
    _points(spark, tables_dir).select("features").write.parquet(path)
    return spark.read.parquet(path)


def cluster_text_files(spark: SparkSession, points_path: str, seeds_path: str, rounds: int = KMEANS_ROUNDS, state_dir: str | None = None) -> DataFrame:
    """(cluster, center, points) after ``rounds`` of k-means over a text file of points, from a text
    file of starting centres.

    ``write_minmax_normalize`` writes such points; lines with a missing value are skipped. A starting
    centre's cluster is its line number.
    """
    state_dir = state_dir or new_work_dir(spark, "kmeans-text")
    points = scan_vectors(spark, points_path, len(MEASURES))
    history = fit_kmeans(spark, points, scan_centroids(spark, seeds_path, len(MEASURES)), state_dir, rounds - 1)
    last = history.where(F.col("iteration") == rounds - 1).select("cluster", "center")
    return update_centroids(assign_clusters(points, last), len(MEASURES))


def provider_type_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider type: rows, distinct providers, total services and mean allowed amount.

    Rows are first summed per (type, npi), so the distinct-provider count is a plain count and
    a large provider moves through the shuffle as one partial row.
    """
    per_npi = _rows(spark, tables_dir).groupBy("provider_type", "npi").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("line_srvc_cnt").alias("services"),
        F.sum("average_Medicare_allowed_amt").alias("allowed_sum"),
        F.count("average_Medicare_allowed_amt").alias("allowed_n"),
    )
    return per_npi.groupBy("provider_type").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("providers"),
        F.sum("services").alias("total_services"),
        (F.sum("allowed_sum") / F.sum("allowed_n")).alias("mean_allowed"),
    )


def state_payment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider state: rows, mean and maximum average payment."""
    return _rows(spark, tables_dir).groupBy(F.col("nppes_provider_state").alias("state")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("average_Medicare_payment_amt").alias("mean_payment"),
        F.max("average_Medicare_payment_amt").alias("max_payment"),
    )


_ROWS_SQL = f"SELECT * FROM provider_services WHERE npi IS NOT NULL AND npi <> '{HEADER_NPI}'"

LOAD_PROVIDER_SERVICES_SQL = "SELECT " + ", ".join(
    [f"{c}::VARCHAR AS {c}" for c in TEXT_COLUMNS] + [f"{m}::DOUBLE AS {m}" for m in MEASURES]
) + f" FROM ({_ROWS_SQL})"

GLOBAL_MIN_MAX_SQL = "SELECT " + ", ".join(
    f"min({m})::DOUBLE AS min_{m}, max({m})::DOUBLE AS max_{m}" for m in MEASURES
) + f" FROM ({_ROWS_SQL})"

MINMAX_NORMALIZE_SQL = "SELECT npi, " + ", ".join(
    f"CASE WHEN s.max_{m} <> s.min_{m} THEN (r.{m} - s.min_{m}) / (s.max_{m} - s.min_{m}) END AS norm_{m}"
    for m in MEASURES
) + f" FROM ({_ROWS_SQL}) r, ({GLOBAL_MIN_MAX_SQL}) s"

PROVIDER_TYPE_STATS_SQL = f"""
SELECT provider_type, count(*)::BIGINT AS rows, count(DISTINCT npi)::BIGINT AS providers,
       sum(line_srvc_cnt) AS total_services, avg(average_Medicare_allowed_amt) AS mean_allowed
FROM ({_ROWS_SQL}) GROUP BY provider_type
"""

STATE_PAYMENT_STATS_SQL = f"""
SELECT nppes_provider_state AS state, count(*)::BIGINT AS rows, avg(average_Medicare_payment_amt) AS mean_payment,
       max(average_Medicare_payment_amt) AS max_payment
FROM ({_ROWS_SQL}) GROUP BY nppes_provider_state
"""

# Squared distance of point p to centre c, added left to right in coordinate order.
_DIST = " + ".join(f"(p.f[{i + 1}] - c.center[{i + 1}]) * (p.f[{i + 1}] - c.center[{i + 1}])" for i in range(len(MEASURES)))

_POINTS_SQL = "SELECT npi, [" + ", ".join(f"norm_{m}" for m in MEASURES) + "] AS f FROM (" + MINMAX_NORMALIZE_SQL + ") WHERE " + " AND ".join(
    f"norm_{m} IS NOT NULL" for m in MEASURES
)

ASSIGN_CLUSTERS_SQL = f"""
SELECT npi, cluster, distance FROM (
  SELECT p.npi, c.seed_id AS cluster, {_DIST} AS distance,
         row_number() OVER (PARTITION BY p.rid ORDER BY {_DIST}, c.seed_id) AS r
  FROM (SELECT row_number() OVER () AS rid, * FROM ({_POINTS_SQL})) p, kmeans_seeds c
) WHERE r = 1
"""

UPDATE_CENTROIDS_SQL = f"""
SELECT cluster, [""" + ", ".join(f"avg(f[{i + 1}])" for i in range(len(MEASURES))) + f"""] AS center, count(*)::BIGINT AS points
FROM (
  SELECT p.f, c.seed_id AS cluster,
         row_number() OVER (PARTITION BY p.rid ORDER BY {_DIST}, c.seed_id) AS r
  FROM (SELECT row_number() OVER () AS rid, * FROM ({_POINTS_SQL})) p, kmeans_seeds c
) WHERE r = 1 GROUP BY cluster
"""


def provider_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(npi, services, charged, expected, price_index): what each provider charges, against the usual
    price of the same services at the same kind of place.

    Rows are first summed per provider and service, and usual prices come from those sums.
    """
    rows = _rows(spark, tables_dir).where("hcpcs_code is not null and place_of_service is not null")
    count, price = F.col("line_srvc_cnt"), F.col("average_submitted_chrg_amt")
    for c in (count, price):
        rows = rows.where((c > 0) & (c < float("inf")))
    offered = rows.groupBy("npi", "hcpcs_code", "place_of_service").agg(F.sum(count).alias("services"), F.sum(count * price).alias("charged"))
    usual = offered.groupBy("hcpcs_code", "place_of_service").agg((F.sum("charged") / F.sum("services")).alias("usual"))
    priced = offered.join(usual, ["hcpcs_code", "place_of_service"])
    totals = priced.groupBy("npi").agg(
        F.sum("services").alias("services"), F.sum("charged").alias("charged"), F.sum(F.col("services") * F.col("usual")).alias("expected")
    )
    return totals.withColumn("price_index", F.col("charged") / F.col("expected"))


PROVIDER_PRICE_INDEX_SQL = """
WITH r AS (
  SELECT npi, hcpcs_code, place_of_service, line_srvc_cnt AS n, line_srvc_cnt * average_submitted_chrg_amt AS charge
  FROM provider_services
  WHERE npi <> 'npi' AND hcpcs_code IS NOT NULL AND place_of_service IS NOT NULL
    AND isfinite(line_srvc_cnt) AND line_srvc_cnt > 0 AND isfinite(average_submitted_chrg_amt) AND average_submitted_chrg_amt > 0
), u AS (SELECT hcpcs_code, place_of_service, sum(charge) / sum(n) AS usual FROM r GROUP BY 1, 2)
SELECT npi, sum(n) AS services, sum(charge) AS charged, sum(n * usual) AS expected, sum(charge) / sum(n * usual) AS price_index
FROM r JOIN u USING (hcpcs_code, place_of_service) GROUP BY npi
"""


def outliers(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """``rows`` whose ``value`` lies above the third quartile by over 1.5 times the quartiles' distance.

    Adds ``usual``, the median of the row's ``group``, and ``service_rows``, the group's rows. Quartiles
    are exact: values are counted in narrow ranges first, then those of each range are put in order
    apart, so a group of any size is shared among tasks.
    """
    counts = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("n")).withColumn("range", F.floor(F.log2(value) * 16))
    ranges = counts.groupBy(*group, "range").agg(F.sum("n").alias("n"))
    all_ranges = Window.partitionBy(*group)
    below = F.coalesce(F.sum("n").over(all_ranges.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select(*group, "range", below.alias("below"), F.sum("n").over(all_ranges).alias("service_rows"))
    inside = Window.partitionBy(*group, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumn("upto", F.sum("n").over(inside)).join(ranges, [*group, "range"]).withColumn("upto", F.col("below") + F.col("upto"))
    quartile = lambda k: F.min(F.when(F.col("upto") * 4 >= F.col("service_rows") * k, F.col(value)))
    stats = placed.groupBy(*group).agg(quartile(1).alias("q1"), quartile(2).alias("usual"), quartile(3).alias("q3"), F.max("service_rows").alias("service_rows"))
    return rows.join(stats, group).where(F.col(value) > F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).drop("q1", "q3")


def charge_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services for which a provider charges far more than is usual for the same service and place."""
    charge = F.col("average_submitted_chrg_amt").cast("double").alias("charge")
    rows = _rows(spark, tables_dir).select("npi", "hcpcs_code", "place_of_service", charge)
    rows = rows.where("hcpcs_code is not null and place_of_service is not null").where((F.col("charge") > 0) & (F.col("charge") < float("inf")))
    found = outliers(rows, ["hcpcs_code", "place_of_service"], "charge")
    return found.select("npi", "hcpcs_code", "place_of_service", "charge", "usual", "service_rows")


CHARGE_OUTLIERS_SQL = f"""
WITH charges AS (
  SELECT npi, hcpcs_code, place_of_service, average_submitted_chrg_amt AS charge FROM ({_ROWS_SQL})
  WHERE hcpcs_code IS NOT NULL AND place_of_service IS NOT NULL AND average_submitted_chrg_amt > 0 AND isfinite(average_submitted_chrg_amt)
), stats AS (
  SELECT hcpcs_code, place_of_service, quantile_disc(charge, 0.25) AS q1, quantile_disc(charge, 0.5) AS usual, quantile_disc(charge, 0.75) AS q3, count(*) AS service_rows
  FROM charges GROUP BY ALL
)
SELECT npi, hcpcs_code, place_of_service, charge, usual, service_rows
FROM charges JOIN stats USING (hcpcs_code, place_of_service) WHERE charge > q3 + 1.5 * (q3 - q1)
"""
