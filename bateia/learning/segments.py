"""Customer segmentation using k-means on recency, frequency and spend."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bateia.operators.guards import require_non_empty
from bateia.session import cached
from bateia.sources.tables import Table

FEATURES = ("recency_days", "orders", "revenue")
_MAX_ITERATIONS = 30
_TOLERANCE = 0.005

Point = Sequence[float]


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters and centroids for assigning customers to segments, numbered by ascending spend.

    `centres` holds the centroids used for assignment. `segment_means` holds the mean feature vector of each
    segment's training customers, which differs from the centroid if k-means has not fully converged.
    """

    means: Point
    deviations: Point
    centres: Sequence[Point] = ()
    segment_means: Sequence[Point] = ()

    def point(self) -> list[Column]:
        """Return the log-transformed, standardised feature columns. Zero-variance features are set to 0."""
        return [
            (value - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
            for value, mean, stddev in zip(
                _log_transform_features(), self.means, self.deviations, strict=True
            )
        ]

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add each customer's `segment` and `distance` from that segment's mean."""
        assignments = self._with_segment(customers)
        distance = F.get(
            F.array(*map(_euclidean_distance, self.segment_means)), "segment"
        )
        return assignments.withColumn("distance", distance).drop("_point")

    def save(self, table: Table) -> None:
        def to_array_literal(values):
            return F.array(
                *(
                    (
                        to_array_literal(value)
                        if isinstance(value, Sequence)
                        else F.lit(value)
                    )
                    for value in values
                )
            )

        single_row = table.spark.range(1, numPartitions=1)
        table.overwrite(
            single_row.select(
                *(
                    to_array_literal(values).alias(name)
                    for name, values in asdict(self).items()
                )
            )
        )

    @classmethod
    def load(cls, table: Table) -> "SegmentModel":
        return cls(**table.read().first().asDict())

    def _with_segment(self, customers: DataFrame) -> DataFrame:
        points = customers.withColumn("_point", F.array(*self.point()))
        return points.withColumn(
            "segment", _find_nearest_centroid(self.centres)["segment"]
        )


def fit_segments(
    customers: DataFrame, num_segments: int = 5, attempts: int = 2
) -> SegmentModel:
    """Fit scaling parameters and centroids on a customer feature table, keeping the lowest-cost of `attempts` runs.

    Initialisation uses hashes of the customer ids, so it is independent of row order and Spark cluster size.
    """
    require_non_empty(customers, "of customer features")
    scaling_stats = [
        F.array(*map(agg_func, _log_transform_features()))
        for agg_func in (F.avg, F.stddev_pop)
    ]
    model = SegmentModel(*customers.agg(*scaling_stats).first())
    with cached(
        customers.select("id_cliente", F.array(*model.point()).alias("_point"))
    ) as points:
        _, centres = min(
            _run_k_means(points, _init_centroids(points, num_segments, seed))
            for seed in range(attempts)
        )
        centres = sorted(centres, key=lambda centre: centre[::-1])
        return replace(
            model, centres=centres, segment_means=_update_centroids(points, centres)[1]
        )


def _init_centroids(points: DataFrame, num_segments: int, seed: int) -> list[Point]:
    """Initialise centroids with k-means++, sampling points weighted by squared distance to the nearest centroid."""
    centres: list[Point] = []
    while len(centres) < num_segments:
        uniform = (
            F.pmod(
                F.xxhash64("id_cliente", F.lit(seed), F.lit(len(centres))), F.lit(2**52)
            )
            + 0.5
        ) / 2**52
        weight = (
            _find_nearest_centroid(centres)["distance"] ** 2 if centres else F.lit(1.0)
        )
        sampled_point = (
            points.filter(weight > 0)
            .agg(F.max_by("_point", weight / -F.log(uniform)))
            .first()[0]
        )
        if sampled_point is None:
            break
        centres.append(sampled_point)
    return centres


def _run_k_means(points: DataFrame, centres: list[Point]) -> tuple[float, list[Point]]:
    """Run Lloyd's algorithm until convergence or the iteration limit. Return the cost and centroids."""
    for _ in range(_MAX_ITERATIONS):
        previous_centres, (cost, centres) = centres, _update_centroids(points, centres)
        if max(map(math.dist, previous_centres, centres)) <= _TOLERANCE:
            break
    return cost, centres


def _update_centroids(
    points: DataFrame, centres: list[Point]
) -> tuple[float, list[Point]]:
    """Assign points to their nearest centroid and return the sum of squared distances and each segment's mean."""
    mean = F.array(*(F.avg(F.col("_point")[axis]) for axis in range(len(FEATURES))))
    assignments = points.select(
        "_point", _find_nearest_centroid(centres).alias("nearest")
    )
    segment_stats = (
        assignments.groupBy("nearest.segment")
        .agg(mean, F.sum(F.col("nearest.distance") ** 2))
        .collect()
    )
    means = {segment: point for segment, point, _ in segment_stats}
    return sum(cost for *_, cost in segment_stats), [
        means.get(index, centre) for index, centre in enumerate(centres)
    ]


def _find_nearest_centroid(centres: Sequence[Point]) -> Column:
    candidates = (
        F.struct(
            _euclidean_distance(centre).alias("distance"), F.lit(index).alias("segment")
        )
        for index, centre in enumerate(centres)
    )
    return F.array_min(F.array(*candidates))


def _log_transform_features() -> list[Column]:
    """Apply log1p so that outliers such as resellers do not dominate scaling. Missing or negative values become 0."""
    return [
        F.log1p(F.greatest(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0)))
        for name in FEATURES
    ]


def _euclidean_distance(centre: Point) -> Column:
    return F.sqrt(
        reduce(
            add,
            ((F.col("_point")[axis] - value) ** 2 for axis, value in enumerate(centre)),
        )
    )
