"""K-means clustering of subscribers into four segments on standardised tenure, price and total charges.

Each iteration is one aggregation over all points. MLlib's k-means cannot be initialised from given assignments.
This version starts from the tenure bands or a split with a lower within-cluster sum of squares, and no iteration
increases that cost. The result is therefore never worse than the bands it replaces, and needs no random seed.
"""

from pyspark.sql import DataFrame, Row

from tallyhouse.functions import rules
from tallyhouse.functions.text import literal
from tallyhouse.operators.frames import extend, project, aggregate_by
from tallyhouse.operators.profiling import aggregate_per_column
from tallyhouse.sources.scratch import materialize_shuffled

NUM_SEGMENTS = 4
_FEATURE_COLUMNS = {
    "tenure": "tenure_months",
    "price": "monthly_charges",
    "billed": "total_charges",
}
_HAS_ALL_FEATURES = " AND ".join(
    f"{column} IS NOT NULL" for column in _FEATURE_COLUMNS.values()
)
_TENURE_BANDS = rules.Bands(
    dict(zip(rules.TENURE_SEGMENTS.tests, range(1, NUM_SEGMENTS))), 0
).of("tenure_months")
_QUADRANTS = "2 * CAST(tenure > 0 AS INT) + CAST(price > 0 AS INT)"


def subscriber_segments(
    subscribers: DataFrame, convergence_threshold: float = 0.99
) -> DataFrame:
    """Assign each subscriber a ``segment_id``, numbered from 1 by ascending mean price; null if any feature is null.

    Iteration stops once the fraction of points that would keep their cluster reaches ``convergence_threshold``.
    """
    features = materialize_shuffled(
        project(subscribers, "customer_id", *_FEATURE_COLUMNS.values()), "points"
    )
    scaled = extend(
        features, **_standardise_features(features.filter(_HAS_ALL_FEATURES))
    )
    label_expr, clusters = _cluster(
        scaled.filter(_HAS_ALL_FEATURES), convergence_threshold
    )
    labels_by_price = ", ".join(
        str(cluster.label)
        for cluster in sorted(clusters, key=lambda c: (c.mean.price, c.mean))
    )
    segment = f"CAST(array_position(CAST(array({labels_by_price}) AS ARRAY<INT>), {label_expr}) AS INT)"
    return project(
        scaled,
        *features.columns,
        segment_id=f"if({_HAS_ALL_FEATURES}, {segment}, NULL)",
    )


def _standardise_features(points: DataFrame) -> dict[str, str]:
    """Return SQL that scales each feature to zero mean and unit variance. Constant features become 0."""
    moments = aggregate_per_column(
        points,
        list(_FEATURE_COLUMNS.values()),
        mean="avg(double({0}))",
        deviation="stddev_pop(double({0}))",
    )
    column_stats = {
        column: (mean, stddev) for column, mean, stddev in moments.collect()
    }
    scaled_exprs = {}
    for feature, column in _FEATURE_COLUMNS.items():
        mean, stddev = column_stats[column]
        scaled_exprs[feature] = (
            f"(double({column}) - {literal(mean)}) / {literal(stddev)}"
            if stddev
            else "0D"
        )
    return scaled_exprs


def _cluster(points: DataFrame, convergence_threshold: float) -> tuple[str, list[Row]]:
    """Run k-means and return the SQL expression that assigns cluster labels, along with per-cluster statistics."""
    initialisations = {
        expr: _compute_cluster_stats(points, expr)
        for expr in (_TENURE_BANDS, _QUADRANTS)
    }
    label_expr, clusters = min(
        initialisations.items(),
        key=lambda item: sum(cluster.scatter for cluster in item[1]),
    )
    while True:
        while len(clusters) < NUM_SEGMENTS and any(
            cluster.low != cluster.high for cluster in clusters
        ):
            label_expr = _split_most_dispersed_cluster(label_expr, clusters)
            clusters = _compute_cluster_stats(points, label_expr)
        if len(clusters) < NUM_SEGMENTS:
            return label_expr, clusters
        new_label_expr = _nearest_centroid(clusters)
        new_clusters = _compute_cluster_stats(points, new_label_expr, former=label_expr)
        if sum(c.stayed for c in new_clusters) >= convergence_threshold * sum(
            c.size for c in new_clusters
        ):
            return label_expr, clusters
        label_expr, clusters = new_label_expr, new_clusters


def _compute_cluster_stats(
    points: DataFrame, label_expr: str, former: str = "NULL"
) -> list[Row]:
    """Collect each cluster's size, centroid, bounds, sum of squared distances and count of unchanged assignments."""

    def aggregate_features(agg_func: str) -> str:
        return f"struct({', '.join(f'{agg_func}({feature}) AS {feature}' for feature in _FEATURE_COLUMNS)})"

    return aggregate_by(
        project(points, *_FEATURE_COLUMNS, label=label_expr, former=former),
        ["label"],
        size="count(*)",
        stayed="count_if(label = former)",
        mean=aggregate_features("avg"),
        low=aggregate_features("min"),
        high=aggregate_features("max"),
        scatter=f"count(*) * ({' + '.join(f'var_pop({feature})' for feature in _FEATURE_COLUMNS)})",
    ).collect()


def _nearest_centroid(clusters: list[Row]) -> str:
    def squared_distance(centroid: Row) -> str:
        deltas = [
            f"({feature} - {literal(centroid[feature])})"
            for feature in _FEATURE_COLUMNS
        ]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return f"least({', '.join(f'struct({squared_distance(c.mean)}, {c.label} AS label)' for c in clusters)}).label"


def _split_most_dispersed_cluster(label_expr: str, clusters: list[Row]) -> str:
    """Fill an empty cluster by splitting the most dispersed one at the midpoint of its widest feature range."""
    target = max(
        (cluster for cluster in clusters if cluster.low != cluster.high),
        key=lambda c: c.scatter,
    )
    feature = max(
        _FEATURE_COLUMNS, key=lambda name: target.high[name] - target.low[name]
    )
    low = target.low[feature]
    high = target.high[feature]
    in_upper_half = (
        f"{feature} > {literal(low)} AND {feature} >= {literal((low + high) / 2)}"
    )
    new_label = max(cluster.label for cluster in clusters) + 1
    return f"if(({label_expr}) = {target.label} AND {in_upper_half}, {new_label}, {label_expr})"
