"""Per-feed baselines and anomaly scores for individual deliveries.

File size, delay and elevation level are each modelled by the feed's median and interquartile range (IQR), which are
robust to outliers from faulty deliveries. Scores are expressed as robust z-scores.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.csv_text import has_min_fields, has_text, is_data_row
from slotwise.functions.times import SECOND, count_elapsed_units
from slotwise.relational.lookup import lookup_join, measure_size_bytes
from slotwise.schema import FIELDS, FILE_KEY, UNKNOWN_ELEVATION
from slotwise.sources.drop import Drop, filter_csv_files, with_slot

ANOMALY_THRESHOLD = 4.0

# Minimum spread per feature, so that small deviations in a low-variance feed are not flagged as anomalies.
_MIN_SPREAD = {"log_size": 0.08, "log_level": 0.15, "delay_seconds": 150.0}
_IQR_PER_STDDEV = 1.349
# Added before taking logarithms, since a difference of a few metres is a large ratio near sea level.
_LEVEL_OFFSET_METRES = 10
# A truncated last row scores just below the threshold, so even a small size shortfall then flags the file.
_TRUNCATED_ROW_SCORE = 3.5
_QUANTILE_ACCURACY = 1_000


def extract_delivery_features(drop: Drop) -> DataFrame:
    """Extract size, delay, median elevation and a truncation flag per CSV delivery, including superseded ones."""
    line = F.col("line")
    line_no = F.col("line_no")
    elevation = F.col("elevation")
    known_elevation = F.when(
        is_data_row(line_no, line) & (elevation != UNKNOWN_ELEVATION), elevation
    )
    content_stats = (
        drop.parse(drop.lines.where(has_text(line)), ["elevation"])
        .withColumn("whole", elevation.isNotNull() | has_min_fields(line, len(FIELDS)))
        .groupBy("file_id")
        .agg(
            F.count_if(is_data_row(line_no, line)).alias("csv_rows"),
            F.percentile_approx(known_elevation, 0.5, _QUANTILE_ACCURACY).alias(
                "median_elevation"
            ),
            (F.bool_or("whole") & ~F.max_by("whole", line_no)).alias("ends_mid_row"),
        )
    )
    return (
        with_slot(filter_csv_files(drop.deliveries))
        .join(content_stats, "file_id", "left")
        .fillna({"csv_rows": 0, "ends_mid_row": False})
        .withColumns(
            {
                "log_size": F.when(F.col("csv_rows") > 0, F.log1p("size_bytes")),
                "log_level": F.log(
                    F.abs(F.col("median_elevation").cast("double"))
                    + _LEVEL_OFFSET_METRES
                ),
                "delay_seconds": count_elapsed_units(
                    F.col("slot"), F.col("modified_at"), SECOND
                ),
            }
        )
    )


def fit_feed_baselines(features: DataFrame) -> DataFrame:
    """Compute each feed's share of empty deliveries and per-feature median (``usual_``) and spread (``spread_``)."""
    aggregates = [F.avg((F.col("csv_rows") == 0).cast("int")).alias("empty_share")]
    for feature, min_spread in _MIN_SPREAD.items():
        quartiles = F.percentile_approx(
            F.col(feature).cast("double"), [0.25, 0.5, 0.75], _QUANTILE_ACCURACY
        )
        spread = F.greatest(
            (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, F.lit(min_spread)
        )
        aggregates += [
            quartiles[1].alias(f"usual_{feature}"),
            spread.alias(f"spread_{feature}"),
        ]
    return features.groupBy("feed_id").agg(*aggregates)


def score_deliveries(
    features: DataFrame, baselines: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each delivery against its feed's baseline. A feed without a baseline scores 0 on every feature.

    ``score`` is the greater of ``short_score`` and ``unit_score``; timing alone does not make a file's content
    suspect. ``finding`` is the first match among ``wrong_units``, ``empty`` (for a feed that usually sends rows),
    ``cut_short``, ``off_schedule`` and ``ok``.
    """

    def deviation(feature: str) -> Column:
        return F.col(feature) - F.col(f"usual_{feature}")

    def z_score(feature: str) -> Column:
        return F.zeroifnull(deviation(feature) / F.col(f"spread_{feature}"))

    is_empty = F.col("csv_rows") == 0
    truncation_score = F.greatest(
        F.col("ends_mid_row").cast("int") * _TRUNCATED_ROW_SCORE - z_score("log_size"),
        F.lit(0.0),
    )
    empty_score = 2 * threshold * (1 - F.coalesce("empty_share", F.lit(1.0)))
    finding = (
        F.when(F.col("unit_score") > threshold, "wrong_units")
        .when(
            F.col("short_score") > threshold,
            F.when(is_empty, "empty").otherwise("cut_short"),
        )
        .when(F.col("timing_score") > threshold, "off_schedule")
        .otherwise("ok")
    )
    with_baselines = lookup_join(
        features,
        baselines,
        ["feed_id"],
        spread_by=["file_id"],
        how="left",
        at_most_bytes=measure_size_bytes(baselines),
    )
    return with_baselines.select(
        "file_id",
        *FILE_KEY,
        "size_bytes",
        "csv_rows",
        "ends_mid_row",
        "median_elevation",
        "delay_seconds",
        F.exp(deviation("log_size")).alias("size_ratio"),
        F.exp(deviation("log_level")).alias("elevation_ratio"),
        F.when(is_empty, empty_score).otherwise(truncation_score).alias("short_score"),
        F.abs(z_score("log_level")).alias("unit_score"),
        F.abs(z_score("delay_seconds")).alias("timing_score"),
    ).withColumns(
        {"score": F.greatest("short_score", "unit_score"), "finding": finding}
    )
