"""DuckDB reference queries for the jobs in `preparation`."""

from classmill.plans.inputs_sql import (
    COMPLETE_SCAN_READINGS,
    COMPLETE_SPECIMENS,
    LATEST_MODEL,
    format_per_feature,
    with_split,
    z_score,
)

PREPROCESS_DATASET = f"""
SELECT specimen_id, split, {format_per_feature(z_score("s.{name}") + " AS {name}")}, target
FROM ({with_split(COMPLETE_SPECIMENS, "specimen_id")}) s"""

PREPROCESS_SCALE_ON_TRAIN = f"""
SELECT specimen_id, split, {format_per_feature(z_score("s.{name}", "split = 'train'") + " AS {name}")}, target
FROM ({with_split(COMPLETE_SPECIMENS, "specimen_id")}) s"""

FIT_SCALER = f"""
SELECT feature_no, feature_name, count(*) AS n, avg(reading) AS mean,
    if(min(reading) = max(reading), 1, stddev_pop(reading)) AS scale
FROM ({COMPLETE_SCAN_READINGS}) GROUP BY ALL"""

STANDARDIZE_MATRIX = f"""
SELECT scan_id, feature_name, {z_score("reading", window="PARTITION BY feature_no")} AS z
FROM ({COMPLETE_SCAN_READINGS})"""

APPLY_STORED_SCALER = f"""
SELECT observation_id, {format_per_feature("if(isfinite({name}), ({name} - means[{no}]) / scales[{no}], NULL) AS {name}")}
FROM (SELECT DISTINCT * FROM observations), ({LATEST_MODEL})"""

TRAIN_TEST_SPLIT = with_split("SELECT specimen_id FROM specimens", "specimen_id")

# The threshold 0x333... is 20% of the hex digest range.
STABLE_APPROX_SPLIT = """
SELECT specimen_id, if(md5('42:' || specimen_id) < repeat('3', 32), 'test', 'train') AS split FROM specimens"""
