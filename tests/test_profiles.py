"""Approximate and layout-dependent profiles checked against exact or repartitioned runs."""

from __future__ import annotations

from tests.helpers import rows_of
from tixforest.plans import dictionaries

EXACT_DISTINCT = """
WITH t AS (
  SELECT 2021 AS fiscal_year, * FROM summons_fy2021
  UNION ALL BY NAME SELECT 2022 AS fiscal_year, * FROM summons_fy2022
  UNION ALL BY NAME SELECT 2023 AS fiscal_year, * FROM summons_fy2023
)
SELECT fiscal_year, 'vehicle_make', count(DISTINCT vehicle_make) FROM t GROUP BY 1
UNION ALL SELECT fiscal_year, 'plate_id', count(DISTINCT plate_id) FROM t GROUP BY 1
UNION ALL SELECT fiscal_year, 'street_name', count(DISTINCT street_name) FROM t GROUP BY 1
UNION ALL SELECT fiscal_year, 'intersecting_street', count(DISTINCT intersecting_street) FROM t GROUP BY 1
"""


def test_dense_ids_ignore_partition_count(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(dictionaries.dense_ids_high_cardinality(spark, small))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = rows_of(dictionaries.dense_ids_high_cardinality(spark, small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
    ids = sorted(r[1] for r in a)
    assert ids == list(range(len(ids)))
