"""Reference SQL (DuckDB) for the jobs whose result SQL can state exactly.

Each ``.sql`` file holds the query-specific part; ``common.sql`` defines the shared common
table expressions (the combined ticket table, stacked attribute values, dictionaries, encoded
tickets and folds) over tables registered under their own names: ``summons_fy2021``,
``summons_fy2022``, ``summons_fy2023``, ``prior_dictionary`` and ``libsvm_lines``. The tests run these queries
next to the Spark jobs and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Job name -> file with its reference query.
REFERENCE_FILES: dict[str, str] = {
    "build_value_dictionaries": "value_dictionaries.sql",
    "dictionary_round_trip": "value_dictionaries.sql",
    "training_only_dictionaries": "training_dictionaries.sql",
    "dictionary_sizes": "dictionary_sizes.sql",
    "dense_ids_high_cardinality": "plate_id_dense_ids.sql",
    "unseen_values_report": "unseen_values.sql",
    "lookup_single_attribute": "color_lookup.sql",
    "encode_all_attributes": "encoded_tickets.sql",
    "decode_encoded_rows": "decoded_holdout.sql",
    "encode_with_prior_dictionary": "prior_dictionary_ids.sql",
    "validate_prior_dictionary": "prior_dictionary_conflicts.sql",
    "select_target_columns": "target_columns.sql",
    "cast_label_values": "violation_code_labels.sql",
    "cast_feature_values": "numeric_features.sql",
    "assign_folds": "training_folds.sql",
    "fold_training_sets": "fold_sets.sql",
    "fold_label_counts": "fold_plate_types.sql",
    "duplicate_ticket_report": "duplicate_tickets.sql",
    "late_ticket_report": "late_tickets.sql",
    "merge_extract_corrections": "current_tickets.sql",
    "stream_current_tickets": "current_tickets.sql",
    "extend_dictionary_with_new_year": "extended_dictionary.sql",
    "index_labels_by_frequency": "plate_type_label_order.sql",
    "ingest_yearly_extracts": "ticket_table.sql",
    "extract_csv_round_trip": "extract_text.sql",
    "assemble_feature_vectors": "plate_type_examples.sql",
    "encode_holdout_examples": "vehicle_make_holdout_examples.sql",
    "parse_libsvm_lines": "libsvm_points.sql",
    "holdout_split": "libsvm_holdout.sql",
    "index_categorical_features": "libsvm_categorical_slots.sql",
    "encode_examples_all_targets": "all_target_examples.sql",
    "repeat_ticket_factors": "repeat_factors.sql",
    "ticket_rate_by_place_and_hour": "hourly_rates.sql",
    "single_attribute_predictors": "single_predictors.sql",
    "violation_patterns": "violation_patterns.sql",
    "ticket_version_history": "version_history.sql",
    "stream_attribute_drift": "weekly_drift.sql",
}


def with_common(body: str) -> str:
    """Prefix a query body with the shared common table expressions."""
    common = (_HERE / "common.sql").read_text()
    common = "\n".join(line for line in common.splitlines() if not line.lstrip().startswith("--"))
    body = body.strip()
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {common.strip()}{joiner}{body}"


def reference_sql(name: str) -> str:
    return with_common((_HERE / REFERENCE_FILES[name]).read_text())


def oracle_queries() -> dict[str, str]:
    return {name: reference_sql(name) for name in REFERENCE_FILES}
