"""Input tables: declared schemas, checked reads and column pruning.

Each input lives as ``<source_dir>/<file>.parquet``.  Reads select only the
columns a job names, so the Parquet scan's ``ReadSchema`` stays narrow and
filters written right after the read are pushed into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
_TS, _D, _MONEY = T.TimestampNTZType(), T.DateType(), T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Logical name -> (file stem, schema).
TABLES: dict[str, tuple[str, T.StructType]] = {
    "change_log": ("label_change_log", _schema(
        ("id", _L), ("owner_entity_id", _S), ("owner_entity_type", _S),
        ("entity_id", _S), ("entity_type", _S), ("team", _S), ("label", _S),
        ("event_type", _S), ("actor", _S), ("actor_type", _S),
        ("created_at", _TS), ("_sdc_batched_at", _TS))),
    "label_registry": ("fincrime_labels", _schema(
        ("id", _L), ("owner_entity_id", _S), ("owner_entity_type", _S),
        ("entity_id", _S), ("entity_type", _S), ("team", _S), ("label", _S),
        ("created_at", _TS), ("updated_at", _TS), ("_sdc_deleted_at", _TS))),
    "label_case_links": ("fincrime_label_cases", _schema(
        ("id", _L), ("label_id", _L), ("dd_case_id", _L), ("created_at", _TS),
        ("_sdc_extracted_at", _TS), ("_sdc_deleted_at", _TS))),
    "action_steps": ("report_action_steps", _schema(
        ("action_id", _L), ("request_id", _L), ("plastic_transaction_id", _L),
        ("balance_transaction_id", _L), ("balance_step_type", _S),
        ("not_duplicate", _I))),
    "direct_debits": ("direct_debit_transactions", _schema(
        ("id", _L), ("balance_transaction_id", _L))),
    "movements": ("money_movements", _schema(
        ("money_movement_id", _L), ("profile_id", _L),
        ("action_completed_at_timestamp", _TS), ("action_amount_gbp", _MONEY),
        ("product_type", _S), ("action_type", _S), ("source_currency", _S),
        ("target_currency", _S), ("is_duplicate_money_movement", _B),
        ("is_successful_money_movement", _B), ("aggregation_type", _S))),
    "case_subjects": ("aml_subjects", _schema(
        ("profile_id", _L), ("case_id_inv", _L), ("case_id_reporting", _L),
        ("is_externally_reported", _B), ("subject_alert_type_enhanced", _S),
        ("subject_alert_type_grouped", _S), ("is_primary_alerted_profile", _B),
        ("investigation_case_creation_date", _D),
        ("reporting_case_resolution_date", _D), ("external_report_date", _D))),
    "case_resolutions": ("inv_case_resolutions", _schema(
        ("case_id_inv", _L), ("case_resolution_timestamp", _TS))),
    "baseline_metric": ("sar_value_kri", _schema(
        ("money_movement_id", _L), ("action_amount_gbp", _MONEY),
        ("action_completed_at_timestamp", _TS),
        ("included_in_90d_sar_vol_kri", _B), ("subject_alert_type_enhanced", _S))),
}


class SchemaMismatch(ValueError):
    """An input's columns or types differ from the declared schema."""


def table_path(source_dir: str, name: str) -> str:
    stem = TABLES[name][0]
    return f"{source_dir.rstrip('/')}/{stem}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Fail unless ``df`` carries every declared column with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"{f.name} is {actual[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df


def read_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    columns: list[str] | tuple[str, ...] | None = None,
) -> DataFrame:
    """Read one input, check it against its schema, and keep ``columns``."""
    _, schema = TABLES[name]
    df = spark.read.parquet(table_path(source_dir, name))
    check_schema(df, schema, name)
    cols = list(columns) if columns is not None else [f.name for f in schema.fields]
    return df.select(*cols)


@dataclass(frozen=True)
class Sources:
    """The nine inputs of one deployment, read lazily from ``source_dir``.

    A ``Sources`` lives for one job: each table is listed and checked once and
    the same DataFrame is handed to every step that reads it.
    """

    spark: SparkSession
    source_dir: str
    _read: dict = field(default_factory=dict, compare=False, hash=False, repr=False)

    def read(self, name: str, columns=None) -> DataFrame:
        key = (name, None if columns is None else tuple(columns))
        if key not in self._read:
            self._read[key] = read_table(self.spark, self.source_dir, name, columns)
        return self._read[key]

    def change_log(self, columns=None) -> DataFrame:
        return self.read("change_log", columns)

    def label_registry(self, columns=None) -> DataFrame:
        return self.read("label_registry", columns)

    def label_case_links(self, columns=None) -> DataFrame:
        return self.read("label_case_links", columns)

    def action_steps(self, columns=None) -> DataFrame:
        return self.read("action_steps", columns)

    def direct_debits(self, columns=None) -> DataFrame:
        return self.read("direct_debits", columns)

    def movements(self, columns=None) -> DataFrame:
        return self.read("movements", columns)

    def case_subjects(self, columns=None) -> DataFrame:
        return self.read("case_subjects", columns)

    def case_resolutions(self, columns=None) -> DataFrame:
        return self.read("case_resolutions", columns)

    def baseline_metric(self, columns=None) -> DataFrame:
        return self.read("baseline_metric", columns)
