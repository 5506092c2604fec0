"""Star schema linking visit facts to patient, diagnosis and date dimensions by stable surrogate keys.

Reports can join on compact integer keys without outer joins: null or unmatched values map to the dimension's
unknown member, and a patient seen only in visits gets an inferred member until the registration arrives.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    lit,
    month,
    quarter,
    struct,
    weekday,
    when,
    year,
)

from carestrata.functions.nulls import present, zero_if_null
from carestrata.functions.text import normalize_text
from carestrata.operators.checks import (
    check_report,
    not_null,
    relationships,
    require_checks_passed,
    unique,
)
from carestrata.operators.joins import lookup_join
from carestrata.operators.keyed import max_row_per_key
from carestrata.operators.ordered import with_preceding_aggregate
from carestrata.plans.summary import summary_keys
from carestrata.storage.patches import MergeKeySpec, as_upserts
from carestrata.storage.scratch import materialize
from carestrata.storage.tables import Table
from carestrata.storage.warehouse import Warehouse

UNKNOWN_KEY = 0
CHECK_REPORT = "star_check_report"


class StarSchema:
    """``fct_visits`` with ``dim_patient``, ``dim_diagnosis`` and ``dim_date`` in a warehouse's analytics layer."""

    def __init__(self, warehouse: Warehouse):
        self.facts, self.patients, self.diagnoses, self.dates, self.report = map(
            warehouse.analytics.table,
            ("fct_visits", "dim_patient", "dim_diagnosis", "dim_date", CHECK_REPORT),
        )

    def load(
        self, batch_id: str, patients: DataFrame, visits: DataFrame, codes: DataFrame
    ) -> bool:
        """Upsert the dimensions, then append staged visits as facts. Return False if the batch was already loaded.

        ``patients`` must be staged, with at most one row per non-null id, and overwrite stored attributes (SCD Type 1).
        Surrogate keys never change. Writes are idempotent per table and batch, so a retry completes an interrupted load.
        """
        registered = summary_keys(patients).withColumn("registered", lit(True))
        inferred_members = visits.select(
            "patient_id", lit(False).alias("registered")
        ).distinct()
        members = max_row_per_key(
            registered.unionByName(inferred_members, True),
            ["patient_id"],
            ["registered"],
        )
        _merge_members(
            self.patients,
            batch_id,
            members,
            "patient_id",
            "patient_key",
            complete="registered",
        )
        _merge_members(
            self.diagnoses, batch_id, codes, "diagnosis_code", "diagnosis_key"
        )
        self._add_dates(batch_id, visits)

        def with_surrogate_key(
            df: DataFrame, dimension: Table, natural_key: str, surrogate_key: str
        ) -> DataFrame:
            joined_df = lookup_join(
                df,
                dimension.read().select(natural_key, surrogate_key),
                [natural_key],
                skew_from=normalized_visits,
            )
            return joined_df.withColumn(
                surrogate_key, coalesce(surrogate_key, lit(UNKNOWN_KEY))
            )

        normalized_visits = visits.withColumn(
            "diagnosis_code", normalize_text("diagnosis_code")
        )
        keyed_visits = with_surrogate_key(
            normalized_visits, self.diagnoses, "diagnosis_code", "diagnosis_key"
        )
        keyed_visits = with_surrogate_key(
            keyed_visits, self.patients, "patient_id", "patient_key"
        )
        facts = keyed_visits.select(
            "visit_id", "patient_key", "diagnosis_key", _date_key(), "total_amount"
        )
        return self.facts.append(facts, batch_id)

    def check(self) -> None:
        """Run unique, not-null and referential integrity checks on the keys, publish the report and raise on failure."""
        reports, fact_checks = [], []
        for table, key in self._dimensions():
            reports.append(
                check_report(
                    table.folder.name, table.read(), [unique(key), not_null(key)]
                )
            )
            fact_checks += [not_null(key), relationships(key, table.read())]
        reports.append(
            check_report(self.facts.folder.name, self.facts.read(), fact_checks)
        )
        self.report.replace(reduce(DataFrame.union, reports))
        require_checks_passed(self.report.read())

    def read(self) -> DataFrame:
        """Return the fact table joined to all three dimensions."""
        joined_df = facts = self.facts.read()
        for table, key in self._dimensions():
            joined_df = lookup_join(
                joined_df, table.read(), [key], "inner", skew_from=facts
            )
        return joined_df

    def _dimensions(self) -> Sequence[tuple[Table, str]]:
        return (
            (self.patients, "patient_key"),
            (self.diagnoses, "diagnosis_key"),
            (self.dates, "date_key"),
        )

    def _add_dates(self, batch_id: str, visits: DataFrame) -> None:
        visit_date = col("visit_date")
        date_parts = {
            "year": year(visit_date),
            "quarter": quarter(visit_date),
            "month": month(visit_date),
            "weekday": weekday(visit_date) + 1,
        }
        dates = (
            _with_null_row(visits.select(visit_date))
            .distinct()
            .select(_date_key(), visit_date)
            .withColumns(date_parts)
        )
        self.dates.create_if_missing(dates.schema)
        self.dates.append(dates.join(self.dates.read(), "date_key", "anti"), batch_id)


def _merge_members(
    table: Table,
    batch_id: str,
    members: DataFrame,
    natural_key: str,
    surrogate_key: str,
    complete: str | None = None,
) -> None:
    """Upsert dimension members. New members get the next available surrogate keys; updated members keep theirs.

    The unknown member has a null ``natural_key``. Rows whose ``complete`` flag is false never overwrite existing rows.
    """
    attribute_cols = [column for column in members.columns if column != natural_key]
    members = _with_null_row(members.filter(present(natural_key)))
    members = members.fillna({complete: False}) if complete else members
    table.create_if_missing(
        members.select(lit(None).cast("long").alias(surrogate_key), "*").schema,
        keying=MergeKeySpec([surrogate_key]),
    )

    def build_upserts(target_df: DataFrame) -> DataFrame:
        source_df = materialize(members)
        null_safe_key = struct(natural_key).alias("_name")
        matched_df = lookup_join(
            target_df.select("*", null_safe_key),
            source_df.select(null_safe_key),
            ["_name"],
            "semi",
        )
        matched_df = matched_df.select(
            "_name", surrogate_key, struct(*attribute_cols).alias("_before")
        )
        joined_df = source_df.select("*", null_safe_key).join(
            matched_df, "_name", "left"
        )
        is_new = col("_before").isNull()
        is_changed = ~col("_before").eqNullSafe(struct(*attribute_cols)) & (
            col(complete) if complete else lit(True)
        )
        changes_df = materialize(joined_df.filter(is_new | is_changed))

        next_key = target_df.agg(zero_if_null(F.max(surrogate_key))).first()[0] + 1
        numbered_df = with_preceding_aggregate(
            changes_df,
            "_place",
            F.sum,
            (is_new & present(natural_key)).cast("long"),
            [],
            [natural_key],
        )
        new_key = when(
            present(natural_key), next_key + zero_if_null("_place")
        ).otherwise(UNKNOWN_KEY)
        return as_upserts(
            numbered_df.withColumn(surrogate_key, coalesce(surrogate_key, new_key)),
            is_new,
        )

    table.patch(batch_id, build_upserts)


def _with_null_row(df: DataFrame) -> DataFrame:
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def _date_key() -> Column:
    visit_date = col("visit_date")
    yyyymmdd = (
        year(visit_date) * 10_000 + month(visit_date) * 100 + dayofmonth(visit_date)
    )
    return coalesce(yyyymmdd, lit(UNKNOWN_KEY)).cast("long").alias("date_key")
