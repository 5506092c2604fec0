"""The build: verify the sources, publish the staging views, replace the summary, and check it."""

import logging
from collections.abc import Callable
from time import sleep

from pyspark.sql import DataFrame

from carestrata.operators.checks import ChecksFailed, require_checks_passed
from carestrata.plans.staging import STAGING_MODELS, STG_PATIENTS, STG_VISITS
from carestrata.plans.summary import SUMMARY, check_summary_key, patient_summary
from carestrata.sources.raw import read_source
from carestrata.storage.warehouse import Warehouse

CHECK_REPORT = "check_report"

SummaryModel = Callable[[DataFrame, DataFrame], DataFrame]

_log = logging.getLogger(__name__)


def build(
    warehouse: Warehouse,
    report_only: bool = False,
    retries: int = 1,
    retry_delay_seconds: float = 60,
    model: SummaryModel = patient_summary,
) -> DataFrame:
    """Rebuild everything from the raw layer and return the check report.

    Every step can be repeated safely, so one that raises is tried again after the delay. The checks run
    on the published table: a failed one raises :class:`ChecksFailed`, or is only logged with
    ``report_only``, and the table stays published either way.
    """

    def run(step: Callable[..., None], *arguments: object) -> None:
        for retries_left in range(retries, -1, -1):
            try:
                return step(warehouse, *arguments)
            except Exception as error:
                if not retries_left:
                    raise
                _log.warning(
                    "%s failed and is retried in %s s: %.500s",
                    step.__name__,
                    retry_delay_seconds,
                    error,
                )
                sleep(retry_delay_seconds)

    run(publish_staging)
    run(publish_summary, model)
    run(check_summary)
    report = warehouse.analytics.read(CHECK_REPORT)
    try:
        require_checks_passed(report)
        _log.info("all checks passed")
    except ChecksFailed as failure:
        if not report_only:
            raise
        _log.warning("%s", failure)
    return report


def publish_staging(warehouse: Warehouse) -> None:
    """Verify both raw sources, then publish both staging views."""
    for staging in STAGING_MODELS:
        read_source(warehouse, staging.source)
    for staging in STAGING_MODELS:
        staging.publish(warehouse)


def publish_summary(
    warehouse: Warehouse, model: SummaryModel = patient_summary
) -> None:
    """Replace the summary table from the published staging views. A failure leaves the old table."""
    summary = model(
        warehouse.staging.read(STG_PATIENTS.name),
        warehouse.staging.read(STG_VISITS.name),
    )
    warehouse.analytics.table(SUMMARY).replace(summary)


def check_summary(warehouse: Warehouse) -> None:
    """Check the stored summary and publish the outcome as the table ``check_report``."""
    warehouse.analytics.table(CHECK_REPORT).replace(
        check_summary_key(SUMMARY, warehouse.analytics.read(SUMMARY))
    )
