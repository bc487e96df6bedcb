"""Site closure: delete a site's departments and cascade the delete to dependent rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.defaults import CLOSING_SITE
from tallyhouse.operators.constraints import delete_cascading
from tallyhouse.plans.workforce.records import FOREIGN_KEYS, Workforce
from tallyhouse.session import scratch_folder
from tallyhouse.sources.store import TableStore


def close_site(workforce: Workforce, site: str, target: TableStore) -> Workforce:
    """Cascade-delete departments whose name starts with ``site`` and publish the result.

    The three tables update atomically, so readers never see an employee of a deleted department.
    """
    delete_condition = col("name").startswith(site)
    target.replace(
        delete_cascading(
            workforce.tables(),
            FOREIGN_KEYS,
            "departments",
            delete_condition,
            workforce.scope,
        )
    )
    return Workforce.published(target, workforce.scope)


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    site: str = CLOSING_SITE,
    target: str | None = None
) -> DataFrame:
    """Delete a site's departments, employees and salaries, and return the remaining rows."""
    store = TableStore(spark, target or scratch_folder(spark, "workforce"))
    return close_site(Workforce.read(spark, data_dir), site, store).listing()
