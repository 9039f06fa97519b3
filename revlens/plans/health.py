"""Customer health and renewal jobs over a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import health
from revlens.plans.marts import health_mart
from revlens.sources.tables import Warehouse, read_table


def customer_health(spark: SparkSession, path: str) -> DataFrame:
    return health_mart(Warehouse(spark, path))


def weekly_health_trend(spark: SparkSession, path: str) -> DataFrame:
    return health.weekly_health_trend(health_mart(Warehouse(spark, path)))


def weekly_active_share(spark: SparkSession, path: str) -> DataFrame:
    return health.weekly_active_share(health_mart(Warehouse(spark, path)))


def average_nps(spark: SparkSession, path: str) -> DataFrame:
    return health.average_nps(Warehouse(spark, path).nps_scores)


def monthly_nps(spark: SparkSession, path: str) -> DataFrame:
    return health.monthly_nps(Warehouse(spark, path).nps_scores)


def latest_nps(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return health.latest_nps(wh.customers, wh.nps_scores)


def recent_tickets(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return health.recent_tickets(wh.customers, wh.support_tickets)


def customer_renewal_arr(spark: SparkSession, path: str) -> DataFrame:
    return health.customer_renewal_arr(Warehouse(spark, path).subscriptions)


def renewal_exposure(spark: SparkSession, path: str) -> DataFrame:
    return health.renewal_exposure(Warehouse(spark, path).subscriptions)


def _flags(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return health.renewal_flags(wh.customers, wh.subscriptions, wh.nps_scores, wh.support_tickets)


def renewal_flags(spark: SparkSession, path: str) -> DataFrame:
    return _flags(spark, path)


def renewal_call_list(spark: SparkSession, path: str) -> DataFrame:
    return health.renewal_call_list(_flags(spark, path))


def renewal_flag_reasons(spark: SparkSession, path: str) -> DataFrame:
    return health.renewal_flag_reasons(_flags(spark, path))


def support_response_times(spark: SparkSession, path: str) -> DataFrame:
    return health.support_response_times(Warehouse(spark, path).support_tickets)


def customer_health_by_segment(spark: SparkSession, path: str) -> DataFrame:
    return health.weekly_health_by_segment(health_mart(Warehouse(spark, path)))


def renewal_risk_by_owner(spark: SparkSession, path: str) -> DataFrame:
    wh = Warehouse(spark, path)
    return health.renewal_risk_by_owner(_flags(spark, path), wh.customers, wh.accounts, read_table(spark, path, "sales_reps"))
