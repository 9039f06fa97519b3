"""The raw tables: declared types, keys, relationships, and a reader for a folder of parquet tables.

A warehouse folder holds one parquet dataset per table, `<folder>/<table>.parquet` (a file or a folder of
part files). Reads are lazy: Catalyst prunes columns and pushes filters into the parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D, _B, _F = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Column order and types of the raw tables as delivered. Campaign dates arrive as text.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "campaigns": _schema(("campaign_id", _L), ("source", _S), ("start_date", _S), ("end_date", _S),
                         ("status", _S), ("objective", _S)),
    "marketing_spend": _schema(("campaign_id", _L), ("month", _D), ("channel_cost_type", _S),
                               ("amount", T.DecimalType(12, 2)), ("region", _S)),
    "accounts": _schema(("account_id", _L), ("account_name", _S), ("domain", _S), ("segment", _S),
                        ("industry", _S), ("region", _S), ("created_date", _D), ("owner_id", _L),
                        ("lifecycle_stage", _S), ("last_activity_at", _TS), ("is_customer", _B),
                        ("is_churned", _B)),
    "customers": _schema(("customer_id", _L), ("account_id", _L), ("onboard_date", _D), ("segment", _S),
                         ("status", _S)),
    "subscriptions": _schema(("subscription_id", _L), ("customer_id", _L), ("plan", _S), ("start_date", _D),
                             ("end_date", _D), ("monthly_value", T.DecimalType(10, 2))),
    "product_usage": _schema(("customer_id", _L), ("week", _I), ("usage_score", _F), ("active_users", _I),
                             ("logins", _I), ("workflows_run", _I), ("feature_x_events", _I),
                             ("feature_y_events", _I)),
    "support_tickets": _schema(("ticket_id", _L), ("customer_id", _L), ("created_at", _D), ("resolved_at", _D),
                               ("category", _S), ("status", _S), ("cs_rep_id", _L),
                               ("first_response_mins", _I), ("resolution_mins", _I)),
    "nps_scores": _schema(("nps_id", _L), ("customer_id", _L), ("date", _D), ("score", T.DecimalType(9, 4)),
                          ("notes", _S), ("survey_channel", _S)),
    "churn_events": _schema(("churn_event_id", _L), ("customer_id", _L), ("churn_date", _D), ("region", _S),
                            ("segment", _S), ("reason", _S)),
    "leads": _schema(("lead_id", _S), ("created_at", _D), ("utm_source", _S), ("utm_medium", _S),
                     ("utm_campaign", _S), ("campaign_id", _L), ("account_id", _L), ("first_name", _S),
                     ("last_name", _S), ("email", _S), ("phone", _S)),
    "opportunities": _schema(("opportunity_id", _L), ("account_id", _L), ("contact_id", _L),
                             ("sales_rep_id", _L), ("created_at", _D), ("amount", T.DecimalType(12, 2)),
                             ("pipeline_stage", _I), ("current_stage", _S), ("forecast_category", _S),
                             ("next_step_date", _D), ("status", _S), ("actual_close", _D), ("loss_reason", _S)),
    "sales_activities": _schema(("activity_id", _L), ("opportunity_id", _L), ("account_id", _L), ("rep_id", _L),
                                ("type", _S), ("timestamp", _TS), ("outcome", _S), ("notes", _S),
                                ("sequence_id", _L), ("sequence_step", _I)),
}

# The twelve tables that a warehouse load takes.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Sellers and contacts, kept by the CRM beside them.
PEOPLE_SCHEMAS: dict[str, T.StructType] = {
    "sales_reps": _schema(("rep_id", _L), ("name", _S), ("email", _S), ("region", _S), ("start_date", _D), ("is_active", _B)),
    "contacts": _schema(("contact_id", _L), ("account_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
                        ("title", _S), ("phone", _S), ("created_at", _D), ("lead_source", _S), ("lead_status", _S)),
}

ALL_TABLES: tuple[str, ...] = (*RAW_TABLES, *PEOPLE_SCHEMAS)

# Typed warehouse: as raw, except that campaign dates become dates.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    **RAW_SCHEMAS,
    "campaigns": _schema(("campaign_id", _L), ("source", _S), ("start_date", _D), ("end_date", _D),
                         ("status", _S), ("objective", _S)),
}

# Primary keys; marketing_spend has none.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "campaigns": ("campaign_id",),
    "accounts": ("account_id",),
    "customers": ("customer_id",),
    "subscriptions": ("subscription_id",),
    "product_usage": ("customer_id", "week"),
    "support_tickets": ("ticket_id",),
    "nps_scores": ("nps_id",),
    "churn_events": ("churn_event_id",),
    "leads": ("lead_id",),
    "opportunities": ("opportunity_id",),
    "sales_activities": ("activity_id",),
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def label(self) -> str:
        return f"{self.child}.{self.column}->{self.parent}"


# Foreign keys between the twelve tables (child column -> parent key).
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("leads", "campaign_id", "campaigns", "campaign_id"),
    ForeignKey("marketing_spend", "campaign_id", "campaigns", "campaign_id"),
    ForeignKey("customers", "account_id", "accounts", "account_id"),
    ForeignKey("leads", "account_id", "accounts", "account_id"),
    ForeignKey("opportunities", "account_id", "accounts", "account_id"),
    ForeignKey("sales_activities", "account_id", "accounts", "account_id"),
    ForeignKey("sales_activities", "opportunity_id", "opportunities", "opportunity_id"),
    ForeignKey("subscriptions", "customer_id", "customers", "customer_id"),
    ForeignKey("product_usage", "customer_id", "customers", "customer_id"),
    ForeignKey("support_tickets", "customer_id", "customers", "customer_id"),
    ForeignKey("nps_scores", "customer_id", "customers", "customer_id"),
    ForeignKey("churn_events", "customer_id", "customers", "customer_id"),
)

# Foreign keys to and from sellers and contacts.
PEOPLE_FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("contacts", "account_id", "accounts", "account_id"),
    ForeignKey("opportunities", "contact_id", "contacts", "contact_id"),
    ForeignKey("opportunities", "sales_rep_id", "sales_reps", "rep_id"),
    ForeignKey("sales_activities", "rep_id", "sales_reps", "rep_id"),
)

# Parents before children, so a child's foreign keys can be checked against loaded parents.
LOAD_ORDER: tuple[str, ...] = (
    "campaigns", "accounts", "marketing_spend", "customers", "leads", "opportunities", "sales_activities",
    "subscriptions", "product_usage", "support_tickets", "nps_scores", "churn_events",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of a warehouse folder, with `schema` when given (otherwise read from the files).

    A declared schema means no footer has to be inspected to plan a query, and a file whose types drifted
    fails instead of silently changing results.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether the table is present; reads only its metadata."""
    try:
        spark.read.parquet(table_path(folder, name)).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


class Warehouse:
    """Lazy accessor for the tables of a warehouse folder: `Warehouse(spark, path).subscriptions`.

    Tables are read with the declared raw schemas; pass `typed=True` for a folder written by a load, where
    campaign dates are already dates.
    """

    def __init__(self, spark: SparkSession, folder: str, typed: bool = False):
        self.spark = spark
        self.folder = folder
        self.schemas = (WAREHOUSE_SCHEMAS if typed else RAW_SCHEMAS) | PEOPLE_SCHEMAS
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name, self.schemas.get(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.schemas:
            raise AttributeError(name)
        return self.table(name)

    def tables(self, names=RAW_TABLES) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}
