"""Table schemas, and the primary and foreign keys of the shop tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class ShopTable:
    """Definition of a shop table. The first column is the primary key.

    A foreign key has the same name as its parent's primary key. ``defaults`` holds values for the
    trailing columns that a file may omit; a default never replaces a null.
    """

    entity: str
    schema: StructType
    parents: tuple["ShopTable", ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"shop_{self.entity}"

    @property
    def file_name(self) -> str:
        return f"{self.entity}.csv"

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def required_columns(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.defaults]


CUSTOMERS = ShopTable(
    "customers",
    schema_of(
        customer_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        signup_date=DATE,
        country=TEXT,
        marketing_opt_in=BOOLEAN,
    ),
)
PRODUCTS = ShopTable(
    "products",
    schema_of(
        product_id=BIGINT,
        product_name=TEXT,
        category=TEXT,
        unit_price=PRICE,
        active=BOOLEAN,
    ),
    defaults={"active": True},
)
ORDERS = ShopTable(
    "orders",
    schema_of(
        order_id=BIGINT,
        customer_id=BIGINT,
        order_date=TIME,
        status=TEXT,
        order_total=AMOUNT,
    ),
    parents=(CUSTOMERS,),
)
ORDER_ITEMS = ShopTable(
    "order_items",
    schema_of(
        order_item_id=BIGINT,
        order_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
        unit_price=PRICE,
    ),
    parents=(ORDERS, PRODUCTS),
)
# Listed in load order: parent tables before child tables.
SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

FEATURES = {
    "total_orders": DOUBLE,
    "country_encoded": INT,
    "signup_year": INT,
    "signup_month": INT,
    "marketing_opt_in": BOOLEAN,
}
MODEL_INPUT = schema_of(feature=TEXT, center=DOUBLE, spread=DOUBLE, weight=DOUBLE)
TREE_NODE = schema_of(
    tree_no=INT,
    node_no=INT,
    feature=TEXT,
    threshold=DOUBLE,
    left_node=INT,
    right_node=INT,
    churn_share=DOUBLE,
)
MODEL_BODY = {
    "model_kind": TEXT,
    "inputs": ArrayType(MODEL_INPUT),
    "intercept": DOUBLE,
    "nodes": ArrayType(TREE_NODE),
}

SCHEMAS = {
    **{table.name: table.schema for table in SHOP_TABLES},
    "csv_lines": schema_of(
        line_id=BIGINT,
        delivery_id=BIGINT,
        file_name=TEXT,
        line_no=BIGINT,
        line_text=TEXT,
    ),
    "export_blocks": schema_of(
        block_id=BIGINT,
        export_id=BIGINT,
        file_name=TEXT,
        block_no=BIGINT,
        block_text=TEXT,
    ),
    "customer_history": schema_of(
        row_id=BIGINT,
        customer_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        signup_date=TEXT,
        country=TEXT,
        marketing_opt_in=BOOLEAN,
        total_orders=BIGINT,
        avg_order_value=DOUBLE,
        days_since_last_order=INT,
        churned=INT,
    ),
    "feature_store": schema_of(
        customer_id=BIGINT,
        marketing_opt_in=BOOLEAN,
        total_orders=DOUBLE,
        churned=INT,
        signup_year=INT,
        signup_month=INT,
        country_encoded=INT,
    ),
    "prediction_requests": schema_of(
        request_id=BIGINT, requested_at=TIME, payload=TEXT
    ),
    "prediction_log": schema_of(
        log_id=BIGINT,
        logged_at=TIME,
        customer_id=BIGINT,
        model_version=BIGINT,
        **FEATURES,
        churn_risk=INT,
        probability=DOUBLE,
    ),
    "model_runs": schema_of(
        run_id=BIGINT,
        training_id=BIGINT,
        experiment=TEXT,
        run_name=TEXT,
        started_at=TIME,
        params=ArrayType(schema_of(param=TEXT, setting=TEXT)),
        accuracy=DOUBLE,
    ),
    "model_versions": schema_of(model_version=BIGINT, model_alias=TEXT, **MODEL_BODY),
}
