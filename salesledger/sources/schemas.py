"""Declared schemas of the input tables.

Columns are matched by name and type when a table is read; a file whose
schema differs from the declaration is rejected rather than coerced.
Timestamps carry no time zone (``timestamp_ntz``) and money is
``decimal(19,4)``; tax rates are percentages as ``decimal(10,4)``.
"""

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Type names as they appear in the column lists below.
_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(10,4)": DecimalType(10, 4),
    "decimal(19,4)": DecimalType(19, 4),
    "decimal(38,3)": DecimalType(38, 3),
    "decimal(38,4)": DecimalType(38, 4),
}


def schema_of(columns: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` using the types above; all fields nullable.

    It needs no Spark session, so schemas can be module constants.
    """
    fields = []
    for item in re.split(r",(?![^()]*\))", columns):
        name, dtype = item.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[dtype.strip()], True))
    return StructType(fields)

_DDL = {
    "countryregion": "country_region_code string, name string, modified_date timestamp_ntz",
    "stateprovince": (
        "state_province_id bigint, state_province_code string, country_region_code string, "
        "is_only_state_province_flag boolean, name string, territory_id bigint, "
        "modified_date timestamp_ntz"
    ),
    "salesterritory": (
        "territory_id bigint, name string, country_region_code string, territory_group string, "
        "modified_date timestamp_ntz"
    ),
    "salestaxrate": (
        "sales_tax_rate_id bigint, state_province_id bigint, tax_type int, tax_rate decimal(10,4), "
        "name string, modified_date timestamp_ntz"
    ),
    "customer_account": (
        "customer_id bigint, territory_id bigint, account_number string, customer_type string, "
        "modified_date timestamp_ntz"
    ),
    "individual": "customer_id bigint, contact_id bigint, demographics string, modified_date timestamp_ntz",
    "contact": (
        "contact_id bigint, name_style boolean, title string, first_name string, middle_name string, "
        "last_name string, suffix string, email_address string, email_promotion int, phone string, "
        "modified_date timestamp_ntz"
    ),
    "customeraddress": (
        "customer_id bigint, address_id bigint, address_type string, modified_date timestamp_ntz"
    ),
    "address": (
        "address_id bigint, address_line1 string, address_line2 string, city string, "
        "state_province_id bigint, postal_code string, modified_date timestamp_ntz"
    ),
    "salesorderheader": (
        "sales_order_id bigint, revision_number int, order_date timestamp_ntz, status int, "
        "online_order_flag boolean, customer_id bigint, sales_person_id bigint, territory_id bigint, "
        "sub_total decimal(19,4), tax_amt decimal(19,4), freight decimal(19,4), "
        "total_due decimal(19,4), comment string, modified_date timestamp_ntz"
    ),
    "salesorderdetail": (
        "sales_order_detail_id bigint, sales_order_id bigint, product_id bigint, order_qty int, "
        "line_total decimal(19,4)"
    ),
    "product": (
        "product_id bigint, product_number string, name string, category string, subcategory string, "
        "list_price decimal(19,4), modified_date timestamp_ntz"
    ),
    "productcosthistory": (
        "product_cost_id bigint, product_id bigint, start_date timestamp_ntz, standard_cost decimal(19,4)"
    ),
}

SCHEMAS: dict[str, StructType] = {name: schema_of(ddl) for name, ddl in _DDL.items()}

TABLE_NAMES: tuple[str, ...] = tuple(_DDL)

# The nine customer and geography tables.
REFERENCE_TABLE_NAMES: tuple[str, ...] = TABLE_NAMES[: TABLE_NAMES.index("salesorderheader")]

ORDER_COLUMNS: tuple[str, ...] = tuple(SCHEMAS["salesorderheader"].fieldNames())
