"""Column expressions shared by the operators; all are Spark built-ins."""

from salesledger.functions.columns import (
    address_number,
    address_street,
    days_before,
    full_name,
    month_key,
    month_key_label,
    month_label,
    padded,
    rounded_ratio,
    salutation,
    whole_amount,
)

__all__ = [
    "address_number",
    "address_street",
    "days_before",
    "full_name",
    "month_key",
    "month_key_label",
    "month_label",
    "padded",
    "rounded_ratio",
    "salutation",
    "whole_amount",
]
