"""Staging views that rename raw columns to business names and convert cents to dollars."""

from martwright.plans.models import ViewModel

STG_CUSTOMERS = ViewModel(
    target="staging.stg_customers",
    source="raw.raw_customers",
    columns=("id AS customer_id", "first_name", "last_name"),
)

STG_ORDERS = ViewModel(
    target="staging.stg_orders",
    source="raw.raw_orders",
    columns=("id AS order_id", "user_id AS customer_id", "order_date", "status"),
)

# Multiplying by a decimal literal is exact; dividing by 100 would give a floating-point number.
STG_PAYMENTS = ViewModel(
    target="staging.stg_payments",
    source="raw.raw_payments",
    columns=(
        "id AS payment_id",
        "order_id",
        "payment_method",
        "amount * 0.01 AS amount",
    ),
)
