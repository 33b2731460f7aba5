"""Declared schemas of the twelve source tables.

The only primary keys are the first columns of ``accounts``, ``sales_users``, ``products``,
``opportunities``, ``opportunity_lines``, ``support_cases`` and ``call_files``. The other tables may
contain duplicate rows, and any foreign key may be null or unmatched.
"""

from functools import cache

from pyspark.sql.types import StructType

SCHEMAS = {
    "accounts": """
        account_id bigint, account_name string, parent_account_id bigint, industry string,
        region string, city string, annual_revenue decimal(18,2), employee_count bigint,
        territory string, district string, ae_user_id string, se_user_id string,
        sdr_user_id string, csm_user_id string
    """,
    "sales_users": """
        user_id string, full_name string, email string, role_name string, territory string,
        region string
    """,
    "products": """
        sku string, product_name string, brand string, family string, line_type string,
        platform_code string, status string, list_price decimal(18,2)
    """,
    "opportunities": """
        opportunity_id bigint, account_id bigint, opportunity_name string, deal_type string,
        stage string, is_won boolean, is_closed boolean, created_at timestamp_ntz,
        close_date date, competitor string, loss_reason string, amount decimal(18,2),
        arr decimal(18,2), booking decimal(18,2), term_months bigint
    """,
    "opportunity_lines": """
        line_id bigint, opportunity_id bigint, account_id bigint, sku string, quantity double,
        total_price decimal(18,2)
    """,
    "support_cases": """
        case_id bigint, case_num string, account_id bigint, title string, status string,
        priority string, initial_priority string, case_type string, product_name string,
        sku string, area string, sub_area string, service_level string, created_at timestamp_ntz,
        opened_at timestamp_ntz, first_response_at timestamp_ntz, resolved_at timestamp_ntz,
        closed_at timestamp_ntz
    """,
    "install_base": """
        serial_num string, account_id bigint, sku string, family string, platform_code string,
        platform string, software_version string, shipped_at timestamp_ntz,
        service_end_at timestamp_ntz
    """,
    "tenant_subscriptions": """
        tenant_id string, account_id bigint, subscription_num string, order_type string,
        received_flag string, sku string, utilization_pct decimal(18,2),
        consumption_pattern string
    """,
    "telemetry_daily": """
        tenant_id string, account_id bigint, observation_date date, current_flag string,
        bot_txn bigint, waf bigint, endpoints bigint, http_lb bigint, dns_zones bigint,
        tcp_lb bigint, sites bigint, loaded_at timestamp_ntz
    """,
    "usage_monthly": """
        tenant_id string, account_id bigint, month_start date, sku string, feature string,
        entitled_qty decimal(18,2), used_qty decimal(18,2), months_left bigint
    """,
    "bot_traffic": """
        tenant_id string, event_date date, transaction_type string, client_type string,
        action_type string, traffic_type string, txn_count bigint, loaded_at timestamp_ntz
    """,
    "call_files": "file_path string, modified_at timestamp_ntz, content string",
}

TABLE_NAMES = tuple(SCHEMAS)

# Preferred partition column for each time-series table.
DATE_COLUMNS = {
    "telemetry_daily": "observation_date",
    "usage_monthly": "month_start",
    "bot_traffic": "event_date",
}


@cache
def column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return StructType.fromDDL(SCHEMAS[table]).names
