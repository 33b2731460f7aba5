SELECT tenant_id, observation_date, * EXCLUDE (tenant_id, observation_date)
FROM telemetry_daily
QUALIFY row_number() OVER (
    PARTITION BY tenant_id, observation_date
    ORDER BY loaded_at DESC, bot_txn DESC, waf DESC, endpoints DESC, http_lb DESC, dns_zones DESC,
        tcp_lb DESC, sites DESC, account_id DESC, current_flag DESC
) = 1
