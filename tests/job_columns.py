"""Expected job output schemas, keyed by SQL statement name. Consumers rely on the column names, order and types."""

COLUMNS_BY_STATEMENT = {
    "core_table_sizes": "table_name string, row_count bigint, key_count bigint, null_cells bigint",
    "fact_after_snapshots": """sales_key string, customer_key string, transaction_id bigint, product_key string,
        channel_key bigint, bought_date_key int, geography_key bigint, sales_agent_key bigint, total_amount double,
        qty int, commissionpct double, commissionpaid double, product_price double""",
    "fact_after_three_loads": """sales_key string, customer_key string, transaction_id bigint, product_key string,
        channel_key bigint, bought_date_key int, geography_key bigint, sales_agent_key bigint, total_amount double,
        qty int, commissionpct double, commissionpaid double, product_price double""",
    "full_refresh_effect": "sales_key string, change string, rows_before bigint, rows_after bigint",
    "dimension_use_by_run": """run_number int, dimension_name string, member_count bigint, members_used bigint,
        matched_rows bigint, unmatched_rows bigint, matched_revenue decimal(38,3)""",
    "data_test_failures": "table_name string, column_name string, test_name string, failures bigint, passed boolean",
    "raw_direct_sales": """transaction_id bigint, customer_id bigint, product_id string, amount double, qty int,
        channel_id bigint, bought_date string, loaded_timestamp timestamp""",
    "raw_type1_sales": """transaction_id bigint, reseller_id bigint, product_name string, quantity bigint,
        total_amount double, sales_channel string, customer_first_name string, customer_last_name string,
        customer_email string, customer_phone string, customer_address string, customer_city string,
        customer_country string, customer_postal_code string, series_city string, created_date string,
        loaded_timestamp timestamp""",
    "raw_type2_sales": """transaction_id bigint, reseller_id bigint, product_name string, quantity bigint,
        total_amount double, sales_channel string, customer_first_name string, customer_last_name string,
        customer_email string, customer_phone string, customer_address string, customer_city string,
        customer_country string, customer_postal_code string, series_city string, created_date string,
        loaded_timestamp timestamp""",
    "raw_customers": """customer_id bigint, first_name string, last_name string, email string, phone_number string,
        address string, city string, country string, postal_code string, loaded_timestamp timestamp""",
    "geography_dimension": "geography_key bigint, city_name string, country_name string, region_name string",
    "channel_dimension": "channel_key bigint, original_channel_id bigint, channel_name string",
    "product_dimension": """product_key string, original_product_id string, product_name string, geography_key bigint,
        product_price double""",
    "agent_dimension": """sales_agent_key bigint, original_reseller_id bigint, reseller_name string,
        commission_pct double""",
    "customer_dimension": """customer_key string, original_customer_id bigint, customer_first_name string,
        customer_last_name string, customer_email string, customer_phone string, customer_address string,
        customer_city string, customer_country string, customer_postal_code string, sales_agent_key bigint""",
    "customers_after_erasure": """customer_key string, original_customer_id bigint, customer_first_name string,
        customer_last_name string, customer_email string, customer_phone string, customer_address string,
        customer_city string, customer_country string, customer_postal_code string, sales_agent_key bigint,
        erased boolean, raw_rows_erased bigint""",
    "staged_direct_sales": """customer_key string, transaction_id bigint, product_key string, channel_key bigint,
        reseller_id bigint, bought_date_key int, total_amount double, qty int, product_price double,
        geography_key bigint, commissionpaid decimal(18,3), commissionpct decimal(18,3), loaded_timestamp timestamp""",
    "staged_type1_sales": """customer_key string, transaction_id bigint, product_key string, channel_key bigint,
        reseller_id bigint, bought_date_key int, total_amount decimal(18,3), quantity int, product_price decimal(18,3),
        geography_key bigint, commissionpaid double, commissionpct double, loaded_timestamp timestamp""",
    "staged_type2_sales": """customer_key string, transaction_id bigint, product_name string, product_key string,
        channel_key bigint, reseller_id bigint, bought_date_key int, total_amount decimal(18,3), quantity int,
        product_price decimal(18,3), geography_key bigint, commissionpaid double, commissionpct double,
        loaded_timestamp timestamp, created_date string""",
    "staged_sales": """customer_key string, transaction_id bigint, product_key string, channel_key bigint,
        reseller_id bigint, bought_date_key int, total_amount double, qty int, product_price double,
        geography_key bigint, commissionpaid double, commissionpct double, loaded_timestamp timestamp""",
    "fact_rows": """sales_key string, customer_key string, transaction_id bigint, product_key string,
        channel_key bigint, bought_date_key int, geography_key bigint, sales_agent_key bigint, total_amount double,
        qty int, commissionpct double, commissionpaid double, product_price double""",
    "archive_log": """feed string, run_number int, mark_before timestamp, rows_loaded bigint, mark_after timestamp,
        rows_stored bigint""",
    "contacts_after_upsert": "customer_id bigint, email string, last_name string, city string, delivered_at timestamp",
    "overwritten_sales": """feed string, agent_id bigint, sale_count bigint, kept_sales bigint, lost_sales bigint,
        lost_revenue decimal(38,3)""",
    "delivery_change_log": """feed string, delivered_at timestamp, row_count bigint, copy_rows bigint, inserted bigint,
        changed bigint, unchanged bigint""",
    "month_moves": "bought_month int, sale_count bigint, revenue decimal(38,3), moved_in bigint, moved_out bigint",
    "validated_fact": """sales_key string, customer_key string, transaction_id bigint, product_key string,
        channel_key bigint, bought_date_key int, geography_key bigint, sales_agent_key bigint, total_amount double,
        qty int, commissionpct double, commissionpaid double, product_price double""",
    "quarantined_sales": """feed string, agent_id bigint, transaction_id bigint, reasons string, date_text string,
        delivered_at timestamp""",
    "grain_violations": """sales_key string, row_count bigint, sale_count bigint, product_count bigint,
        channel_count bigint""",
    "missing_fact_values": """sales_key string, sales_agent_key bigint, transaction_id bigint, missing string,
        missing_count int""",
    "misplaced_commissions": """sales_key string, customer_key string, transaction_id bigint, product_key string,
        channel_key bigint, bought_date_key int, geography_key bigint, sales_agent_key bigint, total_amount double,
        qty int, commissionpct double, commissionpaid double, product_price double""",
    "non_positive_amounts": """sales_key string, customer_key string, transaction_id bigint, product_key string,
        channel_key bigint, bought_date_key int, geography_key bigint, sales_agent_key bigint, total_amount double,
        qty int, commissionpct double, commissionpaid double, product_price double""",
    "bad_dimension_values": """table_name string, test_name string, member_key string, text_value string,
        number_value double""",
    "broken_relationships": "relation string, missing_value string, row_count bigint, revenue decimal(38,3)",
    "ambiguous_names": "lookup_name string, name string, member_count bigint, affected bigint, surplus_rows bigint",
    "feed_reconciliation": """feed string, agent_id bigint, delivered_rows bigint, superseded_rows bigint,
        copy_rows bigint, sale_count bigint, fanout_rows bigint, fact_rows bigint, sale_revenue decimal(38,3),
        fact_revenue decimal(38,3)""",
    "delivery_lags": """feed string, agent_id bigint, sale_count bigint, median_lag int, p95_lag int, late_sales bigint,
        last_delivery timestamp, longest_gap_hours bigint""",
    "late_members": """feed string, agent_id bigint, transaction_id bigint, dimension_name string, member_id string,
        known_at timestamp, wait_hours bigint""",
    "inferred_customers": """customer_key string, original_customer_id bigint, sales_agent_key bigint,
        sale_count bigint, revenue decimal(38,3), first_seen timestamp""",
    "months_after_backfill": "bought_month int, sale_count bigint, revenue decimal(38,3), restated_sales bigint",
    "sales_changes": """feed string, agent_id bigint, transaction_id bigint, change string, changed_fields string,
        old_date date, new_date date, old_qty int, new_qty int, old_amount decimal(18,3), new_amount decimal(18,3)""",
    "revenue_restatement": """feed string, bought_month int, reported_sales bigint, current_sales bigint,
        reported_revenue decimal(38,3), current_revenue decimal(38,3), restated_by decimal(38,3)""",
    "product_history": """product_id string, version int, name string, city string, price double, valid_from timestamp,
        valid_to timestamp, is_current boolean""",
    "customer_history": """customer_id bigint, version int, first_name string, last_name string, email string,
        phone_number string, address string, city string, country string, postal_code string, valid_from timestamp,
        valid_to timestamp, is_current boolean""",
    "sales_at_list_price": """feed string, agent_id bigint, transaction_id bigint, product_id string,
        list_price decimal(18,3), current_price decimal(18,3), discount decimal(38,3)""",
    "commission_restatement": """reseller_id bigint, bought_month int, sale_count bigint, unrated_sales bigint,
        commission_current double, commission_in_force double""",
    "wide_sales": """feed string, agent_id bigint, transaction_id bigint, reseller_name string, channel_name string,
        product_name string, city_name string, country_name string, region_name string, customer_last_name string,
        customer_country string, date_value date, week_key bigint, day_name string, qty int, amount decimal(18,3)""",
    "sales_cube": """level int, quarter_key int, agent_id bigint, channel_name string, sale_count bigint, units bigint,
        revenue decimal(38,3), buyers bigint""",
    "geography_rollup": """level int, region_name string, country_name string, geography_key bigint, sale_count bigint,
        units bigint, revenue decimal(38,3), share_of_parent double""",
    "commission_statements": """reseller_id bigint, bought_month int, reseller_name string, commission_pct double,
        sale_count bigint, gross decimal(38,3), refunds decimal(38,3), revenue decimal(38,3), commission_due double,
        commission_ytd double""",
    "top_products_per_country": """year_key int, country_name string, rank int, product_id string, product_name string,
        revenue decimal(38,3), units bigint""",
    "daily_sales": """agent_id bigint, date_value date, sale_count bigint, revenue decimal(38,3),
        revenue_7d decimal(38,3), revenue_qtd decimal(38,3)""",
    "weekly_year_over_year": """week_key bigint, channel_name string, first_day_of_week date, sale_count bigint,
        revenue decimal(38,3), prior_revenue decimal(38,3), ratio double""",
    "channel_mix": """feed string, bought_month int, in_store decimal(38,3), web decimal(38,3),
        mobile_app decimal(38,3), other decimal(38,3), online_share double""",
    "abc_classes": """product_id string, sale_count bigint, revenue decimal(38,3), rank bigint, cumulative_share double,
        abc_class string""",
    "price_change_effect": """product_id string, changed_at timestamp, old_price decimal(18,3), new_price decimal(18,3),
        units_before bigint, units_after bigint, revenue_before decimal(38,3), revenue_after decimal(38,3)""",
    "daily_anomalies": "feed string, date_value date, sale_count bigint, baseline double, kind string",
    "lifetime_summary": """agent_id bigint, buyer string, sale_count bigint, units bigint, revenue decimal(38,3),
        first_date date, last_date date, active_days bigint, longest_gap_days int, main_channel string""",
    "rfm_scores": """agent_id bigint, buyer string, recency_days int, frequency bigint, revenue decimal(38,3),
        r_score int, f_score int, m_score int""",
    "cohort_retention": """route string, cohort_month int, months_since int, active_buyers bigint, cohort_size bigint,
        retention double, revenue decimal(38,3)""",
    "agent_overlap": """agent_a bigint, agent_b bigint, emails_a bigint, emails_b bigint, shared_emails bigint,
        jaccard double""",
    "products_bought_next": "product_id string, rank int, next_product_id string, buyers bigint",
    "ingested_sales": """feed string, agent_id bigint, transaction_id bigint, buyer string, product string,
        channel string, qty bigint, amount double, date_text string, loaded_timestamp timestamp""",
    "live_fact": """feed string, agent_id bigint, transaction_id bigint, product_key string, geography_key bigint,
        channel_key bigint, bought_date_key int, qty int, amount decimal(18,3), commissionpaid double,
        loaded_timestamp timestamp""",
    "changed_sales": """transaction_id bigint, version int, customer_id bigint, product_id string, amount double,
        qty bigint, channel_id bigint, bought_date string, delivered_at timestamp""",
    "daily_revenue": "agent_id bigint, bought_date date, sale_count bigint, units bigint, revenue decimal(38,3)",
    "reseller_customers": """customer_key string, customer_first_name string, customer_last_name string,
        customer_email string, customer_phone string, customer_address string, customer_city string,
        customer_country string, customer_postal_code string, sales_agent_key bigint, first_seen timestamp,
        last_seen timestamp""",
    "delivery_quality": """feed string, period_start timestamp, row_count bigint, bad_dates bigint, bad_amounts bigint,
        bad_rows bigint, late_rows bigint, alert boolean""",
    "held_sales": """transaction_id bigint, delivered_at timestamp, customer_id bigint, status string,
        known_at timestamp""",
    "audit_sample": """feed string, agent_id bigint, transaction_id bigint, quarter_key int, amount decimal(18,3),
        stratum_size bigint, weight double""",
}
