"""Explicit schemas for the input tables. Readers never use schema inference."""

TABLE_SCHEMAS = {
    "products": """
        product_id bigint, product_name string, price decimal(18,2), stock bigint, tag_list array<string>""",
    "order_headers": """
        order_id bigint, customer_id bigint, currency string, order_status string, created_at timestamp,
        submitted_at timestamp, row_version bigint""",
    "order_lines": """
        line_id bigint, order_id bigint, product_id bigint, quantity int, unit_amount decimal(18,2),
        unit_currency string""",
    "order_commands": """
        command_id bigint, order_id bigint, kind string, issued_at timestamp, expected_version bigint,
        customer_id bigint, line_id bigint, product_id bigint, quantity int, amount decimal(18,4), currency string""",
    "order_events": """
        delivery_id bigint, event_id string, event_type string, order_id bigint, customer_id bigint,
        occurred_at timestamp, received_at timestamp, published_at timestamp, quantity_delta int,
        total struct<amount: decimal(18,2), currency: string>, flags bigint, schema_version int, payload string""",
    "entity_nodes": """
        graph_id bigint, node_no bigint, is_root boolean, caller_id bigint, is_committed boolean,
        entity_type string, entity_key bigint, is_new boolean, is_changed boolean, is_deleted boolean,
        order_id bigint, product_id bigint, quantity int, unit_amount decimal(18,2), unit_currency string,
        links array<struct<node_no: bigint, navigation: string>>""",
    "school_classes": "cid bigint, cname string",
    "students": """
        entry_id bigint, sid bigint, sname string, sage int, gender string, cid bigint, birth timestamp_ntz""",
    "api_requests": """
        request_id bigint, received_at timestamp, tenant_id bigint, http_method string, request_url string,
        product_id bigint, args struct<buyer: string, color: string, quantity: int>, body string,
        body_digest string, token_expires_at timestamp, sender string, seq_no bigint, nonce string,
        sent_at timestamp, auth_tag binary, outcome string""",
    "chart_versions": "package_id bigint, chart string, chart_version string, default_values string",
    "release_actions": """
        action_id bigint, namespace_name string, release_name string, kind string, acted_at timestamp,
        chart string, chart_version string, target_revision int, reuse_values boolean, parent_values string,
        value_files array<string>, overrides string, name_override string, fullname_override string,
        dependencies array<struct<
            chart: string, version_range: string, is_enabled: boolean, locked_version: string>>""",
    "release_subcharts": """
        subchart_id bigint, action_id bigint, chart string, chart_version string, alias_name string,
        condition_path string, tag_list array<string>""",
    "release_values": "layer_id bigint, action_id bigint, layer_values string",
    "site_files": "file_id bigint, site string, snapshot_no bigint, file_path string, body string",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}
