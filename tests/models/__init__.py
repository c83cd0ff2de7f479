"""Sequential Python reference models for jobs whose results cannot be expressed in SQL. Each yields the expected rows."""

from tests.models import events, orders, payloads, releases, sites

MODELS = {
    model.__name__: model
    for model in (
        *(orders.process_order_commands, orders.run_order_flow, orders.apply_versioned),
        *(
            orders.retry_conflicts,
            orders.reserve_stock,
            orders.hold_stock,
            orders.fulfil_orders,
        ),
        *(events.recover_sagas, releases.configure_dependencies),
        *(
            payloads.upcast_events,
            payloads.parse_json_strict,
            payloads.merge_tags,
            payloads.profile_event_schemas,
        ),
        *(payloads.sign_records, payloads.verify_records, payloads.reject_replays),
        *(
            releases.deploy_releases,
            releases.revision_history,
            releases.merge_layers,
            releases.validate_documents,
        ),
        *(releases.diff_revisions, releases.lock_dependencies, releases.match_versions),
        *(
            sites.rewrite_source_links,
            sites.publish_site_pages,
            sites.broken_links,
            sites.reachable_pages,
        ),
        *(sites.extract_code, sites.extract_math, sites.split_sections),
        *(sites.build_search_index, sites.search_documents, sites.search_stored_index),
    )
}
