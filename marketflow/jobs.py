"""Registry of jobs runnable by name. Each job takes a SparkSession and a data directory."""

from marketflow.governance import export, views
from marketflow.learning import anomalies, outcomes, segments
from marketflow.learning import categories as category_model
from marketflow.loads import page_audits, store
from marketflow.maintenance import backup, imports, install, log_upkeep
from marketflow.maintenance import lake as lake_upkeep
from marketflow.plans import (
    categories,
    changes,
    estimates,
    listings,
    monitoring,
    series_links,
    settlement,
    timelines,
)
from marketflow.quality import audits, suites
from marketflow.semantic import requests, verified
from marketflow.streaming import connector, direct, monitors, producer, replay
from marketflow.streaming import keyed as keyed_streams

_JOBS = (
    store.ingest_keyed_store,
    store.ingest_series_upsert,
    store.ingest_markets_upsert,
    store.ingest_trades_insert_new,
    store.ingest_category_tags,
    store.ingest_sports_filters,
    direct.direct_stream_to_lake,
    direct.direct_series_append,
    direct.direct_markets_append,
    direct.direct_trades_append,
    producer.publish_topic_records,
    connector.route_topics_to_lake,
    connector.pages_through_topics_to_lake,
    connector.topic_series_to_lake,
    connector.topic_markets_to_lake,
    connector.topic_trades_to_lake,
    connector.topic_lookups_to_lake,
    connector.topic_dead_letters,
    replay.replay_dead_letters,
    monitoring.topic_status,
    monitoring.store_row_counts,
    monitoring.store_freshness,
    monitoring.lake_status,
    monitoring.recent_runs,
    monitoring.run_history,
    monitoring.run_report,
    monitoring.ingestion_outages,
    page_audits.read_api_pages,
    page_audits.broken_pulls,
    page_audits.store_constraint_rejects,
    page_audits.follow_cursor_chains,
    suites.store_test_suite,
    suites.store_deep_validation,
    suites.lake_test_suite,
    suites.direct_stream_test_suite,
    suites.lake_validation,
    suites.validate_loaded_lake,
    install.install_tables,
    backup.backup_store,
    backup.restore_drill,
    log_upkeep.stop_running_loads,
    log_upkeep.clean_run_log,
    listings.top_active_markets,
    listings.latest_trades_listing,
    listings.series_listing,
    listings.market_status_distribution,
    listings.volume_by_taker_side,
    listings.series_by_category,
    verified.top_markets_by_volume,
    verified.recent_trades,
    verified.trades_today,
    verified.volume_by_category,
    verified.spread_analysis,
    views.masked_markets_by_role,
    views.masked_trades_by_role,
    views.masked_market_preview,
    views.masking_policy_references,
    views.masked_category_metrics,
    requests.semantic_market_metrics,
    requests.semantic_trade_metrics,
    requests.semantic_cross_table_metrics,
    requests.semantic_fact_rows,
    requests.semantic_synonym_request,
    requests.describe_semantic_model,
    lake_upkeep.latest_market_state,
    lake_upkeep.compact_lake_trades,
    lake_upkeep.backfill_market_strikes,
    lake_upkeep.merge_lake_markets_into_store,
    audits.lake_duplicate_keys,
    audits.orphan_trade_tickers,
    audits.trade_price_violations,
    audits.unmapped_source_fields,
    audits.reconcile_trades,
    audits.trade_capture_gaps,
    timelines.market_status_history,
    timelines.trades_with_quotes,
    timelines.hourly_candles,
    timelines.rolling_volume_24h,
    categories.top_markets_per_category,
    categories.volume_by_tag,
    categories.series_source_groups,
    settlement.taker_settlement_profit,
    settlement.price_calibration,
    keyed_streams.stream_trades_insert_new,
    keyed_streams.stream_markets_upsert,
    keyed_streams.stream_series_upsert,
    monitors.stream_category_windows,
    monitors.stream_price_jumps,
    monitors.stream_quality_monitor,
    estimates.approx_daily_distincts,
    estimates.approx_ingest_lag_quantiles,
    estimates.approx_busiest_markets,
    outcomes.predict_market_result,
    category_model.predict_series_category,
    segments.cluster_markets_by_activity,
    anomalies.detect_unusual_trading,
    direct.load_and_validate_lake,
    connector.connector_progress,
    export.export_masked_lake,
    imports.import_store_tables,
    changes.lake_change_feed,
    series_links.link_markets_to_series,
)

JOBS = {job.__name__: job for job in _JOBS}
