"""Job registry. Each job takes a SparkSession and a staging directory and returns a DataFrame."""

from __future__ import annotations

from marketmart.analyses import (
    estimates,
    home_areas,
    market,
    profiles,
    symbols,
    unemployment,
    volatility,
)
from marketmart.models import (
    high_impact,
    risk_clusters,
    sector_classifier,
    unemployment_forecast,
    volume_response,
)
from marketmart.plans import (
    build,
    companies,
    delivery,
    event_versions,
    events,
    exchanges,
    headquarters,
    hierarchy,
    ingest,
    labor,
    price_updates,
    prices,
    refresh,
    risk,
    sectors,
    stock_fact,
    stored_reports,
    unemployment_fact,
)
from marketmart.quality import audits, checks, stored_audit
from marketmart.streaming import changes, deliveries

_ENTRY_POINTS = (
    # Warehouse loads and maintenance
    build.warehouse_full_build,
    refresh.warehouse_incremental_refresh,
    delivery.fact_stock_post_delivery,
    delivery.event_post_delivery,
    delivery.company_post_delivery,
    delivery.labor_post_delivery,
    ingest.ingest_company_files,
    ingest.ingest_price_files,
    ingest.ingest_labor_files,
    ingest.ingest_file_report,
    ingest.ingest_rejection_reasons,
    companies.dim_company_load,
    companies.company_append_listings,
    companies.company_headquarters_scd1,
    companies.company_mark_traded,
    companies.company_manual_edit,
    hierarchy.dim_sector_load,
    hierarchy.dim_industry_load,
    hierarchy.hierarchy_insert_if_absent,
    hierarchy.company_industry_link,
    sectors.dim_economic_sector_load,
    sectors.sector_aggregates_view,
    exchanges.dim_exchange_load,
    exchanges.exchange_insert_if_absent,
    labor.dim_location_load,
    labor.dim_state_labor_load,
    risk.dim_risk_load,
    events.dim_event_load,
    events.event_manual_revision,
    event_versions.event_scd2_apply_batch,
    event_versions.event_scd2_history,
    event_versions.event_as_of_snapshot,
    headquarters.company_headquarters_history,
    prices.price_latest_version,
    stock_fact.fact_stock_load,
    price_updates.fact_stock_incremental_append,
    price_updates.price_dimensions_refresh,
    price_updates.fact_stock_apply_corrections,
    stock_fact.fact_stock_volume_backfill,
    unemployment_fact.fact_company_unemployment_load,
    unemployment_fact.fact_company_unemployment_all_months,
    unemployment_fact.fact_unemployment_self_append,
    # Data quality
    checks.check_unique_keys,
    checks.check_column_constraints,
    checks.check_foreign_keys,
    checks.fact_stock_reconciliation,
    audits.audit_linked_sample,
    audits.audit_link_counts,
    audits.audit_unlinked_companies,
    audits.audit_unmatched_industries,
    stored_audit.warehouse_stored_audit,
    # Reports
    stored_reports.warehouse_stored_reports,
    headquarters.sector_unemployment_as_of,
    profiles.sector_industry_summary,
    profiles.sector_market_cap_extremes,
    profiles.top_companies_per_sector,
    profiles.top_revenue_growth,
    profiles.company_identity_groups,
    market.peak_trading_volume,
    market.trading_calendar_activity,
    market.sector_monthly_performance,
    market.event_impact_by_sector_quarter,
    market.hierarchy_volume_rollup,
    market.daily_top_movers,
    symbols.vwap_by_symbol,
    symbols.price_volume_relationship,
    symbols.price_calendar_gaps,
    symbols.rolling_vwap_volatility,
    symbols.volume_spike_days,
    volatility.exchange_risk_exposure,
    volatility.risk_level_yearly_transitions,
    volatility.risk_volatility_clipped,
    home_areas.fact_unemployment_ranking,
    home_areas.growth_by_unemployment_bucket,
    home_areas.sector_unemployment_extremes,
    home_areas.growth_unemployment_correlation,
    home_areas.event_local_unemployment,
    unemployment.area_unemployment_trend,
    unemployment.market_vs_unemployment_monthly,
    unemployment.sector_unemployment_lag_correlation,
    estimates.approx_sector_median_cap,
    estimates.approx_price_move_quantiles,
    estimates.approx_active_symbols,
    estimates.approx_heavy_symbols,
    # Streaming
    deliveries.stream_price_events,
    deliveries.stream_fact_stock_append,
    deliveries.stream_price_dedup,
    deliveries.stream_symbol_measures,
    deliveries.stream_monthly_volume,
    changes.stream_headquarters_scd1,
    changes.stream_event_scd2,
    # Models
    risk_clusters.symbol_risk_clusters,
    volume_response.price_move_volume_model,
    high_impact.high_impact_event_classifier,
    unemployment_forecast.unemployment_forecast_model,
    sector_classifier.sector_from_summary_classifier,
)

JOBS = {job.__name__: job for job in _ENTRY_POINTS}
