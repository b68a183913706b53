"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each query's SQL is assembled from the shared ``observations`` CTE chain
(raw tables to cleaned observations), optional shared CTEs, and the query's
own final SELECT, each kept in its own ``.sql`` file in this folder.  The
views ``price_sheets``, ``price_lines`` and ``saved_selections`` must exist.
Tests run these against the same tables and compare with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

_BASE = ("observations",)
_WEEKLY = _BASE + ("weekly_cte",)

_PARTS = {
    "clean_price_sheets": _BASE,
    "filter_observations": _BASE,
    "latest_observation_date": _BASE,
    "date_coverage": _BASE,
    "price_summary": _BASE,
    "region_means": _BASE,
    "region_extremes": _BASE,
    "dashboard_filter_options": _BASE,
    "trailing_window_counts": _BASE,
    "baseline_scope": _BASE,
    "weekly_means": _WEEKLY,
    "region_price_rank_by_week": _WEEKLY,
    "weekly_coverage_gaps": _WEEKLY,
    "direction_history": _WEEKLY,
    "recent_vs_previous": _WEEKLY + ("rvp_cte",),
    "direction_report": _WEEKLY + ("rvp_cte",),
    "volatility_stats": _WEEKLY + ("vol_cte",),
    "volatility_thresholds": _WEEKLY + ("vol_cte",),
    "baseline_volatility_levels": _WEEKLY + ("vol_cte",),
    "volatility_report": _WEEKLY + ("vol_cte",),
    "most_volatile_region": _WEEKLY + ("vol_cte",),
    "rank_volatility": _WEEKLY + ("vol_cte",),
}

_SEL = _BASE + ("selection_view_cte",)
_SELW = _SEL + ("selection_weekly_cte",)
_PARTS.update({
    "selection_summaries": _SEL,
    "selection_region_means": _SEL,
    "selection_region_extremes": _SEL,
    "selection_weekly_series": _SELW,
    "selection_direction_reports": _SELW,
    "selection_volatility_reports": _SELW + ("selection_volatility_cte",),
    "selection_most_volatile_region": _SELW + ("selection_volatility_cte",),
    "refresh_dashboard": _SELW + ("selection_volatility_cte",),
    "weekly_means_by_egg_type": _BASE + ("by_dimension_cte",),
    "weekly_means_by_market": _BASE + ("by_dimension_cte",),
    "direction_by_egg_type": _BASE + ("by_dimension_cte",),
    "direction_by_market": _BASE + ("by_dimension_cte",),
    "volatility_by_egg_type": _BASE + ("by_dimension_cte",),
    "volatility_by_market": _BASE + ("by_dimension_cte",),
    "region_means_by_window": _BASE + ("window_view_cte",),
    "direction_by_window": _BASE + ("window_view_cte",),
})

_PARTS.update({name: _BASE for name in (
    "latest_sheet_deliveries", "read_sheet_lines", "drop_embedded_header", "parse_sheet_dates",
    "parse_numeric_cells", "normalize_text_cells", "price_scale_decision", "quarantine_rejected_lines",
    "sheet_load_report",
    
    "volatility_history",
)})
_PARTS["saved_selection_check"] = _SEL
_PARTS["direction_signal_hit_rate"] = _WEEKLY

_CONFORMED = _BASE + ("conformed_cte",)
_PARTS["conform_observations"] = _CONFORMED
_PARTS["like_for_like_price_index"] = _CONFORMED + ("price_index_cte",)
_PARTS["seasonal_price_index"] = _CONFORMED + ("price_index_cte",)
_PARTS["price_margin_report"] = _CONFORMED
_PARTS["feed_cost_at_sale"] = _CONFORMED
_PARTS["sheet_revision_history"] = _BASE

# Streaming queries end in the same tables as their batch counterparts.
_STREAM_SAME_AS = {
}
for _name, _same in _STREAM_SAME_AS.items():
    _PARTS[_name] = _PARTS[_same]
_PARTS["egg_type_premium"] = _BASE
_PARTS["market_price_spread"] = _BASE + ("by_dimension_cte",)

_FINAL = {"volatility_report": "baseline_volatility_levels"}
_FINAL.update({k: v for k, v in _STREAM_SAME_AS.items()})


def names() -> list[str]:
    return sorted(_PARTS)


# Queries whose observations are those of all deliveries, replaced ones too.
_EVERY_DELIVERY = ()


def reference_sql(name: str) -> str:
    """The full DuckDB statement for a query, without filters (all settings null)."""
    parts = [(_HERE / f"{p}.sql").read_text() for p in _PARTS[name]]
    if name in _EVERY_DELIVERY:
        parts[0] = parts[0].replace(" AND s.rn = 1", "")
    parts.append((_HERE / f"{_FINAL.get(name, name)}.sql").read_text())
    return "\n".join(parts)
