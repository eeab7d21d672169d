"""Reference DuckDB SQL for the plans, written against tables named after the feeds.

The statements favour obvious correctness over performance. Only the tests run them, to get expected results.
"""

from __future__ import annotations

import re
from importlib.resources import files

from lanewise.schema import FEEDS, TEXT_WIDTHS, Feed

_SQL_DIR = files("lanewise.plans") / "sql"
_SHARED_CTES_NAME = "shared_definitions"
_VALIDATED_CTE_NAMES = [
    "judged_orders",
    "judged_lines",
    "judged_promises",
    "judged_shipments",
    "judged_legs",
    "judged_events",
]

# Surrogate keys can take any unused value, so the reference SQL for these plans omits them.
OMITTED_COLUMNS = {
    "load_dim_customer": ["customer_id"],
    "load_dim_product": ["product_id"],
    "load_dim_carrier_warehouse": ["member_id"],
    "load_dim_lane": ["lane_id"],
    "load_fact_orders": ["customer_id"],
    "load_fact_order_lines": ["order_line_id", "product_id"],
    "load_fact_shipments": ["carrier_id", "warehouse_id", "lane_id"],
    "load_fact_shipment_lines": ["shipment_line_id"],
    "load_fact_tracking_events": ["event_id"],
    # Deduplication can keep any of an event's duplicate rows, so these columns are nondeterministic.
    "stream_event_dedup": ["event_city", "event_country", "ingested_at", "run_date"],
}


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``line_status`` and ``mart``, to a query."""
    return f"{(_SQL_DIR / f'{_SHARED_CTES_NAME}.sql').read_text('utf-8')}SELECT * FROM (\n{query}\n)"


def load_statements() -> dict[str, str]:
    """Load the reference SQL for each plan that has it, keyed by plan name."""
    raw_sql = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in _SQL_DIR.iterdir()
    }
    statements = {
        name: with_shared_ctes(sql)
        for name, sql in sorted(raw_sql.items())
        if name != _SHARED_CTES_NAME
    }
    staged_queries = [f"FROM {feed} WHERE {_width_check_expr(feed)}" for feed in FEEDS]
    accepted_queries = [
        with_shared_ctes(f"SELECT * EXCLUDE (reason) FROM {cte} WHERE reason IS NULL")
        for cte in _VALIDATED_CTE_NAMES
    ]
    return statements | {
        "staging_to_warehouse": _substitute_feeds(
            staged_queries,
            statements["staging_to_warehouse"],
            landing=statements["staging_land_drops"],
        ),
        "star_schema_reports": _substitute_feeds(
            accepted_queries, statements["star_schema_reports"]
        ),
    }


def load_complete_statements() -> dict[str, str]:
    """Load only the reference statements that return all of their plan's columns."""
    return {
        name: sql
        for name, sql in load_statements().items()
        if name not in OMITTED_COLUMNS
    }


def _substitute_feeds(
    feed_queries: list[str], statement: str, **extra_ctes: str
) -> str:
    """Rewrite a statement to read ``feed_queries`` instead of the six feeds, with ``extra_ctes`` available by name."""
    ctes = {
        f"kept_{feed}": query for feed, query in zip(FEEDS, feed_queries, strict=True)
    } | extra_ctes
    rewritten_sql = re.sub(
        rf"\b({'|'.join(feed.name for feed in FEEDS)})\b", r"kept_\1", statement
    )
    return f"WITH {', '.join(f'{name} AS ({query})' for name, query in ctes.items())} SELECT * FROM ({rewritten_sql})"


def _width_check_expr(feed: Feed) -> str:
    predicates = [
        f"coalesce(len({name}), 0) <= {TEXT_WIDTHS[name]}"
        for name in feed.columns
        if name in TEXT_WIDTHS
    ]
    return " AND ".join(predicates) or "true"
