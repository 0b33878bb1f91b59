"""The catalogue of jobs by name, and a command line to run one.

    python -m tidewater.jobs list
    python -m tidewater.jobs run cart_state /data/retail --out /data/reports/cart_state

``run`` reads the tables under the data folder, runs the job and writes its
result as Parquet (or shows the first rows without ``--out``).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import cart_prices, carts, catalog, frames, pageviews, payloads, products, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "merge_cart_actions": streams.merge_cart_actions_job,
    "items_per_cart": carts.items_per_cart_job,
    "items_per_cart_stream": streams.items_per_cart_stream_job,
    "items_per_cart_window": carts.items_per_cart_window_job,
    "cart_state": carts.cart_state_job,
    "cart_state_one_cart": carts.cart_state_one_cart_job,
    "cart_state_from_merged": carts.cart_state_from_merged_job,
    "cart_changelog": carts.cart_changelog_job,
    "cart_changelog_stream": streams.cart_changelog_stream_job,
    "cart_current_contents": streams.cart_current_contents_job,
    "cart_state_as_of": carts.cart_state_as_of_job,
    "cart_hidden_lines": carts.cart_hidden_lines_job,
    "cart_abandonment": carts.cart_abandonment_job,
    "cart_adds_per_item_hourly": carts.cart_adds_per_item_hourly_job,
    "cart_totals": cart_prices.cart_totals_job,
    "cart_price_drops": cart_prices.cart_price_drops_job,
    "duplicate_payloads": payloads.duplicate_payloads_job,
    "enrich_products": products.enrich_products_job,
    "enrich_products_stream": streams.enrich_products_stream_job,
    "product_brand_join": products.product_brand_join_job,
    "enrich_products_latest": products.enrich_products_latest_job,
    "product_price_history": products.product_price_history_job,
    "brand_name_changes": products.brand_name_changes_job,
    "unenriched_products": products.unenriched_products_job,
    "product_window_assign": products.product_window_assign_job,
    "product_window_ordered": products.product_window_ordered_job,
    "product_window_ordered_stream": streams.product_window_ordered_stream_job,
    "browser_switch": pageviews.browser_switch_job,
    "browser_switch_nonoverlapping": pageviews.browser_switch_nonoverlapping_job,
    "browser_switch_stream": streams.browser_switch_stream_job,
    "browser_switch_counts": pageviews.browser_switch_counts_job,
    "pageviews_per_url_minute": pageviews.per_url_minute_job,
    "pageviews_per_browser_minute": pageviews.per_browser_minute_job,
    "top_urls_per_hour": pageviews.top_urls_per_hour_job,
    "distinct_users_per_minute_approx": pageviews.distinct_users_per_minute_job,
    "arrival_lag_quantiles": pageviews.arrival_lag_quantiles_job,
    "heavy_hitter_users_approx": pageviews.heavy_hitter_users_job,
    "late_row_rate_hourly": pageviews.late_row_rate_hourly_job,
    "pageview_sessions": pageviews.pageview_sessions_job,
    "product_topic_ingest": streams.product_topic_ingest_job,
    "product_csv_load": catalog.product_csv_load_job,
    "product_csv_load_skip_header": catalog.product_csv_load_skip_header_job,
    "product_csv_backfill": catalog.product_csv_backfill_job,
    "filtered_product_copy": catalog.filtered_product_copy_job,
    "feed_parse_errors": catalog.feed_parse_errors_job,
    "merged_actions_topic_stream": streams.merged_actions_topic_stream_job,
    "product_catalog_stream": streams.product_catalog_stream_job,
    "pageview_stream_ingest": streams.pageview_stream_ingest_job,
    "pageview_floor_count": pageviews.floor_count_job,
    "pageview_tumble_count": streams.pageview_tumble_count_job,
    "pageview_tumble_count_closed": streams.pageview_tumble_count_closed_job,
    "late_pageviews": pageviews.late_pageviews_job,
    "pageview_arrival_tumble_1s": pageviews.arrival_tumble_1s_job,
    "pageview_arrival_tumble_5s": pageviews.arrival_tumble_5s_job,
    "pageview_window_rows": pageviews.window_rows_job,
    "pageview_hop_count": pageviews.hop_count_job,
    "pageview_cumulate_by_start": pageviews.cumulate_by_start_job,
    "pageview_cumulate_marks": pageviews.cumulate_marks_job,
    "decode_item_frames": frames.decode_item_frames_job,
    "decode_cart_frames": frames.decode_cart_frames_job,
    "frame_rejects": frames.frame_rejects_job,
    "encode_cart_frames": frames.encode_cart_frames_job,
    "json_value_round_trip": streams.json_value_round_trip_job,
    "keyed_topic_round_trip": streams.keyed_topic_round_trip_job,
    "fixed_partition_sink": streams.fixed_partition_sink_job,
    "cart_state_from_frames": frames.cart_state_from_frames_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater.jobs", description="Run a tidewater job over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet (overwrites)")
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    from tidewater.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
