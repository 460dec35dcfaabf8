"""Command line: list the batch jobs, run one over a data folder, or start a streaming service.

    python -m streamtally list
    python -m streamtally run login_window_counts --data /data/topics --out /results/counts
    python -m streamtally run top_users_daily --data /data/topics --out /tmp/top --format csv
    python -m streamtally publish --source /landing/users-login-csv --out /landing/users-login --checkpoint /checkpoints/publish
    python -m streamtally count --source /landing/users-login --out /topics/users-counts --checkpoint /checkpoints/counts
    python -m streamtally count --servers broker:9092 --source users-login --out users-counts --checkpoint /checkpoints/counts
    python -m streamtally read --source /topics/users-counts --out /lines --checkpoint /checkpoints/read

The session comes from the usual Spark configuration (``spark-submit`` options or
``spark-defaults.conf``); ``--master`` is only for local runs.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamtally.plans import accounts, activity, counting, exports, feeds, forecast, imports, incidents, keyed_topics, load_test, places, privacy, published, quality, risk, sessions
from streamtally.sources.topics import read_kafka_stream
from streamtally.streaming import jobs, live, summaries

Job = Callable[[SparkSession, str], DataFrame]

SERVICES = {
    "publish": "publish the delimited login feed to the login topic",
    "count": "count logins per user as they arrive and publish the counts",
    "read": "write a line for each published count",
}


def batch_jobs() -> dict[str, Job]:
    """Every job that reads a data folder of landed topics and returns a DataFrame."""
    modules = [counting, quality, accounts, published, activity, sessions, feeds, exports, risk, keyed_topics, places, privacy, incidents, forecast, load_test, imports, jobs, live, summaries]
    names = {
        counting: [
            "login_counts_daily", "login_counts_payload_time", "login_count_changelog",
            "login_bursts", "window_count_histogram", "dropped_late_records", "coalesced_updates",
            "decoded_logins", "quarantined_logins", "quarantine_replay",
        ],
        quality: [
            "exact_duplicate_records", "topic_partition_summary", "decode_error_rate_hourly", "key_payload_mismatch",
            "json_field_census", "login_audit_lines", "date_string_check", "encode_logins", "decode_counts_job",
            "decode_accounts_job", "topic_schema_drift",
        ],
        accounts: [
            "account_history", "account_daily_snapshot", "login_account_enrich", "logins_per_plan_daily",
            "locked_account_logins", "inactive_accounts", "account_churn_daily",
        ],
        published: [
            "counts_reconcile", "count_revision_anomalies", "counts_to_csv", "count_publish_lag",
        ],
        activity: [
            "top_users_daily", "user_distinct_ips_daily", "hourly_active_users", "approx_distinct_users_hourly",
            "approx_top_users_daily", "approx_daily_count_quantiles", "password_spray_ips", "user_login_profile",
            "user_ip_first_seen", "clock_skew_hourly", "invalid_ip_logins", "probe_gap_minutes",
            "user_name_near_collisions", "logout_reason_daily", "multi_topic_activity", "shared_ip_user_clusters",
            "new_users_daily", "login_retention",
        ],
        sessions: ["login_logout_sessions", "open_sessions", "orphan_logouts", "session_summary_daily"],
        feeds: ["csv_feed_rejects", "csv_feed_publish"],
        exports: ["login_counts_backfill", "login_table_export", "counts_configurable_sink"],
        risk: ["login_risk_features", "login_anomaly_scores"],
        keyed_topics: ["copartitioned_topics"],
        places: ["login_geo_mismatch", "login_country_hops"],
        privacy: ["erase_deleted_users", "user_data_export"],
        incidents: ["login_incidents"],
        forecast: ["login_volume_forecast"],
        load_test: ["load_test_logins"],
        jobs: ["login_window_counts", "counts_console_feed", "counts_table_upsert", "counts_search_export", "dedup_login_records", "login_services_chain"],
        imports: ["account_snapshot_import"],
        summaries: ["active_users_any_span"],
        live: ["late_data_counts", "activity_sessions", "account_latest", "account_last_count_join", "plan_usage_live"],
    }
    out: dict[str, Job] = {}
    for module in modules:
        for name in names[module]:
            out[name] = getattr(module, name)
    return out


def start_service(args: argparse.Namespace) -> int:
    """Runs one streaming service until it is stopped, or with ``--once`` until its input is used up."""
    builder = SparkSession.builder.appName(args.application)
    spark = (builder.master(args.master) if args.master else builder).getOrCreate()
    position, rejects = f"{args.checkpoint}/position", args.rejects or f"{args.checkpoint}/rejects"
    options = {"trigger": {"availableNow": True} if args.once else None}
    if args.servers:
        options["source"] = read_kafka_stream(spark, args.servers, [args.source])
        if args.command != "read":
            options["sink"] = jobs.kafka_sink(args.servers, args.out)
    if args.command == "publish":
        queries = [jobs.start_feed_publish(spark, args.source, args.out, rejects, position, **options)]
    elif args.command == "count":
        queries = jobs.start_login_counts(spark, args.source, args.out, args.checkpoint, quarantine_folder=rejects, **options)
    else:
        queries = [jobs.start_console_feed(spark, args.source, args.out, position, rejects, **options)]
    for query in queries:
        query.awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamtally", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the landed topic tables")
    run.add_argument("--out", required=True, help="output path")
    run.add_argument("--format", default="parquet", help="output format (parquet, json, csv, orc, ...)")
    run.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    for name, text in SERVICES.items():
        service = sub.add_parser(name, help=text)
        service.add_argument("--application", default=f"streamtally-{name}", help="name of the running application")
        service.add_argument("--source", required=True, help="folder of landed records, or with --servers a Kafka topic")
        service.add_argument("--out", required=True, help="folder to write to, or with --servers a Kafka topic (read: always a folder)")
        service.add_argument("--checkpoint", required=True, help="the service's own folder for its position and state")
        service.add_argument("--rejects", default=None, help="folder for records that can't be read (default: within the checkpoint folder)")
        service.add_argument("--servers", default=None, help="Kafka brokers")
        service.add_argument("--once", action="store_true", help="stop after the records that are there now")
        service.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command in SERVICES:
        return start_service(args)

    registry = batch_jobs()
    if args.command == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    builder = SparkSession.builder.appName(f"streamtally-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.data)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
