"""Tests for the output and idempotency of the ingestion jobs. The malformed lines are synthetic."""

from holdfast.plans import ingest
from holdfast.schema import RETAINED
from holdfast.sources.store import Table
from tests.odd_tables import EXPORT_HEADER, EXPORT_LINES, make_export_line
from tests.support import assert_tables_equal, at, collect_by_key, write_tables


def test_each_line_is_accepted_or_quarantined_once_after_rerun(spark, odd_dir, out):
    for _ in range(2):
        ingest.load_customer_export(spark, odd_dir, out)
    lines_df = Table(spark, f"{out}/lines").read().orderBy("line_no")
    rejected_df = lines_df.filter("destination = 'quarantine'").select(
        "raw_line", "reject_reason"
    )
    assert rejected_df.collect() == [
        (line, reason) for line, reason in EXPORT_LINES if reason
    ]

    accepted_rows = lines_df.filter("destination = 'customers'").collect()
    assert len(accepted_rows) == sum(reason is None for _, reason in EXPORT_LINES)
    quoted, untrimmed = accepted_rows[2:4]
    assert (quoted.education_level, quoted.gender, quoted.customer_age) == (
        'College, "part time"',
        None,
        45,
    )
    assert (untrimmed.gender, untrimmed.marital_status, untrimmed.credit_limit) == (
        ' F"',
        '"',
        -1500.0,
    )


def test_assigns_line_numbers_and_validates_header_per_file(spark, tmp_path, out):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        f"\N{BYTE ORDER MARK}{EXPORT_HEADER.upper()}\n\n"
        + make_export_line(clientnum="1")
    )
    (export_dir / "b.csv").write_text(
        "\n".join(
            [EXPORT_HEADER.replace("gender", "sex"), make_export_line(clientnum="2")]
        )
    )
    loaded_df = ingest.load_customer_export(
        spark, str(tmp_path), out, csv_path=str(export_dir)
    )
    assert sorted(loaded_df.select("clientnum", "line_no").collect()) == [
        (1, 3),
        (2, 2),
    ]
    assert [
        row.missing_columns
        for row in Table(spark, f"{out}/header_problems").read().collect()
    ] == [["gender"]]


def test_rerun_overwrites_snapshot(spark, odd_dir, out):
    first_run_df = ingest.snapshot_from_events(spark, odd_dir, out)
    ingest.snapshot_from_events(spark, odd_dir, out)
    assert_tables_equal(Table(spark, f"{out}/snapshot").read(), first_run_df)


def test_feed_merge_is_idempotent(spark, odd_dir, out):
    first_run_df = ingest.merge_feed_into_customers(spark, odd_dir, out)
    quarantined_df = Table(spark, f"{out}/quarantine").read()
    assert_tables_equal(
        ingest.merge_feed_into_customers(spark, odd_dir, out), first_run_df
    )
    assert_tables_equal(Table(spark, f"{out}/quarantine").read(), quarantined_df)
    assert {
        row.clientnum for row in collect_by_key(quarantined_df, "feed_id").values()
    } == {None}


def test_feed_merge_upserts_only_newer_records(spark, tmp_path, out):
    def merge_feed(name: str, *records: tuple[int, int, str]) -> dict:
        feed = [
            {
                "feed_id": feed_id,
                "clientnum": customer_id,
                "as_of": at(f"{day} 00:00"),
                "customer_age": feed_id,
            }
            for feed_id, customer_id, day in records
        ]
        customers = [{"clientnum": 1, "attrition_flag": RETAINED}]
        input_dir = write_tables(
            tmp_path / name, card_customers=customers, scoring_feed=feed
        )
        return collect_by_key(
            ingest.merge_feed_into_customers(spark, input_dir, out), "clientnum"
        )

    merge_feed("first", (30, 1, "2025-10-02"), (31, 2, "2025-10-02"))
    merged = merge_feed("second", (40, 1, "2025-10-01"), (41, 2, "2025-10-03"))
    assert (merged[1].customer_age, merged[1].attrition_flag) == (30, RETAINED)
    assert (merged[2].customer_age, merged[2].merge_action) == (41, "updated")
