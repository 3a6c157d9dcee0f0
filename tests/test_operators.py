"""Hand-worked cases for the column functions, operators and table maintenance."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.bands import classify_bands
from strata.functions.columns import (
    compose_address,
    day_diff,
    epoch_to_timestamp,
    format_label,
    guard_range,
    normalize_code,
    normalize_title,
    parse_decimal_10_4,
    parse_decimal_comma,
    parse_int,
    parse_utc_timestamp,
    percent_half_up,
)
from strata.operators.quality import QualityError, assert_unique_key, column_profile, find_repeated_keys
from strata.operators.reports import collect_labels, pivot_count, share_of_total
from strata.operators.shape import explode_records, retain_recent, standardize_names
from strata.operators.snapshots import latest_load, latest_per_key, latest_snapshot, reject_conflicting_snapshots
from strata.operators.upsert import DuplicateSourceKeyError, merge_newer, upsert_mapped
from strata.plans.marketplace import reports
from strata.sinks.tables import list_tables, register_tables, upsert_table
from strata.sinks.warehouse import SchemaMismatchError, Warehouse


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_band_edges(spark):
    delays = [-13, -12, -6, -5, 0, 1, 3, 4, 7, 8, 14, 15, 28, 29, None]
    got = [r[0] for r in one_col(spark, delays, "int").select(classify_bands(F.col("v"))).collect()]
    assert [g[0] if g else None for g in got] == list("EOOBBTTRRGGPPU") + [None]


def test_day_diff_ignores_time_of_day(spark):
    df = spark.createDataFrame(
        [("2025-01-01 23:59:59", "2025-01-02 00:00:01"), ("2025-01-01 10:00:00", None)], "est string, dlv string"
    )
    got = df.select(day_diff(parse_utc_timestamp("dlv"), parse_utc_timestamp("est"))).collect()
    assert [r[0] for r in got] == [1, None]


def test_timestamps_that_are_not_calendar_times_become_null(spark):
    texts = ["2025-03-01 10:11:12", "0000-00-00 00:00:00", "2025-02-30 10:11:12", "N/D", "13/05/2025 10:00", None, "2025-03-01 10:11:12\n"]
    got = [r[0] for r in one_col(spark, texts).select(parse_utc_timestamp("v")).collect()]
    assert got == [dt.datetime(2025, 3, 1, 10, 11, 12)] + [None] * 6


def test_share_rounds_half_up(spark):
    rows = ["a"] + ["b"] * 31
    out = {r[0]: r[2] for r in share_of_total(one_col(spark, rows), "v").collect()}
    assert str(out["a"]) == "3.13"
    assert str(percent_half_up_value(spark, 1, 8)) == "12.50"
    assert str(percent_half_up_value(spark, 1, 200)) == "0.50"


def percent_half_up_value(spark, part, whole):
    return spark.range(1).select(percent_half_up(F.lit(part), F.lit(whole))).first()[0]


def test_labels_print_shortest(spark):
    df = spark.createDataFrame([("B", 100), ("R", 33)], "l string, p int").select(
        "l", percent_half_up(F.col("p"), F.lit(100)).alias("p")
    )
    assert [r[0] for r in df.select(format_label("l", "p")).collect()] == ["B(100.0%)", "R(33.0%)"]


def test_title_and_codes(spark):
    got = one_col(spark, ["  san   DIEGO ", "a<>b", "x\ty"]).select(normalize_title("v")).collect()
    assert [r[0] for r in got] == ["San Diego", "A<>b", "X\ty"]
    assert one_col(spark, ["  Micro "]).select(normalize_code("v")).first()[0] == "micro"


def test_address_lines(spark):
    df = spark.createDataFrame(
        [("a", "b", "c"), ("a", None, None), ("a", None, "c"), (None, None, None)], "a string, b string, c string"
    )
    assert [r[0] for r in df.select(compose_address("a", "b", "c")).collect()] == ["a | b | c", "a | ", "a |  | c", ""]


def test_coordinates(spark):
    got = one_col(spark, ["41,5", "90", "90.1", "x", None, "n/a"]).select(guard_range(parse_decimal_comma("v"), 90.0)).collect()
    assert [r[0] for r in got] == [41.5, 90.0, 0.0, None, None, None]


def test_number_parsers(spark):
    ints = one_col(spark, ["12", "+3", "-4", "1.0", " 5", "99999999999", None]).select(parse_int("v")).collect()
    assert [r[0] for r in ints] == [12, 3, -4, None, None, None, None]
    money = one_col(spark, ["41.88", "41,88", "0.00", "1234567.1", "1.23456", "7"]).select(parse_decimal_10_4("v")).collect()
    assert [None if r[0] is None else str(r[0]) for r in money] == ["41.8800", None, "0.0000", None, None, "7.0000"]


def test_fractional_epoch_keeps_microseconds(spark):
    got = one_col(spark, [1764568800.125, 100.5], "double").select(epoch_to_timestamp("v")).collect()
    assert [r[0] for r in got] == [dt.datetime(2025, 12, 1, 6, 0, 0, 125000), dt.datetime(1970, 1, 1, 0, 1, 40, 500000)]


def test_seller_performance_counts_payments_per_item(spark):
    ts = "2025-01-01 00:00:00"
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", ts, None, None, "2025-01-10 00:00:00", "2025-01-10 00:00:00"),
            ("o2", "c2", "delivered", ts, None, None, "2025-01-15 00:00:00", "2025-01-10 00:00:00"),
            ("o3", "c3", "canceled", ts, None, None, None, "2025-01-10 00:00:00"),
        ],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string",
    )
    from strata.plans.marketplace.schemas import apply_declared_schema

    orders = apply_declared_schema(orders, "mkt_orders")
    items = spark.createDataFrame(
        [("o1", "A"), ("o1", "A"), ("o1", "B"), ("o2", "A"), ("o3", "C")], "order_id string, seller_id string"
    )
    payments = spark.createDataFrame(
        [("o1", "10"), ("o1", "5"), ("o2", "7"), ("o3", "4")], "order_id string, payment_value string"
    ).select("order_id", F.col("payment_value").cast("decimal(10,4)").alias("payment_value"))
    sellers = spark.createDataFrame(
        [("A", "x", "S"), ("B", "y", "S"), ("C", "z", "S"), ("D", "w", "S")], "seller_id string, seller_city string, seller_state string"
    )
    out = {r.id_vendedor: r for r in reports.seller_performance(orders, items, payments, sellers, dt.date(2025, 2, 1)).collect()}
    assert set(out) == {"A", "B", "C"}
    assert (out["A"].total, out["A"].pedidos, out["A"].resumo_entregas) == (37.0, 3, "[B | BOM(66.67%), R | RUIM(33.33%)]")
    assert (out["B"].total, out["B"].pedidos, out["B"].resumo_entregas) == (15.0, 1, "[B | BOM(100.0%)]")
    assert (out["C"].total, out["C"].pedidos, out["C"].resumo_entregas) == (4.0, None, "Nao localizado")


def test_latest_snapshot_is_per_table_not_per_key(spark):
    df = spark.createDataFrame([("f", 100, "a"), ("f", 200, "b"), ("f", 200, "c"), ("g", 300, "d")], "feed string, ts int, v string")
    got = latest_snapshot(df.filter("feed = 'f'"), "ts").select("v").collect()
    assert sorted(r[0] for r in got) == ["b", "c"]
    grouped = latest_snapshot(df, "ts", "feed").select("v").collect()
    assert sorted(r[0] for r in grouped) == ["b", "c", "d"]


def test_latest_load_compares_dates(spark):
    df = spark.createDataFrame([("a", "2025-01-09"), ("b", "2025-01-10"), ("c", "2025-01-10")], "v string, dat_ref_carga string")
    out = latest_load(df)
    assert out.columns == ["v"] and sorted(r[0] for r in out.collect()) == ["b", "c"]


def test_explode_drops_null_and_empty(spark):
    df = spark.createDataFrame([(1, []), (2, None), (3, ["x"])], "k int, a array<string>")
    assert [tuple(r) for r in explode_records(df, "a").collect()] == [(3, "x")]


def test_reject_conflicting_snapshots_and_latest_per_key(spark):
    df = spark.createDataFrame(
        [(1, "k1", "a"), (1, "k1", "a"), (1, "k2", "b"), (2, "k1", "c"), (2, "k1", "d"), (3, "k2", "e"), (3, None, "z")],
        "snap int, k string, v string",
    )
    check = reject_conflicting_snapshots(df, "snap", "k")
    assert [r.snap for r in check.rejected.collect()] == [2]
    assert [r.v for r in check.null_keys.collect()] == ["z"]
    latest = {r.k: (r.snap, r.v) for r in latest_per_key(check.accepted, "k", "snap").collect()}
    assert latest == {"k1": (1, "a"), "k2": (3, "e")}


def test_upsert_cases(spark):
    target = spark.createDataFrame([("1", "a", "x"), ("2", "b", "y"), (None, "n", "t")], "id string, v string, other string")
    source = spark.createDataFrame([("2", None), ("3", "c"), (None, "m")], "id string, v string")
    merged = upsert_mapped(target, source, "id", update_map={"v": "source.v"}, insert_map={"id": "source.id", "v": "source.v"})
    got = sorted((tuple(r) for r in merged.collect()), key=str)
    assert got == sorted([("1", "a", "x"), ("2", None, "y"), ("3", "c", None), (None, "n", "t"), (None, "m", None)], key=str)
    again = upsert_mapped(merged, source, "id", update_map={"v": "source.v"}, insert_map={"id": "source.id", "v": "source.v"})
    assert again.filter(F.col("id").isNotNull()).count() == merged.filter(F.col("id").isNotNull()).count()


def test_upsert_rejects_repeated_source_key(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite(spark.createDataFrame([("1", "a")], "id string, v string"), "silver", "t")
    source = spark.createDataFrame([("1", "b"), ("1", "c")], "id string, v string")
    with pytest.raises(DuplicateSourceKeyError):
        upsert_table(wh, source, "silver", "t", "id")
    assert [tuple(r) for r in wh.read("silver", "t").collect()] == [("1", "a")]
    same = spark.createDataFrame([("1", "b"), ("1", "b")], "id string, v string")
    upsert_table(wh, same, "silver", "t", "id")
    assert [tuple(r) for r in wh.read("silver", "t").collect()] == [("1", "b")]


def test_merge_newer_skips_older_rows(spark):
    target = spark.createDataFrame([("1", 200, "new"), ("2", 100, "old")], "id string, ts int, v string")
    source = spark.createDataFrame([("1", 100, "older"), ("2", 150, "newer"), ("3", 50, "first")], "id string, ts int, v string")
    got = {r.id: r.v for r in merge_newer(target, source, "id", "ts").collect()}
    assert got == {"1": "new", "2": "newer", "3": "first"}


def test_append_checks_and_merges_schema(spark, scratch):
    wh = Warehouse(spark, scratch)
    v1 = spark.createDataFrame([("a", ("x",))], "k string, s struct<f1: string>")
    v2 = spark.createDataFrame([("b", ("y", "z"))], "k string, s struct<f1: string, f2: string>")
    wh.append(v1, "bronze", "t")
    with pytest.raises(SchemaMismatchError):
        wh.append(v2, "bronze", "t")
    wh.append(v2, "bronze", "t", merge_schema=True)
    got = sorted((r.k, r.s.f1, r.s.f2) for r in wh.read("bronze", "t").collect())
    assert got == [("a", "x", None), ("b", "y", "z")]


def test_overwrite_needs_permission_to_change_schema(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite(spark.createDataFrame([("a", 1)], "k string, n long"), "gold", "m")
    with pytest.raises(SchemaMismatchError):
        wh.overwrite(spark.createDataFrame([("a", 1, 2)], "k string, n long, extra long"), "gold", "m")
    wh.overwrite(spark.createDataFrame([("a", 1, 2)], "k string, n long, extra long"), "gold", "m", replace_schema=True)
    assert wh.read("gold", "m").columns == ["k", "n", "extra"]
    with pytest.raises(ValueError):
        wh.write(spark.range(1), "platinum", "x")
    with pytest.raises(ValueError):
        wh.write(spark.range(1), "gold", "x", mode="merge")


def test_empty_table_keeps_its_schema(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.ensure("gold", "e", spark.createDataFrame([], "id string, d date").schema, ["d"])
    assert not wh.ensure("gold", "e", spark.createDataFrame([], "id string, d date").schema, ["d"])
    assert wh.read("gold", "e").count() == 0 and wh.read("gold", "e").columns == ["id", "d"]


def test_retain_recent_keeps_undated_rows(spark):
    df = spark.createDataFrame([("a", dt.date(2025, 1, 2)), ("b", dt.date(2025, 1, 3)), ("c", None)], "v string, d date")
    kept = retain_recent(df, "d", dt.date(2025, 1, 10), 7)
    assert sorted(r[0] for r in kept.collect()) == ["b", "c"]
    with pytest.raises(ValueError):
        retain_recent(df, "d", dt.date(2025, 1, 10), -1)


def test_pivot_with_null_value_and_missing_cells(spark):
    df = spark.createDataFrame([("X", "micro"), ("X", None), ("Y", "nano")], "country string, t string")
    grid = {r.country: r.asDict() for r in pivot_count(df, "country", "t").collect()}
    assert list(next(iter(grid.values()))) == ["country", "micro", "nano", "null"]
    assert grid["X"] == {"country": "X", "micro": 1, "nano": 0, "null": 1}


def test_repeated_keys_count_null_as_a_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",), ("A",)], "k string")
    got = {r.k: r.occurrences for r in find_repeated_keys(df, "k").collect()}
    assert got == {"a": 2, None: 2}
    with pytest.raises(QualityError):
        assert_unique_key(df, "k")


def test_column_profile(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("", 2), (" a", 2)], "s string, n int")
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values) for r in column_profile(df, "t").collect()}
    assert got == {"s": (4, 0, 3), "n": (4, 1, 2)}


def test_collect_labels_orders_by_share_then_label(spark):
    mix = spark.createDataFrame(
        [("s", "B", 1, 25), ("s", "A", 1, 25), ("s", "C", 2, 50)], "seller_id string, label string, label_rows long, share int"
    ).withColumn("share", F.col("share").cast("decimal(5,2)"))
    row = collect_labels(mix, "seller_id").first()
    assert row.summary == "[C(50.0%), A(25.0%), B(25.0%)]" and row.labelled_rows == 4


def test_standardize_names(spark):
    df = spark.createDataFrame([(1,)], "`Some Name` int")
    assert standardize_names(df).columns == ["some_name"]


def test_register_and_list_tables(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite(spark.createDataFrame([("a", "2025-01-01")], "k string, d string"), "bronze", "reg_t", partition_by="d")
    wh.overwrite(spark.createDataFrame([("a",)], "k string"), "gold", "reg_g")
    import os

    os.makedirs(f"{scratch}/silver.db/reg_broken")
    with open(f"{scratch}/silver.db/reg_broken/part-0.parquet", "w") as f:
        # Deliberately corrupted file, made up for the test.
        f.write("not parquet")
    first = sorted(tuple(r) for r in register_tables(wh).collect())
    second = sorted(tuple(r) for r in register_tables(wh).collect())
    assert first == second
    assert ("bronze", "reg_t", True) in first and ("gold", "reg_g", True) in first and ("silver", "reg_broken", False) in first
    assert spark.table("bronze.reg_t").count() == 1
    listed = {tuple(r) for r in list_tables(wh).collect()}
    assert {("bronze", "reg_t"), ("gold", "reg_g")} <= listed and ("silver", "reg_broken") not in listed


def test_shape_helpers(spark):
    from strata.operators.shape import (
        FieldSpec,
        FlattenSpec,
        add_audit_columns,
        drop_null_ids,
        drop_rename,
        fill_nulls,
        filter_not_null,
        flatten_by_spec,
        project_typed,
        tag_source,
    )

    df = spark.createDataFrame([(("1", "2.5"), "x", None), (("2", None), None, 3)], "s struct<a: string, b: string>, t string, n int")
    typed = project_typed(df, [FieldSpec("s.a", "id", "int"), FieldSpec("s.b", cast="double"), "t"])
    assert typed.columns == ["id", "b", "t"] and typed.collect()[0] == (1, 2.5, "x")
    assert tag_source(df, "feed").select("type").distinct().collect()[0][0] == "feed"
    assert drop_rename(df, drop=["n", "absent"], rename={"t": "text"}).columns == ["s", "text"]
    assert filter_not_null(df, ["t"]).count() == 1
    assert [r.n for r in fill_nulls(df, 0, ["n"]).collect()] == [0, 3]
    ids = spark.createDataFrame([("a", 1), ("a", 1), (None, 2)], "id string, v int")
    assert drop_null_ids(ids).collect() == [("a", 1)] and drop_null_ids(df).count() == 2
    nested = spark.createDataFrame([(5.25, [("a", "n1"), ("a", "n1"), ("b", None)])], "last_updated double, data array<struct<id: string, name: string>>")
    flat = flatten_by_spec(nested, FlattenSpec(explode_col="data", fields=["id", "name", "missing"], rename={"name": "title"}, keep=["last_updated"], drop=["missing"]))
    assert flat.columns == ["last_updated", "id", "title"]
    assert sorted(tuple(r) for r in flat.collect()) == [(5.25, "a", "n1"), (5.25, "b", None)]
    audited = add_audit_columns(nested, dt.datetime(2025, 1, 2, 3, 4, 5)).first()
    assert audited.date_ref_carga == dt.datetime(1970, 1, 1, 0, 0, 5, 250000)
    assert audited.processed_at == dt.datetime(2025, 1, 2, 3, 4, 5)


def test_run_date(spark):
    from strata.functions.columns import run_date

    assert spark.range(1).select(run_date(dt.date(2025, 1, 2))).first()[0] == dt.date(2025, 1, 2)
    assert isinstance(spark.range(1).select(run_date()).first()[0], dt.date)


def test_json_readers(spark, scratch):
    import json
    import os

    from pyspark.sql import types as T

    from strata.sources.files import parse_json_column, scan_json_declared, scan_json_lines, scan_json_multiline, scan_json_records

    os.makedirs(f"{scratch}/lines")
    with open(f"{scratch}/lines/a.json", "w") as f:
        f.write(json.dumps([{"id": "1", "n": 41.88}, {"id": "2"}]) + "\n")
    lines = scan_json_lines(spark, f"{scratch}/lines")
    assert sorted(r.id for r in lines.collect()) == ["1", "2"]
    os.makedirs(f"{scratch}/pretty")
    with open(f"{scratch}/pretty/a.json", "w") as f:
        f.write(json.dumps([{"id": "1", "n": 41.88}, {"id": "2", "extra": "x"}], indent=2))
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.StringType()), T.StructField("absent", T.StringType())])
    declared = sorted(tuple(r) for r in scan_json_declared(spark, f"{scratch}/pretty", schema).collect())
    assert declared == [("1", "41.88", None), ("2", None, None)]
    assert scan_json_multiline(spark, f"{scratch}/pretty").count() == 2
    texts = spark.createDataFrame([('[{"id": "a"}, {"id": "b"}]',), ('{"id": "c"}',)], "t string")
    assert sorted(r.id for r in scan_json_records(spark, texts, "t", schema).collect()) == ["a", "b", "c"]
    bad = spark.createDataFrame([('{"id": ',)], "t string").select(parse_json_column("t", schema).alias("p"))
    assert bad.first().p is None or bad.first().p.id is None


def test_min_rows_and_profile_checks(spark):
    from strata.operators.quality import assert_min_rows, assert_profile

    one = spark.createDataFrame([("a",)], "k string")
    assert_min_rows(one, 1)
    with pytest.raises(QualityError, match="No Data"):
        assert_min_rows(one, 2)
    profile = column_profile(spark.createDataFrame([("a",), ("a",), (None,)], "k string"), "t")
    with pytest.raises(QualityError, match="NULL"):
        assert_profile(profile, not_null=["k"])
    with pytest.raises(QualityError, match="repeats"):
        assert_profile(profile, unique=["k"])


def test_table_as_view(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite(spark.createDataFrame([("a", 1)], "k string, n long"), "silver", "viewed")
    assert wh.load("silver", "viewed", view_name="viewed_t", return_df=False) is None
    assert spark.sql("WITH t AS (SELECT * FROM viewed_t) SELECT sum(n) FROM t").first()[0] == 1


def test_csv_export_keeps_text_intact(spark, scratch):
    import os

    from strata.sources.files import find_sources, scan_csv_strings

    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/mkt_customers.csv", "w", encoding="utf-8") as f:
        # Made-up export rows: a quoted line break, a doubled quote, padding, a leading zero and an empty field.
        f.write('customer_id,zip,comment\n')
        f.write('c1,01234,"line one\nline two"\n')
        f.write('c2,00010,"say ""hi"" "\n')
        f.write('c3,,""\n')
    sources = find_sources(spark, f"{scratch}/landing")
    assert list(sources) == ["mkt_customers"]
    got = sorted(tuple(r) for r in scan_csv_strings(spark, sources["mkt_customers"]).collect())
    assert got == [("c1", "01234", "line one\nline two"), ("c2", "00010", 'say "hi" '), ("c3", None, "")]
    assert find_sources(spark, f"{scratch}/missing") == {}
