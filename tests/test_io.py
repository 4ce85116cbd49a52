"""Landing, warehouse writes, CSV export and header checks on real files."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows
from tarmac.jobs import flights as flight_jobs
from tarmac.plans import flights as fl
from tarmac.sources.landing import land_raw, read_landed
from tarmac.sources.raw import MissingHeadersError, read_comma_csv, read_semicolon_csv, union_by_name
from tarmac.sources.warehouse import Warehouse, export_csv, read_csv_export


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_landing_is_an_exact_copy(spark, root):
    source = spark.read.parquet(os.path.join(root, "odd", "airport_details.parquet"))
    landing = tempfile.mkdtemp(prefix="tarmac-landing-")
    for _ in range(2):  # a rerun replaces the copy
        counts = rows(land_raw(spark, {"airport_details": source}, landing))
    landed = read_landed(spark, landing, "airport_details")
    assert counts == [("airport_details", source.count())]
    assert landed.columns == source.columns
    assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0


def test_csv_readers_keep_text_whole(spark):
    folder = tempfile.mkdtemp(prefix="tarmac-csv-")
    # Made-up extract: a byte-order mark, an empty field, a quoted field with separators and doubled quotes.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write('﻿Fecha;Aeropuerto;Nota\n01/02/2021;AER;"uno; ""dos"""\n02/02/2021;;x\n')
    df = read_semicolon_csv(spark, os.path.join(folder, "a.csv"))
    assert df.columns == ["Fecha", "Aeropuerto", "Nota"]
    assert rows(df.orderBy("Fecha")) == [("01/02/2021", "AER", 'uno; "dos"'), ("02/02/2021", None, "x")]
    # Made-up listing row with a quoted comma.
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write('location.city,rate.daily\n"Austin, TX",45\n')
    assert rows(read_comma_csv(spark, os.path.join(folder, "b.csv"))) == [("Austin, TX", "45")]


def test_large_files_are_split_unless_fields_hold_line_breaks(spark, tmp_path):
    # Made-up reports: one with plain and doubled quotes, one with a line break inside a field.
    lines = [f'{i};"a ""quoted"" name";x' for i in range(20_000)]
    (tmp_path / "plain file.csv").write_text("\n".join(["\ufeffn;name;note", *lines]), encoding="utf-8")
    (tmp_path / "broken files").mkdir()
    (tmp_path / "broken files" / "a.csv").write_text('n;name;note\n1;"two\nlines";x\n', encoding="utf-8")
    (tmp_path / "broken files" / "b.csv").write_text('n;name;note\n2;one;\n', encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        plain = read_semicolon_csv(spark, f"{tmp_path}/plain file.csv")
        assert plain.rdd.getNumPartitions() > 4
        assert plain.columns == ["n", "name", "note"]
        assert plain.agg(F.count_distinct("n"), F.count_distinct("name"), F.max("name")).first() == (20_000, 1, 'a "quoted" name')
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(rows(read_semicolon_csv(spark, f"{tmp_path}/broken files"))) == [("1", "two\nlines", "x"), ("2", "one", None)]


def test_union_by_name_aligns_reordered_extracts(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "p string, q string")
    b = spark.createDataFrame([("y", "2")], "q string, p string")
    assert sorted(rows(union_by_name([a, b]))) == [("1", "x"), ("1", "x"), ("2", "y")]


def test_missing_header_stops_the_load_before_writing(spark, root):
    raw = spark.read.parquet(os.path.join(root, "sf0.001", "movements_2021.parquet")).drop("pasajeros")
    with pytest.raises(MissingHeadersError, match="pasajeros"):
        fl.clean_flights([raw])


def test_header_check_report(spark, root):
    report = rows(flight_jobs.raw_header_check(spark, os.path.join(root, "sf0.01")))
    assert len(report) == 11 + 11 + 8 + 15 + 10
    assert all(present for _, _, present in report)


def test_save_overwrite_is_repeatable_and_survives_a_new_catalog_entry(spark):
    wh = Warehouse(spark, "tarmac_test_db", root=tempfile.mkdtemp(prefix="tarmac-wh-"))
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    wh.save_overwrite(df, "t")
    wh.save_overwrite(df, "t")
    spark.sql("DROP TABLE IF EXISTS tarmac_test_db.t")  # catalog entry gone, folder kept as after a restart
    wh.save_overwrite(df, "t")
    assert sorted(rows(wh.table("t")), key=str) == sorted(rows(df), key=str)


def test_partitioned_rerun_removes_stale_partitions_and_upsert_is_idempotent(spark):
    wh = Warehouse(spark, "tarmac_test_db", root=tempfile.mkdtemp(prefix="tarmac-wh-"))
    d1, d2, d3 = dt.date(2021, 12, 1), dt.date(2021, 12, 2), dt.date(2022, 1, 1)
    old = spark.createDataFrame([(d1, 1), (d1, 1), (d2, 2), (None, 3)], "fecha date, n int")
    wh.save_overwrite(old, "daily", partition_by=["fecha"])
    wh.save_overwrite(old.where(F.col("fecha") == d1), "daily", partition_by=["fecha"])
    assert sorted(rows(wh.table("daily", ["n", "fecha"]))) == [(1, d1), (1, d1)]
    wh.save_overwrite(old, "daily", partition_by=["fecha"])
    new = spark.createDataFrame([(d2, 20), (d3, 30), (None, 40)], "fecha date, n int")
    for _ in range(2):
        merged = sorted(rows(wh.replace_partitions(new, "daily", ["fecha"]).select("n", "fecha")), key=str)
    assert merged == sorted([(1, d1), (1, d1), (20, d2), (30, d3), (40, None)], key=str)


def test_csv_export_round_trip(spark):
    # Made-up report rows with separators, quotes, line breaks, accents, NULL and empty text.
    data = [
        ("A,1", 'say "hi"', 2021, 1, 10),
        ("B\nC", "Córdoba", 2021, 2, None),
        ("D", None, None, None, 0),
        ("E", "", 2022, 12, 5),
    ]
    schema = "aeropuerto string, ciudad string, anho int, mes int, pasajeros bigint"
    df = spark.createDataFrame(data, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="tarmac-export-"), "report")
    export_csv(df, path)
    export_csv(df.repartition(4), path, order=["aeropuerto"])
    back = read_csv_export(spark, path, schema)
    assert rows(back) == sorted(data, key=lambda r: r[0])
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8", newline="") as f:
        written = list(csv.reader(f))
    assert written[0] == ["aeropuerto", "ciudad", "anho", "mes", "pasajeros"]
    assert [row[0] for row in written[1:]] == ["A,1", "B\nC", "D", "E"]


def test_seasonality_export_matches_report(spark, root):
    source = os.path.join(root, "odd")
    exported = rows(flight_jobs.seasonality_csv_export(spark, source))
    report = rows(flight_jobs.airport_seasonality(spark, source))
    assert_same_rows(exported, report, "export")


def test_published_extracts_land_and_load(spark):
    from tarmac.jobs import flights as jobs
    from tarmac.sources.published import land_published

    folder = tempfile.mkdtemp(prefix="tarmac-published-")
    # Made-up report rows in the published layout; the second file orders its headers differently.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write(
            "Fecha;Hora UTC;Clase de Vuelo (todos los vuelos);Clasificación Vuelo;Tipo de Movimiento;Aeropuerto;"
            "Origen / Destino;Aerolinea Nombre;Aeronave;Pasajeros;Calidad dato\n"
            "01/12/2021;10:05;Regular;Domestico;Despegue;AER;COR;AEROLINEAS ARGENTINAS SA;EMB-ERJ190100IGW;45;DEFINITIVO\n"
            "02/12/2021;11:00;Regular;Internacional;Despegue;EZE;MIA;OTRA;B-737;100;DEFINITIVO\n"
        )
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write(
            "Fecha;Hora UTC;Clase de Vuelo (todos los vuelos);Clasificación Vuelo;Tipo de Movimiento;Aeropuerto;"
            "Origen / Destino;Aerolinea Nombre;Aeronave;Calidad dato;Pasajeros\n"
            "03/01/2022;08:00;Regular;Doméstico;Aterrizaje;COR;AER;AEROLINEAS ARGENTINAS SA;A-320;PROVISORIO;12.5\n"
        )
    # Made-up airfield row.
    with open(os.path.join(folder, "c.csv"), "w", encoding="utf-8") as f:
        f.write("local;oaci;ref;provincia;elev;distancia_ref;inhab;fir\nAER;SABE;Buenos Aires;CIUDAD AUTONOMA DE BUENOS AIRES;5;;NO;SAVF\n")
    landing = os.path.join(folder, "landing")
    counts = dict(
        rows(
            land_published(
                spark,
                {"movements_2021": f"{folder}/a.csv", "movements_2022": f"{folder}/b.csv", "airport_details": f"{folder}/c.csv"},
                landing,
            )
        )
    )
    assert counts == {"movements_2021": 2, "movements_2022": 1, "airport_details": 1}
    loaded = sorted(rows(jobs.flights_in_period(spark, landing)) + rows(jobs.airline_passengers(spark, landing)))
    assert loaded == [(2,), (57,)]


def test_second_refresh_changes_nothing(spark, root):
    from tarmac.jobs import rentals as rental_jobs

    source = os.path.join(root, "odd")
    snapshots = []
    for _ in range(2):
        counts = sorted(rows(flight_jobs.flights_daily_refresh(spark, source)) + rows(rental_jobs.rentals_daily_refresh(spark, source)))
        tables = {
            name: spark.table(name)
            for name in ("flights.flight_movements", "flights.airport_details", "rentals.car_rental_analytics")
        }
        snapshots.append((counts, {name: df.collect() for name, df in tables.items()}))
    (first_counts, first), (second_counts, second) = snapshots
    assert first_counts == second_counts
    for name in first:
        assert_same_rows([tuple(r) for r in first[name]], [tuple(r) for r in second[name]], name)
    assert dict(first_counts)["flight_movements"] == spark.table("flights.flight_movements").count()


def test_refresh_from_its_own_landing_folder(spark, root):
    landing = tempfile.mkdtemp(prefix="tarmac-own-landing-")
    first = dict(rows(flight_jobs.flights_daily_refresh(spark, os.path.join(root, "sf0.001"), landing_dir=landing)))
    again = dict(rows(flight_jobs.flights_daily_refresh(spark, landing, landing_dir=landing)))
    assert first == again and first["flight_movements"] > 0
